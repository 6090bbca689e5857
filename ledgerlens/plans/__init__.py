"""Multi-step builds that persist named tables."""
