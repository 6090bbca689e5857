"""Readers with explicit schemas, and the versioned, validated current ledger."""
