"""ledgerlens: behavioural credit analytics on Spark.

From a raw feed of bank transactions the library builds a validated current
ledger, per-customer cash-flow features, behavioural segments, lifetime-value
scores, default-risk decisions with explanations, fairness audits and
portfolio reports.  Every operator is a DataFrame-in, DataFrame-out function
that Spark plans and runs; the package layout is

``sources``    readers with explicit schemas, ledger validation and versioning
``functions``  reusable Column expressions (decisions, special functions)
``operators``  per-customer features, segments, lifetime value, trees, reports
``plans``      multi-step builds that persist named tables
``streaming``  Structured Streaming versions of the ingest and monitors
``jobs``       one function of (spark, root) per named query
"""

__version__ = "0.1.0"
