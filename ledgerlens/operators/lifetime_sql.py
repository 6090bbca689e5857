"""Reference SQL (DuckDB dialect) for lifetime-value queries, used by the tests.

Only the likelihood has a closed form in SQL; the scores need the
hypergeometric series and are checked against worked values instead.
"""

from ledgerlens.operators.cashflow_sql import PURCHASE_SUMMARY_SQL

_SUMMARY_BODY = PURCHASE_SUMMARY_SQL.rsplit("SELECT customer_id, CAST(n - 1", 1)

PURCHASE_MODEL_LIKELIHOOD_SQL = (
    _SUMMARY_BODY[0]
    + ", summary AS (SELECT customer_id, CAST(n - 1"
    + _SUMMARY_BODY[1]
    + """), m AS (SELECT * FROM clv_models WHERE model_id = 'clv-2024q4'),
terms AS (
  SELECT s.customer_id, frequency AS x, recency AS tx, T, monetary_value AS mv, m.*,
    -(m.r + frequency) * ln(m.alpha + T) AS first,
    CASE WHEN frequency > 0 THEN ln(m.a / (m.b + frequency - 1)) - (m.r + frequency) * ln(m.alpha + recency) END AS second
  FROM summary s, m
)
SELECT customer_id,
  lgamma(r + x) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
  + CASE WHEN x > 0 THEN greatest(first, second) + ln(1 + exp(least(first, second) - greatest(first, second)))
         ELSE first END AS ll_purchases,
  CASE WHEN x > 0 AND mv > 0 THEN
    lgamma(p * x + q) - lgamma(p * x) - lgamma(q) + q * ln(v) + (p * x - 1) * ln(mv) + p * x * ln(x)
    - (p * x + q) * ln(x * mv + v) END AS ll_spend
FROM terms
"""
)
