"""Reference SQL (DuckDB dialect) for segment queries, used by the tests."""

from ledgerlens.operators.cashflow_sql import CUSTOMER_FEATURES_CTE, SPENDING_FEATURES_SQL

_FEATURES = [
    "avg_monthly_income",
    "income_volatility",
    "avg_monthly_expense",
    "expense_volatility",
    "recency",
    "frequency",
    "monetary",
    "savings_ratio",
]

_SQUARES = " + ".join(
    f"power((f.{c} - m.scale_mean[{i}]) / m.scale_std[{i}] - m.centre[{i}], 2)"
    for i, c in enumerate(_FEATURES, start=1)
)

SEGMENT_CTE = (
    CUSTOMER_FEATURES_CTE
    + f"""
, s_dist AS (
  SELECT f.customer_id, m.cluster_id, sqrt({_SQUARES}) AS d
  FROM features f, (SELECT DISTINCT * FROM segment_models WHERE model_id = 'seg-2024q4') m
), s_assign AS (
  SELECT customer_id, cluster_id AS cluster, d AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY d, cluster_id) AS rk FROM s_dist
  ) WHERE rk = 1
), s_clustered AS (
  SELECT f.*, a.cluster, a.distance FROM features f JOIN s_assign a USING (customer_id)
), s_means AS (
  SELECT cluster, count(*) AS customers, avg(savings_ratio) AS ms, avg(income_volatility) AS mv,
         avg(expense_volatility) AS me
  FROM s_clustered GROUP BY cluster
), s_ranked AS (
  SELECT *, rank() OVER (ORDER BY ms) + (count(*) OVER (PARTITION BY ms) - 1) / 2.0 AS rs,
            rank() OVER (ORDER BY mv) + (count(*) OVER (PARTITION BY mv) - 1) / 2.0 AS rv
  FROM s_means
), s_named AS (
  SELECT *, CASE WHEN rs = 3 THEN 'Stable Savers' WHEN rv = 3 THEN 'Volatile Earners'
                 ELSE 'High-Risk Spenders' END AS rn FROM s_ranked
), s_labels AS (
  SELECT cluster, customers, ms, mv, me,
    CASE WHEN (SELECT count(DISTINCT rn) FROM s_named) = 3 THEN rn
         ELSE ['Stable Savers', 'Volatile Earners', 'High-Risk Spenders'][cluster + 1] END AS segment
  FROM s_named
), segmented AS (
  SELECT c.*, l.segment FROM s_clustered c JOIN s_labels l USING (cluster)
)
"""
)

SEGMENT_ASSIGN_SQL = SEGMENT_CTE + "SELECT customer_id, cluster, distance, segment FROM segmented"

SEGMENT_LABELS_SQL = SEGMENT_CTE + "SELECT cluster, segment FROM s_labels"

CLUSTER_PROFILE_SQL = (
    SEGMENT_CTE
    + """
SELECT cluster, segment, customers, ms AS mean_savings_ratio, mv AS mean_income_volatility,
       me AS mean_expense_volatility
FROM s_labels
"""
)

_SUMMARY = """
SELECT segment, count(*) AS customers, avg(avg_monthly_income) AS mean_monthly_income,
       avg(savings_ratio) AS mean_savings_ratio, avg(CAST(loan_default AS DOUBLE)) AS default_rate
FROM segmented GROUP BY segment
"""

SEGMENT_SUMMARY_SQL = SEGMENT_CTE + _SUMMARY

FORMATTED_SEGMENT_REPORT_SQL = (
    SEGMENT_CTE
    + f"""
, summary AS ({_SUMMARY})
SELECT segment, customers, '$' || format('{{:,.0f}}', mean_monthly_income) AS avg_income,
       format('{{:,.1f}}', mean_savings_ratio * 100) || '%' AS avg_savings_ratio,
       format('{{:,.1f}}', default_rate * 100) || '%' AS default_rate
FROM summary
"""
)

CATEGORY_COUNTS_SQL = (
    SEGMENT_CTE
    + """
, counts AS (
  SELECT 'segment' AS attribute, segment AS value, count(*) AS customers FROM segmented
  WHERE segment IS NOT NULL GROUP BY segment
  UNION ALL
  SELECT 'employment_type', employment_type, count(*) FROM segmented
  WHERE employment_type IS NOT NULL GROUP BY employment_type
)
SELECT attribute, value, customers,
  CAST(row_number() OVER (PARTITION BY attribute ORDER BY customers DESC, value) AS INTEGER) AS rank
FROM counts
"""
)

FEATURE_STANDARDIZE_SQL = (
    CUSTOMER_FEATURES_CTE
    + ", st AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _FEATURES)
    + " FROM features)\nSELECT customer_id, "
    + ", ".join(
        f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in _FEATURES
    )
    + " FROM features, st"
)

_SPENDING_BODY = SPENDING_FEATURES_SQL.split("\n, agg AS (", 1)[1]

SEGMENT_LABELS_BY_SPEND_SQL = (
    SEGMENT_CTE
    + ", agg AS ("
    + _SPENDING_BODY.rsplit("SELECT a.customer_id", 1)[0]
    + """
, spending AS (
  SELECT customer_id, CASE WHEN total_income > 0 THEN monetary / total_income ELSE 1.0 END AS expense_ratio
  FROM agg WHERE frequency > 0
), means AS (
  SELECT a.cluster, avg(s.expense_ratio) AS mean_expense_ratio
  FROM spending s JOIN s_assign a USING (customer_id) GROUP BY a.cluster
)
SELECT cluster, mean_expense_ratio,
  ['Stable Savers', 'Volatile Earners', 'High-Risk Spenders'][
    CAST(row_number() OVER (ORDER BY mean_expense_ratio, cluster) AS INTEGER)] AS segment
FROM means
"""
)

PROXY_DEFAULT_LABEL_SQL = (
    SEGMENT_CTE
    + ", agg AS ("
    + _SPENDING_BODY.rsplit("SELECT a.customer_id", 1)[0]
    + """
, spending AS (
  SELECT a.customer_id, CASE WHEN total_income > 0 THEN monetary / total_income ELSE 1.0 END AS expense_ratio,
         b.loan_default
  FROM agg a LEFT JOIN borrowers b ON a.customer_id = b.customer_id WHERE frequency > 0
)
SELECT s.customer_id,
  CAST(CASE WHEN s.loan_default IS NOT NULL THEN s.loan_default
            WHEN coalesce(g.segment = 'High-Risk Spenders', false) OR s.expense_ratio > 0.85 THEN 1
            ELSE 0 END AS INTEGER) AS label,
  s.loan_default IS NULL AS is_proxy
FROM spending s LEFT JOIN segmented g USING (customer_id)
"""
)

_SCORECARD = """
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                              ORDER BY scored_at DESC, score_id DESC) AS rk
                 FROM risk_scores) WHERE rk = 1
), sc AS (
  SELECT g.customer_id, g.avg_monthly_income, g.income_volatility, g.savings_ratio, g.segment,
         l.default_probability,
         CAST(trunc((1.0 - l.default_probability) * 1000.0) AS INTEGER) AS credit_score
  FROM segmented g LEFT JOIN latest l USING (customer_id)
), scorecard AS (
  SELECT customer_id, avg_monthly_income, income_volatility, savings_ratio, segment, default_probability,
    CASE WHEN default_probability < 0.20 THEN 'Approve' WHEN default_probability < 0.50 THEN 'Review'
         ELSE 'Reject' END AS recommendation,
    credit_score,
    CASE WHEN floor(credit_score / 8.5) < 40 THEN 'High' WHEN floor(credit_score / 8.5) < 70 THEN 'Medium'
         WHEN credit_score IS NOT NULL THEN 'Low' END AS risk_band
  FROM sc
)
"""

CUSTOMER_SCORECARD_SQL = SEGMENT_CTE + _SCORECARD + "SELECT * FROM scorecard"

CUSTOMER_PROFILE_LOOKUP_SQL = (
    SEGMENT_CTE + _SCORECARD + "SELECT * FROM scorecard WHERE customer_id = 'C0000000000'"
)

FEATURE_HISTOGRAM_SQL = (
    CUSTOMER_FEATURES_CTE
    + """
, v AS (SELECT avg_monthly_income AS x FROM features WHERE avg_monthly_income IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
edges AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 50 AS lower, lo + i * (hi - lo) / 50 AS upper, hi = lo AS flat
  FROM range(1, 51) r(i) CROSS JOIN b WHERE lo IS NOT NULL
)
SELECT bin, lower, upper, count(x) AS count
FROM edges LEFT JOIN v ON CASE WHEN flat THEN bin = 1 ELSE x >= lower AND (x < upper OR bin = 50) END
GROUP BY bin, lower, upper
"""
)

_DIST = " + ".join(f"power(p.z{i} - q.z{i}, 2)" for i in range(8))

SEGMENT_SILHOUETTE_SQL = (
    SEGMENT_CTE
    + ", st AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _FEATURES)
    + " FROM features), zc AS (SELECT customer_id, "
    + ", ".join(
        f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z{i}" for i, c in enumerate(_FEATURES)
    )
    + f""" FROM features, st),
pts AS (SELECT zc.*, a.cluster FROM zc JOIN s_assign a USING (customer_id)),
d AS (
  SELECT p.customer_id, p.cluster AS own, q.cluster AS c, sum(sqrt({_DIST})) AS s, count(*) AS n
  FROM pts p JOIN pts q ON p.customer_id <> q.customer_id GROUP BY 1, 2, 3
), ab AS (
  SELECT customer_id, max(CASE WHEN c = own THEN s / n END) AS a, min(CASE WHEN c <> own THEN s / n END) AS b
  FROM d GROUP BY customer_id
), sc AS (
  SELECT pts.customer_id,
    CASE WHEN ab.a IS NULL THEN 0.0 WHEN ab.a = 0 AND ab.b = 0 THEN 0.0
         ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
  FROM pts LEFT JOIN ab USING (customer_id)
)
SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM pts) >= 2 THEN avg(s) END AS silhouette,
       count(*) AS customers
FROM sc
"""
)
