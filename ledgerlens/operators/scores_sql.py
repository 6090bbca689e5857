"""Reference SQL (DuckDB dialect) for score decisions and evaluation, used by the tests."""

LATEST_SCORES_SQL = """
SELECT customer_id, model_version, score_id, scored_at, default_probability
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, model_version
                                   ORDER BY scored_at DESC, score_id DESC) AS rk
      FROM risk_scores) WHERE rk = 1
"""

SCORE_RECOMMENDATION_SQL = """
SELECT score_id, customer_id, default_probability,
  CASE WHEN default_probability < 0.20 THEN 'Approve'
       WHEN default_probability < 0.50 THEN 'Review' ELSE 'Reject' END AS recommendation
FROM risk_scores
"""

_SCORE = "CAST(trunc((1.0 - default_probability) * 1000.0) AS INTEGER)"

CREDIT_SCORE_DECISION_SQL = f"""
SELECT score_id, customer_id, {_SCORE} AS credit_score,
  CASE WHEN {_SCORE} >= 700 THEN 'Approve' WHEN {_SCORE} >= 550 THEN 'Review' ELSE 'Reject' END AS decision
FROM risk_scores
"""

RISK_GAUGE_SQL = f"""
WITH s AS (SELECT score_id, {_SCORE} AS credit_score FROM risk_scores),
g AS (SELECT *, CAST(floor(credit_score / 8.5) AS INTEGER) AS gauge FROM s)
SELECT score_id, credit_score, gauge,
  CASE WHEN gauge < 40 THEN 'High' WHEN gauge < 70 THEN 'Medium' WHEN gauge IS NOT NULL THEN 'Low' END AS risk_band
FROM g
"""

TOP_BY_CREDIT_SCORE_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                              ORDER BY scored_at DESC, score_id DESC) AS rk
                 FROM risk_scores) WHERE rk = 1
), scored AS (
  SELECT customer_id, {_SCORE} AS credit_score, scored_at FROM latest
  WHERE default_probability IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY credit_score DESC, customer_id) AS INTEGER) AS rank,
       customer_id, credit_score, scored_at
FROM scored ORDER BY credit_score DESC, customer_id LIMIT 5
"""

EVALUATION_SET_CTE = """
WITH ev_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                              ORDER BY scored_at DESC, score_id DESC) AS rk
                 FROM risk_scores WHERE model_version = 'gbt-2024.09') WHERE rk = 1
), ev AS (
  SELECT l.customer_id, l.default_probability AS p, b.loan_default AS y,
         b.gender, b.employment_type, b.age_group
  FROM ev_latest l JOIN borrowers b ON l.customer_id = b.customer_id
  WHERE l.default_probability IS NOT NULL AND b.loan_default IS NOT NULL
)
"""

ROC_AUC_SQL = (
    EVALUATION_SET_CTE
    + """
, pairs AS (
  SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS num
  FROM ev a JOIN ev b ON a.y = 1 AND b.y = 0
), counts AS (
  SELECT count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives FROM ev
)
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN num / (positives * negatives) END AS roc_auc,
       positives, negatives
FROM counts, pairs
"""
)

ROC_CURVE_SQL = (
    EVALUATION_SET_CTE
    + """
, counts AS (
  SELECT count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM ev
), t AS (SELECT DISTINCT p AS threshold FROM ev)
SELECT threshold,
  (SELECT count(*) FROM ev WHERE y = 0 AND p >= threshold) / neg AS fpr,
  (SELECT count(*) FROM ev WHERE y = 1 AND p >= threshold) / pos AS tpr
FROM t, counts WHERE pos > 0 AND neg > 0
"""
)

_CELLS = """
, cells AS (
  SELECT count(*) FILTER (WHERE y = 0 AND p <= 0.5) AS tn, count(*) FILTER (WHERE y = 0 AND p > 0.5) AS fp,
         count(*) FILTER (WHERE y = 1 AND p <= 0.5) AS fn, count(*) FILTER (WHERE y = 1 AND p > 0.5) AS tp
  FROM ev
)
"""

CONFUSION_MATRIX_SQL = (
    EVALUATION_SET_CTE
    + _CELLS
    + """
SELECT actual, predicted,
  CASE WHEN actual = 1 THEN 'Default' ELSE 'Paid' END AS actual_label,
  CASE WHEN predicted = 1 THEN 'Default' ELSE 'Paid' END AS predicted_label, count
FROM (SELECT 0 AS actual, 0 AS predicted, tn AS count FROM cells
      UNION ALL SELECT 0, 1, fp FROM cells UNION ALL SELECT 1, 0, fn FROM cells
      UNION ALL SELECT 1, 1, tp FROM cells)
"""
)

CLASSIFICATION_REPORT_SQL = (
    EVALUATION_SET_CTE
    + _CELLS
    + """
, m AS (
  SELECT *,
    coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
    coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
    tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n
  FROM cells
), f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0,
            coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1 FROM m
)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', coalesce((tn + tp) / nullif(n, 0), 0.0), coalesce((tn + tp) / nullif(n, 0), 0.0),
                 coalesce((tn + tp) / nullif(n, 0), 0.0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0.0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0.0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0.0), n FROM f
"""
)

BINARY_METRICS_SQL = (
    EVALUATION_SET_CTE
    + _CELLS
    + """
, m AS (
  SELECT coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0.0) AS accuracy,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
         coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
  FROM cells
)
SELECT accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1
FROM m
"""
)

FAIRNESS_AUDIT_SQL = (
    EVALUATION_SET_CTE
    + """
, long AS (
  SELECT 'gender' AS attribute, gender AS value, p, y FROM ev
  UNION ALL SELECT 'employment_type', employment_type, p, y FROM ev
  UNION ALL SELECT 'age_group', age_group, p, y FROM ev
)
SELECT attribute, value, count(*) AS total_count,
       avg(CASE WHEN p <= 0.5 THEN 1.0 ELSE 0.0 END) AS approval_rate,
       avg(CAST(y AS DOUBLE)) AS actual_default_rate
FROM long WHERE value IS NOT NULL GROUP BY attribute, value
"""
)

FAIRNESS_ALERT_SQL = (
    FAIRNESS_AUDIT_SQL.rsplit("SELECT attribute, value, count(*)", 1)[0]
    + """
, audit AS (
  SELECT attribute, value, avg(CASE WHEN p <= 0.5 THEN 1.0 ELSE 0.0 END) AS approval_rate
  FROM long WHERE value IS NOT NULL GROUP BY attribute, value
)
SELECT attribute, max(approval_rate) AS max_rate, min(approval_rate) AS min_rate,
       round(max(approval_rate) - min(approval_rate), 12) AS gap,
       round(max(approval_rate) - min(approval_rate), 12) > 0.10 AS alert
FROM audit GROUP BY attribute
"""
)

STREAMING_FAIRNESS_MONITOR_SQL = (
    FAIRNESS_AUDIT_SQL.rsplit("SELECT attribute, value, count(*)", 1)[0]
    + """
, audit AS (
  SELECT attribute, value, count(*) AS total_count,
         avg(CASE WHEN p <= 0.5 THEN 1.0 ELSE 0.0 END) AS approval_rate,
         avg(CAST(y AS DOUBLE)) AS actual_default_rate
  FROM long WHERE value IS NOT NULL GROUP BY attribute, value
), alerts AS (
  SELECT attribute, round(max(approval_rate) - min(approval_rate), 12) > 0.10 AS alert
  FROM audit GROUP BY attribute
)
SELECT a.*, l.alert FROM audit a JOIN alerts l USING (attribute)
"""
)

STREAMING_SCORE_DECISIONS_SQL = f"""
SELECT score_id, customer_id, scored_at, default_probability,
  CASE WHEN default_probability < 0.20 THEN 'Approve'
       WHEN default_probability < 0.50 THEN 'Review' ELSE 'Reject' END AS recommendation,
  {_SCORE} AS credit_score,
  CASE WHEN {_SCORE} >= 700 THEN 'Approve' WHEN {_SCORE} >= 550 THEN 'Review' ELSE 'Reject' END AS decision
FROM risk_scores
"""
