"""Reference SQL (DuckDB dialect) for the cash-flow queries, used by the tests."""

from ledgerlens.sources.ledger_sql import CURRENT_LEDGER_CTE

_AS_OF = "(SELECT max(transaction_date) FROM current_ledger)"
_END = "(SELECT max(transaction_date) FROM current_ledger WHERE transaction_type = 'expense')"

LEDGER_ENRICH_SQL = (
    CURRENT_LEDGER_CTE
    + """
SELECT l.txn_ref, l.customer_id, l.transaction_date, l.transaction_amount, l.transaction_type,
       b.employment_type, b.gender, b.age_group, b.loan_default
FROM current_ledger l LEFT JOIN borrowers b ON l.customer_id = b.customer_id
"""
)

MONTHLY_CASH_FLOW_SQL = (
    CURRENT_LEDGER_CTE
    + """
SELECT customer_id, last_day(transaction_date) AS month_end, transaction_type,
       CAST(sum(transaction_amount) AS DECIMAL(28, 2)) AS total, count(*) AS tx_count
FROM current_ledger GROUP BY ALL
"""
)

CASH_FLOW_STABILITY_SQL = (
    CURRENT_LEDGER_CTE
    + """
, monthly AS (
  SELECT customer_id, last_day(transaction_date) AS month_end, transaction_type,
         CAST(sum(transaction_amount) AS DOUBLE) AS total
  FROM current_ledger GROUP BY ALL
), stats AS (
  SELECT customer_id, transaction_type, count(*) AS months, avg(total) AS avg_monthly,
         stddev_samp(total) AS sd
  FROM monthly GROUP BY ALL
)
SELECT customer_id, transaction_type, months, avg_monthly,
       CASE WHEN months > 1 AND avg_monthly <> 0 THEN sd / avg_monthly ELSE 0.0 END AS volatility
FROM stats
"""
)

EXPENSE_RFM_SQL = (
    CURRENT_LEDGER_CTE
    + f"""
SELECT customer_id, CAST(date_diff('day', max(transaction_date), {_AS_OF}) AS INTEGER) AS recency,
       count(*) AS frequency, CAST(sum(transaction_amount) AS DECIMAL(28, 2)) AS monetary
FROM current_ledger WHERE transaction_type = 'expense' GROUP BY customer_id
"""
)

CUSTOMER_FEATURES_CTE = (
    CURRENT_LEDGER_CTE
    + f"""
, f_monthly AS (
  SELECT customer_id, transaction_type, CAST(sum(transaction_amount) AS DOUBLE) AS total
  FROM current_ledger GROUP BY customer_id, last_day(transaction_date), transaction_type
), f_inc AS (
  SELECT customer_id, avg(total) AS m, stddev_samp(total) AS sd, count(*) AS n
  FROM f_monthly WHERE transaction_type = 'income' GROUP BY customer_id
), f_exp AS (
  SELECT customer_id, avg(total) AS m, stddev_samp(total) AS sd, count(*) AS n
  FROM f_monthly WHERE transaction_type = 'expense' GROUP BY customer_id
), f_rfm AS (
  SELECT customer_id, CAST(date_diff('day', max(transaction_date), {_AS_OF}) AS INTEGER) AS recency,
         count(*) AS frequency, CAST(sum(transaction_amount) AS DOUBLE) AS monetary
  FROM current_ledger WHERE transaction_type = 'expense' GROUP BY customer_id
), f_joined AS (
  SELECT f_inc.customer_id, f_inc.m AS avg_monthly_income,
    CASE WHEN f_inc.n > 1 AND f_inc.m <> 0 THEN f_inc.sd / f_inc.m ELSE 0.0 END AS income_volatility,
    coalesce(f_exp.m, 0.0) AS avg_monthly_expense,
    CASE WHEN f_exp.n > 1 AND f_exp.m <> 0 THEN f_exp.sd / f_exp.m ELSE 0.0 END AS expense_volatility,
    coalesce(f_rfm.recency, 0) AS recency, coalesce(f_rfm.frequency, 0) AS frequency,
    coalesce(f_rfm.monetary, 0.0) AS monetary
  FROM f_inc LEFT JOIN f_exp USING (customer_id) LEFT JOIN f_rfm USING (customer_id)
), features AS (
  SELECT j.*,
    greatest(-1.0, least(1.0, (avg_monthly_income - avg_monthly_expense)
      / CASE WHEN avg_monthly_income = 0 THEN 1.0 ELSE avg_monthly_income END)) AS savings_ratio,
    b.employment_type, b.gender, b.age_group, b.loan_default
  FROM f_joined j LEFT JOIN borrowers b ON j.customer_id = b.customer_id
)
"""
)

CUSTOMER_FEATURES_SQL = CUSTOMER_FEATURES_CTE + "SELECT * FROM features"

SPENDING_FEATURES_SQL = (
    CURRENT_LEDGER_CTE
    + f"""
, agg AS (
  SELECT customer_id,
    CAST(date_diff('day', max(transaction_date) FILTER (WHERE transaction_type = 'expense'), {_AS_OF}) AS INTEGER) AS recency,
    count(*) FILTER (WHERE transaction_type = 'expense') AS frequency,
    CAST(sum(transaction_amount) FILTER (WHERE transaction_type = 'expense') AS DOUBLE) AS monetary,
    coalesce(CAST(sum(transaction_amount) FILTER (WHERE transaction_type = 'income') AS DOUBLE), 0.0) AS total_income,
    var_samp(CAST(transaction_amount AS DOUBLE)) FILTER (WHERE transaction_type = 'income') AS iv,
    count(*) FILTER (WHERE transaction_type = 'income') AS income_freq
  FROM current_ledger GROUP BY customer_id
)
SELECT a.customer_id, recency, frequency, monetary, total_income,
  CASE WHEN income_freq > 1 THEN iv ELSE 0.0 END AS income_variance, income_freq,
  CASE WHEN total_income > 0 THEN monetary / total_income ELSE 1.0 END AS expense_ratio,
  recency / frequency AS transaction_consistency,
  b.employment_type, b.loan_default
FROM agg a LEFT JOIN borrowers b ON a.customer_id = b.customer_id
WHERE frequency > 0
"""
)

PURCHASE_SUMMARY_SQL = (
    CURRENT_LEDGER_CTE
    + f"""
, days AS (
  SELECT customer_id, transaction_date AS d, sum(transaction_amount) AS t
  FROM current_ledger WHERE transaction_type = 'expense' GROUP BY ALL
), per AS (
  SELECT customer_id, min(d) AS first_d, max(d) AS last_d, count(*) AS n, sum(t) AS s,
         arg_min(t, d) AS first_t
  FROM days GROUP BY customer_id
)
SELECT customer_id, CAST(n - 1 AS DOUBLE) AS frequency,
  CAST(date_diff('day', first_d, last_d) AS DOUBLE) AS recency,
  CAST(date_diff('day', first_d, {_END}) AS DOUBLE) AS T,
  CASE WHEN n > 1 THEN CAST(s - first_t AS DOUBLE) / (n - 1) ELSE 0.0 END AS monetary_value
FROM per
"""
)

SPAN_SUMMARY_SQL = (
    CURRENT_LEDGER_CTE
    + f"""
SELECT customer_id,
  date_diff('day', min(transaction_date), max(transaction_date)) / 30.0 AS frequency,
  CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS DOUBLE) AS recency,
  CAST(date_diff('day', min(transaction_date), {_END}) AS DOUBLE) AS T,
  avg(CAST(transaction_amount AS DOUBLE)) AS monetary_value
FROM current_ledger WHERE transaction_type = 'expense' GROUP BY customer_id
"""
)

CLV_HEURISTIC_SQL = (
    CURRENT_LEDGER_CTE
    + f"""
, rfm AS (
  SELECT customer_id, date_diff('day', max(transaction_date), {_AS_OF}) AS recency,
         count(*) AS frequency, CAST(sum(transaction_amount) AS DOUBLE) AS monetary
  FROM current_ledger WHERE transaction_type = 'expense' GROUP BY customer_id
)
SELECT customer_id, frequency * monetary / (recency + 1) AS heuristic_clv,
       CAST(NULL AS DOUBLE) AS retention
FROM rfm
"""
)

PORTFOLIO_KPIS_SQL = (
    CUSTOMER_FEATURES_CTE
    + """
SELECT count(*) AS customers, avg(savings_ratio) AS mean_savings_ratio,
       avg(CAST(loan_default AS DOUBLE)) AS default_rate, count(loan_default) AS labelled
FROM features
"""
)

LEDGER_CSV_EXPORT_SQL = (
    CURRENT_LEDGER_CTE
    + "SELECT customer_id, transaction_date, transaction_amount, transaction_type FROM current_ledger"
)
