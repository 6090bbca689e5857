"""Reference SQL (DuckDB dialect) for the ledger queries, used by the tests.

Each constant is a complete query over the raw tables registered as views
under their own names.  ``CURRENT_LEDGER_CTE`` is the shared prefix that
versions and validates the feed; query constants append their own SELECT.
"""

CURRENT_LEDGER_CTE = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_ref ORDER BY loaded_at DESC) AS version_rank
  FROM ledger_rows
), winners AS (
  SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1
), dated AS (
  SELECT *,
    CASE WHEN length(transaction_date) = 10
          AND strftime(try_strptime(transaction_date, '%Y-%m-%d'), '%Y-%m-%d') = transaction_date
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS txn_date
  FROM winners
), classified AS (
  SELECT *,
    CASE WHEN txn_date IS NULL THEN 'date'
         WHEN transaction_amount IS NULL OR transaction_amount < 0 THEN 'amount'
         WHEN transaction_type IS NULL OR transaction_type NOT IN ('income', 'expense') THEN 'type'
    END AS reason
  FROM dated
), current_ledger AS (
  SELECT customer_id, txn_ref, txn_date AS transaction_date, transaction_amount,
         transaction_type, narration, loaded_at, batch_id
  FROM classified WHERE reason IS NULL
)
"""

CURRENT_LEDGER_SQL = CURRENT_LEDGER_CTE + "SELECT * FROM current_ledger"

LEDGER_REJECTS_SQL = (
    CURRENT_LEDGER_CTE
    + """
SELECT txn_ref, customer_id, loaded_at, reason, transaction_date AS raw_date,
       transaction_amount, transaction_type
FROM classified WHERE reason IS NOT NULL
"""
)

LEDGER_COUNTS_SQL = (
    CURRENT_LEDGER_CTE
    + """
SELECT (SELECT count(*) FROM ledger_rows) AS raw_rows,
       (SELECT count(*) FROM current_ledger) AS transactions,
       (SELECT count(DISTINCT customer_id) FROM current_ledger) AS customers,
       (SELECT count(*) FROM classified WHERE reason IS NOT NULL) AS rejected
"""
)

LEDGER_QUALITY_SUMMARY_SQL = """
WITH versions AS (
  SELECT txn_ref, loaded_at, count(*) AS copies,
         max(transaction_date) AS transaction_date,
         max(transaction_amount) AS transaction_amount,
         max(transaction_type) AS transaction_type
  FROM ledger_rows GROUP BY txn_ref, loaded_at
), tagged AS (
  SELECT *,
    loaded_at < max(loaded_at) OVER (PARTITION BY txn_ref) AS superseded,
    CASE WHEN length(transaction_date) = 10
          AND strftime(try_strptime(transaction_date, '%Y-%m-%d'), '%Y-%m-%d') = transaction_date
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS txn_date
  FROM versions
), outcomes AS (
  SELECT *,
    CASE WHEN txn_date IS NULL THEN 'rejected_date'
         WHEN transaction_amount IS NULL OR transaction_amount < 0 THEN 'rejected_amount'
         WHEN transaction_type IS NULL OR transaction_type NOT IN ('income', 'expense') THEN 'rejected_type'
         ELSE 'current' END AS head,
    coalesce(loaded_at > CAST(txn_date + INTERVAL 30 DAY AS TIMESTAMPTZ), false) AS late
  FROM tagged
), parts AS (
  SELECT 'superseded' AS outcome, copies AS n, late FROM outcomes WHERE superseded
  UNION ALL SELECT head, 1, late FROM outcomes WHERE NOT superseded
  UNION ALL SELECT 'repeat', copies - 1, late FROM outcomes WHERE NOT superseded AND copies > 1
)
SELECT outcome, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN late THEN n ELSE 0 END) AS BIGINT) AS late_rows
FROM parts GROUP BY outcome
"""

LEDGER_LATE_ARRIVALS_SQL = """
WITH dated AS (
  SELECT batch_id, loaded_at,
    CASE WHEN length(transaction_date) = 10
          AND strftime(try_strptime(transaction_date, '%Y-%m-%d'), '%Y-%m-%d') = transaction_date
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS d
  FROM ledger_rows
)
SELECT batch_id, min(CAST(loaded_at AS DATE)) AS load_day, count(*) AS rows,
  count(*) FILTER (WHERE loaded_at > CAST(d + INTERVAL 30 DAY AS TIMESTAMPTZ)) AS late_rows,
  count(*) FILTER (WHERE loaded_at > CAST(d + INTERVAL 30 DAY AS TIMESTAMPTZ)) / count(*) AS late_share,
  CAST(max(date_diff('day', d, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days
FROM dated GROUP BY batch_id
"""
