"""Customer features on the hand-worked edge-case ledger and against reference SQL."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import cashflow, cashflow_sql
from ledgerlens.workspace import PARTITION_SIZE, SPLIT_SIZE, small_partitions
from tests.support import assert_same, data_dir

# Made-up edge-case ledger: A has a month without income and two identical
# same-day expenses, B has no expenses and sets the latest date, C has no
# income, D overspends, E has zero income.
EDGE = [
    ("A", "2024-01-05", "600.00", "income"),
    ("A", "2024-01-20", "400.00", "income"),
    ("A", "2024-03-05", "3000.00", "income"),
    ("A", "2024-01-10", "100.00", "expense"),
    ("A", "2024-01-10", "100.00", "expense"),
    ("A", "2024-02-09", "400.00", "expense"),
    ("A", "2024-03-10", "600.00", "expense"),
    ("B", "2024-03-31", "500.00", "income"),
    ("C", "2024-02-01", "70.00", "expense"),
    ("D", "2024-02-15", "100.00", "income"),
    ("D", "2024-02-20", "150.00", "expense"),
    ("D", "2024-02-29", "250.00", "expense"),
    ("E", "2024-01-01", "0.00", "income"),
    ("E", "2024-03-20", "0.50", "expense"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        (c, f"R{i}", datetime.date.fromisoformat(d), Decimal(a), t, None, None, 0)
        for i, (c, d, a, t) in enumerate(EDGE)
    ]
    schema = (
        "customer_id string, txn_ref string, transaction_date date, transaction_amount decimal(18,2), "
        "transaction_type string, narration string, loaded_at timestamp, batch_id bigint"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def borrowers(spark):
    return spark.createDataFrame(
        [("A", "gig", "Male", "26-40", 0, None, None)],
        "customer_id string, employment_type string, gender string, age_group string, loan_default int, "
        "onboarded_on date, updated_at timestamp",
    )


def test_customer_features(edge, borrowers):
    got = {r["customer_id"]: r for r in cashflow.customer_features(edge, borrowers).collect()}
    assert set(got) == {"A", "B", "D", "E"}
    expected = {
        "A": (2000, 0.707107, 400, 0.5, 21, 4, 1200, 0.8),
        "B": (500, 0, 0, 0, 0, 0, 0, 1),
        "D": (100, 0, 400, 0, 31, 2, 400, -1),
        "E": (0, 0, 0.5, 0, 11, 1, 0.5, -0.5),
    }
    for key, values in expected.items():
        row = got[key]
        actual = [row[c] for c in cashflow.FEATURE_COLUMNS]
        assert actual == pytest.approx(list(values), abs=1e-6), key
    assert got["A"]["employment_type"] == "gig" and got["B"]["employment_type"] is None


def test_purchase_summary(edge):
    got = {r["customer_id"]: r for r in cashflow.purchase_summary(edge).collect()}
    assert set(got) == {"A", "C", "D", "E"}
    expected = {"A": (2, 60, 70, 500), "C": (0, 0, 48, 0), "D": (1, 9, 29, 250), "E": (0, 0, 0, 0)}
    for key, values in expected.items():
        row = got[key]
        assert [row["frequency"], row["recency"], row["T"], row["monetary_value"]] == pytest.approx(list(values))


def test_spending_features_and_heuristic(edge, borrowers):
    got = {r["customer_id"]: r for r in cashflow.spending_features(edge, borrowers).collect()}
    heuristic = {r["customer_id"]: r for r in cashflow.clv_heuristic(cashflow.expense_rfm(edge)).collect()}
    expected = {
        "A": (2093333.333333, 0.3, 5.25, 218.181818),
        "C": (0, 1, 59, 1.166667),
        "D": (0, 4, 15.5, 25),
        "E": (0, 1, 11, 0.041667),
    }
    assert set(got) == set(expected)
    for key, (variance, ratio, consistency, value) in expected.items():
        row = got[key]
        assert row["income_variance"] == pytest.approx(variance, abs=1e-5)
        assert row["expense_ratio"] == pytest.approx(ratio)
        assert row["transaction_consistency"] == pytest.approx(consistency)
        assert heuristic[key]["heuristic_clv"] == pytest.approx(value, abs=1e-6)
        assert heuristic[key]["retention"] is None


def test_monthly_absent_months_are_absent(edge):
    months = {(r["customer_id"], r["transaction_type"]): r["months"] for r in cashflow.cash_flow_stability(cashflow.monthly_cash_flow(edge)).collect()}
    assert months[("A", "income")] == 2 and months[("A", "expense")] == 3


@pytest.mark.parametrize(
    "name, sql",
    [
        ("ledger_enrich", cashflow_sql.LEDGER_ENRICH_SQL),
        ("monthly_cash_flow", cashflow_sql.MONTHLY_CASH_FLOW_SQL),
        ("cash_flow_stability", cashflow_sql.CASH_FLOW_STABILITY_SQL),
        ("expense_rfm", cashflow_sql.EXPENSE_RFM_SQL),
        ("customer_features", cashflow_sql.CUSTOMER_FEATURES_SQL),
        ("spending_features", cashflow_sql.SPENDING_FEATURES_SQL),
        ("purchase_summary", cashflow_sql.PURCHASE_SUMMARY_SQL),
        ("span_summary", cashflow_sql.SPAN_SUMMARY_SQL),
        ("clv_heuristic", cashflow_sql.CLV_HEURISTIC_SQL),
        ("portfolio_kpis", cashflow_sql.PORTFOLIO_KPIS_SQL),
        ("ledger_csv_export", cashflow_sql.LEDGER_CSV_EXPORT_SQL),
    ],
)
def test_matches_reference_sql(spark, name, sql):
    root = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, root), sql, root)


def test_feature_build_is_unique_and_partition_independent(spark, small_root):
    built = jobs.customer_feature_build(spark, small_root)
    assert built.count() == built.select("customer_id").distinct().count()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, jobs.customer_features(spark, small_root).collect()))
        first = sorted(map(tuple, built.select(*jobs.customer_features(spark, small_root).columns).collect()))
        # Floating-point sums may differ in the last bits with the summation order.
        for a, b in zip(again, first):
            assert all(x == y or (isinstance(x, float) and x == pytest.approx(y, rel=1e-12)) for x, y in zip(a, b))
        assert len(again) == len(first)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_distinct_customers_approx_within_two_percent(spark):
    root = data_dir("sf0.01")
    approx = {r["transaction_type"]: r for r in jobs.distinct_customers_approx(spark, root).collect()}
    current = jobs.current_ledger(spark, root)
    exact = {r["transaction_type"]: r["n"] for r in current.groupBy("transaction_type").agg(F.count_distinct("customer_id").alias("n")).collect()}
    exact["all"] = current.select("customer_id").distinct().count()
    for kind, n in exact.items():
        assert abs(approx[kind]["customers"] - n) <= 0.02 * n


def test_attribute_operators(spark, edge):
    from ledgerlens.operators import cashflow as cf

    # Made-up attributes: customer A changes employment type between rows.
    attrs = spark.createDataFrame(
        [("A", "gig", "Male", "26-40", 0, None, None), ("C", "salaried", None, None, 1, None, None)],
        "customer_id string, employment_type string, gender string, age_group string, loan_default int, "
        "onboarded_on date, updated_at timestamp",
    )
    enriched = cf.ledger_enrich(edge, attrs)
    changed = enriched.withColumn(
        "employment_type", F.when(F.col("transaction_date") > "2024-02-01", F.lit("salaried")).otherwise(F.col("employment_type"))
    )
    distinct = cf.customer_attributes(changed).where(F.col("customer_id") == "A").count()
    assert distinct == 2
    first = {r["customer_id"]: r for r in cf.first_attributes(changed).collect()}
    assert first["A"]["employment_type"] == "gig" and first["C"]["loan_default"] == 1


def test_csv_feed_validates_like_parquet(spark, tmp_path):
    from ledgerlens.sources import ledger, tables

    root = data_dir("odd")
    raw = tables.ledger_rows(spark, root)
    out = str(tmp_path / "feed")
    (
        raw.write.option("header", "true").option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(out)
    )
    again = tables.read_csv_table(spark, out, "ledger_rows")
    assert sorted(map(tuple, ledger.current_ledger(again).collect())) == sorted(
        map(tuple, ledger.current_ledger(raw).collect())
    )


def test_customer_totals_are_grouped_in_small_partitions(spark, monkeypatch):
    seen = []

    def stored(session, df):
        seen.append(session.conf.get(PARTITION_SIZE))
        return df

    monkeypatch.setattr(jobs, "checkpointed", stored)
    jobs.customer_totals(spark, data_dir("sf0.001"))
    assert spark.conf.get(PARTITION_SIZE, None) is None
    spark.conf.set(PARTITION_SIZE, "5m")
    try:
        jobs.customer_totals(spark, data_dir("sf0.001"))
        assert spark.conf.get(PARTITION_SIZE) == "5m"
    finally:
        spark.conf.unset(PARTITION_SIZE)
    assert seen == ["16m", "5m"]


def test_small_partitions_also_bound_what_a_task_reads_of_a_file(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(100).coalesce(1).write.parquet(path)
    with small_partitions(spark, split="100b"):
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    assert spark.conf.get(SPLIT_SIZE, None) is None
