"""Ledger versioning, validation, quarantine and accounting."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.sources import ledger, ledger_sql, schemas
from tests.support import assert_same


def _ts(day, hour=0):
    return datetime.datetime(2024, 3, day, hour)


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up feed rows covering each validity rule, versions and exact repeats.
    rows = [
        ("C1", "T1", "2024-02-29", Decimal("10.00"), "expense", None, _ts(1), 1),
        ("C1", "T1", "2024-02-29", Decimal("10.00"), "expense", None, _ts(1), 1),
        ("C1", "T2", "2024-02-30", Decimal("5.00"), "expense", None, _ts(1), 1),
        ("C1", "T3", " 2024-01-01", Decimal("5.00"), "income", None, _ts(1), 1),
        ("C1", "T4", "2024-01-01 14:05:00", Decimal("5.00"), "income", None, _ts(1), 1),
        ("C1", "T5", "01/02/2024", Decimal("5.00"), "income", None, _ts(1), 1),
        ("C2", "T6", "2024-01-05", None, "income", None, _ts(1), 1),
        ("C2", "T7", "2024-01-05", Decimal("-1.00"), "income", None, _ts(1), 1),
        ("C2", "T8", "2024-01-05", Decimal("0.00"), "Income", None, _ts(1), 1),
        ("C2", "T9", "2024-01-05", Decimal("3.00"), "expense ", None, _ts(1), 1),
        ("C2", "T10", "2024-01-05", Decimal("3.00"), None, None, _ts(1), 1),
        ("C2", "T11", None, Decimal("3.00"), "income", None, _ts(1), 1),
        ("C3", "T12", "2024-01-05", Decimal("7.00"), "income", None, _ts(1), 1),
        ("C3", "T12", "2024-01-06", Decimal("8.00"), "income", "[AMENDED]", _ts(2), 2),
        ("C3", "T13", "2024-01-05", Decimal("7.00"), "income", None, _ts(1), 1),
        ("C3", "T13", "2024-01-05", Decimal("-7.00"), "income", "[AMENDED]", _ts(3), 3),
        ("c3 ", "T14", "2024-01-07", Decimal("1.00"), "expense", None, _ts(1), 1),
    ]
    return spark.createDataFrame(rows, schemas.LEDGER_ROWS)


def test_current_ledger_keeps_valid_winners(feed):
    current = {r["txn_ref"]: r for r in ledger.current_ledger(feed).collect()}
    assert set(current) == {"T1", "T12", "T14"}
    assert current["T12"]["transaction_amount"] == Decimal("8.00")
    assert current["T12"]["transaction_date"] == datetime.date(2024, 1, 6)
    assert current["T14"]["customer_id"] == "c3 "


def test_rejects_give_first_failed_check(feed):
    reasons = {r["txn_ref"]: r["reason"] for r in ledger.ledger_rejects(feed).collect()}
    assert reasons == {
        "T2": "date", "T3": "date", "T4": "date", "T5": "date", "T11": "date",
        "T6": "amount", "T7": "amount", "T13": "amount",
        "T8": "type", "T9": "type", "T10": "type",
    }


def test_every_reference_lands_in_exactly_one_table(feed):
    current = {r[0] for r in ledger.current_ledger(feed).select("txn_ref").collect()}
    rejected = {r[0] for r in ledger.ledger_rejects(feed).select("txn_ref").collect()}
    refs = {r[0] for r in feed.select("txn_ref").distinct().collect()}
    assert current.isdisjoint(rejected) and current | rejected == refs


def test_quality_summary_accounts_for_every_row(feed):
    summary = {r["outcome"]: r["rows"] for r in ledger.ledger_quality_summary(feed).collect()}
    assert summary["repeat"] == 1
    assert summary["superseded"] == 2
    assert sum(summary.values()) == feed.count()


def test_counts(feed):
    row = ledger.ledger_counts(feed).first()
    assert (row["raw_rows"], row["transactions"], row["customers"], row["rejected"]) == (17, 3, 3, 11)


@pytest.mark.parametrize(
    "name, sql",
    [
        ("full_current_ledger", ledger_sql.CURRENT_LEDGER_SQL),
        ("ledger_rejects", ledger_sql.LEDGER_REJECTS_SQL),
        ("ledger_counts", ledger_sql.LEDGER_COUNTS_SQL),
        ("ledger_quality_summary", ledger_sql.LEDGER_QUALITY_SUMMARY_SQL),
        ("ledger_late_arrivals", ledger_sql.LEDGER_LATE_ARRIVALS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, name, sql, folder):
    from tests.support import data_dir

    root = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, root), sql, root)


def test_hot_reference_copies_collapse_before_the_shuffle(spark):
    # Made-up feed in which one reference is redelivered for a third of all rows.
    hot = [("C9", "HOT", "2024-01-02", Decimal("4.00"), "expense", None, _ts(1), 1)] * 300
    rest = [(f"C{i % 7}", f"R{i}", "2024-01-03", Decimal("1.00"), "income", None, _ts(2), 2) for i in range(600)]
    feed = spark.createDataFrame(hot + rest, schemas.LEDGER_ROWS).repartition(4)
    summary = {r["outcome"]: r["rows"] for r in ledger.ledger_quality_summary(feed).collect()}
    assert summary == {"current": 601, "repeat": 299}
    counts = ledger.ledger_counts(feed).first()
    assert (counts["raw_rows"], counts["transactions"]) == (900, 601)
    for df in (ledger.ledger_quality_summary(feed), ledger.ledger_counts(feed)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_count" in plan
    plan = ledger.current_ledger(feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("WindowGroupLimit") != plan.rindex("WindowGroupLimit")


def test_features_aggregate_partially_before_shuffling(spark, small_root):
    from ledgerlens.operators import cashflow
    from ledgerlens.sources import tables

    df = cashflow.customer_features(
        ledger.current_ledger(tables.ledger_rows(spark, small_root), ledger.ANALYTIC_COLUMNS),
        tables.borrowers(spark, small_root),
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "BatchEvalPython" not in plan


def test_only_whole_calendar_dates_are_parsed(spark):
    good = ["2024-02-29", "0000-01-01", "9999-12-31"]
    bad = ["2023-02-29", "2023-2-01", "2023-01-01\n", " 2023-01-01", "2023-01-1 ", "+023-01-01", "2023/01/01", "12023-01-1", "", None]
    days = spark.createDataFrame([(d,) for d in good + bad], "raw string").select("raw", ledger.parsed_date(F.col("raw")).cast("string").alias("day"))
    assert {r.raw: r.day for r in days.collect()} == {d: d for d in good} | dict.fromkeys(bad)
