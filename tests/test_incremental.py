"""Batch merging, feature refresh, streaming restarts and CSV export."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import cashflow, evaluation, scores
from ledgerlens.plans import merge
from ledgerlens.sources import export, ledger, tables
from ledgerlens.streaming import ledger as stream_ledger_mod
from ledgerlens.streaming import scores as stream_scores
from ledgerlens.streaming import store
from tests.support import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark):
    return tables.ledger_rows(spark, data_dir("odd")).cache()


@pytest.fixture(scope="module")
def batched(spark, raw):
    """The feed with its daily load batches folded into about a dozen, in the same order."""
    return raw.withColumn("batch_id", F.floor(F.col("batch_id") / 60).cast("long")).cache()


@pytest.fixture(scope="module")
def split_feed(spark, raw):
    """The feed written as several files in load order, so streams see several micro-batches."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-feed-")
    raw.repartitionByRange(6, "loaded_at").sortWithinPartitions("loaded_at").write.parquet(f"{folder}/feed")
    return f"{folder}/feed"


def test_merging_stops_after_any_batch_and_goes_on(spark, batched):
    table = merge.LedgerTable(spark, tempfile.mkdtemp(prefix="ledgerlens-merge-"), compact_every=3)
    batches = merge.batch_ids(batched)
    done = []
    for upto in (1, 2, len(batches) // 2, len(batches)):
        assert merge.merge_batches(table, batched, batches[:upto]) == batches[len(done):upto]
        done = batches[:upto]
        assert table.steps() == done
        so_far = batched.where(F.col("batch_id") <= done[-1])
        assert _rows(table.current()) == _rows(ledger.current_ledger(so_far))
        assert _rows(table.rejects()) == _rows(ledger.ledger_rejects(so_far))
    assert merge.merge_batches(table, batched) == []
    assert table.snapshots.steps()


def test_each_batch_leaves_its_own_invalid_versions_in_quarantine(spark, batched):
    table = merge.LedgerTable(spark, tempfile.mkdtemp(prefix="ledgerlens-merge-"))
    merge.merge_batches(table, batched)
    batch = table.quarantine_log.steps()[0]
    stored = spark.read.parquet(*table.quarantine_log.data_folders([batch]))
    want = ledger.ledger_rejects(batched.where(F.col("batch_id") == batch))
    assert _rows(stored.select(*want.columns)) == _rows(want)


def test_refresh_equals_rebuild(spark, batched):
    borrowers = tables.borrowers(spark, data_dir("odd"))
    table = merge.LedgerTable(spark, tempfile.mkdtemp(prefix="ledgerlens-t-"), compact_every=4)
    features = merge.FeatureTable(spark, tempfile.mkdtemp(prefix="ledgerlens-f-"))
    batches = merge.batch_ids(batched)
    for cut in (len(batches) // 3, 2 * len(batches) // 3, len(batches)):
        merge.merge_batches(table, batched, batches[:cut])
        refreshed = merge.refresh_features(spark, table, borrowers, features)
        rebuilt = cashflow.customer_features(table.current(), borrowers)
        got = {r["customer_id"]: r for r in refreshed.collect()}
        want = {r["customer_id"]: r for r in rebuilt.collect()}
        assert set(got) == set(want)
        for key, row in want.items():
            for c in rebuilt.columns:
                a, b = got[key][c], row[c]
                assert a == b or a == pytest.approx(b, rel=1e-12), (key, c)


def test_refresh_takes_changed_attributes_of_untouched_customers(spark, batched):
    borrowers = tables.borrowers(spark, data_dir("odd"))
    table = merge.LedgerTable(spark, tempfile.mkdtemp(prefix="ledgerlens-t-"))
    features = merge.FeatureTable(spark, tempfile.mkdtemp(prefix="ledgerlens-f-"))
    batches = merge.batch_ids(batched)
    merge.merge_batches(table, batched, batches[:-1])
    merge.refresh_features(spark, table, borrowers, features)
    changed = borrowers.withColumn("loan_default", F.lit(1))
    for upto in (len(batches) - 1, len(batches)):
        merge.merge_batches(table, batched, batches[:upto])
        got = merge.refresh_features(spark, table, changed, features).select("customer_id", "loan_default")
        assert _rows(got) == _rows(cashflow.customer_features(table.current(), changed).select(*got.columns))


@pytest.mark.parametrize("stored", ["folder", "file"])
def test_stream_queries_read_tables_stored_either_way(spark, stored):
    root = data_dir("sf0.001")
    if stored == "folder":
        root = tempfile.mkdtemp(prefix="ledgerlens-parts-")
        for name in tables.SCHEMAS:
            tables.read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    assert _rows(jobs.ledger_stream_ingest(spark, root)) == _rows(jobs.ledger_ingest(spark, root))
    assert jobs.streaming_monthly_cash_flow(spark, root).count() == jobs.monthly_cash_flow(spark, root).count()
    assert jobs.streaming_score_decisions(spark, root).count() == jobs.credit_score_decision(spark, root).count()
    assert jobs.streaming_fairness_monitor(spark, root).count() == jobs.fairness_audit(spark, root).count()


def test_stream_ingest_survives_restart(spark, raw, split_feed):
    folder = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    stream_ledger_mod.stream_ledger(spark, split_feed, folder, max_files_per_trigger=2)
    # Running again from the same checkpoint finds nothing new and changes nothing.
    table = stream_ledger_mod.stream_ledger(spark, split_feed, folder, max_files_per_trigger=2)
    assert len(table.steps()) >= 3
    assert _rows(table.current()) == _rows(ledger.current_ledger(raw))


def test_stream_monthly_totals(spark, raw, split_feed):
    folder = tempfile.mkdtemp(prefix="ledgerlens-monthly-")
    got = stream_ledger_mod.stream_monthly_cash_flow(spark, split_feed, folder, max_files_per_trigger=1, compact_every=2)
    assert _rows(got) == _rows(cashflow.monthly_cash_flow(ledger.current_ledger(raw)))


def test_stream_score_decisions_and_monitor(spark):
    root = data_dir("odd")
    risk = tables.risk_scores(spark, root)
    folder = tempfile.mkdtemp(prefix="ledgerlens-scores-")
    feed = f"{folder}/feed"
    # Redeliver some scores in a later file to check they produce no second row.
    risk.repartitionByRange(3, "scored_at").write.parquet(feed)
    risk.limit(20).write.mode("append").parquet(feed)
    decided = stream_scores.stream_score_decisions(spark, feed, f"{folder}/out", max_files_per_trigger=1)
    assert decided.count() == risk.select("score_id").distinct().count()
    expected = scores.score_recommendation(risk).join(scores.credit_score_decision(risk).drop("customer_id"), "score_id")
    assert _rows(decided.select("score_id", "recommendation", "credit_score", "decision")) == _rows(
        expected.select("score_id", "recommendation", "credit_score", "decision")
    )
    borrowers = tables.borrowers(spark, root)
    monitor = stream_scores.stream_fairness_monitor(spark, feed, borrowers, f"{folder}/monitor", max_files_per_trigger=1)
    assert len(stream_scores.CommitLog(spark, f"{folder}/monitor/totals").steps()) >= 3
    # Running again from the same checkpoint finds nothing new and changes nothing.
    again = stream_scores.stream_fairness_monitor(spark, feed, borrowers, f"{folder}/monitor", max_files_per_trigger=1)
    assert _rows(again) == _rows(monitor)
    audit = evaluation.fairness_audit(evaluation.evaluation_set(risk, borrowers))
    alerts = {r["attribute"]: r["alert"] for r in evaluation.fairness_alert(audit).collect()}
    got = {(r["attribute"], r["value"]): r for r in monitor.collect()}
    want = {(r["attribute"], r["value"]): r for r in audit.collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key]["total_count"] == row["total_count"]
        assert got[key]["approval_rate"] == pytest.approx(row["approval_rate"])
        assert got[key]["actual_default_rate"] == pytest.approx(row["actual_default_rate"])
        assert got[key]["alert"] == alerts[key[0]]


def test_csv_round_trip_keeps_text_and_order(spark):
    # Made-up customer keys with commas, quotes and spaces.
    rows = [
        ("b, \"x\"", "T1", "2024-01-02", "1.50", "income"),
        (" a ", "T2", "2024-01-01", "2.00", "expense"),
        (" a ", "T0", "2024-01-01", "3.00", "expense"),
    ]
    from datetime import date
    from decimal import Decimal

    df = spark.createDataFrame(
        [(c, t, date.fromisoformat(d), Decimal(a), k) for c, t, d, a, k in rows],
        "customer_id string, txn_ref string, transaction_date date, transaction_amount decimal(18,2), transaction_type string",
    )
    folder = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-csv-"), "out")
    export.export_ledger_csv(df, folder)
    back = export.read_ledger_csv(spark, folder).collect()
    assert [r["customer_id"] for r in back] == [" a ", " a ", "b, \"x\""]
    assert [str(r["transaction_amount"]) for r in back] == ["3.00", "2.00", "1.50"]
    header = open(sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv"))[0]).readline()
    assert header.strip() == "customer_id,transaction_date,transaction_amount,transaction_type"


def test_stream_restart_picks_up_only_new_files(spark, raw):
    folder = tempfile.mkdtemp(prefix="ledgerlens-restart-")
    feed = f"{folder}/feed"
    ordered = raw.repartitionByRange(6, "loaded_at").sortWithinPartitions("loaded_at")
    cut = raw.approxQuantile("batch_id", [0.5], 0.0)[0]
    ordered.where(F.col("batch_id") <= cut).write.parquet(feed)
    first = stream_ledger_mod.stream_ledger(spark, feed, f"{folder}/sink", max_files_per_trigger=2)
    steps_before = len(first.steps())
    ordered.where(F.col("batch_id") > cut).write.mode("append").parquet(feed)
    table = stream_ledger_mod.stream_ledger(spark, feed, f"{folder}/sink", max_files_per_trigger=2)
    assert len(table.steps()) > steps_before
    assert _rows(table.current()) == _rows(ledger.current_ledger(raw))


def test_latest_scores_upsert_in_two_halves(spark):
    from ledgerlens.plans.scores import upsert_latest_scores

    risk = tables.risk_scores(spark, data_dir("odd"))
    cut = risk.approxQuantile("score_id", [0.5], 0.0)[0]
    first_half = tempfile.mkdtemp(prefix="ledgerlens-ls-") + "/a"
    upsert_latest_scores(spark, risk.where(F.col("score_id") <= cut), folder=first_half)
    merged = upsert_latest_scores(
        spark, risk.where(F.col("score_id") > cut), previous=first_half, folder=tempfile.mkdtemp(prefix="ledgerlens-ls-") + "/b"
    )
    # Merging scores that are already in the table changes nothing.
    again = upsert_latest_scores(spark, risk, previous=first_half, folder=tempfile.mkdtemp(prefix="ledgerlens-ls-") + "/c")
    assert _rows(merged) == _rows(scores.latest_scores(risk)) == _rows(again)


def test_newest_day_is_merged_into_the_table_before_it(spark):
    from ledgerlens.plans.scores import daily_latest_scores

    log = spark.sql(
        """select * from values
            ('a', 'v1', 1L, timestamp'2024-03-01 09:00:00', 0.1D),
            ('a', 'v1', 2L, timestamp'2024-03-02 00:00:00', null),
            ('b', 'v1', 3L, timestamp'2024-03-01 23:59:59', 0.3D),
            ('c', 'v1', 4L, null, 0.4D),
            ('c', 'v2', 5L, timestamp'2024-03-02 10:00:00', 0.5D)
        as t(customer_id, model_version, score_id, scored_at, default_probability)"""
    )
    for _ in range(2):
        folder = tempfile.mkdtemp(prefix="ledgerlens-ls-") + "/table"
        merged = daily_latest_scores(spark, log, folder)
        assert {r.score_id for r in spark.read.parquet(f"{folder}/before").collect()} == {1, 3, 4}
        assert {r.score_id for r in spark.read.parquet(f"{folder}/current").collect()} == {2, 3, 4, 5}
        assert _rows(merged) == _rows(scores.latest_scores(log))
    empty = daily_latest_scores(spark, log.limit(0), tempfile.mkdtemp(prefix="ledgerlens-ls-") + "/table")
    assert empty.count() == 0


def test_a_small_batch_changes_only_what_it_touches(spark):
    """Made-up versions: amounts move between months, go invalid and come back; late and repeated ones change nothing."""
    from datetime import datetime
    from decimal import Decimal

    from ledgerlens.sources.schemas import LEDGER_ROWS

    def feed(*rows):
        return spark.createDataFrame(
            [(c, ref, day, Decimal(n), kind, None, datetime(2024, 5, load), 1) for ref, c, day, n, kind, load in rows], LEDGER_ROWS
        )

    table = merge.LedgerTable(spark, tempfile.mkdtemp(prefix="ledgerlens-signed-"))
    batches = [
        feed(("1", "A", "2024-01-05", 10, "income", 1), ("2", "A", "2024-01-06", 5, "expense", 1), ("3", "B", "2024-02-01", 7, "income", 1)),
        feed(("1", "A", "2024-02-05", 12, "income", 3), ("3", "B", "2024-02-01", 7, "refund", 3), ("4", "C", "2024-03-01", 1, "income", 3)),
        feed(("1", "A", "2024-01-05", 99, "income", 2), ("2", "A", "2024-01-06", 5, "expense", 1), ("3", "D", "2024-02-01", 8, "income", 4)),
    ]
    for step, rows in enumerate(batches):
        table.merge(step, rows)
    signed = lambda after, upto: sorted((r.txn_ref, r.customer_id, int(r.transaction_amount), r.sign) for r in table.changes(after, upto).collect())
    assert signed(None, 0) == [("1", "A", 10, 1), ("2", "A", 5, 1), ("3", "B", 7, 1)]
    assert signed(0, 1) == [("1", "A", 10, -1), ("1", "A", 12, 1), ("3", "B", 7, -1), ("4", "C", 1, 1)]
    assert signed(1, 2) == [("3", "D", 8, 1)]
    assert signed(0, 2) == [("1", "A", 10, -1), ("1", "A", 12, 1), ("3", "B", 7, -1), ("3", "D", 8, 1), ("4", "C", 1, 1)]
    own = table.current_of(spark.createDataFrame([("A",), ("B",)], "customer_id string"))
    assert sorted((r.txn_ref, int(r.transaction_amount)) for r in own.collect()) == [("1", 12), ("2", 5)]


def test_many_batches_are_committed_by_one_marker(spark, raw):
    table = merge.LedgerTable(spark, tempfile.mkdtemp(prefix="ledgerlens-merge-"))
    merged = merge.merge_batches(table, raw)
    assert len(merged) > 100 and table.steps() == merged
    assert table.log.commits() == merged[-1:] and len(table.log.covering_folders(merged)) == 1
    half = merged[len(merged) // 2]
    versions = table.versions_through(half)
    assert versions.agg(F.max("batch_id")).first()[0] == half
    assert _rows(table.current()) == _rows(ledger.current_ledger(raw))


def test_a_marker_that_was_not_finished_commits_nothing(spark, batched):
    table = merge.LedgerTable(spark, tempfile.mkdtemp(prefix="ledgerlens-merge-"))
    # made up for the test: what a writer leaves that stops half-way
    store.fs_write_text(spark, f"{table.log.folder}/_groups/stopped", '{"folder": "somewhere", "steps": [0, 1')
    assert table.steps() == []
    assert merge.merge_batches(table, batched) == merge.batch_ids(batched)
    assert _rows(table.rejects()) == _rows(ledger.ledger_rejects(batched))


def test_a_refresh_takes_changes_from_stored_days_not_from_transactions(spark, batched, monkeypatch):
    borrowers = tables.borrowers(spark, data_dir("odd"))
    table = merge.LedgerTable(spark, tempfile.mkdtemp(prefix="ledgerlens-t-"))
    features = merge.FeatureTable(spark, tempfile.mkdtemp(prefix="ledgerlens-f-"))
    batches = merge.batch_ids(batched)
    merge.merge_batches(table, batched, batches[: len(batches) // 2])
    merge.refresh_features(spark, table, borrowers, features)
    merge.merge_batches(table, batched)
    rebuilt = cashflow.customer_features(table.current(), borrowers)
    for lookup in ("current", "current_of"):
        monkeypatch.setattr(table, lookup, lambda *_: pytest.fail("transactions were looked up again"))
    refreshed = merge.refresh_features(spark, table, borrowers, features)
    assert _rows(refreshed.select("customer_id", "recency", "frequency", "monetary")) == _rows(
        rebuilt.select("customer_id", "recency", "frequency", "monetary")
    )
