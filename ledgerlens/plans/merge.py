"""A persisted current ledger maintained batch by batch, and features refreshed from it.

``LedgerTable`` keeps every merged step's latest versions in a commit-logged
folder (see ``ledgerlens.streaming.store``).  The current ledger and the
quarantine are the winners over all committed steps, validated on read, so
a version replaces a stored one exactly when its ``loaded_at`` is greater,
exact repeats change nothing, and a newer invalid version removes the
transaction.  Repeating or restarting a step leaves the table unchanged.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cashflow import ATTRIBUTE_COLUMNS, DAY_SUMS, added_days, customer_features_of, signed_days, totals_of_days
from ledgerlens.sources.ledger import ANALYTIC_COLUMNS, classify_versions, latest_versions, to_current, to_rejects
from ledgerlens.sources.schemas import LEDGER_ROWS
from ledgerlens.streaming.store import CommitLog, Compacted, fs_list_names, fs_read_text
from ledgerlens.workspace import new_run_dir, small_partitions

DAYS_SCHEMA = "customer_id string, transaction_date date, " + ", ".join(f"{c} {kind}" for c, kind in DAY_SUMS.items())


class LedgerTable:
    """Now and then the winners are written as a snapshot (see ``maybe_compact``);
    reads use the newest snapshot plus later steps."""

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 32):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.compact_every = compact_every
        self.log = CommitLog(spark, f"{self.folder}/versions")
        self.quarantine_log = CommitLog(spark, f"{self.folder}/quarantine")
        self.snapshots = CommitLog(spark, f"{self.folder}/snapshots")

    def merge(self, step: int, rows: DataFrame) -> bool:
        """Merge raw feed rows as one step; False when the step was already merged.

        The rows are read and versioned once; the quarantine comes from what
        was written.
        """
        if self.log.committed(step):
            return False
        written = self.log.stage(step, latest_versions(rows).select(*LEDGER_ROWS.fieldNames()))
        self.quarantine_log.commit(step, to_rejects(classify_versions(self._read([written]))))
        merged = self.log.adopt(step, written)
        self.maybe_compact()
        return merged

    def changes(self, after: int | None, upto: int) -> DataFrame:
        """Signed changes that the steps after ``after``, up to ``upto``, made to the current ledger.

        A valid new version has sign 1, the valid one it replaces -1.  Only
        references that these steps touch are looked up among the older
        versions and compared; the rest of the table is scanned, not shuffled,
        as long as the touched references fit a broadcast.
        """
        steps = [s for s in self.steps() if (after is None or s > after) and s <= upto]
        new = latest_versions(self.versions(steps), ANALYTIC_COLUMNS)
        if after is None:
            return to_current(classify_versions(new)).withColumn("sign", F.lit(1))
        touched = self.versions_through(after).join(new.select("txn_ref"), "txn_ref", "left_semi")
        old = latest_versions(touched, ANALYTIC_COLUMNS)
        whole = F.struct(*ANALYTIC_COLUMNS)
        both = new.select("txn_ref", whole.alias("new")).join(old.select("txn_ref", whole.alias("old")), "txn_ref", "left")
        both = both.where(F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at")))
        signed = [F.struct(f"{side}.*", F.lit(sign).alias("sign")) for side, sign in (("new", 1), ("old", -1))]
        versions = both.select(F.inline(F.array(*signed))).where(F.col("txn_ref").isNotNull())
        return to_current(classify_versions(versions), "sign")

    def current_of(self, customers: DataFrame) -> DataFrame:
        """The current ledger of some customers, without versioning anyone else's transactions."""
        versions = self.versions()
        references = versions.join(customers, "customer_id", "left_semi").select("txn_ref").distinct()
        related = latest_versions(versions.join(references, "txn_ref", "left_semi"))
        return to_current(classify_versions(related)).join(customers, "customer_id", "left_semi")

    def maybe_compact(self) -> None:
        """Compact once ``compact_every`` commits, and as many as the snapshot covers, came after it.

        Snapshots so double in reach: a long table is rewritten a few times
        only, and a read meets at most as many later commits as the snapshot
        holds.  Batches merged together are one commit.
        """
        commits, snapshot_steps = self.log.commits(), self.snapshots.steps()
        covered = sum(s <= snapshot_steps[-1] for s in commits) if snapshot_steps else 0
        if self.compact_every and len(commits) - covered >= max(self.compact_every, covered):
            self.compact()

    def compact(self) -> None:
        """Write the current winners (valid or not) as a snapshot at the last step."""
        steps = self.log.steps()
        if not steps or self.snapshots.committed(steps[-1]):
            return
        self.snapshots.commit(steps[-1], latest_versions(self.versions()).select(*LEDGER_ROWS.fieldNames()))

    def steps(self) -> list[int]:
        return self.log.steps()

    def versions(self, steps: list[int] | None = None) -> DataFrame:
        """Stored versions: of the given steps, or everything a read needs."""
        if steps is None:
            return self.versions_through(None)
        return self._read(self.log.covering_folders(sorted(set(steps) & set(self.log.steps()))))

    def versions_through(self, step: int | None) -> DataFrame:
        """Enough versions to know every winner as of ``step`` (None: the last):
        the newest snapshot at or before it plus the steps after that snapshot."""
        snapshots = [s for s in self.snapshots.steps() if step is None or s <= step][-1:]
        later = [
            s for s in self.log.steps() if (step is None or s <= step) and (not snapshots or s > snapshots[0])
        ]
        return self._read(self.snapshots.data_folders(snapshots) + self.log.covering_folders(later))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], LEDGER_ROWS)
        return self.spark.read.schema(LEDGER_ROWS).option("recursiveFileLookup", "true").parquet(*folders)

    def classified(self) -> DataFrame:
        return classify_versions(latest_versions(self.versions()))

    def current(self) -> DataFrame:
        return to_current(self.classified())

    def rejects(self) -> DataFrame:
        return to_rejects(self.classified())


def batch_ids(rows: DataFrame) -> list[int]:
    """Load batches of the feed in ascending order."""
    return sorted(r[0] for r in rows.select("batch_id").distinct().collect())


def merge_batches(table: LedgerTable, rows: DataFrame, batches: list[int] | None = None) -> list[int]:
    """Merge load batches (default: all) in ascending order; returns those newly merged.

    The feed is written once, in a folder for each batch, as the batch's latest
    versions; its invalid versions go to the quarantine, split likewise.  One
    marker then commits all these batches, so neither Spark jobs nor file
    operations of the driver grow with their number.  The table can still be
    read as of any batch.  A run that stops before the marker is written leaves
    the table as it was, and the next one merges the same batches.
    """
    merged = set(table.steps())
    new = [b for b in (batch_ids(rows) if batches is None else sorted(batches)) if b not in merged]
    if not new:
        return []
    if merged or batches is not None:
        wanted = table.spark.createDataFrame([(b,) for b in new], "batch_id long")
        rows = rows.join(F.broadcast(wanted), "batch_id", "left_semi")
    versions = latest_versions(rows, LEDGER_ROWS.fieldNames(), keys=("batch_id", "txn_ref"))
    staged = f"{table.folder}/staged/{uuid.uuid4().hex}"
    # ranges of batch and reference keep the files of small batches few and spread a large batch over several tasks
    dealt = versions.repartitionByRange("batch_id", "txn_ref").withColumn("batch", F.col("batch_id"))
    dealt.write.partitionBy("batch").parquet(f"{staged}/versions")
    invalid = classify_versions(table._read([f"{staged}/versions"])).where(F.col("reason").isNotNull())
    to_rejects(invalid, "batch_id").withColumn("batch", F.col("batch_id")).write.partitionBy("batch").parquet(f"{staged}/quarantine")
    names = fs_list_names(table.spark, f"{staged}/quarantine")
    known = set(table.quarantine_log.steps())  # of a run that stopped between the two markers
    rejected = sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))
    table.quarantine_log.adopt_all([b for b in rejected if b not in known], f"{staged}/quarantine")
    table.log.adopt_all(new, f"{staged}/versions")
    table.maybe_compact()
    return new


def ledger_merge_batches(spark: SparkSession, rows: DataFrame, folder: str | None = None) -> DataFrame:
    table = LedgerTable(spark, folder or new_run_dir(spark, "ledger_table"))
    merge_batches(table, rows)
    return table.current()


# ----------------------------------------------------------- feature refresh


class FeatureTable:
    """Successive versions of the features table with the step and date they cover.

    Beside them lie the sums of every customer's days, kept as signed changes
    that add up, so that a refresh need not look up transactions again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = CommitLog(spark, folder)
        self.days = Compacted(spark, f"{folder.rstrip('/')}/_days", DAYS_SCHEMA)

    def latest(self) -> tuple[DataFrame, dict] | None:
        folders = self.log.data_folders(self.log.steps()[-1:])
        if not folders:
            return None
        meta = json.loads(fs_read_text(self.spark, f"{folders[-1]}._note"))
        return self.spark.read.parquet(folders[-1]), meta

    def changed_since(self, step: int) -> DataFrame:
        """Customers whose days changed after ``step``."""
        folders = self.days.log.data_folders([s for s in self.days.log.steps() if s > step])
        return self.spark.read.schema(DAYS_SCHEMA).parquet(*folders).select("customer_id").distinct()

    def write(self, step: int, features: DataFrame, meta: dict) -> DataFrame:
        self.log.commit(step, features, json.dumps(meta))
        return self.latest()[0]


def refresh_features(spark: SparkSession, table: LedgerTable, borrowers: DataFrame, features: FeatureTable) -> DataFrame:
    """Bring the features table up to the ledger table's last step.

    What the steps since then changed is added to the stored days of customers.
    Only customers with changes (including the earlier owner of an amended
    reference) are recomputed, from their days; everyone else keeps their row
    with recency moved by the shift of the ledger's latest date.  The result
    equals a full rebuild on the current ledger.
    """
    steps = table.steps()
    if not steps:
        raise ValueError("the ledger table has no merged batches")
    last = steps[-1]
    previous = features.latest()
    attributes = borrowers.select("customer_id", *ATTRIBUTE_COLUMNS)
    if previous is not None and previous[1]["step"] == last:
        old = previous[0]
        return old.drop(*ATTRIBUTE_COLUMNS).join(attributes, "customer_id", "left").select(*old.columns)
    with small_partitions(spark):
        known = features.days.log.steps()
        if not known or known[-1] < last:
            features.days.log.commit(last, signed_days(table.changes(known[-1] if known else None, last)))
            features.days.compact(added_days)
        days = features.days.rows()
        by_day = days.groupBy("transaction_date").agg(F.sum(F.col("inc_n") + F.col("exp_n")).alias("n"))
        as_of = by_day.where("n > 0").agg(F.max("transaction_date")).first()[0]
        today = F.lit(as_of).cast("date")
        meta = {"step": last, "as_of": str(as_of)}
        if previous is None or previous[1]["step"] not in known:
            return features.write(last, customer_features_of(totals_of_days(added_days(days)), borrowers, today), meta)
        old, before = previous
        touched = features.changed_since(before["step"])
        own = days.join(touched, "customer_id", "left_semi")
        recomputed = customer_features_of(totals_of_days(added_days(own)), borrowers, today)
        shift = F.datediff(today, F.lit(before["as_of"]).try_cast("date"))
        kept = old.join(touched, "customer_id", "left_anti").withColumn(
            "recency", F.when(F.col("frequency") > 0, F.col("recency") + shift).otherwise(F.col("recency")).cast("int")
        )
        # labels and attributes change without a transaction, so every row takes them afresh
        kept = kept.drop(*ATTRIBUTE_COLUMNS).join(attributes, "customer_id", "left")
        return features.write(last, kept.select(*recomputed.columns).unionByName(recomputed), meta)
