"""Streaming ingest of the transaction feed and streaming monthly totals.

The feed is read with ``readStream`` and an explicit schema; each
micro-batch is merged into a commit-logged ledger table (see
``ledgerlens.plans.merge.LedgerTable``) under its epoch id.  Versions are
resolved by ``loaded_at`` when reading, so a late amendment replaces an
earlier version however late it arrives, nothing is dropped for lateness,
and an exact repeat in a later micro-batch changes nothing.  Restarting from
the checkpoint re-runs an unfinished epoch under the same id, which the
commit log turns into a no-op if it had already been written.

Monthly totals are kept as signed changes keyed by (customer, month, type).
A micro-batch looks up only the references it touches: each new version adds
its amount to its own total and takes the one it replaces out of the old
total.  Totals are the sums of the changes, written out now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans.merge import LedgerTable
from ledgerlens.sources.schemas import LEDGER_ROWS
from ledgerlens.streaming.store import Compacted, split_source

MONTHLY_KEY = ["customer_id", "month_end", "transaction_type"]
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("total", T.DecimalType(28, 2)),
        T.StructField("tx_count", T.LongType()),
    ]
)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ledger_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files at ``source``: a folder, or ``folder/pattern`` to pick files."""
    reader = spark.readStream.schema(LEDGER_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern = split_source(spark, source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def stream_ledger(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> LedgerTable:
    """Stream the feed at ``source`` into the ledger table at ``folder``."""
    table = LedgerTable(spark, f"{folder}/table")

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.merge(int(epoch), batch)

    _run(ledger_stream(spark, source, max_files_per_trigger), upsert, f"{folder}/checkpoint")
    return table


class MonthlyTable:
    """Totals by (customer, month, type), kept as signed changes that add up."""

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 32):
        self.stored = Compacted(spark, folder, MONTHLY_SCHEMA, compact_every)

    def add(self, epoch: int, changes: DataFrame) -> None:
        """Add the signed ledger changes of one epoch; repeating an epoch does nothing."""
        signed = changes.withColumn("total", F.col("sign") * F.col("transaction_amount"))
        month = F.last_day("transaction_date").alias("month_end")
        self.stored.log.commit(epoch, _sums(signed.select("customer_id", month, "transaction_type", "total", F.col("sign").alias("tx_count"))))
        self.stored.compact(lambda rows: _sums(rows).where("tx_count > 0"))

    def read(self) -> DataFrame:
        """The totals of keys that have transactions."""
        return _sums(self.stored.rows()).where("tx_count > 0")


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MONTHLY_KEY).agg(
        F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("tx_count").cast("long").alias("tx_count")
    )


def stream_monthly_cash_flow(spark: SparkSession, source: str, folder: str,
                             max_files_per_trigger: int | None = None, compact_every: int = 32) -> DataFrame:
    """Keep monthly totals up to date from the streamed feed; returns the totals."""
    table = LedgerTable(spark, f"{folder}/table", compact_every)
    monthly = MonthlyTable(spark, f"{folder}/monthly", compact_every)

    def upsert(batch: DataFrame, epoch: int) -> None:
        epoch = int(epoch)
        table.merge(epoch, batch)
        if not monthly.stored.log.committed(epoch):
            before = [step for step in table.steps() if step < epoch]
            monthly.add(epoch, table.changes(before[-1] if before else None, epoch))

    _run(ledger_stream(spark, source, max_files_per_trigger), upsert, f"{folder}/checkpoint")
    return monthly.read()
