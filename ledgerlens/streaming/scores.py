"""Streaming decisions and fairness monitoring over the risk-score log.

Decisions: every score becomes a recommendation, credit score and decision
as it arrives.  ``dropDuplicates`` on ``score_id`` keeps the ids seen so far
in the state store, so a redelivered score never yields a second row; the
file sink's own commit log makes the output exactly-once across restarts.

Fairness monitor: a keyed table holds each customer's latest score of one
model version.  A micro-batch is reduced to its newest score per customer and
compared with the stored ones of just these customers.  What changed becomes
signed contributions per (attribute, value), so a newer score replaces the
older one's without rescanning the scores seen so far.  The totals (a row per
attribute value) are written as a complete snapshot per epoch in a commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import decisions as D
from ledgerlens.operators.evaluation import DEFAULT_MODEL_VERSION, PROTECTED_ATTRIBUTES, fairness_alert
from ledgerlens.operators.scores import latest_scores
from ledgerlens.sources.schemas import RISK_SCORES
from ledgerlens.streaming.store import CommitLog, Compacted, split_source
from ledgerlens.workspace import shared_dir

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("attribute", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("approved", T.LongType()),
        T.StructField("defaults", T.LongType()),
    ]
)

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("score_id", T.LongType()),
        T.StructField("default_probability", T.DoubleType()),
    ]
)


def score_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files at ``source``: a folder, or ``folder/pattern`` to pick files."""
    reader = spark.readStream.schema(RISK_SCORES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern = split_source(spark, source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def stream_score_decisions(spark: SparkSession, source: str, folder: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one decision row per score_id to a parquet sink; returns the sink."""
    p = F.col("default_probability")
    score = D.credit_score(p)
    decided = score_stream(spark, source, max_files_per_trigger).dropDuplicates(["score_id"]).select(
        "score_id",
        "customer_id",
        "scored_at",
        "default_probability",
        D.recommendation(p).alias("recommendation"),
        score.alias("credit_score"),
        D.score_decision(score).alias("decision"),
    )
    query = (
        decided.writeStream.format("parquet")
        .option("path", f"{folder}/decisions")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(decided.schema).parquet(f"{folder}/decisions")


def _newest(scores: DataFrame) -> DataFrame:
    return latest_scores(scores, ("customer_id",)).select(*LATEST_SCHEMA.fieldNames())


def changed_scores(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Newest scores of a batch that are newer than the stored ones, with the probability they replace.

    Both are reduced by partial aggregation, so a very busy customer is one
    row for each task.  Stored scores of other customers are only scanned.
    """
    new = _newest(batch)
    old = _newest(stored.join(new.select("customer_id"), "customer_id", "left_semi"))
    old = old.select("customer_id", F.struct("scored_at", "score_id").alias("_at"), F.col("default_probability").alias("old_p"))
    joined = new.join(old, "customer_id", "left")
    return joined.where(F.col("_at").isNull() | (F.struct("scored_at", "score_id") > F.col("_at"))).drop("_at")


def _contributions(changes: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Signed (count, approved, default) contributions per attribute value."""
    labelled = borrowers.select("customer_id", "loan_default", *PROTECTED_ATTRIBUTES).where(
        F.col("loan_default").isNotNull()
    )
    joined = changes.join(labelled, "customer_id")

    def part(p_col: str, sign: int):
        return joined.where(F.col(p_col).isNotNull()).select(
            *[F.col(a).cast("string") for a in PROTECTED_ATTRIBUTES],
            F.lit(sign).cast("long").alias("dn"),
            (F.lit(sign) * (F.col(p_col) <= 0.5).cast("long")).alias("da"),
            (F.lit(sign) * F.col("loan_default").cast("long")).alias("dd"),
        )

    signed = part("new_p", 1).unionByName(part("old_p", -1))
    long = signed.unpivot(["dn", "da", "dd"], PROTECTED_ATTRIBUTES, "attribute", "value").where(
        F.col("value").isNotNull()
    )
    return long.groupBy("attribute", "value").agg(
        F.sum("dn").alias("n"), F.sum("da").alias("approved"), F.sum("dd").alias("defaults")
    )


def monitor_view(totals: DataFrame) -> DataFrame:
    """Audit rows with the alert of their attribute."""
    audit = totals.where(F.col("n") > 0).select(
        "attribute",
        "value",
        F.col("n").alias("total_count"),
        (F.col("approved") / F.col("n")).alias("approval_rate"),
        (F.col("defaults") / F.col("n")).alias("actual_default_rate"),
    )
    alerts = fairness_alert(audit).select("attribute", "alert")
    return audit.join(F.broadcast(alerts), "attribute")


def stream_fairness_monitor(spark: SparkSession, source: str, borrowers: DataFrame, folder: str,
                            model_version: str = DEFAULT_MODEL_VERSION,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the fairness audit per micro-batch; returns the final audit with alerts."""
    shared_dir(spark)
    totals_log = CommitLog(spark, f"{folder}/totals")
    latest = Compacted(spark, f"{folder}/latest", LATEST_SCHEMA)
    scores = score_stream(spark, source, max_files_per_trigger).where(F.col("model_version") == model_version)

    def fold(batch: DataFrame, epoch: int) -> None:
        epoch = int(epoch)
        if totals_log.committed(epoch):
            return
        changes = changed_scores(latest.rows(before=epoch), batch).checkpoint(eager=True)
        latest.log.commit(epoch, changes.drop("old_p"))
        changes = changes.withColumnRenamed("default_probability", "new_p")
        folders = totals_log.data_folders(totals_log.steps()[-1:])
        if folders:
            previous = spark.read.schema(TOTALS_SCHEMA).parquet(folders[-1])
        else:
            previous = spark.createDataFrame([], TOTALS_SCHEMA)
        merged = previous.unionByName(_contributions(changes, borrowers)).groupBy("attribute", "value").agg(
            F.sum("n").cast("long").alias("n"),
            F.sum("approved").cast("long").alias("approved"),
            F.sum("defaults").cast("long").alias("defaults"),
        )
        totals_log.commit(epoch, merged.coalesce(1))
        latest.compact(_newest)

    query = (
        scores.writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    folders = totals_log.data_folders(totals_log.steps()[-1:])
    if not folders:
        return monitor_view(spark.createDataFrame([], TOTALS_SCHEMA))
    return monitor_view(spark.read.schema(TOTALS_SCHEMA).parquet(folders[-1]))
