"""Persisted latest-score table, maintained by upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.scores import latest_scores, merge_latest_scores
from ledgerlens.workspace import new_run_dir


def upsert_latest_scores(
    spark: SparkSession, incoming: DataFrame, previous: str | None = None, folder: str | None = None
) -> DataFrame:
    """Merge new scores into the latest-score table at ``previous`` (if any).

    The merged table is written to a new folder, so the previous version
    stays readable until the new one is complete; merging the same scores
    again yields the same table.
    """
    folder = folder or new_run_dir(spark, "latest_scores")
    if previous is None:
        merged = latest_scores(incoming)
    else:
        merged = merge_latest_scores(spark.read.parquet(previous), incoming)
    merged.write.parquet(folder)
    return spark.read.parquet(folder)


def daily_latest_scores(spark: SparkSession, log: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the latest-score table as it stood before the log's newest day, then merge that day into it.

    Both versions stay below ``folder``, as ``before`` and ``current``.  Scores
    without a time belong to the first.
    """
    folder = folder or new_run_dir(spark, "latest_scores")
    newest = log.agg(F.date_trunc("day", F.max("scored_at"))).first()[0]
    is_new = F.coalesce(F.col("scored_at") >= F.lit(newest).cast("timestamp"), F.lit(False))
    upsert_latest_scores(spark, log.where(~is_new), folder=f"{folder}/before")
    return upsert_latest_scores(spark, log.where(is_new), previous=f"{folder}/before", folder=f"{folder}/current")
