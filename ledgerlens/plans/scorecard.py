"""Persist the customer scorecard table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.features import assert_unique
from ledgerlens.workspace import new_run_dir


def write_scorecard(spark: SparkSession, card: DataFrame, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_dir(spark, "scorecard")
    card.write.parquet(folder)
    written = spark.read.parquet(folder)
    assert_unique(written, "customer_id")
    return written
