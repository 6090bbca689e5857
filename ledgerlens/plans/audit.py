"""Persist the fairness audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.workspace import new_run_dir


def write_fairness_audit(spark: SparkSession, audit: DataFrame, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_dir(spark, "fairness_audit")
    audit.write.parquet(folder)
    return spark.read.parquet(folder)
