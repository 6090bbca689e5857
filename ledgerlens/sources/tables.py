"""Readers for the input tables, each with its explicit schema.

Every reader takes the folder that holds ``<name>.parquet``; nothing here
names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_rows")


def borrowers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "borrowers")


def risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "risk_scores")


def clv_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clv_models")


def segment_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_models")


def tree_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tree_models")


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a header CSV export of one input table with its declared schema.

    Spaces and case are kept as stored and quotes are doubled, so a feed
    delivered as CSV validates exactly like the Parquet one.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .csv(path)
    )
