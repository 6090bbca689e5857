"""Tables of the corpus jobs: where they are read and where steps are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.workspace import new_run_dir

#: Spark setting that removes an execution's shuffle files when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    steps before this table, and later readers scan only the columns they use.
    The shuffles behind the table are not needed any more, so executors drop
    them at once instead of keeping them until the next garbage collection.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
