"""Header CSV export of the current ledger, and reading it back.

Rows are range-partitioned and sorted by customer, date and reference, so
the part files in name order hold the rows in order and the sort is spread
over the cluster.  Quotes are doubled (not backslash-escaped) and leading
and trailing spaces are kept, so text round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
        T.StructField("transaction_type", T.StringType()),
    ]
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def export_ledger_csv(ledger: DataFrame, folder: str) -> None:
    ordered = ledger.orderBy("customer_id", "transaction_date", "txn_ref").select(
        "customer_id",
        F.date_format("transaction_date", "yyyy-MM-dd").alias("transaction_date"),
        F.col("transaction_amount").cast("decimal(18,2)").cast("string").alias("transaction_amount"),
        "transaction_type",
    )
    ordered.write.options(**_CSV_OPTIONS).csv(folder)


def read_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).options(**_CSV_OPTIONS).csv(folder)
