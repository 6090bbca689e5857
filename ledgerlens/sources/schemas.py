"""Explicit schemas of the input tables.

Reading with a fixed schema keeps the plan stable when a file's own schema
drifts and lets Spark skip schema inference on large inputs.
"""

from pyspark.sql import types as T

LEDGER_ROWS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("txn_ref", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("narration", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

BORROWERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("loan_default", T.IntegerType()),
        T.StructField("onboarded_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

RISK_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("default_probability", T.DoubleType()),
    ]
)

CLV_MODELS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("r", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("q", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("fitted_through", T.DateType()),
    ]
)

SEGMENT_MODELS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("scale_mean", T.ArrayType(T.DoubleType())),
        T.StructField("scale_std", T.ArrayType(T.DoubleType())),
        T.StructField("centre", T.ArrayType(T.DoubleType())),
    ]
)

TREE_MODELS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("default_left", T.BooleanType()),
        T.StructField("left_id", T.IntegerType()),
        T.StructField("right_id", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
    ]
)

SCHEMAS = {
    "ledger_rows": LEDGER_ROWS,
    "borrowers": BORROWERS,
    "risk_scores": RISK_SCORES,
    "clv_models": CLV_MODELS,
    "segment_models": SEGMENT_MODELS,
    "tree_models": TREE_MODELS,
}
