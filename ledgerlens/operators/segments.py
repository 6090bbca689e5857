"""Behavioural segments: standardisation, nearest-centre assignment, naming.

A saved segmentation model is a handful of rows (one per cluster).  It is read
once on the driver, after a size check, and compiled into Column
expressions, so assigning customers is a narrow projection over the
features table with no join and no shuffle.  Naming needs the per-cluster
means, a k-row aggregate that is joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cashflow import FEATURE_COLUMNS

DEFAULT_SEGMENT_MODEL = "seg-2024q4"
MAX_MODEL_ROWS = 1000

# Segment names, in the order the naming fallback gives them to clusters 0, 1, 2.
SEGMENT_NAMES = ["Stable Savers", "Volatile Earners", "High-Risk Spenders"]


def load_segment_model(models: DataFrame, model_id: str = DEFAULT_SEGMENT_MODEL) -> list[dict]:
    """The cluster rows of one saved model, ordered by cluster id."""
    rows = models.where(F.col("model_id") == model_id).dropDuplicates(["cluster_id"]).limit(MAX_MODEL_ROWS + 1).collect()
    if not rows:
        raise ValueError(f"segmentation model {model_id!r} not found")
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"segmentation model {model_id!r} has more than {MAX_MODEL_ROWS} clusters")
    return sorted((r.asDict() for r in rows), key=lambda r: r["cluster_id"])


def _z(col: Column, mean: float, std: float) -> Column:
    if not std:
        return F.lit(0.0)
    return (col.cast("double") - F.lit(float(mean))) / F.lit(float(std))


def standardize(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Z-scores with population deviation over all rows; 0 for a constant column.

    The means and deviations are one aggregate, bound as a single scalar
    subquery so the optimizer evaluates it once.
    """
    columns = columns or FEATURE_COLUMNS
    stats = features.agg(
        F.struct(
            *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
        )
    ).scalar()
    bound = features.withColumn("_stats", stats)
    out = []
    for c in columns:
        mean, std = F.col(f"_stats.m_{c}"), F.col(f"_stats.s_{c}")
        z = F.when(std == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - mean) / std)
        out.append(z.alias(c))
    return bound.select("customer_id", *out)


def assign_clusters(features: DataFrame, model: list[dict]) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lowest id) and ``distance``."""
    names = model[0]["features"]
    means, stds = model[0]["scale_mean"], model[0]["scale_std"]
    z = [_z(F.col(n), m, s) for n, m, s in zip(names, means, stds)]
    candidates = []
    for row in model:
        sq = None
        for zi, ci in zip(z, row["centre"]):
            term = (zi - F.lit(float(ci))) * (zi - F.lit(float(ci)))
            sq = term if sq is None else sq + term
        candidates.append(F.struct(F.sqrt(sq).alias("d"), F.lit(int(row["cluster_id"])).alias("c")))
    best = F.least(*candidates) if len(candidates) > 1 else candidates[0]
    return features.withColumn("_best", best).withColumn("cluster", F.col("_best.c")).withColumn(
        "distance", F.col("_best.d")
    ).drop("_best")


def _average_rank(col: str) -> Column:
    """Ascending rank with ties sharing their average rank."""
    order = Window.orderBy(col)
    ties = Window.partitionBy(col)
    return F.rank().over(order) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def label_clusters(profile: DataFrame) -> DataFrame:
    """Name clusters from their mean savings ratio and income volatility.

    ``profile`` has one row per cluster with members (at most k rows):
    ``cluster, mean_savings_ratio, mean_income_volatility``.  The top savings
    rank is Stable Savers, else the top volatility rank is Volatile Earners,
    else High-Risk Spenders; unless that gives three different names,
    clusters 0, 1, 2 take the names in order.
    """
    ranked = profile.select(
        "cluster",
        _average_rank("mean_savings_ratio").alias("rs"),
        _average_rank("mean_income_volatility").alias("rv"),
    )
    named = ranked.select(
        "cluster",
        F.when(F.col("rs") == 3, F.lit(SEGMENT_NAMES[0]))
        .when(F.col("rv") == 3, F.lit(SEGMENT_NAMES[1]))
        .otherwise(F.lit(SEGMENT_NAMES[2]))
        .alias("ranked_name"),
    )
    distinct_names = F.size(F.collect_set("ranked_name").over(Window.partitionBy(F.lit(1))))
    fallback = F.element_at(F.array(*[F.lit(n) for n in SEGMENT_NAMES]), F.col("cluster") + 1)
    return named.select(
        "cluster",
        F.when(distinct_names == 3, F.col("ranked_name")).otherwise(fallback).alias("segment"),
    )


def cluster_means(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("savings_ratio").alias("mean_savings_ratio"),
        F.avg("income_volatility").alias("mean_income_volatility"),
        F.avg("expense_volatility").alias("mean_expense_volatility"),
    )


def name_segments(assigned: DataFrame) -> DataFrame:
    """Attach ``segment`` to clustered features (k-row label table, broadcast)."""
    labels = label_clusters(cluster_means(assigned))
    return assigned.join(F.broadcast(labels), "cluster", "left")


def segment_assign(features: DataFrame, model: list[dict]) -> DataFrame:
    """Cluster, distance and segment name for every feature row."""
    return name_segments(assign_clusters(features, model))


def cluster_profile(segmented: DataFrame) -> DataFrame:
    profile = cluster_means(segmented)
    labels = segmented.select("cluster", "segment").distinct()
    return profile.join(F.broadcast(labels), "cluster").select(
        F.col("cluster").cast("int"),
        "segment",
        "customers",
        "mean_savings_ratio",
        "mean_income_volatility",
        "mean_expense_volatility",
    )


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: customers, mean monthly income, mean savings ratio, default rate."""
    return segmented.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("avg_monthly_income").alias("mean_monthly_income"),
        F.avg("savings_ratio").alias("mean_savings_ratio"),
        F.avg(F.col("loan_default").cast("double")).alias("default_rate"),
    )


def formatted_segment_report(summary: DataFrame) -> DataFrame:
    """Segment summary as display strings (half-even rounding of the exact value)."""

    def percent(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.concat(F.format_number(F.col(c) * 100, 1), F.lit("%")))

    return summary.select(
        "segment",
        "customers",
        F.concat(F.lit("$"), F.format_number(F.col("mean_monthly_income"), 0)).alias("avg_income"),
        percent("mean_savings_ratio").alias("avg_savings_ratio"),
        percent("default_rate").alias("default_rate"),
    )


def category_counts(segmented: DataFrame, attributes: tuple[str, ...] = ("segment", "employment_type")) -> DataFrame:
    """Customers per value of each attribute, ranked largest first."""
    long = segmented.select(*[F.col(a).cast("string") for a in attributes]).unpivot(
        [], list(attributes), "attribute", "value"
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).cast("long").alias("customers")
    )
    rank = F.row_number().over(Window.partitionBy("attribute").orderBy(F.desc("customers"), F.asc("value")))
    return counts.select("attribute", "value", "customers", rank.cast("int").alias("rank"))


def segment_labels_by_spend(spending: DataFrame, clusters: DataFrame) -> DataFrame:
    """Legacy naming: clusters ordered by mean expense ratio get the names in turn."""
    joined = spending.select("customer_id", "expense_ratio").join(clusters.select("customer_id", "cluster"), "customer_id")
    means = joined.groupBy("cluster").agg(F.avg("expense_ratio").alias("mean_expense_ratio"))
    order = F.row_number().over(Window.orderBy("mean_expense_ratio", "cluster"))
    names = F.array(*[F.lit(n) for n in SEGMENT_NAMES])
    return means.select(
        F.col("cluster").cast("int"),
        "mean_expense_ratio",
        F.element_at(names, order.cast("int")).alias("segment"),
    )


def proxy_default_label(spending: DataFrame, segments: DataFrame, expense_ratio_cut: float = 0.85) -> DataFrame:
    """True label where known, else a proxy from segment and expense ratio."""
    joined = spending.join(segments.select("customer_id", "segment"), "customer_id", "left")
    proxy = F.when(
        F.coalesce(F.col("segment") == SEGMENT_NAMES[2], F.lit(False)) | (F.col("expense_ratio") > expense_ratio_cut),
        F.lit(1),
    ).otherwise(F.lit(0))
    known = F.col("loan_default").isNotNull()
    return joined.select(
        "customer_id",
        F.when(known, F.col("loan_default")).otherwise(proxy).cast("int").alias("label"),
        (~known).alias("is_proxy"),
    )


def feature_histogram(values: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram over [min, max] with every bin present (empty ones as 0).

    A value lies in the bin whose printed bounds hold it: the quotient can be
    off by one at a bound, and comparing with the bounds settles it.
    """
    x = F.col(column).cast("double")
    present = values.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    bounds = present.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    tagged = present.withColumn("_b", bounds)
    lo, hi = F.col("_b.lo"), F.col("_b.hi")
    below = F.floor((F.col("x") - lo) / ((hi - lo) / bins))
    below = (
        F.when(F.col("x") < lo + below * (hi - lo) / bins, below - 1)
        .when(F.col("x") >= lo + (below + 1) * (hi - lo) / bins, below + 1)
        .otherwise(below)
    )
    index = F.when(hi == lo, F.lit(1)).otherwise(F.least(below + 1, F.lit(bins)))
    counts = tagged.groupBy(index.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = values.sparkSession
    axis = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).withColumn("_b", bounds)
    return (
        axis.where(F.col("_b.lo").isNotNull())
        .join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("_b.lo") + (F.col("bin") - 1) * (F.col("_b.hi") - F.col("_b.lo")) / bins).alias("lower"),
            (F.col("_b.lo") + F.col("bin") * (F.col("_b.hi") - F.col("_b.lo")) / bins).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def segment_transitions(drift: DataFrame) -> DataFrame:
    """How many customers moved between each two segments, and their share of the saved one.

    All nine pairs are there; a share of a segment without customers is null.
    """
    name = F.explode(F.array(*map(F.lit, SEGMENT_NAMES)))
    pairs = drift.sparkSession.range(1).select(name.alias("saved_segment")).select("saved_segment", name.alias("fresh_segment"))
    counts = drift.groupBy("saved_segment", "fresh_segment").agg(F.count(F.lit(1)).alias("n"))
    of_saved = F.sum("customers").over(Window.partitionBy("saved_segment"))
    return pairs.join(counts, ["saved_segment", "fresh_segment"], "left").select(
        "saved_segment", "fresh_segment", F.coalesce("n", F.lit(0)).cast("long").alias("customers")
    ).withColumn("share", F.when(of_saved > 0, F.col("customers") / of_saved))
