"""Evaluation of default scores against known loan outcomes.

The evaluation set is each customer's latest score of one model version,
joined to the borrower label.  Rank-based metrics (exact ROC AUC and the ROC
curve) need, for every distinct score, the count of negatives below it.
That running total is computed without a global sort into one task: scores
are first reduced to one row per distinct value, cut into buckets at
approximate quantiles, summed per bucket (a bounded table whose offsets are
broadcast) and summed again inside each bucket by a window partitioned by
bucket.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.decisions import predicted_class
from ledgerlens.operators.scores import latest_scores

PROTECTED_ATTRIBUTES = ["gender", "employment_type", "age_group"]
DEFAULT_MODEL_VERSION = "gbt-2024.09"


def evaluation_set(
    scores: DataFrame, borrowers: DataFrame, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Latest score per customer of one version with a known label and probability."""
    latest = latest_scores(scores.where(F.col("model_version") == model_version))
    labels = borrowers.select("customer_id", "loan_default", *PROTECTED_ATTRIBUTES)
    return latest.join(labels, "customer_id").where(
        F.col("default_probability").isNotNull() & F.col("loan_default").isNotNull()
    )


def preceding_totals(df: DataFrame, order_col: str, value_cols: list[str], buckets: int = 64) -> DataFrame:
    """Add ``<c>_before`` (sum of ``c`` over rows with a smaller ``order_col``)
    and ``<c>_total`` (sum over all rows).

    ``order_col`` must be unique in ``df``.  Bucket bounds are approximate
    quantiles (a scalar subquery), so buckets hold similar numbers of rows;
    the per-bucket offsets table has at most ``buckets`` rows.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, probs, 10000)).scalar()
    value = F.col(order_col)
    below = [F.when(F.element_at("_bounds", k) < value, 1).otherwise(0) for k in range(1, buckets)]
    bucket = below[0]
    for term in below[1:]:
        bucket = bucket + term
    tagged = df.withColumn("_bounds", bounds).withColumn("_bucket", bucket).drop("_bounds")
    totals = tagged.groupBy("_bucket").agg(*[F.sum(c).alias(c) for c in value_cols])
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "_bucket",
        *[F.coalesce(F.sum(c).over(earlier_buckets), F.lit(0)).alias(f"_off_{c}") for c in value_cols],
        *[F.sum(c).over(all_buckets).alias(f"{c}_total") for c in value_cols],
    )
    earlier_rows = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.select(
        "*", *[F.coalesce(F.sum(c).over(earlier_rows), F.lit(0)).alias(f"_in_{c}") for c in value_cols]
    )
    joined = within.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"{c}_before") for c in value_cols],
        *[F.col(f"{c}_total") for c in value_cols],
    )


def _score_counts(ev: DataFrame, score: Column) -> DataFrame:
    label = F.col("loan_default")
    return ev.groupBy(score.alias("t")).agg(
        F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg")
    )


def _auc_from_counts(counts: DataFrame, buckets: int = 64) -> DataFrame:
    """AUC from (t, pos, neg) rows, ties counting half."""
    ranked = preceding_totals(counts, "t", ["neg"], buckets)
    agg = ranked.agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("num"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.col("num") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))
    return agg.select(F.when(both, auc).alias("roc_auc"), "positives", "negatives")


def roc_auc(ev: DataFrame) -> DataFrame:
    """Exact ROC AUC (Mann-Whitney with half credit for ties), positives, negatives."""
    return _auc_from_counts(_score_counts(ev, F.col("default_probability")))


def roc_auc_binned(ev: DataFrame, bins: int = 1000) -> DataFrame:
    """ROC AUC from scores cut into at most ``bins`` bins at approximate quantiles.

    Scores sharing a bin count as tied, so the result differs from the exact
    AUC by at most half the share of (positive, negative) pairs that share a
    bin without being equal.  Cuts at the quantiles of each label keep that
    share near 4 / ``bins``, however the scores crowd.
    """
    p, label = F.col("default_probability"), F.col("loan_default")
    steps = [2 * i / bins for i in range(1, bins // 2)]
    quantiles = [F.percentile_approx(F.when(label == value, p), steps, 20 * bins) for value in (0, 1)]
    cuts = {cut for row in ev.agg(*quantiles).first() for cut in row or []}
    binned = Bucketizer(splits=[-math.inf, *sorted(cuts or {0.0}), math.inf], inputCol="default_probability", outputCol="_bin")
    return _auc_from_counts(_score_counts(binned.transform(ev), F.col("_bin")))


def roc_curve(ev: DataFrame) -> DataFrame:
    """False and true positive rates at every distinct score threshold."""
    counts = _score_counts(ev, F.col("default_probability"))
    ranked = preceding_totals(counts, "t", ["pos", "neg"])
    positives = counts.agg(F.sum("pos").cast("double")).scalar()
    negatives = counts.agg(F.sum("neg").cast("double")).scalar()
    return ranked.where((positives > 0) & (negatives > 0)).select(
        F.col("t").alias("threshold"),
        ((negatives - F.col("neg_before")) / negatives).alias("fpr"),
        ((positives - F.col("pos_before")) / positives).alias("tpr"),
    )


def _cells(ev: DataFrame) -> DataFrame:
    actual = F.col("loan_default")
    predicted = predicted_class(F.col("default_probability"))
    return ev.agg(
        F.count_if((actual == 0) & (predicted == 0)).cast("long").alias("tn"),
        F.count_if((actual == 0) & (predicted == 1)).cast("long").alias("fp"),
        F.count_if((actual == 1) & (predicted == 0)).cast("long").alias("fn"),
        F.count_if((actual == 1) & (predicted == 1)).cast("long").alias("tp"),
    )


def _outcome_name(c: str) -> Column:
    return F.when(F.col(c) == 1, F.lit("Default")).otherwise(F.lit("Paid"))


def confusion_matrix(ev: DataFrame) -> DataFrame:
    """Four cells (actual x predicted), empty cells kept as zero."""
    cells = _cells(ev).selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, count)"
    )
    return cells.select(
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        _outcome_name("actual").alias("actual_label"),
        _outcome_name("predicted").alias("predicted_label"),
        F.col("count").cast("long"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(precision: Column, recall: Column) -> Column:
    return _ratio(2 * precision * recall, precision + recall)


def classification_report(ev: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; macro, weighted and accuracy rows."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0, s0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), tn + fp
    p1, r1, s1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), tp + fn
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    acc = _ratio(tn + tp, total)

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, total)

    def row(name: str, precision: Column, recall: Column, f1_: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1_.alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
    )
    return _cells(ev).select(F.inline(rows)).select(
        "class", "precision", "recall", "f1", F.col("support").cast("long")
    )


def binary_metrics(ev: DataFrame) -> DataFrame:
    """Accuracy and default-class precision, recall and F1 (0 for empty denominators)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return _cells(ev).select(
        _ratio(tn + tp, tn + fp + fn + tp).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def fairness_audit(ev: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Approval rate and actual default rate per value of each protected attribute.

    The attributes are unpivoted into (attribute, value) rows and audited by
    one keyed aggregation; a NULL value leaves the customer out of that
    attribute only.
    """
    attributes = attributes or PROTECTED_ATTRIBUTES
    base = ev.select(
        (F.col("default_probability") <= 0.5).cast("double").alias("approved"),
        F.col("loan_default").cast("double").alias("label"),
        *[F.col(a).cast("string") for a in attributes],
    )
    long = base.unpivot(["approved", "label"], attributes, "attribute", "value").where(F.col("value").isNotNull())
    return long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).cast("long").alias("total_count"),
        F.avg("approved").alias("approval_rate"),
        F.avg("label").alias("actual_default_rate"),
    )


def fairness_alert(audit: DataFrame, max_gap: float = 0.10) -> DataFrame:
    """Gap between highest and lowest approval rate per attribute, rounded to 12 places."""
    per = audit.groupBy("attribute").agg(
        F.max("approval_rate").alias("max_rate"), F.min("approval_rate").alias("min_rate")
    )
    gap = F.round(F.col("max_rate") - F.col("min_rate"), 12)
    return per.select("attribute", "max_rate", "min_rate", gap.alias("gap"), (gap > max_gap).alias("alert"))
