"""Builds with no fixed output: quality laws, row laws and recovery of planted structure."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import evaluation, segments
from tests.support import data_dir


def test_credit_model_meets_the_quality_law(spark):
    root = data_dir("sf0.1")
    holdout = jobs.credit_model_build(spark, root).cache()
    auc = evaluation.roc_auc(holdout).first()
    assert auc["positives"] >= 50
    baseline_scores = jobs.customer_features(spark, root).select(
        "customer_id", (1 - F.col("savings_ratio")).alias("default_probability")
    )
    baseline = evaluation.roc_auc(holdout.select("customer_id", "loan_default").join(baseline_scores, "customer_id")).first()
    assert auc["roc_auc"] >= 0.62
    assert auc["roc_auc"] >= baseline["roc_auc"] - 0.05
    assert holdout.where(F.col("customer_id").contains("#")).count() == 0
    p = holdout.agg(F.min("default_probability"), F.max("default_probability")).first()
    assert 0.0 <= p[0] <= p[1] <= 1.0


def test_clv_build_scores_every_summary_customer(spark):
    root = data_dir("sf0.001")
    built = jobs.clv_build(spark, root)
    summary = jobs.purchase_summary(spark, root)
    assert built.count() == summary.count()
    bounds = built.agg(F.min("retention_probability"), F.max("retention_probability"), F.min("predicted_purchases")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0 and bounds[2] >= 0.0
    assert built.where(F.col("frequency") == 0).where(F.col("retention_probability") != 1.0).count() == 0
    assert built.where("expected_avg_spend >= 0 and clv >= 0").count() == built.count()


def test_segment_build_laws(spark):
    root = data_dir("sf0.001")
    built = jobs.segment_build(spark, root).cache()
    features = jobs.customer_features(spark, root)
    assert built.count() == features.count()
    assert sorted(r[0] for r in built.select("cluster").distinct().collect()) == [0, 1, 2]
    means = {r["cluster"]: r["s"] for r in built.join(features, "customer_id").groupBy("cluster").agg(F.avg("savings_ratio").alias("s")).collect()}
    assert means[0] >= means[1] >= means[2]


def test_portfolio_build_gives_one_row_per_customer(spark):
    root = data_dir("sf0.001")
    card = jobs.portfolio_build(spark, root)
    features = jobs.customer_features(spark, root)
    assert card.count() == features.count() == card.select("customer_id").distinct().count()
    assert card.where(F.col("explanation").isNull()).count() == 0


def test_transitions_of_an_empty_segment_have_no_share(spark):
    names = segments.SEGMENT_NAMES
    moved = spark.createDataFrame([(names[0], names[1]), (names[0], names[1]), (names[0], names[0])], "saved_segment string, fresh_segment string")
    got = {(r.saved_segment, r.fresh_segment): (r.customers, r.share) for r in segments.segment_transitions(moved).collect()}
    assert len(got) == 9 and got[names[0], names[1]] == (2, 2 / 3) and got[names[0], names[2]] == (0, 0.0)
    assert got[names[1], names[1]] == (0, None)
