"""Decision rules at their boundaries, evaluation metrics and fairness."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.functions import decisions as D
from ledgerlens.operators import evaluation, scores_sql
from ledgerlens.operators.scores import default_rate_trend
from ledgerlens.sources import tables
from tests.support import assert_same, data_dir


def _one_col(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_recommendation_boundaries(spark):
    df = _one_col(spark, [0.1999, 0.20, 0.4999, 0.50, None], "double")
    got = [r[0] for r in df.select(D.recommendation(F.col("v"))).collect()]
    assert got == ["Approve", "Review", "Review", "Reject", "Reject"]


def test_credit_score_truncates_in_double(spark):
    df = _one_col(spark, [0.43, 0.0, 1.0, None], "double")
    assert [r[0] for r in df.select(D.credit_score(F.col("v"))).collect()] == [int((1 - 0.43) * 1000), 1000, 0, None]


def test_score_decision_boundaries(spark):
    df = _one_col(spark, [549, 550, 699, 700, None], "int")
    got = [r[0] for r in df.select(D.score_decision(F.col("v"))).collect()]
    assert got == ["Reject", "Review", "Review", "Approve", "Reject"]


def test_risk_gauge_bands(spark):
    df = _one_col(spark, [339, 340, 595, 782, None], "int")
    gauge = D.risk_gauge(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(gauge, D.risk_band(gauge)).collect()]
    assert got == [(39, "High"), (40, "Medium"), (70, "Low"), (92, "Low"), (None, None)]


@pytest.fixture(scope="module")
def small_eval(spark):
    rows = [("a", 0.1, 0), ("b", 0.4, 0), ("c", 0.4, 1), ("d", 0.8, 1)]
    return spark.createDataFrame(rows, "customer_id string, default_probability double, loan_default int")


def test_auc_and_confusion_on_worked_case(small_eval):
    assert evaluation.roc_auc(small_eval).first()["roc_auc"] == pytest.approx(0.875)
    assert evaluation.roc_auc_binned(small_eval).first()["roc_auc"] == pytest.approx(0.875)
    cells = {(r["actual"], r["predicted"]): r["count"] for r in evaluation.confusion_matrix(small_eval).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}


def test_roc_curve_area_equals_auc(spark):
    ev = jobs.evaluation_set(spark, data_dir("sf0.01"))
    points = sorted((r["fpr"], r["tpr"]) for r in evaluation.roc_curve(ev).collect())
    points = [(0.0, 0.0)] + points
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(points, points[1:]))
    assert area == pytest.approx(evaluation.roc_auc(ev).first()["roc_auc"], abs=1e-12)
    assert points[-1] == (1.0, 1.0)


def test_auc_empty_class_is_null(spark):
    ev = spark.createDataFrame([("a", 0.3, 0)], "customer_id string, default_probability double, loan_default int")
    row = evaluation.roc_auc(ev).first()
    assert row["roc_auc"] is None and row["negatives"] == 1 and row["positives"] == 0
    assert evaluation.roc_curve(ev).count() == 0


def test_fairness_alert_rounds_the_gap(spark):
    audit = spark.createDataFrame(
        [("x", "a", 0.80), ("x", "b", 0.70), ("y", "a", 0.81), ("y", "b", 0.70)],
        "attribute string, value string, approval_rate double",
    )
    alerts = {r["attribute"]: r["alert"] for r in evaluation.fairness_alert(audit).collect()}
    assert alerts == {"x": False, "y": True}


@pytest.mark.parametrize(
    "name, sql",
    [
        ("latest_scores", scores_sql.LATEST_SCORES_SQL),
        ("score_recommendation", scores_sql.SCORE_RECOMMENDATION_SQL),
        ("credit_score_decision", scores_sql.CREDIT_SCORE_DECISION_SQL),
        ("risk_gauge", scores_sql.RISK_GAUGE_SQL),
        ("top_by_credit_score", scores_sql.TOP_BY_CREDIT_SCORE_SQL),
        ("roc_auc", scores_sql.ROC_AUC_SQL),
        ("roc_curve", scores_sql.ROC_CURVE_SQL),
        ("confusion_matrix", scores_sql.CONFUSION_MATRIX_SQL),
        ("classification_report", scores_sql.CLASSIFICATION_REPORT_SQL),
        ("binary_metrics", scores_sql.BINARY_METRICS_SQL),
        ("fairness_audit", scores_sql.FAIRNESS_AUDIT_SQL),
        ("fairness_alert", scores_sql.FAIRNESS_ALERT_SQL),
    ],
)
def test_matches_reference_sql(spark, name, sql):
    root = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, root), sql, root)


def test_binned_auc_within_stated_error(spark):
    ev = jobs.evaluation_set(spark, data_dir("sf0.01"))
    exact = evaluation.roc_auc(ev).first()
    binned = evaluation.roc_auc_binned(ev).first()
    assert abs(exact["roc_auc"] - binned["roc_auc"]) <= 0.005
    assert (exact["positives"], exact["negatives"]) == (binned["positives"], binned["negatives"])


def test_binned_auc_of_crowded_scores(spark):
    """Nearly all made-up scores lie within a millionth of each other, and one lies far off."""
    scores = [0.5 + (i * 37 % 4000) * 1e-10 for i in range(4000)] + [0.999, 0.5] * 3
    ev = spark.createDataFrame([(p, int((i * 7) % 10 < 3 + 4 * (p > 0.5 + 2e-7))) for i, p in enumerate(scores)], "default_probability double, loan_default int")
    exact, binned = evaluation.roc_auc(ev).first(), evaluation.roc_auc_binned(ev).first()
    assert exact["roc_auc"] > 0.6 and abs(exact["roc_auc"] - binned["roc_auc"]) <= 0.005
    assert evaluation.roc_auc_binned(ev.limit(0)).first()["roc_auc"] is None


def trend_by_month(scores, labels):
    """Month by month over plain rows: the newest score of every customer made by then."""
    import pandas as pd

    scores = scores.assign(month=scores["scored_at"].dt.to_period("M"))
    out = []
    for month in pd.period_range(scores["month"].min(), scores["month"].max(), freq="M"):
        known = scores[scores["month"] <= month].sort_values(["scored_at", "score_id"]).groupby("customer_id").tail(1)
        known = known[known["default_probability"].notna()]
        outcomes = known["customer_id"].map(labels).dropna()
        out.append((month.end_time.date(), len(known), known["default_probability"].mean(), outcomes.mean()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_default_rate_trend_equals_a_month_by_month_count(spark, folder):
    root = data_dir(folder)
    scores = tables.risk_scores(spark, root)
    labels = tables.borrowers(spark, root).toPandas().set_index("customer_id")["loan_default"]
    got = [tuple(r) for r in jobs.default_rate_trend(spark, root).orderBy("month_end").collect()]
    want = trend_by_month(scores.toPandas(), labels)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    for g, w in zip(got, want):
        assert g[2:] == pytest.approx([None if math.isnan(x) else x for x in w[2:]])


def test_default_rate_trend_carries_scores_forward(spark):
    at = datetime.datetime
    made = [
        (1, "A", at(2024, 1, 31, 23, 59), 0.2), (2, "A", at(2024, 4, 1), None), (3, "A", at(2024, 6, 2), 0.6),
        (4, "B", at(2024, 2, 10), 0.4), (6, "B", at(2024, 2, 11), 0.9), (5, "B", at(2024, 2, 11), 0.1),
        (7, "C", at(2024, 6, 1), 0.3),
    ]
    scores = spark.createDataFrame(made, "score_id long, customer_id string, scored_at timestamp, default_probability double")
    borrowers = spark.createDataFrame([("A", 1), ("B", None)], "customer_id string, loan_default int")
    trend = lambda frame: [tuple(r)[1:] for r in default_rate_trend(frame, borrowers).orderBy("month_end").collect()]
    want = [(1, 0.2, 1.0), (2, 0.55, 1.0), (2, 0.55, 1.0), (1, 0.9, None), (1, 0.9, None), (3, 0.6, 1.0)]
    assert trend(scores) == [pytest.approx(w) for w in want]
    assert trend(scores.where("scored_at < '2024-05-01'")) == [pytest.approx(w) for w in want[:4]]
    assert trend(scores.limit(0)) == []
