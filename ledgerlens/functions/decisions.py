"""Credit decisions as Column expressions.

Three decision rules coexist, each kept as its own expression:

* ``recommendation`` works on P(default) with cut-offs 0.20 and 0.50;
* ``credit_score`` and ``score_decision`` work on a 0 to 1000 score;
* ``risk_gauge`` and ``risk_band`` map that score onto an 850-point gauge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recommendation cut-offs on P(default): below the first approve, below the
# second review, otherwise (or when missing) reject.
APPROVE_BELOW = 0.20
REVIEW_BELOW = 0.50

# Credit-score bands: at least 700 approve, 550 to 699 review, else reject.
SCORE_APPROVE_FROM = 700
SCORE_REVIEW_FROM = 550

# The profile gauge shows the score on a 0-100 dial of an 850-point scale
# (score / 8.5); gauge values below 40 are high risk, below 70 medium,
# otherwise low.
GAUGE_MAX_SCORE = 850
HIGH_RISK_BELOW = 40
MEDIUM_RISK_BELOW = 70

# A score above this probability predicts default (class 1).
CLASS_THRESHOLD = 0.5


def recommendation(p: Column) -> Column:
    return (
        F.when(p < APPROVE_BELOW, F.lit("Approve"))
        .when(p < REVIEW_BELOW, F.lit("Review"))
        .otherwise(F.lit("Reject"))
    )


def credit_score(p: Column) -> Column:
    """(1 - p) * 1000 in double precision, truncated toward zero; NULL stays NULL."""
    return ((F.lit(1.0) - p) * F.lit(1000.0)).cast("int")


def score_decision(score: Column) -> Column:
    return (
        F.when(score >= SCORE_APPROVE_FROM, F.lit("Approve"))
        .when(score >= SCORE_REVIEW_FROM, F.lit("Review"))
        .otherwise(F.lit("Reject"))
    )


def risk_gauge(score: Column, max_score: int = GAUGE_MAX_SCORE) -> Column:
    return F.floor(score / F.lit(max_score / 100.0)).cast("int")


def risk_band(gauge: Column) -> Column:
    return (
        F.when(gauge < HIGH_RISK_BELOW, F.lit("High"))
        .when(gauge < MEDIUM_RISK_BELOW, F.lit("Medium"))
        .when(gauge.isNotNull(), F.lit("Low"))
    )


def predicted_class(p: Column) -> Column:
    """1 when P(default) exceeds one half, else 0 (a missing score predicts 0)."""
    return F.when(p > CLASS_THRESHOLD, F.lit(1)).otherwise(F.lit(0))
