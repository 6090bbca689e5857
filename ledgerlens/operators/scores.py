"""Risk-score log operators: latest scores and per-score decisions.

The latest score per key is a keyed ``max`` over a struct led by
``scored_at`` then ``score_id``; Spark aggregates partially on the map side,
so a customer with many scores costs no more than its number of map tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import decisions as D


def latest_scores(scores: DataFrame, keys: tuple[str, ...] = ("customer_id", "model_version")) -> DataFrame:
    """One row per key: the score with the greatest scored_at, ties by greater score_id.

    A newest score with a NULL probability is kept as it is.
    """
    newest = F.max(F.struct("scored_at", "score_id", "default_probability")).alias("s")
    return scores.groupBy(*keys).agg(newest).select(
        *keys, "s.score_id", "s.scored_at", "s.default_probability"
    )


def merge_latest_scores(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert new scores into a latest-score table; merging twice changes nothing."""
    cols = ["customer_id", "model_version", "score_id", "scored_at", "default_probability"]
    return latest_scores(current.select(*cols).unionByName(incoming.select(*cols)))


def score_recommendation(scores: DataFrame) -> DataFrame:
    p = F.col("default_probability")
    return scores.select(
        "score_id", "customer_id", "default_probability", D.recommendation(p).alias("recommendation")
    )


def credit_score_decision(scores: DataFrame) -> DataFrame:
    score = D.credit_score(F.col("default_probability"))
    return scores.select(
        "score_id",
        "customer_id",
        score.alias("credit_score"),
        D.score_decision(score).alias("decision"),
    )


def risk_gauge(decided: DataFrame) -> DataFrame:
    gauge = D.risk_gauge(F.col("credit_score"))
    return decided.select("score_id", "credit_score", gauge.alias("gauge"), D.risk_band(gauge).alias("risk_band"))


def top_by_credit_score(scores: DataFrame, n: int = 5) -> DataFrame:
    """The n customers with the highest credit score on their latest score.

    ``orderBy().limit(n)`` plans as a per-partition top-n and a merge of n rows
    per partition; the rank is numbered over those n rows only.
    """
    latest = latest_scores(scores, ("customer_id",))
    scored = latest.select(
        "customer_id", D.credit_score(F.col("default_probability")).alias("credit_score"), "scored_at"
    ).where(F.col("credit_score").isNotNull())
    top = scored.orderBy(F.desc("credit_score"), F.asc("customer_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("credit_score"), F.asc("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "credit_score", "scored_at")


def default_rate_trend(scores: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Expected and actual default rate of the scored portfolio at every month end.

    Each customer counts with the newest score made by then, whatever the
    model, until a newer one replaces it.  Instead of a row per customer and
    month, a newest score adds its value in its own month and takes back the
    one before it, and running sums over the months give the rates.  Scores
    are first reduced to one per customer and month, so a customer with very
    many scores is a few rows in the window.  Probabilities are summed as
    decimals: what is added can be taken back exactly.
    """
    month = F.last_day(F.to_date("scored_at")).alias("month_end")
    newest = F.max(F.struct("scored_at", "score_id", "default_probability")).alias("s")
    held = scores.where(F.col("scored_at").isNotNull()).groupBy("customer_id", month).agg(newest)
    labels = borrowers.select("customer_id", F.col("loan_default").alias("_label"))
    held = held.select("customer_id", "month_end", F.col("s.default_probability").alias("_p")).join(labels, "customer_id", "left")

    scored, known = F.col("_p").isNotNull(), F.col("_p").isNotNull() & F.col("_label").isNotNull()
    values = {
        "customers": scored.cast("long"),
        "expected": F.coalesce(F.col("_p"), F.lit(0.0)).cast("decimal(30,18)"),
        "outcomes": known.cast("long"),
        "defaults": F.when(known, F.col("_label")).otherwise(0).cast("long"),
    }
    own = Window.partitionBy("customer_id").orderBy("month_end")
    steps = held.select("customer_id", "month_end", *[v.alias(c) for c, v in values.items()])
    steps = steps.select("month_end", *[(F.col(c) - F.coalesce(F.lag(c).over(own), F.lit(0))).alias(c) for c in values])
    steps = steps.groupBy("month_end").agg(*[F.sum(c).alias(c) for c in values])

    span = steps.agg(F.min("month_end").alias("a"), F.max("month_end").alias("b")).where(F.col("a").isNotNull())
    firsts = F.sequence(F.trunc("a", "month"), F.trunc("b", "month"), F.expr("interval 1 month"))
    months = span.select(F.explode(firsts).alias("day")).select(F.last_day("day").alias("month_end"))
    upto = Window.orderBy("month_end")  # one row a month
    sums = months.join(steps, "month_end", "left").select(
        "month_end", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in values]
    )
    return sums.select(
        "month_end",
        F.col("customers").cast("long").alias("customers"),
        F.when(F.col("customers") > 0, F.col("expected").cast("double") / F.col("customers")).alias("expected_default_rate"),
        F.when(F.col("outcomes") > 0, F.col("defaults") / F.col("outcomes")).alias("actual_default_rate"),
    )
