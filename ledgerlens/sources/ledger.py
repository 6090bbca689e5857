"""The current ledger: versioning and validation of the raw transaction feed.

The feed delivers each transaction one or more times.  Rows that share a
``txn_ref`` are versions of one transaction and the one with the greatest
``loaded_at`` wins; rows equal in (``txn_ref``, ``loaded_at``) are identical
copies.  A winning version is valid when

* ``transaction_date`` is exactly ``YYYY-MM-DD`` naming a real calendar date,
* ``transaction_amount`` is present and not negative,
* ``transaction_type`` is exactly ``income`` or ``expense``.

Valid winners form the current ledger; invalid winners go to quarantine with
the first failed check as reason.  An older valid version never stands in for
an invalid newer one.

Versioning is one shuffle keyed by ``txn_ref``.  References are close to
unique, so the shuffle is spread evenly even when one customer owns a large
share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEDGER_COLUMNS = [
    "customer_id",
    "txn_ref",
    "transaction_date",
    "transaction_amount",
    "transaction_type",
    "narration",
    "loaded_at",
    "batch_id",
]

REJECT_COLUMNS = [
    "txn_ref",
    "customer_id",
    "loaded_at",
    "reason",
    "raw_date",
    "transaction_amount",
    "transaction_type",
]

# The two transaction types the ledger accepts, compared exactly.
FLOW_TYPES = ("income", "expense")


def parsed_date(raw: Column) -> Column:
    """The date a raw ``YYYY-MM-DD`` string names, or NULL for anything else."""
    # a cast is much faster than a date pattern, but would take shorter forms and blanks too
    return F.when(raw.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), raw.try_cast("date"))


def reject_reason(raw_date: Column, amount: Column, kind: Column) -> Column:
    """First failed check of a version ('date', 'amount', 'type'), NULL if valid."""
    return (
        F.when(parsed_date(raw_date).isNull(), F.lit("date"))
        .when(amount.isNull() | (amount < 0), F.lit("amount"))
        .when(~F.coalesce(kind.isin(*FLOW_TYPES), F.lit(False)), F.lit("type"))
    )


# Columns the analytic queries need; the long narration text and load
# bookkeeping stay out of their shuffle.
ANALYTIC_COLUMNS = [
    "customer_id",
    "txn_ref",
    "transaction_date",
    "transaction_amount",
    "transaction_type",
    "loaded_at",
]


def latest_versions(
    rows: DataFrame, columns: list[str] | None = None, keys: tuple[str, ...] = ("txn_ref",)
) -> DataFrame:
    """One row per ``keys``: the version with the greatest ``loaded_at``.

    A ``row_number() = 1`` filter over a window keyed by ``txn_ref``: Spark
    plans it as one shuffle by reference with a per-partition group limit
    before it, and ties can only occur between identical copies, so any of
    them is the same row.  ``columns`` limits what is carried through the
    shuffle.
    """
    columns = columns or LEDGER_COLUMNS
    newest = Window.partitionBy(*keys).orderBy(F.desc("loaded_at"))
    return (
        rows.select(*columns)
        .withColumn("_version", F.row_number().over(newest))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def classify_versions(versions: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid) and the parsed ``txn_date``."""
    return versions.withColumn(
        "reason",
        reject_reason(F.col("transaction_date"), F.col("transaction_amount"), F.col("transaction_type")),
    ).withColumn("txn_date", parsed_date(F.col("transaction_date")))


def to_current(classified: DataFrame, *more: str) -> DataFrame:
    """Valid classified versions in the current-ledger layout, with ``more`` of their columns."""
    return (
        classified.where(F.col("reason").isNull())
        .withColumn("transaction_date", F.col("txn_date"))
        .select(*[c for c in LEDGER_COLUMNS if c in classified.columns], *more)
    )


def to_rejects(classified: DataFrame, *more: str) -> DataFrame:
    """Invalid classified versions in the quarantine layout, with ``more`` of their columns."""
    return classified.where(F.col("reason").isNotNull()).select(
        "txn_ref",
        "customer_id",
        "loaded_at",
        "reason",
        F.col("transaction_date").alias("raw_date"),
        "transaction_amount",
        "transaction_type",
        *more,
    )


def current_ledger(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The typed current ledger: one row per valid winning version."""
    return to_current(classify_versions(latest_versions(rows, columns)))


def ledger_rejects(rows: DataFrame) -> DataFrame:
    """Quarantine: one row per ``txn_ref`` whose winning version is invalid."""
    return to_rejects(classify_versions(latest_versions(rows)))


def _copies(rows: DataFrame, extra: list[str]) -> DataFrame:
    """Distinct versions with their number of delivered copies.

    Copies are identical, so grouping by the whole version is a hash
    aggregation that Spark pre-aggregates on the map side: however many
    times one reference is redelivered, each map task sends one row per
    version to the shuffle.
    """
    keys = ["txn_ref", "loaded_at", "transaction_date", "transaction_amount", "transaction_type", *extra]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def ledger_quality_summary(rows: DataFrame, late_days: int = 30) -> DataFrame:
    """Account for every raw row as current, repeat, superseded or rejected.

    Copies are counted per version first (pre-aggregated map-side), then the
    few versions of each reference are compared by a window keyed by
    ``txn_ref``; only the small tally shuffles after that.
    """
    versions = _copies(rows, [])
    newest = F.max("loaded_at").over(Window.partitionBy("txn_ref"))
    reason = reject_reason(F.col("transaction_date"), F.col("transaction_amount"), F.col("transaction_type"))
    day = parsed_date(F.col("transaction_date"))
    late = F.coalesce(F.col("loaded_at") > F.to_timestamp(F.date_add(day, late_days)), F.lit(False))
    tagged = versions.select(
        "copies",
        (F.col("loaded_at") < newest).alias("superseded"),
        F.when(reason.isNull(), F.lit("current")).otherwise(F.concat(F.lit("rejected_"), reason)).alias("head"),
        late.cast("long").alias("late"),
    )
    parts = tagged.select(
        F.explode(
            F.when(
                F.col("superseded"),
                F.array(F.struct(F.lit("superseded").alias("outcome"), F.col("copies").alias("n"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("head").alias("outcome"), F.lit(1).cast("long").alias("n")),
                    F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("n")),
                )
            )
        ).alias("o"),
        "late",
    ).where(F.col("o.n") > 0)
    return parts.groupBy(F.col("o.outcome").alias("outcome")).agg(
        F.sum("o.n").cast("long").alias("rows"),
        F.sum(F.col("o.n") * F.col("late")).cast("long").alias("late_rows"),
    )


def ledger_counts(rows: DataFrame) -> DataFrame:
    """Raw rows, current transactions, distinct current customers, rejects.

    Copies are counted per version (pre-aggregated map-side); the newest
    version per reference is then picked among the few versions.
    """
    versions = _copies(rows, ["customer_id"])
    newest = Window.partitionBy("txn_ref").orderBy(F.desc("loaded_at"))
    delivered = F.sum("copies").over(Window.partitionBy("txn_ref"))
    winners = (
        versions.withColumn("delivered", delivered)
        .withColumn("_version", F.row_number().over(newest))
        .where(F.col("_version") == 1)
    )
    classified = classify_versions(winners)
    valid = F.col("reason").isNull()
    return classified.agg(
        F.sum("delivered").cast("long").alias("raw_rows"),
        F.count_if(valid).cast("long").alias("transactions"),
        F.count_distinct(F.when(valid, F.col("customer_id"))).cast("long").alias("customers"),
        F.count_if(~valid).cast("long").alias("rejected"),
    )


def late_arrivals(rows: DataFrame, late_days: int = 30) -> DataFrame:
    """Per load batch: delivered rows, rows loaded more than ``late_days`` after
    their (valid) transaction date, their share, and the longest delay.

    One keyed aggregation by ``batch_id``, pre-aggregated on the map side, so a
    batch holding a large share of the feed never lands whole in one task.
    """
    day = parsed_date(F.col("transaction_date"))
    delay = F.datediff(F.to_date("loaded_at"), day)
    late = F.col("loaded_at") > F.to_timestamp(F.date_add(day, late_days))
    per_batch = rows.groupBy("batch_id").agg(
        F.min(F.to_date("loaded_at")).alias("load_day"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("long").alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return per_batch.select(
        "batch_id", "load_day", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_days"
    )
