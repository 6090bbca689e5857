"""Per-customer cash-flow operators over the current ledger.

``customer_totals`` reduces the ledger to one row per customer that holds
everything the per-customer tables need: features, spending profile, RFM and
purchase summaries are narrow projections of it (the ``*_of`` functions).  A
job that builds several of them, or that also needs the ledger's latest date,
stores this customer-sized table and reads the ledger once.

All aggregations are keyed and partial on the map side, so a customer who owns
a large share of the rows is collapsed there and never lands whole in one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INCOME = "income"
EXPENSE = "expense"

# The eight numeric customer features, in model order.
FEATURE_COLUMNS = [
    "avg_monthly_income",
    "income_volatility",
    "avg_monthly_expense",
    "expense_volatility",
    "recency",
    "frequency",
    "monetary",
    "savings_ratio",
]

ATTRIBUTE_COLUMNS = ["employment_type", "gender", "age_group", "loan_default"]

# What a customer's day adds up to on either side.
DAY_SUMS = {"inc": "decimal(28,2)", "inc_n": "long", "inc_sq": "decimal(38,4)", "exp": "decimal(28,2)", "exp_n": "long"}


def _is(kind: str) -> Column:
    return F.col("transaction_type") == F.lit(kind)


def volatility(std: Column, mean: Column, n: Column) -> Column:
    """Sample deviation over mean; 0 for a single observation or a zero mean."""
    return F.when((n > 1) & (mean != 0), std / mean).otherwise(F.lit(0.0))


def savings_ratio(income: Column, expense: Column) -> Column:
    """(income - expense) / income, dividing by 1 for zero income, clipped to [-1, 1]."""
    denominator = F.when(income == 0, F.lit(1.0)).otherwise(income)
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (income - expense) / denominator))


def latest_of(aggregated: DataFrame, column: str) -> Column:
    """Ledger-wide maximum of a per-customer latest date, as a scalar subquery.

    The subquery reads ``aggregated`` once more, so that table should be stored
    when it comes from a large ledger.
    """
    return aggregated.agg(F.max(column)).scalar()


def ledger_enrich(ledger: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Each current-ledger row with its borrower's attributes and label.

    The borrower table is customer-sized: Spark broadcasts it when its file
    statistics are under the broadcast threshold; otherwise the join is a
    sort-merge join on ``customer_id`` in which adaptive execution splits the
    partition of a very busy customer (``spark.sql.adaptive.skewJoin``).
    """
    attrs = borrowers.select("customer_id", *ATTRIBUTE_COLUMNS)
    return ledger.join(attrs, "customer_id", "left").select(
        "txn_ref",
        "customer_id",
        "transaction_date",
        "transaction_amount",
        "transaction_type",
        *ATTRIBUTE_COLUMNS,
    )


def customer_attributes(enriched: DataFrame) -> DataFrame:
    """Distinct (customer, attributes) rows of an enriched ledger.

    A customer whose attributes vary between rows gets one row per distinct
    combination, which the features build then rejects as a duplicate key.
    """
    return enriched.select("customer_id", *ATTRIBUTE_COLUMNS).distinct()


def first_attributes(enriched: DataFrame) -> DataFrame:
    """Employment type and label from each customer's earliest row (ties by reference)."""
    first = F.min(F.struct("transaction_date", "txn_ref", "employment_type", "loan_default")).alias("f")
    return enriched.groupBy("customer_id").agg(first).select(
        "customer_id", "f.employment_type", "f.loan_default"
    )


def monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Exact totals per customer, calendar month (labelled by its last day) and type."""
    return ledger.groupBy(
        "customer_id",
        F.last_day("transaction_date").alias("month_end"),
        "transaction_type",
    ).agg(
        F.sum("transaction_amount").cast("decimal(28,2)").alias("total"),
        F.count(F.lit(1)).alias("tx_count"),
    )


def cash_flow_stability(monthly: DataFrame) -> DataFrame:
    """Mean monthly total and volatility per customer and type over months with flows."""
    total = F.col("total").cast("double")
    return (
        monthly.groupBy("customer_id", "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.avg(total).alias("avg_monthly"),
            F.stddev_samp(total).alias("std"),
        )
        .select(
            "customer_id",
            "transaction_type",
            "months",
            "avg_monthly",
            volatility(F.col("std"), F.col("avg_monthly"), F.col("months")).alias("volatility"),
        )
    )


def customer_totals(ledger: DataFrame) -> DataFrame:
    """One row per customer with its sums and dates over days and months.

    ``inc`` and ``exp`` columns are the two sides.  Days and months count on a
    side only where it has transactions.  ``first_total`` is what the customer
    spent on its first day with expenses.
    """
    amount = F.col("transaction_amount")
    return totals_of_days(ledger.groupBy("customer_id", "transaction_date").agg(
        F.sum(F.when(_is(INCOME), amount)).alias("inc"),
        F.count_if(_is(INCOME)).alias("inc_n"),
        F.sum(F.when(_is(INCOME), amount * amount)).alias("inc_sq"),
        F.sum(F.when(_is(EXPENSE), amount)).alias("exp"),
        F.count_if(_is(EXPENSE)).alias("exp_n"),
    ))


def signed_days(changes: DataFrame) -> DataFrame:
    """Signed ledger changes (``sign`` 1 or -1) summed by customer and day: what they add to the days before."""
    sign, amount = F.col("sign"), F.col("transaction_amount")
    signed = lambda kind, value: F.sum(F.when(_is(kind), F.when(sign < 0, -value).otherwise(value)))
    count = lambda kind: F.coalesce(F.sum(F.when(_is(kind), sign)), F.lit(0)).cast("long")
    return changes.groupBy("customer_id", "transaction_date").agg(
        signed(INCOME, amount).cast("decimal(28,2)").alias("inc"),
        count(INCOME).alias("inc_n"),
        signed(INCOME, amount * amount).cast("decimal(38,4)").alias("inc_sq"),
        signed(EXPENSE, amount).cast("decimal(28,2)").alias("exp"),
        count(EXPENSE).alias("exp_n"),
    )


def added_days(days: DataFrame) -> DataFrame:
    """Days of ``signed_days`` added up: one row for each customer and day that still has transactions.

    A customer has few days, so all of them can meet in one task, where their
    totals are built without another shuffle.
    """
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in DAY_SUMS.items()]
    added = days.repartition("customer_id").groupBy("customer_id", "transaction_date").agg(*sums)
    sides = {c: F.when(F.col(n) > 0, F.col(c)) for c, n in (("inc", "inc_n"), ("inc_sq", "inc_n"), ("exp", "exp_n"))}
    return added.where((F.col("inc_n") > 0) | (F.col("exp_n") > 0)).withColumns(sides)


def totals_of_days(days: DataFrame) -> DataFrame:
    """``customer_totals`` from one row for each customer and day with transactions."""
    day = F.col("transaction_date")
    spent_on = F.when(F.col("exp").isNotNull(), day)
    months = days.groupBy("customer_id", F.last_day(day).alias("month_end")).agg(
        *[F.sum(c).alias(c) for c in ("inc", "inc_n", "inc_sq", "exp", "exp_n")],
        F.count("exp").alias("exp_days"),
        F.min_by("exp", spent_on).alias("first_total"),
        F.min(spent_on).alias("first_exp"),
        F.max(spent_on).alias("last_exp"),
        F.max(day).alias("last_any"),
    )
    inc, exp = F.col("inc").cast("double"), F.col("exp").cast("double")
    return months.groupBy("customer_id").agg(
        F.count("inc").alias("inc_months"),
        F.avg(inc).alias("inc_mean"),
        F.stddev_samp(inc).alias("inc_std"),
        F.count("exp").alias("exp_months"),
        F.avg(exp).alias("exp_mean"),
        F.stddev_samp(exp).alias("exp_std"),
        *[F.sum(c).alias(f"{c}_sum") for c in ("inc", "inc_sq", "exp")],
        *[F.sum(c).alias(c) for c in ("inc_n", "exp_n", "exp_days")],
        F.min_by("first_total", "first_exp").alias("first_total"),
        F.min("first_exp").alias("first_exp"),
        *[F.max(c).alias(c) for c in ("last_exp", "last_any")],
    )


def expense_rfm_of(totals: DataFrame) -> DataFrame:
    """Days since last expense (to the ledger's latest date), expense count and sum."""
    as_of = latest_of(totals, "last_any")
    return totals.where(F.col("exp_n") > 0).select(
        "customer_id",
        F.datediff(as_of, F.col("last_exp")).alias("recency"),
        F.col("exp_n").cast("long").alias("frequency"),
        F.col("exp_sum").cast("decimal(28,2)").alias("monetary"),
    )


def expense_rfm(ledger: DataFrame) -> DataFrame:
    return expense_rfm_of(customer_totals(ledger))


def customer_features_of(totals: DataFrame, borrowers: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The customer features table: one row per customer with income.

    A month without transactions on one side is skipped on that side.
    Customers without expenses get 0 for the six expense columns.  ``as_of``
    overrides the ledger's latest date (for partial rebuilds).
    """
    if as_of is None:
        as_of = latest_of(totals, "last_any")
    has_exp = F.col("exp_months") > 0
    avg_income = F.col("inc_mean")
    avg_expense = F.when(has_exp, F.col("exp_mean")).otherwise(F.lit(0.0))
    features = totals.where(F.col("inc_months") > 0).select(
        "customer_id",
        avg_income.alias("avg_monthly_income"),
        volatility(F.col("inc_std"), avg_income, F.col("inc_months")).alias("income_volatility"),
        avg_expense.alias("avg_monthly_expense"),
        F.when(has_exp, volatility(F.col("exp_std"), F.col("exp_mean"), F.col("exp_months")))
        .otherwise(F.lit(0.0))
        .alias("expense_volatility"),
        F.when(has_exp, F.datediff(as_of, F.col("last_exp"))).otherwise(F.lit(0)).alias("recency"),
        F.when(has_exp, F.col("exp_n")).otherwise(F.lit(0)).cast("long").alias("frequency"),
        F.when(has_exp, F.col("exp_sum").cast("double")).otherwise(F.lit(0.0)).alias("monetary"),
        savings_ratio(avg_income, avg_expense).alias("savings_ratio"),
    )
    attrs = borrowers.select("customer_id", *ATTRIBUTE_COLUMNS)
    return features.join(attrs, "customer_id", "left")


def customer_features(ledger: DataFrame, borrowers: DataFrame, as_of: Column | None = None) -> DataFrame:
    return customer_features_of(customer_totals(ledger), borrowers, as_of)


def spending_features_of(totals: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Legacy spending profile: one row per customer with an expense.

    Income figures are over income transactions, not months.  Their variance
    comes from exact sums.
    """
    as_of = latest_of(totals, "last_any")
    total_income = F.coalesce(F.col("inc_sum").cast("double"), F.lit(0.0))
    monetary = F.col("exp_sum").cast("double")
    recency = F.datediff(as_of, F.col("last_exp"))
    n, income = F.col("inc_n"), F.col("inc_sum").cast("decimal(28,2)")
    variance = (n * F.col("inc_sq_sum") - income * income).cast("double") / (n * (n - 1))
    shaped = totals.where(F.col("exp_n") > 0).select(
        "customer_id",
        recency.alias("recency"),
        F.col("exp_n").cast("long").alias("frequency"),
        monetary.alias("monetary"),
        total_income.alias("total_income"),
        F.when(n > 1, variance).otherwise(F.lit(0.0)).alias("income_variance"),
        n.cast("long").alias("income_freq"),
        F.when(total_income > 0, monetary / total_income).otherwise(F.lit(1.0)).alias("expense_ratio"),
        (recency / F.col("exp_n")).alias("transaction_consistency"),
    )
    attrs = borrowers.select("customer_id", "employment_type", "loan_default")
    return shaped.join(attrs, "customer_id", "left")


def spending_features(ledger: DataFrame, borrowers: DataFrame) -> DataFrame:
    return spending_features_of(customer_totals(ledger), borrowers)


def purchase_summary_of(totals: DataFrame) -> DataFrame:
    """Repeat-purchase summary per customer from expense days.

    frequency = purchase days - 1; recency = first to last purchase day;
    T = first purchase day to the ledger's latest expense; monetary_value =
    mean day total excluding the first day (0 without repeat days).
    """
    end = latest_of(totals, "last_exp")
    days = F.col("exp_days")
    repeat_mean = (F.col("exp_sum") - F.col("first_total")).cast("double") / (days - 1)
    return totals.where(days > 0).select(
        "customer_id",
        (days - 1).cast("double").alias("frequency"),
        F.datediff("last_exp", "first_exp").cast("double").alias("recency"),
        F.datediff(end, F.col("first_exp")).cast("double").alias("T"),
        F.when(days > 1, repeat_mean).otherwise(F.lit(0.0)).alias("monetary_value"),
    )


def purchase_summary(ledger: DataFrame) -> DataFrame:
    return purchase_summary_of(customer_totals(ledger))


def holdout_summary(ledger: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Purchase summary up to ``cutoff`` beside what each customer spent after it.

    Both sides come from the same aggregation over expense days.  T counts to
    the cutoff.  ``latest`` is the customer's last expense day of all.
    Customers whose first expense comes after the cutoff are included, with a
    null frequency: their days still count for how far the ledger reaches.
    """
    days = ledger.where(_is(EXPENSE)).groupBy("customer_id", "transaction_date").agg(
        F.sum("transaction_amount").alias("day_total")
    )
    day, total = F.col("transaction_date"), F.col("day_total")
    before = day <= F.lit(cutoff)
    per_customer = days.groupBy("customer_id").agg(
        F.min(day).alias("first"),
        F.max(F.when(before, day)).alias("last"),
        F.count_if(before).alias("n"),
        F.sum(F.when(before, total)).alias("sum_total"),
        F.min_by(total, day).alias("first_total"),
        F.count_if(~before).alias("actual_purchases"),
        F.coalesce(F.sum(F.when(~before, total)), F.lit(0)).cast("decimal(28,2)").alias("actual_spend"),
        F.max(day).alias("latest"),
    )
    repeat_mean = (F.col("sum_total") - F.col("first_total")).cast("double") / (F.col("n") - 1)
    return per_customer.select(
        "customer_id",
        F.when(F.col("n") > 0, F.col("n") - 1).cast("double").alias("frequency"),
        F.datediff("last", "first").cast("double").alias("recency"),
        F.datediff(F.lit(cutoff), F.col("first")).cast("double").alias("T"),
        F.when(F.col("n") > 1, repeat_mean).otherwise(F.lit(0.0)).alias("monetary_value"),
        F.col("actual_purchases").cast("long").alias("actual_purchases"),
        "actual_spend",
        "latest",
    )


def span_summary_of(totals: DataFrame) -> DataFrame:
    """Legacy summary: expense span in days and 30-day months, age T, mean expense."""
    end = latest_of(totals, "last_exp")
    span = F.datediff("last_exp", "first_exp").cast("double")
    return totals.where(F.col("exp_n") > 0).select(
        "customer_id",
        (span / 30.0).alias("frequency"),
        span.alias("recency"),
        F.datediff(end, F.col("first_exp")).cast("double").alias("T"),
        (F.col("exp_sum").cast("double") / F.col("exp_n")).alias("monetary_value"),
    )


def span_summary(ledger: DataFrame) -> DataFrame:
    return span_summary_of(customer_totals(ledger))


def clv_heuristic(rfm: DataFrame) -> DataFrame:
    """Fallback value frequency * monetary / (recency + 1); retention left NULL."""
    value = F.col("frequency") * F.col("monetary").cast("double") / (F.col("recency") + 1)
    return rfm.select(
        "customer_id",
        value.cast("double").alias("heuristic_clv"),
        F.lit(None).cast("double").alias("retention"),
    )


def distinct_customers_approx(ledger: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct customers per type and overall, with exact row counts."""
    per_type = ledger.rollup("transaction_type").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping("transaction_type").alias("g"),
    )
    return per_type.select(
        F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("transaction_type")).alias("transaction_type"),
        F.col("customers").cast("long"),
        F.col("rows").cast("long"),
    )


def portfolio_kpis(features: DataFrame) -> DataFrame:
    """Customers, mean savings ratio and default rate, each customer weighted once."""
    return features.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("savings_ratio").alias("mean_savings_ratio"),
        F.avg(F.col("loan_default").cast("double")).alias("default_rate"),
        F.count("loan_default").cast("long").alias("labelled"),
    )
