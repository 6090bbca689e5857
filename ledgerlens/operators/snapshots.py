"""Customer features as they were known at the end of every month.

The feed has two times: when a transaction happened and when a version of it
was loaded.  A version counts from the month it was loaded in until a newer
version of the same transaction is loaded.  So the feed is read once and each
version becomes at most two signed changes, one when it starts to count and
one when it ends.  Changes add up to per-customer steps, and running sums over
the load months give every snapshot.  No month is rebuilt from the ledger.

Latest dates cannot be taken back by a signed change.  A version that is never
replaced carries its date on to all later snapshots; one that is replaced
gives it to each month that it lasts.

Sums of squares are kept as exact decimals, so deviations do not lose digits
however often amounts are added and taken back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cashflow import EXPENSE, INCOME, savings_ratio, volatility
from ledgerlens.sources.ledger import ANALYTIC_COLUMNS, classify_versions

MONEY = "decimal(28,2)"
SQUARE = "decimal(38,4)"
SUMS = ["inc_months", "inc", "inc_sq", "exp_months", "exp", "exp_sq", "exp_n"]


def month_number(day: Column) -> Column:
    """Months since year 0, so that consecutive months are consecutive numbers."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def counted_versions(rows: DataFrame) -> DataFrame:
    """The last version of each transaction in each load month, with the months it counts for.

    ``since`` is its load month, ``until`` the one in which a newer version
    came, null if none did.  Invalid versions have a reason; they count for
    nothing but still end the version before them.
    """
    own = Window.partitionBy("txn_ref").orderBy("loaded_at")
    months = rows.select(*ANALYTIC_COLUMNS).withColumn("since", month_number(F.to_date("loaded_at")))
    months = months.withColumn("until", F.lead("since").over(own))
    return classify_versions(months.where(F.col("until").isNull() | (F.col("until") > F.col("since"))))


def monthly_changes(versions: DataFrame) -> DataFrame:
    """Signed changes of each customer's monthly totals, by the load month they come with.

    Besides the sums, each row has the latest dates of versions that go on
    counting (``lasting``) and of those that count for this month but are
    replaced later (``passing``).  Rows without a customer only show that
    something was loaded in a month.
    """
    valid, until = F.col("reason").isNull(), F.col("until")
    since, no_day = F.col("since"), F.lit(None).cast("date")

    def step(month: Column, sign: int, lasting: Column, passing: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(sign).alias("sign"), lasting.alias("lasting"), passing.alias("passing"))

    replaced = F.concat(
        F.array(step(since, 1, no_day, F.col("txn_date")), step(until, -1, no_day, no_day)),
        F.transform(
            F.filter(F.sequence(since, until - 1), lambda month: month > since),
            lambda month: step(month, 0, no_day, F.col("txn_date")),
        ),
    )
    steps = F.when(~valid, F.array(step(since, 0, no_day, no_day))).when(
        until.isNotNull(), replaced
    ).otherwise(F.array(step(since, 1, F.col("txn_date"), no_day)))
    changes = versions.select(
        F.when(valid, F.col("customer_id")).alias("customer_id"),
        F.when(valid, F.last_day("txn_date")).alias("month_end"),
        "transaction_type", "transaction_amount", since.alias("_since"), F.inline(steps),
    )
    income, expense = F.col("transaction_type") == INCOME, F.col("transaction_type") == EXPENSE
    change = F.col("sign") * F.col("transaction_amount")
    return changes.groupBy("customer_id", "month_end", "month").agg(
        F.coalesce(F.sum(F.when(income, change)), F.lit(0)).cast(MONEY).alias("inc"),
        F.coalesce(F.sum(F.when(income, F.col("sign"))), F.lit(0)).alias("inc_n"),
        F.coalesce(F.sum(F.when(expense, change)), F.lit(0)).cast(MONEY).alias("exp"),
        F.coalesce(F.sum(F.when(expense, F.col("sign"))), F.lit(0)).alias("exp_n"),
        *[F.max(kind).alias(kind) for kind in ("lasting", "passing")],
        *[F.max(F.when(expense, F.col(kind))).alias(f"{kind}_exp") for kind in ("lasting", "passing")],
        F.max(F.col("month") == F.col("_since")).alias("loaded"),
    )


def customer_steps(changes: DataFrame) -> DataFrame:
    """How each load month changes a customer's sums over calendar months.

    A calendar month counts on a side while it has transactions there.  Its
    share in the sum of squares changes from the square of its old total to
    that of the new one.
    """
    upto = Window.partitionBy("customer_id", "month_end").orderBy("month")
    totals = changes.where(F.col("customer_id").isNotNull())
    for side in ("inc", "exp"):
        totals = totals.withColumn(f"{side}_total", F.sum(side).over(upto).cast(MONEY))
        totals = totals.withColumn(f"{side}_held", F.sum(f"{side}_n").over(upto))
    sums = {"exp_n": F.col("exp_n")}
    for side in ("inc", "exp"):
        total, held = F.col(f"{side}_total"), F.col(f"{side}_held")
        before = (total - F.col(side)).cast(MONEY)
        sums[side] = F.col(side)
        sums[f"{side}_sq"] = (total * total).cast(SQUARE) - (before * before).cast(SQUARE)
        sums[f"{side}_months"] = (held > 0).cast("int") - (held > F.col(f"{side}_n")).cast("int")
    return totals.groupBy("customer_id", "month").agg(
        *[F.sum(sums[name]).alias(name) for name in SUMS],
        *[F.max(c).alias(c) for c in ("lasting_exp", "passing_exp")],
    )


def _deviation(squares: str, total: str, n: str) -> Column:
    """Sample standard deviation from exact sums; null for fewer than two values."""
    count = F.col(n).cast("decimal(10,0)")
    spread = (count * F.col(squares)).cast(SQUARE) - (F.col(total) * F.col(total)).cast(SQUARE)
    return F.when(F.col(n) > 1, F.sqrt(spread.cast("double") / (F.col(n) * (F.col(n) - 1))))


def feature_snapshots(changes: DataFrame) -> DataFrame:
    """One row for each month with loads and each customer with income by then.

    ``changes`` is what ``monthly_changes`` gives; it is read several times, so
    it should be stored.  The columns and rules are those of the customer
    features, without the borrower's attributes, which have no history.
    """
    loads = changes.where("loaded").select("month").distinct()
    latest = changes.groupBy("month").agg(F.max("lasting").alias("lasting"), F.max("passing").alias("passing"))
    so_far = Window.orderBy("month")  # one row a month
    latest = latest.select("month", F.greatest(F.max("lasting").over(so_far), "passing").alias("as_of"))
    months = loads.join(latest, "month")

    steps = customer_steps(changes)
    calendar = loads.agg(F.collect_set("month")).scalar()
    first = steps.groupBy("customer_id").agg(F.min("month").alias("first")).withColumn("calendar", calendar)
    later = F.filter("calendar", lambda month: month >= F.col("first"))
    every = first.select("customer_id", F.explode(later).alias("month"))

    own = Window.partitionBy("customer_id").orderBy("month")
    money = {"inc": MONEY, "exp": MONEY, "inc_sq": SQUARE, "exp_sq": SQUARE}
    known = every.join(steps, ["customer_id", "month"], "left").select(
        "customer_id", "month",
        *[F.coalesce(F.sum(c).over(own), F.lit(0)).cast(money.get(c, "long")).alias(c) for c in SUMS],
        F.greatest(F.max("lasting_exp").over(own), "passing_exp").alias("last_exp"),
    )
    known = known.where("inc_months > 0").join(F.broadcast(months), "month")
    has_exp = F.col("exp_months") > 0
    income = F.col("inc").cast("double") / F.col("inc_months")
    expense = F.when(has_exp, F.col("exp").cast("double") / F.col("exp_months")).otherwise(0.0)
    return known.select(
        "customer_id",
        _month_end(F.col("month")).alias("month_end"),
        income.alias("avg_monthly_income"),
        volatility(_deviation("inc_sq", "inc", "inc_months"), income, F.col("inc_months")).alias("income_volatility"),
        expense.alias("avg_monthly_expense"),
        volatility(_deviation("exp_sq", "exp", "exp_months"), expense, F.col("exp_months")).alias("expense_volatility"),
        F.when(has_exp, F.datediff("as_of", "last_exp")).otherwise(0).alias("recency"),
        F.col("exp_n").cast("long").alias("frequency"),
        F.col("exp").cast("double").alias("monetary"),
        savings_ratio(income, expense).alias("savings_ratio"),
    )
