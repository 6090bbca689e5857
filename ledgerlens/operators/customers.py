"""One customer master from the ledger's customers and the borrower master.

Ids in the feed are typed by other systems, so some differ from the master's
only by case or by spaces around them.  The exact id decides first.  A plainer
form of it is used only where it names a single borrower, since two borrowers
whose ids look alike must not be mixed up.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cashflow import ATTRIBUTE_COLUMNS


def plain_id(raw: Column) -> Column:
    """An id without spaces around it and with A-Z in lower case."""
    return F.translate(F.trim(raw), string.ascii_uppercase, string.ascii_lowercase)


def exact_matches(ledger: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Every ledger customer with its transactions, and every borrower, joined on equal ids.

    ``transactions`` is null for borrowers without a customer, ``borrower_id``
    for customers without a borrower.  The ledger is counted by customer before
    the join, so a busy customer is one row in it.
    """
    counts = ledger.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
    master = borrowers.select(F.col("customer_id").alias("borrower_id"), *ATTRIBUTE_COLUMNS)
    return counts.join(master, F.col("customer_id") == F.col("borrower_id"), "full")


def reconciled_attributes(matched: DataFrame, borrowers: DataFrame) -> DataFrame:
    """One row per ledger customer, and one per borrower that none of them matches.

    ``matched`` is what ``exact_matches`` gives; it is read several times, so it
    should be stored.  ``match`` says how the borrower was found: exact,
    variant (only the plainer id agrees, with this borrower alone), ledger_only
    or borrower_only.
    """
    found = ["borrower_id", *ATTRIBUTE_COLUMNS]
    exact = matched.where(F.col("transactions").isNotNull() & F.col("borrower_id").isNotNull())
    missing = matched.where(F.col("borrower_id").isNull()).select("customer_id", "transactions")
    alone = matched.where(F.col("transactions").isNull())

    master = borrowers.select(F.struct(F.col("customer_id").alias("borrower_id"), *ATTRIBUTE_COLUMNS).alias("b"))
    single = master.groupBy(plain_id(F.col("b.borrower_id")).alias("plain")).agg(
        F.count(F.lit(1)).alias("alike"), F.any_value("b").alias("b")
    )
    variants = missing.join(single.where("alike = 1"), plain_id(F.col("customer_id")) == F.col("plain"), "left")
    variants = variants.select("customer_id", "transactions", *[F.col(f"b.{c}").alias(c) for c in found])
    used = variants.select("borrower_id").distinct()

    def rows(part: DataFrame, match: Column, customer: str = "customer_id") -> DataFrame:
        transactions = F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions")
        return part.select(F.col(customer).alias("customer_id"), match.alias("match"), *found, transactions)

    variant = F.when(F.col("borrower_id").isNotNull(), "variant").otherwise("ledger_only")
    return (
        rows(exact, F.lit("exact"))
        .unionByName(rows(variants, variant))
        .unionByName(rows(alone.join(used, "borrower_id", "left_anti"), F.lit("borrower_only"), "borrower_id"))
    )
