"""The customer master: exact ids first, plainer ones only where they name one borrower."""

import datetime

import pytest

from ledgerlens import jobs
from ledgerlens.operators.customers import exact_matches, reconciled_attributes
from ledgerlens.sources import tables
from tests.support import data_dir


def master(spark, borrowers):
    rows = [(i, "gig", None, "18-25", n % 2, datetime.date(2023, 1, 1), None) for n, i in enumerate(borrowers)]
    return spark.createDataFrame(
        rows, "customer_id string, employment_type string, gender string, age_group string, loan_default int, "
        "onboarded_on date, updated_at timestamp"
    )


def test_ids_are_reconciled(spark):
    customers = ["C1", "C1", "c1 ", "C2 ", "c3", " C4", "c4", "C5", "É6", "C7x"]
    borrowers = ["C1", "C2", "C3", "c3 ", "C4", "é6", "C8"]
    ledger = spark.createDataFrame([(c,) for c in customers], "customer_id string")
    frame = master(spark, borrowers)
    got = sorted((r.customer_id, r.match, r.borrower_id, r.loan_default, r.transactions)
                 for r in reconciled_attributes(exact_matches(ledger, frame), frame).collect())
    assert got == sorted([
        ("C1", "exact", "C1", 0, 2),
        ("c1 ", "variant", "C1", 0, 1),
        ("C2 ", "variant", "C2", 1, 1),
        ("c3", "ledger_only", None, None, 1),      # two borrowers look like it
        ("C3", "borrower_only", "C3", 0, 0),
        ("c3 ", "borrower_only", "c3 ", 1, 0),
        (" C4", "variant", "C4", 0, 1),
        ("c4", "variant", "C4", 0, 1),
        ("C5", "ledger_only", None, None, 1),
        ("É6", "ledger_only", None, None, 1),      # only A to Z lose their case
        ("é6", "borrower_only", "é6", 1, 0),
        ("C7x", "ledger_only", None, None, 1),
        ("C8", "borrower_only", "C8", 0, 0),
    ])
    assert reconciled_attributes(exact_matches(ledger.limit(0), frame.limit(0)), frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_transaction_and_borrower_is_there(spark, folder):
    root = data_dir(folder)
    got = jobs.customer_attributes(spark, root).toPandas()
    assert got["transactions"].sum() == jobs.current_ledger(spark, root).count()
    assert not got["customer_id"].duplicated().any()
    ids = {r[0] for r in tables.borrowers(spark, root).select("customer_id").collect()}
    assert set(got["borrower_id"].dropna()) == ids
    assert (got["borrower_id"].isna() == (got["match"] == "ledger_only")).all()
