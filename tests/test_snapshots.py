"""Monthly feature snapshots: equal to a rebuild from what was loaded by then."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import cashflow
from ledgerlens.sources import ledger, tables
from ledgerlens.sources.schemas import LEDGER_ROWS
from tests.support import data_dir

COLUMNS = ["customer_id", *cashflow.FEATURE_COLUMNS]


def rebuilt(spark, rows, month_end):
    """The customer features from only the rows loaded up to the end of a month."""
    known = ledger.current_ledger(rows.where(F.to_date("loaded_at") <= F.lit(month_end)), ledger.ANALYTIC_COLUMNS)
    borrowers = spark.createDataFrame([], "customer_id string, employment_type string, gender string, age_group string, loan_default int")
    return cashflow.customer_features(known, borrowers).select(*COLUMNS).toPandas().sort_values("customer_id")


def assert_equal_rebuilds(spark, rows, snapshots, months):
    for month_end in months:
        own = snapshots[snapshots["month_end"] == month_end].sort_values("customer_id")[COLUMNS]
        pd.testing.assert_frame_equal(
            own.reset_index(drop=True), rebuilt(spark, rows, month_end).reset_index(drop=True), check_dtype=False, rtol=1e-9, atol=1e-9
        )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshots_equal_rebuilds(spark, folder):
    root = data_dir(folder)
    rows = tables.ledger_rows(spark, root)
    snapshots = jobs.feature_snapshots(spark, root).toPandas()
    months = sorted(r[0] for r in rows.select(F.last_day(F.to_date("loaded_at"))).distinct().collect())
    assert set(snapshots["month_end"]) <= set(months)
    assert not snapshots.duplicated(["customer_id", "month_end"]).any()
    assert_equal_rebuilds(spark, rows, snapshots, [months[2], months[len(months) // 2], months[-1]])
