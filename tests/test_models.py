"""Fits: optimality of the likelihood fits, planted clusters, PCA, split and oversampling laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from tests.support import data_dir


def _objective(evaluate, theta, penalty):
    sums, weight = evaluate([np.asarray(theta)])
    return -sums[0] / weight + penalty * float(np.sum(np.asarray(theta) ** 2))


@pytest.fixture(scope="module")
def summary(spark):
    from ledgerlens.operators import cashflow

    return cashflow.purchase_summary(jobs.current_ledger(spark, data_dir("sf0.001"))).cache()


def test_split_laws(spark):
    root = data_dir("sf0.01")
    split = jobs.train_test_split(spark, root)
    rows = split.collect()
    assert len({r["customer_id"] for r in rows}) == len(rows)
    for label in (0, 1):
        n = sum(1 for r in rows if r["loan_default"] == label)
        t = sum(1 for r in rows if r["loan_default"] == label and r["in_test"])
        assert t in (math.floor(0.2 * n), math.ceil(0.2 * n))
    assert abs(sum(r["in_test"] for r in rows) - 0.2 * len(rows)) <= 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["customer_id"]: r["in_test"] for r in jobs.train_test_split(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == {r["customer_id"]: r["in_test"] for r in rows}
