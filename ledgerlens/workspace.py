"""Where jobs persist the tables they build.

Tables go under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Each run writes into a fresh sub-folder, so
nothing a previous run wrote is ever overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{name}-{uuid.uuid4().hex}"


@contextmanager
def small_partitions(spark: SparkSession, size: str = "16m", split: str = "16m") -> Iterator[None]:
    """Within it, a task reads about ``size`` of a shuffle or ``split`` of a file, unless the session has sizes of its own.

    Short rows take many times their stored size once a task sorts them or groups
    them by a nearly unique key.  Queries must run, not only be planned, within it.
    """
    own = {k: v for k, v in ((PARTITION_SIZE, size), (SPLIT_SIZE, split)) if spark.conf.get(k, None) is None}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in own:
            spark.conf.unset(key)
