"""Whitened principal components of an embedding table.

Repeated vectors count once, so a vector that many rows share does not bend
the directions.  Spark sums the distinct vectors, then every task reduces its
centred rows to one small triangular factor by blockwise QR, and the factors
are joined in groups until a few are left.  Covariances are never summed, so
small components keep their digits.  The driver only solves one matrix as wide
as a vector is long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bidiagonal import principal_directions
from ledgerlens.llm.storage import kept

STEPS = 256      #: grid steps a unit of an entry has
JOINED = 16      #: triangular factors that one task, or the driver, joins
LONGEST = 2**63


def on_grid(vector: Column) -> Column:
    """Entries as whole steps of 1/256, rounded down; null unless all entries are finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def _matrix(column: pa.Array, wide: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), wide)


def _triangular(rows: np.ndarray) -> np.ndarray:
    """R of a QR factorisation, square also where there are fewer rows than columns."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((r.shape[1] - len(r), r.shape[1]))])


def _summed(blocks: DataFrame, run, wide: int) -> np.ndarray:
    """Add up the vectors of ``wide`` numbers that ``run`` makes of batches, in Spark."""
    cells = blocks.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(wide)
    for row in cells.collect():
        total[row["at"]] = row["value"]
    return total


def _cells(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["at", "value"])


def _factor(distinct: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows."""
    wide = len(sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((wide, wide))
        for batch in batches:
            r = _triangular(np.vstack([r, (_matrix(batch["x"], wide) * n - sums) / n]))
        yield pa.RecordBatch.from_pydict({"r": [r.tobytes()]})

    def join(factors: pa.Table) -> pa.Table:
        rows = [np.frombuffer(r, float).reshape(wide, wide) for r in factors["r"].to_pylist()]
        return pa.table({"r": [reduce(lambda a, b: _triangular(np.vstack([a, b])), rows).tobytes()]})

    factors = kept(distinct.mapInArrow(reduce_rows, "r binary"), "triangular-factors")
    while (many := factors.count()) > JOINED:
        groups = F.pmod(F.xxhash64("r"), F.lit(-(-many // JOINED)))
        factors = kept(factors.groupBy(groups.alias("group")).applyInArrow(join, "r binary"), "triangular-factors")
    left = sorted(bytes(row["r"]) for row in factors.collect())
    return np.frombuffer(join(pa.table({"r": left}))["r"][0].as_py(), float).reshape(wide, wide)


def whitened_components(vectors: DataFrame, most: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the first ``most`` components, each scaled to variance 1.

    Entries are rounded down to steps of 1/256 first.  One row for each vector
    and component: ``id_col``, component (from 1, by falling variance), n
    (distinct vectors), deviation (squared distance of n times the vector from
    the sum of the distinct ones, exact; null if too large for a long),
    whitened, explained (share of all variance), identity_error (how far the
    whitened covariance is from the identity at most).

    Rows whose vector is null, empty or has null or non-finite entries are left
    out, and so are those of another length than most vectors have.  Repeated
    rows and ids stay.  There are only as many components as directions in
    which the vectors differ, and none for an empty table.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col)).alias("x")).where(F.size("x") > 0)
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    distinct = kept(rows.select("x").groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("wide")).agg(F.sum("copies").alias("rows"), F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("wide")).first()
    if usual is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    wide, n = usual["wide"], usual["n"]
    distinct, rows = (df.where(F.size("x") == wide) for df in (distinct, rows))
    entries = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    sums = np.array([row["value"] for row in entries.orderBy("at").collect()])

    factor = _factor(distinct, n, sums)
    values, directions = principal_directions(factor, most)
    scaled = directions * np.sqrt(n) / values
    explained = values**2 / np.sum(factor**2)
    many = len(values)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((many + 1, many))
        for batch in batches:
            w = (_matrix(batch["x"], wide) * n - sums) / n @ scaled
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield _cells(total.ravel())

    second = _summed(distinct, moments, (many + 1) * many).reshape(many + 1, many) / n
    covariance = second[:-1] - np.outer(second[-1], second[-1])
    error = float(np.max(np.abs(covariance - np.eye(many)), initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch["x"], wide) * n - sums
            squares = np.sum(np.square(apart, dtype=float), axis=1)
            deviation = np.sum(apart * apart, axis=1)
            each = len(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(np.repeat(np.arange(each), many))),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), each)),
                    pa.array(np.full(each * many, n)),
                    pa.array(np.repeat(deviation, many), mask=np.repeat(squares > 0.999 * LONGEST, many)),
                    pa.array((apart / n @ scaled).ravel()),
                    pa.array(np.tile(explained, each)),
                    pa.array(np.full(each * many, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)
