"""Pack pieces of documents into training windows with little padding.

Best-fit decreasing puts the longest pieces first, each into the open window
with the least room that still fits.  Pieces of one length are alike, so the
plan is made from the number of pieces of each length: at most one entry for
each length up to the window, however many documents there are.  It places
whole runs of equal pieces into whole runs of equal windows.  Spark numbers
the pieces of each length and looks up each one's place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerlens.llm.storage import kept


class Capacities:
    """Segment tree over remaining capacities, to find the tightest one in use."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.used = [0] * (2 * self.leaves)

    def add(self, capacity: int, n: int) -> None:
        node = self.leaves + capacity
        while node:
            self.used[node] += n
            node //= 2

    def tightest(self, least: int) -> int | None:
        """The smallest capacity in use that is ``least`` or more."""
        node = self.leaves + least
        while not self.used[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def plan(counts: dict[int, int], window: int) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length.

    Each row places a run of equal pieces, those ranked ``rank`` and up among
    their length: ``each`` to a window, from window ``sequence`` and position
    ``offset`` on.
    """
    open_: dict[int, list[tuple[int, int]]] = {}  # by capacity: runs of windows as (first, number)
    tree, rows, windows = Capacities(window), [], 0

    def leave(capacity: int, first: int, n: int) -> None:
        if capacity and n:
            open_.setdefault(capacity, []).append((first, n))
            tree.add(capacity, 1)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity, first = window, windows
                n = -(-left // (window // length))
                windows += n
            else:
                first, n = open_[capacity].pop()
                tree.add(capacity, -1)
            each = capacity // length
            placed = min(left, n * each)
            rows.append((length, rank, each, first, window - capacity))
            full, some = divmod(placed, each)
            leave(capacity - each * length, first, full)
            leave(capacity - some * length, first + full, bool(some))
            leave(capacity, first + full + bool(some), n - full - bool(some))
            rank, left = rank + placed, left - placed
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"], dtype="int64")


def packed(pieces: DataFrame, window: int, id_col: str = "doc_id") -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``window`` tokens.

    ``pieces`` has ``id_col``, start and length, as ``token_pieces`` gives
    them; further columns stay.  Offsets are gapless from 0 in every sequence.
    An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    # numbered in parts, so that a very common length is not numbered by one task
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = kept(pieces.withColumn("_part", F.pmod(F.xxhash64(id_col, "start"), F.lit(parts)).cast("int")), "pieces")
    counts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    counts = kept(counts, "piece-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = plan(lengths, window)
    rank, each, sequence, offset = (places[c].to_numpy() for c in ("rank", "each", "sequence", "offset"))
    # one sorted key over all lengths: longer pieces come first in the plan
    stride = max([*lengths.values(), 0]) + 1
    keys = (window - places["length"].to_numpy()) * stride + rank

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        size, n = length.to_numpy(), nth.to_numpy()
        at = np.searchsorted(keys, (window - size) * stride + n, "right") - 1
        window_no, slot = np.divmod(n - rank[at], each[at])
        return pd.DataFrame({"sequence_id": sequence[at] + window_no, "offset": offset[at] + slot * size})

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    own = Window.partitionBy("length", "_part").orderBy(id_col, "start")
    numbered = pieces.withColumn("_row", F.row_number().over(own) - 1).join(bases, ["length", "_part"])
    numbered = numbered.withColumn("_place", place("length", F.col("_base") + F.col("_row")))
    return numbered.select(
        *[c for c in pieces.columns if c != "_part"], F.col("_place.sequence_id"), F.col("_place.offset")
    )
