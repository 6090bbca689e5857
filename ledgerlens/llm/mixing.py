"""Mix the sources of a corpus so that each contributes its target of words.

A source's target over its size says how often its documents are taken.  The
whole part holds for all of them; the rest is a fractional probability, alike
for all, and the cube method decides who gets the extra copy.  It moves the
probabilities of some documents at a time, always in a direction that leaves
the expected totals of words and of documents as they are, until one of them
reaches 0 or 1.  Long documents come first, while there is still enough text
to make up for them, and some of every length come last, to balance what is
left.

Blocks of documents are settled side by side.  The few documents that each
leaves open are settled together, and so on, until one block of a source is
left; its last open documents are rounded to come nearest to the totals.
"""

from __future__ import annotations

from itertools import count, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept

BLOCK = 1000      #: documents settled together, about
MOVED = 32        #: documents whose probabilities move at a time
OPEN = 12         #: documents left for the last rounding
NEARLY = 1e-9     #: probabilities this close to 0 or 1 are decided


def fly(sizes: np.ndarray, share: np.ndarray, rng: np.random.Generator, left: int = OPEN) -> np.ndarray:
    """Move ``share`` until at most ``left`` entries, fewer than ``MOVED``, are not 0 or 1.

    The sums of share and of share * sizes stay.  Each entry keeps its
    expected value.
    """
    share = share.copy()
    active, coming = np.arange(min(MOVED, len(share))), MOVED
    while len(active) > left:
        p, s = share[active], sizes[active] - sizes[active].mean()
        spread = s @ s or 1.0
        free = 1 - 1 / len(s) - s * s / spread  # how far each may move alone
        first = 0 if free[0] > NEARLY else int(np.argmax(free))
        step = -s * (s[first] / spread) - 1 / len(s)
        step[first] += 1
        step[np.abs(step) < 1e-14] = 0
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.where(step > 0, (1 - p) / step, np.where(step < 0, -p / step, np.inf)).min()
            down = np.where(step > 0, p / step, np.where(step < 0, (p - 1) / step, np.inf)).min()
        p = p + step * (up if rng.random() * (up + down) < down else -down)
        p[p < NEARLY], p[p > 1 - NEARLY] = 0, 1
        share[active] = p
        active = active[(p > 0) & (p < 1)]
        more = min(len(share) - coming, MOVED - len(active))
        if more > 0:
            active, coming = np.concatenate([active, np.arange(coming, coming + more)]), coming + more
    return share


def land(sizes: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Round the open entries so that the sums change least; a document counts like a word.

    Where a few long documents outweigh the others, that can leave words
    over; then one or two documents at a time change sides as long as it helps.
    """
    still = np.flatnonzero((share > 0) & (share < 1))
    ways = np.array([*product((0.0, 1.0), repeat=len(still))])
    change = ways - share[still]
    best = np.argmin(np.abs(change @ sizes[still]) + np.abs(change.sum(axis=1)))
    landed = share.copy()
    landed[still] = ways[best]
    while abs(over := (landed - share) @ sizes) > 1:
        change = np.append(sizes * (1 - 2 * landed), 0)
        after = np.abs(over + np.add.outer(change, change))
        np.fill_diagonal(after, np.inf)
        sides = [i for i in np.unravel_index(np.argmin(after), after.shape) if i < len(sizes)]
        if after.min() >= abs(over):
            break
        landed[sides] = 1 - landed[sides]
    return landed


def source_targets(sizes: DataFrame, weights: tuple[int, ...], amount: float, most: float) -> DataFrame:
    """How many words every source should give: columns source, place, source_size, target.

    ``sizes`` has source and size.  ``weights`` go round over the sources in
    code-point order, null last.  Together they should give ``amount`` times
    all words.  No source gives more than ``most`` times its own; the others
    share what is left over by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source"))
    sources = kept(sources.withColumn("_at", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("_at", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sources.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = (F.col("before") + F.col("_at").bitwiseAND((1 << 33) - 1)).cast("long")
    sources = sources.join(parts, part == F.col("part")).select("source", place.alias("place"), "source_size")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = kept(sources.withColumn("weight", weight), "weighted-sources")

    everything = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # words for each unit of weight; rises as more sources give all they may
        at_limit = F.col("source_size") * most <= F.col("weight") * level
        limited = F.sum(F.when(at_limit, F.col("source_size")).otherwise(0)).alias("limited")
        free = F.sum(F.when(at_limit, 0).otherwise(F.col("weight"))).alias("free")
        row = sources.agg(F.count_if(at_limit).alias("full"), limited, free).first()
        if row["full"] == full or not row["free"]:
            break
        full, level = row["full"], (amount * everything - most * row["limited"]) / row["free"]
    target = F.when(at_limit, F.col("source_size") * most).otherwise(F.col("weight") * level)
    return sources.select("source", "place", "source_size", target.cast("double").alias("target"))


def mixed(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), amount: float = 1.5, most: float = 2.0, seed: int = 1,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes every document.

    Columns: ``id_col``, source, size (words), source_size, target (the
    source's, in words), copies and taken (copies * size).  ``source_targets``
    says what the parameters mean.  Documents without words, null texts among
    them, are not taken.  Null sources are one source.  Rows that repeat an id
    are documents of their own.  An empty table gives an empty result.  The
    choice depends on ids, sizes and ``seed``, not on how rows are dealt out.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = kept(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    targets = source_targets(sizes, weights, amount, most).withColumnRenamed("source", "_source")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("copies", F.when(F.col("size") > 0, F.floor(wanted + NEARLY)).otherwise(0).cast("long"))
    share = F.when(F.col("size") > 0, F.greatest(wanted - F.col("copies"), F.lit(0.0))).otherwise(0.0)
    rows = kept(rows.withColumn("share", F.when(share > NEARLY, share).otherwise(0.0)), "shares")
    schema = rows.schema

    def settle(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("id", "ascending")])
        every = max(len(block) // MOVED, 1)
        last = np.arange(len(block)) % every == every - 1
        block = block.take(np.argsort(last, kind="stable"))
        sizes = block["size"].to_numpy().astype(float)
        rng = np.random.default_rng([seed, *(k.as_py() for k in key)])
        if key[2].as_py() == 1:
            share = land(sizes, fly(sizes, block["share"].to_numpy(), rng))
        else:
            share = fly(sizes, block["share"].to_numpy(), rng, MOVED - 1)
        taken = pa.array((share == 1).astype(np.int64))
        share[share == 1] = 0
        block = block.set_column(block.column_names.index("copies"), "copies", pc.add(block["copies"], taken))
        return block.set_column(block.column_names.index("share"), "share", pa.array(share)).select(schema.names)

    settled = rows.where("share = 0")
    for turn in count():
        still = rows.where("share > 0")
        blocks = still.groupBy(F.col("place").alias("_place")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        if blocks.isEmpty():
            break
        still = still.join(blocks, F.col("place") == F.col("_place")).drop("_place")
        own = F.pmod(F.xxhash64("id", F.lit(turn)), "blocks").alias("block")
        rows = kept(still.groupBy("place", own, "blocks").applyInArrow(settle, schema), "settled")
        settled = settled.unionByName(rows.where("share = 0"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return settled.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", taken)
