"""Near-duplicate documents by SetSketch registers.

Every document becomes a sketch of its distinct word shingles: for each of a
number of hash functions, the smallest hash, stored as its exponent on a fine
exponential scale.  Equal registers are about as likely as the Jaccard
similarity of two sets, so documents that agree in a whole band of registers
are candidates.  A likelihood estimate over all registers and both set sizes
discards clear misses, and the full shingle sets decide the rest.

Pairs of a bucket are never listed in full.  A few members, the leaders, are
compared with all the others, and once a bucket's members all belong to one
component nothing is left to find in it.  What remains are buckets whose texts
are close, but partly too far apart to be linked.  Their members go to shared
blocks, where one matrix product counts the common shingles of all texts at
once, and only the links that join components leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ledgerlens.llm.components import components
from ledgerlens.llm.storage import kept
from ledgerlens.llm.wordarrays import find_words, mix, shingles, slices, word_hashes

BANDS = 32
BAND_ROWS = 5
SCALE = 1.001        #: ratio between neighbouring register values
RATE = 20.0          #: rate of the exponential variables behind the registers
TOP = (1 << 16) - 1  #: largest register value

LEADERS = 4
MEMBERS_PER_TASK_KEY = 512
BLOCK_TEXTS = 1024         #: texts of a block that stay together, about
BLOCK_SHINGLES = 1 << 20   #: and their shingles
COLUMNS = 4096             #: shingles of one matrix product


def registers(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """SetSketch registers of several non-empty sets: one row of ``size`` values each."""
    low = (hashes >> np.uint64(17)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * size + 1, dtype=np.uint64)).astype(np.uint32)
    smallest = np.empty((size, len(bounds) - 1), np.uint32)
    for k in range(size):
        smallest[k] = np.minimum.reduceat(low * (seeds[2 * k] | np.uint32(1)) + seeds[2 * k + 1], bounds[:-1])
    draw = -np.log1p(-(smallest.T.astype(float) + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(draw) / math.log(SCALE)), 0, TOP).astype("<u2")


def sketch(docs: DataFrame, words: int, size: int) -> DataFrame:
    """Columns id, n (distinct shingles), key_a and key_b (identify the set), registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, upto, data, bounds in slices(batch["text"]):
                found = find_words(data, bounds)
                hashes, own = shingles(word_hashes(found), found.first, words)
                n = np.diff(own)
                some = np.flatnonzero(n)
                sums = np.zeros((2, len(n)), np.uint64)
                cells = np.full(len(n), b"", object)
                if len(some):
                    starts = own[:-1][some]
                    sums[0, some] = np.add.reduceat(hashes, starts)
                    sums[1, some] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
                    values = registers(hashes, np.append(starts, len(hashes)), size)
                    cells[some] = [v.tobytes() for v in values]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, upto - row), pa.array(n), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)), pa.array(cells, pa.binary())],
                    ["id", "n", "key_a", "key_b", "registers"],
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, n long, key_a long, key_b long, registers binary")


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity given two sketches and both set sizes.

    The numbers of registers that are larger in one, larger in the other and
    equal are multinomial; their log-likelihood is concave in the similarity,
    which is narrowed down by thirds.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    share = n_a / (n_a + n_b)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / math.log(SCALE), 1e-12, 1.0)

    def fit(j: np.ndarray) -> np.ndarray:
        p, q = chance(share - (1 - share) * j), chance(1 - share - share * j)
        return more * np.log(p) + less * np.log(q) + same * np.log(np.clip(1 - p - q, 1e-12, 1.0))

    low, high = np.zeros(len(share)), np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    for _ in range(30):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        up = fit(left) < fit(right)
        low, high = np.where(up, left, low), np.where(up, high, right)
    return (low + high) / 2


@pandas_udf(DoubleType())
def _likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    if a.empty:
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), "<u2").reshape(len(x), -1) for x in (a, b))
    return pd.Series(likely_similarity(left, right, n_a.to_numpy(float), n_b.to_numpy(float)))


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (lead, member) whose full shingle sets are similar enough: columns a, b.

    Rows arrive grouped by leader, the leader's own text first, so a task
    holds one leader's set and streams the members past it.  A leader with
    many members gets several such groups.
    """
    sizes = pairs.groupBy("lead").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK_KEY).cast("int").alias("parts"))
    members = pairs.join(sizes, "lead").select(
        F.col("member").alias("id"), "lead", F.pmod(F.xxhash64("member"), "parts").cast("int").alias("part"),
        F.lit(1).alias("role"),
    )
    leaders = sizes.select(
        F.col("lead").alias("id"), "lead", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(0).alias("role"),
    )
    rows = (
        leaders.unionByName(members)
        .join(texts, "id")
        .repartition("lead", "part")
        .sortWithinPartitions("lead", "part", "role")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = np.zeros(0, np.uint64)
        for batch in batches:
            roles = batch["role"].to_numpy()
            similar = np.zeros(len(roles), bool)
            for row, _, data, bounds in slices(batch["text"]):
                found = find_words(data, bounds)
                hashes, own = shingles(word_hashes(found), found.first, words)
                for i in range(len(own) - 1):
                    one = hashes[own[i] : own[i + 1]]
                    if roles[row + i] == 0:
                        leader = one.copy()
                        continue
                    at = np.searchsorted(leader, one)
                    both = int((leader[np.minimum(at, len(leader) - 1)] == one).sum()) if len(leader) else 0
                    similar[row + i] = both > 0 and 100 * both >= percent * (len(leader) + len(one) - both)
            links = pa.RecordBatch.from_arrays([batch["lead"], batch["id"]], ["a", "b"])
            yield links.filter(pa.array(similar))

    id_type = texts.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"a {id_type}, b {id_type}")


def common_shingles(hashes: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``rows`` shares with every set."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    starts = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    column = np.cumsum(starts) - 1
    often = np.bincount(column)[column] > 1  # the others are in one set only
    owner, column = owner[often], np.cumsum(starts[often]) - 1
    total = np.zeros((len(rows), len(bounds) - 1), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        cells = np.zeros((len(bounds) - 1, COLUMNS), np.float32)
        cells[owner[a:b], column[a:b] - first] = 1
        total += cells[rows] @ cells.T
    return total.astype(np.int64)


def linked_groups(similar: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The first text that each one reaches over links; ``similar`` has those of ``rows`` with all texts."""
    lowest = np.arange(similar.shape[1])
    while True:
        reached = lowest.copy()
        np.minimum.at(reached, rows, np.where(similar, lowest, len(lowest)).min(axis=1, initial=len(lowest)))
        back = np.where(similar, reached[rows][:, None], len(lowest)).min(axis=0, initial=len(lowest))
        reached = np.minimum(reached, back)
        if np.array_equal(reached, lowest):
            return lowest
        lowest = reached


def joined_in_blocks(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join the members of each block as far as they are similar: columns a, b.

    ``members`` has block, id, root and n.  Texts with the block's commonest
    root are compared only with those of other roots.  Large blocks are cut
    into parts, and every two parts meet in a task.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    members = members.join(members.groupBy("block").agg(parts.alias("parts")), "block")
    own = F.pmod(F.xxhash64(F.lit(11), "id"), "parts")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_except(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.array("own"))
    )
    dealt = members.withColumn("own", own).withColumn("with", F.explode(others))
    dealt = dealt.select("block", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "id", "root")

    def join(rows: pa.Table) -> pa.Table:
        ids, roots = rows["id"].combine_chunks(), rows["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        sets, sizes = [], []
        for _, _, data, bounds in slices(rows["text"].combine_chunks()):
            found = find_words(data, bounds)
            hashes, own = shingles(word_hashes(found), found.first, words)
            sets.append(hashes)
            sizes.append(np.diff(own))
        n = np.concatenate(sizes)
        apart = np.flatnonzero(roots != np.bincount(roots).argmax())
        both = common_shingles(np.concatenate(sets), np.concatenate(([0], np.cumsum(n))), apart)
        similar = (both > 0) & (100 * both >= percent * (n[apart][:, None] + n - both))
        lowest = linked_groups(similar, apart)
        moved = np.flatnonzero(lowest != np.arange(len(n)))
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(lowest[moved]))})

    return dealt.join(texts, "id").groupBy("block", "low", "high").applyInArrow(join, f"a {id_type}, b {id_type}")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Returns one row per input row: ``id_col``, n_shingles, component_id (the
    smallest id reachable over such links) and kept (true for that document).
    Letters A-Z compare without case.  A text with fewer than ``words`` words
    is one shingle; null, empty and blank texts have none and are linked with
    nothing.  Equal texts are always linked.  Rows that repeat an id count as
    one document; rows without an id are kept and linked with nothing.  An
    empty table gives an empty result.  Other columns are ignored.

    A link at exactly the threshold is missed with probability 3e-6 per pair,
    less when the pair is more alike.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = BANDS * BAND_ROWS
    sketches = kept(sketch(docs, words, size), "sketches")
    keys = ["key_a", "key_b", "n"]
    classes = kept(
        sketches.where("n > 0 and id is not null")
        .groupBy(*keys)
        .agg(F.min("id").alias("id"), F.first("registers").alias("registers")),
        "distinct-sets",
    )
    band = 2 * BAND_ROWS
    buckets = classes.select(
        "id",
        F.explode(
            F.array(*[F.xxhash64(F.lit(k), F.substring("registers", k * band + 1, band)) for k in range(BANDS)])
        ).alias("bucket"),
    )
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    # rank: the member's place in its bucket, as a hash spreads the members evenly over 0 to size
    rank = F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(1 << 30)) / (1 << 30) * F.col("size")
    active = kept(buckets.join(shared, "bucket").select("bucket", "id", "size", rank.alias("rank")), "buckets")
    texts = kept(docs.join(active.select("id").distinct(), "id").dropDuplicates(["id"]), "candidate-texts")

    slack = 5 * math.sqrt(percent / 100 * (1 - percent / 100) / size)
    sides = {
        side: classes.select(
            F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("registers").alias(f"registers_{side}")
        )
        for side in ("lead", "member")
    }
    leaders = active.where(F.col("rank") < LEADERS).select("bucket", F.col("id").alias("lead"))
    others = active.select("bucket", F.col("id").alias("member"), "rank")
    new = (F.col("rank") >= LEADERS) | (F.col("lead") < F.col("member"))
    pairs = leaders.join(others, "bucket").where((F.col("lead") != F.col("member")) & new)
    pairs = pairs.select("lead", "member").distinct().join(sides["lead"], "lead").join(sides["member"], "member")
    likely = _likely("registers_lead", "registers_member", "n_lead", "n_member") >= percent / 100 - slack
    pairs = kept(pairs.where(likely).select("lead", "member"), "candidates")
    roots = components(confirm(pairs, texts, words, percent))

    active = active.where(F.col("size") > LEADERS).join(roots.withColumnRenamed("node", "id"), "id", "left")
    active = active.withColumn("root", F.coalesce("root", "id"))
    # buckets of one family mostly have the same first member, and share a block
    open_ = (
        active.groupBy("bucket")
        .agg(F.min("root").alias("lowest"), F.max("root").alias("highest"), F.min_by("id", "rank").alias("block"))
        .where("lowest < highest")
    )
    members = active.join(open_.select("bucket", "block"), "bucket").select("block", "id", "root").distinct()
    members = kept(members.join(classes.select("id", "n"), "id"), "open-blocks")
    links = joined_in_blocks(members, texts, words, percent)
    roots = components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    groups = classes.select(*keys, "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select(*keys, F.coalesce("root", "id").alias("group"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("group", "id"))
    return (
        sketches.drop("registers")
        .join(groups, keys, "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )
