"""Find benchmark items copied into documents, by SimHash fingerprints of windows.

Every benchmark item is known by some of its shingles, each with a 64-bit
SimHash: the majority of its words' hash bits.  Documents are fingerprinted at
every position.  Cutting a fingerprint into one block more than the search
radius means that two within the radius agree in at least one whole block, so
block lookups find them all.  The item-sized stretch around a hit is then
compared shingle by shingle.

The shingles in the index weigh more than an edited copy may lack while it is
similar enough, so at least one of them is in every such copy, wherever and
however the copy was edited.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.wordarrays import Words, find_words, runs, slices, word_hashes

RADIUS = 3
BLOCK_BITS = 64 // (RADIUS + 1)
ITEMS_PER_PASS = 20_000  #: bound on the items that tasks hold at once; more are searched in further passes

_LANES = np.uint64(0x0101010101010101)


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` words (at most 127): each bit's majority, ties to 0."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    above = _LANES * np.uint64(127 - size // 2)
    for bit in range(8):  # eight bits are counted side by side, one in each byte
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum((hashes >> np.uint64(bit)) & _LANES, out=sums[1:])
        counts = sums[size:] - sums[: len(out)] if len(out) else out
        out |= (((counts + above) >> np.uint64(7)) & _LANES) << np.uint64(bit)
    return out


class Item(NamedTuple):
    item_id: object
    n_words: int
    shingles: np.ndarray  #: sorted, distinct
    places: np.ndarray    #: where each shingle first is in the item
    weights: np.ndarray


def item_words(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return word_hashes(find_words(data, np.array([0, len(data)]))) if len(data) else np.zeros(0, np.uint64)


def shared_shingles(items: DataFrame, words: int) -> DataFrame:
    """Shingles that several benchmark items have: shingle, n (items), passes (those that need it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in zip(batch["pass"].to_pylist(), batch["text"].to_pylist(), strict=True):
                hashes = item_words(text)
                if len(hashes):
                    own = np.unique(runs(hashes, min(words, len(hashes)))).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), k)), pa.array(own)], ["pass", "shingle"])

    each = items.select(F.col("pass").cast("long"), "text").mapInArrow(run, "pass long, shingle long")
    return each.groupBy("shingle").agg(F.count("*").alias("n"), F.collect_set("pass").alias("passes")).where("n > 1")


class Index:
    """Fingerprints of benchmark shingles, by window size and block value.

    ``shared`` and ``used`` are the shingles, sorted, that several items of the
    whole benchmark have, and how many.
    """

    def __init__(self, rows: list[tuple[object, str]], words: int, percent: int, shared: np.ndarray, used: np.ndarray):
        self.words, self.percent, self.items = words, percent, []
        found = []
        for item_id, text in rows:
            hashes = item_words(text)
            if len(hashes):
                found.append((item_id, hashes, *np.unique(runs(hashes, min(words, len(hashes))), return_index=True, return_inverse=True)))
        self.known = np.unique(np.concatenate([x[2] for x in found] or [np.zeros(0, np.uint64)]))
        windows, least = defaultdict(list), []
        for k, (item_id, hashes, shingles, places, which) in enumerate(found):
            weights = np.ones(len(shingles))
            _, own, at = np.intersect1d(shingles, shared, assume_unique=True, return_indices=True)
            weights[own] = 1 / used[at]
            self.items.append(Item(item_id, len(hashes), shingles, places, weights))
            order = np.argsort(-weights, kind="stable")
            sums = np.cumsum(weights[order])
            least.append(np.searchsorted(sums, sums[-1] * percent / 100 - 1e-6) + 1 if len(hashes) >= words else 0)
            indexed = np.zeros(len(shingles), bool)
            indexed[order[: np.searchsorted(sums, sums[-1] * (1 - percent / 100) + 1e-6, "right") + 1]] = True
            size = min(words, len(hashes))
            own = fingerprints(hashes, size)
            windows[size] += [(own[at], k, at) for at in np.flatnonzero(indexed[which])]
        self.n_words = np.array([x.n_words for x in self.items], int)
        self.least = np.array(least, int)  #: shingles that a similar stretch shares with each item at least
        self.windows = {}
        for size, own in windows.items():
            prints, item, at = (np.array(x, kind) for x, kind in zip(zip(*own, strict=True), (np.uint64, int, int), strict=True))
            blocks = []
            for shift in range(0, 64, BLOCK_BITS):
                values = (prints >> np.uint64(shift)) & np.uint64((1 << BLOCK_BITS) - 1)
                order = np.argsort(values, kind="stable")
                blocks.append((np.uint64(shift), order, np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1))))
            self.windows[size] = prints, item, at, blocks

    def candidates(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Distinct (text, item, first word) of stretches that hold a window within the radius of one of the item's."""
        found = [np.zeros((0, 3), int)]
        for size, (prints, item, at, blocks) in self.windows.items():
            own = fingerprints(hashes, size)
            for shift, order, edges in blocks:
                value = ((own >> shift) & np.uint64((1 << BLOCK_BITS) - 1)).astype(int)
                n = edges[value + 1] - edges[value]
                hit = np.flatnonzero(n)
                where = np.repeat(hit, n[hit])
                first = np.repeat(edges[value[hit]] - np.cumsum(n[hit]) + n[hit], n[hit])
                which = order[first + np.arange(len(where))]
                near = np.bitwise_count(own[where] ^ prints[which]) <= RADIUS
                where, which = where[near], which[near]
                text = np.searchsorted(words.first, where, "right") - 1
                inside = where + size <= words.first[text + 1]
                found.append(np.stack([text, item[which], where - at[which]], axis=1)[inside])
        return np.unique(np.concatenate(found), axis=0)

    def similar(self, words: Words, hashes: np.ndarray) -> list[tuple[int, object, float, int, int]]:
        """Confirmed matches: text, item id, similarity, first word in the text, words."""
        every, out, tried = runs(hashes, self.words), {}, set()
        found = self.candidates(words, hashes)
        if not len(found):
            return []
        # inserted or left out words move a similar stretch by at most a quarter of the item
        text, k, start = found.T
        n, low, high = self.n_words[k], words.first[text], words.first[text + 1]
        begin = np.maximum(start - n // 4 - 1, low)
        end = np.maximum(np.minimum(start + n + n // 4 + 1, high) - self.words + 1, begin)
        at = np.minimum(np.searchsorted(self.known, every), len(self.known) - 1)
        shared = np.concatenate(([0], np.cumsum(self.known[at] == every)))
        shared = np.append(shared, np.full(len(hashes) + 1 - len(every), shared[-1]))
        enough = shared[end] - shared[begin] >= self.least[k]
        for text, k, start, begin, end in np.column_stack([found, begin, end])[enough].tolist():
            item, starts = self.items[k], [start]
            if item.n_words >= self.words:
                at = np.minimum(np.searchsorted(item.shingles, every[begin:end]), len(item.shingles) - 1)
                both = np.flatnonzero(item.shingles[at] == every[begin:end])
                starts += np.unique(begin + both - item.places[at[both]]).tolist()
            for first in starts:
                if abs(first - start) > item.n_words // 4 + 1 or (text, k, first) in tried:
                    continue
                tried.add((text, k, first))
                a, b = max(first, int(words.first[text])), min(first + item.n_words, int(words.first[text + 1]))
                share = self.similarity(item, every, hashes, a, b)
                if 100 * share >= self.percent - 1e-9 and share > out.get((text, k), (0,))[0]:
                    out[text, k] = share, a - int(words.first[text]), b - a
        return [(text, self.items[k].item_id, *match) for (text, k), match in out.items()]

    def similarity(self, item: Item, every: np.ndarray, hashes: np.ndarray, start: int, end: int) -> float:
        if end - start >= self.words and item.n_words >= self.words:
            own = np.unique(every[start : end - self.words + 1])
        else:
            own = runs(hashes[start:end], max(1, end - start))
        at = np.minimum(np.searchsorted(item.shingles, own), len(item.shingles) - 1)
        both = item.shingles[at] == own
        foreign = (~both).sum() * item.weights.mean()
        return float(item.weights[at[both]].sum() / (item.weights.sum() + foreign))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    Columns: ``id_col``, ``item_id_col``, similarity, first_word and n_words
    (where the best match lies).  Similarity is the shared part of the union
    of ``words``-word shingles of the item and an equally long stretch of the
    document, case of A-Z aside.  A shingle counts less the more benchmark
    items have it, and one that the item lacks as much as the item's own do on
    average.  An item with fewer words is one shingle and matches only
    as a whole.  Null, empty and blank texts and items match nothing; repeated
    documents each give their rows; items that repeat an id each give theirs.
    Empty tables give an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    spark = docs.sparkSession
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    items = items.withColumn("pass", F.pmod(F.xxhash64("item", "text"), F.lit(passes)))
    shared = shared_shingles(items, words)
    id_type, item_type = docs.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, similarity double, first_word long, n_words long"
    found = spark.createDataFrame([], schema)
    for k in range(passes):
        own = items.where(F.col("pass") == k).collect()
        uses = shared.where(F.array_contains("passes", F.lit(k).cast("long"))).select("shingle", "n").toPandas()
        shingles = uses["shingle"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(shingles)
        rows = [(r["item"], r["text"]) for r in own]
        index = spark.sparkContext.broadcast(Index(rows, words, percent, shingles[order], uses["n"].to_numpy()[order]))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, _, data, bounds in slices(batch["text"]):
                    text = find_words(data, bounds)
                    if not len(text.start):
                        continue
                    hits = index.value.similar(text, word_hashes(text))
                    if hits:
                        doc, item, share, first, n = zip(*hits, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch["id"].take(pa.array([row + d for d in doc])), pa.array(item), pa.array(share), pa.array(first), pa.array(n)],
                            ["id", "item", "similarity", "first_word", "n_words"],
                        )

        found = found.unionByName(docs.mapInArrow(run, schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})
