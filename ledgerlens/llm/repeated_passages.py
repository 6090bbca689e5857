"""Exact repeated passages across documents, by a depth-limited radix sort of suffixes.

Only the first ``depth`` bytes of a suffix matter, and only suffixes that may
have an equal are worth sorting.  The passes go from the most significant
digit down, and what has no equal in one pass is out of the next:

1. A digit is a short gram chosen by content, the one with the smallest hash
   in each ``depth``-byte window, so equal windows choose the same gram.
   Suffixes are dealt out by this digit and sorted by it, then by the stretch
   that all windows with this gram cover.  A stretch also found in an earlier
   document is repeated as a whole.
2. Only where a gram has several different stretches, at the ends of repeated
   passages, are the windows themselves sorted by all their bytes.

Equal groups that span documents are the repeated windows.  Bytes are compared
by 64-bit hashes.  Every pass deals its keys into parts whose number grows
with the text, so a task's memory stays the same.  Of equal keys in one slice
of the text only the earliest document's is compared with other slices, and
grams too common for one part are dealt by the whole stretch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from ledgerlens.llm.storage import kept
from ledgerlens.llm.wordarrays import mix, powers, slices, text_bytes

GRAM = 20                #: bytes of the first digit
BYTES_PER_PART = 32 << 20
SAMPLE_BYTES = 16 << 20  #: text in which common grams are looked for

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))

_DEALT = "part int, ids array<long>, counts binary, keys binary, digits binary"
_FLAG = np.uint64(1)
_COMMON = np.uint32(0)   #: stands for the digit of grams that are dealt by the whole stretch


class Prefix:
    """Hashes of any stretches of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers(_BASE, len(data) + 1)[:-1], out=self.sums[1:])
        self.scale = powers(_INVERSE, len(data) + 1)

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.scale[start] + (end - start).astype(np.uint64))


def digits(text: Prefix, bounds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the gram each window chooses, and the grams' places and hashes.

    A gram's place is its first byte; windows refer to grams by number.
    """
    total, width = int(bounds[-1]), depth - GRAM + 1
    if total < depth:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(total - GRAM + 1)
    grams = text.stretch(at, at + GRAM)
    best = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach = 1
    while 2 * reach <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < width:
        best = np.minimum(best[: len(best) - (width - reach)], best[width - reach :])
    starts = np.arange(total - depth + 1)
    doc_end = np.repeat(bounds[1:], np.diff(bounds))[: len(starts)]
    starts = starts[starts + depth <= doc_end]
    chosen = (best[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(chosen), bool)
    new[1:] = chosen[1:] != chosen[:-1]
    places = chosen[new]
    return starts, np.cumsum(new) - 1, places, grams[places]


def stretches(starts: np.ndarray, chosen: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the windows of each gram cover: from and to."""
    first = np.searchsorted(chosen, np.arange(chosen[-1] + 1 if len(chosen) else 0))
    last = np.append(first[1:], len(chosen))[: len(first)] - 1
    return starts[first], starts[last] + depth


def _block(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def deal(ids: np.ndarray, doc: np.ndarray, keys: np.ndarray, by: np.ndarray, digits: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part that gets some of the keys; entries stay in document order.

    A document's equal keys are one entry.  Where a smaller id here has the
    same key, the entry is settled: it goes to a part below 0, by its document.
    """
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    order = order[new]
    first, n = runs_of(keys[order])
    own = ids[doc[order]]
    settled = np.zeros(len(keys), bool)
    if len(own):
        settled[order] = own > np.repeat(np.minimum.reduceat(own, first), n)
    order = np.sort(order)
    doc, keys, by, settled = doc[order], keys[order], by[order], settled[order]
    digits = digits[order] if len(digits) else digits
    part = (by % np.uint64(parts)).astype(np.int64)
    part[settled] = -1 - _block(ids[doc[settled]], parts)
    order = np.argsort(part, kind="stable")
    rows = []
    for start, size in zip(*runs_of(part[order]), strict=True):
        own = order[start : start + size]
        present, counts = np.unique(doc[own], return_counts=True)
        rows.append((int(part[own[0]]), ids[present], counts.astype(np.int32).tobytes(), keys[own].tobytes(), digits[own].tobytes() if len(digits) else b""))
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    types = [pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "ids", "counts", "keys", "digits"])


def runs_of(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    new = np.flatnonzero(np.concatenate(([True], x[1:] != x[:-1]))[: len(x)])
    return new, np.diff(np.append(new, len(x)))


def _table(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * len(types)
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(types.items(), columns, strict=True)})


def matches(dealt: DataFrame, shared_digit: bool, parts: int) -> DataFrame:
    """Columns id and found: keys of each document, with the last bit set where an earlier document has the same key.

    With ``shared_digit``, keys are returned too, without that bit, if other
    documents have the digit with another key, or may have as the digit is
    common.  What a part finds goes back in
    one row for each block of documents, as a row for each document would
    multiply the documents by the parts.
    """

    def run(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        ids = table["ids"].combine_chunks().flatten().to_numpy()
        ids = np.repeat(ids, join("counts", np.int32))
        keys = join("keys", np.uint64)
        digit = join("digits", np.uint32) if shared_digit else np.zeros(len(keys), np.uint32)
        order = np.lexsort((keys, digit)) if shared_digit else np.argsort(keys)
        keys, ids, digit = keys[order], ids[order], digit[order]

        new, n = runs_of(keys)
        settled = table["part"][0].as_py() < 0
        earlier = np.ones(len(ids), bool) if settled else ids > np.repeat(np.minimum.reduceat(ids, new), n)
        hit = earlier
        if shared_digit:
            new, n = runs_of(digit)
            several = (np.minimum.reduceat(ids, new) != np.maximum.reduceat(ids, new)) & (keys[new] != keys[new + n - 1])
            hit = earlier | np.repeat(several | (digit[new] == _COMMON), n)
        ids, values = ids[hit], keys[hit] & ~_FLAG | earlier[hit]
        block = _block(ids, parts)
        order = np.argsort(block, kind="stable")
        block, ids, values = block[order], ids[order], values[order]
        new, n = runs_of(block)
        cells = [(int(block[i]), ids[i : i + k].tobytes(), values[i : i + k].tobytes()) for i, k in zip(new, n, strict=True)]
        return _table(cells, {"block": pa.int32(), "ids": pa.binary(), "found": pa.binary()})

    def gather(table: pa.Table) -> pa.Table:
        ids, values = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("ids", np.int64), ("found", np.uint64)))
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        new, n = runs_of(ids)
        cells = [(int(ids[i]), values[i : i + k].tobytes()) for i, k in zip(new, n, strict=True)]
        return _table(cells, {"id": pa.int64(), "found": pa.binary()})

    found = dealt.groupBy("part").applyInArrow(run, "block int, ids binary, found binary")
    return found.groupBy("block").applyInArrow(gather, "id long, found binary")


def entries(text: Prefix, bounds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, stretch hash, gram hash and digit of all grams that windows choose."""
    starts, chosen, places, grams = digits(text, bounds, depth)
    whole = text.stretch(*stretches(starts, chosen, depth))
    return np.searchsorted(bounds, places, "right") - 1, whole, grams, np.maximum(mix(grams).astype(np.uint32), _COMMON + np.uint32(1))


def common_digits(docs: DataFrame, depth: int, size: int, parts: int) -> np.ndarray:
    """Digits that a sample shows to make up more than a quarter of an average part.

    They decide only where entries are compared, not what is found.
    """
    if parts == 1:
        return np.zeros(0, np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch["text"]):
                _, whole, _, digit = entries(Prefix(data), bounds, depth)
                digit, n = np.unique(digit[np.unique(whole, return_index=True)[1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(digit.astype(np.int64), -1)), pa.array(np.append(n, n.sum()))], ["digit", "n"])

    sample = docs.select("text").sample(min(1.0, SAMPLE_BYTES / size), seed=1).mapInArrow(run, "digit long, n long")
    top = sample.groupBy("digit").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digit").limit(4 * parts + 1).collect()
    total = max((row["n"] for row in top), default=0)
    return np.array(sorted(row["digit"] for row in top if row["digit"] >= 0 and 4 * parts * row["n"] > total and row["n"] > 1), np.uint32)


def _values(cell: bytes | None) -> np.ndarray:
    return np.frombuffer(cell or b"", np.uint64)


def repeated_passages(
    docs: DataFrame, depth: int = 50, whole_characters: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find and cut every byte covered by a ``depth``-byte string that also starts in an earlier document.

    Earlier means a smaller integer id.  Strings are judged on the texts as
    given and never cross documents.  Returns the input's columns, with
    ``text_col`` as binary: the remaining UTF-8 bytes, joined; and three more,
    n_bytes, n_removed and spans (array of start and end, the removed runs),
    which replace input columns of these names.
    With ``whole_characters`` only whole characters are cut, and ``text_col``
    stays a string.

    Null texts count as empty.  Texts shorter than ``depth`` bytes stay whole.
    Rows that repeat an id are one document: their texts do not match each
    other, and each is cut by what any of them shares.  Rows without an id are
    returned whole.  An empty table gives an empty result.
    """
    if depth < GRAM + 2:
        raise ValueError(f"depth must be at least {GRAM + 2} bytes")
    names = [n for n in docs.columns if n not in ("n_bytes", "n_removed", "spans")]
    others = F.struct(*[F.col(n) for n in names if n != text_col])
    rows = docs.select(others.alias("_row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil((size + 1) / BYTES_PER_PART)
    common = common_digits(rows, depth, size, parts)

    def first_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for row, upto, data, bounds in slices(batch["text"]):
                doc, whole, grams, digit = entries(Prefix(data), bounds, depth)
                spread = np.isin(digit, common)
                yield deal(ids[row:upto], doc, whole, np.where(spread, whole, grams), np.where(spread, _COMMON, digit), parts)

    numbered = rows.where("id is not null").select("id", "text")
    shared = matches(numbered.mapInArrow(first_digits, _DEALT), True, parts).withColumnRenamed("found", "grams")
    marked = kept(rows.join(shared, "id", "left"), "shared-grams")

    def settle(text: Prefix, data: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window starts known to be repeated, and those still open."""
        starts, chosen, _, _ = digits(text, np.array([0, len(data)]), depth)
        whole = text.stretch(*stretches(starts, chosen, depth))
        repeated = np.isin(whole | _FLAG, found)
        several = np.isin(whole & ~_FLAG, found)
        return starts[repeated[chosen]], starts[(several & ~repeated)[chosen]]

    def last_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            ids = batch["id"].to_numpy()
            held: list[tuple[int, np.ndarray]] = []
            for i, cell in enumerate(batch["grams"].to_pylist()):
                own = data[bounds[i] : bounds[i + 1]]
                text = Prefix(own)
                _, open_ = settle(text, own, _values(cell))
                held.append((i, text.stretch(open_, open_ + depth)))
                if sum(len(x[1]) for x in held) > 1 << 18 or i + 1 == len(ids):
                    keys = np.concatenate([x[1] for x in held])
                    doc = np.repeat([x[0] for x in held], [len(x[1]) for x in held])
                    yield deal(ids, doc, keys, keys, np.zeros(0, np.uint32), parts)
                    held = []

    open_windows = marked.where("grams is not null").select("id", "text", "grams").mapInArrow(last_digits, _DEALT)
    ends = matches(open_windows, False, parts).withColumnRenamed("found", "windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            texts, spans = [], []
            for i, (grams, windows) in enumerate(zip(batch["grams"].to_pylist(), batch["windows"].to_pylist(), strict=True)):
                own = data[bounds[i] : bounds[i + 1]]
                runs = np.zeros((0, 2), np.int64)
                if grams:
                    text = Prefix(own)
                    starts, open_ = settle(text, own, _values(grams))
                    if windows:
                        again = np.isin(text.stretch(open_, open_ + depth) | _FLAG, _values(windows))
                        starts = np.concatenate([starts, open_[again]])
                    cover = np.zeros(len(own) + 1, np.int64)
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + depth, -1)
                    covered = np.cumsum(cover)[:-1] > 0
                    if whole_characters:  # a character goes only if all its bytes do
                        lead = np.flatnonzero(own & 0xC0 != 0x80)
                        if len(lead):
                            covered = np.repeat(np.logical_and.reduceat(covered, lead), np.diff(np.append(lead, len(own))))
                    runs = np.flatnonzero(np.diff(np.concatenate(([0], covered.view(np.int8), [0])))).reshape(-1, 2)
                    own = own[~covered]
                texts.append(own.tobytes())
                spans.append([{"start": a, "end": b} for a, b in runs.tolist()])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], pa.array(np.diff(bounds)), pa.array(texts, pa.binary()), pa.array(spans, kind)],
                ["_row", "n_bytes", "left", "spans"],
            )

    joined = marked.where("grams is not null").join(ends, "id", "left").select("_row", "text", "grams", "windows")
    clean = marked.where("grams is null").select("_row", "text", "grams", F.lit(None).cast("binary").alias("windows"))
    span = StructType().add("start", LongType()).add("end", LongType())
    schema = StructType().add("_row", marked.schema["_row"].dataType).add("n_bytes", LongType()).add("left", BinaryType()).add("spans", ArrayType(span))
    result = joined.unionByName(clean).mapInArrow(cut, schema)
    left = F.decode("left", "UTF-8") if whole_characters else F.col("left")
    removed = F.col("n_bytes") - F.octet_length("left")
    return result.select(
        *[left.alias(n) if n == text_col else F.col("_row")[n].alias(n) for n in names],
        F.col("n_bytes"), removed.alias("n_removed"), "spans",
    )
