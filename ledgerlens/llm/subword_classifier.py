"""Text classifier on learned subword vectors.

Words, neighbouring word pairs and character n-grams are hashed into buckets,
each with a learned vector; a text is the mean of its vectors, and a softmax
layer turns that into class probabilities.  Vectors and layer are trained
together by stochastic gradient descent on a bounded sample.  Once trained,
a bucket contributes one number to a text's score, so whole texts are scored
in one pass.  All pairs of equal words share one bucket, which makes
repetition itself a feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlens.llm.wordarrays import find_words, mix, slices, word_hashes

BUCKET_BITS = 17
DIMENSIONS = 16
CHARACTERS = (3, 5)        #: lengths of byte n-grams
SAMPLE_PER_CLASS = 1000    #: bound on the training rows of each class
EPOCHS = 4
RATE = 4.0

_CODES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


class Model(NamedTuple):
    weights: np.ndarray  #: log-odds of class 1 that each bucket adds
    bias: float


def features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features of several texts: each feature's bucket, and how many each text has.

    Features are in document order.
    """
    shift = np.uint32(32 - BUCKET_BITS)
    words = find_words(data, bounds)
    hashes = word_hashes(words, lower=False)
    yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.diff(words.first)
    doc = words.text_of
    pairs = np.flatnonzero(doc[1:] == doc[:-1])
    both = hashes[pairs] * np.uint64(3) + hashes[pairs + 1]
    both[hashes[pairs] == hashes[pairs + 1]] = 0
    yield (mix(both) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.bincount(doc[pairs], minlength=len(bounds) - 1)
    codes = _CODES[data]
    for n in CHARACTERS:
        size = max(0, len(codes) - n + 1)
        total = np.full(size, n, np.uint32)
        for k in range(n):
            total *= np.uint32(0x01000193)
            total += codes[k : k + size]
        total ^= total >> np.uint32(15)
        total *= np.uint32(0x2C1B3C6D)
        counts = np.maximum(np.diff(bounds) - n + 1, 0)
        inside = np.ones(size, bool)
        for back in range(1, n):  # n-grams that would run into the next text
            crossing = bounds[1:-1] - back
            inside[crossing[(crossing >= 0) & (crossing < size)]] = False
        yield (total >> shift).astype(np.int32)[inside], counts


def _bags(docs: DataFrame) -> DataFrame:
    """Each labelled text as distinct buckets and their shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, upto, data, bounds in slices(batch["text"], 1):
                found = np.concatenate([b for b, _ in features(data, bounds)])
                buckets, counts = np.unique(found, return_counts=True)
                share = (counts / max(1, len(found))).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(row, upto - row), pa.array([buckets.tobytes()]), pa.array([share.tobytes()])],
                    ["label", "buckets", "shares"],
                )

    return docs.select("label", "text").mapInArrow(run, "label int, buckets binary, shares binary")


def fit(bags: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 11) -> Model:
    """Gradient descent, one text at a time, with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            label, buckets, shares = bags[i]
            rate = RATE * (1 - done / steps)
            done += 1
            mean = shares @ vectors[buckets]
            chance = np.exp(layer @ mean + bias - np.max(layer @ mean + bias))
            error = chance / chance.sum()
            error[label] -= 1
            back = error @ layer
            layer -= np.float32(rate) * np.outer(error, mean)
            bias -= np.float32(rate / 100) * error
            # a bucket's share is small, so its vector moves by the share relative to the largest
            vectors[buckets] -= np.float32(rate) * (shares / shares.max(initial=1e-9))[:, None] * back / 10
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Learn from at most ``per_class`` texts of each class.

    ``docs`` has id and text, ``labels`` has id and label (0 or 1; other rows
    are ignored).  The sample is chosen by a hash of the id.  Without any
    labelled text every score is one half.
    """
    chosen = [
        labels.where(F.col("label") == k).select("id", "label").orderBy(F.xxhash64("id"), "id").limit(per_class)
        for k in (0, 1)
    ]
    sample = docs.select("id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
    bags = [
        (r.label, np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in _bags(sample).collect()
    ]
    return fit(sorted(bags, key=lambda b: (b[0], b[1].tobytes()))) if bags else Model(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)


def scored(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of class 1 for every whole text.

    A null or empty text has no features and gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the bucket table, whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            scores = []
            for row, upto, data, bounds in slices(batch[text_col]):
                total, n = np.zeros(upto - row), np.zeros(upto - row)
                for buckets, counts in features(data, bounds):
                    sums = np.concatenate(([0.0], np.cumsum(weights[buckets], dtype=float)))
                    ends = np.cumsum(counts)
                    total += sums[ends] - sums[ends - counts]
                    n += counts
                scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + bias, -500, 500))))
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, score_col])

    docs = docs.drop(score_col)
    schema = StructType([*docs.schema.fields, StructField(score_col, DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out(id_col: Column, parts: int, part: int) -> Column:
    """True for the rows that are kept out of training, by a checksum of their id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts == part, F.lit(False))
