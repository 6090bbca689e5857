"""Toxicity of texts whose words may be disguised.

A disguised word is seen as a plain one sent through a noisy channel that
swaps letters for look-alike signs, puts separators between them and repeats
them.  Every sign opens a few choices; the Viterbi algorithm finds the likeliest
plain word under a character trigram model of the whole corpus.  Words, and
word beginnings, that labelled toxic texts have far more often than others
then give the restored text its score.

Ordinary words also have double letters and ordinary texts short words in a
row, so these are no sure sign of a disguise.  Such places count twice: as they
are, and closed up, without repeated letters and the spaces between short
words, from each of the words on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlens.llm.wordarrays import find_words, mix, slices, word_hashes

TOXIC_SAMPLE, OTHER_SAMPLE = 1500, 3000  #: bounds on the labelled texts to learn from
LEAST_TEXTS = 5                          #: sample texts that must have a feature
BEGINNINGS = (4, 5, 6)                   #: bytes of word beginnings

LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
SEPARATORS = ".-_*~'"
SHORT = 3                                #: letters of words that may be parts of a longer one
SWAP, DROP, REPEAT = -0.5, -0.2, -0.3    #: log-odds of what the channel does to a letter

# letters a-z are 1 to 26, other characters of words 27, everything else 0
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27
_CORE = np.zeros(256, bool)
_CORE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *b"@$"]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in [*LOOKS_LIKE, *SEPARATORS]]] = True


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each character class after any two, counted over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(28**3, np.int64)
        for batch in batches:
            for _, _, data, _ in slices(batch["text"]):
                c = _CLASS[data]
                counts += np.bincount(c[:-2] * 784 + c[1:-1] * 28 + c[2:], minlength=28**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["k", "n"])

    counts = np.full(28**3, 0.1)
    for row in docs.select("text").mapInArrow(run, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).collect():
        counts[row["k"]] += row["n"]
    counts = counts.reshape(28, 28, 28)
    return np.log(counts / counts.sum(2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain form of a disguised word."""
    code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27
    best = {(0, 0): (0.0, "")}
    before = ""
    for sign in word.lower():
        choices = [(c, SWAP) for c in LOOKS_LIKE.get(sign, "")] or [(sign, 0.0)]
        if sign in SEPARATORS:
            choices = [("", DROP)]
        elif sign == "|":
            choices.append(("", DROP))
        elif sign == before:
            choices.append(("", REPEAT))
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in best.items():
            for letter, cost in choices:
                state = (b, code(letter)) if letter else (a, b)
                total = score + cost + (model[a, b, state[1]] if letter else 0.0)
                if state not in after or total > after[state][0]:
                    after[state] = total, text + letter
        best, before = after, sign
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in best.items())[1]


def closed_up(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words with double letters, and runs of short words from each of them on, closed up.

    Takes and returns bytes, where words start and end in them, and their texts.
    """
    short = end - start <= SHORT
    joins = np.append(short[:-1] & short[1:] & (text[:-1] == text[1:]), False)
    gap = np.zeros(len(data) + 1, np.int64)
    gap[end[joins]] += 1
    gap[start[1:][joins[:-1]]] -= 1
    space = np.cumsum(gap[:-1]) > 0
    letters = np.flatnonzero(~space)
    own = _CLASS[data[letters]]
    again = np.zeros(len(data), bool)
    again[letters[1:]] = (own[1:] == own[:-1]) & (own[1:] > 0) & (own[1:] < 27)
    at = np.concatenate(([0], np.cumsum(~(space | again))))
    doubles = np.concatenate(([0], np.cumsum(again)))
    last = np.flatnonzero(~joins)  # the last word of each run
    until = end[last[np.searchsorted(last, np.arange(len(start)))]] if len(start) else end
    some = joins | (doubles[end] > doubles[start])
    return data[~(space | again)], at[start[some]], at[until[some]], text[some]


class Restorer:
    """Finds disguised words in texts and replaces their features by those of the plain words."""

    def __init__(self, model: np.ndarray):
        self.plain = lru_cache(maxsize=1 << 17)(lambda word: restore(word, model))

    def features(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of words and word beginnings, and the text that each is from."""
        words = find_words(data, bounds)
        core = np.flatnonzero(_CORE[data])
        if not len(core):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        first, last = np.searchsorted(core, words.start), np.searchsorted(core, words.end)
        some = last > first
        text = words.text_of[some]
        start, end = core[first[some]], core[last[some] - 1] + 1
        tripled = np.zeros(len(data), bool)
        tripled[2:] = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
        odd = np.concatenate(([0], np.cumsum(_SIGN[data] | tripled)))
        letters = np.concatenate(([0], np.cumsum(_CLASS[data] > 0)))
        disguised = (odd[end] > odd[start]) & (letters[end] > letters[start])
        # spaced out: four or more words of one sign in a row
        single = np.concatenate(([0], (end - start == 1).astype(np.int8), [0]))
        edges = np.flatnonzero(np.diff(single))
        found = [(int(text[i]), data[start[i] : end[i]].tobytes().decode(errors="replace")) for i in np.flatnonzero(disguised)]
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            if b - a >= 4:
                found.append((int(text[a]), "".join(chr(data[k]) for k in start[a:b])))
        restored = [(t, self.plain(w)) for t, w in found]
        own = self._hashes(data, start[~disguised], end[~disguised], text[~disguised])
        closed = self._hashes(*closed_up(data, start, end, text))
        own = np.concatenate([own[0], closed[0]]), np.concatenate([own[1], closed[1]])
        if not restored:
            return own
        joined = np.frombuffer(" ".join(w for _, w in restored).encode(), np.uint8)
        size = np.array([len(w.encode()) for _, w in restored])
        at = np.cumsum(size + 1) - size - 1
        more = self._hashes(joined, at[size > 0], (at + size)[size > 0], np.array([t for t, _ in restored])[size > 0])
        return np.concatenate([own[0], more[0]]), np.concatenate([own[1], more[1]])

    @staticmethod
    def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, texts = [], []
        for n in (None, *BEGINNINGS):
            long = slice(None) if n is None else end - start > n
            a, b = start[long], end[long] if n is None else start[long] + n
            words = find_words(data, np.array([0, len(data)]))._replace(start=a, end=b)
            hashes.append(mix(word_hashes(words) + np.uint64(n or 0)))
            texts.append(text[long])
        return np.concatenate(hashes), np.concatenate(texts)


class Model(NamedTuple):
    characters: np.ndarray
    hashes: np.ndarray   #: features that tell, sorted
    weights: np.ndarray  #: log-odds of each
    layer: np.ndarray    #: bias, and factors of a text's two largest weights


def _strongest(hashes: np.ndarray, texts: np.ndarray, n: int, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The largest and second largest weight among each text's distinct features."""
    out = np.zeros((n, 2))
    if len(known) and len(hashes):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        pairs = np.unique(np.stack([texts[hit], at[hit]]), axis=1)
        order = np.lexsort((-weights[pairs[1]], pairs[0]))
        text, value = pairs[0][order], weights[pairs[1]][order]
        place = np.arange(len(text)) - np.searchsorted(text, text)
        for k in (0, 1):
            out[text[place == k], k] = np.maximum(value[place == k], 0)
    return out


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from a bounded sample of labelled texts; the character model is from all texts.

    ``docs`` has id and text, ``labels`` has id and label (1 is toxic; rows
    with neither 0 nor 1 are ignored).  Without labels every score is one half.
    """
    characters = character_model(docs)
    chosen = [
        labels.where(F.col("label") == k).select("id", "label").orderBy(F.xxhash64("id"), "id").limit(n)
        for k, n in ((0, OTHER_SAMPLE), (1, TOXIC_SAMPLE))
    ]
    sample = docs.select("id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(characters)
        for batch in batches:
            for row, _, data, bounds in slices(batch["text"], 1):
                found = np.unique(restorer.features(data, bounds)[0])
                yield pa.RecordBatch.from_arrays([batch["label"].slice(row, 1), pa.array([found.tobytes()])], ["label", "found"])

    rows = sample.mapInArrow(run, "label int, found binary").collect()
    label = np.array([r.label for r in rows])
    found = [np.frombuffer(r.found, np.uint64) for r in rows]
    every = np.concatenate(found) if found else np.zeros(0, np.uint64)
    toxic = np.repeat(label, [len(f) for f in found]) if found else np.zeros(0)
    hashes, which = np.unique(every, return_inverse=True)
    t, n = np.bincount(which, toxic), np.bincount(which)
    weights = np.log((t + 0.5) / (label.sum() + 1)) - np.log((n - t + 0.5) / (len(label) - label.sum() + 1))
    tell = (n >= LEAST_TEXTS) & (weights > 1)
    hashes, weights = hashes[tell], weights[tell]
    layer = np.zeros(3)
    if len(rows):
        texts = np.repeat(np.arange(len(found)), [len(f) for f in found])
        x = np.column_stack([np.ones(len(rows)), _strongest(every, texts, len(rows), hashes, weights)])
        for _ in range(50):  # Newton steps of a slightly damped logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ layer, -30, 30)))
            slope = x.T @ (label - p) - 0.1 * layer
            layer = layer + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
            if np.abs(slope).max() < 1e-6:
                break
    return Model(characters, hashes, weights, layer)


def scored(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; null and empty texts have no evidence.

    Repeated rows get the same score each.  An input column named like
    ``score_col`` is replaced.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, known, weights, layer = shared.value
        restorer = Restorer(characters)
        for batch in batches:
            scores = [np.zeros(0)]
            for row, upto, data, bounds in slices(batch[text_col]):
                strongest = _strongest(*restorer.features(data, bounds), upto - row, known, weights)
                scores.append(1 / (1 + np.exp(-np.clip(layer[0] + strongest @ layer[1:], -500, 500))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, score_col])

    docs = docs.drop(score_col)
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
