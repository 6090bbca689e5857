"""Group spelling variants: words one inserted, deleted or replaced letter apart.

Such an edit changes a word's letter counts by at most one or two, so near
words have counts whose squared distance is at most 2.  NumPy gets these
distances for whole blocks of words from one matrix product, and only the few
pairs within 2 are compared letter by letter.

An edit touches at most two letters.  With the letters dealt to four sets, two
sets at least keep all their counts, so words are dealt to blocks by the counts
of every two sets, and near words always meet.  Blocks with very many words are
split, and each part meets each other part in a task of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept
from ledgerlens.llm.wordarrays import mix

#: Letters in four sets about equally common in European languages; others are dealt by code point.
LETTER_SETS = ("ejkqz", "nidgbm", "tolvyp", "arhuscfwx")
SET_PAIRS = [*combinations(range(len(LETTER_SETS)), 2)]
BINS = 32            #: letters are counted in so many bins; sharing a bin never parts near words
ROWS = 512           #: rows of one matrix product
PART = 4096          #: words of a block that stay together
COUNTED = 1 << 18    #: different words a task counts before it passes them on

_SET_OF = np.arange(256) % len(LETTER_SETS)
for _number, _letters in enumerate(LETTER_SETS):
    _SET_OF[[ord(c) for c in _letters]] = _number
_TO_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, with only A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(_TO_LETTERS).split()


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3, text_col: str = "text") -> DataFrame:
    """Words of whole texts that are long and common enough: columns word, n.

    Words are runs of letters as in ``letter_runs``.  Null and empty texts have
    none; repeated rows count again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(letter_runs(text.as_py() or ""))
            if len(found) > COUNTED:
                yield rows(found)
                found.clear()
        yield rows(found)

    def rows(found: Counter[bytes]) -> pa.RecordBatch:
        long = {word.decode("latin-1"): n for word, n in found.items() if len(word) >= least_length}
        return pa.RecordBatch.from_arrays(
            [pa.array([*long], pa.string()), pa.array([*long.values()], pa.int64())], ["word", "n"]
        )

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Words:
    """Letters of many words in one array, with counts and sums by set."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length
        row = np.repeat(np.arange(len(words)), self.length)
        own = _SET_OF[self.codes % 256]
        #: one number for the letters of each set, whatever their order
        self.sums = np.zeros((len(words), len(LETTER_SETS)), np.uint64)
        np.add.at(self.sums, (row, own), mix(self.codes.astype(np.uint64) + np.uint64(1)))
        counts = np.bincount(row * BINS + self.codes % BINS, minlength=len(words) * BINS)
        self.counts = np.minimum(counts, 255).reshape(-1, BINS).astype(np.float32)

    def keys(self, pair: int) -> np.ndarray:
        """Equal for words with the same letters in both sets of a pair."""
        a, b = SET_PAIRS[pair]
        return mix(mix(self.sums[:, a] + np.uint64(pair)) + self.sums[:, b]).view(np.int64)

    def _same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How many letters from the places ``a`` and ``b`` on agree, ``size`` at most; size > 0."""
        begin = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(begin, size)
        differs = self.codes[np.repeat(a[0], size) + a[1] * at] != self.codes[np.repeat(b[0], size) + b[1] * at]
        return np.minimum.reduceat(np.where(differs, at, np.repeat(size, size)), begin)

    def one_edit(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether words i and j, which are not equal, differ by one edit."""
        shorter, longer = np.minimum(self.length[i], self.length[j]), np.maximum(self.length[i], self.length[j])
        front = self._same((self.start[i], 1), (self.start[j], 1), shorter)
        ends = (self.start + self.length - 1)[np.stack([i, j])]
        back = self._same((ends[0], -1), (ends[1], -1), shorter)
        return (longer - shorter <= 1) & (front + back >= longer - 1)


def near_pairs(words: Words, block: np.ndarray, pair: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Near words of the same block; rows are sorted by block, then by length.

    ``pair`` is the pair of sets that a row was dealt by.  Words that agree on
    further pairs meet again there and count only in the first.  ``side`` is 0
    where a block holds all its words, else 1 or 2, and only words of
    different sides are compared.
    """
    squares = np.einsum("ij,ij->i", words.counts, words.counts)[:, None] / 2
    ones = np.ones_like(squares)
    left, right = np.hstack([words.counts, -squares, ones]), np.hstack([words.counts, ones, -squares]).T
    found = []
    for begin in range(0, len(block), ROWS):
        last = min(begin + ROWS, len(block)) - 1
        first, end = np.searchsorted(block, block[last], "left"), np.searchsorted(block, block[last], "right")
        end = first + np.searchsorted(words.length[first:end], words.length[last] + 1, "right")
        # each entry is minus half the squared distance of two words
        i, j = np.nonzero(left[begin : last + 1] @ right[:, begin:end] >= -1)
        i, j = i + begin, j + begin
        keep = (i < j) & (block[i] == block[j]) & ((side[i] == 0) | (side[i] != side[j]))
        i, j = i[keep], j[keep]
        alike = words.sums[i] == words.sums[j]
        first_pair = np.argmax([alike[:, a] & alike[:, b] for a, b in SET_PAIRS], axis=0) if len(i) else i
        i, j = i[first_pair == pair[i]], j[first_pair == pair[i]]
        if len(i):
            near = words.one_edit(i, j)
            found.append((i[near], j[near]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def near_words(words: DataFrame) -> DataFrame:
    """Every two different words one edit apart, in both directions: word, other, other_n.

    ``words`` has word and n, each word once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = Words(batch["word"].to_pylist())
            for pair in range(len(SET_PAIRS)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.keys(pair)), pa.array(np.full(len(batch), pair, np.int8)), pa.array(own.length),
                     batch["word"], batch["n"]],
                    ["key", "pair", "length", "word", "n"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            blocks = rows["block"].to_numpy()
            whole = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0  # the last block may go on
            if whole:
                yield pairs(rows.slice(0, whole))
            held = rows.slice(whole)
        if held is not None:
            yield pairs(held)

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        word, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
        i, j = near_pairs(Words(word.to_pylist()), *(rows[c].to_numpy() for c in ("block", "pair", "side")))
        i, j = np.concatenate([i, j]), np.concatenate([j, i])
        return pa.RecordBatch.from_arrays(
            [word.take(pa.array(i)), word.take(pa.array(j)), n.take(pa.array(j))], ["word", "other", "other_n"]
        )

    dealt = words.select("word", F.col("n").cast("long")).where(F.length("word") > 0)
    dealt = kept(dealt.mapInArrow(deal, "key long, pair byte, length long, word string, n long"), "dealt-words")
    large = dealt.groupBy("key").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1")
    dealt = dealt.join(kept(large, "large-blocks"), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "parts")
    dealt = dealt.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    side = F.when(F.col("own") == F.col("with"), 0).when(F.col("own") < F.col("with"), 1).otherwise(2)
    block = F.xxhash64("key", F.least("own", "with"), F.greatest("own", "with"))
    blocks = dealt.select(block.alias("block"), "pair", "length", side.cast("byte").alias("side"), "word", "n")
    blocks = blocks.repartition("block").sortWithinPartitions("block", "length")
    return blocks.mapInArrow(compare, "word string, other string, other_n long")


def spelling_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """Form and root of every word.  ``words`` has word and n, each word once.

    Columns: word, form (the near word with the largest n, if that is at least
    ``dominance`` times the word's own, else null; ties go to the first in
    code-point order), root (where following forms ends; the word itself
    without a form), n, n_near (near words) and form_n.  Null words are left
    out.  An empty table gives an empty result.
    """
    words = kept(words.where("word is not null").select("word", "n"), "counted-words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    rows = words.join(near, "word", "left")
    form_n = -F.col("best.less")
    has_form = form_n >= dominance * F.col("n")
    rows = kept(
        rows.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, form_n).alias("form_n"),
        ),
        "forms",
    )
    # counts at least double with every step, so few steps lead to the root; each pass doubles their number
    steps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = kept(
            steps.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return rows.join(steps.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
