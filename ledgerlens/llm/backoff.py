"""Stupid-backoff language-model scores of every document.

A word pair's score is its count over the count of its first word; a pair seen
only once falls back to a fraction of the second word's share of all words.
All occurrences of a pair meet once, where they are counted and scored, and
the scores are summed by document.  Pairs are taken in slices, one after the
other, so that only one slice's shuffle is on disk at a time.  Pairs too common
for one task are counted together with the words and then spread over many.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept

BACKOFF = 0.4
LEAST_COUNT = 2             #: pairs seen less often count as unseen
BYTES_PER_PART = 16 << 20   #: text whose words one task should have at most
SLICES = 2
COMMON_WORDS = 1 << 20      #: words with more than this part of all words are sent to every task; there are fewer of them
SAMPLED = 0.02              #: documents searched for pairs to spread; scores don't depend on it

WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]+"


def _followed(docs: DataFrame) -> DataFrame:
    """Every word ``a`` with the word ``b`` after it, null at the end of a text."""
    text = F.coalesce("text", F.lit(""))
    # lower is faster and, where every character is one byte, does the same
    one_byte = F.octet_length(text) == F.length(text)
    plain = F.when(one_byte, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    words = docs.select("id", F.array_remove(F.split(plain, SPACE), "").alias("words"))
    after = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    return words.select("id", F.inline(F.arrays_zip(F.col("words").alias("a"), after.alias("b"))).alias("a", "b"))


def _spread_pairs(docs: DataFrame, parts: int) -> DataFrame:
    """Pairs that seem to make up more than an eighth of an average part; at most 8 * parts."""
    pairs = _followed(docs.sample(SAMPLED, seed=5)).where("b is not null").groupBy("a", "b").agg(F.count("*").alias("n"))
    pairs = kept(pairs, "sampled-pairs")
    least = (pairs.agg(F.sum("n")).first()[0] or 0) / (8 * parts)
    return pairs.where(F.col("n") > max(1, least)).select("a", "b", F.col("b").alias("spread"))


def _score(pair_n: Column, n: Column, total: int) -> Column:
    """Score of a pair by its own count and that of its deciding word."""
    return F.when(pair_n >= LEAST_COUNT, F.log(pair_n / n)).otherwise(F.log(BACKOFF * n / F.lit(float(total))))


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probability of every document's words under the corpus's own counts.

    Columns: ``id_col``, n_words, log_probability (sum over its words after
    the first) and per_word (the mean, null with fewer than two words).
    Letters A-Z count without case.  Null and empty texts have no words.  Rows
    that repeat an id are one document; rows without an id are left out, but
    their words count.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(math.ceil((size + 1) / BYTES_PER_PART), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    counts = _followed(docs).join(F.broadcast(_spread_pairs(docs, parts)), ["a", "b"], "left")
    counts = kept(counts.groupBy(F.col("a").alias("word"), "spread").agg(F.count("*").alias("n")), "word-and-pair-counts")
    of_words = kept(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = of_words.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(of_words.where(F.col("n") > total / COMMON_WORDS))
    spread = F.broadcast(counts.where("spread is not null").select(
        F.col("word").alias("a"), F.col("spread").alias("b"), F.col("n").alias("spread_n")
    ))

    # a pair meets in one task, a common one in a task for each document
    apart = F.when(F.col("spread_n").isNotNull(), F.col("id"))
    meeting = Window.partitionBy(F.xxhash64("pair"), "pair", apart)  # numbers are sorted faster than texts
    seen = F.col("pair_n") >= LEAST_COUNT
    deciding = F.when(seen, F.substring_index("pair", " ", 1)).otherwise(F.substring_index("pair", " ", -1))
    rare = F.col("n").isNull()
    slices = []
    for k in range(SLICES):
        pairs = _followed(docs).where(F.col("b").isNotNull() & (F.pmod(F.xxhash64("a", "b"), F.lit(SLICES)) == k))
        # no word has a space, so one between two words makes a pair
        pairs = pairs.join(spread, ["a", "b"], "left").select("id", F.concat_ws(" ", "a", "b").alias("pair"), "spread_n")
        pairs = pairs.where("id is not null or spread_n is null").repartition(parts, "pair", apart)
        pair_n = F.coalesce("spread_n", F.count("*").over(meeting)).alias("pair_n")
        pairs = pairs.select("id", "pair", pair_n).where("id is not null").withColumn("word", deciding)
        # rare words are looked up once all slices are done
        pairs = pairs.join(common, "word", "left").groupBy("id", *[F.when(rare, F.col(c)).alias(c) for c in ("word", "pair_n")])
        pairs = pairs.agg(F.count("*").alias("times"), F.sum(_score(F.col("pair_n"), F.col("n"), total)).alias("value"))
        slices.append(kept(pairs, "pair-scores"))
    scored = reduce(DataFrame.unionByName, slices)

    known = scored.where("word is null").select("id", "times", "value")
    looked_up = scored.where("word is not null").join(of_words, "word")
    value = F.col("times") * _score(F.col("pair_n"), F.col("n"), total)
    looked_up = looked_up.select("id", "times", value.alias("value"))
    # a text has one word more than pairs, unless it has none
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False)).cast("long")
    first = docs.where("id is not null").select("id", has_words.alias("times"), F.lit(0.0).alias("value"))
    sums = first.unionByName(known).unionByName(looked_up).groupBy("id")
    sums = sums.agg(F.sum("times").alias("n"), F.sum("value").alias("value"))
    return sums.select(
        F.col("id").alias(id_col), F.col("n").alias("n_words"), F.col("value").alias("log_probability"),
        F.when(F.col("n") > 1, F.col("value") / (F.col("n") - 1)).alias("per_word"),
    )
