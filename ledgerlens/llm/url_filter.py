"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

A single Bloom filter says yes to a few keys that are not listed.  When all
keys that will ever be asked for are known, those false positives can be
encoded in a second filter, the listed keys that this one wrongly holds in a
third, and so on until no mistake is left.  Walking down the levels then gives
exact membership from a few small bit arrays, without a join.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept

BITS_PER_KEY = 12
PROBES = 4
MAX_KEYS = 1_000_000  #: bound on the listed keys, whose bits go to every task


def _bits(key: Column, level: int, words: int) -> list[tuple[Column, Column]]:
    """Where a key's bits lie in a level: array index and bit number."""
    places = [F.pmod(F.xxhash64(F.lit(level * PROBES + k), key), F.lit(words * 64)) for k in range(PROBES)]
    return [((p / 64).cast("int"), (p % 64).cast("int")) for p in places]


class Cascade:
    """Exact membership of ``listed`` keys among ``universe``: DataFrames with a column key."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[np.ndarray] = []
        listed = listed.select("key").where("key is not null").distinct()
        others = universe.select("key").where("key is not null").distinct().join(listed, "key", "left_anti")
        inside, outside = listed, others
        n, asked = inside.count(), outside.count()
        if n > MAX_KEYS:
            raise ValueError(f"{n} listed keys are more than the {MAX_KEYS} that tasks may hold")
        while n:
            self._encode(inside, n, asked)
            level = len(self.levels) - 1
            inside, outside = outside.where(self._holds(F.col("key"), level)), inside
            n, asked = inside.count(), n

    def _encode(self, keys: DataFrame, n: int, asked: int) -> None:
        """Add a level of ``n`` keys that wrongly holds about ``n`` of ``asked`` others at most.

        About (PROBES / bits per key) ** PROBES of them are held, so the next
        level stays as small as this one, however many others there are.
        """
        bits = max(BITS_PER_KEY, math.ceil(PROBES * (asked / n) ** (1 / PROBES)))
        level, words = len(self.levels), -(-n * bits // 64)
        places = F.explode(F.array(*[F.struct(w.alias("w"), b.alias("b")) for w, b in _bits(F.col("key"), level, words)]))
        one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("p.b"))
        array = np.zeros(words, np.int64)
        for row in keys.select(places.alias("p")).groupBy("p.w").agg(F.bit_or(one).alias("bits")).collect():
            array[row["w"]] = row["bits"]
        self.levels.append(array)

    def _holds(self, key: Column, level: int) -> Column:
        array, found = F.lit(self.levels[level]), F.lit(True)
        for word, bit in _bits(key, level, len(self.levels[level])):
            found &= F.getbit(F.get(array, word), bit) == 1
        return found

    def contains(self, key: Column) -> Column:
        """True for listed keys, false for all others of the universe."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._holds(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for null or without ``://``."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", 2)
    host, path = (F.coalesce(x, F.lit("")) for x in found)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judged(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, the longest fitting rule and its verdict to every page.

    ``rules`` has columns rule (``host/path``) and verdict (``allow`` or
    ``block``).  A rule fits its host and all subdomains if the page's path
    starts with the rule's.  Without a fitting rule, ``rule`` is null and the
    page gets ``default``.  Null and malformed URLs have an empty host and
    path and fit no rule.  Input columns of the new names are replaced.
    An empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path})
    lengths = [
        r[0] for r in rules.select(F.length("rule") - F.instr("rule", "/") + 1).where("rule like '%/%'").distinct().collect()
    ]
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)]) if lengths
        else F.array().cast("array<string>"),
        lambda p: p.isNotNull(),
    )
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    universe = kept(pages.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    cascades = {v: Cascade(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe) for v in ("allow", "block")}

    def fitting(verdict: str) -> Column:
        return F.transform(
            F.filter("_keys", cascades[verdict].contains),
            lambda key: F.struct(F.length(key).alias("n"), key.alias("rule"), F.lit(verdict).alias("verdict")),
        )

    pages = pages.withColumn("_keys", keys).withColumn("_best", F.array_max(F.concat(*map(fitting, cascades))))
    return pages.withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}
    ).drop("_keys", "_best")
