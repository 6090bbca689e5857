"""Rule-based quality filter whose cheapest, most selective rules run first."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 2000


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules look at; a null text has none of anything.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (those equal to an earlier one)
    and n_repeat_words (words in three-word windows that occur again in the
    text, the first occurrence included).  Input columns of these names are
    replaced.
    """
    text = F.coalesce(text_col, F.lit(""))
    docs = docs.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    docs = docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.size(F.split(text, r"[#*$%&|<>]", -1)) - 1).cast("long"),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "_windows": F.when(
                F.size("_words") >= 3,
                F.transform(
                    F.sequence(F.lit(0), F.size("_words") - 3),
                    lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
                ),
            ),
        }
    )
    # windows sorted by hash, where equal ones are neighbours; only texts with equal ones need it
    again = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn(
        "_sorted",
        F.when(again, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    beside = lambda x, j: (F.get("_sorted", j + 1)["h"] == x["h"]) | (
        F.when(j > 0, F.get("_sorted", F.greatest(j - 1, F.lit(0)))["h"]) == x["h"]
    )
    docs = docs.withColumn(
        "_at",
        F.sort_array(
            F.transform(F.filter("_sorted", lambda x, j: F.coalesce(beside(x, j), F.lit(False))), lambda x: x["i"])
        ),
    )
    new_words = F.transform("_at", lambda at, j: F.least(F.lit(3), F.coalesce(F.get("_at", j + 1) - at, F.lit(3))))
    return docs.withColumns(
        {
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"),
        }
    ).drop("_words", "_lines", "_windows", "_sorted", "_at")


def base_failed() -> Column:
    """Too short, or more than half of it repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rules(text_col: str = "text") -> dict[str, Column]:
    """What else makes a text junk, by name; each is true for a text to reject."""
    text = F.coalesce(text_col, F.lit(""))
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "word length": ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
        "capitals": 2 * (F.size(F.split(text, r"\p{Lu}", -1)) - 1) > F.col("word_chars"),
        "no letters": 2 * F.char_length(F.regexp_replace(text, r"[\P{L}]+", "")) < F.col("word_chars"),
    }


def cheapest_first(docs: DataFrame, rules: dict[str, Column], rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names in order of texts rejected per second, measured on about ``rows`` rows.

    The order decides how much work is done, never which texts are rejected.
    """
    total = docs.count()
    sample = docs.sample(min(1.0, rows / total), seed=1).cache() if total else docs
    size, value = max(1, sample.count()), {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.where(rule).count()
        value[name] = (rejected + 1) / size / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=value.get, reverse=True)


def first_failed(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects the row, else null; later rules are then not evaluated."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return verdict
