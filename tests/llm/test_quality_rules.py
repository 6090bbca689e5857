import random
import re

from pyspark.sql import functions as F

from ledgerlens.llm.quality_rules import cheapest_first, first_failed, measures, rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a a a a a", "a b c\na b c\n\n a b c", "é😀 #|x\u00a0y\x0bz", "x" * 50_000]
    texts += ["".join(rng.choices(["a ", "b ", "c ", "d\n", "#"], k=rng.randint(1, 80))) for _ in range(80)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.doc_id: tuple(r[n] for n in names) for r in measures(rows).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}
    assert measures(rows.limit(0)).count() == 0


def test_order_changes_no_verdict(spark):
    rows = spark.createDataFrame(
        [("plain words of a good text",), ("SHOUTED WORDS",), ("a | b | c |",), ("same\nsame\nsame",), ("1234 5678",), (None,)],
        "text string",
    )
    docs, own = measures(rows), rules()
    order = cheapest_first(docs, own)
    assert sorted(order) == sorted(own)
    verdicts = [
        [r[0] for r in docs.select(first_failed(own, o).isNull()).collect()] for o in (order, order[::-1], sorted(own))
    ]
    assert verdicts[0] == verdicts[1] == verdicts[2] == [True, False, False, False, False, True]
    assert cheapest_first(docs.limit(0), own) and docs.select(F.count("*")).first()[0] == 6
