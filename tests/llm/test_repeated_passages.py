import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.repeated_passages import Prefix, common_digits, deal, entries, repeated_passages


def brute_force(rows, depth):
    texts = {i: (t or "").encode() for i, t in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - depth + 1):
            first.setdefault(texts[i][k : k + depth], i)
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - depth + 1):
            if first[t[k : k + depth]] < i:
                gone[k : k + depth] = b"\1" * depth
        spans = sum(gone[k] and (k == 0 or not gone[k - 1]) for k in range(len(t)))
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    letters = "abcdefgh é"

    def text(n):
        return "".join(rng.choices(letters, k=n))

    passages = [text(n) for n in (49, 50, 51, 60, 120, 400)] + ["x" * 90, "ab" * 60]
    texts = [None, "", "short", text(49), text(50)]
    for _ in range(60):
        parts = [text(rng.choice([0, 3, 40, 200]))]
        for _ in range(rng.choice([0, 1, 2, 3])):
            parts += [rng.choice(passages), text(rng.choice([0, 1, 30]))]
        texts.append("".join(parts))
    for _ in range(10):
        copy = list(texts[-1])
        for _ in range(rng.choice([0, 1, 3])):
            if copy:
                copy[rng.randrange(len(copy))] = "Z"
        texts.append("".join(copy))
    rng.shuffle(texts)
    return [(7 * i - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("depth", [50, 64])
def test_removed_bytes_equal_brute_force(spark, rows, depth):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, n_bytes_ int")
    got = repeated_passages(docs, depth).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.text)) for r in got} == brute_force(rows, depth)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed and r.id == "x" for r in got)


def test_whole_characters_rows_without_id_and_empty_table(spark):
    passage = "é" * 40
    docs = spark.createDataFrame([(1, passage), (2, "a" + passage + "b"), (None, passage)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_passages(docs, 51, whole_characters=True).collect()}
    assert got == {1: passage, 2: "ab", None: passage}
    assert repeated_passages(docs.limit(0)).count() == 0
    assert dict(repeated_passages(docs).select(F.col("text")).dtypes) == {"text": "binary"}


def test_many_parts_give_the_same_result(spark, rows, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.repeated_passages.BYTES_PER_PART", 1000)
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.text)) for r in got} == brute_force(rows, 50)


def test_different_stretches_whose_hashes_agree_in_32_bits_stay(spark):
    # made up: the same 20 letters in different surroundings, chosen so that half of both hashes is equal
    texts = ["qatnycjruonenrzqznofivarksufdqqcbbcmazicgtbgvkmqhw", "aeltqeqlrvpocdjqznofivarksufdqqcbbcyophyzsudmgidln"]
    halves = {int(Prefix(np.frombuffer(t.encode(), np.uint8)).stretch(np.array([0]), np.array([50]))[0]) >> 32 for t in texts}
    assert len(halves) == 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_passages(docs, 50).collect()} == {0: 0, 1: 0}


def test_periodic_text_and_common_grams_do_not_fill_one_part(spark, monkeypatch):
    rng = random.Random(6)
    dashes = [b"-" * 5000] * 20
    bounds = np.arange(21) * 5000
    doc, whole, grams, digit = entries(Prefix(np.frombuffer(b"".join(dashes), np.uint8)), bounds, 50)
    dealt = deal(np.arange(20), doc, whole, grams, digit, 4).to_pylist()
    assert sum(len(row["keys"]) // 8 for row in dealt) == 20
    assert [row["ids"] for row in dealt if row["part"] >= 0] == [[0]]

    monkeypatch.setattr("ledgerlens.llm.repeated_passages.BYTES_PER_PART", 1000)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    phrase = text(49)
    rows = [(i, text(9) + phrase + rng.choice("xyz") + text(9)) for i in range(200)] + [(200 + i, "-" * (60 + i)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(common_digits(docs, 50, 14000, 15))
    got = repeated_passages(docs, 50).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.text)) for r in got} == brute_force(rows, 50)
