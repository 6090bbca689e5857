import math
import os
import random
from collections import Counter

import pytest

from ledgerlens.llm import backoff


@pytest.mark.parametrize("bytes_per_part", [1 << 24, 700])
def test_scores_equal_plain_counting(spark, monkeypatch, bytes_per_part):
    monkeypatch.setattr(backoff, "BYTES_PER_PART", bytes_per_part)
    rng = random.Random(7)
    words = ["the"] * 30 + [f"w{n}" for n in range(60)]
    texts = [None, "", "one", "The the", "a\x0bb"] + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    split = [(t or "").lower().split() for t in texts]
    single, pairs = Counter(w for s in split for w in s), Counter(p for s in split for p in zip(s, s[1:]))
    total = sum(single.values())

    def log_probability(s):
        return sum(
            math.log(pairs[a, b] / single[a] if pairs[a, b] >= 2 else 0.4 * single[b] / total) for a, b in zip(s, s[1:])
        )

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    got = {r.doc_id: r for r in backoff.backoff_scores(docs).collect()}
    assert {i: r.n_words for i, r in got.items()} == {i: len(s) for i, s in enumerate(split)}
    for i, s in enumerate(split):
        assert got[i].log_probability == pytest.approx(log_probability(s), abs=1e-6)
        assert (got[i].per_word is None) == (len(s) < 2)


def test_empty_table(spark):
    assert backoff.backoff_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_whose_hashes_agree_in_32_bits_are_counted_apart(spark):
    docs = spark.createDataFrame([(1, "the w26419"), (2, "the w224579")], "doc_id long, text string")
    got = {r.doc_id: r.log_probability for r in backoff.backoff_scores(docs).collect()}
    assert got == {k: pytest.approx(math.log(0.4 / 4)) for k in (1, 2)}


def test_common_pairs_and_rare_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(backoff, "SAMPLED", 1.0)
    monkeypatch.setattr(backoff, "BYTES_PER_PART", 100)
    monkeypatch.setattr(backoff, "COMMON_WORDS", 4)  # only "a" and "b" are looked up at once
    rows = [(i, "a B") for i in range(40)] + [(40, "a b c d"), (41, "c d e"), (None, "a b"), (None, "e e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.log_probability for r in backoff.backoff_scores(docs).collect()}
    total = 4 + 3 + 2 * 40 + 4
    ab, cd = math.log(42 / 42), math.log(2 / 2)
    assert got == {i: pytest.approx(ab) for i in range(40)} | {
        40: pytest.approx(ab + math.log(0.4 * 2 / total) + cd),
        41: pytest.approx(cd + math.log(0.4 * 3 / total)),
    }


def test_no_step_shuffles_more_than_twice_the_text(spark, monkeypatch):
    """Shuffle files are dropped after each step, so the largest step decides how much disk is needed."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [f.getPath() for f in disk.localDirs()]

    def shuffled():
        files = [os.path.join(d, f) for top in folders for d, _, names in os.walk(top) for f in names]
        return {f: os.path.getsize(f) for f in files if f.endswith(".data")}

    def step(df, name):
        before = shuffled()
        out = df.localCheckpoint()
        steps[name] = max(steps.get(name, 0), sum(n for f, n in shuffled().items() if f not in before))
        return out

    steps = {}
    monkeypatch.setattr(backoff, "kept", step)
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(300)) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").localCheckpoint()
    step(backoff.backoff_scores(docs), "scores")
    assert max(steps.values()) < 2 * sum(map(len, texts)), steps
