import random
import re

import numpy as np
import pytest

from ledgerlens.llm import near_duplicates as module
from ledgerlens.llm.components import components
from ledgerlens.llm.near_duplicates import likely_similarity, near_duplicates, registers
from ledgerlens.llm.wordarrays import mix


def shingle_set(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def brute_force(rows, k, percent):
    sets = {i: shingle_set(t, k) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(400)]
    texts = [None, "", "  \n", "one", "ONE", "one two", "one two three", "a b c d", "A b C d e"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([20, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(("\n" if rng.random() < 0.5 else " ").join(copy).upper())
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("k,percent", [(4, 80), (5, 80)])
def test_groups_equal_brute_force(spark, rows, k, percent):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n int, id string")
    got = near_duplicates(docs, words=k, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, k, percent)
    assert len(got) == len(rows)


@pytest.mark.parametrize("texts,shingle_count", [(1024, 1 << 20), (25, 1 << 20), (1024, 900)])
def test_many_texts_just_too_far_apart(spark, monkeypatch, texts, shingle_count):
    """Copies with so many changes that most are linked with few others, if any."""
    monkeypatch.setattr(module, "BLOCK_TEXTS", texts)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", shingle_count)
    rng = random.Random(9)
    base = [f"w{n}" for n in range(120)]
    rows = []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(120), rng.choice([1, 3, 4, 5])):
            copy[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    want = brute_force(rows, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want
    assert len({root for _, root, _ in want.values()}) > 10


def test_common_shingles_and_groups(monkeypatch):
    monkeypatch.setattr(module, "COLUMNS", 7)
    rng = np.random.default_rng(4)
    sets = [np.sort(rng.choice(60, rng.integers(0, 40), replace=False)).astype(np.uint64) for _ in range(30)]
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    rows = np.array([0, 3, 4, 29])
    got = module.common_shingles(np.concatenate(sets), bounds, rows)
    assert got.tolist() == [[len(np.intersect1d(sets[i], s)) for s in sets] for i in rows]
    similar = np.zeros((3, 8), bool)
    similar[[0, 1, 1, 2], [5, 5, 6, 7]] = True  # 1-5, 2-5, 2-6 and 4-7
    assert module.linked_groups(similar, np.array([1, 2, 4])).tolist() == [0, 1, 1, 3, 4, 1, 1, 4]


def test_repeated_rows_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame(
        [(2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string"
    )
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, True), (2, 1, False), (2, 1, False), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(3)
    pool = mix(rng.integers(1, 2**62, 3000, dtype=np.uint64))
    a, b = pool[:2000], pool[400:3000]
    values = registers(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 4096)
    got = likely_similarity(values[:1], values[1:], np.array([2000.0]), np.array([2600.0]))[0]
    assert abs(got - 1600 / 3000) < 0.03


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(501, 560)] + [(7, 530)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(500, 560)}
