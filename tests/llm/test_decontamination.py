import random

import numpy as np

from ledgerlens.llm.decontamination import contaminated, fingerprints


def test_fingerprints_are_majorities():
    hashes = np.random.default_rng(0).integers(0, 2**63, 40, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for size in (1, 4, 7, 28):
        bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        for at, got in enumerate(fingerprints(hashes, size)):
            want = bits[at : at + size].sum(0) > size // 2
            assert [bool(got >> np.uint64(k) & np.uint64(1)) for k in range(64)] == want.tolist()


def test_exact_and_edited_copies_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(300)]
    items = [(k, " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate([3, 5, 14, 30, 59, 200])]
    items += [(6, None), (7, "  ")]
    docs, want = [], set()
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([0, 10, 400]))
        k = i % 12
        if k < 6:
            copy = items[k][1].upper().split()
            if k >= 4:  # one changed word keeps more than 80% of the shingles of a long item
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = copy
            want.add((i, k))
        docs.append((i, " ".join(words), "x"))
    docs += [(100, None, "x"), (101, "", "x")]
    documents = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contaminated(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(0.8 <= r.similarity <= 1 for r in got)
    assert contaminated(documents, benchmark.limit(0)).count() == 0
    assert contaminated(documents.limit(0), benchmark).count() == 0


def jaccard(a, b, size=5):
    a, b = ({tuple(x[k : k + size]) for k in range(len(x) - size + 1)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_copies_with_any_edits_that_keep_them_similar_are_found(spark):
    rng = random.Random(5)
    items, docs = [], []
    for n in range(22, 91):
        item = [f"i{n}w{k}" for k in range(n)]
        items.append((n, " ".join(item)))
        ends = ["first", *item[1:-1], "last"]
        copies = [ends, item[: n - (n - 4) // 5], item[(n - 4) // 5 :]]
        for _ in range(6):  # both ends and as many more words as may change
            copy = list(ends)
            for k in rng.sample(range(n), n):
                more = [*copy[:k], "other", *copy[k + 1 :]]
                copy = more if jaccard(item, more) >= 0.8 else copy
            copies.append(copy)
        cut = rng.randrange(n)
        longer = [*item[:cut], "put", "in", *item[cut:]]
        if max(jaccard(item, longer[k : k + n]) for k in range(3)) >= 0.8:
            copies.append(longer)
        docs += [(n, " ".join(copy)) for copy in copies]
        docs += [(n, " ".join(["before"] * 9 + copy + ["after"] * 9)) for copy in (ends, *copies[3:])]
    documents = spark.createDataFrame([(i, n, text) for i, (n, text) in enumerate(docs)], "doc_id long, n long, text string")
    got = contaminated(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, n) for i, (n, _) in enumerate(docs)}


def test_passages_of_several_items_are_found_however_many_passes_search(spark, monkeypatch):
    passage = [f"p{k}" for k in range(40)]
    items = [(k, " ".join(passage)) for k in range(6)]
    items += [(k, " ".join([*passage, *(f"q{k}w{n}" for n in range(12))])) for k in (6, 7)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    text = " ".join(["before", "first", *passage[1:-1], "last", "after"])
    docs = spark.createDataFrame([(1, text), (2, items[6][1])], "doc_id long, text string")
    found = lambda: {(r.doc_id, r.item_id): round(r.similarity, 9) for r in contaminated(docs, benchmark).collect()}
    once = found()
    assert set(once) == {(d, k) for d in (1, 2) for k in range(6)} | {(2, 6)}
    assert once[1, 0] == round(34 / 38, 9)
    monkeypatch.setattr("ledgerlens.llm.decontamination.ITEMS_PER_PASS", 3)
    assert found() == once
