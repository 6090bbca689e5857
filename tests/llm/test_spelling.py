import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import spelling
from ledgerlens.llm.spelling import SET_PAIRS, Words, near_pairs, near_words, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def made_up_words(seed):
    rng = random.Random(seed)
    letters = rng.choice(["ab", "etaoin", "abcdefghijklmnopqrstuvwxyzéßÀ", "aAñ漢字 😀"])
    words = {"".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(250)}
    for word in [*words][:100]:
        k = rng.randrange(len(word))
        words |= {word[:k] + word[k + 1 :], word[:k] + rng.choice(letters) + word[k + rng.randint(0, 1) :]}
    words |= {"x" * 5000, "x" * 5001, "x" * 2500 + "y" + "x" * 2500, "x" * 4999 + "zz"}
    return {w: rng.choice([1, 3, 3, 10, 40]) for w in sorted(words) if w}


@pytest.mark.parametrize("rows", [512, 7])
def test_pairs_of_blocks_are_found_once(monkeypatch, rows):
    monkeypatch.setattr(spelling, "ROWS", rows)
    words = [*made_up_words(3)]
    keys = [Words(words).keys(pair) for pair in range(len(SET_PAIRS))]
    dealt = sorted((key, len(w), pair, w) for pair, own in enumerate(keys) for key, w in zip(own.tolist(), words))
    block, _, pair, own = zip(*dealt)
    i, j = near_pairs(Words([*own]), np.array(block), np.array(pair), np.zeros(len(own), int))
    got = Counter(frozenset((own[a], own[b])) for a, b in zip(i, j))
    assert got == Counter(frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b))


@pytest.mark.parametrize(("seed", "part"), [(1, 4096), (2, 4096), (4, 30), (5, 5)])
def test_near_words_equal_brute_force(spark, monkeypatch, seed, part):
    monkeypatch.setattr(spelling, "PART", part)
    words = made_up_words(seed)
    frame = spark.createDataFrame([*words.items()], "word string, n long")
    got = Counter(map(tuple, near_words(frame).collect()))
    assert got == Counter((a, b, words[b]) for a in words for b in words if a != b and one_edit(a, b))


def test_forms_and_roots(spark):
    words = made_up_words(3) | {"house": 100, "hause": 40, "hauss": 9, "haus": 3, "lonely": 5, "tie": 4, "tin": 8, "tip": 8}
    frame = spark.createDataFrame([*words.items(), (None, 9)], "word string, n long")
    got = {r.word: r for r in spelling_variants(frame).collect()}
    form = {}
    for a, n in words.items():
        near = [(-words[b], b) for b in words if a != b and one_edit(a, b)]
        form[a] = min(near)[1] if near and -min(near)[0] >= 2 * n else None
        assert (got[a].n, got[a].n_near, got[a].form, got[a].form_n) == (n, len(near), form[a], words.get(form[a]))
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert got[word].root == root
    assert got["haus"].root == "house" and len(got) == len(words)
    assert spelling_variants(frame.limit(0)).count() == 0


def test_counts_runs_of_letters(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = [None, "", "Hello hello HELLO, wörld's Wörld wörld", "ÀPRÈS après x" + "y" * 70000, "漢hello字 can×not can×not",
             "can×not 12 tiny tiny tiny", "y" * 70000] * 2
    want = Counter()
    for text in texts:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = {r.word: r.n for r in word_counts(frame).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3} and "can×not" in got
