import random
import re

import numpy as np
import pytest

from ledgerlens.llm import mixing
from ledgerlens.llm.mixing import fly, land, mixed, source_targets


@pytest.mark.parametrize("seed", range(12))
def test_flight_keeps_totals_and_expected_values(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 400))
    sizes = np.sort(np.round(rng.lognormal(4, 1.5, n)) + 1)[::-1] if seed % 4 else np.full(n, 7.0)
    share = np.full(n, rng.uniform(0.15, 0.85))
    flown = fly(sizes, share, rng)
    assert np.sum((flown > 0) & (flown < 1)) <= mixing.OPEN
    assert flown @ sizes == pytest.approx(share @ sizes) and flown.sum() == pytest.approx(share.sum())
    landed = land(sizes, flown)
    assert set(landed) <= {0.0, 1.0}
    if n > 100:
        assert abs(landed @ sizes - share @ sizes) <= 10
    if n <= 60:
        often = np.mean([fly(sizes, share, rng) for _ in range(600)], axis=0)
        assert np.allclose(often, share, atol=0.12)


def reshared(sizes, weights, amount, most):
    """Targets by sharing out what is above the limits until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), amount * sum(sizes.values())
    while open_:
        each = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * each >= most * sizes[s]}
        if not above:
            return target | {s: weight[s] * each for s in open_}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_resharing(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "a", "B", "é", "￮", "\U0001f600", *(f"s{i}" for i in range(rng.choice([0, 20])))]
    sizes = {s: rng.choice([0, 5, 100, 3000, 100000]) + rng.randint(0, 9) for s in names}
    rows = [(s, n - n // 2) for s, n in sizes.items()] + [(s, n // 2) for s, n in sizes.items()]
    got = source_targets(spark.createDataFrame(rows, "source string, size long"), (5, 2, 1), 1.5, 2.0).collect()
    want = reshared(sizes, (5, 2, 1), 1.5, 2.0)
    assert {r.source: r.target for r in got} == pytest.approx(want)
    assert {r.source: r.source_size for r in got} == sizes


def test_sources_give_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 150)
    rng = random.Random(3)
    docs = [(i, "word\t" * int(rng.lognormvariate(3, 1)) + "end", rng.choice("aaaaabcdef")) for i in range(2500)]
    docs += [(9000, None, "a"), (9001, "", None), (9002, " \n", "b"), (9003, "one two", None), (9004, "x y z", "b")]
    docs += [(9005, "twice here", "c")] * 2
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("size", mixing.F.lit("x"))
    first, again = (
        sorted(map(tuple, mixed(df).collect()), key=str) for df in (frame.repartition(3), frame.repartition(11, "source"))
    )
    assert first == again
    assert sorted((i, n) for i, _, n, *_ in first) == sorted((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _ in docs)
    for source in {r[1] for r in first}:
        own = [r for r in first if r[1] == source]
        assert {r[3] for r in own} == {sum(r[2] for r in own)} and len({r[4] for r in own}) == 1
        assert all(taken == copies * size <= 2 * size for _, _, size, _, _, copies, taken in own)
        assert abs(sum(r[6] for r in own) - own[0][4]) <= 2
    assert mixed(frame.limit(0)).count() == 0
    assert mixed(spark.createDataFrame([(1, None, "a")], "doc_id long, text string, source string")).first().taken == 0
