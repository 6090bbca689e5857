import random

import pyarrow as pa
import pytest

from ledgerlens.llm.toxicity import character_model, closed_up, restore, scored, train
from ledgerlens.llm.wordarrays import find_words, text_bytes

CLEAN = ["ander", "thion", "werent", "ofil", "the", "and", "ines", "orly", "stone", "water", "morning"]
INSULTS = ["grumblefink", "snotwort"]  # invented insults, made up for these tests


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = rng.choices(CLEAN, k=rng.randint(10, 80))
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "id long, text string, label int")


def test_disguises_are_undone(docs):
    model = character_model(docs)
    for disguised in ("gru mblefink".replace(" ", ""), "grumbl3f1nk", "g.r.u.m.b.l.e.f.i.n.k", "grrrumblefiiink", "GRUMBL3F!NK"):
        assert restore(disguised, model) == "grumblefink"


def test_words_are_closed_up():
    texts = ["a sno two rt, then letters", "good", "x"]
    data, bounds = text_bytes(pa.array(texts))
    words = find_words(data, bounds)
    closed, start, end, text = closed_up(data, words.start, words.end, words.text_of)
    got = [(int(t), closed[a:b].tobytes().decode()) for a, b, t in zip(start, end, text)]
    assert got == [(0, "asnotwort,"), (0, "snotwort,"), (0, "twort,"), (0, "leters"), (1, "god")]


def test_held_out_and_disguised_texts(spark, docs):
    model = train(docs, docs.where("id % 2 = 0"))
    got = scored(docs.where("id % 2 = 1"), model).collect()
    assert all((r.score >= 0.7) == (r.label == 1) for r in got)
    disguised = ["a s n o t w o r t", "snootwort", "snnotwwort", "sno two rt", "|s|n|o|t|w|o|r|t|", "$notwort", "sn0tw0rt", "SNOTWORT"]
    cases = [(f"the water {word} and stone", True) for word in disguised]
    cases += [("a b c d e f g of the and it is so", False), ("all the good moon letters 1 2 3 4 5", False)]
    cases += [("the water, s n o t w o r t and stone", True), ("a gr.umbl3fink!", True), ("the stone 12345 a@b.org", False), (None, False), ("", False)]
    rows = spark.createDataFrame(cases, "text string, score boolean").withColumnRenamed("score", "want")
    assert all((r.score >= 0.7) == r.want for r in scored(rows, model).collect())
    assert scored(rows.limit(0), model).count() == 0
    assert {r.score for r in scored(rows, train(docs, docs.limit(0))).collect()} == {0.5}
