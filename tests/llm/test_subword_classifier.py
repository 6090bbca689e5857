import random

from pyspark.sql import functions as F

from ledgerlens.llm.subword_classifier import scored, train


def made_up_texts(n):
    """Invented prose, and junk that repeats words or shouts."""
    rng = random.Random(9)
    words = ["ander", "thion", "werent", "ofil", "the", "and", "ines", "orly"]
    rows = []
    for i in range(n):
        own = rng.choices(words, k=rng.randint(5, 60))
        if i % 2:
            own = [own[0]] * len(own) if i % 4 == 1 else [w.upper() + "!!" for w in own]
        rows.append((i, " ".join(own), 1 - i % 2, "x"))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = spark.createDataFrame(made_up_texts(400), "doc_id long, text string, label int, score string")
    docs = rows.withColumnRenamed("doc_id", "id")
    model = train(docs, docs.where("id % 4 < 2"))
    got = scored(docs.where("id % 4 >= 2"), model).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in got) >= 0.97 * len(got)
    assert got[0].asDict().keys() == {"id", "text", "label", "score"}


def test_empty_texts_and_tables_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "ab " * 90_000)], "id long, text string")
    labels = spark.createDataFrame([(1, None), (3, 1)], "id long, label int")
    neutral = scored(docs, train(docs, labels.limit(0)))
    assert {r.score for r in neutral.collect()} == {0.5}
    got = scored(docs, train(docs, labels)).agg(F.min("score"), F.max("score"), F.count("score")).first()
    assert 0 <= got[0] <= got[1] <= 1 and got[2] == 4
    assert scored(docs.limit(0), train(docs, labels)).count() == 0
