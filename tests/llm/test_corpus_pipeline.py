from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.decontamination import contaminated
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.storage import kept, read_corpus_table


def test_documents_delivered_again_are_kept_once(spark):
    text = " ".join(f"w{k}" for k in range(30))
    other = " ".join(f"v{k}" for k in range(30))
    rows = [(1, text), (1, text), (1, text), (2, text), (3, other), (4, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_duplicate(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, text), (3, other), (4, "short")]


def test_every_stage_takes_what_its_predecessor_kept(spark, small_root):
    docs = read_corpus_table(spark, small_root, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = kept(stage(spark, before, small_root), "stage")
        assert docs.columns == before.columns, name
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids and ids <= {r.doc_id for r in before.select("doc_id").collect()}, name
        assert len(ids) > 0.5 * before.count(), name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert all(len(left[i]) <= len(texts[i]) for i in left)
    assert near_duplicates(docs).where("not kept").count() <= 0.02 * len(left)  # cutting passages can make new ones
    items = read_corpus_table(spark, small_root, "benchmark")
    assert contaminated(docs, items).count() == 0
    places = {}
    for row in corpus_pipeline.pack(spark, docs, small_root).collect():
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
        left.pop(row.doc_id, None)
    assert not left
    for own in places.values():
        upto = 0
        for at, n in sorted(own):
            assert at == upto
            upto += n
        assert upto <= 4096


def test_empty_and_null_texts_leave_early(spark, small_root):
    docs = read_corpus_table(spark, small_root, "documents")
    odd = docs.limit(3).withColumn("text", F.element_at(F.array(F.lit(None).cast("string"), F.lit(""), F.lit(" \n")), (F.col("doc_id") % 3 + 1).cast("int")))
    odd = odd.withColumn("doc_id", F.col("doc_id") + 10**9)
    good = corpus_pipeline.quality(spark, docs.unionByName(odd), small_root)
    assert good.where(f"doc_id >= {10**9}").isEmpty() and not good.isEmpty()
