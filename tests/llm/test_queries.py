"""The corpus queries on small tables: what they promise about every document."""

import re
import zlib
from collections import Counter

import pytest

from ledgerlens.llm import queries


@pytest.fixture(scope="module")
def documents(spark, small_root):
    return {r.doc_id: r for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}


@pytest.mark.parametrize(("query", "parts", "left_out"), [(queries.quality_scores, 4, 2), (queries.toxicity_scores, 3, 1)])
def test_scores_of_all_documents(spark, small_root, documents, query, parts, left_out):
    rows = query(spark, small_root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % parts == left_out)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)


def test_quality_rules_drop_what_fails_the_base(spark, small_root, documents):
    rows = queries.quality_rule_verdicts(spark, small_root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", documents[row.doc_id].text or "")
        often = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if often[tuple(words[i : i + 3])] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.n_repeat_words, row.base_failed) == (len(words), len(repeated), failed)
        assert not (failed and row.kept)
    assert any(r.kept for r in rows)


def test_repeated_passages_leave_every_document(spark, small_root, documents):
    rows = {r.doc_id: r for r in queries.repeated_passage_removal(spark, small_root).collect()}
    assert {i: r.n_bytes for i, r in rows.items()} == {i: len((d.text or "").encode()) for i, d in documents.items()}
    seen, removed = set(), {}
    for i in sorted(documents):
        data = (documents[i].text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        cut = {k + n for k, window in enumerate(own) if window in seen for n in range(50)}
        seen.update(own)
        removed[i] = len(cut)
    assert {i: r.n_removed for i, r in rows.items()} == removed


def test_mix_and_components_cover_their_tables(spark, small_root, documents):
    mix = queries.source_mix(spark, small_root)
    assert mix.columns == ["doc_id", "size", "source_size", "target", "taken"]
    rows = mix.collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents) and all(r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    assert sum({documents[r.doc_id].source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    components = queries.embedding_components(spark, small_root)
    vectors = spark.read.parquet(f"{small_root}/embeddings.parquet").where("embedding is not null").count()
    assert components.count() == 4 * vectors and components.first().identity_error < 1e-9
