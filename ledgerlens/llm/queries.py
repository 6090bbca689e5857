"""The corpus operators applied to whole tables with production parameters.

Every function takes the session and the folder that holds the corpus tables
and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import toxicity
from ledgerlens.llm.backoff import backoff_scores
from ledgerlens.llm.decontamination import contaminated
from ledgerlens.llm.license_scan import STATEMENTS, license_statements
from ledgerlens.llm.mixing import mixed
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import packed
from ledgerlens.llm.quality_rules import base_failed, cheapest_first, first_failed, measures, rules
from ledgerlens.llm.repeated_passages import repeated_passages
from ledgerlens.llm.storage import read_corpus_table
from ledgerlens.llm.subword_classifier import held_out, scored, train
from ledgerlens.llm.tokenize import token_pieces
from ledgerlens.llm.url_filter import judged
from ledgerlens.llm.whitening import whitened_components

WINDOW = 4096
TOKENIZER = "word_bpe_49k.json"  #: in the folder that TOKENIZER_DIR names
END_ID = 2
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
ACCEPTED = 0.7  #: score from which a text counts as class 1


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document over links of 80% shared four-word shingles."""
    return near_duplicates(read_corpus_table(spark, root, "documents"), words=4, percent=80)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in 4096-token training sequences."""
    docs = read_corpus_table(spark, root, "documents")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID, WINDOW)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(pieces, WINDOW).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it lies."""
    return contaminated(read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of the ids."""
    docs = read_corpus_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_corpus_table(spark, root, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = train(docs, labels.where(~held_out(F.col("id"), 4, 2)))
    return scored(docs, model).select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id"), 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    return repeated_passages(read_corpus_table(spark, root, "documents"), 50).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL rules allow or block every page, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_corpus_table(spark, root, "pages").select("page_id", "url")
    return judged(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    own = rules()
    order = cheapest_first(measures(docs.sample(0.02, seed=3)), own)
    return measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        F.when(base_failed(), False).otherwise(first_failed(own, order).isNull()).alias("kept"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs = read_corpus_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_corpus_table(spark, root, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = toxicity.train(docs, labels.where(~held_out(F.col("id"), 3, 1)))
    return toxicity.scored(docs, model).select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id"), 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements that documents hold."""
    statements = spark.createDataFrame(STATEMENTS, "license string, statement string")
    return license_statements(read_corpus_table(spark, root, "documents"), statements)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document's word sequence is under the counts of the whole corpus."""
    return backoff_scores(read_corpus_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, repeats included."""
    return mixed(read_corpus_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the first four whitened principal components."""
    return whitened_components(read_corpus_table(spark, root, "embeddings"))
