"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of the corpus tables.  All but the last return documents with the same
columns.  ``run`` writes every stage's result as Parquet below the shared
folder and reads it back for the next, so a restart or a lost executor costs
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import contaminated
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import packed
from ledgerlens.llm.queries import ACCEPTED, END_ID, TOKENIZER, WINDOW
from ledgerlens.llm.repeated_passages import repeated_passages
from ledgerlens.llm.storage import kept, read_corpus_table
from ledgerlens.llm.subword_classifier import scored, train
from ledgerlens.llm.tokenize import token_pieces

#: A passage of more than 50 words has at least 100 bytes: a byte and a space for each word.
PASSAGE_BYTES = 100

#: Fewer than for packing alone, as token ids also take memory here.
CACHED_UNITS = 1 << 18


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, takes for junk.

    Texts that are null or blank have nothing to train on and go too.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = train(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    good = scored(docs, model, score_col="_quality").where(F.col("_quality") >= ACCEPTED)
    return good.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat both id and text, as when a document is delivered again,
    become one.  Rows with one id and different texts stay or go together.
    """
    others = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    left = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return left  # the texts need no shuffle
    return left.dropDuplicates(["doc_id", "text"])


def repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with no text left go.

    So do null and empty texts.  Rows that repeat an id count as one document
    and are not compared with each other.
    """
    cut = repeated_passages(docs, PASSAGE_BYTES, whole_characters=True).where(F.trim("text") != "")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with every row of their id.

    Null and empty texts hold none and stay, as do rows without an id.
    """
    leaks = contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences.

    A null or empty text gives only the closing id.  Repeated rows are packed
    as often as they occur.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packed(token_pieces(docs, path, END_ID, WINDOW, cached_units=CACHED_UNITS), WINDOW)


STAGES = [
    ("quality classifier", quality),
    ("near-duplicate removal", near_duplicate),
    ("repeated-passage removal", repeated),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
