"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``,
works on all documents that the step before it kept, and returns a DataFrame
that is written to Parquet and read again as the next step's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrain.llm import packing, quality_classifier, quality_rules, secret_scan, simhash
from airgrain.llm.queries import tokenizer_file
from airgrain.llm.storage import documents_table, stored


def follow_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; empty and null texts are among them."""
    # The documents lie in a struct, so that columns of their own never meet those that a stage adds.
    judged = quality_rules.apply_rules(docs.select(F.struct("*").alias("document"), "text", "lang"))
    return judged.where("quality.kept").select("document.*")


def keep_good_scores(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on the stored labels, scores as poor."""
    labels = documents_table(spark, tables_dir, "labels")
    network = quality_classifier.train_on(documents_table(spark, tables_dir), labels)
    return docs.where(quality_classifier.quality_score(network) >= quality_classifier.GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest doc_id, or any if none has one.

    Rows are told apart by a number of their own, so rows that repeat a doc_id
    or lack one are compared by their texts like all others.
    """
    # The numbers depend on how the rows are read, so they are stored before anything refers to them.
    numbered = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_id"))
    rows = stored(numbered, "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "document.text"), words=4, max_bits=4)
    members = groups.withColumnRenamed("doc_id", "row_id").join(rows.select("row_id", "document.doc_id"), "row_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint", "row_id")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row_id")
    return rows.join(kept, "row_id", "left_semi").select("document.*")


def cover_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts and count the characters anew; every document stays."""
    covered = secret_scan.redact_secrets(docs)
    return covered.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most 1024 tokens, one row for each piece."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", keep_good_scores),
    ("near duplicates", drop_near_duplicates),
    ("secrets", cover_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored table ``documents``."""
    docs = documents_table(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
