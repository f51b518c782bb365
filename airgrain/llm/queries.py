"""The operators applied to stored tables: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrain.llm import (
    embedding_dedup,
    html_extraction,
    license_scan,
    packing,
    piece_encoding,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_files,
)
from airgrain.llm.storage import documents_table
from airgrain.session import workspace


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its 4-word SimHash fingerprint (hex) and near-duplicate group."""
    found = simhash.near_duplicates(documents_table(spark, tables_dir), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed files, read them back and sum up each document."""
    path = workspace(spark, "token-files")
    token_files.write_token_files(
        documents_table(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=2
    )
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, one row for each piece."""
    pieces = packing.pack(documents_table(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    judged = quality_rules.apply_rules(documents_table(spark, tables_dir).select("doc_id", "text", "lang"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    ratios = ["mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "repeat_word_ratio"]
    return judged.select("doc_id", *[F.col(f"quality.{c}") for c in first + ratios])


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence labels, and where the counted phrases stand in it."""
    found = license_scan.scan_licenses(documents_table(spark, tables_dir))
    starts = F.transform(F.filter("places", lambda p: p["base"]), lambda p: p["start"])
    labels = lambda places: F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        labels(F.filter("places", lambda p: p["base"])).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        "score",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's credentials: counts, spans, and a digest of those of the plain kinds."""
    found = secret_scan.scan_secrets(documents_table(spark, tables_dir))
    plain = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PLAIN_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secret_scan.PLAIN_KINDS],
        F.sha2(secret_scan.spans_text(plain), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text that they decode to, as digests."""
    encoded = piece_encoding.encode_pieces(documents_table(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of links at cosine 0.9 and its near-duplicate group."""
    return embedding_dedup.near_duplicate_vectors(documents_table(spark, tables_dir, "embeddings"), min_cosine=0.9)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, by a network trained on the labels that aren't held out."""
    documents = documents_table(spark, tables_dir)
    network = quality_classifier.train_on(documents, documents_table(spark, tables_dir, "labels"))
    scored = documents.select(
        "doc_id",
        quality_classifier.held_out(F.col("doc_id")).alias("held_out"),
        quality_classifier.quality_score(network).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.GOOD_SCORE).cast("int"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, by a labeller trained on a sample of the pages."""
    pages = documents_table(spark, tables_dir, "pages")
    labeller = html_extraction.train_on(pages)
    texts = pages.select("page_id", "url", html_extraction.main_text(labeller).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Write all documents to shards by doc_id and sum up what lies in them; ``grown_shard`` is for one shard more."""
    documents, path = documents_table(spark, tables_dir), workspace(spark, "document-shards")
    sharding.write_shards(documents, path, shards)
    text = F.coalesce("row.text", F.lit(""))
    return sharding.with_slots(
        sharding.read_shards(spark, path, documents.schema, shards).select(
            "row.doc_id",
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            "shard",
            "place",
            sharding.jump_hash("row.doc_id", shards + 1).alias("grown_shard"),
        )
    ).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint"), "grown_shard")
