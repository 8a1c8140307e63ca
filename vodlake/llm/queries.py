"""Queries over the text tables of a folder, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlake.llm import (
    bpe_codec,
    context_model,
    licenses,
    line_labels,
    ngram_join,
    packing,
    suffix_dedup,
    token_counts,
    toxicity,
    vectors,
    warc,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that every machine names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with byte-level BPE, decode it again, and give digests of both."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    both = read(spark, folder, "documents").select(
        "doc_id", bpe_codec.encode_and_decode(F.col("text"), ranks).alias("of"))
    return both.select(
        "doc_id", bpe_codec.token_count(F.col("of.ids")).alias("n_tokens"),
        F.sha2("of.ids", 256).alias("ids_sha256"),
        F.sha2("of.decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Tokens of every text, and whether they pass a model's ``limit``."""
    tokens = token_counts.count_tokens(F.col("text"), tokenizer("word_bpe_49k.json"))
    counted = read(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it stays."""
    docs = read(spark, folder, "documents")
    model = line_labels.train_line_model(docs, read(spark, folder, "labels"))
    return docs.select("doc_id", line_labels.judge(F.col("text"), model).alias("of")) \
               .select("doc_id", "of.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a model that a fifth of them is held out from."""
    docs = read(spark, folder, "documents")
    model = toxicity.train_toxicity_model(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that each document holds."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return vectors.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list what they hold, in the order of their index.

    The pages have no capture time; their ids are in the order of capture and stand for it.
    """
    index = warc.capture_histories(read(spark, folder, "pages"),
                                   captured_at=F.timestamp_seconds("page_id"))
    return index.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", "refers_to", "url_key", "timestamp")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that repeat."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.link_near_copies(read(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every text is to a byte-context model and to word counts, both learned from
    nine tenths of the documents."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = context_model.train_context_model(docs.where(~held_out))
    return context_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
