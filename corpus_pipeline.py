"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before kept and
``folder`` holds the labels that models are fitted on. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vodlake.llm import line_labels, ngram_join, packing, suffix_dedup, toxicity
from vodlake.llm.queries import read, tokenizer
from vodlake.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    model = line_labels.train_line_model(docs, read(spark, folder, "labels"))
    return docs.where(line_labels.judge(F.col("text"), model)["kept"])


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train_toxicity_model(docs, read(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    copies = ngram_join.link_near_copies(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that occur more than once out of every document."""
    cut = suffix_dedup.remove_repeats(docs, out="_cut")
    text = F.when(F.col("_cut.n_removed") > 0, suffix_dedup.whole_characters(F.col("_cut.kept"))) \
            .otherwise(F.col("text"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill training sequences with the tokens of all documents."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
