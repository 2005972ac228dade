"""From raw documents to training data: clean, deduplicate, decontaminate, mask, encode.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame; ``run`` writes each one's result and reads it as the next one's input, so a
stopped or failed step never costs more than itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import decontamination, line_rules, near_duplicates, personal_data, sentence_pieces
from campaignlens.llm.runs import read, tokenizer
from campaignlens.llm.texts import free_name, stage


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return line_rules.keep_good_documents(docs)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, written so that every reader sees the same, and its column's name."""
    row = free_name(docs, "row")
    return stage(docs.withColumn(row, F.monotonically_increasing_id()), "pipeline"), row


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Rows are told apart by their place, not by ``doc_id``: rows without an id, or with the
    same id but other texts, stay.  A row without an id gives way to one that has one.
    """
    rows, row = numbered(docs)
    found = near_duplicates.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    first = (
        found.select(F.col("doc_id").alias(row), "component_id")
        .join(rows.select(F.col(row), F.col("doc_id").alias("own_id")), row)
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id", row)).alias("first"))
        .select(f"first.{row}")
    )
    return rows.join(first, row, "left_semi").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with benchmark passages, whether or not they have an id of their own.

    Their row numbers are written first: Spark then sees how few they are, and needn't shuffle the texts to drop them.
    """
    rows, row = numbered(docs)
    found = decontamination.contamination(rows.select(F.col(row).alias("doc_id"), "text"), read(spark, data_dir, "benchmark"))
    dropped = stage(found.where("contaminated").select(F.col("doc_id").alias(row)), "pipeline")
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def personal_data_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def token_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the text they decode to."""
    return sentence_pieces.encode_and_check(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data masking", personal_data_masking),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), "pipeline")
    return docs
