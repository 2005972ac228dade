"""Each operator on a whole table of a data folder, as ``job(spark, data_dir)``.

The results are tables to check or to join: counts, checksums and decisions by
document.  Files of the tokenizers lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import (
    decontamination,
    languages,
    line_rules,
    near_duplicates,
    personal_data,
    phrases,
    repeated_passages,
    sentence_pieces,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
)
from campaignlens.sources.committed import work_dir


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-ID files and read back where each one lies, with a checksum."""
    path = f"{work_dir(spark, 'token_files')}/{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, data_dir, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_index(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates that it belongs to."""
    found = near_duplicates.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", fingerprint, "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of them, by a checksum of their id, is never trained on."""
    docs = read(spark, data_dir, "documents")
    held_out = F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0")
    model = toxicity.train(docs, read(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    found = line_rules.judge_documents(read(spark, data_dir, "documents"))
    return found.select("doc_id", *line_rules.MEASURES, "base_failed", "kept", F.size("removed").alias("n_removed_lines"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, to plan a training mix."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document and the text they decode to."""
    return sentence_pieces.encode_and_check(read(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, places, and a checksum of the places of the main kinds."""
    main = ("email", "ip", "card", "phone")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return personal_data.personal_data(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS LONG) AS n_{kind}" for kind in main),
        f"sha2({listed.format(f'filter(spans, s -> s.kind IN {main})')}, 256) AS base_sha256",
        f"{listed.format('spans')} AS spans",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document earlier ones already have, and a checksum of the rest."""
    found = repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how common the pairs of tokens are that they link there."""
    return token_alignment.align_tokens(
        read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of each document; a third of them, by a checksum of their id, is never learned from."""
    docs = read(spark, data_dir, "documents")
    held_out = F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 = 1")
    found = languages.identify_languages(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", F.size("spans").alias("n_spans"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))
