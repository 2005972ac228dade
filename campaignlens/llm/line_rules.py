"""Quality rules for documents, with lines judged across documents.

A line that many documents of one host share is boilerplate: a footer, a menu, a
licence.  Such lines are removed, and documents that were mostly made of them are
rejected, along with very short and very repetitive ones.

Copies of one document share all their lines without these being boilerplate.  So
a line counts once for each different text that has it, whatever other lines these
texts share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import free_name, map_rows, signed, stage, utf8, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = f"doc_id long, host string, {', '.join(f'{m} long' for m in MEASURES)}, text_hash long, lines array<struct<line: long, words: int>>"


def repeated_words(words: list[bytes], run: int = 3) -> int:
    """Words in runs of ``run`` words that occur at least twice in the text."""
    if len(words) <= run:
        return 0
    _, which, counts = np.unique(window_hashes(word_hashes(words), run), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    again = np.flatnonzero(counts[which] > 1)
    for i in range(run):
        covered[again + i] = True
    return int(covered.sum())


def line_hash(words: list[bytes]) -> int:
    """Lines are equal if their words are, whatever their case (A-Z) and spacing."""
    return signed(xxhash.xxh64_intdigest(b" ".join(words).lower()))


def measure(text: bytes) -> tuple:
    """The measures of a text in the order of ``MEASURES``, its hash, and the words of its distinct lines."""
    seen, repeated, lines = set(), 0, {}
    for line in text.split(b"\n"):
        if words := line.split():
            repeated += line in seen
            seen.add(line)
            key = line_hash(words)
            lines[key] = lines.get(key, 0) + len(words)
    words = text.split()
    marks = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words), len(text.translate(None, SPACES).decode()), marks, repeated, repeated_words(words),
        signed(xxhash.xxh64_intdigest(text, 42)), [{"line": k, "words": n} for k, n in lines.items()],
    )


def judge_documents(
    docs: DataFrame, host: str = "source", least_words: int = 50, least_documents: int = 20, most_share: float = 0.01
) -> DataFrame:
    """Measure every document, find its boilerplate lines and decide whether to keep it.

    A line is boilerplate if more than ``least_documents`` different documents of its
    host have it, and more than ``most_share`` of the host's documents.  Documents differ
    if their texts do, in a single character even.  Returns
    ``doc_id``, the ``MEASURES``, ``base_failed`` (under ``least_words`` words, or over half
    of them in repeated runs), ``kept`` (else, at least half the words are left without
    boilerplate), ``removed`` (hashes of such lines) and ``text_hash``.  NULL texts have no
    words; rows with a NULL host share one; repeated rows stay; other columns are ignored.
    """
    found = map_rows(
        docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), utf8("text")),
        lambda ids, hosts, texts: (ids, hosts, *(zip(*map(measure, texts), strict=True) if texts else [[]] * 7)),
        SCHEMA,
    )
    found = stage(found.select(F.monotonically_increasing_id().alias("row"), "*"), "line_rules")
    lines = found.select("row", "host", "text_hash", F.inline("lines"))
    hosts = found.groupBy("host").agg(F.greatest(F.lit(least_documents), F.count("*") * most_share).alias("most"))
    common = lines.groupBy("host", "line").agg(F.count("*").alias("n")).join(hosts, "host").where("n > most").select("host", "line", "most")
    common = stage(lines.join(common, ["host", "line"]), "line_rules")
    boilerplate = (
        common.groupBy("host", "line", "most", "text_hash")
        .agg(F.lit(1).alias("one"))
        .groupBy("host", "line", "most")
        .agg(F.count("*").alias("different"))
        .where("different > most")
        .select("host", "line")
    )
    removed = (
        common.join(boilerplate, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("n_removed"), F.collect_list("line").alias("removed"))
    )
    return (
        found.drop("lines")
        .join(removed, "row", "left")
        .withColumn("base_failed", F.expr(f"n_words < {least_words} OR 100 * n_repeat_words > 50 * n_words"))
        .withColumn("kept", F.expr("NOT base_failed AND 2 * coalesce(n_removed, 0) <= n_words"))
        .select("doc_id", *MEASURES, "base_failed", "kept", F.coalesce("removed", F.array()).alias("removed"), "text_hash")
    )


def without_lines(text: str | None, removed: list[int] | None) -> str | None:
    """A text without the lines of the given hashes."""
    if text is None or removed is None:
        return text
    gone = set(removed)
    return "\n".join(x for x in text.split("\n") if not (words := x.encode().split()) or line_hash(words) not in gone)


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns, less boilerplate lines.

    Each row gets its own verdict, so a document that several hosts have can stay at one and go at another.
    ``n_chars`` follows the text, where there is such a column.  NULL, empty and short texts go.  Columns of any
    name come out unchanged.
    """
    row, verdict = free_name(docs, "row"), free_name(docs, "verdict")
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "line_rules")
    judged = (
        judge_documents(rows.withColumn("doc_id", F.col(row)), **limits)
        .where("NOT kept OR size(removed) > 0")
        .select(F.col("doc_id").alias(row), F.struct("kept", "removed").alias(verdict))
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series(map(without_lines, texts, removed), dtype=object)

    lines = F.when(F.size(f"{verdict}.removed") > 0, F.col(f"{verdict}.removed"))
    cleaned = rows.join(judged, row, "left").where(F.coalesce(f"{verdict}.kept", F.lit(True)))
    cleaned = cleaned.withColumn("text", F.coalesce(cut(F.when(lines.isNotNull(), F.col("text")), lines), "text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(lines.isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)
