"""Remove passages that an earlier document already has.

Two passes over the texts.  The first counts in how many documents the words of
each window might occur: every task builds a count-min sketch of its documents,
and the merged sketch can only overestimate.  The second groups exactly the
windows that may be repeated, so none is lost, and most of the text is never
shuffled.

A window is counted through its *anchor*, the run of a few words in it with the
smallest hash.  Equal windows have equal anchors, and neighbouring windows mostly
share one, which keeps the sketch small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import make_room, map_rows, stage, utf8, window_hashes, word_hashes

ANCHOR_WORDS = 10
#: The sketch has a row of cells for each multiplier; these are odd numbers without meaning.
MULTIPLIERS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
#: Cells whose flags a bitmap row of Spark holds.
BITMAP = 8 * 4096


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    done = 1
    while 2 * done <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = size - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window of words the hash of its anchor."""
    run = min(ANCHOR_WORDS, window)
    return sliding_minimum(window_hashes(hashes, run), window - run + 1)


def cells(hashes: np.ndarray, cell_bits: int) -> np.ndarray:
    """The cell of each hash in every row of the sketch, rows numbered through."""
    rows = np.arange(len(MULTIPLIERS), dtype=np.uint64)[:, None] << np.uint64(cell_bits)
    return ((hashes * MULTIPLIERS[:, None]) >> np.uint64(64 - cell_bits)) | rows


def bits_for(docs: DataFrame) -> int:
    """Size of the sketch: a cell for every eight characters, so that few unique windows pass at any size of input.

    At most 2^28 cells a row, whose flags take 64 MB; beyond 2 GB of text more and more unique windows pass, which
    costs time but no results.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return min(28, max(15, (size // 8).bit_length()))


def repeated_cells(docs: DataFrame, window: int, cell_bits: int) -> Broadcast:
    """Flags of the sketch cells that count two documents or more.

    They take 16 MB for 26 ``cell_bits``, and twice that for each further one.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(__name__)
        held, size = [], 0

        def counts() -> pa.RecordBatch:
            found, n = np.unique(cells(np.concatenate(held), cell_bits), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["cell", "n"])

        for batch in batches:
            for text in batch.column(0):
                words = text.as_py().split()
                if len(words) >= window:
                    held.append(np.unique(anchors(word_hashes(words), window)))
                    size += len(held[-1])
                if size > 1_000_000:
                    yield counts()
                    held, size = [], 0
        if held:
            yield counts()

    flags = (
        docs.select(utf8("text"))
        .mapInArrow(sketch, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .groupBy(F.expr(f"cell div {BITMAP}").alias("part"))
        .agg(F.expr(f"bitmap_construct_agg(cell % {BITMAP})").alias("flags"))
    )
    merged = np.zeros((max(1, (len(MULTIPLIERS) << cell_bits) // BITMAP), BITMAP // 8), np.uint8)
    for part, row in flags.toLocalIterator():
        merged[part] = np.frombuffer(row, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(merged.reshape(-1))


def candidates(words: list[bytes], window: int, flags: np.ndarray, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that other documents may have too."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    at = cells(anchors(hashes, window), cell_bits)
    repeated = ((flags[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
    starts = np.flatnonzero(repeated)
    return starts, window_hashes(hashes, window)[starts] if len(starts) else np.zeros(0, np.uint64)


def remove_repeated_passages(docs: DataFrame, window: int = 50, cell_bits: int | None = None) -> DataFrame:
    """Texts without the words of any window that also starts in a document with a smaller ``doc_id``.

    A window is ``window`` consecutive words (cut at ASCII white space) of one
    document.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words
    left, joined by single spaces.  Windows are judged on the input.  NULL, empty and
    short texts lose nothing.  Rows that repeat a ``doc_id`` are not earlier than each
    other; rows without one lose nothing.  Other columns are ignored.
    """
    cell_bits = cell_bits or bits_for(docs)
    flags = repeated_cells(docs, window, cell_bits)
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text"))

    def alone(ids, texts):
        kept = [(i, w) for i, w in zip(ids, map(bytes.split, texts), strict=True) if not len(candidates(w, window, flags.value, cell_bits)[0])]
        return [i for i, _ in kept], [len(w) for _, w in kept], [0] * len(kept), [b" ".join(w).decode() for _, w in kept]

    def shared(ids, texts):
        found = [(i, t, *candidates(t.split(), window, flags.value, cell_bits)) for i, t in zip(ids, texts, strict=True)]
        return tuple(zip(*((i, t, s, h.view(np.int64)) for i, t, s, h in found if len(s)), strict=True)) or ([], [], [], [])

    def cut(ids, texts, starts):
        columns = [], [], [], []
        for doc_id, text, removed in zip(ids, texts, starts, strict=True):
            words = text.split()
            change = np.zeros(len(words) + 1, np.int64)
            if removed:
                np.add.at(change, removed, 1)
                np.add.at(change, np.array(removed) + window, -1)
            keep = np.cumsum(change[:-1]) == 0
            left = b" ".join(word for word, k in zip(words, keep.tolist(), strict=True) if k).decode()
            for column, value in zip(columns, (doc_id, len(words), len(words) - int(keep.sum()), left), strict=True):
                column.append(value)
        return columns

    schema = "doc_id long, n_words long, n_removed long, text string"
    found = map_rows(texts, shared, "doc_id long, text binary, starts array<int>, hashes array<long>")
    found = stage(found.select(F.monotonically_increasing_id().alias("row"), "*"), "repeated_passages")
    windows = found.select("row", "doc_id", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select(
        "row", "doc_id", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash")
    )
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = windows.join(first, "hash").where("doc_id > first").groupBy("row").agg(F.collect_list("start").alias("starts"))
    return map_rows(texts, alone, schema).union(
        map_rows(found.select("row", "doc_id", "text").join(later, "row", "left").select("doc_id", "text", "starts"), cut, schema)
    )
