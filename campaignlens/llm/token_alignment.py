"""Align the tokens of two tokenizers, and count how often each pair of tokens is linked.

A token of one side is linked to that of the other whose bytes end at the same place.
Counting a pair needs all documents, and a document's own figures need the counts of
all its pairs, so links are counted outside of memory, as in an external sort:

1. Tasks collect links as (pair, document) records.  When enough are held, they are sorted
   by pair, *radix-partitioned* by the second side's id, and written as compressed *runs*.
2. Runs of a part are merged by a heap of their heads, a bounded number at a time, until
   one run holds each pair's count.  Pairs are in order of the second side, so the highest
   count of each of its ids is known when the merge leaves that id.
3. Every run is read once more beside its part's counts, and adds up what each of its
   documents gets.

A pair takes one entry in each run however often it occurs, so frequent tokens make no
task larger than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.sentence_pieces import pieces
from campaignlens.llm.texts import stage
from campaignlens.llm.token_files import encoder

PARTS = 16
#: Documents whose tokens are aligned together.
SLICE = 200
#: Runs that are merged at once, and that one task reads beside their part's counts.
FAN_IN = 32

SCHEMA = "run long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, part int, pairs binary, places binary"
ARROW = pa.schema([
    ("run", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups_sha256", pa.string()), ("part", pa.int32()), ("pairs", pa.binary()), ("places", pa.binary()),
])


def squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 3)


def expand(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def joined(table: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """The chosen binary values of a table one after another, and where each of them ends."""
    _, ends, values = table.take(pa.array(chosen)).buffers()
    return np.frombuffer(ends, np.int64, len(chosen) + 1)[1:], memoryview(values).cast("B") if values else memoryview(b"")


class Aligner:
    """Tokens of a byte-level BPE (side a) and a SentencePiece model (side b) over the same bytes."""

    def __init__(self, bpe_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.encode_a = encoder(bpe_file, special_tokens=False)
        self.library_b = SentencePieceProcessor(model_file=piece_file)
        vocabulary = Tokenizer.from_file(bpe_file).get_vocab()
        self.size_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size_a[list(vocabulary.values())] = list(map(len, vocabulary))  # a character stands for a byte
        model = pieces(piece_file)
        bytes_b = [text.replace("▁", " ").encode() for text in model.texts]
        for byte, i in model.bytes.items():
            bytes_b[i] = bytes([byte])
        self.bytes_b = pa.array(bytes_b, pa.large_binary())
        self.size_b = np.array(list(map(len, bytes_b)), np.int64)
        #: Each id as text, followed by what comes after it within and at the end of its side of a group.
        sides = (len(self.size_a), ",|"), (len(self.size_b), ",;")
        self.shown = pa.array([f"{i}{mark}".encode() for n, marks in sides for i in range(n) for mark in marks], pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of each text after a space; none where a side doesn't spell these bytes."""
        side_a, side_b = [], [np.array(ids, np.int64) for ids in self.library_b.encode(texts, num_threads=1)]
        ends, spelled = joined(self.bytes_b, np.concatenate([*side_b, np.zeros(0, np.int64)]))
        done = start = 0
        for i, text in enumerate(texts):
            ids = np.frombuffer(self.encode_a(" " + text), "<u4").astype(np.int64) if text else np.zeros(0, np.int64)
            done += len(side_b[i])
            end = int(ends[done - 1]) if done else 0
            given = b" " + text.encode()
            if not text or spelled[start:end] != given or self.size_a[ids].sum() != len(given):
                ids, side_b[i] = ids[:0], side_b[i][:0]
            side_a.append(ids)
            start = end
        return side_a, side_b

    def align(self, texts: list[str]) -> tuple[list[tuple[int, int, int, str]], np.ndarray, np.ndarray]:
        """Per text its numbers of tokens and groups and its groups' checksum; then each link's pair and text."""
        sides = self.encode(texts)
        a, b = (np.concatenate([*side, np.zeros(0, np.int64)]) for side in sides)
        lengths = [np.array(list(map(len, side)), np.int64) for side in sides]
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        shared, last_a, last_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)

        # The groups as text: side a's ids of a group, then side b's.
        group = np.concatenate([np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)])
        closing = np.zeros(len(a) + len(b), np.int64)
        closing[last_a] = closing[len(a) + last_b] = 1
        order = np.argsort(2 * group + (np.arange(len(group)) >= len(a)), kind="stable")
        chosen = 2 * np.concatenate([a, b + len(self.size_a)]) + closing
        ends, written = joined(self.shown, chosen[order])

        tokens = np.concatenate([[0], np.cumsum(lengths[0] + lengths[1])])
        groups = np.searchsorted(last_a, np.concatenate([[0], np.cumsum(lengths[0])]))
        found = []
        for i, (n_a, n_b) in enumerate(zip(*(x.tolist() for x in lengths), strict=True)):
            first, last = int(tokens[i]), int(tokens[i + 1])
            text = written[int(ends[first - 1]) if first else 0 : int(ends[last - 1]) - 1] if n_a else b""
            found.append((n_a, n_b, int(groups[i + 1] - groups[i]), hashlib.sha256(text).hexdigest() if n_a else ""))
        pairs = b[last_b] << 32 | a[last_a]
        return found, pairs, np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(groups))


@lru_cache(maxsize=1)
def aligner(bpe_file: str, piece_file: str) -> Aligner:
    return Aligner(bpe_file, piece_file)


def write_run(pairs: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Links sorted by pair: per part the distinct pairs with their counts, and every link's document."""
    part = (pairs >> 32) % PARTS
    order = np.lexsort((places, pairs, part))
    part, pairs, places = part[order], pairs[order], places[order]
    edges = np.searchsorted(part, np.arange(PARTS + 1))
    for i, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
        if start < end:
            distinct, counts = np.unique(pairs[start:end], return_counts=True)
            yield i, squeeze(np.concatenate([np.diff(distinct, prepend=0), counts])), squeeze(places[start:end])


def read_run(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a run in order, and their counts."""
    steps, counts = expand(packed, np.int64).reshape(2, -1)
    return np.cumsum(steps), counts


def merge_runs(runs: Iterable[bytes]) -> bytes:
    """One run from several, read through a heap of their next pairs."""
    heads = merge(*(zip(*(x.tolist() for x in read_run(run)), strict=True) for run in runs))
    total = [(pair, sum(count for _, count in same)) for pair, same in groupby(heads, itemgetter(0))]
    pairs, counts = np.array(total, np.int64).reshape(-1, 2).T
    return squeeze(np.concatenate([np.diff(pairs, prepend=0), counts]))


def highest(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pair's count is the highest of its second side's id, whose pairs lie together."""
    side = pairs >> 32
    starts = np.flatnonzero(np.diff(side, prepend=-1))
    return counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(side)))


def collect_links(docs: DataFrame, bpe_file: str, piece_file: str, run_links: int) -> DataFrame:
    """A row per document and one per run and part, told apart by ``part``."""

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in ARROW], schema=ARROW)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(bpe_file, piece_file).align
        run, held, links, place = TaskContext.get().partitionId() << 24, [], 0, 0

        def close() -> pa.RecordBatch:
            parts, pairs, places = zip(*write_run(*map(np.concatenate, zip(*held, strict=True))), strict=True)
            return rows(run=[run] * len(parts), part=parts, pairs=pairs, places=places)

        for batch in batches:
            for i in range(0, len(batch), SLICE):
                ids, texts = batch.slice(i, SLICE).to_pydict().values()
                found, pairs, which = align(texts)
                n_a, n_b, n_groups, checksum = zip(*found, strict=True)
                numbers = np.arange(place, place + len(ids), dtype=np.int32)
                yield rows(run=[run] * len(ids), place=numbers, doc_id=ids, n_a=n_a, n_b=n_b, n_groups=n_groups, groups_sha256=checksum)
                place += len(ids)
                if len(pairs):
                    held.append((pairs, numbers[which]))
                    links += len(pairs)
                if links >= run_links:
                    yield close()
                    run, held, links, place = run + 1, [], 0, 0
        if held:
            yield close()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(write, SCHEMA)


def count_pairs(runs: DataFrame) -> DataFrame:
    """One run for each part (``part``, ``pairs``), merged in as many passes as the number of runs takes."""

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        pairs = merge_runs(x.as_py() for x in table["pairs"])
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "run": pa.array([key[1].as_py()], pa.int64()), "pairs": pa.array([pairs], pa.binary())})

    while True:
        most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        groups = -(-most // FAN_IN)
        dealt = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(max(1, groups))).alias("run"), "pairs")
        runs = stage(dealt.groupBy("part", "run").applyInArrow(merged, "part int, run long, pairs binary"), "token_alignment")
        if groups <= 1:
            return runs.select("part", "pairs")


def align_tokens(docs: DataFrame, bpe_file: str, piece_file: str, run_links: int = 2_000_000) -> DataFrame:
    """How the tokens of two tokenizers match in each text, weighed by how they match in all.

    ``bpe_file`` is a byte-level BPE of the tokenizers library, side a, and reads the text after a space;
    ``piece_file`` is a SentencePiece model, side b, which puts a space before it itself.  Both lie at the
    same path on every executor.  Places where tokens of both end cut a text into *groups*, and link the two
    tokens that end there.  A link's count is the number of links of the same two ids in all texts.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest of
    their side b's id), ``count_sum`` (over the links) and ``groups_sha256``, a checksum of the groups as
    ``a1,a2|b1;a3|b2,b3``.  NULL and empty texts have no tokens, nor have texts that a tokenizer doesn't spell
    byte by byte, as those with a ``▁``: their numbers are 0 and their checksum is empty.  Names of special tokens
    are plain text.  Repeated rows are documents of their own; other columns are ignored.
    """
    found = stage(collect_links(docs, bpe_file, piece_file, run_links), "token_alignment")
    runs = found.where("part IS NOT NULL")
    counts = count_pairs(runs.select("part", "run", "pairs"))

    def contributions(runs: pa.Table, counts: pa.Table) -> pa.Table:
        columns = [], [], [], []
        if len(runs):
            known, totals = read_run(counts["pairs"][0].as_py())
            best = highest(known, totals)
        for run, pairs, places in zip(*(runs[c].to_pylist() for c in ("run", "pairs", "places")), strict=True):
            pairs, times = read_run(pairs)
            places, at = expand(places, np.int32), np.repeat(np.searchsorted(known, pairs), times)
            sums = np.zeros((2, int(places.max()) + 1), np.int64)
            np.add.at(sums[0], places, totals[at])
            np.add.at(sums[1], places, best[at].astype(np.int64))
            some = np.flatnonzero(sums[0])
            for column, values in zip(columns, (np.full(len(some), run), some, *sums[:, some]), strict=True):
                column.append(values)
        names = ("run", "place", "count_sum", "n_best")
        return pa.table({name: pa.array(np.concatenate([*c, np.zeros(0, np.int64)]), pa.int64()) for name, c in zip(names, columns, strict=True)})

    tasks = -(-(runs.select("run").distinct().count()) // FAN_IN) or 1
    dealt = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(tasks)).alias("task"), "run", "pairs", "places")
    beside = counts.select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))).alias("task"), "pairs")
    given = (
        dealt.groupBy("part", "task")
        .cogroup(beside.groupBy("part", "task"))
        .applyInArrow(contributions, "run long, place long, count_sum long, n_best long")
        .groupBy("run", "place")
        .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    )
    return found.where("part IS NULL").join(given, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256",
    )

