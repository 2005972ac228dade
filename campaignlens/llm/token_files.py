"""Token-ID files: documents as patched frame-of-reference blocks.

The ids of all documents, in ascending ``doc_id`` order, form one long
sequence.  A file row holds a *segment*: some whole documents, their offsets,
and their ids as a self-contained binary body.  The body cuts the ids into
blocks; each block subtracts its minimum and packs the differences at a width
that most of them fit (a percentile of their bit lengths).  The others are
listed as exceptions.  An index gives every block's start, so one block can be
read without the rest.

Segments lie in Parquet files, so writing them survives lost executors and
works on every store that Spark reaches.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.texts import Cache, map_rows

BLOCK = 256
HEADER = struct.Struct("<4sIII")
MAGIC = b"PFB1"
SEGMENT_SCHEMA = "shard int, start long, n_tokens long, doc_ids array<long>, doc_starts array<long>, body binary"


def pack(ids: np.ndarray, percentile: int = 90) -> bytes:
    """Ids below 2^32 as a binary body: header, block index, packed bits, exceptions."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], n_blocks * BLOCK - len(ids))]).astype("<u4")
    values = padded.reshape(n_blocks, BLOCK)
    minimum = values.min(axis=1, initial=2**32 - 1)
    values = values - minimum[:, None]
    lengths = np.frexp(values)[1].astype(np.uint8)
    rank = min(BLOCK - 1, BLOCK * percentile // 100)
    width = np.partition(lengths, rank, axis=1)[:, rank]

    starts, packed, at = np.zeros(n_blocks, "<u4"), [], 0
    for w in np.unique(width):
        chosen = np.flatnonzero(width == w)
        bits = np.unpackbits(values[chosen].view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :w]
        packed.append(np.packbits(bits, bitorder="little").tobytes())
        starts[chosen] = at + np.arange(len(chosen)) * (BLOCK * int(w) // 8)
        at += len(packed[-1])
    block, position = np.nonzero(lengths > width[:, None])
    ends = np.searchsorted(block, np.arange(n_blocks), side="right").astype("<u4")
    return b"".join([
        HEADER.pack(MAGIC, len(ids), at, len(block)),
        minimum.astype("<u4").tobytes(), starts.tobytes(), ends.tobytes(), width.tobytes(),
        *packed,
        position.astype("<u2").tobytes(), values[block, position].astype("<u4").tobytes(),
    ])


def unpack(body: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive), by default of all."""
    magic, n_ids, n_packed, n_exceptions = HEADER.unpack_from(body)
    if magic != MAGIC:
        raise ValueError("not a token block body")
    n_blocks = -(-n_ids // BLOCK)
    last = n_blocks if last is None else min(last, n_blocks)
    at = HEADER.size
    minimum, starts, ends = np.frombuffer(body, "<u4", 3 * n_blocks, at).reshape(3, n_blocks)
    width = np.frombuffer(body, np.uint8, n_blocks, at := at + 12 * n_blocks)
    packed = np.frombuffer(body, np.uint8, n_packed, at := at + n_blocks)
    positions = np.frombuffer(body, "<u2", n_exceptions, at := at + n_packed)
    exceptions = np.frombuffer(body, "<u4", n_exceptions, at + 2 * n_exceptions)

    values = np.zeros((last - first, BLOCK), "<u4")
    for w in np.unique(width[first:last]):
        if w:
            chosen = np.flatnonzero(width[first:last] == w)
            rows = packed[starts[first + chosen][:, None] + np.arange(BLOCK * int(w) // 8)]
            bits = np.zeros((len(chosen) * BLOCK, 32), np.uint8)
            bits[:, :w] = np.unpackbits(rows, bitorder="little").reshape(-1, w)
            values[chosen] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    listed = slice(int(ends[first - 1]) if first else 0, int(ends[last - 1]) if last else 0)
    block = np.searchsorted(ends, np.arange(listed.start, listed.stop), side="right") - first
    values[block, positions[listed]] = exceptions[listed]
    values += minimum[first:last, None]
    return values.reshape(-1)[: n_ids - first * BLOCK]


#: White space and what follows up to the next white space.  A byte-level BPE never joins text across such a cut.
CHUNK = re.compile(r"\s*\S+|\s+")
#: Marks after a word, which the pre-tokenizer splits from its letters.
MARKS = '.,;:!?%&*$#"()'
#: Separators that only some regular-expression engines take for white space.
UNCLEAR = re.compile("[\x1c-\x1f]")


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, special_tokens: bool = True):
    """A function from a text to its ids as little-endian 32-bit bytes.

    It calls the tokenizer once for each distinct word that it meets.  Texts that name one of the
    tokenizer's added tokens, as ``<|endoftext|>``, are encoded whole, with that token's id; without
    ``special_tokens`` such names are plain text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = not special_tokens
    names = [token.content for token in tokenizer.get_added_tokens_decoder().values()] if special_tokens else []

    def direct(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    # A word is one pre-token, so the merge rules alone encode it, over characters that stand for bytes:
    # printable ones for themselves, the others for those from 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shown = dict(zip((b for b in range(256) if b not in plain), range(256, 512), strict=False))
    model = tokenizer.model

    def word(text: str) -> bytes:
        seen = text.replace(" ", chr(shown[32])) if text.isascii() else text.encode().decode("latin-1").translate(shown)
        tokens = model.tokenize(seen)
        return np.array([token.id for token in tokens], "<u4").tobytes()

    marks = Cache(direct)

    def chunk(text: str) -> bytes:
        start = text.rstrip(MARKS)
        letters = start.removeprefix(" ")
        if not letters.isalpha() or not (letters.isascii() or max(letters) <= "ÿ"):
            return direct(text)
        if len(start) == len(text):
            return word(text)
        return (chunks[start] if letters is start else spaced[letters]) + marks[text[len(start) :]]

    chunks = Cache(chunk, 100_000)
    spaced = Cache(lambda text: chunk(" " + text), 500_000)  # by the text after a space

    def encode(text: str) -> bytes:
        if any(name in text for name in names):
            return direct(text)
        parts = []
        for line in text.split("\n"):
            found = line.split(" ")
            if found != line.split():  # white space other than one space or line break at a time
                return direct(text) if UNCLEAR.search(text) else b"".join(map(chunks.__getitem__, CHUNK.findall(text)))
            parts += chunks["\n"], chunks[found[0]], *map(spaced.__getitem__, found[1:])
        return b"".join(parts[1:])

    return encode


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, segment_tokens: int = 1 << 17
) -> None:
    """Encode every text and write all ids to ``path`` in ascending ``doc_id`` order.

    ``tokenizer_file`` is a byte-level BPE in the JSON form of the tokenizers
    library, at a path that every executor can open.  ``end_id`` closes each
    document.  NULL and empty texts have the end id alone; NULL ids come first;
    repeated ids are kept, ordered by text; other columns are ignored.  A text
    never spans segments, so a very long one makes a longer segment.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer_file), TaskContext.get().partitionId()
        ids, starts, parts, size, done = [], [], [], 0, 0

        def row() -> pa.RecordBatch:
            body = pack(np.frombuffer(b"".join(parts), "<u4"))
            columns = [[shard], [done], [size], [ids], [starts], [body]]
            return pa.RecordBatch.from_pydict(
                dict(zip(("shard", "start", "n_tokens", "doc_ids", "doc_starts", "body"), columns, strict=True)),
                schema=pa.schema([
                    ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("body", pa.binary()),
                ]),
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                starts.append(size)
                parts.append(encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= segment_tokens:
                    yield row()
                    done += size
                    ids, starts, parts, size = [], [], [], 0
        if ids:
            yield row()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document its place in the sequence and a checksum of its ids.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each task that wrote: a few thousand at most.
    shards = (
        segments.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    )

    def documents(shard, start, size, doc_ids, doc_starts, body):
        columns = [], [], [], [], []
        for s, at, n, ids, starts, packed in zip(shard, start, size, doc_ids, doc_starts, body, strict=True):
            tokens = unpack(packed)
            for doc_id, a, b in zip(ids, starts, [*starts[1:], n], strict=True):
                for column, value in zip(columns, (s, doc_id, at + a, b - a, zlib.crc32(tokens[a:b])), strict=True):
                    column.append(value)
        return columns

    found = map_rows(segments, documents, "shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
