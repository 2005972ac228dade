"""Small helpers shared by the text operators."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Callable, Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campaignlens.sources.committed import work_dir


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, empty where it is NULL.

    ``bytes.split()`` then cuts exactly at the ASCII white space
    (``\\x20`` and ``\\x09`` to ``\\x0D``) and ``bytes.lower()`` lowers A-Z only.
    """
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    This cuts the lineage, so results used several times are computed once and
    a lost executor costs only a read of the files.
    """
    path = f"{work_dir(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that are Python objects at once.
SLICE = 256


def map_rows(df: DataFrame, function: Callable[..., Iterator[tuple] | list[tuple]], schema: str) -> DataFrame:
    """Apply ``function(*columns)`` to a few hundred rows at a time, given as Python lists.

    ``function`` returns the result's columns as lists or arrays of one length.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(function.__module__)
        for part in (batch.slice(i, SLICE) for batch in batches for i in range(0, len(batch), SLICE)):
            columns = function(*(c.to_pylist() for c in part.columns))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, out.types, strict=True)], out.names)

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """A name for a further column that ``df`` doesn't have."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def signed(value: int) -> int:
    """An unsigned 64-bit integer as Spark's long with the same bits."""
    return value - (1 << 64) if value >> 63 else value


class Cache(dict):
    """A dict that computes what it lacks and forgets all when it grows too large."""

    every: ClassVar[list[weakref.ref]] = []

    def __init__(self, compute: Callable, most: int = 400_000):
        super().__init__()
        self.every.append(weakref.ref(self))
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


LAST_JOB = ""


def make_room(job: str) -> None:
    """Empty all caches if this Python worker, which Spark keeps, did another job before."""
    global LAST_JOB
    if job != LAST_JOB:
        for cache in (ref() for ref in Cache.every):
            if cache is not None:
                cache.clear()
        LAST_JOB = job


WORD_HASHES = Cache(xxhash.xxh3_64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))


#: Powers of an odd number modulo 2^64, and of its inverse.
POWERS = np.ones((2, 0), np.uint64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive values, from running sums."""
    global POWERS
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    if POWERS.shape[1] < len(hashes):
        base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
        steps = np.full((2, 2 * len(hashes)), [[base], [inverse]], np.uint64)
        steps[:, 0] = 1
        POWERS = np.multiply.accumulate(steps, axis=1)
    up, down = POWERS
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    out = (sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1]
    return out ^ (out >> np.uint64(32))
