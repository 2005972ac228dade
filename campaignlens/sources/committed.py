"""Committed output folders: write-once attempts plus a completion marker.

A job writes each output into a fresh ``attempt-<time>-<id>`` folder under
its base folder and marks it complete with an empty ``_COMMITTED`` file
once every part is written.  Readers take the newest committed attempt.
So a rerun after a stop produces the same table without doubled rows, a
partly written attempt is never read, and nothing that already exists is
overwritten or removed.  File-system calls go through Hadoop's FileSystem
API, so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
PREFIX = "attempt-"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def new_attempt(base: str) -> str:
    """Path of a fresh attempt folder (sortable by creation time)."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds))
    return f"{base.rstrip('/')}/{PREFIX}{stamp}-{rest:09d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, attempt: str) -> str:
    fs, _ = _fs(spark, attempt)
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{attempt}/{MARKER}")
    fs.create(marker, False).close()
    return attempt


def is_committed(spark: SparkSession, attempt: str) -> bool:
    fs, _ = _fs(spark, attempt)
    return bool(fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{attempt}/{MARKER}")))


def latest_committed(spark: SparkSession, base: str) -> str | None:
    """Newest committed attempt under ``base``, or None."""
    fs, jbase = _fs(spark, base)
    if not fs.exists(jbase):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(jbase) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith(PREFIX):
            attempt = f"{base.rstrip('/')}/{name}"
            if is_committed(spark, attempt):
                return attempt
    return None


def write_committed(
    df: DataFrame, base: str, partition_by: list[str] | None = None, parts: dict[str, DataFrame] | None = None
) -> str:
    """Write ``df`` (and optional named ``parts``) into a new attempt and commit it.

    With ``parts`` the attempt holds one sub-folder per part, committed
    together.  Returns the attempt path.
    """
    spark = df.sparkSession
    attempt = new_attempt(base)
    outputs = {"": df} if parts is None else parts
    for name, part in outputs.items():
        writer = part.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{attempt}/{name}" if name else f"{attempt}/data")
    return commit(spark, attempt)


def read_committed(spark: SparkSession, base: str, part: str = "data", schema=None) -> DataFrame:
    attempt = latest_committed(spark, base)
    if attempt is None:
        raise FileNotFoundError(f"no committed output under {base}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{attempt}/{part}")


def fingerprint(spark: SparkSession, tables: list[str]) -> str:
    """A short name for the state of some tables: it changes when any of their files does."""
    found = []
    for table in tables:
        fs, path = _fs(spark, table)
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` under the cluster's shared ``spark.checkpoint.dir``.

    Jobs that must write intermediate or final tables put them there; the
    setting names storage every executor can reach.  Only a local-mode
    session (one machine, whose disk every executor thread shares) without
    the setting gets a fresh temporary folder, recorded in the session; on
    a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder to run jobs that write tables")
        root = tempfile.mkdtemp(prefix="campaignlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/campaignlens/{name}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write rows that are needed several times to the shared work folder, and read them from there."""
    path = f"{work_dir(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
