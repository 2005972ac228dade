"""Stored tables that change in one step.

A *store* is a folder that holds one or more tables as Parquet folders, and numbered
*versions*: small files that list the folders making up each table.  Writers add folders,
which nobody reads yet, and then publish the next version.  So readers see the tables before
or after a change, never a mix, even if it touches several tables, and a stopped writer
leaves nothing but folders that no version lists.

A version's number can be taken only once.  A writer that comes second repeats its change on
top of the other's, so both count.  This needs a file system that renames without replacing,
as HDFS does.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSIONS = "_versions"


@dataclass(frozen=True)
class Version:
    number: int = 0
    #: Folders of each table, relative to the store.
    tables: dict[str, list[str]] = field(default_factory=dict)
    #: The last batch counted from each source, so that a replayed one is told apart.
    batches: dict[str, int] = field(default_factory=dict)

    def folders(self, table: str, values: Iterable | None = None) -> list[str]:
        """A table's folders, or those of some values of its partition column."""
        found = self.tables.get(table, [])
        if values is None:
            return found
        wanted = {str(value) for value in values}
        return [folder for folder in found if folder.rpartition("=")[2] in wanted]

    def with_folders(self, table: str, new: list[str], instead_of: Iterable[str] = ()) -> Version:
        gone = set(instead_of)
        kept = [folder for folder in self.tables.get(table, []) if folder not in gone]
        return replace(self, tables=self.tables | {table: kept + new})

    def with_batch(self, source: str, batch: int) -> Version:
        return replace(self, batches=self.batches | {source: batch})

    def has_batch(self, source: str, batch: int) -> bool:
        return self.batches.get(source, -1) >= batch


class Store:
    """The tables below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self.hadoop = spark._jvm.org.apache.hadoop.fs
        self.files = self.path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self.written: set[str] = set()

    def path(self, name: str):
        return self.hadoop.Path(f"{self.base}/{name}" if name else self.base)

    def _names(self, folder: str) -> list[str]:
        path = self.path(folder)
        return [status.getPath().getName() for status in self.files.listStatus(path)] if self.files.exists(path) else []

    def current(self) -> Version:
        """The newest version; an empty one if there is none."""
        numbers = [name for name in self._names(VERSIONS) if name.isdigit()]
        if not numbers:
            return Version()
        stream = self.files.open(self.path(f"{VERSIONS}/{max(numbers)}"))
        try:
            return Version(int(max(numbers)), **json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def read(self, table: str, schema: StructType | str, version: Version | None = None, values: Iterable | None = None) -> DataFrame:
        """A table as a version has it, by default the newest; with ``values`` only these partitions are opened."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folders = (version or self.current()).folders(table, values)
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.base}/{table}")
        return reader.parquet(*(f"{self.base}/{folder}" for folder in folders)).select(*schema.fieldNames())

    def write(self, df: DataFrame, table: str, partition: str | None = None, clustered: bool = False) -> list[str]:
        """Write rows into new folders that no version lists yet, one for each value of ``partition``.

        Rows are first brought together by that value, unless they are ``clustered`` already.
        """
        root = f"{table}/write={uuid.uuid4().hex}"
        self.written.add(root)
        if partition is None:
            df.write.parquet(f"{self.base}/{root}")
            return [root]
        rows = df if clustered else df.hint("rebalance", partition)
        rows.write.partitionBy(partition).parquet(f"{self.base}/{root}")
        return sorted(f"{root}/{name}" for name in self._names(root) if name.startswith(f"{partition}="))

    def publish(self, version: Version) -> bool:
        """Make ``version`` the one after that it was made from; False if another writer was first."""
        name, draft = f"{VERSIONS}/{version.number + 1:012d}", f"{VERSIONS}/draft-{uuid.uuid4().hex}"
        stream = self.files.create(self.path(draft), False)
        stream.write(bytearray(json.dumps({"tables": version.tables, "batches": version.batches}).encode()))
        stream.close()
        context = self.hadoop.FileContext.getFileContext(self.files.getUri(), self.spark._jsc.hadoopConfiguration())
        keep_existing = self.spark._sc._gateway.new_array(getattr(self.hadoop, "Options$Rename"), 0)
        try:
            context.rename(self.path(draft), self.path(name), keep_existing)
            return True
        except CapturedException:
            if not self.files.exists(self.path(name)):
                raise
        except Exception as error:  # py4j's own, for errors that Spark doesn't translate
            if "FileAlreadyExistsException" not in str(error):
                raise
        self.files.delete(self.path(draft), False)
        return False

    def update(self, change: Callable[[Version], Version | None]) -> Version:
        """Publish what ``change`` makes of the current version, again from the newest one if another writer was first.

        ``change`` returns None if there is nothing to do.
        """
        while True:
            before = self.current()
            after = change(before)
            if after is None:
                return before
            if self.publish(after):
                return self.current()

    def count_files(self, folders: Iterable[str]) -> dict[str, int]:
        """Data files of each folder."""
        return {folder: sum(name.startswith("part-") for name in self._names(folder)) for folder in folders}

    def remove(self, folders: Iterable[str]) -> list[str]:
        """Delete folders that this object wrote and that the current version doesn't list; returns all others.

        Readers of older versions may still need them, so call this when such reads are over.
        """
        listed = {folder for found in self.current().tables.values() for folder in found}
        left = []
        for folder in folders:
            if folder not in listed and "/".join(folder.split("/")[:2]) in self.written:
                self.files.delete(self.path(folder), True)
            else:
                left.append(folder)
        return left
