"""Tables that streams append to, kept small by compaction.

Each micro-batch goes into a :class:`~campaignlens.sources.versions.Store` in one step with its
number, so a replayed one changes nothing.  No stream keeps state of its own: what a batch needs
to know of earlier ones it reads from the store, and only from the partitions that it touches.

* **Events** are stored by ``table_suffix``, all rows or (``distinct``) without exact repeats.
  Repeats share their shard, so a batch is compared with the digests of its own shards alone.
* **Sessions** are a log: a batch adds a new version of every session that it touches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructField, StructType

from campaignlens.functions import events as ev
from campaignlens.sources.schemas import WEB_EVENTS
from campaignlens.sources.versions import Store, Version

EVENTS, SESSIONS = "events", "sessions"
VISITOR = ["table_suffix", "user_pseudo_id"]
SESSION_KEYS = ["user_pseudo_id", "session_id"]
SESSION_STATE = ["first_ts", "last_ts", "event_count", "has_add_to_cart", "has_purchase"]
SESSION_LOG = (
    "user_pseudo_id string, session_id long, first_ts long, last_ts long, event_count long,"
    " has_add_to_cart boolean, has_purchase boolean, version long, period long"
)
#: Session ids are the sessions' start in seconds; the log is kept by periods of thirty days.
PERIOD_SECONDS = 30 * 86_400
DISTINCT_EVENTS = StructType([*WEB_EVENTS.fields, StructField("digest", BinaryType())])

#: What a micro-batch adds to a version of the store.
Append = Callable[[Store, Version, DataFrame, int], Version]


def start_stream(rows: DataFrame, base: str, checkpoint_dir: str, append: Append, available_now: bool = True) -> StreamingQuery:
    """Append every micro-batch of ``rows`` to the store at ``base`` once, whatever is replayed."""

    def write(batch: DataFrame, number: int) -> None:
        store = Store(batch.sparkSession, base)
        store.update(lambda version: None if version.has_batch(checkpoint_dir, number) else append(store, version, batch, number).with_batch(checkpoint_dir, number))

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column, of which a batch has a few hundred at most."""
    return [row[0] for row in df.select(column).distinct().collect()]


def by_visitor(events: DataFrame) -> DataFrame:
    """Events clustered by shard, with each visitor's together: alike neighbours are small to store and to move later."""
    return events.hint("rebalance", "table_suffix").sortWithinPartitions(*VISITOR, "event_timestamp")


def append_facts(store: Store, version: Version, batch: DataFrame, number: int) -> Version:
    """The batch's distinct rows."""
    return version.with_folders("facts", store.write(batch.distinct(), "facts"))


def append_events(store: Store, version: Version, batch: DataFrame, number: int) -> Version:
    """All events of the batch."""
    return version.with_folders(EVENTS, store.write(by_visitor(batch), EVENTS, "table_suffix", clustered=True))


def event_digest() -> Column:
    """SHA-256 (32 bytes) of the whole event written as JSON; equal events give equal digests.

    The schema is fixed, so the JSON text differs whenever any value does.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*WEB_EVENTS.fieldNames())), 256))


def append_distinct_events(store: Store, version: Version, batch: DataFrame, number: int) -> Version:
    """Events of the batch that are new to the store.

    Repeats share their shard and time, so one shuffle into ranges of both brings the batch's events, their repeats and
    the digests of stored ones together, and is also the order in which shards are written.
    """
    keys = ["table_suffix", "event_timestamp", "digest"]
    stored = store.read(EVENTS, DISTINCT_EVENTS, version, values(batch, "table_suffix")).select(*keys, F.lit(True).alias("stored"))
    both = batch.unionByName(stored, allowMissingColumns=True).repartitionByRange("table_suffix", "event_timestamp")
    both = both.withColumns({"digest": F.coalesce("digest", event_digest()), "stored": F.col("stored").isNotNull()})
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("stored")))
    new = both.withColumn("place", first).where("place = 1 AND NOT stored").select(*DISTINCT_EVENTS.fieldNames())
    return version.with_folders(EVENTS, store.write(new, EVENTS, "table_suffix", clustered=True))


def combined_sessions(parts: DataFrame) -> DataFrame:
    """One row for each session from rows that cover different events of it."""
    return parts.groupBy("period", *SESSION_KEYS).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("event_count").alias("event_count"),
        F.bool_or("has_add_to_cart").alias("has_add_to_cart"), F.bool_or("has_purchase").alias("has_purchase"),
    )


def newest_sessions(log: DataFrame) -> DataFrame:
    """The newest version of each session."""
    newest = F.max(F.struct("version", *SESSION_STATE)).alias("newest")
    return log.groupBy("period", *SESSION_KEYS).agg(newest).select("period", *SESSION_KEYS, "newest.*")


def append_sessions(store: Store, version: Version, batch: DataFrame, number: int) -> Version:
    """A new version of every session that has events in the batch, adding them to what was known."""
    seen = batch.select(
        "user_pseudo_id", ev.session_id().alias("session_id"), F.col("event_timestamp").alias("first_ts"), F.col("event_timestamp").alias("last_ts"),
        F.lit(1).alias("event_count"), (F.col("event_name") == "add_to_cart").alias("has_add_to_cart"), (F.col("event_name") == "purchase").alias("has_purchase"),
    ).dropna(subset=SESSION_KEYS)
    seen = combined_sessions(seen.withColumn("period", F.expr(f"session_id DIV {PERIOD_SECONDS}")))
    known = newest_sessions(store.read(SESSIONS, SESSION_LOG, version, values(seen, "period"))).join(seen, SESSION_KEYS, "left_semi")
    new = combined_sessions(seen.unionByName(known.drop("version"))).withColumn("version", F.lit(version.number + 1).cast("long"))
    return version.with_folders(SESSIONS, store.write(new, SESSIONS, "period"))


def append_events_and_sessions(store: Store, version: Version, batch: DataFrame, number: int) -> Version:
    """Both tables together: no reader sees an event without its session."""
    return append_sessions(store, append_events(store, version, batch, number), batch, number)


def by_partition(folders: list[str]) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for folder in folders:
        found.setdefault(folder.rpartition("/")[2], []).append(folder)
    return found


def compact(store: Store, tables: dict[str, tuple[StructType | str, str, Callable[[DataFrame], DataFrame]]]) -> tuple[Version, Version]:
    """Rewrite the partitions that lie in several folders, all tables in one step; the versions before and after.

    ``tables`` has each table's schema, its partition column, and what to keep of a partition's rows.  Partitions in
    one folder stay as they are.  The old folders stay for their readers until :meth:`Store.remove` gets them.
    """
    versions = []

    def change(version: Version) -> Version | None:
        versions[:] = [version]
        after = version
        for table, (schema, partition, keep) in tables.items():
            old = [folder for same in by_partition(version.folders(table)).values() if len(same) > 1 for folder in same]
            if old:
                rows = store.read(table, schema, replace(version, tables={table: old}))
                after = after.with_folders(table, store.write(keep(rows), table, partition), old)
        return after if after is not version else None

    after = store.update(change)
    return versions[0], after


STREAM_TABLES = {
    EVENTS: (WEB_EVENTS, "table_suffix", lambda rows: rows),
    SESSIONS: (SESSION_LOG, "period", newest_sessions),
}


def compact_stream_stores(store: Store) -> DataFrame:
    """Compact the event store and the session log, and report rows and data files of each.

    The event store keeps every row, repeats included; the session log keeps each session's newest version.
    Returns ``store``, ``table_suffix`` (NULL for sessions), ``row_count``, ``files_before`` and ``files_after``.
    """
    before, after = compact(store, STREAM_TABLES)
    files: dict[tuple[str, str | None], list[int]] = {}
    for place, version in enumerate((before, after)):
        for table in STREAM_TABLES:
            for folder, n in store.count_files(version.folders(table)).items():
                suffix = folder.rpartition("=")[2] if table == EVENTS else None
                files.setdefault((table, suffix), [0, 0])[place] += n
    counted = store.spark.createDataFrame([(*key, *n) for key, n in files.items()], "store string, table_suffix string, files_before long, files_after long")
    events = store.read(EVENTS, WEB_EVENTS, after).groupBy("table_suffix").count().select(F.lit(EVENTS).alias("store"), "table_suffix", F.col("count").alias("row_count"))
    sessions = store.read(SESSIONS, SESSION_LOG, after).agg(F.count("*").alias("row_count")).select(F.lit(SESSIONS).alias("store"), F.lit(None).cast("string").alias("table_suffix"), "row_count")
    same = (F.col("c.store") == F.col("r.store")) & F.col("c.table_suffix").eqNullSafe(F.col("r.table_suffix"))
    return counted.alias("c").join(events.union(sessions).alias("r"), same).select("c.store", "c.table_suffix", "row_count", "files_before", "files_after")

