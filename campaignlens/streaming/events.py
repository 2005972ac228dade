"""Structured Streaming jobs over web event files as they arrive.

Each job reads a folder of Parquet event files (new shards and late
re-deliveries land there) with the declared schema and keeps its result
current.  State lives in the query's checkpoint folder, so a restarted
query resumes where it stopped.  Two shapes are used:

* **Fact streams** (funnel, landing pages), the **deduplicating stream** and the **session
  stream** keep no state: every micro-batch goes into a store in one step, see
  :mod:`~campaignlens.streaming.stores`.  Distinct counts are computed from the stored facts
  with a small batch query, as they are not streaming aggregates.
* **Aggregating streams** emit changed groups each micro-batch (update
  mode) through ``foreachBatch``; each change row carries its batch id and
  the current view keeps the newest row per key.  A replayed batch writes
  identical rows, so replays never double-count.

Events arriving any number of days late are counted like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens.functions import events as ev
from campaignlens.functions import kpi
from campaignlens.operators import events as eops
from campaignlens.operators.aggregates import funnel_counts
from campaignlens.plans.web_reports import RATE_NAMES
from campaignlens.sources.schemas import WEB_EVENTS
from campaignlens.sources.tables import shard_between
from campaignlens.sources.versions import Store
from campaignlens.streaming import stores


def read_event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(WEB_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(query_builder, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _await(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_facts(spark: SparkSession, sink_dir: str, columns: str) -> DataFrame:
    """Facts written by a fact stream; each batch's are distinct."""
    return Store(spark, sink_dir).read("facts", columns)


# Campaign funnel

FUNNEL_KEYS = ["event_date", "campaign", "source", "medium"]
FUNNEL_FACTS = "event_date date, campaign string, source string, medium string, session_key string, event_name string"


def funnel_facts(events: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """(group, session, event name) facts of the funnel events in a shard range, repeats kept."""
    rows = eops.filter_events(events.where(shard_between(start, end)), eops.FUNNEL_EVENTS)
    return rows.select(
        ev.utc_date().alias("event_date"),
        F.col("traffic_source.name").alias("campaign"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        ev.session_key().alias("session_key"),
        "event_name",
    )


def start_funnel_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    start: str | None = "20210101",
    end: str | None = "20211231",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the funnel facts current as event files arrive (read them with :func:`read_funnel_facts`)."""
    facts = funnel_facts(read_event_stream(spark, source_dir, max_files_per_trigger), start, end)
    return stores.start_stream(facts, sink_dir, checkpoint_dir, stores.append_facts, available_now)


def read_funnel_facts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_facts(spark, sink_dir, FUNNEL_FACTS)


def funnel_from_facts(facts: DataFrame) -> DataFrame:
    """Campaign funnel shares from stored funnel facts (same result as the batch report)."""
    counts = funnel_counts(facts.dropDuplicates(), FUNNEL_KEYS, "session_key", eops.step_predicates(), "user_sessions_count")
    return counts.withColumns(
        {rate: kpi.double_rate_text(step, "user_sessions_count") for step, rate in RATE_NAMES.items()}
    ).drop(*RATE_NAMES.keys())


# Landing page conversion


LANDING_FACTS = "kind string, session_key string, page_path string"


def landing_facts(events: DataFrame, site_prefix: str, start: str | None, end: str | None) -> DataFrame:
    """(kind, session key, page path) facts: starts with their landing path, purchases; repeats kept."""
    rows = eops.filter_events(events.where(shard_between(start, end)), ["session_start", "purchase"])
    return rows.select(
        F.when(F.col("event_name") == "purchase", "purchase").otherwise("start").alias("kind"),
        ev.session_key().alias("session_key"),
        F.when(
            F.col("event_name") == "session_start",
            ev.page_path(ev.event_param("page_location", "string_value"), site_prefix),
        ).alias("page_path"),
    )


def start_landing_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    site_prefix: str,
    start: str | None = "20210101",
    end: str | None = "20211231",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the landing facts current as event files arrive (read them with :func:`read_landing_facts`)."""
    facts = landing_facts(read_event_stream(spark, source_dir, max_files_per_trigger), site_prefix, start, end)
    return stores.start_stream(facts, sink_dir, checkpoint_dir, stores.append_facts, available_now)


def read_landing_facts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_facts(spark, sink_dir, LANDING_FACTS)


def landing_conversion_from_facts(facts: DataFrame) -> DataFrame:
    """Sessions, converted sessions and the rate per landing path from stored facts."""
    facts = facts.dropDuplicates()
    starts = facts.where(F.col("kind") == "start").select("session_key", "page_path")
    purchases = facts.where(F.col("kind") == "purchase").select("session_key")
    marked = eops.attribute_sessions(starts, purchases)
    per_page = marked.groupBy("page_path").agg(
        F.count("session_key").alias("session_count"),
        F.count_if(F.col("converted")).alias("purchase_count"),
    )
    return per_page.withColumn(
        "conversion_rate", kpi.double_rate_text("purchase_count", "session_count")
    )


# Exact-repeat removal


def start_event_dedup_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Store every distinct event once, whenever its repeats arrive.

    Events are equal when every column, the whole parameter array included,
    is equal.  Two different events would only merge if their SHA-256 digests
    collided.
    """
    events = read_event_stream(spark, source_dir, max_files_per_trigger)
    return stores.start_stream(events, sink_dir, checkpoint_dir, stores.append_distinct_events, available_now)


def read_deduped(spark: SparkSession, sink_dir: str) -> DataFrame:
    return Store(spark, sink_dir).read(stores.EVENTS, WEB_EVENTS)


# Sessions


def _append_changes(change_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(change_dir)

    return write


def start_sessionize_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each session's summary; late events update sessions already stored."""
    events = read_event_stream(spark, source_dir, max_files_per_trigger)
    return stores.start_stream(events, sink_dir, checkpoint_dir, stores.append_sessions, available_now)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest change row per key (a replayed batch wrote identical rows)."""
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank", "batch_id")


def read_sessions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest summary of each session."""
    current = stores.newest_sessions(Store(spark, sink_dir).read(stores.SESSIONS, stores.SESSION_LOG))
    return current.select(
        *stores.SESSION_KEYS,
        ev.event_time(F.col("first_ts")).alias("first_event_time"),
        ev.event_time(F.col("last_ts")).alias("last_event_time"),
        "event_count",
        "has_add_to_cart",
        "has_purchase",
    )


def start_event_and_session_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append all events and their sessions to one store, which ``compact_stream_stores`` keeps in shape."""
    events = read_event_stream(spark, source_dir, max_files_per_trigger)
    return stores.start_stream(events, sink_dir, checkpoint_dir, stores.append_events_and_sessions, available_now)
