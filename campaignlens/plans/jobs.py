"""Batch jobs that write tables: loading, quarantine, deduplication, merging, refresh.

Every job writes through :mod:`campaignlens.sources.committed`, so a rerun
after a stop gives the same table (never doubled rows), readers never see
a half-written attempt, and no existing path is overwritten.  Partitioned
outputs are written with one shuffle that clusters rows by the partition
value first, so each task writes a few large files per partition instead
of one small file per task and partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions import events as ev
from campaignlens.operators import ads as ops
from campaignlens.sources import committed
from campaignlens.sources.schemas import MEASURES
from campaignlens.sources.tables import AdTables
from campaignlens.sources.versions import Store, Version

UNIFIED_COLUMNS = [
    "platform",
    "ad_date",
    "campaign_id",
    "adset_id",
    "campaign_name",
    "adset_name",
    "url_parameters",
    *MEASURES,
]


def unified_ad_facts(ads: AdTables) -> DataFrame:
    """Both exports in one tagged table, every row kept as delivered.

    Facebook rows keep their ids (names NULL), Google rows their names
    (ids NULL).
    """
    fb = ads.fb.select(
        F.lit(ops.FACEBOOK).alias("platform"),
        "ad_date",
        "campaign_id",
        "adset_id",
        F.lit(None).cast("string").alias("campaign_name"),
        F.lit(None).cast("string").alias("adset_name"),
        "url_parameters",
        *MEASURES,
    )
    google = ads.google.select(
        F.lit(ops.GOOGLE).alias("platform"),
        "ad_date",
        F.lit(None).cast("string").alias("campaign_id"),
        F.lit(None).cast("string").alias("adset_id"),
        "campaign_name",
        "adset_name",
        "url_parameters",
        *MEASURES,
    )
    return ops.union_sources(fb, google)


def _by_partition(df: DataFrame, col: str) -> DataFrame:
    # Cluster rows by the output partition so files per partition stay few.
    # A rebalance (unlike a plain repartition) lets adaptive execution split
    # a partition value that holds too many rows over several tasks and
    # merge small ones, so one huge day never lands in a single writer.
    return df.hint("rebalance", col)


def write_unified_ad_facts(ads: AdTables, base: str) -> str:
    """Write :func:`unified_ad_facts` partitioned by delivery month (``ad_month``, ``yyyy-MM``)."""
    df = unified_ad_facts(ads).withColumn("ad_month", F.date_format("ad_date", "yyyy-MM"))
    return committed.write_committed(_by_partition(df, "ad_month"), base, partition_by=["ad_month"])


def read_unified_ad_facts(spark: SparkSession, base: str) -> DataFrame:
    return committed.read_committed(spark, base).select(*UNIFIED_COLUMNS)


QUARANTINE_COLUMNS = ["platform", "campaign", "adset", "url_parameters", *MEASURES, "reason"]


def split_undated_rows(ads: AdTables) -> tuple[DataFrame, DataFrame]:
    """Accepted (dated) rows and quarantined rows without a delivery date.

    Every input row lands in exactly one of the two.
    """
    rows = ops.platform_rows(ads)
    accepted = rows.where(F.col("ad_date").isNotNull())
    quarantined = rows.where(F.col("ad_date").isNull()).withColumn("reason", F.lit("missing ad_date"))
    return accepted, quarantined.select(*QUARANTINE_COLUMNS)


def write_quarantine(ads: AdTables, base: str) -> str:
    """Write accepted and quarantined rows as two tables committed together."""
    accepted, quarantined = split_undated_rows(ads)
    return committed.write_committed(accepted, base, parts={"accepted": accepted, "quarantined": quarantined})


def dedupe_events(events: DataFrame) -> DataFrame:
    """Distinct events: repeats only when every column, the whole parameter array included, is equal."""
    return events.dropDuplicates()


def write_deduped_events(events: DataFrame, base: str) -> str:
    """Write the repeat-free event log partitioned by ``table_suffix``.

    Repeats share their shard and time, so one shuffle into ranges of both brings repeats together and keeps the
    files of a shard few; a large shard is split by time.
    """
    ranges = events.repartitionByRange("table_suffix", "event_timestamp")
    return committed.write_committed(dedupe_events(ranges), base, partition_by=["table_suffix"])


FLAT_EVENT_COLUMNS = [
    "event_time",
    "event_date",
    "table_suffix",
    "user_pseudo_id",
    "session_id",
    "session_number",
    "session_key",
    "event_name",
    "page_location",
    "page_title",
    "campaign_param",
    "transaction_id",
    "country",
    "device_category",
    "source",
    "medium",
    "campaign_name",
]


def flat_events(events: DataFrame) -> DataFrame:
    """One flat, typed row per event (repeats kept), parameters as columns."""
    sid = ev.session_id()
    return events.select(
        ev.event_time().alias("event_time"),
        ev.utc_date().alias("event_date"),
        "table_suffix",
        "user_pseudo_id",
        sid.alias("session_id"),
        ev.event_param("ga_session_number", "int_value").alias("session_number"),
        ev.session_key(session=sid).alias("session_key"),
        "event_name",
        ev.event_param("page_location", "string_value").alias("page_location"),
        ev.event_param("page_title", "string_value").alias("page_title"),
        ev.event_param("campaign", "string_value").alias("campaign_param"),
        ev.event_param("transaction_id", "string_value").alias("transaction_id"),
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign_name"),
    )


def write_flat_events(events: DataFrame, base: str) -> str:
    """Write :func:`flat_events` partitioned by ``table_suffix``."""
    return committed.write_committed(
        _by_partition(flat_events(events), "table_suffix"), base, partition_by=["table_suffix"]
    )


def read_flat_events(spark: SparkSession, base: str) -> DataFrame:
    return committed.read_committed(spark, base).select(*FLAT_EVENT_COLUMNS)


# Daily per-ad-set totals kept current by merging batches.

MERGE_KEYS = ["platform", "ad_date", "campaign", "adset"]
MERGE_MEASURES = ["spend", "impressions", "clicks", "leads", "value"]
MERGE_COLUMNS = [*MERGE_KEYS, *[f"ttl_{m}" for m in MERGE_MEASURES], "row_count"]


def batch_totals(rows: DataFrame) -> DataFrame:
    """Per-key partial totals of one batch of export rows (``platform_rows`` shape)."""
    return rows.groupBy(*MERGE_KEYS).agg(
        *[F.sum(m).alias(f"ttl_{m}") for m in MERGE_MEASURES], F.count(F.lit(1)).alias("row_count")
    )


def merge_totals(*tables: DataFrame) -> DataFrame:
    """Combine partial totals by key.  NULL keys match NULL keys; all-NULL sums stay NULL."""
    stacked = ops.union_sources(*[t.select(*MERGE_COLUMNS) for t in tables])
    return stacked.groupBy(*MERGE_KEYS).agg(
        *[F.sum(f"ttl_{m}").alias(f"ttl_{m}") for m in MERGE_MEASURES], F.sum("row_count").alias("row_count")
    )


MERGED_TABLE = (
    "platform string, ad_date date, campaign string, adset string, ttl_spend long, ttl_impressions long,"
    " ttl_clicks long, ttl_leads long, ttl_value long, row_count long, month string"
)


def merge_batch(spark: SparkSession, base: str, batch_rows: DataFrame, batch_id: str) -> Version:
    """Merge one batch into the stored totals table by key; return the version that has it.

    Totals are stored by month, and only the months of the batch are written anew.  A batch already included is
    skipped, so a replay after a stop is not counted twice.  Of two merges at once the second starts over from the
    first one's result.  Since totals are sums, the table does not depend on how rows were split into batches or on
    their order.
    """
    store = Store(spark, base)

    def by_month(totals: DataFrame) -> DataFrame:
        return totals.withColumn("month", F.coalesce(F.date_format("ad_date", "yyyy-MM"), F.lit("undated")))

    def change(version: Version) -> Version | None:
        if version.has_batch(batch_id, 0):
            return None
        new = batch_totals(batch_rows)
        months = [row[0] for row in by_month(batch_rows.select("ad_date").distinct()).select("month").distinct().collect()]
        merged = by_month(merge_totals(store.read("totals", MERGED_TABLE, version, months), new))
        return version.with_folders("totals", store.write(merged, "totals", "month"), version.folders("totals", months)).with_batch(batch_id, 0)

    return store.update(change)


def read_merged_totals(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).read("totals", MERGED_TABLE).select(*MERGE_COLUMNS)


# Refresh of the fifteen marketing reports.


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    base: str,
    reports: dict[str, Callable[[SparkSession, str], DataFrame]],
) -> DataFrame:
    """Write each report into its own folder under ``base`` and then a manifest.

    A report that already has a committed output under ``base`` is skipped
    (restart after a stop); a partly written one is ignored and written
    again in a new attempt.  The manifest (report name and row count,
    counted from the stored output) is committed last.
    """
    counts = []
    for name, build in reports.items():
        folder = f"{base.rstrip('/')}/{name}"
        if committed.latest_committed(spark, folder) is None:
            committed.write_committed(build(spark, data_dir), folder)
        counts.append((name, committed.read_committed(spark, folder).count()))
    manifest = spark.createDataFrame(counts, "report string, row_count bigint")
    committed.write_committed(manifest.coalesce(1), f"{base.rstrip('/')}/_manifest")
    return committed.read_committed(spark, f"{base.rstrip('/')}/_manifest")
