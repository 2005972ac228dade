"""Structured Streaming job over ad export files as they arrive from both platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens.functions import utm
from campaignlens.operators import ads as ops
from campaignlens.sources.schemas import FB_ADS_DAILY, GOOGLE_ADS_DAILY, MEASURES
from campaignlens.streaming.events import _append_changes, _await, _run, latest_per_key

UTM_KEYS = ["ad_date", "utm_campaign"]
UTM_TOTALS = ["spend", "impressions", "clicks", "leads", "value"]


def read_export_streams(
    spark: SparkSession, fb_dir: str, google_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Both export folders as one stream of (date, link parameters, measures) rows."""

    def read(schema, path):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path).select("ad_date", "url_parameters", *MEASURES)

    return ops.union_sources(read(FB_ADS_DAILY, fb_dir), read(GOOGLE_ADS_DAILY, google_dir))


def daily_utm_totals(rows: DataFrame, decode_over: int | None = utm.DEFAULT_DECODE_OVER) -> DataFrame:
    """Daily totals per normalised tag (NULL measures as 0, undated rows dropped)."""
    rows = ops.zero_fill(rows.where(F.col("ad_date").isNotNull()))
    rows = rows.withColumn("utm_campaign", utm.normalize_tag(utm.raw_campaign(F.col("url_parameters")), decode_over))
    return rows.groupBy(*UTM_KEYS).agg(*[F.sum(m).alias(f"ttl_{m}") for m in UTM_TOTALS])


def start_daily_utm_stream(
    spark: SparkSession,
    fb_dir: str,
    google_dir: str,
    change_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily UTM totals current; each micro-batch appends the groups it changed."""
    totals = daily_utm_totals(read_export_streams(spark, fb_dir, google_dir, max_files_per_trigger))
    writer = totals.writeStream.outputMode("update").foreachBatch(_append_changes(change_dir))
    return _await(_run(writer, checkpoint_dir, available_now), available_now)


def daily_utm_from_changes(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, UTM_KEYS).select(*UTM_KEYS, *[f"ttl_{m}" for m in UTM_TOTALS])
