"""Table readers.

Each table is one Parquet dataset named ``<table>.parquet`` under a data
folder (a single file or a folder of part files).  Readers always pass the
declared schema, so no file is opened just to infer types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class AdTables:
    """The four advertising inputs: two daily facts and two Facebook dimensions."""

    fb: DataFrame
    google: DataFrame
    campaigns: DataFrame
    adsets: DataFrame


def load_ads(spark: SparkSession, data_dir: str) -> AdTables:
    return AdTables(
        fb=scan_table(spark, data_dir, "fb_ads_daily"),
        google=scan_table(spark, data_dir, "google_ads_daily"),
        campaigns=scan_table(spark, data_dir, "fb_campaign_dim"),
        adsets=scan_table(spark, data_dir, "fb_adset_dim"),
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "web_events")


def shard_between(start: str | None, end: str | None) -> Column:
    """Inclusive shard range on ``table_suffix``, compared as strings.

    The bounds are text on purpose: a seven-digit bound such as
    ``'2020101'`` sorts between ``'20201009'`` and ``'20201010'``.
    ``None`` leaves that side open.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("table_suffix") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("table_suffix") <= F.lit(end))
    return cond


def scan_event_shards(events: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Keep event shards whose suffix lies in ``[start, end]`` (string order).

    On a log stored partitioned by ``table_suffix`` this filter prunes whole
    shard folders; on a flat file it becomes a pushed Parquet filter.
    """
    return events.where(shard_between(start, end))
