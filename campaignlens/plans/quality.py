"""Data quality reports over the ad exports and the event log.

Exact repeats are counted without shuffling whole rows: each row is
reduced to a 64-bit hash of all its columns and only (group, hash, count)
triples are shuffled.  A hash seen once is one distinct row for certain;
only rows whose hash repeats (true repeats plus rare collisions) are
compared column by column, so the result stays exact while the full-width
shuffle touches only the repeated fraction of the data.  Plain counts
(NULLs, zero denominators, late rows) are one map-side-combined
aggregation per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions import events as ev
from campaignlens.functions import utm
from campaignlens.operators import ads as ops
from campaignlens.sources.tables import AdTables


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def distinct_row_counts(df: DataFrame, groups: list[str]) -> DataFrame:
    """Rows and distinct full rows (NULLs equal) per group, in one scan.

    Rows are told apart by the SHA-256 digest of their JSON form, so 32 bytes of
    each distinct row are shuffled and never the row.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256)).alias("_digest")
    return (
        df.select(*groups, digest)
        .groupBy(*groups, "_digest")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(*groups)
        .agg(F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    )


def ad_fact_quality_profile(ads: AdTables) -> DataFrame:
    """Per platform: rows, NULL dates and measures, zero denominators, exact repeats, untagged links."""
    rows = ops.platform_rows(ads)
    spend, impressions, clicks = F.col("spend"), F.col("impressions"), F.col("clicks")
    zero_guard = (spend == 0) | (impressions == 0) | (clicks == 0) | spend.isNull() | impressions.isNull() | clicks.isNull()
    untagged = F.col("url_parameters").isNull() | ~F.col("url_parameters").rlike("utm_campaign=[^&#$]")
    counts = rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_if(F.col("ad_date").isNull()).alias("null_date_rows"),
        _count_if(spend.isNull()).alias("null_spend_rows"),
        _count_if(impressions.isNull()).alias("null_impressions_rows"),
        _count_if(clicks.isNull()).alias("null_clicks_rows"),
        _count_if(F.col("value").isNull()).alias("null_value_rows"),
        _count_if(zero_guard).alias("zero_guard_rows"),
        _count_if((spend > 0) & (impressions == 0)).alias("spend_without_delivery_rows"),
        _count_if(untagged).alias("no_campaign_tag_rows"),
    )
    repeats = distinct_row_counts(rows, ["platform"]).select(
        "platform", (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")
    )
    return counts.join(repeats, "platform", "left").select(
        "platform",
        "row_count",
        "null_date_rows",
        "null_spend_rows",
        "null_impressions_rows",
        "null_clicks_rows",
        "null_value_rows",
        "zero_guard_rows",
        "spend_without_delivery_rows",
        "repeated_rows",
        "no_campaign_tag_rows",
    )


def duplicate_ad_rows(ads: AdTables) -> DataFrame:
    """(platform, day, campaign, ad set) groups delivered more than once.

    ``distinct_rows`` above 1 marks a restatement: the same day and ad set
    exported again with other numbers.
    """
    keys = ["platform", "ad_date", "campaign", "adset"]
    return distinct_row_counts(ops.platform_rows(ads), keys).where(F.col("row_count") > 1)


def late_event_report(events: DataFrame) -> DataFrame:
    """Events stored in a shard later than their own day (shard time zone UTC-5)."""
    own_day = ev.utc_date(offset_micros=ev.SHARD_OFFSET_MICROS)
    rows = events.select(
        "table_suffix",
        "event_name",
        F.datediff(ev.shard_date(), own_day).alias("days_late"),
    ).where(F.col("days_late") >= 1)
    return rows.groupBy("table_suffix", "days_late").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
    )


def event_quality_profile(events: DataFrame) -> DataFrame:
    """Per shard: rows, missing visitor/session/page, late and early arrivals, exact repeats."""
    own_day = ev.utc_date(offset_micros=ev.SHARD_OFFSET_MICROS)
    shard_day = ev.shard_date()
    counts = events.groupBy("table_suffix").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_if(F.col("user_pseudo_id").isNull()).alias("null_user_rows"),
        _count_if(ev.session_id().isNull()).alias("no_session_rows"),
        _count_if(ev.event_param("page_location", "string_value").isNull()).alias("no_page_rows"),
        _count_if(own_day < shard_day).alias("late_rows"),
        _count_if(own_day > shard_day).alias("early_rows"),
    )
    repeats = distinct_row_counts(events, ["table_suffix"]).select(
        "table_suffix", (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")
    )
    return counts.join(repeats, "table_suffix", "left")


def _identity_key(name: Column) -> Column:
    """Loose campaign identity: decoded when it decodes cleanly, trimmed, lower-cased."""
    decoded = F.coalesce(utm.decode_tag(name), name)
    return F.nullif(F.lower(F.regexp_replace(decoded, r"^\s+|\s+$", "")), F.lit(""))


def cross_platform_campaign_identity(ads: AdTables, events: DataFrame) -> DataFrame:
    """Link the five campaign identities through one loose identity key.

    Campaigns are known by Facebook ids (named through the dimension), Google
    names, UTM tags, the ``campaign`` event parameter and the first-touch
    acquisition name.  Each name is mapped to a key (percent-decoded, trimmed,
    lower-cased).  One row per identifier: its key, how many systems know that key,
    the system, the identifier, its name and its number of rows.  Identifiers
    without a name have no key and are linked to nothing.
    """
    fb_rows = ads.fb.groupBy("campaign_id").agg(F.count("*").alias("rows"))
    fb = ops.enrich_by_id(fb_rows, ads.campaigns, "campaign_id").select(
        F.lit("facebook_campaign").alias("system"),
        F.col("campaign_id").alias("identifier"),
        F.col("campaign_name").alias("name"),
        "rows",
    )

    def named(rows: DataFrame, system: str, name: Column) -> DataFrame:
        found = rows.select(name.alias("identifier")).where("identifier IS NOT NULL").groupBy("identifier")
        return found.agg(F.count("*").alias("rows")).select(F.lit(system).alias("system"), "identifier", F.col("identifier").alias("name"), "rows")

    stacked = ops.union_sources(
        fb,
        named(ads.google, "google_campaign", F.col("campaign_name")),
        named(ops.utm_rows(ads), "utm_campaign", utm.raw_campaign(F.col("url_parameters"))),
        named(events, "event_campaign", ev.event_param("campaign", "string_value")),
        named(events, "acquisition_name", F.col("traffic_source.name")),
    )
    found = stacked.withColumn("identity_key", _identity_key(F.col("name")))
    found = found.groupBy("identity_key", "system", "identifier", "name").agg(F.max("rows").alias("row_count"))
    alone = F.when(F.col("identity_key").isNull(), F.concat_ws(":", "system", "identifier"))
    systems = F.size(F.collect_set("system").over(Window.partitionBy("identity_key", alone))).cast("long")
    return found.select("identity_key", systems.alias("systems"), "system", "identifier", "name", "row_count")


def campaign_name_variants(ads: AdTables) -> DataFrame:
    """Campaign names that differ only in case, surrounding spaces or percent-encoding.

    Facebook names come from the campaign dimension by id, Google names are
    the export's own.  Each exact (platform, name) gets its row count and
    summed spend (NULL spend skipped; all NULL gives NULL).  Names sharing
    one loose identity key (decoded, trimmed, lower-cased) but spelled in
    two or more ways are returned, one row per spelling and platform, with
    the number of spellings under the key, so spend split across spellings
    can be merged or fixed at the source.

    Facebook facts are summed per campaign id before the dimension join, so
    the join sees one row per id however many delivery rows it has.
    """
    per_id = ads.fb.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("spend").alias("ttl_spend")
    )
    fb = ops.enrich_by_id(per_id, ads.campaigns, "campaign_id").select(
        F.lit(ops.FACEBOOK).alias("platform"), "campaign_name", "row_count", "ttl_spend"
    )
    google = ads.google.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("spend").alias("ttl_spend")
    ).select(F.lit(ops.GOOGLE).alias("platform"), "campaign_name", "row_count", "ttl_spend")
    per_name = (
        ops.union_sources(fb, google)
        .where(F.col("campaign_name").isNotNull())
        .groupBy("platform", "campaign_name")
        .agg(F.sum("row_count").alias("row_count"), F.sum("ttl_spend").alias("ttl_spend"))
        .withColumn("identity_key", _identity_key(F.col("campaign_name")))
        .where(F.col("identity_key").isNotNull())
    )
    spellings = (
        per_name.groupBy(F.col("identity_key").alias("_key"))
        .agg(F.count_distinct("campaign_name").alias("variants"))
        .where(F.col("variants") > 1)
    )
    joined = per_name.join(spellings, per_name["identity_key"] == spellings["_key"], "inner")
    return joined.select("identity_key", "variants", "platform", "campaign_name", "row_count", "ttl_spend")
