"""Advertising reports over the Facebook and Google daily exports.

Each report is a function of :class:`~campaignlens.sources.tables.AdTables`
returning a DataFrame.  Thresholds and limits are keyword defaults.
KPIs follow :mod:`campaignlens.functions.kpi`: exact ratios of group sums
rounded half away from zero, NULL on a zero denominator.

Ranking reports sort NULL above every number (a campaign whose revenue is
all NULL wins) and break ties by their grouping keys, ascending, NULLs
last, so each returns one well-defined answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import kpi
from campaignlens.operators import ads as ops
from campaignlens.operators.aggregates import filter_groups, group_stats, group_totals, kpi_report, ratio_kpis
from campaignlens.operators.ranking import sort_rows, top_k
from campaignlens.operators.windows import activity_streaks, period_delta, period_start, period_totals
from campaignlens.sources.tables import AdTables

KPI_MEASURES = ["spend", "impressions", "clicks", "value"]
DELIVERY = ["spend", "impressions", "clicks"]
KPI_COLS = ["cpc", "cpm", "ctr", "romi"]
TOTAL_COLS = ["ttl_spend", "ttl_impressions", "ttl_clicks", "ttl_value"]

DEFAULT_MIN_SPEND = 500_000


def daily_campaign_kpis(ads: AdTables) -> DataFrame:
    """Daily totals and KPIs per Facebook campaign id.

    Only delivery rows with non-zero spend, impressions and clicks count,
    so spend without clicks leaves the totals.  Sorted by date, NULL last.
    """
    rows = ops.filter_nonzero(ads.fb, DELIVERY)
    out = kpi_report(rows, ["ad_date", "campaign_id"])
    return sort_rows(out.select("ad_date", "campaign_id", *TOTAL_COLS, *KPI_COLS), [F.col("ad_date").asc_nulls_last()])


def top_campaign_by_romi(ads: AdTables, min_spend: int = DEFAULT_MIN_SPEND, k: int = 1) -> DataFrame:
    """The Facebook campaign(s) with the best ROMI among those spending over ``min_spend``.

    Groups, not rows, are screened: summed spend, impressions and clicks
    must be non-zero, and summed spend strictly above the threshold.
    """
    totals = kpi_report(ads.fb, ["campaign_id"])
    kept = filter_groups(
        totals,
        (F.col("ttl_clicks") != 0)
        & (F.col("ttl_impressions") != 0)
        & (F.col("ttl_spend") != 0)
        & (F.col("ttl_spend") > min_spend),
    )
    best = top_k(kept, [F.col("romi").desc_nulls_first(), F.col("campaign_id").asc_nulls_last()], k)
    return best.select("campaign_id", "romi")


def _cross_channel(rows: DataFrame) -> DataFrame:
    keys = ["ad_date", "media_source", "campaign_name", "adset_name"]
    kept = ops.filter_nonzero(rows, DELIVERY)
    out = kpi_report(kept, keys)
    return out.select(
        *keys,
        *TOTAL_COLS[:3],
        F.col("ttl_value").alias("ttl_conversions"),
        *KPI_COLS,
    )


def cross_channel_daily_kpis(ads: AdTables, keep_google_names: bool = False) -> DataFrame:
    """Daily KPIs per platform, campaign and ad set across both platforms.

    By default Google names pass through the Facebook dimensions: a Google
    name missing there becomes NULL and a name listed twice doubles its
    rows.  ``keep_google_names=True`` keeps Google's own names instead.
    ``ttl_conversions`` is summed revenue, not a count.
    """
    rows = ops.named_ad_rows(ads, google_via_dims=not keep_google_names)
    return _cross_channel(rows)


def cross_channel_daily_kpis_own_names(ads: AdTables) -> DataFrame:
    """:func:`cross_channel_daily_kpis` with Google rows keeping their own names."""
    return cross_channel_daily_kpis(ads, keep_google_names=True)


def top_adset_by_romi(
    ads: AdTables,
    min_spend: int = DEFAULT_MIN_SPEND,
    k: int = 1,
    numeric_order: bool = False,
) -> DataFrame:
    """The campaign and ad set pair spending over ``min_spend`` with the best ROMI.

    ROMI is percent text (``'9.00%'``).  By default pairs rank as that text
    sorts, byte by byte, so ``'9.00%'`` beats ``'120.00%'``;
    ``numeric_order=True`` ranks by the number.
    """
    rows = ops.named_ad_rows(ads, google_via_dims=True)
    totals = group_totals(rows, ["campaign_name", "adset_name"], ["spend", "value"])
    kept = filter_groups(totals, F.col("ttl_spend") > min_spend).withColumn(
        "_romi", kpi.romi("ttl_value", "ttl_spend", percent=True)
    ).withColumn("romi", kpi.percent_text("_romi"))
    rank_by = F.col("_romi") if numeric_order else F.col("romi")
    best = top_k(
        kept,
        [rank_by.desc_nulls_first(), F.col("campaign_name").asc_nulls_last(), F.col("adset_name").asc_nulls_last()],
        k,
    )
    return best.select("adset_name", "romi")


def top_adset_by_romi_numeric(ads: AdTables, min_spend: int = DEFAULT_MIN_SPEND, k: int = 1) -> DataFrame:
    """:func:`top_adset_by_romi` ranked by the ROMI number rather than its text."""
    return top_adset_by_romi(ads, min_spend, k, numeric_order=True)


def daily_spend_stats(ads: AdTables) -> DataFrame:
    """Mean, max and min of row-level spend per day and platform.

    NULL spend is skipped, never counted as zero.  Sorted by date, NULL last.
    """
    rows = ops.platform_rows(ads, cols=["platform", "ad_date", "spend"])
    stats = group_stats(rows, ["ad_date", "platform"], "spend", "spend")
    out = stats.select(
        "ad_date",
        "platform",
        F.col("average_spend").alias("average_daily_spend"),
        F.col("max_spend").alias("max_daily_spend"),
        F.col("min_spend").alias("min_daily_spend"),
    )
    return sort_rows(out, [F.col("ad_date").asc_nulls_last()])


def _platform_romi(ads: AdTables) -> DataFrame:
    rows = ops.zero_fill(ops.platform_rows(ads, cols=["platform", "ad_date", "spend", "value"]), ["spend", "value"])
    totals = group_totals(rows, ["ad_date", "platform"], ["spend", "value"])
    return totals.withColumn("romi", kpi.romi("ttl_value", "ttl_spend", percent=True))


def daily_platform_romi(ads: AdTables) -> DataFrame:
    """ROMI in percent for every day and platform, NULL measures counted as 0."""
    return _platform_romi(ads).select("ad_date", "platform", "ttl_spend", "ttl_value", "romi")


def top_romi_days(ads: AdTables, k: int = 5) -> DataFrame:
    """The ``k`` day-and-platform pairs with the highest ROMI (a date can appear twice)."""
    kept = _platform_romi(ads).where(F.col("ttl_spend") != 0)
    best = top_k(
        kept,
        [F.col("romi").desc_nulls_first(), F.col("ad_date").asc_nulls_last(), F.col("platform").asc_nulls_last()],
        k,
    )
    return best.select("ad_date", "platform", kpi.percent_text("romi").alias("romi_percentage"))


def _campaign_rows(ads: AdTables, label: str = "media_source", labels=(ops.FACEBOOK_ADS, ops.GOOGLE_ADS)) -> DataFrame:
    """Facebook rows named through the campaign dimension, Google rows with their own names."""
    return ops.named_ad_rows(ads, campaign=True, adset=False, label=label, labels=labels)


def weekly_campaign_value(ads: AdTables) -> DataFrame:
    """Revenue per named campaign and Monday-based week, both platforms combined."""
    totals = period_totals(_campaign_rows(ads), "ad_date", "week", ["campaign_name"], ["value"])
    return totals.where(F.col("campaign_name").isNotNull()).select(
        "campaign_name", "week", F.col("value").alias("sum_value")
    )


def top_campaign_week(ads: AdTables, k: int = 1) -> DataFrame:
    """The named campaign and week with the highest revenue (NULL revenue ranks first)."""
    return top_k(
        weekly_campaign_value(ads),
        [F.col("sum_value").desc_nulls_first(), F.col("campaign_name").asc_nulls_last(), F.col("week").asc_nulls_last()],
        k,
    ).select("campaign_name", "week", "sum_value")


def monthly_reach_change(ads: AdTables) -> DataFrame:
    """Monthly summed reach per campaign and its change from the previous observed month.

    Daily reach is summed as delivered (NULL as 0).  A campaign's first
    month is compared with 0; the NULL month sorts last.
    """
    totals = period_totals(ops.zero_fill(_campaign_rows(ads), ["reach"]), "ad_date", "month", ["campaign_name"], ["reach"])
    return period_delta(totals, ["campaign_name"], "month", "reach", "reach_change").select(
        "campaign_name", "month", "reach", "reach_change"
    )


def top_reach_growth(ads: AdTables, k: int = 1) -> DataFrame:
    """The campaign-month with the largest rise in reach over the previous observed month."""
    return top_k(
        monthly_reach_change(ads),
        [
            F.col("reach_change").desc_nulls_first(),
            F.col("campaign_name").asc_nulls_last(),
            F.col("month").asc_nulls_last(),
        ],
        k,
    ).select("month", "campaign_name", "reach_change")


def _adset_days(ads: AdTables, label: str = "platform") -> DataFrame:
    rows = ops.named_ad_rows(ads, campaign=False, adset=True, label=label, labels=(ops.FACEBOOK, ops.GOOGLE))
    return ops.filter_not_null(rows, ["ad_date"])


def adset_activity_streaks(ads: AdTables) -> DataFrame:
    """Every run of consecutive active days per ad set name, either platform."""
    return activity_streaks(_adset_days(ads).select("adset_name", "ad_date"), ["adset_name"]).select(
        "adset_name", "start_date", "end_date", "duration_day"
    )


def longest_adset_streaks(ads: AdTables, k: int = 5) -> DataFrame:
    """The ``k`` ad set names with the longest run of consecutive active days."""
    longest = adset_activity_streaks(ads).groupBy("adset_name").agg(F.max("duration_day").alias("max_duration_day"))
    return top_k(
        longest, [F.col("max_duration_day").desc_nulls_first(), F.col("adset_name").asc_nulls_last()], k
    )


def adset_active_days(ads: AdTables) -> DataFrame:
    """Distinct active days per ad set name, with the number of platforms active that day."""
    days = _adset_days(ads)
    return days.groupBy("adset_name", "ad_date").agg(
        F.count_distinct("platform").cast("int").alias("platform_count")
    )


def campaign_activity_streaks(ads: AdTables) -> DataFrame:
    """Active days, number of streaks and the longest streak per platform and campaign.

    Facebook campaigns are identified by id, Google campaigns by name.
    """
    rows = ops.platform_rows(ads, cols=["platform", "campaign", "ad_date"])
    streaks = activity_streaks(rows, ["platform", "campaign"])
    return streaks.groupBy("platform", "campaign").agg(
        F.sum("duration_day").alias("active_days"),
        F.count(F.lit(1)).alias("streaks"),
        F.max("duration_day").alias("longest_streak_days"),
        F.min("start_date").alias("first_date"),
        F.max("end_date").alias("last_date"),
    )


def weekly_cross_channel_kpis(ads: AdTables) -> DataFrame:
    """Weekly totals and KPIs per platform and campaign name (NULL measures as 0)."""
    rows = ops.zero_fill(_campaign_rows(ads).where(F.col("ad_date").isNotNull()), KPI_MEASURES)
    rows = rows.withColumn("week", period_start(F.col("ad_date"), "week"))
    keys = ["week", "media_source", "campaign_name"]
    return kpi_report(rows, keys).select(*keys, *TOTAL_COLS, *KPI_COLS)


def monthly_platform_kpis(ads: AdTables) -> DataFrame:
    """Monthly totals and KPIs per platform; undated rows form a NULL month."""
    rows = ops.zero_fill(ops.platform_rows(ads, cols=["platform", "ad_date", *KPI_MEASURES]), KPI_MEASURES)
    rows = rows.withColumn("month", period_start(F.col("ad_date"), "month"))
    keys = ["month", "platform"]
    return kpi_report(rows, keys).select(*keys, *TOTAL_COLS, *KPI_COLS)


def campaign_lifetime_kpis(ads: AdTables) -> DataFrame:
    """Lifetime totals, KPIs and active date range per platform and campaign name."""
    rows = ops.zero_fill(_campaign_rows(ads), KPI_MEASURES)
    keys = ["media_source", "campaign_name"]
    totals = group_totals(
        rows,
        keys,
        KPI_MEASURES,
        extra=[
            F.min("ad_date").alias("first_date"),
            F.max("ad_date").alias("last_date"),
            F.count_distinct("ad_date").alias("active_days"),
        ],
    )
    return ratio_kpis(totals).select(*keys, *TOTAL_COLS, *KPI_COLS, "first_date", "last_date", "active_days")


def campaign_spend_stats(ads: AdTables) -> DataFrame:
    """Row-level spend distribution per platform and campaign name."""
    rows = _campaign_rows(ads, label="platform", labels=(ops.FACEBOOK, ops.GOOGLE))
    stats = group_stats(rows, ["platform", "campaign_name"], "spend", "spend")
    return stats.select(
        "platform",
        "campaign_name",
        "row_count",
        "spend_rows",
        "average_spend",
        "max_spend",
        "min_spend",
    )


def google_name_match_audit(ads: AdTables) -> DataFrame:
    """How each Google campaign name resolves against the Facebook campaign dimension.

    ``unmatched`` names lose their rows' names in the dimension-named
    reports; ``ambiguous`` names multiply their rows there.
    """
    google = ads.google.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.coalesce(F.col("spend"), F.lit(0))).alias("ttl_spend"),
    )
    dim = ads.campaigns.where(F.col("campaign_name").isNotNull()).groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("dim_rows")
    )
    joined = google.join(dim, on="campaign_name", how="left").withColumn(
        "dim_rows", F.coalesce(F.col("dim_rows"), F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("dim_rows") == 0, "unmatched").when(F.col("dim_rows") == 1, "matched").otherwise("ambiguous")
    )
    return joined.select("campaign_name", "dim_rows", status.alias("status"), "row_count", "ttl_spend")
