"""One entry point per report: ``report(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as ``<table>.parquet``
(``fb_ads_daily``, ``google_ads_daily``, ``fb_campaign_dim``,
``fb_adset_dim``, ``campaign_rates``, ``web_events``, ``web_event_items``).  Each function reads what it needs with
the declared schemas and returns the report lazily; nothing is collected.
"""

from __future__ import annotations

import hashlib
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from campaignlens.plans import ad_reports, campaign_money, jobs, quality, shop_reports, utm_reports, visitor_jobs, visitor_reports, web_reports
from campaignlens.sources import committed
from campaignlens.sources.schemas import WEB_EVENTS
from campaignlens.sources.tables import load_ads, load_events, scan_table
from campaignlens.sources.versions import Store

# Home URL of the web store; removing it from landing URLs gives page paths.
SITE_PREFIX = "https://store.example.com/"


def daily_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.daily_campaign_kpis(load_ads(spark, data_dir))


def top_campaign_by_romi(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.top_campaign_by_romi(load_ads(spark, data_dir))


def cross_channel_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.cross_channel_daily_kpis(load_ads(spark, data_dir))


def cross_channel_daily_kpis_own_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.cross_channel_daily_kpis_own_names(load_ads(spark, data_dir))


def top_adset_by_romi(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.top_adset_by_romi(load_ads(spark, data_dir))


def top_adset_by_romi_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.top_adset_by_romi_numeric(load_ads(spark, data_dir))


def daily_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.daily_spend_stats(load_ads(spark, data_dir))


def top_romi_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.top_romi_days(load_ads(spark, data_dir))


def daily_platform_romi(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.daily_platform_romi(load_ads(spark, data_dir))


def top_campaign_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.top_campaign_week(load_ads(spark, data_dir))


def weekly_campaign_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.weekly_campaign_value(load_ads(spark, data_dir))


def top_reach_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.top_reach_growth(load_ads(spark, data_dir))


def monthly_reach_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.monthly_reach_change(load_ads(spark, data_dir))


def longest_adset_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.longest_adset_streaks(load_ads(spark, data_dir))


def adset_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.adset_activity_streaks(load_ads(spark, data_dir))


def adset_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.adset_active_days(load_ads(spark, data_dir))


def campaign_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.campaign_activity_streaks(load_ads(spark, data_dir))


def weekly_cross_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.weekly_cross_channel_kpis(load_ads(spark, data_dir))


def monthly_platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.monthly_platform_kpis(load_ads(spark, data_dir))


def campaign_lifetime_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.campaign_lifetime_kpis(load_ads(spark, data_dir))


def campaign_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.campaign_spend_stats(load_ads(spark, data_dir))


def google_name_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.google_name_match_audit(load_ads(spark, data_dir))


def utm_campaign_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.utm_campaign_lengths(load_ads(spark, data_dir))


def daily_utm_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.daily_utm_kpis(load_ads(spark, data_dir))


def monthly_utm_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.monthly_utm_trends(load_ads(spark, data_dir))


def monthly_utm_trends_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.monthly_utm_trends_decoded(load_ads(spark, data_dir))


def weekly_utm_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.weekly_utm_trends(load_ads(spark, data_dir))


def utm_campaign_lifetime_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.utm_campaign_lifetime_kpis(load_ads(spark, data_dir))


def utm_parameter_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.utm_parameter_extract(load_ads(spark, data_dir))


def decode_utm_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.decode_utm_tags(load_ads(spark, data_dir))


def normalize_campaign_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.normalize_campaign_tags(load_ads(spark, data_dir))


def utm_tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.utm_tag_conflicts(load_ads(spark, data_dir))


def ad_fact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ad_fact_quality_profile(load_ads(spark, data_dir))


def duplicate_ad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ad_rows(load_ads(spark, data_dir))


def cross_platform_campaign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cross_platform_campaign_identity(load_ads(spark, data_dir), load_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_event_report(load_events(spark, data_dir))


def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_quality_profile(load_events(spark, data_dir))


def event_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.event_extract(load_events(spark, data_dir))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.campaign_funnel(load_events(spark, data_dir))


def approx_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.approx_campaign_funnel(load_events(spark, data_dir))


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.funnel_by_device(load_events(spark, data_dir))


def funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.funnel_by_country(load_events(spark, data_dir))


def monthly_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.monthly_campaign_funnel(load_events(spark, data_dir))


def funnel_by_event_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.funnel_by_event_campaign(load_events(spark, data_dir))


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.landing_page_conversion(load_events(spark, data_dir), SITE_PREFIX)


def landing_page_conversion_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.landing_page_conversion_aligned(load_events(spark, data_dir), SITE_PREFIX)


def session_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.session_purchase_attribution(load_events(spark, data_dir), SITE_PREFIX)


def session_landing_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.session_landing_campaign_kpis(load_events(spark, data_dir), SITE_PREFIX)


def campaign_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.campaign_name_variants(load_ads(spark, data_dir))


def funnel_by_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.funnel_by_landing_page(load_events(spark, data_dir), SITE_PREFIX)


def daily_sessions_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.daily_sessions_users(load_events(spark, data_dir))


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.approx_daily_unique_users(load_events(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.user_summary(load_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.session_summary(load_events(spark, data_dir))


def purchase_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.purchase_transactions(load_events(spark, data_dir))


def session_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return web_reports.session_key_collisions(load_events(spark, data_dir))


def abandoned_cart_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_reports.abandoned_cart_audience(scan_table(spark, data_dir, "web_event_items"))


def acquisition_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_reports.acquisition_customer_value(load_events(spark, data_dir), scan_table(spark, data_dir, "web_event_items"))


def campaign_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_reports.campaign_revenue_attribution(load_events(spark, data_dir), scan_table(spark, data_dir, "web_event_items"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_reports.page_transitions(load_events(spark, data_dir), SITE_PREFIX)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_reports.product_funnel(scan_table(spark, data_dir, "web_event_items"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_reports.products_bought_together(scan_table(spark, data_dir, "web_event_items"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_reports.visitor_retention(load_events(spark, data_dir))


def campaign_billing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_money.campaign_billing_amounts(load_ads(spark, data_dir), scan_table(spark, data_dir, "campaign_rates"))


def campaign_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_money.campaign_spend_anomalies(load_ads(spark, data_dir))


def campaign_web_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_money.campaign_web_return(load_ads(spark, data_dir), load_events(spark, data_dir), scan_table(spark, data_dir, "web_event_items"))


def campaign_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_money.campaign_spend_forecast(load_ads(spark, data_dir))


def campaign_marginal_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_money.campaign_marginal_return(load_ads(spark, data_dir))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_reports.rolling_active_visitors(load_events(spark, data_dir))


def campaign_removal_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_reports.campaign_removal_credit(load_events(spark, data_dir))


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_reports.frequent_event_sequences(load_events(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_reports.purchase_propensity(load_events(spark, data_dir))


def automated_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_reports.automated_visitors(load_events(spark, data_dir))


# Jobs that write tables.  They write under the session's shared
# ``spark.checkpoint.dir`` and return the stored result.

# The fifteen marketing reports refreshed together.
MARKETING_REPORTS = {
    "daily_campaign_kpis": daily_campaign_kpis,
    "top_campaign_by_romi": top_campaign_by_romi,
    "cross_channel_daily_kpis": cross_channel_daily_kpis,
    "top_adset_by_romi": top_adset_by_romi,
    "utm_campaign_lengths": utm_campaign_lengths,
    "daily_utm_kpis": daily_utm_kpis,
    "monthly_utm_trends": monthly_utm_trends,
    "daily_spend_stats": daily_spend_stats,
    "top_romi_days": top_romi_days,
    "top_campaign_week": top_campaign_week,
    "top_reach_growth": top_reach_growth,
    "longest_adset_streaks": longest_adset_streaks,
    "event_extract": event_extract,
    "campaign_funnel": campaign_funnel,
    "landing_page_conversion": landing_page_conversion,
}


def unified_ad_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = committed.work_dir(spark, "unified_ad_facts")
    written = jobs.write_unified_ad_facts(load_ads(spark, data_dir), base)
    return spark.read.parquet(f"{written}/data").select(*jobs.UNIFIED_COLUMNS)


def quarantine_undated_ad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    base = committed.work_dir(spark, "ad_rows_by_date_quality")
    written = jobs.write_quarantine(load_ads(spark, data_dir), base)
    return spark.read.parquet(f"{written}/quarantined").select(*jobs.QUARANTINE_COLUMNS)


def dedupe_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    base = committed.work_dir(spark, "web_events_deduplicated")
    written = jobs.write_deduped_events(load_events(spark, data_dir), base)
    return spark.read.schema(WEB_EVENTS).parquet(f"{written}/data").select(*WEB_EVENTS.fieldNames())


def flatten_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load_events(spark, data_dir)
    base = committed.work_dir(spark, "web_events_flat")
    written = jobs.write_flat_events(events, base)
    schema = jobs.flat_events(events).schema
    return spark.read.schema(schema).parquet(f"{written}/data").select(*jobs.FLAT_EVENT_COLUMNS)


def _new_store(spark: SparkSession, name: str) -> Store:
    return Store(spark, f"{committed.work_dir(spark, name)}/{uuid.uuid4().hex}")


def unique_visitors_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the event log by day, then count from the stored summaries."""
    store = _new_store(spark, "daily_visitors")
    visitor_jobs.update_daily_visitors(store, load_events(spark, data_dir))
    return visitor_jobs.unique_visitors_by_period(store)


def expire_visitor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both event tables by shard and delete visitors who stayed away."""
    store = _new_store(spark, "visitor_data")
    tables = {name: scan_table(spark, data_dir, name) for name in ("web_events", "web_event_items")}
    visitor_jobs.store_by_shard(store, tables)
    return visitor_jobs.expire_visitor_data(store, tables)


REFRESH_INPUTS = ("fb_ads_daily", "google_ads_daily", "fb_campaign_dim", "fb_adset_dim", "web_events")


def _code_version() -> str:
    """A short name for this library's code, which changes with any of its report modules."""
    code = hashlib.sha256()
    for file in sorted(Path(__file__).parent.rglob("*.py")):
        code.update(file.read_bytes())
    return code.hexdigest()[:12]


def report_refresh_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all reports; a run of the same code over the same files resumes where the last one stopped."""
    inputs = committed.fingerprint(spark, [f"{data_dir}/{table}.parquet" for table in REFRESH_INPUTS])
    base = committed.work_dir(spark, f"report_refresh/{inputs}-{_code_version()}")
    return jobs.refresh_reports(spark, data_dir, base, MARKETING_REPORTS)


def utm_source_medium_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_reports.utm_source_medium_kpis(load_ads(spark, data_dir))
