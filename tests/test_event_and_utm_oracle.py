"""UTM, web event and data quality reports equal their independent DuckDB statements."""

from __future__ import annotations

import pytest

from campaignlens import runs
from campaignlens.plans import quality_sql, utm_reports_sql, web_reports_sql
from tests.compare import assert_same, duck

CASES = {
    "utm_campaign_lengths": utm_reports_sql.UTM_CAMPAIGN_LENGTHS,
    "utm_parameter_extract": utm_reports_sql.UTM_PARAMETER_EXTRACT,
    "monthly_utm_trends": utm_reports_sql.MONTHLY_UTM_TRENDS,
    "weekly_utm_trends": utm_reports_sql.WEEKLY_UTM_TRENDS,
    "utm_source_medium_kpis": utm_reports_sql.UTM_SOURCE_MEDIUM_KPIS,
    "campaign_funnel": web_reports_sql.CAMPAIGN_FUNNEL,
    "funnel_by_device": web_reports_sql.FUNNEL_BY_DEVICE,
    "funnel_by_country": web_reports_sql.FUNNEL_BY_COUNTRY,
    "monthly_campaign_funnel": web_reports_sql.MONTHLY_CAMPAIGN_FUNNEL,
    "funnel_by_event_campaign": web_reports_sql.FUNNEL_BY_EVENT_CAMPAIGN,
    "session_purchase_attribution": web_reports_sql.SESSION_PURCHASE_ATTRIBUTION,
    "funnel_by_landing_page": web_reports_sql.FUNNEL_BY_LANDING_PAGE,
    "daily_sessions_users": web_reports_sql.DAILY_SESSIONS_USERS,
    "user_summary": web_reports_sql.USER_SUMMARY,
    "session_summary": web_reports_sql.SESSION_SUMMARY,
    "purchase_transactions": web_reports_sql.PURCHASE_TRANSACTIONS,
    "session_key_collisions": web_reports_sql.SESSION_KEY_COLLISIONS,
    "ad_fact_quality_profile": quality_sql.AD_FACT_QUALITY_PROFILE,
    "duplicate_ad_rows": quality_sql.DUPLICATE_AD_ROWS,
    "late_event_report": quality_sql.LATE_EVENT_REPORT,
    "event_quality_profile": quality_sql.EVENT_QUALITY_PROFILE,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_dir, name):
    df = getattr(runs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), CASES[name])
