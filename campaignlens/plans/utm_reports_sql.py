"""DuckDB statements of the UTM reports in :mod:`campaignlens.plans.utm_reports`.

Only reports that never percent-decode are restated: DuckDB's
``url_decode`` keeps ``+``, passes malformed escapes through and fails on
invalid UTF-8, so it cannot state the decoding rule.  The decoding reports
are checked against a brute-force decoder in the unit tests instead.
"""

from campaignlens.plans.duckdb_exprs import kpis, raw_tag, sums, whole_change

_STACKED = """
    SELECT ad_date, url_parameters, spend, impressions, reach, clicks, leads, value FROM fb_ads_daily
    UNION ALL
    SELECT ad_date, url_parameters, spend, impressions, reach, clicks, leads, value FROM google_ads_daily
"""

_ZERO_FILLED_TAGGED = f"""
    SELECT ad_date, {raw_tag()} AS raw_campaign,
           coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions,
           coalesce(clicks, 0) AS clicks, coalesce(leads, 0) AS leads, coalesce(value, 0) AS value
    FROM ({_STACKED}) s
"""

_MONTHLY_LABEL = "lower(CASE WHEN raw_campaign = 'nan' THEN NULL ELSE raw_campaign END)"

UTM_CAMPAIGN_LENGTHS = f"""
SELECT raw_campaign, CAST(length(raw_campaign) AS INTEGER) AS lengthhh
FROM (SELECT DISTINCT {raw_tag()} AS raw_campaign FROM ({_STACKED}) s) t
ORDER BY lengthhh DESC NULLS FIRST
"""

UTM_PARAMETER_EXTRACT = f"""
SELECT url_parameters, {raw_tag('utm_source')} AS utm_source, {raw_tag('utm_medium')} AS utm_medium,
       {raw_tag('utm_campaign')} AS utm_campaign, {raw_tag('utm_content')} AS utm_content,
       {raw_tag('utm_term')} AS utm_term, count(*) AS row_count
FROM ({_STACKED}) s
GROUP BY url_parameters
"""


def _trends(grain: str, period: str, suffix: str, with_cpc: bool) -> str:
    totals = sums({"ttl_spend": "spend", "ttl_impressions": "impressions", "ttl_clicks": "clicks", "ttl_value": "value"})
    kpi_cols = "cpc, cpm, ctr, romi" if with_cpc else "cpm, ctr, romi"
    w = f"OVER (PARTITION BY utm_campaign ORDER BY {period})"
    changes = ", ".join(f"{whole_change(k, f'lag({k}) {w}')} AS {k}_diff_lst_{suffix}" for k in ["cpm", "ctr", "romi"])
    return f"""
WITH per_period AS (
    SELECT CAST(date_trunc('{grain}', ad_date) AS DATE) AS {period}, {_MONTHLY_LABEL} AS utm_campaign,
           {totals}, {kpis('sum(spend)', 'sum(impressions)', 'sum(clicks)', 'sum(value)', romi_mult=100)}
    FROM ({_ZERO_FILLED_TAGGED}) t
    WHERE ad_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT {period}, utm_campaign, ttl_spend, ttl_impressions, ttl_clicks, ttl_value, {kpi_cols}, {changes}
FROM per_period
"""


MONTHLY_UTM_TRENDS = _trends("month", "ad_month", "month", True)
WEEKLY_UTM_TRENDS = _trends("week", "week", "week", False)

UTM_SOURCE_MEDIUM_KPIS = f"""
SELECT ad_date, {raw_tag('utm_source')} AS utm_source, {raw_tag('utm_medium')} AS utm_medium,
       {sums({"ttl_spend": "spend", "ttl_impressions": "impressions", "ttl_clicks": "clicks", "ttl_value": "value"})},
       {kpis('sum(spend)', 'sum(impressions)', 'sum(clicks)', 'sum(value)')}
FROM (
    SELECT ad_date, url_parameters, coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions,
           coalesce(clicks, 0) AS clicks, coalesce(value, 0) AS value
    FROM ({_STACKED}) s
) z
WHERE ad_date IS NOT NULL
GROUP BY 1, 2, 3
"""
