"""DuckDB statements of the data quality reports in :mod:`campaignlens.plans.quality`."""

_PLATFORM_ROWS = """
    SELECT 'Facebook' AS platform, ad_date, campaign_id AS campaign, adset_id AS adset, url_parameters,
           spend, impressions, reach, clicks, leads, value FROM fb_ads_daily
    UNION ALL
    SELECT 'Google', ad_date, campaign_name, adset_name, url_parameters,
           spend, impressions, reach, clicks, leads, value FROM google_ads_daily
"""

AD_FACT_QUALITY_PROFILE = f"""
WITH u AS ({_PLATFORM_ROWS}),
d AS (SELECT platform, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM u) x GROUP BY platform)
SELECT u.platform, count(*) AS row_count,
       count(*) FILTER (WHERE ad_date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE spend IS NULL) AS null_spend_rows,
       count(*) FILTER (WHERE impressions IS NULL) AS null_impressions_rows,
       count(*) FILTER (WHERE clicks IS NULL) AS null_clicks_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_value_rows,
       count(*) FILTER (WHERE coalesce(spend, 0) = 0 OR coalesce(impressions, 0) = 0
                               OR coalesce(clicks, 0) = 0) AS zero_guard_rows,
       count(*) FILTER (WHERE spend > 0 AND impressions = 0) AS spend_without_delivery_rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE url_parameters IS NULL
                               OR NOT regexp_matches(url_parameters, 'utm_campaign=[^&#$]')) AS no_campaign_tag_rows
FROM u JOIN d ON d.platform = u.platform
GROUP BY u.platform
"""

DUPLICATE_AD_ROWS = f"""
WITH u AS ({_PLATFORM_ROWS}),
copies AS (SELECT *, count(*) AS n FROM u GROUP BY ALL)
SELECT platform, ad_date, campaign, adset, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM copies
GROUP BY platform, ad_date, campaign, adset
HAVING sum(n) > 1
"""

_OWN_DAY = "CAST(make_timestamp(event_timestamp - 18000000000) AS DATE)"
_SHARD_DAY = "CAST(strptime(table_suffix, '%Y%m%d') AS DATE)"

LATE_EVENT_REPORT = f"""
SELECT table_suffix, CAST({_SHARD_DAY} - {_OWN_DAY} AS INTEGER) AS days_late, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases
FROM web_events
WHERE {_SHARD_DAY} - {_OWN_DAY} >= 1
GROUP BY 1, 2
"""

_PARAM_MISSING = "len(list_filter(event_params, lambda p: p.key = '{key}' AND p.value.{field} IS NOT NULL)) = 0"

EVENT_QUALITY_PROFILE = f"""
WITH d AS (SELECT table_suffix, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM web_events) x GROUP BY 1)
SELECT table_suffix, count(*) AS row_count,
       count(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_user_rows,
       count(*) FILTER (WHERE {_PARAM_MISSING.format(key='ga_session_id', field='int_value')}) AS no_session_rows,
       count(*) FILTER (WHERE {_PARAM_MISSING.format(key='page_location', field='string_value')}) AS no_page_rows,
       count(*) FILTER (WHERE {_OWN_DAY} < {_SHARD_DAY}) AS late_rows,
       count(*) FILTER (WHERE {_OWN_DAY} > {_SHARD_DAY}) AS early_rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows
FROM web_events w JOIN d USING (table_suffix)
GROUP BY table_suffix
"""
