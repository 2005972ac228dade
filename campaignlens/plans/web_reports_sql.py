"""DuckDB statements of the web event reports in :mod:`campaignlens.plans.web_reports`.

``event_extract`` returns any five events and the approximate reports
estimate, so neither has a statement here.
"""

from campaignlens.plans.duckdb_exprs import param, rate_text, session_key, utc_date

SITE_PREFIX = "https://store.example.com/"

_FLAT = f"""
    SELECT event_timestamp, user_pseudo_id, event_name, table_suffix,
           {utc_date()} AS event_date,
           {param('ga_session_id', 'int_value')} AS session_id,
           {session_key()} AS session_key,
           geo.country AS country, device.category AS device_category,
           traffic_source.source AS source, traffic_source.medium AS medium,
           traffic_source.name AS campaign,
           {param('page_location', 'string_value')} AS page_location,
           {param('campaign', 'string_value')} AS campaign_param,
           {param('transaction_id', 'string_value')} AS transaction_id
    FROM web_events
"""

_FUNNEL = "event_name IN ('session_start', 'add_to_cart', 'begin_checkout', 'purchase')"
_Y2021 = "table_suffix BETWEEN '20210101' AND '20211231'"


def _step(event: str, key: str = "session_key") -> str:
    return f"count(DISTINCT CASE WHEN event_name = '{event}' THEN {key} END)"


def _rates(key: str = "session_key") -> str:
    total = f"count(DISTINCT {key})"
    return ", ".join(
        f"{rate_text(_step(e, key), total)} AS {name}"
        for name, e in [("visit_to_cart", "add_to_cart"), ("visit_to_checkout", "begin_checkout"), ("visit_to_purchase", "purchase")]
    )


CAMPAIGN_FUNNEL = f"""
SELECT event_date, campaign, source, medium, count(DISTINCT session_key) AS user_sessions_count, {_rates()}
FROM ({_FLAT}) f
WHERE {_Y2021} AND {_FUNNEL}
GROUP BY event_date, campaign, source, medium
"""

FUNNEL_BY_DEVICE = f"""
SELECT event_date, device_category, count(DISTINCT session_key) AS user_sessions_count, {_rates()}
FROM ({_FLAT}) f
WHERE {_FUNNEL}
GROUP BY event_date, device_category
"""

FUNNEL_BY_COUNTRY = f"""
SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, country,
       count(DISTINCT session_key) AS user_sessions_count, {_rates()}
FROM ({_FLAT}) f
WHERE {_FUNNEL}
GROUP BY 1, 2
"""

MONTHLY_CAMPAIGN_FUNNEL = f"""
SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, campaign,
       count(DISTINCT session_key) AS sessions, {_step('add_to_cart')} AS cart_sessions,
       {_step('begin_checkout')} AS checkout_sessions, {_step('purchase')} AS purchase_sessions
FROM ({_FLAT}) f
WHERE {_FUNNEL}
GROUP BY 1, 2
"""

FUNNEL_BY_EVENT_CAMPAIGN = f"""
WITH f AS (SELECT * FROM ({_FLAT}) x WHERE {_FUNNEL}),
starts AS (
    SELECT session_key, event_timestamp, campaign_param FROM f
    WHERE event_name = 'session_start' AND session_key IS NOT NULL
),
earliest AS (SELECT session_key, min(event_timestamp) AS t FROM starts GROUP BY session_key),
labels AS (
    SELECT s.session_key, min(s.campaign_param) AS campaign
    FROM starts s JOIN earliest e ON e.session_key = s.session_key AND e.t = s.event_timestamp
    GROUP BY s.session_key
)
SELECT f.event_date, l.campaign, count(DISTINCT f.session_key) AS user_sessions_count, {_rates('f.session_key')}
FROM f LEFT JOIN labels l ON l.session_key = f.session_key
GROUP BY 1, 2
"""


SESSION_PURCHASE_ATTRIBUTION = f"""
WITH s AS (
    SELECT DISTINCT session_key, replace(page_location, '{SITE_PREFIX}', '') AS page_path
    FROM ({_FLAT}) f WHERE {_Y2021} AND event_name = 'session_start' AND session_key IS NOT NULL
), p AS (
    SELECT DISTINCT session_key FROM ({_FLAT}) f
    WHERE {_Y2021} AND event_name = 'purchase' AND session_key IS NOT NULL
)
SELECT s.session_key, s.page_path, p.session_key IS NOT NULL AS converted
FROM s LEFT JOIN p ON p.session_key = s.session_key
"""

FUNNEL_BY_LANDING_PAGE = f"""
WITH s AS (
    SELECT DISTINCT session_key, replace(page_location, '{SITE_PREFIX}', '') AS page_path
    FROM ({_FLAT}) f WHERE event_name = 'session_start' AND session_key IS NOT NULL
), k AS (
    SELECT session_key, bool_or(event_name = 'add_to_cart') AS cart,
           bool_or(event_name = 'begin_checkout') AS checkout, bool_or(event_name = 'purchase') AS purchase
    FROM ({_FLAT}) f WHERE session_key IS NOT NULL GROUP BY session_key
)
SELECT s.page_path, count(*) AS sessions,
       {rate_text('count(*) FILTER (WHERE k.cart)', 'count(*)')} AS visit_to_cart,
       {rate_text('count(*) FILTER (WHERE k.checkout)', 'count(*)')} AS visit_to_checkout,
       {rate_text('count(*) FILTER (WHERE k.purchase)', 'count(*)')} AS visit_to_purchase
FROM s LEFT JOIN k ON k.session_key = s.session_key
GROUP BY s.page_path
"""

DAILY_SESSIONS_USERS = f"""
SELECT event_date, count(DISTINCT user_pseudo_id) AS users, count(DISTINCT session_key) AS sessions,
       {_step('purchase')} AS purchase_sessions, count(*) AS events
FROM ({_FLAT}) f
GROUP BY event_date
"""

USER_SUMMARY = f"""
SELECT user_pseudo_id, make_timestamp(min(event_timestamp)) AS first_seen,
       make_timestamp(max(event_timestamp)) AS last_seen, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchase_events,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS transactions,
       arg_min(source, event_timestamp) AS source, arg_min(medium, event_timestamp) AS medium,
       arg_min(campaign, event_timestamp) AS campaign_name
FROM ({_FLAT}) f
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
"""

SESSION_SUMMARY = f"""
SELECT user_pseudo_id, session_id, make_timestamp(min(event_timestamp)) AS first_event_time,
       make_timestamp(max(event_timestamp)) AS last_event_time, count(*) AS event_count,
       bool_or(event_name = 'session_start') AS has_session_start,
       bool_or(event_name = 'add_to_cart') AS has_add_to_cart,
       bool_or(event_name = 'begin_checkout') AS has_begin_checkout,
       bool_or(event_name = 'purchase') AS has_purchase,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS transaction_count
FROM ({_FLAT}) f
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_pseudo_id, session_id
"""

PURCHASE_TRANSACTIONS = f"""
SELECT transaction_id, make_timestamp(min(event_timestamp)) AS first_time, count(*) AS purchase_events,
       count(DISTINCT session_key) AS sessions,
       first(session_key ORDER BY event_timestamp ASC, session_key ASC NULLS LAST) AS session_key
FROM ({_FLAT}) f
WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
GROUP BY transaction_id
"""

SESSION_KEY_COLLISIONS = f"""
WITH pairs AS (
    SELECT user_pseudo_id, session_id, count(*) AS n FROM ({_FLAT}) f
    WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY user_pseudo_id, session_id
)
SELECT user_pseudo_id || CAST(session_id AS VARCHAR) AS session_key, count(*) AS pair_count,
       CAST(sum(n) AS BIGINT) AS event_count
FROM pairs GROUP BY 1 HAVING count(*) >= 2
"""
