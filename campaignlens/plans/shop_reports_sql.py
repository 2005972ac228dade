"""DuckDB statements of the reports in :mod:`~campaignlens.plans.shop_reports` and :mod:`~campaignlens.plans.campaign_money`.

``campaign_web_return`` decodes tags, which DuckDB does otherwise, so it has none.
"""

from campaignlens.plans.duckdb_exprs import param, ratio, units

_ITEMS = "(SELECT e.* EXCLUDE (items), unnest(items) AS i FROM web_event_items e)"
_PURCHASES = """(
    SELECT u, t, min(ts) AS ts, CAST(sum(coalesce(price * quantity, 0)) AS BIGINT) AS revenue
    FROM (SELECT user_pseudo_id AS u, transaction_id AS t, i.item_id, i.price, i.quantity, min(event_timestamp) AS ts
          FROM (SELECT *, unnest(CASE WHEN len(items) > 0 THEN items ELSE [NULL] END) AS i FROM web_event_items)
          WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY ALL)
    GROUP BY u, t)"""

ABANDONED_CART_AUDIENCE = f"""
WITH rows AS (SELECT DISTINCT user_pseudo_id, i.item_id AS item_id, event_name, event_timestamp AS ts FROM {_ITEMS}
              WHERE user_pseudo_id IS NOT NULL AND i.item_id IS NOT NULL),
added AS (SELECT user_pseudo_id, item_id, max(ts) AS ts FROM rows WHERE event_name = 'add_to_cart' GROUP BY ALL)
SELECT user_pseudo_id, item_id, make_timestamp(ts),
       EXISTS (FROM rows r WHERE r.user_pseudo_id = a.user_pseudo_id AND r.item_id = a.item_id AND r.event_name = 'begin_checkout' AND r.ts >= a.ts)
FROM added a
WHERE NOT EXISTS (FROM rows r WHERE r.user_pseudo_id = a.user_pseudo_id AND r.item_id = a.item_id AND r.event_name = 'purchase' AND r.ts >= a.ts)
"""

ACQUISITION_CUSTOMER_VALUE = f"""
WITH visitors AS (
    SELECT user_pseudo_id AS u, traffic_source AS s FROM web_events WHERE user_pseudo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, traffic_source.name NULLS LAST,
                               traffic_source.source NULLS LAST, traffic_source.medium NULLS LAST) = 1),
totals AS (SELECT s.name, s.source, s.medium, count(DISTINCT u) AS visitors, count(DISTINCT CASE WHEN n > 0 THEN u END) AS buyers,
                  count(DISTINCT CASE WHEN n > 1 THEN u END) AS repeats, CAST(sum(n) AS BIGINT) AS purchases, CAST(sum(revenue) AS BIGINT) AS revenue
           FROM (SELECT v.u, v.s, count(p.t) AS n, coalesce(sum(p.revenue), 0) AS revenue FROM visitors v LEFT JOIN {_PURCHASES} p ON p.u = v.u GROUP BY ALL)
           GROUP BY ALL)
SELECT *, {ratio('revenue', 'visitors')} FROM totals
"""

CAMPAIGN_REVENUE_ATTRIBUTION = f"""
WITH flat AS (SELECT user_pseudo_id AS u, {param('ga_session_id', 'int_value')} AS s, event_timestamp AS ts, {param('campaign', 'string_value')} AS c FROM web_events),
touches AS (SELECT t.u, t.s, t.ts, n.c FROM (SELECT u, s, min(ts) AS ts FROM flat WHERE u IS NOT NULL AND s IS NOT NULL GROUP BY u, s) t
            JOIN (SELECT u, s, c FROM flat WHERE c IS NOT NULL QUALIFY row_number() OVER (PARTITION BY u, s ORDER BY ts, c) = 1) n ON n.u = t.u AND n.s = t.s),
pairs AS (SELECT p.u, p.t, p.revenue, x.c, x.c IS NULL OR row_number() OVER (w ORDER BY x.ts, x.s) = 1 AS first,
                 x.c IS NULL OR row_number() OVER (w ORDER BY x.ts DESC, x.s DESC) = 1 AS last, count(*) OVER w AS n
          FROM {_PURCHASES} p LEFT JOIN touches x ON x.u = p.u AND x.ts <= p.ts WINDOW w AS (PARTITION BY p.u, p.t))
SELECT c, count(DISTINCT (u, t)), CAST(sum(CASE WHEN first THEN revenue ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN last THEN revenue ELSE 0 END) AS BIGINT), round(sum(revenue / n), 3)
FROM pairs GROUP BY c
"""

PAGE_TRANSITIONS = f"""
WITH views AS (SELECT DISTINCT user_pseudo_id AS u, {param('ga_session_id', 'int_value')} AS s, event_timestamp AS ts,
                      replace({param('page_location', 'string_value')}, 'https://store.example.com/', '') AS page
               FROM web_events WHERE event_name = 'page_view'),
steps AS (SELECT u, s, page, lead(page) OVER (PARTITION BY u, s ORDER BY ts, page) AS next FROM views
          WHERE u IS NOT NULL AND s IS NOT NULL AND page IS NOT NULL)
SELECT page, next, count(*), count(DISTINCT (u, s)), count(*) / (SELECT count(*) FROM steps t WHERE t.page = steps.page) FROM steps GROUP BY page, next
"""


def _product_level(level: str, column: str) -> str:
    def sessions(event: str) -> str:
        return f"count(DISTINCT CASE WHEN event_name = '{event}' AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL THEN (user_pseudo_id, ga_session_id) END)"

    view, buy = sessions("view_item"), sessions("purchase")
    line = "CASE WHEN event_name = 'purchase' AND transaction_id IS NOT NULL THEN (transaction_id, i.item_id, i.item_category, i.price, i.quantity) END"
    return f"""
    SELECT '{level}', product, v, c, o, b, b / nullif(v, 0),
           CAST(coalesce(list_sum(list_transform(lines, lambda x: x[5])), 0) AS BIGINT),
           CAST(coalesce(list_sum(list_transform(lines, lambda x: x[4] * x[5])), 0) AS BIGINT)
    FROM (SELECT i.{column} AS product, {view} AS v, {sessions('add_to_cart')} AS c, {sessions('begin_checkout')} AS o, {buy} AS b,
                 list(DISTINCT {line}) AS lines
          FROM {_ITEMS} WHERE event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase') GROUP BY 1)"""


PRODUCT_FUNNEL = f"{_product_level('item', 'item_id')} UNION ALL {_product_level('category', 'item_category')}"

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH held AS (SELECT DISTINCT transaction_id AS t, i.item_id AS item FROM {_ITEMS}
              WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND i.item_id IS NOT NULL),
single AS (SELECT item, count(*) AS n FROM held GROUP BY item)
SELECT x.item, y.item, count(*), a.n, b.n, count(*) * (SELECT count(DISTINCT t) FROM held) / (a.n * b.n)
FROM held x JOIN held y ON x.t = y.t AND x.item < y.item JOIN single a ON a.item = x.item JOIN single b ON b.item = y.item GROUP BY x.item, y.item, a.n, b.n
"""

VISITOR_RETENTION = """
WITH active AS (SELECT DISTINCT user_pseudo_id AS u, CAST(date_trunc('week', make_timestamp(event_timestamp)) AS DATE) AS week
                FROM web_events WHERE user_pseudo_id IS NOT NULL),
cohorts AS (SELECT u, min(week) AS cohort FROM active GROUP BY u),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT cohort, CAST((week - cohort) // 7 AS INT), size, count(*), count(*) / size
FROM active JOIN cohorts USING (u) JOIN sizes USING (cohort) GROUP BY cohort, week, size
"""

_ADS = """(SELECT 'Facebook' AS p, campaign_id AS c, ad_date AS d, spend, value, clicks, impressions FROM fb_ads_daily WHERE ad_date IS NOT NULL
    UNION ALL SELECT 'Google', campaign_name, ad_date, spend, value, clicks, impressions FROM google_ads_daily WHERE ad_date IS NOT NULL)"""

CAMPAIGN_BILLING_AMOUNTS = f"""
WITH rated AS (
    SELECT a.*, (SELECT (r.currency, r.rate_micros) FROM campaign_rates r WHERE r.platform = a.p AND r.campaign = a.c AND r.valid_from <= a.d
                 ORDER BY valid_from DESC, rate_micros DESC, currency LIMIT 1) AS rate FROM {_ADS} a),
sums AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, p, c, rate[1] AS currency, CAST(sum(coalesce(spend, 0)) AS BIGINT) AS spend,
                sum(CAST(coalesce(spend, 0) AS HUGEINT) * rate[2]) AS s, sum(CAST(coalesce(value, 0) AS HUGEINT) * rate[2]) AS v,
                sum(clicks) AS clicks, sum(impressions) AS impressions FROM rated GROUP BY ALL)
SELECT month, p, c, currency, spend, CAST(CAST(s AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(38,6)), CAST(CAST(v AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(38,6)),
       CAST(CAST({units('s', 'clicks * 1000000')} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)),
       CAST(CAST({units('s', 'impressions * 1000')} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
FROM sums
"""

CAMPAIGN_SPEND_ANOMALIES = f"""
WITH daily AS (SELECT p, c, d, CAST(sum(coalesce(spend, 0)) AS BIGINT) AS spend FROM {_ADS} GROUP BY ALL),
base AS (SELECT x.p, x.c, x.d, x.spend, count(y.d) AS n, avg(y.spend) AS mean, stddev_samp(y.spend) AS deviation
         FROM daily x LEFT JOIN daily y ON y.p = x.p AND y.c = x.c AND y.d BETWEEN x.d - 28 AND x.d - 1 GROUP BY ALL)
SELECT p, c, d, spend, n, round(mean, 4), round(deviation, 4), round((spend - mean) / nullif(deviation, 0), 4),
       coalesce(n >= 7 AND abs((spend - mean) / nullif(deviation, 0)) > 3, false) FROM base
"""
