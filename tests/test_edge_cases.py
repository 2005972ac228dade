"""Hand-worked edge cases on small rows built here.

Each expected value is worked out by hand from the report's definition.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campaignlens.functions import events as ev
from campaignlens.functions import kpi, utm
from campaignlens.operators.aggregates import count_sessions
from campaignlens.operators.events import session_keys
from campaignlens.operators.windows import period_pct_change, period_totals
from campaignlens.plans import ad_reports, web_reports
from campaignlens.sources import schemas
from campaignlens.sources.tables import AdTables
from tests.brute import python_decode

D = dt.date


def fb_rows(spark, rows):
    """rows: (ad_date, campaign_id, adset_id, url_parameters, spend, impressions, reach, clicks, leads, value)"""
    return spark.createDataFrame(rows, schemas.FB_ADS_DAILY)


def google_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.GOOGLE_ADS_DAILY)


def ads(spark, fb=(), google=(), campaigns=(), adsets=()):
    return AdTables(
        fb=fb_rows(spark, list(fb)),
        google=google_rows(spark, list(google)),
        campaigns=spark.createDataFrame(list(campaigns), schemas.FB_CAMPAIGN_DIM),
        adsets=spark.createDataFrame(list(adsets), schemas.FB_ADSET_DIM),
    )


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_basic_kpis(spark):
    r = one(ad_reports.daily_campaign_kpis(ads(spark, fb=[(D(2021, 1, 1), "c1", "a1", None, 200, 10000, 1, 50, 0, 300)])))
    assert (r.cpc, r.cpm, r.ctr, r.romi) == (Decimal("4.00"), Decimal("20.00"), Decimal("0.50"), Decimal("0.50"))


def test_exact_rounding_avoids_double_rounding(spark):
    df = spark.createDataFrame([(12346, 10_000_000, 23, 160)], "s long, i long, c long, i2 long")
    r = one(df.select(kpi.cpm("s", "i").alias("cpm"), kpi.ctr("c", "i2").alias("ctr")))
    assert r.cpm == Decimal("1.23")
    assert r.ctr == Decimal("14.38")


def test_rounding_is_half_away_from_zero_for_negatives(spark):
    df = spark.createDataFrame([(-1, 8), (1, 8), (-5, 3), (5, 0), (None, 3)], "n long, d long")
    got = [r.x for r in df.select(kpi.exact_ratio("n", "d").alias("x")).collect()]
    assert got == [Decimal("-0.13"), Decimal("0.13"), Decimal("-1.67"), None, None]


def test_spend_threshold_is_strict(spark):
    rows = [
        (D(2021, 1, 1), "c500000", "a", None, 500000, 10, 1, 10, 0, 900000),
        (D(2021, 1, 1), "c500001", "a", None, 500001, 10, 1, 10, 0, 500001),
    ]
    assert one(ad_reports.top_campaign_by_romi(ads(spark, fb=rows))).campaign_id == "c500001"


def test_null_revenue_wins_top_campaign_week(spark):
    fb = [
        (D(2021, 1, 4), "c1", "a", None, 1, 1, 1, 1, 0, 1000),
        (D(2021, 1, 11), "c2", "a", None, 1, 1, 1, 1, 0, None),
    ]
    dims = [("c1", "one"), ("c2", "two")]
    r = one(ad_reports.top_campaign_week(ads(spark, fb=fb, campaigns=dims)))
    assert (r.campaign_name, r.week, r.sum_value) == ("two", D(2021, 1, 11), None)


def test_week_starts_on_monday(spark):
    fb = [(D(2021, 1, 3), "c1", "a", None, 1, 1, 1, 1, 0, 5)]
    r = one(ad_reports.top_campaign_week(ads(spark, fb=fb, campaigns=[("c1", "one")])))
    assert r.week == D(2020, 12, 28)


def test_text_and_numeric_romi_order(spark):
    google = [
        (D(2021, 1, 1), "camp", "nine", None, 1_000_000, 1, 1, 1, 0, 1_090_000),
        (D(2021, 1, 1), "camp", "big", None, 1_000_000, 1, 1, 1, 0, 2_200_000),
    ]
    tables = ads(spark, google=google, campaigns=[("c", "camp")], adsets=[("a1", "nine"), ("a2", "big")])
    assert one(ad_reports.top_adset_by_romi(tables)).romi == "9.00%"
    assert one(ad_reports.top_adset_by_romi_numeric(tables)).romi == "120.00%"


def test_google_names_through_dimensions(spark):
    google = [
        (D(2021, 1, 1), "missing", "s", None, 10, 10, 1, 10, 0, 10),
        (D(2021, 1, 1), "twice", "s", None, 10, 10, 1, 10, 0, 10),
    ]
    tables = ads(spark, google=google, campaigns=[("c1", "twice"), ("c2", "twice")], adsets=[("a", "s")])
    rows = {r.campaign_name: r.ttl_spend for r in ad_reports.cross_channel_daily_kpis(tables).collect()}
    assert rows == {None: 10, "twice": 20}
    own = {r.campaign_name: r.ttl_spend for r in ad_reports.cross_channel_daily_kpis_own_names(tables).collect()}
    assert own == {"missing": 10, "twice": 10}


@pytest.mark.parametrize(
    "params, tag",
    [
        ("utm_campaign=nan", None),
        ("utm_campaign=NaN", "nan"),
        ("utm_campaign=", None),
        ("utm_source=x", None),
        ("utm_campaign=&utm_campaign=Second", "second"),
        ("UTM_CAMPAIGN=upper", None),
        ("utm_campaign=Brand#top", "brand"),
        ("utm_campaign=brand$x", "brand"),
        ("utm_campaign=abcdefghij%20k", "abcdefghij%20k"),
        ("utm_campaign=abcdefghij%20kl", "abcdefghij kl"),
        ("utm_campaign=abcdefghijklmn%zz", None),
        ("utm_campaign=Spring%20Mega+Sale", "spring mega sale"),
    ],
)
def test_daily_tag_rule(spark, params, tag):
    df = spark.createDataFrame([(params,)], "p string")
    got = one(df.select(utm.normalize_tag(utm.raw_campaign(F.col("p"))).alias("t"))).t
    assert got == tag


def test_monthly_rule_never_decodes(spark):
    df = spark.createDataFrame([("utm_campaign=abcdefghij%20kl",)], "p string")
    assert one(df.select(utm.normalize_tag(utm.raw_campaign(F.col("p")), None).alias("t"))).t == "abcdefghij%20kl"


@pytest.mark.parametrize(
    "tag",
    ["a%20b", "Spring%20Mega+Sale", "%D0%90%D0%BA%D1%86%D1%96%D1%8F", "x%zz", "x%", "x%4", "plain", "caf%C3%A9", "%25"],
)
def test_decode_matches_brute_force(spark, tag):
    df = spark.createDataFrame([(tag,)], "t string")
    assert one(df.select(utm.decode_tag(F.col("t")).alias("d"))).d == python_decode(tag)


def test_month_over_month_change(spark):
    df = spark.createDataFrame(
        [("t", D(2021, 1, 1), Decimal("10.00"), Decimal("-10.00")), ("t", D(2021, 3, 1), Decimal("15.00"), Decimal("10.00"))],
        "k string, m date, cpm decimal(18,2), romi decimal(18,2)",
    )
    out = period_pct_change(df, ["k"], "m", {"cpm": "cpm_diff", "romi": "romi_diff"}).orderBy("m").collect()
    assert [(r.cpm_diff, r.romi_diff) for r in out] == [(None, None), ("50%", "-200%")]


def test_first_month_is_compared_with_zero(spark):
    google = [
        (D(2021, 1, 5), "camp", "s", None, 1, 1, 1000, 1, 0, 1),
        (D(2021, 2, 5), "camp", "s", None, 1, 1, 1200, 1, 0, 1),
    ]
    r = one(ad_reports.top_reach_growth(ads(spark, google=google)))
    assert (r.month, r.campaign_name, r.reach_change) == (D(2021, 1, 1), "camp", 1000)


def test_streak_across_platforms(spark):
    fb = [(D(2021, 1, d), "c", "a1", None, 0, 0, 0, 0, 0, 0) for d in (1, 2, 3, 5)]
    google = [(D(2021, 1, 2), "camp", "narrow", None, 0, 0, 0, 0, 0, 0)]
    tables = ads(spark, fb=fb, google=google, adsets=[("a1", "narrow")])
    r = one(ad_reports.longest_adset_streaks(tables))
    assert (r.adset_name, r.max_duration_day) == ("narrow", 3)
    streaks = ad_reports.adset_activity_streaks(tables)
    assert streaks.agg(F.sum("duration_day")).first()[0] == 4


def _events(spark, rows):
    """rows: (ts_micros, user, name, params(list of (key, str, int)), suffix); acquisition fixed."""
    data = [
        (ts, user, name, [(k, (s, i)) for k, s, i in params], ("US",), ("mobile",), ("src", "med", "acq"), suffix)
        for ts, user, name, params, suffix in rows
    ]
    return spark.createDataFrame(data, schemas.WEB_EVENTS)


JAN10 = 1610280000000000  # 2021-01-10 12:00 UTC in microseconds


def test_session_key_concatenation_collides(spark):
    events = _events(
        spark,
        [
            (JAN10, "u1", "session_start", [("ga_session_id", None, 23)], "20210110"),
            (JAN10, "u12", "session_start", [("ga_session_id", None, 3)], "20210110"),
        ],
    )
    r = one(web_reports.session_key_collisions(events))
    assert (r.session_key, r.pair_count, r.event_count) == ("u123", 2, 2)
    assert one(web_reports.campaign_funnel(events)).user_sessions_count == 1


def test_open_funnel_and_keyless_groups(spark):
    events = _events(
        spark,
        [
            (JAN10, "a", "session_start", [("ga_session_id", None, 1)], "20210110"),
            (JAN10, "b", "purchase", [("ga_session_id", None, 2)], "20210110"),
            (JAN10 + 86_400_000_000, "c", "session_start", [], "20210111"),
        ],
    )
    rows = {r.event_date: r for r in web_reports.campaign_funnel(events).collect()}
    day1, day2 = rows[D(2021, 1, 10)], rows[D(2021, 1, 11)]
    assert (day1.user_sessions_count, day1.visit_to_cart, day1.visit_to_purchase) == (2, "0%", "50%")
    assert (day2.user_sessions_count, day2.visit_to_cart) == (0, None)


def test_purchase_range_default_and_aligned(spark):
    events = _events(
        spark,
        [
            (JAN10, "u", "session_start", [("ga_session_id", None, 7), ("page_location", "https://store.example.com/", None)], "20210110"),
            (JAN10 + 1000, "u", "purchase", [("ga_session_id", None, 7)], "20210110"),
        ],
    )
    prefix = "https://store.example.com/"
    assert one(web_reports.landing_page_conversion(events, prefix)).conversion_rate == "0%"
    r = one(web_reports.landing_page_conversion_aligned(events, prefix))
    assert (r.page_path, r.conversion_rate) == ("", "100%")


def test_shard_bounds_compare_as_text(spark):
    events = _events(
        spark,
        [
            (JAN10, "u", "session_start", [("ga_session_id", None, 7), ("page_location", "x", None)], "20210110"),
            (JAN10, "u", "purchase", [("ga_session_id", None, 7)], "20201009"),
            (JAN10, "v", "session_start", [("ga_session_id", None, 8), ("page_location", "x", None)], "20210110"),
            (JAN10, "v", "purchase", [("ga_session_id", None, 8)], "20201010"),
        ],
    )
    r = one(web_reports.landing_page_conversion(events, "https://store.example.com/"))
    assert (r.session_count, r.purchase_count) == (2, 1)


def test_repeated_parameter_fails(spark):
    events = _events(spark, [(JAN10, "u", "session_start", [("ga_session_id", None, 1), ("ga_session_id", None, 2)], "20210110")])
    with pytest.raises(Exception, match="more than once"):
        events.select(ev.session_id()).collect()


def test_rate_text_formats(spark):
    df = spark.createDataFrame([(1, 2), (1, 8), (1, 3), (0, 5), (3, 0)], "n long, d long")
    got = [r.t for r in df.select(kpi.double_rate_text("n", "d").alias("t")).collect()]
    assert got == ["50%", "12.5%", "33.33%", "0%", None]


def test_dates_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(JAN10 - 12 * 3_600_000_000,)], "ts long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert one(df.select(ev.utc_date(F.col("ts")).alias("d"))).d == D(2021, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_session_key_separator_keeps_pairs_apart(spark):
    events = _events(
        spark,
        [
            (JAN10, "u1", "session_start", [("ga_session_id", None, 23)], "20210110"),
            (JAN10, "u12", "session_start", [("ga_session_id", None, 3)], "20210110"),
            (JAN10, "u9", "session_start", [], "20210110"),
        ],
    )
    plain = count_sessions(session_keys(events).withColumn("g", F.lit(1)), ["g"], "session_key")
    apart = count_sessions(session_keys(events, "|").withColumn("g", F.lit(1)), ["g"], "session_key")
    assert (one(plain).sessions, one(apart).sessions) == (1, 2)


def test_period_totals_keep_undated_rows_apart(spark):
    df = spark.createDataFrame([(D(2021, 1, 3), 1), (D(2021, 1, 4), 2), (None, 5)], "d date, v long")
    got = {r.week: r.v for r in period_totals(df, "d", "week", [], ["v"]).collect()}
    assert got == {D(2020, 12, 28): 1, D(2021, 1, 4): 2, None: 5}
