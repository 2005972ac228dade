"""Reach, streak, tag and preview reports equal brute force over whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, timedelta
from decimal import Decimal

import pytest

from campaignlens import runs
from tests.brute import event_param, python_decode, table_rows, utc
from tests.test_visitor_reports import STEPS


def named_rows(data_dir, level):
    """Each delivery row with its platform and every name that it has; Facebook's come from the dimension."""
    names = defaultdict(list)
    for row in table_rows(data_dir, f"fb_{level}_dim"):
        names[row[f"{level}_id"]].append(row[f"{level}_name"])
    for row in table_rows(data_dir, "fb_ads_daily"):
        for name in names.get(row[f"{level}_id"], [None]):
            yield "Facebook", name, row
    for row in table_rows(data_dir, "google_ads_daily"):
        yield "Google", row[f"{level}_name"], row


def last_if_none(value):
    return value is None, value


def test_reach_changes(spark, data_dir):
    reach = defaultdict(Counter)
    for _, name, row in named_rows(data_dir, "campaign"):
        reach[name][row["ad_date"] and row["ad_date"].replace(day=1)] += row["reach"] or 0
    expected = []
    for name, months in reach.items():
        before = 0
        for month in sorted(months, key=last_if_none):
            expected.append((name, month, months[month], months[month] - before))
            before = months[month]
    assert Counter(map(tuple, runs.monthly_reach_change(spark, data_dir).collect())) == Counter(expected)
    name, month, _, change = min(expected, key=lambda x: (-x[3], last_if_none(x[0]), last_if_none(x[1])))
    assert [tuple(row) for row in runs.top_reach_growth(spark, data_dir).collect()] == [(month, name, change)]


def streaks(days):
    """First and last day of every run of consecutive days."""
    return [(day, next(d for d in iter_days(day) if d + timedelta(days=1) not in days)) for day in sorted(days) if day - timedelta(days=1) not in days]


def iter_days(day):
    while True:
        yield day
        day += timedelta(days=1)


def test_adset_streaks(spark, data_dir):
    days = defaultdict(set)
    for _, name, row in named_rows(data_dir, "adset"):
        if row["ad_date"]:
            days[name].add(row["ad_date"])
    expected = [(name, a, b, (b - a).days + 1) for name, found in days.items() for a, b in streaks(found)]
    assert Counter(map(tuple, runs.adset_activity_streaks(spark, data_dir).collect())) == Counter(expected)
    longest = sorted(((name, max(n for other, *_, n in expected if other == name)) for name in days), key=lambda x: (-x[1], last_if_none(x[0])))
    assert [tuple(row) for row in runs.longest_adset_streaks(spark, data_dir).collect()] == longest[:5]


def test_campaign_streaks(spark, data_dir):
    days = defaultdict(set)
    for platform, table, name in (("Facebook", "fb_ads_daily", "campaign_id"), ("Google", "google_ads_daily", "campaign_name")):
        for row in table_rows(data_dir, table):
            if row["ad_date"]:
                days[platform, row[name]].add(row["ad_date"])
    expected = []
    for key, found in days.items():
        each = streaks(found)
        expected.append((*key, len(found), len(each), max((b - a).days + 1 for a, b in each), min(found), max(found)))
    assert Counter(map(tuple, runs.campaign_activity_streaks(spark, data_dir).collect())) == Counter(expected)


def rounded(n, per):
    """``n / per`` to two places, halves away from zero; None for a zero ``per``."""
    return None if per == 0 else Decimal((200 * abs(n) + per) // (2 * per)) / 100 * (-1 if n < 0 else 1)


def percent(n, per):
    value = rounded(100 * n, per)
    return None if value is None else f"{value:.2f}%".replace("-0.00", "0.00")


def campaign_tag(parameters):
    for tag in (parameters or "").split("utm_campaign=")[1:]:
        tag = tag.replace("#", "&").replace("$", "&").split("&")[0]
        if tag:
            tag = python_decode(tag) if len(tag) > 14 else tag
            return None if tag is None or tag == "nan" else tag.lower()
    return None


def test_daily_utm_kpis(spark, data_dir):
    totals = defaultdict(lambda: [0] * 5)
    for row in table_rows(data_dir, "fb_ads_daily") + table_rows(data_dir, "google_ads_daily"):
        if row["ad_date"]:
            sums = totals[row["ad_date"], campaign_tag(row["url_parameters"])]
            for i, measure in enumerate(("spend", "impressions", "clicks", "leads", "value")):
                sums[i] += row[measure] or 0
    expected = {
        (*key, *sums, rounded(sums[0], sums[2]), rounded(1000 * sums[0], sums[1]), percent(sums[2], sums[1]), percent(sums[4] - sums[0], sums[0]))
        for key, sums in totals.items()
    }
    found = runs.daily_utm_kpis(spark, data_dir).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 1000


def test_preview_rows_are_flattened_events(spark, data_dir):
    known = Counter(
        (
            utc(row["event_timestamp"]).replace(tzinfo=UTC).timestamp(), row["user_pseudo_id"], event_param(row, "ga_session_id"), row["event_name"], row["geo"]["country"],
            (row["device"] or {}).get("category"), row["traffic_source"]["source"], row["traffic_source"]["medium"], event_param(row, "campaign"),
        )
        for row in table_rows(data_dir, "web_events")
        if "20210101" <= row["table_suffix"] <= "20211231" and row["event_name"] in STEPS
    )
    found = Counter((row.date.timestamp(), *row[1:]) for row in runs.event_extract(spark, data_dir).collect())
    assert found.total() == 5 and found <= known


@pytest.mark.parametrize("report", [runs.unified_ad_facts, runs.quarantine_undated_ad_rows])
def test_written_ad_rows_add_up(spark, data_dir, report):
    rows = [row for table in ("fb_ads_daily", "google_ads_daily") for row in table_rows(data_dir, table)]
    if report is runs.quarantine_undated_ad_rows:
        rows = [row for row in rows if row["ad_date"] is None]
    measures = ("url_parameters", "spend", "impressions", "reach", "clicks", "leads", "value")
    assert Counter(map(tuple, report(spark, data_dir).select(*measures).collect())) == Counter(tuple(row[m] for m in measures) for row in rows)
