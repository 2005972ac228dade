"""Visitor and campaign forecasts equal brute force over whole tables."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlens import runs
from campaignlens.plans import campaign_money, visitor_jobs, visitor_reports
from campaignlens.sources.tables import load_ads, load_events
from campaignlens.sources.versions import Store
from tests.brute import event_param, table_rows, utc

STEPS = ["session_start", "view_item", "add_to_cart", "begin_checkout", "add_shipping_info", "add_payment_info", "purchase"]


def test_rolling_active_visitors(spark, data_dir):
    active = defaultdict(set)
    for row in table_rows(data_dir, "web_events"):
        if row["user_pseudo_id"] is not None:
            active[utc(row["event_timestamp"]).date()].add(row["user_pseudo_id"])
    found = {row.event_date: row for row in runs.rolling_active_visitors(spark, data_dir).collect()}
    assert len(found) == (max(active) - min(active)).days + 1
    for day, row in found.items():
        one, week, month = (len(set().union(*(active[day - timedelta(days=i)] for i in range(n)))) for n in (1, 7, 28))
        assert (row.active_1_day, row.active_7_days, row.active_28_days) == (one, week, month)
        assert row.stickiness == (one / month if month else None)


def test_days_without_visitors_are_listed(spark):
    rows = [(day * 86_400_000_000, "a") for day in (0, 40)] + [(5, None)]
    found = visitor_reports.rolling_active_visitors(spark.createDataFrame(rows, "event_timestamp long, user_pseudo_id string")).orderBy("event_date").collect()
    assert [row.active_28_days for row in found] == [1] * 28 + [0] * 12 + [1] and found[30].stickiness is None


def paths_of(rows):
    """Campaigns of every path and whether it ends in a purchase; and purchases without a path."""
    starts, named, bought = {}, {}, {}
    for row in rows:
        user, at = row["user_pseudo_id"], row["event_timestamp"]
        session, campaign, transaction = (event_param(row, key) for key in ("ga_session_id", "campaign", "transaction_id"))
        if user is not None and session is not None:
            starts[user, session] = min(at, starts.get((user, session), at))
            if campaign is not None:
                named[user, session] = min((at, campaign), named.get((user, session), (at, campaign)))
        if row["event_name"] == "purchase" and user is not None and transaction is not None:
            bought[user, transaction] = min(at, bought.get((user, transaction), at))
    steps = defaultdict(list)
    for (user, session), (_, campaign) in named.items():
        steps[user].append((starts[user, session], 0, session, campaign))
    for (user, _), at in bought.items():
        steps[user].append((at, 1, 0, None))
    paths, alone = [], 0
    for found in steps.values():
        path = []
        for _, is_purchase, _, campaign in sorted(found):
            if not is_purchase:
                path.append(campaign)
            elif path:
                paths.append((path, True))
                path = []
            else:
                alone += 1
        if path:
            paths.append((path, False))
    return paths, alone


def test_campaign_removal_credit(spark, data_dir):
    paths, alone = paths_of(table_rows(data_dir, "web_events"))
    steps = Counter(pair for path, bought in paths for pair in zip(["start", *path], [*path, bought], strict=True))
    names = ["start", *sorted({campaign for path, _ in paths for campaign in path})]
    place = {name: i for i, name in enumerate(names)}
    moves, buys = np.zeros((len(names), len(names))), np.zeros(len(names))
    for (a, b), n in steps.items():
        if b is True:
            buys[place[a]] += n
        elif b is not False:
            moves[place[a], place[b]] += n
    total = moves.sum(axis=1) + buys + np.array([steps[name, False] for name in names])
    moves, buys = moves / total[:, None], buys / total

    def chance(without=None):
        usable = moves.copy()
        if without is not None:
            usable[:, without] = 0
        return np.linalg.solve(np.eye(len(names)) - usable, buys)[0]

    effects = {name: 1 - chance(i) / chance() for name, i in place.items() if i}
    found = {row.campaign: row for row in runs.campaign_removal_credit(spark, data_dir).collect()}
    assert found.keys() - {None} == effects.keys()
    sales, together = sum(bought for _, bought in paths), sum(effects.values())
    for name, effect in effects.items():
        row = found[name]
        assert row.touches == sum(path.count(name) for path, _ in paths)
        assert row.removal_effect == pytest.approx(effect, abs=1e-9)
        assert row.credited_purchases == pytest.approx(sales * effect / together, abs=1e-7)
    assert (found[None].credited_purchases if alone else 0) == alone


def test_credit_is_the_same_without_a_table_of_all_campaigns(spark, data_dir):
    events = load_events(spark, data_dir)
    whole, parts = ({row.campaign: row for row in visitor_reports.campaign_removal_credit(events, n).collect()} for n in (1000, 7))
    assert whole.keys() == parts.keys() and len(whole) > 8
    for name, row in whole.items():
        assert parts[name][:2] == row[:2]
        assert name is None or parts[name][2:] == pytest.approx(row[2:], abs=1e-11)


def test_credit_without_purchases_is_zero(spark, data_dir):
    events = load_events(spark, data_dir).where("event_name <> 'purchase'")
    assert visitor_reports.campaign_removal_credit(events).where("removal_effect <> 0 OR credited_purchases <> 0").count() == 0
    assert visitor_reports.campaign_removal_credit(events.limit(0)).count() == 0


def test_frequent_event_sequences(spark, data_dir):
    sessions = defaultdict(set)
    for row in table_rows(data_dir, "web_events"):
        key = row["user_pseudo_id"], event_param(row, "ga_session_id")
        if None not in key and row["event_name"] in STEPS:
            sessions[key].add((row["event_timestamp"], row["event_name"]))
    paths = Counter(tuple(name for _, name in sorted(steps)) for steps in sessions.values())

    def sessions_with(sequence):
        total = 0
        for path, n in paths.items():
            left = iter(path)
            total += n * all(name in left for name in sequence)
        return total

    expected, grow = {}, [()]
    while grow:
        longer = [(*sequence, name) for sequence in grow for name in STEPS]
        grow = [sequence for sequence in longer if 100 * sessions_with(sequence) >= len(sessions)]
        for sequence in grow:
            n, after = sessions_with(sequence), sessions_with((*sequence, "purchase"))
            expected[" > ".join(sequence)] = (len(sequence), n, after, after / n)
    found = runs.frequent_event_sequences(spark, data_dir).collect()
    assert {row.sequence: tuple(row)[1:] for row in found} == expected and len(found) == len(expected)


def daily_spend(data_dir):
    days = defaultdict(Counter)
    for platform, table, name in (("Facebook", "fb_ads_daily", "campaign_id"), ("Google", "google_ads_daily", "campaign_name")):
        for row in table_rows(data_dir, table):
            if row["ad_date"]:
                days[platform, row[name]][row["ad_date"]] += row["spend"] or 0
    return days


def test_campaign_spend_forecast(spark, data_dir):
    days = daily_spend(data_dir)
    last = max(map(max, days.values()))
    found = runs.campaign_spend_forecast(spark, data_dir).collect()
    assert {tuple(row)[:2] for row in found} == days.keys() and len(found) == len(days)
    for row in found:
        spend = days[row.platform, row.campaign]
        series = [spend[min(spend) + timedelta(days=i)] for i in range((last - min(spend)).days + 1)]
        fits = []
        for alpha in (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9):
            level, squares = float(series[0]), 0.0
            for value in series[1:]:
                squares += (value - level) ** 2
                level += alpha * (value - level)
            fits.append((squares, alpha, level))
        squares, alpha, level = min(fits)
        assert (row.days, row.alpha) == (len(series), alpha)
        assert row.daily_forecast == pytest.approx(level, abs=1e-6)
        assert row.rmse == (pytest.approx(math.sqrt(squares / (len(series) - 1)), abs=1e-6) if len(series) > 1 else None)


def test_campaign_marginal_return(spark, data_dir):
    weeks = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for platform, table, name in (("Facebook", "fb_ads_daily", "campaign_id"), ("Google", "google_ads_daily", "campaign_name")):
        for row in table_rows(data_dir, table):
            if row["ad_date"]:
                week = weeks[platform, row[name]][row["ad_date"] - timedelta(days=row["ad_date"].weekday())]
                week[0] += row["spend"] or 0
                week[1] += row["value"] or 0
    found = runs.campaign_marginal_return(spark, data_dir).collect()
    assert len(found) == len(weeks)
    for row in found:
        spend, value = np.array(list(weeks[row.platform, row.campaign].values()), float).T
        assert row.weeks == len(spend)
        assert row.average_return == (pytest.approx(value.sum() / spend.sum(), abs=1e-6) if spend.sum() else None)
        if len(spend) < 3 or np.ptp(spend) == 0:
            assert row.marginal_return is None and row.correlation is None
        else:
            assert row.marginal_return == pytest.approx(np.polyfit(spend, value, 1)[0], abs=1e-5)
            assert row.correlation == (pytest.approx(np.corrcoef(spend, value)[0, 1], abs=1e-5) if np.ptp(value) else None)


def test_marginal_return_of_equal_weekly_values(spark, data_dir):
    ads = load_ads(spark, data_dir)
    days = [(date(2021, 3, 1) + timedelta(days=7 * i), "7", spend, 40) for i, spend in enumerate((10, 20, 30))]
    rows = spark.createDataFrame(days, "ad_date date, campaign_id string, spend long, value long")
    fb = ads.fb.limit(0).unionByName(rows, allowMissingColumns=True)
    found = campaign_money.campaign_marginal_return(replace(ads, fb=fb, google=ads.google.limit(0))).collect()
    assert [tuple(row) for row in found] == [("Facebook", "7", 3, 2.0, 0.0, None)]


def test_purchase_propensity(spark, data_dir):
    events = load_events(spark, data_dir)
    found = {row.user_pseudo_id: row for row in visitor_reports.purchase_propensity(events).collect()}
    visitors, buyers = set(), set()
    for row in table_rows(data_dir, "web_events"):
        day, user = utc(row["event_timestamp"]).date(), row["user_pseudo_id"]
        if user is not None and date(2021, 7, 3) <= day < date(2021, 10, 1):
            visitors.add(user)
        if row["event_name"] == "purchase" and date(2021, 10, 1) <= day < date(2021, 12, 30):
            buyers.add(user)
    assert found.keys() == visitors and {user for user, row in found.items() if row.bought} == buyers & visitors
    known = events.where(F.col("event_timestamp") < 1_633_046_400_000_000)
    assert {row.user_pseudo_id: row.probability for row in visitor_reports.purchase_propensity(known).collect()} == {u: r.probability for u, r in found.items()}
    assert all(0 <= row.probability <= 1 for row in found.values()) and len({row.probability for row in found.values()}) > 2
    assert visitor_reports.purchase_propensity(events.where("event_name <> 'purchase'")).select("probability").distinct().count() == 1


def test_automated_visitors(spark, data_dir):
    found = runs.automated_visitors(spark, data_dir).collect()
    busiest = Counter(row["user_pseudo_id"] for row in table_rows(data_dir, "web_events") if row["user_pseudo_id"]).most_common(1)
    assert [(row.user_pseudo_id, row.events) for row in found] == busiest


def exact_visitors(rows):
    found = defaultdict(set)
    for row in rows:
        day = utc(row["event_timestamp"]).date()
        for period, start in (("day", day), ("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            if row["user_pseudo_id"] is not None:
                found[period, start, row["traffic_source"]["name"]].add(row["user_pseudo_id"])
    return {key: len(users) for key, users in found.items()}


def test_unique_visitors_from_daily_summaries(spark, data_dir):
    events = load_events(spark, data_dir)
    store = Store(spark, tempfile.mkdtemp(prefix="visitors-"))
    late = F.col("table_suffix").between("20201201", "20201215")
    visitor_jobs.update_daily_visitors(store, events.where(~late))
    before = store.current()
    visitor_jobs.update_daily_visitors(store, events.where(late))
    changed = set(before.tables["daily_visitors"]) - set(store.current().tables["daily_visitors"])
    assert {folder[-10:] for folder in changed} <= {f"2020-12-{day:02d}" for day in range(1, 18)} | {"2020-11-28", "2020-11-29", "2020-11-30"}
    visitor_jobs.update_daily_visitors(store, events.where(late))  # delivered twice
    exact = exact_visitors(table_rows(data_dir, "web_events"))
    found = {tuple(row)[:3]: row.visitors for row in visitor_jobs.unique_visitors_by_period(store).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= (2 if n <= 40 else 0.05 * n) for key, n in exact.items())


def test_expired_visitors_leave_no_rows(spark, data_dir):
    tables = {name: table_rows(data_dir, name) for name in ("web_events", "web_event_items")}
    last, latest = {}, max(row["event_timestamp"] for rows in tables.values() for row in rows)
    for row in (row for rows in tables.values() for row in rows):
        last[row["user_pseudo_id"]] = max(row["event_timestamp"], last.get(row["user_pseudo_id"], 0))
    gone = {user for user, at in last.items() if user is not None and latest - at > 60 * 86_400_000_000}
    expected = {}
    for name, rows in tables.items():
        for row in rows:
            shard = expected.setdefault((name, row["table_suffix"]), [0, 0, set()])
            shard[0] += 1
            if row["user_pseudo_id"] in gone:
                shard[1] += 1
                shard[2].add(row["user_pseudo_id"])
    store = Store(spark, tempfile.mkdtemp(prefix="expiry-"))
    stored = {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in tables}
    first = visitor_jobs.store_by_shard(store, stored)
    found = visitor_jobs.expire_visitor_data(store, stored).collect()
    assert {tuple(row)[:2]: tuple(row)[2:] for row in found} == {key: (n, d, n - d, len(users)) for key, (n, d, users) in expected.items()}
    everything = spark.read.option("recursiveFileLookup", "true")
    for name in tables:
        files = everything.schema(stored[name].schema).parquet(f"{store.base}/{name}")  # all files, listed or not
        assert files.where(F.col("user_pseudo_id").isin(list(gone))).count() == 0
        kept = store.read(name, stored[name].schema)
        assert kept.exceptAll(stored[name]).count() == 0
        for folder in first.tables[name]:  # shards without expired visitors are the same files
            assert (folder in store.current().tables[name]) == (not expected[name, folder[-8:]][1])
    again = visitor_jobs.expire_visitor_data(store, stored)
    assert again.agg(F.sum("rows_deleted")).first()[0] == 0


def test_few_rows_need_the_list_of_expired_visitors(spark):
    visitors = spark.range(20_000).selectExpr("CAST(id AS STRING) AS user_pseudo_id", "id % 4 > 0 AS gone")
    rows = visitors.union(spark.sql("SELECT CAST(NULL AS STRING), false"))
    for places, most in ((1, 20_000), (8192, 1000)):
        stay, unclear = visitor_jobs.split_by_flags(rows, visitors, places)
        assert stay.where("gone").count() == 0 and stay.where("user_pseudo_id IS NULL").count() == 1
        assert stay.union(unclear).where("NOT gone").count() == 5001
        assert unclear.count() <= most
