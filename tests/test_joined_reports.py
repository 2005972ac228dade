"""Cross-channel and landing-page reports against brute force in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campaignlens import runs
from campaignlens.functions.utm import decode_tag
from campaignlens.plans import jobs
from campaignlens.sources import committed
from tests.brute import python_decode

SITE = "https://store.example.com/"


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def names(rows, key, value):
    found = defaultdict(list)
    for row in rows:
        found[row[key]].append(row[value])
    return found


def named_rows(data_dir, own_names=False):
    """Every ad row once for each way to name it: (platform, campaign, ad set, row)."""
    campaigns, adsets = table(data_dir, "fb_campaign_dim"), table(data_dir, "fb_adset_dim")
    by_id = names(campaigns, "campaign_id", "campaign_name"), names(adsets, "adset_id", "adset_name")
    by_name = names(campaigns, "campaign_name", "campaign_name"), names(adsets, "adset_name", "adset_name")
    for row in table(data_dir, "fb_ads_daily"):
        for campaign in by_id[0].get(row["campaign_id"], [None]):
            for adset in by_id[1].get(row["adset_id"], [None]):
                yield "Facebook ads", campaign, adset, row
    for row in table(data_dir, "google_ads_daily"):
        if own_names:
            yield "Google ads", row["campaign_name"], row["adset_name"], row
            continue
        for campaign in by_name[0].get(row["campaign_name"], [None]):
            for adset in by_name[1].get(row["adset_name"], [None]):
                yield "Google ads", campaign, adset, row


def add_up(groups, key, row, measures):
    for i, measure in enumerate(measures):
        if row[measure] is not None:
            groups[key][i] = (groups[key][i] or 0) + row[measure]


def ratio(n, d, times=1):
    if n is None or not d:
        return None
    return (Decimal(n * times) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("own_names", [False, True])
def test_cross_channel_totals(spark, data_dir, own_names):
    groups = defaultdict(lambda: [None] * 4)
    for platform, campaign, adset, row in named_rows(data_dir, own_names):
        if row["spend"] and row["impressions"] and row["clicks"]:
            add_up(groups, (row["ad_date"], platform, campaign, adset), row, ("spend", "impressions", "clicks", "value"))
    report = runs.cross_channel_daily_kpis_own_names if own_names else runs.cross_channel_daily_kpis
    got = {tuple(r[:4]): r for r in report(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for key, (spend, impressions, clicks, value) in groups.items():
        row = got[key]
        assert list(row[4:8]) == [spend, impressions, clicks, value]
        assert (row.cpc, row.cpm) == (ratio(spend, clicks), ratio(spend, impressions, 1000))


@pytest.mark.parametrize("numeric", [False, True])
def test_best_adset(spark, data_dir, numeric):
    groups = defaultdict(lambda: [None] * 2)
    for _, campaign, adset, row in named_rows(data_dir):
        add_up(groups, (campaign, adset), row, ("spend", "value"))
    ranked = []
    for (campaign, adset), (spend, value) in groups.items():
        if (spend or 0) > 500_000:
            romi = None if value is None else ratio(value - spend, spend, 100)
            ranked.append((romi is None, romi if numeric else f"{romi}%", campaign, adset, romi))
    best = max(ranked, key=lambda r: r[:2])
    got = (runs.top_adset_by_romi_numeric if numeric else runs.top_adset_by_romi)(spark, data_dir).collect()
    assert [r.romi for r in got] == [None if best[4] is None else f"{best[4]}%"]
    assert got[0].adset_name in {r[3] for r in ranked if r[:2] == best[:2]}


def landing_pages(data_dir, purchases, by_campaign=False):
    """(page, sessions, buyers) from the raw events."""
    pages, bought = defaultdict(set), set()
    for event in table(data_dir, "web_events"):
        params = {p["key"]: p["value"] for p in event["event_params"]}
        session = (params.get("ga_session_id") or {}).get("int_value")
        user = event["user_pseudo_id"]
        key = None if user is None or session is None else f"{user}{session}"
        if event["event_name"] == "session_start" and "20210101" <= event["table_suffix"] <= "20211231":
            page = (params.get("page_location") or {}).get("string_value")
            page = page if page is None else page.replace(SITE, "")
            campaign = (params.get("campaign") or {}).get("string_value")
            pages[(page, campaign) if by_campaign else (page,)].add(key)
        if event["event_name"] == "purchase" and purchases[0] <= event["table_suffix"] <= purchases[1]:
            bought.add(key)
    return Counter((*page, len(keys - {None}), len((keys & bought) - {None})) for page, keys in pages.items())


@pytest.mark.parametrize(
    ("report", "purchases", "by_campaign"),
    [
        ("landing_page_conversion", ("2020101", "20201231"), False),
        ("landing_page_conversion_aligned", ("20210101", "20211231"), False),
        ("session_landing_campaign_kpis", ("20210101", "20211231"), True),
    ],
)
def test_landing_pages(spark, data_dir, report, purchases, by_campaign):
    rows = getattr(runs, report)(spark, data_dir).collect()
    assert Counter(tuple(r)[:-1] for r in rows) == landing_pages(data_dir, purchases, by_campaign)
    for row in rows:
        share = row.purchase_count / row.session_count * 100 if row.session_count else None
        assert (row.conversion_rate is None) == (share is None)
        assert share is None or abs(float(row.conversion_rate.rstrip("%")) - share) <= 0.00501


def test_malformed_escapes_decode_to_null(spark):
    tags = ["sale 50%+discount", "x%-0", "%zz", "end%", "%4", "a%20b+c", "%E2%82", "plain", "%%41"]
    got = spark.createDataFrame([(t,) for t in tags], "tag string").select(decode_tag(F.col("tag")))
    assert [r[0] for r in got.collect()] == [python_decode(t) for t in tags]


def test_refresh_resumes_after_a_stop(spark, data_dir, scratch_dir):
    base = committed.new_attempt(scratch_dir)
    built = []

    def report(name, fail=False):
        def build(session, _):
            if fail:
                raise RuntimeError("stopped")
            built.append(name)
            return session.range(3)

        return build

    with pytest.raises(RuntimeError, match="stopped"):
        jobs.refresh_reports(spark, data_dir, base, {"first": report("first"), "second": report("second", fail=True)})
    spark.range(9).write.parquet(f"{committed.new_attempt(base + '/second')}/data")  # half written: never committed
    manifest = jobs.refresh_reports(spark, data_dir, base, {"first": report("first"), "second": report("second")})
    assert sorted(map(tuple, manifest.collect())) == [("first", 3), ("second", 3)]
    assert built == ["first", "second"]
