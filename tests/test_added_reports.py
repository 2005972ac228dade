"""Reports without a SQL restatement, checked against brute force in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from campaignlens import runs
from campaignlens.plans import quality
from campaignlens.sources import schemas
from campaignlens.sources.tables import AdTables
from tests.brute import python_decode


def identity_key(name: str) -> str | None:
    decoded = python_decode(name)
    key = (name if decoded is None else decoded).strip(" \t\n\x0b\f\r").lower()
    return key or None


def name_variants(fb, google, campaigns):
    """Brute force: (key, variants, platform, name, rows, spend) for keys spelled two or more ways."""
    names_by_id = defaultdict(list)
    for c in campaigns:
        names_by_id[c["campaign_id"]].append(c["campaign_name"])
    rows = defaultdict(int)
    spend = {}

    def add(platform, name, s):
        if name is None:
            return
        rows[(platform, name)] += 1
        if s is not None:
            spend[(platform, name)] = spend.get((platform, name), 0) + s

    for r in fb:
        for name in names_by_id.get(r["campaign_id"], [None]):
            add("Facebook", name, r["spend"])
    for r in google:
        add("Google", r["campaign_name"], r["spend"])
    spellings = defaultdict(set)
    for platform, name in rows:
        key = identity_key(name)
        if key is not None:
            spellings[key].add(name)
    out = []
    for (platform, name), n in rows.items():
        key = identity_key(name)
        if key is not None and len(spellings[key]) > 1:
            out.append((key, len(spellings[key]), platform, name, n, spend.get((platform, name))))
    return out


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def test_name_variants_match_brute_force_on_whole_tables(spark, data_dir):
    got = [tuple(r) for r in runs.campaign_name_variants(spark, data_dir).collect()]
    want = name_variants(
        _table(data_dir, "fb_ads_daily"), _table(data_dir, "google_ads_daily"), _table(data_dir, "fb_campaign_dim")
    )
    assert Counter(got) == Counter(want)


def test_name_variants_on_hand_built_rows(spark):
    day = dt.date(2021, 3, 1)
    # Made-up campaign names: one campaign spelled four ways across platforms,
    # a malformed escape, a name only spaces, and an id listed twice.
    campaigns = [("c1", "Spring Sale"), ("c2", "spring%20sale"), ("c3", "x%zz"), ("c4", "   "), ("c5", "Solo"), ("c5", "Solo")]
    fb = [
        (day, "c1", "a1", None, 10, 1, 1, 1, 0, 5),
        (day, "c1", "a1", None, None, 1, 1, 1, 0, 5),
        (day, "c2", "a2", None, 7, 1, 1, 1, 0, 5),
        (day, "c3", "a3", None, 1, 1, 1, 1, 0, 5),
        (day, "c4", "a4", None, 1, 1, 1, 1, 0, 5),
        (day, "c5", "a5", None, 2, 1, 1, 1, 0, 5),
        (day, "c9", "a9", None, 2, 1, 1, 1, 0, 5),
    ]
    google = [
        (day, " SPRING SALE ", "g1", None, 3, 1, 1, 1, 0, 5),
        (day, "Spring Sale", "g2", None, None, 1, 1, 1, 0, 5),
        (day, "X%ZZ", "g3", None, 4, 1, 1, 1, 0, 5),
        (day, "solo", "g4", None, 6, 1, 1, 1, 0, 5),
    ]
    ads = AdTables(
        fb=spark.createDataFrame(fb, schemas.FB_ADS_DAILY),
        google=spark.createDataFrame(google, schemas.GOOGLE_ADS_DAILY),
        campaigns=spark.createDataFrame(campaigns, schemas.FB_CAMPAIGN_DIM),
        adsets=spark.createDataFrame([], schemas.FB_ADSET_DIM),
    )
    got = Counter(tuple(r) for r in quality.campaign_name_variants(ads).collect())
    assert got == Counter(
        [
            ("spring sale", 3, "Facebook", "Spring Sale", 2, 10),
            ("spring sale", 3, "Facebook", "spring%20sale", 1, 7),
            ("spring sale", 3, "Google", " SPRING SALE ", 1, 3),
            ("spring sale", 3, "Google", "Spring Sale", 1, None),
            ("x%zz", 2, "Facebook", "x%zz", 1, 1),
            ("x%zz", 2, "Google", "X%ZZ", 1, 4),
            ("solo", 2, "Facebook", "Solo", 2, 4),
            ("solo", 2, "Google", "solo", 1, 6),
        ]
    )


def test_campaign_identity_links_names_only(spark, data_dir):
    rows = runs.cross_platform_campaign_identity(spark, data_dir).collect()
    systems = defaultdict(set)
    for row in rows:
        assert row.identity_key == (None if row.name is None else identity_key(row.name))
        systems[row.identity_key].add(row.system)
    assert all(row.systems == (1 if row.identity_key is None else len(systems[row.identity_key])) for row in rows)
    counts = Counter(row["campaign_id"] for row in _table(data_dir, "fb_ads_daily"))
    facebook = {row.identifier: row.row_count for row in rows if row.system == "facebook_campaign"}
    assert facebook == dict(counts)
