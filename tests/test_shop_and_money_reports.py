"""Product, customer and campaign money reports equal independent statements or a brute force."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campaignlens import runs
from campaignlens.plans import shop_reports_sql as sql
from tests.brute import python_decode
from tests.compare import assert_same, duck

REPORTS = [
    "abandoned_cart_audience", "acquisition_customer_value", "campaign_revenue_attribution", "page_transitions", "product_funnel",
    "products_bought_together", "visitor_retention", "campaign_billing_amounts", "campaign_spend_anomalies",
]
#: Places kept of floating-point sums, which depend on the order of addition.
PLACES = {"campaign_revenue_attribution": 3, "campaign_spend_anomalies": 4}


@pytest.mark.parametrize("name", REPORTS)
def test_matches_duckdb(spark, data_dir, name):
    df = getattr(runs, name)(spark, data_dir)
    if name in PLACES:
        df = df.select(*(F.round(c, PLACES[name]).alias(c) if t == "double" else c for c, t in df.dtypes))
    assert_same(df, duck(data_dir), getattr(sql, name.upper()))


def label(tag: str | None) -> str | None:
    decoded = None if tag is None else python_decode(tag)
    return None if decoded is None else decoded.strip(" \t\n\x0b\f\r").lower()


def test_campaign_web_return_matches_brute_force(spark, data_dir):
    def rows(table):
        return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()

    want = defaultdict(lambda: [0] * 6)
    for row in rows("fb_ads_daily") + rows("google_ads_daily"):
        tags = (row["url_parameters"] or "").split("utm_campaign=")[1:]
        runs_of_text = [t for t in (tag.replace("#", "&").replace("$", "&").split("&")[0] for tag in tags) if t]
        campaign = label(runs_of_text[0]) if runs_of_text else None
        if row["ad_date"] and campaign not in (None, "nan"):
            for i, c in enumerate(("spend", "clicks", "value")):
                want[row["ad_date"].replace(day=1), campaign][i] += row[c] or 0
    starts, named, lines = {}, {}, defaultdict(set)
    for row in rows("web_events"):
        params = {p["key"]: p["value"] for p in row["event_params"]}
        key, at = (row["user_pseudo_id"], params.get("ga_session_id", {}).get("int_value")), row["event_timestamp"]
        if None not in key:
            starts[key] = min(at, starts.get(key, at))
            if (campaign := params.get("campaign", {}).get("string_value")) is not None:
                named[key] = min((at, campaign), named.get(key, (at, campaign)))
    for row in rows("web_event_items"):
        if row["event_name"] == "purchase" and row["transaction_id"] is not None:
            bought = lines[row["user_pseudo_id"], row["ga_session_id"], row["transaction_id"]]
            bought.update((i["item_id"], i["price"], i["quantity"]) for i in row["items"])
    by_session = defaultdict(list)
    for (user, session, _), bought in lines.items():
        by_session[user, session].append(sum((price or 0) * (quantity or 0) for _, price, quantity in bought))
    for key, (_, tag) in named.items():
        if (campaign := label(tag)) not in (None, "nan"):
            month = datetime.fromtimestamp(starts[key] / 1e6, UTC).date().replace(day=1)
            for i, n in enumerate((1, len(by_session[key]), sum(by_session[key])), 3):
                want[month, campaign][i] += n
    got = Counter(tuple(row)[:8] for row in runs.campaign_web_return(spark, data_dir).collect())
    assert got == Counter((*key, *sums) for key, sums in want.items())
