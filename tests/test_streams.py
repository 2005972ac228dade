"""Fact streams keep no state and still equal the batch reports."""

from __future__ import annotations

import os
import tempfile

from campaignlens.plans import web_reports
from campaignlens.sources.tables import load_events
from campaignlens.streaming import events as event_streams
from campaignlens.streaming import stores
from tests.compare import rows_of_spark
from tests.conftest import data_root

SITE_PREFIX = "https://store.example.com/"


def _sorted_rows(df):
    return sorted(rows_of_spark(df), key=repr)


def _source(spark, scratch_dir):
    events = load_events(spark, os.path.join(data_root(), "odd"))
    src = tempfile.mkdtemp(prefix="events-", dir=scratch_dir)
    # Each event file delivered twice, as a late re-delivery would.
    events.unionAll(events).write.mode("append").parquet(f"{src}/files")
    return events, f"{src}/files", src


def test_funnel_stream_keeps_no_state_and_equals_batch(spark, scratch_dir):
    events, files, root = _source(spark, scratch_dir)
    query = event_streams.start_funnel_stream(spark, files, f"{root}/facts", f"{root}/checkpoint")
    assert query.recentProgress and all(not p["stateOperators"] for p in query.recentProgress)
    streamed = event_streams.funnel_from_facts(event_streams.read_funnel_facts(spark, f"{root}/facts"))
    assert _sorted_rows(streamed) == _sorted_rows(web_reports.campaign_funnel(events))


def test_landing_stream_keeps_no_state_and_equals_batch(spark, scratch_dir):
    events, files, root = _source(spark, scratch_dir)
    query = event_streams.start_landing_stream(spark, files, f"{root}/facts", f"{root}/checkpoint", SITE_PREFIX)
    assert query.recentProgress and all(not p["stateOperators"] for p in query.recentProgress)
    streamed = event_streams.landing_conversion_from_facts(event_streams.read_landing_facts(spark, f"{root}/facts"))
    want = web_reports.landing_page_conversion_aligned(events, SITE_PREFIX)
    assert _sorted_rows(streamed) == _sorted_rows(want)


def test_digests_separate_every_distinct_event(spark):
    events = load_events(spark, os.path.join(data_root(), "odd"))
    keyed = events.withColumn("_digest", stores.event_digest())
    assert keyed.select("_digest").distinct().count() == events.distinct().count()


def test_dedup_stream_equals_distinct_events(spark, scratch_dir):
    events, files, root = _source(spark, scratch_dir)
    event_streams.start_event_dedup_stream(spark, files, f"{root}/deduped", f"{root}/checkpoint")
    streamed = event_streams.read_deduped(spark, f"{root}/deduped")
    assert streamed.count() == events.distinct().count()
    assert streamed.exceptAll(events.distinct()).count() == 0
