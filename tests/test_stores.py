"""Stored tables change in one step, whatever stops or comes in between."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campaignlens.operators.ads import platform_rows
from campaignlens.plans import jobs
from campaignlens.sources.schemas import WEB_EVENTS
from campaignlens.sources.tables import load_ads, load_events
from campaignlens.sources.versions import Store, Version
from campaignlens.streaming import events as event_streams
from campaignlens.streaming import stores
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.fixture
def store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="store-"))


def numbers(store):
    return sorted(row[0] for row in store.read("numbers", "id long").collect())


def add(store, *values):
    rows = store.spark.createDataFrame([(v,) for v in values], "id long")
    return store.update(lambda version: version.with_folders("numbers", store.write(rows, "numbers")))


def test_second_writer_starts_from_the_first_ones_result(store):
    add(store, 1)
    other, tries = Store(store.spark, store.base), []

    def change(version):
        tries.append(version.number)
        if len(tries) == 1:
            add(other, 2)
        return version.with_folders("numbers", store.write(store.spark.range(3, 4), "numbers"))

    store.update(change)
    assert tries == [1, 2] and numbers(store) == [1, 2, 3]


def test_unpublished_rows_are_not_read(store):
    assert numbers(store) == [] and store.current().number == 0
    add(store, 1)
    store.write(store.spark.range(9), "numbers")  # stopped before publishing
    assert numbers(store) == [1]


def test_only_own_unlisted_folders_are_removed(store):
    first = add(store, 1).tables["numbers"]
    add(store, 2)
    other = Store(store.spark, store.base)
    old = add(other, 5).tables["numbers"][-1:]
    store.update(lambda version: version.with_folders("numbers", [], [*first, *old]))
    assert store.remove([*first, *old, *store.current().tables["numbers"]]) == [*old, *store.current().tables["numbers"]]
    assert numbers(store) == [2] and not os.path.exists(f"{store.base}/{first[0]}") and os.path.exists(f"{store.base}/{old[0]}")


def test_merges_at_once_both_count(spark, monkeypatch):
    rows = platform_rows(load_ads(spark, os.path.join(data_root(), "odd")))
    base, publish = tempfile.mkdtemp(prefix="merge-"), Store.publish
    half = F.pmod(F.xxhash64("spend", "ad_date"), F.lit(2)) == 0

    def interrupted(store, version):
        monkeypatch.setattr(Store, "publish", publish)
        jobs.merge_batch(spark, base, rows.where(~half), "second")
        return publish(store, version)

    monkeypatch.setattr(Store, "publish", interrupted)
    jobs.merge_batch(spark, base, rows.where(half), "first")
    jobs.merge_batch(spark, base, rows.where(half), "first")  # replayed
    merged, whole = jobs.read_merged_totals(spark, base), jobs.batch_totals(rows).select(*jobs.MERGE_COLUMNS)
    assert sorted(rows_of_spark(merged), key=repr) == sorted(rows_of_spark(whole), key=repr)


def test_merge_touches_only_months_of_the_batch(spark):
    rows = platform_rows(load_ads(spark, os.path.join(data_root(), "odd")))
    base = tempfile.mkdtemp(prefix="merge-")
    before = jobs.merge_batch(spark, base, rows, "all").tables["totals"]
    after = jobs.merge_batch(spark, base, rows.where("ad_date BETWEEN '2021-03-05' AND '2021-03-20'"), "march").tables["totals"]
    assert [folder[-7:] for folder in set(before) - set(after)] == ["2021-03"]


def session_rows(df):
    return sorted(map(tuple, stores.newest_sessions(df).drop("version").collect()))


def test_compaction_keeps_all_events_and_newest_sessions(spark, monkeypatch):
    events = load_events(spark, os.path.join(data_root(), "odd"))
    root = tempfile.mkdtemp(prefix="compaction-")
    store, whole = Store(spark, f"{root}/store"), Store(spark, f"{root}/whole")
    for half in (0, 1):
        events.where(F.pmod(F.xxhash64("event_timestamp", "event_name"), F.lit(2)) == half).write.mode("append").parquet(f"{root}/files")
        event_streams.start_event_and_session_stream(spark, f"{root}/files", store.base, f"{root}/checkpoint")
    before = store.current()
    read = store.read(stores.EVENTS, events.schema)  # by a reader who began before

    def stop(self, version):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError, match="stopped"):
        stopped.setattr(Store, "publish", stop)
        stores.compact_stream_stores(store)
    assert store.current() == before

    report = stores.compact_stream_stores(store).collect()
    assert read.count() == events.count()
    counts = {row.table_suffix: row.row_count for row in report if row.store == "events"}
    assert counts == dict(map(tuple, events.groupBy("table_suffix").count().collect()))
    assert all(row.files_after <= row.files_before for row in report) and sum(row.files_before - row.files_after for row in report) > 100
    kept = store.read(stores.EVENTS, events.schema)
    assert kept.exceptAll(events).count() == events.exceptAll(kept).count() == 0
    whole.update(lambda version: stores.append_sessions(whole, version, events, 0))
    log = store.read(stores.SESSIONS, stores.SESSION_LOG)
    assert session_rows(log) == session_rows(whole.read(stores.SESSIONS, stores.SESSION_LOG))
    assert [row.row_count for row in report if row.store == "sessions"] == [log.count()] == [log.select(*stores.SESSION_KEYS).distinct().count()]

    events.limit(10).write.mode("append").parquet(f"{root}/files")  # the stream goes on
    event_streams.start_event_and_session_stream(spark, f"{root}/files", store.base, f"{root}/checkpoint")
    assert store.read(stores.EVENTS, events.schema).count() == events.count() + 10


def test_new_events_are_found_and_written_with_one_shuffle(store, monkeypatch):
    rows = [(time, user, "scroll", [], None, None, None, "20210101") for time in (1, 2, 2) for user in ("a", None)]
    events = store.spark.createDataFrame(rows, WEB_EVENTS)
    version = stores.append_distinct_events(store, Version(), events, 0)
    written = []
    monkeypatch.setattr(store, "write", lambda df, *_, clustered=False: written.append((df, clustered)) or [])
    stores.append_distinct_events(store, version, events, 1)
    (new, clustered), = written
    assert clustered and new._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert new.count() == 0 and store.read(stores.EVENTS, WEB_EVENTS, version).count() == 4


def test_stored_events_of_a_visitor_lie_together(store):
    rows = [(time, "ab"[time % 2], "scroll", [], None, None, None, "20210101") for time in range(6)]
    version = stores.append_events(store, Version(), store.spark.createDataFrame(rows, WEB_EVENTS), 0)
    found = [(row.user_pseudo_id, row.event_timestamp) for row in store.read(stores.EVENTS, WEB_EVENTS, version).collect()]
    assert found == [("a", 0), ("a", 2), ("a", 4), ("b", 1), ("b", 3), ("b", 5)]
