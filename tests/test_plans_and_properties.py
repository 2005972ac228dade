"""Plan shape checks and whole-table properties of the reports."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from campaignlens import runs
from campaignlens.operators.events import FUNNEL_EVENTS
from campaignlens.plans import jobs, web_reports
from campaignlens.sources.tables import load_ads, load_events
from tests.conftest import data_root

REPORTS = [
    "daily_campaign_kpis", "top_campaign_by_romi", "cross_channel_daily_kpis", "top_adset_by_romi",
    "utm_campaign_lengths", "daily_utm_kpis", "monthly_utm_trends", "daily_spend_stats", "top_romi_days",
    "top_campaign_week", "top_reach_growth", "longest_adset_streaks", "event_extract", "campaign_funnel",
    "landing_page_conversion", "funnel_by_event_campaign", "session_summary", "user_summary",
    "event_quality_profile", "ad_fact_quality_profile", "cross_platform_campaign_identity",
    "campaign_name_variants", "session_landing_campaign_kpis", "daily_sessions_users",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Expand"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_no_cartesian_no_expand(spark, name):
    plan = physical_plan(getattr(runs, name)(spark, _sf(spark)))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_shard_range_is_pushed_into_the_event_scan(spark):
    plan = physical_plan(runs.campaign_funnel(spark, _sf(spark)))
    assert "PushedFilters: [IsNotNull(table_suffix), GreaterThanOrEqual(table_suffix,20210101)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = physical_plan(runs.daily_spend_stats(spark, _sf(spark)))
    assert "ReadSchema: struct<ad_date:date,spend:bigint>" in plan


def test_top_k_does_not_sort_globally(spark):
    plan = physical_plan(runs.top_romi_days(spark, _sf(spark)))
    assert "TakeOrderedAndProject" in plan


def _sf(spark):
    return f"{data_root()}/sf0.01"


def test_monthly_totals_equal_column_sums(spark, data_dir):
    ads = load_ads(spark, data_dir)
    monthly = runs.monthly_platform_kpis(spark, data_dir)
    got = {r.platform: r.s for r in monthly.groupBy("platform").agg(F.sum("ttl_spend").alias("s")).collect()}
    assert got["Facebook"] == ads.fb.agg(F.sum("spend")).first()[0]
    assert got["Google"] == ads.google.agg(F.sum("spend")).first()[0]


def test_funnel_steps_never_exceed_sessions(spark, data_dir):
    counts = runs.monthly_campaign_funnel(spark, data_dir)
    bad = counts.where(
        (F.col("cart_sessions") > F.col("sessions"))
        | (F.col("checkout_sessions") > F.col("sessions"))
        | (F.col("purchase_sessions") > F.col("sessions"))
    )
    assert bad.count() == 0


def test_streak_lengths_sum_to_active_days(spark, data_dir):
    streaks = runs.adset_activity_streaks(spark, data_dir).groupBy("adset_name").agg(F.sum("duration_day").alias("s"))
    days = runs.adset_active_days(spark, data_dir).groupBy("adset_name").agg(F.count("*").alias("d"))
    joined = streaks.join(days, streaks["adset_name"].eqNullSafe(days["adset_name"]), "full")
    assert joined.where(~F.col("s").eqNullSafe(F.col("d"))).count() == 0


def test_reach_changes_sum_to_last_reach(spark, data_dir):
    df = runs.monthly_reach_change(spark, data_dir)
    last = Window.partitionBy("campaign_name").orderBy(F.col("month").desc_nulls_first())
    per = df.groupBy("campaign_name").agg(F.sum("reach_change").alias("s"))
    lasts = df.withColumn("r", F.row_number().over(last)).where("r = 1").select("campaign_name", "reach")
    joined = per.join(lasts, per["campaign_name"].eqNullSafe(lasts["campaign_name"]))
    assert joined.where(F.col("s") != F.col("reach")).count() == 0


def test_repartitioned_input_gives_the_same_report(spark, data_dir):
    events = load_events(spark, data_dir)
    a = web_reports.campaign_funnel(events)
    b = web_reports.campaign_funnel(events.repartition(13, "user_pseudo_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_and_accepted_cover_every_row(spark, data_dir):
    ads = load_ads(spark, data_dir)
    accepted, quarantined = jobs.split_undated_rows(ads)
    assert accepted.count() + quarantined.count() == ads.fb.count() + ads.google.count()


def test_unified_facts_keep_every_row(spark, data_dir):
    ads = load_ads(spark, data_dir)
    unified = runs.unified_ad_facts(spark, data_dir)
    assert unified.count() == ads.fb.count() + ads.google.count()
    again = runs.unified_ad_facts(spark, data_dir)
    assert again.count() == unified.count()


def test_flat_and_deduped_events(spark, data_dir):
    events = load_events(spark, data_dir)
    assert runs.flatten_web_events(spark, data_dir).count() == events.count()
    deduped = runs.dedupe_web_events(spark, data_dir)
    assert deduped.count() == events.distinct().count()
    assert deduped.schema == events.schema


def test_refresh_manifest_counts_each_report(spark, data_dir):
    manifest = {r.report: r.row_count for r in runs.report_refresh_manifest(spark, data_dir).collect()}
    assert len(manifest) == 15
    assert manifest["top_campaign_by_romi"] <= 1
    assert manifest["daily_campaign_kpis"] == runs.daily_campaign_kpis(spark, data_dir).count()


def test_shard_range_prunes_partitions_of_a_sharded_log(spark, scratch_dir):
    events = load_events(spark, _sf(spark))
    folder = f"{scratch_dir}/sharded/web_events.parquet"
    events.write.mode("errorifexists").partitionBy("table_suffix").parquet(folder)
    sharded = load_events(spark, f"{scratch_dir}/sharded")
    report = web_reports.campaign_funnel(sharded)
    plan = physical_plan(report)
    assert "PartitionFilters: [isnotnull(table_suffix" in plan
    flat = web_reports.campaign_funnel(events)
    assert report.exceptAll(flat).count() == 0 and flat.exceptAll(report).count() == 0


def test_approximate_funnel_is_close_to_exact_counts(spark, data_dir):
    keys = ["event_date", "campaign", "source", "medium"]
    rows = web_reports._session_rows(
        load_events(spark, data_dir).where("table_suffix BETWEEN '20210101' AND '20211231'"),
        {name: F.col(f"traffic_source.{field}") for name, field in zip(keys[1:], ["name", "source", "medium"], strict=True)},
    ).where(F.col("event_name").isin(FUNNEL_EVENTS))
    steps = {"cart_sessions": "add_to_cart", "checkout_sessions": "begin_checkout", "purchase_sessions": "purchase"}
    exact = rows.groupBy(*keys).agg(
        F.count_distinct("session_key").alias("sessions"),
        *(F.count_distinct(F.when(F.col("event_name") == e, F.col("session_key"))).alias(n) for n, e in steps.items()),
    )
    want = {tuple(r)[:4]: tuple(r)[4:] for r in exact.collect()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in runs.approx_campaign_funnel(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, counts in want.items():
        for estimate, count in zip(got[key], counts, strict=True):
            assert estimate == count if count == 0 else abs(estimate - count) <= (2 if count <= 40 else 0.05 * count)


def test_distinct_events_are_written_with_one_shuffle(spark, data_dir, monkeypatch):
    written = []
    monkeypatch.setattr(jobs.committed, "write_committed", lambda df, *_, **__: written.append(df))
    jobs.write_deduped_events(load_events(spark, data_dir), "unused")
    assert physical_plan(written[0]).count("Exchange") == 1
