"""Jobs that keep stored visitor data: daily summaries for unique counts, and its expiry."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import events as ev
from campaignlens.sources.committed import staged
from campaignlens.sources.versions import Store, Version
from campaignlens.streaming.stores import by_visitor, values

DAILY = "daily_visitors"
DAILY_SUMMARY = "campaign string, visitors binary, event_date date"
#: Sketches have 2^14 places and at most 16 KB: counts are within 0.8% of the true ones, as a rule.
SKETCH_BITS = 14
SEEN = "last_seen"
#: Most places, of 64 bits for each kind of visitor, that tell most visitors apart without a join: 16 MB.
FLAG_PLACES = 1 << 20


def update_daily_visitors(store: Store, events: DataFrame) -> Version:
    """Add events to the stored summaries of their own days; other days stay untouched.

    A summary tells how many different visitors a campaign had, not who they were.  Visitors delivered again
    change nothing, so shards may come late, twice and in any order.
    """
    new = (
        events.dropna(subset=["user_pseudo_id"])
        .groupBy(F.col("traffic_source.name").alias("campaign"), ev.utc_date().alias("event_date"))
        .agg(F.hll_sketch_agg("user_pseudo_id", SKETCH_BITS).alias("visitors"))
        .select("campaign", "visitors", "event_date")
    )
    new = staged(new, DAILY)

    def change(version: Version) -> Version:
        days = values(new, "event_date")
        both = new.union(store.read(DAILY, DAILY_SUMMARY, version, days))
        merged = both.groupBy("campaign", "event_date").agg(F.hll_union_agg("visitors").alias("visitors"))
        return version.with_folders(DAILY, store.write(merged, DAILY, "event_date"), version.folders(DAILY, days))

    return store.update(change)


def unique_visitors_by_period(store: Store) -> DataFrame:
    """Unique visitors of each campaign by day, week and month, from the stored summaries alone."""
    periods = ", ".join(f"struct('{p}' AS period, CAST(date_trunc('{p}', event_date) AS DATE) AS period_start)" for p in ("day", "week", "month"))
    return (
        store.read(DAILY, DAILY_SUMMARY)
        .selectExpr("campaign", "visitors", f"inline(array({periods}))")
        .groupBy("period", "period_start", "campaign")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))
    )


def store_by_shard(store: Store, tables: dict[str, DataFrame]) -> Version:
    """Store tables by ``table_suffix``, all in one step."""
    return store.update(lambda version: reduce(lambda v, t: v.with_folders(t[0], _write_shards(store, *t)), tables.items(), version))


def _write_shards(store: Store, name: str, rows: DataFrame) -> list[str]:
    return store.write(by_visitor(rows), name, "table_suffix", clustered=True)


#: A visitor's bit in the flags.
BIT = "shiftleft(1L, CAST(shiftrightunsigned(xxhash64(user_pseudo_id), 40) & 63 AS INT))"


def visitor_flags(visitors: DataFrame, places: int) -> Column:
    """Bits of the hashes of ``gone`` visitors, and of all others, in turns: an array of twice ``places`` longs."""
    return (
        visitors.selectExpr(f"xxhash64(user_pseudo_id) & {places - 1} AS place", f"IF(gone, {BIT}, 0L) AS gone", f"IF(gone, 0L, {BIT}) AS here")
        .union(visitors.sparkSession.range(places).selectExpr("id", "0L", "0L"))
        .groupBy("place")
        .agg(F.bit_or("gone").alias("gone"), F.bit_or("here").alias("here"))
        .agg(F.expr("flatten(transform(array_sort(collect_list(struct(place, gone, here))), x -> array(x.gone, x.here)))"))
        .scalar()
    )


def split_by_flags(rows: DataFrame, visitors: DataFrame, places: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose visitor is surely not ``gone``, and those whose flags leave it open; the rest are surely gone."""
    flags, known = visitor_flags(visitors, places), F.col("user_pseudo_id").isNotNull()
    at = f"CAST(2 * (xxhash64(user_pseudo_id) & {places - 1}) AS INT)"
    gone, here = (F.get(flags, F.expr(f"{at} + {kind}")).bitwiseAND(F.expr(BIT)) != 0 for kind in (0, 1))
    return rows.where(~(known & gone)), rows.where(known & gone & here)


def expire_visitor_data(store: Store, tables: dict[str, DataFrame], days: int = 60) -> DataFrame:
    """Delete all rows of visitors who have stayed away for over ``days`` days from the stored tables.

    ``tables`` has an (empty) DataFrame with the columns of each stored table.  Shards with rows of such visitors
    are written anew without them, and the tables change in one step; the old files are then deleted if this
    store object wrote them.  A visitor seen in any of the tables is present in all.  Flags tell for most rows whether
    their visitor is gone, so only the few others are moved to be joined with the list of such visitors.

    Returns ``stored_table``, ``table_suffix``, ``rows_before``, ``rows_deleted``, ``rows_after`` and ``visitors_deleted``.
    """
    reports, old = [], []

    def change(version: Version) -> Version:
        reports.clear()
        old.clear()
        stored = {name: store.read(name, df.schema, version) for name, df in tables.items()}
        seen = reduce(DataFrame.union, (df.select("user_pseudo_id", "event_timestamp") for df in stored.values()))
        old.extend(store.write(seen.groupBy("user_pseudo_id").agg(F.max("event_timestamp").alias("last")), SEEN))
        last = store.read(SEEN, "user_pseudo_id string, last long", replace(version, tables={SEEN: old[:1]}))
        limit, n = last.agg(F.max("last") - days * 86_400_000_000, F.count("user_pseudo_id")).first()
        gone = F.coalesce(F.col("last") < F.lit(limit), F.lit(False)).alias("gone")
        visitors = last.where("user_pseudo_id IS NOT NULL").select("user_pseudo_id", gone)
        expired = visitors.where("gone")
        places = min(FLAG_PLACES, 1 << (n // 4).bit_length())  # sixteen bits or more for each visitor
        after = version
        for name, df in stored.items():
            counts = (
                df.groupBy("table_suffix", "user_pseudo_id")
                .agg(F.count("*").alias("n"))
                .join(expired, "user_pseudo_id", "left")
                .groupBy("table_suffix")
                .agg(F.sum("n").alias("rows_before"), F.sum(F.when(F.col("gone"), F.col("n")).otherwise(0)).alias("rows_deleted"), F.count("gone").alias("visitors_deleted"))
            )
            counts = staged(counts, "visitor_expiry")  # a row for each shard
            reports.append(counts.withColumn("stored_table", F.lit(name)))
            shards = values(counts.where("rows_deleted > 0"), "table_suffix")
            if shards:
                stay, unclear = split_by_flags(store.read(name, df.schema, version, shards), visitors, places)
                kept = stay.union(unclear.join(expired, "user_pseudo_id", "left_anti").select(df.columns))
                touched = version.folders(name, shards)
                old.extend(touched)
                after = after.with_folders(name, _write_shards(store, name, kept), touched)
        return after

    version = store.update(lambda before: after if (after := change(before)) is not before else None)
    store.remove(old)
    left = reduce(DataFrame.union, (
        store.read(name, df.schema, version).groupBy("table_suffix").agg(F.count("*").alias("rows_after")).withColumn("stored_table", F.lit(name))
        for name, df in tables.items()
    ))
    return reduce(DataFrame.union, reports).join(left, ["stored_table", "table_suffix"], "left").select(
        "stored_table", "table_suffix", "rows_before", "rows_deleted", F.coalesce("rows_after", F.lit(0)).alias("rows_after"), "visitors_deleted"
    )
