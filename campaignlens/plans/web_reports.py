"""Web event reports: previews, funnels, landing pages, sessions and visitors.

A session is identified by the user id followed by the ``ga_session_id``
parameter with no separator (the key the funnel reports have always
used); :func:`session_summary` instead keys on the pair, and
:func:`session_key_collisions` lists keys that merge different pairs.
Event dates are UTC.  Shard bounds compare ``table_suffix`` as text.

Funnel counts are two aggregations (per group and session, then per
group) so a visitor or campaign holding a large share of the events is
collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import events as ev
from campaignlens.functions import kpi
from campaignlens.operators import events as eops
from campaignlens.operators.aggregates import funnel_counts, session_flags
from campaignlens.operators.ranking import preview_rows, sort_rows
from campaignlens.operators.windows import period_start
from campaignlens.sources.tables import scan_event_shards

YEAR_2021 = ("20210101", "20211231")
# The purchase shards of the standard landing-page report: the lower bound
# has seven digits, so as text it admits shards 20201010 to 20201231.
LATE_2020_PURCHASES = ("2020101", "20201231")

RATE_NAMES = {"cart": "visit_to_cart", "checkout": "visit_to_checkout", "purchase": "visit_to_purchase"}

# Relative error of the approximate distinct counts (HyperLogLog++).
APPROX_RSD = 0.01
# Buckets of the funnel's sketches as a power of two: 2**14 give about 0.8% relative error.
APPROX_LOG_BUCKETS = 14


def _session_rows(events: DataFrame, extra: dict | None = None) -> DataFrame:
    """Project only what funnels need: date, acquisition, name and session key."""
    cols = {
        "event_date": ev.utc_date(),
        "event_name": F.col("event_name"),
        "session_key": ev.session_key(),
    }
    cols.update(extra or {})
    return events.select(*[c.alias(n) for n, c in cols.items()])


def _rates(counts: DataFrame, sessions: str = "user_sessions_count") -> DataFrame:
    return counts.withColumns(
        {rate: kpi.double_rate_text(step, sessions) for step, rate in RATE_NAMES.items()}
    ).drop(*RATE_NAMES.keys())


def event_extract(
    events: DataFrame, start: str = YEAR_2021[0], end: str = YEAR_2021[1], n: int = 5, order=None
) -> DataFrame:
    """Preview ``n`` funnel-relevant events of a shard range, flattened.

    The campaign column is the event's ``campaign`` parameter, not the
    first-touch acquisition.  Without ``order`` any ``n`` events are
    returned (the scan stops early); pass columns for a stable preview.
    """
    rows = eops.filter_events(scan_event_shards(events, start, end), eops.PREVIEW_EVENTS)
    flat = rows.select(
        ev.event_time().alias("date"),
        "user_pseudo_id",
        ev.session_id().alias("session_id"),
        "event_name",
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        ev.event_param("campaign", "string_value").alias("campaign"),
    )
    return preview_rows(flat, n, order)


def campaign_funnel(events: DataFrame, start: str = YEAR_2021[0], end: str = YEAR_2021[1]) -> DataFrame:
    """Daily sessions per acquisition campaign, source and medium, and the share reaching each step.

    The denominator is sessions with any of the four funnel events; steps
    are counted independently (purchases can exceed carts) and a session
    spanning midnight counts on both days.
    """
    rows = eops.filter_events(scan_event_shards(events, start, end), eops.FUNNEL_EVENTS)
    rows = _session_rows(
        rows,
        {
            "campaign": F.col("traffic_source.name"),
            "source": F.col("traffic_source.source"),
            "medium": F.col("traffic_source.medium"),
        },
    )
    keys = ["event_date", "campaign", "source", "medium"]
    counts = funnel_counts(rows, keys, "session_key", eops.step_predicates(), "user_sessions_count")
    return _rates(counts)


def approx_campaign_funnel(
    events: DataFrame, start: str = YEAR_2021[0], end: str = YEAR_2021[1], log_buckets: int = APPROX_LOG_BUCKETS
) -> DataFrame:
    """:func:`campaign_funnel` counts estimated with HyperLogLog sketches in one aggregation.

    No per-session state is shuffled.  A sketch holds the few sessions of a small
    group as they are and grows to a fixed size with larger ones.
    """
    rows = eops.filter_events(scan_event_shards(events, start, end), eops.FUNNEL_EVENTS)
    rows = _session_rows(
        rows,
        {
            "campaign": F.col("traffic_source.name"),
            "source": F.col("traffic_source.source"),
            "medium": F.col("traffic_source.medium"),
        },
    )

    def estimate(key: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(key, log_buckets))

    return rows.groupBy("event_date", "campaign", "source", "medium").agg(
        estimate(F.col("session_key")).alias("sessions"),
        *(
            estimate(F.when(reached, F.col("session_key"))).alias(f"{step}_sessions")
            for step, reached in eops.step_predicates().items()
        ),
    )


def funnel_by_device(events: DataFrame) -> DataFrame:
    """Daily funnel sessions and step shares per device category, all shards."""
    rows = _session_rows(eops.filter_events(events, eops.FUNNEL_EVENTS), {"device_category": F.col("device.category")})
    counts = funnel_counts(rows, ["event_date", "device_category"], "session_key", eops.step_predicates(), "user_sessions_count")
    return _rates(counts)


def funnel_by_country(events: DataFrame) -> DataFrame:
    """Monthly funnel sessions and step shares per visitor country, all shards."""
    rows = _session_rows(eops.filter_events(events, eops.FUNNEL_EVENTS), {"country": F.col("geo.country")})
    rows = rows.withColumn("event_month", period_start(F.col("event_date"), "month"))
    counts = funnel_counts(rows, ["event_month", "country"], "session_key", eops.step_predicates(), "user_sessions_count")
    return _rates(counts)


def monthly_campaign_funnel(events: DataFrame) -> DataFrame:
    """Monthly funnel session counts per first-touch acquisition campaign, all shards."""
    rows = _session_rows(eops.filter_events(events, eops.FUNNEL_EVENTS), {"campaign": F.col("traffic_source.name")})
    rows = rows.withColumn("event_month", period_start(F.col("event_date"), "month"))
    counts = funnel_counts(rows, ["event_month", "campaign"], "session_key", eops.step_predicates(), "sessions")
    return counts.select(
        "event_month",
        "campaign",
        "sessions",
        F.col("cart").alias("cart_sessions"),
        F.col("checkout").alias("checkout_sessions"),
        F.col("purchase").alias("purchase_sessions"),
    )


def funnel_by_event_campaign(events: DataFrame) -> DataFrame:
    """Daily funnel per session-level campaign parameter instead of first-touch acquisition.

    A session's campaign is the ``campaign`` parameter of its earliest
    ``session_start`` (ties: least text, NULL last); NULL if it has none.
    """
    rows = eops.filter_events(events, eops.FUNNEL_EVENTS).select(
        "event_timestamp",
        "event_name",
        ev.utc_date().alias("event_date"),
        ev.session_key().alias("session_key"),
        ev.event_param("campaign", "string_value").alias("campaign_param"),
    )
    first_start = (
        rows.where((F.col("event_name") == "session_start") & F.col("session_key").isNotNull())
        .groupBy("session_key")
        .agg(
            F.min(
                F.struct(
                    F.col("event_timestamp"),
                    F.col("campaign_param").isNull().alias("no_campaign"),
                    F.col("campaign_param"),
                )
            )["campaign_param"].alias("campaign")
        )
    )
    # Events are reduced to one row per session and date before the join.
    flags = session_flags(rows, ["event_date"], "session_key", eops.step_predicates())
    counts = flags.join(first_start, "session_key", "left").groupBy("event_date", "campaign").agg(
        F.count("session_key").alias("user_sessions_count"),
        *(F.count_if(F.col("session_key").isNotNull() & F.col(step)).alias(step) for step in eops.FUNNEL_STEPS),
    )
    return _rates(counts)


def _starts_with_paths(events: DataFrame, site_prefix: str) -> DataFrame:
    starts = eops.filter_events(events, ["session_start"]).select(
        ev.session_key().alias("session_key"),
        ev.event_param("page_location", "string_value").alias("page_location"),
    )
    return eops.landing_paths(starts, site_prefix).select("session_key", "page_path")


def landing_page_conversion(
    events: DataFrame,
    site_prefix: str,
    session_range: tuple[str, str] = YEAR_2021,
    purchase_range: tuple[str, str] | None = LATE_2020_PURCHASES,
) -> DataFrame:
    """Per landing page: sessions starting there, how many purchased, and the rate.

    Starts are ``session_start`` events in ``session_range``; a start
    converts when a purchase in ``purchase_range`` has the same key, at
    any time.  The default purchase range is the standard report's:
    ``'2020101'``..``'20201231'``, late 2020, so almost nothing converts.
    ``purchase_range=None`` uses the session range.  Sorted by sessions.
    """
    purchase_range = session_range if purchase_range is None else purchase_range
    starts = _starts_with_paths(scan_event_shards(events, *session_range), site_prefix).distinct()
    purchases = eops.filter_events(scan_event_shards(events, *purchase_range), ["purchase"]).select(
        ev.session_key().alias("session_key")
    )
    marked = eops.attribute_sessions(starts, purchases)
    per_page = marked.groupBy("page_path").agg(
        F.count("session_key").alias("session_count"),
        F.count_if(F.col("converted")).alias("purchase_count"),
    )
    out = per_page.withColumn("conversion_rate", kpi.double_rate_text("purchase_count", "session_count"))
    return sort_rows(out, [F.col("session_count").desc(), F.col("page_path").asc_nulls_last()])


def landing_page_conversion_aligned(events: DataFrame, site_prefix: str) -> DataFrame:
    """:func:`landing_page_conversion` with purchases read from the same 2021 shards."""
    return landing_page_conversion(events, site_prefix, YEAR_2021, None)


def session_landing_campaign_kpis(
    events: DataFrame, site_prefix: str, shard_range: tuple[str, str] = YEAR_2021
) -> DataFrame:
    """Landing-page conversion split by the campaign parameter of the session's start.

    Per (landing path, ``campaign`` parameter of the ``session_start``
    event): distinct sessions starting there, how many of them have a
    purchase with the same key in the same shard range, and the rate.  A
    session whose starts carry several paths or campaigns counts in each.
    Sorted by sessions, then path and campaign.
    """
    rows = scan_event_shards(events, *shard_range)
    starts = eops.filter_events(rows, ["session_start"]).select(
        ev.session_key().alias("session_key"),
        ev.event_param("page_location", "string_value").alias("page_location"),
        ev.event_param("campaign", "string_value").alias("campaign"),
    )
    starts = eops.landing_paths(starts, site_prefix).select("session_key", "page_path", "campaign").distinct()
    purchases = eops.filter_events(rows, ["purchase"]).select(ev.session_key().alias("session_key"))
    marked = eops.attribute_sessions(starts, purchases)
    per_group = marked.groupBy("page_path", "campaign").agg(
        F.count("session_key").alias("session_count"),
        F.count_if(F.col("converted")).alias("purchase_count"),
    )
    out = per_group.withColumn("conversion_rate", kpi.double_rate_text("purchase_count", "session_count"))
    return sort_rows(
        out,
        [F.col("session_count").desc(), F.col("page_path").asc_nulls_last(), F.col("campaign").asc_nulls_last()],
    )

def session_purchase_attribution(
    events: DataFrame, site_prefix: str, shard_range: tuple[str, str] = YEAR_2021
) -> DataFrame:
    """Each distinct (session key, landing path) of a shard range, marked converted or not."""
    rows = scan_event_shards(events, *shard_range)
    starts = _starts_with_paths(rows, site_prefix).where(F.col("session_key").isNotNull()).distinct()
    purchases = eops.filter_events(rows, ["purchase"]).select(ev.session_key().alias("session_key"))
    return eops.attribute_sessions(starts, purchases).select("session_key", "page_path", "converted")


def funnel_by_landing_page(events: DataFrame, site_prefix: str) -> DataFrame:
    """Funnel shares of sessions grouped by the path their ``session_start`` landed on.

    Steps are looked up for the session anywhere in the log.  A key with
    starts on several paths belongs to each of them.
    """
    starts = _starts_with_paths(events, site_prefix).where(F.col("session_key").isNotNull()).distinct()
    step_events = eops.filter_events(events, list(eops.FUNNEL_STEPS.values())).select(
        ev.session_key().alias("session_key"), "event_name"
    )
    flags = (
        step_events.where(F.col("session_key").isNotNull())
        .groupBy("session_key")
        .agg(*[F.bool_or(pred).alias(name) for name, pred in eops.step_predicates().items()])
    )
    joined = starts.join(flags, "session_key", "left")
    counts = joined.groupBy("page_path").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col(name)).alias(name) for name in eops.FUNNEL_STEPS],
    )
    return _rates(counts, "sessions")


def daily_sessions_users(events: DataFrame) -> DataFrame:
    """Daily distinct visitors, sessions, purchasing sessions and events, all shards."""
    rows = events.select(
        ev.utc_date().alias("event_date"),
        "user_pseudo_id",
        "event_name",
        ev.session_key().alias("session_key"),
    )
    # Collapse to one row per date, visitor and session before counting.
    per_session = rows.groupBy("event_date", "user_pseudo_id", "session_key").agg(
        F.count(F.lit(1)).alias("events"), F.bool_or(F.col("event_name") == "purchase").alias("purchased")
    )
    # Sessions and visitors are counted by two narrow aggregations of those
    # rows rather than three COUNT(DISTINCT)s, which Spark would plan as an
    # Expand that copies every row three times before the shuffle.
    sessions = (
        per_session.groupBy("event_date", "session_key")
        .agg(F.sum("events").alias("events"), F.bool_or("purchased").alias("purchased"))
        .groupBy("event_date")
        .agg(
            F.count("session_key").alias("sessions"),
            F.count_if(F.col("session_key").isNotNull() & F.col("purchased")).alias("purchase_sessions"),
            F.sum("events").alias("events"),
        )
    )
    users = (
        per_session.select("event_date", "user_pseudo_id")
        .distinct()
        .groupBy(F.col("event_date").alias("_date"))
        .agg(F.count("user_pseudo_id").alias("users"))
    )
    # One row per date on each side.
    joined = sessions.join(users, sessions["event_date"].eqNullSafe(users["_date"]), "inner")
    return joined.select("event_date", "users", "sessions", "purchase_sessions", "events")


def approx_daily_unique_users(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate daily distinct visitors and sessions, exact event counts."""
    rows = events.select(ev.utc_date().alias("event_date"), "user_pseudo_id", ev.session_key().alias("session_key"))
    return rows.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).cast("bigint").alias("users"),
        F.approx_count_distinct("session_key", rsd).cast("bigint").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
    )


def user_summary(events: DataFrame) -> DataFrame:
    """Per visitor: first and last activity, sessions, purchases and first-touch acquisition."""
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        "traffic_source",
        ev.session_id().alias("session_id"),
        ev.event_param("transaction_id", "string_value").alias("transaction_id"),
    )
    is_purchase = F.col("event_name") == "purchase"
    # One row per session first: a visitor with very many events is mostly added up before the shuffle.
    sessions = rows.groupBy("user_pseudo_id", "session_id").agg(
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.count_if(is_purchase).alias("purchase_events"),
        F.min_by("traffic_source", "event_timestamp").alias("_acq"),
    )
    transactions = (
        rows.where(is_purchase & F.col("transaction_id").isNotNull())
        .select("user_pseudo_id", "transaction_id")
        .distinct()
        .groupBy("user_pseudo_id")
        .agg(F.count("*").alias("transactions"))
    )
    agg = (
        sessions.groupBy("user_pseudo_id")
        .agg(
            F.min_by("_acq", "_first").alias("_acq"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.count("session_id").alias("sessions"),
            F.sum("purchase_events").alias("purchase_events"),
        )
        .join(transactions, "user_pseudo_id", "left")
        .withColumn("transactions", F.coalesce("transactions", F.lit(0)))
    )
    return agg.select(
        "user_pseudo_id",
        ev.event_time(F.col("_first")).alias("first_seen"),
        ev.event_time(F.col("_last")).alias("last_seen"),
        "sessions",
        "purchase_events",
        "transactions",
        F.col("_acq.source").alias("source"),
        F.col("_acq.medium").alias("medium"),
        F.col("_acq.name").alias("campaign_name"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (visitor, session id) pair: time range, event count, funnel flags, transactions."""
    rows = events.select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        ev.session_id().alias("session_id"),
        ev.event_param("transaction_id", "string_value").alias("transaction_id"),
    ).where(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
    name = F.col("event_name")
    agg = rows.groupBy("user_pseudo_id", "session_id").agg(
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("event_count"),
        F.bool_or(name == "session_start").alias("has_session_start"),
        F.bool_or(name == "add_to_cart").alias("has_add_to_cart"),
        F.bool_or(name == "begin_checkout").alias("has_begin_checkout"),
        F.bool_or(name == "purchase").alias("has_purchase"),
        F.count_distinct(F.when(name == "purchase", F.col("transaction_id"))).alias("transaction_count"),
    )
    return agg.select(
        "user_pseudo_id",
        "session_id",
        ev.event_time(F.col("_first")).alias("first_event_time"),
        ev.event_time(F.col("_last")).alias("last_event_time"),
        "event_count",
        "has_session_start",
        "has_add_to_cart",
        "has_begin_checkout",
        "has_purchase",
        "transaction_count",
    )


def purchase_transactions(events: DataFrame) -> DataFrame:
    """One row per purchase transaction id: first time, event count, sessions and first session key."""
    rows = eops.filter_events(events, ["purchase"]).select(
        "event_timestamp",
        ev.session_key().alias("session_key"),
        ev.event_param("transaction_id", "string_value").alias("transaction_id"),
    ).where(F.col("transaction_id").isNotNull())
    agg = rows.groupBy("transaction_id").agg(
        F.min("event_timestamp").alias("_first"),
        F.count(F.lit(1)).alias("purchase_events"),
        F.count_distinct("session_key").alias("sessions"),
        F.min(
            F.struct(F.col("event_timestamp"), F.col("session_key").isNull().alias("_no_key"), F.col("session_key"))
        )["session_key"].alias("session_key"),
    )
    return agg.select(
        "transaction_id",
        ev.event_time(F.col("_first")).alias("first_time"),
        "purchase_events",
        "sessions",
        "session_key",
    )


def session_key_collisions(events: DataFrame) -> DataFrame:
    """Concatenated session keys produced by two or more different (visitor, session id) pairs."""
    pairs = (
        events.select("user_pseudo_id", ev.session_id().alias("session_id"))
        .where(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("user_pseudo_id", "session_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("session_key", ev.session_key(F.col("user_pseudo_id"), F.col("session_id")))
    )
    per_key = pairs.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("pair_count"), F.sum("events").alias("event_count")
    )
    return per_key.where(F.col("pair_count") >= 2)
