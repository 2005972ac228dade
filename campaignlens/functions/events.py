"""Expressions over the nested web event row.

``event_params`` is an array of ``{key, value: {string_value, int_value}}``
used as a map.  A key is read with a higher-order ``filter`` inside the row
(no ``explode``, no join); a missing key gives NULL and a key held twice by
one event fails the job, so a malformed export never yields a silently
arbitrary value.  ``map_from_entries`` is avoided because it fails on a
repeated key even when that key is never read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Property time zone of the daily shards: UTC-5, in microseconds.
SHARD_OFFSET_MICROS = -5 * 3_600_000_000


def event_param(key: str, field: str, params: Column | None = None) -> Column:
    """Value of parameter ``key`` (``field`` is ``int_value`` or ``string_value``)."""
    params = F.col("event_params") if params is None else params
    hits = F.filter(params, lambda p: p["key"] == F.lit(key))
    return F.when(
        F.size(hits) > 1,
        F.raise_error(F.lit(f"event parameter '{key}' appears more than once in one event")),
    ).otherwise(F.try_element_at(hits, F.lit(1))["value"][field])


def session_id() -> Column:
    return event_param("ga_session_id", "int_value")


def session_key(user: Column | None = None, session: Column | None = None) -> Column:
    """User id followed by the session id in decimal, with no separator.

    NULL when either part is NULL, so such events are neither counted nor
    joined.  Different pairs can collide (``u1``+``23`` and ``u12``+``3``);
    the reports keep that behaviour and a separate report lists collisions.
    """
    user = F.col("user_pseudo_id") if user is None else user
    session = session_id() if session is None else session
    return F.concat(user, session.cast("string"))


def event_time(ts: Column | None = None) -> Column:
    """Event time as a timestamp (an instant) from epoch microseconds."""
    ts = F.col("event_timestamp") if ts is None else ts
    return F.timestamp_micros(ts)


def utc_date(ts: Column | None = None, offset_micros: int = 0) -> Column:
    """Calendar date of epoch microseconds, independent of the session time zone."""
    ts = F.col("event_timestamp") if ts is None else ts
    shifted = ts + F.lit(offset_micros)
    # Exact floor division in longs (``div`` truncates, so remove the remainder first).
    day_start = shifted - F.pmod(shifted, F.lit(MICROS_PER_DAY))
    days = F.call_function("div", day_start, F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def shard_date(suffix: Column | None = None) -> Column:
    suffix = F.col("table_suffix") if suffix is None else suffix
    return F.to_date(suffix, "yyyyMMdd")


def page_path(url: Column, site_prefix: str) -> Column:
    """Remove every occurrence of ``site_prefix`` from a page URL.

    The home page becomes ``''``; other hosts, query strings and case stay.
    """
    return F.replace(url, F.lit(site_prefix), F.lit(""))
