"""Operators over the nested web event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import events as ev

FUNNEL_EVENTS = ["session_start", "add_to_cart", "begin_checkout", "purchase"]

PREVIEW_EVENTS = [
    "session_start",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "add_shipping_info",
    "add_payment_info",
    "purchase",
]

# Flag name -> event name for the three funnel steps after a visit.
FUNNEL_STEPS = {
    "cart": "add_to_cart",
    "checkout": "begin_checkout",
    "purchase": "purchase",
}


def filter_events(events: DataFrame, names: list[str]) -> DataFrame:
    """Keep events by name (pushed into the Parquet scan)."""
    return events.where(F.col("event_name").isin(list(names)))


def session_keys(events: DataFrame, separator: str = "", out: str = "session_key") -> DataFrame:
    """Add the session key: user id, ``separator``, then the ``ga_session_id`` parameter.

    The default empty separator is the key the funnel reports use (it can
    merge pairs such as ``u1``+``23`` and ``u12``+``3``); a separator that
    cannot occur in user ids keeps pairs apart.  NULL if either part is NULL.
    """
    user, sid = F.col("user_pseudo_id"), ev.session_id()
    key = F.concat(user, F.lit(separator), sid.cast("string")) if separator else ev.session_key(user, sid)
    return events.withColumn(out, key)


def step_predicates(steps: dict[str, str] = FUNNEL_STEPS) -> dict:
    return {name: F.col("event_name") == F.lit(event) for name, event in steps.items()}


def landing_paths(starts: DataFrame, site_prefix: str, url: str = "page_location") -> DataFrame:
    """Add ``page_path``: the landing URL with every ``site_prefix`` removed."""
    return starts.withColumn("page_path", ev.page_path(F.col(url), site_prefix))


def attribute_sessions(starts: DataFrame, conversions: DataFrame, key: str = "session_key") -> DataFrame:
    """Mark each start row ``converted`` when any conversion shares its key.

    A fact-to-fact join with no time condition.  Conversions are reduced to
    distinct keys first, so repeat purchases cannot fan out the starts.
    ``converted`` is NULL for rows without a key.
    """
    converted_keys = conversions.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_found", F.lit(True))
    converted = F.when(F.col(key).isNotNull(), F.coalesce("_found", F.lit(False)))
    return starts.join(converted_keys, on=key, how="left").withColumn("converted", converted).drop("_found")
