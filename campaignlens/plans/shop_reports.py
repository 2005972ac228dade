"""Product and customer reports from the items of shop events.

A session is a pair of visitor and session id.  A purchase is a visitor's
transaction; its revenue adds up its distinct lines, so purchases recorded
twice count once.  Repeated events never change a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions import events as ev
from campaignlens.functions import kpi
from campaignlens.operators.events import filter_events, landing_paths
from campaignlens.operators.windows import period_start

SESSION = ["user_pseudo_id", "session_id"]


def transactions(items: DataFrame, keys: list[str]) -> DataFrame:
    """Time and revenue of each purchase, a purchase being a distinct non-NULL combination of ``keys``."""
    lines = (
        filter_events(items, ["purchase"])
        .dropna(subset=keys)
        .select(*keys, "event_timestamp", F.explode_outer("items").alias("item"))
        .groupBy(*keys, "item.item_id", "item.price", "item.quantity")
        .agg(F.min("event_timestamp").alias("time"))
    )
    value = F.coalesce(F.col("price") * F.col("quantity"), F.lit(0))
    return lines.groupBy(*keys).agg(F.min("time").alias("time"), F.sum(value).alias("revenue"))


def campaign_sessions(events: DataFrame) -> DataFrame:
    """Each session's first event time and campaign: the parameter of its earliest event that has one."""
    campaign = F.col("campaign")
    return (
        events.select(
            "user_pseudo_id", ev.session_id().alias("session_id"), "event_timestamp",
            ev.event_param("campaign", "string_value").alias("campaign"),
        )
        .dropna(subset=SESSION)
        .groupBy(*SESSION)
        .agg(
            F.min("event_timestamp").alias("time"),
            F.min(F.when(campaign.isNotNull(), F.struct("event_timestamp", "campaign")))["campaign"].alias("campaign"),
        )
    )


def abandoned_cart_audience(items: DataFrame) -> DataFrame:
    """Visitors and products that they put in the cart and did not buy at or after the last time."""
    latest = {"last_added": "add_to_cart", "checked_out": "begin_checkout", "bought": "purchase"}
    found = (
        filter_events(items, list(latest.values()))
        .select("user_pseudo_id", "event_name", "event_timestamp", F.explode("items.item_id").alias("item_id"))
        .dropna(subset=["user_pseudo_id", "item_id"])
        .groupBy("user_pseudo_id", "item_id")
        .agg(*(F.max(F.when(F.col("event_name") == event, F.col("event_timestamp"))).alias(name) for name, event in latest.items()))
    )
    return found.where("last_added IS NOT NULL AND (bought IS NULL OR bought < last_added)").select(
        "user_pseudo_id", "item_id", ev.event_time(F.col("last_added")).alias("last_added"),
        F.expr("coalesce(checked_out >= last_added, false)").alias("reached_checkout"),
    )


def acquisition_customer_value(events: DataFrame, items: DataFrame) -> DataFrame:
    """Visitors, buyers and revenue of each campaign that first brought a visitor."""
    source = [part for name in ("name", "source", "medium") for part in (F.col(f"traffic_source.{name}").isNull(), F.col(f"traffic_source.{name}").alias(name))]
    visitors = (
        events.dropna(subset=["user_pseudo_id"])
        .groupBy("user_pseudo_id")
        .agg(F.min(F.struct("event_timestamp", *source)).alias("first"))
    )
    spent = (
        transactions(items, ["user_pseudo_id", "transaction_id"])
        .groupBy("user_pseudo_id")
        .agg(F.count("*").alias("purchases"), F.sum("revenue").alias("revenue"))
    )
    return (
        visitors.join(spent, "user_pseudo_id", "left")
        .groupBy(F.col("first.name").alias("campaign"), "first.source", "first.medium")
        .agg(
            F.count("*").alias("visitors"),
            F.count("purchases").alias("buyers"),
            F.count_if(F.col("purchases") > 1).alias("repeat_buyers"),
            F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        )
        .withColumn("revenue_per_visitor", kpi.exact_ratio("revenue", "visitors"))
    )


def campaign_revenue_attribution(events: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue by campaign, credited to a buyer's first campaign session, the last, or all evenly.

    Sessions and purchases of a buyer are put in one order of time and credited by
    running sums, so that no purchase is paired with every session before it.
    """
    bought = transactions(items, ["user_pseudo_id", "transaction_id"])
    touches = campaign_sessions(events).where("campaign IS NOT NULL").join(bought.select("user_pseudo_id").distinct(), "user_pseudo_id", "left_semi")
    steps = touches.select("user_pseudo_id", "time", "session_id", "campaign").unionByName(
        bought.select("user_pseudo_id", "time", "revenue"), allowMissingColumns=True
    )
    visitor, order = Window.partitionBy("user_pseudo_id"), ["time", F.col("revenue").isNotNull(), "session_id"]
    until = visitor.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    since = visitor.orderBy(*(F.desc(c) if isinstance(c, str) else c.desc() for c in order)).rowsBetween(Window.unboundedPreceding, 0)
    is_touch = F.col("revenue").isNull()
    steps = (
        steps.withColumns({
            "touches": F.count("campaign").over(until),
            "first": F.first("campaign", ignorenulls=True).over(until),
            "last": F.last("campaign", ignorenulls=True).over(until),
        })
        .withColumn("share", F.col("revenue") / F.when(F.col("touches") > 0, F.col("touches")))
        .withColumns({"linear": F.sum("share").over(since), "later": F.count("revenue").over(since)})
    )
    evenly = (
        steps.where(is_touch)
        .groupBy("user_pseudo_id", "campaign")
        .agg(F.max("later").alias("purchases"), F.sum("linear").alias("linear"))
        .where("purchases > 0")
        .select("campaign", "purchases", F.lit(0).alias("first"), F.lit(0).alias("last"), "linear")
    )
    ends = steps.where(~is_touch).select(F.expr(
        "inline(array(struct(first AS campaign, IF(touches = 0, 1, 0) AS purchases, revenue AS first, 0L AS last, IF(touches = 0, revenue, 0D) AS linear),"
        " struct(last AS campaign, 0 AS purchases, 0L AS first, revenue AS last, 0D AS linear)))"
    ))
    return evenly.union(ends).groupBy("campaign").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("first").alias("first_touch_revenue"),
        F.sum("last").alias("last_touch_revenue"),
        F.sum("linear").alias("linear_revenue"),
    )


def page_transitions(events: DataFrame, site_prefix: str) -> DataFrame:
    """How often visitors go from each page to each next one of their session; NULL is an exit."""
    views = filter_events(events, ["page_view"]).select(
        "user_pseudo_id", ev.session_id().alias("session_id"), "event_timestamp",
        ev.event_param("page_location", "string_value").alias("page_location"),
    )
    views = landing_paths(views.dropna(), site_prefix).select(*SESSION, "event_timestamp", F.col("page_path").alias("from_page")).distinct()
    following = F.lead("from_page").over(Window.partitionBy(*SESSION).orderBy("event_timestamp", "from_page"))
    steps = (
        views.withColumn("to_page", following)
        .groupBy("from_page", "to_page", *SESSION)
        .agg(F.count("*").alias("steps"))
        .groupBy("from_page", "to_page")
        .agg(F.sum("steps").alias("steps"), F.count("*").alias("sessions"))
    )
    return steps.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_page")))


def product_funnel(items: DataFrame) -> DataFrame:
    """Sessions that view, add, check out and buy each product and category, with units and revenue."""
    stages = {"view": "view_item", "cart": "add_to_cart", "checkout": "begin_checkout", "purchase": "purchase"}
    levels = F.expr("inline(array(struct('item' AS level, item_id AS product), struct('category' AS level, item_category AS product)))")
    rows = filter_events(items, list(stages.values())).select(
        "event_name", "user_pseudo_id", F.col("ga_session_id").alias("session_id"), "transaction_id", F.explode("items").alias("item")
    ).select("*", "item.*")
    has_session = F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
    sessions = (
        rows.groupBy("item_id", "item_category", *SESSION)
        .agg(*(F.bool_or(F.col("event_name") == event).alias(stage) for stage, event in stages.items()))
        .select(levels, *SESSION, *stages)
        .groupBy("level", "product", *SESSION)
        .agg(*(F.bool_or(stage).alias(stage) for stage in stages))
        .groupBy("level", "product")
        .agg(*(F.count_if(has_session & F.col(stage)).alias(f"{stage}_sessions") for stage in stages))
    )
    sold = (
        rows.where("event_name = 'purchase' AND transaction_id IS NOT NULL")
        .select("transaction_id", "item_id", "item_category", "price", "quantity")
        .distinct()
        .select(levels, F.coalesce("quantity", F.lit(0)).alias("units"), F.expr("coalesce(price * quantity, 0)").alias("revenue"))
        .groupBy("level", "product")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    counts = [f"{stage}_sessions" for stage in stages]
    total = sessions.unionByName(sold, allowMissingColumns=True).groupBy("level", "product").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*counts, "units", "revenue"])
    )
    rate = F.expr("try_divide(purchase_sessions, view_sessions)").alias("view_to_purchase")
    return total.select("level", "product", *counts, rate, "units", "revenue")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products in one basket, and how much more often than by chance (``lift``)."""
    held = (
        filter_events(items, ["purchase"])
        .select("transaction_id", F.explode("items.item_id").alias("item"))
        .dropna()
        .distinct()
    )
    baskets = held.agg(F.count_distinct("transaction_id")).scalar()
    single = held.groupBy("item").agg(F.count("*").alias("baskets"))
    a, b = (held.withColumnRenamed("item", f"item_{side}") for side in "ab")
    pairs = a.join(b, "transaction_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("baskets_together"))
    for side in "ab":
        pairs = pairs.join(single.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}")
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        "item_a", "item_b", "baskets_together", "baskets_a", "baskets_b", (F.col("baskets_together") * baskets / chance).alias("lift")
    )


def visitor_retention(events: DataFrame) -> DataFrame:
    """Weekly cohorts of new visitors and the share active in each later week."""
    weeks = (
        events.dropna(subset=["user_pseudo_id"])
        .select("user_pseudo_id", period_start(ev.utc_date(), "week").alias("week"))
        .groupBy("user_pseudo_id")
        .agg(F.collect_set("week").alias("weeks"))  # as many as the log has weeks, at most
    )
    active = (
        weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", F.expr("CAST(datediff(week, cohort_week) / 7 AS INT)").alias("weeks_later"))
        .agg(F.count("*").alias("active_visitors"))
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_visitors"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active_visitors", (F.col("active_visitors") / F.col("cohort_size")).alias("retention")
    )
