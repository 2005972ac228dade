"""Visitor behaviour: active audience, paths to purchase, purchase chances, automated traffic."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions import events as ev
from campaignlens.operators.events import PREVIEW_EVENTS, filter_events
from campaignlens.plans.shop_reports import SESSION, campaign_sessions
from campaignlens.sources.committed import staged


def rolling_active_visitors(events: DataFrame, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Exact numbers of visitors active within the last 1, 7 and 28 days, for every calendar day.

    An active day makes its visitor count from then on until as many days have passed, or until the next active
    day takes over.  These beginnings and ends are added up by day, so no visitor is copied to every day that counts.
    """
    visits = events.dropna(subset=["user_pseudo_id"]).select("user_pseudo_id", ev.utc_date().alias("day")).distinct()
    names = {n: f"active_{n}_day{'s' if n > 1 else ''}" for n in days}
    visits = visits.withColumn("next", F.lead("day").over(Window.partitionBy("user_pseudo_id").orderBy("day")))
    begins = "struct(day AS event_date, " + ", ".join(f"1 AS {name}" for name in names.values()) + ")"
    ends = [
        f"struct(least(date_add(day, {n}), next) AS event_date, " + ", ".join(f"{-(other == n)} AS {name}" for other, name in names.items()) + ")"
        for n in days
    ]
    changes = visits.select(F.expr(f"inline(array({begins}, {', '.join(ends)}))")).groupBy("event_date").agg(*(F.sum(c).alias(c) for c in names.values()))
    calendar = visits.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").selectExpr("explode(sequence(first, last)) AS event_date")
    until = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)  # one row for each calendar day
    active = calendar.join(changes, "event_date", "left").select("event_date", *(F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in names.values()))
    return active.withColumn("stickiness", F.expr(f"try_divide({names[min(days)]}, {names[max(days)]})"))


def campaign_paths(events: DataFrame) -> DataFrame:
    """How often visitors go from one campaign to the next: ``came_from``, ``went_to`` and ``n``.

    Each is a struct of a ``kind`` ('start', 'campaign', 'purchase' or 'leave') and a ``campaign``.  A purchase ends a
    path, and the next session with a campaign starts another.
    """
    touches = campaign_sessions(events).where("campaign IS NOT NULL").selectExpr("user_pseudo_id", "time", "session_id", "'campaign' AS kind", "campaign")
    bought = (
        filter_events(events, ["purchase"])
        .select("user_pseudo_id", "event_timestamp", ev.event_param("transaction_id", "string_value").alias("transaction_id"))
        .dropna()
        .groupBy("user_pseudo_id", "transaction_id")
        .agg(F.min("event_timestamp").alias("time"))
        .selectExpr("user_pseudo_id", "time", "CAST(NULL AS BIGINT) AS session_id", "'purchase' AS kind", "CAST(NULL AS STRING) AS campaign")
    )
    order = Window.partitionBy("user_pseudo_id").orderBy("time", "kind", "session_id")  # sessions come before a purchase of their time
    here, end = F.struct("kind", "campaign"), "named_struct('kind', '{}', 'campaign', CAST(NULL AS STRING))"
    steps = touches.union(bought).select(here.alias("here"), F.lag(here).over(order).alias("before"), F.lead(here).over(order).alias("after"))
    begins = steps.where("before IS NULL OR before.kind = 'purchase'").selectExpr(f"{end.format('start')} AS came_from", "here AS went_to")
    goes = steps.where("here.kind = 'campaign'").selectExpr("here AS came_from", f"coalesce(after, {end.format('leave')}) AS went_to")
    return begins.union(goes).groupBy("came_from", "went_to").agg(F.count("*").alias("n"))


def purchase_chances(campaigns: DataFrame, steps: DataFrame, at_once: int) -> DataFrame:
    """For each campaign the ``visits`` it gets from a visitor who is there, this one included, and the chance of a purchase from there (``buying``).

    ``campaigns`` has an ``id`` from 0 on, by falling size, and the chance ``buys`` of buying next; ``steps`` has the
    ``chance`` of going from campaign ``a`` to ``b``.  Each task follows visitors from some campaigns on, until fewer
    than one in 10^15 is left.  The ``at_once`` largest campaigns, between which visitors may go to and fro for long,
    are solved as one square table, so each round goes on to where they leave these.  Tasks hold the steps that occur, not all pairs.
    """
    ids, buys = (column.to_numpy() for column in campaigns.select("id", "buys").toArrow().columns)
    buys, size = buys[np.argsort(ids)], len(ids)
    source, target, chance = (column.to_numpy() for column in steps.select("a", "b", "chance").orderBy("b", "a").toArrow().columns)
    core = min(size, at_once)
    inner = (source < core) & (target < core)
    table = np.eye(core)
    table[target[inner], source[inner]] -= chance[inner]
    source, target, chance = source[~inner], target[~inner], chance[~inner, None]
    targets, starts = np.unique(target, return_index=True)
    cuts = np.append(starts[::16], len(target))  # few campaigns at a time, whose rows fit a processor's cache

    def onward(here: np.ndarray) -> np.ndarray:
        after = np.zeros_like(here)
        for i, (first, last) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            some = slice(16 * i, 16 * (i + 1))
            coming = here.take(source[first:last], axis=0)
            coming *= chance[first:last]
            after[targets[some]] = np.add.reduceat(coming, starts[some] - first)
        return after

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside = np.linalg.inv(table)
        for batch in (batch.slice(i, 32) for batch in batches for i in range(0, len(batch), 32)):
            begin = batch.column(0).to_numpy(), np.arange(len(batch))
            visits, buying, here = np.zeros(len(batch)), np.zeros(len(batch)), np.zeros((size, len(batch)))
            here[begin] = 1
            while here.sum(axis=0).max() > 1e-15:
                here[:core] = inside @ here[:core]
                visits += here[begin]
                buying += buys @ here
                here = onward(here)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(visits), pa.array(buying)], ["id", "visits", "buying"])

    return campaigns.sparkSession.range(0, size, 1, max(1, size // 256)).mapInArrow(follow, "id long, visits double, buying double")


def campaign_removal_credit(events: DataFrame, at_once: int = 1000) -> DataFrame:
    """Purchases credited to campaigns by the share that would be lost without each one.

    Visitors' steps between campaigns are a Markov chain that ends in a purchase or in leaving.  Without a campaign,
    all purchases are lost whose path comes through it: its touches, less those by visitors who were there before,
    times the chance of a purchase from there.
    """
    paths = staged(campaign_paths(events), "campaign_paths")
    left = paths.where("came_from.kind = 'campaign'").selectExpr("came_from.campaign", "went_to", "n")
    by_size = Window.orderBy(F.desc("touches"), "campaign")  # one row for each campaign
    campaigns = (
        left.groupBy("campaign")
        .agg(F.sum("n").alias("touches"), F.sum(F.when(F.col("went_to.kind") == "purchase", F.col("n")).otherwise(0)).alias("purchases"))
        .withColumn("id", F.row_number().over(by_size).cast("long") - 1)
    )
    campaigns = staged(campaigns, "campaign_paths")
    steps = (
        left.where("went_to.kind = 'campaign'")
        .join(campaigns.selectExpr("campaign", "id AS a", "touches"), "campaign")
        .join(campaigns.selectExpr("campaign AS next", "id AS b"), F.col("went_to.campaign") == F.col("next"))
        .selectExpr("a", "b", "n / touches AS chance")
    )
    chances = purchase_chances(campaigns.selectExpr("id", "purchases / touches AS buys"), steps, at_once)
    total = campaigns.agg(F.coalesce(F.sum("purchases"), F.lit(0))).first()[0]
    effects = staged(
        campaigns.join(chances, "id").selectExpr("campaign", "touches", f"coalesce(try_divide(touches * buying / visits, {total}), 0D) AS effect"), "campaign_paths"
    )
    together = effects.agg(F.sum("effect")).scalar()
    credited = effects.withColumn("together", together).selectExpr(
        "campaign", "touches", "round(effect, 12) AS removal_effect", f"round(coalesce(try_divide(effect, together), 0D) * {total}, 12) AS credited_purchases"
    )
    alone = paths.where("came_from.kind = 'start' AND went_to.kind = 'purchase'")
    return credited.union(alone.selectExpr("CAST(NULL AS STRING)", "0L", "CAST(NULL AS DOUBLE)", "CAST(n AS DOUBLE)"))


def frequent_event_sequences(events: DataFrame, one_in: int = 100) -> DataFrame:
    """Series of shop steps that at least one in ``one_in`` sessions go through, and how often a purchase follows.

    Sequences grow by a step at a time.  Sessions with the same steps are one row; beside it stands where each
    sequence found in it ends first, so that only what follows is searched for the next step.  Counts of the
    sequences alone reach the driver.
    """
    letters = {name: chr(ord("a") + i) for i, name in enumerate(PREVIEW_EVENTS)}
    letter = F.create_map(*(F.lit(x) for pair in letters.items() for x in pair))[F.col("event_name")]
    paths = (
        filter_events(events, list(letters))
        .select("user_pseudo_id", ev.session_id().alias("session_id"), "event_timestamp", "event_name", letter.alias("letter"))
        .dropna(subset=SESSION)
        .distinct()
        .groupBy(*SESSION)
        .agg(F.array_sort(F.collect_list(F.struct("event_timestamp", "event_name", "letter"))).alias("steps"))
        .groupBy(F.expr("array_join(steps.letter, '')").alias("steps"))
        .agg(F.count("*").alias("n"))
    )
    paths = staged(paths, "event_sequences")
    total = paths.agg(F.sum("n")).first()[0] or 0
    grown = f"transform(split('{''.join(letters.values())}', ''), x -> struct(concat(sequence, x) AS sequence, locate(x, steps, ends + 1) AS ends))"
    found, last = {}, paths.selectExpr("steps", "n", "'' AS sequence", "0 AS ends")
    while True:
        longer = staged(last.selectExpr("steps", "n", f"inline(filter({grown}, x -> x.ends > 0))"), "event_sequences")
        counts = dict(map(tuple, longer.groupBy("sequence").agg(F.sum("n")).collect()))
        found |= counts
        frequent = [sequence for sequence, n in counts.items() if one_in * n >= total]
        if not frequent:
            break
        last = longer.where(F.col("sequence").isin(frequent))
    names = {x: name for name, x in letters.items()}
    rows = [
        (" > ".join(map(names.get, sequence)), len(sequence), n, after := found.get(sequence + letters["purchase"], 0), after / n)
        for sequence, n in found.items()
        if one_in * n >= total
    ]
    return events.sparkSession.createDataFrame(rows, "sequence string, length int, sessions long, purchased_after long, purchase_rate double")


def purchase_propensity(events: DataFrame, today: date = date(2021, 10, 1), days: int = 90, looks_back: int = 2, weight: int = 50) -> DataFrame:
    """Chance of a purchase within ``days`` days from ``today`` for each visitor of the ``days`` days before.

    The same question is asked ``looks_back`` times for earlier days, ``days`` apart, whose answers are known today.
    Visitors who then were alike, by the number of their events (groups double) and earlier purchases, tell the
    chance; groups of few visitors lean towards the chance of all, which counts as ``weight`` visitors.
    """
    micros = 86_400_000_000
    dates = [today - timedelta(days=days * i) for i in range(looks_back + 1)]
    starts = [(day - date(1970, 1, 1)).days * micros for day in dates]
    time, bought = F.col("event_timestamp"), F.col("event_name") == "purchase"
    views = [
        F.struct(
            F.lit(i).alias("past"),
            F.max(F.when(time < at, time)).alias("last"),
            F.max(F.when((time < at) & bought, time)).alias("last_purchase"),
            F.count_if((time < at) & (time >= at - 2 * days * micros)).alias("events"),
            F.bool_or(bought & (time >= at) & (time < at + days * micros)).alias("bought"),
            F.lit(at).alias("at"),
        )
        for i, at in enumerate(starts)
    ]
    alike = ["has_bought", "active"]
    visitors = (
        events.dropna(subset=["user_pseudo_id"])
        .groupBy("user_pseudo_id")
        .agg(F.array(*views).alias("views"))
        .selectExpr("user_pseudo_id", "inline(views)")
        .where(f"last >= at - {days * micros}")
        .selectExpr("user_pseudo_id", "past", "bought", "last_purchase IS NOT NULL AS has_bought", "CAST(log2(events) AS INT) AS active")
    )
    known = visitors.where("past > 0").groupBy(*alike).agg(F.count("*").alias("n"), F.count_if("bought").alias("buyers"))
    share = known.agg(F.expr("coalesce(try_divide(sum(buyers), sum(n)), 0D)"))
    return (
        visitors.where("past = 0")
        .join(known, alike, "left")
        .withColumn("share", share.scalar())
        .selectExpr("user_pseudo_id", f"(coalesce(buyers, 0) + {weight} * share) / (coalesce(n, 0) + {weight}) AS probability", "bought")
    )


def automated_visitors(events: DataFrame, sessions_a_day: float = 2.0, share_of_days: float = 0.5, least_days: int = 30, hours: int = 20) -> DataFrame:
    """Visitors whose traffic comes from programs, with the ``signs`` that tell.

    Signs are several sessions on an average active day, activity on most days of a long time, and activity at
    nearly every hour of the day.  Two signs make a visitor automated.  Events are first counted by hour and by
    session, so a visitor with a large share of them is no burden for one task.
    """
    rows = events.dropna(subset=["user_pseudo_id"]).select(
        "user_pseudo_id", ev.utc_date().alias("day"), F.expr("pmod(event_timestamp, 86400000000) DIV 3600000000").alias("hour"), ev.session_id().alias("session_id")
    )
    times = (
        rows.groupBy("user_pseudo_id", "day", "hour")
        .agg(F.count("*").alias("n"))
        .groupBy("user_pseudo_id")
        .agg(
            F.sum("n").alias("events"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
            F.size(F.collect_set("day")).alias("active_days"), F.size(F.collect_set("hour")).alias("hours_of_day"),
        )
    )
    sessions = rows.dropna(subset=["session_id"]).select(*SESSION).distinct().groupBy("user_pseudo_id").agg(F.count("*").alias("sessions"))
    span = "datediff(last_day, first_day) + 1"
    signs = (
        f"filter(array(IF(sessions >= {sessions_a_day} * active_days, 'several sessions a day', NULL),"
        f" IF({span} >= {least_days} AND active_days >= {share_of_days} * ({span}), 'active on most days', NULL),"
        f" IF(hours_of_day >= {hours}, 'active at all hours', NULL)), x -> x IS NOT NULL)"
    )
    return times.join(sessions, "user_pseudo_id").withColumn("signs", F.expr(signs)).where("size(signs) >= 2")
