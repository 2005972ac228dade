"""Period, comparison and streak operators.

Windows only ever run over already aggregated rows (one row per entity and
period, or per entity and distinct day), so a window partition holds at
most one row per calendar period of the entity however many fact rows a
hot campaign has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions import kpi


def period_start(date: Column, grain: str) -> Column:
    """First day of the calendar ``'week'`` (Monday) or ``'month'``; NULL stays NULL."""
    return F.trunc(date, grain)


def period_totals(df: DataFrame, date: str, grain: str, keys: list, measures: list[str], period: str | None = None) -> DataFrame:
    """Sums of ``measures`` per calendar ``grain`` period of ``date`` and ``keys``.

    The period column is named ``period`` (default: the grain's name); a
    NULL date gives a NULL period, kept as its own group.
    """
    period = period or grain
    rows = df.withColumn(period, period_start(F.col(date), grain))
    return rows.groupBy(period, *keys).agg(*[F.sum(m).alias(m) for m in measures])


def _ordered(keys: list[str], period: str):
    return Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_last())


def period_delta(df: DataFrame, keys: list[str], period: str, col: str, out: str) -> DataFrame:
    """``col`` minus the previous period's ``col`` (0 when there is none)."""
    prev = F.lag(col).over(_ordered(keys, period))
    return df.withColumn(out, F.col(col) - F.coalesce(prev, F.lit(0)))


def period_pct_change(
    df: DataFrame, keys: list[str], period: str, cols: dict[str, str]
) -> DataFrame:
    """Whole-number percent change from the previous observed period, as text.

    ``cols`` maps an input column to its output column.  NULL without a
    previous row, with a NULL value, or when the previous value is 0.
    """
    w = _ordered(keys, period)
    prev = {c: f"_prev_{c}" for c in cols}
    with_prev = df.withColumns({p: F.lag(c).over(w) for c, p in prev.items()})
    return with_prev.withColumns(
        {out: kpi.whole_percent_change(c, prev[c]) for c, out in cols.items()}
    ).drop(*prev.values())


def sequence_rows(df: DataFrame, keys: list[str], period: str, out: str = "seq") -> DataFrame:
    return df.withColumn(out, F.row_number().over(_ordered(keys, period)))


def activity_streaks(df: DataFrame, keys: list[str], date: str = "ad_date") -> DataFrame:
    """Gaps and islands: one row per maximal run of consecutive active days.

    Input rows are (keys, date); repeats are removed first.  Consecutive
    days minus their rank within the entity share one anchor date, so a run
    is a group of (keys, anchor).  Returns ``start_date``, ``end_date`` and
    ``duration_day``.
    """
    days = df.select(*keys, F.col(date).cast("date").alias("_day")).where(F.col("_day").isNotNull()).distinct()
    ranked = sequence_rows(days, keys, "_day", "_seq").withColumn("_anchor", F.expr("date_sub(_day, _seq)"))
    return ranked.groupBy(*keys, "_anchor").agg(
        F.min("_day").alias("start_date"),
        F.max("_day").alias("end_date"),
        F.count(F.lit(1)).alias("duration_day"),
    ).drop("_anchor")
