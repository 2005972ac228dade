"""Aggregation operators.

All of them are ``groupBy().agg()`` over Spark built-ins, so every one gets
a partial (map-side) aggregate before the shuffle: a campaign or visitor
holding a third of the rows is first collapsed inside each input task.
Distinct counts over several conditions are written as two aggregations
(per group and key, then per group) instead of several ``count(DISTINCT)``
columns, which Spark would plan with an ``Expand`` that copies every row
once per distinct expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import kpi


def group_totals(
    df: DataFrame, keys: list, measures: list[str], prefix: str = "ttl_", extra: list[Column] = ()
) -> DataFrame:
    """Sums per group; an all-NULL group sums to NULL."""
    aggs = [F.sum(m).alias(f"{prefix}{m}") for m in measures]
    return df.groupBy(*keys).agg(*aggs, *extra)


def ratio_kpis(
    df: DataFrame,
    spend: str = "ttl_spend",
    impressions: str = "ttl_impressions",
    clicks: str = "ttl_clicks",
    value: str = "ttl_value",
    romi_percent: bool = False,
    which: tuple[str, ...] = ("cpc", "cpm", "ctr", "romi"),
) -> DataFrame:
    """Add CPC, CPM, CTR and ROMI from group sums (exact, NULL on a 0 denominator)."""
    exprs = {
        "cpc": lambda: kpi.cpc(spend, clicks),
        "cpm": lambda: kpi.cpm(spend, impressions),
        "ctr": lambda: kpi.ctr(clicks, impressions),
        "romi": lambda: kpi.romi(value, spend, percent=romi_percent),
    }
    return df.withColumns({name: exprs[name]() for name in which})


def kpi_report(
    df: DataFrame,
    keys: list,
    measures: list[str] = ("spend", "impressions", "clicks", "value"),
    romi_percent: bool = False,
) -> DataFrame:
    """Totals and the four KPIs per group."""
    return ratio_kpis(group_totals(df, keys, list(measures)), romi_percent=romi_percent)


def filter_groups(totals: DataFrame, predicate: Column) -> DataFrame:
    """Keep aggregated groups by a condition on their totals (SQL ``HAVING``)."""
    return totals.where(predicate)


def group_stats(df: DataFrame, keys: list, col: str, prefix: str) -> DataFrame:
    """Exact mean (2 places), max, min, row count and non-NULL count of a column."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(col).alias("_n"),
            F.sum(col).alias("_sum"),
            F.max(col).alias(f"max_{prefix}"),
            F.min(col).alias(f"min_{prefix}"),
        )
        .withColumn(f"average_{prefix}", kpi.exact_ratio("_sum", "_n"))
        .withColumnRenamed("_n", f"{prefix}_rows")
        .drop("_sum")
    )


def distinct_values(df: DataFrame, cols: list) -> DataFrame:
    """``GROUP BY`` with no aggregate."""
    return df.select(*cols).distinct()


def session_flags(df: DataFrame, keys: list, session: str, steps: dict[str, Column]) -> DataFrame:
    """One row per group and session key with a boolean per step.

    ``steps`` maps an output flag name to a row predicate.  NULL session
    keys form their own row so that a group whose events all lack a key
    still exists downstream.
    """
    return df.groupBy(*keys, session).agg(
        *[F.bool_or(pred).alias(name) for name, pred in steps.items()]
    )


def count_sessions(df: DataFrame, keys: list, session: str, name: str = "sessions") -> DataFrame:
    """Exact distinct non-NULL session keys per group (a group of only NULL keys counts 0)."""
    return df.groupBy(*keys).agg(F.count_distinct(session).alias(name))


def funnel_counts(
    df: DataFrame,
    keys: list,
    session: str,
    steps: dict[str, Column],
    sessions_name: str = "sessions",
) -> DataFrame:
    """Distinct non-NULL sessions per group and, per step, distinct sessions with it.

    Steps are independent: a session counts for a step if any of its rows
    in the group matches, whatever the order.
    """
    flags = session_flags(df, keys, session, steps)
    has_key = F.col(session).isNotNull()
    return flags.groupBy(*keys).agg(
        F.count(session).alias(sessions_name),
        *[F.count_if(has_key & F.col(name)).alias(name) for name in steps],
    )
