"""Campaign money: billed amounts, unusual spend, and what the store itself measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions import events as ev
from campaignlens.functions import kpi
from campaignlens.functions.utm import MISSING_TAG, decode_tag, raw_campaign
from campaignlens.operators.ads import platform_rows, utm_rows
from campaignlens.operators.windows import period_start
from campaignlens.plans.shop_reports import SESSION, campaign_sessions, transactions
from campaignlens.sources.tables import AdTables

CAMPAIGN = ["platform", "campaign"]


def campaign_billing_amounts(ads: AdTables, rates: DataFrame) -> DataFrame:
    """Monthly spend and value of each campaign in its billing currency, at each day's rate.

    The latest rate that began on or before a day holds; days without one have the NULL currency.
    """
    days = (
        platform_rows(ads)
        .where("ad_date IS NOT NULL")
        .groupBy(*CAMPAIGN, "ad_date")
        .agg(*(F.sum(c).alias(c) for c in ("spend", "value", "clicks", "impressions")))
    )
    periods = (
        rates.groupBy(*CAMPAIGN, "valid_from")
        .agg(F.min(F.struct((-F.col("rate_micros")).alias("least"), "currency")).alias("rate"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*CAMPAIGN).orderBy("valid_from")))
        .select(F.struct(*CAMPAIGN).alias("billed"), "valid_from", "valid_to", "rate.currency", (-F.col("rate.least")).alias("rate_micros"))
    )
    holds = (F.struct(*CAMPAIGN) == F.col("billed")) & F.expr("ad_date >= valid_from AND (valid_to IS NULL OR ad_date < valid_to)")
    amount = "sum(CAST(coalesce({}, 0) AS DECIMAL(19,0)) * CAST(rate_micros AS DECIMAL(19,0)))"
    months = (
        days.join(periods, holds, "left")
        .groupBy(period_start(F.col("ad_date"), "month").alias("month"), *CAMPAIGN, "currency")
        .agg(
            F.coalesce(F.sum("spend"), F.lit(0)).alias("exported_spend"),
            F.expr(amount.format("spend")).alias("spend_millionths"),
            F.expr(amount.format("value")).alias("value_millionths"),
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
        )
    )

    def ratio(per: str, millions: int) -> str:
        wide = f"CAST({per} AS DECIMAL(28,0)) * {millions}"
        return f"CAST({kpi.rounded_units_sql('spend_millionths', wide)} * 0.01BD AS DECIMAL(18,2))"

    return months.selectExpr(
        "month", *CAMPAIGN, "currency", "exported_spend",
        "CAST(spend_millionths * 0.000001BD AS DECIMAL(38,6)) AS billed_spend",
        "CAST(value_millionths * 0.000001BD AS DECIMAL(38,6)) AS billed_value",
        f"{ratio('clicks', 1_000_000)} AS billed_cpc",
        f"{ratio('impressions', 1_000)} AS billed_cpm",
    )


def campaign_spend_anomalies(ads: AdTables, days: int = 28, least_days: int = 7, most_deviations: float = 3.0) -> DataFrame:
    """Each campaign's daily spend against its own previous ``days`` calendar days, unusual ones flagged."""
    daily = (
        platform_rows(ads)
        .where("ad_date IS NOT NULL")
        .groupBy(*CAMPAIGN, "ad_date")
        .agg(F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"))
    )
    before = Window.partitionBy(*CAMPAIGN).orderBy(F.unix_date("ad_date")).rangeBetween(-days, -1)
    varies = F.min("spend").over(before) < F.max("spend").over(before)
    scored = daily.withColumns({
        "baseline_days": F.count("spend").over(before),
        "baseline_mean": F.avg("spend").over(before),
        "baseline_stddev": F.stddev_samp("spend").over(before),
        "_varies": varies,
    }).withColumn("z_score", F.when(F.col("_varies"), (F.col("spend") - F.col("baseline_mean")) / F.col("baseline_stddev")))
    unusual = (F.col("baseline_days") >= least_days) & (F.abs("z_score") > most_deviations)
    return scored.drop("_varies").withColumn("is_anomaly", F.coalesce(unusual, F.lit(False)))


def campaign_spend_forecast(ads: AdTables) -> DataFrame:
    """Each campaign's expected daily spend by exponential smoothing of its own history.

    The series runs from a campaign's first day to the latest day of all, days without rows being 0.  The level moves
    by a share ``alpha`` of each day's error; of nine shares the one with the least error counts.  ``rmse`` is the usual
    error of the next day's forecast.
    """
    daily = (
        platform_rows(ads)
        .where("ad_date IS NOT NULL")
        .groupBy(*CAMPAIGN, "ad_date")
        .agg(F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("spend"))
    )
    until_next = "datediff(coalesce(get(rows, i + 1).ad_date, date_add(latest, 1)), row.ad_date)"
    smoothed = """transform(array(0.1D, 0.2D, 0.3D, 0.4D, 0.5D, 0.6D, 0.7D, 0.8D, 0.9D), alpha -> aggregate(
        slice(series, 2, size(series)), struct(series[0] AS level, 0D AS squares),
        (at, spend) -> struct(at.level + alpha * (spend - at.level) AS level, at.squares + (spend - at.level) * (spend - at.level) AS squares),
        at -> struct(at.squares, alpha, at.level)))"""
    return (
        daily.groupBy(*CAMPAIGN)
        .agg(F.array_sort(F.collect_list(F.struct("ad_date", "spend"))).alias("rows"))  # as many as there are days
        .withColumn("latest", daily.agg(F.max("ad_date")).scalar())
        .selectExpr(*CAMPAIGN, f"flatten(transform(rows, (row, i) -> concat(array(row.spend), array_repeat(0D, {until_next} - 1)))) AS series")
        .selectExpr(*CAMPAIGN, "CAST(size(series) AS BIGINT) AS days", f"array_min({smoothed}) AS best")
        .selectExpr(*CAMPAIGN, "days", "best.alpha", "round(sqrt(try_divide(best.squares, days - 1)), 6) AS rmse", "round(best.level, 6) AS daily_forecast")
    )


def campaign_marginal_return(ads: AdTables, least_weeks: int = 3) -> DataFrame:
    """What one more unit of weekly spend came with in value, against the average return.

    The marginal return is the slope of a straight line through a campaign's weeks.
    """
    weeks = (
        platform_rows(ads)
        .where("ad_date IS NOT NULL")
        .groupBy(*CAMPAIGN, period_start(F.col("ad_date"), "week").alias("week"))
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("spend", "value")))
    )
    varies = f"count(*) >= {least_weeks} AND min(spend) < max(spend)"
    correlation = "try_divide(covar_pop(spend, value), stddev_pop(spend) * stddev_pop(value))"  # corr() fails on equal values
    return weeks.groupBy(*CAMPAIGN).agg(
        F.count("*").alias("weeks"),
        F.expr("round(try_divide(sum(value), sum(spend)), 6)").alias("average_return"),
        F.expr(f"round(IF({varies}, regr_slope(value, spend), NULL), 6)").alias("marginal_return"),
        F.expr(f"round(IF({varies} AND min(value) < max(value), {correlation}, NULL), 6)").alias("correlation"),
    )


def _label(tag: Column) -> Column:
    return F.lower(F.btrim(decode_tag(tag), F.lit(" \t\n\x0b\f\r")))


def campaign_web_return(ads: AdTables, events: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly ad spend of each campaign against sessions, transactions and revenue that the store measured."""
    spent = utm_rows(ads).where("ad_date IS NOT NULL").select(
        period_start(F.col("ad_date"), "month").alias("month"), _label(raw_campaign(F.col("url_parameters"))).alias("campaign"),
        "spend", "clicks", F.col("value").alias("reported_value"),
    )
    bought = (
        transactions(items.withColumnRenamed("ga_session_id", "session_id"), [*SESSION, "transaction_id"])
        .groupBy(*SESSION)
        .agg(F.count("*").alias("transactions"), F.sum("revenue").alias("revenue"))
    )
    measured = campaign_sessions(events).where("campaign IS NOT NULL").join(bought, SESSION, "left").select(
        period_start(ev.utc_date(F.col("time")), "month").alias("month"), _label(F.col("campaign")).alias("campaign"),
        F.lit(1).alias("sessions"), "transactions", "revenue",
    )
    sums = ["spend", "clicks", "reported_value", "sessions", "transactions", "revenue"]
    return (
        spent.unionByName(measured, allowMissingColumns=True)
        .where(F.col("campaign") != MISSING_TAG)
        .groupBy("month", "campaign")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
        .withColumns({
            "cost_per_transaction": kpi.exact_ratio("spend", "transactions"),
            "reported_romi": kpi.romi("reported_value", "spend"),
            "measured_romi": kpi.romi("revenue", "spend"),
        })
    )
