"""Operators over the daily ad facts: labelling, cleaning, naming and stacking.

Dimension joins are plain left equi-joins without a broadcast hint.  Spark
broadcasts a dimension only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks
the real size at run time); a dimension that outgrows it falls back to a
sort-merge join, where adaptive skew handling splits a hot campaign's
partition.  Nothing is broadcast on trust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.sources.schemas import MEASURES
from campaignlens.sources.tables import AdTables

FACEBOOK = "Facebook"
GOOGLE = "Google"
FACEBOOK_ADS = "Facebook ads"
GOOGLE_ADS = "Google ads"


def tag_source(df: DataFrame, name: str, label: str) -> DataFrame:
    """Add a constant platform label column."""
    return df.withColumn(name, F.lit(label))


def zero_fill(df: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Count NULL measures as 0."""
    return df.fillna(0, subset=list(measures))


def filter_nonzero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every column is non-NULL and non-zero."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c) != 0 for c in cols]))


def filter_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def enrich_by_id(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Add the dimension's columns by id; an unknown id gives NULLs.

    An id listed n times in the dimension gives n copies of the fact row.
    """
    return fact.join(dim, on=key, how="left")


def enrich_by_name(fact: DataFrame, dim: DataFrame, name: str) -> DataFrame:
    """Replace ``fact[name]`` by the dimension's equal name (exact match).

    A name missing from the dimension becomes NULL.  A name listed n times counts
    n-fold: the row's measures are multiplied, which leaves sums as n copies of the
    row would, without the copies.
    """
    names = dim.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("_copies")).withColumn("_known", F.col(name))
    joined = fact.join(names, name, "left").withColumn(name, F.col("_known"))
    times = F.coalesce("_copies", F.lit(1))
    return joined.withColumns({m: F.col(m) * times for m in MEASURES}).drop("_copies", "_known")


def union_sources(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def platform_rows(
    ads: AdTables,
    label: str = "platform",
    labels: tuple[str, str] = (FACEBOOK, GOOGLE),
    cols: list[str] | None = None,
) -> DataFrame:
    """Both exports stacked with a platform label and their own identifiers.

    Facebook rows carry ``campaign`` / ``adset`` from the ids, Google rows
    from the names.
    """
    fb = ads.fb.select(
        F.lit(labels[0]).alias(label),
        "ad_date",
        F.col("campaign_id").alias("campaign"),
        F.col("adset_id").alias("adset"),
        "url_parameters",
        *MEASURES,
    )
    google = ads.google.select(
        F.lit(labels[1]).alias(label),
        "ad_date",
        F.col("campaign_name").alias("campaign"),
        F.col("adset_name").alias("adset"),
        "url_parameters",
        *MEASURES,
    )
    out = union_sources(fb, google)
    return out if cols is None else out.select(*cols)


def named_ad_rows(
    ads: AdTables,
    campaign: bool = True,
    adset: bool = True,
    google_via_dims: bool = False,
    label: str = "media_source",
    labels: tuple[str, str] = (FACEBOOK_ADS, GOOGLE_ADS),
) -> DataFrame:
    """Both exports with display names, stacked and labelled.

    Facebook rows take ``campaign_name`` / ``adset_name`` from the
    dimensions by id.  Google rows keep their own names, or with
    ``google_via_dims=True`` swap them for the equal dimension names; then only
    sums of their measures are meaningful, see :func:`enrich_by_name`.
    Only the requested names are joined.
    """
    fb = ads.fb
    google = ads.google
    name_cols = []
    if adset:
        fb = enrich_by_id(fb, ads.adsets, "adset_id")
        if google_via_dims:
            google = enrich_by_name(google, ads.adsets, "adset_name")
        name_cols.append("adset_name")
    if campaign:
        fb = enrich_by_id(fb, ads.campaigns, "campaign_id")
        if google_via_dims:
            google = enrich_by_name(google, ads.campaigns, "campaign_name")
        name_cols.insert(0, "campaign_name")
    cols = ["ad_date", *name_cols, "url_parameters", *MEASURES]
    return union_sources(
        tag_source(fb.select(*cols), label, labels[0]),
        tag_source(google.select(*cols), label, labels[1]),
    )


def utm_rows(ads: AdTables) -> DataFrame:
    """Both exports stacked with only the date, link parameters and measures."""
    cols = ["ad_date", "url_parameters", *MEASURES]
    return union_sources(ads.fb.select(*cols), ads.google.select(*cols))
