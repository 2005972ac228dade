"""Sorts, top-k and previews.

``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge, so a top-k never
sorts or moves the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; ties are cut by the later columns."""
    return df.orderBy(*order).limit(k)


def sort_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Global sort (range-partitioned, so it scales with the data)."""
    return df.orderBy(*order)


def preview_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order`` for a stable preview."""
    return df.limit(n) if order is None else df.orderBy(*order).limit(n)
