"""KPI ratios equal exact fractions rounded half away from zero, for any operands."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campaignlens.functions import kpi


def half_away(fr: Fraction, places: int) -> Decimal:
    scaled = abs(fr) * 10**places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return Decimal(whole if fr >= 0 else -whole).scaleb(-places)


pairs = st.lists(
    st.tuples(
        st.integers(min_value=-(10**15), max_value=10**15),
        st.one_of(st.integers(min_value=-(10**6), max_value=10**6), st.integers(min_value=10**10, max_value=10**18)),
    ),
    min_size=1,
    max_size=200,
)


def in_range(n: int, d: int) -> bool:
    """Whether a ratio fits the KPI type even in thousandths."""
    return d == 0 or abs(Fraction(n * 1000, d)) < 10**16 - 1


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_exact_ratio_matches_fractions(spark, rows):
    df = spark.createDataFrame([row for row in rows if in_range(*row)] or [(1, 1)], "n long, d long")
    for mult in (1, 100, 1000):
        for r in df.select("n", "d", kpi.exact_ratio("n", "d", mult).alias("x")).collect():
            assert r.x == (half_away(Fraction(r.n * mult, r.d), 2) if r.d else None), (mult, r.n, r.d)


@pytest.mark.parametrize("row", [(10**14, 1), (-(10**14), 1)])
def test_out_of_range_ratio_stops_the_job(spark, row):
    df = spark.createDataFrame([row], "n long, d long")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        df.select(kpi.exact_ratio("n", "d", 1000)).collect()


def test_huge_percent_change_is_exact_text(spark):
    df = spark.createDataFrame([(Decimal("99999999999999.99"), Decimal("0.01"))], "c decimal(18,2), p decimal(18,2)")
    got = df.select(kpi.whole_percent_change("c", "p").alias("t")).collect()[0].t
    assert got == str(round(Fraction(9999999999999999 - 1, 1) * 100)) + "%"


def test_boundary_cases_on_both_sides_of_the_cheap_path(spark):
    rows = [(10**13 + 5, 2 * 10**13), (1, 200), (3, 200), (-1, 8), (23, 160), (5 * 10**15 + 1, 10**18)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.x for r in df.select(kpi.exact_ratio("n", "d", 1000).alias("x")).collect()]
    assert got == [half_away(Fraction(n * 1000, d), 2) for n, d in rows]
