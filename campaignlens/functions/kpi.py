"""Exact KPI expressions and their text forms.

KPIs are ratios of group sums, rounded half away from zero.  Rounding a
decimal or double quotient rounds twice (once to the quotient's scale,
once to the report's), which goes wrong near half-cent boundaries when the
denominator is large.  Instead we round in integers:

    round(n / d, p) == sign(n / d) * floor((2 * |n| * 10**p + |d|) / (2 * |d|)) / 10**p

computed on ``decimal(38,0)``, where ``floor(a / b)`` is taken exactly as
``(a - a % b) / b``.  A KPI too large for its ``decimal(18, p)`` type is
NULL rather than an error that would stop the whole report.  Everything is
a JVM expression, so it stays inside whole-stage code generation.

Each KPI is written as one Spark SQL expression over column names and
parsed once with ``F.expr``: building the same tree from ``pyspark.sql.
functions`` calls costs one Python-to-JVM call per node, which adds up to a
noticeable share of a small report's run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_TYPE = "decimal(18,2)"

_WIDE = "DECIMAL(38,0)"


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def rounded_units_sql(num: str, den: str, places: int = 2) -> str:
    """SQL for ``round(num / den, places)`` half away from zero, counted in 10**-places.

    ``num`` and ``den`` are SQL expressions.  The result is a
    ``decimal(38,0)``; NULL when either side is NULL or ``den`` is 0.
    """
    n = f"CAST({num} AS {_WIDE})"
    d = f"CAST({den} AS {_WIDE})"
    b = f"abs(nullif({d}, CAST(0 AS {_WIDE})))"
    top = f"(abs({n}) * CAST({2 * 10**places} AS {_WIDE}) + {b})"
    bottom = f"({b} * CAST(2 AS {_WIDE}))"
    # The remainder makes the division exact, so no rounding can creep in.
    magnitude = f"CAST(({top} - {top} % {bottom}) / {bottom} AS {_WIDE})"
    # One magnitude times a sign keeps the generated code small.
    return f"({magnitude} * CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"


def _units_to_decimal_sql(units: str, places: int) -> str:
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST({units} * {step}BD AS DECIMAL(18,{places}))"


def exact_ratio_sql(num: str, den: str, multiplier: int = 1, places: int = 2) -> str:
    """SQL for ``round(num * multiplier / den, places)`` half away from zero, as ``decimal(18, places)``.

    NULL when the denominator is 0 or NULL, or the numerator is NULL.  A result
    that does not fit ``decimal(18, places)`` stops the job with Spark's error for
    numbers out of range.

    Spark's decimal division keeps ``scale`` digits (set by the operand
    types).  A ratio n/d that is not exactly on a rounding boundary lies at
    least 1/(2 d 10**places) from it, so rounding the quotient once more is
    exact while d < 10**(scale - places).  Below that bound the cheap
    division is used; beyond it, integer rounding.
    """
    n = f"CAST({num} AS DECIMAL(20,0))"
    precision = 20
    if multiplier != 1:
        digits = len(str(multiplier))
        n = f"({n} * CAST({multiplier} AS DECIMAL({digits},0)))"
        precision = 20 + digits + 1
    d = f"CAST({den} AS DECIMAL(19,0))"
    scale = 38 - precision
    native = f"CAST(round(try_divide({n}, {d}), {places}) AS DECIMAL(18,{places}))"
    wide = _units_to_decimal_sql(rounded_units_sql(n, d, places), places)
    return f"CASE WHEN abs({d}) < {10 ** (scale - places)} THEN {native} ELSE {wide} END"


def exact_ratio(num: str, den: str, multiplier: int = 1, places: int = 2) -> Column:
    """:func:`exact_ratio_sql` over two column names."""
    return F.expr(exact_ratio_sql(ident(num), ident(den), multiplier, places))


def _percent_text_sql(x: str) -> str:
    return f"concat(CAST({x} AS STRING), '%')"


def cpc(spend: str, clicks: str) -> Column:
    """Cost per click."""
    return exact_ratio(spend, clicks)


def cpm(spend: str, impressions: str) -> Column:
    """Cost per thousand impressions."""
    return exact_ratio(spend, impressions, 1000)


def ctr(clicks: str, impressions: str, text: bool = False) -> Column:
    """Click-through rate as a percent number (``text=True``: ``'14.38%'``)."""
    sql = exact_ratio_sql(ident(clicks), ident(impressions), 100)
    return F.expr(_percent_text_sql(sql) if text else sql)


def romi(value: str, spend: str, percent: bool = False, text: bool = False) -> Column:
    """Return on marketing investment, ``(value - spend) / spend``.

    ``percent=False`` gives a ratio (``0.50``); ``True`` gives percent
    points (``50.00``), and ``text=True`` percent text (``'50.00%'``).
    """
    gain = f"(CAST({ident(value)} AS DECIMAL(20,0)) - CAST({ident(spend)} AS DECIMAL(20,0)))"
    sql = exact_ratio_sql(gain, ident(spend), 100 if percent or text else 1)
    return F.expr(_percent_text_sql(sql) if text else sql)


def percent_text(name: str) -> Column:
    """A number column followed by ``%``; NULL in gives NULL out (``9.00%``, ``-200%``)."""
    return F.expr(_percent_text_sql(ident(name)))


def whole_percent_change(current: str, previous: str) -> Column:
    """``round((current / previous - 1) * 100)`` half away from zero, as ``'50%'``.

    NULL when either value is NULL or ``previous`` is 0.
    """
    c, p = ident(current), ident(previous)
    # Both inputs have two decimals: scale to integers before dividing.
    units = rounded_units_sql(f"(({c} - {p}) * 10000)", f"({p} * 100)", places=0)
    return F.expr(_percent_text_sql(units))


def double_rate_text(steps: str, total: str) -> Column:
    """Share of ``total`` in percent as floating point text: ``'50%'``, ``'12.5%'``.

    Divides in double, multiplies by 100 and rounds to two places half away
    from zero, then prints the shortest text without a trailing ``.0``.
    NULL when ``total`` is 0 or NULL.
    """
    s, t = ident(steps), ident(total)
    rate = f"round(try_divide(CAST({s} AS DOUBLE), CAST(nullif({t}, 0) AS DOUBLE)) * 100, 2)"
    return F.expr(_percent_text_sql(f"regexp_replace(CAST({rate} AS STRING), '\\\\.0$', '')"))
