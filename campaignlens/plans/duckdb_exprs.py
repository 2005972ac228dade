"""Building blocks for the DuckDB statements that restate the reports.

Each report module has a sibling ``*_sql.py`` holding, as constants, an
independent DuckDB statement of what the report returns over the input
tables registered as views under their own names.  The test suite runs
both and compares.  The exact-rounding expressions here mirror
:mod:`campaignlens.functions.kpi` in DuckDB's dialect (``HUGEINT``
arithmetic, ``//`` integer division), so the comparison checks the Spark
plan, not a shared helper.
"""

from __future__ import annotations


def units(n: str, d: str, mult: int = 1, places: int = 2) -> str:
    """``round(n * mult / d, places)`` half away from zero, in 10**-places, as HUGEINT."""
    num = f"(CAST(({n}) AS HUGEINT) * {mult})"
    den = f"CAST(({d}) AS HUGEINT)"
    scale = 2 * 10**places
    return (
        f"(CASE WHEN {den} = 0 THEN NULL ELSE "
        f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1 ELSE 1 END) * "
        f"((abs({num}) * {scale} + abs({den})) // (2 * abs({den}))) END)"
    )


def ratio(n: str, d: str, mult: int = 1) -> str:
    """Exact KPI as DECIMAL(18,2)."""
    return f"CAST(CAST({units(n, d, mult)} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))"


def kpis(spend: str = "s", impressions: str = "i", clicks: str = "c", value: str = "v", romi_mult: int = 1) -> str:
    return ", ".join(
        [
            f"{ratio(spend, clicks)} AS cpc",
            f"{ratio(spend, impressions, 1000)} AS cpm",
            f"{ratio(clicks, impressions, 100)} AS ctr",
            f"{ratio(f'{value} - {spend}', spend, romi_mult)} AS romi",
        ]
    )


def pct_text(x: str) -> str:
    return f"(CAST({x} AS VARCHAR) || '%')"


def whole_change(cur: str, prev: str) -> str:
    """Whole-number percent change of two DECIMAL(18,2) values, as text."""
    return pct_text(units(f"(({cur}) - ({prev})) * 10000", f"({prev}) * 100", 1, 0))


def rate_text(steps: str, total: str) -> str:
    """Double share in percent, 2 places, shortest text without a trailing .0."""
    return (
        f"(regexp_replace(CAST(round((CAST({steps} AS DOUBLE) / NULLIF({total}, 0)) * 100, 2) AS VARCHAR), "
        f"'\\.0$', '') || '%')"
    )


def param(key: str, field: str, params: str = "event_params") -> str:
    hits = f"list_filter({params}, lambda p: p.key = '{key}')"
    return f"(CASE WHEN len({hits}) > 1 THEN error('repeated parameter') ELSE {hits}[1].value.{field} END)"


def session_key() -> str:
    return f"(user_pseudo_id || CAST({param('ga_session_id', 'int_value')} AS VARCHAR))"


def utc_date(ts: str = "event_timestamp") -> str:
    return f"CAST(make_timestamp({ts}) AS DATE)"


def raw_tag(key: str = "utm_campaign", col: str = "url_parameters") -> str:
    return f"NULLIF(regexp_extract({col}, '{key}=([^&#$]+)', 1), '')"


def sums(cols: dict[str, str]) -> str:
    return ", ".join(f"CAST(sum({c}) AS BIGINT) AS {alias}" for alias, c in cols.items())
