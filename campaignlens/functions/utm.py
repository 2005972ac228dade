"""UTM tag expressions over the ad link query string.

A tag is the first non-empty run of characters other than ``&``, ``#`` and
``$`` right after ``<name>=`` (case-sensitive, unanchored).  Spark's
``regexp_extract`` returns ``''`` when nothing matches, so an empty result
becomes NULL; the pattern itself never captures an empty run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTM_KEYS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]

# Tags at most this long are plain text in the source data; longer ones are
# percent-encoded and get decoded by the daily report's rule.
DEFAULT_DECODE_OVER = 14

# The literal tag that export tools write for a missing campaign.
MISSING_TAG = "nan"


def url_param(url_parameters: Column, key: str) -> Column:
    """Raw value of ``key`` in a query string, or NULL."""
    pattern = key.replace(".", r"\.") + "=([^&#$]+)"
    return F.nullif(F.regexp_extract(url_parameters, pattern, 1), F.lit(""))


def raw_campaign(url_parameters: Column) -> Column:
    return url_param(url_parameters, "utm_campaign")


def decode_tag(tag: Column) -> Column:
    """Percent-decode a tag once.

    ``+`` becomes a space and ``%XX`` escapes become bytes read as UTF-8
    (invalid sequences give U+FFFD).  A ``%`` without two hex digits after
    it makes the whole result NULL.
    """
    malformed = tag.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(~malformed, F.try_url_decode(tag))


def normalize_tag(tag: Column, decode_over: int | None = DEFAULT_DECODE_OVER) -> Column:
    """Campaign label for reporting.

    ``'nan'`` (exactly) means no campaign and becomes NULL.  Tags longer
    than ``decode_over`` characters are decoded (``0`` decodes all of them,
    ``None`` none).  The result is lower-cased, so ``'NaN'`` survives as
    ``'nan'``.
    """
    if decode_over is None:
        label = tag
    else:
        label = F.when(F.length(tag) > decode_over, decode_tag(tag)).otherwise(tag)
    return F.lower(F.when(tag == F.lit(MISSING_TAG), F.lit(None).cast("string")).otherwise(label))
