"""Declared input schemas.

Reading with a declared schema avoids schema inference on every file and
pins the types the reports rely on: integer measures, a date-typed
``ad_date`` and ``table_suffix`` kept as text (partition inference would
turn it into an integer and change how the shard bounds compare).
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MEASURES = ["spend", "impressions", "reach", "clicks", "leads", "value"]


def _measures():
    return [StructField(m, LongType()) for m in MEASURES]


FB_ADS_DAILY = StructType(
    [
        StructField("ad_date", DateType()),
        StructField("campaign_id", StringType()),
        StructField("adset_id", StringType()),
        StructField("url_parameters", StringType()),
        *_measures(),
    ]
)

GOOGLE_ADS_DAILY = StructType(
    [
        StructField("ad_date", DateType()),
        StructField("campaign_name", StringType()),
        StructField("adset_name", StringType()),
        StructField("url_parameters", StringType()),
        *_measures(),
    ]
)

FB_CAMPAIGN_DIM = StructType(
    [StructField("campaign_id", StringType()), StructField("campaign_name", StringType())]
)

FB_ADSET_DIM = StructType(
    [StructField("adset_id", StringType()), StructField("adset_name", StringType())]
)

EVENT_PARAM = StructType(
    [
        StructField("key", StringType()),
        StructField(
            "value",
            StructType(
                [StructField("string_value", StringType()), StructField("int_value", LongType())]
            ),
        ),
    ]
)

WEB_EVENTS = StructType(
    [
        StructField("event_timestamp", LongType()),
        StructField("user_pseudo_id", StringType()),
        StructField("event_name", StringType()),
        StructField("event_params", ArrayType(EVENT_PARAM)),
        StructField("geo", StructType([StructField("country", StringType())])),
        StructField("device", StructType([StructField("category", StringType())])),
        StructField(
            "traffic_source",
            StructType(
                [
                    StructField("source", StringType()),
                    StructField("medium", StringType()),
                    StructField("name", StringType()),
                ]
            ),
        ),
        StructField("table_suffix", StringType()),
    ]
)

ITEM = StructType(
    [
        StructField("item_id", StringType()),
        StructField("item_name", StringType()),
        StructField("item_category", StringType()),
        StructField("price", LongType()),
        StructField("quantity", LongType()),
    ]
)

WEB_EVENT_ITEMS = StructType(
    [
        StructField("event_timestamp", LongType()),
        StructField("user_pseudo_id", StringType()),
        StructField("event_name", StringType()),
        StructField("ga_session_id", LongType()),
        StructField("transaction_id", StringType()),
        StructField("items", ArrayType(ITEM)),
        StructField("table_suffix", StringType()),
    ]
)

CAMPAIGN_RATES = StructType(
    [
        StructField("platform", StringType()),
        StructField("campaign", StringType()),
        StructField("currency", StringType()),
        StructField("valid_from", DateType()),
        StructField("rate_micros", LongType()),
    ]
)

TABLE_SCHEMAS = {
    "fb_ads_daily": FB_ADS_DAILY,
    "google_ads_daily": GOOGLE_ADS_DAILY,
    "fb_campaign_dim": FB_CAMPAIGN_DIM,
    "fb_adset_dim": FB_ADSET_DIM,
    "web_events": WEB_EVENTS,
    "web_event_items": WEB_EVENT_ITEMS,
    "campaign_rates": CAMPAIGN_RATES,
}
