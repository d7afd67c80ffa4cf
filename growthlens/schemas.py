"""Schemas of the raw exports and of the loaded tables.

Raw schemas describe the exports exactly as they arrive (dates and most
ids as text).  Loaded schemas describe the typed tables the loaders
write.  Declared text widths mirror the relational tables the exports
were first loaded into; a longer value fails a load.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
N = T.IntegerType()
D = T.DoubleType()
DT = T.DateType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw app-store subscription event export, one row per event.
SUBSCRIBER_EVENTS_RAW = _struct([
    ("subs_id", S),
    ("event_date", S),
    ("app_name", S),
    ("app_apple_id", L),
    ("subscription_name", S),
    ("plan_name", S),
    ("plan_id", S),
    ("duration", S),
    ("subscription_apple_id", L),
    ("subscription_group_id", N),
    ("standard_subscription_duration", S),
    ("subscription_offer_name", S),
    ("promotional_offer_id", S),
    ("subscription_offer_type", S),
    ("subscription_offer_duration", S),
    ("marketing_optin_duration", S),
    ("customer_price", D),
    ("customer_currency", S),
    ("developer_proceeds", D),
    ("customer_price_usd", D),
    ("developer_proceeds_usd", D),
    ("comm_taxes_usd", D),
    ("per_comm_taxes", D),
    ("device", S),
    ("country", S),
    ("subscriber_id", L),
    ("subscriber_id_reset", S),
    ("refund", S),
    ("purchase_date", S),
    ("units", L),
    ("report_date", S),
    ("status", S),
    ("event_type", S),
])

# Loaded subscription table: surrogate id plus the 33 export columns, typed.
SUBSCRIPTIONS = _struct([
    ("id", L),
    ("subs_id", S),
    ("event_date", DT),
    ("app_name", S),
    ("app_apple_id", L),
    ("subscription_name", S),
    ("plan_name", S),
    ("plan_id", S),
    ("duration", S),
    ("subscription_apple_id", L),
    ("subscription_group_id", N),
    ("standard_subscription_duration", S),
    ("subscription_offer_name", S),
    ("promotional_offer_id", S),
    ("subscription_offer_type", S),
    ("subscription_offer_duration", S),
    ("marketing_optin_duration", S),
    ("customer_price", D),
    ("customer_currency", S),
    ("developer_proceeds", N),
    ("customer_price_usd", D),
    ("developer_proceeds_usd", N),
    ("comm_taxes_usd", D),
    ("per_comm_taxes", D),
    ("device", S),
    ("country", S),
    ("subscriber_id", L),
    ("subscriber_id_reset", S),
    ("refund", S),
    ("purchase_date", DT),
    ("units", N),
    ("report_date", DT),
    ("status", S),
    ("event_type", S),
])

# Declared text widths of the loaded subscription table (VARCHAR(n)).
SUBSCRIPTION_WIDTHS: dict[str, int] = {
    "subs_id": 250,
    "app_name": 250,
    "subscription_name": 250,
    "plan_name": 250,
    "plan_id": 250,
    "duration": 250,
    "standard_subscription_duration": 250,
    "subscription_offer_name": 250,
    "promotional_offer_id": 250,
    "subscription_offer_type": 250,
    "subscription_offer_duration": 250,
    "marketing_optin_duration": 250,
    "customer_currency": 50,
    "device": 50,
    "country": 50,
    "subscriber_id_reset": 50,
    "refund": 50,
    "status": 50,
    "event_type": 50,
}

# The three raw date texts are checked against the width of a text column
# as well, so a runaway value is reported before it reaches a date parser.
SUBSCRIPTION_DATE_TEXT_WIDTHS: dict[str, int] = {
    "event_date": 250,
    "purchase_date": 250,
    "report_date": 250,
}

# Raw ad-spend export, one row per campaign, country and day.
AD_SPEND_RAW = _struct([
    ("date", S),
    ("account_id", S),
    ("account_name", S),
    ("campaign_id", S),
    ("country", S),
    ("campaign_name", S),
    ("platform", S),
    ("channel", S),
    ("campaign_type", S),
    ("spend_usd", D),
    ("clicks", D),
    ("impressions", D),
])

# Loaded ad table.
AD_SPEND = _struct([
    ("id", L),
    ("date", DT),
    ("account_id", S),
    ("account_name", S),
    ("campaign_id", S),
    ("country", S),
    ("campaign_name", S),
    ("platform", S),
    ("channel", S),
    ("campaign_type", S),
    ("spend_usd", D),
    ("clicks", D),
    ("impressions", D),
])

AD_SPEND_WIDTHS: dict[str, int] = {
    "account_id": 50,
    "account_name": 250,
    "campaign_id": 50,
    "country": 50,
    "campaign_name": 250,
    "platform": 50,
    "channel": 50,
    "campaign_type": 50,
}

# Saved responses of the live exchange-rate endpoint.
FX_RESPONSES_RAW = _struct([
    ("response_id", L),
    ("received_at", T.TimestampType()),
    ("body", S),
])

# The parts of a response body that matter; anything else is ignored.
FX_BODY = T.StructType([
    T.StructField("source", S, True),
    T.StructField("timestamp", L, True),
    T.StructField("quotes", T.MapType(S, D, True), True),
])

# Flattened rate rows.
FX_RATES = _struct([
    ("currency", S),
    ("rate", D),
    ("base", S),
    ("date", T.TimestampNTZType()),
])

# Raw e-commerce purchase export, one row per purchased item.
SHOP_PURCHASES_RAW = _struct([
    ("user_id", S),
    ("product_id", S),
    ("category", S),
    ("price", D),
    ("discount_pct", N),
    ("final_price", D),
    ("payment_method", S),
    ("purchase_date", S),
])
