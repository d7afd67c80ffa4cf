"""Typing of the raw exports.

These functions are pure projections (no shuffle): the loaders in
``growthlens.sources.tables`` add ids, validate and write them, and the
reports call them directly on the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens import schemas
from growthlens.functions import (
    day_first_date,
    epoch_to_timestamp,
    lenient_date,
    missing_to_null,
    month_name,
    nan_to_null,
    round_half_away_int,
)
from growthlens.functions.text import MISSING_TOKENS

_SUBS_DOUBLES = ("customer_price", "customer_price_usd", "comm_taxes_usd", "per_comm_taxes")
_SUBS_ROUNDED = ("developer_proceeds", "developer_proceeds_usd")


def typed_subscriptions(raw: DataFrame) -> DataFrame:
    """Subscription export typed as the loaded table (``id`` is kept when present).

    ``event_date`` and ``report_date`` are ISO days; ``purchase_date`` is read
    leniently.  Proceeds are rounded half away from zero to int, NaN in any
    double becomes null, and text is kept byte for byte.
    """
    cols = [F.col("id").cast("long")] if "id" in raw.columns else []
    for field in schemas.SUBSCRIPTIONS.fields:
        name = field.name
        if name == "id":
            continue
        c = F.col(name)
        if name in ("event_date", "report_date"):
            c = F.to_date(c, "yyyy-MM-dd")
        elif name == "purchase_date":
            c = lenient_date(c)
        elif name in _SUBS_ROUNDED:
            c = round_half_away_int(nan_to_null(c))
        elif name in _SUBS_DOUBLES:
            c = nan_to_null(c)
        elif name in ("units",):
            c = c.cast("int")
        c = c.cast(field.dataType)
        cols.append(c.alias(name))
    return raw.select(*cols)


def typed_ad_spend(raw: DataFrame) -> DataFrame:
    """Ad-spend export typed as the loaded table (``id`` is kept when present).

    ``date`` is read leniently, the texts ``''`` and ``NaN`` become null in
    every text column, and NaN measures become null.
    """
    cols = [F.col("id").cast("long")] if "id" in raw.columns else []
    for field in schemas.AD_SPEND.fields:
        name = field.name
        if name == "id":
            continue
        c = F.col(name)
        if name == "date":
            c = lenient_date(c)
        elif isinstance(field.dataType, type(schemas.S)):
            c = missing_to_null(c)
        else:
            c = nan_to_null(c)
        cols.append(c.cast(field.dataType).alias(name))
    return raw.select(*cols)


def ios_ad_rows(ads: DataFrame, platform: str = "IOS") -> DataFrame:
    """Typed ad rows of one platform, matched exactly (``iOS`` is not ``IOS``)."""
    return ads.where(F.col("platform") == platform)


def typed_platform_rows(raw: DataFrame, platform: str = "IOS") -> DataFrame:
    """``typed_ad_spend`` of one platform, filtering the raw column first.

    A platform name that is not a missing marker matches the raw text
    exactly when it matches the cleaned one, and a filter on the raw
    column reaches the Parquet scan, where one on the cleaned column (a
    CASE expression) cannot.
    """
    if platform in MISSING_TOKENS:
        return ios_ad_rows(typed_ad_spend(raw), platform)
    return typed_ad_spend(raw.where(F.col("platform") == platform))


def prepared_shop_purchases(raw: DataFrame) -> DataFrame:
    """Purchase export ready for reporting.

    ``purchase_date`` is read day first (bad text fails the job); ``month``,
    ``month_name`` and ``total_discounted`` (price minus final price, the
    discount percentage is not used) are added.
    """
    return (
        raw.withColumn("purchase_date", day_first_date("purchase_date"))
        .withColumn("month", F.month("purchase_date").cast("int"))
        .withColumn("month_name", month_name("purchase_date"))
        .withColumn("total_discounted", F.col("price") - F.col("final_price"))
    )


# Top-level fields of a response body; ``quotes`` is kept as raw JSON text
# so that an absent, non-object or malformed value can be told apart.
_FX_HEADER = "source string, timestamp string, quotes string"


def parsed_fx_responses(responses: DataFrame) -> DataFrame:
    """Classify each saved response and extract its snapshot header.

    A body is usable when it parses as a JSON object holding a ``quotes``
    object (even an empty one).  Success flags are ignored.  Adds
    ``usable``, ``base`` (source, or USD when absent or null),
    ``quote_time`` (UTC, no zone) and ``quotes`` (map of key to rate).
    """
    header = F.from_json(F.col("body"), _FX_HEADER, {"mode": "PERMISSIVE"})
    quotes_text = header.getField("quotes")
    quotes = F.from_json(quotes_text, "map<string,double>", {"mode": "PERMISSIVE"})
    is_object = F.coalesce(F.ltrim(quotes_text).startswith("{"), F.lit(False))
    usable = F.coalesce(is_object & quotes.isNotNull(), F.lit(False))
    return (
        responses
        .withColumn("_h", header)
        .withColumn("usable", usable)
        .withColumn("quotes", F.when(F.col("usable"), quotes))
        .withColumn("base", F.when(F.col("usable"), F.coalesce(F.col("_h.source"), F.lit("USD"))))
        .withColumn("quote_time", F.when(F.col("usable"),
                                         epoch_to_timestamp(F.col("_h.timestamp").try_cast("long"))))
        .drop("_h")
    )


def flatten_fx(parsed: DataFrame) -> DataFrame:
    """One row per quote entry of each usable response: currency, rate, base, date."""
    return (
        parsed.where(F.col("usable"))
        .select("response_id", F.explode("quotes").alias("currency", "rate"), "base",
                F.col("quote_time").alias("date"))
    )
