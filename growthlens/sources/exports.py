"""Readers for the four raw exports.

An export folder holds one dataset per export, named after it
(``subscriber_events``, ``ad_spend``, ``fx_responses``,
``shop_purchases``), as Parquet (``<name>.parquet``) or CSV with a
header (``<name>.csv``).  Every reader applies an explicit schema so a
changed export fails fast instead of being silently re-inferred, and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens import schemas
from growthlens.sources.csv_records import read_csv

SUBSCRIBER_EVENTS = "subscriber_events"
AD_SPEND = "ad_spend"
FX_RESPONSES = "fx_responses"
SHOP_PURCHASES = "shop_purchases"

RAW_SCHEMAS: dict[str, T.StructType] = {
    SUBSCRIBER_EVENTS: schemas.SUBSCRIBER_EVENTS_RAW,
    AD_SPEND: schemas.AD_SPEND_RAW,
    FX_RESPONSES: schemas.FX_RESPONSES_RAW,
    SHOP_PURCHASES: schemas.SHOP_PURCHASES_RAW,
}


def export_path(folder: str, name: str) -> str:
    """Location of export ``name`` inside ``folder`` (Parquet unless only a CSV exists)."""
    base = folder.rstrip("/")
    csv_path = f"{base}/{name}.csv"
    parquet_path = f"{base}/{name}.parquet"
    if "://" not in base and not os.path.exists(parquet_path) and os.path.exists(csv_path):
        return csv_path
    return parquet_path


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read export ``name`` from ``folder`` with its declared raw schema."""
    schema = RAW_SCHEMAS[name]
    path = export_path(folder, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    present = set(spark.read.parquet(path).columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return spark.read.schema(schema).parquet(path)


def subscriber_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw subscription event export."""
    return read_export(spark, folder, SUBSCRIBER_EVENTS)


def ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ad-spend export."""
    return read_export(spark, folder, AD_SPEND)


def fx_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Saved exchange-rate responses."""
    return read_export(spark, folder, FX_RESPONSES)


def shop_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Raw e-commerce purchase export."""
    return read_export(spark, folder, SHOP_PURCHASES)


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved endpoint responses kept one per file (any folder of JSON or HTML bodies).

    Returns the ``fx_responses`` layout: ``response_id`` is a hash of the
    file's path, ``received_at`` its modification time, ``body`` its whole
    text.
    """
    files = spark.read.option("wholetext", True).text(path)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )
