"""Loaders: dense ids, whole-table replacement, validation before replacing, round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from growthlens import jobs, schemas
from growthlens.sources import exports
from growthlens.sources.tables import LoadValidationError


def _ids_dense(df):
    stats = df.agg(F.count("id"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    return stats[0] == stats[1] == stats[3] and stats[2] == 1


def test_load_subscriptions_is_dense_and_repeatable(spark, sf001):
    table = "growth_test.subs_load"
    first = jobs.load_subscriptions(spark, sf001, table=table, preview=False)
    raw_count = exports.subscriber_events(spark, sf001).count()
    assert first.count() == raw_count and _ids_dense(first)
    assert first.columns == [f.name for f in schemas.SUBSCRIPTIONS.fields]
    rows1 = sorted(map(tuple, first.collect()), key=lambda r: r[0])
    again = jobs.load_subscriptions(spark, sf001, table=table, preview=False)
    rows2 = sorted(map(tuple, again.collect()), key=lambda r: r[0])
    assert rows1 == rows2


def test_load_keeps_old_table_when_a_value_is_too_wide(spark, sf001, scratch):
    table = "growth_test.subs_guarded"
    good = jobs.load_subscriptions(spark, sf001, table=table, preview=False)
    before = good.count()
    # A made-up export whose country is longer than the 50 characters the table allows.
    bad = exports.subscriber_events(spark, sf001).limit(20).withColumn("country", F.lit("X" * 51))
    bad.write.parquet(os.path.join(scratch, "subscriber_events.parquet"))
    with pytest.raises(LoadValidationError):
        jobs.load_subscriptions(spark, scratch, table=table, preview=False)
    assert spark.table(table).count() == before
    errors = jobs.subscription_load_errors(spark, scratch).collect()
    assert len(errors) == 20 and {r["column_name"] for r in errors} == {"country"}
    assert {r["length"] for r in errors} == {51}


def test_load_ad_spend_and_preview(spark, sf001):
    loaded = jobs.load_ad_spend(spark, sf001, table="growth_test.ads", preview=False)
    assert loaded.count() == exports.ad_spend(spark, sf001).count() and _ids_dense(loaded)
    preview = jobs.preview_ad_spend(spark, sf001).collect()
    assert len(preview) == 5 and len({r["id"] for r in preview}) == 5
    missing = loaded.where(F.col("account_name").isin("", "NaN") | F.col("country").isin("", "NaN")).count()
    assert missing == 0


def test_fx_csv_round_trip(spark, sf001, scratch):
    back = jobs.flatten_fx_rates(spark, sf001, output=os.path.join(scratch, "fx_csv"))
    direct = jobs.fx_rate_rows(spark, sf001).drop("response_id")
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
    header = [p for p in os.listdir(os.path.join(scratch, "fx_csv")) if p.endswith(".csv")][0]
    with open(os.path.join(scratch, "fx_csv", header)) as fh:
        assert fh.readline().strip() == "Currency,Rate,Base,Date"


def test_shop_loader_adds_columns(spark, sf001):
    shop = jobs.load_shop_purchases(spark, sf001)
    assert shop.columns[-3:] == ["month", "month_name", "total_discounted"]
    row = shop.where("month = 4").select("month_name").first()
    assert row is None or row[0] == "April"


def test_jdbc_column_types_follow_the_loaded_schema(spark):
    from growthlens.sources.jdbc import column_types
    empty = spark.createDataFrame([], schemas.SUBSCRIPTIONS)
    declared = dict(part.split(" ", 1) for part in column_types(empty, schemas.SUBSCRIPTION_WIDTHS).split(", "))
    assert declared["id"] == "BIGINT" and declared["event_date"] == "DATE"
    assert declared["country"] == "VARCHAR(50)" and declared["subscription_offer_name"] == "VARCHAR(250)"
    assert declared["developer_proceeds_usd"] == "INT" and declared["customer_price"] == "DOUBLE PRECISION"
