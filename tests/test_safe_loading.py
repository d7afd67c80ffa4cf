"""Tables survive bad exports, and results keep their precision."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from growthlens import jobs
from growthlens.operators.profiling import describe
from growthlens.operators.shares import share_of_total
from growthlens.plans import commerce
from growthlens.sources import exports
from growthlens.streaming import jobs as streams


def test_renamed_column_leaves_the_loaded_table(spark, sf001, scratch):
    before = jobs.load_ad_spend(spark, sf001, "safety.ads", preview=False).count()
    raw = exports.ad_spend(spark, sf001).withColumnRenamed("country", "market")
    raw.write.parquet(os.path.join(scratch, "ad_spend.parquet"))
    with pytest.raises(ValueError, match="country"):
        jobs.load_ad_spend(spark, scratch, "safety.ads", preview=False)
    stored = spark.table("safety.ads")
    assert stored.count() == before and stored.where("country is not null").count() > 0


def test_replaced_table_holds_only_the_new_rows(spark, sf001):
    first = jobs.load_ad_spend(spark, sf001, "safety.twice", preview=False).count()
    assert jobs.load_ad_spend(spark, sf001, "safety.twice", preview=False).count() == first


def test_csv_export_equals_parquet(spark, sf001, scratch):
    columns = exports.RAW_SCHEMAS[exports.SHOP_PURCHASES].names
    rows = exports.shop_purchases(spark, sf001).select(*columns)
    rows.write.option("header", True).csv(os.path.join(scratch, "shop_purchases.csv"))
    again = exports.shop_purchases(spark, scratch)
    assert again.count() == rows.count() and again.exceptAll(rows).count() == 0


def test_very_small_share_keeps_its_digits(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 3_500_000.0)], "k string, v double")
    shares = share_of_total(rows.withColumn("v", F.col("v").cast("decimal(28,8)")), "v")
    small = shares.where("k = 'a'").first().share_pct
    assert small == pytest.approx(100 / 3_500_001, rel=1e-9)


def test_description_interpolates_quartiles(spark):
    rows = spark.createDataFrame([(1.0, 5), (2.0, None), (3.0, 5), (10.0, 5)], "x double, y int")
    got = {r.column_name: r for r in describe(rows, ["x", "y"]).collect()}
    assert (got["x"].p25, got["x"].p50, got["x"].p75, got["x"]["count"]) == (1.75, 2.5, 4.75, 4)
    assert (got["y"]["count"], got["y"].p50) == (3, 5.0)


def test_report_and_matrix_can_be_written(spark, sf001, scratch):
    shop = jobs.shop(spark, sf001)
    commerce.shop_report(shop).write.parquet(os.path.join(scratch, "report"))
    commerce.price_matrix(shop).write.parquet(os.path.join(scratch, "matrix"))
    sections = spark.read.parquet(os.path.join(scratch, "report")).select("section").distinct()
    assert {"price_matrix", "summary"} <= {r.section for r in sections.collect()}


def test_resampling_is_repeatable_and_close_to_the_normal_interval(spark):
    rows = spark.range(4000).select(
        F.lit("Books").alias("category"), F.lit(100.0).alias("price"),
        (F.lit(100.0) - F.col("id") % 40).alias("final_price"))
    one = commerce.bootstrap_discount_interval(rows.coalesce(1)).first()
    assert one == commerce.bootstrap_discount_interval(rows.repartition(7)).first()
    normal = commerce.mean_discount_by_category(rows).first()
    width = normal.ci_high - normal.ci_low
    assert one.mean_discounted == pytest.approx(19.5)
    assert abs(one.ci_low - normal.ci_low) < width / 8 and abs(one.ci_high - normal.ci_high) < width / 8


def test_stored_answers_hold_their_results(spark, sf001):
    answers = {r.question: r for r in jobs.subscription_questions(spark, sf001).collect()}
    history = spark.table(answers["event_history"].answer_table)
    assert history.count() == answers["event_history"].rows == exports.subscriber_events(spark, sf001).count()
    assert history.where("previous_event_type is not null").count() > 0


def test_stream_without_offers_is_empty(spark, sf001, scratch):
    rows = exports.subscriber_events(spark, sf001).where("subscription_offer_duration is null").limit(50)
    rows.write.parquet(os.path.join(scratch, "subscriber_events.parquet"))
    result = streams.stream_trial_conversion(spark, scratch, state=os.path.join(scratch, "state"))
    assert result.count() == 0 and "gross_revenue" in result.columns


def test_first_and_last_event_break_ties_by_type(spark):
    day = dt.date(2023, 1, 5)
    rows = spark.createDataFrame([("s", day, "Renewal"), ("s", day, "Cancel"), (None, day, "Refund")],
                                 "subs_id string, event_date date, event_type string")
    from growthlens.plans.subscriptions import first_last_per_subscription
    got = {r.subs_id: (r.first_event, r.last_event) for r in first_last_per_subscription(rows).collect()}
    assert got == {"s": ("Cancel", "Renewal"), None: ("Refund", "Refund")}
