"""Worked examples for the subscription and marketing metrics on small hand-made rows.

All rows are made up for the test.  Subscription a pays a second price
on day 10; b pays on day 11 and has a same-day tie; c has a duplicated
offer that is not a free trial and pays in pounds; d never converts; e
falls outside 2023.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from growthlens import schemas
from growthlens.plans import marketing
from growthlens.plans import subscriptions as sp
from growthlens.plans.ingest import typed_ad_spend
from tests.compare import assert_same

D = dt.date

SUBS_ROWS = [
    # id, subs_id, event_date, country, offer_type, offer_duration, status, event_type, price, currency, usd, proceeds
    (1, "a", D(2023, 3, 1), "US", "Free Trial", "7 Days", "Trial", "Start Trial", 0.0, "USD", 0.0, 0),
    (2, "a", D(2023, 3, 8), "US", None, None, "Charged", "New Paid Subscription From Trial", 10.0, "USD", 10.0, 7),
    (3, "a", D(2023, 3, 11), "US", None, None, "Charged", "Renewal", 20.0, "USD", 20.0, 14),
    (4, "b", D(2023, 3, 1), "US", "Free Trial", "7 Days", "Trial", "Start Trial", 0.0, "USD", 0.0, 0),
    (5, "b", D(2023, 3, 12), "US", None, None, "Charged", "New Paid Subscription From Trial", 10.0, "USD", 10.0, 7),
    (6, "b", D(2023, 3, 12), "US", None, None, "Refunded", "Refund", -10.0, "USD", -10.0, -7),
    (7, "c", D(2023, 3, 1), "GB", "Pay Up Front", "7 Days", "Trial", "Start Trial", 0.0, "GBP", 0.0, 0),
    (8, "c", D(2023, 3, 1), "GB", "Pay Up Front", "7 Days", "Trial", "Start Trial", 0.0, "GBP", 0.0, 0),
    (9, "c", D(2023, 3, 8), "GB", None, None, "Charged", "New Paid Subscription From Trial", 8.0, "GBP", 10.0, 6),
    (10, "d", D(2023, 12, 31), "US", "Free Trial", "7 Days", "Trial", "Start Trial", 0.0, "USD", 0.0, 0),
    (11, "e", D(2024, 1, 1), "US", None, None, "Charged", "Renewal", 10.0, "USD", 10.0, 7),
]
SUBS_COLS = ["id", "subs_id", "event_date", "country", "subscription_offer_type", "subscription_offer_duration",
             "status", "event_type", "customer_price", "customer_currency", "customer_price_usd",
             "developer_proceeds_usd"]

ADS_ROWS = [
    ("2023-03-01", "US", "IOS", 30.0, 10.0, 1000.0),
    ("2023-03-01", "US", "IOS", 10.0, 10.0, 3000.0),
    ("2023-03-01", "US", "ANDROID", 99.0, 9.0, 900.0),
    ("2023-03-01", "GB", "IOS", 20.0, 0.0, None),
    ("2023-03-02", "US", "IOS", 15.0, 5.0, 500.0),
    ("2023-03-01", "MX", "IOS", 20.0, 4.0, 400.0),
    ("2023-03-01", None, "IOS", 5.0, 1.0, 100.0),
]


@pytest.fixture(scope="module")
def subs(spark):
    full = spark.createDataFrame(SUBS_ROWS, "id long, subs_id string, event_date date, country string, "
                                 "subscription_offer_type string, subscription_offer_duration string, status string, "
                                 "event_type string, customer_price double, customer_currency string, "
                                 "customer_price_usd double, developer_proceeds_usd int")
    extra = [f for f in schemas.SUBSCRIPTIONS.fields if f.name not in SUBS_COLS]
    for f in extra:
        full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
    return full


@pytest.fixture(scope="module")
def ads(spark):
    raw = spark.createDataFrame(
        [(d, None, None, None, c, None, p, None, None, s, k, i) for d, c, p, s, k, i in ADS_ROWS],
        schemas.AD_SPEND_RAW)
    return typed_ad_spend(raw)


def frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


def test_trial_conversion(subs):
    got = sp.trial_conversion(subs).toPandas()
    expected = frame([
        (D(2023, 3, 1), "GB", 1, 2, 200.0, 16.0),
        (D(2023, 3, 1), "US", 2, 1, 50.0, 10.0),
        (D(2023, 12, 31), "US", 1, None, None, None),
    ], ["offer_event_date", "country", "free_7dt", "purchase_from_7dt_10d", "subscription_rate", "gross_revenue"])
    assert_same(got, expected)


def test_acquisition_kpis_joined(subs, ads):
    got = marketing.acquisition_kpis_joined(subs, ads).toPandas()
    cols = marketing.KPI_COLUMNS
    expected = frame([
        ("GB", D(2023, 3, 1), 1, 2, None, 0.0, 40.0, 200.0, 16.0, 0.4, None, None, None, 20.0),
        ("US", D(2023, 3, 1), 2, 4, 12000.0, 60.0, 120.0, 200.0, 60.0, 0.5, 10.0, 2.0, 10.0, 30.0),
        ("US", D(2023, 12, 31), 1, None, None, None, None, None, None, None, None, None, None, None),
    ], cols)
    assert_same(got, expected)


def test_acquisition_kpis(subs, ads):
    got = marketing.acquisition_kpis(subs, ads).toPandas()
    cols = marketing.KPI_COLUMNS
    expected = frame([
        ("GB", D(2023, 3, 1), 1, 1, None, 0.0, 20.0, 100.0, 10.0, 0.5, None, None, None, 20.0),
        ("US", D(2023, 3, 1), 2, 1, 4000.0, 20.0, 40.0, 50.0, 30.0, 0.75, 10.0, 2.0, 20.0, 40.0),
        ("US", D(2023, 12, 31), 1, 0, None, None, None, 0.0, 0.0, None, None, None, None, None),
    ], cols)
    assert_same(got, expected)


def test_rate_never_exceeds_100(subs, ads):
    rates = [r[0] for r in marketing.acquisition_kpis(subs, ads).select("subscription_rate").collect()]
    assert all(r is None or r <= 100 for r in rates)


def test_small_questions(subs, ads):
    assert sorted(r[0] for r in sp.operating_countries(subs).collect()) == ["GB", "US"]
    assert [tuple(r) for r in sp.trials_by_country(subs).collect()] == [("US", 3)]
    share = [tuple(r) for r in sp.commission_share(subs).collect()]
    assert share == [("US", 12.0, 75.0), ("GB", 4.0, 25.0)]
    spend = {r[0]: r[1] for r in marketing.spend_by_country(ads).collect()}
    assert spend == {"US": 55.0, "GB": 20.0, "MX": 20.0, None: 5.0}
    shares = {r[0]: (r[1], r[2]) for r in marketing.spend_share(ads).collect()}
    assert shares == {"US": (55.0, 55.0), "GB": (20.0, 20.0)}
    assert [r[0] for r in marketing.country_gap(ads, subs).collect()] == ["MX"]
    daily = {(r[0], r[1]): tuple(r[2:]) for r in marketing.daily_ad_totals(ads).collect()}
    assert len(daily) == 5
    assert daily[("US", D(2023, 3, 1))] == (4000.0, 20.0, 40.0)
    assert daily[("GB", D(2023, 3, 1))] == (0.0, 0.0, 20.0)


def test_event_history_neighbours(subs):
    rows = {r["event_date"]: r for r in sp.event_history(subs).where("subs_id = 'b'").collect()}
    assert len(sp.event_history(subs).collect()) == 11
    charge = [r for r in sp.event_history(subs).where("subs_id = 'b' AND event_type LIKE 'New Paid%'").collect()][0]
    assert charge["previous_event_type"] == "Start Trial"
    assert charge["next_event_type"] in ("Refund", None)
    assert rows


def test_first_last(subs):
    per = {r["subs_id"]: r for r in sp.first_last_per_subscription(subs).collect()}
    assert len(per) == 5
    assert per["b"]["first_event"] == "Start Trial" and per["b"]["first_event_date"] == D(2023, 3, 1)
    assert per["b"]["last_event_date"] == D(2023, 3, 12)
    assert sp.first_last_events(subs).count() == 11
