"""Revenue accounts, subscription value, spend alerts and revenue drivers on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from growthlens import jobs
from growthlens.plans import commerce, lifecycle, marketing

EVENT = "subs_id long, app_apple_id long, event_date date, duration string, customer_price_usd double, " \
        "status string, plan_id string, country string"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_a_year_is_earned_by_the_day_and_a_refund_at_once(spark):
    rows = [(1, 7, day("2023-01-31"), "1 Month", 28.0, "Charged", "m", "US"),
            (1, 7, day("2023-02-10"), "1 Month", -5.0, "Refunded", "m", "US"),
            (2, 8, day("2023-03-01"), "0 Days", 4.0, "Charged", "m", None),
            (2, 8, day("2023-03-01"), None, None, "Charged", "m", None)]
    found = {(r.month.isoformat(), r.app_apple_id): (r.billed, r.earned, r.deferred)
             for r in lifecycle.recognized_revenue(spark.createDataFrame(rows, EVENT)).collect()}
    assert found == {("2023-01-01", 7): (28.0, 1.0, 27.0), ("2023-02-01", 7): (-5.0, 22.0, 0.0),
                     ("2023-03-01", 8): (4.0, 4.0, 0.0)}


def test_deferred_revenue_carries_over_and_ends_at_zero(spark, sf001):
    accounts = jobs.recognized_revenue(spark, sf001).toPandas().sort_values("month")
    for _, app in accounts.groupby("app_apple_id"):
        expected = app.deferred.shift(fill_value=0) + app.billed - app.earned
        assert (app.deferred - expected).abs().max() < 1e-6
        assert app.deferred.iloc[-1] == 0


def test_young_subscriptions_count_for_the_days_they_have_seen(spark):
    rows = [(1, 7, day("2023-01-01"), None, 10.0, "Charged", "m", "US"),
            (1, 7, day("2023-01-21"), None, 6.0, "Charged", "n", "DE"),
            (2, 7, day("2023-01-25"), None, 20.0, "Charged", "m", "US"),
            (None, 7, day("2023-01-30"), None, 99.0, "Charged", "m", "US")]
    table = spark.createDataFrame(rows, EVENT)
    (found,) = lifecycle.subscription_value(table).collect()
    # Day 20 is seen by the older subscription alone.
    assert tuple(found) == ("m", "US", 2, 15.0 + 6.0, None, None)
    assert lifecycle.subscription_value(table.limit(0)).count() == 0


@pytest.mark.parametrize("spend, alert", [(0.9, False), (0.91, True), (0.1, False), (0.09, True)])
def test_exactly_three_times_the_usual_is_no_alert(spark, spend, alert):
    usual = [(day("2023-05-01") + dt.timedelta(i), None, "US", 0.3) for i in range(7)]
    rows = usual + [(day("2023-05-08"), None, "US", spend), (day("2023-05-08"), "other", "US", 50.0)]
    table = spark.createDataFrame(rows, "date date, campaign_id string, country string, spend_usd double")
    assert [r.spend for r in marketing.spend_alerts(table).collect()] == [spend] * alert


def test_effects_add_up_to_the_change(spark, sf001):
    found = jobs.revenue_change_drivers(spark, sf001).toPandas().dropna()
    effects = found.filter(like="_effect").sum(axis=1)
    assert len(found) and (effects - (found.revenue - found.previous_revenue)).abs().max() < 1e-6


def test_a_new_category_has_no_effects(spark):
    rows = [(1, "u", "old", 10.0, 5.0), (2, "u", "old", 10.0, 5.0), (2, "v", "new", 10.0, 5.0), (12, "v", "new", 1.0, 1.0)]
    table = spark.createDataFrame(rows, "month int, user_id string, category string, price double, final_price double")
    found = {(r.month, r.category): r for r in commerce.revenue_change_drivers(table).collect()}
    assert set(found) == {(2, "old"), (2, "new"), (3, "old"), (3, "new"), (12, "new")}
    assert found[2, "new"].mix_effect is None and found[3, "old"].revenue == 0
    old = found[2, "old"]  # twice the buyers, half of the purchases
    assert old.buyers_effect == pytest.approx(-old.mix_effect) and old.price_effect == old.discount_effect == 0
