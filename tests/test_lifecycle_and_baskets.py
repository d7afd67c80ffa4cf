"""Trial conversion, its drivers and basket pairs, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens import jobs
from growthlens.operators.ranks import values_at_ranks
from growthlens.operators.regression import category_effects
from growthlens.plans import commerce
from growthlens.plans import subscriptions as sp
from growthlens.plans.lifecycle import period_end


def dense_effects(rows: list[tuple], penalty: float) -> dict[tuple[int, str | None], float]:
    """The same model fitted on a full matrix."""
    index = {v: i for i, v in enumerate({(i, v) for *values, _ in rows for i, v in enumerate(values)})}
    x = np.zeros((len(rows), len(index) + 1))
    x[:, -1] = 1
    for row, (*values, _) in zip(x, rows):
        row[[index[i, v] for i, v in enumerate(values)]] = 1
    y = np.array([won for *_, won in rows], float)
    ridge = np.append(np.full(len(index), 2 * penalty), 0)
    at = np.zeros(len(index) + 1)
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ at))
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(ridge)
        at -= np.linalg.solve(curve, x.T @ (p - y) / len(y) + ridge * at)
    return {k: at[i] for k, i in index.items()}


def test_effects_equal_a_dense_fit(spark):
    source = random.Random(2)
    rows = []
    for _ in range(1500):
        country, device = source.choice(["US", "US", "US", "DE", None, "rare"][:source.randint(1, 6)]), source.choice("xy")
        rows.append((country, device, source.random() < {"US": 0.7, "DE": 0.2}.get(country, 0.4) * (0.5 + (device == "x") / 2)))
    rows += [("never", "x", False)] * 30
    table = spark.createDataFrame(rows, "country string, device string, won boolean").repartition(4)
    found = category_effects(table, ["country", "device"], "won", 0.0005).collect()
    expected = dense_effects(rows, 0.0005)
    assert len(found) == len(expected)
    for row in found:
        place = ("country", "device").index(row.feature)
        assert row.effect == pytest.approx(expected[place, row.value], abs=1e-4)
        own = [won for *values, won in rows if values[place] == row.value]
        assert (row.examples, row.successes) == (len(own), sum(own))
    for part in (table.where("won"), table.where("NOT won")):
        assert {r.effect for r in category_effects(part, ["country", "device"], "won", 0.0005).collect()} == {0.0}
    assert category_effects(table.limit(0), ["country"], "won", 0.0005).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_conversion_drivers(spark, data_root, name):
    folder = f"{data_root}/{name}"
    subs = jobs.subscriptions(spark, folder).select(
        "subs_id", "event_date", "country", "subscription_offer_type", "duration", "device", "event_type",
        "subscription_offer_duration").where("subs_id IS NOT NULL").collect()
    days = {(r.subs_id, r.event_date) for r in subs if r.event_type == "New Paid Subscription From Trial"}
    examples = {tuple(r)[:6] for r in subs if r.subscription_offer_duration == "7 Days"}
    rows = [(*e[2:], any((e[0], e[1] + dt.timedelta(d)) in days for d in range(11))) for e in examples]
    expected = dense_effects(rows, 0.0005)
    found = jobs.conversion_drivers(spark, folder).collect()
    features = ["country", "subscription_offer_type", "duration", "device"]
    assert {(features.index(r.feature), r.value) for r in found} == expected.keys()
    for row in found:
        assert row.odds_ratio == pytest.approx(np.exp(expected[features.index(row.feature), row.value]), rel=0.001)
    assert sum(r.examples for r in found) == 4 * len(rows)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_conversions_by_subscription_and_offer_type(spark, data_root, name):
    """Both results from their definitions, event by event."""
    folder = f"{data_root}/{name}"
    subs = jobs.subscriptions(spark, folder).select(
        "subs_id", "event_date", "country", "subscription_offer_type", "subscription_offer_duration", "event_type",
        "customer_price").collect()
    paid: dict = {}
    for r in subs:
        if r.event_type == sp.CONVERSION_EVENT and r.subs_id is not None:
            paid.setdefault((r.subs_id, r.event_date), set()).add(r.customer_price)
    detail, offered, converted = set(), set(), set()
    for r in subs:
        if r.subscription_offer_duration == "7 Days" and r.subs_id is not None:
            prices = set().union(*(paid.get((r.subs_id, r.event_date + dt.timedelta(d)), ()) for d in range(11)))
            detail |= {(r.subs_id, r.event_date, r.country, p, 1) for p in prices}
            group = (r.subscription_offer_type, r.country)
            offered.add((group, r.subs_id))
            converted |= {(group, r.subs_id)} if prices else set()
    found = [tuple(r) for r in jobs.trial_conversion_detail(spark, folder).collect()]
    assert set(found) == detail and len(found) == len(detail)
    offers, won = Counter(g for g, _ in offered), Counter(g for g, _ in converted)
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.offer_type_conversion(spark, folder).collect()} == {
        g: (n, won[g], 100 * won[g] / n) for g, n in offers.items()}


def test_periods_end_as_the_calendar_says(spark):
    rows = [("2023-01-31", "1 Month", "2023-02-28"), ("2023-01-01", "2 Weeks", "2023-01-15"),
            ("2024-02-29", "1 Year", "2025-02-28"), ("2023-01-01", "0 Days", "2023-01-01"),
            ("2023-01-01", "one Month", None), ("2023-01-01", "1 month", None), ("2023-01-01", None, None)]
    table = spark.createDataFrame(rows, "day string, duration string, expected string")
    ends = table.select(period_end(F.to_date("day"), F.col("duration")).cast("string"), "expected").collect()
    assert all(r[0] == r[1] for r in ends)


def test_values_at_ranks(spark):
    source = random.Random(6)
    values = sorted(source.choice([5, 5, 5, source.randint(0, 10_000)]) for _ in range(5000))
    table = spark.createDataFrame([(v,) for v in [*values, None]], "v long").repartition(7)
    ranks = [1, 2, 1000, 2500, 4999, 5000]
    for ranges in (3, 200):
        assert values_at_ranks(table, "v", ranks, ranges) == [values[r - 1] for r in ranks]
    assert values_at_ranks(table.where("v = 5"), "v", [1, 7]) == [5, 5]


@pytest.mark.parametrize("buyers", [30, 12_000])
def test_pairs_of_baskets_with_thousands_of_products(spark, buyers):
    source = random.Random(buyers)
    baskets = {f"u{i}": {f"p{source.randint(0, 60):02}" for _ in range(source.randint(1, 5))} for i in range(buyers)}
    baskets["everything"] = {f"p{i:02}" for i in range(3000)}
    baskets["much"] = {f"p{i:02}" for i in range(100)}
    rows = [(u, p) for u, own in baskets.items() for p in own]
    shop = spark.createDataFrame(rows + rows[:50], "user_id string, product_id string").repartition(5)
    single, both = Counter(p for _, p in rows), Counter()
    for own in baskets.values():
        if len(own) < 3000:
            both.update(combinations(sorted(own), 2))
    both = {pair: n + 1 for pair, n in both.items()}  # the one buyer of everything has them all
    least = max(2, -(-len(baskets) // 5000))
    expected = {(a, b, single[a], single[b], n): n * len(baskets) / (single[a] * single[b])
                for (a, b), n in both.items() if n >= least}
    found = {tuple(r)[:5]: r.lift for r in commerce.bundle_candidates(shop).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())
