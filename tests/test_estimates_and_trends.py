"""Sketch-based estimates within their bounds; trend, conversion and main-market jobs against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from growthlens import jobs


def test_approx_trials_by_country(spark, sf001):
    exact = {r[0]: r[1] for r in jobs.trials_by_country(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_trials_by_country(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        if v <= 100:
            assert approx[k] == v
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_orders_by_payment(spark, sf001):
    exact = {r[0]: r[1] for r in jobs.orders_by_payment(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_orders_by_payment(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def _rank_ok(values: np.ndarray, answer: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
    ranks = np.nonzero(values == answer)[0] + 1
    return len(ranks) > 0 and ranks.min() <= hi and ranks.max() >= lo


def test_approx_quantiles_within_one_percent_rank(spark, sf001):
    shop = jobs.shop(spark, sf001).select("price", "final_price", "discount_pct").toPandas()
    for row in jobs.approx_shop_quartiles(spark, sf001).collect():
        vals = shop[row["column_name"]].dropna().to_numpy(dtype=float)
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, row[key], q), (row["column_name"], key)
    median = jobs.approx_median_discount(spark, sf001).first()[0]
    assert _rank_ok(shop["discount_pct"].to_numpy(dtype=float), median, 0.5)


def test_roas_trend_is_least_squares(spark, sf001):
    kpis = jobs.acquisition_kpis(spark, sf001).where(F.col("roas").isNotNull()).toPandas()
    trend = {r["country"]: r for r in jobs.roas_trend(spark, sf001).collect()}
    kpis = kpis[kpis["country"].notna()]
    x = (pd.to_datetime(kpis["offer_event_date"]) - pd.Timestamp("2023-01-01")).dt.days.astype(float)
    kpis = kpis.assign(x=x)
    assert set(trend) == set(kpis["country"])
    for country, grp in kpis.groupby("country"):
        row = trend[country]
        assert row["points"] == len(grp)
        assert np.isclose(row["mean_roas"], grp["roas"].mean())
        if grp["x"].nunique() >= 2:
            slope, intercept = np.polyfit(grp["x"], grp["roas"], 1)
            assert np.isclose(row["slope"], slope, atol=1e-9) and np.isclose(row["intercept"], intercept, atol=1e-6)
        else:
            assert row["slope"] is None and row["intercept"] is None


def test_main_market_kpis_are_the_top_spender_rows(spark, sf001):
    spend = jobs.spend_by_country(spark, sf001).where(F.col("country").isNotNull()).toPandas()
    top = spend.sort_values(["spend", "country"], ascending=[False, True]).iloc[0]["country"]
    main = jobs.main_market_kpis(spark, sf001)
    all_rows = jobs.acquisition_kpis(spark, sf001).where(F.col("country") == top)
    assert main.exceptAll(all_rows).count() == 0 and all_rows.exceptAll(main).count() == 0


def test_converted_revenue_against_as_of_merge(spark, sf001):
    got = jobs.converted_revenue(spark, sf001).toPandas()
    subs = jobs.subscriptions(spark, sf001).select(
        "country", "customer_currency", "event_date", "customer_price", "customer_price_usd").toPandas()
    rates = jobs.fx_rate_rows(spark, sf001).where("base = 'USD' AND date IS NOT NULL").toPandas()
    rates["target"] = rates["currency"].str[3:]
    rates = rates[rates["currency"].str.startswith("USD")].sort_values(["date", "response_id"])
    subs["day_end"] = pd.to_datetime(subs["event_date"]) + pd.Timedelta(days=1)
    priced = subs[subs["customer_price"].notna()].copy()
    priced["rate"] = np.nan
    for cur, grp in priced.groupby("customer_currency"):
        if cur == "USD":
            priced.loc[grp.index, "rate"] = 1.0
            continue
        r = rates[rates["target"] == cur]
        if r.empty:
            continue
        times = r["date"].to_numpy()
        pos = np.searchsorted(times, grp["day_end"].to_numpy(), side="left") - 1
        vals = np.where(pos >= 0, r["rate"].to_numpy()[np.clip(pos, 0, None)], np.nan)
        priced.loc[grp.index, "rate"] = vals
    priced["month"] = pd.to_datetime(priced["event_date"]).dt.to_period("M").dt.to_timestamp().dt.date
    priced["conv"] = priced["customer_price"] / priced["rate"]
    exp = priced.groupby(["country", "customer_currency", "month"], dropna=False).agg(
        events=("customer_price", "size"), converted_usd=("conv", "sum"),
        unconverted=("rate", lambda s: int(s.isna().sum())))
    got = got.set_index(["country", "customer_currency", "month"])
    for key, row in exp.iterrows():
        g = got.loc[key]
        assert g["events"] == row["events"] and g["unconverted"] == row["unconverted"]
        if row["unconverted"] < row["events"]:
            assert np.isclose(g["converted_usd"], row["converted_usd"], rtol=1e-9)


def test_price_matrix_cells_are_group_means(spark, sf001):
    cells = {(r.discount_pct, r.category): r.mean_final_price for r in jobs.price_matrix(spark, sf001).collect()}
    shop = jobs.shop(spark, sf001).select("category", "discount_pct", "final_price").toPandas()
    expected = shop[shop["category"].notna()].groupby(["discount_pct", "category"])["final_price"].mean()
    assert set(cells) == set(expected.index)
    assert all(np.isclose(cells[key], value) for key, value in expected.items())
