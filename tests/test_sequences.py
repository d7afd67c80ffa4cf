"""Neighbour and first/last operators against brute-force pandas versions."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from growthlens import jobs
from growthlens.operators.sequences import with_neighbours


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_neighbours_form_one_chain_per_subscription(spark, sf001, buckets):
    subs = jobs.subscriptions_with_ids(spark, sf001).select("id", "subs_id", "event_date")
    out = with_neighbours(subs, "subs_id", "event_date", "id", ["id", "event_date"], buckets).toPandas()
    assert len(out) == subs.count()
    by_id = out.set_index("id")
    # A row's next is the row whose previous it is.
    has_next = out[out["next_id"].notna()]
    assert (by_id.loc[has_next["next_id"].astype("int64"), "previous_id"].to_numpy()
            == has_next["id"].to_numpy()).all()
    # Dates never go backwards along the chain, and each key has exactly one head and one tail.
    assert (has_next["next_event_date"] >= has_next["event_date"]).all()
    key = out["subs_id"].fillna("\u0000null")
    heads = out[out["previous_id"].isna()].groupby(key[out["previous_id"].isna()]).size()
    tails = out[out["next_id"].isna()].groupby(key[out["next_id"].isna()]).size()
    assert (heads == 1).all() and (tails == 1).all()
    assert len(heads) == key.nunique()


def test_event_history_dates_match_sorted_order(spark, sf001):
    hist = jobs.event_history(spark, sf001).toPandas()
    raw = jobs.subscriptions(spark, sf001).select("subs_id", "event_date").toPandas()
    assert len(hist) == len(raw)
    # Previous and next dates are the neighbours in date order (ties share a date).
    hist = hist.assign(k=hist["subs_id"].fillna("\u0000"))
    groups = dict(tuple(hist.groupby("k")))
    for key, grp in raw.assign(k=raw["subs_id"].fillna("\u0000")).groupby("k"):
        dates = sorted(grp["event_date"])
        got = groups[key]
        assert sorted(got["event_date"]) == dates
        assert sorted(got["previous_event_date"].dropna()) == dates[:-1]
        assert sorted(got["next_event_date"].dropna()) == dates[1:]


def test_first_last_per_subscription_matches_pandas(spark, sf001):
    got = jobs.first_last_per_subscription(spark, sf001).toPandas()
    raw = jobs.subscriptions(spark, sf001).select("subs_id", "event_date", "event_type").toPandas()
    raw["k"] = raw["subs_id"].fillna("\u0000")
    exp = raw.groupby("k")["event_date"].agg(["min", "max"])
    got["k"] = got["subs_id"].fillna("\u0000")
    got = got.set_index("k")
    assert len(got) == len(exp)
    assert (got.loc[exp.index, "first_event_date"].to_numpy() == exp["min"].to_numpy()).all()
    assert (got.loc[exp.index, "last_event_date"].to_numpy() == exp["max"].to_numpy()).all()
    # The first event type is that of some row on the first date.
    firsts = raw.merge(got.reset_index()[["k", "first_event_date", "first_event"]], on="k")
    on_first = firsts[firsts["event_date"] == firsts["first_event_date"]]
    ok = on_first.assign(m=on_first["event_type"] == on_first["first_event"]).groupby("k")["m"].any()
    assert ok.all()


def test_first_last_events_keeps_every_row(spark, sf001):
    rows = jobs.first_last_events(spark, sf001)
    assert rows.count() == jobs.subscriptions(spark, sf001).count()
    per = rows.groupBy("subs_id").agg(*[
        F.count_distinct(c).alias(c)
        for c in ["first_event", "first_event_date", "last_event", "last_event_date"]]).toPandas()
    assert (per.drop(columns="subs_id") <= 1).all().all()
    assert isinstance(per, pd.DataFrame)


def test_large_and_small_keys_have_the_same_neighbours(spark):
    rows = spark.range(400).select(
        "id", F.when(F.col("id") % 4 > 0, F.lit("large")).when(F.col("id") % 8 > 0, F.concat(F.lit("s"), F.col("id") % 5))
        .alias("key"), F.expr("date_add(date'2023-01-01', int(id % 7))").alias("day"))
    found = [sorted(map(str, with_neighbours(rows, "key", "day", "id", ["id", "day"], large=large).collect()))
             for large in (0, 100, 1000)]
    assert len(found[0]) == 400 and found[0] == found[1] == found[2]
