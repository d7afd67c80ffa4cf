"""Streaming jobs: several arriving files, a stop and restart, and the batch result at the end."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from growthlens import jobs
from growthlens.sources import exports
from growthlens.streaming import jobs as streams
from tests.compare import assert_same

PARTS = 4


def _split(spark, source: str, target: str, name: str, order: str) -> None:
    """Copy an export into PARTS files ordered by ``order`` (late rows arrive in later files)."""
    raw = exports.read_export(spark, source, name)
    ranked = raw.withColumn("_part", F.ntile(PARTS).over(
        Window.orderBy(F.col(order).asc_nulls_first())))
    for p in range(1, PARTS + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(target, f"{name}.parquet", f"arrival={p:02d}"))


def _arrive(spark, source, target, name, order, upto):
    """Make the first ``upto`` files visible in the watched folder."""
    staged = os.path.join(target + "_staged")
    if not os.path.exists(staged):
        _split(spark, source, staged, name, order)
    dest = os.path.join(target, f"{name}.parquet")
    os.makedirs(dest, exist_ok=True)
    for p in range(1, upto + 1):
        part_dir = os.path.join(staged, f"{name}.parquet", f"arrival={p:02d}")
        for f in os.listdir(part_dir):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(dest, f"{p:02d}-{f}")):
                shutil.copy(os.path.join(part_dir, f), os.path.join(dest, f"{p:02d}-{f}"))


CASES = [
    ("stream_trial_conversion", "subscriber_events", "report_date",
     lambda s, d: jobs.trial_conversion(s, d)),
    ("stream_daily_ad_totals", "ad_spend", "campaign_id", lambda s, d: jobs.daily_ad_totals(s, d)),
    ("stream_acquisition_kpis", "subscriber_events", "report_date", lambda s, d: jobs.acquisition_kpis(s, d)),
    ("stream_load_ad_spend", "ad_spend", "campaign_id", None),
    ("stream_load_subscriptions", "subscriber_events", "report_date", None),
    ("stream_flatten_fx_rates", "fx_responses", "received_at",
     lambda s, d: jobs.fx_rate_rows(s, d).drop("response_id")),
    ("stream_fx_set_aside", "fx_responses", "received_at",
     lambda s, d: jobs.parse_fx_responses(s, d).where("NOT usable").select("response_id")),
]


@pytest.mark.parametrize("job,name,order,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_matches_batch(spark, sf001, scratch, job, name, order, batch):
    folder = os.path.join(scratch, "exports")
    _arrive(spark, sf001, folder, name, order, 2)
    for other in exports.RAW_SCHEMAS:
        if other != name:
            shutil.copy(os.path.join(sf001, f"{other}.parquet"), os.path.join(folder, f"{other}.parquet"))
    first = getattr(streams, job)(spark, folder, max_files=1).count()
    assert first > 0
    _arrive(spark, sf001, folder, name, order, PARTS)
    final = getattr(streams, job)(spark, folder, max_files=1)
    again = getattr(streams, job)(spark, folder, max_files=1)
    assert final.count() == again.count()
    if batch is None:
        loaded = final
        expected_rows = exports.read_export(spark, sf001, name).count()
        stats = loaded.agg(F.count("id"), F.count_distinct("id"), F.max("id")).first()
        assert stats[0] == stats[1] == stats[2] == expected_rows
        typed = jobs.ad_spend if name == "ad_spend" else jobs.subscriptions
        plain = typed(spark, sf001).select(*[c for c in loaded.columns if c != "id"])
        assert loaded.drop("id").exceptAll(plain).count() == 0
    else:
        assert_same(final.toPandas()[batch(spark, sf001).columns], batch(spark, sf001).toPandas())
