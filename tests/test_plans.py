"""Physical plans: pushed-down filters, pruned columns, no Cartesian products, no per-row Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from growthlens import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


HEADLINE = ["trial_conversion", "acquisition_kpis", "acquisition_kpis_joined", "event_history",
            "first_last_events", "commission_share", "unattributed_spend", "converted_revenue",
            "shop_report", "spend_share", "main_market_kpis", "country_overlap"]


@pytest.mark.parametrize("name", HEADLINE)
def test_no_cartesian_product_or_row_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_offer_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.trial_conversion(spark, sf001))
    assert "EqualTo(subscription_offer_duration,7 Days)" in text
    assert "EqualTo(event_type,New Paid Subscription From Trial)" in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("app_name" not in s and "subscription_offer_name" not in s for s in scans)


@pytest.mark.parametrize("name", ["trial_conversion", "acquisition_kpis", "acquisition_kpis_joined"])
def test_cohorts_read_events_once(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("Location") and "subscriber_events" in line]
    assert len(scans) == 1


def test_platform_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.daily_ad_totals(spark, sf001))
    assert "EqualTo(platform,IOS)" in text
    assert "account_name" not in [line for line in text.splitlines() if line.startswith("ReadSchema")][0]


def test_questions_and_report_run(spark, sf001):
    sizes = {r["question"]: r["rows"] for r in jobs.subscription_questions(spark, sf001).collect()}
    assert sizes["event_history"] == sizes["first_last_events"] > 0
    assert set(r["question"] for r in jobs.investment_questions(spark, sf001).collect()) == {
        "spend_by_country", "spend_share", "daily_ad_totals", "acquisition_kpis_joined"}
    report = jobs.shop_report(spark, sf001)
    sections = {r[0] for r in report.select("section").distinct().collect()}
    assert {"monthly", "category_revenue", "orders_by_payment", "discount_totals"} <= sections
