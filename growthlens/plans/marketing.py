"""Ad-investment questions and marketing metrics.

Metrics join offer cohorts (from the subscription table) with ad spend on
(offer day, country).  Both sides are aggregated to one row per cohort
before they meet, so no fact rows fan out and a leading market is not a
hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import exact, exact_ratio, round_money, safe_ratio
from growthlens.operators.shares import share_of_total
from growthlens.plans.ingest import ios_ad_rows
from growthlens.plans.subscriptions import (
    CHARGED,
    FOLLOW_UP_DAYS,
    SEVEN_DAY_OFFER,
    follow_up,
    offer_and_event_days,
    offer_conversions,
    offer_days,
)
from growthlens.operators.sequences import expand_days

# Markets excluded from the spend-share rows (they stay in the total).
NON_APP_STORE_MARKETS: tuple[str, ...] = ("ZA", "MX")

KPI_COLUMNS = ["country", "offer_event_date", "free_7dt", "purchase_from_7dt_10d", "impressions", "clicks",
               "spend", "subscription_rate", "gross_revenue", "roas", "cpm", "cpc", "cpt", "cpa"]


def spend_by_country(ads: DataFrame, platform: str = "IOS") -> DataFrame:
    """Total spend per country on one platform (exact match); null country is its own row."""
    return ios_ad_rows(ads, platform).groupBy("country").agg(
        F.sum(exact("spend_usd")).cast("double").alias("spend"))


def spend_share(ads: DataFrame, platform: str = "IOS",
                exclude: tuple[str, ...] = NON_APP_STORE_MARKETS) -> DataFrame:
    """Each market's share of all platform spend; excluded and null countries stay in the total."""
    rows = ios_ad_rows(ads, platform)
    total = rows.agg(F.sum(exact("spend_usd")))
    groups = (rows.where(F.col("country").isNotNull() & ~F.col("country").isin(*exclude))
              .groupBy("country").agg(F.sum(exact("spend_usd")).alias("spend")))
    shared = share_of_total(groups, "spend", total, name="percentage_of_total")
    return shared.select("country", F.col("spend").cast("double"),
                         F.col("percentage_of_total").cast("double"))


def daily_ad_totals(ads: DataFrame, platform: str = "IOS") -> DataFrame:
    """Daily spend, impressions and clicks per country; missing impressions and clicks count as 0."""
    return ios_ad_rows(ads, platform).groupBy("country", "date").agg(
        F.sum(F.coalesce(exact("impressions"), F.lit(0))).cast("double").alias("impressions"),
        F.sum(F.coalesce(exact("clicks"), F.lit(0))).cast("double").alias("clicks"),
        F.sum(exact("spend_usd")).cast("double").alias("spend"),
    )


def cohort_spend(ads: DataFrame, platform: str = "IOS") -> DataFrame:
    """Exact spend, impressions, clicks and ad-row count per (date, non-null country)."""
    return (ios_ad_rows(ads, platform).where(F.col("country").isNotNull())
            .groupBy(F.col("date").alias("offer_event_date"), "country")
            .agg(F.sum(exact("spend_usd")).alias("S"),
                 F.sum(exact("impressions")).alias("I"),
                 F.sum(exact("clicks")).alias("K"),
                 F.count(F.lit(1)).alias("M")))


def _metric(value: Column) -> Column:
    return round_money(value)


def acquisition_kpis_joined(subs: DataFrame, ads: DataFrame, duration: str = SEVEN_DAY_OFFER,
                            days: int = FOLLOW_UP_DAYS, platform: str = "IOS") -> DataFrame:
    """Marketing metrics as a join of raw rows counts them, fan-out included.

    Joining raw offer rows, their charge groups and raw ad rows before
    summing multiplies each measure by the row counts of the other sides.
    These numbers are computed here from per-cohort aggregates (R = offer
    rows after the charge join, M = ad rows), without building the R*M
    rows.  Prefer ``acquisition_kpis`` for decisions.
    """
    per = offer_conversions(subs, F.col("status") == CHARGED, duration, days)
    cohorts = per.groupBy("offer_event_date", "country").agg(
        F.count("subs_id").alias("N"),
        F.count(F.when(F.col("_free_trial") & F.col("subs_id").isNotNull(), 1)).alias("T"),
        F.sum(F.col("repeats") * F.col("c")).alias("C"),
        F.sum(F.col("g") * F.col("repeats")).alias("G"),
        F.sum(F.col("repeats") * F.coalesce(F.col("c"), F.lit(1))).alias("R"),
    )
    joined = cohorts.join(cohort_spend(ads, platform), ["offer_event_date", "country"], "left")
    m = F.coalesce(F.col("M"), F.lit(1))
    r = F.col("R")
    s_r = exact("S") * r
    c_m = F.col("C") * m
    return joined.select(
        "country",
        "offer_event_date",
        F.col("N").cast("long").alias("free_7dt"),
        c_m.cast("long").alias("purchase_from_7dt_10d"),
        (F.col("I") * r).cast("double").alias("impressions"),
        (F.col("K") * r).cast("double").alias("clicks"),
        _metric(s_r).alias("spend"),
        _metric(exact_ratio(c_m * F.lit(100), F.col("N"))).alias("subscription_rate"),
        _metric(F.col("G") * m).alias("gross_revenue"),
        _metric(exact_ratio(F.col("G") * m, s_r)).alias("roas"),
        _metric(exact_ratio(F.col("S") * F.lit(1000), F.col("I"))).alias("cpm"),
        _metric(exact_ratio(F.col("S"), F.col("K"))).alias("cpc"),
        _metric(exact_ratio(F.col("S"), F.col("T") * m)).alias("cpt"),
        _metric(exact_ratio(s_r, c_m)).alias("cpa"),
    )


def charge_days(subs: DataFrame, qualifying: Column | None = None) -> DataFrame:
    """Per (subs_id, day): number of qualifying events and their exact dollar price sum.

    Both measures merge by summing, so summaries of separate slices of
    the events can be combined later.
    """
    if qualifying is None:
        qualifying = F.col("status") == CHARGED
    return (subs.where(qualifying & F.col("subs_id").isNotNull())
            .groupBy("subs_id", F.col("event_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("_events"), F.sum(exact("customer_price_usd")).alias("_usd")))


def merge_charge_days(summaries: DataFrame) -> DataFrame:
    """Combine charge-day summaries of several slices."""
    return summaries.groupBy("subs_id", "day").agg(F.sum("_events").alias("_events"), F.sum("_usd").alias("_usd"))


def revenue_within(offers: DataFrame, charges: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per distinct (subs_id, offer day): qualifying events within ``days`` and their dollar revenue.

    Each offer day meets at most ``days + 1`` per-day charge sums through an
    equi-join on (subs_id, day).
    """
    windows = expand_days(offer_days(offers), "offer_event_date", days)
    return (windows.join(charges, ["subs_id", "day"])
            .groupBy("subs_id", "offer_event_date")
            .agg(F.sum("_events").alias("events"), F.sum("_usd").alias("usd")))


def acquisition_kpis(subs: DataFrame, ads: DataFrame, duration: str = SEVEN_DAY_OFFER,
                     days: int = FOLLOW_UP_DAYS, platform: str = "IOS") -> DataFrame:
    """Corrected marketing metrics per offer day and country.

    Every conversion, payment and ad row counts once per cohort; revenue is
    the dollar price of charges within ``days`` of an offer; conversions
    are distinct converting subscriptions, so the rate never exceeds 100.
    """
    return kpi_metrics(offer_payments(subs, duration, days), cohort_spend(ads, platform))


def offer_payments(subs: DataFrame, duration: str = SEVEN_DAY_OFFER, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per distinct offer (subs_id, day, country): free-trial flag, charges within ``days`` and their dollars."""
    charged = F.col("_qualifies")
    rows = offer_and_event_days(
        subs, F.col("status") == CHARGED, duration, _events=F.count(F.when(charged, 1)),
        _usd=F.sum(F.when(charged, exact("customer_price_usd"))))
    window = follow_up(days)
    return (rows.withColumns({"events": F.sum("_events").over(window), "usd": F.sum("_usd").over(window)})
            .where("repeats > 0").drop("_events", "_usd"))


def payments_from(summary: DataFrame, charges: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """The rows of ``offer_payments`` from an offer summary and per-day charge sums."""
    return summary.join(revenue_within(summary, charges, days), ["subs_id", "offer_event_date"], "left")


def kpi_metrics(per: DataFrame, spend: DataFrame) -> DataFrame:
    """Corrected cohort metrics from per-offer payments and per-cohort spend."""
    cohorts = per.groupBy("offer_event_date", "country").agg(
        F.count("subs_id").alias("N"),
        F.count(F.when(F.col("_free_trial") & F.col("subs_id").isNotNull(), 1)).alias("T"),
        F.count(F.when(F.col("events") > 0, 1)).alias("C"),
        F.coalesce(F.sum("usd"), F.lit(0).cast("decimal(38,8)")).alias("G"),
    )
    joined = cohorts.join(spend, ["offer_event_date", "country"], "left")
    return joined.select(
        "country",
        "offer_event_date",
        F.col("N").cast("long").alias("free_7dt"),
        F.col("C").cast("long").alias("purchase_from_7dt_10d"),
        F.col("I").cast("double").alias("impressions"),
        F.col("K").cast("double").alias("clicks"),
        _metric(F.col("S")).alias("spend"),
        _metric(exact_ratio(F.col("C") * F.lit(100), F.col("N"))).alias("subscription_rate"),
        _metric(F.col("G")).alias("gross_revenue"),
        _metric(exact_ratio(F.col("G"), F.col("S"))).alias("roas"),
        _metric(exact_ratio(F.col("S") * F.lit(1000), F.col("I"))).alias("cpm"),
        _metric(exact_ratio(F.col("S"), F.col("K"))).alias("cpc"),
        _metric(exact_ratio(F.col("S"), F.col("T"))).alias("cpt"),
        _metric(exact_ratio(F.col("S"), F.col("C"))).alias("cpa"),
    )


def main_market(ads: DataFrame, platform: str = "IOS") -> DataFrame:
    """The non-null country with the most platform spend (ties: smallest code), as one row."""
    totals = (ios_ad_rows(ads, platform).where(F.col("country").isNotNull())
              .groupBy("country").agg(F.sum(exact("spend_usd")).alias("_spend")))
    return totals.orderBy(F.desc_nulls_last("_spend"), F.asc("country")).limit(1).select("country")


def main_market_kpis(subs: DataFrame, ads: DataFrame, platform: str = "IOS", **options) -> DataFrame:
    """``acquisition_kpis`` rows of the main market only."""
    kpis = acquisition_kpis(subs, ads, platform=platform, **options)
    return kpis.where(F.col("country") == main_market(ads, platform).scalar())


def country_gap(ads: DataFrame, subs: DataFrame, platform: str = "IOS") -> DataFrame:
    """Countries with platform ad rows but no subscription events at all (exact match)."""
    advertised = ios_ad_rows(ads, platform).where(F.col("country").isNotNull()).select("country").distinct()
    operating = subs.where(F.col("country").isNotNull()).select("country").distinct()
    return advertised.join(operating, "country", "left_anti")


def country_overlap(ads: DataFrame, subs: DataFrame, platform: str = "IOS") -> DataFrame:
    """Every country seen on either side, with a flag for ad spend rows and for subscriptions."""
    advertised = (ios_ad_rows(ads, platform).where(F.col("country").isNotNull())
                  .select("country").distinct().withColumn("has_spend", F.lit(True)))
    operating = (subs.where(F.col("country").isNotNull()).select("country").distinct()
                 .withColumn("has_subscriptions", F.lit(True)))
    both = advertised.join(operating, "country", "full_outer")
    return both.select("country", F.coalesce("has_spend", F.lit(False)).alias("has_spend"),
                       F.coalesce("has_subscriptions", F.lit(False)).alias("has_subscriptions"))


def roas_trend(kpis: DataFrame, origin: str = "2023-01-01") -> DataFrame:
    """Least-squares line of daily ROAS against days since ``origin``, per country."""
    points = (kpis.where(F.col("roas").isNotNull() & F.col("country").isNotNull())
              .withColumn("x", F.datediff("offer_event_date", F.lit(dt.date.fromisoformat(origin))).cast("double"))
              .withColumn("y", F.col("roas")))
    return points.groupBy("country").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean_roas"),
    )


def unattributed_spend(ads: DataFrame, subs: DataFrame, platform: str = "IOS",
                       duration: str = SEVEN_DAY_OFFER) -> DataFrame:
    """Platform spend on (country, day) pairs where no offer of ``duration`` started.

    Spend is summed per country and day before it meets the offers, so the
    join sees at most countries x days rows on either side.
    """
    attributed = (subs.where(F.col("subscription_offer_duration") == duration)
                  .select("country", F.col("event_date").alias("date")).distinct()
                  .withColumn("_attributed", F.lit(True)))
    daily = ios_ad_rows(ads, platform).groupBy("country", "date").agg(
        F.sum(exact("spend_usd")).alias("_spend"))
    free = F.col("_attributed").isNull()
    per = daily.join(attributed, ["country", "date"], "left").groupBy("country").agg(
        F.count(F.when(free, 1)).alias("_rows"),
        F.count_distinct(F.when(free, F.col("date"))).alias("days"),
        F.sum(F.when(free, F.col("_spend"))).alias("_un"),
        F.sum("_spend").alias("_total"),
    )
    return per.where(F.col("_rows") > 0).select(
        "country",
        F.col("days").cast("long"),
        F.col("_un").cast("double").alias("unattributed_spend"),
        F.col("_total").cast("double").alias("total_spend"),
        safe_ratio("_un", "_total", scale=100).alias("share_pct"),
    )


def campaign_returns(kpis: DataFrame, ads: DataFrame, platform: str = "IOS") -> DataFrame:
    """Conversions and revenue of ``acquisition_kpis`` rows shared among the campaigns that advertised there.

    Each row's numbers go to the ad rows of its day and country in proportion
    to their spend, so totals are kept.  Days without spend share nothing.
    """
    rows = ios_ad_rows(ads, platform).groupBy("campaign_id", "country", "date").agg(
        F.sum(exact("spend_usd")).alias("own"))
    days = (cohort_spend(ads, platform).where("S != 0")
            .join(kpis.select("country", "offer_event_date", "purchase_from_7dt_10d", "gross_revenue"),
                  ["country", "offer_event_date"])
            .withColumnRenamed("offer_event_date", "date"))
    share = F.col("own").cast("double") / F.col("S").cast("double")
    campaigns = rows.join(days, ["country", "date"], "left").groupBy("campaign_id").agg(
        F.sum("own").cast("double").alias("spend"),
        F.coalesce(F.sum(share * F.col("purchase_from_7dt_10d")), F.lit(0.0)).alias("conversions"),
        F.coalesce(F.sum(share * F.col("gross_revenue")), F.lit(0.0)).alias("revenue"))
    return campaigns.select("campaign_id", "spend", "conversions", "revenue",
                            safe_ratio("revenue", "spend").alias("roas"), safe_ratio("spend", "conversions").alias("cpa"))


def spend_alerts(ads: DataFrame, times: int = 3, days: int = 28, least_days: int = 7) -> DataFrame:
    """Days on which a campaign spent over ``times`` its usual amount in a country, or less than that part of it.

    Usual is the median daily spend of the ``days`` before.  Days are added up
    first, so the window holds one row a day.  Twice the median is a plain sum of
    two days' spend, which keeps the comparison exact.
    """
    daily = ads.where("date IS NOT NULL AND spend_usd IS NOT NULL").groupBy("date", "campaign_id", "country").agg(
        F.sum(exact("spend_usd")).alias("spend"))
    before = Window.partitionBy("campaign_id", "country").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    past = daily.withColumn("past", F.array_sort(F.collect_list("spend").over(before))).where(
        F.size("past") >= least_days)
    size = F.size("past")
    middle = [F.get("past", F.floor(place).cast("int")) for place in ((size - 1) / 2, size / 2)]
    twice = past.withColumn("twice_usual", middle[0] + middle[1])
    spend, usual = F.col("spend") * 2, F.col("twice_usual")
    return twice.where((usual > 0) & ((spend > usual * times) | (spend * times < usual))).select(
        "date", "campaign_id", "country", F.col("spend").cast("double").alias("spend"),
        (usual.cast("double") / 2).alias("usual_spend"), safe_ratio(spend, usual).alias("ratio"))
