"""How subscriptions go on after their first offer: paying, renewing and paying back.

Each function takes the table as ``load_subscriptions`` types it and returns a
lazy DataFrame.  Events are first reduced to one row per subscription and day or
month, so a subscription with very many events is never handled as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import exact
from growthlens.operators.regression import category_effects
from growthlens.operators.sequences import expand_days
from growthlens.plans.ingest import ios_ad_rows
from growthlens.plans.subscriptions import (
    CHARGED,
    CONVERSION_EVENT,
    FOLLOW_UP_DAYS,
    SEVEN_DAY_OFFER,
    offer_days,
    offer_rows,
)

RENEWAL = "Renewal"
RETENTION_DAYS = {"1m": 30, "3m": 90, "6m": 180}
DRIVER_COLUMNS = ["country", "subscription_offer_type", "duration", "device"]
MOST_UNITS = 100_000  # longer periods outlast any table
VALUE_DAYS = (30, 90, 365)


def period_end(start: Column, duration: Column) -> Column:
    """The day after a period such as ``1 Month`` or ``7 Days`` that begins on ``start``.

    Null for any other text.  A month from 31 January ends with February.
    """
    form = r"^(\d+) (Day|Week|Month|Year)s?$"
    number = F.least(F.regexp_extract(duration, form, 1).try_cast("decimal(38,0)"), F.lit(MOST_UNITS)).cast("int")
    unit = F.regexp_extract(duration, form, 2)
    return (F.when(unit == "Day", F.date_add(start, number)).when(unit == "Week", F.date_add(start, number * 7))
            .when(unit == "Month", F.add_months(start, number)).when(unit == "Year", F.add_months(start, number * 12)))


def paying_subscriptions(subs: DataFrame) -> DataFrame:
    """Paying subscriptions per country at each month end, and those gained and lost since the one before.

    Overlapping payments of a subscription are merged into one flag per month
    end.  Comparing it with the flag of the month before needs no window: every
    active month also reports to its successor.
    """
    latest = subs.agg(F.max("event_date")).scalar()
    paid = subs.where((F.col("status") == CHARGED) & F.col("subs_id").isNotNull()).select(
        "subs_id", "country", "event_date",
        F.date_sub(period_end(F.col("event_date"), F.col("duration")), 1).alias("last_day")).where(
        "last_day IS NOT NULL").distinct()
    last_day = F.least("last_day", latest)
    months = F.sequence(F.trunc("event_date", "month"), F.trunc(last_day, "month"), F.expr("INTERVAL 1 MONTH"))
    active = (paid.where(last_day >= F.col("event_date"))
              .select("subs_id", "country", last_day.alias("last_day"), F.explode(months).alias("month"))
              .select("subs_id", "country", "last_day", F.last_day("month").alias("month_end"))
              .where("month_end <= last_day").select("subs_id", "country", "month_end").distinct())
    reports = F.array(
        F.struct("month_end", F.lit(True).alias("now")),
        F.struct(F.last_day(F.date_add("month_end", 1)).alias("month_end"), F.lit(False).alias("now")))
    states = (active.select("subs_id", "country", F.inline(reports)).where(F.col("month_end") <= latest)
              .groupBy("subs_id", "country", "month_end")
              .agg(F.max("now").alias("now"), F.min("now").alias("only_now")))
    return states.groupBy("month_end", "country").agg(
        F.count(F.when(F.col("now"), 1)).alias("active"),
        F.count(F.when(F.col("only_now"), 1)).alias("gained"),
        F.count(F.when(~F.col("now"), 1)).alias("lost"))


def conversions_of_offers(subs: DataFrame, duration: str = SEVEN_DAY_OFFER, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """``subs_id, offer_event_date, converted_on``: the first conversion within ``days`` of each offer day."""
    conversions = subs.where((F.col("event_type") == CONVERSION_EVENT) & F.col("subs_id").isNotNull()).select(
        "subs_id", F.col("event_date").alias("day")).distinct()
    return (expand_days(offer_days(offer_rows(subs, duration)), "offer_event_date", days)
            .join(conversions, ["subs_id", "day"])
            .groupBy("subs_id", "offer_event_date").agg(F.min("day").alias("converted_on")))


def renewal_retention(subs: DataFrame, duration: str = SEVEN_DAY_OFFER, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Converted subscriptions per offer month and country, and how many still renew after 1, 3 and 6 months.

    A subscription starts on its first conversion in the group.  A share is null
    as long as the events do not reach far enough for all of the group.
    """
    latest = subs.agg(F.max("event_date")).scalar()
    renewals = subs.where((F.col("event_type") == RENEWAL) & F.col("subs_id").isNotNull()).groupBy("subs_id").agg(
        F.max("event_date").alias("last_renewal"))
    offers = offer_rows(subs, duration).select("subs_id", "offer_event_date", "country").distinct()
    started = (offers.join(conversions_of_offers(subs, duration, days), ["subs_id", "offer_event_date"])
               .groupBy("subs_id", F.trunc("offer_event_date", "month").alias("offer_month"), "country")
               .agg(F.min("converted_on").alias("start")).join(renewals, "subs_id", "left"))
    lasted = F.datediff("last_renewal", "start")
    groups = started.groupBy("offer_month", "country").agg(
        F.count("*").alias("converted"), F.max("start").alias("latest_start"),
        *[F.count(F.when(lasted >= n, 1)).alias(f"renewing_{name}") for name, n in RETENTION_DAYS.items()])
    return groups.select(
        "offer_month", "country", "converted", *[f"renewing_{name}" for name in RETENTION_DAYS],
        *[F.when(F.date_add("latest_start", n) <= latest, F.col(f"renewing_{name}") * 100.0 / F.col("converted"))
          .alias(f"retention_{name}_pct") for name, n in RETENTION_DAYS.items()])


def conversion_drivers(subs: DataFrame, penalty: float = 0.0005, duration: str = SEVEN_DAY_OFFER,
                       days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """What goes with trial conversion: odds ratios per country, offer type, plan duration and device.

    Each ratio compares a value with the average value of its feature, all
    other features being equal; a small ``penalty`` keeps rare values near 1.
    """
    offers = subs.where((F.col("subscription_offer_duration") == duration) & F.col("subs_id").isNotNull()).select(
        "subs_id", F.col("event_date").alias("offer_event_date"), *DRIVER_COLUMNS).distinct()
    examples = offers.join(conversions_of_offers(subs, duration, days), ["subs_id", "offer_event_date"], "left").select(
        *DRIVER_COLUMNS, F.col("converted_on").isNotNull().alias("converted"))
    effects = category_effects(examples, DRIVER_COLUMNS, "converted", penalty)
    return effects.select("feature", "value", "examples", F.col("successes").alias("converted"),
                          F.exp("effect").alias("odds_ratio"))


def cohort_payback(subs: DataFrame, ads: DataFrame, duration: str = SEVEN_DAY_OFFER, platform: str = "IOS") -> DataFrame:
    """Days until each month's new trial subscriptions have earned back the ad spend of their country.

    Revenue is first added up per group and day since the start, so the running
    total is taken over a few hundred rows a group.
    """
    first = F.min(F.struct("event_date", F.col("country").isNull(), "country"))
    starts = (subs.where((F.col("subscription_offer_duration") == duration) & F.col("subs_id").isNotNull())
              .groupBy("subs_id").agg(first.alias("first")).select(
        "subs_id", F.col("first.event_date").alias("start"), F.col("first.country").alias("country")))
    daily = subs.where("subs_id IS NOT NULL").groupBy("subs_id", "event_date").agg(
        F.sum(exact("customer_price_usd")).alias("usd"))
    # Every start adds an amount of 0 on its first day.
    amounts = starts.join(daily, "subs_id").where("event_date >= start").select(
        F.trunc("start", "month").alias("offer_month"), "country", F.datediff("event_date", "start").alias("day"),
        F.coalesce("usd", F.lit(0)).alias("usd"), (F.col("event_date") == F.col("start")).alias("starts"))
    per_day = amounts.groupBy("offer_month", "country", "day").agg(
        F.sum("usd").alias("usd"), F.count(F.when(F.col("starts"), 1)).alias("subscriptions"))
    spend = (ios_ad_rows(ads, platform).where("country IS NOT NULL AND date IS NOT NULL")
             .groupBy(F.trunc("date", "month").alias("offer_month"), "country").agg(F.sum(exact("spend_usd")).alias("spend")))
    running = F.sum("usd").over(Window.partitionBy("offer_month", "country").orderBy("day"))
    return (per_day.withColumn("earned", running).join(spend, ["offer_month", "country"], "left")
            .groupBy("offer_month", "country").agg(
        F.sum("subscriptions").alias("subscriptions"), F.max("spend").cast("double").alias("spend"),
        F.sum("usd").cast("double").alias("revenue"),
        F.min(F.when(F.col("earned") >= F.col("spend"), F.col("day"))).alias("payback_day")))


def recognized_revenue(subs: DataFrame) -> DataFrame:
    """What each app billed and earned in every month, and what customers have paid ahead at its end.

    A payment for a period is earned in equal parts on its days; refunds and
    amounts without a period are earned on their own day.  Amounts of equal
    periods are added up first, so only one row per app and period is spread
    over months.  What is deferred adds up the parts still to come, rather than
    a running balance, and so ends at exactly 0.
    """
    start, usd = F.col("event_date"), exact("customer_price_usd")
    period = period_end(start, F.col("duration"))
    end = F.when((usd > 0) & (period > start), period).otherwise(F.date_add(start, 1))
    periods = subs.where((usd != 0) & start.isNotNull()).groupBy(
        "app_apple_id", start.alias("start"), end.alias("end")).agg(F.sum(usd).cast("double").alias("usd"))
    months = F.sequence(F.trunc("start", "month"), F.trunc(F.date_sub("end", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    parts = periods.select("*", F.explode(months).alias("month")).withColumn("next_month", F.add_months("month", 1))
    per_day = F.col("usd") / F.datediff("end", "start")
    days = F.datediff(F.least("end", "next_month"), F.greatest("start", "month"))
    days_left = F.greatest(F.datediff("end", "next_month"), F.lit(0))
    return parts.groupBy("month", "app_apple_id").agg(
        F.sum(F.when(F.col("start") >= F.col("month"), F.col("usd")).otherwise(0.0)).alias("billed"),
        F.sum(per_day * days).alias("earned"), F.sum(per_day * days_left).alias("deferred"))


def subscription_value(subs: DataFrame, horizons: tuple[int, ...] = VALUE_DAYS) -> DataFrame:
    """Mean revenue of a paying subscription in its first days, per plan and country of its first charge.

    Each day's mean is taken over the subscriptions that are old enough to have
    reached it, so recent ones count for the days they have seen.  A horizon
    that no subscription has reached is null.
    """
    latest = subs.agg(F.max("event_date")).scalar()
    known = subs.where("subs_id IS NOT NULL")
    first = F.min(F.struct("event_date", F.col("plan_id").isNull(), "plan_id", F.col("country").isNull(), "country"))
    starts = known.where(F.col("status") == CHARGED).groupBy("subs_id").agg(first.alias("first")).select(
        "subs_id", F.col("first.event_date").alias("start"), "first.plan_id", "first.country")
    daily = known.groupBy("subs_id", "event_date").agg(F.sum(exact("customer_price_usd")).alias("usd"))
    last = max(horizons) - 1
    day = F.datediff("event_date", "start")
    paid = F.struct(day.alias("day"), F.coalesce("usd", F.lit(0)).alias("usd"), F.lit(0).alias("reached"))
    # The first charge stands for its subscription, at the last day that this one has reached.
    reached = F.struct(F.least(F.datediff(latest, "start"), F.lit(last)).alias("day"),
                       F.lit(0).cast("decimal(38,8)").alias("usd"), F.lit(1).alias("reached"))
    per_day = (starts.join(daily, "subs_id").where(day.between(0, last))
               .select("plan_id", "country", F.inline(F.when(day == 0, F.array(paid, reached)).otherwise(F.array(paid))))
               .groupBy("plan_id", "country", "day").agg(F.sum("usd").alias("usd"), F.sum("reached").alias("reached")))
    observed = F.sum("reached").over(Window.partitionBy("plan_id", "country").orderBy(F.desc("day")))
    means = per_day.withColumn("mean", F.col("usd").cast("double") / observed)
    oldest = F.max(F.when(F.col("reached") > 0, F.col("day")))
    return means.groupBy("plan_id", "country").agg(
        F.sum("reached").alias("subscriptions"),
        *[F.when(oldest >= n - 1, F.sum(F.when(F.col("day") < n, F.col("mean")))).alias(f"value_{n}d")
          for n in horizons])
