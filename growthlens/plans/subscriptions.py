"""Subscription questions over the typed subscription table.

Each function takes the table as ``load_subscriptions`` types it (with or
without ``id``) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from growthlens.functions import exact
from growthlens.operators.sequences import DEFAULT_BUCKETS, attach_per_key, expand_days, first_last, with_neighbours
from growthlens.operators.shares import share_of_total

# Event types and values the questions depend on.
REFUND = "Refund"
CONVERSION_EVENT = "New Paid Subscription From Trial"
CHARGED = "Charged"
FREE_TRIAL = "Free Trial"
SEVEN_DAY_OFFER = "7 Days"
FOLLOW_UP_DAYS = 10

HISTORY_FIELDS = ["event_date", "plan_id", "customer_price_usd", "developer_proceeds_usd", "units", "event_type"]


def operating_countries(subs: DataFrame) -> DataFrame:
    """Every distinct country value, compared exactly (``US`` and ``'US '`` differ; null is one row)."""
    return subs.select("country").distinct()


def trials_by_country(subs: DataFrame) -> DataFrame:
    """Distinct subscriptions per country whose offer type contains ``Trial`` (case-sensitive)."""
    return (
        subs.where(F.col("subscription_offer_type").contains("Trial"))
        .groupBy("country")
        .agg(F.count_distinct("subs_id").alias("trials"))
    )


def approx_trials_by_country(subs: DataFrame, lg_k: int = 14) -> DataFrame:
    """``trials_by_country`` with mergeable HLL sketches instead of exact distinct sets.

    Small groups are counted exactly (the sketch keeps a coupon list until it
    fills); large groups have about 0.8% standard error at ``lg_k`` = 14.
    """
    return (
        subs.where(F.col("subscription_offer_type").contains("Trial"))
        .groupBy("country")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("subs_id", lg_k)).cast("long").alias("trials"))
    )


def _in_period(start: str, end: str):
    return F.col("event_date").between(dt.date.fromisoformat(start), dt.date.fromisoformat(end))


def commission_by_currency(subs: DataFrame, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Store commission per country and currency: dollar price minus (integer) dollar proceeds.

    Refunds and null event types are left out; each sum skips its own nulls
    and the difference is null when either sum has no values.
    """
    rows = subs.where(_in_period(start, end) & (F.col("event_type") != REFUND))
    return rows.groupBy("country", "customer_currency").agg(
        (F.sum(exact("customer_price_usd")) - F.sum(exact("developer_proceeds_usd"))).cast("double")
        .alias("total_commission"))


def commission_share(subs: DataFrame, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Each country's share of all commission in the period, largest first.

    Built on the (country, currency) groups of ``commission_by_currency``; a
    share of the total, not a commission rate.
    """
    groups = commission_by_currency(subs, start, end)
    by_country = groups.groupBy("country").agg(
        F.sum(exact("total_commission")).alias("_commission"))
    shared = share_of_total(by_country, "_commission", name="percentage_of_total")
    return shared.select(
        "country",
        F.col("_commission").cast("double").alias("total_commission"),
        F.col("percentage_of_total").cast("double").alias("percentage_of_total"),
    ).orderBy(F.desc_nulls_last("percentage_of_total"))


def event_history(subs: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every event with the previous and next event of its subscription beside it.

    Needs a unique ``id`` for a stable same-day order.  Balanced for hot
    subscriptions (see ``with_neighbours``).
    """
    wanted = ["id", "subs_id", "country"] + HISTORY_FIELDS
    out = with_neighbours(subs.select(*wanted), "subs_id", "event_date", "id", HISTORY_FIELDS, buckets)
    return out.select(
        "subs_id", "event_date", "plan_id", "customer_price_usd", "developer_proceeds_usd", "country",
        "units", "event_type",
        *[f"previous_{f}" for f in HISTORY_FIELDS],
        *[f"next_{f}" for f in HISTORY_FIELDS],
    )


def first_last_per_subscription(subs: DataFrame) -> DataFrame:
    """One row per subscription (null ids as one) with its first and last event type and date.

    Events of the same day are ordered by their type.
    """
    events = subs.select("subs_id", "event_date", "event_type", F.col("event_type").alias("_tie"))
    per = first_last(events, "subs_id", "event_date", "_tie", "event_type")
    return per.select(
        "subs_id",
        F.col("first_event_type").alias("first_event"),
        "first_event_date",
        F.col("last_event_type").alias("last_event"),
        "last_event_date",
    )


def first_last_events(subs: DataFrame) -> DataFrame:
    """For every event row, the first and last event type and date of its subscription."""
    per = first_last_per_subscription(subs)
    return attach_per_key(subs.select("subs_id"), per, "subs_id").select(
        "subs_id", "first_event", "first_event_date", "last_event", "last_event_date")


# ---------------------------------------------------------------- 7-day offers

def offer_rows(subs: DataFrame, duration: str = SEVEN_DAY_OFFER) -> DataFrame:
    """Offer rows (any offer type) as (subs_id, offer_event_date, country, subscription_offer_type)."""
    return subs.where(F.col("subscription_offer_duration") == duration).select(
        "subs_id", F.col("event_date").alias("offer_event_date"), "country", "subscription_offer_type")


def offer_days(offers: DataFrame) -> DataFrame:
    """Distinct (subs_id, offer_event_date) of offers (rows or summaries) with a subscription id."""
    return offers.where(F.col("subs_id").isNotNull()).select("subs_id", "offer_event_date").distinct()


def offer_summary(subs: DataFrame, duration: str = SEVEN_DAY_OFFER) -> DataFrame:
    """One row per distinct offer (subs_id, offer day, country): its row count and free-trial flag.

    Both measures merge by summing and or-ing, so summaries of separate
    slices of the events can be combined later.
    """
    return offer_rows(subs, duration).groupBy("subs_id", "offer_event_date", "country").agg(
        F.count(F.lit(1)).alias("repeats"),
        F.max(F.col("subscription_offer_type") == FREE_TRIAL).alias("_free_trial"),
    )


def merge_offer_summaries(summaries: DataFrame) -> DataFrame:
    """Combine offer summaries of several slices into one row per offer."""
    return summaries.groupBy("subs_id", "offer_event_date", "country").agg(
        F.sum("repeats").alias("repeats"), F.max("_free_trial").alias("_free_trial"))


def qualifying_prices(subs: DataFrame, qualifying) -> DataFrame:
    """Distinct (subs_id, day, customer_price) of qualifying events with a subscription id."""
    return (subs.where(qualifying & F.col("subs_id").isNotNull())
            .select("subs_id", F.col("event_date").alias("day"), "customer_price").distinct())


def prices_within(offers: DataFrame, prices: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Distinct (subs_id, offer_event_date, customer_price) of qualifying prices within ``days`` of an offer.

    The date-range self-join is rewritten as an equi-join on (subs_id, day):
    each distinct offer day expands to its ``days + 1`` follow-up days and
    meets the distinct (subs_id, day, price) of qualifying events.  Events
    are reduced before the join, so a subscription with many events a day
    adds no pairs.
    """
    windows = expand_days(offer_days(offers), "offer_event_date", days)
    return (windows.join(prices.distinct(), ["subs_id", "day"])
            .select("subs_id", "offer_event_date", "customer_price").distinct())


def converted_prices(subs: DataFrame, offers: DataFrame, qualifying, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """``prices_within`` over the qualifying events of ``subs``."""
    return prices_within(offers, qualifying_prices(subs, qualifying), days)


def conversion_detail(subs: DataFrame, qualifying=None, duration: str = SEVEN_DAY_OFFER,
                      days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Paid conversions per (subs_id, offer day, offer country, price); ``total_subscribed`` is 1."""
    if qualifying is None:
        qualifying = F.col("event_type") == CONVERSION_EVENT
    offers = offer_rows(subs, duration)
    prices = converted_prices(subs, offers, qualifying, days)
    offer_keys = offers.where(F.col("subs_id").isNotNull()).select(
        "subs_id", "offer_event_date", "country").distinct()
    return (offer_keys.join(prices, ["subs_id", "offer_event_date"])
            .select("subs_id", "offer_event_date", "country", "customer_price",
                    F.lit(1).cast("long").alias("total_subscribed")))


def offer_and_event_days(subs: DataFrame, qualifying: Column, duration: str, **measures: Column) -> DataFrame:
    """One row per subscription, day and country with an offer or a qualifying event, from one scan.

    Has the columns of ``offer_summary`` (``repeats`` is 0 on days without an
    offer) and ``measures``: aggregates that see the qualifying events through
    the flag ``_qualifies``.
    """
    offered = F.col("subscription_offer_duration") == duration
    qualifies = qualifying & F.col("subs_id").isNotNull() & F.col("event_date").isNotNull()
    return (subs.where(offered | qualifying).withColumns({"_offered": offered, "_qualifies": qualifies})
            .groupBy("subs_id", F.col("event_date").alias("offer_event_date"), "country")
            .agg(F.count(F.when(F.col("_offered"), 1)).alias("repeats"),
                 F.max(F.when(F.col("_offered"), F.col("subscription_offer_type") == FREE_TRIAL)).alias("_free_trial"),
                 *[measure.alias(name) for name, measure in measures.items()]))


def follow_up(days: int) -> WindowSpec:
    """A subscription's rows from a day through ``days`` days later, whatever their country.

    Rows are already reduced to days, so a subscription with very many events
    has few of them.
    """
    return Window.partitionBy("subs_id").orderBy(F.unix_date("offer_event_date")).rangeBetween(0, days)


def offer_conversions(subs: DataFrame, qualifying: Column, duration: str = SEVEN_DAY_OFFER,
                      days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """One row per distinct offer (subs_id, offer day, country) with its repeat count and matches.

    ``repeats`` counts the offer's rows; ``c`` the distinct prices of its
    conversions (null price included) and ``g`` their non-null sum, both as
    a single offer row sees them in a left join of offers to charge groups.
    Offers with a null country or subs_id match nothing.
    """
    price = F.struct(exact("customer_price").alias("price"))
    rows = offer_and_event_days(subs, qualifying, duration,
                                _prices=F.collect_set(F.when(F.col("_qualifies"), price)))
    prices = F.array_distinct(F.flatten(F.collect_list("_prices").over(follow_up(days))))
    known = F.filter(F.transform("_prices", lambda p: p["price"]), lambda p: p.isNotNull())
    total = F.aggregate(known, F.lit(0).cast("decimal(38,8)"), lambda a, p: (a + p).cast("decimal(38,8)"))
    matchable = F.col("country").isNotNull()
    return (rows.withColumn("_prices", prices).where("repeats > 0")
            .withColumn("c", F.when(matchable & (F.size("_prices") > 0), F.size("_prices")))
            .withColumn("g", F.when(matchable & (F.size(known) > 0), total))
            .drop("_prices"))


def conversions_from(summary: DataFrame, prices: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """The rows of ``offer_conversions`` from an offer summary and qualifying (subs_id, day, price) rows."""
    matched = prices_within(summary, prices, days)
    per_day = matched.groupBy("subs_id", "offer_event_date").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(exact("customer_price")).alias("g"),
        F.count("customer_price").alias("_priced"),
    )
    joined = summary.join(per_day, ["subs_id", "offer_event_date"], "left")
    matchable = F.col("country").isNotNull()
    return (joined
            .withColumn("c", F.when(matchable, F.col("c")))
            .withColumn("g", F.when(matchable & (F.col("_priced") > 0), F.col("g")))
            .drop("_priced"))


def trial_conversion(subs: DataFrame, duration: str = SEVEN_DAY_OFFER, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per offer day and country: offers, conversions within ``days``, rate and gross revenue.

    Counted as a left join of raw offer rows to their charge groups: a repeated offer row
    repeats its conversions, two prices are two conversions, revenue is the
    local-currency ``customer_price``, and a cohort with no match has nulls.
    """
    per = offer_conversions(subs, F.col("event_type") == CONVERSION_EVENT, duration, days)
    return conversion_cohorts(per)


def conversion_cohorts(per: DataFrame) -> DataFrame:
    """Cohort rows of ``trial_conversion`` from per-offer rows of ``offer_conversions``."""
    cohorts = per.groupBy("offer_event_date", "country").agg(
        F.count("subs_id").alias("free_7dt"),
        F.sum(F.col("repeats") * F.col("c")).alias("purchase_from_7dt_10d"),
        F.sum(F.col("g") * F.col("repeats")).alias("_g"),
    )
    return cohorts.select(
        "offer_event_date",
        "country",
        F.col("free_7dt").cast("long"),
        F.col("purchase_from_7dt_10d").cast("long"),
        F.try_divide(F.col("purchase_from_7dt_10d") * F.lit(100.0),
                     F.nullif(F.col("free_7dt"), F.lit(0))).alias("subscription_rate"),
        F.col("_g").cast("double").alias("gross_revenue"),
    )


def free_trial_cohorts(subs: DataFrame, duration: str = SEVEN_DAY_OFFER) -> DataFrame:
    """Per offer day and country: distinct offered subscriptions and how many had a free trial."""
    offers = offer_rows(subs, duration)
    return offers.groupBy("offer_event_date", "country").agg(
        F.count_distinct("subs_id").alias("free_7dt"),
        F.count_distinct(F.when(F.col("subscription_offer_type") == FREE_TRIAL, F.col("subs_id")))
        .alias("free_trial_count"),
    )


def refund_rate_by_country(subs: DataFrame) -> DataFrame:
    """Refund events as a share of charged events, per country and month of the event."""
    month = F.trunc("event_date", "month").alias("month")
    return (subs.groupBy("country", month)
            .agg(F.count(F.when(F.col("status") == CHARGED, 1)).alias("charged"),
                 F.count(F.when(F.col("event_type") == REFUND, 1)).alias("refunds"))
            .withColumn("refund_rate", F.try_divide(F.col("refunds") * F.lit(100.0),
                                                    F.nullif(F.col("charged"), F.lit(0)))))


def offer_type_conversion(subs: DataFrame, duration: str = SEVEN_DAY_OFFER, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per offer type and country: subscriptions offered and those converting to paid within ``days``.

    A subscription counts once per offer type and country; it converts when
    a paid conversion event follows one of its offers of that type within
    ``days`` (both ends included).
    """
    offers = offer_rows(subs, duration).where(F.col("subs_id").isNotNull())
    converted = (converted_prices(subs, offers, F.col("event_type") == CONVERSION_EVENT, days)
                 .select("subs_id", "offer_event_date").distinct().withColumn("_converted", F.lit(True)))
    flagged = offers.join(converted, ["subs_id", "offer_event_date"], "left")
    return (flagged.groupBy("subscription_offer_type", "country")
            .agg(F.count_distinct("subs_id").alias("offered"),
                 F.count_distinct(F.when(F.col("_converted"), F.col("subs_id"))).alias("converted"))
            .withColumn("conversion_rate", F.try_divide(F.col("converted") * F.lit(100.0),
                                                        F.nullif(F.col("offered"), F.lit(0)))))
