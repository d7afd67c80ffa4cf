"""Ready-to-run jobs: each takes a session and an export folder and returns a DataFrame.

The export folder holds ``subscriber_events``, ``ad_spend``,
``fx_responses`` and ``shop_purchases`` (Parquet or CSV).  Loaders
validate and write tables; every other job is lazy and computes nothing
until an action.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens import schemas
from growthlens.functions import lenient_date
from growthlens.operators.profiling import profile
from growthlens.operators.validation import any_too_wide, list_violations
from growthlens.plans import commerce, fx, lifecycle, marketing
from growthlens.plans import subscriptions as subs_plans
from growthlens.plans.ingest import (
    flatten_fx,
    parsed_fx_responses,
    prepared_shop_purchases,
    typed_ad_spend,
    typed_platform_rows,
    typed_subscriptions,
)
from growthlens.sources import exports
from growthlens.sources.csv_records import read_csv
from growthlens.sources.tables import out_of_int_range, refresh_table, validated_with_ids

SUBSCRIPTIONS_TABLE = "growth.subscription_events"
AD_SPEND_TABLE = "growth.campaign_spend"
FX_CSV_FOLDER = "exports/fx_rates_csv"


# ------------------------------------------------------------------ inputs

def subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription events typed as the loaded table, without ids (lazy, nothing written)."""
    return typed_subscriptions(exports.subscriber_events(spark, folder))


def subscriptions_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Typed subscription events with unique ids in input order."""
    raw = exports.subscriber_events(spark, folder)
    return typed_subscriptions(raw.withColumn("id", F.monotonically_increasing_id()))


def ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-spend rows typed as the loaded table, without ids."""
    return typed_ad_spend(exports.ad_spend(spark, folder))


def ios_ad_spend(spark: SparkSession, folder: str, platform: str = "IOS") -> DataFrame:
    """Typed ad rows of one platform, with the platform filter pushed into the scan."""
    return typed_platform_rows(exports.ad_spend(spark, folder), platform)


def shop(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases prepared for reporting."""
    return prepared_shop_purchases(exports.shop_purchases(spark, folder))


def fx_rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened rate rows, each with the id of its response."""
    return flatten_fx(parsed_fx_responses(exports.fx_responses(spark, folder)))


# ----------------------------------------------------------------- loaders

def subscription_checks() -> dict:
    """Row checks a subscription export must pass before the table is replaced."""
    text = schemas.SUBSCRIPTION_WIDTHS | schemas.SUBSCRIPTION_DATE_TEXT_WIDTHS
    bad_day = reduce(lambda a, b: a | b, [
        F.col(c).isNotNull() & F.try_to_date(F.col(c), "yyyy-MM-dd").isNull()
        for c in ("event_date", "report_date")])
    return {
        "too_wide": any_too_wide(text),
        "bad_day": bad_day,
        "int_overflow": (out_of_int_range("developer_proceeds") | out_of_int_range("developer_proceeds_usd")
                         | out_of_int_range("units")),
    }


def load_subscriptions(spark: SparkSession, folder: str, table: str = SUBSCRIPTIONS_TABLE,
                       preview: bool = True) -> DataFrame:
    """Load the subscription export into ``table``; the old table stays unless every row validates."""
    return store_subscriptions(exports.subscriber_events(spark, folder), table, preview)


def load_subscription_csv(spark: SparkSession, path: str, table: str = SUBSCRIPTIONS_TABLE,
                          preview: bool = True) -> DataFrame:
    """Load CSV files of subscription events into ``table``, as :func:`load_subscriptions` does.

    ``path`` is a file or a folder of files with a header line each.  Values may
    hold line breaks.  Empty text becomes null.
    """
    return store_subscriptions(read_csv(spark, path, schemas.SUBSCRIBER_EVENTS_RAW), table, preview)


def store_subscriptions(raw: DataFrame, table: str, preview: bool) -> DataFrame:
    """Validate raw subscription events, number them and replace ``table`` as a whole."""
    numbered = validated_with_ids(raw, subscription_checks(), "subscriber_events")
    stored = refresh_table(typed_subscriptions(numbered), table)
    if preview:
        stored.show(5)
    return stored


def ad_spend_checks() -> dict:
    """Row checks an ad-spend export must pass before the table is replaced."""
    return {"too_wide": any_too_wide(schemas.AD_SPEND_WIDTHS)}


def load_ad_spend(spark: SparkSession, folder: str, table: str = AD_SPEND_TABLE,
                  preview: bool = True) -> DataFrame:
    """Load the ad-spend export into ``table``; the old table stays unless every row validates."""
    raw = exports.ad_spend(spark, folder)
    numbered = validated_with_ids(raw, ad_spend_checks(), "ad_spend")
    stored = refresh_table(typed_ad_spend(numbered), table)
    if preview:
        stored.show(5)
    return stored


def preview_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five ad-spend rows as a load would store them; nothing is written."""
    first = exports.ad_spend(spark, folder).limit(5)
    return typed_ad_spend(first.withColumn("id", F.monotonically_increasing_id() + 1))


def load_shop_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with day-first dates, month number and name, and discount amount."""
    return shop(spark, folder)


def flatten_fx_rates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the flattened rates as a CSV folder (Currency,Rate,Base,Date) and read it back."""
    target = output or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{FX_CSV_FOLDER}"
    rows = fx_rate_rows(spark, folder).select(
        F.col("currency").alias("Currency"), F.col("rate").alias("Rate"),
        F.col("base").alias("Base"), F.col("date").alias("Date"))
    (rows.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(target))
    back = (spark.read.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .schema("Currency string, Rate double, Base string, Date timestamp_ntz").csv(target))
    return back.select(F.col("Currency").alias("currency"), F.col("Rate").alias("rate"),
                       F.col("Base").alias("base"), F.col("Date").alias("date"))


# ------------------------------------------------------ checks and profiles

def subscription_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-null count of every column of the raw subscription export."""
    return profile(exports.subscriber_events(spark, folder))


def ad_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-null count of every column of the raw ad-spend export."""
    return profile(exports.ad_spend(spark, folder))


def shop_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-null count of every column of the raw purchase export."""
    return profile(exports.shop_purchases(spark, folder))


def subscription_load_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw value longer than its column's declared width, by row and column."""
    raw = exports.subscriber_events(spark, folder)
    widths = schemas.SUBSCRIPTION_WIDTHS | schemas.SUBSCRIPTION_DATE_TEXT_WIDTHS
    return list_violations(raw, widths, ["subs_id", "event_date"])


def unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw date texts that lenient reading turns into null, with their counts."""
    def unread(df: DataFrame, col: str, source: str) -> DataFrame:
        return (df.where(lenient_date(col).isNull()).groupBy(F.col(col).alias("raw_text"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(source).alias("source"), "raw_text", "rows"))
    return unread(exports.subscriber_events(spark, folder), "purchase_date",
                  "subscriber_events.purchase_date").unionByName(
        unread(exports.ad_spend(spark, folder), "date", "ad_spend.date"))


# ---------------------------------------------------------- exchange rates

def parse_fx_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Usable flag and snapshot header of every saved response."""
    return fx.parse_summary(parsed_fx_responses(exports.fx_responses(spark, folder)))


def latest_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent rate per currency key."""
    return fx.latest_rates(fx_rate_rows(spark, folder))


def daily_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily low, high and close per currency key and base."""
    return fx.daily_rates(fx_rate_rows(spark, folder))


def converted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per country and currency, converted with the rates in force."""
    return fx.converted_revenue(subscriptions(spark, folder), fx_rate_rows(spark, folder))


# ------------------------------------------------------------ subscriptions

def operating_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct country value of the subscription events."""
    return subs_plans.operating_countries(subscriptions(spark, folder))


def trials_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trial subscriptions per country."""
    return subs_plans.trials_by_country(subscriptions(spark, folder))


def approx_trials_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct trial subscriptions per country."""
    return subs_plans.approx_trials_by_country(subscriptions(spark, folder))


def subscriptions_between(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    """Typed events of ``start`` .. ``end`` (ISO days), with the range also applied to the raw text.

    Event days are ISO text, which sorts like the dates it spells, so the
    raw comparison keeps exactly the same rows and reaches the Parquet
    scan; the typed range is applied again by the plans.
    """
    raw = exports.subscriber_events(spark, folder)
    return typed_subscriptions(raw.where(F.col("event_date").between(start, end)))


def commission_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """2023 store commission per country and currency."""
    return subs_plans.commission_by_currency(subscriptions_between(spark, folder, "2023-01-01", "2023-12-31"))


def commission_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's share of 2023 store commission, largest first."""
    return subs_plans.commission_share(subscriptions_between(spark, folder, "2023-01-01", "2023-12-31"))


def event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its subscription's previous and next event."""
    return subs_plans.event_history(subscriptions_with_ids(spark, folder))


def first_last_events(spark: SparkSession, folder: str) -> DataFrame:
    """First and last event of the subscription on every event row."""
    return subs_plans.first_last_events(subscriptions(spark, folder))


def first_last_per_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """First and last event, one row per subscription."""
    return subs_plans.first_last_per_subscription(subscriptions(spark, folder))


def trial_conversion_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Paid conversions within ten days of each 7-day offer, by subscription, day, country and price."""
    return subs_plans.conversion_detail(subscriptions(spark, folder))


def trial_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """7-day offer cohorts with conversions, rate and gross revenue."""
    return subs_plans.trial_conversion(subscriptions(spark, folder))


def free_trial_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Offered and free-trial subscriptions per offer day and country."""
    return subs_plans.free_trial_cohorts(subscriptions(spark, folder))


def subscription_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the subscription table, answer its question set, and store every answer as a table.

    Returns one row per question: the table that holds the answer and its row count.
    """
    subs = load_subscriptions(spark, folder, preview=False)
    year = subs.where(F.col("event_date").between("2023-01-01", "2023-12-31"))
    return store_answers({
        "operating_countries": subs_plans.operating_countries(subs),
        "trials_by_country": subs_plans.trials_by_country(subs),
        "commission_share": subs_plans.commission_share(year),
        "event_history": subs_plans.event_history(subs),
        "first_last_events": subs_plans.first_last_events(subs),
        "trial_conversion": subs_plans.trial_conversion(subs),
    })


def store_answers(answers: dict[str, DataFrame]) -> DataFrame:
    """Store each answer as ``growth.answer_<name>``; returns name, table and stored row count."""
    rows = []
    for name, answer in answers.items():
        table = f"growth.answer_{name}"
        rows.append((name, table, refresh_table(answer, table).count()))
    return answer.sparkSession.createDataFrame(rows, "question string, answer_table string, rows long")


# ---------------------------------------------------------------- marketing

def spend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """IOS ad spend per country."""
    return marketing.spend_by_country(ios_ad_spend(spark, folder))


def spend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each App Store market's share of IOS spend."""
    return marketing.spend_share(ios_ad_spend(spark, folder))


def daily_ad_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily IOS spend, impressions and clicks per country."""
    return marketing.daily_ad_totals(ios_ad_spend(spark, folder))


def acquisition_kpis_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing metrics as a join of raw offer, charge and ad rows counts them (fan-out included)."""
    return marketing.acquisition_kpis_joined(subscriptions(spark, folder), ios_ad_spend(spark, folder))


def acquisition_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected marketing metrics per offer day and country."""
    return marketing.acquisition_kpis(subscriptions(spark, folder), ios_ad_spend(spark, folder))


def main_market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected marketing metrics of the country with the most IOS spend."""
    return marketing.main_market_kpis(subscriptions(spark, folder), ios_ad_spend(spark, folder))


def country_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with IOS ad rows but no subscription events."""
    return marketing.country_gap(ios_ad_spend(spark, folder), subscriptions(spark, folder))


def country_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Advertised and subscribed countries side by side."""
    return marketing.country_overlap(ios_ad_spend(spark, folder), subscriptions(spark, folder))


def roas_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of daily ROAS per country."""
    return marketing.roas_trend(acquisition_kpis(spark, folder))


def unattributed_spend(spark: SparkSession, folder: str) -> DataFrame:
    """IOS spend on days and countries without a 7-day offer."""
    return marketing.unattributed_spend(ios_ad_spend(spark, folder), subscriptions(spark, folder))


def investment_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Load both tables, answer the ad-investment question set, and store every answer as a table.

    Returns one row per question: the table that holds the answer and its row count.
    """
    subs = load_subscriptions(spark, folder, preview=False)
    ads = load_ad_spend(spark, folder, preview=False)
    return store_answers({
        "spend_by_country": marketing.spend_by_country(ads),
        "spend_share": marketing.spend_share(ads),
        "daily_ad_totals": marketing.daily_ad_totals(ads),
        "acquisition_kpis_joined": marketing.acquisition_kpis_joined(subs, ads),
    })


# ----------------------------------------------------------------- commerce

def shop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of prices, discount, month and purchase date."""
    return commerce.shop_summary(shop(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month."""
    return commerce.monthly_revenue(shop(spark, folder))


def monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per calendar month."""
    return commerce.monthly_orders(shop(spark, folder))


def monthly_sales_and_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct buyers per calendar month."""
    return commerce.monthly_sales_and_orders(shop(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and share per category."""
    return commerce.category_revenue(shop(spark, folder))


def median_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median discount percentage."""
    return commerce.median_discount(shop(spark, folder))


def approx_median_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median discount percentage."""
    return commerce.approx_median_discount(shop(spark, folder))


def most_common_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent discount level(s)."""
    return commerce.most_common_discount(shop(spark, folder))


def discount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total discount and its share of list price."""
    return commerce.discount_totals(shop(spark, folder))


def discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total discount per category."""
    return commerce.discount_by_category(shop(spark, folder))


def mean_discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean discount per category with a 95% interval."""
    return commerce.mean_discount_by_category(shop(spark, folder))


def bootstrap_discount_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap 95% intervals of the mean discount per category."""
    return commerce.bootstrap_discount_interval(shop(spark, folder))


def orders_at_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products per category at the 50% discount level."""
    return commerce.orders_at_discount(shop(spark, folder))


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products sold."""
    return commerce.total_orders(shop(spark, folder))


def orders_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products per category."""
    return commerce.orders_by_category(shop(spark, folder))


def orders_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products per payment method with shares."""
    return commerce.orders_by_payment(shop(spark, folder))


def approx_orders_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct products per payment method."""
    return commerce.approx_orders_by_payment(shop(spark, folder))


def approx_shop_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based quartiles of price, final price and discount."""
    return commerce.approx_shop_quartiles(shop(spark, folder))


def discount_vs_full_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean final price with and without a discount."""
    return commerce.discount_vs_full_price(shop(spark, folder))


def shop_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole e-commerce report in long form: (section, label, metric, value)."""
    return commerce.shop_report(shop(spark, folder))


# ------------------------------------------------------------------ database

def publish_subscriptions_to_database(spark: SparkSession, folder: str, url: str, table: str,
                                      properties: dict[str, str]) -> DataFrame:
    """Load the subscription export and copy it into a database table over JDBC."""
    from growthlens.sources.jdbc import publish_table
    loaded = load_subscriptions(spark, folder, preview=False)
    back = publish_table(loaded, url, table, properties,
                         schemas.SUBSCRIPTION_WIDTHS | schemas.SUBSCRIPTION_DATE_TEXT_WIDTHS)
    return back.select("id", "subs_id", "event_date", "country", "customer_price", "customer_price_usd",
                       "developer_proceeds_usd", "status", "event_type")


def refund_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds as a share of charged events per country and month."""
    return subs_plans.refund_rate_by_country(subscriptions(spark, folder))


def offer_type_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion of 7-day offers to paid subscriptions by offer type and country."""
    return subs_plans.offer_type_conversion(subscriptions(spark, folder))


def price_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean final price by discount level and category."""
    return commerce.price_matrix(shop(spark, folder))


# ---------------------------------------------------- subscription life cycle

def paying_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Paying subscriptions per country at each month end, with gains and losses."""
    return lifecycle.paying_subscriptions(subscriptions(spark, folder))


def renewal_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Converted subscriptions that still renew after 1, 3 and 6 months, per offer month and country."""
    return lifecycle.renewal_retention(subscriptions(spark, folder))


def conversion_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratios of trial conversion per country, offer type, plan duration and device."""
    return lifecycle.conversion_drivers(subscriptions(spark, folder))


def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Days until new trial subscriptions have earned back their month's ad spend, per country."""
    return lifecycle.cohort_payback(subscriptions(spark, folder), ios_ad_spend(spark, folder))


def campaign_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions, revenue and return on ad spend of every campaign."""
    return marketing.campaign_returns(acquisition_kpis(spark, folder), ios_ad_spend(spark, folder))


def buyer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and revenue scores of every buyer."""
    return commerce.buyer_value_scores(shop(spark, folder))


def bundle_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs that the same buyers purchase, with their lift."""
    return commerce.bundle_candidates(exports.shop_purchases(spark, folder))


def recognized_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue billed, earned and paid ahead, per month and app."""
    return lifecycle.recognized_revenue(subscriptions(spark, folder))


def subscription_value(spark: SparkSession, folder: str) -> DataFrame:
    """Expected revenue of a new paying subscription in 30, 90 and 365 days, per plan and country."""
    return lifecycle.subscription_value(subscriptions(spark, folder))


def spend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a campaign spent far more or far less than in the four weeks before."""
    return marketing.spend_alerts(ad_spend(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why each category's revenue changed from one month to the next."""
    return commerce.revenue_change_drivers(shop(spark, folder))
