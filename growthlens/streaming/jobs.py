"""Streaming jobs: loaders that append exactly once, and cohort metrics kept current.

Each job reads its export folder as a file stream (new files are picked
up as they arrive), processes what is available (``availableNow``) and
returns the maintained result.  Progress is recorded in a checkpoint in
the shared streaming folder, so a stopped job resumes where it left off;
every batch write is replay-safe (see ``growthlens.streaming.layout``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens import schemas
from growthlens.operators.ids import with_dense_id
from growthlens.operators.validation import any_too_wide
from growthlens.plans import marketing
from growthlens.plans import subscriptions as subs_plans
from growthlens.plans.ingest import (
    flatten_fx,
    parsed_fx_responses,
    typed_ad_spend,
    typed_platform_rows,
    typed_subscriptions,
)
from growthlens.sources import exports
from growthlens.sources.tables import LoadValidationError
from growthlens.streaming.layout import (
    extend,
    read_batches,
    stream_root,
    write_batch,
)

_LEDGER = T.StructType([T.StructField("rows", T.LongType())])


def _source(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(exports.RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_stream_path(exports.export_path(folder, name)))


def _stream_path(path: str) -> str:
    """A file stream watches a folder; a single export file is watched through a glob of its name."""
    if "://" in path or os.path.isdir(path):
        return path
    head, _, last = path.rpartition("/")
    return f"{head}/{last[:-1]}[{last[-1]}]"


def _run(stream: DataFrame, root: str, handler, mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(handler).outputMode(mode)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


# ----------------------------------------------------------------- loaders

def _append_with_ids(batch: DataFrame, batch_id: int, root: str, widths: dict[str, int], what: str,
                     typer) -> None:
    """Validate a batch, number it after all earlier batches, and write it once."""
    spark = batch.sparkSession
    bad = batch.where(any_too_wide(widths)).limit(1).count()
    if bad:
        raise LoadValidationError(f"{what}: batch {batch_id} holds values wider than the table allows")
    ledger = read_batches(spark, f"{root}/ledger", extend(_LEDGER, ("batch", T.LongType())))
    offset = ledger.where(F.col("batch") < batch_id).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    numbered, per_partition = with_dense_id(batch)
    rows = per_partition.agg(F.coalesce(F.sum("_gl_rows"), F.lit(0))).first()[0]
    typed = typer(numbered.withColumn("id", F.col("id") + F.lit(offset)))
    write_batch(typed, f"{root}/table", batch_id)
    write_batch(spark.createDataFrame([(int(rows),)], _LEDGER), f"{root}/ledger", batch_id)


def stream_load_subscriptions(spark: SparkSession, folder: str, max_files: int | None = None,
                   state: str | None = None) -> DataFrame:
    """Append typed subscription rows to the streamed table as export files arrive."""
    root = stream_root(spark, "stream_load_subscriptions", folder, state)
    widths = schemas.SUBSCRIPTION_WIDTHS | schemas.SUBSCRIPTION_DATE_TEXT_WIDTHS

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_with_ids(batch, batch_id, root, widths, "subscriber_events", typed_subscriptions)

    _run(_source(spark, folder, exports.SUBSCRIBER_EVENTS, max_files), root, handle)
    table = read_batches(spark, f"{root}/table", schemas.SUBSCRIPTIONS)
    return table.select("id", "subs_id", "event_date", "country", "customer_price", "customer_price_usd",
                        "developer_proceeds_usd", "purchase_date", "status", "event_type")


def stream_load_ad_spend(spark: SparkSession, folder: str, max_files: int | None = None,
                   state: str | None = None) -> DataFrame:
    """Append typed ad rows (restatements kept) to the streamed ad table as files arrive."""
    root = stream_root(spark, "stream_load_ad_spend", folder, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_with_ids(batch, batch_id, root, schemas.AD_SPEND_WIDTHS, "ad_spend", typed_ad_spend)

    _run(_source(spark, folder, exports.AD_SPEND, max_files), root, handle)
    table = read_batches(spark, f"{root}/table", schemas.AD_SPEND)
    return table.select("id", "date", "account_id", "campaign_id", "country", "platform", "spend_usd",
                        "clicks", "impressions")


_SET_ASIDE = T.StructType([T.StructField("response_id", T.LongType()),
                           T.StructField("received_at", T.TimestampType())])
_HISTORY = extend(schemas.FX_RATES, ("response_id", T.LongType()))


def stream_flatten_fx_rates(spark: SparkSession, folder: str, max_files: int | None = None,
                   state: str | None = None) -> DataFrame:
    """Grow a rate history from saved responses; unusable responses go to a set-aside table."""
    root = stream_root(spark, "stream_flatten_fx_rates", folder, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_fx_responses(batch).persist()
        write_batch(flatten_fx(parsed).select(*[f.name for f in _HISTORY.fields]), f"{root}/rates", batch_id)
        write_batch(parsed.where(~F.col("usable")).select("response_id", "received_at"),
                    f"{root}/set_aside", batch_id)
        parsed.unpersist()

    _run(_source(spark, folder, exports.FX_RESPONSES, max_files), root, handle)
    return read_batches(spark, f"{root}/rates", _HISTORY).select("currency", "rate", "base", "date")


def stream_fx_set_aside(spark: SparkSession, folder: str, max_files: int | None = None,
                        state: str | None = None) -> DataFrame:
    """Ids of the responses that the rate stream sets aside as unusable, after all input so far."""
    stream_flatten_fx_rates(spark, folder, max_files, state)
    root = stream_root(spark, "stream_flatten_fx_rates", folder, state)
    return read_batches(spark, f"{root}/set_aside", _SET_ASIDE).select("response_id")


# ------------------------------------------------------ maintained results

_DAILY = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("impressions", T.DoubleType()), T.StructField("clicks", T.DoubleType()),
    T.StructField("spend", T.DoubleType())])


def stream_daily_ad_totals(spark: SparkSession, folder: str, max_files: int | None = None,
                   state: str | None = None) -> DataFrame:
    """Daily IOS totals per country, kept current by a streaming aggregation.

    No watermark: a restatement for an old day must still change it, so
    state keeps one row per (country, day), a table bounded by countries x
    days.  Each batch rewrites the (small) result as a whole.
    """
    root = stream_root(spark, "stream_daily_ad_totals", folder, state)
    ads = typed_platform_rows(_source(spark, folder, exports.AD_SPEND, max_files))
    totals = marketing.daily_ad_totals(ads)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/result")

    _run(totals, root, handle, mode="complete")
    return read_batches(spark, f"{root}/result", _DAILY)


# Cohort metrics are kept as month partitions.  A batch writes merge-able
# summaries of its rows (offers, qualifying events, spend) into month-first
# folders (month=M/batch=N), and then recomputes only the result months its rows can change:
# an offer changes its own month; an event on day E changes offers made on
# E-10 .. E, so the months of E and E-10.  A month's result depends only on
# the summaries of that month and the next one, so a recomputation reads a
# bounded slice of history, and a hot subscription is already reduced to a
# few rows per day.

_MONTH = T.DateType()


def _month(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")


def _write_summary(df: DataFrame, root: str, batch_id: int, date_col: str) -> None:
    """Write a batch's summary rows into ``root/month=M/batch=N`` (replaying the batch rewrites them)."""
    (df.withColumn("month", _month(date_col)).withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "batch").parquet(root))


def _read_summary(spark: SparkSession, root: str, schema: T.StructType, months: list) -> DataFrame:
    """Summary rows of ``months`` from every batch; only those month folders are listed."""
    full = extend(schema, ("month", _MONTH), ("batch", T.LongType()))
    if not months:
        return spark.createDataFrame([], schema)
    pattern = f"{root}/month={{{','.join(m.isoformat() for m in months)}}}"
    try:
        data = spark.read.schema(full).option("basePath", root).parquet(pattern)
    except Exception as err:  # none of these months has rows yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return data.drop("batch", "month")


def _months_touched(df: DataFrame, date_col: str, back_days: int = 0) -> list:
    """Distinct months of ``date_col`` and of ``back_days`` before it (a list bounded by the calendar)."""
    months = df.select(F.explode(F.array(_month(date_col), F.trunc(F.date_sub(date_col, back_days), "month")))
                       .alias("m")).where(F.col("m").isNotNull()).distinct()
    return sorted(r[0] for r in months.collect())


def _with_next_months(months: list) -> list:
    out = set(months)
    for m in months:
        out.add((m.replace(day=28) + dt.timedelta(days=4)).replace(day=1))
    return sorted(out)


def _write_result_months(df: DataFrame, root: str) -> None:
    (df.withColumn("month", _month("offer_event_date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{root}/result"))


def _read_result(spark: SparkSession, root: str, empty: DataFrame) -> DataFrame:
    """The stored result, or no rows as long as no offer has arrived."""
    return read_batches(spark, f"{root}/result", empty.schema).select(*empty.columns)


def _no_rows(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], exports.RAW_SCHEMAS[name])


_OFFERS = T.StructType([
    T.StructField("subs_id", T.StringType()), T.StructField("offer_event_date", T.DateType()),
    T.StructField("country", T.StringType()), T.StructField("repeats", T.LongType()),
    T.StructField("_free_trial", T.BooleanType())])
_PRICES = T.StructType([
    T.StructField("subs_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("customer_price", T.DoubleType())])
_CHARGES = T.StructType([
    T.StructField("subs_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("_events", T.LongType()), T.StructField("_usd", T.DecimalType(38, 8))])
_SPEND = T.StructType([
    T.StructField("offer_event_date", T.DateType()), T.StructField("country", T.StringType()),
    T.StructField("S", T.DecimalType(38, 8)), T.StructField("I", T.DecimalType(38, 8)),
    T.StructField("K", T.DecimalType(38, 8)), T.StructField("M", T.LongType())])

# Columns the cohort summaries read; only these are typed and cached per batch.
_COHORT_INPUT = ["subs_id", "event_date", "country", "subscription_offer_type", "subscription_offer_duration",
                 "event_type", "status", "customer_price", "customer_price_usd"]


def stream_trial_conversion(spark: SparkSession, folder: str, max_files: int | None = None,
                   state: str | None = None) -> DataFrame:
    """7-day trial cohorts kept current as subscription events arrive, late ones included."""
    root = stream_root(spark, "stream_trial_conversion", folder, state)
    qualifying = F.col("event_type") == subs_plans.CONVERSION_EVENT

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = typed_subscriptions(batch).select(*_COHORT_INPUT).persist()
        offers = subs_plans.offer_summary(typed)
        prices = subs_plans.qualifying_prices(typed, qualifying)
        _write_summary(offers, f"{root}/offers", batch_id, "offer_event_date")
        _write_summary(prices, f"{root}/prices", batch_id, "day")
        months = sorted(set(_months_touched(offers, "offer_event_date"))
                        | set(_months_touched(prices, "day", subs_plans.FOLLOW_UP_DAYS)))
        typed.unpersist()
        if not months:
            return
        summary = subs_plans.merge_offer_summaries(_read_summary(spark, f"{root}/offers", _OFFERS, months))
        window = _read_summary(spark, f"{root}/prices", _PRICES, _with_next_months(months))
        per = subs_plans.conversions_from(summary, window)
        _write_result_months(subs_plans.conversion_cohorts(per), root)

    _run(_source(spark, folder, exports.SUBSCRIBER_EVENTS, max_files), root, handle)
    return _read_result(spark, root, subs_plans.trial_conversion(
        typed_subscriptions(_no_rows(spark, exports.SUBSCRIBER_EVENTS))))


def stream_acquisition_kpis(spark: SparkSession, folder: str, max_files: int | None = None,
                   state: str | None = None) -> DataFrame:
    """Corrected marketing metrics kept current as events and ad rows both stream in.

    Two streams write summaries into one place: subscription events give
    offer and charge-day summaries, ad rows give per-cohort spend.  After
    each batch of either, the result months that batch can change are
    rebuilt from all summaries of those months.
    """
    root = stream_root(spark, "stream_acquisition_kpis", folder, state)

    def rebuild(months: list) -> None:
        if not months:
            return
        summary = subs_plans.merge_offer_summaries(_read_summary(spark, f"{root}/offers", _OFFERS, months))
        charges = marketing.merge_charge_days(
            _read_summary(spark, f"{root}/charges", _CHARGES, _with_next_months(months)))
        spend = (_read_summary(spark, f"{root}/spend", _SPEND, months)
                 .groupBy("offer_event_date", "country")
                 .agg(F.sum("S").alias("S"), F.sum("I").alias("I"), F.sum("K").alias("K"),
                      F.sum("M").alias("M")))
        per = marketing.payments_from(summary, charges)
        _write_result_months(marketing.kpi_metrics(per, spend), root)

    def handle_events(batch: DataFrame, batch_id: int) -> None:
        typed = typed_subscriptions(batch).select(*_COHORT_INPUT).persist()
        offers = subs_plans.offer_summary(typed)
        charges = marketing.charge_days(typed)
        _write_summary(offers, f"{root}/offers", batch_id, "offer_event_date")
        _write_summary(charges, f"{root}/charges", batch_id, "day")
        months = sorted(set(_months_touched(offers, "offer_event_date"))
                        | set(_months_touched(charges, "day", subs_plans.FOLLOW_UP_DAYS)))
        typed.unpersist()
        rebuild(months)

    def handle_spend(batch: DataFrame, batch_id: int) -> None:
        spend = marketing.cohort_spend(typed_platform_rows(batch))
        _write_summary(spend, f"{root}/spend", batch_id, "offer_event_date")
        rebuild(_months_touched(spend, "offer_event_date"))

    _run(_source(spark, folder, exports.SUBSCRIBER_EVENTS, max_files), f"{root}/events_stream", handle_events)
    _run(_source(spark, folder, exports.AD_SPEND, max_files), f"{root}/spend_stream", handle_spend)
    return _read_result(spark, root, marketing.acquisition_kpis(
        typed_subscriptions(_no_rows(spark, exports.SUBSCRIBER_EVENTS)),
        typed_ad_spend(_no_rows(spark, exports.AD_SPEND))).select(*marketing.KPI_COLUMNS))


__all__ = [
    "stream_acquisition_kpis",
    "stream_daily_ad_totals",
    "stream_flatten_fx_rates",
    "stream_fx_set_aside",
    "stream_load_ad_spend",
    "stream_load_subscriptions",
    "stream_trial_conversion",
]
