"""Completeness profiles and descriptive statistics, each in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name, non-null count and table row count.

    NaN and empty text count as values.  A single aggregate scans the table
    once; the result is unpivoted JVM-side.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(entries), F.col("_rows").alias("row_count")).select(
        "column_name", "data_type", F.col("non_null").cast("long"), F.col("row_count").cast("long"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column.

    Quartiles follow the linear interpolation between order statistics at
    position q*(n-1) (values 1, 2, 3, 10 give a median of 2.5), unlike
    ``DataFrame.summary``.  Rows are counted per column and value first, so
    the final percentile merges one entry per distinct value.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value"))
                      for name in columns])
    rows = df.select(F.inline(cells))
    counted = rows.where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    quartiles = counted.groupBy("column_name").agg(
        F.expr("percentile(value, array(0.25, 0.5, 0.75), n)").alias("q"))
    stats = rows.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return stats.join(F.broadcast(quartiles), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"), "max")
