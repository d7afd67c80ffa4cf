"""Shares of a total, computed without collecting anything to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.numeric import safe_ratio


def share_of_total(groups: DataFrame, value: str, total: DataFrame | Column | None = None,
                   name: str = "share_pct") -> DataFrame:
    """Add ``name`` = 100 * value / total.

    ``total`` defaults to the sum of ``value`` over ``groups``.  A DataFrame
    total must have exactly one row and one column; it is attached as a
    scalar subquery, so no join or Cartesian product is planned.  A zero or
    null total gives null.
    """
    if total is None:
        total = groups.agg(F.sum(value).alias("_total"))
    if isinstance(total, DataFrame):
        total = total.select(total.columns[0]).scalar()
    joined = groups.withColumn("_total", total)
    return joined.withColumn(name, safe_ratio(F.col(value), "_total", scale=100)).drop("_total")
