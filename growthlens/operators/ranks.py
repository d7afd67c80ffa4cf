"""Exact order statistics of columns that are too long to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int], ranges: int = 200) -> list[Any]:
    """The values at the given places (from 1) of the column's ascending order, nulls left out.

    Estimated quantiles cut the values into ranges of about equal size.  The
    rows in each range are counted, which tells the ranges that hold the wanted
    places, and only values of those are put in order.  Equal values count
    as often as they occur, but are reduced to one row first.
    """
    known = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(known.agg(F.percentile_approx("value", shares, 20 * ranges)).first()[0] or ()))
    below = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("value"))) if cuts else F.lit(0)
    counts = known.groupBy("value").agg(F.count("*").alias("n")).withColumn("range", below)

    sizes = dict(sorted(map(tuple, counts.groupBy("range").agg(F.sum("n")).collect())))
    before = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    # Where each rank lies: its range, and its place among the values of that range.
    spots = [max((r, rank - start) for r, start in before.items() if start < rank) for rank in ranks]
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    ordered = counts.where(F.col("range").isin(*{r for r, _ in spots})).withColumn("upto", upto)
    holds = [(F.col("range") == r) & (F.col("upto") >= own) & (F.col("upto") - F.col("n") < own) for r, own in spots]
    found = ordered.where(reduce(or_, holds)).collect()
    return [next(row.value for row in found if row["range"] == r and row.upto - row.n < own <= row.upto)
            for r, own in spots]
