"""Per-key event sequences that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task;
a single subscription can hold a large share of all events.  These
operators split such a key into segments of (day, hash bucket), work inside
segments with ordinary windows, and link neighbouring segments through a
table of segment heads and tails.  All other keys take one plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets per (key, day).  A hot key's rows of one day are spread
# over this many tasks; segments per key stay bounded by days * buckets.
DEFAULT_BUCKETS = 32
# Rows of a key that one task sorts; keys with more are split into segments.
LARGE_KEY = 100_000

_FAR_FUTURE = "9999-12-31"


def _key_columns(df: DataFrame, key: str, order: str) -> DataFrame:
    """Null-safe, non-null stand-ins for the key and the order column.

    ``_kn``/``_kv`` encode the key (null keys form one group), ``_dn``/``_dv``
    the order column with nulls sorting last.  Plain equi-joins on them keep
    the partitioning of the windows, so no extra shuffle of facts is needed.
    """
    return (
        df.withColumn("_kn", F.col(key).isNull())
        .withColumn("_kv", F.coalesce(F.col(key), F.lit("")))
        .withColumn("_dn", F.col(order).isNull())
        .withColumn("_dv", F.coalesce(F.col(order), F.lit(_FAR_FUTURE).cast("date")))
    )


def with_neighbours(df: DataFrame, key: str, order: str, tiebreak: str,
                    fields: list[str], buckets: int = DEFAULT_BUCKETS, large: int = LARGE_KEY) -> DataFrame:
    """Add ``previous_<f>`` and ``next_<f>`` for each field in ``fields``.

    Rows are grouped by ``key`` (null keys form one group) and ordered by
    ``order`` (nulls last).  Same-day rows are ordered by a hash bucket of
    ``tiebreak`` and then ``tiebreak`` itself, which must be unique: one
    consistent total order, so a row's next is the row whose previous it is.
    Only keys with more than ``large`` rows are split into segments, as these
    need a join of nearly as many rows as the key has.
    """
    base = _key_columns(df, key, order).withColumn(
        "_b", F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(buckets)))
    # At most one key for every ``large`` rows, so the list stays small.
    split = F.broadcast(base.groupBy("_kv", "_kn").count().where(F.col("count") > large).select("_kv", "_kn"))
    whole = _neighbours_in_key(base.join(split, ["_kv", "_kn"], "left_anti"), tiebreak, fields)
    parts = _neighbours_in_segments(base.join(split, ["_kv", "_kn"], "left_semi"), tiebreak, fields)
    columns = [*df.columns, *[f"{side}_{f}" for f in fields for side in ("previous", "next")]]
    return whole.select(columns).union(parts.select(columns))


def _neighbours_in_key(base: DataFrame, tiebreak: str, fields: list[str]) -> DataFrame:
    """Neighbours of keys that one task can sort."""
    inner = Window.partitionBy("_kv", "_kn").orderBy("_dn", "_dv", "_b", tiebreak)
    return base.withColumns({f"{side}_{f}": shift(f).over(inner) for f in fields
                             for side, shift in (("previous", F.lag), ("next", F.lead))})


def _neighbours_in_segments(base: DataFrame, tiebreak: str, fields: list[str]) -> DataFrame:
    """Neighbours of keys of any size, from segments and the heads and tails of those next to them."""
    seg_keys = ["_kv", "_kn", "_dn", "_dv", "_b"]
    inner = Window.partitionBy(*seg_keys).orderBy(tiebreak)
    row = F.struct(*[F.col(f) for f in fields])
    within = (
        base.withColumn("_prev", F.lag(row).over(inner))
        .withColumn("_next", F.lead(row).over(inner))
        .withColumn("_has_prev", F.lag(F.col(tiebreak)).over(inner).isNotNull())
        .withColumn("_has_next", F.lead(F.col(tiebreak)).over(inner).isNotNull())
    )
    # Aggregating the windowed rows reuses their partitioning (and their
    # shuffle): facts are exchanged once for both the window and the heads.
    segments = within.groupBy(*seg_keys).agg(
        F.min_by(row, F.col(tiebreak)).alias("_head"),
        F.max_by(row, F.col(tiebreak)).alias("_tail"),
    )
    across = Window.partitionBy("_kv", "_kn").orderBy("_dn", "_dv", "_b")
    linked = segments.select(
        *seg_keys,
        F.lag("_tail").over(across).alias("_seg_prev"),
        F.lead("_head").over(across).alias("_seg_next"),
    )
    joined = within.join(linked, seg_keys, "inner")
    out = joined
    for f in fields:
        out = out.withColumn(
            f"previous_{f}",
            F.when(F.col("_has_prev"), F.col("_prev").getField(f)).otherwise(F.col("_seg_prev").getField(f)))
        out = out.withColumn(
            f"next_{f}",
            F.when(F.col("_has_next"), F.col("_next").getField(f)).otherwise(F.col("_seg_next").getField(f)))
    return out.drop(*seg_keys, "_prev", "_next", "_has_prev", "_has_next", "_seg_prev", "_seg_next")


def first_last(df: DataFrame, key: str, order: str, tiebreak: str, value: str) -> DataFrame:
    """One row per key (null keys form one) with the first and last ``value`` and ``order``.

    A grouped aggregate with map-side partial aggregation, so a hot key is
    reduced before it is shuffled.  Among rows sharing the first (last)
    ``order`` value, the one with the smallest (largest) ``tiebreak`` wins.
    """
    first_rank = F.struct(F.col(order).isNull(), F.col(order), F.col(tiebreak))
    last_rank = F.struct(F.col(order).isNotNull(), F.col(order), F.col(tiebreak))
    return df.groupBy(key).agg(
        F.min_by(F.col(value), first_rank).alias(f"first_{value}"),
        F.min(order).alias(f"first_{order}"),
        F.max_by(F.col(value), last_rank).alias(f"last_{value}"),
        F.max(order).alias(f"last_{order}"),
    )


def attach_per_key(facts: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Join one-row-per-key results back onto every fact row, null keys included.

    The per-key side grows with the number of keys, so it is not forced into
    a broadcast; adaptive execution splits a hot key's partition on the fact
    side (skew join) when a shuffle join is chosen.
    """
    f = facts.withColumn("_kn", F.col(key).isNull()).withColumn("_kv", F.coalesce(F.col(key), F.lit("")))
    p = (per_key.withColumn("_kn", F.col(key).isNull()).withColumn("_kv", F.coalesce(F.col(key), F.lit("")))
         .drop(key))
    return f.join(p, ["_kv", "_kn"], "inner").drop("_kv", "_kn")


def expand_days(df: DataFrame, date_col: str, days: int, out: str = "day") -> DataFrame:
    """One row per day from ``date_col`` through ``days`` days later (both ends included).

    Turns a date-range condition into an equi-join on (key, day): each row
    is matched against at most ``days + 1`` days, with no candidate pairs
    outside the range and the hot key spread over its days.
    """
    offsets: Column = F.sequence(F.lit(0), F.lit(days))
    return (df.withColumn("_offset", F.explode(offsets))
            .withColumn(out, F.date_add(F.col(date_col), F.col("_offset")))
            .drop("_offset"))
