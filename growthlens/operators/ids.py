"""Dense row ids without a global sort.

A window over the whole table would number rows in a single task.
Instead each input partition numbers its own rows, the per-partition row
counts (one small row per partition) are turned into offsets, and the
offsets are joined back.  Only the count table moves; fact rows are never
shuffled.  The numbering is stable for a given set of input files, so a
rerun or a retried task yields the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_dense_id(df: DataFrame, name: str = "id",
                  extra_counts: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Add a dense 1..N bigint column ``name``.

    Returns ``(numbered, per_partition)``.  ``per_partition`` holds one row
    per input partition with its row count and any ``extra_counts``
    (name -> aggregate Column) computed in the same pass, which lets a
    loader validate and number rows with one scan.
    """
    tagged = df.withColumn("_gl_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_gl_part", F.shiftright("_gl_mid", _LOCAL_BITS))
    aggs = [F.count(F.lit(1)).alias("_gl_rows")]
    for alias, expr in (extra_counts or {}).items():
        aggs.append(expr.alias(alias))
    per_partition = tagged.groupBy("_gl_part").agg(*aggs)
    ordered = Window.orderBy("_gl_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        "_gl_part",
        F.coalesce(F.sum("_gl_rows").over(ordered), F.lit(0)).alias("_gl_offset"),
    )
    local = F.col("_gl_mid") - F.shiftleft(F.col("_gl_part"), _LOCAL_BITS)
    numbered = (
        # Two numbers per input partition: some 13 MB for 100 TB in 128 MB splits.
        tagged.join(F.broadcast(offsets), "_gl_part")
        .withColumn(name, (F.col("_gl_offset") + local + F.lit(1)).cast("long"))
        .drop("_gl_mid", "_gl_part", "_gl_offset")
    )
    return numbered, per_partition
