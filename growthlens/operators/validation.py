"""Width checks of text values against a table's declared column widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def width_violations(widths: dict[str, int]) -> Column:
    """Array of ``(column_name, length)`` for each value longer than its declared width.

    Length counts characters, not bytes.  Nulls never violate.
    """
    checks = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.length(F.col(name)).cast("int").alias("length"),
            F.lit(width).alias("width"),
        )
        for name, width in widths.items()
    ])
    over = F.filter(checks, lambda x: x["length"] > x["width"])
    return F.transform(over, lambda x: F.struct(x["column_name"].alias("column_name"),
                                                 x["length"].alias("length")))


def any_too_wide(widths: dict[str, int]) -> Column:
    """Per row: true when some value is longer than its declared width (no arrays built)."""
    over = [F.coalesce(F.length(F.col(n)) > w, F.lit(False)) for n, w in widths.items()]
    out = over[0]
    for c in over[1:]:
        out = out | c
    return out


def list_violations(df: DataFrame, widths: dict[str, int], keep: list[str]) -> DataFrame:
    """One row per (input row, column) whose value is longer than its width."""
    return (
        df.select(*keep, F.explode(width_violations(widths)).alias("_v"))
        .select(*keep, F.col("_v.column_name").alias("column_name"), F.col("_v.length").alias("length"))
    )
