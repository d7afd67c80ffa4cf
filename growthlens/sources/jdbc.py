"""Publishing a loaded table to a relational database over JDBC.

The database must be reachable from every executor: each partition opens
its own connection and inserts in batches.  The target is dropped and
recreated with declared column types on every run, so a rerun after a
stop yields exactly the loaded rows; the row count is checked after the
write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Column types declared on the target table, matching the loaded schema.
_SQL_TYPES = {
    T.LongType: "BIGINT",
    T.IntegerType: "INT",
    T.DoubleType: "DOUBLE PRECISION",
    T.DateType: "DATE",
    T.StringType: "VARCHAR(250)",
}


def column_types(df: DataFrame, widths: dict[str, int]) -> str:
    """``createTableColumnTypes`` text declaring every column with its width or SQL type."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(f"{f.name} VARCHAR({widths.get(f.name, 250)})")
        else:
            parts.append(f"{f.name} {_SQL_TYPES[type(f.dataType)]}")
    return ", ".join(parts)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], widths: dict[str, int],
               batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Create ``table`` with declared types and insert every row in batches, replacing its contents."""
    out = df if partitions is None else df.repartition(partitions)
    (out.write.mode("overwrite")
     .option("batchsize", batch_size)
     .option("truncate", False)
     .option("createTableColumnTypes", column_types(df, widths))
     .jdbc(url, table, properties=properties))


def publish_table(df: DataFrame, url: str, table: str, properties: dict[str, str], widths: dict[str, int],
                  batch_size: int = 10_000) -> DataFrame:
    """Write ``df`` to ``table`` and read the database table back, checking the row count."""
    write_jdbc(df, url, table, properties, widths, batch_size)
    back = df.sparkSession.read.jdbc(url, table, properties=properties)
    expected, stored = df.count(), back.count()
    if expected != stored:
        raise RuntimeError(f"{table}: wrote {expected} rows but the database holds {stored}")
    return back
