"""Loaded tables: validation, dense ids and whole-table replacement.

A load validates every row first (one aggregate pass) and only then
replaces the table, so a bad export leaves the previous table in place.
Tables are external Parquet tables in the session's warehouse folder.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators.ids import with_dense_id

INT_MAX = 2_147_483_647


class LoadValidationError(ValueError):
    """Raised when an export holds values the target table cannot store."""


def table_location(spark: SparkSession, table: str) -> str:
    """Folder of ``database.table`` under the session's warehouse directory."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    database, _, name = table.rpartition(".")
    return f"{warehouse}/{database or 'default'}.db/{name}"


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the table's database if it does not exist."""
    database = table.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def refresh_table(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` as a whole with ``df`` and return the table as stored.

    Creates the database if absent.  The rows go to a new folder first, and
    the table is pointed at it once all files are complete, so readers find
    the old rows or the new ones at any moment.  Only a table whose columns
    change is created anew.  Folders of earlier versions stay until their
    owner removes them.
    """
    spark = df.sparkSession
    ensure_database(spark, table)
    version = f"{table_location(spark, table)}/version={uuid4().hex}"
    df.write.parquet(version)
    name = ".".join(f"`{part}`" for part in table.split("."))
    exists = spark.catalog.tableExists(table)
    if exists and spark.table(table).schema == spark.read.parquet(version).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
        return spark.table(table)
    if exists:
        spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    spark.catalog.createTable(table, path=version, source="parquet")
    return spark.table(table)


def out_of_int_range(col: Column | str) -> Column:
    """True when a value would overflow an int once rounded to a whole number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.abs(c) >= F.lit(INT_MAX + 0.5)


def validated_with_ids(df: DataFrame, checks: dict[str, Column], what: str) -> DataFrame:
    """Run the row checks, fail if any row breaks one, then add dense ids.

    ``checks`` maps a name to a per-row boolean (true = bad row).  The
    check counts and the per-partition row counts behind the ids come from
    the same aggregate, so validation costs one pass over the input and
    nothing is written before it passes.
    """
    extra = {f"_gl_{k}": F.sum(F.when(v, 1).otherwise(0)) for k, v in checks.items()}
    numbered, per_partition = with_dense_id(df, "id", extra)
    # One small row per input partition; kept so the write reuses the counts
    # of the validation pass (recomputed from lineage if an executor is lost).
    per_partition.cache()
    if extra:
        totals = per_partition.agg(*[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in extra]).first()
        problems = {k[4:]: totals[k] for k in extra if totals[k]}
        if problems:
            raise LoadValidationError(f"{what}: rows the table cannot hold: {problems}")
    return numbered.select("id", *df.columns)
