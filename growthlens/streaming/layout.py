"""Durable folders used by the streaming jobs.

Every micro-batch writes into its own ``batch=N`` folder with overwrite,
so a batch replayed after a stop rewrites exactly what it wrote before
and nothing is doubled.  Results derived from those folders are pure
functions of them, so recomputing them after a replay gives the same
rows.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.session import checkpoint_dir


# Version of the folder layout below; part of every stream folder name, so
# state written by an older layout is never resumed by newer code.
LAYOUT_VERSION = "l4"


def extend(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A copy of ``schema`` with nullable ``fields`` appended (``StructType.add`` mutates)."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in fields])


def stream_root(spark: SparkSession, job: str, source: str, state: str | None = None) -> str:
    """Shared folder for one job over one source.

    Lives under ``state`` if given, under ``spark.checkpoint.dir`` when the cluster names one, else
    under the warehouse folder.  The source path is hashed into the name so
    a job pointed at another source starts from a fresh checkpoint.
    """
    base = state or checkpoint_dir(spark) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_streams"
    tag = xxhash.xxh64_hexdigest(source.rstrip("/"))[:12]
    return f"{base.rstrip('/')}/{job}-{LAYOUT_VERSION}-{tag}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write (or rewrite) one batch's rows into ``root/batch=<id>``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` as one DataFrame (empty if none yet)."""
    try:
        return spark.read.schema(schema).parquet(root)
    except Exception as err:  # a root with no batch folder yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
