"""Placement of records into weighted shards by rendezvous hashing.

Every record scores every shard with a hash of its key and the shard's
number, scaled by the shard's weight, and goes to the best one.  The
decision needs no table and no other record, so it is a plain projection.
Adding a shard moves only the records that the new shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def _score(key: Column, shard: Column, weight: Column) -> Column:
    # 53 random bits as a number strictly between 0 and 1.
    bits = F.shiftrightunsigned(F.xxhash64(key, shard), 11)
    unit = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
    return -weight / F.ln(unit)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins the record with this key.

    A shard receives records in proportion to its weight.  A null key is a
    key of its own, so all records without a key share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    table = F.array(*[F.lit(float(w)) for w in weights])
    bids = F.transform(
        F.sequence(F.lit(0), F.lit(len(weights) - 1)),
        lambda i: F.struct(_score(key, i, F.get(table, i)).alias("score"), i.alias("shard")))
    return F.array_max(bids)["shard"]


def with_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Each stored partition numbers its own rows of a shard, then adds the
    number of rows that earlier partitions hold for it.  No task sees a
    whole shard.  Rows are checkpointed first, so partition numbers stay the
    same when a lost executor's work is repeated.
    """
    rows = df.checkpoint().withColumns({
        "_part": F.spark_partition_id(), "_order": F.monotonically_increasing_id()})
    before = W.partitionBy(shard).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "_part").agg(F.count("*").alias("_rows")).select(
        shard, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(W.partitionBy(shard, "_part").orderBy("_order"))
    return (rows.withColumn("_own", own).join(starts, [shard, "_part"])
            .withColumn(slot, F.col("_start") + F.col("_own") - 1)
            .drop("_part", "_order", "_own", "_start"))


def shard_documents(documents: DataFrame, weights: Sequence[float],
                    added_weight: float = 1.0) -> DataFrame:
    """Shard, slot and size of every document, and its shard after growing by one.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``.  ``size``
    is the text's UTF-8 bytes plus 16 for the record itself.  Null texts count
    as empty.  Repeated rows stay repeated and share a shard.  An empty table
    gives an empty result.
    """
    key = F.col("doc_id")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).cast("int").alias("shard"),
        rendezvous_shard(key, [*weights, added_weight]).cast("int").alias("grown_shard"))
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
