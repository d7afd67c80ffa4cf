"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than the six ASCII white-space characters."""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_LOWER = str.maketrans(UPPER, LOWER)


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only, leaving every other character alone."""
    return F.translate(column, UPPER, LOWER)


STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
"""Where each table lies that :func:`stored` has written."""


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the folder that all executors share.

    The folder is the session's ``spark.checkpoint.dir``; a local session
    without one uses its warehouse.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    and steps that must agree with each other see the same rows.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    STORED[table] = path
    return table


def free_shuffles(spark: SparkSession) -> None:
    """Remove the files of finished shuffles.

    Spark does so once the driver has collected the objects that refer to
    them, which it may otherwise put off until the disks are full.
    """
    spark._jvm.System.gc()


def discard(*tables: DataFrame | None) -> None:
    """Remove tables made by :func:`stored` that no later step reads, and finished shuffles."""
    for table in filter(None, tables):
        spark, path = table.sparkSession, STORED.pop(table)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        free_shuffles(spark)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text.

    A single longer text stays whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0))
        part = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's values as strings; a null counts as the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def record_batch(schema: pa.Schema, columns: list[Any]) -> pa.RecordBatch:
    """Build a batch from one array or list per field of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type)
         for c, f in zip(columns, schema)], schema=schema)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


SPACES = np.zeros(256, bool)
SPACES[list(b" \t\n\v\f\r")] = True
LONG_WORD = 64
"""Words of more bytes are hashed one at a time."""


def word_hashes(data: bytes, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of UTF-8 text, and the byte where it starts.

    ``gaps`` tells for each byte value whether it lies between words; a space
    does.  All words are hashed together, eight bytes of each in every step.
    """
    raw = np.frombuffer(data + b" " * 8, np.uint8)
    edges = np.flatnonzero(np.diff(gaps[raw[:len(data) + 1]], prepend=True))
    starts, sizes = edges[::2], np.diff(edges)[::2]
    eight = np.ndarray((len(data) + 1,), "<u8", raw, strides=(1,))
    codes = sizes.astype(np.uint64)
    which = np.flatnonzero(sizes <= LONG_WORD)
    for step in range(0, LONG_WORD, 8):
        left = np.minimum(sizes[which] - step, 8).astype(np.uint64)
        piece = eight[starts[which] + step] << (np.uint64(64) - left * np.uint64(8))
        codes[which] = mix(codes[which] * np.uint64(3) + piece)
        which = which[sizes[which] > step + 8]
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        codes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:starts[i] + sizes[i]])
    return codes, starts
