"""Splits CSV files at true record ends, in parallel and with line breaks inside values.

A line break inside a quoted value does not end a record.  Whether a line
starts inside quotes depends on the number of quotes before it, so a first pass
adds up the quotes of every file split.  From that, each task knows how its
split starts and joins the lines of its records.  Only records that reach over
the end of a split, at most one for each, are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.session import saved

WHOLE, BEGINS, GOES_ON = range(3)
RECORDS = pa.schema([("file", pa.int64()), ("start", pa.int64()), ("first", pa.bool_()), ("part", pa.int32()),
                     ("value", pa.string())])
RECORDS_DDL = "file long, start long, first boolean, part int, value string"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, first, value``: every record of the CSV files; ``first`` marks the headers.  Blank lines are left out.

    The records are written to the checkpoint folder once.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        "value", (quotes % 2 == 1).alias("turns"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    turns = lines.groupBy("file", "start").agg(F.count_if("turns").alias("turns"))
    # Splits that start inside quotes; there are few, as most values hold no line breaks.
    inside = {(r.file, r.start) for r in turns.withColumn("before", F.sum("turns").over(earlier)).where(
        "before % 2 = 1").select("file", "start").collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, quoted, first, part, held = None, False, False, WHOLE, []
        for batch in batches:
            out: list[tuple] = []
            files, starts, turns = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("file", "start", "turns"))
            edges = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                if a == b:
                    continue
                if (files[a], starts[a]) != split:
                    if held:
                        out.append((*split, first, part if part == GOES_ON else BEGINS, "\n".join(held)))
                    split = (int(files[a]), int(starts[a]))
                    held, first, quoted = [], split[1] == 0, split in inside
                    part = GOES_ON if quoted else WHOLE
                after = (np.cumsum(turns[a:b]) + quoted) % 2 == 1
                open_line = after | np.append(quoted, after[:-1])
                # Most lines are records of their own and pass as they are.
                lines = batch.slice(a, b - a)
                whole = lines.filter(pa.array(~open_line)) if open_line.any() else lines
                if whole.num_rows:
                    heads = np.zeros(whole.num_rows, bool)
                    if not open_line[0]:
                        heads[0], first = first, False
                    yield pa.RecordBatch.from_arrays(
                        [whole.column("file"), whole.column("start"), pa.array(heads),
                         pa.array(np.full(whole.num_rows, WHOLE, np.int32)), whole.column("value").cast(pa.string())],
                        schema=RECORDS)
                for line, quoted_after in zip(lines.column("value").filter(pa.array(open_line)).to_pylist(),
                                              after[open_line].tolist()):
                    held.append(line)
                    if not quoted_after:
                        out.append((*split, first, part, "\n".join(held)))
                        held, first, part = [], False, WHOLE
                quoted = bool(after[-1])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), RECORDS)], schema=RECORDS)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(RECORDS.names, (
                *split, first, part if part == GOES_ON else BEGINS, "\n".join(held))))], schema=RECORDS)

    found = saved(lines.mapInArrow(run, RECORDS_DDL))
    # A split first ends the record of an earlier one, and may then begin another.
    number = F.count_if(F.col("part") == BEGINS).over(
        Window.partitionBy("file").orderBy("start", F.desc("part")))
    joined = (found.where(F.col("part") != WHOLE).withColumn("number", number).groupBy("file", "number")
              .agg(F.max("first").alias("first"),
                   F.sort_array(F.collect_list(F.struct("start", (-F.col("part")).alias("order"), "value"))).alias("parts"))
              .select("file", "first", F.array_join("parts.value", "\n").alias("value")))
    every = found.where(F.col("part") == WHOLE).select("file", "first", "value").union(saved(joined))
    return every.where(F.trim(F.translate("value", "\r", "")) != "")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header line each, whatever their values hold.

    Columns are matched by name, so their order may differ from file to file
    and further ones are ignored; a missing column fails the read.  Values are
    read as text and then cast, so one that does not fit its type fails too, as
    does a record with too few or too many values.  Empty values, quoted or
    not, are null.  Quotes inside a quoted value are doubled.

    Every record is parsed once; the rows are written to the checkpoint folder.
    """
    records = csv_records(spark, path)
    headers = [r.value for r in records.where("first").select("value").distinct().collect()]
    parts = []
    for header in headers:
        own = records.where("NOT first")
        if len(headers) > 1:
            own = own.join(records.where(F.col("first") & (F.col("value") == header)).select("file"), "file", "left_semi")
        parts.append(parsed(own, header, schema, path))
    if not parts:
        raise ValueError(f"{path} has no header line")
    return saved(reduce(DataFrame.union, parts))


def parsed(records: DataFrame, header: str, schema: T.StructType, path: str) -> DataFrame:
    """The records of files with this header line, cast to ``schema``."""
    import csv
    names = next(csv.reader([header.lstrip("﻿").rstrip("\r")]))
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    record = F.from_csv(F.regexp_replace("value", "\r$", ""), fields.simpleString()[7:-1].replace(":", " "),
                        {"mode": "FAILFAST", "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})
    values = records.select(record.alias("record"))  # empty values are null here
    return values.select([F.col(f"record.c{names.index(f.name)}").cast(f.dataType).alias(f.name) for f in schema.fields])
