"""CSV files whose values hold line breaks, quotes and commas; all rows are made up for these tests."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from growthlens import jobs, schemas
from growthlens.sources.csv_records import read_csv

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()),
                       T.StructField("x", T.DoubleType()), T.StructField("b", T.StringType())])


def write(path, rows, columns, newline="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator=newline)
        writer.writerow(columns)
        writer.writerows([["" if r.get(c) is None else r[c] for c in columns] for r in rows])


@pytest.fixture(scope="module")
def rows():
    source = random.Random(8)
    texts = ["plain", " spaces ", "two\nlines", "win\r\ndows", "old\rmac", 'say "hi"', "a,b", '"', '"\n"', "007", "NA",
             None, "é\n\n\nend", "\n", "x" * 300 + "\n" + "y" * 300]
    return [{"a": source.choice(texts), "n": i, "x": source.choice([None, 0.1, 1e-9, 123456.75]),
             "b": source.choice(texts), "more": "left out"} for i in range(3000)]


@pytest.mark.parametrize("split_bytes", [700, 20_000, 1 << 27])
def test_records_survive_any_split(spark, tmp_path, rows, split_bytes):
    write(tmp_path / "1.csv", rows[:2000], ["a", "n", "x", "b"])
    write(tmp_path / "2.csv", rows[2000:], ["more", "b", "a", "x", "n"], "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = read_csv(spark, str(tmp_path), SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [(r["a"], r["n"], r["x"], r["b"]) for r in rows]


def test_bad_files_fail(spark, tmp_path):
    for name, text in {"missing": "a,n,x\n1,2,3\n", "number": "a,n,x,b\n1,two,3,4\n", "short": "a,n,x,b\n1,2\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
        with pytest.raises(Exception):
            read_csv(spark, str(tmp_path / f"{name}.csv"), SCHEMA).collect()


def test_rows_are_parsed_once(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a,n,x,b\n"",1,,"two\nlines"\n')
    found = read_csv(spark, str(tmp_path / "one.csv"), SCHEMA)
    assert "csv" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(None, 1, None, "two\nlines")]


def test_subscription_files_load_like_the_table(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/subscriber_events.parquet")
    raw.select(*reversed(raw.columns)).repartition(3).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/events")
    expected = jobs.subscriptions(spark, sf001).replace("", None)
    loaded = jobs.load_subscription_csv(spark, f"{tmp_path}/events", "growth.csv_test", preview=False)
    rows = raw.count()
    assert sorted(r.id for r in loaded.select("id").collect()) == list(range(1, rows + 1))
    assert loaded.schema == schemas.SUBSCRIPTIONS
    loaded = loaded.drop("id")
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
    (tmp_path / "bad.csv").write_text("subs_id\n1\n")
    with pytest.raises(ValueError):
        jobs.load_subscription_csv(spark, f"{tmp_path}/bad.csv", "growth.csv_test", preview=False)
    assert spark.table("growth.csv_test").count() == rows
