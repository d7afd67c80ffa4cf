"""The corpus pipeline's stages, alone and chained, on small tables made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, node string, first_id int, _id int"
LETTERS = random.Random(3)
WORDS = ["".join(LETTERS.choices("abcdefghijklmnopqrstuvwxyz", k=LETTERS.randint(4, 9))) for _ in range(312)]
PLAIN, RUDE = WORDS[:300], WORDS[300:]  # the latter stand for toxic language
STAGES = dict(corpus_pipeline.STAGES)


def _row(doc_id, text):
    return doc_id, text, "en", "site", len(text or ""), "n", 1, 2


@pytest.fixture(scope="module")
def texts() -> dict[str, str]:
    source = random.Random(5)
    clean = {f"clean{i}": " ".join(source.choices(PLAIN, k=60)) for i in range(40)}
    rude = {f"rude{i}": " ".join(source.choices(PLAIN, k=20) + source.choices(RUDE, k=40)) for i in range(20)}
    return clean | rude | {"item": " ".join(source.choices(PLAIN, k=15))}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(name.startswith("rude"))) for i, name in enumerate(texts) if name != "item"]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, texts["item"]), (2, None), (None, "")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    line, copy = texts["clean1"], texts["clean3"].split()
    copy[30] = "changed"
    rows = [_row(i, text) for i, (name, text) in enumerate(texts.items()) if name != "item"]
    rows += [_row(100, f"{texts['clean2'][:150]} end\n{line}"), _row(101, " ".join(copy)),
             _row(102, f"{texts['clean4'][::-1]} {texts['item']}"), _row(103, None), _row(104, ""), rows[0],
             (None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    return path


def _kept(spark, folder, stage) -> dict:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = STAGES[stage](spark, docs, folder)
    assert out.columns == docs.columns
    return {r.doc_id: r.text for r in out.collect()}


EVERY = {*range(60), 100, 101, 102, 103, 104, None}


def test_toxic_documents_go(spark, folder):
    kept = _kept(spark, folder, "toxicity").keys()
    # Sixty texts teach a model only so much, so a few may be judged wrongly.
    assert len(kept & set(range(40))) + len(set(range(40, 60)) - kept) >= 54


def test_repeated_lines_go(spark, folder, texts):
    kept = _kept(spark, folder, "line dedup")
    assert kept[100] == f"{texts['clean2'][:150]} end"
    assert kept.keys() == EVERY - {101}  # its only line nearly repeats another document's
    assert kept[1] == texts["clean1"] and kept[103] is None and kept[104] == ""


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    assert _kept(spark, folder, "n-gram Jaccard join").keys() == EVERY - {101}


def test_documents_with_benchmark_items_go(spark, folder):
    assert _kept(spark, folder, "benchmark decontamination").keys() == EVERY - {102}


@pytest.mark.parametrize("stage", STAGES)
def test_empty_tables(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert STAGES[stage](spark, docs, folder).count() == 0


def test_all_stages_in_a_row(spark, folder, texts):
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, folder).collect()}
    assert found.keys() == _kept(spark, folder, "toxicity").keys() - {101, 102}
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids = library.encode(f"{texts['clean2'][:150]} end", add_special_tokens=False).ids
    assert found[100] == library.decode(ids, skip_special_tokens=False)
