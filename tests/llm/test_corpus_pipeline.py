"""Stages of the corpus pipeline on small tables."""

import pytest

from corpus_pipeline import STAGES, with_secrets_masked, without_benchmark_passages, without_near_duplicates, without_toxic
from skyvault.llm.shared import new_folder


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(77, 1), (78, 0)]])
def test_without_usable_labels_all_documents_stay(spark, labels):
    folder = new_folder(spark, "unlabelled")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(1, "one text"), (2, "another text"), (3, ""), (None, None)], "doc_id long, text string")
    assert sorted(without_toxic(spark, docs, folder).collect(), key=str) == sorted(docs.collect(), key=str)


def test_toxic_documents_are_dropped(spark):
    folder = new_folder(spark, "labelled")
    rows = [(i, f"word{i % 7} word{i % 5}" + " vilething" * (i % 4 == 0), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs.select("doc_id", "toxic").write.parquet(f"{folder}/labels.parquet")
    kept = {r["doc_id"] for r in without_toxic(spark, docs.drop("toxic"), folder).collect()}
    assert kept == {i for i in range(240) if i % 4}


# Names that operators use for columns of their own.
CLASHING = "toxicity string, row_key string, n_words long, items string, hit_spans string, secrets string, other_columns string, kept int, key int, n_chars long"
LONG = "the quick brown fox jumps over the lazy dog while nine old cats look on and yawn"


@pytest.fixture
def folder(spark):
    path = new_folder(spark, "stages")
    spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("a", "the"), ("b", None), (None, ""), ("c", " ".join(LONG.split()[2:14])), ("d", "old cats look on")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, texts):
    values = ("t", "r", 99, "i", "h", "s", "o", 5, 6, 7)
    return spark.createDataFrame([(i, t, *values) for i, t in texts], f"doc_id long, text string, {CLASHING}")


ODD = [(1, None), (2, ""), (3, "the end of the story"), (3, "the end of the story"), (None, "no id"), (None, "none either"), (None, None), (4, " \n ")]


@pytest.mark.parametrize("name, stage", STAGES[:4])
def test_stages_keep_clean_documents_and_all_their_columns(spark, folder, name, stage):
    docs = documents(spark, ODD)
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    want = docs.dropDuplicates() if name == "near duplicates" else docs
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_near_duplicates_leave_one(spark, folder):
    docs = documents(spark, [(5, LONG * 9), (6, LONG * 9 + " indeed"), (None, LONG * 9), (7, "something else altogether")])
    assert sorted(r["text"] for r in without_near_duplicates(spark, docs, folder).collect())[0] == "something else altogether"
    assert without_near_duplicates(spark, docs, folder).count() == 2


def test_only_whole_passages_of_benchmark_items_count(spark, folder):
    docs = documents(spark, [(5, f"He said: {LONG}!"), (6, "Look, the old cats look on."), (7, " ".join(LONG.split()[:9]))])
    assert {r["doc_id"] for r in without_benchmark_passages(spark, docs, folder).collect()} == {6, 7}


def test_secrets_are_masked(spark, folder):
    docs = documents(spark, [(5, "my password=hunter22 it is"), (6, "nothing")])      # a password made up for the test
    got = {r["doc_id"]: r for r in with_secrets_masked(spark, docs, folder).collect()}
    assert "hunter22" not in got[5]["text"] and got[5]["n_chars"] == len(got[5]["text"]) and got[5]["secrets"] == "s"
    assert got[6]["text"] == "nothing" and got[6]["n_chars"] == 7
