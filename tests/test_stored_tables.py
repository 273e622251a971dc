"""Histories, appends and upserts in stored tables: what a batch writes, what it leaves alone, reruns and stopped runs.

All rows are made up for the tests.
"""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from skyvault.operators.history import scd2_history
from skyvault.session import new_run_dir
from skyvault.sources.tables import append_batch, upsert_rows

LOADS = [dt.datetime(2025, m, 1) for m in range(1, 7)]


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder.removeprefix("file:"))
            for f in names if f.startswith("part-")}


def rows_of(df):
    return sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def staged(spark):
    """Sixty keys over six months, each extracted up to twice a month, with nulls, exact repeats and unchecked changes."""
    draw = random.Random(8)
    rows = []
    for k in range(60):
        for m in range(1, 7):
            for day in draw.sample(range(1, 28), draw.choice([0, 0, 1, 2])):
                rows += [(f"K{k}", draw.choice(["x", "y", None]), draw.choice("uv"), dt.datetime(2025, m, day) - dt.timedelta(days=20), None)] * draw.choice([1, 1, 2])
    return spark.createDataFrame(rows, "k string, checked string, other string, extracted_at timestamp_ntz, _loaded_at timestamp_ntz")


def test_appends_leave_old_files_alone(spark):
    path = os.path.join(new_run_dir(spark, "append"), "signals")
    first = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "k string, n int")
    assert append_batch(path, first, "k", "one").count() == 3
    before = files(path)
    second = spark.createDataFrame([("b", 9, "fr"), ("c", 3, "en"), ("c", 3, "en"), ("d", None, None)], "k string, n long, language string")
    for _ in range(2):      # the second time is a rerun
        got = append_batch(path, second, "k", "two")
        assert rows_of(got) == rows_of(spark.createDataFrame(
            [("a", 1, None), ("b", 2, None), ("b", 2, None), ("c", 3, "en"), ("c", 3, "en"), ("d", None, None)], second.schema))
        assert before.items() < files(path).items()
    dropped = append_batch(path, spark.createDataFrame([("a",), ("e",)], "k string"), "k", "three")
    assert dropped.columns == ["k"] and dropped.count() == 7


def test_upserts_touch_only_their_partitions(spark):
    path = os.path.join(new_run_dir(spark, "upsert"), "vectors")
    upsert_rows(path, spark.range(500).selectExpr("id", "'old' as v"), "id", parts=32)
    before = files(path)
    got = upsert_rows(path, spark.createDataFrame([(3, "new"), (900, "new")], "id long, v string"), "id", parts=32)
    assert {r["id"]: r["v"] for r in got.collect()} == {**dict.fromkeys(range(500), "old"), 3: "new", 900: "new"} and got.count() == 501
    assert len(before.keys() - files(path).keys()) <= 2


def test_history_is_shuffled_once_and_sees_conflicts_between_nulls(spark):
    rows = [("a", "x", None, LOADS[0] - dt.timedelta(days=1))] * 2
    schema = "k string, checked string, other string, extracted_at timestamp_ntz"
    staged = spark.createDataFrame(rows, schema).withColumn("_loaded_at", F.lit(1))
    history = scd2_history(staged, "k", ["checked"], LOADS)
    assert history.count() == 1
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    swapped = staged.unionByName(staged.select("k", F.col("other").alias("checked"), F.col("checked").alias("other"), "extracted_at", "_loaded_at"))
    with pytest.raises(Exception, match="two different rows"):
        scd2_history(swapped, "k", ["checked"], LOADS).collect()
