"""Sources from text files: values come back unchanged, and every column is profiled. All values are made up."""

import os

from skyvault.operators.quality import column_profile
from skyvault.plans import jobs
from skyvault.session import new_run_dir
from skyvault.sources.raw import RAW_SCHEMAS, SOURCE_TABLES, read_raw, read_seed, typed_seed

VALUES = ['plain', ' outer spaces ', 'a;b', 'say "hi"', '"', 'back\\slash\\', 'two\nlines', 'r\r\nn', 'Été', '  ', "'", '\\"', '#', '😀', None, 'plain', '"quoted"']


def test_values_come_back_unchanged(spark):
    path = os.path.join(new_run_dir(spark, "text").removeprefix("file:"), "airports.csv")
    names = RAW_SCHEMAS["airports"].fieldNames()

    def cell(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(";".join(names) + "\n" + "".join(";".join([cell(v), "x", cell(v), "", '""', "1,5", cell(v)]) + "\n" for v in VALUES))
    got = read_seed(spark, path, "airports")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(v, "x", v, None, None, "1,5", v) for v in VALUES], key=str)
    profile = {r["column_name"]: tuple(r)[2:] for r in column_profile(got, "airports").collect()}
    filled = [v for v in VALUES if v is not None]
    assert profile["airport_code"] == (len(VALUES), len(filled), len(set(filled)), sum(map(len, filled)))
    assert profile["timezone"] == (len(VALUES), 0, 0, 0) and list(profile) and len(profile) == len(names)
    assert {tuple(r)[2:] for r in column_profile(got.limit(0), "airports").collect()} == {(0, 0, 0, 0)}


def test_extracts_survive_text_files(spark, small):
    from skyvault.sources.raw import TEXT_FORMAT
    raw, path = read_raw(spark, small, "customers"), os.path.join(new_run_dir(spark, "text"), "customers")
    raw.withColumn("extracted_at", raw["extracted_at"].cast("string")).write.options(**TEXT_FORMAT).csv(path)
    assert sorted(map(str, typed_seed(read_seed(spark, path, "customers"), "customers").collect())) == sorted(map(str, raw.collect()))


def test_loaded_files_are_profiled_in_small_scans(spark, monkeypatch):
    name, seen = "spark.sql.files.maxPartitionBytes", []
    before, root = spark.conf.get(name), new_run_dir(spark, "text").removeprefix("file:")
    for source in SOURCE_TABLES:
        columns = RAW_SCHEMAS[source].fieldNames()
        with open(os.path.join(root, source), "w", encoding="utf-8") as f:
            f.write(";".join(columns) + "\n" + 2 * (";".join(["x", *[""] * (len(columns) - 1)]) + "\n"))
    monkeypatch.setattr(jobs.Qy, "column_profile", lambda df, source: seen.append(spark.conf.get(name)) or column_profile(df, source))
    found = jobs.load_source_files(spark, root).collect()
    assert set(seen) == {"16m"} and spark.conf.get(name) == before
    assert {tuple(r)[2:] for r in found} == {(2, 2, 1, 2), (2, 0, 0, 0)}
