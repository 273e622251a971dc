"""A stopped build goes on from its first unfinished layer; a finished one is left alone."""

import os

import pytest

from skyvault.plans.jobs import LAYER_TABLES, build_warehouse
from skyvault.session import new_run_dir


def _files(folder):
    folder = folder.removeprefix("file:")
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_a_stopped_build_goes_on_where_it_stopped(spark, small):
    out, layers = new_run_dir(spark, "restart"), ["staging", "history", "vault", "marts"]

    def stop(layer, table):
        if layer == "vault":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        build_warehouse(spark, small, out, layers=layers, on_table=stop)
    before = _files(out)
    assert any("/vault/" in f for f in before) and not any("/marts/" in f for f in before)
    second = build_warehouse(spark, small, out, layers=layers).collect()
    after = _files(out)
    kept = {f: t for f, t in before.items() if "/vault/" not in f}
    assert kept.items() < after.items()
    assert {(r["table_name"], r["built_in_run"]) for r in second} == {
        (t, 1 if layer in ("staging", "history") else 2) for layer in layers for t in LAYER_TABLES[layer]}
    whole = build_warehouse(spark, small, new_run_dir(spark, "restart"), layers=layers).collect()
    assert {(r["table_name"], r["row_count"]) for r in second} == {(r["table_name"], r["row_count"]) for r in whole}
    assert sorted(build_warehouse(spark, small, out, layers=layers).collect()) == sorted(second) and _files(out) == after
    checks = spark.read.parquet(*[os.path.join(out, "quality", group) for group in ("staging", "vault", "marts")])
    assert checks.where("table_name = 'fact_flights' and column_name = 'flight_id' and failures = 0").count() == 2
