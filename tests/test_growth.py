"""What keeps a task's share of memory and disk small as inputs grow. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from skyvault.operators import marts as M
from skyvault.operators.current import latest_per_key
from skyvault.operators.quality import repeated_rows
from skyvault.plans.jobs import PersistingKeep, build_star_schema, build_warehouse, publish_semantic_layer
from skyvault.plans.queries import customer_360
from skyvault.plans.warehouse import Warehouse
from skyvault.session import DEFAULT_RUN_TS, INPUT_PER_PARTITION, fit_shuffles, new_run_dir
from skyvault.sources.files import exists
from skyvault.sources.raw import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_long_values_are_compared_by_their_md5(spark):
    long = ["a" * 64, "a" * 64, "a" * 63 + "b", "é" * 8, "é" * 8]
    df = spark.createDataFrame([(v,) for v in [*long, "x", "x", "x", "y", "", None, None]], "k string")
    found = repeated_rows(df, "k")
    assert found.first()["failures"] == 7 and "md5" in _plan(found)
    assert repeated_rows(df.where("k = 'y'"), "k").first()["failures"] is None


def test_current_rows_are_sorted_after_the_shuffle(spark):
    df = spark.range(100).selectExpr("id % 10 as k", "id as extracted_at")
    current = latest_per_key(df, "k")
    assert sorted(r["extracted_at"] for r in current.collect()) == [*range(90, 100)]
    above, below = _plan(latest_per_key(df, "k")).split("Exchange")
    assert "Sort" in above and "Sort" not in below


def test_shuffles_get_more_partitions_with_larger_inputs(spark):
    names = ["spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {n: spark.conf.get(n, None) for n in names}
    try:
        for size, wanted in ((5000, 5000), (10, 5000), (7000, 7000)):
            fit_shuffles(spark, size * INPUT_PER_PARTITION)
            assert spark.conf.get(names[0]) == str(wanted)
        spark.conf.set(names[1], "32m")
        fit_shuffles(spark, 0)
        assert spark.conf.get(names[1]) == "32m"
    finally:
        for n, v in before.items():
            spark.conf.unset(n) if v is None else spark.conf.set(n, v)


def test_labels_read_stored_facts(spark, small):
    out = new_run_dir(spark, "semantic")
    publish_semantic_layer(spark, small, out)
    assert all(exists(spark, os.path.join(out, "marts", t, "_SUCCESS")) for t in ("fact_flights", "fact_bookings", "dim_customers"))


def test_built_tables_are_compressed_with_zstd(spark):
    out = new_run_dir(spark, "build")
    PersistingKeep(spark, out, "vault", DEFAULT_RUN_TS).write("vault", "hub", spark.range(3))
    assert all(f.endswith(".zstd.parquet") for f in os.listdir(os.path.join(out.removeprefix("file:"), "vault", "hub")) if f.startswith("part-"))


def test_builds_drop_the_shuffle_files_of_finished_queries(spark, small):
    name, seen = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", []
    before = spark.conf.get(name, None)

    def stop(layer, table):
        seen.append(spark.conf.get(name, None))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        build_warehouse(spark, small, layers=["staging"], on_table=stop)
    assert set(seen) == {"true"} and spark.conf.get(name, None) == before


def test_values_of_unique_columns_are_counted_after_the_shuffle(spark):
    df = spark.range(100).selectExpr("string(id % 60) as k")
    found = repeated_rows(df, "k")
    assert found.first()["failures"] == 80
    assert "Aggregate" not in _plan(found).split("Exchange hashpartitioning")[-1]


def test_flights_add_up_the_stored_booking_fact(spark, small):
    out, wh = new_run_dir(spark, "marts"), Warehouse(spark, small)
    build_star_schema(spark, small, out)
    flights, bookings = (spark.read.parquet(os.path.join(out, t)) for t in ("fact_flights", "fact_bookings"))
    assert not any("/bookings.parquet" in f for f in wh.fact_flights(bookings).inputFiles())
    assert sorted(map(str, flights.collect())) == sorted(map(str, wh.fact_flights().collect()))


def test_booking_fact_has_the_same_sums_by_flight_as_current_bookings(spark):
    rows = [("F1", " flown ", 100.1, 20.2), ("F1", "Confirmed", 0.3, None), ("F1", "no show", 7.0, 1.0), ("F1", None, 5.0, 5.0),
            ("F2", "Changed", None, None), ("F2", "FLOWN", None, 3.0), (None, "Flown", 1.0, 1.0), ("F3", "Flown", 1.0, 1.0)]
    bookings = spark.createDataFrame([(f"B{i}", None if i % 2 else "C1", *r) for i, r in enumerate(rows)],
                                     "booking_id string, customer_id string, flight_id string, booking_status string,"
                                     " ticket_price_usd double, ancillary_revenue_usd double")
    bookings = bookings.selectExpr("*", "date'2025-01-01' as booking_date", *[f"'x' as {c}" for c in (
        "fare_class", "fare_family", "booking_channel", "bags_count", "seat_selection_flag")])
    flights = spark.createDataFrame([("F1", "R1"), ("F2", "R1")], "flight_id string, route_id string").selectExpr(
        "*", "timestamp_ntz'2025-02-01 10:00:00' as scheduled_departure")
    customers = spark.createDataFrame([("C1", "Leisure", "Gold")], "customer_id string, customer_segment string, loyalty_tier string")
    fact = M.fact_bookings(bookings, flights, customers).select(*M.FACT_BOOKINGS_COLUMNS)
    want = M.booking_aggregates_by_flight(bookings).where("flight_id in ('F1', 'F2')")
    assert sorted(map(str, M.booking_aggregates_by_flight(fact).collect())) == sorted(map(str, want.collect()))


def test_customer_360_adds_up_stored_bookings(spark, small):
    """With bookings that have no customer, an unknown one, no channel or class, or come twice."""
    root = new_run_dir(spark, "extracts").removeprefix("file:")
    for name in os.listdir(small):
        if name != "bookings.parquet":
            os.symlink(os.path.join(small, name), os.path.join(root, name))
    rows = read_raw(spark, small, "bookings")
    digit = F.substring("booking_id", -1, 1)
    odd = rows.withColumns({"customer_id": F.when(digit == "1", None).when(digit == "2", "nobody").otherwise(F.col("customer_id")),
                            "booking_channel": F.when(digit > "5", F.col("booking_channel")),
                            "fare_class": F.when(digit > "4", F.col("fare_class"))})
    odd.unionByName(odd.where(digit == "7")).write.parquet(os.path.join(root, "bookings.parquet"))
    got, want = customer_360(spark, root), Warehouse(spark, root).customer_360()

    def plain(df):
        return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())

    assert any("/marts/fact_bookings/" in f for f in got.inputFiles())
    assert plain(got) == plain(want) and got.where("top_channel is null and total_bookings > 0").count()
