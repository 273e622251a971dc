"""Links and satellites: hashes against hashlib, one row for each staged row or version."""

import datetime as dt
import hashlib

from skyvault.operators import vault as V

RUN = dt.datetime(2026, 1, 2)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_links_hash_normalised_ids_and_skip_missing_ones(spark):
    rows = [(" r1", "f1", "c1", "x"), ("R1", "F1 ", "C1", "x"), ("R2", None, "C1", "x"), ("R3", "F1", None, "x"), (None, "F1", "C1", "x")]
    got = V.lnk_flight_review(spark.createDataFrame(rows, "review_id string, flight_id string, customer_id string, _source string"), RUN).collect()
    assert [tuple(r) for r in got] == [(sha("R1||F1||C1"), sha("R1"), sha("F1"), sha("C1"), RUN.date(), "x")] * 2


def test_satellite_marks_the_current_version(spark):
    rows = [("C1", "Ann", None, "v1", 1, 2, "x"), ("C1", "Ann", "Gold", "v2", 2, None, "x")]
    history = spark.createDataFrame(rows, "customer_id string, name string, tier string, version_id string, valid_from int, valid_to int, _source string")
    got = V.satellite(history, "customer", "customer_id", "sat", ["name", "tier"], ["tier"]).collect()
    assert [(r.customer_hk, r.hash_diff, r.sat_hk, r.tier, r.is_current) for r in got] == [
        (sha("C1"), sha("Ann"), "v1", None, 0), (sha("C1"), sha("AnnGold"), "v2", "Gold", 1)]


def test_airport_coordinates_are_hashed_exactly(spark):
    rows = [("abj", "A", None, "CI", None, 5.26, -13.0), ("X", "B", "b", None, "t", 0.0005, None)]
    table = spark.createDataFrame(rows, "airport_code string, airport_name string, city string, country string, timezone string, latitude double, longitude double")
    history = table.selectExpr("*", "'v' version_id", "1 valid_from", "cast(null as int) valid_to", "'x' _source")
    got = {r.airport_hk: r for r in V.sat_airport_details(history).collect()}
    assert got[sha("ABJ")].hash_diff == sha("ACI5.26-13.0") and got[sha("X")].hash_diff == sha("Bbt0.0005")
    assert got[sha("ABJ")].latitude == 5.26


def test_loyalty_history_follows_corrections(spark, small):
    """Versions of an event follow one another without gaps, exactly one is open, and neighbours differ."""
    from skyvault.plans.queries import scd2_loyalty_activity
    events = {}
    for r in scd2_loyalty_activity(spark, small).collect():
        events.setdefault(r.activity_id, []).append(r)
    assert any(len(v) > 1 for v in events.values())
    for versions in events.values():
        versions.sort(key=lambda r: r.valid_from)
        assert [r.valid_to for r in versions] == [r.valid_from for r in versions[1:]] + [None]
        values = [(r.points_earned, r.points_redeemed, r.balance_after, r.loyalty_tier) for r in versions]
        assert all(a != b for a, b in zip(values, values[1:]))


def test_customer_bridge_keeps_idle_customers_and_drops_unknown_ones(spark):
    from skyvault.operators.bridges import bridge_customer_flight
    customers = spark.createDataFrame([("C1",), ("C1",), ("C2",)], "customer_id string")
    bookings = spark.createDataFrame([("C1", "B1", "F1"), ("C1", "B2", "F9"), ("C1", "B3", None), ("C7", "B4", "F1"), (None, "B5", "F1")],
                                     "customer_id string, booking_id string, flight_id string")
    flights = spark.createDataFrame([("F1", "R1")], "flight_id string, route_id string")
    got = bridge_customer_flight(customers, bookings, flights, spark.createDataFrame([("R1",)], "route_id string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (sha("C1"), sha("B1"), sha("F1"), sha("R1"), 1, 1), (sha("C1"), sha("B2"), None, None, 1, 0),
        (sha("C1"), sha("B3"), None, None, 1, 0), (sha("C2"), None, None, None, 0, 0)], key=str)


def test_search_finds_documents_by_common_words_alone(spark):
    from skyvault.operators.feedback import HashingEncoder, approximate_search
    texts = ["lost bag", "lost card", "lost"]    # made-up feedback
    rows = [(str(i), "review", [float(x) for x in v]) for i, v in enumerate(HashingEncoder()(texts, "document"))]
    store = spark.createDataFrame(rows, "doc_id string, doc_type string, vector array<float>")
    assert [r.doc_id for r in approximate_search(store, ["lost"], top_k=3).orderBy("rank").collect()] == ["2", "0", "1"]


def test_vault_layer_has_every_link_and_satellite(spark, small):
    from skyvault.plans import queries as Q
    from skyvault.plans.jobs import build_warehouse
    names = ["lnk_flight_route", "lnk_flight_review", "lnk_loyalty_event", "sat_airport_details", "sat_route_details",
             "sat_flight_operations", "sat_flight_costs", "sat_customer_profile", "sat_customer_loyalty"]
    counted = {r.table_name: r.row_count for r in Q.build_raw_vault(spark, small).collect()}
    written = {r.table_name: r.row_count for r in build_warehouse(spark, small, layers=["vault"]).collect()}
    assert written == counted and len(counted) == 14
    assert {n: counted.get(n) for n in names} == {n: getattr(Q, n)(spark, small).count() for n in names}


def test_search_by_common_words_moves_no_vectors(spark):
    from skyvault.operators.feedback import approximate_search
    # Made-up vectors of more documents than are compared at a time; every third shares the query's only component.
    rows = [(f"{i:05d}", "review", [float(i % 3 == 0), 1.0 + i % 7]) for i in range(3000)]
    store = spark.createDataFrame(rows, "doc_id string, doc_type string, vector array<float>").coalesce(1)
    found = approximate_search(store, ["q"], 4, lambda texts, mode: [[1.0, 0.0]])
    assert [(r.doc_id, r.score) for r in found.orderBy("rank").collect()] == [(f"{i:05d}", 0.707107) for i in (0, 21, 42, 63)]
    assert "Join" not in found._jdf.queryExecution().toString()


def test_bridges_compare_keys_before_they_hash_them(spark):
    from skyvault.operators import bridges as B
    flights = spark.createDataFrame([("F1", "R1"), ("f1 ", "R1"), ("F2", "R1")], "flight_id string, route_id string")
    bookings = spark.createDataFrame([("B1", "F1", "C1"), ("b1", "f1 ", "c1")], "booking_id string, flight_id string, customer_id string")
    routes, customers = flights.select("route_id").distinct(), bookings.select("customer_id")
    for bridge in (B.bridge_flight_booking(flights, routes, bookings), B.bridge_customer_flight(customers, bookings, flights, routes)):
        top, below = bridge._jdf.queryExecution().optimizedPlan().toString().split("\n", 1)
        assert "sha2(" in top and "sha2(" not in below
    assert B.bridge_flight_booking(flights, routes, bookings).count() == 2
    assert B.bridge_customer_flight(customers, bookings, flights, routes).count() == 1
