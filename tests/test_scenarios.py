"""Hand-made scenarios for history, facts, scores, search, intents and checks.

All ids, texts and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from skyvault.operators import history as H
from skyvault.operators import labels as L
from skyvault.operators import marts as M
from skyvault.operators import quality as Qy
from skyvault.operators.bridges import pit_table
from skyvault.operators.feedback import HashingEncoder, search, similar_documents

T1, T2, T3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)


def _hist_input(spark):
    # Extracts before load 1: A, B, C, D. Before load 2: A changes a checked column, B an unchecked one,
    # C is absent, D goes from NULL to a value, E is new.
    rows = [("A", "x", "u1", dt.datetime(2024, 12, 1)), ("B", "y", "u1", dt.datetime(2024, 12, 1)),
            ("C", "z", "u1", dt.datetime(2024, 12, 1)), ("D", None, "u1", dt.datetime(2024, 12, 1)),
            ("A", "x2", "u1", dt.datetime(2025, 1, 15)), ("B", "y", "u2", dt.datetime(2025, 1, 15)),
            ("D", "d", "u1", dt.datetime(2025, 1, 15)), ("E", "e", "u1", dt.datetime(2025, 1, 15))]
    return spark.createDataFrame(rows, "k string, checked string, other string, extracted_at timestamp_ntz")


def test_scd2_three_loads(spark):
    stg = _hist_input(spark)
    h1 = H.scd2_history(stg, "k", ["checked"], [T1])
    assert h1.count() == 4
    h2 = H.scd2_history(stg, "k", ["checked"], [T1, T2])
    assert h2.count() == 7
    assert h2.where("valid_to is null").count() == 5
    b = h2.where("k = 'B'").collect()
    assert len(b) == 1 and b[0]["other"] == "u1"
    # Replaying load 3 with no new extracts changes nothing; incremental equals one pass.
    h3 = H.scd2_history(stg, "k", ["checked"], [T3], existing=h2, applied_until=T2)
    assert _rows(h3) == _rows(H.scd2_history(stg, "k", ["checked"], [T1, T2, T3])) == _rows(h2)
    inc = H.scd2_history(stg, "k", ["checked"], [T2], existing=h1, applied_until=T1)
    assert _rows(inc) == _rows(h2)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_scd2_rejects_two_rows_in_one_load(spark):
    rows = [("A", "x", dt.datetime(2024, 12, 1)), ("A", "y", dt.datetime(2024, 12, 1))]
    stg = spark.createDataFrame(rows, "k string, checked string, extracted_at timestamp_ntz")
    try:
        H.scd2_history(stg, "k", ["checked"], [T1]).collect()
    except Exception as e:
        assert "two different rows" in str(e)
    else:
        raise AssertionError("conflicting rows were accepted")


def test_as_of_lookup(spark):
    h2 = H.scd2_history(_hist_input(spark), "k", ["checked"], [T1, T2])
    inst = spark.createDataFrame([(T1,), (T2,)], "as_of timestamp_ntz")
    got = {(r["k"], r["as_of"]): r["version_id"] for r in H.as_of_lookup(h2, "k", inst).collect()}
    assert got[("E", T1)] == "GHOST"
    new_a = h2.where("k = 'A' and valid_from = timestamp_ntz'2025-02-01 00:00:00'").first()["version_id"]
    assert got[("A", T2)] == new_a


def test_as_of_lookup_searches_periods_instead_of_instants(spark):
    """Gaps, overlaps, ties, a null key, a version without a start, and a key with more changes than there are instants."""
    rows = [("gap", T1, T2, "g1"), ("gap", T3, None, "g2"), ("over", T1, None, "o1"), ("over", T2, T3, "o2"), ("tie", T1, None, "x"),
            ("tie", T1, None, "y"), (None, T2, None, "n"), ("no start", None, None, "s")]
    rows += [("busy", T1 + dt.timedelta(days=i), T1 + dt.timedelta(days=i + 1), f"b{i:02}") for i in range(40)]
    times = [T1 - dt.timedelta(days=1), T1, T2, T2 + dt.timedelta(days=3), T3]
    history = spark.createDataFrame(rows, "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, version_id string")
    found = H.as_of_lookup(history, "k", spark.createDataFrame([(t,) for t in [*times, T1, None]], "as_of timestamp_ntz"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (key, t, max(((f, i) for k, f, e, i in rows if k == key and f and f <= t and (e is None or e > t)), default=(None, "GHOST"))[1])
        for key in {r[0] for r in rows} for t in times], key=str)
    assert "arrays_zip" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_pit_table_matches_every_key_and_instant(spark):
    """Satellites with several open versions of a key, closed ones, ties, and hub keys without any version."""
    sat = "hk string, valid_from timestamp_ntz, valid_to timestamp_ntz, version_id string"
    one = [("a", T1, T2, "a1"), ("a", T2, None, "a2"), ("b", T2, T3, "b1"), ("other", T1, None, "o1")]
    many = [("a", T1, None, "x"), ("a", T1, None, "y"), ("a", T1, T3, "z"), ("a", T2, T3, "w"), ("c", T3, None, "v")]
    want = set()
    for key in "abcd":
        for t in (T1, T2, T3):
            valid = [max(((f, i) for k, f, e, i in rows if k == key and f <= t and (e is None or e > t)), default=(None, "GHOST"))[1]
                     for rows in (one, many)]
            want.add((key, t, *valid))
    hub = spark.createDataFrame([(k,) for k in "abcda"], "hk string")
    got = pit_table(hub, "hk", [(spark.createDataFrame(one, sat), "one_pk"), (spark.createDataFrame(many, sat), "many_pk")])
    rows = [tuple(r) for r in got.select("hk", "snapshot_date", "one_pk", "many_pk").collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_flight_fact_scenario(spark):
    fl = spark.createDataFrame([("F1", "R1", dt.datetime(2025, 5, 1, 10), 4, "ON TIME", 0, "A320", dt.date(2025, 5, 1)),
                                ("F2", "R1", dt.datetime(2025, 5, 2, 10), 4, "CANCELLED", None, "A320", dt.date(2025, 5, 2))],
                               "flight_id string, route_id string, scheduled_departure timestamp_ntz, seat_capacity int,"
                               " flight_status string, delay_min int, aircraft_type string, flight_date date")
    routes = spark.createDataFrame([("R1",)], "route_id string")
    bk = spark.createDataFrame([("F1", "Flown", 100.0, 20.0), ("F1", "Confirmed", 200.0, 0.0),
                                ("F1", "No Show", 150.0, 0.0), ("F1", "Changed", 90.0, 10.0)],
                               "flight_id string, booking_status string, ticket_price_usd double, "
                               "ancillary_revenue_usd double")
    costs = spark.createDataFrame([("F1", 300.0, 75.0)], "flight_id string, total_cost_usd double, cost_per_seat_usd double")
    sig = spark.createDataFrame([("F1", 1, 5), ("F1", -1, 2), ("F1", -1, None)],
                                "flight_id string, sentiment_score int, rating int")
    out = {r["flight_id"]: r for r in M.flight_base(fl, routes, bk, costs, sig).collect()}
    f1, f2 = out["F1"], out["F2"]
    assert (f1.seats_sold, f1.load_factor, f1.total_revenue_usd, f1.flight_margin_usd, f1.yield_usd,
            f1.no_show_count) == (2, 0.5, 320.0, 20.0, 150.0, 1)
    assert (f1.avg_sentiment, f1.avg_rating, f1.signal_count) == (-0.333, 3.5, 3)
    assert (f2.seats_sold, f2.load_factor, f2.total_revenue_usd, f2.flight_margin_usd, f2.yield_usd) == (0, 0.0, 0.0, 0.0, None)


def test_churn_and_upsell_cap(spark):
    k = spark.createDataFrame([("C1", 181, 1, 1, 0, 0.2)], "customer_id string, days_since_last_booking int, "
                              "expiries long, downgrades long, upgrades long, no_show_rate double")
    assert L.churn_risk_score(k).first()["churn_risk_score"] == 80
    prof = spark.createDataFrame(
        [("C1", 6, 1000.0, 166.0, 0.0, 0.0, 0.8, 5, 1, 0, 0, 6, 6, 0, 0, 5, 0, 0, 3, 3)],
        "customer_id string, n_bookings long, ticket_total double, ticket_avg double, ancillary_total double,"
        " ancillary_avg double, avg_bags double, bags_0 long, bags_1 long, bags_2_plus long, with_seat long,"
        " without_seat long, economy long, premium_economy long, business long, basic long, standard long, flex long,"
        " international long, international_no_seat long")
    cust = spark.createDataFrame([("C1", "None")], "customer_id string, loyalty_tier string")
    r = L.upsell_opportunities(prof, cust).first()
    assert r["opportunity_count"] == 6 and r["upsell_score"] == 100 and r["primary_action"] == "PREMIUM_ECONOMY"


def test_dim_dates_calendar(spark):
    d = M.dim_dates(spark)
    assert d.count() == 731
    assert d.where("date_id = date'2024-01-07'").first()["day_of_week_num"] == 0


def test_cosine_search_order(spark):
    class Fixed:
        def __call__(self, texts, mode="document"):
            return np.array([[1.0, 0.0]] * len(texts))

    store = spark.createDataFrame([("d1", "t", [1.0, 0.0]), ("d2", "t", [0.0, 1.0]), ("d3", "t", [-1.0, 0.0]),
                                   ("d4", "t", [0.0, 0.0])], "doc_id string, doc_type string, vector array<float>")
    got = [(r["doc_id"], r["score"]) for r in search(store, ["q"], top_k=4, encoder=Fixed()).orderBy("rank").collect()]
    assert got == [("d1", 1.0), ("d2", 0.0), ("d3", -1.0)]
    sim = similar_documents(store, "d1", k=2).orderBy("rank").collect()
    assert [r["doc_id"] for r in sim] == ["d1", "d2"]


def test_hashing_encoder_buckets():
    import hashlib
    v = HashingEncoder(1024)(["Bagage perdu, bagage!"])[0]
    b = int(hashlib.md5("bagage".encode()).hexdigest()[:8], 16) % 1024
    assert v[b] == 2 and v.sum() == 3


def test_quality_checks_find_planted_faults(spark):
    df = spark.createDataFrame([("a", "ON TIME", 5), ("a", "late", -1), (None, None, None)],
                               "id string, status string, delay int")
    assert Qy.check_unique(df, "id").first()["n_rows"] == 2
    assert Qy.check_not_null(df, "id").count() == 1
    assert [r["value"] for r in Qy.check_accepted_values(df, "status", ["ON TIME"]).collect()] == ["late"]
    assert Qy.check_expression(df, "delay >= 0").count() == 1
    parent = spark.createDataFrame([("a",)], "id string")
    child = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    assert [r["value"] for r in Qy.check_relationships(child, "id", parent, "id").collect()] == ["b"]
    rep = Qy.quality_report(spark, {"t": df, "p": parent}, [Qy.Check("t", "id", "unique"),
                                                            Qy.Check("t", "id", "not_null"),
                                                            Qy.Check("t", "delay", "expression", "delay >= 0")])
    assert {(r["column_name"], r["check_type"]): r["failures"] for r in rep.collect()} == {
        ("id", "unique"): 2, ("id", "not_null"): 1, ("delay", "expression"): 1}


def test_salted_left_join_matches_plain_join(spark):
    from skyvault.operators.skew import salted_left_join
    # Made-up bookings: one hot customer with most rows, a few others, a NULL and an unknown customer.
    rows = [(f"B{i}", "HOT") for i in range(200)] + [("X1", "C1"), ("X2", "C2"), ("X3", None), ("X4", "NOPE")]
    big = spark.createDataFrame(rows, "booking_id string, customer_id string")
    small = spark.createDataFrame([("HOT", "Business"), ("C1", "Budget"), ("C2", "Standard")],
                                  "customer_id string, segment string")
    got = sorted(map(tuple, salted_left_join(big, small, "customer_id", "booking_id", buckets=8).collect()), key=str)
    want = sorted(map(tuple, big.join(small, "customer_id", "left").select("customer_id", "booking_id", "segment")
                      .collect()), key=str)
    assert len(got) == len(rows) and got == want


def test_foreign_keys_are_counted_before_they_are_compared(spark):
    from skyvault.operators.quality import check_relationships
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "c string")
    found = check_relationships(child, "c", spark.createDataFrame([("a",), (None,)], "p string"), "p")
    assert [tuple(r) for r in found.collect()] == [("b", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
