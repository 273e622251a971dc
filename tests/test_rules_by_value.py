"""Dimensions, KPIs, labels and analyses on rows at the edges of their rules. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from skyvault.operators import kpis as K
from skyvault.operators import labels as L
from skyvault.operators import marts as M

BASE = ("flight_id string, route_id string, load_factor double, delay_min int, is_delayed int, is_cancelled int, yield_usd double, "
        "flight_margin_usd double, total_revenue_usd double, ancillary_revenue_usd double, seat_capacity int, seats_sold bigint, "
        "bookings_with_ancillary bigint, cost_per_seat_usd double, flight_date date, is_on_time int")


def _flights(spark, rows):
    """Flights from dicts; columns that a row doesn't name are null."""
    names = [c.split()[0] for c in BASE.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], BASE)


def _by_key(df, *columns):
    return {r[0]: tuple(r[c] for c in columns) for r in df.collect()}


def test_operations_kpis(spark):
    loads = {0.75: "Optimal", 0.7499: "Acceptable", 0.6: "Acceptable", 0.4: "Sous-rempli", 0.3999: "Critique", None: "Critique"}
    delays = {None: "N/A", 0: "Aucun retard", -5: "Retard léger (< 30min)", 30: "Retard léger (< 30min)", 31: "Retard modéré (30-60min)",
              60: "Retard modéré (30-60min)", 61: "Retard sévère (> 60min)"}
    rows = [{"flight_id": f"l{x}", "load_factor": x} for x in loads] + [{"flight_id": f"d{x}", "delay_min": x} for x in delays]
    got = _by_key(K.kpis_operations(_flights(spark, rows)), "load_label", "delay_bucket")
    assert {k: got[f"l{k}"][0] for k in loads} == loads
    assert {k: got[f"d{k}"][1] for k in delays} == delays


def test_revenue_kpis(spark):
    def flight(name, total, margin, yld, seats, sold, with_extra, extra, cost=None):
        return {"flight_id": name, "total_revenue_usd": total, "flight_margin_usd": margin, "yield_usd": yld, "seat_capacity": seats,
                "seats_sold": sold, "bookings_with_ancillary": with_extra, "ancillary_revenue_usd": extra, "cost_per_seat_usd": cost}
    flights = _flights(spark, [flight("a", 1000.0, 10000.0, 200.0, 3, 3, 1, 100.0, 5.5), flight("b", 0.0, -5000.0, 80.0, 0, 0, 0, 0.0),
                               flight("c", 1.0, -5000.01, None, 8, 4, 4, 0.5), flight("d", 10.0, 0.0, 120.0, 10, 1, 0, 0.0)])
    assert _by_key(K.kpis_revenue(flights), "yield_label", "margin_label", "rask", "cask", "ancillary_attach_rate", "ancillary_share") == {
        "a": ("Premium", "Très rentable", 333.33, 5.5, 0.3333, 0.1),
        "b": ("Low-yield", "Légèrement déficitaire", None, None, 0.0, None),
        "c": ("Très bas", "Fortement déficitaire", 0.13, None, 1.0, 0.5),
        "d": ("Standard", "Rentable", 1.0, None, 0.0, 0.0)}


def test_flight_labels(spark):
    def flight(name, load, delay, delayed, cancelled, yld, margin):
        return {"flight_id": name, "route_id": name[0], "load_factor": load, "delay_min": delay, "is_delayed": delayed,
                "is_cancelled": cancelled, "yield_usd": yld, "flight_margin_usd": margin}
    # Two of five flights on route x are delayed, which makes long delays chronic there; one of three on route y.
    flights = _flights(spark, [
        flight("x1", None, None, 0, 1, None, -20000.0), flight("x2", 0.6, 45, 1, 0, 100.0, 500.0), flight("x3", 0.6, 30, 1, 0, 100.0, -10001.0),
        flight("x4", 0.65, 0, 0, 0, 180.0, 5.0), flight("x5", 0.49, 0, 0, 0, 100.0, 0.0),
        flight("y1", 0.5, 0, 0, 0, 179.0, 0.0), flight("y2", 0.7, 45, 1, 0, 100.0, -1.0), flight("y3", 0.64, 0, 0, 0, 500.0, 1.0)])
    per_seat = spark.createDataFrame([("x1", 1.0, None), ("x2", 5.0, 5.0), ("x4", 10.0, 5.0), ("x5", 10.0, 5.0)],
                                     "flight_id string, rask double, cask double")
    assert _by_key(L.flight_labels(flights, per_seat), "flight_class", "priority", "signal", "action") == {
        "x1": ("Cancelled", 1, "NO_DATA", "REROUTE"), "x2": ("Chronically Delayed", 3, "LOSING", "INVESTIGATE"),
        "x3": ("Loss-Making", 2, "NO_DATA", "REPRICE"), "x4": ("High-Yield", 5, "PERFORMING", "COPY_PRICING"),
        "x5": ("Underutilized", 4, "PROFITABLE_LOW_LOAD", "PROMOTE"), "y1": ("Standard", 6, "NO_DATA", "MONITOR"),
        "y2": ("Loss-Making", 6, "NO_DATA", "REPRICE"), "y3": ("Standard", 6, "NO_DATA", "MONITOR")}


def test_route_labels(spark):
    routes = spark.createDataFrame([
        ("a", 0.25, 100000.0, 0.8, 0.85), ("b", 0.1, 50000.0, 0.65, 0.7), ("c", 0.1, 50000.0, 0.65, 0.69), ("d", 0.1, -50000.0, 0.55, 0.75),
        ("e", 0.1, -50000.01, 0.49, 0.59), ("f", None, None, None, None), ("g", 0.1, -20000.0, 0.4, 0.6)],
        "route_id string, revenue_share double, total_margin_usd double, avg_load_factor double, on_time_rate double")
    assert _by_key(L.route_labels(routes), "route_class", "action", "profit_signal", "punctuality", "capacity") == {
        "a": ("High Concentration Risk", "DIVERSIFY", "VERY_PROFITABLE", "Excellent", "Sur-demande"),
        "b": ("Cash Cow", "MAINTAIN", "PROFITABLE", "Dégradé", "Optimal"),
        "c": ("Emerging", "MAINTAIN", "PROFITABLE", "Dégradé", "Optimal"),
        "d": ("Strategic Underperformer", "REVISE_FARES", "SMALL_LOSS", "Bon", "Sous-utilisé"),
        "e": ("Loss Maker", "REVIEW_SUSPENSION", "LARGE_LOSS", "Critique", "Critique"),
        "f": ("Loss Maker", "REVIEW_SUSPENSION", "LARGE_LOSS", "Critique", "Critique"),
        "g": ("Emerging", "OPTIMIZE_PRICING", "SMALL_LOSS", "Dégradé", "Critique")}


def test_customer_labels(spark):
    customers = spark.createDataFrame([
        ("1", "Business", "Corporate Desk", 1500.0, 10, "Gold", 5, 300.0, 0, 1, 0.3, 0, 0, 0, 0.0),
        ("2", "Leisure", "Web", 1200.0, 90, "Silver", 5, 240.0, 0, 1, 0.5, 0, 0, 0, 0.0),
        ("3", "Leisure", "Web", 1200.0, 90, "Explorer", 5, 240.0, 0, 1, 0.0, 0, 0, 0, None),
        ("4", "Leisure", "Web", 800.0, 91, "Gold", 4, 200.0, 301, 1, 0.1, 1, 0, 0, 0.0),
        ("5", "Leisure", "Web", 300.0, 20, "None", 3, 100.0, 0, 1, 0.0, 0, 1, 0, 0.0),
        ("6", "Leisure", "Web", 100.0, 200, "None", 1, 100.0, 0, 0, 0.0, 0, 1, 1, 0.21),
        ("7", "Leisure", "Web", 0.0, 181, "None", 0, None, 100, 0, 0.0, 1, 1, 0, 0.2),
        ("8", "Leisure", "Web", 0.0, None, "Silver", 0, None, 0, 0, None, 0, 0, 0, None)],
        "customer_id string, customer_segment string, preferred_channel string, ltv_usd double, days_since_last_booking int, "
        "loyalty_tier string, total_bookings bigint, avg_ticket_usd double, max_balance bigint, is_repeat int, redemption_rate double, "
        "expiries bigint, downgrades bigint, upgrades bigint, no_show_rate double")
    assert _by_key(L.customer_labels(customers), "customer_class", "value_signal", "loyalty_signal", "action", "churn_risk_score") == {
        "1": ("Corporate High-Value", "Premium", "Engagé", "CORPORATE_OFFER", 0), "2": ("High-Value Active", "Standard+", "Fidèle", "REWARD", 10),
        "3": ("Standard", "Standard+", "En développement", "REWARD", 10), "4": ("High-Value At-Risk", "Standard+", "Fidèle", "URGENT_WINBACK", 45),
        "5": ("Loyal Budget", "Standard", "Non inscrit — à recruter", "UPSELL", 20), "6": ("One-Timer", "Low", "Inactif", "RETARGET", 60),
        "7": ("Dormant", "Low", "Inactif", "REACTIVATE", 80), "8": ("Standard", "Low", "Fidèle", "MONITOR", 0)}


def test_dimensions(spark):
    regions = {"Côte d'Ivoire": "Côte d'Ivoire", "Sénégal": "Afrique de l'Ouest", "Senegal": "Autre", "Maroc": "Europe / Maghreb", "france": "Autre", None: "Autre"}
    airports = spark.createDataFrame([(str(c), "n", "c", c, "UTC", 1.0, 2.0) for c in regions],
                                     "airport_code string, airport_name string, city string, country string, timezone string, latitude double, longitude double")
    assert _by_key(M.dim_airports(airports), "region") == {str(c): (r,) for c, r in regions.items()}

    types = spark.createDataFrame([("A319",), ("A320neo",), ("A320neo",), ("A320 ",), ("A330-900",), ("A330-900neo",), (None,)], "aircraft_type string")
    rows = M.dim_aircraft(types).collect()
    assert len(rows) == 5
    assert {r["aircraft_type"]: (r["typical_seats"], r["range_category"], r["is_neo_engine"]) for r in rows} == {
        "A319": (122, "Court < 3000km", 0), "A320neo": (150, "Moyen < 5000km", 1), "A320 ": (None, "Inconnu", 0),
        "A330-900": (None, "Inconnu", 0), "A330-900neo": (287, "Long > 5000km", 1)}

    ages = {2001: (24, "<25"), 2000: (25, "25-34"), 1990: (35, "35-44"), 1980: (45, "45-54"), 1970: (55, "55+"), None: (None, "55+")}
    customers = spark.createDataFrame(
        [(str(y), "Ada", "Y" if y else None, "F", y and dt.date(y, 12, 31), "x", "y", "z", "Gold", dt.date(2025, 1, 2), "Web") for y in ages],
        "customer_id string, first_name string, last_name string, gender string, birth_date date, country string, city string, "
        "customer_segment string, loyalty_tier string, signup_date date, preferred_channel string")
    assert _by_key(M.dim_customers(customers), "age", "age_group", "full_name", "days_since_signup") == {
        str(y): (*v, "Ada Y" if y else None, -1) for y, v in ages.items()}


@pytest.fixture
def summary(spark):
    return spark.createDataFrame([
        ("R1", 0.7496, 0.9, 10.04, 1000.5, 499.5, 100.0, 10.0, 8.0, 0.304, "Cash Cow"),
        ("R2", 0.6, 0.9, -5.0, 100.0, -0.6, 100.004, 11.0, 7.0, None, "Loss Maker"),
        ("R3", None, None, None, 0.0, 499.6, None, None, None, -0.31, "Emerging")],
        "route_id string, avg_load_factor double, on_time_rate double, margin_pct double, total_revenue_usd double, total_margin_usd double, "
        "avg_yield_usd double, rask double, cask double, avg_sentiment double, route_class string")
