"""Yield predictions: accuracy on later flights, and flights unlike any before. All hand-made rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skyvault.operators.yield_model import DEFAULT_CUTOFF, planned_flights, predict_yield
from skyvault.plans.warehouse import Warehouse

PAST, COMING = dt.date(2025, 1, 1), dt.date(2025, 8, 1)
FLIGHTS = "flight_id string, route_id string, flight_date date, aircraft_type string, yield_usd double"


def _predict(spark, flights):
    routes = spark.createDataFrame([("R1", "Regional", 900), ("R2", " regional", 800), ("R3", "International", 5000),
                                    ("R4", None, None)], "route_id string, route_type string, distance_km int")
    rows = predict_yield(planned_flights(spark.createDataFrame(flights, FLIGHTS), routes)).collect()
    assert len(rows) == len({r["flight_id"] for r in rows})
    return {r["flight_id"]: r["predicted_yield_usd"] for r in rows}


def test_known_new_and_incomplete_flights(spark):
    past = [(f"a{i}", "R1", PAST, "A320", 100.0) for i in range(20)] + [(f"b{i}", "R3", PAST, "A330", 500.0) for i in range(20)]
    coming = [("known", "R1", COMING, "A320", 90.0), ("new_route", "R2", COMING, "A320", 90.0), ("no_plan", "R4", COMING, None, 9e9),
              ("no_route", None, COMING, "A330", 90.0), ("no_yield", "R1", COMING, "A320", None), ("no_date", "R1", None, "A320", 1.0)]
    got = _predict(spark, past + coming)
    assert set(got) == {"known", "new_route", "no_plan", "no_route"}
    assert got["known"] == pytest.approx(100, abs=1)
    assert got["new_route"] < 150                                  # like the other short regional route
    assert got["no_plan"] == got["no_route"] == pytest.approx(300)  # the average of all past flights
    # Later yields don't change a prediction.
    assert _predict(spark, past + [(*f[:4], 1e6) for f in coming[:4]]) == pytest.approx(got)


def test_without_past_flights_there_are_no_rows(spark):
    assert _predict(spark, [("x", "R1", COMING, "A320", 90.0)]) == {}


def test_error_is_below_a_quarter_of_the_mean_predictors(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.1"))
    planned = planned_flights(wh.flight_base(), wh.stg("routes")).cache()
    mean = planned.where(F.col("flight_date") < F.lit(DEFAULT_CUTOFF)).agg(F.avg("yield_usd")).first()[0]
    error = predict_yield(planned).agg(F.sum(F.abs(F.col("yield_usd") - F.col("predicted_yield_usd"))).alias("own"),
                                       F.sum(F.abs(F.col("yield_usd") - mean)).alias("mean")).first()
    print("error relative to the mean's:", error["own"] / error["mean"])
    assert error["own"] <= 0.25 * error["mean"]
