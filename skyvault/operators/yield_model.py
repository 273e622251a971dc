"""Predicted ticket yield of future flights, from averages of past ones that share their plan.

What passengers pay depends mostly on the route, so the model is a chain of averages from wide to narrow: all flights,
the route type, the distance band, the route, and the aircraft type on that route. Each narrower average counts with its
number of flights and leans on the wider one with a fixed weight. A new route or aircraft thus falls back to the flights
that are most like it. One rollup over the training flights computes all averages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CUTOFF = dt.date(2025, 7, 1)
BAND_KM = 500
# Each group lies within the one before it. The number is the weight of the wider average, in flights.
GROUPS = (("route_type", 5.0), ("distance_band", 2.0), ("route", 0.3), ("aircraft", 8.0))


def planned_flights(flights: DataFrame, stg_routes: DataFrame) -> DataFrame:
    """Flights with a yield and a date, and what is known of them before departure; unknown attributes are ''."""
    routes = stg_routes.select("route_id", "route_type", "distance_km").dropDuplicates(["route_id"])
    known = flights.where("yield_usd is not null and flight_date is not null").join(routes, "route_id", "left")
    return known.select(
        "flight_id", "flight_date", "yield_usd",
        F.coalesce(F.upper(F.trim("route_type")), F.lit("")).alias("route_type"),
        F.coalesce(F.floor(F.col("distance_km") / BAND_KM).cast("string"), F.lit("")).alias("distance_band"),
        F.coalesce("route_id", F.lit("")).alias("route"),
        F.coalesce(F.upper(F.trim("aircraft_type")), F.lit("")).alias("aircraft"))


def predict_yield(planned: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """flight_id, yield_usd and predicted_yield_usd of the flights from ``cutoff`` on.

    Only flights before ``cutoff`` are learned from. Without any, nothing can be predicted and there are no rows.
    """
    past, coming = planned.where(F.col("flight_date") < F.lit(cutoff)), planned.where(F.col("flight_date") >= F.lit(cutoff))
    names = [name for name, _ in GROUPS]
    averages = past.rollup(*names).agg(F.grouping_id().alias("level"), F.count("*").alias("n"), F.avg("yield_usd").alias("mean"))
    out = coming.withColumn("predicted", past.agg(F.avg("yield_usd").alias("mean")).scalar()).where("predicted is not null")
    for depth, (_, weight) in enumerate(GROUPS, 1):
        level = 2 ** (len(names) - depth) - 1    # grouping_id has a bit for each column that is rolled up
        group = averages.where(F.col("level") == level).select(*names[:depth], "n", "mean")
        n = F.coalesce("n", F.lit(0))
        narrowed = (n * F.coalesce("mean", F.lit(0.0)) + weight * F.col("predicted")) / (n + weight)
        out = out.join(group, names[:depth], "left").withColumn("predicted", narrowed).drop("n", "mean")
    return out.select("flight_id", "yield_usd", F.col("predicted").alias("predicted_yield_usd"))
