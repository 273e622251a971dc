"""Business vault: point-in-time tables and bridges.

Bridges pre-join the paths analysts walk (flight -> booking -> customer, and
so on) over current rows. Point-in-time tables pair every hub key with every
satellite load instant; the instant list is small (one per load), so it is
broadcast and each satellite is reduced to one pointer before the next join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.functions.keys import hash_key, hash_link, norm
from skyvault.functions.rules import flag
from skyvault.operators.history import as_of_pointers
from skyvault.operators.marts import flight_status_flags, is_active


def bridge_flight_booking(current_flights: DataFrame, stg_routes: DataFrame, current_bookings: DataFrame) -> DataFrame:
    known = F.broadcast(stg_routes.select("route_id").distinct())
    fl = current_flights.join(known, "route_id", "left_semi").select("flight_id", "route_id")
    bk = current_bookings.select("flight_id", "booking_id", "customer_id").distinct()
    j = fl.join(bk, "flight_id", "left")
    has = F.col("booking_id").isNotNull()
    # Rows are alike if their normalised keys are. Those are several times shorter than the hashes, so they are compared first.
    pairs = j.select(norm("flight_id").alias("flight_id"), norm("route_id").alias("route_id"), F.when(has, norm("booking_id")).alias("booking_id"),
                     F.when(has, norm("customer_id")).alias("customer_id")).distinct()
    return pairs.select(
        hash_key("flight_id").alias("flight_hk"), hash_key("route_id").alias("route_hk"),
        F.when(has, hash_link("booking_id", "customer_id", "flight_id")).alias("lnk_booking_hk"),
        F.when(has, hash_key("booking_id")).alias("booking_hk"),
        F.when(has, hash_key("customer_id")).alias("customer_hk"))


def bridge_customer_flight(stg_customers: DataFrame, current_bookings: DataFrame, current_flights: DataFrame,
                           stg_routes: DataFrame) -> DataFrame:
    cu = stg_customers.select("customer_id").distinct()
    bk = current_bookings.select("customer_id", "booking_id", "flight_id")
    known = F.broadcast(stg_routes.select(F.col("route_id").alias("_known_route")).distinct())
    fl = (current_flights.select(F.col("flight_id").alias("_fid"), "route_id")
          .join(known, F.col("route_id") == F.col("_known_route"), "left"))
    # Bookings come first, so that Spark can split those of a very busy customer; idle customers follow.
    idle = cu.join(bk.select("customer_id").distinct(), "customer_id", "left_anti")
    j = (bk.join(cu, "customer_id", "left_semi").unionByName(idle, allowMissingColumns=True)
         .join(fl, F.col("flight_id") == F.col("_fid"), "left"))
    has_b, has_f, has_r = (F.col(c).isNotNull() for c in ("booking_id", "_fid", "_known_route"))
    # As above, keys are compared before they are hashed.
    walks = j.select(norm("customer_id").alias("customer_id"), F.when(has_b, norm("booking_id")).alias("booking_id"),
                     F.when(has_f, norm("_fid")).alias("_fid"), F.when(has_f & has_r, norm("route_id")).alias("_known_route")).distinct()
    return walks.select(
        hash_key("customer_id").alias("customer_hk"), F.when(has_b, hash_key("booking_id")).alias("booking_hk"),
        F.when(has_f, hash_key("_fid")).alias("flight_hk"), F.when(has_r, hash_key("_known_route")).alias("route_hk"),
        flag(has_b).alias("has_booking"), flag(has_f).alias("has_flight"))


def bridge_flight_customer(current_bookings: DataFrame, current_flights: DataFrame, stg_customers: DataFrame,
                           stg_routes: DataFrame) -> DataFrame:
    known = F.broadcast(stg_routes.select(F.col("route_id").alias("_known_route")).distinct())
    fl = (current_flights.select("flight_id", F.col("route_id").alias("_route"))
          .join(known, F.col("_route") == F.col("_known_route"), "left"))
    cu = stg_customers.select("customer_id").distinct()
    j = current_bookings.join(fl, "flight_id", "inner").join(cu, "customer_id", "left_semi")
    return j.select(
        "booking_id", "flight_id", "customer_id", F.col("_known_route").alias("route_id"), "booking_date",
        "booking_status", flag(is_active()).alias("is_active"),
        (F.col("ticket_price_usd") + F.col("ancillary_revenue_usd")).alias("total_revenue_usd"), "fare_class",
        "booking_channel")


def bridge_route_performance(current_flights: DataFrame, stg_routes: DataFrame, stg_airports: DataFrame) -> DataFrame:
    ap = stg_airports.select("airport_code", "city", "country")
    o = F.broadcast(ap.select(F.col("airport_code").alias("origin_airport_code"),
                              F.col("city").alias("origin_city"), F.col("country").alias("origin_country")))
    d = F.broadcast(ap.select(F.col("airport_code").alias("destination_airport_code"),
                              F.col("city").alias("destination_city"), F.col("country").alias("destination_country")))
    r = F.broadcast(stg_routes.select("route_id", "route_type", "distance_km", "origin_airport_code",
                                      "destination_airport_code").join(o, "origin_airport_code", "left")
                    .join(d, "destination_airport_code", "left"))
    j = current_flights.join(r, "route_id", "inner")
    return j.select("flight_id", "route_id", "route_type", "distance_km", "origin_city", "origin_country",
                    "destination_city", "destination_country", "flight_date", "delay_min", "seat_capacity",
                    *flight_status_flags())


def pit_table(hub_keys: DataFrame, hk_col: str, satellites: Sequence[tuple[DataFrame, str]],
              extra_instants: DataFrame | None = None) -> DataFrame:
    """Hub keys x every load instant of the satellites, with one version pointer per satellite.

    Each satellite is ``(history, pointer_name)`` with columns ``hk_col``, ``valid_from``, ``valid_to`` and ``version_id``; a key with no
    valid version at an instant points to ``'GHOST'``. Until the last step a key is one row, with a list of pointers per satellite.
    """
    histories = [(hist.select(hk_col, F.col("valid_from").cast("timestamp_ntz").alias("valid_from"),
                              F.col("valid_to").cast("timestamp_ntz").alias("valid_to"), "version_id"), ptr) for hist, ptr in satellites]
    instants = reduce(DataFrame.unionByName, [h.select(F.col("valid_from").alias("as_of")) for h, _ in histories])
    if extra_instants is not None:
        instants = instants.unionByName(extra_instants.select(F.col("as_of").cast("timestamp_ntz")))
    instants = instants.distinct()
    out = hub_keys.select(hk_col).distinct()
    for hist, ptr in histories:
        pointers = as_of_pointers(hist, hk_col, instants, "version_id", shared_keys=True)
        out = out.join(pointers.select(hk_col, F.col("version_id").alias(ptr)), hk_col, "left")
    row = instants.agg(F.sort_array(F.collect_set("as_of")).alias("snapshot_date"))
    # A hub key without any version in a satellite gets a list of nulls there.
    lists = [F.coalesce(ptr, F.array().cast("array<string>")).alias(ptr) for _, ptr in histories]
    at = F.explode(F.arrays_zip("snapshot_date", *[ptr for _, ptr in histories])).alias("at")
    return out.select(hk_col, *lists).crossJoin(F.broadcast(row)).select(hk_col, at).select(
        hk_col, F.col("at")["snapshot_date"].alias("snapshot_date"),
        *[F.coalesce(F.col("at")[ptr], F.lit("GHOST")).alias(ptr) for _, ptr in histories])
