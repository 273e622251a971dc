"""Point-in-time tables and bridges of a warehouse, and the vault's tables under the names that its checks are declared for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.functions.keys import hash_key
from skyvault.operators import bridges as B
from skyvault.operators import vault as V
from skyvault.plans.warehouse import Warehouse


def _versions(wh: Warehouse, source: str, hk_name: str, key: str) -> DataFrame:
    return wh.history(source).select(hash_key(key).alias(hk_name), "valid_from", "valid_to", "version_id")


def pit_route(wh: Warehouse) -> DataFrame:
    hub = wh.stg("routes").select(hash_key("route_id").alias("route_hk"))
    return B.pit_table(hub, "route_hk", [(_versions(wh, "routes", "route_hk", "route_id"), "sat_route_details_pk")])


def pit_customer(wh: Warehouse) -> DataFrame:
    hub = wh.stg("customers").select(hash_key("customer_id").alias("customer_hk"))
    return B.pit_table(hub, "customer_hk", [
        (_versions(wh, "customers", "customer_hk", "customer_id"), "sat_customer_profile_pk"),
        (_versions(wh, "loyalty_activity", "customer_hk", "customer_id"), "sat_customer_loyalty_pk")])


def pit_flight(wh: Warehouse) -> DataFrame:
    hub = wh.stg("flights").select(hash_key("flight_id").alias("flight_hk"))
    sent = wh.sentiment_signals().select(
        "flight_hk", F.col("load_date").cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.col("signal_hk").alias("version_id"))
    return B.pit_table(hub, "flight_hk", [
        (_versions(wh, "flights", "flight_hk", "flight_id"), "sat_flight_operations_pk"),
        (_versions(wh, "flight_costs", "flight_hk", "flight_id"), "sat_flight_costs_pk"),
        (sent, "sat_flight_sentiment_pk")])


def bridge_flight_booking(wh: Warehouse) -> DataFrame:
    return B.bridge_flight_booking(wh.current_flights(), wh.stg("routes"), wh.current_bookings())


def bridge_customer_flight(wh: Warehouse) -> DataFrame:
    return B.bridge_customer_flight(wh.stg("customers"), wh.current_bookings(), wh.current_flights(), wh.stg("routes"))


def vault_tables(wh: Warehouse, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables that vault checks are declared for. ``stored`` has links and satellites by the names they are published under."""
    hubs = {"airport": "hub_airports", "route": "hub_routes"}
    tables = {hubs.get(h, f"hub_{h}"): V.hub(wh.stg(source), h, key, wh.run_ts) for h, (source, key) in V.HUB_KEYS.items()}
    tables |= {name: df for name, df in stored.items() if name.startswith(("lnk_", "sat_"))}
    return tables | {
        "lnk_booking": stored["link_hash_keys"], "sat_flight_sentiment": stored["flight_sentiment_signals"],
        "lnk_flight_incident": stored["flight_incident_link"].withColumnRenamed("lnk_incident_hk", "lnk_flight_incident_hk"),
        "pit_flight": pit_flight(wh), "pit_customer": pit_customer(wh), "pit_route": pit_route(wh),
        "bridge_customer_flight": bridge_customer_flight(wh), "bridge_flight_booking": bridge_flight_booking(wh)}
