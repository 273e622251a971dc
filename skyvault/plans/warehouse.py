"""The warehouse as one object: each layer is a lazily built, memoised DataFrame.

``Warehouse(spark, source_root)`` composes the operators into the layer
graph (staging -> current rows -> vault -> marts -> KPIs -> labels -> wide ->
analyses). By default every table is a lazy plan; a ``keep`` hook (used by
the build job) can persist each table once and hand later layers the
written copy, which keeps plans small and avoids recomputing facts. Some stored
tables have more columns than the query of the same name, for later layers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyvault.operators import history as H
from skyvault.operators import kpis as K
from skyvault.operators import labels as L
from skyvault.operators import marts as M
from skyvault.operators import staging as S
from skyvault.operators import vault as V
from skyvault.operators import wide as W
from skyvault.operators.current import latest_per_key
from skyvault.session import DEFAULT_RUN_TS, fit_shuffles
from skyvault.sources.files import size_in_bytes
from skyvault.sources.raw import RAW_SCHEMAS, read_raw, source_path

Keep = Callable[[str, str, DataFrame], DataFrame]


def _no_keep(layer: str, name: str, df: DataFrame) -> DataFrame:
    return df


class Warehouse:
    """Lazily built warehouse layers over one folder of raw extracts."""

    def __init__(self, spark: SparkSession, source_root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 keep: Keep | None = None, age_anchor: dt.date = M.DEFAULT_AGE_ANCHOR,
                 recency_anchor: dt.date = K.DEFAULT_RECENCY_ANCHOR):
        self.spark = spark
        self.source_root = source_root
        self.run_ts = run_ts
        self.age_anchor = age_anchor
        self.recency_anchor = recency_anchor
        self._keep = keep or _no_keep
        self._memo: dict[str, DataFrame] = {}
        fit_shuffles(spark, sum(size_in_bytes(spark, source_path(source_root, name)) for name in RAW_SCHEMAS))

    def _get(self, layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = self._keep(layer, name, build())
        return self._memo[name]

    def table(self, layer: str, name: str, build: Callable[[Warehouse], DataFrame]) -> DataFrame:
        """A table of ``layer``: the stored one where the ``keep`` hook has it, else as built."""
        return self._keep(layer, name, build(self))

    # ------------------------------------------------------------ raw + staging
    def raw(self, source: str) -> DataFrame:
        return read_raw(self.spark, self.source_root, source)

    def stg(self, source: str) -> DataFrame:
        name = S.STAGED_NAMES[source]
        return self._get("staging", name, lambda: S.STAGERS[source](self.raw(source), self.run_ts))

    # ------------------------------------------------------------ current rows
    def current_flights(self) -> DataFrame:
        return self._get("current", "current_flights", lambda: latest_per_key(self.stg("flights"), "flight_id"))

    def current_bookings(self) -> DataFrame:
        return self._get("current", "current_bookings", lambda: latest_per_key(self.stg("bookings"), "booking_id"))

    def current_customers(self) -> DataFrame:
        return self._get("current", "current_customers",
                         lambda: latest_per_key(self.stg("customers"), "customer_id"))

    def costs(self) -> DataFrame:
        return self._get("current", "current_flight_costs", lambda: M.distinct_costs(self.stg("flight_costs")))

    # ------------------------------------------------------------ vault
    def sentiment_signals(self) -> DataFrame:
        return self._get("vault", "flight_sentiment_signals", lambda: V.flight_sentiment_signals(
            self.stg("reviews"), self.stg("complaints"), self.run_ts))

    # ------------------------------------------------------------ marts
    def dim_dates(self) -> DataFrame:
        return self._get("marts", "dim_dates", lambda: M.dim_dates(self.spark))

    def dim_airports(self) -> DataFrame:
        return self._get("marts", "dim_airports", lambda: M.dim_airports(self.stg("airports")))

    def dim_aircraft(self) -> DataFrame:
        return self._get("marts", "dim_aircraft", lambda: M.dim_aircraft(self.stg("flights")))

    def dim_routes(self) -> DataFrame:
        return self._get("marts", "dim_routes", lambda: M.dim_routes(self.stg("routes"), self.stg("airports")))

    def dim_customers(self) -> DataFrame:
        return self._get("marts", "dim_customers",
                         lambda: M.dim_customers(self.current_customers(), self.age_anchor))

    def flight_base(self) -> DataFrame:
        return self._get("marts", "fact_flights", lambda: self._flight_base(self.current_bookings()))

    def _flight_base(self, bookings: DataFrame) -> DataFrame:
        return M.flight_base(self.current_flights(), self.stg("routes"), bookings, self.costs(), self.sentiment_signals())

    def fact_flights(self, stored_bookings: DataFrame | None = None) -> DataFrame:
        """The flight fact. Where a booking fact is stored already, adding up that one spares finding the current bookings again."""
        return M.fact_flights(self.flight_base() if stored_bookings is None else self._flight_base(stored_bookings))

    def fact_bookings_full(self) -> DataFrame:
        return self._get("marts", "fact_bookings", lambda: M.fact_bookings(
            self.current_bookings(), self.flight_base(), self.current_customers(),
            hot_from=read_raw(self.spark, self.source_root, "bookings").select("customer_id")))

    def fact_bookings(self) -> DataFrame:
        return self.fact_bookings_full().select(*M.FACT_BOOKINGS_COLUMNS)

    def fact_flight_costs(self) -> DataFrame:
        return self._get("marts", "fact_flight_costs", lambda: M.fact_flight_costs(self.costs()))

    def fact_loyalty_activity(self) -> DataFrame:
        return self._get("marts", "fact_loyalty_activity", lambda: M.fact_loyalty_activity(
            self.stg("loyalty_activity"), self.current_customers()))

    # ------------------------------------------------------------ KPIs
    def kpis_operations(self) -> DataFrame:
        return self._get("kpis", "kpis_operations", lambda: K.kpis_operations(self.flight_base()))

    def kpis_revenue(self) -> DataFrame:
        return self._get("kpis", "kpis_revenue", lambda: K.kpis_revenue(self.flight_base()))

    def kpis_customer_full(self) -> DataFrame:
        return self._get("kpis", "kpis_customer", lambda: K.kpis_customer_full(
            self.dim_customers(), self.fact_bookings_full(), self.fact_loyalty_activity(), self.recency_anchor))

    def kpis_customer(self) -> DataFrame:
        return self.kpis_customer_full().select(*K.KPIS_CUSTOMER_COLUMNS)

    def kpis_route_full(self) -> DataFrame:
        return self._get("kpis", "kpis_route", lambda: K.kpis_route_full(self.dim_routes(), self.flight_base()))

    def kpis_route(self) -> DataFrame:
        return self.kpis_route_full().select(*K.KPIS_ROUTE_COLUMNS)

    # ------------------------------------------------------------ labels
    def route_labels(self) -> DataFrame:
        return self._get("labels", "route_labels", lambda: L.route_labels(self.kpis_route()))

    def flight_labels(self) -> DataFrame:
        return self._get("labels", "flight_labels", lambda: L.flight_labels(self.flight_base(), self.kpis_revenue()))

    def churn_risk_score(self) -> DataFrame:
        return L.churn_risk_score(self.kpis_customer())

    def customer_labels(self) -> DataFrame:
        return self._get("labels", "customer_labels", lambda: L.customer_labels(self.kpis_customer()))

    def purchase_profile(self) -> DataFrame:
        return self._get("labels", "purchase_profile", lambda: L.purchase_profile(
            self.fact_bookings_full(), self.flight_base(), self.dim_routes()))

    def upsell_opportunities(self) -> DataFrame:
        return self._get("labels", "upsell_opportunities", lambda: L.upsell_opportunities(
            self.purchase_profile(), self.dim_customers()))

    # ------------------------------------------------------------ wide
    def flight_full(self) -> DataFrame:
        return self._get("wide", "flight_full", lambda: W.flight_full(
            self.flight_base(), self.dim_routes(), self.dim_aircraft(), self.dim_dates()))

    def customer_360_full(self) -> DataFrame:
        return self._get("wide", "customer_360", lambda: W.customer_360(
            self.kpis_customer_full(), self.fact_bookings_full(), self.flight_base(), self.recency_anchor))

    def customer_360(self) -> DataFrame:
        return self.customer_360_full().select(*W.CUSTOMER_360_COLUMNS)

    def route_summary_full(self) -> DataFrame:
        return self._get("wide", "route_summary", lambda: W.route_summary(self.kpis_route_full()))

    def route_summary(self) -> DataFrame:
        return self.route_summary_full().select(*W.ROUTE_SUMMARY_COLUMNS)

    # ------------------------------------------------------------ history
    def history(self, source: str, loads: list[dt.datetime] | None = None) -> DataFrame:
        """SCD2 history of a snapshot source after its default (or given) loads."""
        key, check, sched = HISTORY_SPECS[source]
        ts_col = None if sched == "run" else "extracted_at"
        loads = loads or default_loads(source, self.run_ts)
        return self._get("history", HISTORY_TABLES[source], lambda: H.scd2_history(
            self.stg(source), key, check, loads, ts_col=ts_col))

    def satellite(self, name: str) -> DataFrame:
        """A vault satellite of ``SATELLITE_SPECS`` from its source's history."""
        source, parent, attrs = SATELLITE_SPECS[name]
        key, checked, _ = HISTORY_SPECS[source]
        return V.satellite(self.history(source), parent, key, name, checked, attrs)


# ---------------------------------------------------------------- history specs
# Snapshot sources: key, checked columns, and how loads are scheduled
# ("run" = one load at run_ts; otherwise the default load instants).
SNAPSHOT_SPECS = {
    "airports": ("airport_code", ["airport_name", "city", "country", "timezone", "latitude", "longitude"], "run"),
    "routes": ("route_id", ["origin_airport_code", "destination_airport_code", "route_type", "distance_km",
                            "block_time_min"], "run"),
    "customers": ("customer_id", ["first_name", "last_name", "gender", "country", "city", "customer_segment",
                                  "loyalty_tier", "preferred_channel"], "monthly:2023-12-01:2027-07-01"),
    "flights": ("flight_id", ["flight_status", "delay_min", "actual_departure", "actual_arrival"],
                "weekly:2024-01-01:2026-03-02"),
    "flight_costs": ("flight_id", ["fuel_cost_usd", "crew_cost_usd", "airport_handling_usd", "maintenance_usd",
                                   "total_cost_usd"], "run"),
    "bookings": ("booking_id", ["booking_status", "ticket_price_usd", "ancillary_revenue_usd", "bags_count",
                                "seat_selection_flag"], "monthly:2023-02-01:2026-08-01"),
    "loyalty_activity": ("activity_id", ["points_earned", "points_redeemed", "balance_after", "loyalty_tier"], "run"),
}

# Sources with a history of their own beside the snapshots.
HISTORY_SPECS = SNAPSHOT_SPECS | {
    "loyalty_extracts": (*SNAPSHOT_SPECS["loyalty_activity"][:2], "monthly:2024-02-01:2026-11-01"),
}

# The table that holds each source's history.
HISTORY_TABLES = {"customers": "scd2_customers", "bookings": "scd2_bookings", "flights": "scd2_flight_operations",
                  "loyalty_extracts": "scd2_loyalty_activity", "airports": "snap_airports", "routes": "snap_routes",
                  "flight_costs": "snap_flight_costs", "loyalty_activity": "snap_loyalty_activity"}

# Satellites that follow their snapshot's checked columns: source, parent and attributes.
SATELLITE_SPECS = {
    "sat_customer_profile": ("customers", "customer", [
        "first_name", "last_name", "gender", "birth_date", "country", "city", "customer_segment", "loyalty_tier",
        "signup_date", "preferred_channel"]),
    "sat_flight_operations": ("flights", "flight", [
        "flight_number", "route_id", "aircraft_type", "flight_date", "scheduled_departure", "actual_departure",
        "scheduled_arrival", "actual_arrival", "flight_status", "delay_min", "seat_capacity"]),
    "sat_flight_costs": ("flight_costs", "flight", [
        "fuel_cost_usd", "crew_cost_usd", "airport_handling_usd", "maintenance_usd", "total_cost_usd", "cost_per_seat_usd"]),
}


def default_loads(source: str, run_ts: dt.datetime) -> list[dt.datetime]:
    """The default load instants of a snapshot source."""
    sched = HISTORY_SPECS[source][2]
    if sched == "run":
        return [run_ts]
    kind, first, last = sched.split(":")
    f, la = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return H.monthly_loads(f, la) if kind == "monthly" else H.weekly_loads(f, la)

