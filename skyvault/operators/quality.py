"""Data-quality checks: unique, not-null, accepted values, relationships, expressions.

Each check returns the offending rows (a check passes when there are none).
``quality_report`` folds many row-level checks on one table into a single
aggregation pass, and key checks into one grouped count, then stacks the
per-check failure counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def repeated_rows(df: DataFrame, col: str) -> DataFrame:
    """One row with ``failures``: how many rows share their non-NULL value of ``col`` with another row.

    Values of 16 bytes and more, such as hash keys, are compared by their MD5, so that at most 16 bytes of each are shuffled. Rows are
    counted after the shuffle only: nearly all values are different, and counts of a large file's values would fill its task's memory.
    """
    text = F.col(col).cast("string")
    value = F.when(F.octet_length(text) < 16, text.cast("binary")).otherwise(F.unhex(F.md5(text)))
    values = df.where(F.col(col).isNotNull()).select(value.alias("value")).repartition("value")
    return (values.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
            .agg(F.sum("n_rows").alias("failures")))


def check_not_null(df: DataFrame, col: str, where: str | None = None) -> DataFrame:
    scope = df.where(where) if where else df
    return scope.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values outside the list (NULL passes), with their row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys with no parent, with the number of child rows carrying each."""
    parents = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    # Child rows are counted by key before the join, so that it sees each key once.
    keys = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    return keys.join(parents, col, "left_anti").select(F.col(col).cast("string").alias("value"), "n_rows")


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows where the predicate is false (NULL passes)."""
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # unique | not_null | accepted_values | relationships | expression
    arg: object = None  # values, (parent_table, parent_field), predicate text, or a not-null filter


def _row_failures(df: DataFrame, checks: Sequence[Check]) -> list[Column]:
    out = []
    for c in checks:
        if c.kind == "not_null":
            cond = F.col(c.column).isNull()
            if c.arg:
                cond = cond & F.coalesce(F.expr(c.arg), F.lit(False))
        elif c.kind == "accepted_values":
            cond = F.col(c.column).isNotNull() & ~F.col(c.column).isin(*c.arg)
        elif c.kind == "expression":
            cond = ~F.coalesce(F.expr(c.arg), F.lit(True))
        else:
            continue
        out.append(F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"_f{len(out)}"))
    return out


def quality_report(spark: SparkSession, tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: table_name, column_name, check_type and failures (passing checks give 0)."""
    parts = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        df = tables[table]
        row_checks = [c for c in cs if c.kind in ("not_null", "accepted_values", "expression")]
        if row_checks:
            agg = df.agg(*_row_failures(df, row_checks))
            stack = F.explode(F.array(*[
                F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                         F.lit(c.kind).alias("check_type"), F.coalesce(F.col(f"_f{i}"), F.lit(0)).alias("failures"))
                for i, c in enumerate(row_checks)]))
            parts.append(agg.select(stack.alias("s")).select("s.*"))
        for c in cs:
            if c.kind == "unique":
                dup = repeated_rows(df, c.column)
            elif c.kind == "relationships":
                parent_table, field = c.arg
                dup = check_relationships(df, c.column, tables[parent_table], field).agg(
                    F.sum("n_rows").alias("failures"))
            else:
                continue
            parts.append(dup.select(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                    F.lit(c.kind).alias("check_type"),
                                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of text: source_name, column_name, row_count, filled, distinct_values and characters.

    ``filled`` rows have a value; ``characters`` is the sum of the values' lengths. All columns are counted exactly in one pass, by
    value, so frequent values are added up before the shuffle.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in df.columns])).alias("c"))
    values = cells.groupBy("c.column_name", "c.value").agg(F.count("*").alias("n"))
    counted = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"), F.sum(F.length("value") * F.col("n")).alias("characters"))
    # A table without rows has its columns all the same.
    columns = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "source_name string, column_name string")
    return columns.join(counted, "column_name", "left").select("source_name", "column_name", *[
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "filled", "distinct_values", "characters")])


# Declared value lists of the staged sources.
FLIGHT_STATUSES = ["ON TIME", "DELAYED", "CANCELLED"]
BOOKING_STATUSES = ["Confirmed", "Flown", "No Show", "Changed"]
LOYALTY_TIERS = ["None", "Explorer", "Silver", "Gold"]

STAGED_KEYS = {
    "stg_bookings": "booking_id", "stg_flights": "flight_id", "stg_customers": "customer_id",
    "stg_flight_costs": "flight_id", "stg_loyalty_activity": "activity_id", "stg_reviews": "review_id",
    "stg_complaint_logs": "complaint_id", "stg_support_tickets": "ticket_id", "stg_airports": "airport_code",
    "stg_routes": "route_id",
}


def staging_checks() -> list[Check]:
    """The declared checks on the staged sources."""
    checks = []
    for t, k in STAGED_KEYS.items():
        checks += [Check(t, k, "unique"), Check(t, k, "not_null")]
    checks += [
        Check("stg_bookings", "ticket_price_usd", "not_null"),
        Check("stg_flight_costs", "total_cost_usd", "not_null"),
        Check("stg_flights", "flight_status", "accepted_values", FLIGHT_STATUSES),
        Check("stg_bookings", "booking_status", "accepted_values", BOOKING_STATUSES),
        Check("stg_customers", "loyalty_tier", "accepted_values", LOYALTY_TIERS),
        Check("stg_flights", "route_id", "relationships", ("stg_routes", "route_id")),
        Check("stg_bookings", "customer_id", "relationships", ("stg_customers", "customer_id")),
        Check("stg_bookings", "flight_id", "relationships", ("stg_flights", "flight_id")),
        Check("stg_routes", "origin_airport_code", "relationships", ("stg_airports", "airport_code")),
        Check("stg_routes", "destination_airport_code", "relationships", ("stg_airports", "airport_code")),
        Check("stg_flights", "delay_min", "expression", "delay_min >= 0"),
        Check("stg_flights", "actual_arrival", "expression", "actual_arrival >= actual_departure"),
    ]
    return checks


def vault_checks() -> list[Check]:
    """The declared checks on hubs, links, satellites, point-in-time tables and bridges."""
    keys = {"hub_airports": ["airport_hk"], "hub_routes": ["route_hk"], "hub_flight": ["flight_hk", "flight_bk"],
            "hub_booking": ["booking_hk"], "hub_customer": ["customer_hk", "customer_bk"]}
    keys |= {t: [f"{t}_hk"] for t in ("lnk_booking", "lnk_flight_route", "lnk_flight_review", "lnk_loyalty_event", "lnk_flight_incident")}
    filled = {"sat_airport_details": ["airport_hk"], "sat_route_details": ["route_hk"], "sat_flight_operations": ["flight_hk"],
              "sat_flight_costs": ["flight_hk", "total_cost_usd"], "sat_booking_details": ["booking_hk"],
              "sat_customer_profile": ["customer_hk"], "sat_customer_loyalty": ["customer_hk"], "sat_flight_sentiment": ["flight_hk"],
              "pit_flight": ["flight_hk", "snapshot_date"], "pit_customer": ["customer_hk", "snapshot_date"],
              "pit_route": ["route_hk", "snapshot_date"], "bridge_customer_flight": ["customer_hk"], "bridge_flight_booking": ["flight_hk"]}
    return ([Check(t, c, kind) for t, cols in keys.items() for c in cols for kind in ("unique", "not_null")]
            + [Check(t, c, "not_null") for t, cols in filled.items() for c in cols]
            + [Check("bridge_flight_booking", "lnk_booking_hk", "not_null", "booking_hk is not null"),
               Check("sat_flight_operations", "is_current", "accepted_values", [0, 1]),
               Check("sat_flight_sentiment", "sentiment_score", "accepted_values", [-1, 0, 1])])


ROUTE_TYPES = ["Domestic", "Regional", "International"]


def mart_checks() -> list[Check]:
    checks = []
    for t, k in {"dim_airports": "airport_code", "dim_aircraft": "aircraft_type", "dim_routes": "route_id",
                 "dim_customers": "customer_id", "dim_dates": "date_id", "fact_flights": "flight_id",
                 "fact_bookings": "booking_id", "fact_flight_costs": "flight_id",
                 "fact_loyalty_activity": "activity_id"}.items():
        checks += [Check(t, k, "unique"), Check(t, k, "not_null")]
    checks += [
        Check("fact_bookings", "ticket_price_usd", "not_null"),
        Check("fact_flight_costs", "total_cost_usd", "not_null"),
        Check("fact_flights", "load_factor", "not_null", "is_cancelled = 0"),
        Check("dim_routes", "route_type", "accepted_values", ROUTE_TYPES),
        Check("dim_customers", "loyalty_tier", "accepted_values", LOYALTY_TIERS),
    ]
    return checks


def label_checks() -> list[Check]:
    return [
        Check("kpis_customer", "customer_id", "unique"), Check("kpis_route", "route_id", "unique"),
        Check("kpis_operations", "flight_id", "not_null"), Check("kpis_revenue", "flight_id", "not_null"),
        Check("kpis_operations", "load_label", "accepted_values", ["Optimal", "Acceptable", "Sous-rempli", "Critique"]),
        Check("kpis_revenue", "margin_label", "accepted_values",
              ["Très rentable", "Rentable", "Légèrement déficitaire", "Fortement déficitaire"]),
        Check("route_labels", "route_id", "unique"), Check("flight_labels", "flight_id", "unique"),
        Check("customer_labels", "customer_id", "unique"),
        Check("customer_labels", "churn_risk_score", "not_null"), Check("flight_labels", "priority", "not_null"),
        Check("route_summary", "route_id", "unique"), Check("customer_360", "customer_id", "unique"),
        Check("flight_full", "flight_id", "unique"),
        Check("customer_360", "recency_label", "accepted_values", ["Jamais réservé", "Actif", "En risque", "Dormant"]),
        Check("route_summary", "route_class", "accepted_values",
              ["Cash Cow", "Strategic Underperformer", "Loss Maker", "Emerging", "Standard"]),
    ]
