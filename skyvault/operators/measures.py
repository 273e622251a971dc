"""BI measures: named aggregates evaluated under any grouping.

Each measure is an aggregate over an already filtered input, grouped by
``by`` (empty for a grand total). Bookings are pre-aggregated per flight
before they meet the flight grain, so the grouping never fans out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.functions.rules import count_if, money_sum


def _group(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def measure_total_revenue(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _group(flights, by).agg(F.sum("total_revenue_usd").alias("total_revenue"))


def measure_total_cost(flights: DataFrame, costs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    j = flights.select("flight_id", *by).join(costs.select("flight_id", "total_cost_usd"), "flight_id", "left")
    return _group(j, by).agg(F.sum("total_cost_usd").alias("total_cost"))


def margin_columns(revenue: str = "total_revenue", cost: str = "total_cost"):
    """BI3 and BI4 from revenue and cost sums: margin (missing side as 0) and margin over revenue."""
    margin = F.coalesce(F.col(revenue), F.lit(0.0)) - F.coalesce(F.col(cost), F.lit(0.0))
    return [margin.alias("total_margin"),
            F.when(F.col(revenue) != 0, margin / F.col(revenue)).alias("margin_pct")]


def measure_avg_load_factor(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _group(flights, by).agg(F.avg("load_factor").alias("avg_load_factor"))


def measure_on_time_rate(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _group(flights, by).agg((F.sum("is_on_time") / F.count(F.lit(1))).alias("on_time_rate"))


def booking_measures_by_flight(fact_bookings: DataFrame) -> DataFrame:
    """Per flight: ancillary revenue, bookings and bookings with ancillary (every status)."""
    return fact_bookings.groupBy("flight_id").agg(
        money_sum("ancillary_revenue_usd").alias("_anc"), F.count(F.lit(1)).alias("_bookings"),
        count_if(F.col("has_ancillary") == 1).alias("_with_anc"))


def measures(flights: DataFrame, costs: DataFrame, fact_bookings: DataFrame, by: Sequence[str]) -> DataFrame:
    """All eight flight and booking measures under one grouping, in one aggregation."""
    per_flight = booking_measures_by_flight(fact_bookings)
    c = costs.select("flight_id", F.col("total_cost_usd").alias("_cost"))
    j = flights.join(c, "flight_id", "left").join(per_flight, "flight_id", "left")
    agg = _group(j, by).agg(
        money_sum("total_revenue_usd").alias("total_revenue"), money_sum("_cost").alias("total_cost"),
        F.avg("load_factor").alias("avg_load_factor"),
        (F.sum("is_on_time") / F.count(F.lit(1))).alias("on_time_rate"),
        money_sum("_anc").alias("ancillary_revenue"), F.sum("_bookings").alias("_b"), F.sum("_with_anc").alias("_wa"))
    return agg.select(*by, "total_revenue", "total_cost", *margin_columns(), "avg_load_factor", "on_time_rate",
                      "ancillary_revenue", F.when(F.col("_b") > 0, F.col("_wa") / F.col("_b")).alias("attach_rate"))


def measure_customers_at_risk(customer_labels: DataFrame, by: Sequence[str] = (), threshold: int = 60) -> DataFrame:
    """Distinct customers with a churn score above ``threshold``, per group plus a grand total."""
    return customer_labels.rollup(*by).agg(
        F.countDistinct(F.when(F.col("churn_risk_score") > threshold, F.col("customer_id"))).alias("customers_at_risk"))
