"""KPI views: per flight, customer and route.

Customer and route KPIs aggregate the facts first (partial aggregation per
partition, so the corporate account's bookings collapse map-side) and join
the small aggregates to their dimension afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.functions.rules import count_if, first_match, money_avg, money_sum, ratio, rnd

DEFAULT_RECENCY_ANCHOR = dt.date(2025, 12, 31)


def load_label(load):
    return first_match([(load >= 0.75, "Optimal"), (load >= 0.60, "Acceptable"), (load >= 0.40, "Sous-rempli")],
                       "Critique")


def delay_bucket(delay, names=("N/A", "Aucun retard", "Retard léger (< 30min)", "Retard modéré (30-60min)",
                               "Retard sévère (> 60min)")):
    return first_match([(delay.isNull(), names[0]), (delay == 0, names[1]), (delay <= 30, names[2]),
                        (delay <= 60, names[3])], names[4])


def yield_label(y):
    return first_match([(y >= 200, "Premium"), (y >= 120, "Standard"), (y >= 80, "Low-yield")], "Très bas")


def margin_label(m):
    return first_match([(m >= 10000, "Très rentable"), (m >= 0, "Rentable"), (m >= -5000, "Légèrement déficitaire")],
                       "Fortement déficitaire")


def kpis_operations(base: DataFrame) -> DataFrame:
    return base.select("flight_id", "route_id", "flight_date", "load_factor", "delay_min",
                       load_label(F.col("load_factor")).alias("load_label"),
                       delay_bucket(F.col("delay_min")).alias("delay_bucket"),
                       "is_on_time", "is_delayed", "is_cancelled")


def kpis_revenue(base: DataFrame) -> DataFrame:
    sold = F.col("seats_sold")
    return base.select(
        "flight_id", "route_id", "total_revenue_usd", "flight_margin_usd", "yield_usd",
        yield_label(F.col("yield_usd")).alias("yield_label"),
        margin_label(F.col("flight_margin_usd")).alias("margin_label"),
        rnd(ratio("total_revenue_usd", "seat_capacity"), 2).alias("rask"),
        F.col("cost_per_seat_usd").alias("cask"),
        F.when(sold > 0, rnd(F.col("bookings_with_ancillary") / sold, 4)).otherwise(F.lit(0.0))
        .alias("ancillary_attach_rate"),
        rnd(ratio("ancillary_revenue_usd", "total_revenue_usd"), 4).alias("ancillary_share"))


def booking_stats_by_customer(fact_bookings: DataFrame) -> DataFrame:
    return fact_bookings.groupBy("customer_id").agg(
        money_sum("total_revenue_usd").alias("ltv_usd"),
        F.count(F.lit(1)).alias("total_bookings"),
        F.sum("is_flown").cast("bigint").alias("flown_bookings"),
        F.sum("is_no_show").cast("bigint").alias("no_show_count"),
        F.sum("is_changed").cast("bigint").alias("changed_count"),
        F.sum("has_ancillary").cast("bigint").alias("bookings_with_ancillary"),
        money_sum("ticket_price_usd").alias("total_ticket_usd"),
        money_sum("ancillary_revenue_usd").alias("total_ancillary_usd"),
        money_avg("ticket_price_usd").alias("avg_ticket_usd"),
        money_avg("ancillary_revenue_usd").alias("avg_ancillary_usd"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"))


def loyalty_stats_by_customer(fact_loyalty: DataFrame) -> DataFrame:
    return fact_loyalty.groupBy("customer_id").agg(
        F.sum("points_earned").cast("bigint").alias("points_earned"),
        F.sum("points_redeemed").cast("bigint").alias("points_redeemed"),
        F.max("balance_after").alias("max_balance"),
        F.sum("is_upgrade").cast("bigint").alias("upgrades"),
        F.sum("is_downgrade").cast("bigint").alias("downgrades"),
        F.sum("is_expiry").cast("bigint").alias("expiries"),
        F.max("activity_date").alias("last_activity_date"))


def kpis_customer_full(dim_customers: DataFrame, fact_bookings: DataFrame, fact_loyalty: DataFrame,
                       anchor: dt.date = DEFAULT_RECENCY_ANCHOR) -> DataFrame:
    """All customer KPIs, including the booking totals the wide table reuses."""
    b = booking_stats_by_customer(fact_bookings.where(F.col("customer_id").isNotNull()))
    lo = loyalty_stats_by_customer(fact_loyalty)
    j = dim_customers.join(b, "customer_id", "left").join(lo, "customer_id", "left")
    tb = F.coalesce(F.col("total_bookings"), F.lit(0)).cast("bigint")

    def z(c, t="double"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t)

    return j.select(
        "customer_id", "full_name", "loyalty_tier", "customer_segment", "preferred_channel",
        z("ltv_usd").alias("ltv_usd"), tb.alias("total_bookings"), z("flown_bookings", "bigint").alias("flown_bookings"),
        F.when(tb > 1, 1).otherwise(0).alias("is_repeat"),
        rnd(ratio("no_show_count", tb), 4).alias("no_show_rate"),
        rnd(ratio("bookings_with_ancillary", tb), 4).alias("attach_rate"),
        z("avg_ticket_usd").alias("avg_ticket_usd"), z("avg_ancillary_usd").alias("avg_ancillary_usd"),
        z("avg_lead_time_days").alias("avg_lead_time_days"),
        "first_booking_date", "last_booking_date",
        F.datediff(F.lit(anchor), F.col("last_booking_date")).alias("days_since_last_booking"),
        z("points_earned", "bigint").alias("points_earned"), z("points_redeemed", "bigint").alias("points_redeemed"),
        z("max_balance", "int").alias("max_balance"),
        rnd(ratio("points_redeemed", "points_earned"), 4).alias("redemption_rate"),
        z("upgrades", "bigint").alias("upgrades"), z("downgrades", "bigint").alias("downgrades"),
        z("expiries", "bigint").alias("expiries"), "last_activity_date",
        z("no_show_count", "bigint").alias("no_show_count"), z("changed_count", "bigint").alias("changed_count"),
        z("total_ticket_usd").alias("total_ticket_usd"), z("total_ancillary_usd").alias("total_ancillary_usd"))


KPIS_CUSTOMER_COLUMNS = [
    "customer_id", "loyalty_tier", "customer_segment", "preferred_channel", "ltv_usd", "total_bookings",
    "flown_bookings", "is_repeat", "no_show_rate", "attach_rate", "avg_ticket_usd", "avg_ancillary_usd",
    "avg_lead_time_days", "first_booking_date", "last_booking_date", "days_since_last_booking", "points_earned",
    "points_redeemed", "max_balance", "redemption_rate", "upgrades", "downgrades", "expiries", "last_activity_date"]


def route_aggregates(base: DataFrame) -> DataFrame:
    """Per-route sums and unrounded means over flights (routes are a fixed, small set)."""
    return base.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("seat_capacity").cast("bigint").alias("total_seats"),
        money_sum("total_revenue_usd").alias("total_revenue_usd"),
        money_sum("total_cost_usd").alias("total_cost_usd"),
        money_sum("flight_margin_usd").alias("total_margin_usd"),
        money_sum("ancillary_revenue_usd").alias("total_ancillary_usd"),
        F.sum("is_delayed").cast("bigint").alias("delayed_flights"),
        F.sum("is_cancelled").cast("bigint").alias("cancelled_flights"),
        F.sum("is_on_time").cast("bigint").alias("on_time_flights"),
        count_if(F.col("delay_min") > 60).alias("severe_delays"),
        F.avg("load_factor").alias("avg_load_raw"),
        F.avg("yield_usd").alias("avg_yield_raw"),
        F.avg("delay_min").alias("avg_delay_raw"),
        F.avg("avg_sentiment").alias("avg_sentiment_raw"),
        F.avg("avg_rating").alias("avg_rating_raw"))


def kpis_route_full(dim_routes: DataFrame, base: DataFrame) -> DataFrame:
    agg = route_aggregates(base)
    net = base.agg(money_sum("total_revenue_usd").alias("_net_revenue"), F.sum("seat_capacity").alias("_net_seats"))
    j = dim_routes.join(F.broadcast(agg), "route_id", "left").crossJoin(F.broadcast(net))
    seats = F.col("total_seats")
    return j.select(
        "route_id", "route_type", "origin_city", "destination_city", "total_flights", "total_seats",
        "total_revenue_usd", "total_cost_usd", "total_margin_usd", "total_ancillary_usd", "delayed_flights",
        "cancelled_flights", "severe_delays",
        rnd("avg_load_raw", 4).alias("avg_load_factor"), rnd("avg_yield_raw", 2).alias("avg_yield_usd"),
        rnd("avg_delay_raw", 1).alias("avg_delay_min"),
        rnd(ratio("on_time_flights", "total_flights"), 4).alias("on_time_rate"),
        rnd(ratio("total_margin_usd", "total_cost_usd") * 100.0, 1).alias("margin_pct"),
        rnd(ratio("total_revenue_usd", seats), 2).alias("rask"),
        rnd(ratio("total_cost_usd", seats), 2).alias("cask"),
        rnd(F.when(F.col("total_flights").isNotNull(), ratio("total_revenue_usd", "_net_revenue")), 4)
        .alias("revenue_share"),
        rnd(F.when(F.col("total_flights").isNotNull(), ratio(seats, "_net_seats")), 4).alias("capacity_share"),
        "avg_load_raw", "avg_sentiment_raw", "avg_rating_raw")


KPIS_ROUTE_COLUMNS = [
    "route_id", "route_type", "total_flights", "total_seats", "total_revenue_usd", "total_cost_usd",
    "total_margin_usd", "delayed_flights", "cancelled_flights", "avg_load_factor", "avg_yield_usd", "avg_delay_min",
    "on_time_rate", "margin_pct", "rask", "cask", "revenue_share"]
