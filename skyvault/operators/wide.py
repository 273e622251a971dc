"""Wide tables: flight, customer 360 and route summary, plus the most-frequent-value window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvault.functions.rules import first_match, ratio, rnd
from skyvault.operators.kpis import DEFAULT_RECENCY_ANCHOR, delay_bucket, load_label, margin_label


def most_frequent(df: DataFrame, key: str, col: str, value_name: str = "top_value",
                  count_name: str = "value_count") -> DataFrame:
    """Most common ``col`` per ``key``; NULL is a value and can win; ties to the smallest value, NULL last.

    Counting first collapses each (key, value) pair map-side, so the window
    only sees distinct values per key, never a hot key's raw rows.
    """
    counts = df.groupBy(key, col).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(key).orderBy(F.col(count_name).desc(), F.col(col).asc_nulls_last())
    return (counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(key, F.col(col).alias(value_name), count_name))


def most_frequent_weighted(counts: DataFrame, key: str, col: str, weight: str, value_name: str) -> DataFrame:
    """``most_frequent`` over pre-aggregated (key, value, count) rows."""
    c = counts.groupBy(key, col).agg(F.sum(weight).alias("_w"))
    w = Window.partitionBy(key).orderBy(F.col("_w").desc(), F.col(col).asc_nulls_last())
    return c.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(key, F.col(col).alias(value_name))


def flight_full(base: DataFrame, dim_routes: DataFrame, dim_aircraft: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Flight fact joined to its route, aircraft and calendar day (all fixed-size dimensions)."""
    r = F.broadcast(dim_routes.select("route_id", "origin_city", "destination_city", "route_type"))
    a = F.broadcast(dim_aircraft.select("aircraft_type", "aircraft_family", "range_category"))
    d = F.broadcast(dim_dates.select(F.col("date_id").alias("flight_date"), "season",
                                     "day_of_week", "is_holiday"))
    j = base.join(r, "route_id", "left").join(a, "aircraft_type", "left").join(d, "flight_date", "left")
    sold = F.col("seats_sold")
    return j.select(
        "flight_id", "route_id", "flight_date", "origin_city", "destination_city", "route_type", "aircraft_family",
        "range_category", "season", "day_of_week", "is_holiday", "seats_sold", "total_revenue_usd", "total_cost_usd",
        "flight_margin_usd", rnd(ratio("total_revenue_usd", "seat_capacity"), 2).alias("rask"),
        rnd(ratio("total_cost_usd", "seat_capacity"), 2).alias("cask"),
        rnd(ratio("flight_margin_usd", "total_cost_usd") * 100.0, 1).alias("margin_pct"),
        rnd(ratio("bookings_with_ancillary", sold), 4).alias("attach_rate"),
        load_label(F.col("load_factor")).alias("load_label"),
        margin_label(F.col("flight_margin_usd")).alias("margin_label"),
        delay_bucket(F.col("delay_min"), ("N/A", "Aucun retard", "Léger", "Modéré", "Sévère")).alias("delay_label"))


CUSTOMER_BOOKING_COLUMNS = [
    "customer_id", "flight_id", "route_id", "booking_date", "booking_channel", "fare_class", "ticket_price_usd",
    "ancillary_revenue_usd", "total_revenue_usd", "is_flown", "is_no_show", "is_changed", "has_ancillary", "lead_time_days"]


def customer_bookings(fact_bookings: DataFrame) -> DataFrame:
    """What the customer KPIs and the customer 360 read of the booking fact: bookings of known customers."""
    return fact_bookings.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_BOOKING_COLUMNS)


def customer_360(kpis_customer_full: DataFrame, fact_bookings: DataFrame, base_flights: DataFrame,
                 anchor: dt.date = DEFAULT_RECENCY_ANCHOR, flown_from: DataFrame | None = None) -> DataFrame:
    """Customers with their KPIs, preferences, flown flights' sentiment and labels.

    The last digits of mean sentiments depend on the order of bookings. With ``flown_from``, the booking fact in another order, they
    are taken from there.
    """
    fb = fact_bookings.where(F.col("customer_id").isNotNull())
    # One pass over the bookings at (customer, channel, class) grain feeds both most-frequent values. Routes are counted
    # apart: with them the grain would be nearly that of single bookings.
    pre = fb.groupBy("customer_id", "booking_channel", F.upper(F.col("fare_class")).alias("_fare")).agg(
        F.count(F.lit(1)).alias("_n"))
    routes = fb.groupBy("customer_id").agg(F.countDistinct("route_id").alias("distinct_routes"))
    channel = most_frequent_weighted(pre, "customer_id", "booking_channel", "_n", "top_channel")
    fare = most_frequent_weighted(pre, "customer_id", "_fare", "_n", "top_fare_class")
    sent = base_flights.select("flight_id", "avg_sentiment", "avg_rating", "signal_count")
    flown_fb = fb if flown_from is None else flown_from.where(F.col("customer_id").isNotNull())
    flown = (flown_fb.where(F.col("is_flown") == 1).select("customer_id", "flight_id").join(sent, "flight_id", "left")
             .groupBy("customer_id").agg(F.avg("avg_sentiment").alias("avg_flown_sentiment"),
                                         F.avg("avg_rating").alias("avg_flown_rating"),
                                         F.sum("signal_count").cast("bigint").alias("flown_signal_count")))
    j = (kpis_customer_full.join(routes, "customer_id", "left").join(channel, "customer_id", "left")
         .join(fare, "customer_id", "left").join(flown, "customer_id", "left"))
    nb, ltv, idle = F.col("total_bookings"), F.col("ltv_usd"), F.col("days_since_last_booking")
    return j.select(
        "customer_id", "full_name", "loyalty_tier", F.col("ltv_usd").alias("total_ltv_usd"), "total_bookings",
        "no_show_count", "changed_count", F.coalesce(F.col("distinct_routes"), F.lit(0)).cast("bigint")
        .alias("distinct_routes"), "top_channel", "top_fare_class", "avg_flown_sentiment", "avg_flown_rating",
        "flown_signal_count", "days_since_last_booking",
        first_match([(nb == 0, "No booking"), (nb == 1, "One-timer"), (nb <= 3, "Occasionnel"), (nb <= 6, "Régulier")],
                    "Très fidèle").alias("frequency_label"),
        first_match([(ltv >= 2000, "High-value"), (ltv >= 800, "Mid-value"), (ltv > 0, "Low-value")], "No revenue")
        .alias("value_label"),
        first_match([(nb == 0, "Jamais réservé"), (idle <= 90, "Actif"), (idle <= 180, "En risque")], "Dormant")
        .alias("recency_label"),
        "attach_rate", "total_ticket_usd", "total_ancillary_usd")


CUSTOMER_360_COLUMNS = [
    "customer_id", "full_name", "loyalty_tier", "total_ltv_usd", "total_bookings", "no_show_count", "changed_count",
    "distinct_routes", "top_channel", "top_fare_class", "avg_flown_sentiment", "avg_flown_rating",
    "flown_signal_count", "days_since_last_booking", "frequency_label", "value_label", "recency_label"]


def route_summary(kpis_route_full: DataFrame) -> DataFrame:
    k = kpis_route_full
    has = F.col("total_flights").isNotNull()

    def zero(c, t="double"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    margin = F.coalesce(F.col("total_margin_usd"), F.lit(0.0))
    load = F.coalesce(F.col("avg_load_raw"), F.lit(0.0))
    return k.select(
        "route_id", "route_type", "origin_city", "destination_city", zero("total_flights", "bigint"),
        zero("total_seats", "bigint"), zero("total_revenue_usd"), zero("total_cost_usd"), zero("total_margin_usd"),
        zero("avg_load_factor"), "on_time_rate", "avg_yield_usd", "rask", "cask", "margin_pct", "revenue_share",
        "capacity_share", zero("severe_delays", "bigint"),
        rnd("avg_sentiment_raw", 3).alias("avg_sentiment"), rnd("avg_rating_raw", 2).alias("avg_rating"),
        first_match([(has & (margin >= 50000) & (load >= 0.70), "Cash Cow"),
                     (has & (margin < 0) & (load >= 0.55), "Strategic Underperformer"),
                     (has & (margin < 0) & (load < 0.55), "Loss Maker"),
                     (has & load.between(0.40, 0.65) & (margin >= -20000), "Emerging")], "Standard")
        .alias("route_class"),
        F.when(F.col("revenue_share") >= 0.25, "High Concentration Risk").otherwise("Normal").alias("concentration"),
        zero("total_ancillary_usd"))


ROUTE_SUMMARY_COLUMNS = [
    "route_id", "route_type", "origin_city", "destination_city", "total_flights", "total_seats", "total_revenue_usd",
    "total_cost_usd", "total_margin_usd", "avg_load_factor", "on_time_rate", "avg_yield_usd", "rask", "cask",
    "margin_pct", "revenue_share", "capacity_share", "severe_delays", "avg_sentiment", "avg_rating", "route_class",
    "concentration"]
