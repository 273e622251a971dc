"""Star schema: five dimensions and four facts.

Facts read current rows (the latest extract per key), which equals resolving
each key's latest point-in-time pointer. Bookings are aggregated per flight
before joining flights (no fan-out; partial aggregation absorbs hot flights).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvault.functions.rules import count_if, first_match, flag, money_sum, ratio, rnd
from skyvault.operators.skew import salted_left_join

ACTIVE_STATUSES = ("CONFIRMED", "FLOWN")


def status_u(col: str = "booking_status"):
    return F.upper(F.trim(F.col(col)))


def is_active(col: str = "booking_status"):
    return status_u(col).isin(*ACTIVE_STATUSES)


# ---------------------------------------------------------------- dimensions

# Seasons by month (Dec-Feb, Mar-May, Jun-Jul, Aug-Oct, Nov).
SEASONS = [((12, 1, 2), "Grande saison sèche"), ((3, 4, 5), "Grande saison des pluies"),
           ((6, 7), "Petite saison sèche"), ((8, 9, 10), "Petite saison des pluies")]
SEASON_DEFAULT = "Novembre"
# Public holidays as (month, day): 1 Jan, 1 May, 7 Aug, 1 Nov, 25 Dec.
HOLIDAYS = [(1, 1), (5, 1), (8, 7), (11, 1), (12, 25)]


def dim_dates(spark: SparkSession, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """One row per day in [start, end): parts, names, weekend, ISO week, season and holiday."""
    last = end - dt.timedelta(days=1)
    d = F.col("date_id")
    m = F.month(d)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(last))).alias("date_id"))
    holiday = None
    for mm, dd in HOLIDAYS:
        c = (m == mm) & (F.dayofmonth(d) == dd)
        holiday = c if holiday is None else holiday | c
    return days.select(
        "date_id", F.year(d).alias("year"), m.alias("month"), F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"), (F.dayofweek(d) - 1).alias("day_of_week_num"),
        flag(F.dayofweek(d).isin(1, 7)).alias("is_weekend"), F.weekofyear(d).alias("week_of_year"),
        first_match([(m.isin(*months), name) for months, name in SEASONS], SEASON_DEFAULT).alias("season"),
        flag(holiday).alias("is_holiday"))


# Country -> region, by exact country text.
REGION_OWN = "Côte d'Ivoire"
REGION_WEST_AFRICA = ["Ghana", "Sénégal", "Burkina Faso", "Bénin", "Guinée", "Mali", "Cameroun"]
REGION_EUROPE_MAGHREB = ["France", "Maroc"]


def region_of(country):
    return first_match([(country == REGION_OWN, REGION_OWN),
                        (country.isin(*REGION_WEST_AFRICA), "Afrique de l'Ouest"),
                        (country.isin(*REGION_EUROPE_MAGHREB), "Europe / Maghreb")], "Autre")


def dim_airports(stg_airports: DataFrame) -> DataFrame:
    return stg_airports.select("airport_code", "airport_name", "city", "country", "timezone", "latitude",
                               "longitude", region_of(F.col("country")).alias("region"))


# Aircraft lookup: type -> (family, typical seats, range class).
AIRCRAFT = {
    "A319": ("Narrow-body court-courrier", 122, "Court < 3000km"),
    "A320": ("Narrow-body moyen-courrier", 150, "Moyen < 5000km"),
    "A320neo": ("Narrow-body moyen-courrier", 150, "Moyen < 5000km"),
    "A330-900neo": ("Wide-body long-courrier", 287, "Long > 5000km"),
}
AIRCRAFT_DEFAULT = ("Autre", None, "Inconnu")


def aircraft_attrs(t):
    fam = first_match([(t == k, v[0]) for k, v in AIRCRAFT.items()], AIRCRAFT_DEFAULT[0])
    seats = first_match([(t == k, v[1]) for k, v in AIRCRAFT.items()], AIRCRAFT_DEFAULT[1]).cast("int")
    rng = first_match([(t == k, v[2]) for k, v in AIRCRAFT.items()], AIRCRAFT_DEFAULT[2])
    return fam, seats, rng


def dim_aircraft(stg_flights: DataFrame) -> DataFrame:
    types = stg_flights.where(F.col("aircraft_type").isNotNull()).select("aircraft_type").distinct()
    fam, seats, rng = aircraft_attrs(F.col("aircraft_type"))
    return types.select("aircraft_type", fam.alias("aircraft_family"), seats.alias("typical_seats"),
                        rng.alias("range_category"),
                        flag(F.col("aircraft_type").contains("neo")).alias("is_neo_engine"))


def dim_routes(stg_routes: DataFrame, stg_airports: DataFrame) -> DataFrame:
    """Routes with both airports' city and country and a return-route flag.

    Routes and airports are fixed-size reference tables, so both airport
    lookups are broadcast.
    """
    ap = stg_airports.select("airport_code", "city", "country")
    o = F.broadcast(ap.select(F.col("airport_code").alias("origin_airport_code"),
                              F.col("city").alias("origin_city"), F.col("country").alias("origin_country")))
    d = F.broadcast(ap.select(F.col("airport_code").alias("destination_airport_code"),
                              F.col("city").alias("destination_city"),
                              F.col("country").alias("destination_country")))
    back = F.broadcast(stg_routes.select(F.col("destination_airport_code").alias("origin_airport_code"),
                                         F.col("origin_airport_code").alias("destination_airport_code"))
                       .distinct().withColumn("has_return_route", F.lit(1)))
    r = stg_routes.select("route_id", "origin_airport_code", "destination_airport_code", "route_type",
                          "distance_km", "block_time_min")
    out = (r.join(o, "origin_airport_code", "left").join(d, "destination_airport_code", "left")
           .join(back, ["origin_airport_code", "destination_airport_code"], "left"))
    return out.select("route_id", "origin_airport_code", "destination_airport_code", "route_type", "distance_km",
                      "block_time_min", "origin_city", "origin_country", "destination_city", "destination_country",
                      F.coalesce("has_return_route", F.lit(0)).alias("has_return_route"))


DEFAULT_AGE_ANCHOR = dt.date(2025, 1, 1)


def dim_customers(current_customers: DataFrame, anchor: dt.date = DEFAULT_AGE_ANCHOR) -> DataFrame:
    a = F.lit(anchor)
    age = (F.year(a) - F.year("birth_date")).cast("int")
    return current_customers.select(
        "customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "gender", "birth_date", age.alias("age"),
        first_match([(age < 25, "<25"), (age < 35, "25-34"), (age < 45, "35-44"), (age < 55, "45-54")],
                    "55+").alias("age_group"),
        "country", "city", "customer_segment", "loyalty_tier", "signup_date",
        F.datediff(a, F.col("signup_date")).alias("days_since_signup"), "preferred_channel")


# --------------------------------------------------------------------- facts

def flight_status_flags(status_col: str = "flight_status"):
    s = F.upper(F.trim(F.col(status_col)))
    return [flag(s == "ON TIME").alias("is_on_time"), flag(s == "DELAYED").alias("is_delayed"),
            flag(s == "CANCELLED").alias("is_cancelled")]


def booking_aggregates_by_flight(bookings: DataFrame) -> DataFrame:
    """Per flight over current bookings: active seats and revenue, ancillary count, no-shows.

    ``bookings`` are current rows or the booking fact, which has flags in place of the status.
    """
    if "booking_status" in bookings.columns:
        act, no_show = is_active(), status_u() == "NO SHOW"
    else:
        act, no_show = F.col("is_active_booking") == 1, F.col("is_no_show") == 1
    tick, anc = F.col("ticket_price_usd"), F.col("ancillary_revenue_usd")
    return bookings.groupBy("flight_id").agg(
        count_if(act).alias("seats_sold"),
        money_sum(F.when(act, tick)).alias("ticket_revenue_usd"),
        money_sum(F.when(act, anc)).alias("ancillary_revenue_usd"),
        money_sum(F.when(act, tick + anc)).alias("total_revenue_usd"),
        count_if(act & (anc > 0)).alias("bookings_with_ancillary"),
        count_if(no_show).alias("no_show_count"))


def sentiment_by_flight(signals: DataFrame) -> DataFrame:
    return signals.groupBy("flight_id").agg(
        rnd(F.avg("sentiment_score"), 3).alias("avg_sentiment"), rnd(F.avg("rating"), 2).alias("avg_rating"),
        F.count(F.lit(1)).alias("signal_count"))


def distinct_costs(stg_costs: DataFrame) -> DataFrame:
    """One cost row per flight (rows per flight are exact repeats)."""
    return stg_costs.drop("_loaded_at", "_source").dropDuplicates(["flight_id"])


def flight_base(current_flights: DataFrame, stg_routes: DataFrame, bookings: DataFrame,
                costs: DataFrame, signals: DataFrame) -> DataFrame:
    """fact_flights plus the operational columns later layers need (delay, aircraft, cost per seat).

    The booking fact serves as ``bookings`` too: it lacks only those of flights that aren't here either.
    """
    known = F.broadcast(stg_routes.select("route_id").distinct())
    fl = current_flights.join(known, "route_id", "left_semi")
    b = booking_aggregates_by_flight(bookings)
    c = costs.select("flight_id", "total_cost_usd", "cost_per_seat_usd")
    s = sentiment_by_flight(signals)
    j = fl.join(b, "flight_id", "left").join(c, "flight_id", "left").join(s, "flight_id", "left")
    sold = F.coalesce(F.col("seats_sold"), F.lit(0)).cast("bigint")
    ticket = F.coalesce(F.col("ticket_revenue_usd"), F.lit(0.0))
    total = F.coalesce(F.col("total_revenue_usd"), F.lit(0.0))
    return j.select(
        "flight_id", "route_id", F.to_date("scheduled_departure").alias("flight_date"), "seat_capacity",
        sold.alias("seats_sold"), ticket.alias("ticket_revenue_usd"),
        F.coalesce(F.col("ancillary_revenue_usd"), F.lit(0.0)).alias("ancillary_revenue_usd"),
        total.alias("total_revenue_usd"),
        F.coalesce(F.col("bookings_with_ancillary"), F.lit(0)).cast("bigint").alias("bookings_with_ancillary"),
        F.coalesce(F.col("no_show_count"), F.lit(0)).cast("bigint").alias("no_show_count"),
        rnd(ratio(sold, F.col("seat_capacity")), 4).alias("load_factor"),
        "total_cost_usd", (total - F.coalesce(F.col("total_cost_usd"), F.lit(0.0))).alias("flight_margin_usd"),
        rnd(ratio(ticket, sold), 2).alias("yield_usd"),
        "avg_sentiment", "avg_rating", F.col("signal_count").cast("bigint").alias("signal_count"),
        *flight_status_flags(),
        flag(F.col("delay_min") > 60).alias("is_severely_delayed"),
        "delay_min", "aircraft_type", "cost_per_seat_usd", F.col("flight_date").alias("staged_flight_date"),
        "scheduled_departure")


FACT_FLIGHTS_COLUMNS = [
    "flight_id", "route_id", "flight_date", "seat_capacity", "seats_sold", "ticket_revenue_usd",
    "ancillary_revenue_usd", "total_revenue_usd", "bookings_with_ancillary", "no_show_count", "load_factor",
    "total_cost_usd", "flight_margin_usd", "yield_usd", "avg_sentiment", "avg_rating", "signal_count",
    "is_on_time", "is_delayed", "is_cancelled", "is_severely_delayed"]


def fact_flights(base: DataFrame) -> DataFrame:
    return base.select(*FACT_FLIGHTS_COLUMNS)


def fact_bookings(current_bookings: DataFrame, base_flights: DataFrame, current_customers: DataFrame,
                  hot_from: DataFrame | None = None) -> DataFrame:
    """One row per current booking on a current flight of a known route, with the customer's profile.

    The customer join is on a skewed key (one corporate account holds a
    large share of bookings), so hot customers are salted across tasks.
    """
    fl = base_flights.select("flight_id", F.to_date("scheduled_departure").alias("_dep_date"), "route_id")
    cu = current_customers.select("customer_id", F.col("customer_id").alias("_cid"), "customer_segment",
                                  "loyalty_tier")
    b = current_bookings.join(fl, "flight_id", "inner")
    b = salted_left_join(b, cu, "customer_id", salt_by="booking_id", hot_from=hot_from)
    s = status_u()
    return b.select(
        "booking_id", "flight_id", F.col("_cid").alias("customer_id"), "booking_date", "fare_class", "fare_family",
        "booking_channel", "ticket_price_usd", "ancillary_revenue_usd",
        (F.col("ticket_price_usd") + F.col("ancillary_revenue_usd")).alias("total_revenue_usd"),
        flag(s.isin(*ACTIVE_STATUSES)).alias("is_active_booking"), flag(s == "NO SHOW").alias("is_no_show"),
        flag(s == "CHANGED").alias("is_changed"), flag(s == "FLOWN").alias("is_flown"),
        flag(F.col("ancillary_revenue_usd") > 0).alias("has_ancillary"),
        F.datediff(F.col("_dep_date"), F.col("booking_date")).alias("lead_time_days"),
        "customer_segment", "loyalty_tier", "route_id", "bags_count", "seat_selection_flag")


FACT_BOOKINGS_COLUMNS = [
    "booking_id", "flight_id", "customer_id", "booking_date", "fare_class", "fare_family", "booking_channel",
    "ticket_price_usd", "ancillary_revenue_usd", "total_revenue_usd", "is_active_booking", "is_no_show",
    "is_changed", "is_flown", "has_ancillary", "lead_time_days", "customer_segment", "loyalty_tier"]


def fact_flight_costs(costs: DataFrame) -> DataFrame:
    tot = F.col("total_cost_usd")

    def pct(c):
        return rnd(F.when(tot > 0, F.col(c) / tot * 100.0), 1)

    return costs.select(
        "flight_id", "route_id", "aircraft_type", "fuel_cost_usd", "crew_cost_usd", "airport_handling_usd",
        "maintenance_usd", "total_cost_usd", "cost_per_seat_usd", pct("fuel_cost_usd").alias("fuel_pct"),
        pct("crew_cost_usd").alias("crew_pct"), pct("airport_handling_usd").alias("handling_pct"),
        pct("maintenance_usd").alias("maintenance_pct"))


def fact_loyalty_activity(stg_loyalty: DataFrame, current_customers: DataFrame) -> DataFrame:
    ev = stg_loyalty.drop("_loaded_at", "_source").dropDuplicates(["activity_id"])
    cu = current_customers.select("customer_id", "customer_segment", "preferred_channel")
    j = ev.join(cu, "customer_id", "inner")
    et = F.lower(F.col("event_type"))
    return j.select(
        "activity_id", "customer_id", "activity_date", "event_type", "loyalty_tier", "points_earned",
        "points_redeemed", "balance_after",
        (F.col("balance_after") - F.col("points_earned") + F.col("points_redeemed")).alias("balance_before"),
        flag(et.contains("upgrade")).alias("is_upgrade"), flag(et.contains("downgrade")).alias("is_downgrade"),
        flag(et.contains("expir")).alias("is_expiry"), flag(F.col("points_earned") > 0).alias("is_earn"),
        flag(F.col("points_redeemed") > 0).alias("is_redeem"), "customer_segment", "preferred_channel")
