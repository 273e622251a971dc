"""Staging: type and clean each raw source, drop keyless rows, add audit columns.

Staging never deduplicates: repeats and later revisions of a row are all
kept, and the marts pick current rows. Strict casts fail the job on bad
input; lenient casts give NULL. ``_loaded_at`` is the run instant and
``_source`` names the extract family.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvault.functions.cleaning import (clean_amount, lenient_date, lenient_int, lenient_timestamp,
                                         strict_date, strict_int, trim_spaces, upper_trim)

SOURCE_STARTER = "seed_starter"
SOURCE_PART1 = "seed_partie1"

# Money columns per raw source, cleaned by ``clean_amount``.
MONEY_COLUMNS = {
    "airports": ["latitude", "longitude"],
    "flight_costs": ["fuel_cost_usd", "crew_cost_usd", "airport_handling_usd", "maintenance_usd",
                     "total_cost_usd", "cost_per_seat_usd"],
    "bookings": ["ticket_price_usd", "ancillary_revenue_usd"],
}

# Key column of each raw source (the staged key may be renamed).
RAW_KEYS = {
    "airports": "airport_code", "routes": "route_id", "customers": "customer_id", "flights": "flight_id",
    "flight_costs": "flight_id", "bookings": "booking_id", "loyalty_activity": "loyalty_id",
    "reviews": "review_id", "complaints": "complaint_id", "support_tickets": "ticket_id",
}

STAGED_NAMES = {
    "airports": "stg_airports", "routes": "stg_routes", "customers": "stg_customers", "flights": "stg_flights",
    "flight_costs": "stg_flight_costs", "bookings": "stg_bookings", "loyalty_activity": "stg_loyalty_activity",
    "reviews": "stg_reviews", "complaints": "stg_complaint_logs", "support_tickets": "stg_support_tickets",
    "loyalty_extracts": "stg_loyalty_extracts",
}


def _audit(run_ts: dt.datetime, source: str) -> list[Column]:
    return [F.lit(run_ts).cast("timestamp_ntz").alias("_loaded_at"), F.lit(source).alias("_source")]


def stg_airports(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return raw.where(F.col("airport_code").isNotNull()).select(
        upper_trim("airport_code").alias("airport_code"),
        trim_spaces("airport_name").alias("airport_name"),
        trim_spaces("city").alias("city"),
        trim_spaces("country").alias("country"),
        trim_spaces("timezone").alias("timezone"),
        clean_amount("latitude").alias("latitude"),
        clean_amount("longitude").alias("longitude"),
        *_audit(run_ts, SOURCE_STARTER))


def stg_routes(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return raw.where(F.col("route_id").isNotNull()).select(
        "route_id",
        trim_spaces("origin_airport_code").alias("origin_airport_code"),
        trim_spaces("destination_airport_code").alias("destination_airport_code"),
        trim_spaces("route_type").alias("route_type"),
        strict_int("distance_km").alias("distance_km"),
        strict_int("block_time_min").alias("block_time_min"),
        *_audit(run_ts, SOURCE_STARTER))


def stg_flights(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return raw.where(F.col("flight_id").isNotNull()).select(
        "flight_id", "flight_number", "route_id", "aircraft_type",
        strict_date("flight_date").alias("flight_date"),
        lenient_timestamp("scheduled_departure").alias("scheduled_departure"),
        lenient_timestamp("actual_departure").alias("actual_departure"),
        lenient_timestamp("scheduled_arrival").alias("scheduled_arrival"),
        lenient_timestamp("actual_arrival").alias("actual_arrival"),
        upper_trim("flight_status").alias("flight_status"),
        strict_int("delay_min").alias("delay_min"),
        strict_int("seat_capacity").alias("seat_capacity"),
        "extracted_at",
        *_audit(run_ts, SOURCE_STARTER))


def stg_bookings(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return raw.where(F.col("booking_id").isNotNull()).select(
        "booking_id",
        strict_date("booking_date").alias("booking_date"),
        "customer_id", "flight_id",
        trim_spaces("booking_channel").alias("booking_channel"),
        upper_trim("fare_class").alias("fare_class"),
        trim_spaces("fare_family").alias("fare_family"),
        clean_amount("ticket_price_usd").alias("ticket_price_usd"),
        clean_amount("ancillary_revenue_usd").alias("ancillary_revenue_usd"),
        strict_int("bags_count").alias("bags_count"),
        strict_int("seat_selection_flag").alias("seat_selection_flag"),
        trim_spaces("booking_status").alias("booking_status"),
        "extracted_at",
        *_audit(run_ts, SOURCE_STARTER))


def stg_customers(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return raw.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        upper_trim("gender").alias("gender"),
        strict_date("birth_date").alias("birth_date"),
        trim_spaces("country").alias("country"),
        trim_spaces("city").alias("city"),
        trim_spaces("customer_segment").alias("customer_segment"),
        F.coalesce(trim_spaces("loyalty_tier"), F.lit("None")).alias("loyalty_tier"),
        strict_date("signup_date").alias("signup_date"),
        trim_spaces("preferred_channel").alias("preferred_channel"),
        "extracted_at",
        *_audit(run_ts, SOURCE_STARTER))


def stg_flight_costs(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return raw.where(F.col("flight_id").isNotNull()).select(
        "flight_id", "route_id",
        trim_spaces("aircraft_type").alias("aircraft_type"),
        *[clean_amount(c).alias(c) for c in MONEY_COLUMNS["flight_costs"]],
        *_audit(run_ts, SOURCE_PART1))


def stg_loyalty_activity(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Staged loyalty events; an extraction time is carried along where the source has one."""
    return raw.where(F.col("loyalty_id").isNotNull()).select(
        F.col("loyalty_id").alias("activity_id"),
        "customer_id",
        lenient_date("event_date").alias("activity_date"),
        trim_spaces("event_type").alias("event_type"),
        trim_spaces("loyalty_tier").alias("loyalty_tier"),
        strict_int("points_earned").alias("points_earned"),
        strict_int("points_redeemed").alias("points_redeemed"),
        strict_int("balance_after").alias("balance_after"),
        *[c for c in raw.columns if c == "extracted_at"],
        *_audit(run_ts, SOURCE_PART1))


def stg_reviews(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return raw.where(F.col("review_id").isNotNull()).select(
        "review_id", "customer_id", "flight_id", "route_id",
        lenient_date("review_date").alias("review_date"),
        strict_int("rating_1_5").alias("rating"),
        trim_spaces("review_text").alias("review_text"),
        trim_spaces("nlp_sentiment").alias("nlp_sentiment"),
        trim_spaces("complaint_category").alias("complaint_category"),
        upper_trim("language").alias("language"),
        F.col("linked_booking_id").alias("booking_id"),
        *_audit(run_ts, SOURCE_PART1))


def stg_support_tickets(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return raw.where(F.col("ticket_id").isNotNull()).select(
        "ticket_id", "customer_id", "booking_id",
        lenient_date("created_date").alias("created_date"),
        trim_spaces("priority").alias("priority"),
        trim_spaces("category").alias("category"),
        trim_spaces("ticket_text").alias("ticket_text"),
        trim_spaces("status").alias("status"),
        lenient_int("resolution_days").alias("resolution_days"),
        trim_spaces("customer_tier").alias("customer_tier"),
        *_audit(run_ts, SOURCE_PART1))


def stg_complaint_logs(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return raw.where(F.col("complaint_id").isNotNull()).select(
        "complaint_id", "customer_id", "flight_id", "booking_id",
        lenient_date("complaint_date").alias("complaint_date"),
        *[trim_spaces(c).alias(c) for c in ("complaint_type", "complaint_text", "assigned_department",
                                              "resolution_status", "corrective_action_taken")],
        *_audit(run_ts, SOURCE_PART1))


STAGERS = {
    "airports": stg_airports, "routes": stg_routes, "customers": stg_customers, "flights": stg_flights,
    "flight_costs": stg_flight_costs, "bookings": stg_bookings, "loyalty_activity": stg_loyalty_activity,
    "reviews": stg_reviews, "complaints": stg_complaint_logs, "support_tickets": stg_support_tickets,
    "loyalty_extracts": stg_loyalty_activity,
}


def clean_amount_text(bookings_raw: DataFrame) -> DataFrame:
    """One row per raw booking row: the ticket price text and its cleaned double."""
    return bookings_raw.select("booking_id", "extracted_at",
                               F.col("ticket_price_usd").alias("raw_ticket_price"),
                               clean_amount("ticket_price_usd").alias("ticket_price"))


def staging_report(name: str, raw: DataFrame) -> DataFrame:
    """rows_read, rows_staged, rows_dropped and money values cleaned to NULL for one raw source.

    One aggregation pass over the raw rows; the key filter mirrors staging.
    """
    key = F.col(RAW_KEYS[name])
    lost = [F.when(F.col(c).isNotNull() & clean_amount(c).isNull() & key.isNotNull(), 1).otherwise(0)
            for c in MONEY_COLUMNS.get(name, [])]
    lost_expr = sum(lost[1:], lost[0]) if lost else F.lit(0)
    return raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(key).alias("rows_staged"),
        F.sum(lost_expr).alias("null_amounts"),
    ).select(F.lit(name).alias("source"), F.col("rows_read").cast("bigint"), F.col("rows_staged").cast("bigint"),
             (F.col("rows_read") - F.col("rows_staged")).cast("bigint").alias("rows_dropped"),
             F.coalesce(F.col("null_amounts"), F.lit(0)).cast("bigint").alias("null_amounts"))
