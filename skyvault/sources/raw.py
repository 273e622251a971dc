"""Raw airline sources: explicit all-text schemas and readers.

Every business column arrives as text, exactly as extracted; typing and
cleaning are the staging jobs' work. ``extracted_at`` (and the questions'
``asked_at``) are the only typed columns. Sources are read either from
Parquet extracts (one folder or file per table) or from ``;``-separated CSV
files with a header.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


_TS = T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "airports": T.StructType(_text("airport_code", "airport_name", "city", "country", "timezone",
                                   "latitude", "longitude")),
    "routes": T.StructType(_text("route_id", "origin_airport_code", "destination_airport_code", "route_type",
                                 "distance_km", "block_time_min")),
    "customers": T.StructType(_text("customer_id", "first_name", "last_name", "gender", "birth_date", "country",
                                    "city", "customer_segment", "loyalty_tier", "signup_date", "preferred_channel")
                              + [T.StructField("extracted_at", _TS, True)]),
    "flights": T.StructType(_text("flight_id", "flight_number", "route_id", "aircraft_type", "flight_date",
                                  "scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival",
                                  "flight_status", "delay_min", "seat_capacity")
                            + [T.StructField("extracted_at", _TS, True)]),
    "flight_costs": T.StructType(_text("flight_id", "route_id", "aircraft_type", "fuel_cost_usd", "crew_cost_usd",
                                       "airport_handling_usd", "maintenance_usd", "total_cost_usd",
                                       "cost_per_seat_usd")),
    "bookings": T.StructType(_text("booking_id", "booking_date", "customer_id", "flight_id", "booking_channel",
                                   "fare_class", "fare_family", "ticket_price_usd", "ancillary_revenue_usd",
                                   "bags_count", "seat_selection_flag", "booking_status")
                             + [T.StructField("extracted_at", _TS, True)]),
    "loyalty_activity": T.StructType(_text("loyalty_id", "customer_id", "event_date", "event_type", "loyalty_tier",
                                           "points_earned", "points_redeemed", "balance_after")),
    "reviews": T.StructType(_text("review_id", "customer_id", "flight_id", "route_id", "review_date", "rating_1_5",
                                  "review_text", "nlp_sentiment", "complaint_category", "language",
                                  "linked_booking_id")),
    "complaints": T.StructType(_text("complaint_id", "customer_id", "flight_id", "booking_id", "complaint_date",
                                     "complaint_type", "complaint_text", "assigned_department",
                                     "resolution_status", "corrective_action_taken")),
    "support_tickets": T.StructType(_text("ticket_id", "customer_id", "booking_id", "created_date", "priority",
                                          "category", "ticket_text", "status", "resolution_days",
                                          "customer_tier")),
    "analyst_questions": T.StructType([T.StructField("question_id", T.StringType(), True),
                                       T.StructField("asked_at", _TS, True),
                                       T.StructField("question_text", T.StringType(), True)]),
}

# Word vectors of a small text encoder, one row for each term.
RAW_SCHEMAS["word_vectors"] = T.StructType([T.StructField("term", T.StringType(), True),
                                            T.StructField("vector", T.ArrayType(T.FloatType()), True)])

# The same events as successive extracts deliver them, corrections included.
RAW_SCHEMAS["loyalty_extracts"] = T.StructType(RAW_SCHEMAS["loyalty_activity"].fields + [T.StructField("extracted_at", _TS, True)])

SOURCE_TABLES = ("airports", "routes", "customers", "flights", "flight_costs", "bookings", "loyalty_activity",
                 "reviews", "complaints", "support_tickets")


def source_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when it exists, else ``<root>/<name>``."""
    p = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(p):
        return p
    return os.path.join(root, name)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw Parquet extract with its explicit schema (columns selected by name)."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(source_path(root, name)).select(*[f.name for f in schema.fields])


# How text sources are laid out: quotes around values that need them, doubled inside; values keep their spaces and line breaks.
TEXT_FORMAT = {"sep": ";", "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_seed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A source from ``;``-separated UTF-8 text files with a header line, every column as text.

    Quoted values may hold semicolons, quotes and line breaks. An empty value is null. A file is read by one task, since a line break
    doesn't tell where a row ends; large sources should come in several files.
    """
    columns = RAW_SCHEMAS[name].fieldNames()
    rows = spark.read.schema(T.StructType(_text(*columns))).options(**TEXT_FORMAT).csv(path)
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])


def typed_seed(rows: DataFrame, name: str) -> DataFrame:
    """A source read from text files with the column types of Parquet extracts, ready for staging."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name]])


def stream_raw(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw extract folder as a stream of new files (same schema as ``read_raw``)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source_path(root, name)
    if os.path.isfile(path):
        # A single extract file: watch its folder for files of that name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
