"""Raw Data Vault: hubs, links, satellites and the insert-only sentiment satellite.

Hubs and links are projections of staged rows keyed by SHA-256 hash keys;
satellites are projections of SCD2 history with a hash diff over the checked
columns. Hubs keep repeated staged keys; they are not deduplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvault.functions.keys import exact_text, hash_diff, hash_diff_of, hash_key, hash_link, norm

# Hub specs: hub name -> (staged source, business key column).
HUB_KEYS = {"airport": ("airports", "airport_code"), "route": ("routes", "route_id"),
            "flight": ("flights", "flight_id"), "booking": ("bookings", "booking_id"),
            "customer": ("customers", "customer_id")}


def _load_date(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts.date()).cast("date").alias("load_date")


def hub(stg: DataFrame, name: str, key: str, run_ts: dt.datetime) -> DataFrame:
    """``<name>_hk``, ``<name>_bk``, load_date and record_source for rows with a key."""
    return stg.where(F.col(key).isNotNull()).select(
        hash_key(key).alias(f"{name}_hk"), F.col(key).alias(f"{name}_bk"), _load_date(run_ts),
        F.col("_source").alias("record_source"))


def vault_hubs(staged: dict[str, DataFrame], run_ts: dt.datetime) -> DataFrame:
    """The five hubs stacked as (hub, hash_key, business_key, load_date, record_source)."""
    parts = []
    for name, (source, key) in HUB_KEYS.items():
        parts.append(staged[source].where(F.col(key).isNotNull()).select(
            F.lit(name).alias("hub"), hash_key(key).alias("hash_key"), F.col(key).alias("business_key"),
            _load_date(run_ts), F.col("_source").alias("record_source")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def business_hash_keys(stg_customers: DataFrame) -> DataFrame:
    return stg_customers.select(hash_key("customer_id").alias("customer_hk"),
                                F.col("customer_id").alias("customer_bk"), "extracted_at")


def lnk_booking(stg_bookings: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Booking link over (booking, customer, flight) plus each member's hash."""
    return stg_bookings.where(F.col("booking_id").isNotNull()).select(
        hash_link("booking_id", "customer_id", "flight_id").alias("lnk_booking_hk"),
        hash_key("booking_id").alias("booking_hk"), hash_key("customer_id").alias("customer_hk"),
        hash_key("flight_id").alias("flight_hk"), _load_date(run_ts), F.col("_source").alias("record_source"))


def lnk_flight_route(stg_flights: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return stg_flights.where(F.col("flight_id").isNotNull() & F.col("route_id").isNotNull()).select(
        hash_link("flight_id", "route_id").alias("lnk_flight_route_hk"), hash_key("flight_id").alias("flight_hk"),
        hash_key("route_id").alias("route_hk"), _load_date(run_ts), F.col("_source").alias("record_source"))


def lnk_flight_review(stg_reviews: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return stg_reviews.where(F.col("review_id").isNotNull() & F.col("flight_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        hash_link("review_id", "flight_id", "customer_id").alias("lnk_flight_review_hk"),
        hash_key("review_id").alias("review_bk"),
        hash_key("flight_id").alias("flight_hk"), hash_key("customer_id").alias("customer_hk"),
        _load_date(run_ts), F.col("_source").alias("record_source"))


def lnk_loyalty_event(stg_loyalty: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return stg_loyalty.where(F.col("activity_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        hash_link("activity_id", "customer_id").alias("lnk_loyalty_event_hk"),
        hash_key("activity_id").alias("activity_bk"),
        hash_key("customer_id").alias("customer_hk"), _load_date(run_ts), F.col("_source").alias("record_source"))


def lnk_flight_incident(stg_tickets: DataFrame, stg_complaints: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Tickets and complaints stacked as incidents; a ticket's flight is the hash of ``UNKNOWN``."""
    tickets = stg_tickets.where(F.col("ticket_id").isNotNull()).select(
        F.col("ticket_id").alias("incident_id"), "customer_id", F.lit(None).cast("string").alias("flight_id"),
        F.lit("ticket").alias("incident_type"), "_source")
    complaints = stg_complaints.where(F.col("complaint_id").isNotNull()).select(
        F.col("complaint_id").alias("incident_id"), "customer_id", "flight_id",
        F.lit("complaint").alias("incident_type"), "_source")
    both = tickets.unionByName(complaints)
    return both.select(
        hash_link("incident_id", "customer_id").alias("lnk_incident_hk"),
        hash_key("incident_id").alias("incident_hk"), hash_key("incident_id").alias("incident_bk"),
        hash_key("customer_id").alias("customer_hk"), hash_key("flight_id").alias("flight_hk"),
        "incident_type", _load_date(run_ts), F.col("_source").alias("record_source"))


def satellite(history: DataFrame, parent: str, parent_key: str, name: str, check_cols: list[str],
              attrs: list[str]) -> DataFrame:
    """Versioned attributes under the parent hash key, from SCD2 history.

    ``hash_diff`` covers the checked columns in order (money with two
    decimals); the version id becomes ``<name>_hk``.
    """
    return history.select(
        hash_key(parent_key).alias(f"{parent}_hk"),
        hash_diff_of(history, check_cols).alias("hash_diff"),
        F.col("version_id").alias(f"{name}_hk"),
        *attrs,
        F.col("valid_from").alias("load_date"), F.col("valid_to").alias("load_end_date"),
        F.when(F.col("valid_to").isNull(), 1).otherwise(0).alias("is_current"),
        F.col("_source").alias("record_source"))


BOOKING_CHECK = ["booking_status", "ticket_price_usd", "ancillary_revenue_usd", "bags_count", "seat_selection_flag"]


def sat_booking_details(history: DataFrame) -> DataFrame:
    return satellite(history, "booking", "booking_id", "sat_booking_details", BOOKING_CHECK, BOOKING_CHECK)


def sat_customer_loyalty(history: DataFrame) -> DataFrame:
    """Loyalty events under their customer; a customer has as many current rows as events."""
    return satellite(history, "customer", "customer_id", "sat_customer_loyalty",
                     ["activity_id", "points_earned", "points_redeemed", "balance_after", "loyalty_tier"],
                     ["activity_id", "activity_date", "event_type", "loyalty_tier", "points_earned", "points_redeemed", "balance_after"])


def sat_route_details(history: DataFrame) -> DataFrame:
    """Route attributes and a label such as ABJ-DKR, which is missing if either airport is."""
    ends = ["origin_airport_code", "destination_airport_code"]
    label = F.concat(F.col(ends[0]), F.lit("-"), F.col(ends[1])).alias("route_label")
    rest = ["route_type", "distance_km", "block_time_min"]
    return satellite(history, "route", "route_id", "sat_route_details", ends + rest, [*ends, label, *rest])


def sat_airport_details(history: DataFrame) -> DataFrame:
    """Airport attributes; coordinates enter the hash diff exactly, not as money."""
    attrs = ["airport_name", "city", "country", "timezone", "latitude", "longitude"]
    exact = history.withColumns({f"{c}_text": exact_text(c) for c in ("latitude", "longitude")})
    return satellite(exact, "airport", "airport_code", "sat_airport_details", [*attrs[:4], "latitude_text", "longitude_text"], attrs)


# Sentiment labels (upper-cased) and their scores; composed Unicode É only.
SENTIMENT_SCORES = {"POSITIF": 1, "NEUTRE": 0, "NÉGATIF": -1, "NEGATIF": -1}


def sentiment_score(label: Column) -> Column:
    u = F.upper(label)
    expr = None
    for text, score in SENTIMENT_SCORES.items():
        expr = F.when(u == text, F.lit(score)) if expr is None else expr.when(u == text, F.lit(score))
    return expr.otherwise(F.lit(None)).cast("int")


def sentiment_signals(stg_reviews: DataFrame, stg_complaints: DataFrame,
                      review_extras: tuple[str, ...] = ()) -> DataFrame:
    """One signal per staged review or complaint with a flight (repeats kept).

    ``review_extras`` are review columns carried along (NULL on complaint signals).
    """
    types = {f.name: f.dataType for f in stg_reviews.schema.fields}
    reviews = stg_reviews.where(F.col("flight_id").isNotNull()).select(
        "flight_id", F.lit("review").alias("signal_type"), sentiment_score(F.col("nlp_sentiment")).alias(
            "sentiment_score"), F.col("rating").cast("int").alias("rating"),
        F.col("complaint_category").alias("category"), F.col("review_date").alias("signal_date"), *review_extras)
    complaints = stg_complaints.where(F.col("flight_id").isNotNull()).select(
        "flight_id", F.lit("complaint").alias("signal_type"), F.lit(-1).cast("int").alias("sentiment_score"),
        F.lit(None).cast("int").alias("rating"), F.col("complaint_type").alias("category"),
        F.col("complaint_date").alias("signal_date"), *[F.lit(None).cast(types[c]).alias(c) for c in review_extras])
    both = reviews.unionByName(complaints)
    return both.select(
        hash_diff(F.col("flight_id"), F.col("signal_date").cast("string"), F.col("signal_type"),
                  F.col("sentiment_score").cast("string")).alias("signal_hk"),
        hash_key("flight_id").alias("flight_hk"), "*")


def flight_sentiment_signals(stg_reviews: DataFrame, stg_complaints: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """A batch of the insert-only sentiment satellite: all signals, of which the store takes those with unseen keys."""
    return sentiment_signals(stg_reviews, stg_complaints).select(
        "signal_hk", "flight_hk", "flight_id", "signal_type", "sentiment_score", "rating", "category",
        "signal_date", _load_date(run_ts), F.lit(1).alias("is_current"))


__all__ = [
    "HUB_KEYS", "hub", "vault_hubs", "business_hash_keys", "lnk_booking", "lnk_flight_route", "lnk_flight_review",
    "lnk_loyalty_event", "lnk_flight_incident", "satellite", "sat_booking_details",
    "sat_customer_loyalty", "sat_route_details", "sat_airport_details", "sentiment_signals",
    "flight_sentiment_signals", "norm",
]
