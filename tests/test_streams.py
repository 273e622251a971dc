"""Booking revenue kept current by a stream. All bookings are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from skyvault.sources.raw import RAW_SCHEMAS
from skyvault.streaming.jobs import booking_revenue, feedback_vectors

DAY1, DAY2, DAY3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))


def _deliver(spark, root, rows):
    """Append an extract of (booking_id, flight_id, price, status, extracted_at)."""
    names = RAW_SCHEMAS["bookings"].fieldNames()
    full = [tuple({"booking_id": b, "flight_id": f, "ticket_price_usd": p, "ancillary_revenue_usd": "1", "booking_status": s,
                   "extracted_at": t}.get(n) for n in names) for b, f, p, s, t in rows]
    spark.createDataFrame(full, RAW_SCHEMAS["bookings"]).coalesce(1).write.mode("append").parquet(os.path.join(root, "bookings"))


def test_flights_follow_their_bookings_over_restarts(spark, tmp_path):
    root, work = str(tmp_path / "raw"), str(tmp_path / "work")

    def revenue():
        return {r["flight_id"]: (r["seats_sold"], r["revenue_usd"], r["no_shows"]) for r in booking_revenue(spark, root, work).collect()}

    _deliver(spark, root, [("B1", "F1", "100", "Confirmed", DAY2), ("B2", "F2", "50", "flown", DAY2), ("B2", "F2", "50", "flown", DAY2)])
    assert revenue() == {"F1": (1, 101.0, 0), "F2": (1, 51.0, 0)}
    assert revenue() == {"F1": (1, 101.0, 0), "F2": (1, 51.0, 0)}     # nothing new
    # F1's only booking moves to F2; an older extract of B2 arrives late and changes nothing.
    _deliver(spark, root, [("B1", "F2", "100", "Confirmed", DAY3), ("B2", "F9", "7", "No Show", DAY1)])
    assert revenue() == {"F2": (2, 152.0, 0)}


def test_vectors_of_earlier_batches_are_left_alone(spark, tmp_path):
    root, work = str(tmp_path / "raw"), tmp_path / "work"

    def deliver(source, *rows):
        schema = RAW_SCHEMAS[source]
        full = [tuple(r.get(n) for n in schema.fieldNames()) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(os.path.join(root, source))

    def stored():
        return sorted(r["doc_id"] for r in feedback_vectors(spark, root, str(work)).collect())

    def files():
        return {p: p.stat().st_mtime_ns for p in work.rglob("part-*.parquet")}

    # Made-up feedback.
    deliver("complaints", {"complaint_id": "C1", "complaint_text": "lost bag"})
    deliver("reviews", {"review_id": "R1", "review_text": "fine"})
    deliver("support_tickets", {"ticket_id": "T1", "ticket_text": "refund"})
    assert stored() == ["CMP-C1", "REV-R1", "TKT-T1"]
    before = files()
    deliver("reviews", {"review_id": "R1", "review_text": "fine"}, {"review_id": "R2", "review_text": "late"})
    assert stored() == ["CMP-C1", "REV-R1", "REV-R2", "TKT-T1"]
    after = files()
    assert before.items() <= after.items()
    assert sum(spark.read.parquet(str(p)).count() for p in after) == 4
