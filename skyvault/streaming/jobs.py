"""Structured Streaming jobs over the raw extract streams.

* ``booking_revenue``: current booking per id (a later extract replaces an
  earlier one, late rows included) and per-flight seats, revenue, no-shows.
* ``booking_history``: booking SCD2 with each change valid from its
  extraction time; late rows are placed by their time, not their arrival.
* ``flight_sentiment``: append-only sentiment signals from two streams.
* ``loyalty_totals``: running per-customer totals over deduplicated events.
* ``feedback_vectors``: encode arriving feedback documents and upsert them.

Keyed state (current bookings, history) lives in epoch-versioned tables keyed
by booking, flight or customer id; each micro-batch only rewrites the keys it
touched, and a replayed batch rewrites the same version, so restarts never
double count. Documents never change, so each batch adds a folder of its own.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyvault.functions.rules import count_if, money_sum
from skyvault.operators import staging as S
from skyvault.operators.feedback import DEFAULT_MODEL, CORPUS_COLUMNS, corpus_full, embed_documents
from skyvault.operators.marts import is_active, status_u
from skyvault.operators.vault import sentiment_signals
from skyvault.session import DEFAULT_RUN_TS, new_run_dir, ship_package
from skyvault.sources.files import exists
from skyvault.sources.raw import stream_raw
from skyvault.sources.tables import BATCH
from skyvault.streaming.tables import EpochTable


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _replace_keys(old: DataFrame | None, new: DataFrame, key: str, touched: DataFrame | None = None) -> DataFrame:
    """``old`` with the rows of all ``touched`` keys (by default those of ``new``) replaced by the rows of ``new``."""
    if old is None:
        return new
    touched = (new if touched is None else touched).select(F.col(key).alias("touched")).distinct()
    return old.join(touched, F.col(key).eqNullSafe(F.col("touched")), "left_anti").unionByName(new.select(*old.columns))


# ------------------------------------------------------------------ booking revenue
BOOKING_STATE_COLS = ["booking_id", "flight_id", "booking_status", "ticket_price_usd", "ancillary_revenue_usd",
                      "extracted_at"]


def flight_revenue(current: DataFrame) -> DataFrame:
    act = is_active()
    rev = F.col("ticket_price_usd") + F.col("ancillary_revenue_usd")
    return current.groupBy("flight_id").agg(
        count_if(act).alias("seats_sold"), money_sum(F.when(act, rev)).alias("revenue_usd"),
        count_if(status_u() == "NO SHOW").alias("no_shows"), F.max("extracted_at").alias("last_extracted_at"))


def booking_revenue(spark: SparkSession, source_root: str, work_dir: str | None = None,
                    run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, "stream-booking-revenue")
    state = EpochTable(spark, os.path.join(work_dir, "current_bookings"))
    flights = EpochTable(spark, os.path.join(work_dir, "flight_revenue"))

    def process(batch: DataFrame, epoch: int) -> None:
        rows = S.stg_bookings(batch, run_ts).select(*BOOKING_STATE_COLS).distinct()
        w = Window.partitionBy("booking_id").orderBy(F.col("extracted_at").desc())
        old = state.read_before(epoch)
        both = rows if old is None else old.unionByName(rows)
        touched = rows.select("booking_id").distinct()
        cand = both.join(touched, "booking_id", "left_semi")
        latest = cand.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        new_state = _replace_keys(old, latest, "booking_id")
        state.write(epoch, new_state)
        cur = state.read()
        # Flights whose bookings changed: where touched bookings are now, and where they were.
        hit = cur.join(touched, "booking_id", "left_semi").select("flight_id")
        if old is not None:
            hit = hit.union(old.join(touched, "booking_id", "left_semi").select("flight_id"))
        agg = flight_revenue(cur.join(hit.distinct(), "flight_id", "left_semi"))
        # A flight whose last booking moved away is in hit but not in agg, so its row goes.
        flights.write(epoch, _replace_keys(flights.read_before(epoch), agg, "flight_id", hit))

    src = stream_raw(spark, source_root, "bookings")
    _run(src.writeStream.foreachBatch(process), os.path.join(work_dir, "checkpoint"))
    return flights.read()


# ------------------------------------------------------------------ booking history
HISTORY_CHECK = ["booking_status", "ticket_price_usd", "ancillary_revenue_usd", "bags_count", "seat_selection_flag"]


def history_by_event_time(rows: DataFrame, key: str, check_cols: list[str], ts_col: str) -> DataFrame:
    """SCD2 where each distinct row is a load at its own time: a version opens where checked values change."""
    w = Window.partitionBy(key).orderBy(ts_col)
    prev = rows.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in check_cols],
                       F.lag(ts_col).over(w).alias("_p_ts"))
    changed = None
    for c in check_cols:
        d = ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        changed = d if changed is None else changed | d
    opened = prev.where(F.col("_p_ts").isNull() | changed)
    return opened.select(key, *check_cols, F.col(ts_col).alias("valid_from"),
                         F.lead(ts_col).over(w).alias("valid_to"))


def booking_history(spark: SparkSession, source_root: str, work_dir: str | None = None,
                    run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, "stream-booking-history")
    seen = EpochTable(spark, os.path.join(work_dir, "rows"))
    hist = EpochTable(spark, os.path.join(work_dir, "history"))
    cols = ["booking_id", *HISTORY_CHECK, "extracted_at"]

    def process(batch: DataFrame, epoch: int) -> None:
        rows = S.stg_bookings(batch, run_ts).select(*cols).distinct()
        old = seen.read_before(epoch)
        all_rows = rows if old is None else old.unionByName(rows).distinct()
        seen.write(epoch, all_rows)
        touched = rows.select("booking_id").distinct()
        redo = history_by_event_time(seen.read().join(touched, "booking_id", "left_semi"), "booking_id",
                                     HISTORY_CHECK, "extracted_at")
        hist.write(epoch, _replace_keys(hist.read_before(epoch), redo, "booking_id"))

    src = stream_raw(spark, source_root, "bookings")
    _run(src.writeStream.foreachBatch(process), os.path.join(work_dir, "checkpoint"))
    return hist.read()


# ------------------------------------------------------------------ flight sentiment
def flight_sentiment(spark: SparkSession, source_root: str, work_dir: str | None = None,
                     run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Append-only signals; the file sink's commit log makes restarts exactly-once."""
    work_dir = work_dir or new_run_dir(spark, "stream-flight-sentiment")
    reviews = S.stg_reviews(stream_raw(spark, source_root, "reviews"), run_ts)
    complaints = S.stg_complaint_logs(stream_raw(spark, source_root, "complaints"), run_ts)
    signals = sentiment_signals(reviews, complaints).select(
        "signal_hk", "flight_id", "signal_type", "sentiment_score", "rating", "category", "signal_date")
    out = os.path.join(work_dir, "signals")
    _run(signals.writeStream.format("parquet").outputMode("append").option("path", out),
         os.path.join(work_dir, "checkpoint"))
    return spark.read.parquet(out)


# ------------------------------------------------------------------ loyalty totals
def loyalty_totals(spark: SparkSession, source_root: str, work_dir: str | None = None,
                   run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per-customer totals: events deduplicated by id in the state store, then a streaming aggregation."""
    work_dir = work_dir or new_run_dir(spark, "stream-loyalty")
    totals = EpochTable(spark, os.path.join(work_dir, "totals"))
    ev = S.stg_loyalty_activity(stream_raw(spark, source_root, "loyalty_activity"), run_ts).dropDuplicates(
        ["activity_id"])
    et = F.lower(F.col("event_type"))
    agg = ev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("points_earned").cast("bigint").alias("points_earned"),
        F.sum("points_redeemed").cast("bigint").alias("points_redeemed"), F.max("balance_after").alias("max_balance"),
        count_if(et.contains("upgrade")).alias("upgrades"), count_if(et.contains("downgrade")).alias("downgrades"),
        count_if(et.contains("expir")).alias("expiries"), F.max("activity_date").alias("last_activity_date"))

    def process(batch: DataFrame, epoch: int) -> None:
        totals.write(epoch, _replace_keys(totals.read_before(epoch), batch, "customer_id"))

    _run(agg.writeStream.outputMode("update").foreachBatch(process), os.path.join(work_dir, "checkpoint"))
    return totals.read()


# ------------------------------------------------------------------ feedback vectors
def feedback_vectors(spark: SparkSession, source_root: str, work_dir: str | None = None,
                     run_ts: dt.datetime = DEFAULT_RUN_TS, model: str = DEFAULT_MODEL) -> DataFrame:
    """Encode arriving feedback documents and upsert them by doc_id; known documents are not re-encoded."""
    ship_package(spark)
    work_dir = work_dir or new_run_dir(spark, "stream-vectors")
    store = os.path.join(work_dir, "documents")
    empty_c = S.stg_complaint_logs(spark.createDataFrame([], stream_raw(spark, source_root, "complaints").schema), run_ts)
    empty_r = S.stg_reviews(spark.createDataFrame([], stream_raw(spark, source_root, "reviews").schema), run_ts)
    empty_t = S.stg_support_tickets(spark.createDataFrame([], stream_raw(spark, source_root, "support_tickets").schema),
                                    run_ts)

    def sink(kind: str):
        def process(batch: DataFrame, epoch: int) -> None:
            staged = {"complaints": S.stg_complaint_logs, "reviews": S.stg_reviews,
                      "support_tickets": S.stg_support_tickets}[kind](batch, run_ts)
            c = corpus_full(staged if kind == "complaints" else empty_c, staged if kind == "reviews" else empty_r,
                            staged if kind == "support_tickets" else empty_t)
            name = f"{kind}-{epoch:09d}"
            if exists(spark, store):
                known = spark.read.schema(f"doc_id string, {BATCH} string").parquet(store).where(F.col(BATCH) != name)
                c = c.join(known.select("doc_id"), "doc_id", "left_anti")
            docs = embed_documents(c.dropDuplicates(["doc_id"]), run_ts, model=model)
            # A replayed batch replaces its own folder; vectors of other batches aren't read or written again.
            docs.write.mode("overwrite").parquet(os.path.join(store, f"{BATCH}={name}"))
        return process

    for kind in ("complaints", "reviews", "support_tickets"):
        src = stream_raw(spark, source_root, kind)
        _run(src.writeStream.foreachBatch(sink(kind)), os.path.join(work_dir, f"checkpoint-{kind}"))
    return spark.read.parquet(store).drop(BATCH)


__all__ = ["booking_revenue", "booking_history", "flight_sentiment", "loyalty_totals", "feedback_vectors",
           "CORPUS_COLUMNS"]
