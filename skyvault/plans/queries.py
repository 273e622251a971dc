"""Named queries: each takes ``(spark, source_root)`` and returns a DataFrame.

``source_root`` is a folder holding the raw extracts (one Parquet file or
folder per source). Each query builds only the layers it needs, lazily, so
Catalyst prunes columns and pushes filters down to the extract scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from skyvault.operators import staging as S
from skyvault.operators import wide as W
from skyvault.plans import business_vault as BV
from skyvault.plans.warehouse import Warehouse
from skyvault.session import new_run_dir
from skyvault.sources.sinks import materialize_table
from skyvault.sources.tables import append_batch


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# ------------------------------------------------------------------ staging
def clean_amount_text(spark: SparkSession, root: str) -> DataFrame:
    return S.clean_amount_text(_wh(spark, root).raw("bookings"))


def _stg(source: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return _wh(spark, root).stg(source)
    run.__name__ = S.STAGED_NAMES[source]
    run.__doc__ = f"Staged {source}: typed, cleaned, keyless rows dropped, audit columns added."
    return run


stg_airports = _stg("airports")
stg_routes = _stg("routes")
stg_flights = _stg("flights")
stg_bookings = _stg("bookings")
stg_customers = _stg("customers")
stg_flight_costs = _stg("flight_costs")
stg_loyalty_activity = _stg("loyalty_activity")
stg_reviews = _stg("reviews")
stg_support_tickets = _stg("support_tickets")
stg_complaint_logs = _stg("complaints")


# ------------------------------------------------------------------ marts
def dim_airports(spark, root):
    return _wh(spark, root).dim_airports()


def dim_aircraft(spark, root):
    return _wh(spark, root).dim_aircraft()


def dim_routes(spark, root):
    return _wh(spark, root).dim_routes()


def dim_customers(spark, root):
    return _wh(spark, root).dim_customers()


def fact_flights(spark, root):
    return _wh(spark, root).fact_flights()


def fact_bookings(spark, root):
    return _wh(spark, root).fact_bookings()


def fact_flight_costs(spark, root):
    return _wh(spark, root).fact_flight_costs()


def fact_loyalty_activity(spark, root):
    return _wh(spark, root).fact_loyalty_activity()


# ------------------------------------------------------------------ KPIs and labels
def kpis_operations(spark, root):
    return _wh(spark, root).kpis_operations()


def kpis_revenue(spark, root):
    return _wh(spark, root).kpis_revenue()


def kpis_customer(spark, root):
    return _wh(spark, root).kpis_customer()


def kpis_route(spark, root):
    return _wh(spark, root).kpis_route()


def route_labels(spark, root):
    return _wh(spark, root).route_labels()


def flight_labels(spark, root):
    return _wh(spark, root).flight_labels()


def churn_risk_score(spark, root):
    return _wh(spark, root).churn_risk_score()


def customer_labels(spark, root):
    return _wh(spark, root).customer_labels()


def purchase_profile(spark, root):
    return _wh(spark, root).purchase_profile()


def upsell_opportunities(spark, root):
    return _wh(spark, root).upsell_opportunities()


# ------------------------------------------------------------------ wide tables
def most_frequent_value(spark, root):
    """Most used (trimmed) booking channel per customer over current bookings."""
    from skyvault.operators.wide import most_frequent
    b = _wh(spark, root).current_bookings().where(F.col("customer_id").isNotNull())
    return most_frequent(b, "customer_id", "booking_channel", "top_channel", "channel_count")


def flight_full(spark, root):
    return _wh(spark, root).flight_full()


def customer_360(spark, root):
    """The bookings are joined and stored once for all counts and sums. Mean sentiments keep the order of the joined rows."""
    folder = new_run_dir(spark, "customer-360")

    def keep(layer: str, name: str, df: DataFrame) -> DataFrame:
        return materialize_table(W.customer_bookings(df), folder, layer, name) if name == "fact_bookings" else df

    wh = Warehouse(spark, root, keep=keep)
    return W.customer_360(wh.kpis_customer_full(), wh.fact_bookings_full(), wh.flight_base(), wh.recency_anchor,
                          flown_from=_wh(spark, root).fact_bookings_full()).select(*W.CUSTOMER_360_COLUMNS)


def route_summary(spark, root):
    return _wh(spark, root).route_summary()


# ------------------------------------------------------------------ keys, vault and history
def business_hash_keys(spark, root):
    from skyvault.operators.vault import business_hash_keys as bhk
    return bhk(_wh(spark, root).stg("customers"))


def link_hash_keys(spark, root):
    from skyvault.operators.vault import lnk_booking
    wh = _wh(spark, root)
    return lnk_booking(wh.stg("bookings"), wh.run_ts)


def attribute_hash_diff(spark, root):
    from skyvault.functions.keys import hash_diff_of
    from skyvault.plans.warehouse import SNAPSHOT_SPECS
    c = _wh(spark, root).stg("flight_costs")
    return c.select("flight_id", hash_diff_of(c, SNAPSHOT_SPECS["flight_costs"][1]).alias("hash_diff"))


def vault_hubs(spark, root):
    from skyvault.operators.vault import vault_hubs as hubs
    wh = _wh(spark, root)
    return hubs({k: wh.stg(k) for k in ("airports", "routes", "flights", "bookings", "customers")}, wh.run_ts)


def flight_incident_link(spark, root):
    from skyvault.operators.vault import lnk_flight_incident
    wh = _wh(spark, root)
    return lnk_flight_incident(wh.stg("support_tickets"), wh.stg("complaints"), wh.run_ts)


def lnk_flight_route(spark, root):
    from skyvault.operators import vault as V
    wh = _wh(spark, root)
    return V.lnk_flight_route(wh.stg("flights"), wh.run_ts)


def lnk_flight_review(spark, root):
    from skyvault.operators import vault as V
    wh = _wh(spark, root)
    return V.lnk_flight_review(wh.stg("reviews"), wh.run_ts)


def lnk_loyalty_event(spark, root):
    from skyvault.operators import vault as V
    wh = _wh(spark, root)
    return V.lnk_loyalty_event(wh.stg("loyalty_activity"), wh.run_ts)


def flight_sentiment_signals(spark, root):
    """The sentiment satellite after its first batch; a batch adds signals with unseen keys and leaves older files alone."""
    wh = _wh(spark, root)
    path = os.path.join(new_run_dir(spark, "satellites"), "flight_sentiment_signals")
    return append_batch(path, wh.sentiment_signals(), "signal_hk", wh.run_ts.isoformat())


def _history_query(source: str, name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from skyvault.plans.jobs import stored_history
        return stored_history(_wh(spark, root), source, new_run_dir(spark, name))
    run.__name__ = name
    run.__doc__ = f"Stored SCD2 history of {source} after its default loads."
    return run


scd2_customers = _history_query("customers", "scd2_customers")
scd2_bookings = _history_query("bookings", "scd2_bookings")
scd2_flight_operations = _history_query("flights", "scd2_flight_operations")


scd2_loyalty_activity = _history_query("loyalty_extracts", "scd2_loyalty_activity")


def sat_customer_profile(spark, root):
    return _wh(spark, root).satellite("sat_customer_profile")


def sat_flight_operations(spark, root):
    return _wh(spark, root).satellite("sat_flight_operations")


def sat_flight_costs(spark, root):
    return _wh(spark, root).satellite("sat_flight_costs")


def sat_booking_details(spark, root):
    from skyvault.operators.vault import sat_booking_details as sat
    return sat(_wh(spark, root).history("bookings"))


def sat_customer_loyalty(spark, root):
    from skyvault.operators.vault import sat_customer_loyalty as sat
    return sat(_wh(spark, root).history("loyalty_activity"))


def sat_route_details(spark, root):
    from skyvault.operators.vault import sat_route_details as sat
    return sat(_wh(spark, root).history("routes"))


def sat_airport_details(spark, root):
    from skyvault.operators.vault import sat_airport_details as sat
    return sat(_wh(spark, root).history("airports"))


def as_of_version_lookup(spark, root):
    from skyvault.operators.history import as_of_lookup
    from skyvault.plans.warehouse import default_loads
    wh = _wh(spark, root)
    instants = spark.createDataFrame([(t,) for t in default_loads("bookings", wh.run_ts)], "as_of timestamp_ntz")
    return as_of_lookup(wh.history("bookings"), "booking_id", instants)


def snapshot_extracts(spark, root):
    """Historise the seven snapshot sources (persisted, resumable) and report versions per source."""
    from skyvault.plans.jobs import snapshot_extracts as job
    return job(spark, root)


def pit_route(spark, root):
    return BV.pit_route(_wh(spark, root))


def pit_customer(spark, root):
    return BV.pit_customer(_wh(spark, root))


def pit_flight(spark, root):
    return BV.pit_flight(_wh(spark, root))


def bridge_flight_booking(spark, root):
    return BV.bridge_flight_booking(_wh(spark, root))


def bridge_customer_flight(spark, root):
    return BV.bridge_customer_flight(_wh(spark, root))


def bridge_flight_customer(spark, root):
    from skyvault.operators.bridges import bridge_flight_customer as b
    wh = _wh(spark, root)
    return b(wh.current_bookings(), wh.current_flights(), wh.stg("customers"), wh.stg("routes"))


def bridge_route_performance(spark, root):
    from skyvault.operators.bridges import bridge_route_performance as b
    wh = _wh(spark, root)
    return b(wh.current_flights(), wh.stg("routes"), wh.stg("airports"))


# ------------------------------------------------------------------ data-quality checks
def _staged_tables(wh: Warehouse) -> dict[str, DataFrame]:
    from skyvault.sources.raw import SOURCE_TABLES
    return {S.STAGED_NAMES[s]: wh.stg(s) for s in SOURCE_TABLES}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark, root):
    from skyvault.operators.quality import STAGED_KEYS, check_unique as cu
    t = _staged_tables(_wh(spark, root))
    return _union([cu(t[name], key).select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                                           "value", "n_rows") for name, key in STAGED_KEYS.items()])


def check_not_null(spark, root):
    from skyvault.operators.quality import STAGED_KEYS
    wh = _wh(spark, root)
    t = _staged_tables(wh)
    checks = [("stg_bookings", "ticket_price_usd", None), ("stg_flight_costs", "total_cost_usd", None)]
    checks += [(name, key, None) for name, key in STAGED_KEYS.items()]
    parts = []
    for name, col, filt in checks:
        parts.append(t[name].agg(F.sum(F.when(F.col(col).isNull(), 1).otherwise(0)).alias("failures")).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), F.lit(filt).cast("string").alias("filter"),
            F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")))
    ff = wh.fact_flights()
    parts.append(ff.agg(F.sum(F.when((F.col("is_cancelled") == 0) & F.col("load_factor").isNull(), 1).otherwise(0))
                        .alias("failures")).select(
        F.lit("fact_flights").alias("table_name"), F.lit("load_factor").alias("column_name"),
        F.lit("is_cancelled = 0").alias("filter"), F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")))
    return _union(parts)


def check_accepted_values(spark, root):
    from skyvault.operators import quality as Qy
    t = _staged_tables(_wh(spark, root))
    specs = [("stg_flights", "flight_status", Qy.FLIGHT_STATUSES), ("stg_bookings", "booking_status", Qy.BOOKING_STATUSES),
             ("stg_customers", "loyalty_tier", Qy.LOYALTY_TIERS)]
    return _union([Qy.check_accepted_values(t[n], c, v).select(F.lit(n).alias("table_name"), F.lit(c).alias("column_name"),
                                                              "value", "n_rows") for n, c, v in specs])


def check_relationships(spark, root):
    from skyvault.operators.quality import check_relationships as cr
    t = _staged_tables(_wh(spark, root))
    specs = [("stg_flights", "route_id", "stg_routes", "route_id"),
             ("stg_bookings", "customer_id", "stg_customers", "customer_id"),
             ("stg_bookings", "flight_id", "stg_flights", "flight_id"),
             ("stg_routes", "origin_airport_code", "stg_airports", "airport_code"),
             ("stg_routes", "destination_airport_code", "stg_airports", "airport_code")]
    return _union([cr(t[c], cc, t[p], pf).select(F.lit(c).alias("child"), F.lit(cc).alias("child_column"),
                                                 F.lit(p).alias("parent"), "value", "n_rows")
                   for c, cc, p, pf in specs])


def check_expression(spark, root):
    from skyvault.operators.quality import check_expression as ce
    fl = _wh(spark, root).stg("flights")
    return _union([ce(fl, pred).select("flight_id", "extracted_at", F.lit(pred).alias("predicate"))
                   for pred in ("delay_min >= 0", "actual_arrival >= actual_departure")])


def run_quality_report(spark, root):
    from skyvault.plans.jobs import quality_for_layer
    return quality_for_layer(_wh(spark, root), "staging")


def run_vault_quality_report(spark, root):
    """Failures of each declared check on the vault, its point-in-time tables and bridges."""
    from skyvault.plans.jobs import quality_for_layer
    return quality_for_layer(_wh(spark, root), "vault")


# ------------------------------------------------------------------ build jobs
def build_warehouse(spark, root):
    from skyvault.plans.jobs import build_warehouse as job
    return job(spark, root).select("layer", "table_name", "row_count")


def stage_sources(spark, root):
    from skyvault.plans.jobs import stage_sources as job
    return job(spark, root)


def build_star_schema(spark, root):
    from skyvault.plans.jobs import build_star_schema as job
    return job(spark, root)


def publish_semantic_layer(spark, root):
    from skyvault.plans.jobs import publish_semantic_layer as job
    return job(spark, root)


def build_raw_vault(spark, root):
    """Row counts of the vault tables (hubs, links, satellites) built from staging and snapshots."""
    from skyvault.plans.jobs import LAYER_TABLES
    wh = _wh(spark, root)
    return _union([b(wh).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
                   for n, b in LAYER_TABLES["vault"].items()])


def build_business_vault(spark, root):
    """Row counts of the point-in-time tables and the four bridges."""
    parts = []
    for name, fn in (("pit_route", pit_route), ("pit_customer", pit_customer), ("pit_flight", pit_flight),
                     ("bridge_flight_booking", bridge_flight_booking),
                     ("bridge_customer_flight", bridge_customer_flight),
                     ("bridge_flight_customer", bridge_flight_customer),
                     ("bridge_route_performance", bridge_route_performance)):
        parts.append(fn(spark, root).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    return _union(parts)


# ------------------------------------------------------------------ feedback documents and vectors
def _corpus(wh: Warehouse) -> DataFrame:
    from skyvault.operators.feedback import corpus_full
    return corpus_full(wh.stg("complaints"), wh.stg("reviews"), wh.stg("support_tickets"))


def feedback_corpus(spark, root):
    from skyvault.operators.feedback import CORPUS_COLUMNS
    return _corpus(_wh(spark, root)).select(*CORPUS_COLUMNS)


def embed_text(spark, root):
    return _corpus(_wh(spark, root)).select("doc_id", "embed_text")


def _store(spark, root) -> DataFrame:
    from skyvault.operators.feedback import embed_documents
    wh = _wh(spark, root)
    return embed_documents(_corpus(wh), wh.run_ts)


def refresh_feedback_vectors(spark, root):
    from skyvault.plans.vectors import refresh_vectors
    wh = _wh(spark, root)
    return refresh_vectors(spark, _corpus(wh), run_ts=wh.run_ts)


def embedding_store_stats(spark, root):
    from skyvault.operators.feedback import store_stats
    return store_stats(refresh_feedback_vectors(spark, root))


def search_feedback(spark, root):
    from skyvault.operators.feedback import DEFAULT_QUERIES, search
    store = _store(spark, root)
    if store.isEmpty():
        raise ValueError("the vector store is empty")
    return search(store, DEFAULT_QUERIES)


def similar_feedback(spark, root):
    from skyvault.operators.feedback import default_probe, similar_documents
    store = _store(spark, root)
    return similar_documents(store, default_probe(store))


def approx_feedback_search(spark, root):
    from skyvault.operators.feedback import DEFAULT_QUERIES, approximate_search
    return approximate_search(_store(spark, root), DEFAULT_QUERIES)


def _semantic_store(spark, root) -> tuple[DataFrame, DataFrame]:
    """The feedback documents with sentence vectors, and the word vectors corrected for them."""
    from skyvault.operators.sentence_vectors import fit_sentence_model, with_sentence_vectors
    wh = _wh(spark, root)
    corpus = _corpus(wh)
    model = fit_sentence_model(wh.raw("word_vectors"), corpus, "embed_text")
    model = materialize_table(model, new_run_dir(spark, "sentence-model"), "models", "word_vectors")
    return with_sentence_vectors(corpus, "doc_id", "embed_text", model), model


def feedback_text_encoder(spark, root):
    """Feedback documents with vectors by meaning: French and English texts about one matter lie close together."""
    from skyvault.operators.sentence_vectors import MODEL_NAME
    docs, _ = _semantic_store(spark, root)
    return docs.select("doc_id", "doc_type", "embed_text", "vector", F.lit(MODEL_NAME).alias("model"))


def semantic_feedback_search(spark, root):
    """Nearest feedback documents of each default query by meaning, through an index of all documents."""
    from skyvault.operators.feedback import DEFAULT_QUERIES
    from skyvault.operators.sentence_vectors import load_encoder
    from skyvault.operators.vector_index import VectorIndex, bits_for
    docs, model = _semantic_store(spark, root)
    encoder = load_encoder(model)
    index = VectorIndex(new_run_dir(spark, "vector-index"), encoder.vectors.shape[1], bits_for(docs.count()), text_col="embed_text")
    index.append(docs)
    return index.search(spark, DEFAULT_QUERIES, encoder)


# ------------------------------------------------------------------ measures, sketches, export, classifier
def measures_by_route_month(spark, root):
    from skyvault.operators.measures import measures
    wh = _wh(spark, root)
    ff = wh.fact_flights().withColumn("month", F.trunc("flight_date", "month"))
    return measures(ff, wh.fact_flight_costs(), wh.fact_bookings(), ["route_id", "month"])


def customers_at_risk_count(spark, root):
    from skyvault.operators.measures import measure_customers_at_risk
    wh = _wh(spark, root)
    labels = wh.customer_labels().join(wh.dim_customers().select("customer_id", "loyalty_tier"), "customer_id", "left")
    return measure_customers_at_risk(labels, ["loyalty_tier"])


def _current_bookings_on_flights(wh: Warehouse) -> DataFrame:
    fl = wh.current_flights().select("flight_id", "route_id")
    return wh.current_bookings().join(fl, "flight_id", "inner")


def review_sentiment_classifier(spark, root):
    from skyvault.operators.classifier import held_out_split, labelled_reviews, train_and_predict
    train, test = held_out_split(labelled_reviews(_wh(spark, root).stg("reviews")))
    return train_and_predict(train, test.dropDuplicates(["review_id"]))


def predict_flight_yield(spark, root):
    """Yield of the flights since the cutoff, predicted from earlier flights and from what is planned."""
    from skyvault.operators.yield_model import planned_flights, predict_yield
    wh = _wh(spark, root)
    return predict_yield(planned_flights(wh.flight_base(), wh.stg("routes")))


# ------------------------------------------------------------------ streams
def stream_booking_revenue(spark, root):
    from skyvault.streaming.jobs import booking_revenue
    return booking_revenue(spark, root).select("flight_id", "seats_sold", "revenue_usd", "no_shows",
                                               "last_extracted_at")


def stream_booking_history(spark, root):
    from skyvault.streaming.jobs import booking_history
    return booking_history(spark, root)


def stream_flight_sentiment(spark, root):
    from skyvault.streaming.jobs import flight_sentiment
    return flight_sentiment(spark, root)


def stream_loyalty_totals(spark, root):
    from skyvault.streaming.jobs import loyalty_totals
    return loyalty_totals(spark, root)


def stream_feedback_vectors(spark, root):
    from skyvault.streaming.jobs import feedback_vectors
    return feedback_vectors(spark, root).select("doc_id", "doc_type", "embed_text", "vector")
