"""Batch jobs: stage, snapshot, build every layer, publish, check.

Jobs write under a run folder (in the cluster's shared ``spark.checkpoint.dir``
unless given). Each finished layer leaves a marker, so a stopped build
restarts from the first unfinished layer, and a rerun with the same run_ts
changes nothing. Row counts come from the written Parquet files;
only per-table numbers reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvault.operators import quality as Qy
from skyvault.operators import staging as S
from skyvault.operators import vault as V
from skyvault.operators.labels import label_spread
from skyvault.plans.business_vault import vault_tables
from skyvault.plans.histories import HistoryStore
from skyvault.plans.warehouse import HISTORY_SPECS, SNAPSHOT_SPECS, Warehouse, default_loads
from skyvault.session import DEFAULT_RUN_TS, new_run_dir, short_lived_shuffles, small_scans
from skyvault.sources.files import exists, read_text, write_text
from skyvault.sources.raw import SOURCE_TABLES, read_seed
from skyvault.sources.sinks import materialize_table
from skyvault.sources.tables import COMPRESSION, append_batch

LAYERS = ("staging", "history", "vault", "marts", "kpis", "labels", "wide")

# Tables each layer publishes: name -> builder on a Warehouse.
LAYER_TABLES: dict[str, dict[str, callable]] = {
    "staging": {S.STAGED_NAMES[s]: (lambda w, s=s: w.stg(s)) for s in SOURCE_TABLES},
    "history": {
        "scd2_customers": lambda w: w.history("customers"), "scd2_bookings": lambda w: w.history("bookings"),
        "scd2_flight_operations": lambda w: w.history("flights"), "snap_airports": lambda w: w.history("airports"),
        "snap_routes": lambda w: w.history("routes"), "snap_flight_costs": lambda w: w.history("flight_costs"),
        "snap_loyalty_activity": lambda w: w.history("loyalty_activity"),
    },
    "vault": {
        "vault_hubs": lambda w: _vault(w, "vault_hubs"), "link_hash_keys": lambda w: _vault(w, "link_hash_keys"),
        "flight_incident_link": lambda w: _vault(w, "flight_incident_link"),
        "lnk_flight_route": lambda w: V.lnk_flight_route(w.stg("flights"), w.run_ts),
        "lnk_flight_review": lambda w: V.lnk_flight_review(w.stg("reviews"), w.run_ts),
        "lnk_loyalty_event": lambda w: V.lnk_loyalty_event(w.stg("loyalty_activity"), w.run_ts),
        "flight_sentiment_signals": lambda w: w.sentiment_signals(),
        "sat_booking_details": lambda w: _vault(w, "sat_booking_details"),
        "sat_airport_details": lambda w: V.sat_airport_details(w.history("airports")),
        "sat_route_details": lambda w: V.sat_route_details(w.history("routes")),
        "sat_flight_operations": lambda w: w.satellite("sat_flight_operations"),
        "sat_flight_costs": lambda w: w.satellite("sat_flight_costs"),
        "sat_customer_profile": lambda w: w.satellite("sat_customer_profile"),
        "sat_customer_loyalty": lambda w: V.sat_customer_loyalty(w.history("loyalty_activity")),
    },
    "marts": {
        "dim_dates": lambda w: w.dim_dates(), "dim_airports": lambda w: w.dim_airports(),
        "dim_aircraft": lambda w: w.dim_aircraft(), "dim_routes": lambda w: w.dim_routes(),
        "dim_customers": lambda w: w.dim_customers(), "fact_flights": lambda w: w.fact_flights(),
        "fact_bookings": lambda w: w.fact_bookings(), "fact_flight_costs": lambda w: w.fact_flight_costs(),
        "fact_loyalty_activity": lambda w: w.fact_loyalty_activity(),
    },
    "kpis": {
        "kpis_operations": lambda w: w.kpis_operations(), "kpis_revenue": lambda w: w.kpis_revenue(),
        "kpis_customer": lambda w: w.kpis_customer(), "kpis_route": lambda w: w.kpis_route(),
    },
    "labels": {
        "route_labels": lambda w: w.route_labels(), "flight_labels": lambda w: w.flight_labels(),
        "customer_labels": lambda w: w.customer_labels(), "churn_risk_score": lambda w: w.churn_risk_score(),
        "purchase_profile": lambda w: w.purchase_profile(), "upsell_opportunities": lambda w: w.upsell_opportunities(),
    },
    "wide": {
        "flight_full": lambda w: w.flight_full(), "customer_360": lambda w: w.customer_360(),
        "route_summary": lambda w: w.route_summary(),
    },
}

# Layers exposed as views rather than stored.
VIEW_LAYERS = {"kpis"}


def _vault(w: Warehouse, name: str) -> DataFrame:
    if name == "vault_hubs":
        return V.vault_hubs({k: w.stg(k) for k in ("airports", "routes", "flights", "bookings", "customers")}, w.run_ts)
    if name == "link_hash_keys":
        return V.lnk_booking(w.stg("bookings"), w.run_ts)
    if name == "flight_incident_link":
        return V.lnk_flight_incident(w.stg("support_tickets"), w.stg("complaints"), w.run_ts)
    if name == "sat_booking_details":
        return V.sat_booking_details(w.history("bookings"))
    raise KeyError(name)


# Tables that only grow: a build adds rows with unseen keys and leaves the others' files alone.
APPENDED = {"flight_sentiment_signals": "signal_hk"}

# Layers whose tables don't depend on each other; their jobs run side by side.
INDEPENDENT = {"staging", "history", "vault"}


class PersistingKeep:
    """A ``keep`` hook that writes the tables of one layer and reads those of other layers back."""

    def __init__(self, spark: SparkSession, out_root: str, layer: str | None, run_ts: dt.datetime):
        self.spark, self.out_root, self.layer, self.run_ts = spark, out_root, layer, run_ts
        self.written: dict[str, DataFrame] = {}

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(self.out_root, layer, name)
        if name in APPENDED:
            self.written[name] = append_batch(path, df, APPENDED[name], self.run_ts.isoformat())
        else:
            df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
            self.written[name] = self.spark.read.parquet(path)
        return self.written[name]

    def __call__(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        if layer in VIEW_LAYERS:
            return df
        if layer == self.layer:
            return self.write(layer, name, df)
        path = os.path.join(self.out_root, layer, name)
        return self.spark.read.parquet(path) if exists(self.spark, os.path.join(path, "_SUCCESS")) else df


def _finished(spark: SparkSession, marker: str, run_ts: dt.datetime) -> dict | None:
    """What the marker says about a part of a build that was finished for ``run_ts``."""
    found = json.loads(read_text(spark, marker)) if exists(spark, marker) else {}
    return found if found.get("run_ts") == run_ts.isoformat() else None


def build_warehouse(spark: SparkSession, source_root: str, out_root: str | None = None,
                    run_ts: dt.datetime = DEFAULT_RUN_TS, layers: list[str] | None = None,
                    run_checks: bool = True, on_table: Callable[[str, str], None] | None = None) -> DataFrame:
    """Refresh all layers (or the chosen ones): layer, table_name, row_count and built_in_run of each published table.

    Layers that a run has finished in ``out_root`` for the same ``run_ts`` are left alone; a half-written layer is written anew. The
    number of the run that wrote a table is reported with it. KPI tables are exposed as temp views. All checks declared for the
    chosen layers run after the build, over the stored tables; their results go to ``<out_root>/quality``. ``on_table`` is called
    with layer and name after each table, for instance to log progress.
    """
    out_root = out_root or new_run_dir(spark, "warehouse")
    chosen = list(layers or LAYERS)
    done = {layer: _finished(spark, os.path.join(out_root, f"_done_{layer}"), run_ts) for layer in chosen}
    runs = os.path.join(out_root, "_runs")
    run = int(read_text(spark, runs)) if exists(spark, runs) else 0
    if not all(done.values()):
        run += 1
        write_text(spark, runs, str(run))
    with short_lived_shuffles(spark):
        rows = _build_layers(spark, source_root, out_root, run_ts, chosen, done, run, on_table)
        if run_checks:
            _check_layers(spark, source_root, out_root, run_ts, chosen)
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, built_in_run int")


def _build_layers(spark: SparkSession, source_root: str, out_root: str, run_ts: dt.datetime, layers: list[str],
                  done: dict[str, dict | None], run: int, on_table: Callable[[str, str], None] | None) -> list[tuple[str, str, int, int]]:
    """Write those of ``layers`` that aren't ``done`` and return the report's rows."""
    rows = []
    for layer in layers:
        keep = PersistingKeep(spark, out_root, None if done[layer] else layer, run_ts)
        wh = Warehouse(spark, source_root, run_ts=run_ts, keep=keep)

        def publish(name: str, layer: str = layer, keep: PersistingKeep = keep, wh: Warehouse = wh) -> tuple[str, int]:
            df = LAYER_TABLES[layer][name](wh)
            if layer in VIEW_LAYERS:
                df.createOrReplaceTempView(name)
            elif name not in keep.written:
                keep.write(layer, name, df)
            n_rows = keep.written.get(name, df).count()
            if on_table:
                on_table(layer, name)
            return name, n_rows

        if done[layer] is None:
            with ThreadPoolExecutor(4 if layer in INDEPENDENT else 1) as jobs:
                counts = dict(jobs.map(inheritable_thread_target(spark)(publish), LAYER_TABLES[layer]))
            done[layer] = {"run_ts": run_ts.isoformat(), "run": run, "counts": counts}
            write_text(spark, os.path.join(out_root, f"_done_{layer}"), json.dumps(done[layer]))
        elif layer in VIEW_LAYERS:
            for name, build in LAYER_TABLES[layer].items():
                build(wh).createOrReplaceTempView(name)
        rows += [(layer, n, int(c), done[layer]["run"]) for n, c in done[layer]["counts"].items()]
    return rows


def _check_layers(spark: SparkSession, source_root: str, out_root: str, run_ts: dt.datetime, layers: list[str]) -> None:
    """Run the checks declared for ``layers`` over the stored tables, unless they have run for this ``run_ts``."""
    wh = Warehouse(spark, source_root, run_ts=run_ts, keep=PersistingKeep(spark, out_root, None, run_ts))
    for group, needs in (("staging", {"staging"}), ("vault", {"staging", "history", "vault"}), ("marts", {"marts"}),
                         ("labels", {"kpis", "labels", "wide"})):
        marker = os.path.join(out_root, f"_checked_{group}")
        if needs <= set(layers) and _finished(spark, marker, run_ts) is None:
            quality_for_layer(wh, group).write.mode("overwrite").parquet(os.path.join(out_root, "quality", group))
            write_text(spark, marker, json.dumps({"run_ts": run_ts.isoformat()}))


def load_source_files(spark: SparkSession, files_root: str, out_root: str | None = None) -> DataFrame:
    """Write each source of ``<files_root>/<name>`` (text files) as a table, and profile every loaded column."""
    out_root = out_root or new_run_dir(spark, "sources")
    # A profile holds the different values of all that a task reads, many times their size in the files.
    with small_scans(spark):
        loaded = {name: materialize_table(read_seed(spark, os.path.join(files_root, name), name), out_root, "sources", name) for name in SOURCE_TABLES}
        profile = reduce(DataFrame.unionByName, [Qy.column_profile(df, name) for name, df in loaded.items()])
        return spark.createDataFrame(profile.collect(), profile.schema)     # one row per column


def stage_sources(spark: SparkSession, source_root: str, out_root: str | None = None,
                  run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the ten staged tables and report rows read, staged, dropped and money values lost."""
    out_root = out_root or new_run_dir(spark, "staging")
    wh = Warehouse(spark, source_root, run_ts=run_ts)
    reports = None
    for src in SOURCE_TABLES:
        wh.stg(src).write.mode("overwrite").parquet(os.path.join(out_root, S.STAGED_NAMES[src]))
        r = S.staging_report(src, wh.raw(src))
        reports = r if reports is None else reports.unionByName(r)
    return reports


def snapshot_report(wh: Warehouse, histories: dict[str, DataFrame] | None = None) -> DataFrame:
    parts = []
    for src, (key, _, _) in SNAPSHOT_SPECS.items():
        h = histories[src] if histories else wh.history(src)
        parts.append(h.agg(F.count(F.lit(1)).alias("versions"),
                           F.sum(F.when(F.col("valid_to").isNull(), 1).otherwise(0)).cast("bigint").alias("open_versions"),
                           F.countDistinct(key).alias("keys")).select(F.lit(src).alias("source"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_history(wh: Warehouse, source: str, path: str, loads_per_commit: int | None = None) -> DataFrame:
    """Bring the stored history of ``source`` in ``path`` up to date and return it. Loads that were finished are not applied again."""
    key, check, sched = HISTORY_SPECS[source]
    return HistoryStore(wh.spark, path).apply(wh.stg(source), key, check, default_loads(source, wh.run_ts),
                                              None if sched == "run" else "extracted_at", loads_per_commit)


def snapshot_extracts(spark: SparkSession, source_root: str, store_root: str | None = None,
                      run_ts: dt.datetime = DEFAULT_RUN_TS, loads_per_commit: int | None = None) -> DataFrame:
    """Store the histories of the seven snapshot sources, every load in partitions of its own, and report their versions.

    A rerun applies only loads after the last finished one. ``loads_per_commit=None`` computes all of them in one pass; with ``1`` each
    is finished before the next begins.
    """
    store_root = store_root or new_run_dir(spark, "history")
    wh = Warehouse(spark, source_root, run_ts=run_ts)
    return snapshot_report(wh, {source: stored_history(wh, source, os.path.join(store_root, source), loads_per_commit)
                                for source in SNAPSHOT_SPECS})


def build_star_schema(spark: SparkSession, source_root: str, out_root: str | None = None,
                      run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the nine mart tables; report rows and active revenue of the two facts."""
    out_root = out_root or new_run_dir(spark, "marts")
    wh = Warehouse(spark, source_root, run_ts=run_ts)
    builds, tables = LAYER_TABLES["marts"], {}
    # Bookings are written first, so that flights add up the stored ones.
    for name in sorted(builds, key="fact_bookings".__ne__):
        df = wh.fact_flights(tables["fact_bookings"]) if name == "fact_flights" else builds[name](wh)
        p = os.path.join(out_root, name)
        df.write.mode("overwrite").parquet(p)
        tables[name] = spark.read.parquet(p)
    parts = []
    for name in builds:
        if name == "fact_flights":
            rev = F.sum("total_revenue_usd")
        elif name == "fact_bookings":
            rev = F.sum(F.when(F.col("is_active_booking") == 1, F.col("total_revenue_usd")))
        else:
            rev = F.lit(None).cast("double")
        parts.append(tables[name].agg(F.count(F.lit(1)).alias("row_count"), rev.alias("revenue_total"))
                     .select(F.lit(name).alias("table_name"), "row_count", "revenue_total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_semantic_layer(spark: SparkSession, source_root: str, out_root: str | None = None,
                           run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Expose the KPI views, write the four label tables, report their label spread.

    Dimensions and facts are written once, below ``out_root``, and all views and labels read them from there.
    """
    out_root = out_root or new_run_dir(spark, "semantic")
    wh = Warehouse(spark, source_root, run_ts=run_ts, keep=PersistingKeep(spark, out_root, "marts", run_ts))
    for name, build in LAYER_TABLES["kpis"].items():
        build(wh).createOrReplaceTempView(name)
    spreads = []
    for name, col in (("route_labels", "route_class"), ("flight_labels", "flight_class"),
                      ("customer_labels", "customer_class"), ("upsell_opportunities", "segment")):
        p = os.path.join(out_root, name)
        LAYER_TABLES["labels"][name](wh).write.mode("overwrite").parquet(p)
        spreads.append(label_spread(spark.read.parquet(p), name, col))
    out = spreads[0]
    for s in spreads[1:]:
        out = out.unionByName(s)
    return out


def quality_for_layer(wh: Warehouse, layer: str = "staging") -> DataFrame:
    """Run the declared checks of one layer ('staging', 'vault', 'marts' or 'labels')."""
    if layer == "staging":
        tables = {S.STAGED_NAMES[s]: wh.stg(s) for s in SOURCE_TABLES}
        checks = Qy.staging_checks()
    elif layer == "vault":
        stored = {n: wh.table("vault", n, b) for n, b in LAYER_TABLES["vault"].items()}
        tables, checks = vault_tables(wh, stored), Qy.vault_checks()
    elif layer == "marts":
        tables = {n: wh.table("marts", n, b) for n, b in LAYER_TABLES["marts"].items()}
        checks = Qy.mart_checks()
    elif layer == "labels":
        tables = {}
        for lay in ("kpis", "labels", "wide"):
            tables.update({n: wh.table(lay, n, b) for n, b in LAYER_TABLES[lay].items()})
        checks = Qy.label_checks()
    else:
        raise ValueError(f"no declared checks for layer {layer!r}")
    return Qy.quality_report(wh.spark, tables, checks)
