"""SCD2 history (check strategy), hash-diff change sets and as-of lookups.

``scd2_history`` applies any number of load instants in one distributed
pass instead of one job per load: each staged row is assigned to the first
load after its extraction time, each key keeps its newest row per load, and
a version opens wherever the checked columns differ (NULL-safely) from the
key's previous load. This equals applying the loads one after another,
because a key's open version always carries the checked values of its last
loaded row. Work is partitioned by the business key, so a hot customer or
flight never concentrates in one task; rows are shuffled and sorted once, and
only with the columns that a caller reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyvault.functions.keys import hash_diff_of


def monthly_loads(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """The first of every month from ``first`` to ``last`` inclusive, at midnight."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def weekly_loads(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Every seventh day from ``first`` to ``last`` inclusive, at midnight."""
    out, d = [], first
    while d <= last:
        out.append(dt.datetime(d.year, d.month, d.day))
        d += dt.timedelta(days=7)
    return out


def _neq_null_safe(cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        diff = ~F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        cond = diff if cond is None else cond | diff
    return cond


def version_id(key: str) -> Column:
    """The id of a version, from its business key and ``valid_from``."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col("valid_from").cast("string")))


def scd2_history(staged: DataFrame, key: str, check_cols: Sequence[str], loads: Sequence[dt.datetime],
                 ts_col: str | None = "extracted_at", existing: DataFrame | None = None,
                 applied_until: dt.datetime | None = None) -> DataFrame:
    """SCD2 history after applying ``loads`` (ascending) on top of ``existing``.

    Load ``L`` sees, per key, the staged row with the latest ``ts_col`` before
    ``L`` (exact repeats once); with ``ts_col=None`` every row is seen at the
    first load. Two different rows for one key in one load fail the job.
    Output: the staged columns (without ``_loaded_at``) plus ``version_id``,
    ``valid_from`` and ``valid_to`` (NULL while open).
    """
    loads = sorted(loads)
    if not loads:
        if existing is None:
            raise ValueError("no loads to apply and no existing history")
        return existing
    rows = staged.drop("_loaded_at")
    data_cols = rows.columns
    # Exact repeats have the same fingerprint. Nulls don't enter a hash, so their places are added.
    rows = rows.withColumn("_row", F.xxhash64(*data_cols, *[F.col(c).isNull() for c in data_cols]))
    if ts_col is None:
        rows = rows.repartition(key)
        load_at = F.lit(loads[0]).cast("timestamp_ntz")
        ts = F.lit(None).cast("timestamp_ntz")
    else:
        ts = F.col(ts_col)
        load_at = F.array_min(F.filter(F.array(*[F.lit(x).cast("timestamp_ntz") for x in loads]), lambda x: x > ts))
        rows = rows.where(ts < F.lit(loads[-1]).cast("timestamp_ntz"))
        if applied_until is not None:
            rows = rows.where(ts >= F.lit(applied_until).cast("timestamp_ntz"))
        rows = rows.repartition(key)
    # What follows from a row is added after the shuffle.
    rows = rows.withColumn("_load_at", load_at).withColumn("_ts", ts)

    # Newest row per (key, load); a second distinct row with the same time is a conflict. The frame of a row ends with those of its time.
    w_load = Window.partitionBy(key, "_load_at").orderBy(F.col("_ts").desc_nulls_last())
    ranked = rows.select("*", F.row_number().over(w_load).alias("_rn"), F.min("_row").over(w_load).alias("_least"),
                         F.max("_row").over(w_load).alias("_most"))
    latest = ranked.where(F.col("_rn") == 1).withColumn(
        "_conflict", F.when(F.col("_least") != F.col("_most"),
                            F.raise_error(F.concat(F.lit("two different rows in one load for key "),
                                                   F.col(key).cast("string")))))
    # Filtering on the check keeps it in the plan, so a conflict fails the job.
    latest = latest.where(F.coalesce(F.col("_conflict").cast("boolean"), F.lit(True))).select(
        *data_cols, F.col("_load_at").alias("valid_from"), F.lit(False).alias("_old"))

    if existing is not None:
        open_rows = existing.where(F.col("valid_to").isNull()).select(
            *data_cols, "valid_from", F.lit(True).alias("_old"))
        latest = latest.unionByName(open_rows)

    w_key = Window.partitionBy(key).orderBy("valid_from")
    prev = latest.select("*", *[F.lag(c).over(w_key).alias(f"_prev_{c}") for c in check_cols],
                         F.lag("valid_from").over(w_key).alias("_prev_from"))
    opened = prev.where(F.col("_old") | F.col("_prev_from").isNull() | _neq_null_safe(check_cols, "_prev_"))
    out = opened.withColumn("valid_to", F.lead("valid_from").over(w_key)).select(
        *data_cols,
        F.when(F.col("_old"), F.lit(None)).otherwise(version_id(key)).alias("_new_id"),
        "valid_from", "valid_to", "_old")
    if existing is None:
        return out.select(*data_cols, F.col("_new_id").alias("version_id"), "valid_from", "valid_to")
    # Re-attach the ids of carried-over open versions and keep closed history untouched.
    ids = existing.where(F.col("valid_to").isNull()).select(key, "valid_from", F.col("version_id").alias("_old_id"))
    refreshed = out.join(ids, [key, "valid_from"], "left").select(
        *data_cols, F.coalesce("_new_id", "_old_id").alias("version_id"), "valid_from", "valid_to")
    closed = existing.where(F.col("valid_to").isNotNull()).select(*data_cols, "version_id", "valid_from", "valid_to")
    return closed.unionByName(refreshed)


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("valid_to").isNull())


def _versions_by_key(history: DataFrame, key: str, version_col: str, shared_keys: bool = False) -> DataFrame:
    periods = history.select(key, F.col("valid_from").alias("f"), F.col(version_col).alias("id"), F.col("valid_to").alias("t"))
    if shared_keys:
        periods = periods.groupBy(key, "f", "t").agg(F.max("id").alias("id"))
    return periods.groupBy(key).agg(F.collect_list(F.struct("f", "id", "t")).alias("versions"))


def _pointer(at: Column) -> Column:
    """The one of a key's ``versions`` that is valid ``at`` an instant."""
    valid = F.filter("versions", lambda v: (v["f"] <= at) & (v["t"].isNull() | (v["t"] > at)))
    return F.coalesce(F.array_max(valid)["id"], F.lit("GHOST"))


def as_of_pointers(history: DataFrame, key: str, instants: DataFrame, version_col: str = "version_id", shared_keys: bool = False) -> DataFrame:
    """For each key of ``history``: the sorted instants ``as_of``, and beside them the versions valid then, else ``'GHOST'``.

    A key's versions come together in one shuffle and are merged with all instants there; keys and instants never meet as rows. With
    ``shared_keys`` a key may have any number of versions at a time, as a busy customer's loyalty events do. Of those valid over the same
    period only the one that an instant could point to is then kept, before the shuffle.
    """
    merged = _versions_by_key(history, key, version_col, shared_keys)
    row = instants.agg(F.sort_array(F.collect_set("as_of")).alias("as_of"))
    return merged.crossJoin(F.broadcast(row)).select(key, "as_of", F.transform("as_of", _pointer).alias(version_col))


def as_of_lookup(history: DataFrame, key: str, instants: DataFrame, version_col: str = "version_id") -> DataFrame:
    """For each key and instant ``as_of``: the version valid then, else ``'GHOST'``.

    Valid means ``valid_from <= t`` and ``valid_to`` NULL or ``> t``; ties go to the latest ``valid_from``, then the greatest id. The
    valid version is looked up once for each period in which it can't change; a period then meets its instants in a join. A key with
    more changes than there are instants has a period for each instant instead.
    """
    row = instants.agg(F.sort_array(F.collect_set("as_of")).alias("_all"))
    changes = F.filter(F.flatten(F.transform("versions", lambda v: F.array(v["f"], v["t"]))), lambda x: x.isNotNull())
    merged = _versions_by_key(history, key, version_col).withColumn("_changes", F.array_sort(F.array_distinct(changes)))
    starts = merged.crossJoin(F.broadcast(row)).select(
        key, "versions", F.when(F.size("_changes") < F.size("_all"), F.col("_changes")).otherwise(F.col("_all")).alias("_starts"))
    # The first period has no start, the last one no end.
    periods = starts.select(key, F.explode(F.transform(F.sequence(F.lit(-1), F.size("_starts") - 1), lambda i: F.struct(
        F.get("_starts", i).alias("since"), F.get("_starts", i + 1).alias("until"), _pointer(F.get("_starts", i)).alias("id")))).alias("_p"))
    since, until, at = F.col("_p.since"), F.col("_p.until"), F.col("as_of")
    times = instants.select("as_of").where(at.isNotNull()).distinct()
    return periods.join(F.broadcast(times), (since.isNull() | (since <= at)) & (until.isNull() | (until > at))).select(
        key, "as_of", F.col("_p.id").alias(version_col))


def historise_delta(source: DataFrame, target: DataFrame | None, key: str, hash_cols: Sequence[str],
                    run_ts: dt.datetime) -> DataFrame:
    """Hash-diff change set of ``source`` against current ``target`` rows (key, hash_diff, load_date).

    New or changed keys give an open row; each changed key also gives its old
    target row closed at the run date. Unchanged keys give nothing. A missing
    target counts as empty. Source keys with several rows keep the greatest hash.
    """
    run_date = F.lit(run_ts.date()).cast("date")
    src = (source.select(key, hash_diff_of(source, hash_cols).alias("hash_diff")).groupBy(key)
           .agg(F.max("hash_diff").alias("hash_diff")))
    if target is None:
        return src.select(key, "hash_diff", F.lit("open").alias("change_type"), run_date.alias("load_date"),
                          F.lit(None).cast("date").alias("load_end_date"))
    t = target.select(key, F.col("hash_diff").alias("_t_hash"), F.col("load_date").alias("_t_load"))
    j = src.join(t, key, "left")
    changed = j.where(F.col("_t_hash").isNull() | (F.col("_t_hash") != F.col("hash_diff")))
    opens = changed.select(key, "hash_diff", F.lit("open").alias("change_type"), run_date.alias("load_date"),
                           F.lit(None).cast("date").alias("load_end_date"))
    closes = changed.where(F.col("_t_hash").isNotNull()).select(
        key, F.col("_t_hash").alias("hash_diff"), F.lit("close").alias("change_type"),
        F.col("_t_load").alias("load_date"), run_date.alias("load_end_date"))
    return opens.unionByName(closes)
