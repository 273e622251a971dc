"""Passages that occur more than once in a corpus: winnowed anchors seed matches, their surroundings extend them.

Every window of ``window_words`` words has an anchor, the short word sequence in it with the smallest hash. Equal windows have
equal anchors at equal places, so only windows around an anchor that occurs again can be repeats (seeds).

Neighbouring windows share their anchor. Such a run is the anchor extended both ways as far as it stays the smallest. Where an
anchor's runs are all equal, as in copies and quoted passages, they are repeats as a whole. Only where they differ, at the edges
of passages, are windows compared one by one, those of equal runs once. Consecutive repeated windows are a maximal repeated
passage. Every step counts or joins by hash, none pairs up the documents that share a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.llm.shared import keep, map_batches, spread_key
from skyvault.llm.textarrays import NOT_SPACE, find_words, mix, powers, ranges, rolling, texts

ANCHOR_WORDS = 8


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first window and number of windows of each run of windows with the same anchor."""
    size = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    grams = rolling(words, size)
    at = np.arange(len(words) - window + 1)
    at += np.lib.stride_tricks.sliding_window_view(grams, window - size + 1).argmin(axis=1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[first]], first, np.diff(first, append=len(at))


def _runs(window: int):
    def run(batch: pa.RecordBatch):
        keys = batch["key"].to_numpy()
        for at, _, buf, offsets in texts(batch["text"]):
            w = find_words(buf, offsets, NOT_SPACE)
            parts = []
            for key, a, b in zip(keys[at:], w.first[:-1], w.first[1:]):
                anchor, first, count = anchors(w.hash[a:b], window)
                if len(first):
                    windows = mix(rolling(w.hash[a:b], window))
                    windows *= powers(int(count.max()))[np.arange(len(windows)) - np.repeat(first, count)]
                    whole = mix(np.add.reduceat(windows, first) + count.astype(np.uint64))
                    parts.append((anchor.view(np.int64), whole.view(np.int64), np.full(len(first), key), first.astype(np.int32), count.astype(np.int32)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)],
                                                 names=["anchor", "run", "key", "first", "windows"])
    return run


def _windows(window: int):
    def run(batch: pa.RecordBatch):
        keys, runs = batch["key"].to_numpy(), batch["runs"]
        for at, _, buf, offsets in texts(batch["text"]):
            w = find_words(buf, offsets, NOT_SPACE)
            parts = []
            for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:], strict=True), at):
                first, count, alone = (runs[i].values.field(x).to_numpy(zero_copy_only=False) for x in ("first", "windows", "alone"))
                places = ranges(first, count)
                parts.append((rolling(w.hash[a:b], window)[places].view(np.int64), np.full(len(places), keys[i]), places.astype(np.int32), np.repeat(alone, count)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)],
                                             names=["window", "key", "first", "alone"])
    return run


def _without(window: int):
    def run(batch: pa.RecordBatch):
        number, removed, kept = [], [], []
        repeats = batch["repeats"]
        for at, _, buf, offsets in texts(batch["text"]):
            w = find_words(buf, offsets, NOT_SPACE)
            raw = buf.tobytes()
            for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:], strict=True), at):
                change = np.zeros(b - a + 1, dtype=np.int64)
                if repeats[i].is_valid:
                    first, count = (repeats[i].values.field(x).to_numpy() for x in ("first", "windows"))
                    np.add.at(change, first, 1)
                    np.add.at(change, first + count + (window - 1), -1)
                free = np.flatnonzero(np.cumsum(change)[:-1] == 0) + a
                number.append(b - a)
                removed.append(b - a - len(free))
                kept.append(b" ".join([raw[x:y] for x, y in zip(w.start[free].tolist(), w.end[free].tolist(), strict=True)]).decode())
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(number, pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})
    return run


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of each document, one row for each input row.

    A word goes if it lies in a window of ``window_words`` words that also starts anywhere else, in the same document or
    another; all occurrences go. Words are what ASCII white space separates, unchanged; kept_text joins the rest by one
    space. A null text has no words. Of a repeated row, every window occurs again. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))    # the same for repeated rows only
    found = keep(map_batches(docs.select("key", "text"), _runs(window_words),
                             "anchor long, run long, key long, first int, windows int"), "runs")
    again = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("run").alias("least"), F.max("run").alias("most")).where("n > 1")
    again = again.select(spread_key("anchor").alias("k"), (F.col("least") != F.col("most")).alias("varied"))
    seeds = keep(found.join(again, spread_key("anchor") == F.col("k")).select("run", "key", "first", "windows", "varied"), "seeds")

    # Runs that differ from others around their anchor; each is looked at in one of the texts that hold it.
    different = seeds.where("varied").groupBy("run").agg(
        F.count("*").alias("n"), F.min("key").alias("key"), F.min_by("first", "key").alias("first"), F.min("windows").alias("windows"))
    wanted = different.groupBy("key").agg(F.collect_list(F.struct("first", "windows", (F.col("n") == 1).alias("alone"))).alias("runs"))
    windows = keep(map_batches(docs.select("key", "text").join(wanted, "key"), _windows(window_words),
                               "window long, key long, first int, alone boolean"), "windows")

    repeated_runs = different.where("n > 1").select(spread_key("run").alias("k"))
    repeated_windows = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select(spread_key("window").alias("k"))
    place = ["key", "first", "windows"]
    repeats = (seeds.where("not varied").select(place)
               .unionByName(seeds.where("varied").join(repeated_runs, spread_key("run") == F.col("k"), "left_semi").select(place))
               .unionByName(windows.where("alone").join(repeated_windows, spread_key("window") == F.col("k"), "left_semi")
                            .withColumn("windows", F.lit(1)).select(place)))
    repeats = keep(repeats.groupBy("key").agg(F.collect_set(F.struct("first", "windows")).alias("repeats")), "repeats")
    return map_batches(docs.join(repeats, "key", "left").select("doc_id", "text", "repeats"), _without(window_words),
                       "doc_id long, n_words long, n_removed long, kept_text string")
