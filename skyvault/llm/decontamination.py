"""Passages of benchmark items in documents: a prefix-filtered join on rare words, verified word by word.

An item is cut into windows of consecutive words. A document can only hold a window if it holds the window's rarest
word, so that one word is the window's necessary prefix. The words' counts come from a pass over all documents; a
second pass looks up the few prefix words and, where one occurs, checks that the window fits into the text at that
position and compares all of its words.

The benchmark is a query set: the tasks get its windows in blocks of bounded size and pass over the documents once
for each block, so neither side has to fit into one task. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.llm.shared import add_columns, keep, map_batches
from skyvault.llm.textarrays import ALPHANUMERIC, Words, find_words, ranges, texts

BLOCK_WINDOWS = 200_000
BLOCK_CANDIDATES = 1_000_000
_FILTER_BITS = 20


@dataclass
class Windows:
    """Distinct windows of benchmark items, sorted by their rarest word."""

    words: np.ndarray    # a row of word hashes for each window, filled up with zeros
    size: np.ndarray     # number of words
    item: np.ndarray     # index into names, for the items of each window in turn
    names: list[str]

    def __post_init__(self) -> None:
        """Join equal windows, so that a repetitive item or a phrase of many items is looked for once."""
        both = np.column_stack([self.size.astype(np.uint64), self.words])
        distinct, window = np.unique(both, axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([window.ravel(), self.item]), axis=0)
        self.size, self.words, self.item = distinct[:, 0].astype(np.int64), distinct[:, 1:], pairs[:, 1]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(distinct)))
        self.n_items = np.bincount(pairs[:, 0], minlength=len(distinct))

    def items_of(self, window: np.ndarray) -> set[str]:
        """Names of the items that hold any of the windows."""
        window = np.unique(window)
        return {self.names[i] for i in np.unique(self.item[ranges(self.first_item[window], self.n_items[window])])}

    def order_by_rarity(self, counts: dict[int, int]) -> None:
        known = np.array(sorted(counts), dtype=np.uint64)
        number = np.array([counts[int(k)] for k in known] + [0])
        at = np.minimum(np.searchsorted(known, self.words), max(len(known) - 1, 0))
        n = np.where(known[at] == self.words, number[at], 0) if len(known) else np.zeros(self.words.shape, dtype=np.int64)
        n = np.where(np.arange(self.words.shape[1]) < self.size[:, None], n, np.iinfo(np.int64).max)
        offset = n.argmin(axis=1)
        rarest = self.words[np.arange(len(offset)), offset]
        by = np.argsort(rarest, kind="stable")
        self.words, self.size = self.words[by], self.size[by]
        self.first_item, self.n_items = self.first_item[by], self.n_items[by]
        self.offset, self.rarest = offset[by], rarest[by]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.rarest & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def found_in(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Index and first word of each occurrence of a window in the texts of ``w``.

        Rare words that begin many candidates are checked in parts of bounded size. What remains is small: at most one
        window of each length can begin at a word.
        """
        at = np.flatnonzero(self.maybe[w.hash & np.uint64((1 << _FILTER_BITS) - 1)])
        low, high = (np.searchsorted(self.rarest, w.hash[at], side) for side in ("left", "right"))
        at, low, number = at[high > low], low[high > low], (high - low)[high > low]
        total = np.cumsum(number)
        cuts = np.searchsorted(total, np.arange(BLOCK_CANDIDATES, total[-1] if len(total) else 0, BLOCK_CANDIDATES))
        edges = np.unique([0, *cuts, len(at)])
        parts = [self._confirmed(w, at[a:b], low[a:b], number[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        none = np.zeros(0, dtype=np.int64)
        return np.concatenate([none, *(p[0] for p in parts)]), np.concatenate([none, *(p[1] for p in parts)])

    def _confirmed(self, w: Words, at: np.ndarray, low: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The occurrences among ``number`` windows from ``low`` on, whose rarest word is the one at ``at``."""
        window = ranges(low, number)
        at = np.repeat(at, number)
        start = at - self.offset[window]
        doc = np.searchsorted(w.first, at, side="right") - 1
        fits = (start >= w.first[doc]) & (start + self.size[window] <= w.first[doc + 1])
        window, start = window[fits], start[fits]
        for k in range(self.words.shape[1]):
            longer = k < self.size[window]
            same = ~longer | (w.hash[np.minimum(start + k, len(w.hash) - 1)] == self.words[window, k])
            window, start = window[same], start[same]
        return window, start


def item_windows(benchmark: DataFrame, window_words: int, most: int = BLOCK_WINDOWS) -> Iterator[Windows]:
    """The benchmark's windows, about ``most`` at a time. A shorter item is one window; one without words has none."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string")).distinct()
    names, grids, sizes, items, total = [], [], [], [], 0

    def block() -> Windows:
        return Windows(np.concatenate(grids), np.concatenate(sizes), np.concatenate(items), names)

    for name, text in rows.toLocalIterator():
        for _, _, buf, offsets in texts(pa.array([text], pa.string())):
            h = find_words(buf, offsets, ALPHANUMERIC, lower=True).hash
            if not len(h):
                continue
            size = min(window_words, len(h))
            grid = np.zeros((len(h) - size + 1, window_words), dtype=np.uint64)
            grid[:, :size] = np.lib.stride_tricks.sliding_window_view(h, size)
            grids.append(grid)
            sizes.append(np.full(len(grid), size))
            items.append(np.full(len(grid), len(names)))
            names.append(name)
            total += len(grid)
        if total >= most:
            yield block()
            names, grids, sizes, items, total = [], [], [], [], 0
    if total:
        yield block()


def _count(vocabulary: np.ndarray):
    def run(batch: pa.RecordBatch):
        counts = np.zeros(len(vocabulary), dtype=np.int64)
        maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        maybe[vocabulary & np.uint64((1 << _FILTER_BITS) - 1)] = True
        for _, _, buf, offsets in texts(batch["text"]):
            h = find_words(buf, offsets, ALPHANUMERIC, lower=True).hash
            h = h[maybe[h & np.uint64((1 << _FILTER_BITS) - 1)]]
            at = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
            counts += np.bincount(at[vocabulary[at] == h], minlength=len(vocabulary))
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"word": vocabulary[seen].view(np.int64), "n": counts[seen]})
    return run


def _match(windows: Windows):
    def run(batch: pa.RecordBatch):
        before = batch["hit_spans"].to_pylist() if "hit_spans" in batch.schema.names else [None] * batch.num_rows
        known = batch["items"].to_pylist() if "items" in batch.schema.names else [None] * batch.num_rows
        number, spans, names = [], [], []
        for at, to, buf, offsets in texts(batch["text"]):
            w = find_words(buf, offsets, ALPHANUMERIC, lower=True)
            number.extend(np.diff(w.first).tolist())
            window, start = windows.found_in(w) if len(w.hash) else (np.zeros(0, dtype=np.int64),) * 2
            doc = np.searchsorted(w.first, start, side="right") - 1
            by = np.argsort(doc, kind="stable")
            edges = np.searchsorted(doc[by], np.arange(to - at + 1))
            for i in range(to - at):
                own = by[edges[i]:edges[i + 1]]
                if not len(own):
                    spans.append(before[at + i] or [])
                    names.append(known[at + i] or [])
                    continue
                change = np.zeros(w.first[i + 1] - w.first[i] + 1, dtype=np.int64)
                np.add.at(change, start[own] - w.first[i], 1)
                np.add.at(change, start[own] + windows.size[window[own]] - w.first[i], -1)
                for s in before[at + i] or []:
                    change[s["start"]] += 1
                    change[s["end"]] -= 1
                hit = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
                spans.append([{"start": a, "end": b} for a, b in
                              zip(np.flatnonzero(hit > 0).tolist(), np.flatnonzero(hit < 0).tolist(), strict=True)])
                names.append(sorted({*(known[at + i] or []), *windows.items_of(window[own])}))
        return {"n_words": pa.array(number, pa.int64()), "items": pa.array(names, pa.list_(pa.string())),
                "hit_spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}
    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Adds n_words, hit_spans (word positions [start, end) covered by any occurrence of a window) and items (sorted
    distinct ids of the items with an occurring window). Words are runs of ASCII letters and digits and of all
    non-ASCII characters, A-Z in lower case. A null text has no words, an item without words matches nothing, an item
    without an id is named "". Columns of ``docs`` with the names of added ones are replaced; all others and repeated
    rows stay as they are.
    """
    added = "n_words long, items array<string>, hit_spans array<struct<start: long, end: long>>"
    docs = docs.drop("n_words", "items", "hit_spans")
    out = None
    for windows in item_windows(benchmark, window_words):
        vocabulary = np.unique(windows.words)
        counts = map_batches(docs.select(F.col("text").cast("string").alias("text")), _count(vocabulary), "word long, n long")
        windows.order_by_rarity({r["word"] % 2**64: r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()})
        # With more than one block, the passages found so far travel with the rows.
        out = add_columns(docs if out is None else keep(out, "passages"), _match(windows), added)
    if out is None:
        windows = Windows(np.zeros((0, window_words), dtype=np.uint64), *(np.zeros(0, dtype=np.int64),) * 2, [])
        windows.order_by_rarity({})
        out = add_columns(docs, _match(windows), added)
    return out
