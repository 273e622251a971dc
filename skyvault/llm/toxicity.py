"""Toxicity of texts: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

A text's features are its distinct words, word pairs, pairs with one word between, and word beginnings (insults are
inflected), all hashed to a fixed number of coordinates. FTRL-proximal gives each coordinate its own learning rate and, by
its L1 term, sets the weights of uninformative coordinates to exactly zero, so that a model is a short list of
coordinates which every task can hold.

Training reads a bounded sample of the labelled rows, dealt out over a few shards that learn side by side; the model is
the mean of the shards' weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.llm.shared import add_columns
from skyvault.llm.textarrays import ALPHANUMERIC, Words, find_words, mix, powers, texts
from skyvault.session import ship_package

DIMENSIONS = 1 << 21
BEGINNINGS = (4, 5, 6)    # bytes


def features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct coordinates of each text, one text after the other, and where each text's begin."""
    h, n = w.hash, len(w.hash)
    doc = w.doc
    found, owner = [h], [doc]
    for gap, salt in ((1, 0x51), (2, 0xA7)):    # pairs of neighbours; pairs with one word between
        if n > gap:
            together = doc[gap:] == doc[:-gap]
            found.append(mix(h[:-gap] * np.uint64(2 * salt + 1) + h[gap:])[together])
            owner.append(doc[gap:][together])
    size = w.end - w.start
    for length in BEGINNINGS:
        long = np.flatnonzero(size >= length)
        value = np.zeros(len(long), dtype=np.uint64)
        for i in range(length):
            letter = w.buf[w.start[long] + i].astype(np.uint64)
            value += (letter | (((letter >= 65) & (letter <= 90)).astype(np.uint64) << np.uint64(5))) * powers(16)[i + 1]
        found.append(mix(value + np.uint64(length)))
        owner.append(doc[long])
    key = np.concatenate(owner).astype(np.uint64) * np.uint64(DIMENSIONS) + np.concatenate(found) % np.uint64(DIMENSIONS)
    key = np.unique(key)
    return (key % np.uint64(DIMENSIONS)).astype(np.int64), np.searchsorted(key, np.arange(len(w.first), dtype=np.uint64) * np.uint64(DIMENSIONS))


@dataclass
class Ftrl:
    """FTRL-proximal logistic regression over binary features (McMahan et al., 2013).

    Label 1 is rare, so its rows weigh ``positive`` times as much. ``l1`` outweighs what one text can contribute over
    all passes: only coordinates that several texts agree on get a weight.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    positive: float = 4.0

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, passes: int = 6, seed: int = 1) -> np.ndarray:
        """Weights of all coordinates and, last, the bias."""
        z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)
        draw = np.random.default_rng(seed)
        for _ in range(passes):
            for i in draw.permutation(len(rows)):
                x = np.append(rows[i], DIMENSIONS)
                w = self.weights(z[x], n[x])
                p = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35)))
                g = (p - labels[i]) * (self.positive if labels[i] else 1.0)
                root = np.sqrt(n[x] + g * g)
                z[x] += g - (root - np.sqrt(n[x])) / self.alpha * w
                n[x] += g * g
        return self.weights(z, n)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def _rows(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    out = []
    for _, _, buf, offsets in texts(column):
        x, first = features(find_words(buf, offsets, ALPHANUMERIC, lower=True))
        out.extend(x[a:b] for a, b in zip(first[:-1], first[1:], strict=True))
    return out


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 24_000, shard_rows: int = 4_000) -> dict[int, float]:
    """Learn from the texts of ``docs`` (doc_id, text) and their ``labels`` (doc_id, label 0 or 1).

    At most about ``sample_rows`` labels are read, chosen by a hash of the id, about ``shard_rows`` for each shard; the
    bounded sample of labels travels to the texts, not the texts to the labels. Rows with a null are left out. The
    result maps coordinates to non-zero weights; without any rows it is empty and every score is a half.
    """
    ship_package(docs.sparkSession)
    labels = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    rows = labels.count()
    share, shards = min(1.0, sample_rows / max(rows, 1)), max(1, round(min(rows, sample_rows) / shard_rows))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = (docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
              .join(F.broadcast(drawn), "doc_id").withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))))

    def learn(table: pa.Table) -> pa.Table:
        w = Ftrl().fit(_rows(table["text"]), table["label"].to_numpy())
        at = np.flatnonzero(w)
        return pa.table({"coordinate": at, "weight": w[at]})

    learned = sample.groupBy("shard").applyInArrow(learn, "coordinate long, weight double")
    return {r["coordinate"]: r["weight"] for r in
            learned.groupBy("coordinate").agg((F.sum("weight") / shards).alias("weight")).collect()}


def score_toxicity(docs: DataFrame, model: dict[int, float]) -> DataFrame:
    """``docs`` with toxicity, a double from 0 to 1: how likely each whole text has label 1.

    A null or empty text gets the score of no evidence, the model's bias. A column of that name is replaced; all other
    columns and repeated rows stay as they are.
    """
    at = np.array(sorted(model), dtype=np.int64)
    value = np.array([model[i] for i in at.tolist()])

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        weights = np.zeros(DIMENSIONS + 1)
        weights[at] = value
        total = []
        for _, _, buf, offsets in texts(batch["text"]):
            x, first = features(find_words(buf, offsets, ALPHANUMERIC, lower=True))
            sums = np.concatenate([[0.0], np.cumsum(weights[x])])
            total.append(sums[first[1:]] - sums[first[:-1]] + weights[-1])
        score = 1 / (1 + np.exp(-np.clip(np.concatenate(total), -35, 35)))
        return {"toxicity": pa.array(score)}

    return add_columns(docs, run, "toxicity double")
