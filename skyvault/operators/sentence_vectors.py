"""Sentence vectors from word vectors: texts that mean the same lie close together, whatever language they are in.

A text's vector is the mean of its words' vectors, in which frequent words count less (Arora et al., 2017): a word with
share p of all words weighs a / (a + p). The direction that all texts share is then taken out, as it tells none apart. Both
corrections are linear, so they are made once, in the table of word vectors, and a text needs only a sum.

The corpus is read once, by an aggregation per word. The corrected table is sent to the tasks if it is small enough; a larger
one is joined to the words of the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvault.operators.feedback import encode_column

MODEL_NAME = "word-vectors"
_NO_WORD = r"[^\p{L}\p{N}]+"


def words_of(text: str) -> Column:
    """The words of a text column in lower case: runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _NO_WORD), lambda w: w != "")


def fit_sentence_model(word_vectors: DataFrame, texts: DataFrame, text_col: str, rare: float = 1e-3) -> DataFrame:
    """``word_vectors`` (term, vector) corrected for the corpus ``texts``: frequent words are shorter, the common direction is gone.

    Terms without a vector or with a null in it are left out; of a repeated term one row stays. ``rare`` is the share of all words at
    which a word's weight is a half. Texts without any known word have no common direction, and then none is taken out.
    """
    vectors = word_vectors.where("term is not null and vector is not null and not exists(vector, x -> x is null)").groupBy("term").agg(
        F.min("vector").alias("vector"))
    found = texts.select(words_of(text_col).alias("words")).where(F.size("words") > 0)
    seen = (found.select(F.explode("words").alias("term"), (1 / F.size("words")).alias("part")).groupBy("term")
            .agg(F.count("*").alias("n"), F.sum("part").alias("in_texts")))
    n_words = seen.agg(F.sum("n").alias("all_words"))
    share = F.coalesce(F.col("n") / F.col("all_words"), F.lit(0.0))
    weighed = vectors.join(seen, "term", "left").crossJoin(F.broadcast(n_words)).select(
        "term", "vector", (rare / (rare + share)).alias("weight"), F.coalesce("in_texts", F.lit(0.0)).alias("in_texts"))
    # Grouped by nothing but a constant: without any known word there is no row, and nothing to take out.
    total = (weighed.where("in_texts > 0").groupBy(F.lit(1).alias("all"))
             .agg(Summarizer.sum(array_to_vector(F.col("vector")), F.col("weight") * F.col("in_texts")).alias("total"))).first()
    common = np.zeros(1) if total is None else total["total"].toArray() / np.linalg.norm(total["total"].toArray())

    @F.pandas_udf("array<float>")
    def corrected(vectors: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series([w * (v - (v * common).sum() * common) for v, w in zip(vectors, weights)], dtype=object)

    return weighed.select("term", corrected("vector", "weight").alias("vector"))


class SentenceEncoder:
    """Encodes batches of texts with a table of corrected word vectors that fits into a task's memory."""

    def __init__(self, terms: Sequence[str], vectors: np.ndarray):
        self.terms, self.vectors = pa.array(terms, pa.string()), vectors

    def __call__(self, texts: Sequence[str], mode: str = "document") -> np.ndarray:
        """One row for each text: the sum of its known words' vectors over its number of words, or zeros if it has none."""
        blocks = [self._encode(texts[i:i + 256]) for i in range(0, len(texts), 256)]
        return np.concatenate(blocks) if blocks else np.zeros((0, self.vectors.shape[1]), np.float32)

    def _encode(self, texts: Sequence[str]) -> np.ndarray:
        words = pc.split_pattern_regex(pc.utf8_lower(pa.array(texts, pa.string())), _NO_WORD)
        flat, text = words.flatten(), pc.list_parent_indices(words).to_numpy()
        n_words = np.bincount(text[pc.not_equal(flat, "").to_numpy(zero_copy_only=False)], minlength=len(texts))
        at = pc.index_in(flat, value_set=self.terms).fill_null(-1).to_numpy()
        known, column = np.unique(at[at >= 0], return_inverse=True)
        counts = np.bincount(text[at >= 0] * len(known) + column, minlength=len(texts) * len(known)).reshape(len(texts), len(known))
        return (counts @ self.vectors[known] / np.maximum(n_words, 1)[:, None]).astype(np.float32)


def load_encoder(model: DataFrame, most_bytes: int = 256_000_000) -> SentenceEncoder | None:
    """An encoder with all vectors of ``model``, or None if they take more than ``most_bytes``."""
    size = model.agg(F.sum(F.size("vector").cast("long") * 4)).first()[0] or 0
    if size > most_bytes:
        return None
    rows = model.orderBy("term").toArrow()
    width = len(rows["vector"][0]) if len(rows) else 0
    flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return SentenceEncoder(rows["term"].to_pylist(), flat.reshape(len(rows), width))


def with_sentence_vectors(docs: DataFrame, key: str, text_col: str, model: DataFrame, most_bytes: int = 256_000_000) -> DataFrame:
    """``docs`` with the column vector; texts without a known word get zeros. ``key`` must be unique and not null."""
    encoder = load_encoder(model, most_bytes)
    if encoder is not None:
        return encode_column(docs, text_col, encoder)
    words = words_of(text_col)
    summed = (docs.select(key, F.explode(words).alias("term"), (1 / F.size(words)).alias("part")).join(model, "term").groupBy(key)
              .agg(vector_to_array(Summarizer.sum(array_to_vector(F.col("vector")), F.col("part")), "float32").alias("vector")))
    zeros = F.broadcast(model.agg(F.array_repeat(F.lit(0.0).cast("float"), F.max(F.size("vector"))).alias("zeros")))
    return (docs.join(summed, key, "left").crossJoin(zeros).withColumn("vector", F.coalesce("vector", "zeros")).drop("zeros"))
