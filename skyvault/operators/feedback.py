"""Customer feedback as documents: corpus, text to encode, encoder, vector store and search.

The default encoder is feature hashing: lower-case the text, split it into
maximal runs of Unicode letters and digits, and count each token in bucket
``int(md5(token)[:8], 16) % dim``. It matches words, not meaning; any callable
``(texts, mode) -> float matrix`` can replace it. Encoding runs in Arrow
batches inside Python workers; documents never pass through the driver.

Exact search scores every stored vector against the (small, broadcast)
query matrix inside each partition and keeps a per-partition top-k under
the final order (score desc, doc_id asc), so only k rows per query and
partition reach the final ranking window.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyvault.functions.rules import rnd
from skyvault.session import ship_package

DEFAULT_DIM = 1024
DEFAULT_MODEL = "hashing-1024"
_TOKEN_RE = re.compile(r"[^\W_]+")
_FOUND = pa.schema([("query", pa.string()), ("doc_id", pa.string()), ("doc_type", pa.string()), ("score", pa.float64())])

Encoder = Callable[[Sequence[str], str], np.ndarray]


class HashingEncoder:
    """Feature-hashing bag of words (Weinberger et al., 2009) over MD5 token buckets."""

    def __init__(self, dim: int = DEFAULT_DIM):
        self.dim = dim
        self._cache: dict[str, int] = {}

    def bucket(self, token: str) -> int:
        b = self._cache.get(token)
        if b is None:
            b = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % self.dim
            if len(self._cache) < 1_000_000:
                self._cache[token] = b
        return b

    def __call__(self, texts: Sequence[str], mode: str = "document") -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, t in enumerate(texts):
            if t:
                idx = [self.bucket(tok) for tok in _TOKEN_RE.findall(t.lower())]
                if idx:
                    out[i] = np.bincount(idx, minlength=self.dim)
        return out


# ------------------------------------------------------------------ corpus
def corpus_full(stg_complaints: DataFrame, stg_reviews: DataFrame, stg_tickets: DataFrame) -> DataFrame:
    """One document per distinct source row with non-empty text, plus the metadata used to compose it."""
    def has_text(c):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")

    cmp = stg_complaints.where(has_text("complaint_text")).select(
        F.concat(F.lit("CMP-"), F.col("complaint_id")).alias("doc_id"), F.lit("complaint").alias("doc_type"),
        F.col("complaint_id").alias("source_id"), "customer_id", "flight_id",
        F.lit(None).cast("string").alias("route_id"), F.col("complaint_date").alias("doc_date"),
        F.trim("complaint_text").alias("raw_text"), F.col("complaint_type").alias("_label1"),
        F.col("corrective_action_taken").alias("_label2"), F.lit("stg_complaint_logs").alias("source_table"))
    rev = stg_reviews.where(has_text("review_text")).select(
        F.concat(F.lit("REV-"), F.col("review_id")).alias("doc_id"), F.lit("review").alias("doc_type"),
        F.col("review_id").alias("source_id"), "customer_id", "flight_id", "route_id",
        F.col("review_date").alias("doc_date"), F.trim("review_text").alias("raw_text"),
        F.col("complaint_category").alias("_label1"), F.col("nlp_sentiment").alias("_label2"),
        F.lit("stg_reviews").alias("source_table"))
    tkt = stg_tickets.where(has_text("ticket_text")).select(
        F.concat(F.lit("TKT-"), F.col("ticket_id")).alias("doc_id"), F.lit("ticket").alias("doc_type"),
        F.col("ticket_id").alias("source_id"), "customer_id", F.lit(None).cast("string").alias("flight_id"),
        F.lit(None).cast("string").alias("route_id"), F.col("created_date").alias("doc_date"),
        F.trim("ticket_text").alias("raw_text"), F.col("category").alias("_label1"),
        F.lit(None).cast("string").alias("_label2"), F.lit("stg_support_tickets").alias("source_table"))
    docs = cmp.unionByName(rev).unionByName(tkt).distinct()
    return docs.withColumn("embed_text", embed_text_expr())


CORPUS_COLUMNS = ["doc_id", "doc_type", "source_id", "customer_id", "flight_id", "route_id", "doc_date", "raw_text"]


def embed_text_expr():
    """Body and metadata joined by `` | ``, skipping NULL or empty parts."""
    def part(prefix: str, c: str):
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.concat(F.lit(prefix), F.col(c)))

    body = F.when(F.col("raw_text") != "", F.col("raw_text"))
    complaint = F.concat_ws(" | ", part("Type: ", "_label1"), body, part("Action: ", "_label2"))
    review = F.concat_ws(" | ", part("Thème: ", "_label1"), body, part("Sentiment: ", "_label2"))
    ticket = F.concat(F.lit("Ticket "), F.coalesce(F.col("_label1"), F.lit("")), F.lit(": "), F.col("raw_text"))
    return (F.when(F.col("doc_type") == "complaint", complaint).when(F.col("doc_type") == "review", review)
            .otherwise(ticket))


# ------------------------------------------------------------------ encoding
def vector_array(m: np.ndarray) -> pa.ListArray:
    """The rows of a float matrix as an Arrow column over the same memory; as Python numbers they would take many times as much."""
    m = np.ascontiguousarray(m, dtype=np.float32)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1, dtype=np.int32) * np.int32(m.shape[1])), pa.array(m.ravel()))


def encode_column(df: DataFrame, text_col: str, encoder: Encoder | None = None, out_col: str = "vector",
                  mode: str = "document") -> DataFrame:
    """Add an ``array<float>`` vector column computed by ``encoder`` in Arrow batches."""
    ship_package(df.sparkSession)
    enc = encoder or HashingEncoder()

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def _encode(texts: pa.Array) -> pa.Array:
        return vector_array(enc([t or "" for t in texts.to_pylist()], mode))

    return df.withColumn(out_col, _encode(F.col(text_col)))


def embed_documents(docs: DataFrame, run_ts: dt.datetime, encoder: Encoder | None = None,
                    model: str = DEFAULT_MODEL) -> DataFrame:
    """Vector-store rows for documents: corpus columns, embed_text, vector, model, embedded_at, source_table."""
    out = encode_column(docs, "embed_text", encoder)
    return out.select(*CORPUS_COLUMNS, "embed_text", "vector", F.lit(model).alias("model"),
                      F.lit(run_ts).cast("timestamp_ntz").alias("embedded_at"), "source_table")


def pending_documents(corpus: DataFrame, store: DataFrame | None, preview_chars: int = 150) -> DataFrame:
    """Corpus documents whose (doc_type, source_id) is not in the store, with a short preview."""
    pending = corpus if store is None else corpus.join(store.select("doc_type", "source_id").distinct(),
                                                       ["doc_type", "source_id"], "left_anti")
    return pending.select("doc_id", "doc_type", "source_id", F.substring("embed_text", 1, preview_chars).alias("preview"))


def store_stats(store: DataFrame) -> DataFrame:
    """Distinct documents per doc_type plus a NULL-typed total row."""
    return store.rollup("doc_type").agg(F.countDistinct("doc_id").alias("n_documents"))


# ------------------------------------------------------------------ search
def _round6(x: np.ndarray) -> np.ndarray:
    return np.sign(x) * np.floor(np.abs(x) * 1e6 + 0.5) / 1e6


def search(store: DataFrame, queries: Sequence[str], top_k: int = 5, encoder: Encoder | None = None,
           vector_col: str = "vector", sharing: bool = False) -> DataFrame:
    """Exact cosine top-k per query over every stored vector (ties by doc_id, no score floor).

    The query list is a request parameter (a handful of texts), so its
    vectors are encoded once and shipped to every task with the closure.
    With ``sharing`` only documents count that have a component other than 0
    where the query has one.
    """
    ship_package(store.sparkSession)
    enc = encoder or HashingEncoder()
    qv = np.asarray(enc(list(queries), "query"), dtype=np.float64)
    qn = np.linalg.norm(qv, axis=1)
    qlist = list(queries)
    schema = "query string, doc_id string, doc_type string, score double"

    def best_of(rows: pa.RecordBatch) -> Iterator[pd.DataFrame]:
        m = rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1).astype(np.float64)
        dn = np.linalg.norm(m, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            cos = _round6(m @ qv.T / np.outer(dn, qn))
        docs = rows.select(["doc_id", "doc_type"]).to_pandas()
        for j, q in enumerate(qlist):
            ok = (dn > 0) & (qn[j] > 0)
            if sharing:
                ok &= (m[:, np.flatnonzero(qv[j])] != 0).any(axis=1)
            part = docs[ok].assign(query=q, score=cos[ok, j])
            yield part.sort_values(["score", "doc_id"], ascending=[False, True]).head(top_k)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[pd.DataFrame] = []
        for batch in batches:
            # Vectors are widened a block at a time, so a task's memory doesn't follow the size of its batches.
            for i in range(0, batch.num_rows, 1024):
                best += best_of(batch.slice(i, 1024))
                if len(best) > 64:
                    best = [_topk_per_query(pd.concat(best), top_k)]
        if best:
            found = _topk_per_query(pd.concat(best), top_k)[["query", "doc_id", "doc_type", "score"]]
            yield pa.RecordBatch.from_pandas(found, _FOUND, preserve_index=False)

    scored = store.select("doc_id", "doc_type", F.col(vector_col).alias("vector")).mapInArrow(score, schema)
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_k)
            .select("query", F.col("rank").cast("int"), "doc_id", "doc_type", "score"))


def _topk_per_query(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    return (pdf.sort_values(["query", "score", "doc_id"], ascending=[True, False, True])
            .groupby("query", sort=False).head(k))


def cosine_expr(a: str, b: str):
    dot = F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(F.col(a), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(F.col(b), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.when((na > 0) & (nb > 0), dot / (na * nb))


def similar_documents(store: DataFrame, probe_doc_id, k: int = 3) -> DataFrame:
    """Nearest stored documents to a probe document (itself included), exact cosine, ties by doc_id.

    ``probe_doc_id`` is a doc id or a one-row DataFrame with a ``doc_id`` column.
    """
    if isinstance(probe_doc_id, DataFrame):
        probe_ids = probe_doc_id.select("doc_id")
    else:
        probe_ids = store.sparkSession.createDataFrame([(probe_doc_id,)], "doc_id string")
    probe = store.join(probe_ids, "doc_id", "left_semi").select(F.col("vector").alias("_probe")).limit(1)
    scored = store.crossJoin(F.broadcast(probe)).select(
        "doc_id", "doc_type", rnd(cosine_expr("vector", "_probe"), 6).alias("score"))
    top = scored.where(F.col("score").isNotNull()).orderBy(F.col("score").desc(), F.col("doc_id").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return top.withColumn("rank", F.row_number().over(w)).select(F.col("rank").cast("int"), "doc_id", "doc_type",
                                                                  "score")


def approximate_search(store: DataFrame, queries: Sequence[str], top_k: int = 5, encoder: Encoder | None = None) -> DataFrame:
    """Top-k among the documents that share a hashed-token bucket with the query, however common the bucket is.

    Candidates are scored exactly where they are found, in one pass over the store: no vector leaves its task.
    """
    return search(store, queries, top_k, encoder, sharing=True)


DEFAULT_QUERIES = ("bagage perdu", "refund after cancellation", "retard sans information")


def default_probe(store: DataFrame) -> DataFrame:
    """The smallest review doc_id of the store."""
    return store.where(F.col("doc_type") == "review").agg(F.min("doc_id").alias("doc_id"))


__all__ = ["HashingEncoder", "corpus_full", "CORPUS_COLUMNS", "embed_text_expr", "encode_column", "embed_documents",
           "pending_documents", "store_stats", "search", "similar_documents", "approximate_search", "DEFAULT_QUERIES",
           "default_probe"]
