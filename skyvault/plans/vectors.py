"""The feedback vector store job: encode pending documents and upsert them by doc_id.

The store lies in one folder, partitioned by a hash of doc_id. Each run encodes only documents whose (doc_type, source_id) the store
lacks and writes only the partitions they belong to. A rerun after success encodes nothing; documents that a stopped run didn't
store are still pending in the next one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvault.operators.feedback import DEFAULT_MODEL, Encoder, embed_documents
from skyvault.session import DEFAULT_RUN_TS, new_run_dir
from skyvault.sources.tables import stored_table, upsert_rows

KEY = ["doc_type", "source_id"]


def refresh_vectors(spark: SparkSession, corpus: DataFrame, store_dir: str | None = None,
                    run_ts: dt.datetime = DEFAULT_RUN_TS, encoder: Encoder | None = None,
                    model: str = DEFAULT_MODEL, reset: bool = False) -> DataFrame:
    """Upsert embeddings of pending corpus documents into the store and return the store; ``reset`` starts from an empty one."""
    path = os.path.join(store_dir or new_run_dir(spark, "vectors"), "documents")
    store = None if reset else stored_table(embed_documents(corpus, run_ts, encoder, model), path)
    pending = corpus if store is None else corpus.join(store.select(*KEY), KEY, "left_anti")
    if store is not None and pending.isEmpty():
        return store
    return upsert_rows(path, embed_documents(pending, run_ts, encoder, model), "doc_id", reset=reset)


def vector_count(store: DataFrame) -> DataFrame:
    return store.agg(F.count(F.lit(1)).alias("n"))
