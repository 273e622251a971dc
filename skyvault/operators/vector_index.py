"""An index for nearest-neighbour search: vectors lie in folders by their sides of random hyperplanes.

A vector's signature has one bit for each hyperplane (Charikar, 2002). The index holds several tables with hyperplanes of their own, each
partitioned by signature. A search visits, in every table, the folders that its query is nearest to: first the query's own, then
those across the planes that it lies closest to (Lv et al., 2007). Spark reads no other folder. All vectors found there are compared
exactly, and a search without a limit on visits reads one whole table, which makes it exact.

An index of texts can keep the texts in its folders instead of their vectors, which take many times their room, and encodes them
again when it compares them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyvault.operators.feedback import Encoder, encode_column, search
from skyvault.session import ship_package


def bits_for(n_vectors: int, per_folder: int = 20_000) -> int:
    """How many bits give folders of about ``per_folder`` vectors: at least 6, and at most 12, as every folder costs a listing."""
    return int(np.clip(np.ceil(np.log2(max(n_vectors, 1) / per_folder)), 6, 12))


@dataclass(frozen=True)
class VectorIndex:
    """An index of vectors with ``size`` components in the folder ``path``, in ``tables`` copies with 2**``bits`` folders each.

    With ``text_col`` the folders hold that column, from which a search's encoder must give the vectors that were added.
    """

    path: str
    size: int
    bits: int = 8
    tables: int = 4
    seed: int = 7
    text_col: str | None = None

    def planes(self) -> np.ndarray:
        """Normal vectors of each table's hyperplanes: tables x bits x size."""
        return np.random.default_rng(self.seed).standard_normal((self.tables, self.bits, self.size))

    def append(self, store: DataFrame) -> None:
        """Add the rows of ``store`` (doc_id, doc_type, vector); those without a vector of the right size are left out."""
        ship_package(store.sparkSession)
        planes, powers, size = self.planes(), 1 << np.arange(self.bits), self.size

        @F.pandas_udf("array<int>")
        def signatures(vectors: pd.Series) -> pd.Series:
            found = pd.Series([None] * len(vectors), dtype=object)
            fits = np.flatnonzero([v is not None and len(v) == size for v in vectors])
            for some in np.split(fits, range(1024, len(fits), 1024)):
                if len(some):
                    sides = np.einsum("ni,tbi->ntb", np.stack(vectors.iloc[some].to_numpy()), planes, optimize=True) > 0
                    found.iloc[some] = pd.Series(list((sides @ powers).astype(np.int32)), index=some)
            return found

        kept = ["doc_id", "doc_type", self.text_col or "vector"]
        copies = store.select(*kept, signatures("vector").alias("all")).select(*kept, F.posexplode("all").alias("copy", "signature"))
        # Spark splits a folder that holds a large part of all vectors over several tasks and files.
        copies.hint("rebalance", "copy", "signature").write.mode("append").partitionBy("copy", "signature").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        held = f"`{self.text_col}` string" if self.text_col else "vector array<float>"
        described = f"doc_id string, doc_type string, {held}, copy int, signature int"
        return spark.read.schema(described).parquet(self.path)

    def nearest_folders(self, vectors: np.ndarray, visits: int) -> list[list[int]]:
        """For each table the folders that any of ``vectors`` visits: its ``visits`` nearest, by squared distance across planes."""
        sides = (np.arange(1 << self.bits)[:, None] >> np.arange(self.bits)) & 1
        found = []
        for planes in self.planes():
            margins = vectors @ planes.T
            nearest = [np.argsort((sides != (m > 0)) @ m**2, kind="stable")[:visits] for m in margins]
            found.append(sorted({int(f) for folders in nearest for f in folders}))
        return found

    def neighbours(self, spark: SparkSession, names: Sequence[str], vectors: np.ndarray, top_k: int = 5, visits: int | None = 16,
                   encoder: Encoder | None = None) -> DataFrame:
        """query (one of ``names``), rank, doc_id, doc_type and cosine of the nearest documents of each of ``vectors``.

        ``visits`` folders of each table are read for each vector, or with None one table as a whole. Ties go to the smaller doc_id.
        ``encoder`` is needed by an index of texts.
        """
        rows = self.read(spark)

        def compared(rows: DataFrame) -> DataFrame:
            return encode_column(rows, self.text_col, encoder) if self.text_col else rows

        if visits is None:
            return search(compared(rows.where("copy = 0")), names, top_k, lambda texts, mode: vectors)
        wanted = F.lit(False)
        for copy, folders in enumerate(self.nearest_folders(vectors, visits)):
            wanted = wanted | ((F.col("copy") == copy) & F.col("signature").isin(folders))
        # A document may come from every table, so the best top_k of them are among this many rows.
        found = search(compared(rows.where(wanted)), names, top_k * self.tables, lambda texts, mode: vectors)
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        return (found.select("query", "doc_id", "doc_type", "score").distinct().withColumn("rank", F.row_number().over(order))
                .where(F.col("rank") <= top_k).select("query", F.col("rank").cast("int"), "doc_id", "doc_type", "score"))

    def search(self, spark: SparkSession, queries: Sequence[str], encoder: Encoder, top_k: int = 5, visits: int | None = 16) -> DataFrame:
        """The nearest documents of each query text."""
        return self.neighbours(spark, queries, np.asarray(encoder(list(queries), "query"), dtype=np.float64), top_k, visits, encoder)
