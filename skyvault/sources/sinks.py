"""Sinks that write a whole result: full refresh, views and JSON. ``tables`` has those that change a stored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Fully refresh ``<root>/<layer>/<name>`` and return the table read back."""
    path = os.path.join(root, layer, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def export_json(df: DataFrame, path: str | None = None, cols: list[str] | None = None) -> DataFrame:
    """JSON object text per row (keys in column order, non-ASCII kept, NULL as null).

    With ``path``, also writes the rows as JSON-lines files to that folder.
    """
    cols = cols or df.columns
    out = df.select(*cols, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"))
    if path is not None:
        df.select(*cols).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return out
