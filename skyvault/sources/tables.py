"""Stored tables that change by partition: a batch writes the partitions it touches and leaves all other files alone.

Spark's dynamic partition overwrite replaces exactly the partitions that a write holds rows for, after all its tasks have
succeeded. A batch that is written again therefore replaces itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyvault.sources.files import exists

# Hashes in hexadecimal digits take half the space that Parquet's default compression leaves them.
COMPRESSION = "zstd"

BATCH = "load_batch"
KEY_PART = "key_part"


def write_partitions(df: DataFrame, path: str, columns: Sequence[str], replaced: str = "dynamic",
                     written: Mapping[str, Column] | None = None) -> None:
    """Write ``df`` partitioned by ``columns``, in place of those partitions of ``path`` that it has rows for, or of all if ``static``.

    With ``written`` the table has these columns and ``columns``, computed from ``df`` where rows are written, so that long values
    such as hashes aren't shuffled.
    """
    # Spark splits a partition that holds a large part of all rows over several tasks.
    rows = df.hint("rebalance", *columns)
    if written:
        rows = rows.select(*[c.alias(name) for name, c in written.items()], *columns)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", replaced).option("compression", COMPRESSION)
     .partitionBy(*columns).parquet(path))


def read_with_schema(df: DataFrame, path: str, partition: T.StructField) -> DataFrame:
    """The table at ``path`` with the columns of ``df``: those that older files lack are null, those that ``df`` lacks are left out."""
    fields = [f for f in df.schema if f.name != partition.name]
    return df.sparkSession.read.schema(T.StructType([*fields, partition])).parquet(path)


def stored_table(df: DataFrame, path: str) -> DataFrame | None:
    """The table at ``path`` with the columns of ``df``, or None if it doesn't exist."""
    return df.sparkSession.read.schema(df.schema).parquet(path) if exists(df.sparkSession, path) else None


def append_batch(path: str, rows: DataFrame, key: str | Sequence[str], batch: str) -> DataFrame:
    """Add the rows whose ``key`` no other batch has brought, as a partition of their own; return the table.

    Look-alike rows that share a new key are all added. Running a batch again replaces its own partition and adds nothing. Files of
    other batches stay as they are, also where ``rows`` has new columns or lacks old ones: the table returned has its columns.
    """
    keys, column = [key] if isinstance(key, str) else list(key), T.StructField(BATCH, T.StringType())
    if exists(rows.sparkSession, path):
        others = read_with_schema(rows, path, column).where(F.col(BATCH) != batch).select(*keys).distinct()
        rows = rows.join(others, keys, "left_anti").select(rows.columns)
    write_partitions(rows.withColumn(BATCH, F.lit(batch)), path, [BATCH])
    return read_with_schema(rows, path, column).drop(BATCH)


def upsert_rows(path: str, rows: DataFrame, key: str | Sequence[str], parts: int = 64, reset: bool = False) -> DataFrame:
    """Insert ``rows`` or replace those with the same ``key``; return the table.

    The table is partitioned by a hash of the key. Only partitions that hold a key of ``rows`` are read and written, so a small batch
    leaves most files alone. ``parts`` must stay the same for a table. With ``reset`` the table holds only ``rows`` afterwards.
    """
    keys, column = [key] if isinstance(key, str) else list(key), T.StructField(KEY_PART, T.IntegerType())
    placed = rows.withColumn(KEY_PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    if exists(rows.sparkSession, path) and not reset:
        touched = [r[0] for r in placed.select(KEY_PART).distinct().collect()]     # at most ``parts`` numbers
        others = read_with_schema(rows, path, column).where(F.col(KEY_PART).isin(touched))
        placed = others.join(rows.select(*keys).distinct(), keys, "left_anti").select(placed.columns).unionByName(placed)
    write_partitions(placed, path, [KEY_PART], "static" if reset else "dynamic")
    return read_with_schema(rows, path, column).drop(KEY_PART)
