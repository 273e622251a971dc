"""Current rows: the latest extract of each key.

Rows are shuffled by key first and sorted after that, in partitions of bounded
size; Spark would otherwise sort all rows of a scan task as well, to drop the
few that are older there. Keys here (booking, flight, customer ids) are
fine-grained, so a hot customer never lands in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str = "extracted_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (copies tie harmlessly)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.repartition(*keys).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once."""
    return df.distinct()
