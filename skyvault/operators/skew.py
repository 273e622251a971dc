"""Joins on keys where one value may hold a large share of the rows.

``salted_left_join`` keeps every row of a large, skewed left side and
attaches at most one matching row of a dimension. Hot keys are found with a
partial (map-side) count over the join key; a key is hot when it holds more
than ``hot_fraction`` of the rows, so there are at most ``1 / hot_fraction``
of them and that list is safe to broadcast. Rows with a hot key are spread
over ``buckets`` salt values (chosen by hashing a row-unique column, so a
retried task salts the same way), and only the matching dimension rows are
replicated once per salt value. Other keys join unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, hot_fraction: float = 0.01) -> DataFrame:
    """Keys holding more than ``hot_fraction`` of the non-NULL rows (at most 1 / hot_fraction keys)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (counts.crossJoin(total).where(F.col("_n") > F.col("_total") * hot_fraction)
            .select(key).withColumn("_hot", F.lit(True)))


def salted_left_join(big: DataFrame, small: DataFrame, key: str, salt_by: str, buckets: int = 32,
                     hot_fraction: float = 0.01, hot_from: DataFrame | None = None) -> DataFrame:
    """``big LEFT JOIN small USING (key)`` where ``small`` has at most one row per key.

    ``hot_from`` is a cheaper relation carrying the same key to count hot keys
    on (say the raw extract's key column instead of a derived table); any key
    set gives the same result, only the spread of the work changes.
    """
    hot = F.broadcast(hot_keys(hot_from if hot_from is not None else big, key, hot_fraction))
    b = big.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(salt_by)), F.lit(buckets))).otherwise(F.lit(0)))
    s = small.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                           .otherwise(F.array(F.lit(0)))))
    return b.drop("_hot").join(s.drop("_hot"), [key, "_salt"], "left").drop("_salt")
