"""Steps that several operators share: passes over texts, tables kept between jobs, connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyvault.session import ship_package, work_root

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, a file or a folder of files, on any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df`` inside the tasks; no shuffle."""
    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from fn(batch)

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, pa.Array]], added: str) -> DataFrame:
    """``df`` with the columns that ``fn`` computes for each Arrow batch, one value for each row.

    ``added`` names and types them; columns of ``df`` with the same names are replaced, all others pass through.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    old = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                got = fn(batch)
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in old] + [got[f.name] for f in new],
                                                 names=[batch.schema.names[i] for i in old] + [f.name for f in new])

    return df.mapInArrow(run, StructType([df.schema[i] for i in old] + list(new)))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own under the cluster's shared work folder."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps start from the files: a lost executor costs no more than its own tasks, and a table that is used
    twice is computed once. Spark drops the write's shuffle files when it is done, so disks hold one step's at a time.
    """
    spark = df.sparkSession
    path, before = new_folder(spark, name), spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def spread_key(*cols: str) -> Column:
    """A join key computed from ``cols`` after an aggregation.

    Spark then shuffles the aggregated side again instead of joining it in place, which lets it split the other
    side's partition where one key is very frequent.
    """
    return F.xxhash64(*cols)


def with_minimum(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with m, the smallest of u and all its v; a very frequent u may be split over tasks."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("least_u"), F.least("u", "m").alias("m"), spread_key("u").alias("k"))
    return (edges.withColumn("k", spread_key("u")).join(least, "k")
            .where(F.col("u") == F.col("least_u")).select("u", "v", "m"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with ``edges`` (u, v): each node that has an edge, and its root.

    The root is the component's smallest node. Rounds of large-star and small-star steps turn each component into
    a star; every round is linear in the number of edges, and a logarithmic number of rounds is enough.
    """
    two = F.struct
    stars = keep(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .distinct(), "edges")
    while True:
        roots = stars.select(F.col("v").alias("u")).distinct()
        counts = stars.groupBy("u").agg(F.count("*").alias("n"))
        unsettled = counts.where("n > 1").select("u").unionByName(counts.join(roots, "u", "left_semi").select("u"))
        if unsettled.isEmpty():
            nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return nodes.unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        both = stars.select(F.explode(F.array(two(F.col("u"), F.col("v")),
                                              two(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        large = with_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = with_minimum(large)
        stars = keep(small.select(F.explode(F.array(two(F.col("v").alias("u"), F.col("m").alias("v")),
                                                    two(F.col("u"), F.col("m").alias("v")))).alias("e"))
                     .select("e.*").where("u <> v").distinct(), "edges")
