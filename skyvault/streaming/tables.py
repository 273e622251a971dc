"""Epoch-versioned tables for exactly-once ``foreachBatch`` sinks.

Micro-batch ``e`` writes version ``e`` of a table from version ``e - 1`` plus
its batch, then marks it complete. A batch replayed after a failure (Spark
reuses the epoch id) rewrites the same version from the same inputs, so
nothing is counted twice; readers take the newest complete version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


class EpochTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _version_dir(self, epoch: int) -> str:
        return os.path.join(self.path, f"epoch={epoch:09d}")

    def _complete(self, epoch: int) -> bool:
        p, fs = _fs(self.spark, os.path.join(self._version_dir(epoch), "_COMPLETE"))
        return fs.exists(p)

    def epochs(self) -> list[int]:
        p, fs = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("epoch=") and self._complete(int(name.split("=")[1])):
                out.append(int(name.split("=")[1]))
        return sorted(out)

    def read_before(self, epoch: int) -> DataFrame | None:
        """The newest complete version older than ``epoch`` (the input of batch ``epoch``)."""
        older = [e for e in self.epochs() if e < epoch]
        if not older:
            return None
        return self.spark.read.parquet(os.path.join(self._version_dir(older[-1]), "data"))

    def read(self) -> DataFrame | None:
        e = self.epochs()
        return None if not e else self.spark.read.parquet(os.path.join(self._version_dir(e[-1]), "data"))

    def write(self, epoch: int, df: DataFrame) -> None:
        d = self._version_dir(epoch)
        df.write.mode("overwrite").parquet(os.path.join(d, "data"))
        p, fs = _fs(self.spark, os.path.join(d, "_COMPLETE"))
        fs.create(p, True).close()
