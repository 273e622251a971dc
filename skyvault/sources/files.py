"""Small text files beside tables, on any store that Spark writes to: markers of finished work."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file(spark, path)
    return fs.exists(p)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """The length of all files at ``path``, 0 if there are none."""
    p, fs = _file(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    p, fs = _file(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    # Markers begin with "_", which Spark's own readers skip.
    p, fs = _file(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
