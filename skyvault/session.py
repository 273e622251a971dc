"""Spark session settings and the shared work folder.

Jobs that persist state (history, vector store, streaming checkpoints) write
under the folder the cluster names in ``spark.checkpoint.dir``. The setting is
read from the session; only a local session without one gets a fresh
temporary folder, so a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Default run instant for jobs that take a run_ts (audit columns, load dates, single-load history).
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0)

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "skyvault") -> SparkSession:
    """Return a session configured for the warehouse (UTC, ANSI, AQE with skew-join)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in _SESSION_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs rely on (safe on an existing session)."""
    for k, v in _SESSION_CONF.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


_PARTITIONS, _PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INPUT_PER_PARTITION = 2 << 20


def fit_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let shuffles have enough partitions for ``input_bytes`` of Parquet files, so that a task's share doesn't grow with the input.

    Spark joins small partitions again, up to 16 MB unless the session names a size: sorted rows take many times their shuffled size.
    The number of partitions is only ever raised.
    """
    now = int(spark.conf.get(_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if (wanted := input_bytes // INPUT_PER_PARTITION) > now:
        spark.conf.set(_PARTITIONS, str(wanted))
    if spark.conf.get(_PARTITION_SIZE, None) is None:
        spark.conf.set(_PARTITION_SIZE, "16m")


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query when it ends, for jobs that run many queries, each of them once.

    Otherwise they stay on the executors' disks until the driver happens to collect its garbage.
    """
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_DROP_SHUFFLES) if before is None else spark.conf.set(_DROP_SHUFFLES, before)


_SCAN_SIZE = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_scans(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Let a task read at most ``size`` of files (but whole row groups), for queries whose tasks hold much more than they read."""
    before = spark.conf.get(_SCAN_SIZE)
    spark.conf.set(_SCAN_SIZE, size)
    try:
        yield
    finally:
        spark.conf.set(_SCAN_SIZE, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted state: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder (as in
    tests); a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for persisted state")
        set_local_checkpoint_dir(spark, tempfile.mkdtemp(prefix="skyvault-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def set_local_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name a checkpoint folder for a session that has none (local runs and tests)."""
    spark.sparkContext.setCheckpointDir(path)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    root = work_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if ":/" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Python UDFs pickle references to package functions, so executors need the
    package; it is zipped and shipped with ``addPyFile``, as ``--py-files``
    would on a cluster.
    """
    import shutil

    import skyvault
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(skyvault.__file__))
    out_dir = tempfile.mkdtemp(prefix="skyvault-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "skyvault"), "zip", root_dir=os.path.dirname(pkg_dir),
                                  base_dir="skyvault")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
