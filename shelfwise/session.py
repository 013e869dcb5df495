"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import os
import posixpath
import shutil
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock for all time arithmetic, adaptive
# execution for partition coalescing and skewed-join splitting, stream state on disk.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "shelfwise", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(JOB_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# What shuffled data adaptive execution may merge into one task, where ``bound_tasks`` applies.
TASK_BYTES = "4m"
# Settings that the current job changed, with their values before.
_BEFORE: dict[str, str | None] = {}


def bound_tasks(spark: SparkSession, tasks: int) -> None:
    """Deal shuffles of the current job to ``tasks`` tasks or more, and merge only small ones.

    Otherwise adaptive execution leaves about one task a core, so that each takes more memory
    the more data there is. The next job's ``prepare`` restores the session.
    """
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for key, value in ((initial, str(max(tasks, least))), ("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)):
        _BEFORE.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings a job needs (UTC, adaptive execution) and make
    the package importable in the Python workers."""
    while _BEFORE:
        key, value = _BEFORE.popitem()
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of the workers (once per context).

    Grouped pandas functions and pandas UDFs defined in the package are
    unpickled in the workers, which must import it; Spark distributes the
    archive to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="shelfwise-code-")
    archive = shutil.make_archive(os.path.join(out_dir, "shelfwise"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def warehouse_root(spark: SparkSession) -> str:
    """Folder for published tables: the session's warehouse directory."""
    root = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    return posixpath.join(_strip_scheme(root), "shelfwise")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    folder under the warehouse, which is shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = posixpath.join(warehouse_root(spark), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return _strip_scheme(root)
