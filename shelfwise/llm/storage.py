"""Intermediate tables of multi-step jobs, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import prepare, warehouse_root

BATCH_BYTES = 1 << 20
#: Whether Spark removes the shuffle files of a query at its end.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ready(spark: SparkSession) -> SparkSession:
    """Session settings of these operators: the library's own, and Arrow batches
    bounded in bytes, so that a run of very long texts can't fill a Python worker."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


class Workspace:
    """A folder of its own for the tables one run writes between its steps.

    Writing a step cuts its lineage: later steps read files that outlive any
    executor. So the step's shuffle files go as soon as it is written; else those of
    all steps would fill the disks until the driver happens to collect its garbage. The folder lies in ``spark.checkpoint.dir``, or in the warehouse
    where no such folder is set. ``close`` removes every table but those saved
    with ``keep``, which the caller's result still reads.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = ready(spark)
        root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
                or warehouse_root(spark))
        self.root = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self.written: list[str] = []

    def save(self, df: DataFrame, name: str, keep: bool = False) -> DataFrame:
        path = f"{self.root}/{len(self.written)}-{name}"
        self.written.append("" if keep else path)
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in filter(None, self.written):
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        self.written = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.close()
