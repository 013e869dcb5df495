"""Count-file ingest: keep the newest count per store and item, and emit markers.

Count files (CSV with a header, one batch per store and count time) arrive in
any order, some twice. Each micro-batch merges its newest counts into a keyed
table -- a count older than the stored one changes nothing -- and appends one
zero-quantity marker change per new distinct count.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.publish import key_bucket, path_exists
from shelfwise.operators.relational import latest_per_key
from shelfwise.plans.inventory import (COUNT_FILE_SCHEMA, COUNT_FILE_TIME_FORMAT, count_markers, latest_counts,
                                       usable_counts)
from shelfwise.streaming.common import limit_batches, read_batches, run_until_drained, write_batch

LATEST_COLUMNS = ["store_id", "item_id", "id", "employee_id", "date_time", "quantity"]
MARKER_COLUMNS = ["store_id", "item_id", "date_time", "trans_id", "change_type_id", "quantity"]
# Partitions of the newest-count table; a batch rewrites only those it touches.
COUNT_TABLE_BUCKETS = 16


def read_count_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream CSV count files under ``folder`` with the fixed count schema (see ``limit_batches``)."""
    reader = limit_batches(spark.readStream.schema(COUNT_FILE_SCHEMA), max_files_per_trigger)
    return (reader.option("header", True).option("timestampFormat", COUNT_FILE_TIME_FORMAT).csv(folder)
            .select(*[f.name for f in COUNT_FILE_SCHEMA.fields]))


def merge_newest(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge the batch's newest counts into the bucketed table at ``table``.

    Only buckets holding a key of the batch are read and rewritten, through a
    staging folder, because a path cannot be overwritten while it is read.
    """
    newest = latest_counts(batch).withColumn("bucket", key_bucket(["store_id", "item_id"], COUNT_TABLE_BUCKETS))
    if not path_exists(spark, table):
        newest.write.mode("overwrite").partitionBy("bucket").parquet(table)
        return
    buckets = [r.bucket for r in newest.select("bucket").distinct().collect()]
    current = spark.read.parquet(table).filter(F.col("bucket").isin(buckets))
    combined = current.select(*LATEST_COLUMNS, "bucket").unionByName(newest.select(*LATEST_COLUMNS, "bucket"))
    best = latest_per_key(combined, ["store_id", "item_id", "bucket"], ["date_time", "id"],
                          ["id", "employee_id", "date_time", "quantity"])
    staging = f"{table}__staging"
    best.select(*LATEST_COLUMNS, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table))


def ingest_count_stream(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the count ingest until drained; return the newest-count table."""
    latest_dir = posixpath.join(out_dir, "latest_counts")
    markers_dir = posixpath.join(out_dir, "markers")
    marker_schema = count_markers(spark.createDataFrame([], COUNT_FILE_SCHEMA)).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.persist()
        if usable_counts(batch).limit(1).count():
            merge_newest(s, latest_dir, batch)
        earlier = read_batches(s, markers_dir, marker_schema, before=batch_id)
        fresh = count_markers(batch).join(earlier.select("store_id", "item_id", "date_time"),
                                          ["store_id", "item_id", "date_time"], "left_anti")
        write_batch(fresh.select(*MARKER_COLUMNS), markers_dir, batch_id)
        batch.unpersist()

    run_until_drained(stream, process, checkpoint)
    if not path_exists(spark, latest_dir):
        return latest_counts(spark.createDataFrame([], COUNT_FILE_SCHEMA))
    return spark.read.parquet(latest_dir).select(*LATEST_COLUMNS)


def markers_table(spark: SparkSession, out_dir: str) -> DataFrame:
    marker_schema = count_markers(spark.createDataFrame([], COUNT_FILE_SCHEMA)).schema
    return read_batches(spark, posixpath.join(out_dir, "markers"), marker_schema)
