"""Pickup features maintained from a stream of trips.

Each micro-batch drops trips already seen (exact repeats, possibly from an
earlier batch), appends the new ones to a trip log partitioned by pickup
date, and recomputes only the (zone, window) keys the new trips fall in, from
the log, before merging them into the feature table by (zip, ts). Windows that
gain trips are updated in place, and the final table equals the batch
``trip_pickup_features`` over the same trips.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.publish import merge_at_path, path_exists
from shelfwise.plans.trips import PICKUP_COLUMNS, pickup_features
from shelfwise.session import prepare
from shelfwise.streaming.common import job_paths, read_table_stream, run_until_drained

TRIP_SCHEMA = T.StructType([
    T.StructField("tpep_pickup_datetime", T.TimestampType()), T.StructField("tpep_dropoff_datetime", T.TimestampType()),
    T.StructField("trip_distance", T.DoubleType()), T.StructField("fare_amount", T.DoubleType()),
    T.StructField("pickup_zip", T.IntegerType()), T.StructField("dropoff_zip", T.IntegerType()),
])
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
# A 1-hour window sliding by 15 minutes: a pickup reaches windows ending up to this late.
WINDOW_SECONDS = 3600


def _pickup_day(col="tpep_pickup_datetime"):
    return F.to_date(F.col(col))


def apply_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    log_path = posixpath.join(root, "trip_log")
    table_path = posixpath.join(root, "pickup_features")
    trips = batch.select(*TRIP_COLUMNS).distinct().withColumn("pickup_day", _pickup_day()).persist()
    days = [r.pickup_day for r in trips.select("pickup_day").distinct().collect()]
    if not days:
        trips.unpersist()
        return
    if path_exists(spark, log_path):
        seen = spark.read.parquet(log_path).filter(F.col("pickup_day").isin(days) & (F.col("batch_id") < batch_id))
        new = trips.join(seen.select(*TRIP_COLUMNS, "pickup_day"), [*TRIP_COLUMNS, "pickup_day"], "left_anti")
    else:
        new = trips
    # Rebalanced, so that a day's trips lie in few files.
    (new.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "pickup_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "pickup_day").parquet(log_path))
    touched = pickup_features(new.select(*TRIP_COLUMNS)).select("zip", "ts").distinct()
    # Trips that can fall in a touched window: same zone, pickup within an hour before a window end.
    log = spark.read.parquet(log_path)
    span_days = [r.d for r in touched.select(F.explode(F.sequence(
        F.to_date(F.timestamp_seconds(F.col("ts") - WINDOW_SECONDS)), F.to_date(F.timestamp_seconds("ts")))).alias("d"))
        .distinct().collect()]
    nearby = log.filter(F.col("pickup_day").isin(span_days)).select(*TRIP_COLUMNS)
    fresh = pickup_features(nearby).join(touched, ["zip", "ts"], "left_semi")
    merge_at_path(fresh.select(*PICKUP_COLUMNS), table_path, ["zip", "ts"], partition_by=["yyyy_mm"])
    trips.unpersist()


def trip_feature_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                        processing_time: str | None = None) -> DataFrame:
    def process(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, root, batch_id)

    run_until_drained(stream, process, checkpoint, processing_time=processing_time)
    path = posixpath.join(root, "pickup_features")
    if not path_exists(spark, path):
        return pickup_features(spark.createDataFrame([], TRIP_SCHEMA))
    return spark.read.parquet(path).select(*PICKUP_COLUMNS)


def trip_features_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    root, checkpoint = job_paths(spark, "trip_features_stream", source_dir)
    stream = read_table_stream(spark, source_dir, "trips", TRIP_SCHEMA)
    return trip_feature_stream(spark, stream, root, checkpoint)
