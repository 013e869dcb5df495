"""Change-message ingest: parse, explode, drop late and repeated rows, append.

A valid message is late when its date_time is more than the lateness bound
earlier than the greatest date_time among valid messages with a smaller
sequence number. That rule depends only on sequence order, not on how the
feed is cut into micro-batches: each batch carries in the greatest date_time
of all earlier batches and computes the running maximum inside the batch.

The running maximum is a prefix maximum over sequence numbers. It is computed
in blocks of ``block`` consecutive sequence numbers: a window inside each
block, plus the maximum of all earlier blocks from a table with one row per
block, so no single task orders the whole batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans.inventory import message_changes, parse_messages
from shelfwise.session import prepare
from shelfwise.streaming.common import job_paths, read_batches, read_table_stream, run_until_drained, write_batch

# Messages more than this much older than the newest earlier message are late.
LATENESS = "1 hour"
LATENESS_SECONDS = 3600
SEQUENCE_BLOCK = 100_000

MESSAGE_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.LongType()), T.StructField("partition_id", T.IntegerType()),
    T.StructField("enqueued_time", T.TimestampType()), T.StructField("body", T.StringType()),
])
OUTPUT_SCHEMA = T.StructType([
    T.StructField("trans_id", T.StringType()), T.StructField("item_id", T.LongType()),
    T.StructField("store_id", T.LongType()), T.StructField("date_time", T.TimestampType()),
    T.StructField("change_type_id", T.IntegerType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("sequence_number", T.LongType()),
])
INVALID_SCHEMA = T.StructType([T.StructField("sequence_number", T.LongType()), T.StructField("body", T.StringType())])
MAX_SCHEMA = T.StructType([T.StructField("max_date_time", T.TimestampType())])
OUTPUT_COLUMNS = [f.name for f in OUTPUT_SCHEMA.fields]


def previous_max(valid: DataFrame, carry: DataFrame, block: int = SEQUENCE_BLOCK) -> DataFrame:
    """Add ``prev_max``: the greatest date_time of valid messages with a smaller
    sequence number, here or in earlier batches (``carry``, one row)."""
    v = valid.withColumn("_blk", F.floor(F.col("sequence_number") / block))
    inside = Window.partitionBy("_blk").orderBy("sequence_number").rowsBetween(Window.unboundedPreceding, -1)
    v = v.withColumn("_in", F.max("date_time").over(inside))
    blocks = v.groupBy("_blk").agg(F.max("date_time").alias("_bmax"))
    # One row per block of sequence numbers: the table is the batch size / block.
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_bmax").over(before)).select("_blk", "_before")
    v = v.join(blocks, "_blk").crossJoin(F.broadcast(carry))
    prev = F.greatest(F.col("_in"), F.col("_before"), F.col("max_date_time"))
    return v.withColumn("prev_max", prev).drop("_blk", "_in", "_before", "max_date_time")


def ingest_messages(messages: DataFrame, carry: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(item rows kept, invalid messages, new carried maximum) for one batch.

    Item rows are deduplicated within the batch: the smallest sequence number
    wins per (trans_id, item_id).
    """
    parsed = parse_messages(messages)
    valid = parsed.filter("valid")
    flagged = previous_max(valid, carry)
    late = F.col("date_time") < (F.col("prev_max") - F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS"))
    on_time = flagged.filter(~F.coalesce(late, F.lit(False)))
    rows = message_changes(on_time, keep=("sequence_number",))
    first = rows.groupBy("trans_id", "item_id").agg(
        F.min(F.struct("sequence_number", "store_id", "date_time", "change_type_id", "quantity")).alias("_r"))
    rows = first.select("trans_id", "item_id", "_r.store_id", "_r.date_time", "_r.change_type_id", "_r.quantity",
                        "_r.sequence_number")
    invalid = parsed.filter(~F.col("valid")).select("sequence_number", "body")
    new_max = valid.select("date_time").unionByName(carry.select(F.col("max_date_time").alias("date_time"))).agg(
        F.max("date_time").alias("max_date_time"))
    return rows, invalid, new_max


def ingest_all(messages: DataFrame) -> DataFrame:
    """The same rules over a whole table at once (the stream's final result)."""
    spark = messages.sparkSession
    carry = spark.createDataFrame([(None,)], MAX_SCHEMA)
    rows, _, _ = ingest_messages(messages, carry)
    return rows.select(*OUTPUT_COLUMNS)


def change_stream(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the ingest over ``stream`` until drained; return the change table."""
    changes_dir = posixpath.join(out_dir, "changes")
    invalid_dir = posixpath.join(out_dir, "invalid")
    state_dir = posixpath.join(out_dir, "max_date_time")

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        earlier_max = read_batches(s, state_dir, MAX_SCHEMA, before=batch_id).agg(
            F.max("max_date_time").alias("max_date_time"))
        rows, invalid, new_max = ingest_messages(batch, earlier_max)
        earlier = read_batches(s, changes_dir, OUTPUT_SCHEMA, before=batch_id)
        fresh = rows.join(earlier.select("trans_id", "item_id"), ["trans_id", "item_id"], "left_anti")
        write_batch(fresh.select(*OUTPUT_COLUMNS), changes_dir, batch_id)
        write_batch(invalid, invalid_dir, batch_id)
        write_batch(new_max.coalesce(1), state_dir, batch_id)

    run_until_drained(stream, process, checkpoint)
    return read_batches(spark, changes_dir, OUTPUT_SCHEMA)


def change_stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``change_messages`` into the change table."""
    prepare(spark)
    out_dir, checkpoint = job_paths(spark, "change_stream_ingest", source_dir)
    stream = read_table_stream(spark, source_dir, "change_messages", MESSAGE_SCHEMA)
    return change_stream(spark, stream, out_dir, checkpoint)
