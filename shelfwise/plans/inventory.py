"""Point-of-sale inventory: how many units of each item each store holds.

Two feeds report stock changes: till lines exported as files (``change_lines``)
and a live message feed holding one JSON transaction per message
(``change_messages``). Physical counts (``stock_counts``) reset the baseline:
current stock is the newest count plus every effective change since it.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.time import floor_time
from shelfwise.operators.intervals import sum_in_intervals
from shelfwise.operators.publish import table_location, write_table
from shelfwise.operators.relational import cast_columns, latest_per_key
from shelfwise.session import prepare
from shelfwise.sources.tables import read_csv, read_table

# Change type codes and their names.
CHANGE_TYPES = {1: "sale", 2: "restock", 3: "shrinkage", 4: "bopis"}
# Name of the web shop, whose pick-up-in-store rows never touch shelf stock.
ONLINE_STORE_NAME = "online"
# Type code and quantity of the marker change written for every physical count.
MARKER_TYPE = -1
# Largest message the broker accepts, in bytes.
MAX_MESSAGE_BYTES = 262_144

CHANGE_COLUMNS = {
    "trans_id": "string", "item_id": "bigint", "store_id": "bigint",
    "date_time": "timestamp", "change_type_id": "int", "quantity": "int",
}
ITEM_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()),
                            T.StructField("quantity", T.IntegerType())])
# Body fields as received; ``items`` stays raw JSON so a list and a single
# object can both be read.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("trans_id", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("change_type_id", T.IntegerType()),
    T.StructField("items", T.StringType()),
])
# An ISO-8601 instant with a zone; seconds, their fraction and an offset's minutes are optional.
ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"


def normalize_trans_id(col: Column) -> Column:
    """Trim, drop one enclosing pair of braces, lower-case."""
    return F.lower(F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"(?s)^\{(.*)\}$", "$1"))


def _unbrace(df: DataFrame, source: str = "trans_id") -> DataFrame:
    return df.withColumn("trans_id", normalize_trans_id(F.col(source)))


def parse_instant(col: Column) -> Column:
    """Instant of an ISO-8601 text with a zone, else NULL."""
    with_seconds = F.regexp_replace(col, r"(T\d\d:\d\d)([Z+-])", "$1:00$2")
    return F.when(col.rlike(ISO_INSTANT), with_seconds.try_cast("timestamp"))


# ---------------------------------------------------------------- change feeds

def line_changes(lines: DataFrame) -> DataFrame:
    """Exported till lines as typed change rows (NULL item or quantity dropped)."""
    df = _unbrace(lines)
    df = df.filter(F.col("item_id").isNotNull() & F.col("quantity").isNotNull())
    return cast_columns(df, CHANGE_COLUMNS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse message bodies: one row per message with ``valid`` and ``items``.

    Valid bodies are JSON objects with trans_id, store_id, a zoned date_time and
    change_type_id, whose ``items`` is a list of {item_id, quantity} or a single
    such object. Other columns of ``messages`` are kept.
    """
    parsed = messages.withColumn("_m", F.from_json(F.col("body"), MESSAGE_SCHEMA))
    raw_items = F.ltrim(F.col("_m.items"))
    items = (F.when(raw_items.startswith("["), F.from_json(raw_items, T.ArrayType(ITEM_SCHEMA)))
             .when(raw_items.startswith("{"), F.array(F.from_json(raw_items, ITEM_SCHEMA))))
    parsed = parsed.select(
        *messages.columns,
        F.col("_m.trans_id").alias("_raw_trans_id"),
        F.col("_m.store_id").alias("store_id"),
        parse_instant(F.col("_m.date_time")).alias("date_time"),
        F.col("_m.change_type_id").alias("change_type_id"),
        items.alias("items"),
    )
    parsed = _unbrace(parsed, "_raw_trans_id").drop("_raw_trans_id")
    valid = (F.col("trans_id").isNotNull() & F.col("store_id").isNotNull()
             & F.col("date_time").isNotNull() & F.col("change_type_id").isNotNull()
             & F.col("items").isNotNull())
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def message_changes(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Item rows of valid parsed messages (NULL item or quantity dropped)."""
    rows = (parsed.filter("valid")
            .select("trans_id", "store_id", "date_time", "change_type_id", *keep,
                    F.explode("items").alias("item")))
    rows = rows.select("trans_id", F.col("item.item_id").alias("item_id"), "store_id", "date_time",
                       "change_type_id", F.col("item.quantity").alias("quantity"), *keep)
    rows = rows.filter(F.col("item_id").isNotNull() & F.col("quantity").isNotNull())
    return rows.select(*[F.col(c).cast(t).alias(c) for c, t in CHANGE_COLUMNS.items()], *keep)


def change_log(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """One typed row per (trans_id, item_id) from both feeds.

    Copies collapse; where they disagree the smallest
    (date_time, store_id, change_type_id, quantity) wins.
    """
    both = line_changes(lines).unionByName(message_changes(parse_messages(messages)))
    return latest_smallest(both)


def latest_smallest(changes: DataFrame) -> DataFrame:
    best = F.min(F.struct("date_time", "store_id", "change_type_id", "quantity")).alias("_c")
    out = changes.groupBy("trans_id", "item_id").agg(best)
    return cast_columns(out.select("trans_id", "item_id", "_c.*"), CHANGE_COLUMNS)


def effective_changes(changes: DataFrame, stores: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Changes that move shelf stock, with their type name.

    Known types at known stores, minus the web shop's buy-online-pick-up-in-store
    rows. ``stores`` is a small dimension: Catalyst broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    Columns in ``keep`` are passed on.
    """
    type_name = F.element_at(F.create_map(*[x for k, v in CHANGE_TYPES.items()
                                           for x in (F.lit(k), F.lit(v))]),
                             F.col("change_type_id"))
    store_flags = stores.select(
        F.col("store_id").cast("bigint").alias("store_id"),
        (F.lower(F.trim(F.col("name"))) == ONLINE_STORE_NAME).alias("_online"))
    known = changes.filter(F.col("change_type_id").isin(*CHANGE_TYPES))
    out = known.join(store_flags, "store_id")
    out = out.filter(~(F.col("_online") & (F.col("change_type_id") == 4)))
    return out.select("trans_id", F.col("item_id").cast("bigint"), F.col("store_id").cast("bigint"),
                      "date_time", type_name.alias("change_type"), F.col("quantity").cast("int"), *keep)


# ---------------------------------------------------------------- counts

def usable_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("quantity").isNotNull())


def latest_counts(counts: DataFrame) -> DataFrame:
    """Newest count per (store_id, item_id); ties go to the larger file row id."""
    best = latest_per_key(usable_counts(counts), ["store_id", "item_id"], ["date_time", "id"],
                          ["id", "employee_id", "date_time", "quantity"])
    return cast_columns(best, {"store_id": "bigint", "item_id": "bigint", "id": "bigint",
                               "employee_id": "bigint", "date_time": "timestamp", "quantity": "int"})


def count_markers(counts: DataFrame) -> DataFrame:
    """One zero-quantity change per distinct physical count, type ``-1``."""
    keys = usable_counts(counts).select(
        F.col("store_id").cast("bigint"), F.col("item_id").cast("bigint"), "date_time").distinct()
    return keys.select("store_id", "item_id", "date_time",
                       F.lit(None).cast("string").alias("trans_id"),
                       F.lit(MARKER_TYPE).cast("int").alias("change_type_id"),
                       F.lit(0).cast("int").alias("quantity"))


def current_inventory(latest: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest count plus the sum of effective changes at or after it."""
    summed = sum_in_intervals(changes, latest.select("store_id", "item_id", "date_time", "quantity"),
                              ["store_id", "item_id"], time="date_time", value="quantity",
                              start="date_time", sum_name="_change", last_name="_last")
    change = F.coalesce(F.col("_change"), F.lit(0)).cast("bigint")
    return summed.select(
        "store_id", "item_id", F.col("quantity").cast("int").alias("snapshot_quantity"),
        change.alias("change_quantity"),
        (F.col("quantity").cast("bigint") + change).alias("current_inventory"),
        F.greatest(F.col("date_time"), F.col("_last")).alias("date_time"))


def count_reconciliation(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Each count against the previous count plus the changes in between."""
    per_time = latest_per_key(usable_counts(counts), ["store_id", "item_id", "date_time"], ["id"],
                              ["quantity"])
    w = Window.partitionBy("store_id", "item_id").orderBy("date_time")
    pairs = (per_time.withColumn("previous_date_time", F.lag("date_time").over(w))
             .withColumn("previous_quantity", F.lag("quantity").over(w))
             .filter(F.col("previous_date_time").isNotNull()))
    summed = sum_in_intervals(changes, pairs, ["store_id", "item_id"], time="date_time",
                              value="quantity", start="previous_date_time", end="date_time",
                              sum_name="_change", last_name="_last")
    change = F.coalesce(F.col("_change"), F.lit(0)).cast("bigint")
    expected = F.col("previous_quantity").cast("bigint") + change
    return summed.select(
        F.col("store_id").cast("bigint"), F.col("item_id").cast("bigint"), "date_time",
        F.col("quantity").cast("int"), "previous_date_time",
        F.col("previous_quantity").cast("int"), change.alias("change_quantity"),
        expected.alias("expected"), (F.col("quantity").cast("bigint") - expected).alias("variance"))


def hourly_store_movement(changes: DataFrame) -> DataFrame:
    """Lines and signed units per store, UTC hour and change type."""
    out = (changes.withColumn("window_start", floor_time("date_time", 3600))
           .groupBy("store_id", "window_start", "change_type")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units")))
    return out.select(F.col("store_id").cast("bigint"), "window_start", "change_type", "lines", "units")


# ---------------------------------------------------------------- exports

def _message_body(trans_id: Column, store_id: Column, date_time: Column, change_type_id: Column,
                  items: Column) -> Column:
    doc = F.struct(trans_id.alias("trans_id"), store_id.alias("store_id"),
                   F.date_format(date_time, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("date_time"),
                   change_type_id.alias("change_type_id"), items.alias("items"))
    return F.to_json(doc, {"ignoreNullFields": "false"})


def pack_transactions(lines: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """One compact JSON message per transaction; oversized ones become one
    message per item, each with a one-element ``items`` list."""
    rows = line_changes(lines).distinct()
    per_item = rows.groupBy("trans_id", "item_id").agg(
        F.min("quantity").alias("quantity"), F.min("store_id").alias("store_id"),
        F.min("date_time").alias("date_time"), F.min("change_type_id").alias("change_type_id"))
    tx = per_item.groupBy("trans_id").agg(
        F.min("store_id").alias("store_id"), F.min("date_time").alias("date_time"),
        F.min("change_type_id").alias("change_type_id"),
        F.sort_array(F.collect_list(F.struct("item_id", "quantity"))).alias("items"))
    whole = _message_body(F.col("trans_id"), F.col("store_id"), F.col("date_time"),
                          F.col("change_type_id"), F.col("items"))
    tx = tx.withColumn("_body", whole)
    single = F.array(F.struct(F.lit(0).alias("part"), F.col("items").alias("items")))
    split = F.transform("items", lambda x, i: F.struct(i.alias("part"), F.array(x).alias("items")))
    parts = tx.withColumn("_p", F.explode(F.when(F.octet_length("_body") <= max_bytes, single)
                                          .otherwise(split)))
    body = F.when(F.col("_p.part") == 0, F.when(F.octet_length("_body") <= max_bytes, F.col("_body")))
    part_body = _message_body(F.col("trans_id"), F.col("store_id"), F.col("date_time"),
                              F.col("change_type_id"), F.col("_p.items"))
    return parts.select(
        "trans_id", F.col("_p.part").cast("int").alias("part"), F.col("store_id").cast("bigint"),
        "date_time", F.col("change_type_id").cast("int"),
        F.size("_p.items").cast("int").alias("n_items"),
        F.coalesce(body, part_body).alias("body"))


# Count files keep microseconds so a replay restores the exact count times.
COUNT_FILE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
COUNT_FILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("employee_id", T.LongType()), T.StructField("store_id", T.LongType()),
    T.StructField("date_time", T.TimestampType()), T.StructField("quantity", T.IntegerType()),
])


def export_count_files(counts: DataFrame, path: str) -> None:
    """Write counts as one CSV folder with a header per (store_id, date_time)."""
    once = latest_per_key(counts, ["id"], ["date_time"],
                          ["item_id", "employee_id", "store_id", "date_time", "quantity"])
    out = (once.select(*[F.col(f.name).cast(f.dataType) for f in COUNT_FILE_SCHEMA.fields])
           .withColumn("batch_store", F.col("store_id"))
           .withColumn("batch_time", F.date_format("date_time", "yyyyMMdd'T'HHmmssSSSSSS")))
    (out.repartition("batch_store", "batch_time").write.mode("overwrite").option("header", True)
     .option("partitionOverwriteMode", "static")  # batches of an earlier export go as well
     .option("timestampFormat", COUNT_FILE_TIME_FORMAT)
     .partitionBy("batch_store", "batch_time").csv(path))


def count_file_batches(spark: SparkSession, path: str) -> DataFrame:
    """Summary of exported count batches as read back: rows and NULL quantities."""
    back = read_csv(spark, path, COUNT_FILE_SCHEMA, COUNT_FILE_TIME_FORMAT)
    out = back.groupBy("store_id", "date_time").agg(
        F.count_distinct("id").alias("rows"),
        F.count_distinct(F.when(F.col("quantity").isNull(), F.col("id"))).alias("null_quantities"))
    return out.select(F.col("store_id").cast("bigint"), "date_time", "rows", "null_quantities")


# ---------------------------------------------------------------- jobs

def _sources(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "change_lines"),
            read_table(spark, source_dir, "change_messages"),
            read_table(spark, source_dir, "stores"))


def change_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    lines, messages, _ = _sources(spark, source_dir)
    return change_log(lines, messages)


def effective_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    lines, messages, stores = _sources(spark, source_dir)
    return effective_changes(change_log(lines, messages), stores)


def latest_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return latest_counts(read_table(spark, source_dir, "stock_counts"))


def count_markers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return count_markers(read_table(spark, source_dir, "stock_counts"))


def current_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute current inventory and replace the published ``current_inventory`` table."""
    prepare(spark)
    lines, messages, stores = _sources(spark, source_dir)
    changes = effective_changes(change_log(lines, messages), stores)
    latest = latest_counts(read_table(spark, source_dir, "stock_counts"))
    return write_table(current_inventory(latest, changes), "current_inventory")


def count_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    lines, messages, stores = _sources(spark, source_dir)
    changes = effective_changes(change_log(lines, messages), stores)
    return count_reconciliation(read_table(spark, source_dir, "stock_counts"), changes)


def hourly_store_movement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    lines, messages, stores = _sources(spark, source_dir)
    return hourly_store_movement(effective_changes(change_log(lines, messages), stores))


def store_export_to_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return pack_transactions(read_table(spark, source_dir, "change_lines"))


def count_file_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export counts as replayable CSV batches and return one row per batch."""
    prepare(spark)
    path = table_location(spark, "count_files")
    export_count_files(read_table(spark, source_dir, "stock_counts"), path)
    return count_file_batches(spark, path)
