"""Incremental image catalogue: path, pixel size, label and bytes of image files.

New files under a root folder (one sub-folder per label) are picked up by a
``binaryFile`` stream; each run consumes what arrived since the last one and
appends it, uncompressed, to the catalogue. The pixel size is read from the
file header (JPEG start-of-frame or PNG header chunk), so no image is decoded.
"""

from __future__ import annotations

import posixpath
import re
import struct

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.publish import path_exists, table_location
from shelfwise.session import prepare, ship_package
from shelfwise.sources.tables import read_table, source_tag

BINARY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])
SIZE_TYPE = T.StructType([T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType())])
CATALOGUE_COLUMNS = ["path", "size", "label", "content"]
# Start-of-frame markers of baseline, progressive and other JPEG codings.
JPEG_FRAME_MARKERS = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Both sides at least this many pixels make an image "large".
LARGE_SIDE = 400


def header_size(data: bytes | None) -> tuple[int | None, int | None]:
    """(width, height) from a JPEG or PNG header, or (None, None)."""
    if not data:
        return None, None
    if data.startswith(PNG_SIGNATURE) and len(data) >= 24:
        w, h = struct.unpack(">II", data[16:24])
        return int(w), int(h)
    if not data.startswith(b"\xff\xd8"):
        return None, None
    i, n = 2, len(data)
    while i + 4 <= n:
        if data[i] != 0xFF:
            i += 1
            continue
        marker = data[i + 1]
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            i += 2
            continue
        if marker == 0xD9:
            break
        seg = struct.unpack(">H", data[i + 2:i + 4])[0]
        if marker in JPEG_FRAME_MARKERS and i + 9 <= n:
            h, w = struct.unpack(">HH", data[i + 5:i + 9])
            return int(w), int(h)
        i += 2 + seg
    return None, None


@F.pandas_udf(SIZE_TYPE)
def image_size(content: pd.Series) -> pd.DataFrame:
    sizes = [header_size(b) for b in content]
    return pd.DataFrame({"width": pd.array([s[0] for s in sizes], dtype="Int32"),
                         "height": pd.array([s[1] for s in sizes], dtype="Int32")})


def path_label(path_col: str, root: str) -> F.Column:
    """Name of the folder directly below ``root`` that holds the file."""
    prefix = re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/"))
    return F.regexp_extract(F.col(path_col), rf"{prefix}/([^/]+)/[^/]+$", 1)


def catalogue_rows(files: DataFrame, root: str) -> DataFrame:
    ship_package(files.sparkSession)
    return files.select("path", image_size("content").alias("size"), path_label("path", root).alias("label"),
                        "content")


def ingest_images(spark: SparkSession, root: str, target: str, checkpoint: str, glob: str = "*.jpg") -> DataFrame:
    """Append images that arrived under ``root`` since the last run to the
    uncompressed Parquet catalogue at ``target``; return the whole catalogue."""
    files = (spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
             .option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root))
    query = (catalogue_rows(files, root).writeStream.format("parquet").option("compression", "none")
             .option("checkpointLocation", checkpoint).option("path", target)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, target):
        return spark.createDataFrame([], T.StructType([
            T.StructField("path", T.StringType()), T.StructField("size", SIZE_TYPE),
            T.StructField("label", T.StringType()), T.StructField("content", T.BinaryType())]))
    return spark.read.parquet(target).select(*CATALOGUE_COLUMNS)


def label_counts(images: DataFrame, min_side: int = LARGE_SIDE) -> DataFrame:
    """Images per label, and images with both sides at least ``min_side``."""
    large = (F.col("size.width") >= min_side) & (F.col("size.height") >= min_side)
    return images.groupBy("label").agg(F.count(F.lit(1)).alias("images"),
                                       F.count_if(large).alias("large_images"))


# ---------------------------------------------------------------- jobs

PHOTO_ROOT = "/landing/photos"
CATALOGUE = "image_catalogue"


def image_catalogue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the photos of table ``images`` that this source's catalogue doesn't have yet,
    uncompressed, and return the whole catalogue (one run at a time). Files outside a label folder or without an image
    ending are no photos; broken ones stay with an unknown size."""
    prepare(spark)
    files = read_table(spark, source_dir, "images").where(F.col("path").rlike(r"(?i)\.(jpe?g|png)$"))
    new = catalogue_rows(files, PHOTO_ROOT).where("label <> ''")
    target = table_location(spark, posixpath.join(CATALOGUE, source_tag(source_dir)))
    if path_exists(spark, target):
        new = new.join(spark.read.parquet(target).select("path"), "path", "left_anti")
    new.select(*CATALOGUE_COLUMNS).write.mode("append").option("compression", "none").parquet(target)
    return spark.read.parquet(target).select(*CATALOGUE_COLUMNS)


def image_label_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Photos and large photos per label."""
    return label_counts(image_catalogue_job(spark, source_dir))
