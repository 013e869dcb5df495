"""Typed scans of Parquet tables and raw files.

Every reader returns a lazy DataFrame, so filters and column selections the
jobs apply afterwards are pushed into the file scan by Catalyst.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (one Parquet file or folder)."""
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


def source_tag(source_dir: str) -> str:
    """Short stable name for a source folder, so each source has its own state and models."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan a source table by name, or a catalog table when ``source_dir`` is empty."""
    if not source_dir:
        return spark.table(name)
    return spark.read.parquet(table_path(source_dir, name))


def read_csv(spark: SparkSession, paths, schema: StructType | str,
             timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Multi-file CSV scan with a header row and a declared schema (no inference)."""
    return (spark.read.option("header", True)
            .option("timestampFormat", timestamp_format)
            .schema(schema).csv(paths))


def read_json(spark: SparkSession, paths, schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines scan; pass a schema in production to skip the inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def read_binary(spark: SparkSession, root: str, glob: str = "*.jpg") -> DataFrame:
    """One row per file below ``root``: path, modificationTime, length, content."""
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", glob)
            .load(root))
