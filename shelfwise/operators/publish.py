"""Published tables: overwrite, append, keyed merge and clustered rewrite on Parquet.

Tables live under the session warehouse (``shelfwise.session.warehouse_root``) and
are registered as external catalog tables, so they can be read by name or SQL.
Every replacement of a table is a version in a folder of its own, so results read
from an earlier one stay readable; old versions stay until their owner removes them.

Plain Parquet has no transaction log, so a merge stages the affected partitions
in a sibling folder first and then swaps only those partitions in with a dynamic
partition overwrite. That gives single-writer semantics: one job refreshes a
table at a time, and changes the newest version in place.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import warehouse_root
from shelfwise.sources.tables import source_tag

DATABASE = "shelfwise"


def table_location(spark: SparkSession, name: str) -> str:
    return posixpath.join(warehouse_root(spark), name)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none where it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created (never a caller's path)."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, name: str, path: str,
                   properties: dict[str, str] | None = None) -> None:
    """Register (or re-register) an external Parquet table over ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    spark.sql(f"DROP TABLE IF EXISTS {DATABASE}.{name}")
    props = ""
    if properties:
        body = ", ".join(f"{_sql_literal(k)} = {_sql_literal(v)}" for k, v in properties.items())
        props = f" TBLPROPERTIES ({body})"
    spark.sql(f"CREATE TABLE {DATABASE}.{name} USING parquet LOCATION {_sql_literal(path)}{props}")
    if spark.sql(f"SHOW CREATE TABLE {DATABASE}.{name}").first()[0].find("PARTITIONED BY") >= 0:
        spark.sql(f"ALTER TABLE {DATABASE}.{name} RECOVER PARTITIONS")


def write_table(df: DataFrame, name: str, *, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), compression: str | None = None,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Replace table ``name`` (data and schema) with ``df`` and return it as stored.

    ``cluster_by`` range-partitions rows on those columns and sorts each file by
    them, so Parquet min/max statistics skip row groups for filters on them. Several
    columns count alike (see ``interleaved_rank``): a filter on any one of them skips.
    """
    spark = df.sparkSession
    root = table_location(spark, name)
    version = _new_version()
    path = posixpath.join(root, version)
    writer = (clustered(df, partition_by, cluster_by) if cluster_by else df).write.format("parquet")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _mark_saved(spark, root, version)
    register_table(spark, name, path, properties)
    return spark.read.parquet(path).select(*df.columns)


def clustered(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Order ``df`` for files of neighbouring rows (see ``write_table``)."""
    if len(cluster_by) == 1:
        order = [*partition_by, *cluster_by]
        return df.repartitionByRange(*order).sortWithinPartitions(*order)
    # A column of its own: a sort by an expression computes it again in every comparison.
    rank = "rank" + "_" * max(map(len, df.columns))  # a name that no column has
    order = [*partition_by, rank, *cluster_by]
    ranked = df.withColumn(rank, interleaved_rank(df, cluster_by))
    return ranked.repartitionByRange(*order).sortWithinPartitions(*order).drop(rank)


def interleaved_rank(df: DataFrame, columns: Sequence[str], bits: int = 6) -> Column:
    """Sort key that keeps rows close together which are close in every one of ``columns``.

    The distinct values of each column are cut into at most ``2 ** bits`` ranges by Spark's
    range partitioning, whose first values are all that reaches the driver. The key alternates
    between the bits of the columns' range numbers, highest first; NULL is in range 0.
    """
    key = F.lit(0).cast("bigint")
    for at, name in enumerate(columns):
        values = df.select(F.col(name).alias("value")).filter(F.col("value").isNotNull()).distinct()
        parts = values.repartitionByRange(2 ** bits, "value").groupBy(F.spark_partition_id().alias("part"))
        firsts = [r.value for r in parts.agg(F.min("value").alias("value")).sort("value").collect()]
        # Where each bit of this column's range number stands in the key.
        places = [bit * len(columns) + len(columns) - 1 - at for bit in range(bits)]
        parts_of_key = [sum((number >> bit & 1) << place for bit, place in enumerate(places))
                        for number in range(max(1, len(firsts)))]
        key = key + _of_range(F.col(name), [F.lit(x).cast(df.schema[name].dataType) for x in firsts], parts_of_key)
    return key


def _of_range(value: Column, firsts: Sequence[Column], results: Sequence[int]) -> Column:
    """The result of the range that holds ``value``, found by halving; NULL is in the first."""
    if len(results) == 1:
        return F.lit(results[0]).cast("bigint")
    half = len(results) // 2
    return (F.when(value >= firsts[half], _of_range(value, firsts[half:], results[half:]))
            .otherwise(_of_range(value, firsts[:half], results[:half])))


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _mark_saved(spark: SparkSession, root: str, version: str) -> None:
    fs, mark = _hadoop_path(spark, posixpath.join(root, "_saved", version))
    fs.create(mark).close()


def _newest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest version below ``root`` that was written to its end, if any."""
    fs, marks = _hadoop_path(spark, posixpath.join(root, "_saved"))
    if not fs.exists(marks):
        return None
    return posixpath.join(root, max(s.getPath().getName() for s in fs.listStatus(marks)))


def _models_root(spark: SparkSession, name: str, source_dir: str) -> str:
    return posixpath.join(table_location(spark, "_models"), name, source_tag(source_dir))


def save_models(spark: SparkSession, name: str, source_dir: str, parts: dict) -> str:
    """Save the parts of one fit on ``source_dir`` (models, or writers of the tables that
    belong to them) in a folder of their own, so that fits running at the same time don't
    meet. The fit counts as saved once its mark is written."""
    version = _new_version()
    root = _models_root(spark, name, source_dir)
    for part, model in parts.items():
        model.save(posixpath.join(root, version, part))
    _mark_saved(spark, root, version)
    return posixpath.join(root, version)


def newest_models(spark: SparkSession, name: str, source_dir: str) -> str | None:
    """Folder of the newest complete fit on ``source_dir`` saved under ``name``, if any."""
    return _newest_version(spark, _models_root(spark, name, source_dir))


def append_table(df: DataFrame, name: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add rows to table ``name``, matching columns by name; a table that isn't there is made."""
    spark = df.sparkSession
    path = _newest_version(spark, table_location(spark, name))
    if path is None:
        return write_table(df, name, partition_by=partition_by)
    columns = spark.read.parquet(path).columns
    df.select(*columns).write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The newest version of table ``name``, also one that another session wrote."""
    path = _newest_version(spark, table_location(spark, name))
    if path is None:
        raise ValueError(f"No table {name} has been published")
    return spark.read.parquet(path)


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Stable hash bucket of a key, used to partition keyed tables for merges."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_into(updates: DataFrame, name: str, keys: Sequence[str], *,
               partition_by: Sequence[str], properties: dict[str, str] | None = None) -> DataFrame:
    """Upsert ``updates`` into table ``name`` by ``keys`` (see ``merge_at_path``).

    The updates are computed once and staged, however often the merge reads them.
    """
    spark = updates.sparkSession
    root = table_location(spark, name)
    path = _newest_version(spark, root)
    if path is None:
        return write_table(updates, name, partition_by=partition_by, properties=properties)
    staging = f"{path}__updates_{uuid.uuid4().hex}"
    updates.write.parquet(staging)
    staged = spark.read.schema(updates.schema).parquet(staging)
    merged = merge_at_path(staged, path, keys, partition_by=partition_by)
    remove_own_folder(spark, staging)
    register_table(spark, name, path, properties)
    return merged


def merge_at_path(updates: DataFrame, path: str, keys: Sequence[str], *,
                  partition_by: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into the Parquet table at ``path`` by ``keys``.

    Rows whose key is in ``updates`` are replaced, new keys inserted, and all
    other rows kept. The partition columns must be a function of the key, so a
    key's old and new rows share a partition; only partitions that receive
    updates are read and rewritten, the others are not touched. Applying the
    same updates twice gives the same table.
    """
    spark = updates.sparkSession
    columns = updates.columns
    if not path_exists(spark, path):
        updates.write.mode("overwrite").format("parquet").partitionBy(*partition_by).save(path)
        return spark.read.parquet(path).select(*columns)
    # Touched partition values: at most one row per partition of the table.
    touched = updates.select(*partition_by).distinct().collect()
    current = spark.read.parquet(path)
    cond = None
    for row in touched:
        term = None
        for col in partition_by:
            value = row[col]
            t = F.col(col).isNull() if value is None else (F.col(col) == F.lit(value))
            term = t if term is None else term & t
        cond = term if cond is None else cond | term
    if cond is None:
        return current.select(*columns)
    affected = current.filter(cond)
    kept = affected.join(updates.select(*keys), list(keys), "left_anti")
    merged = kept.select(*columns).unionByName(updates.select(*columns))
    staging = f"{path}__staging_{uuid.uuid4().hex}"
    merged.write.mode("overwrite").format("parquet").partitionBy(*partition_by).save(staging)
    (spark.read.parquet(staging).select(*columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").format("parquet")
     .partitionBy(*partition_by).save(path))
    remove_own_folder(spark, staging)
    return spark.read.parquet(path).select(*columns)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` for the rest of the session."""
    df.createOrReplaceTempView(name)
    return df
