"""Generic operators on small frames built by the tests."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import publish, series
from shelfwise.operators.relational import between_times, latest_per_key


def test_per_series_runs_in_date_order(spark):
    df = spark.createDataFrame([Row(k=1, d=3, v=1.0), Row(k=1, d=1, v=2.0), Row(k=2, d=1, v=5.0),
                                Row(k=1, d=2, v=None)])

    def cumulative(pdf):
        pdf["total"] = pdf["v"].fillna(0).cumsum()
        return pdf

    out = series.per_series(df, ["k"], "d", cumulative, [T.StructField("total", T.DoubleType())])
    got = {(r.k, r.d): r.total for r in out.collect()}
    assert got == {(1, 1): 2.0, (1, 2): 2.0, (1, 3): 3.0, (2, 1): 5.0}


def test_streak_and_remaining_sum(spark):
    df = spark.createDataFrame([Row(k=1, d=i, s=v, g=g) for i, (v, g) in
                                enumerate([(3, None), (0, 10.0), (0, 5.0), (2, None), (0, 1.0)])])
    out = df.select("d", series.streak(F.col("s") == 0, ["k"], "d").alias("st"),
                    series.remaining_sum(F.col("g"), ["k"], "d").alias("rest")).orderBy("d").collect()
    assert [r.st for r in out] == [0, 1, 2, 0, 1]
    assert [r.rest for r in out] == [16.0, 6.0, 1.0, 1.0, 0.0]


def test_latest_per_key_breaks_ties(spark):
    df = spark.createDataFrame([Row(k=1, t=1, i=5, v="a"), Row(k=1, t=2, i=1, v="b"), Row(k=1, t=2, i=3, v="c"),
                                Row(k=2, t=0, i=0, v=None)])
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "i"], ["v"]).collect()}
    assert got == {1: "c", 2: None}


def test_between_times_is_half_open(spark):
    df = spark.createDataFrame([Row(t=dt.datetime(2026, 1, d)) for d in (1, 2, 3)])
    got = [r.t.day for r in between_times(df, "t", "2026-01-02", "2026-01-03").collect()]
    assert got == [2]


def test_merge_replaces_inserts_keeps_and_repeats(spark):
    base = spark.createDataFrame([Row(k=i, v=i * 10) for i in range(6)]).withColumn(
        "b", publish.key_bucket(["k"], 4))
    publish.write_table(base, "merge_probe", partition_by=["b"])
    upd = spark.createDataFrame([Row(k=1, v=-1), Row(k=9, v=90)]).withColumn("b", publish.key_bucket(["k"], 4))
    once = sorted((r.k, r.v) for r in publish.merge_into(upd, "merge_probe", ["k"], partition_by=["b"]).collect())
    twice = sorted((r.k, r.v) for r in publish.merge_into(upd, "merge_probe", ["k"], partition_by=["b"]).collect())
    assert once == twice == [(0, 0), (1, -1), (2, 20), (3, 30), (4, 40), (5, 50), (9, 90)]
    assert spark.table("shelfwise.merge_probe").count() == 7


def test_results_stay_readable_after_a_table_is_replaced(spark):
    first = publish.write_table(spark.range(3), "replaced_probe")
    second = publish.write_table(spark.range(10, 12), "replaced_probe")
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    assert sorted(r.id for r in second.collect()) == [10, 11]
    assert spark.table("shelfwise.replaced_probe").count() == 2
    assert publish.read_published(spark, "replaced_probe").count() == 2


def test_append_makes_the_table_then_adds_by_name(spark):
    publish.append_table(spark.createDataFrame([Row(a=1, b="x")]), "append_probe")
    out = publish.append_table(spark.createDataFrame([Row(b="y", a=2)]), "append_probe")
    assert sorted((r.a, r.b) for r in out.collect()) == [(1, "x"), (2, "y")]


@pytest.fixture
def small_files(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "250")
    yield
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_clustered_files_are_skipped_by_each_column(spark, small_files):
    day = F.date_add(F.lit("2026-01-01").cast("date"), (F.xxhash64("id") % 100).cast("int"))
    category = F.when(F.col("id") % 50 > 0, F.concat(F.lit("c"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(20))))
    rows = spark.range(16000).select("id", day.alias("day"), category.alias("category"))
    publish.write_table(rows, "clustered", cluster_by=["day", "category"])
    stored = publish.read_published(spark, "clustered")
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 16000
    files = {f: pq.read_metadata(f.removeprefix("file:")).row_group(0) for f in (
        r[0] for r in stored.select(F.input_file_name()).distinct().collect())}
    assert len(files) >= 60
    for column, value in ((1, dt.date(2026, 1, 20)), (2, "c7")):
        spans = [g.column(column).statistics for g in files.values()]
        read = [s for s in spans if s.has_min_max and s.min <= value <= s.max]
        assert 0 < len(read) <= len(files) / 3


def test_interleaved_rank_of_empty_and_constant_columns(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1)], "a string, b int")
    assert {r[0] for r in rows.select(publish.interleaved_rank(rows, ["a", "b"])).collect()} == {0}
    empty = rows.limit(0)
    assert publish.write_table(empty, "clustered_empty", cluster_by=["a", "b"]).count() == 0


def test_clustering_sorts_by_plain_columns(spark):
    """A sort by an expression would compute it in every comparison."""
    rows = spark.createDataFrame([(k, k % 7, None if k % 5 == 0 else str(k % 3)) for k in range(50)], "m int, a int, b string")
    plan = publish.clustered(rows, ["m"], ["a", "b"])._jdf.queryExecution().optimizedPlan().toString().splitlines()
    arranged = [line for line in plan if "Sort [" in line or "RepartitionByExpression [" in line]
    assert len(arranged) == 2 and not any("CASE" in line or "lambda" in line for line in arranged)
