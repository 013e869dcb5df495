"""Nearest neighbours by inner product from robust-pruned graphs, one per shard.

Distinct vectors are dealt to shards of a fixed size, each with its own graph; a
vector that comes many times stands once, with as many of its ids as a result can
show. Every block of queries then searches every shard, and the best of all shards
make the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.storage import Workspace
from shelfwise.llm.vector_graph import beam_search, build, entry_points, lifted
from shelfwise.llm.vectors import matrix, usable
from shelfwise.sources.tables import read_table

NEIGHBOURS = 20
SHARD_VECTORS = 12_000
QUERY_BLOCK = 1_024
SEARCH_WIDTH = 160
SHARD = "width int, shard int, ids array<array<long>>, vectors binary, graph binary"


def _build(table: pa.Table) -> pa.Table:
    vectors = matrix(table["embedding"])
    return pa.table({"width": table["width"][:1], "shard": table["shard"][:1],
                     "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                     "vectors": [vectors.tobytes()], "graph": [build(lifted(vectors)).tobytes()]})


def _block(table: pa.Table) -> pa.Table:
    return pa.table({"width": table["width"][:1], "queries": pa.array([table["vec_id"].to_pylist()], pa.list_(pa.int64())),
                     "wanted": [matrix(table["embedding"]).tobytes()]})


def _search(batches, count: int):
    for batch in batches:
        for row in batch.to_pylist():
            vectors = np.frombuffer(row["vectors"]).reshape(-1, row["width"])
            queries = np.frombuffer(row["wanted"]).reshape(-1, row["width"])
            x, graph = lifted(vectors), np.frombuffer(row["graph"], np.int32).reshape(len(vectors), -1)
            start = entry_points(x)
            out: list[tuple] = []
            for at in range(0, len(queries), 128):
                some = queries[at:at + 128]
                flat = np.column_stack([some, np.zeros(len(some))]).astype(np.float32)
                nodes, _ = beam_search(x, graph, start, flat, SEARCH_WIDTH)
                nodes = nodes[:, :count + 10]
                exact = np.where(nodes >= 0, np.einsum("ij,ikj->ik", some, vectors[nodes]), -np.inf)
                for own, found, scores in zip(row["queries"][at:at + 128], nodes, exact, strict=True):
                    near = [(-s, i) for n, s in zip(found.tolist(), scores.tolist(), strict=True) if n >= 0
                            for i in row["ids"][n] if i != own]
                    out += [(own, i, -s) for s, i in sorted(near)[:count]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` for every row of ``queries`` (both vec_id, embedding).

    Returns (query_id, rank from 1, vec_id, score): the largest inner products in double
    precision found, ties to the smaller vec_id, a query's own vec_id left out. Vectors
    that are null, zero or have null or non-finite components take no part, nor do
    candidates of another width than the query. No queries or no vectors give no rows.
    """
    with Workspace(vectors.sparkSession, "nearest") as work:
        first = Window.partitionBy("embedding").orderBy("vec_id")
        distinct = work.save(usable(vectors).withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1)
                             .groupBy("embedding", "width").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct")
        shards = distinct.count() // SHARD_VECTORS + 1
        deal = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
        index = work.save(distinct.withColumn("shard", deal(F.col("ids")[0], shards))
                          .groupBy("width", "shard").applyInArrow(_build, SHARD), "index")
        asked = work.save(usable(queries), "queries")
        blocks = (asked.withColumn("block", deal("vec_id", asked.count() // QUERY_BLOCK + 1)).groupBy("width", "block")
                  .applyInArrow(_block, "width int, queries array<long>, wanted binary")
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
        found = (blocks.join(index, ["width", "shard"]).repartition(spark_tasks(work.spark, shards), "shard", "queries")
                 .mapInArrow(partial(_search, count=count), "query_id long, vec_id long, score double"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return work.save(found.withColumn("rank", rank).where(F.col("rank") <= count)
                         .select("query_id", "rank", "vec_id", "score"), "result", keep=True)


def spark_tasks(spark: SparkSession, least: int) -> int:
    return max(least, int(spark.conf.get("spark.sql.shuffle.partitions")))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbours of every twentieth row of ``embeddings`` among all rows."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
