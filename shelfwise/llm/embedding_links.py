"""Near-duplicate embeddings from a robust-pruned flat graph.

Vectors go to the shards of their two nearest cluster centres or more, so shards overlap. Each
shard builds a graph; a vector's neighbour lists from its shards are united, and the
united graph is searched again in every shard: greedily from the medoid to each
vector, then on through all neighbours in range. Pairs are verified in double
precision, and a sample compared with all vectors audits what share of each one's links
was found. Shards overlap more until that is enough.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import Workspace
from shelfwise.llm.vector_graph import build, entry_points, in_range
from shelfwise.llm.vectors import matrix, usable
from shelfwise.sources.tables import read_table

LEAST_COSINE = 0.9
#: Vectors that cluster centres are fitted on, and that the audit compares, at most.
FITTED_VECTORS = 20_000
AUDITED_VECTORS = 1_000
LEAST_RECALL = 0.95
CLUSTER_VECTORS = 8_000
MOST_CLUSTERS = 1_024
SHARD_VECTORS = 12_000
BLOCK = 2_048


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """Spherical k-means: ``count`` unit vectors at most."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:count]]
    for _ in range(6):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _assign(batches, centres, overlap: int):
    for batch in batches:
        if not len(batch):
            continue
        near = np.argsort(-(_unit(matrix(batch["embedding"])) @ centres.value.T), axis=1, kind="stable")[:, :overlap]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * near.shape[1], pa.int32()),
                                         pa.array(np.sort(near, 1).astype(np.int32).ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "homes"])


def _edges(table: pa.Table) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    graph = build(_unit(matrix(table["embedding"])).astype(np.float32))
    owner, place = np.nonzero(graph >= 0)
    near = graph[owner, place]
    # Pruning may leave a vector that no list names, so its nearest three name it as well.
    back = place < 3
    owner, near = np.concatenate([owner, near[back]]), np.concatenate([near, owner[back]])
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(len(ids) + 1))
    return pa.table({"vec_id": ids, "neighbours": pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(ids[near[order]]))})


def _shard(table: pa.Table) -> pa.Table:
    """A shard as one row: its vectors and the united neighbour lists, as far as they stay in it."""
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids)
    lists = table["neighbours"].combine_chunks()
    near = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    at = np.minimum(np.searchsorted(ids[order], near), len(ids) - 1)
    inside = ids[order][at] == near
    owner, near = owner[inside], order[at[inside]]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    graph = np.full((len(ids), int(place.max(initial=0)) + 1), -1, np.int32)
    graph[owner, place] = near
    return pa.table({"cluster": table["cluster"][:1], "ids": [ids.tobytes()], "copies": [table["copies"].to_numpy().tobytes()],
                     "homes": [matrix(table["homes"]).astype(np.int32).tobytes()],
                     "vectors": [_unit(matrix(table["embedding"])).tobytes()], "graph": [graph.tobytes()]})


def _block(table: pa.Table) -> pa.Table:
    return pa.table({"cluster": table["cluster"][:1], "asked": [table["vec_id"].to_numpy().tobytes()],
                     "asked_homes": [matrix(table["homes"]).astype(np.int32).tobytes()],
                     "wanted": [_unit(matrix(table["embedding"])).tobytes()]})


def _search(batches, least: float, every_pair: bool):
    for batch in batches:
        for row in batch.to_pylist():
            read = lambda name, kind: np.frombuffer(row[name], kind)
            ids, asked, copies = read("ids", np.int64), read("asked", np.int64), read("copies", np.int64)
            x, queries, graph, homes, asked_homes = (
                read(name, kind).reshape(n, -1) for name, kind, n in (
                    ("vectors", float, len(ids)), ("wanted", float, len(asked)), ("graph", np.int32, len(ids)),
                    ("homes", np.int32, len(ids)), ("asked_homes", np.int32, len(asked))))
            flat, every = x.astype(np.float32), np.union1d(ids, asked)
            start, label = entry_points(flat), np.arange(len(every))
            links = np.zeros(len(asked), np.int64)
            for at in range(0, len(asked), 256):
                some = queries[at:at + 256]
                if every_pair:
                    query, node = np.nonzero(some.astype(np.float32) @ flat.T >= least - 1e-5)
                else:
                    query, node = in_range(flat, graph, start, some.astype(np.float32), least - 1e-5)
                sure = np.concatenate([np.einsum("ij,ij->i", some[query[k:k + 65536]], x[node[k:k + 65536]]) >= least
                                       for k in range(0, len(query), 65536)] or [np.zeros(0, bool)])
                sure &= ids[node] != asked[query + at]
                query, node = query[sure] + at, node[sure]
                # Two vectors may share several shards; the pair counts in the first of them.
                common = (asked_homes[query][:, :, None] == homes[node][:, None, :]).any(2)
                first = asked_homes[query, common.argmax(1)] == row["cluster"]
                links += np.bincount(query[first], copies[node[first]], len(asked)).astype(np.int64)
                a, b = np.searchsorted(every, asked[query]), np.searchsorted(every, ids[node])
                while len(moved := np.flatnonzero(label[a] != label[b])):
                    a, b = a[moved], b[moved]
                    low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
                    np.minimum.at(label, high, low)
                    while (label != label[label]).any():
                        label = label[label]
            own = np.searchsorted(every, asked)
            changed = np.flatnonzero(label != np.arange(len(label)))
            pairs = np.concatenate([np.column_stack([asked, links, every[label[own]]]),
                                    np.column_stack([every[changed], np.zeros(len(changed), np.int64), every[label[changed]]])])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T], ["vec_id", "links", "reaches"])


def _count_exact(batches, sample):
    ids, vectors = sample.value
    for batch in batches:
        if len(batch):
            close = _unit(matrix(batch["embedding"])) @ vectors.T >= LEAST_COSINE
            close &= batch["vec_id"].to_numpy()[:, None] != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(batch["copies"].to_numpy() @ close)], ["vec_id", "exact"])


def _found_links(distinct: DataFrame, total: int, centres: np.ndarray, overlap: int, every_pair: bool, work: Workspace) -> DataFrame:
    """(vec_id, links, reaches) rows of the ``total`` distinct vectors, several for each."""
    spark = work.spark
    homes = work.save(distinct.mapInArrow(partial(_assign, centres=spark.sparkContext.broadcast(centres), overlap=overlap),
                                          distinct.select("*", F.array().cast("array<int>").alias("homes")).schema), "homes")
    placed = homes.withColumn("cluster", F.explode("homes"))
    # One row for each cluster: those with more vectors than a shard holds are split.
    parts = F.broadcast(placed.groupBy("cluster").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("parts")))
    placed = placed.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    lists = placed.groupBy("cluster", "part").applyInArrow(_edges, "vec_id long, neighbours array<long>")
    flat = work.save(lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")), "graph")
    blobs = "ids binary, copies binary, homes binary, vectors binary, graph binary"
    shards = placed.join(flat, "vec_id").groupBy("cluster", "part").applyInArrow(_shard, f"cluster int, {blobs}")
    size = F.greatest(F.lit(1), F.ceil(F.lit(total * overlap) / BLOCK)).cast("int")
    blocks = (placed.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.least(size, F.col("parts") * (SHARD_VECTORS // BLOCK + 1))))
              .groupBy("cluster", "block").applyInArrow(_block, "cluster int, asked binary, asked_homes binary, wanted binary"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BLOCK + 1)
    return (blocks.join(work.save(shards, "shards"), "cluster").repartition(tasks)
            .mapInArrow(partial(_search, least=LEAST_COSINE, every_pair=every_pair), "vec_id long, links long, reaches long"))


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """Group vectors (vec_id, embedding) linked by a cosine of 0.9 or more.

    Returns (vec_id, n_links, component_id, kept) for every row: other vectors linked
    directly, the smallest vec_id reachable by links, and whether that is its own.
    Vectors that are null, zero or have null or non-finite components link with nothing;
    all others must have one width. While the sampled vectors that have links miss more
    than 5 % of them on average, each counting once, the search is repeated with twice
    the overlap between shards, and at last with all pairs compared.
    """
    spark = vectors.sparkSession
    with Workspace(spark, "embedding-links") as work:
        rows = usable(vectors)
        distinct = work.save(rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")
        picked = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).toArrow()
        if not len(picked):
            return _result(vectors, None)
        sample = _unit(matrix(picked["embedding"]))
        audit = (picked["vec_id"].to_numpy()[:AUDITED_VECTORS], sample[:AUDITED_VECTORS])
        exact = work.save(distinct.mapInArrow(partial(_count_exact, sample=spark.sparkContext.broadcast(audit)),
                                              "vec_id long, exact long").groupBy("vec_id").agg(F.sum("exact").alias("exact")), "audit")
        total = distinct.count()
        centres = fit_centres(sample, min(total // CLUSTER_VECTORS + 1, MOST_CLUSTERS))
        overlap, every_pair = min(2, len(centres)), False
        while True:
            found = work.save(_found_links(distinct, total, centres, overlap, every_pair, work), "found")
            links = work.save(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "links")
            recall = exact.where("exact > 0").join(links, "vec_id").agg(F.avg(F.col("links") / F.col("exact"))).first()[0]
            if every_pair or recall is None or recall >= LEAST_RECALL:
                break
            logging.getLogger(__name__).warning("%.3f of a vector's links found with %s shards a vector", recall, overlap)
            overlap, every_pair = min(2 * overlap, len(centres)), overlap == len(centres)
        groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reaches").alias("b")), work)
        per_vector = distinct.join(links, "vec_id").join(groups.withColumnRenamed("node", "vec_id"), "vec_id").select(
            "embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component")
        linked = rows.join(per_vector, "embedding").select("vec_id", "n_links", "component")
        return work.save(_result(vectors, linked), "result", keep=True)


def _result(vectors: DataFrame, linked: DataFrame | None) -> DataFrame:
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    every = every.join(linked, "vec_id", "left") if linked else every.selectExpr("*", "0L n_links", "vec_id component")
    component = F.coalesce("component", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``embeddings``."""
    return link_embeddings(read_table(spark, source_dir, "embeddings"))
