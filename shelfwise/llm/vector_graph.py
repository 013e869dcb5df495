"""Robust-pruned neighbour graphs over one shard of vectors, a batch of them at a time.

All vectors of a shard have the same length (``lifted`` adds a coordinate where they
don't), so the nearest vector is the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
BEAM = 64
RELAXED = 1.2
BATCH = 256


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Single-precision copies with one more coordinate that gives all the same length."""
    squares = (vectors * vectors).sum(1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)


def beam_search(x: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int,
                ) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search for many queries at once: (nodes, products) of the ``width`` best found,
    best first, -1 where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(x)), bool)
    nodes = np.full((len(queries), width), -1, np.int32)
    value = np.full((len(queries), width), -np.inf, np.float32)
    some = starts[:width]
    seen[:, some] = True
    nodes[:, :len(some)], value[:, :len(some)] = some, queries @ x[some].T
    done = nodes < 0
    while not done.all():
        rank = np.where(done, -np.inf, value)
        picked = np.argpartition(-rank, min(4, width - 1), axis=1)[:, :4]
        usable = ~np.take_along_axis(done, picked, 1)
        np.put_along_axis(done, picked, True, 1)
        near = np.where(usable[:, :, None], graph[np.take_along_axis(nodes, picked, 1)], -1).reshape(len(queries), -1)
        near.sort(1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        new = (near >= 0) & ~seen[rows, near]
        at, k = np.nonzero(new)
        seen[at, near[at, k]] = True
        found = np.full(near.shape, -np.inf, np.float32)
        found[at, k] = np.einsum("ij,ij->i", queries[at], x[near[at, k]])
        value = np.concatenate([value, found], 1)
        best = np.argpartition(-value, width - 1, axis=1)[:, :width]
        value = np.take_along_axis(value, best, 1)
        nodes = np.take_along_axis(np.concatenate([nodes, np.where(new, near, -1)], 1), best, 1)
        done = np.take_along_axis(np.concatenate([done, ~new], 1), best, 1)
    order = np.argsort(-value, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(value, order, 1)


def prune(x: np.ndarray, own: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Diverse neighbours of ``own`` among ``nodes``: the nearest first, and none to which a
    chosen one is nearer by the factor RELAXED."""
    vectors = x[nodes]
    length = 2 * (x[0] @ x[0])
    away = length - 2 * np.einsum("ij,ikj->ik", x[own], vectors)
    away[(nodes < 0) | (nodes == own[:, None])] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    nodes, away = np.take_along_axis(nodes, order, 1), np.take_along_axis(away, order, 1)
    vectors = np.take_along_axis(vectors, order[:, :, None], 1)
    between = length - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    alive, rows = np.isfinite(away), np.arange(len(own))
    chosen = np.full((len(own), DEGREE), -1, np.int32)
    for k in range(DEGREE):
        first = alive.argmax(1)
        some = alive[rows, first]
        if not some.any():
            break
        chosen[some, k] = nodes[rows, first][some]
        alive &= ~(some[:, None] & (RELAXED ** 2 * between[rows, first] <= away))
        alive[rows, first] = False
    return chosen


def _link_back(x: np.ndarray, graph: np.ndarray, new: np.ndarray) -> None:
    """Add the edges back to ``new`` nodes; a node with too many neighbours is pruned again."""
    source = np.repeat(new, DEGREE)
    target = graph[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    owners, begin, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(begin, count)
    kept = place < DEGREE
    more = np.full((len(owners), DEGREE), -1, np.int32)
    more[np.repeat(np.arange(len(owners)), count)[kept], place[kept]] = source[kept]
    both = np.concatenate([graph[owners], more], 1)
    both.sort(1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    both = -np.sort(-both, axis=1)
    few = both[:, DEGREE] < 0
    graph[owners[few]] = both[few, :DEGREE]
    for k in range(0, (~few).sum(), BATCH):
        some = np.flatnonzero(~few)[k:k + BATCH]
        graph[owners[some]] = prune(x, owners[some], both[some])


def entry_points(x: np.ndarray) -> np.ndarray:
    """The medoid, the vector nearest to the mean."""
    return np.array([np.argmax(x @ x.mean(0))])


def build(x: np.ndarray, seed: int = 7) -> np.ndarray:
    """Neighbour lists (-1 for none) of all rows of ``x``, inserted in a seeded order in growing
    batches: search proposes neighbours among the rows inserted before, pruning keeps a few."""
    graph = np.full((len(x), DEGREE), -1, np.int32)
    start = entry_points(x)
    order = np.random.default_rng(seed).permutation(len(x)).astype(np.int32)
    order = np.concatenate([start.astype(np.int32), order[order != start[0]]])
    first = order[:BATCH]
    graph[first] = prune(x, first, np.broadcast_to(first, (len(first), len(first))))
    _link_back(x, graph, first)
    at = len(first)
    while at < len(order):
        new = order[at:at + min(BATCH, at)]
        nodes, _ = beam_search(x, graph, start, x[new], BEAM)
        graph[new] = prune(x, new, nodes)
        _link_back(x, graph, new)
        at += len(new)
    return graph


def in_range(x: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, least: float,
             ) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs with an inner product of ``least`` or more: a greedy search from
    ``starts``, then on through the neighbours of every node in range until none is new."""
    nodes, value = beam_search(x, graph, starts, queries, BEAM // 2)
    query, place = np.nonzero(value >= least)
    seen = np.zeros((len(queries), len(x)), bool)  # what the beam let go may still be in range
    seen[query, nodes[query, place]] = True
    node = nodes[query, place]
    found, wave = [(query, node)], (query, node)
    while len(wave[0]):
        following = []
        for k in range(0, len(wave[0]), 1 << 14):
            query, node = (w[k:k + (1 << 14)] for w in wave)
            near = graph[node]
            query = np.repeat(query, near.shape[1])[near.ravel() >= 0]
            near = near.ravel()[near.ravel() >= 0]
            fresh = ~seen[query, near]
            both = np.unique(query[fresh] * np.int64(len(x)) + near[fresh])
            query, near = both // len(x), both % len(x)
            seen[query, near] = True
            close = np.einsum("ij,ij->i", queries[query], x[near]) >= least
            following.append((query[close], near[close]))
        wave = tuple(np.concatenate(w) for w in zip(*following, strict=True))
        found.append(wave)
    return tuple(np.concatenate(w) for w in zip(*found, strict=True))
