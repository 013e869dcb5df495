"""Packed token rows for training: best-fit-decreasing bins of a fixed length.

Each task encodes its documents and packs them in groups of about two million
tokens, so nothing is shuffled and memory stays bounded. Documents longer than a
row are cut into row-sized parts and lose nothing.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.byte_pieces import pieces, rank_file
from shelfwise.llm.storage import ready
from shelfwise.sources.tables import read_table

ROW_TOKENS = 2048
GROUP_TOKENS = 2_000_000
SCHEMA = "row long, input_ids binary, doc_ids array<long>, parts array<int>, ends array<int>, resets array<int>"


class FreeSpace:
    """Open rows by free space, under a segment tree that counts them per capacity."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def _add(self, free: int, by: int) -> None:
        at = free + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def put(self, row: int, free: int) -> None:
        if free:
            self.rows.setdefault(free, []).append(row)
            self._add(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The fullest row that still holds ``size``: (row, its free space)."""
        at = size + self.leaves
        while not self.count[at]:
            while at & 1:
                at >>= 1
                if at == 0:
                    return None
            if at == 0:
                return None
            at += 1
            if at & (at - 1) == 0:
                return None
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        free = at - self.leaves
        self._add(free, -1)
        return self.rows[free].pop(), free


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of item numbers: items by falling size, each into the fullest row with room."""
    space, rows = FreeSpace(length), []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        row, free = space.take(sizes[item]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        space.put(row, free - sizes[item])
    return rows


def _pack_group(group: list[tuple[int, int, bytes]], length: int, end: int, first_row: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(6)]
    for row in best_fit([len(ids) // 2 for *_, ids in group], length):
        ends = np.cumsum([len(group[i][2]) // 2 for i in row])
        ids = b"".join(group[i][2] for i in row)
        ids += np.full(length - int(ends[-1]), end, np.uint16).tobytes()
        for column, value in zip(columns, (first_row, ids, [group[i][0] for i in row], [group[i][1] for i in row],
                                           ends.tolist(), [0, *ends[:-1].tolist()]), strict=True):
            column.append(value)
        first_row += 1
    kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["row", "input_ids", "doc_ids", "parts", "ends", "resets"])


def _pack(batches, ranks, length: int):
    from pyspark import TaskContext

    table = pieces(ranks.value)
    end = np.array([table.end], np.uint16).tobytes()
    row, group, held = TaskContext.get().partitionId() << 40, [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids = table.encode(text.as_py()) + end
            group += [(doc, k, ids[at:at + 2 * length]) for k, at in enumerate(range(0, len(ids), 2 * length))]
            held += len(ids) // 2
            if held >= GROUP_TOKENS:
                yield (packed := _pack_group(group, length, table.end, row))
                row, group, held = row + len(packed), [], 0
    if group:
        yield _pack_group(group, length, table.end, row)


def pack_documents(docs: DataFrame, length: int = ROW_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the token ids of every whole text into rows of ``length`` ids.

    Returns one row per packed row: ``row`` (unique), ``input_ids`` (little-endian
    unsigned 16-bit ids, a fixed-width row of the id matrix), and per segment its
    document (``doc_ids``), which part of the document it is (``parts``), the
    cumulative length up to its end (``ends``) and where position ids start again
    at 0 (``resets``). Each document ends in the end-of-text id, which also fills
    the rest of a row. A null or empty text is just that id; repeated documents
    are packed as often as they come; an empty table gives no rows.
    """
    ranks = rank_file(docs.sparkSession, tokenizer_dir)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return docs.mapInArrow(partial(_pack, ranks=ranks, length=length), SCHEMA)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table as packed training rows."""
    return pack_documents(read_table(ready(spark), source_dir, "documents"))
