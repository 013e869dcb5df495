"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams.

A document's features are the distinct hashes of its words, their first letters
(inflected forms share them), neighbouring words and words with one between. The
learner keeps a learning rate per coordinate, and its L1 term leaves few weights
other than zero, so the model is small enough for every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.storage import ready
from shelfwise.llm.words import SIGNS, word_hashes
from shelfwise.sources.tables import read_table

BITS = 20
STEM_BYTES = 5
#: Labelled documents the learner sees at most; it holds their features in one task.
TRAINING_DOCUMENTS = 12_000
PASSES = 4
ALPHA, BETA, L1, L2 = 0.3, 1.0, 2.0, 1.0
_PAIR, _SKIP, _STEM = (np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


@dataclass
class Weights:
    """The weights other than zero, by coordinate, and the constant term."""

    index: np.ndarray
    value: np.ndarray
    constant: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, coordinate) of every feature of a column of texts, repeats included."""
    words, offsets, stems = word_hashes(texts, STEM_BYTES, SIGNS)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    rows, found = [row, row], [words, stems * _STEM]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        same = row[gap:] == row[:-gap]
        rows.append(row[gap:][same])
        found.append((words[:-gap] * factor + words[gap:])[same] * _PAIR)
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32)


def _training_rows(batches):
    for batch in batches:
        rows, found = features(batch["text"])
        both = np.unique(rows.astype(np.int64) << BITS | found)
        ends = np.searchsorted(both >> BITS, np.arange(len(batch) + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((both & (1 << BITS) - 1).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], lists], ["doc_id", "toxic", "features"])


def fit(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> Weights:
    """Learn from (coordinates, label) pairs, in their order."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        kept = np.abs(z[at]) > L1
        return np.where(kept, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(passes):
        for found, label in examples:
            at = np.append(found, 1 << BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope * slope
    w = weights(np.arange((1 << BITS) + 1))
    index = np.flatnonzero(w[:-1])
    return Weights(index, w[index], float(w[-1]))


def _fit_task(batches):
    examples = [(f.values.to_numpy(), y) for b in batches for f, y in
                zip(b["features"], b["toxic"].to_pylist(), strict=True)]
    model = fit(examples)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(model.index, -1)), pa.array(np.append(model.value, model.constant))],
                                     ["coordinate", "weight"])


def train(docs: DataFrame, labels: DataFrame) -> Weights:
    """Learn from ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text).

    Of more than TRAINING_DOCUMENTS labels, the first by a hash of doc_id are used.
    Null labels are ignored; without any, every document scores one half."""
    order = F.xxhash64("doc_id")
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS))
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(_training_rows, "doc_id long, toxic int, features array<int>"))
    model = (rows.repartition(1).sortWithinPartitions(order, "doc_id").select("toxic", "features")
             .mapInArrow(_fit_task, "coordinate long, weight double").toPandas())
    index, value = model["coordinate"].to_numpy(), model["weight"].to_numpy()
    return Weights(index[index >= 0], value[index >= 0], float(value[index < 0].sum()))


def _score(batches, model, column):
    weights = np.zeros(1 << BITS, np.float32)
    weights[model.value.index] = model.value.value
    for batch in batches:
        rows, found = features(batch["text"])
        known = weights[found] != 0
        once = np.unique(rows[known].astype(np.int64) << BITS | found[known])
        total = np.bincount(once >> BITS, weights[once & (1 << BITS) - 1], len(batch)) + model.value.constant
        score = pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, column])


def score(docs: DataFrame, model: Weights, column: str = "toxicity") -> DataFrame:
    """Add ``column`` (0 to 1) for every whole ``text``; null or empty texts get the
    constant term's score. A column of that name in the input is replaced."""
    docs = docs.drop(column)
    schema = docs.select("*", F.lit(0.0).alias(column)).schema
    return docs.mapInArrow(partial(_score, model=docs.sparkSession.sparkContext.broadcast(model), column=column), schema)


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every row of ``documents`` with a model learned from ``labels``."""
    docs = read_table(ready(spark), source_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, source_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                                     (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
