"""A training corpus from raw documents: filter, deduplicate, mix, encode.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with the
columns of ``documents``; the last returns their tokens. Between stages the rows
are written and read again, so a stage starts from files and not from all the work
before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm import mixture, shingle_join, toxicity, word_bpe
from shelfwise.llm.storage import Workspace, ready
from shelfwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from ``labels`` scores above 0.5.

    Without a usable label every text scores one half, so all stay."""
    ready(spark)
    labels = read_table(spark, sf_dir, "labels")
    column = "toxicity" + "_" * max(map(len, docs.columns))  # a name that no column has
    scored = toxicity.score(docs, toxicity.train(docs, labels), column)
    return scored.where(F.col(column) <= 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id."""
    ready(spark)
    copies = shingle_join.near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id")
    if copies.count() <= shingle_join.BROADCAST_IDS:
        copies = F.broadcast(copies)
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or drop documents so that the sources meet their target weights."""
    ready(spark)
    return mixture.mixed_rows(docs, mixture.mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, with its document and source."""
    ready(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)
    return word_bpe.encode(docs.select("doc_id", "source", "text"), path).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    with Workspace(spark, "corpus-pipeline") as work:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES:
            docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "-"), keep=name == STAGES[-1][0])
        return docs
