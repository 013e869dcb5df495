"""Mix sources to target weights with Sainte-Lague apportionment.

Words are dealt in equal blocks: first to sources by their targets, then to the
shards of each source by their words, always to the highest quotient
``votes / (2 * seats + 1)``. Each shard then takes its blocks from its documents in
a seeded order, starting at a seeded block and going round as often as needed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.storage import ready
from shelfwise.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 256
SHARD_DOCUMENTS = 100_000
SEED = 17


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Deal ``seats`` one by one to the highest ``votes / (2 * seats so far + 1)``; ties go
    to the earlier party. Most seats follow from one division, so their number is free."""
    votes = np.asarray(votes, float)
    dealt = np.zeros(len(votes), np.int64)
    if seats <= 0 or votes.sum() <= 0:
        return dealt
    if seats > len(votes):
        dealt = np.floor(votes * ((seats - len(votes) / 2) / votes.sum()) * (1 - 1e-12) + 0.5).astype(np.int64)
        dealt = np.maximum(dealt - 1, 0)
    heap = [(-v / (2 * d + 1), k) for k, (v, d) in enumerate(zip(votes, dealt.tolist(), strict=True)) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(dealt.sum())):
        _, k = heap[0]
        dealt[k] += 1
        heapq.heapreplace(heap, (-votes[k] / (2 * int(dealt[k]) + 1), k))
    return dealt


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size): a share of all words by weight, where no source
    gives more than MOST_REPEATS times its words and others take over what it can't give.

    Shares rise together until sources are full; ``level`` is where the total is met. The
    table has one row per source, so its windows are as small as the list of sources."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
    full = MOST_REPEATS * F.col("source_size")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    return (sources.withColumn("weight", weight).withColumn("full_at", full / F.col("weight"))
            .withColumn("level", (SHARE * F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(rest))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.coalesce(F.least(full, F.col("weight") * F.col("level")), F.lit(0.0)).cast("double"))
            .select("source", "source_size", "target"))


def _deal(votes: str, seats: str | None):
    """Grouped function: blocks for each row of a group by ``votes``; ``seats`` names the
    group's number of blocks, or else the votes' sum is dealt in whole blocks."""
    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([c for c in ("source", "shard") if c in rows], na_position="last")
        total = rows[seats].iloc[0] if seats else round(rows[votes].sum() / rows["block"].iloc[0])
        return rows.drop(columns="everything", errors="ignore").assign(
            blocks=sainte_lague(rows[votes].to_numpy(), int(total)))
    return deal


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Choose how many words each document gives to the mix.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``source``. Returns (doc_id, size,
    source_size, target, taken, begin): words of the document and of its source, the words
    wanted from the source and those taken from the document, at most twice its size. What
    is taken beyond whole copies starts at the document's word ``begin`` and goes round.
    A null text has no words and gives none; a null source is a source of its own.
    The same rows and seed give the same mix, whatever their order.
    """
    spark = docs.sparkSession
    shards = docs.count() // SHARD_DOCUMENTS + 4
    sized = docs.select(F.col("doc_id"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)).cast("int").alias("shard"))
    groups = sized.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")))
    fine = F.floor(F.min(F.when(F.col("target") > 0, F.col("target"))).over(Window.partitionBy()) / (100 * shards))
    targets = targets.withColumn("block", F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), fine)).cast("long"))
    by_source = targets.withColumn("everything", F.lit(0)).groupBy("everything").applyInPandas(
        _deal("target", None), "source string, source_size long, target double, block long, blocks long")
    by_shard = (groups.join(by_source.withColumnRenamed("blocks", "seats"), groups["source"].eqNullSafe(by_source["source"]))
                .select(groups["source"], "shard", "words", "source_size", "target", "block", "seats")
                .groupBy("source").applyInPandas(
                    _deal("words", "seats"), "source string, shard int, words long, source_size long, target double, "
                                             "block long, seats long, blocks long"))
    by_shard = by_shard.withColumnsRenamed({"source": "from_source", "shard": "from_shard"})
    placed = sized.withColumn("stop", F.sum("size").over(
        Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)))
    quota = F.least(F.col("blocks") * F.col("block"), MOST_REPEATS * F.col("words"))
    begin = F.pmod(F.xxhash64("source", "shard", F.lit(seed + 2)), F.greatest(F.lit(1), F.ceil(F.col("words") / F.col("block"))))
    rest = F.when(F.col("words") > 0, F.col("quota") % F.col("words")).otherwise(0)

    def within(start: Column) -> Column:
        return F.greatest(F.lit(0), F.least("stop", start + F.col("rest")) - F.greatest(F.col("stop") - F.col("size"), start))

    return (placed.join(by_shard, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("shard") == F.col("from_shard")))
            .withColumn("quota", quota).withColumn("rest", rest).withColumn("begin", begin * F.col("block"))
            .withColumn("rounds", F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("rounds") * F.col("size") + within(F.col("begin")) + within(F.col("begin") - F.col("words")))
                    .cast("long").alias("taken"),
                    F.when(within(F.col("begin")) > 0, F.greatest(F.lit(0), F.col("begin") - F.col("stop") + F.col("size")))
                    .otherwise(0).cast("long").alias("begin")))


def mixed_rows(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document once per whole time it is
    taken, and once more with the words that remain. Documents not taken are gone."""
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(
        taken.where("taken > 0").select(F.struct("*").alias("part")), F.col("row.doc_id") == F.col("part.doc_id"))
    size, rest = F.col("part.size").cast("int"), (F.col("part.taken") % F.col("part.size")).cast("int")
    copies = F.array_repeat(F.lit(True), F.floor(F.col("part.taken") / F.col("part.size")).cast("int"))
    rows = rows.select("row", "part", F.explode(F.when(rest > 0, F.array_append(copies, F.lit(False))).otherwise(copies)).alias("whole"))
    # Words with the white space after them; a range that goes round begins again at the first.
    pieces = F.regexp_extract_all(F.col("row.text"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    begin = F.col("part.begin").cast("int")
    tail = F.concat_ws("", F.slice(pieces, begin + 1, F.least(rest, size - begin)))
    head = F.concat_ws("", F.slice(pieces, F.lit(1), F.greatest(F.lit(0), rest - (size - begin))))
    between = F.when((head != "") & tail.rlike(r"[^\x20\x09-\x0D]$"), " ").otherwise("")
    text = F.when(F.col("whole"), F.col("row.text")).otherwise(F.concat(tail, between, head))
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words to take from each row of ``documents`` for the mix of its sources."""
    return mix(read_table(ready(spark), source_dir, "documents"))
