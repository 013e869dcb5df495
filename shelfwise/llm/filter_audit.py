"""What each quality filter removes, in every order the filters can be applied.

Every filter has a table of the ids that fail it. The documents pass the filters one by
one: a left-semi join finds those in a filter's table, a left-anti join the others, and
both go on, marked. In the end each document bears the filters it fails, so the survivors
of any prefix of any order are the documents that bear none of it, and a filter removes
those of them that it marked. Five pairs of joins thus serve all 120 orders.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.llm.storage import Workspace, ready
from shelfwise.sources.tables import read_table

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = r"[#$%&*|]"
SPACES = r"[\x20\x09-\x0D]+"
COPIES = "E"
#: What tells documents apart: the id, and a hash of the text for rows that share an id.
KEY = ["doc_id", "version"]


def failures(text: Column, words: Column) -> dict[str, Column]:
    """Filters on one text alone, by letter: A few words, B much repetition, C many capitals, D markup."""
    number = F.size(words).cast("long")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": number < LEAST_WORDS,
            "B": 100 * F.size(F.array_distinct(words)).cast("long") < LEAST_DISTINCT_PERCENT * number,
            "C": 100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.length(text).cast("long"),
            "D": text.rlike(MARKUP)}


def _documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each document, without its text: KEY, part, digest, labels and the text filters it fails."""
    known = (labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    fails = F.array_compact(F.array(*[F.when(test, letter) for letter, test in failures(F.col("text"), F.col("words")).items()]))
    rows = split.select("doc_id", F.xxhash64("text").alias("version"), "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                        fails.alias("fails"))
    return (rows.join(known, F.col("doc_id") == F.col("labelled"), "left").drop("labelled")
            .fillna(0, ["good", "toxic"]))


def _failing_ids(rows: DataFrame, work: Workspace) -> dict[str, DataFrame]:
    """Each filter's table of failing documents. Copies fail unless their id is the smallest of
    their text; the ids that are come from a grouping, so the copies never meet in one task."""
    tables = {letter: rows.where(F.array_contains("fails", letter)).select(*KEY) for letter in "ABCD"}
    first = rows.groupBy("digest").agg(F.min(F.struct(*KEY)).alias("first")).select("first.*")
    tables[COPIES] = _joined(rows.select(*KEY), first, "left_anti")
    return {letter: work.save(table, f"failing-{letter}") for letter, table in tables.items()}


def _joined(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.toDF("failing_id", "failing_version")
    return rows.join(ids, F.col("doc_id").eqNullSafe(F.col("failing_id")) & (F.col("version") == F.col("failing_version")), how)


def audit(docs: DataFrame, labels: DataFrame, work: Workspace) -> DataFrame:
    """Count what each filter does at each step of each order, for every language.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic. Returns part
    (the language, empty for null), filter_order, step (from 1) and, for the filter of that
    step: kept after it, removed by it, redundant (failing, but removed before), unique_fails
    (failing no other filter), good_lost and toxic_lost (removed, with that label) and shapley
    (all its removals over all orders). A null text is empty. A null doc_id counts as smaller
    than any other and has no labels. Rows with the same doc_id count each, and are no copies of each other.
    ``work`` holds the tables between the steps.
    """
    rows = work.save(_documents(docs, labels), "documents")
    failing = _failing_ids(rows, work)
    marked = rows.select(*KEY, "part", "good", "toxic", F.lit("").alias("marks"))
    for letter, ids in failing.items():
        hit = _joined(marked, ids, "left_semi").withColumn("marks", F.concat("marks", F.lit(letter)))
        marked = work.save(hit.unionByName(_joined(marked, ids, "left_anti")), f"after-{letter}")
    cells = marked.groupBy("part", "marks").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    return _every_order(cells, list(failing))


def _every_order(cells: DataFrame, letters: list[str]) -> DataFrame:
    """Counts for each order from those of documents with the same marks: at most 32 rows a part
    come in, and 80 pairs of a filter and the set of those before it stand for all 600 steps."""
    pairs = F.array(*[F.struct(F.lit("".join(before)).alias("before"), F.lit(letter).alias("filter"))
                      for letter in letters for k in range(len(letters))
                      for before in combinations([x for x in letters if x != letter], k)])
    steps = cells.sparkSession.createDataFrame(
        [("".join(order), k + 1, "".join(sorted(order[:k])), order[k]) for order in permutations(letters) for k in range(len(letters))],
        "filter_order string, step int, before string, filter string")
    survives = F.expr("translate(marks, before, '') = marks")
    fails = F.contains("marks", "filter")

    def total(test: Column, value: str = "n") -> Column:
        return F.sum(F.when(test, F.col(value)).otherwise(0)).cast("long")

    counts = (cells.select("*", F.inline(pairs)).groupBy("part", "before", "filter")
              .agg(total(survives & ~fails).alias("kept"), total(survives & fails).alias("removed"),
                   total(~survives & fails).alias("redundant"), total(F.col("marks") == F.col("filter")).alias("unique_fails"),
                   total(survives & fails, "good").alias("good_lost"), total(survives & fails, "toxic").alias("toxic_lost")))
    rows = counts.join(F.broadcast(steps), ["before", "filter"])
    shapley = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return (rows.join(shapley, ["part", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of the five filters over ``documents`` and ``labels``."""
    ready(spark)
    with Workspace(spark, "filter-audit") as work:
        result = audit(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), work)
        return work.save(result, "result", keep=True)
