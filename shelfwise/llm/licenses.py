"""License notices in texts: an exact set-similarity join of text passages with templates.

Passages are the lines of a text and, for notices wrapped over several lines, the
words around each line break, as many on either side as the longest template has.
A passage matches a template when it holds at least CONTAINMENT of the template's
distinct words, among them those that tell its license from others; where it also
matches a template with all these words and more, only that one counts.

Template words are ordered by how many passages of all texts hold them, rarest first.
A passage that misses fewer than ``k`` words of a template holds one of its first ``k``,
so only those are joined (prefix filter); passages with too few words (length filter),
or whose first match stands too late in the order to leave enough (positional filter),
drop out before the whole sets are compared. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfwise.llm.storage import ready
from shelfwise.sources.tables import read_table

CONTAINMENT = 0.8
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
#: Lines by which common licenses are granted, with the label each adds and the words
#: that tell it from others, without which a passage doesn't match.
TEMPLATES = [
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy", "granted"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu"),
    ("gpl", "under the terms of the GNU General Public License as published by", "gnu"),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3", "gnu lesser"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by", "gnu lesser"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc0", "Dedicated to the public domain under CC0 1.0 Universal", "cc0"),
    ("proprietary", "All rights reserved", "reserved"),
]


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _templates(spark: SparkSession) -> DataFrame:
    sets = [set(re.findall(WORD, text.lower())) for _, text, _ in TEMPLATES]
    rows = spark.createDataFrame(
        [(k, label, text, needed.split(), [n for n, more in enumerate(sets) if sets[k] < more])
         for k, (label, text, needed) in enumerate(TEMPLATES)],
        "template int, label string, text string, needed array<string>, narrower array<int>")
    words = F.array_distinct(F.regexp_extract_all(_lower(F.col("text")), F.lit(WORD), F.lit(0)))
    return rows.select("template", "label", "needed", "narrower", words.alias("words"), F.size(words).alias("length"),
                       F.ceil(F.size(words) * CONTAINMENT).cast("int").alias("least"))


def _once(value: Column, use) -> Column:
    """Rows of ``use(value)``, a struct. The generator computes ``value`` once, where a plain
    column would be computed again in every expression that mentions it."""
    return F.inline(F.transform(F.array(value), use))


def _passages(docs: DataFrame, vocabulary: list[str], longest: int, least: int) -> DataFrame:
    """The template words of each line, and of the ``longest`` words before and after the
    break that ends it, where there are ``least`` or more: (doc_id, at, wrapped, words)."""
    known = F.array(*map(F.lit, vocabulary))

    def line(words: Column) -> Column:
        tail = F.slice(words, F.greatest(F.size(words) - longest, F.lit(1)), longest + 1)
        return F.struct(F.array_intersect(words, known).alias("words"), F.array_intersect(tail, known).alias("tail"),
                        F.array_remove(F.slice(words, 1, longest + 1), "").alias("head"))

    def passages(lines: Column) -> Column:
        def around(one: Column, at: Column) -> Column:
            # Each further line of a wrapped notice has a word of it or more.
            following = F.slice(F.flatten(F.slice(lines, at + 2, longest)["head"]), 1, longest)
            wrapped = F.when(F.size(one["tail"]) > 0, F.array_union(one["tail"], F.array_intersect(following, known)))
            return F.array(F.struct(at.alias("at"), F.lit(False).alias("wrapped"), one["words"].alias("words")),
                           F.struct(at.alias("at"), F.lit(True).alias("wrapped"), wrapped.alias("words")))
        return F.filter(F.flatten(F.transform(lines, around)), lambda passage: F.size(passage["words"]) >= least)

    lines = F.transform(F.split("text", "\n"), lambda text: F.transform(F.array(F.split(F.lower(text), BETWEEN)), line)[0])
    return docs.select("doc_id", F.inline(F.flatten(F.transform(F.array(lines), passages))))


def find_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, line, label, containment) of every line of ``text`` that holds CONTAINMENT of
    a template's words or more, or where a wrapped notice that does begins. Null and empty
    texts have none."""
    templates = _templates(docs.sparkSession)
    known = templates.select("words", "least").collect()
    longest = max(len(re.findall(WORD, text.lower())) for _, text, _ in TEMPLATES)
    passages = _passages(docs, sorted({w for r in known for w in r["words"]}), longest, min(r["least"] for r in known))
    seen = passages.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("passages"))
    ranked = (templates.select("*", F.explode("words").alias("word")).join(F.broadcast(seen), "word", "left")
              .withColumn("place", F.row_number().over(
                  Window.partitionBy("template").orderBy(F.coalesce("passages", F.lit(0)), "word"))))
    # One row for each word at the head of a template: as bounded as the list of templates.
    heads = ranked.where("place <= length - least + 1").drop("passages")
    shared = F.size(F.array_intersect("words", "template_words"))
    matches = (passages.select("*", F.explode("words").alias("word"))
               .join(F.broadcast(heads.withColumnRenamed("words", "template_words")), "word")
               .where("length - place + 1 >= least - (place - 1)")
               .where(F.size("words") >= F.col("least"))
               .withColumn("containment", shared / F.col("length")).where(shared >= F.col("least"))
               .where(F.size(F.array_except("needed", "words")) == 0))
    # At most one match of each template.
    competing = matches.groupBy("doc_id", "at", "wrapped").agg(
        F.collect_set(F.struct("template", "label", "containment", "narrower")).alias("found"))
    narrowest = F.filter("found", lambda one: ~F.arrays_overlap(one["narrower"], F.col("found.template")))
    return (competing.select("doc_id", F.col("at").alias("line"), F.inline(narrowest))
            .groupBy("doc_id", "line", "label").agg(F.max("containment").alias("containment")))


def find_phrases(docs: DataFrame) -> DataFrame:
    """Where license names stand as consecutive words, for documents that have any:
    (doc_id, n_base, first_word, last_word, base_labels), words counted from 0."""
    def label(words: Column, at: Column) -> Column:
        holds = lambda phrase: reduce(Column.__and__, [F.get(words, at + k) == w for k, w in enumerate(phrase)])
        return reduce(lambda rest, item: F.when(holds(item[0]), item[1]).otherwise(rest),
                      PHRASES.items(), F.lit(None).cast("string"))

    def places(words: Column) -> Column:
        every = F.transform(words, lambda _, at: F.when(label(words, at).isNotNull(), F.struct(
            at.cast("long").alias("at"), label(words, at).alias("label"))))
        return F.struct(F.filter(every, lambda place: place.isNotNull()).alias("places"))

    words = F.regexp_extract_all(_lower(F.col("text")), F.lit(WORD), F.lit(0))
    found = docs.where(F.col("text").rlike("(?i)license")).select("doc_id", _once(words, places))
    return found.where(F.size("places") > 0).select(
        "doc_id", F.size("places").cast("long").alias("n_base"), F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"), F.array_distinct("places.label").alias("base_labels"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License report of each document (``doc_id`` unique, ``text``).

    Returns doc_id, n_words, n_base, first_word, last_word, base_labels, labels and
    score: the words of the text, the places of license names with the first and
    last of them (else null), their labels, those together with the labels of
    matched notices (sorted, joined by commas, else empty), and 1 for a named
    license, else the best containment of a notice, else 0. Null counts as empty.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    notices = find_notices(docs).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    none = F.array().cast("array<string>")
    base, more = F.coalesce("base_labels", none), F.coalesce("more", none)
    named = F.coalesce("n_base", F.lit(0)).cast("long")
    return (docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"))
            .join(find_phrases(docs), "doc_id", "left").join(notices, "doc_id", "left")
            .select("doc_id", "n_words", named.alias("n_base"), "first_word", "last_word",
                    F.concat_ws(",", F.array_sort(base)).alias("base_labels"),
                    F.concat_ws(",", F.array_sort(F.array_union(base, more))).alias("labels"),
                    F.when(named > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License report of the ``documents`` table."""
    return scan_licenses(read_table(ready(spark), source_dir, "documents"))
