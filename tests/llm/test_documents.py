"""Document operators against brute force, exact round trips and held-out labels, on made-up texts."""

import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import licenses, mixture, packing, token_counts, toxicity, word_bpe
from shelfwise.llm.byte_pieces import VOCABULARY, Pieces
from shelfwise.llm.storage import Workspace, ready

SCHEMA = "doc_id long, text string, lang string, source string, n int, region string, toxicity string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [a + b for a in "bdfgklmn" for b in ("a", "e", "i", "o", "u")]
    made = [" ".join(rng.choices(words, k=rng.choice([3, 5, 40, 90]))) for _ in range(60)]
    for base in made[:12]:
        copy = base.split()
        copy[len(copy) // 2] = "changed"
        made += [base, base.upper(), " ".join(copy), "\t" + " \n".join(copy[:-1])]
    passage = " ".join(rng.choices(words, k=60))
    made += [f"{passage} {rng.choice(words)} {k}" for k in range(8)]
    made += [None, "", " \n\t", "one", "one", "x" * 600_000, " ".join(rng.choices(words, k=120_000)),
             "Released under the MIT License.\nmit license Apache  license", "<|endoftext|> it's a\x0bb  c \x1c É"]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    ready(spark)
    return spark.createDataFrame([(i, t, None, ["a", "b", None][i % 3], 1, "r", "t") for i, t in enumerate(texts)], SCHEMA).cache()


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return Pieces(file.read())


def groups_by_brute_force(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(1, len(words))))})
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_word_ids_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    for row in word_bpe.decode(word_bpe.encode(docs, path), path).where("length(text) < 100000 or text is null").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_packed_rows_hold_every_document_whole(docs, texts, pieces):
    parts = {}
    for row in packing.pack_documents(docs, 256).collect():
        ids = np.frombuffer(row.input_ids, np.uint16)
        assert len(ids) == 256
        for begin, end, doc, part in zip(row.resets, row.ends, row.doc_ids, row.parts, strict=True):
            parts[doc, part] = ids[begin:end].tolist()
    for i, text in enumerate(texts):
        whole = [x for key in sorted(k for k in parts if k[0] == i) for x in parts[key]]
        assert whole == [*pieces.core.encode_ordinary(text or ""), pieces.end]


def test_best_fit_never_overfills_and_beats_one_row_each():
    sizes = [random.Random(k).randint(1, 100) for k in range(500)]
    rows = packing.best_fit(sizes, 100)
    assert sorted(i for r in rows for i in r) == list(range(500))
    assert all(sum(sizes[i] for i in r) <= 100 for r in rows)
    assert len(rows) <= 1.1 * sum(sizes) / 100


def test_edited_counts_equal_a_full_count(pieces, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_PIECES", 3)
    rng = random.Random(1)
    bits = ["a", "b", " ", "  ", "\n", "\t", " \n", "é", "'s", "1", "!", " x y", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 40)))
        chars, tree = token_counts.build_tree(text, pieces)
        cuts = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 3)))
        edits = [{"begin": a, "end": b, "text": "".join(rng.choices(bits, k=2))} for a, b in zip(cuts[::2], cuts[1::2])]
        new, at = "", 0
        for edit in edits:
            new, at = new + text[at:edit["begin"]] + edit["text"], edit["end"]
        new += text[at:]
        assert token_counts.apply_edits(text, chars, tree, edits, pieces)[0] == new
        assert tree[1] == len(pieces.core.encode_ordinary(new))


def test_apportionment_deals_seats_one_by_one():
    rng = random.Random(2)
    for _ in range(300):
        votes = [rng.choice([0, 1, 3, 1000, rng.random() * 100]) for _ in range(rng.randint(1, 8))]
        dealt = [0] * len(votes)
        seats = rng.randint(0, 60) if sum(votes) else 0
        for _ in range(seats):
            dealt[max(range(len(votes)), key=lambda k: (votes[k] / (2 * dealt[k] + 1), -k))] += 1
        assert mixture.sainte_lague(votes, seats).tolist() == dealt


def test_mix_meets_its_targets(docs):
    taken = mixture.mix(docs).cache()
    assert taken.where("taken > 2 * size or taken < 0").count() == 0
    sums = taken.groupBy("target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= max(2, 0.02 * r.target) for r in sums)
    assert sum(r.target for r in sums) == pytest.approx(1.5 * sum(r.size for r in sums))
    rows = mixture.mixed_rows(docs, taken)
    assert rows.columns == docs.columns
    words = rows.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(mixture.WORD))).alias("n"))
    assert words.join(taken.where("taken > 0"), "doc_id", "full").where("not n <=> taken").count() == 0


def test_a_part_is_the_range_that_was_taken(spark):
    text = "a  b\tc d e "
    docs = spark.createDataFrame([(1, text, 7), (2, text, 7), (3, text, 7)], "doc_id long, text string, size int")
    taken = spark.createDataFrame([(1, 5, 2, 2), (2, 5, 8, 3), (3, 5, 0, 0)], "doc_id long, size long, taken long, begin long")
    assert sorted(map(tuple, mixture.mixed_rows(docs, taken).collect())) == [(1, "c d ", 7), (2, text, 7), (2, "d e a  ", 7)]


def test_pipeline_keeps_clean_documents_and_other_columns(spark, tmp_path, monkeypatch):
    """Made-up harmless words; "grobnik" stands for an insult."""
    rng = random.Random(8)
    words = [a + b for a in "bdfgklmn" for b in "aeiou"]
    made = [" ".join([*rng.choices(words, k=60), *(["grobnik"] * (i % 5 == 0))]) for i in range(300)]
    made += [made[1], made[2] + " more", None, ""]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), "t", 1, 2, 3) for i, t in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, Toxicity string, "
                                       "_size int, _taken int, row int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 300)], "doc_id long, quality int, toxic int")
     .write.parquet(str(tmp_path / "labels.parquet")))
    kept, source = docs, str(tmp_path)
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, source).cache()
        assert kept.columns == docs.columns, name
        counts.append({r.doc_id for r in kept.collect()})
        assert kept.where("Toxicity <> 't' or _size <> 1 or _taken <> 2 or row <> 3").count() == 0
    assert counts[0] == {i for i in range(304) if i >= 300 or i % 5}
    assert counts[1] == counts[0] - {300, 301}
    assert counts[2] <= counts[1]
    ids = corpus_pipeline.run(spark, source).collect()
    assert {r.doc_id for r in ids} == counts[2] and all(r.ids for r in ids)


def test_license_report(docs, texts):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    row = found[len(texts) - 2]
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (9, 3, 3, 7)
    assert (row.base_labels, row.labels, row.score) == ("apache,mit", "apache,mit", 1.0)
    assert found[texts.index("")][1:] == (0, 0, None, None, "", "", 0.0)


def license_labels(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels.split(",") for r in licenses.scan_licenses(table).orderBy("doc_id").collect()]


def test_wrapped_license_notices(spark):
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    lgpl = ("This library is free software; you can redistribute it and/or\n"
            "modify it under the terms of the GNU Lesser General Public\n"
            "License as published by the Free Software Foundation; either")
    narrow = "\r\n".join(["Redistribution and", "use in source", "and binary forms,", "with or without", "modification, are", "permitted"])
    apart = "Redistribution and use in source\n" + "some other words stand here\n" * 5 + "and binary forms, with or without modification"
    found = license_labels(spark, [bsd, lgpl, narrow, apart])
    assert found[0] == found[2] == ["bsd"] and "lgpl" in found[1] and found[3] == [""]


def test_similar_licenses_are_told_apart(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-\nSA 4.0", "Released under the BSD License",
             "under the terms of the GNU General Public License as published by", "Licensed under CC BY 4.0\nLicensed under CC BY-NC 4.0"]
    assert license_labels(spark, texts) == [["cc-by-nc"], ["cc-by"], ["cc-by-sa"], [""], ["gpl"], ["cc-by", "cc-by-nc"]]
    table = spark.createDataFrame([(1, "This work is licensed under the GNU Lesser General Public License, version 3")], "doc_id long, text string")
    assert [r.label for r in licenses.find_notices(table).collect()] == ["lgpl"]


def test_toxicity_of_unseen_documents(spark):
    """Made-up harmless words; "grobnik" stands for an insult."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["ba", "be", "bi", "bo", "bu"], k=50) + ["grobnik" if i % 4 == 0 else "bla"]), int(i % 4 == 0))
            for i in range(400)] + [(400, None, None), (401, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.select("doc_id", "toxic").where(~toxicity.held_out()))
    scored = toxicity.score(table, model).where(toxicity.held_out() & F.col("toxic").isNotNull()).collect()
    assert scored and all((r.toxicity >= 0.5) == (r.toxic == 1) for r in scored)


def test_no_labels_reject_no_documents(spark, docs, texts, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == len(texts)


def _shuffle_files(spark):
    stored = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in stored.mkString("\n").split("\n") if "shuffle_" in name}


def _gone(spark, before):
    """Whether all shuffle files since ``before`` are removed soon."""
    for _ in range(50):
        if not _shuffle_files(spark) - before:
            return True
        time.sleep(0.2)
    return False


def test_saved_steps_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    with Workspace(spark, "steps") as work:
        saved = work.save(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "sevenths")
        assert _gone(spark, before)
        assert saved.count() == 7
