"""The filter audit against a loop over all orders, on made-up texts."""

import random
import re
from itertools import permutations

from shelfwise.llm import filter_audit
from shelfwise.llm.storage import Workspace, ready

SPACE = "[\x20\x09-\x0D]+"


def failed(doc_id, text, rows):
    words = [w for w in re.split(SPACE, text) if w]
    smaller = any(other == text and (i is None and doc_id is not None or None not in (i, doc_id) and i < doc_id) for i, other in rows)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": smaller}
    return {letter for letter, fails in tests.items() if fails}


def audited(docs, labels):
    fails = [failed(i, text or "", [(j, t or "") for j, t, _ in docs]) for i, text, _ in docs]
    good, toxic = ({i for i, *values in labels if i is not None and values[k] == 1} for k in (0, 1))
    result = {}
    for part in {lang or "" for *_, lang in docs}:
        inside = [(i, f) for (i, _, lang), f in zip(docs, fails, strict=True) if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = inside
            for step, letter in enumerate(order, 1):
                gone, failing = [d for d in left if letter in d[1]], [d for d in inside if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                shapley[letter] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(f == {letter} for _, f in inside),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return result


def run(spark, docs, labels):
    docs = ready(spark).createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, good int")
    with Workspace(spark, "filter-audit-test") as work:
        labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        return filter_audit.audit(docs, labels, work).collect()


def test_audit_equals_a_loop_over_all_orders(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n", "a\x1cb" * 3, "É" * 40 + "A", "x" * 300_000, "ABC " * 250, " ".join(words), "\t" + " ".join(words) + "\v|"]
    texts += [" ".join(rng.choices(words[:rng.choice([20, 300])], k=rng.choice([10, 199, 200, 400]))) + rng.choice(["", "#", " LOUD" * 9])
              for _ in range(40)]
    docs = [(i, text, rng.choice(["en", "de", None, ""])) for i, text in enumerate(rng.choices(texts, k=150))]
    docs += [docs[3], (7, docs[9][1], "en"), (None, docs[12][1], "de"), (None, "alone", "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(None, 1, 1), (900, 1, 1)]
    found = run(spark, docs, labels)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == audited(docs, labels)
    assert len(found) == 3 * 600


def test_no_documents_and_no_labels(spark):
    assert run(spark, [], []) == []
    assert len(run(spark, [(1, "a", "en")], [])) == 600
