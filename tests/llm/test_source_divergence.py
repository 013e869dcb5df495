"""Source divergence against plain counting with Python's whole numbers, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from shelfwise.llm import source_divergence
from shelfwise.llm.storage import Workspace, ready

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def compared(docs):
    counts, documents = {}, {}
    for text, lang, source in docs:
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))
    result = []
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = {s: {t: c[t] for t in kept} for s, c in sources.items()}
        whole = {t: sum(c[t] for c in sources.values()) for t in kept}

        def share(table, term):
            return 1 + 10**9 * (table[term] + 1) // (sum(table.values()) + len(kept))

        def value(a, b, term):
            return (share(a, term) - share(b, term)) ** 2 // share(b, term)

        for source, own in sources.items():
            pairs = [(-sum(value(own, c, t) for t in kept), s.encode()) for s, c in sources.items() if s != source]
            terms = [(-value(own, whole, t), t.encode()) for t in kept if own[t] and share(own, t) > share(whole, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:source_divergence.MOST_TERMS])):
                result += [(lang, source, part, item.decode(), -v, k) for k, (v, item) in enumerate(items, 1)]
    return sorted(result)


def found(spark, docs):
    table = ready(spark).createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, source string, n int, term string")
    with Workspace(spark, "divergence-test") as work:
        return sorted(map(tuple, source_divergence.divergence(table, work).collect()))


def test_divergence_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE", 5_000)
    monkeypatch.setattr(source_divergence, "HELD", 500)
    monkeypatch.setattr(source_divergence, "MOST_TERMS", 20)
    rng = random.Random(6)
    letters = ["a", "b", "B", "é", "日本", "🙂", "xyz", "Straße"]
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(150)]
    docs = [("".join(w + rng.choice([" ", "1", ".\n", "\x00", "_"]) for w in rng.choices(words, k=rng.choice([0, 3, 30, 90]))),
             rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", None])) for _ in range(120)]
    docs += [(None, "en", "silent"), ("", "fr", "s1"), ("once", "fr", "s2"), ("q" * 12_000 + " " + "a b " * 9_000, "en", "s1")]
    docs += [("q" * 12_000 + "\n" + "many " * 500, "en", "s2"), ("q" * 12_000, "en", "s1"), docs[0], docs[0]]
    assert found(spark, docs) == compared(docs)


def test_no_documents(spark):
    assert found(spark, []) == []


def test_shares_do_not_overflow():
    total = 10**15
    counts = np.array([0, 1, 10**9, 10**12 + 7, total - 1])
    assert source_divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
