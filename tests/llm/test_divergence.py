"""Distances between sources against adding up every term of every pair."""

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np

from cardwatch.llm import divergence

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def expected(rows, least=10, top=10):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((x or "" for x in r[:3]) for r in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        groups[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in {x for x, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = {s: groups[x, s] for x, s in groups if x == lang}
        every = sum(sources.values(), Counter())

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: share(c) for s, c in sources.items()}, share(every)
        for s in sources:
            pairs = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(apart(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < top]
    return sorted(out)


def made_up_rows():
    rng = random.Random(8)
    words = ["The", "the", "Öl", "öl", "日本", "don't", "x1y", "é", "🙂"] + [f"w{c}{d}" for c in ascii_lowercase for d in ascii_lowercase]
    rows = [(" ".join(rng.choices(words[:rng.randrange(5, 300)], k=rng.randrange(120))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "b", "b", "ü", None, "Z"]), 1)
            for _ in range(500)]
    return rows + rows[:20] + [(None, "en", "only null", 1), ("rare words alone", "fr", "a", 1), ("", "fr", "b", 1), ("word " * 100_000, "en", "long", 1)]


def test_equals_adding_up_every_pair(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string, n int").withColumnRenamed("n", "term")
    got = sorted(tuple(r) for r in divergence.audit_sources(docs).collect())
    assert got == expected(rows)


def test_split_work_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TASK_SOURCES", 2)
    monkeypatch.setattr(divergence, "TASK_POSTINGS", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string, n int")
    assert sorted(tuple(r) for r in divergence.audit_sources(docs, least=3, top=2).collect()) == expected(rows, 3, 2)


def test_shares_are_exact_for_large_counts():
    count, total = np.array([0, 5, 10**14 + 7]), 3 * 10**14 + 1
    assert divergence.shares(count, total, 10**6).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 2 * 10**6) for c in count]


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
