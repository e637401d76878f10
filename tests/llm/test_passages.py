"""Repeated passages against counting every window of words."""

import random
import re
from collections import Counter

from cardwatch.llm import passages as P


def expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def texts(seed=4):
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(10**6)}é" for _ in range(n)]
    shared = [fresh(n) for n in (34, 35, 36, 80, 300)]
    out = [None, "", " \t\n", "a b c", "x " * 100, "x " * 34, " ".join(shared[4]), " ".join(shared[4])]
    for i in range(60):
        parts = [x for _ in range(rng.randrange(4)) for x in (fresh(rng.randrange(60)), rng.choice(shared)[:rng.randrange(30, 301)])]
        out.append(rng.choice([" ", "\n", "  "]).join(w for part in parts for w in part))
    return out + [" ".join(shared[3] * 2), " ".join(fresh(20_000) + shared[1])]


def test_equals_counting_all_windows(spark):
    rows = [(i if i % 9 else None, t, i, "x") for i, t in enumerate(texts())]
    rows += rows[10:12]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, kept string")
    want = expected([r[1] for r in rows], 35)
    out = P.remove_repeats(docs, ["doc_id", "n_words"], group_bytes=20_000).collect()
    assert sorted((r["row"]["n_words"], r.n_words, r.n_removed, r.kept) for r in out) == sorted((r[2], *w) for r, w in zip(rows, want))


def test_every_pair_of_places_shares_an_anchor():
    places = {(a - b) % P.PERIOD for a in P.COVER for b in P.COVER}
    assert places == set(range(P.PERIOD))


def test_empty_table(spark):
    assert P.remove_repeats(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
