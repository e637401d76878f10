"""Near-duplicate groups against comparing all pairs."""

import random
import re

import pytest

from cardwatch.llm import similar as S
from cardwatch.operators.components import components


def sets(text, width):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()


def expected(rows, width, percent):
    found = [sets(r[1], width) for r in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(found[i] & found[j])
            if both and 100 * both >= percent * (len(found[i]) + len(found[j]) - both):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return [(rows[i][2], len(found[i]), top(i)) for i in range(len(rows))]


def texts(seed, count=12):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(5000)}"
    out = [None, "", "  ", "One", "one", "one two", "ONE  two", "a b c", "a b c d", "a b c d e", "x " * 50, "x " * 70, "x x x"]
    for _ in range(count):
        base = [word() for _ in range(rng.choice([4, 8, 15, 40, 200, 600]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 60)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = [word()] * rng.randrange(2)
            out.append(" ".join(copy))
            if rng.random() < 0.5:
                base = copy or base
    return out


@pytest.mark.parametrize("width, percent, seed, block", [(3, 90, 1, 2000), (5, 80, 2, 2000), (3, 60, 3, 2)])
def test_equals_all_pairs(spark, monkeypatch, width, percent, seed, block):
    monkeypatch.setattr(S, "BLOCK", block)
    rows = [(i if i % 7 else None, t, i, "x") for i, t in enumerate(texts(seed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group int, node string")
    got = {r["row"]["group"]: r for r in S.group_similar(docs, ["doc_id", "group"], width=width, percent=percent).collect()}
    want = expected(rows, width, percent)
    names = {}
    assert len(got) == len(rows)
    for i, size, group in want:
        assert got[i].n_shingles == size
        if size:
            assert names.setdefault(got[i]["group"], group) == group, i
        else:
            assert got[i]["group"] is None
    assert len(names) == len({g for _, s, g in want if s})


def test_one_document_stays(spark):
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (4, "other words in this text"), (5, None), (6, ""), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in S.keep_one(docs).collect()) == [1, 4, 5, 6]
    assert S.keep_one(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(500, 500), (7, 3)]
    got = dict(components(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 300)}}


@pytest.mark.parametrize("size", [60_000, 9_000])
def test_very_long_texts_at_the_threshold(spark, size):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n + 2))
    rows = [(1, words("a", size)), (2, words("a", size * 9 // 10)), (3, words("b", size)), (4, words("b", size * 9 // 10 - 1))]
    found = {r["row"]["doc_id"]: r["group"] for r in S.group_similar(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert found[1] == found[2] and found[3] != found[4]
