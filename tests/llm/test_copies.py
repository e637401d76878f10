"""Exact copies against grouping texts in a dictionary."""

import hashlib
import random
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from cardwatch.llm import copies

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def expected(rows, largest):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(key)
    out = []
    for text, keys in groups.items():
        known = [k for k in keys if k is not None]
        best = (max if largest else min)(known) if known else None
        out += [(k, best, len(keys), hashlib.sha256(text.encode()).hexdigest()) for k in keys]
    return out, len(groups)


@pytest.mark.parametrize("largest", [False, True])
def test_equals_grouping_texts(spark, largest):
    rng = random.Random(6)
    same_start = "The same first words in many documents, "
    texts = [None, "", " ", "É", "é", "abc", "ABC", "Abc", "long " * 200_000, "LONG " * 200_000] + [same_start + str(rng.randrange(60)) for _ in range(300)]
    texts += ["One text with very many copies"] * 300
    rng.shuffle(texts)
    rows = [(i if i % 40 else None, t, True, i) for i, t in enumerate(texts)]
    rows += rows[5:9]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean, hash int")
    got = copies.find_copies(docs, ["doc_id", "kept", "hash"], largest=largest).collect()
    want, groups = expected(rows, largest)
    assert sorted(((r["row"]["doc_id"], r.keep_key, r.group_size, r.text_sha256) for r in got), key=repr) == sorted(want, key=repr)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == groups
    assert all(r["row"]["doc_id"] == r.keep_key for r in kept)


def test_sizes_of_large_groups(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id % 7) AS text")
    found = copies.find_copies(docs, ["doc_id"])
    assert found.filter("kept").count() == 7
    assert found.agg({"group_size": "sum"}).first()[0] == sum(len(range(i, 100, 7)) ** 2 for i in range(7))


def test_empty_table(spark):
    assert copies.find_copies(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
