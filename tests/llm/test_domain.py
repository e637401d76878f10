"""Cross-entropy difference on made-up documents of two kinds."""

import math
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import domain as D

SCHEMA = "doc_id long, text string, target boolean"


def corpus(n, seed=1):
    rng = np.random.default_rng(seed)
    kinds = [[f"a{i}" for i in range(40)] + ["the"], [f"b{i}" for i in range(40)] + ["the"]]
    return [(i, " ".join(rng.choice(kinds[i % 2], 60)), i % 2 == 0) for i in range(n)]


def scores(spark, rows):
    return {r["row"]["doc_id"]: r for r in D.score_domain(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).collect()}


def test_target_documents_score_lower(spark):
    rows = corpus(400)
    held = rows[300:] + [(1000, None, False), (1001, "", False), (1002, "never seen words", False), (1003, "the " * 300_000, False)]
    docs = spark.createDataFrame(rows[:300] + [(i, text, None) for i, text, _ in held], SCHEMA).withColumnRenamed("target", "n_tokens")
    got = {r["row"]["doc_id"]: r for r in D.score_domain(docs, docs.columns, target="n_tokens").collect()}
    assert len(got) == 404
    assert all((got[i].difference < 0) == target for i, _, target in rows[300:])
    assert got[1000].difference is None and got[1001].n_tokens == 0 and got[1002].difference is not None and got[1003].n_tokens == 300_000


def test_chances_sum_to_one(spark):
    words = [f"{k}{i}" for k in "ab" for i in range(40)] + ["the", "unknown"]
    texts = [f"{before} {w}".strip() for before in ("", "a1", "the", "unknown") for w in ["", *words]]
    got = scores(spark, corpus(50) + [(100 + i, text, None) for i, text in enumerate(texts)])
    for k, before in enumerate(("", "a1", "the", "unknown")):
        first, *both = (got[100 + k * (len(words) + 1) + i] for i in range(len(words) + 1))
        for name in ("target_loss", "corpus_loss"):
            assert math.isclose(sum(math.exp((first[name] or 0) - r[name] * r.n_tokens) for r in both), 1)


def test_rare_words_count_in_a_large_corpus(spark, monkeypatch):
    """Every word and pair has its own counts, over many chunks and however large the corpus is."""
    monkeypatch.setattr(D, "CHUNK_BYTES", 20_000)
    filler = "common words again " * 400
    rows = [(i, filler, False) for i in range(1000)] + [(2000 + i, f"rare{i % 2} Term{i % 2}", i % 2 == 0) for i in range(4)]
    got = scores(spark, rows)
    words, before, pairs = ([Counter(), Counter()] for _ in range(3))
    for _, text, target in rows:
        found = text.lower().split()
        for model in range(1 + target):
            words[model].update(found)
            before[model].update([None, *found[:-1]])
            pairs[model].update(zip([None, *found], found))
    for i, text, _ in rows[-5:]:
        found = text.lower().split()
        for model, name in enumerate(("corpus_loss", "target_loss")):
            single = {w: (words[model][w] + 1) / (words[model].total() + len(words[0]) + 1) for w in found}
            want = [-math.log((pairs[model][a, b] + D.PRIOR * single[b]) / (before[model][a] + D.PRIOR)) for a, b in zip([None, *found], found)]
            assert got[i][name] == pytest.approx(sum(want) / len(want))
    assert got[2000].difference < got[2001].difference


def test_empty_corpus(spark):
    assert scores(spark, []) == {}
    assert scores(spark, [(1, "a b", None)])[1].n_tokens == 2


def test_texts_stay_in_place_when_joined_with_few_labels(spark, tmp_path, monkeypatch):
    """Even where Spark would not broadcast by itself."""
    spark.createDataFrame([(i, f"some words {i}") for i in range(20)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = D.document_domain_scores(spark, str(tmp_path))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        monkeypatch.setattr(D, "BROADCAST_IDS", 0)
        assert sorted(found.collect()) == sorted(D.document_domain_scores(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
