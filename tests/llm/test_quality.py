"""Messages against all labelings of short texts, held-out accuracy, and odd rows."""

from itertools import product

import numpy as np
import pyarrow as pa

from cardwatch.llm import quality as Q


def test_marginals_equal_enumeration():
    rng, stay = np.random.default_rng(2), np.array([0.7, 1.3])
    first = np.array([0, 4, 5, 11])
    odds = rng.normal(size=11)
    got = Q.sigmoid(odds + Q.messages(odds, first, stay, False) + Q.messages(odds, first, stay, True))
    for a, b in zip(first, first[1:]):
        total = weight = 0
        for labels in product((0, 1), repeat=int(b - a)):
            w = np.exp(np.dot(labels, odds[a:b]) + sum(stay[y] for x, y in zip(labels, labels[1:]) if x == y))
            total, weight = total + w * np.array(labels), weight + w
        assert np.allclose(got[a:b], total / weight)


def test_odd_rows(spark):
    model = Q.Model(np.zeros(37), np.ones(37), np.ones(37), np.zeros(2))
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "a\nb"), (4, "a\nb"), (None, "x " * 500_000), (5, "\n" * 2000)]
    docs = spark.createDataFrame([(i, t, 5.0) for i, t in rows], "doc_id long, text string, score double")
    scores = [r.score for r in Q.score_quality(docs, model, docs.columns).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert Q.score_quality(docs.limit(0), model, docs.columns).count() == 0
    assert len(Q.line_features(pa.array(["a\n", "", "b"])).weight) == 4


def test_held_out_accuracy(spark, data_root):
    data = f"{data_root}/sf0.1"
    found = Q.document_quality(spark, data).join(Q.read_table(spark, data, "labels"), "doc_id").filter("held_out")
    right = found.selectExpr("avg(cast(predicted = quality as int)) as r", "min(if(quality = 1, predicted, 1)) as kept").first()
    assert right.r > 0.98 and right.kept == 1


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert Q.score_quality(docs, Q.train(docs, labels), ["doc_id"]).first().score == 0.5
