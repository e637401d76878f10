"""All stages over a small table: what goes, what stays, and that columns hold."""

from pyspark.sql import functions as F

import corpus_pipeline as C
from cardwatch.sources.tables import read_table


def test_stages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    labels = read_table(spark, sf001, "labels")
    for name, stage in C.STAGES[:-1]:
        kept = stage(spark, docs, sf001).cache()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        if name == "quality":
            assert docs.join(kept, "doc_id", "left_anti").join(labels.filter("quality = 1"), "doc_id").count() == 0
        docs = kept
    assert docs.filter(F.col("text").rlike("AKIA[A-Z0-9]{14,}")).count() == 0
    out = C.encode(spark, docs, sf001)
    assert out.count() == docs.count() and out.filter("not restored").count() == 0


def test_run_returns_the_last_stage(spark, sf0001):
    assert C.run(spark, sf0001).columns == ["doc_id", "ids", "n_ids", "restored"]
