"""Secret spans on invented credentials, masking, and the character models on held-out strings."""

import hashlib

import numpy as np

from cardwatch.llm import secrets as S

# All credentials below are made up for the test.
KEY = "AKIA" + "EXAMPLE0EXAMPLE0"
ROWS = [
    (1, "é password = 'hunter2hunter2' end"), (2, f"id {KEY}, hash 0123456789abcdef0123"), (3, None), (4, ""),
    (5, "token=api_key:abcdefghijklmnop"), (6, "Token: short, PASSWD:abcdefabcdefabcdef1"), (7, "plain words, nothing more"),
    (7, "plain words, nothing more"), (None, "x Zk3vQ9xT7bLm2Rf8Wq1Y y"), (9, "word " * 50_000 + "secret=" + "q" * 12),
]


def test_spans(spark):
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in ROWS], "doc_id long, text string, spans string, masked int")
    got = {r["row"]["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in S.scan_secrets(docs, docs.columns).collect()}
    assert got[1] == [("assign", 2, 28)]
    assert got[2] == [("access", 3, 23), ("hex", 30, 50)]
    assert got[3] == got[4] == got[7] == []
    assert got[5] == []  # the first match takes the second keyword with it
    assert got[6] == [("assign", 14, 40), ("hex", 21, 40)]
    assert got[None] == [("random", 2, 22)]
    assert got[9] == [("assign", 250_000, 250_019)]


def test_masking_keeps_everything_else(spark):
    docs = spark.createDataFrame([(i, t, "a", len(t or "")) for i, t in ROWS], "doc_id long, text string, lang string, n_chars long")
    out = S.mask_secrets(docs)
    assert out.schema == docs.schema or out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert out.count() == len(ROWS)
    assert rows[1].text == "é password = '[SECRET]' end" and rows[1].n_chars == len(rows[1].text)
    assert rows[6].text == "Token: short, PASSWD:[SECRET]"
    assert rows[3].text is None and rows[4].text == "" and rows[7].text == ROWS[6][1]


def test_models_separate_held_out_strings():
    odds = S.train_odds(S.labelled_strings())
    rng = np.random.default_rng(3)
    random = ["".join(rng.choice(list(S.ALPHABET[:62]), 24)) for _ in range(500)]
    ordinary = ["customerAddressLine2", "order_history_2023_12", "max-connection-count-5", "chapter12section4page",
                "blog/archive/2021/summary", "readFileAsync2Buffer"]
    assert np.mean([S.log_ratio(s, odds) >= S.MIN_RATIO for s in random]) > 0.99
    assert not any(S.log_ratio(s, odds) >= S.MIN_RATIO for s in ordinary), [S.log_ratio(s, odds) for s in ordinary]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.scan_secrets(docs, ["doc_id"]).count() == 0
