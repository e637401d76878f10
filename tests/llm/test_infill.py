"""Texts rearranged for infilling against cutting lists of tokens one by one."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from cardwatch.llm import infill


def expected(key, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, len(tokens), "plain", None, None
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return out, len(tokens), "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle)


def made_up_texts():
    rng = random.Random(3)
    parts = ["word", "Zoë", " ", "\n", "é", "日本", "<P", "<", ">", "S>", "7", " ", "🙂", "x" * 50]
    return [None, "", "a", "é", "<P>", "one <M> two", "no letters: 123"] + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]


def test_equals_cutting_tokens_and_goes_back(spark):
    rows = [(i if i % 50 else None, t, "kept", i) for i, t in enumerate(made_up_texts())]
    rows += rows[20:30]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form int").coalesce(2)
    made = infill.fill_in_middle(docs, ["doc_id", "text", "output", "form"])
    got = [(r["row"]["doc_id"], r["row"]["text"], *r[1:]) for r in made.collect()]
    assert sorted(got, key=repr) == sorted(((k, t, *expected(k, t)) for k, t, *_ in rows), key=repr)
    assert {r[4] for r in got} == {"plain", "psm", "spm"}
    for r in infill.restore(made, ["row"]).collect():
        assert r.text == (r["row"]["row"]["text"] or "")


def test_small_blocks_give_the_same(monkeypatch):
    texts = pa.array(made_up_texts()[1:])
    drawn = np.random.default_rng(5).integers(0, 1 << 32, (len(texts), 4))
    whole = infill.rearrange(texts, drawn, infill.MARKERS, 90, 20)
    monkeypatch.setattr(infill, "BLOCK", 7)
    assert infill.rearrange(texts, drawn, infill.MARKERS, 90, 20) == whole
    assert infill.put_back(whole[0], whole[2], infill.MARKERS) == texts


def test_very_long_text_and_missing_markers(spark):
    text = "Straße und Wörter 12 " * 300_000
    docs = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    made = infill.fill_in_middle(docs, ["doc_id"], rearranged=100)
    assert all(r.text == text for r in infill.restore(made, ["row"]).collect())
    broken = spark.createDataFrame([(1, "<P>a<S>b", "psm"), (2, None, None), (3, "abc", None)], "id int, output string, form string")
    assert {r["row"]["id"]: r.text for r in infill.restore(broken, ["id"]).collect()} == {1: None, 2: "", 3: "abc"}


def test_empty_table(spark):
    made = infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"])
    assert infill.restore(made, ["row"]).count() == 0
