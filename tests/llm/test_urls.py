"""URL parts and rules against plain Python, and the models on URLs kept out of training."""

import re

from pyspark.sql import functions as F

from cardwatch.llm import urls as U

ODD = [None, "", "no scheme", "http://NET/", "http://a.net", "https://x.Example.NET/en/1?x=/de/", "ftp://a://b/c", "http://example.com/de", "http://example.com/de/#f",
       "http://sub.example.com/de/x", "http://a.org/fr/", "http://notnet/", "http://a.org?/fr/", "http://é.net/ü\n/x", "://", "http://b.org/" + "x" * 30_000]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in U.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_parts_and_rules(spark):
    rows = [(i, url, "x") for i, url in enumerate(ODD * 2)]
    judged = U.judge_urls(spark.createDataFrame(rows, "page_id long, url string, score string"), ["page_id", "score"]).collect()
    assert len(judged) == len(rows)
    for r in judged:
        host, path, rule, verdict = expected(rows[r["row"]["page_id"]][1])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
        assert r.verdict == "allow" if not rows[r["row"]["page_id"]][1] else r.score is not None


def test_model_separates_undecided_urls(spark):
    # Made-up hosts: spam names are only ever blocked by a rule, the others only allowed.
    rows = [(f"http://{'cheap-pills' if i % 2 else 'daily-news'}{i}.{('bad' if i % 2 else 'good') if i % 10 < 7 else 'zz'}/p/{i}",) for i in range(600)]
    rules = (("bad", "/", "block"), ("good", "/", "allow"))
    out = U.judge_urls(spark.createDataFrame(rows, "url string"), ["url"], rules=rules).filter("rule is null")
    wrong = out.filter((F.col("verdict") == "block") != F.col("row.url").contains("pills")).count()
    assert out.count() == 180 and wrong <= 9


def test_no_rows_and_no_examples(spark):
    table = spark.createDataFrame([("http://a.com/x",)], "url string")
    assert U.judge_urls(table.limit(0), ["url"]).count() == 0
    assert [r.verdict for r in U.judge_urls(table, ["url"]).collect()] == ["allow"]
