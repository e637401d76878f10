"""Filter URLs by rules, and by character models of accepted and rejected URLs where no rule decides.

Two variable-order Markov models give the chance of each character after up to
three others; a context seen rarely leans on the next shorter one. They learn
from the URLs that the rules decide. A URL's score is the log ratio of both
models per character, and the limit is the one that best separates decided
URLs kept out of training. Everything runs as DataFrame operations: the models
are tables of character sequences, joined to the sequences of each URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_table

# Host, path and verdict; a rule holds for subdomains and longer paths, and the longest rule wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
ORDER = 3
# Weight of the shorter context, in characters seen, and of each character never seen.
BACKOFF = 3.0
UNSEEN = 0.5
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), LETTERS, LETTERS.lower()), F.regexp_extract(url, pattern, 2)


def apply_rules(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for domain, prefix, answer in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        rule = F.when(fits, F.lit(domain + prefix)).otherwise(rule)
        verdict = F.when(fits, F.lit(answer)).otherwise(verdict)
    return rule, verdict


def sequences(urls: DataFrame) -> DataFrame:
    """One row per character of ``url``: the character with the three before it."""
    urls = urls.withColumn("_c", F.split(F.concat(F.lit("\t" * ORDER), "url", F.lit("\n")), ""))
    places = F.sequence(F.lit(0), F.size("_c") - F.lit(ORDER + 1))
    return urls.withColumn("sequence", F.explode(F.transform(places, lambda i: F.concat(
        *[F.get("_c", i + k) for k in range(ORDER + 1)])))).drop("_c")


def train(found: DataFrame) -> DataFrame:
    """Log ratio of both models for each sequence.

    ``found`` has ``sequence`` with ``accepted`` and ``rejected``, 1 where the
    URL is an example of either. Sequences of no example get their ratio from
    shorter contexts.
    """
    model = found.groupBy("sequence").agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    counts = model
    total = counts.agg(F.sum("a").alias("a_all"), F.sum("r").alias("r_all"), F.countDistinct(F.right("sequence", F.lit(1))).alias("characters"))
    model = model.join(F.broadcast(total))
    chance = {}
    for size in range(ORDER + 1):
        # The character after ``size`` others, and those others alone.
        whole, context = F.right("sequence", F.lit(size + 1)), F.substring("sequence", ORDER + 1 - size, size)
        for key, name in ((whole, "w"), (context, "c")):
            if size or name == "w":
                sums = counts.groupBy(key.alias(f"{name}{size}")).agg(F.sum("a").alias(f"a_{name}{size}"), F.sum("r").alias(f"r_{name}{size}"))
                model = model.withColumn(f"{name}{size}", key).join(sums, f"{name}{size}")
        for side in "ar":
            if size:
                chance[side] = (F.col(f"{side}_w{size}") + BACKOFF * chance[side]) / (F.col(f"{side}_c{size}") + BACKOFF)
            else:
                chance[side] = (F.col(f"{side}_w0") + UNSEEN) / (F.col(f"{side}_all") + UNSEEN * F.col("characters"))
    return model.select("sequence", (F.log(chance["a"]) - F.log(chance["r"])).alias("ratio"))


def best_limit(scores: DataFrame) -> DataFrame:
    """One row with the ``limit`` that separates accepted from rejected URLs best.

    It lies in the middle of the widest gap that serves. Scores are counted in
    bins of a hundredth between -20 and 20, so the running sums cover a table
    of bounded size.
    """
    bins = scores.groupBy(F.round(F.greatest(F.least("score", F.lit(20.0)), F.lit(-20.0)), 2).alias("bin")) \
        .agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    table = bins.agg(F.sort_array(F.collect_list(F.struct("bin", "a", "r"))).alias("bins"), F.sum("a").alias("a"), F.sum("r").alias("r"))
    gap = lambda b, i: b["bin"] - F.coalesce(F.get("bins", i - 1)["bin"], b["bin"])
    below = F.transform("bins", lambda b, i: F.struct(
        (F.aggregate(F.filter("bins", lambda x: x["bin"] >= b["bin"]), F.lit(0).cast("long"), lambda s, x: s + x["a"]) / F.greatest("a", F.lit(1))
         + F.aggregate(F.filter("bins", lambda x: x["bin"] < b["bin"]), F.lit(0).cast("long"), lambda s, x: s + x["r"]) / F.greatest("r", F.lit(1))
         ).alias("right"), gap(b, i).alias("gap"), (b["bin"] - gap(b, i) / 2).alias("limit")))
    return table.select(F.coalesce(F.when((F.col("a") > 0) & (F.col("r") > 0), F.array_max(below)["limit"]), F.lit(0.0)).alias("limit"))


def judge_urls(pages: DataFrame, keep: list[str], url: str = "url", rules=RULES) -> DataFrame:
    """Judge every URL.

    Returns ``row`` (the columns ``keep``), ``host``, ``path``, ``rule``,
    ``verdict`` and ``score`` (per character, higher for URLs like accepted
    ones). A null or empty URL has no score and is allowed, as nothing speaks
    against it.
    """
    rows = pages.select(F.struct(*[pages[f"`{c}`"] for c in keep]).alias("row"), pages[f"`{url}`"].alias("url"))
    host, path = split_url(F.col("url"))
    rule, decided = apply_rules(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("host", host).withColumn("path", path).withColumn("rule", rule).withColumn("decided", decided)
    held_out = F.crc32("url") % 5 == 0
    urls = rows.filter("length(url) > 0").select("url", "decided").distinct() \
        .withColumn("accepted", F.coalesce(F.col("decided") == "allow", F.lit(False)).cast("long")) \
        .withColumn("rejected", F.coalesce(F.col("decided") == "block", F.lit(False)).cast("long"))
    found = sequences(urls)
    learned = lambda side: F.when(held_out, F.lit(0)).otherwise(F.col(side)).alias(side)
    model = train(found.select("sequence", learned("accepted"), learned("rejected")))
    scores = found.join(model, "sequence").groupBy("url").agg(
        F.avg("ratio").alias("score"), F.first("accepted").alias("accepted"), F.first("rejected").alias("rejected"))
    limit = best_limit(scores.filter(held_out & (F.col("accepted") + F.col("rejected") > 0)))
    judged = rows.join(scores.select("url", "score"), "url", "left").join(F.broadcast(limit))
    answer = F.when(F.coalesce(F.col("score") >= F.col("limit"), F.lit(True)), "allow").otherwise("block")
    return judged.select("row", "host", "path", "rule", F.coalesce("decided", answer).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), ["page_id"])
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")
