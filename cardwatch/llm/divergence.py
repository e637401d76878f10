"""Audit how far the sources of each language depart from each other, and by which terms.

Counts of terms form a sparse matrix with a row for each source. It is stored
by term: each term with the sources that use it. To compare a source with all
others, its terms are looked up there one after another, and what each of the
sources found adds to the distance is scattered into one dense row of sums
(Gustavson's order of multiplying sparse matrices). So no pairs of postings are
written out. Most terms are used by neither of two sources; smoothing gives
these a distance too, which is set for all terms at first and then corrected
where one or both sources do use the term.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.text import ALPHANUMERIC, slices, split_words
from cardwatch.session import work_root
from cardwatch.sources.tables import read_table

# Shares are whole numbers of this part of one.
UNIT = 1_000_000_000
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Text whose terms are added up at once, entries of the index for one task, and sources that one task compares with the others.
SLICE_BYTES = 16 << 20
TASK_POSTINGS = 1 << 18
TASK_SOURCES = 256

# Bytes inside terms, after lower-casing: a to z and every part of a character beyond ASCII.
LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False


def term_counts(part: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences of each term in the texts of each language and source, and the texts that have it."""
    words = split_words(part.column("text"), LETTERS, lower=True)
    # The gaps between words are entries of their own, which are left out below.
    bounds = np.append(np.column_stack([words.start, words.end]).ravel(), len(words.data))
    entries = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(words.data)]).dictionary_encode()
    term = entries.indices.to_numpy()[::2].astype(np.int64)
    lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    text, n = np.repeat(np.arange(part.num_rows), words.counts()), max(part.num_rows, 1)
    in_text, count = np.unique(term * n + text, return_counts=True)
    term, text = np.divmod(in_text, n)
    groups = len(lang.dictionary) * len(source.dictionary)
    key, where = np.unique(term * groups + group[text], return_inverse=True)
    term, group = np.divmod(key, max(groups, 1))
    lang_at, source_at = np.divmod(group, max(len(source.dictionary), 1))
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(lang_at)), source.dictionary.take(pa.array(source_at)), entries.dictionary.take(pa.array(term)).cast(pa.string()),
         pa.array(np.bincount(where, count, len(key)).astype(np.int64)), pa.array(np.bincount(where, minlength=len(key)))],
        names=["lang", "source", "term", "n", "docs"])


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), digit by digit so that nothing exceeds 64 bits."""
    whole, rest = np.divmod(np.asarray(count, np.int64) + 2, np.maximum(np.asarray(total, np.int64) + 2 * terms, 1))
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, np.maximum(np.asarray(total, np.int64) + 2 * terms, 1))
        whole = whole * 1000 + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(key: tuple, index: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Distances of some sources of a language to all others over the terms of one task, and the terms that stand out most."""
    groups = groups.sort_by("source")
    names, total, mine = groups["source"], groups["total"].to_numpy(), groups["mine"].to_numpy(zero_copy_only=False)
    terms = groups["terms"][0].as_py()
    index = index.sort_by("term").combine_chunks()
    here = len(index)
    sums = [[], [], [], []]
    if here:
        postings = index["postings"].combine_chunks()
        first = postings.offsets.to_numpy().astype(np.int64)
        entry = postings.flatten()
        other = pc.index_in(entry.field("source"), names.combine_chunks()).to_numpy().astype(np.int64)
        count = entry.field("n").to_numpy()
        term = np.repeat(np.arange(here), np.diff(first))
        share = shares(count, total[other], terms)
        overall = shares(index["n"].to_numpy(), groups["lang_total"].to_numpy()[:1], terms)
        by_source = np.argsort(other, kind="stable")
        row = np.searchsorted(other[by_source], np.arange(len(names) + 1))
        # Each source's different counts, and how many terms have them.
        kinds, times = np.unique(np.column_stack([other, share]), axis=0, return_counts=True)
        kind = np.searchsorted(kinds[:, 0], np.arange(len(names) + 1))
    unused = shares(np.zeros(len(names), np.int64), total, terms)
    for g in np.flatnonzero(mine):
        neither = distance(unused[g], unused)
        found = here * neither
        if here:
            # Terms of the others alone, then of this source alone, as if no term were shared.
            found += np.bincount(kinds[:, 0], times * (distance(unused[g], kinds[:, 1]) - neither[kinds[:, 0]]), len(names)).astype(np.int64)
            for p, n in zip(kinds[kind[g]:kind[g + 1], 1], times[kind[g]:kind[g + 1]]):
                found += n * (distance(p, unused) - neither)
            own = by_source[row[g]:row[g + 1]]
            for low in range(0, len(own), TASK_POSTINGS // 16):
                part = own[low:low + TASK_POSTINGS // 16]
                size = first[term[part] + 1] - first[term[part]]
                at = np.arange(size.sum()) + np.repeat(first[term[part]] - np.cumsum(size) + size, size)
                p, q, h = np.repeat(share[part], size), share[at], other[at]
                found += np.bincount(h, distance(p, q) - distance(p, unused[h]) - distance(unused[g], q) + neither[h], len(names)).astype(np.int64)
            above = own[share[own] > overall[term[own]]]
            value = distance(share[above], overall[term[above]])
            best = np.lexsort((term[above], -value))[:top]
            sums[0] += [g] * len(best)
            sums[1] += ["term"] * len(best)
            sums[2].append(index["term"].take(pa.array(term[above][best])).combine_chunks())
            sums[3].append(value[best])
        peers = np.delete(np.arange(len(names)), g)
        sums[0] += [g] * len(peers)
        sums[1] += ["pair"] * len(peers)
        sums[2].append(names.take(pa.array(peers)).combine_chunks())
        sums[3].append(found[peers])
    items = pa.concat_arrays([pa.array([], pa.string()), *(x.cast(pa.string()) for x in sums[2])])
    return pa.table({"lang": pa.array([key[0].as_py()] * len(items), pa.string()), "source": names.take(pa.array(sums[0], pa.int64())), "part": pa.array(sums[1], pa.string()),
                     "item": items, "value": np.concatenate([np.zeros(0, np.int64), *sums[3]])})


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms each source uses most beyond the language's own share.

    Terms are runs of letters and of characters beyond ASCII, with A to Z in
    lower case, that at least ``least`` texts of the language have. A source's
    share of a term is smoothed by two occurrences; two shares are
    (p - q)^2 / (p + q) apart, in billionths and rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair`` the items are all other sources of the language, in part
    ``term`` the ``top`` terms. Equal values are ranked by item. Null texts,
    languages and sources count as empty ones. A source without any kept term is
    compared like others; a language without any has distances of 0. Repeated
    rows count each time. A table without rows gives none.
    """
    work_root(docs.sparkSession)
    rows = docs.select(*[F.coalesce(docs[f"`{c}`"].cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])

    def count(batches):
        for batch in batches:
            yield from map(term_counts, slices([batch], "text", SLICE_BYTES))

    counts = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    index = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("postings")) \
        .filter(F.col("docs") >= least).select("lang", "term", "n", "postings").checkpoint()

    size = index.agg(F.sum(F.size("postings"))).first()[0] or 0
    tasks = -(-size // TASK_POSTINGS) or 1
    totals = index.select("lang", F.explode("postings").alias("p")).groupBy("lang", "p.source").agg(F.sum("p.n").alias("total"))
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]) \
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).checkpoint()
    # Each task compares some sources with all, over some terms.
    blocks = groups.groupBy("lang").agg(F.sequence(F.lit(0), F.floor(F.max("place") / TASK_SOURCES).cast("int")).alias("blocks"))
    sides = groups.join(blocks, "lang").withColumn("block", F.explode("blocks")).withColumn("mine", F.floor(F.col("place") / TASK_SOURCES) == F.col("block")) \
        .withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    parts = index.withColumn("task", F.pmod(F.xxhash64("term"), F.lit(tasks)).cast("int")).join(blocks, "lang").withColumn("block", F.explode("blocks"))
    keys = ["lang", "task", "block"]
    found = parts.select(*keys, "term", "n", "postings").groupBy(*keys).cogroup(sides.select(*keys, "source", "total", "terms", "lang_total", "mine").groupBy(*keys)) \
        .applyInArrow(lambda key, left, right: compare_sources(key, left, right, top), "lang string, source string, part string, item string, value long")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")) \
        .withColumn("rank", F.row_number().over(ranked)).filter((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source."""
    return audit_sources(read_table(spark, data_dir, "documents"))
