"""Find benchmark passages in training documents with a distributed positional inverted index.

The index is partitioned by document: every slice of documents keeps, for each
of its words, the sorted list of positions (postings). A benchmark passage is
looked up from its rarest word: that word's postings, shifted by the word's
offset, are the candidate places, and each further posting list is intersected
with them. No posting leaves the task that made it, so a word found in every
document costs no shuffle.

The benchmark is sent to the tasks in blocks of bounded size; a larger
benchmark takes more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from cardwatch.llm.text import ALPHANUMERIC, map_texts, slices, split_at, split_words
from cardwatch.sources.tables import read_table

WINDOW = 13
# A near match allows each word to stand this far from its place in the passage.
SLOP = 5
# Words of the benchmark that one pass over the documents looks for (about 100 bytes each).
BLOCK_WORDS = 500_000


class Passages(NamedTuple):
    """Distinct windows of benchmark items as indices into their sorted vocabulary."""

    vocabulary: np.ndarray
    terms: np.ndarray    # one row per window, padded with -1
    lengths: np.ndarray
    first: np.ndarray    # items of window i: items[first[i]:first[i + 1]]
    items: np.ndarray
    names: list[str]


def item_passages(names: list[str], hashes: list[np.ndarray], window: int) -> Passages:
    """Cut items into windows; an item shorter than ``window`` is one window."""
    found: dict[bytes, set[int]] = {}
    for item, words in enumerate(hashes):
        width = min(window, len(words))
        for at in range(len(words) - width + 1 if width else 0):
            found.setdefault(words[at:at + width].tobytes(), set()).add(item)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    terms = np.full((len(found), window), -1)
    for i, key in enumerate(found):
        words = np.frombuffer(key, np.uint64)
        terms[i, :len(words)] = np.searchsorted(vocabulary, words)
    return Passages(vocabulary, terms, (terms >= 0).sum(axis=1), np.cumsum([0, *map(len, found.values())]),
                    np.array([i for s in found.values() for i in sorted(s)], np.int64), names)


def passage_blocks(items: DataFrame, item_id: str, text: str, window: int, block_words: int) -> Iterator[Passages]:
    """Read the benchmark piece by piece, so that the driver holds one block at a time."""
    def hashed(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        return [split_at(words.first, words.hashes().view(np.int64))]

    rows = map_texts(items, text, hashed, [StructField("words", ArrayType(LongType()))], [item_id])
    names, hashes, size = [], [], 0
    for row in rows.select(F.col("row")[item_id].cast("string").alias("name"), "words").toLocalIterator():
        names.append(row["name"] or "")
        hashes.append(np.array(row["words"], np.int64).view(np.uint64))
        size += len(hashes[-1])
        if size >= block_words:
            yield item_passages(names, hashes, window)
            names, hashes, size = [], [], 0
    if size:
        yield item_passages(names, hashes, window)


class Postings:
    """Positions of each word in one slice of documents, for the words that are asked for.

    ``SLOP`` free positions follow each text, so that no word is near a place in another text.
    """

    def __init__(self, hashes: np.ndarray, vocabulary: np.ndarray, first: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        self.low = np.searchsorted(ranked, vocabulary, "left")
        self.size = np.searchsorted(ranked, vocabulary, "right") - self.low
        self.first = first + SLOP * np.arange(len(first))
        self.positions = (np.arange(len(hashes)) + SLOP * np.repeat(np.arange(len(first) - 1), np.diff(first)))[order]
        # Term and position as one sorted key, so that many lists are searched in one call.
        self.span = self.first[-1] + 2 * WINDOW + 4 * SLOP + 1
        term = np.repeat(np.arange(len(vocabulary)), self.size)
        self.keys = term * self.span + self.of(np.arange(len(vocabulary)))

    def of(self, terms: np.ndarray) -> np.ndarray:
        """The posting lists of ``terms``, one after the other."""
        size = self.size[terms]
        at = np.repeat(self.low[terms] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return self.positions[at]

    def has(self, terms: np.ndarray, places: np.ndarray, slop: int) -> np.ndarray:
        """Whether each term occurs at most ``slop`` words from its place."""
        base = terms * self.span
        at = np.searchsorted(self.keys, base + np.maximum(places - slop, 0))
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return (at < len(self.keys)) & (found <= base + places + slop)


def find_passages(postings: Postings, passages: Passages, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and the positions at which they begin, each word at most ``slop`` from its place.

    The rarest word may itself stand beside its place. So the other words are first
    looked for at most twice as far from where it would put them, and only what is
    left is tried with every beginning.
    """
    none = np.zeros(0, np.int64)
    sizes = np.where(passages.terms >= 0, postings.size[passages.terms], np.iinfo(np.int64).max)
    windows = np.flatnonzero((sizes > 0).all(axis=1))
    if not len(windows):
        return none, none
    rarest = np.argsort(sizes[windows], axis=1, kind="stable")
    first = passages.terms[windows, rarest[:, 0]]
    which = np.repeat(np.arange(len(windows)), postings.size[first])
    begin = postings.of(first) - rarest[which, 0]
    for step in range(1, passages.terms.shape[1]):
        offset = rarest[which, step]
        term = passages.terms[windows[which], offset]
        keep = (term < 0) | postings.has(term, begin + offset, 2 * slop)
        which, begin = which[keep], begin[keep]
    if slop:
        which, begin = np.repeat(which, 2 * slop + 1), (begin[:, None] + np.arange(-slop, slop + 1)).ravel()
        for offset in range(passages.terms.shape[1]):
            term = passages.terms[windows[which], offset]
            keep = (term < 0) | postings.has(term, begin + offset, slop)
            which, begin = which[keep], begin[keep]
    return windows[which], begin


def within_texts(begin: np.ndarray, length: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text in which each match begins, and whether it also ends there; ``first`` as in ``Postings``."""
    text = np.searchsorted(first, begin, "right") - 1
    return text, (begin >= 0) & (text < len(first) - 1) & (begin + length <= first[np.minimum(text + 1, len(first) - 1)] - SLOP)


MATCH_FIELDS = [StructField("n_words", LongType()), StructField("covered", ArrayType(IntegerType())),
                StructField("items", ArrayType(StringType())), StructField("near_items", ArrayType(StringType()))]


def _search(part: pa.RecordBatch, passages: Passages) -> list[pa.Array]:
    words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
    first, total = words.first, len(words.start)
    # Bounds that an earlier block of the benchmark has already covered.
    earlier = part.column("covered")
    bounds = earlier.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = bounds + np.repeat(first[:-1], np.diff(earlier.offsets.to_numpy()))
    begin, end = bounds[::2], bounds[1::2]
    items = part.column("items").to_pylist()
    near_items = part.column("near_items").to_pylist()
    if total:
        postings = Postings(words.hashes(), passages.vocabulary, first)
        for slop, found in ((SLOP, near_items), (0, items)):
            window, at = find_passages(postings, passages, slop)
            text, whole = within_texts(at, passages.lengths[window], postings.first)
            window, at, text = window[whole], at[whole] - SLOP * text[whole], text[whole]
            for pair in np.unique(text * len(passages.lengths) + window):
                row, w = divmod(int(pair), len(passages.lengths))
                names = [passages.names[i] for i in passages.items[passages.first[w]:passages.first[w + 1]]]
                found[row] = sorted({*found[row], *names})
        begin, end = np.concatenate([begin, at]), np.concatenate([end, at + passages.lengths[window]])
    change = np.bincount(begin, minlength=total + 1) - np.bincount(end, minlength=total + 1)
    hit = np.concatenate([[False], np.cumsum(change)[:total] > 0, [False]])
    starts, ends = hit[1:-1] & ~hit[:-2], hit[1:-1] & ~hit[2:]
    inner = first[(first > 0) & (first < total)]
    starts[inner], ends[inner - 1] = hit[inner + 1], hit[inner]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    text = np.searchsorted(first, starts, "right") - 1
    pairs = np.stack([starts - first[text], ends - first[text]], axis=1).ravel().astype(np.int32)
    return [pa.array(words.counts(), pa.int64()), split_at(2 * np.searchsorted(starts, first), pairs),
            pa.array(items, pa.list_(pa.string())), pa.array(near_items, pa.list_(pa.string()))]


def match_items(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
                item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find every benchmark item's passages in every document.

    Returns one row per document: ``row`` (the columns ``keep``), ``n_words``,
    ``covered`` (word bounds of matched passages, begin and end in turn),
    ``items`` (ids with an exact passage) and ``near_items`` (ids with a
    passage whose words all occur at most ``SLOP`` words from their places,
    exact ones included). Null and empty texts have no words and match nothing;
    a null item id counts as an empty one; an empty benchmark matches nothing.
    """
    spark = docs.sparkSession
    none = F.array().cast("array<string>")
    found = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"), docs[f"`{text}`"].cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("covered"),
                        none.alias("items"), none.alias("near_items"))
    schema = StructType([*found.schema.fields[:2], *MATCH_FIELDS])

    def search(sent):
        def run(batches):
            for part in slices(batches, "text"):
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), *_search(part, sent.value)],
                                                 names=schema.fieldNames())
        return run

    blocks = 0
    for passages in passage_blocks(items, item_id, item_text, window, block_words):
        found = found.mapInArrow(search(spark.sparkContext.broadcast(passages)), schema)
        blocks += 1
    if not blocks:
        nothing = item_passages([], [], window)
        found = found.mapInArrow(search(spark.sparkContext.broadcast(nothing)), schema)
    signed = F.transform("covered", lambda bound, i: F.when(i % 2 == 1, bound).otherwise(-bound).cast("long"))
    n_hit = F.aggregate(signed, F.lit(0).cast("long"), lambda total, bound: total + bound)
    return found.drop("text").withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents of which less than a twentieth of the words are benchmark passages; columns as given."""
    return match_items(docs, items, docs.columns).filter(~F.col("contaminated")).select("row.*")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items.

    Words are runs of letters and digits after folding A to Z; a passage is 13
    words of an item, or all of a shorter one.
    """
    found = match_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))
