"""Remove long passages that occur more than once in a corpus, found by difference-cover anchors.

Only words at certain places are hashed: those whose position modulo 21 is in
a difference cover. For any two positions some common shift of less than 21
moves both into the cover, so two equal passages of 35 words always hold an
equal anchor of 15 words at the same place. Anchors that occur once rule out
most of the text; around the others the match is extended to whole windows of
35 words, which are compared across the corpus in the same way.

Hashes travel as sorted arrays, one per group of documents and range of
values, and come back as one bit each. A group sends each hash once, so a
passage found in every document weighs no more than one row per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import SPACED, Words, split_words, text_windows
from cardwatch.sources.tables import read_table

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
# Text that one task holds at a time.
GROUP_BYTES = 4 << 20

CELL = "phase int, part int, home int, hashes binary, repeated binary"
MARKS = "phase int, part int, home int, shared binary"


def anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors of each text and the words at which they begin."""
    found, at = text_windows(words, hashes, window - PERIOD + 1)
    place = at - words.first[np.searchsorted(words.first, at, "right") - 1]
    covered = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
    return found[covered], at[covered]


def candidates(words: Words, hashes: np.ndarray, window: int, anchor_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole windows that hold one of the given anchors, and where they begin."""
    found, at = text_windows(words, hashes, window)
    before = np.concatenate([[0], np.cumsum(np.bincount(anchor_at, minlength=len(hashes) + 1))])
    near = before[np.minimum(at + PERIOD, len(hashes))] > before[at]
    return found[near], at[near]


def part_edges(values: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes begins in a sorted array."""
    part = ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def send(phase: int, home: int, values: np.ndarray, parts: int) -> pa.Table:
    """Distinct hashes of a group as one row for each range that has any."""
    unique, count = np.unique(values, return_counts=True)
    edges = part_edges(unique, parts)
    rows = [(phase, p, home, unique[a:b].tobytes(), np.packbits(count[a:b] > 1).tobytes())
            for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
    columns = list(zip(*rows)) or [[]] * 5
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["phase", "part", "home", "hashes", "repeated"])


def mark_shared(cells: pa.Table) -> pa.Table:
    """For one range of hashes, say for each group which of its hashes occur again anywhere."""
    arrays = [np.frombuffer(x, np.uint64) for x in cells["hashes"].to_pylist()]
    edges = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays)
    shared = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(a)) for x, a in zip(cells["repeated"].to_pylist(), arrays)]).astype(bool)
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    bits = [np.packbits(shared[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])]
    return cells.select(["phase", "part", "home"]).append_column("shared", pa.array(bits, pa.binary()))


def receive(marks: pa.Table, phase: int, values: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``values`` occur again, from the marks for their group."""
    unique, where = np.unique(values, return_inverse=True)
    edges, shared = part_edges(unique, parts), np.zeros(len(unique), bool)
    for row_phase, part, bits in zip(*(marks[c].to_pylist() for c in ("phase", "part", "shared"))):
        if row_phase == phase:
            a, b = edges[part], edges[part + 1]
            shared[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
    return shared[where]


def without(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts' remaining words, joined by one space."""
    kept = np.flatnonzero(~removed)
    text = np.searchsorted(words.first, kept, "right") - 1
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.start[kept]] += 1
    change[words.end[kept]] -= 1
    inside = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
    gaps = words.end[kept[:-1]][text[1:] == text[:-1]]
    data = words.data.copy()
    data[gaps], inside[gaps] = 32, True
    sizes = np.bincount(text, words.end[kept] - words.start[kept], len(words.first) - 1) + np.maximum(np.bincount(text, minlength=len(words.first) - 1) - 1, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).cast(pa.string())


def remove_repeats(docs: DataFrame, keep: list[str], text: str = "text", window: int = WINDOW, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words found elsewhere too.

    The first occurrence goes as well, and so do overlapping ones in the same
    text. Returns ``row`` (the columns ``keep``), ``n_words``, ``n_removed``
    and ``kept``, the remaining words joined by spaces. Null and empty texts
    have no words. ``window`` must be more than 21.
    """
    size = docs.agg(F.sum(F.octet_length(docs[f"`{text}`"]))).first()[0] or 0
    parts = max(32, -(-size // group_bytes))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"), F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")).alias("text"))
    # Rows with the same text may come in any order: their hashes are the same.
    rows = rows.withColumn("text_hash", F.xxhash64("text")).withColumn(
        "home", F.pmod(F.xxhash64("text_hash", F.to_json("row")), F.lit(parts)).cast("int"))

    def read(table: pa.Table) -> tuple[pa.Table, Words, np.ndarray]:
        table = table.sort_by("text_hash")
        words = split_words(table["text"], SPACED, lower=False)
        return table, words, words.hashes()

    def repeated_windows(words: Words, hashes: np.ndarray, marks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found, at = anchors(words, hashes, window)
        return candidates(words, hashes, window, at[receive(marks, 1, found, parts)])

    def send_anchors(table: pa.Table) -> pa.Table:
        _, words, hashes = read(table)
        return send(1, table["home"][0].as_py(), anchors(words, hashes, window)[0], parts)

    def send_windows(table: pa.Table, marks: pa.Table) -> pa.Table:
        if not len(table):
            return send(2, 0, np.zeros(0, np.uint64), parts)
        _, words, hashes = read(table)
        return send(2, table["home"][0].as_py(), repeated_windows(words, hashes, marks)[0], parts)

    def remove(table: pa.Table, marks: pa.Table) -> pa.Table:
        table, words, hashes = read(table)
        found, at = repeated_windows(words, hashes, marks)
        at = at[receive(marks, 2, found, parts)]
        change = np.bincount(at, minlength=len(hashes) + 1) - np.bincount(at + window, minlength=len(hashes) + 1)
        removed = np.cumsum(change)[:len(hashes)] > 0
        before = np.concatenate([[0], np.cumsum(removed)])[words.first]
        return pa.table([table["row"], pa.array(words.counts(), pa.int64()), pa.array(np.diff(before), pa.int64()), without(words, removed)],
                        names=["row", "n_words", "n_removed", "kept"])

    texts = rows.groupBy("home")
    shared = texts.applyInArrow(send_anchors, CELL).groupBy("part").applyInArrow(mark_shared, MARKS)
    again = texts.cogroup(shared.groupBy("home")).applyInArrow(send_windows, CELL).groupBy("part").applyInArrow(mark_shared, MARKS)
    kind = rows.schema["row"].dataType.simpleString()
    return texts.cogroup(shared.union(again).groupBy("home")).applyInArrow(remove, f"row {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that the corpus repeats."""
    found = remove_repeats(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
