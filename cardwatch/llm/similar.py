"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

The hashes of all shingles have one global order, which is cut into fragments
(vertical partitioning). Two sets that differ in few shingles agree on at
least one whole fragment when there are more fragments than differences, so
equal fragments name all candidate pairs, however common single shingles are.
Whether a pair is similar is then counted fragment by fragment and summed.

Equal sets are one class from the start. Classes that share a fragment are
compared by sketches: bits that say whether an odd number of shingles fell on
each of a few places per shingle. A shingle that only one set has turns one
bit, so sketches that differ in more bits than a similar pair can have
differences rule a pair out before it leaves the task. First each class is
paired only with the likeliest of a few others, which joins most of a large
group of near copies at a cost in step with its size. Then all likely pairs
that are still apart are compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from cardwatch.llm.domain import pack_sorted, unpack_sorted
from cardwatch.llm.text import SPACED, map_texts, mix, split_at, split_words, text_windows
from cardwatch.operators.components import components
from cardwatch.session import work_root
from cardwatch.sources.tables import read_table

SHINGLE = 3
PERCENT = 90
# Fragments beyond the number of differences, so that small sets rarely depend on empty ones.
SPARE = 2
# Text whose shingles a task holds at once.
SLICE_BYTES = 2 << 20
# Ranges of fragment hashes that are compared apart: at least so many, and one for so much text. Fragments in which overlaps are counted.
PARTS = 256
PART_BYTES = 8 << 20
OVERLAP_PARTS = 4
# Sets from this size on are compared by whole hashes.
LONG_SET = 8192
# Others with the same fragment among which a set first looks for a partner.
REACH = 16
# Up to so many sets are picked out of all by a broadcast list of 8 bytes each; more of them by a join.
PICKED = 1_000_000
# Sets with the same fragment that one task compares; more are dealt out in pairs of blocks.
BLOCK = 2000


@lru_cache
def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest size of each class, and the differences that a similar pair from it and the next class can have.

    Sizes of similar sets are so close that they lie in one class or in neighbouring ones.
    """
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 100 // percent + 1)
    lows = np.array(lows)
    return lows, np.append((100 - percent) * 2 * (lows[2:] - 1) // (100 + percent), [1 << 40] * 2)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin."""
    words = split_words(texts, SPACED, lower=True)
    hashes = words.hashes()
    found, at = text_windows(words, hashes, width)
    text = np.searchsorted(words.first, at, "right") - 1
    count = words.counts()
    for size in range(1, width):
        short = np.flatnonzero(count == size)
        joined = np.full(len(short), size, np.uint64)
        for i in range(size):
            joined = mix(joined * np.uint64(31) + hashes[words.first[short] + i])
        found, text = np.concatenate([found, joined]), np.concatenate([text, short])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(len(texts) + 1))


def run_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[edges[1:]] - sums[edges[:-1]]


def set_ids(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each distinct set."""
    return mix(run_sums(mix(found ^ np.uint64(0x5BD1E995)), first) ^ np.diff(first).astype(np.uint64))


def fragment_keys(found: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the fragments of each set, and the set of each hash."""
    lows, most = size_classes(percent)
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    keys, owners = [], []
    own = np.searchsorted(lows, size, "right") - 1
    for group in (own, own - 1):
        differences = most[group]
        parts = np.where(differences == 0, 1, differences + 1 + SPARE)
        use = (group >= 0) & (size > 0)
        part = ((found >> np.uint64(32)) * parts[text].astype(np.uint64)) >> np.uint64(32)
        begin = np.ones(len(found), bool)
        begin[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
        begin = np.flatnonzero(begin)
        owner = text[begin]
        salt = mix(part[begin] * np.uint64(1 << 20) + group[owner].astype(np.uint64) + np.uint64(1))
        key = mix(run_sums(mix(found + np.uint64(0x2545F491)), np.append(begin, len(found))) ^ salt)
        keys.append(key[use[owner]])
        owners.append(owner[use[owner]])
        # A set without enough filled fragments may agree with another on empty ones alone.
        for i in np.flatnonzero(use & (np.bincount(owner, minlength=len(size)) <= differences)):
            empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), part[first[i]:first[i + 1]])
            keys.append(mix(mix(empty * np.uint64(1 << 20) + np.uint64(group[i] + 1))))
            owners.append(np.full(len(empty), i))
    return np.concatenate(keys), np.concatenate(owners)


CELL = StructType([StructField("part", IntegerType()), *(StructField(name, BinaryType()) for name in ("keys", "nodes", "places"))])


def fragment_cells(docs: DataFrame, text: str, width: int, percent: int, ranges: int) -> DataFrame:
    """The fragment hashes of many documents travel together, as one row for each range of hashes."""
    cell_type = pa.list_(pa.struct([("part", pa.int32()), ("keys", pa.binary()), ("nodes", pa.binary()), ("places", pa.binary())]))

    def run(texts: pa.Array) -> list[pa.Array]:
        found, first = shingle_sets(texts, width)
        keys, owners = fragment_keys(found, first, percent)
        order = np.argsort(keys, kind="stable")
        keys, owners, nodes = keys[order], owners[order], set_ids(found, first)
        edges = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
        cells = []
        for p, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:  # each set is named once, and its fragments by its place among the sets
                own, place = np.unique(owners[a:b], return_inverse=True)
                place = place.astype(np.uint16 if len(own) <= 1 << 16 else np.uint32)
                cells.append({"part": p, "keys": pack_sorted(keys[a:b]), "nodes": nodes[own].tobytes(), "places": place.tobytes()})
        return [pa.array([cells] + [None] * (len(texts) - 1), cell_type)]

    texts = docs.select(docs[f"`{text}`"].alias("text"), F.lit(True).alias("kept"))
    found = map_texts(texts, "text", run, [StructField("cells", ArrayType(CELL))], ["kept"], SLICE_BYTES)
    return found.filter("cells is not null").select(F.explode("cells").alias("c")).select("c.*")


def describe(docs: DataFrame, keep: list[str], text: str, width: int) -> DataFrame:
    """Size, id and sketch of each document's set."""
    def run(texts: pa.Array) -> list[pa.Array]:
        found, first = shingle_sets(texts, width)
        return [pa.array(np.diff(first), pa.int64()), pa.array(set_ids(found, first).view(np.int64)), pa.array(sketches(found, first), pa.binary())]

    return map_texts(docs, text, run, [StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("sketch", BinaryType())], keep, SLICE_BYTES)


def shingles(docs: DataFrame, text: str, width: int) -> DataFrame:
    """Id, size and shingles of each document's set.

    The shingles come by fragment of the global order. In sets of fewer than
    ``LONG_SET`` they are the 32 bits that follow those which name the fragment:
    two different shingles of a pair that agree in these are then rarer than one
    in a thousand pairs. Sets of half that size or more have whole
    hashes too, so that all sets similar to a long one do.
    """
    def run(texts: pa.Array) -> list[pa.Array]:
        found, first = shingle_sets(texts, width)
        size = np.diff(first)
        part = (found >> np.uint64(62)).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), size)
        place = owner * OVERLAP_PARTS + part
        rows = pa.array(np.arange(len(texts) + 1) * OVERLAP_PARTS, pa.int32())

        def lists(use: np.ndarray, values: np.ndarray) -> pa.Array:
            edges = np.searchsorted(place[use[owner]], np.arange(len(texts) * OVERLAP_PARTS + 1))
            return pa.ListArray.from_arrays(rows, split_at(edges, values[use[owner]]))

        short = ((found >> np.uint64(30)) & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
        return [pa.array(size, pa.int64()), pa.array(set_ids(found, first).view(np.int64)), lists(size < LONG_SET, short),
                lists(size * 2 >= LONG_SET, found.view(np.int64))]

    fields = [StructField("size", LongType()), StructField("node", LongType()), StructField("short", ArrayType(ArrayType(IntegerType()))),
              StructField("whole", ArrayType(ArrayType(LongType())))]
    return map_texts(docs, text, run, fields, [], SLICE_BYTES).drop("row")


def shared_fragments(cells: pa.Table) -> pa.Table:
    """Fragment hashes of one range that more than one set has, with those sets."""
    keys, nodes = [], []
    for packed, own, place in zip(*(cells[c].to_pylist() for c in ("keys", "nodes", "places"))):
        own = np.frombuffer(own, np.int64)
        keys.append(unpack_sorted(packed))
        nodes.append(own[np.frombuffer(place, np.uint16 if len(own) <= 1 << 16 else np.uint32)])
    keys, nodes = np.concatenate(keys), np.concatenate(nodes)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    often = np.zeros(len(keys), bool)
    often[1:] = same
    often[:-1] |= same
    order = order[often]
    order = order[np.lexsort((nodes[order], keys[order]))]
    keys, nodes = keys[order], nodes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[new], nodes[new]
    same = keys[1:] == keys[:-1]
    often = np.zeros(len(keys), bool)
    often[1:] = same
    often[:-1] |= same
    return pa.table({"key": keys[often].view(np.int64), "node": nodes[often]})


def sketches(found: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Whether an odd number of a set's shingles falls on each of 2**k places, one or two per shingle."""
    size = np.diff(first)
    bits = np.maximum(np.log2(np.maximum(size, 1)).astype(np.int64) + 1, 3)
    edges = np.concatenate([[0], np.cumsum(1 << bits)])
    text = np.repeat(np.arange(len(size)), size)
    place = edges[text] + (mix(found) & ((np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1))[text]).astype(np.int64)
    data = np.packbits((np.bincount(place, minlength=edges[-1]) & 1).astype(np.uint8))
    return [data[a // 8:b // 8].tobytes() for a, b in zip(edges, edges[1:])]


def fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch over fewer places: those that fall together add up."""
    return sketch if len(sketch) == size else np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def likely_pairs(table: pa.Table, percent: int, reach: int | None) -> pa.Table:
    """Pairs with a fragment in common, not yet in one group, that their sketches do not rule out.

    With ``reach``, each set gets only its likeliest partner among that many
    others, taken from those whose sketches are alike from some place on.
    """
    table = table.sort_by([("key", "ascending"), ("one", "ascending"), ("other", "ascending")])
    key, one, other, block, node, group, size = (table[c].to_numpy() for c in ("key", "one", "other", "block", "node", "component", "size"))
    bytes_ = [np.frombuffer(x, np.uint8) for x in table["sketch"].to_pylist()]
    edges = np.flatnonzero((key[1:] != key[:-1]) | (one[1:] != one[:-1]) | (other[1:] != other[:-1])) + 1
    pairs = [np.zeros((0, 2), np.int64)]
    for a, b in zip([0, *edges], [*edges, len(key)]):
        width = min(map(len, bytes_[a:b]))
        rows = np.stack([fold(x, width) for x in bytes_[a:b]])
        order = np.arange(b - a)
        if reach:
            turned = np.roll(rows, int(key[a]) % width, axis=1)
            order = np.array(sorted(order.tolist(), key=[row.tobytes() for row in turned].__getitem__))
        for at, i in enumerate(order[:-1]):
            rest = order[at + 1:at + 1 + (reach or b - a)]
            rest = rest[(group[a + rest] != group[a + i]) & ((one[a] == other[a]) | (block[a + rest] != block[a + i]))]
            if len(rest):
                differ = np.bitwise_count(rows[rest] ^ rows[i]).sum(axis=1, dtype=np.int64)
                near = differ * (100 + percent) <= (100 - percent) * (size[a + rest] + size[a + i])
                rest = rest[near][np.argsort(differ[near], kind="stable")[:1 if reach else None]]
                pairs.append(np.stack([np.minimum(node[a + rest], node[a + i]), np.maximum(node[a + rest], node[a + i])], axis=1))
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def pairs_apart(members: DataFrame, joined: DataFrame | None, sets: DataFrame, percent: int, reach: int | None = None) -> DataFrame:
    """Likely pairs among sets that share a fragment and lie in different components."""
    placed = members.withColumn("component", F.col("node")) if joined is None else \
        members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Near copies share many fragments; of those with the same members one is enough.
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                                      F.bit_xor(F.xxhash64("node")).alias("members")).filter("low <> high") \
        .groupBy("members", "n").agg(F.min("key").alias("key"), F.ceil(F.first("n") / BLOCK).cast("int").alias("blocks"))
    dealt = placed.join(apart.select("key", "blocks"), "key").join(sets.select("node", "size", "sketch"), "node") \
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")) \
        .withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("one", F.least("block", "to")).withColumn("other", F.greatest("block", "to")) \
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod("key", F.lit(4 * PARTS))).otherwise(F.xxhash64("key", "one", "other")))
    return dealt.groupBy("task").applyInArrow(lambda table: likely_pairs(table, percent, reach), "a long, b long").distinct()


def pick(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose key is in ``keys`` or not, without exchanging all rows for a short list of keys."""
    return rows.join(F.broadcast(keys) if keys.count() <= PICKED else keys, keys.columns, how)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose overlaps, counted in each fragment and summed, make them similar."""
    pairs = pairs.checkpoint()
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = pick(sets, named, "left_semi").dropDuplicates(["node"])
    left, right = (found.select(F.col("node").alias(side), F.col("size").alias(f"{side}_size"),
                                F.posexplode(F.arrays_zip("short", "whole")).alias("part", f"{side}_set")) for side in "ab")
    parts = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(OVERLAP_PARTS - 1))))
    shared = F.when((F.col("a_size") < LONG_SET) & (F.col("b_size") < LONG_SET), F.size(F.array_intersect("a_set.short", "b_set.short"))) \
        .otherwise(F.size(F.array_intersect("a_set.whole", "b_set.whole")))
    counted = parts.join(left, ["a", "part"]).join(right, ["b", "part"]).select("a", "b", "a_size", "b_size", shared.alias("overlap"))
    total = counted.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"), F.first(F.col("a_size") + F.col("b_size")).alias("sizes"))
    return total.filter(100 * F.col("overlap") >= percent * (F.col("sizes") - F.col("overlap"))).select("a", "b")


def group_similar(docs: DataFrame, keep: list[str], text: str = "text", width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group texts linked by similar sets of ``width``-word shingles.

    Returns ``row`` (the columns ``keep``), ``n_shingles`` and ``group``: texts
    with the same number are linked directly or through others. A text with
    fewer words is one shingle; one without words is linked to nothing and has
    no group; a null text has no words. ``percent`` is at least 50.
    """
    work_root(docs.sparkSession)
    found = describe(docs, keep, text, width).checkpoint()
    size = docs.agg(F.sum(F.octet_length(docs[f"`{text}`"].cast("string")))).first()[0] or 0
    members = fragment_cells(docs, text, width, percent, max(PARTS, -(-size // PART_BYTES))).groupBy("part").applyInArrow(shared_fragments, "key long, node long").checkpoint()
    sets = found.groupBy("node").agg(F.min(F.struct(F.col("n_shingles").alias("size"), "sketch")).alias("s")).select("node", "s.*").checkpoint()
    hashes = shingles(docs, text, width)

    links = similar_pairs(pairs_apart(members, None, sets, percent, REACH), hashes, percent).checkpoint()
    links = links.union(similar_pairs(pairs_apart(members, components(links), sets, percent), hashes, percent)).checkpoint()
    groups = components(links)
    return found.join(groups, "node", "left").select("row", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("group"))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Texts without words are nobody's duplicates. Of rows with the same id and
    text one stays in any case.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.xxhash64(docs["doc_id"], docs["text"]).alias("key"))
    found = group_similar(rows.select("row.doc_id", "key", "row.text"), ["doc_id", "key"], width=width, percent=percent)
    alone = F.when(F.col("group").isNull(), F.col("row.key"))
    copies = found.groupBy("group", alone.alias("alone"), "row.key").agg(F.count("*").alias("n"), F.first("row.doc_id").alias("doc_id"))
    best = copies.groupBy("group", "alone").agg(F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key"))["key"].alias("best"))
    judged = copies.join(best, copies["group"].eqNullSafe(best["group"]) & copies["alone"].eqNullSafe(best["alone"])) \
        .select("key", "n", (F.col("key") == F.col("best")).alias("stays")).checkpoint()
    kept = pick(rows, judged.filter("not stays").select("key"), "left_anti")
    repeated = judged.filter("stays and n > 1").select("key")
    return pick(kept, repeated, "left_anti").union(pick(kept, repeated, "left_semi").dropDuplicates(["key"])).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document, named by its smallest document id."""
    found = group_similar(read_table(spark, data_dir, "documents"), ["doc_id"])
    names = found.filter("group is not null").groupBy("group").agg(F.min("row.doc_id").alias("component_id"))
    return found.join(names, "group", "left").select("row.doc_id", "n_shingles", F.coalesce("component_id", "row.doc_id").alias("component_id"))
