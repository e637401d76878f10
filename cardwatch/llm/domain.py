"""Score documents by cross-entropy difference between two matched language models.

A target model is trained on documents of the wanted kind and a background
model on the whole corpus. Both are bigram models with the same vocabulary and
smoothing. A document's score is the mean over its words of target loss minus
background loss: the lower, the more it reads like the target.

Every word and word pair of the corpus counts, however rare, so the counts grow
with the corpus and no task holds them all. Texts are cut into chunks. A chunk
sends each of its distinct words and pairs once, by range of their hashes, to
be added up, and gets the sums back. So a word in every document costs no more
than one entry for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from cardwatch.llm.text import SPACED, mix, slices, split_words
from cardwatch.sources.tables import read_table

# How many words drawn by the single-word model each word is taken to be followed by, besides those counted.
PRIOR = 100
# Bytes of text in a chunk, and for each range of hashes.
CHUNK_BYTES = 16 << 20
RANGE_BYTES = 32 << 20
LEAST_RANGES = 64
# Up to so many labelled documents are named in a broadcast list.
BROADCAST_IDS = 1_000_000
ONE = np.uint64(1)


def pack(values: np.ndarray) -> bytes:
    """Compress 8-byte numbers, all first bytes first, then all second bytes, and so on."""
    raw = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).reshape(-1).view(kind)


def pack_sorted(codes: np.ndarray) -> bytes:
    return pack(np.diff(codes, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join or cut batches so that each holds about ``CHUNK_BYTES`` of text."""
    waiting, size = [], 0
    for part in slices(batches, "text", CHUNK_BYTES):
        if waiting and size + part.column("text").nbytes > CHUNK_BYTES:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
        waiting.append(part)
        size += part.column("text").nbytes
    if waiting:
        yield pa.concat_batches(waiting)


def grams(vocabulary: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes to count, and three places in them for each word: itself, what stands before it, and both as a pair.

    ``words`` are places in ``vocabulary``, the codes of distinct words; the
    start of a text stands before its first word. Only codes of words are odd.
    """
    size = len(vocabulary)
    before = np.concatenate([[size], words])[:len(words)]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = size
    pairs, pair = np.unique(before * (size + 1) + words, return_inverse=True)
    first, second = np.divmod(pairs, size + 1)
    start = mix(np.ones(1, np.uint64)) & ~ONE
    leading = mix(np.append(vocabulary, start))
    codes = np.concatenate([vocabulary, start, mix(leading[first] * np.uint64(0x9E3779B97F4A7C15) + vocabulary[second]) & ~ONE])
    return codes, np.stack([words, before, size + 1 + pair])


def count(places: np.ndarray, weight: np.ndarray, last: np.ndarray, size: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each code occurs, and how often as the last word of a text."""
    words, _, pairs = places
    found = np.bincount(words, weight, size) + np.bincount(pairs, weight, size)
    found[start] = weight[last].sum()
    return found, np.bincount(words[last], weight[last], size)


def add_up(cells: pa.Table) -> pa.Table:
    """Sum the counts of one range of codes over all chunks and answer each chunk; texts pass through."""
    asked = cells.filter(pc.is_null(cells["rows"]))
    codes = [unpack_sorted(x) for x in asked["keys"].to_pylist()]
    edges = np.cumsum([0, *map(len, codes)])
    distinct, where = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]), return_inverse=True)
    counts = np.concatenate([np.zeros((4, 0), np.int64), *(unpack(x).reshape(4, -1) for x in asked["values"].to_pylist())], axis=1)
    sums = np.stack([np.bincount(where, x, len(distinct)) for x in counts]).astype(np.int64)
    known = ((distinct & ONE) == ONE) & (sums[0] > 0)
    totals = pack(np.array([known.sum(), *sums[:2, known].sum(axis=1)]))
    answers = {"keys": pa.array([pack_sorted(x[(x & ONE) == ONE]) for x in codes], pa.binary()),
               "values": pa.array([pack(sums[:, where[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary()),
               "lengths": pa.array([totals] * len(codes), pa.binary())}
    answered = pa.table([answers.get(name, asked[name]) for name in cells.column_names], schema=cells.schema)
    return pa.concat_tables([answered, cells.filter(pc.is_valid(cells["rows"]))])


def losses(cells: pa.Table) -> pa.Table:
    """Mean losses of the texts of one chunk, from the sums of all ranges."""
    own = cells.filter(pc.is_valid(cells["rows"]))
    answers = cells.filter(pc.is_null(cells["rows"])).sort_by("part")
    lengths = unpack(own["lengths"][0].as_py())
    words = np.argsort(-unpack(own["keys"][0].as_py()), kind="stable")[unpack(own["values"][0].as_py())]
    codes, (word, before, pair) = grams(np.concatenate([unpack_sorted(x) for x in answers["keys"].to_pylist()]), words, lengths)
    counts = np.empty((4, len(codes)), np.int64)
    counts[:, np.argsort(codes)] = np.concatenate([unpack(x).reshape(4, -1) for x in answers["values"].to_pylist()], axis=1)
    known, *totals = np.sum([unpack(x) for x in answers["lengths"].to_pylist()], axis=0)
    text = np.repeat(np.arange(len(lengths)), lengths)
    means = []
    for found, last, total in zip(counts[:2], counts[2:], totals):
        chance = (found[pair] + PRIOR * (found[word] + 1) / (total + known + 1)) / ((found - last)[before] + PRIOR)
        means.append(np.bincount(text, -np.log(chance), len(lengths)) / np.maximum(lengths, 1))
    corpus, target = means
    return pa.table([own["rows"].combine_chunks().flatten(), pa.array(lengths, pa.int64()),
                     *(pa.array(x, pa.float64(), mask=lengths == 0) for x in (target, corpus, target - corpus))],
                    names=["row", "n_tokens", "target_loss", "corpus_loss", "difference"])


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(docs[f"`{text}`"].cast("string")))).first()[0] or 0


def score_domain(docs: DataFrame, keep: list[str], text: str = "text", target: str = "target", size: int | None = None) -> DataFrame:
    """Mean losses of every whole text under both models and their difference.

    All rows train the corpus model, those whose ``target`` is true also the
    target model; where it is null, a text is scored only. ``size`` is the
    length of all texts in bytes, measured if not given.

    Returns ``row`` (the columns ``keep``), ``n_tokens``, ``target_loss``,
    ``corpus_loss`` and ``difference``. A text without words has no losses.
    """
    ranges = max(LEAST_RANGES, -(-(text_bytes(docs, text) if size is None else size) // RANGE_BYTES))
    begins = np.array([i * 2 ** 64 // ranges for i in range(1, ranges)], np.uint64)
    packed = docs.select(F.struct(*[docs[f"`{name}`"] for name in keep]).alias("row"), docs[f"`{text}`"].cast("string").alias("text"),
                         docs[f"`{target}`"].alias("target"))
    # A chunk's texts: how often each word occurs, the words by rank of that, lengths and rows. Questions: codes and counts.
    # Answers: codes of words, summed counts, and totals of the range.
    cell = StructType([StructField("part", IntegerType()), StructField("chunk", LongType()), StructField("keys", BinaryType()),
                       StructField("values", BinaryType()), StructField("lengths", BinaryType()), StructField("rows", ArrayType(packed.schema["row"].dataType))])

    def send(batches):
        task = TaskContext.get().partitionId()
        for number, texts in enumerate(chunks(batches)):
            chunk = (task << 32) + number
            found = split_words(texts.column("text"), SPACED, lower=True)
            lengths = found.counts()
            vocabulary, words = np.unique(found.hashes() | ONE, return_inverse=True)
            del found
            codes, places = grams(vocabulary, words, lengths)
            last = (np.cumsum(lengths) - 1)[lengths > 0]
            wanted = texts.column("target")
            (corpus, corpus_last), (target, target_last) = (
                count(places, np.repeat(x.to_numpy(zero_copy_only=False).astype(float), lengths), last, len(codes), len(vocabulary))
                for x in (pc.is_valid(wanted), pc.fill_null(wanted, False)))
            order = np.argsort(codes)
            codes, counts = codes[order], np.stack([corpus, target, corpus_last, target_last]).astype(np.int64)[:, order]
            edges = [0, *np.searchsorted(codes, begins), len(codes)]
            seen = np.bincount(words, minlength=len(vocabulary))
            rank = np.empty(len(seen), np.int64)
            rank[np.argsort(-seen, kind="stable")] = np.arange(len(seen))
            row = texts.column("row")
            rows = pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row)
            yield pa.RecordBatch.from_arrays([pa.array([(task + number) % ranges], pa.int32()), pa.array([chunk]), pa.array([pack(seen)]),
                                              pa.array([pack(rank[words])]), pa.array([pack(lengths)]), rows], names=cell.names)
            yield pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), pa.array([chunk] * ranges),
                                              pa.array([pack_sorted(codes[a:b]) for a, b in zip(edges, edges[1:])]),
                                              pa.array([pack(counts[:, a:b]) for a, b in zip(edges, edges[1:])]),
                                              pa.nulls(ranges, pa.binary()), pa.nulls(ranges, rows.type)], names=cell.names)

    scores = StructType([packed.schema["row"], StructField("n_tokens", LongType()),
                         *(StructField(n, DoubleType()) for n in ("target_loss", "corpus_loss", "difference"))])
    return packed.mapInArrow(send, cell).groupBy("part").applyInArrow(add_up, cell).groupBy("chunk").applyInArrow(losses, scores)


def document_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the corpus as a whole."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id").distinct().withColumn("target", F.lit(True))
    # A list of ids is sent to the texts, as long as it is short: exchanging the texts costs as much disk as they are long.
    labelled = docs.join(F.broadcast(good) if good.count() <= BROADCAST_IDS else good, "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    return score_domain(labelled, ["doc_id"], size=text_bytes(docs)).select("row.doc_id", "n_tokens", "target_loss", "corpus_loss", "difference")
