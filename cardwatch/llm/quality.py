"""Score documents for quality with a linear-chain conditional random field over their lines.

Every line is good or bad. Features of the line and of its two neighbours
speak for either, and a line tends to be like the one before it. The model is
fitted to a bounded sample of labelled documents; a document's score is the
mean chance of its lines to be good, weighted by their lengths.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from cardwatch.llm.text import SPACED, map_texts, split_at, split_words, text_buffer
from cardwatch.sources.tables import read_table

# Documents of each label in the training sample, and the most lines that one of them may have.
SAMPLE_DOCS = 2000
SAMPLE_LINES = 300
MIN_SCORE = 0.3
STEPS = 150

# Kinds of bytes whose shares describe a line.
KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f",
                                b".,;:'\"?()-", b"!", b"#$%&*+/<=>@[\\]^_`{|}~"), start=1):
    KIND[list(_bytes)] = _kind
KIND[128:] = 8
KINDS = 9


class Lines(NamedTuple):
    features: np.ndarray  # a row per line
    weight: np.ndarray
    first: np.ndarray     # where each text's lines begin, and their number


def line_features(texts: pa.Array) -> Lines:
    """Describe every line of every text by itself; an empty text is one empty line."""
    data, bounds = text_buffer(texts)
    feeds = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([bounds[:-1], feeds + 1]), kind="stable")
    first = np.concatenate([np.arange(len(bounds) - 1) + np.searchsorted(feeds, bounds[:-1]), [len(begin)]])
    line = np.cumsum(np.bincount(begin, minlength=len(data) + 1))[:len(data)] - 1
    kinds = KIND[data]
    kinds[feeds] = 0
    counts = np.bincount(line * KINDS + kinds, minlength=len(begin) * KINDS).reshape(-1, KINDS).astype(float)
    size = counts.sum(axis=1)
    words = split_words(texts, SPACED, lower=False)
    hashes = words.hashes()
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = hashes[1:] == hashes[:-1]
    home = line[words.start]
    n_words = np.bincount(home, minlength=len(begin))
    repeats = np.bincount(home, repeated, minlength=len(begin)) / np.maximum(n_words, 1)
    own = np.column_stack([counts[:, 1:] / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(n_words), repeats, size == 0])
    return Lines(own, size + 1, first)


def with_neighbours(lines: Lines) -> np.ndarray:
    """A line's features, those of the lines before and after it in the same text, and 1."""
    before, after = np.zeros_like(lines.features), np.zeros_like(lines.features)
    before[1:], after[:-1] = lines.features[:-1], lines.features[1:]
    before[lines.first[:-1]] = 0
    after[lines.first[1:] - 1] = 0
    return np.column_stack([lines.features, before, after, np.ones(len(before))])


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: np.ndarray  # log weight of a bad line after a bad one, and of a good one after a good one


def pass_on(odds: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """What the log odds of one line say about its neighbour."""
    return np.logaddexp(odds + stay[1], 0) - np.logaddexp(odds, stay[0])


def messages(odds: np.ndarray, first: np.ndarray, stay: np.ndarray, back: bool) -> np.ndarray:
    """Log odds that reach each line from those before it (after it, if ``back``), all texts at once."""
    out, size = np.zeros_like(odds), np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin = (first[1:] - 1 if back else first[:-1])[order]
    step, left = (-1 if back else 1), np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), "right")
    for t in range(1, len(left)):
        at = begin[:left[t]] + step * t
        out[at] = pass_on(odds[at - step] + out[at - step], stay)
    return out


def marginals(model: Model, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of each line by its features, and the messages from either side."""
    own = (with_neighbours(lines) - model.mean) / model.scale @ model.weights
    return own, messages(own, lines.first, model.stay, False), messages(own, lines.first, model.stay, True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(lines: Lines, labels: np.ndarray, steps: int = STEPS, decay: float = 1e-3) -> Model:
    """Maximise the likelihood of labelled texts, whose lines all carry the text's label, by Adam."""
    x = with_neighbours(lines)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    mean[-1], scale[-1] = 0, 1
    x = (x - mean) / scale
    size = np.diff(lines.first)
    text = np.repeat(np.arange(len(size)), size)
    y = labels[text]
    share = lines.weight / np.add.reduceat(lines.weight, lines.first[:-1])[text] / len(size)
    later = np.setdiff1d(np.arange(len(y)), lines.first[:-1])
    theta, speed, power = np.zeros(x.shape[1] + 2), 0.0, 0.0
    for step in range(1, steps + 1):
        model = Model(mean, scale, theta[:-2], theta[-2:])
        own = x @ model.weights
        ahead, back = messages(own, lines.first, model.stay, False), messages(own, lines.first, model.stay, True)
        error = (y - sigmoid(own + ahead + back)) * share
        left, right = (own + ahead)[later - 1], (own + back)[later]
        joint = np.stack([np.full(len(later), model.stay[0]), left, right, left + right + model.stay[1]])
        joint = np.exp(joint - joint.max(axis=0))
        joint /= joint.sum(axis=0)
        change = np.concatenate([x.T @ error, [((1 - y[later] - joint[0]) * share[later]).sum(),
                                               ((y[later] - joint[3]) * share[later]).sum()]]) - decay * theta
        speed, power = 0.9 * speed + 0.1 * change, 0.99 * power + 0.01 * change ** 2
        theta = theta + 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
    return Model(mean, scale, theta[:-2], theta[-2:])


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    lines = line_features(texts)
    good = sigmoid(sum(marginals(model, lines))) * lines.weight
    return np.add.reduceat(good, lines.first[:-1]) / np.add.reduceat(lines.weight, lines.first[:-1]) if len(texts) else np.zeros(0)


def is_held_out(doc_id) -> F.Column:
    """Documents never learned from: those whose id's checksum is a multiple of five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_lines: int = SAMPLE_LINES) -> Model:
    """Fit the model to at most ``sample_docs`` documents of each label, picked by a hash of their ids.

    Documents that are held out, unlabelled, labelled both ways or longer than
    ``sample_lines`` lines are not learned from. Without both labels every
    document scores one half.
    """
    known = labels.filter(~is_held_out("doc_id") & F.col("quality").isin(0, 1)).groupBy("doc_id") \
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).filter("quality = other")
    picked = None
    for label in (0, 1):
        part = known.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).select("doc_id", "quality")
        picked = part if picked is None else picked.union(part)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .filter(F.length("text") - F.length(F.replace("text", F.lit("\n"))) < sample_lines)

    def describe(texts: pa.Array) -> list[pa.Array]:
        lines = line_features(texts)
        flat = np.column_stack([lines.features, lines.weight])
        return [split_at(lines.first * flat.shape[1], flat.ravel())]

    rows = map_texts(sample, "text", describe, [StructField("lines", ArrayType(DoubleType()))], ["doc_id", "quality"]) \
        .select("row.doc_id", "row.quality", "lines").toPandas().sort_values("doc_id", kind="stable")
    width = len(line_features(pa.array([""])).features[0]) + 1
    if rows["quality"].nunique() < 2:
        return Model(np.zeros(3 * width - 2), np.ones(3 * width - 2), np.zeros(3 * width - 2), np.zeros(2))
    parts = [np.asarray(x).reshape(-1, width) for x in rows["lines"]]
    flat = np.concatenate(parts)
    return fit(Lines(flat[:, :-1], flat[:, -1], np.cumsum([0, *map(len, parts)])), rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score`` to every row: near 1 for good texts. Null counts as empty, and an empty text has a score."""
    return map_texts(docs, text, lambda texts: [pa.array(score_texts(model, texts), pa.float64())],
                     [StructField("score", DoubleType())], keep)


def keep_good(docs: DataFrame, model: Model, min_score: float = MIN_SCORE) -> DataFrame:
    return score_quality(docs, model, docs.columns).filter(F.col("score") >= min_score).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was kept out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train(docs, read_table(spark, data_dir, "labels")), ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
