"""SentencePiece encoding and decoding of whole texts by streaming Viterbi.

The lattice keeps a window of positions no longer than the longest piece. As
soon as all paths that can still continue pass through one boundary, the ids
before it are final and are handed out, so memory does not grow with the text.

Unigram models keep the best-scoring path to each position. In models built by
merging, two neighbouring pieces are allowed only if merging their joined text
gives the same two pieces back; this leaves one path to each position, the one
that merging the whole text would choose.

Where no piece can reach across, as between letters and spaces, all paths meet
by themselves. The short stretches between such places are solved many at a
time, and a worker remembers them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField

from cardwatch.llm.text import FREE, map_texts, mix, split_at
from cardwatch.sources.tables import read_table

SPACE = "▁"
SPREAD = np.uint64(0x9E3779B97F4A7C15)
MODEL_FILE = "piece_bpe_32k.model"
# Words, and pairs of pieces, that a worker remembers before it starts afresh.
MEMORY = 1_000_000
# Longer stretches go through the window one by one; the others in batches of this many.
SHORT = 64
BATCH = 20_000
PAIR_SLOTS = 1 << 21
SEEN_BITS = np.uint64(42)
NO_PIECE = float("-inf")


class Pieces:
    """A SentencePiece vocabulary with the lookups that encoding needs."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        trainer, normalizer = proto.trainer_spec, proto.normalizer_spec
        if trainer.model_type not in (trainer.BPE, trainer.UNIGRAM) or normalizer.precompiled_charsmap \
                or normalizer.remove_extra_whitespaces:
            raise ValueError("only unigram and merge models that leave the text unchanged are supported")
        self.merges = trainer.model_type == trainer.BPE
        self.prefix = SPACE if normalizer.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.score = {piece: proto.pieces[i].score for piece, i in self.ids.items()}
        self.missing = min(self.score.values()) - 10
        self.longest = max(map(len, self.ids))
        byte = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.byte = [byte.get(b, unknown) for b in range(256)]
        self.decoded = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode()
                        if p.type in (kinds.NORMAL, kinds.USER_DEFINED) else b"" for p in proto.pieces]
        self.decoded_first = np.cumsum([0, *map(len, self.decoded)], dtype=np.int32)
        self.decoded_data = np.frombuffer(b"".join(self.decoded), np.uint8)
        # Where no piece mixes letters with other characters, all paths meet between them.
        signs = "".join(sorted({re.escape(c) for p in self.ids for c in p if c.isalnum() and not c.isalpha() and not c.isdecimal()}))
        parts = re.compile(rf"{SPACE}*[^\W\d_{signs}]+|{SPACE}*(?:[^\w{SPACE}]|[\d_{signs}])+|{SPACE}+")
        self.parts = parts if all(map(parts.fullmatch, self.ids)) else None
        self.endings = {p[i:] for p in self.ids for i in range(len(p))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        # A character below 128 without a piece is its own byte.
        ascii_ = {i: chr(b) for b, i in byte.items() if b < 128}
        self.names = [ascii_.get(i, p.piece) for i, p in enumerate(proto.pieces)]
        self.lone = np.array([self.ids.get(chr(b), self.byte[b] if self.byte[b] in ascii_ else -1) for b in range(128)])
        self.pair_keys, self.pair_fits = np.zeros(PAIR_SLOTS, np.uint64), np.zeros(PAIR_SLOTS, bool)
        self.scores = np.array([self.missing if i in ascii_ else p.score for i, p in enumerate(proto.pieces)])
        # Pieces of each length by their hash.
        self.tables = []
        for size in range(1, self.longest + 1):
            some = [p for p in self.ids if len(p) == size]
            codes = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size)
            hashes = np.zeros(len(some), np.uint64)
            for column in codes.T:
                hashes = hashes * SPREAD + mix(column.astype(np.uint64) + np.uint64(1))
            order = np.argsort(hashes)
            seen = np.zeros(1 << (64 - int(SEEN_BITS)), bool)
            seen[hashes >> SEEN_BITS] = True
            self.tables.append((seen, hashes[order], np.array([self.ids[p] for p in some], np.int64)[order]))

    def merge(self, text: str) -> list[str]:
        """Join the best-scoring neighbours, leftmost first, until none can be joined."""
        parts, score = list(text), self.score.get
        scores = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NO_PIECE:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def neighbours(self, left: str, right: str) -> bool:
        """Whether merging would keep the two pieces apart, and each whole."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MEMORY:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def paths(self, text: str) -> Iterator[list[str]]:
        """Pieces of ``text`` as runs that no later character can change."""
        back, last, total, done, pairs = {0: 0}, {0: ""}, {0: 0.0}, 0, self.pairs
        for end in range(1, len(text) + 1):
            best = -np.inf
            for start in range(end - 1, max(done, end - self.longest) - 1, -1):
                piece = text[start:end]
                if piece not in self.endings and start < end - 1:
                    break
                score = self.score.get(piece, self.missing if start == end - 1 else None)
                if score is None or start not in last:
                    continue
                if self.merges:
                    if pairs.get((last[start], piece)) or self.neighbours(last[start], piece):
                        back[end], last[end] = start, piece
                        break
                elif total[start] + score > best:
                    best = total[end] = total[start] + score
                    back[end], last[end] = start, piece
            if end == len(text) or (end - done) % (4 * self.longest) == 0:
                alive = {end} if end == len(text) else {p for p in range(end - self.longest + 1, end + 1) if p in last}
                while len(alive) > 1:
                    latest = max(alive)
                    alive = alive - {latest} | {back[latest]}
                meeting = at = alive.pop()
                run = []
                while at > done:
                    run.append(last[at])
                    at = back[at]
                if run:
                    yield run[::-1]
                    for old in range(done, meeting):
                        for table in (back, last, total):
                            table.pop(old, None)
                    done = meeting

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``neighbours`` for arrays of ids; the id after the last stands for the start of a word."""
        keys = (left * (len(self.names) + 1) + right + 1).astype(np.uint64)
        slots = (mix(keys) & np.uint64(PAIR_SLOTS - 1)).astype(np.int64)
        new = keys[self.pair_keys[slots] != keys]
        if not len(new):
            return self.pair_fits[slots]
        new = np.unique(new)
        sides = zip(*(x.tolist() for x in np.divmod(new - np.uint64(1), np.uint64(len(self.names) + 1))))
        slot = (mix(new) & np.uint64(PAIR_SLOTS - 1)).astype(np.int64)
        self.pair_fits[slot] = [self.neighbours(self.names[a] if a < len(self.names) else "", self.names[b]) for a, b in sides]
        self.pair_keys[slot] = new
        hit = self.pair_keys[slots] == keys
        fits = self.pair_fits[slots]
        for i in np.flatnonzero(~hit):  # two new pairs took the same slot
            fits[i] = self.neighbours(self.names[left[i]] if left[i] < len(self.names) else "", self.names[right[i]])
        return fits

    def solve(self, words: list[str]) -> list[bytes]:
        """The ids of many short words at once, position by position."""
        size = np.array([len(w) for w in words])
        first = np.cumsum(size) - size
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = mix(characters.astype(np.uint64) + np.uint64(1))
        pieces, hashes = [], np.zeros(len(codes), np.uint64)
        for seen, table, ids in self.tables:
            hashes = np.concatenate([[np.uint64(0)], hashes[:-1]]) * SPREAD + codes
            piece = np.full(len(codes), -1, np.int32)
            some = np.flatnonzero(seen[hashes >> SEEN_BITS])
            if len(table):
                at = np.minimum(np.searchsorted(table, hashes[some]), len(table) - 1)
                piece[some] = np.where(table[at] == hashes[some], ids[at], -1)
            pieces.append(piece)
        low = characters < 128
        pieces[0][low] = self.lone[characters[low]]
        last, back = np.full(len(codes), -1), np.zeros(len(codes), np.int64)
        total = np.zeros(len(codes))
        plain = np.logical_and.reduceat(pieces[0] >= 0, first)
        order = np.flatnonzero(plain)[np.argsort(-size[plain], kind="stable")]
        for position in range(1, size.max() + 1):
            ends = first[order[:np.searchsorted(-size[order], -position, "right")]] + position - 1
            best = np.full(len(ends), -np.inf)
            for length in range(1, min(position, self.longest) + 1):
                piece = pieces[length - 1][ends]
                some = np.flatnonzero(piece >= 0)
                end, piece = ends[some], piece[some]
                before = last[end - length] if length < position else np.full(len(end), len(self.names))
                if self.merges:
                    good = self.fit(before, piece)
                else:
                    score = self.scores[piece] + (total[end - length] if length < position else 0)
                    good = score > best[some]
                    best[some[good]] = total[end[good]] = score[good]
                last[end[good]], back[end[good]] = piece[good], length
                if self.merges:  # these have their only path
                    ends = np.delete(ends, some[good])
                    if not len(ends):
                        break
        at, row, steps = (first + size - 1)[order], order, []
        while len(row):
            steps.append((row, last[at]))
            at = at - back[at]
            inside = at >= first[row]
            at, row = at[inside], row[inside]
        count = np.bincount(np.concatenate([r for r, _ in steps]), minlength=len(words)) if steps else np.zeros(len(words), np.int64)
        edges = np.concatenate([[0], np.cumsum(count)])
        found = np.zeros(edges[-1], np.int32)
        for step, (row, ids) in enumerate(steps):
            found[edges[row + 1] - 1 - step] = ids
        data, edges = found.tobytes(), (4 * edges).tolist()
        return [data[a:b] if ok else self.word_ids(w) for a, b, ok, w in zip(edges, edges[1:], plain.tolist(), words)]

    def word_ids(self, word: str) -> bytes:
        """The ids of a word as 32-bit integers; a character outside the vocabulary becomes its bytes."""
        ids = []
        for run in self.paths(word):
            for piece in run:
                ids += [self.ids[piece]] if piece in self.ids else [self.byte[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def cut(self, text: str) -> list[str]:
        """Stretches of a text between places where all paths meet. One without a space mark follows a space."""
        if not text:
            return []
        if self.parts and self.prefix and SPACE not in text:
            words = text.split(" ")
            if "" not in words:
                return words
        text = self.prefix + text.replace(" ", SPACE)
        return [SPACE + part for part in (self.parts.findall(text) if self.parts else [text])]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        known, cut = self.words, [self.cut(text) for text in texts]
        new = set().union(*cut).difference(known)
        if len(known) + len(new) > MEMORY:
            known.clear()
            new = set().union(*cut)
        whole = {word: word[1:] if word.startswith(SPACE) else SPACE + word for word in new}
        short = sorted((word for word in new if len(whole[word]) <= SHORT), key=len)
        for at in range(0, len(short), BATCH):
            some = short[at:at + BATCH]
            known.update(zip(some, self.solve([whole[word] for word in some])))
        long = {word: self.word_ids(text) for word, text in whole.items() if len(text) > SHORT}
        find = (known | long if long else known).__getitem__
        return [np.frombuffer(b"".join(map(find, words)), np.int32) for words in cut]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text

    def restored(self, ids: list[np.ndarray], texts: list[str]) -> list[bool]:
        """Whether decoding gives each text back; all are decoded at once."""
        flat = np.concatenate([np.zeros(0, np.int32), *ids])
        first = self.decoded_first[flat]
        size = self.decoded_first[flat + 1] - first
        ends = np.cumsum(size, dtype=np.int64)
        place = np.repeat(first - (ends - size), size) + np.arange(size.sum())
        data = self.decoded_data[place].tobytes()
        edges = np.concatenate([[0], ends])[np.cumsum([0, *map(len, ids)])].tolist()
        skip = len(self.prefix)
        return [data[a + skip if data[a:a + 1] == b" " else a:b] == text.encode() for a, b, text in zip(edges, edges[1:], texts)]


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    """One vocabulary per worker, so that remembered words outlast a task."""
    return Pieces(model)


FREE[__name__] = load_pieces.cache_clear


def read_model(path: str | None) -> bytes:
    """A model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """Ids of every whole text, checked by decoding them again.

    Returns ``row`` (the columns ``keep``), ``ids`` and ``restored``: whether
    decoding gives the text back, which only a text that itself holds the
    character U+2581 prevents. Null and empty texts have no ids.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        pieces = load_pieces(sent.value)
        values = [t or "" for t in texts.to_pylist()]
        ids = pieces.encode_all(values)
        return [split_at(np.cumsum([0, *map(len, ids)]), np.concatenate([np.zeros(0, np.int32), *ids])),
                pa.array(pieces.restored(ids, values), pa.bool_())]

    return map_texts(docs, text, encode, [StructField("ids", ArrayType(IntegerType())), StructField("restored", BooleanType())], keep)


def decode_ids(rows: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each list of ids; null stays null."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        pieces = load_pieces(sent.value)
        return column.map(lambda x: None if x is None else pieces.decode(np.asarray(x)))

    return rows.withColumn("decoded", decode(rows[f"`{ids}`"]))


def document_ids(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, ready for training."""
    return tokenized(read_table(spark, data_dir, "documents"), model_path)


def tokenized(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    found = encode_texts(docs, read_model(model_path), ["doc_id"])
    return found.select("row.doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "restored")
