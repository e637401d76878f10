"""Ids against the SentencePiece library, exact round trips, and streaming over long texts."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.types import LongType, StructField
from sentencepiece import sentencepiece_model_pb2

from cardwatch.llm import tokenize as T
from cardwatch.llm.text import free_others, map_texts

TEXTS = ["", "a", " ", "   two  spaces ", "Hello world, it's 2024!\nNew\n\nline\ttab", "naïve Größe señor œuvre 漢字 😀 \x00", "ththndst*** ABC!!",
         "    def f(x):\n        return x", "zzzz" * 300, "the" * 500, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "é" * 40, " " * 100]


def words(n, seed=5):
    rng = random.Random(seed)
    parts = ["th", "er", "tion", "ing", "ch", "un", "ß", "é", "que", "ció", "A", "N", ".", ",", "***", "1", "00", "'", "-", "\n"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    return T.read_model(None)


def test_merge_model_equals_library(model):
    library, pieces = sentencepiece.SentencePieceProcessor(model_proto=model), T.Pieces(model)
    for text in [*TEXTS, words(5000)]:
        assert pieces.encode(text).tolist() == library.encode(text), text[:60]
        assert pieces.decode(pieces.encode(text)) == text


def test_unigram_model_has_the_librarys_score(model):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for i, piece in enumerate(proto.pieces):
        piece.score = -5.0 - 0.37 * len(piece.piece) - (i * 7919 % 1000) / 777
    changed = proto.SerializeToString()
    library, pieces = sentencepiece.SentencePieceProcessor(model_proto=changed), T.Pieces(changed)
    for text in [t for t in [*TEXTS, words(500)] if all(c not in t for c in "\x00")]:
        ids, theirs = pieces.encode(text).tolist(), library.encode(text)
        value = lambda found: sum(proto.pieces[i].score for i in found)
        assert value(ids) == pytest.approx(value(theirs), abs=1e-2), text[:60]
        assert pieces.decode(pieces.encode(text)) == text


def test_runs_are_final_before_the_text_ends(model):
    pieces = T.Pieces(model)
    runs = list(pieces.paths("thetion" * 300))
    assert len(runs) > 10 and max(map(len, runs)) < 8 * pieces.longest


def test_table(spark, model):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, None, None, None), (1, "a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, restored int")
    out = T.encode_texts(docs, model, docs.columns)
    assert out.count() == len(rows) and out.filter("not restored").count() == 0
    back = T.decode_ids(out, model).select("row.text", "decoded").collect()
    assert all((r.text or "") == r.decoded for r in back)
    assert T.encode_texts(docs.limit(0), model, ["doc_id"]).count() == 0


def test_all_texts_are_decoded_at_once(model):
    pieces = T.Pieces(model)
    texts = [*TEXTS, "a mark \u2581 of its own", "", " leading"]
    ids = pieces.encode_all(texts)
    assert pieces.restored(ids, texts) == [pieces.decode(i) == t for i, t in zip(ids, texts)]
    assert pieces.restored(ids, texts).count(False) == 1 and pieces.restored([], []) == []


def test_tasks_of_other_modules_free_remembered_words(model):
    T.load_pieces(model).encode("some words")
    free_others(T.__name__)
    assert T.load_pieces.cache_info().currsize
    free_others("another")
    assert not T.load_pieces.cache_info().currsize


def test_worker_frees_words_before_another_kind_of_task(spark, model):
    """The same Python worker encodes texts first and then describes them for another purpose."""
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string").coalesce(1)
    T.encode_texts(docs, model, ["doc_id"]).collect()
    held = lambda texts: [pa.array([T.load_pieces.cache_info().currsize] * len(texts), pa.int64())]
    held.__module__ = "another"
    assert map_texts(docs, "text", held, [StructField("held", LongType())], []).first()["held"] == 0
