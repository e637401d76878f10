"""Rearrange documents for fill-in-the-middle training, and put them back in order.

A text is cut twice between tokens: runs of letters, or any other single
character. The three pieces are written out in another order behind markers, so
that a model learns to fill the gap between what stands before and after it.

All texts of a batch are moved at once. Each piece adds one entry to a
difference array; its running sum says how far every byte has to move, and the
bytes are scattered to their places. Going back, the same sums say where each
byte of the text is to be gathered from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import slices, text_buffer
from cardwatch.sources.tables import read_table

# Stand before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
# Of 100 texts, how many are rearranged, and how many of those begin with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20
# Bytes whose places are worked out at a time.
BLOCK = 1 << 20

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True


def draws(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def token_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bytes at which tokens begin: runs of A to Z and a to z, or one other character."""
    letter = LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(begins)


def moved(begin: np.ndarray, to: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Blocks of ``size`` bytes and each byte's other place, for pieces that begin at ``begin`` here and at ``to`` there."""
    change = np.diff(to - begin, prepend=0)
    shift = 0
    for low in range(0, size, BLOCK):
        high = min(low + BLOCK, size)
        a, b = np.searchsorted(begin, [low, high])
        shifts = np.zeros(high - low, np.int64)
        np.add.at(shifts, begin[a:b] - low, change[a:b])
        shifts[0] += shift
        np.cumsum(shifts, out=shifts)
        shift = shifts[-1]
        yield slice(low, high), shifts + np.arange(low, high)


def as_texts(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)])


def rearrange(texts: pa.Array, drawn: np.ndarray, markers: tuple[str, str, str], rearranged: int, suffix_first: int) -> list[pa.Array]:
    """Output, number of tokens, form, and characters of prefix and middle of each text."""
    data, bounds = text_buffer(texts)
    start = np.append(token_starts(data, bounds), len(data))
    first = np.searchsorted(start, bounds)
    count = np.diff(first)
    cuts = np.sort(drawn[:, :2] % (count[:, None] + 1), axis=1)
    marked = np.zeros(len(texts), bool)
    for marker in markers:
        marked |= pc.fill_null(pc.match_substring(texts, marker), False).to_numpy(zero_copy_only=False)
    plain = (count == 0) | marked | (drawn[:, 2] % 100 >= rearranged)
    spm = ~plain & (drawn[:, 3] % 100 < suffix_first)

    # Where prefix, middle and suffix begin, and how long they are; a plain text is all prefix.
    cut = start[first[:-1, None] + cuts]
    cut[plain] = bounds[1:][plain, None]
    begin = np.column_stack([bounds[:-1], cut])
    size = np.diff(np.column_stack([begin, bounds[1:]]), axis=1)
    signs = [np.frombuffer(m.encode(), np.uint8) for m in markers]
    room = np.where(plain[:, None], 0, [len(s) for s in signs])  # before prefix, suffix and middle
    out_bounds = np.concatenate([[0], np.cumsum(size.sum(axis=1) + room.sum(axis=1))])
    to = np.empty_like(begin)
    suffix_before = np.where(spm, room[:, 1] + size[:, 2], 0)
    to[:, 0] = out_bounds[:-1] + suffix_before + room[:, 0]
    to[:, 2] = np.where(spm, out_bounds[:-1], to[:, 0] + size[:, 0]) + room[:, 1]
    to[:, 1] = out_bounds[1:] - size[:, 1]

    out = np.empty(out_bounds[-1], np.uint8)
    for block, places in moved(begin.ravel(), to.ravel(), len(data)):
        out[places] = data[block]
    for sign, piece in zip(signs, (0, 2, 1)):
        at = to[~plain, piece] - len(sign)
        out[at[:, None] + np.arange(len(sign))] = sign
    chars = pc.utf8_length(as_texts(np.append(begin.ravel(), len(data)), data)).to_numpy(zero_copy_only=False).reshape(-1, 3)
    form = pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")), pa.string())
    return [as_texts(out_bounds, out).cast(pa.string()), pa.array(count, pa.int64()), form,
            *(pa.array(chars[:, i].astype(np.int64), mask=plain) for i in (0, 1))]


def put_back(outputs: pa.Array, forms: pa.Array, markers: tuple[str, str, str]) -> pa.Array:
    """The texts that were rearranged."""
    data, bounds = text_buffer(outputs)
    form = pc.fill_null(forms, "plain").to_numpy(zero_copy_only=False)
    plain, spm = form == "plain", form == "spm"
    at = np.column_stack([pc.fill_null(pc.find_substring(outputs, m), -1).to_numpy(zero_copy_only=False) for m in markers]).astype(np.int64)
    wrong = ~plain & (at < 0).any(axis=1)
    plain |= wrong
    at += bounds[:-1, None]
    begin = at + [len(m.encode()) for m in markers]
    prefix, suffix, middle = begin.T
    size = np.column_stack([np.where(spm, at[:, 2], at[:, 1]) - prefix, bounds[1:] - middle, np.where(spm, at[:, 0], at[:, 2]) - suffix])
    source = np.column_stack([prefix, middle, suffix])
    size[plain] = np.column_stack([np.diff(bounds), *np.zeros((2, len(form)), np.int64)])[plain]
    source[plain] = bounds[:-1][plain, None]
    ends = np.cumsum(size.ravel())
    text_bounds = np.concatenate([[0], ends[2::3]])
    text = np.empty(text_bounds[-1], np.uint8)
    for block, places in moved(ends - size.ravel(), source.ravel(), len(text)):
        text[block] = data[places]
    restored = as_texts(text_bounds, text).cast(pa.string())
    return pc.if_else(pa.array(wrong), pa.scalar(None, pa.string()), restored) if wrong.any() else restored


def fill_in_middle(docs: DataFrame, keep: list[str], text: str = "text", key: str = "doc_id", seed: int = 1, markers: tuple[str, str, str] = MARKERS,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Cut each whole text twice and put the middle last.

    Returns ``row`` (the columns ``keep``), ``output``, ``n_tokens``, ``form``,
    ``prefix_chars`` and ``middle_chars``. The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``, an unchanged text: one that is
    empty or already holds a marker, and those beyond ``rearranged`` in 100.
    Only then are the two lengths null. Cuts and form follow from ``seed`` and
    the row's ``key``, so repeated rows get the same result and a rerun changes
    nothing. A null text counts as empty, a null key as an empty one. A table
    without rows gives none. No marker may begin with the end of another one.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"), F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")).alias("text"),
                       draws(docs[f"`{key}`"], seed).alias("drawn"))
    names = ["row", "output", "n_tokens", "form", "prefix_chars", "middle_chars"]

    def run(batches):
        for part in slices(batches, "text"):
            drawn = part.column("drawn").flatten().to_numpy().reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([part.column("row"), *rearrange(part.column("text"), drawn, markers, rearranged, suffix_first)], names=names)

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, output string, n_tokens long, form string, prefix_chars long, middle_chars long")


def restore(rows: DataFrame, keep: list[str], output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Undo ``fill_in_middle``: ``row`` (the columns ``keep``) and the exact ``text``.

    A null output gives an empty text, a null form counts as ``plain``. Where a
    marker that the form asks for is missing, the text is null.
    """
    packed = rows.select(F.struct(*[rows[f"`{c}`"] for c in keep]).alias("row"), F.coalesce(rows[f"`{output}`"], F.lit("")).alias("output"),
                         rows[f"`{form}`"].alias("form"))

    def run(batches):
        for part in slices(batches, "output"):
            yield pa.RecordBatch.from_arrays([part.column("row"), put_back(part.column("output"), part.column("form"), markers)], names=["row", "text"])

    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, text string")


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digest of every document made ready for infilling, and the digest of the text won back from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "row.doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), "output")
    back = restore(made, [c for c in made.columns if c != "output"])
    return back.select("row.*", F.sha2("text", 256).alias("restored_sha256"))
