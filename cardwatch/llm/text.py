"""Words of Arrow text columns as NumPy arrays.

Executors receive documents as Arrow batches. Splitting and hashing work on the
UTF-8 bytes of a whole slice of documents at once, so no Python object is made
per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# A slice of a batch holds about this much text, which bounds a task's memory.
SLICE_BYTES = 4 << 20
# Word hashes are made from blocks of this many bytes.
HASH_BLOCK = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

# ASCII A to Z become a to z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes inside words: anything but a space, tab, line feed, vertical tab, form feed or carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

# Bytes inside words: digits, a to z, and every part of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


# How to free what this worker remembers between tasks, by the module whose tasks use it.
FREE: dict[str, Callable[[], None]] = {}


def free_others(user: str) -> None:
    """Give back the memory that only tasks of other modules than ``user`` have a use for."""
    for module, free in FREE.items():
        if module != user:
            free()


class Words(NamedTuple):
    """Words of several texts: byte bounds in ``data``, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one entry per text, and the total at the end

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) \
        else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                                                .to_numpy(zero_copy_only=False))])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def split_words(column: pa.Array, inside: np.ndarray, lower: bool) -> Words:
    """Maximal runs of ``inside`` bytes of each row; ``lower`` folds A to Z first."""
    data, bounds = text_buffer(column)
    if lower:
        data = LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(bounds), np.int64))
    word = inside[data]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    starts[edges] = word[edges]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[edges - 1] = word[edges - 1]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd multiplier and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < size:
        tables = []
        size = max(size, HASH_BLOCK + 4096)
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes anywhere."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(start, low + HASH_BLOCK)))
        size = int(end[to - 1] - low)
        power, inverse = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:low + size]] * power[:size], out=sums[1:])
        out[at:to] = (sums[end[at:to] - low] - sums[start[at:to] - low]) * inverse[start[at:to] - low]
        at = to
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each run of ``width`` consecutive values, by joining runs of doubling length."""
    if len(hashes) < width:
        return hashes[:0]
    size, block, done, out = 1, hashes, 0, None
    while True:
        if width & size:
            part = block[done:]
            out = part if out is None else mix(out[:len(part)] * np.uint64(_MULTIPLIER) + part[:len(out)])
            done += size
        if done == width:
            return out[:len(hashes) - width + 1]
        block = mix(block[:-size] * np.uint64(0xD6E8FEB86659FD93) + block[size:])
        size *= 2


def text_windows(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of windows that stay within one text, and the word at which each begins."""
    found = window_hashes(hashes, width)
    keep = np.ones(len(found), bool)
    for back in range(1, width):
        at = words.first[1:-1] - back
        keep[at[(at >= 0) & (at < len(found))]] = False
    where = np.flatnonzero(keep)
    return found[where], where


def split_at(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """A list column whose row i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def map_texts(rows: DataFrame, text: str, function, fields: list[StructField], keep: list[str], limit: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from whole texts.

    ``function`` takes an Arrow array of texts, of at most ``limit`` bytes or one longer text, and returns an array for each of
    ``fields``. The columns ``keep`` of ``rows`` travel inside the struct
    column ``row``, so no name of theirs can clash with a new one.
    """
    packed = rows.select(F.struct(*[rows[f"`{name}`"] for name in keep]).alias("row"),
                         rows[f"`{text}`"].cast("string").alias("text"))
    schema = StructType([packed.schema["row"], *fields])
    user = function.__module__

    def run(batches):
        free_others(user)
        for part in slices(batches, "text", limit):
            yield pa.RecordBatch.from_arrays([part.column("row"), *function(part.column("text"))],
                                             names=schema.fieldNames())
        pa.default_memory_pool().release_unused()  # workers outlive their tasks

    return packed.mapInArrow(run, schema)
