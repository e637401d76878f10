"""Find and mask secrets in text: fixed patterns, and strings that look random to a character model.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long string of letters and
digits that the first explains much better than the second is a secret too.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from cardwatch.llm.text import map_texts
from cardwatch.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

_KEYWORDS = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
                     for word in ("password", "passwd", "secret", "token", "api_?key"))
ASSIGN = re.compile(rf"""(?:{_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Every assignment has this part and every other secret lies in such a string; most texts have neither.
ASSIGNED = re.compile(r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]""")
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}+")

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Natural-log odds that a string must reach to count as random.
MIN_RATIO = 10.0


# Common words from which ordinary identifiers, paths and addresses are built.
IDENTIFIER_WORDS = """get set load save read write file buffer async await update find create delete parse render check user
account order session report message payment article image version archive summary index config table list name page
count list value string number object array function class method return import export module package service client
server request response header footer content title body text color width height margin border street address city
country customer product category price total amount date time year month week day hour minute second first last next
previous start end open close high low left right top bottom news blog press about contact help search results view
edit history settings profile password login logout verify download upload media video audio photo gallery""".split()


def labelled_strings(seed: int = 11, size: int = 6000) -> list[tuple[str, int]]:
    """Training strings: 1 for random ones, 0 for identifiers as found in code, paths and addresses."""
    rng = np.random.default_rng(seed)
    alphabets = [list(a) for a in ("0123456789abcdef", ALPHABET[:62], ALPHABET[:64], ALPHABET[26:62])]
    strings = [("".join(rng.choice(alphabets[i % 4], 32)), 1) for i in range(size)]
    for i in range(size):
        words = [*rng.choice(IDENTIFIER_WORDS, 3), str(rng.integers(1, 10 ** rng.integers(1, 5)))]
        rng.shuffle(words)
        strings.append(("".join(w.capitalize() for w in words) if i % 4 == 3 else "_-/"[i % 4].join(words), 0))
    return strings


def train_odds(strings: list[tuple[str, int]]) -> np.ndarray:
    """Log ratio of each character's chance after another, random strings over identifiers."""
    counts = np.full((2, len(ALPHABET) + 1, len(ALPHABET)), 0.5)
    for text, label in strings:
        codes = [ALPHABET.index(c) for c in text]
        np.add.at(counts[label], ([len(ALPHABET), *codes[:-1]], codes), 1)
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chance[1] - chance[0]


def log_ratio(text: str, odds: np.ndarray) -> float:
    codes = [ALPHABET.index(c) for c in text]
    return float(odds[[len(ALPHABET), *codes[:-1]], codes].sum())


def find_secrets(text: str, odds: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and start of the secret value of each span, in order.

    The model judges strings with a digit and a letter; others are taken for
    words or numbers.
    """
    spans = []
    if ASSIGNED.search(text):
        spans += [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 12]
    strings = list(STRING.finditer(text))
    for m in strings:
        spans += [(h.start(), 1, h.end(), h.start()) for h in ACCESS.finditer(text, *m.span()) if h.end() - h.start() >= 18]
        spans += [(h.start(), 2, h.end(), h.start()) for h in HEX.finditer(text, *m.span())]
    base = list(spans)
    for m in strings:
        if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0]) \
                and log_ratio(m[0], odds) >= MIN_RATIO and all(m.end() <= s[0] or s[2] <= m.start() for s in base):
            spans.append((m.start(), 3, m.end(), m.start()))
    return sorted(spans)


def mask(text: str, spans: list[tuple[int, int, int, int]]) -> str:
    out, at = [], 0
    for begin, end in sorted((s[3], s[2]) for s in spans):
        if begin >= at:
            out += [text[at:begin], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
FIELDS = [StructField("spans", ArrayType(SPAN)), StructField("masked", StringType())]


def scan_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """All secrets of every text.

    Returns ``row`` (the columns ``keep``), ``spans`` (kind, start and end in
    characters, by start and then kind) and ``masked`` (the text with each
    secret value replaced; null where nothing was found). Null counts as empty.
    """
    odds = train_odds(labelled_strings())
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(texts: pa.Array) -> list[pa.Array]:
        spans, masked = [], []
        for value in texts.to_pylist():
            found = find_secrets(value, odds) if value else []
            spans.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in found])
            masked.append(mask(value, found) if found else None)
        return [pa.array(spans, span_type), pa.array(masked, pa.string())]

    return map_texts(docs, text, scan, FIELDS, keep)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Every document, with secret values masked in ``text`` and ``n_chars`` brought up to date."""
    found = scan_secrets(docs, docs.columns)
    new = {"text": F.coalesce("masked", F.col("row")["text"]),
           "n_chars": F.when(F.col("masked").isNull(), F.col("row")["n_chars"]).otherwise(F.char_length("masked"))
           if "n_chars" in docs.columns else None}
    return found.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col("row")[c].alias(c)
                          for c in docs.columns])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of secret per document, and where the secrets are."""
    found = scan_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("row.doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        count(KINDS[3]).alias("n_random"))
