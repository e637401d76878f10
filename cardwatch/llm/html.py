"""Extract the main text of web pages by classifying flat blocks of text.

A page is read as a sequence of text blocks. A decision tree decides for each
block whether it belongs to the article, from its number of words and the
share of them in links, the same figures of the blocks before and after it,
and the kind of element around it. The tree is trained on a small table of
example pages.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cardwatch.llm.text import map_texts
from cardwatch.sources.tables import read_table

# Comments, elements whose content is no text of the page, and tags. Of those only a drawing can be closed in its own tag.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|template|svg|iframe|select|button|object)\b(?!(?<=<svg)(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>)[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[/!?a-z][^>]*+(?:>|\Z)""", re.I | re.S | re.X)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tr ul""".split())
SPACES = frozenset(("br", "td", "th", "img", "input"))
# Elements that hold blocks, so that what they say about their content ends with them.
HOLDERS = BLOCKS - frozenset("p hr dd dt li tr h1 h2 h3 h4 h5 h6 html body".split())
MAIN = frozenset(("article", "main"))
ASIDE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "head"))
# Begin the names of elements whose whole content is no part of an article, even if it is marked up as one.
ANSWERS = frozenset("comment comments disqus recommended related reply replies respond".split())
# Words in the class, id or role of elements that are not part of an article.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie
    cookies consent disqus footer form login menu modal nav navbar navigation newsletter notice notices notification pager pagination
    popup promo promotion recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(?<![-\w])(hidden)(?![-\w=])""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    words: int
    links: int   # words inside links
    place: int   # 1 in an article, -1 in other parts of a page, 0 where nothing tells


def place_of(tag: str, attributes: str, around: int) -> int:
    """What an element says about its content; inside an article a header is part of it.

    -2 holds for everything inside. -1 ends where an article begins, as names
    like "has-sidebar" also stand on elements around a whole page. An article's
    own names count only if they say that it is a comment.
    """
    if around == -2:
        return -2
    place = 1 if tag in MAIN else around
    for match in NAMES.finditer(attributes or ""):
        if match[4]:
            return -2
        for name in (match[1] or match[2] or match[3] or "").split():
            words = [w.lower() for w in NAME_PART.findall(name)]
            if words and words[0] in ANSWERS and (tag not in MAIN or len(words) == 1):
                return -2
            if tag not in MAIN and not ASIDE_WORDS.isdisjoint(words):
                place = -1
    return -1 if tag in ASIDE or tag == "header" and around < 1 else place


def read_blocks(page: str) -> list[Block]:
    """Cut a page into blocks at block elements; character references are decoded."""
    blocks, held, text = [], [], []
    place, link, at, links = 0, 0, 0, 0

    def close():
        nonlocal links
        words = html.unescape("".join(text)).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(links, len(words)), max(place, -1)))
        text.clear()
        links = 0

    for match in MARKUP.finditer(page):
        part = page[at:match.start()]
        text.append(part)
        if link:
            links += len(part.split())
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            link = not match[2]
        elif tag in SPACES:
            text.append(" ")
        elif tag in BLOCKS:
            close()
            if tag in HOLDERS:
                if not match[2]:
                    held.append((tag, place))
                    place = place_of(tag, match[4], place)
                elif any(name == tag for name, _ in held):
                    while held[-1][0] != tag:
                        held.pop()
                    place = held.pop()[1]
    text.append(page[at:])
    close()
    return blocks


def features(pages: list[list[Block]]) -> np.ndarray:
    """Words and link share of each block and its neighbours on the page, and its place."""
    own = np.array([(b.words, b.links / b.words) for page in pages for b in page], float).reshape(-1, 2)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum([len(page) for page in pages if page], dtype=int)
    before[ends[:-1]], after[ends - 1] = 0, 0
    return np.column_stack([own, before, after, [b.place for page in pages for b in page]])


def example_pages() -> list[str]:
    """Made-up pages; blocks of the article consist of the word "main", all others of "other"."""
    main, other = (lambda n: "main " * n), (lambda n: "other " * n)
    items = lambda n: "".join(f"<li><a href='#'>{other(1 + i % 3)}</a></li>" for i in range(n))
    out = []
    for size in (1, 2, 5, 12, 40, 150):
        out += [
            f"<nav><ul>{items(6)}</ul></nav><div class='ad'>{other(size)}</div><article><h1>{main(6)}</h1><p>{main(size)}<p>{main(60)}"
            f"<p>{main(1)}</p></article><footer>{other(size)}</footer>",
            f"<header><p>{other(size)}</p></header><main><p>{main(size)}</p><ul><li><a href='#'>{main(2)}</a> {main(size)}</li></ul>"
            f"<section class='comments'><p>{other(size)}</p></section></main><aside><p>{other(size)}</p></aside>",
            f"<div id='cookie-notice'>{other(size)}</div><article><p>{main(size)}</p><form><p>{other(size)}</p></form></article>",
            f"<article><p>{main(60 + size)}</p><div class='promo'>{other(size)}</div><p>{main(60)}</p></article><footer>{other(size)}</footer>",
            f"<div><p>{main(60 + size)}</p></div><aside><p>{other(size)}</p></aside><div><p>{main(50)}</p></div><footer>{other(size)}</footer>",
            # Without elements that tell, long blocks with few links are the article, as is what stands between them.
            f"<div><p>{main(40 + size)}</p><p>{main(size)}</p><p>{main(40 + size)}</p></div>",
            f"<div>{items(8)}</div><div><p>{main(30 + size)}</p><p>{main(25)}</p></div><div><a href='#'>{other(4)}</a></div><div>{items(5)}</div>",
        ]
    return out


def train_tree(spark: SparkSession) -> tuple:
    """Fit the tree to the example pages; returns nested (feature, limit, below, above), or 0 and 1 at the ends."""
    pages = [read_blocks(page) for page in example_pages()]
    labels = [float("main" in block.text) for page in pages for block in page]
    table = spark.createDataFrame([(y, Vectors.dense(x)) for y, x in zip(labels, features(pages).tolist())], ["label", "features"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=8, maxBins=64, seed=1).fit(table)

    def read(node):
        if node.subtreeDepth() == 0:
            return int(node.prediction())
        return node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._java_obj.rootNode())


def classify(tree, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(rows), bool(tree))
    feature, limit, below, above = tree
    low = rows[:, feature] <= limit
    out = np.empty(len(rows), bool)
    out[low], out[~low] = classify(below, rows[low]), classify(above, rows[~low])
    return out


def extract_text(pages: DataFrame, keep: list[str], source: str = "html") -> DataFrame:
    """The article of every page.

    Returns ``row`` (the columns ``keep``) and ``text``: blocks in page order,
    one per line, white space inside each made one space. A null or empty page,
    or one without an article, has an empty text.
    """
    tree = train_tree(pages.sparkSession)

    def extract(sources: pa.Array) -> list[pa.Array]:
        found = [read_blocks(page or "") for page in sources.to_pylist()]
        kept = iter(classify(tree, features(found)).tolist())
        return [pa.array(["\n".join(block.text for block in page if next(kept)) for page in found], pa.string())]

    return map_texts(pages, source, extract, [StructField("text", StringType())], keep)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    found = extract_text(read_table(spark, data_dir, "pages"), ["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
