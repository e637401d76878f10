"""Benchmark matches against a plain search over the words, with odd rows."""

import hashlib
import random
import re

from cardwatch.llm import decontaminate as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n_hit int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    out = []
    for doc, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    found |= ids
                    hit |= set(range(i, i + n))
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                    len(hit) > 0 and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


LONG = " ".join(f"w{i % 17}é{i % 5}" for i in range(400))
ITEMS = [(1, "One two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen."),
         (10, "short item"), (2, "short ITEM"), (3, None), (4, "..."), (5, " ".join(LONG.split()[20:60])), (6, "a a a a a a a a a a a a a a")]
ROWS = [(1, "x one two, three four five six seven eight nine ten eleven twelve THIRTEEN y", 0), (2, None, 0), (3, "", 0), (4, "!?", 0),
        (5, "short", 0), (6, "item short", 0), (7, "short item short item", 0), (8, LONG * 3, 0), (8, LONG * 3, 0), (None, "short item", None),
        (9, "a " * 40, 0), (11, "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen", 0),
        (12, "one two three four five six extra seven eight nine ten eleven twelve thirteen", 0)]


def check(spark, **options):
    found = D.match_items(spark.createDataFrame(ROWS, DOCS), spark.createDataFrame(ITEMS, "item_id long, text string"), ["doc_id", "n_hit"], **options)
    got = [(r["row"]["doc_id"], r["n_words"], r["n_hit"], len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest(),
            r["contaminated"]) for r in found.collect()]
    assert sorted(got, key=str) == expected(ROWS, ITEMS)
    return found


def test_matches_equal_a_plain_search(spark):
    near = {r["row"]["doc_id"]: r["near_items"] for r in check(spark).collect()}
    assert near[12] == ["1"]


def test_benchmark_in_several_blocks(spark):
    check(spark, block_words=10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(ROWS, DOCS), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert D.match_items(docs, items.limit(0), ["doc_id"]).filter("n_hit > 0 or contaminated").count() == 0
    assert D.match_items(docs.limit(0), items, ["doc_id"]).count() == 0


def test_only_contaminated_documents_go(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    kept = D.drop_contaminated(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in expected(ROWS, ITEMS) if not r[-1])


def near(text, items):
    """Items of which all words of a passage occur near their places, from any beginning within the text."""
    found, own = set(), words(text)
    for item, passage in items:
        whole = words(passage)
        for at in range(max(len(whole) - 13, 0) + 1 if whole else 0):
            part = whole[at:at + 13]
            if any(all(w in own[max(b + i - D.SLOP, 0):b + i + D.SLOP + 1] for i, w in enumerate(part)) for b in range(len(own) - len(part) + 1)):
                found.add(str(item))
    return sorted(found)


def test_near_matches_equal_a_plain_search_however_rows_are_batched(spark):
    """Shuffled passages, and a passage of which the next document holds the last words."""
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(30)}" for _ in range(rng.choice([3, 13, 16])))) for i in range(12)]
    texts = []
    for _, passage in items * 4:
        moved = sorted(enumerate(passage.split()), key=lambda w: w[0] + rng.uniform(0, rng.choice([2, 5, 9])))
        cut = rng.randrange(len(moved) + 1)
        texts += [" ".join(w for _, w in moved[:cut]), " ".join(w for _, w in moved[cut:]), " ".join(["x", *(w for _, w in moved), "y"])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: near(text, items) for i, text in enumerate(texts)}
    assert sum(map(bool, want.values())) > 20
    for parts in (1, 7):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)
        assert {r["row"]["doc_id"]: r["near_items"] for r in D.match_items(docs, benchmark, ["doc_id"]).collect()} == want
