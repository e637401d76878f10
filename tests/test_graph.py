"""The card-device graph against plain Python over random links."""

import random
from collections import defaultdict

import pytest
from cardwatch.operators.components import components

ROWS = "card1 long, DeviceInfo string, TransactionAmt double, isFraud int, TransactionDT long, TransactionID long"


def random_rows(seed, cards=120, devices=90, rows=160, common=0):
    """Transactions with some missing cards and devices; ``common`` cards also use one common device."""
    rng = random.Random(seed)
    maybe = lambda value: None if rng.random() < 0.1 else value
    pairs = [(maybe(rng.randrange(cards)), maybe(f"device {rng.randrange(devices)}")) for _ in range(rows)]
    pairs += [(rng.randrange(cards), "common") for _ in range(common)]
    return [(card, device, rng.random(), int(rng.random() < 0.3), rng.randrange(50), i) for i, (card, device) in enumerate(pairs)]


def last_labels(rows):
    """The label of each distinct link: that of its last row."""
    return {(r[0], r[1]): r[3] for r in sorted(rows, key=lambda r: (r[4], r[5])) if r[0] is not None and r[1] is not None}


def expected_rings(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for card, device in links:
        parent[root(card)] = root(device)
    rings = defaultdict(list)
    for link in links:
        rings[root(link[0])].append(link)
    out = []
    for ring in rings.values():
        cards, frauds = {c for c, _ in ring}, sum(links[x] for x in ring)
        out += [(c, min(cards), len(cards), len({d for _, d in ring}), len(ring), frauds, frauds / len(ring)) for c in cards]
    return sorted(out)


def test_long_chain_is_one_component(spark):
    order = random.Random(9).sample(range(1000), 1000)
    found = components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"))
    assert found.count() == 1000 and {r[0] for r in found.select("component").distinct().collect()} == {0}
