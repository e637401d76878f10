"""The shared session."""

import time
from concurrent.futures import ThreadPoolExecutor

from cardwatch import session


def test_threads_ship_the_package_once(spark, monkeypatch):
    added = []
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", lambda path: (time.sleep(0.2), added.append(path)))
    with ThreadPoolExecutor(max_workers=5) as pool:
        list(pool.map(lambda _: session.ship_package(spark), range(5)))
    assert len(added) == 1
