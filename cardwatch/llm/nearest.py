"""Exact search for the vectors with the largest inner products, by ball trees and branch and bound.

Vectors are dealt into shards of bounded size and queries into blocks. A task
builds the ball tree of a shard and takes a block of queries through it. A
ball's centre and radius bound the product of a query with everything inside,
so balls are opened in the order of that bound and skipped once it lies below
the query's current k-th score. The k-th scores from the first shard go along
to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_table

SHARD = 16_384
BLOCK = 4_096
LEAF = 256
FOUND = "query long, query_id long, vec_id long, score long"


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is empty or a component is null or not finite."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def ball_tree(vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> tuple:
    """Nested (centre, radius, rows, halves), cut at the median of the widest component; leaves have no halves."""
    inside = vectors[rows].astype(float)
    centre = inside.mean(axis=0)
    radius = np.sqrt(((inside - centre) ** 2).sum(axis=1).max())
    if len(rows) <= leaf:
        return centre, radius, rows, ()
    order = rows[np.argsort(inside[:, np.argmax(np.ptp(inside, axis=0))], kind="stable")]
    middle = len(rows) // 2
    return centre, radius, rows, (ball_tree(vectors, order[:middle], leaf), ball_tree(vectors, order[middle:], leaf))


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores of each query and the ids they belong to, best first; missing ones have the least score.

    ``own`` is the id that each query must not find, ``floor`` a score that its
    k-th result is known to reach. Equal scores go to the smaller id.
    """
    least = np.iinfo(np.int64).min
    scores, found = np.full((len(queries), k), least), np.full((len(queries), k), -1)
    exact = float if np.abs(vectors).max() * float(np.abs(queries).max()) * vectors.shape[1] < 2 ** 53 else np.int64
    data, asked = vectors.astype(exact), queries.astype(exact)
    lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    floor = floor.copy()

    def bound(ball, some):
        # The allowance covers rounding.
        reach = asked[some].astype(float) @ ball[0] + lengths[some] * ball[1]
        return reach + 1e-9 * (np.abs(reach) + lengths[some] * ball[1]) + 1e-6

    everyone = np.arange(len(queries))
    root = ball_tree(vectors, np.argsort(ids, kind="stable"))
    heap, turn = [(0.0, 0, root, everyone)], 0
    while heap:
        _, _, ball, some = heapq.heappop(heap)
        some = some[bound(ball, some) >= floor[some]]
        if not len(some):
            continue
        if ball[3]:
            for half in ball[3]:
                turn += 1
                heapq.heappush(heap, (-float(bound(half, some).mean()), turn, half, some))
            continue
        rows = ball[2]
        new = (asked[some] @ data[rows].T).astype(np.int64)
        new[own[some][:, None] == ids[rows]] = least
        better = (new >= floor[some][:, None].astype(float)).any(axis=1)
        some, new = some[better], new[better]
        all_scores = np.concatenate([scores[some], new], axis=1)
        all_ids = np.concatenate([found[some], np.broadcast_to(ids[rows], new.shape)], axis=1)
        # Unlike -x, ~x also reverses the order of the least number.
        best = np.lexsort((all_ids, ~all_scores), axis=-1)[:, :k]
        scores[some], found[some] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
        floor[some] = np.maximum(floor[some], scores[some, -1].astype(float))
    return scores, found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding",
                 shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself left out.

    Components are scaled and rounded down, so scores are whole numbers;
    equal scores go to the smaller id. Vectors that are null, empty or hold a
    null or not finite component take no part, nor do those of another length
    than the query. Repeated queries count once; a query finds no vector of
    its own id.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), scaled(F.col(vector), scale).alias("v")).filter("v is not null and id is not null")
    asked = queries.select(F.col(vec_id).alias("id"), scaled(F.col(vector), scale).alias("v")).filter("v is not null and id is not null").distinct() \
        .withColumn("query", F.xxhash64("id", "v"))
    shards, blocks = max(1, -(-rows.count() // shard)), max(1, -(-asked.count() // block))
    rows = rows.withColumn("width", F.size("v")).withColumn("shard", F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("width", F.size("v")).withColumn("block", F.pmod("query", F.lit(blocks)).cast("int"))

    def matrix(column: pa.ChunkedArray, count: int) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(count, -1)

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query", "query_id", "vec_id", "score")})
        own = right["id"].to_numpy()
        floor = right["floor"].to_numpy().astype(float) if right["floor"].null_count == 0 else \
            np.array([-np.inf if x is None else x for x in right["floor"].to_pylist()], float)
        scores, ids = search(matrix(left["v"], len(left)), left["id"].to_numpy(), matrix(right["v"], len(right)), own, floor, k)
        hit = scores > np.iinfo(np.int64).min
        row = np.nonzero(hit)[0]
        return pa.table({"query": right["query"].to_numpy()[row], "query_id": own[row], "vec_id": ids[hit], "score": scores[hit]})

    def run(some: DataFrame, asked: DataFrame) -> DataFrame:
        key = ["width", "shard", "block"]
        return some.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(find, FOUND)

    first = run(rows.filter("shard = 0"), asked.withColumn("shard", F.lit(0)).withColumn("floor", F.lit(None).cast("long")))
    if shards > 1:
        floors = first.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        others = asked.join(floors, "query", "left").withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))))
        first = first.union(run(rows.filter("shard > 0"), others))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner products."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_products(vectors, vectors.filter("vec_id % 50 = 0"))
