"""Approximate nearest neighbours with learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into partitions of
equal size that keep neighbours together.  A small classifier learns to tell the
partition from the vector.  It places every vector of the table, and sends each
query to its most probable partitions, where distances are computed exactly.  How
many partitions a query visits is chosen on part of the sample, so that the wanted
recall is reached.  Queries that find too few vectors there go to all partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import new_location

SAMPLE = 6000  # vectors that the partitions are learned from
PARTITIONS = 16  # at least; a larger table gets one for every block, as far as the sample can tell them apart
BLOCK = 8192  # vectors, or queries, compared in one task


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, with an error that grows with the lengths of the vectors."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * a @ b.T, 0)


def _neighbours(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(_distances(a, b), min(k, len(b) - 1), axis=1)[:, :k]


def cut_graph(vectors: np.ndarray, neighbours: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """A partition of the neighbour graph into equal parts with few cut edges.

    Starts from centres far apart.  In each round, vectors ask for the part most of
    their neighbours are in, and full parts take those that want it most."""
    n, room = len(vectors), -(-len(vectors) // parts)
    centres = [0]
    nearest = _distances(vectors, vectors[:1])[:, 0]
    while len(centres) < parts:
        centres.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(vectors, vectors[centres[-1:]])[:, 0])
    wish = -_distances(vectors, vectors[centres])
    part = np.zeros(n, dtype=int)
    for turn in range(rounds):
        left = np.full(parts, room)
        ranked = np.argsort(-wish, axis=1)
        top = np.take_along_axis(wish, ranked[:, :2], axis=1)
        for i in np.argsort(-(top[:, 0] - top[:, -1]), kind="stable"):
            part[i] = next(p for p in ranked[i] if left[p])
            left[part[i]] -= 1
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), neighbours.shape[1]), part[neighbours].ravel()), 1.0)
        means = np.stack([vectors[part == p].mean(0) if (part == p).any() else vectors[centres[p]] for p in range(parts)])
        wish = votes / neighbours.shape[1] - _distances(vectors, means)
    return part


@dataclass(frozen=True)
class Router:
    """A classifier from vectors to partitions, and how many of them to visit."""

    centre: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-((vectors - self.centre) @ self.weights + self.bias), axis=1, kind="stable")


def fit_router(vectors: np.ndarray, parts: int = PARTITIONS, recall: float = 0.97, k: int = 10) -> Router:
    """Cut the sample, learn the classifier and choose the number of visits."""
    parts = max(1, min(parts, len(vectors) // 20))
    centre = vectors.mean(0)
    if parts == 1:
        return Router(centre, np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)
    given, vectors = vectors, vectors - centre
    near = _neighbours(vectors, vectors, k + 1)
    # Learn where the neighbours of a vector are, itself included.
    target = np.eye(parts)[cut_graph(vectors, near, parts)][near].mean(1)
    spread = vectors.std() + 1e-12
    inputs, weights, bias = vectors / spread, np.zeros((vectors.shape[1], parts)), np.zeros(parts)
    for _ in range(300):  # softmax regression by gradient descent
        scores = inputs @ weights + bias
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - target) / len(vectors)
        weights -= 1.0 * (inputs.T @ error + 1e-4 * weights)
        bias -= 1.0 * error.sum(0)
    router = Router(centre, weights / spread, bias, parts)
    step = max(1, len(vectors) // 500)
    asked = vectors[::step]
    placed, routes = router.ranked(given)[:, 0], router.ranked(given[::step])
    true = np.argsort(_distances(asked, vectors), axis=1)[:, 1 : k + 1]
    place_of = np.argsort(routes, axis=1)
    needed = place_of[np.arange(len(asked))[:, None], placed[true]] + 1
    visits = next(v for v in range(1, parts + 1) if (needed <= v).mean() >= recall or v == parts)
    return replace(router, visits=visits)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """For each query its ``k`` nearest vectors by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in
    double precision; ties go to the smaller ``vec_id``.  A vector never finds rows
    of its own id.  Vectors that are null, all zero, of another length than most,
    or hold null or non-finite numbers take no part, nor do rows with a null id.
    Repeated query rows count once.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(
            F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)
        )

    rows, asked = usable(vectors), usable(queries).dropDuplicates()
    sizes = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.filter(F.size("vector") == sizes["length"]) for df in (rows, asked))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    router = fit_router(_matrix(sample["vector"]), max(PARTITIONS, -(-sizes["count"] // BLOCK)))
    parts = len(router.bias)

    def routed(some: DataFrame, visits: int) -> DataFrame:
        @F.pandas_udf("array<int>")
        def ranked(column: pd.Series) -> pd.Series:
            return pd.Series(list(router.ranked(_matrix(column))[:, :visits].astype(np.int32)) if len(column) else [])

        return some.select("*", F.explode(ranked("vector")).alias("part"))

    def blocks(some: DataFrame) -> Column:
        """Into how many blocks to cut the rows of a partition, so that a task holds a bounded number."""
        counts = dict(some.groupBy("part").count().collect())
        return F.get(F.array(*(F.lit(max(1, -(-counts.get(part, 0) // BLOCK))) for part in range(parts))), F.col("part"))

    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    number = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    placed = routed(rows, 1)
    cuts = blocks(placed)

    def search(probe: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(probe) and len(block):
            block = block.sort_values("id", kind="stable")
            ids, candidates = block["id"].to_numpy(), _matrix(block["vector"])
            # Close to zero, rough distances lose fewer digits; what they may be off by is looked at exactly.
            moved = candidates - router.centre
            longest = (moved**2).sum(1).max()
            for query, one in zip(probe["id"], _matrix(probe["vector"])):
                rough = _distances((one - router.centre)[None, :], moved)[0]
                rough[ids == query] = np.inf
                limit = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
                near = np.flatnonzero((rough <= limit + 1e-12 * (longest + ((one - router.centre) ** 2).sum())) & np.isfinite(rough))
                score = np.sqrt(((candidates[near] - one) ** 2).sum(1))
                best = np.lexsort((ids[near], score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def compare(some: DataFrame, visits: int) -> DataFrame:
        keys, probes = ["part", "cut", "batch"], routed(some, visits)
        batches = blocks(probes)
        base = placed.select("*", number(cuts).alias("cut"), every(batches).alias("batch"))
        probes = probes.select("*", number(batches).alias("batch"), every(cuts).alias("cut"))
        return probes.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")

    found = compare(asked, router.visits)
    if router.visits < parts:
        location = new_location(spark, "nearest_vectors")
        found.write.parquet(location)
        found = spark.read.parquet(location)
        served = found.groupBy("query_id").count().filter(F.col("count") >= k).select("query_id")
        short = asked.join(served, asked["id"] == served["query_id"], "left_anti")
        if not short.isEmpty():
            found = found.join(served, "query_id", "left_semi").unionByName(compare(short, parts))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
