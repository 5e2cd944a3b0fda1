"""Approximate nearest neighbours by learned partitions of a neighbour graph.

A bounded sample of vectors gives a neighbour graph, which is cut into parts of
nearly equal size that keep neighbours together. A small classifier learns the part
of a vector. It then assigns every vector to its most probable part, and sends each
query to the several parts that most probably hold its neighbours, where all
vectors are compared exactly.

Parts are cut into blocks of bounded size, and so are the queries sent to them, so a
part that holds a large share of all vectors is searched by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.llm.common import cut
from reelgrid.operators.profiles import top_k

BLOCK_ROWS = 8192
QUERY_ROWS = 2048


@dataclass(frozen=True)
class PartClassifier:
    """A linear softmax over a vector's direction and length."""

    weights: np.ndarray
    scale: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = _inputs(vectors, self.scale) @ self.weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _inputs(vectors: np.ndarray, scale: float) -> np.ndarray:
    scaled = vectors / scale
    return np.hstack([scaled, (scaled**2).sum(axis=1, keepdims=True), np.ones((len(vectors), 1))])


def nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row, in blocks of rows."""
    norms, k = (vectors**2).sum(axis=1), min(k, len(vectors) - 1)
    out = np.empty((len(vectors), k), dtype=np.int64)
    for start in range(0, len(vectors), 1024):
        apart = norms - 2 * vectors[start : start + 1024] @ vectors.T
        apart[np.arange(len(apart)), np.arange(start, start + len(apart))] = np.inf
        out[start : start + 1024] = np.argpartition(apart, k - 1, axis=1)[:, :k]
    return out


def cut_graph(neighbours: np.ndarray, parts: int, passes: int = 12, slack: float = 1.1) -> np.ndarray:
    """A part for each node, none above `slack` times the mean size.

    Nodes join, pass after pass, the part that holds most of their neighbours, with
    full parts counting less. The order follows the graph, so that parts start compact.
    """
    n, k = neighbours.shape
    links: list[list[int]] = [list(row) for row in neighbours]
    for node, row in enumerate(neighbours):
        for other in row:
            links[other].append(node)
    order, seen = [], np.zeros(n, dtype=bool)
    for first in range(n):
        queue = [first]
        for node in queue:
            if not seen[node]:
                seen[node] = True
                order.append(node)
                queue.extend(other for other in neighbours[node] if not seen[other])
    room = slack * n / parts
    part = np.empty(n, dtype=np.int64)
    part[order] = np.arange(n) * parts // n
    sizes = np.bincount(part, minlength=parts).astype(float)
    for _ in range(passes):
        moved = 0
        for node in order:
            sizes[part[node]] -= 1
            best = int(np.argmax((np.bincount(part[links[node]], minlength=parts) + 0.01) * (1 - sizes / room)))
            moved += best != part[node]
            part[node] = best
            sizes[best] += 1
        if moved < n // 200:
            break
    return part


def fit_classifier(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> PartClassifier:
    """Softmax regression by gradient descent with momentum."""
    scale = float(np.sqrt((vectors**2).sum(axis=1).mean() / vectors.shape[1])) or 1.0
    inputs, wanted = _inputs(vectors, scale), np.eye(parts)[part]
    weights = np.zeros((inputs.shape[1], parts))
    speed = np.zeros_like(weights)
    rate = 4.0 / (inputs**2).sum(axis=1).mean()
    for _ in range(steps):
        chance = PartClassifier(weights, scale).probabilities(vectors)
        speed = 0.9 * speed - rate * (inputs.T @ (chance - wanted) / len(vectors) + 1e-5 * weights)
        weights = weights + speed
    return PartClassifier(weights, scale)


def _probes(classifier: PartClassifier, vectors: np.ndarray, neighbours: np.ndarray, coverage: float) -> int:
    """Fewest parts per query whose members include `coverage` of the sample's neighbours."""
    chance = classifier.probabilities(vectors)
    place = np.argsort(np.argsort(-chance, axis=1), axis=1)
    needed = np.take_along_axis(place, chance.argmax(axis=1)[neighbours], axis=1)
    return int(np.quantile(needed, coverage, method="higher")) + 1


def usable_vectors(table: DataFrame, vec_id: str, vector: str, length: int | None = None) -> DataFrame:
    """(vec_id, v) of finite vectors other than zero, one per id and all of the given length, or else of the commonest.

    Of rows that repeat an id the one with the smallest vector in array order counts.
    """
    v = F.col("v")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & v.isNotNull() & F.coalesce(whole, F.lit(False)) & F.exists(v, lambda x: x != 0)
    )
    if length is not None:
        return rows.where(F.size("v") == length).groupBy("vec_id").agg(F.min("v").alias("v"))
    rows = cut(rows.groupBy("vec_id").agg(F.min("v").alias("v")))
    common = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("v") == (common["length"] if common else 0))


def hashed_sample(rows: DataFrame, total: int, sample: int) -> pd.DataFrame:
    """The `sample` of `total` rows whose ids have the smallest hashes.

    Only ids below a bound that about twice as many meet are sorted, so what the tasks send
    to the driver does not grow with their number.
    """
    order = F.xxhash64("vec_id")
    if total > 2 * sample:
        rows = rows.where(order < int(-(2**63) + 2**64 * (2 * sample / total)))
    return rows.orderBy(order, "vec_id").limit(sample).toPandas()


def _compare(k: int):
    """Exact nearest vectors of each query within one block."""

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(block):
            ids, vectors = block["vec_id"].to_numpy(), np.stack(block["v"].to_numpy())
            norms = (vectors**2).sum(axis=1)
            for query, vector in zip(queries["vec_id"], queries["v"], strict=True):
                # A fast estimate leaves the rows that can be among the k nearest; those are then measured exactly.
                rough = norms - 2 * (vectors @ vector)
                rough[ids == query] = np.inf
                limit = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
                near = np.flatnonzero((rough <= limit + 1e-9 * (norms.max() + vector @ vector)) & (ids != query))
                score = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return compare


def search(
    queries: DataFrame,
    table: DataFrame,
    k: int = 10,
    parts: int | None = None,
    sample: int = 8192,
    coverage: float = 0.98,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the nearest found rows of `table`, by Euclidean distance.

    Rank 1 is the nearest; of equal distances the smaller id comes first. A row is not
    its own neighbour. The index is fitted on at most `sample` vectors, those with the
    smallest hashes of their ids, and holds every row. The number of parts follows the
    table (a part per BLOCK_ROWS rows, 32 at least) as far as the sample can tell parts
    apart, unless `parts` is given. Each query visits so many parts
    that `coverage` of the neighbours within the sample are reached, and more if those
    hold fewer than k rows. Vectors that are null, zero, not finite or of an unusual
    length take no part as rows, nor as queries those of another length than the rows.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, vec_id, vector)
    total = rows.count()
    learned = hashed_sample(rows, total, sample)
    if learned.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = np.stack(learned["v"].to_numpy())
    parts = max(1, min(parts or max(32, total // BLOCK_ROWS), len(vectors) // (4 * k)))
    if parts > 1:
        around = nearest(vectors, k)
        classifier = fit_classifier(vectors, cut_graph(around, parts), parts)
        probes = _probes(classifier, vectors, around, coverage)
    else:
        classifier, probes = PartClassifier(np.zeros((vectors.shape[1] + 2, 1)), 1.0), 1
    shared = spark.sparkContext.broadcast(classifier)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ranked_parts(v: pd.Series) -> pd.Series:
        """Parts from the most probable on."""
        order = np.argsort(-shared.value.probabilities(np.stack(v.to_numpy())), axis=1, kind="stable")
        return pd.Series(list(order.astype(np.int32)))

    indexed = cut(rows.withColumn("part", F.get(ranked_parts("v"), F.lit(0))))
    sizes = dict(indexed.groupBy("part").count().collect())
    size_of = F.array(*[F.lit(sizes.get(part, 0)) for part in range(parts)])

    asked = usable_vectors(queries, vec_id, vector, vectors.shape[1]).withColumn("order", ranked_parts("v"))
    reached = F.transform("order", lambda part, i: F.aggregate(F.slice("order", 1, i), F.lit(0).cast("long"), lambda total, p: total + F.get(size_of, p)))
    visits = F.arrays_zip(F.col("order").alias("part"), reached.alias("before"))
    asked = asked.select("vec_id", "v", F.posexplode(visits).alias("place", "visit")).where((F.col("place") < probes) | (F.col("visit.before") <= k))
    asked = cut(asked.select("vec_id", "v", F.col("visit.part").alias("part")))
    asked_of = dict(asked.groupBy("part").count().collect())

    def blocks(counts: dict[int, int], size: int) -> Column:
        return F.get(F.array(*[F.lit(-(-counts.get(part, 0) // size) or 1) for part in range(parts)]), F.col("part"))

    def spread(df: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        """Deal rows to the blocks of their side and copy them to each block of the other."""
        mine = F.pmod(F.xxhash64("vec_id"), own_blocks).cast("int")
        return df.withColumn(own, mine).withColumn(other, F.explode(F.sequence(F.lit(0), other_blocks - 1)))

    row_blocks, query_blocks = blocks(sizes, BLOCK_ROWS), blocks(asked_of, QUERY_ROWS)
    keys = ["part", "row_block", "query_block"]
    found = (
        spread(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
        .cogroup(spread(indexed, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys))
        .applyInPandas(_compare(k), "query_id long, vec_id long, score double")
    )
    best = top_k(found, ["query_id"], [F.col("score"), F.col("vec_id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
