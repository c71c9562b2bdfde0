"""Approximate nearest neighbours by learned partitions of the vector space.

A nearest-neighbour graph over a bounded sample is cut into parts of equal size
that sever few edges. A small classifier learns which parts hold the neighbours
of a vector. It puts every row into its most probable part and sends every query
to the several most probable ones, where exact inner products rank the
candidates (Dong et al., "Learning Space Partitions for Nearest Neighbor
Search", ICLR 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import checkpointed

#: Vectors that the graph and the classifier are made from, at most.
SAMPLE = 8_192
#: Share of a query's neighbours that the parts searched for it should hold, by the classifier's estimate.
COVERAGE = 0.95
#: Parts that the space is cut into. Vectors in clear clusters gain from more of them.
PARTS = 16
#: Distinct vectors compared together in one task.
BLOCK = 20_000
GRAPH_NEIGHBOURS = 12


class Router(NamedTuple):
    """Softmax regression from a vector's direction to parts."""

    weights: np.ndarray

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        raw = _features(vectors) @ self.weights
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)


def _features(vectors: np.ndarray) -> np.ndarray:
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([units * np.sqrt(vectors.shape[1]), np.ones((len(vectors), 1))])


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k other vectors with the largest inner product, for each vector."""
    found = []
    for at in range(0, len(vectors), 1024):
        scores = vectors[at : at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Halve the graph again and again where it hangs together least, at the median of its slowest mode."""
    n, k = graph.shape
    a, b = np.repeat(np.arange(n), k), graph.reshape(-1)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    part = np.zeros(n, np.int64)
    for _ in range(int(np.log2(parts))):
        inside = part[a] == part[b]
        x, y = a[inside], b[inside]
        degree = np.sqrt(np.bincount(x, minlength=n) + 1e-9)
        groups = part.max() + 1
        total = np.bincount(part, degree**2, groups)
        # Power iteration in all groups at once, from the direction in which a group spreads most.
        mode = np.zeros(n)
        for g in range(groups):
            own = vectors[part == g] - vectors[part == g].mean(axis=0)
            mode[part == g] = own @ np.linalg.svd(own, full_matrices=False)[2][0]
        for _ in range(60):
            mode -= degree * (np.bincount(part, mode * degree, groups) / total)[part]
            mode = mode + np.bincount(x, mode[y] / (degree[x] * degree[y]), n)
            mode /= np.sqrt(np.bincount(part, mode**2, groups) + 1e-300)[part]
        order = np.lexsort((mode / degree, part))
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        starts = np.searchsorted(part[order], np.arange(groups))
        sizes = np.bincount(part, minlength=groups)
        part = 2 * part + (rank - starts[part] >= sizes[part] // 2)
    return part


def fit_router(vectors: np.ndarray, parts: int, steps: int = 300) -> Router:
    """Learn the parts that hold each sample vector's neighbours, itself included."""
    if len(vectors) <= max(GRAPH_NEIGHBOURS, parts) or parts < 2:
        return Router(np.zeros((vectors.shape[1] + 1, 1)))
    graph = neighbour_graph(vectors, GRAPH_NEIGHBOURS)
    part = balanced_parts(vectors, graph, parts)
    wanted = np.zeros((len(vectors), parts))
    for own in np.column_stack([np.arange(len(vectors)), graph]).T:
        np.add.at(wanted, (np.arange(len(vectors)), part[own]), 1 / (GRAPH_NEIGHBOURS + 1))
    inputs = _features(vectors)
    router = Router(np.zeros((inputs.shape[1], parts)))
    mean, square = np.zeros_like(router.weights), np.zeros_like(router.weights)
    for step in range(1, steps + 1):  # Adam on the cross-entropy
        slope = inputs.T @ (router.chances(vectors) - wanted) / len(vectors) + 1e-4 * router.weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        router.weights[:] -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return router


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _searched(chances: np.ndarray, coverage: float) -> list[np.ndarray]:
    """The most probable parts of each row, two at least, until they cover enough."""
    order = np.argsort(-chances, axis=1)
    sums = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1)
    return [row[: max(2, 1 + int(np.searchsorted(s, coverage)))] for row, s in zip(order, sums, strict=True)]


def _rank(k: int):
    """One row for each query: the vectors nearest to it in this part, with their ids and scores."""
    def rank(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            vectors, wanted = np.stack(rows["vector"]).astype(np.float64), np.stack(queries["vector"]).astype(np.float64)
            lowest, ids, query_ids = rows["ids"].str[0].to_numpy(), rows["ids"].to_numpy(), queries["query_id"].to_numpy()
            for at in range(0, len(wanted), 256):
                scores = wanted[at : at + 256] @ vectors.T
                least = np.partition(scores, -min(k + 1, len(vectors)), axis=1)[:, -min(k + 1, len(vectors))]
                for i, (own, floor) in enumerate(zip(scores, least, strict=True)):
                    near = np.flatnonzero(own >= floor - 1e-12 * abs(floor))
                    exact = (vectors[near] * wanted[at + i]).sum(axis=1)  # the same sum wherever a vector stands
                    best = np.lexsort((lowest[near], -exact))[: k + 1]
                    each = sorted((-float(exact[j]), int(vec_id)) for j in best for vec_id in ids[near[j]] if vec_id != query_ids[at + i])[:k]
                    found.append((query_ids[at + i], [-score for score, _ in each], [vec_id for _, vec_id in each]))
        return pd.DataFrame(found, columns=["query_id", "scores", "ids"])

    return rank


def _fitted(drawn: DataFrame, parts: int, size: int) -> Router:
    """The router of a bounded sample (vector), fitted in one task so that the driver only gets its weights."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = np.concatenate([np.zeros((0, size)), *[_matrix(b["vector"]) for b in batches if len(b)]])
        yield pa.RecordBatch.from_arrays([pa.array(list(fit_router(vectors, parts).weights), pa.list_(pa.float64()))], ["weights"])

    return Router(np.array([r["weights"] for r in drawn.coalesce(1).mapInArrow(fit, "weights ARRAY<DOUBLE>").collect()]))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, parts: int = PARTS, sample: int = SAMPLE, coverage: float = COVERAGE) -> DataFrame:
    """The k rows (vec_id, embedding) with the largest inner product for each query.

    Returns query_id, rank (from 1), vec_id and score in double precision, ties
    to the smaller vec_id. A row is no neighbour of the query with its own
    vec_id. Vectors that are null, empty, all zero or hold null or non-finite
    values take no part, nor do those of another length than most. Copies of a
    vector are compared once: only the k + 1 smallest ids of each can be wanted.
    """
    def usable(frame: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(finite & F.exists(vector, lambda x: x != 0))

    rows, queries = usable(rows), usable(queries)
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").take(1)
    size = lengths[0]["size"] if lengths else 0
    rows, queries = rows.where(F.size("vector") == size), queries.where(F.size("vector") == size)
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).groupBy("vector").agg(
        F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = checkpointed(distinct)
    router = _fitted(distinct.orderBy(F.xxhash64(F.col("ids")[0])).limit(sample).select("vector"), parts, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.chances(_matrix(batch["vector"])).argmax(axis=1) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32())], ["vector", "ids", "part"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = _searched(router.chances(_matrix(batch["vector"])), coverage) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tolist() for x in chosen], pa.list_(pa.int32()))], ["query_id", "vector", "parts"])

    placed = checkpointed(distinct.select("vector", "ids").mapInArrow(place, "vector ARRAY<DOUBLE>, ids ARRAY<LONG>, part INT"))
    blocks = {r["part"]: r["count"] // BLOCK + 1 for r in placed.groupBy("part").count().collect()}
    if not blocks:
        return placed.sparkSession.createDataFrame([], "query_id LONG, rank INT, vec_id LONG, score DOUBLE")
    in_part = F.create_map(*[F.lit(x) for item in blocks.items() for x in item])
    placed = placed.withColumn("block", F.pmod(F.xxhash64(F.col("ids")[0]), in_part[F.col("part")]).cast("int"))
    routed = queries.withColumnRenamed("vec_id", "query_id").mapInArrow(route, "query_id LONG, vector ARRAY<DOUBLE>, parts ARRAY<INT>")
    routed = routed.select("query_id", "vector", F.explode("parts").alias("part")).where(F.col("part").isin(*blocks)).select(
        "query_id", "vector", "part", F.explode(F.sequence(F.lit(0), (in_part[F.col("part")] - 1).cast("int"))).alias("block"))
    found = routed.groupBy("part", "block").cogroup(placed.groupBy("part", "block")).applyInPandas(
        _rank(k), "query_id LONG, scores ARRAY<DOUBLE>, ids ARRAY<LONG>")
    # A row for each query and part; a query's rows are merged where they meet, and only its k nearest are written out.
    found = found.select("query_id", F.transform("scores", lambda x: -x).alias("far"), F.col("ids").alias("vec_id"))
    merged = found.groupBy("query_id").agg(F.flatten(F.collect_list(F.arrays_zip("far", "vec_id"))).alias("near"))
    best = merged.select("query_id", F.posexplode(F.slice(F.array_sort("near"), 1, k)).alias("rank", "near"))
    return best.select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score"))
