"""Approximate nearest-neighbour search over learned partitions.

The neighbour graph of a sample is cut into parts of equal size with few edges between them. A small classifier
learns which parts hold a vector's neighbours. Every vector is stored in its most probable part, and a query is
compared with all vectors of its several most probable parts. How many that takes is measured on the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.text import bounded_sample
from ledgerline.llm.vectors import best_rows, ranked, usable

NEIGHBOURS = 10
SLACK = 1.1


def neighbour_graph(vectors: np.ndarray, count: int = NEIGHBOURS) -> np.ndarray:
    """Row numbers of each vector's nearest others by inner product."""
    count = min(count, len(vectors) - 1)
    rows = []
    for at in range(0, len(vectors), 512):
        scores = vectors[at:at + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        rows.append(np.argpartition(-scores, max(count - 1, 0), axis=1)[:, :count])
    return np.concatenate(rows)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Part of each graph node: equal halves along the main direction, again and again, then moves to neighbours.

    A node moves to the part that holds most of its neighbours while that part has room.
    """
    part = np.zeros(len(vectors), dtype=np.int64)
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        groups.sort(key=len)
        rows = groups.pop()
        direction = np.linalg.svd(vectors[rows][:2000] - vectors[rows].mean(axis=0), full_matrices=False)[2][0]
        order = rows[np.argsort(vectors[rows] @ direction, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for number, rows in enumerate(groups):
        part[rows] = number
    sizes, room = np.bincount(part, minlength=parts), SLACK * len(vectors) / parts + 1
    for _ in range(rounds):
        moved = 0
        for node, near in enumerate(graph):
            votes = np.bincount(part[near], minlength=parts)
            best = int(np.where(sizes < room, votes, -1).argmax())
            if votes[best] > votes[part[node]]:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
                moved += 1
        if moved * 100 < len(vectors):
            break
    return part


def fit_router(vectors: np.ndarray, targets: np.ndarray, steps: int = 400) -> np.ndarray:
    """Softmax weights (offset last) from a vector to the share of its neighbours in each part."""
    rows = np.hstack([vectors, np.ones((len(vectors), 1))])
    weights = ahead = np.zeros((rows.shape[1], targets.shape[1]))
    rate = 4 / max(float((rows**2).sum(axis=1).mean()), 1e-12) * min(targets.shape[1], 8)
    for step in range(steps):
        logits = rows @ ahead
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = rows.T @ (chance / chance.sum(axis=1, keepdims=True) - targets) / len(rows)
        following = ahead - rate * slope
        ahead, weights = following + step / (step + 3) * (following - weights), following
    return weights


@dataclass(frozen=True)
class Router:
    """Weights of the classifier and how many parts a query is sent to."""

    weights: np.ndarray
    probes: int

    def parts(self, vector: Column, probes: int) -> Column:
        """The `probes` most probable parts of a vector, best first."""
        weights = self.weights

        @pandas_udf("array<int>")
        def routed(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(likely_parts(np.stack(vectors), weights, probes)))
        return routed(vector)


def likely_parts(vectors: np.ndarray, weights: np.ndarray, probes: int) -> np.ndarray:
    return np.argsort(-(vectors @ weights[:-1] + weights[-1]), axis=1, kind="stable")[:, :probes].astype(np.int32)


def fit(vectors: DataFrame, *, most_vectors: int = 8_000, parts: int = 32, recall: float = 0.97) -> Router:
    """Learn parts from usable vectors (vec_id, vector) of one length, at most about `most_vectors` by id hash.

    Queries go to as many parts as the sample needs to find `recall` of its neighbours.
    """
    rows = bounded_sample(vectors, "vec_id", most_vectors).select("vector").toPandas()
    if len(rows) < 2 * parts:
        return Router(np.zeros((len(rows["vector"].iloc[0]) + 1 if len(rows) else 1, 1)), 1)
    sample = np.stack(rows["vector"]).astype(float)
    graph = neighbour_graph(sample)
    part = balanced_parts(sample, graph, parts)
    targets = np.stack([np.bincount(part[[node, *near]], minlength=parts) for node, near in enumerate(graph)]) / (graph.shape[1] + 1)
    weights = fit_router(sample, targets)
    order = likely_parts(sample, weights, parts)
    stored = order[:, 0]
    place = np.argsort(order, axis=1)
    needed = np.sort(np.take_along_axis(place, stored[graph], axis=1).ravel())
    return Router(weights, int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, *, count: int = 20, block_rows: int = 8192, router: Router | None = None) -> DataFrame:
    """About the `count` vectors with the largest inner product for each query, equal products by smaller vec_id.

    Both tables have vec_id and vector (array of doubles, all of one length). A query never matches its own
    vec_id. Vectors that are NULL, empty, zero or not finite take no part. Parts are split into blocks of about
    `block_rows`, so a part that many equal vectors share is searched by many tasks. Returns query_id, rank,
    vec_id and score.
    """
    fits = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    vectors, queries = (side.select("vec_id", "vector").where(fits) for side in (vectors, queries))
    router = router or fit(vectors)
    stored = vectors.withColumn("part", F.get(router.parts(F.col("vector"), 1), F.lit(0)))
    blocks = {row["part"]: -(-row["count"] // block_rows) for row in stored.groupBy("part").count().collect()}
    if not blocks:
        blocks = {0: 1}
    split = F.get(F.array(*[F.lit(blocks.get(part, 1)) for part in range(max(blocks) + 1)]), F.col("part"))
    stored = stored.withColumn("block", F.pmod(F.xxhash64("vec_id"), split).cast("int"))
    asked = (queries.withColumn("part", F.explode(router.parts(F.col("vector"), router.probes)))
             .where(F.col("part") <= max(blocks)).withColumn("block", F.explode(F.sequence(F.lit(0), split - 1))))

    def compared(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        rows, ids, found = np.stack(left["vector"]), left["vec_id"].to_numpy(), []
        for at in range(0, len(right), 256):
            asking = right.iloc[at:at + 256]
            wanted = np.stack(asking["vector"])
            for query, vector, products in zip(asking["vec_id"], wanted, wanted @ rows.T):
                products[ids == query] = -np.inf
                worst = np.partition(products, max(len(products) - count, 0))[max(len(products) - count, 0)]
                near = np.flatnonzero((products >= worst - 1e-9 * (1 + abs(worst))) & (ids != query))
                exact = (rows[near] * vector).sum(axis=1)
                best = best_rows(exact, ids[near], count)
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": exact[best]}))
        return pd.concat(found)

    matches = (stored.select("part", "block", "vec_id", "vector").groupBy("part", "block")
               .cogroup(asked.select("part", "block", "vec_id", "vector").groupBy("part", "block"))
               .applyInPandas(compared, "query_id long, vec_id long, score double"))
    return ranked(matches, count)
