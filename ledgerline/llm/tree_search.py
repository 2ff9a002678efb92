"""Exact search for the largest inner products with a pair of cover trees.

Vectors and queries are both kept in trees whose nodes know a centre and a covering radius. A vector node's radius
bounds its products with each query of a query node, so the pair is skipped once each of these queries has enough
better matches. Queries meet the nearest vectors first, whose products then rule out most of the rest.
Vectors are dealt into blocks of bounded size, and each block meets each block of queries in one task; the best
matches of all blocks are merged at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.vectors import best_rows, ranked

LEAF = 256
QUERY_LEAF = 128
BRANCHES = 12
#: Whole numbers up to here are exact in doubles.
EXACT = 2.0**53


@dataclass
class Node:
    """Vectors within `radius` of `centre`. A leaf has rows and no children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> Node:
    """A tree over the given rows: each child covers the vectors nearest to its centre.

    Centres are picked farthest first until they cover the node at half its radius, or number BRANCHES.
    """
    centre = vectors[rows].mean(axis=0)
    distance = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(centre, float(distance.max(initial=0.0)), rows)
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=np.int64)
    following = int(distance.argmax())
    for branch in range(BRANCHES):
        apart = np.linalg.norm(vectors[rows] - vectors[rows[following]], axis=1)
        closer = apart < nearest
        nearest[closer], owner[closer] = apart[closer], branch
        following = int(nearest.argmax())
        if nearest[following] <= node.radius / 2:
            break
    node.children = [cover_tree(vectors, rows[owner == branch], leaf) for branch in np.unique(owner)]
    return node


class DualSearch:
    """Finds each query's `count` largest products by descending a query tree and a vector tree together."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int):
        self.exact_queries, self.query_ids, self.exact_vectors, self.ids, self.count = queries, query_ids, vectors, ids, count
        self.queries, self.vectors = queries.astype(float), vectors.astype(float)
        self.lengths = np.linalg.norm(self.queries, axis=1)
        self.large = self.lengths.max(initial=0) * np.linalg.norm(self.vectors, axis=1).max(initial=0) >= EXACT
        self.found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in queries]
        self.worst = np.full(len(queries), -np.inf)
        self.compared = 0

    def run(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and ids of each query's matches, best first."""
        vectors, queries = cover_tree(self.vectors, np.arange(len(self.vectors))), [cover_tree(self.queries, np.arange(len(self.queries)), QUERY_LEAF)]
        while queries:
            query = queries.pop()
            queries += query.children
            if not query.children:
                self._descend(query.rows, vectors)
        return self.found

    def _bounds(self, rows: np.ndarray, nodes: list[Node]) -> np.ndarray:
        """The most that each query's product with a vector of each node can be (a row for each node)."""
        centres, radii = np.stack([node.centre for node in nodes]), np.array([node.radius for node in nodes])
        most = centres @ self.queries[rows].T + radii[:, None] * self.lengths[rows]
        return most + 1e-9 * (1 + np.abs(most) + np.linalg.norm(centres, axis=1)[:, None] * self.lengths[rows])

    def _descend(self, rows: np.ndarray, node: Node) -> None:
        """Compare a group of near queries with the vectors of a node, as far as these can be among their best."""
        if not node.children:
            self._compare(rows, node)
            return
        bounds = self._bounds(rows, node.children)
        for child in np.argsort(-bounds.max(axis=1)):
            open_ones = rows[bounds[child] >= self.worst[rows]]
            if len(open_ones):
                self._descend(open_ones, node.children[child])

    def _compare(self, rows: np.ndarray, node: Node) -> None:
        if self.large:
            scores = self.exact_queries[rows] @ self.exact_vectors[node.rows].T
        else:
            scores = (self.queries[rows] @ self.vectors[node.rows].T).astype(np.int64)
        self.compared += scores.size
        for at in np.flatnonzero(scores.max(axis=1) >= self.worst[rows]):
            row, products = rows[at], scores[at]
            best, ids = self.found[row]
            open_ones = self.ids[node.rows] != self.query_ids[row]
            if len(best) == self.count:
                open_ones &= products >= best[-1]
            best, ids = np.concatenate([best, products[open_ones]]), np.concatenate([ids, self.ids[node.rows[open_ones]]])
            kept = best_rows(best, ids, self.count)
            best, ids = self.found[row] = best[kept], ids[kept]
            if len(best) == self.count:
                self.worst[row] = best[-1]


def largest_products(vectors: DataFrame, queries: DataFrame, *, count: int = 5, block_rows: int = 65_536) -> DataFrame:
    """The `count` vectors with the largest inner product for each query, equal products by smaller vec_id.

    Both tables have vec_id and vector, an array of whole numbers (long). A query never matches its own vec_id.
    Vectors that are NULL, empty or hold NULL take no part, and vectors of different lengths never match. Products
    are exact as long as they fit into a long. Returns query_id, rank, vec_id and score (long).
    """
    def searched(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        found = DualSearch(np.stack(right["vector"]), right["vec_id"].to_numpy(), np.stack(left["vector"]), left["vec_id"].to_numpy(), count).run()
        return pd.DataFrame({"query_id": np.repeat(right["vec_id"].to_numpy(), [len(ids) for _, ids in found]),
                             "vec_id": np.concatenate([ids for _, ids in found]), "score": np.concatenate([scores for scores, _ in found])})

    whole = (F.size("vector") > 0) & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    sides = [side.select("vec_id", "vector").where(whole & F.col("vec_id").isNotNull()).withColumn("size", F.size("vector")) for side in (vectors, queries)]
    blocks, query_blocks = (max(1, -(-side.count() // block_rows)) for side in sides)

    def dealt(side: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))).select("size", "block", "query_block", "vec_id", "vector"))

    keys = ["size", "block", "query_block"]
    matches = (dealt(sides[0], "block", blocks, "query_block", query_blocks).groupBy(*keys)
               .cogroup(dealt(sides[1], "query_block", query_blocks, "block", blocks).groupBy(*keys))
               .applyInPandas(searched, "query_id long, vec_id long, score long"))
    return ranked(matches, count)
