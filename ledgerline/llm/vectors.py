"""Steps shared by the vector searches: usable vectors, and the best matches over all blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor empty and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def best_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, equal ones by smaller id."""
    if len(scores) > 4 * count:
        worst = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= worst)
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def ranked(matches: DataFrame, count: int) -> DataFrame:
    """The `count` best matches of each query over all blocks, with their rank from 1."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
