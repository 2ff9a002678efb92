"""Vector searches against brute force, on made-up vectors with ties, copies and unusable rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import partition_search, tree_search

SCHEMA = "vec_id long, vector array<double>, score string"


def _vectors(spark, rows: np.ndarray):
    odd = [(9000, None), (9001, []), (9002, [float("nan")] * rows.shape[1]), (9003, [None] * rows.shape[1])]
    return spark.createDataFrame([(i, row.tolist(), "x") for i, row in enumerate(rows)] + [(i, row, "x") for i, row in odd], SCHEMA)


def _whole(table):
    return table.withColumn("vector", F.transform("vector", lambda x: x.try_cast("long")))


def _nearest(rows: np.ndarray, query: int, count: int) -> list[int]:
    scores = rows @ rows[query]
    return [i for i in np.lexsort((np.arange(len(rows)), -scores)).tolist() if i != query][:count]


def test_tree_search_is_exact(spark):
    rows = np.floor(np.random.default_rng(3).normal(size=(600, 8)) * 6)
    rows[100:300] = rows[100]
    table = _whole(_vectors(spark, rows))
    found = tree_search.largest_products(table, table.where("vec_id % 40 = 0 OR vec_id > 8999"), count=5, block_rows=150).toPandas()
    assert found["query_id"].nunique() == 15
    for query, matches in found.sort_values("rank").groupby("query_id"):
        assert matches["vec_id"].tolist() == _nearest(rows, query, 5)


def test_node_pairs_are_skipped():
    centres = np.random.default_rng(1).normal(size=(20, 8)) * 50
    rows = np.repeat(centres, 100, axis=0) + np.random.default_rng(2).normal(size=(2000, 8))
    search = tree_search.DualSearch(rows[::50], np.arange(2000)[::50], rows, np.arange(2000), 5)
    search.run()
    assert search.compared < 40 * 2000 / 2


def test_products_beyond_doubles_are_exact(spark):
    base = 3_000_000_001
    table = spark.createDataFrame([(0, [base, 1]), (1, [base, 1]), (2, [base, 2]), (3, [base, 3]), (4, [base, 0]), (5, [1])], "vec_id long, vector array<long>")
    found = tree_search.largest_products(table, table.where("vec_id = 0"), count=3).collect()
    assert [(row["vec_id"], row["score"]) for row in found] == [(3, base**2 + 3), (2, base**2 + 2), (1, base**2 + 1)]


def test_partition_search_finds_most(spark):
    draw = np.random.default_rng(4)
    rows = np.repeat(draw.normal(size=(30, 16)), 50, axis=0) + draw.normal(size=(1500, 16)) * 0.4
    rows[:200] = rows[0]
    table = _vectors(spark, rows)
    found = partition_search.nearest_vectors(table, table.where("vec_id % 30 = 0"), count=10, block_rows=100).toPandas()
    hits = [len(set(matches["vec_id"]) & set(_nearest(rows, query, 10))) for query, matches in found.groupby("query_id")]
    assert len(hits) == 50 and sum(hits) >= 0.9 * 500


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert tree_search.largest_products(_whole(empty), _whole(empty)).count() == 0
    assert partition_search.nearest_vectors(empty, empty).count() == 0
