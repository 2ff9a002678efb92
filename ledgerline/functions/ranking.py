"""Ordering helpers: top-k and gap-free ranks over a whole table.

A window with no partition sorts everything in one task, which does not
survive a table with billions of rows. ``global_rank`` instead range-partitions
the sort over the cluster, counts rows per sorted partition, and adds each
partition's offset: only one row per partition (a size bounded by the
partition count) is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_dir


def _row_hash(df: DataFrame):
    """A deterministic per-row hash used as the last sort key.

    Range partitioning keeps equal sort keys together; with this tie-break a
    value repeated by a third of all rows still splits across partitions.
    """
    return F.xxhash64(*[F.col(c) for c in df.columns])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based int ``rank``.

    The limit is planned as ``TakeOrderedAndProject``: each task keeps its
    own top ``k`` and only those reach the final merge, so ranking the ``k``
    survivors in one task is bounded work.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Gap-free 1-based ``rank`` (bigint) of every row by ``order``, computed distributed.

    ``order`` must make the order total, or tied rows must be interchangeable.
    The sorted rows are checkpointed to the shared checkpoint folder, which
    fixes partition contents and ids for both the count and the final read.
    """
    shared_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order, _row_hash(df))
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    offsets = per_part.select(
        "_pid", "_base",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    ranked = sorted_rows.join(F.broadcast(offsets), "_pid")
    out_cols = [c for c in df.columns]
    return ranked.select(
        (F.col("_off") + F.col("_mid") - F.col("_base") + 1).cast("bigint").alias(rank_col),
        *out_cols,
    )


def positions_within(df: DataFrame, group_cols: Sequence[str], order_col: str,
                     pos_col: str = "pos", size_col: str = "group_size") -> DataFrame:
    """1-based position of each row within its group by ``order_col``, plus the group size.

    Skew-safe: rows are range-partitioned on (group, order), so one group
    holding a third of all rows is spread over many sorted partitions instead
    of one task. Per (partition, group) counts, one row each, give every
    slice its offset within the group; the window that accumulates them runs
    over at most one row per partition a group spans. Rows with equal
    (group, order) values may swap positions, so callers must only rely on
    the values found at a position.
    """
    shared_dir(df.sparkSession)
    g = list(group_cols)
    sorted_rows = (
        df.orderBy(*[F.col(c).asc_nulls_first() for c in g], F.col(order_col).asc_nulls_first(), _row_hash(df))
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    keys = [f"_g{i}" for i in range(len(g))]
    slices = sorted_rows.groupBy(F.col("_pid").alias("_spid"), *[F.col(c).alias(k) for c, k in zip(g, keys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    by_group = Window.partitionBy(*keys).orderBy("_spid")
    slices = slices.select(
        "_spid", *keys, "_base",
        F.coalesce(F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_size"),
    )
    # Group keys may be NULL (a group of their own), so the join is null-safe.
    cond = [F.col("_pid") == F.col("_spid"), *[F.col(c).eqNullSafe(F.col(k)) for c, k in zip(g, keys)]]
    return sorted_rows.join(slices, cond).select(
        *df.columns,
        (F.col("_off") + F.col("_mid") - F.col("_base") + 1).cast("bigint").alias(pos_col),
        F.col("_size").cast("bigint").alias(size_col),
    )

