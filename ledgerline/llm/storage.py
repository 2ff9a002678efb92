"""Written intermediate tables, connected groups and tidy workers, for steps that run over several jobs."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.session import unique_dir


def kept(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared working folder and read from there, so nothing computes them again."""
    path = unique_dir(rows.sparkSession, "llm", name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def give_back_memory() -> None:
    """Return what this process has freed to the system; Python workers wait for their next task with all they hold."""
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidied(work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The same work on a partition's batches, whose Python worker gives back its memory at the end."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from work(batches)
        give_back_memory()
    return run


def connected(links: DataFrame) -> DataFrame:
    """(node, label) for every node of links (a, b); label is the smallest node of its connected group.

    Each round a node takes the smallest label next to it and then that label's own label, which halves long
    chains. Labels only get smaller, so the rounds end by themselves.
    """
    both = kept(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = kept(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("beyond"))
        following = kept(lower.join(jump, F.col("next") == F.col("at"), "left")
                         .select("node", "label", F.least("next", F.coalesce("beyond", "next")).alias("next")), "labels")
        labels = following.select("node", F.col("next").alias("label"))
        if following.where("next < label").isEmpty():
            return labels
