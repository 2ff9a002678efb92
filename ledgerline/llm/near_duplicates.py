"""Near-duplicate groups of documents, found with HyperMinHash registers and confirmed on whole shingle sets.

Every text becomes the set of its runs of five words. Per register, an independent hash of the set keeps its
minimum as the number of leading zeros plus a few mantissa bits. Bands of registers that agree propose pairs;
the registers then estimate their similarity, corrected for registers that agree by chance, and only likely
pairs are confirmed on the texts themselves.

A group of thousands of similar texts never yields all its pairs. First every document is compared with a few
drawn members of its band buckets, which joins most of a group at a linear cost. Then only documents outside a
bucket's largest group are left open: blocks of them are compared with blocks of the bucket in one task each,
which reports no more links than it takes to join groups. So no link between two groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ledgerline.llm.storage import connected, kept, tidied
from ledgerline.llm.text import byte_words, mixed, shingle_set

BANDS = 24
BAND_ROWS = 5
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
TURNS = 2
BLOCK = 1500
FACTORS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | np.uint32(1)
SHIFTS = mixed(np.arange(REGISTERS + 1, 2 * REGISTERS + 1, dtype=np.uint64)).astype(np.uint32)[:, None]


def registers(shingles: np.ndarray) -> np.ndarray:
    """Per register: leading zeros of the smallest 32-bit hash, and the MANTISSA_BITS bits after its first one."""
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    low = shingles.astype(np.uint32)
    for start in range(0, len(low), 1024):
        np.minimum(least, (low[start:start + 1024] * FACTORS + SHIFTS).min(axis=1), out=least)
    bits = np.frexp(least.astype(np.float64))[1].astype(np.int64)
    after = (least.astype(np.int64) << (32 - bits)) & 0x7FFFFFFF
    return ((32 - bits) << MANTISSA_BITS | after >> (31 - MANTISSA_BITS)).astype(np.uint16)


def estimated_similarity(first: np.ndarray, second: np.ndarray, first_size: np.ndarray, second_size: np.ndarray) -> np.ndarray:
    """Share of equal registers, less what sets of these sizes agree on by chance after compression."""
    chance = 0.72 * first_size * second_size / (first_size + second_size) ** 2.0 / 2**MANTISSA_BITS
    return ((first == second).mean(axis=1) - chance) / (1 - chance)


def _words_key(text: str | None) -> bytes | None:
    words = byte_words(text)
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = (shingle_set(text) for text in batch["text"])
        signed = [(len(found), registers(found).tobytes() if len(found) else None) for found in sets]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "words_key": [_words_key(text) for text in batch["text"]],
                            "n_shingles": [n for n, _ in signed], "registers": [r for _, r in signed]})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        same = [key == _words_key(text) for key, text in zip(batch["words_key"], batch["text"])]
        found = batch[np.array(same, dtype=bool)]
        yield pd.DataFrame({"node": found["node"], "shingles": [shingle_set(text).tobytes() for text in found["text"]]})


@pandas_udf(DoubleType())
def _estimate(first: pd.Series, second: pd.Series, first_size: pd.Series, second_size: pd.Series) -> pd.Series:
    one, other = (np.frombuffer(b"".join(side), dtype=np.uint16).reshape(-1, REGISTERS) for side in (first, second))
    return pd.Series(estimated_similarity(one, other, first_size.to_numpy(float), second_size.to_numpy(float)))


def _confirmed(percent: int):
    @pandas_udf("boolean")
    def confirm(first: pd.Series, second: pd.Series) -> pd.Series:
        def similar(one: bytes, other: bytes) -> bool:
            a, b = np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
            shared = len(a) + len(b) - len(np.union1d(a, b))
            return 100 * shared >= percent * (len(a) + len(b) - shared)
        return pd.Series([similar(*pair) for pair in zip(first, second)], dtype=bool)
    return confirm


def _hubs(members: DataFrame, turn: int) -> DataFrame:
    """One member of each band bucket that spans several groups, another one each turn."""
    drawn = F.min_by(F.struct("node", "label"), F.xxhash64("node", "bucket", F.lit(turn)))
    return (members.groupBy("bucket").agg(drawn.alias("hub"), F.min("label").alias("low"), F.max("label").alias("high"))
            .where("low < high").select("bucket", F.col("hub.node").alias("other"), F.col("hub.label").alias("other_label")))


def _open_comparisons(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents outside their bucket's largest group, and whole buckets, dealt into blocks that meet in one task.

    Buckets of more than BLOCK documents are split; smaller ones share a task with others.
    """
    counts = (members.groupBy("bucket", "label").count().groupBy("bucket")
              .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("groups"), F.sum("count").alias("size"), F.max("count").alias("most"))
              .where("groups > 1"))
    rows = kept(members.join(counts, "bucket"), "open")
    tasks = rows.count() // BLOCK + 1
    alone = F.col("size") > BLOCK
    outer, inner = (F.ceil(F.when(alone, size).otherwise(1) / BLOCK).cast("int") for size in (F.col("size") - F.col("most"), F.col("size")))
    task = F.when(alone, F.col("bucket")).otherwise(F.pmod(F.xxhash64("bucket"), F.lit(tasks)))
    drawn = F.xxhash64("node", "bucket")

    def dealt(side: DataFrame, own: str, own_parts: Column, other: str, other_parts: Column) -> DataFrame:
        return (side.select("node", "label", task.alias("task"), F.pmod(drawn, own_parts).cast("int").alias(own), F.explode(F.sequence(F.lit(0), other_parts - 1)).alias(other))
                .select("task", "outer", "inner", "node", "label").distinct())

    return dealt(rows.where("label != main"), "outer", outer, "inner", inner), dealt(rows, "inner", inner, "outer", outer)


def _joining_links(percent: int):
    """Links between documents of two blocks, as few as join the same groups as all of their links would."""
    def compare(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []})
        sets = [np.frombuffer(one, dtype=np.uint64) for one in right["shingles"]]
        sizes = np.array([len(one) for one in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], np.repeat(np.arange(len(sets)), sizes)[order]
        labels, links, above = right["label"].to_numpy(), [], {}

        def top(label: int) -> int:
            while above.get(label, label) != label:
                label = above[label]
            return label

        for label, one in zip(left["label"], left["shingles"]):
            own = np.frombuffer(one, dtype=np.uint64)
            low, high = np.searchsorted(every, own), np.searchsorted(every, own, side="right")
            spread = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
            shared = np.bincount(owner[spread], minlength=len(sets))
            for other in np.unique(labels[100 * shared >= percent * (len(own) + sizes - shared)]).tolist():
                if top(label) != top(other):
                    above[top(label)] = top(other)
                    links.append((label, other))
        return pd.DataFrame(links, columns=["a", "b"])
    return compare


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (node, label) after joining those whose labels are linked."""
    lower = connected(links).select(F.col("node").alias("label"), F.col("label").alias("lower"))
    return kept(groups.join(lower, "label", "left").select("node", F.coalesce("lower", "label").alias("label")), "groups")


def near_duplicate_groups(documents: DataFrame, *, percent: int = 85) -> DataFrame:
    """Group documents (doc_id, text) whose sets of five-word runs overlap by `percent` of their union or more.

    Returns one row per doc_id: n_shingles (size of its set), component_id (smallest doc_id reachable over
    links), kept (whether it is that document). Words are runs without ASCII white space, A-Z in lower case.
    A text of fewer than five words counts as one run. NULL and blank texts have an empty set and stay alone.
    Rows without doc_id are left out. If an id comes with several texts, one of them stands for it.
    """
    least = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = kept(texts.mapInPandas(tidied(_signed), f"doc_id {id_type}, words_key binary, n_shingles long, registers binary")
                  .groupBy("doc_id").agg(F.min(F.struct("words_key", "n_shingles", "registers")).alias("one"))
                  .select("doc_id", "one.*"), "signatures")
    nodes = (signed.where("words_key IS NOT NULL").groupBy("words_key")
             .agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("one"))
             .select("words_key", F.col("one.doc_id").alias("node"), "one.n_shingles", "one.registers"))
    nodes = kept(nodes, "nodes")
    width = BAND_ROWS * 2
    buckets = nodes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("registers", i * width + 1, F.lit(width))))).alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = kept(buckets.join(crowded, "bucket", "left_semi").select("bucket", "node"), "buckets")
    named = nodes.join(shared.select("node").distinct(), "node")
    named = kept(named, "candidates")
    sets = kept(texts.join(named.select("node", "words_key"), F.col("doc_id") == F.col("node"))
                .select("node", "words_key", "text").mapInPandas(tidied(_sets), f"node {id_type}, shingles binary")
                .dropDuplicates(["node"]), "sets")
    groups = named.select("node", F.col("node").alias("label"))
    by_side = [named.select(F.col("node").alias(side), F.col("registers").alias(f"{side}_registers"), F.col("n_shingles").alias(f"{side}_size")) for side in "ab"]
    set_of = [sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab"]
    for turn in range(TURNS):
        members = shared.join(groups, "node")
        pairs = members.join(_hubs(members, turn), "bucket").where("label != other_label").select(
            F.col("node").alias("a"), F.col("other").alias("b"), F.col("label").alias("a_label"), F.col("other_label").alias("b_label")).distinct()
        likely = (pairs.join(by_side[0], "a").join(by_side[1], "b")
                  .withColumn("estimate", _estimate("a_registers", "b_registers", "a_size", "b_size")).where(F.col("estimate") >= least))
        best = likely.groupBy("a").agg(F.max(F.struct("estimate", "b", "a_label", "b_label")).alias("best")).select("a", "best.*")
        links = best.join(set_of[0], "a").join(set_of[1], "b").where(_confirmed(percent)("a_set", "b_set"))
        groups = _joined(groups, links.select(F.col("a_label").alias("a"), F.col("b_label").alias("b")))
    outsiders, whole = (side.join(sets, "node").toDF("node", "task", "outer", "inner", "label", "shingles") for side in _open_comparisons(shared.join(groups, "node")))
    keys = ["task", "outer", "inner"]
    links = outsiders.groupBy(*keys).cogroup(whole.groupBy(*keys)).applyInPandas(_joining_links(percent), f"a {id_type}, b {id_type}")
    groups = _joined(groups, links)
    named_groups = nodes.select("words_key", "node").join(groups, "node", "left").select("words_key", F.coalesce("label", "node").alias("found"))
    return (signed.join(named_groups, "words_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
