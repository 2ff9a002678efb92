"""A Merkle manifest of records: one digest for all of them, and for each record the proof that it belongs there.

Records of a group are the leaves of a tree in order of their id; the groups' roots are the leaves of one more tree.
A leaf's place follows from bitmaps of the ids, not from sorting the records: tasks build a 64-bit map for each
group and 64 neighbouring ids, equal ones are merged, and a directory of bit counts tells how many records come
before. Nodes then meet in slot arrays of bounded size, keyed by group and place, and each array takes several levels
of a tree at once, first up to the root and then down again with the proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.functions.ranking import global_rank, positions_within
from ledgerline.llm.storage import kept

RUN = 3
DIRECTORY_BITS = 12


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*columns: Column) -> Column:
    """Digest of a record: each value with its length in bytes before it, and a dash for NULL."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof give: each level's siblings are hashed with the digest in its place."""
    levels = F.filter(F.split(proof, " "), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda below, level: F.sha2(F.replace(level, F.lit("*"), below).cast("binary"), 256))


def siblings(proof: Column) -> Column:
    """The sibling digests of a proof, joined from the leaf up and from left to right."""
    return F.translate(proof, "* ", "")


def _places_before(counts: DataFrame, bits: int) -> DataFrame:
    """Adds `before`, the sum of n over earlier places `at` of the same tree.

    `bits` is how many low bits of `at` differ at all. Sums run over blocks of 2^12 places, then over the blocks.
    """
    block, single = F.shiftright("at", DIRECTORY_BITS), bits <= DIRECTORY_BITS
    within = Window.partitionBy("tree", *([] if single else [block])).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inner = counts.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0)))
    if single:
        return inner
    blocks = _places_before(counts.groupBy("tree", block.alias("at")).agg(F.sum("n").alias("n")), bits - DIRECTORY_BITS)
    blocks = blocks.select(F.col("tree").alias("block_tree"), F.col("at").alias("block"), F.col("before").alias("block_before"))
    return (inner.join(blocks, (F.col("tree") == F.col("block_tree")) & (block == F.col("block")))
            .select(*counts.columns, (F.col("before") + F.col("block_before")).alias("before")))


def with_places(records: DataFrame) -> DataFrame:
    """Adds to records (tree, id, leaf, ...) their `slot`, the number of the tree's records before each, and its `size`.

    Ids ascend, NULL first. Records that share an id follow each other in order of their leaf.
    """
    at = F.shiftright("id", 6)
    low, high = records.agg(F.coalesce(F.min(at), F.lit(0)), F.coalesce(F.max(at), F.lit(0))).first()
    placed = records.withColumn("at", F.coalesce(at, F.lit(low)))
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    maps = placed.groupBy("tree", "at").agg(F.coalesce(F.bit_or(bit), F.lit(0)).alias("bits"), F.count(F.lit(1)).alias("n"))
    directory = kept(_places_before(maps, ((low ^ high) & (2**64 - 1)).bit_length()), "directory")
    sizes = directory.groupBy("tree").agg(F.sum("n").alias("size"))
    directory = directory.join(sizes, "tree").withColumn("shared", F.bit_count("bits") != F.col("n"))
    rows = placed.join(directory.drop("n"), ["tree", "at"])
    lower = F.expr("bits & ~shiftleft(-1L, cast(id & 63 as int))")
    columns = [*records.columns, "slot", "size"]
    single = rows.where(~F.col("shared")).withColumn("slot", F.col("before") + F.bit_count(lower)).select(*columns)
    if directory.where("shared").isEmpty():
        return single
    order = rows.where("shared").withColumn("order", F.struct("id", "leaf"))
    order = positions_within(order, ["tree", "at"], "order", "position", "others")
    return single.unionByName(order.withColumn("slot", F.col("before") + F.col("position") - 1).select(*columns))


def _slot_array(nodes: pd.DataFrame, slots: int) -> list[list[str]]:
    """The nodes of each level, from the given ones up to the one that is left of `slots` slots or of the tree."""
    digests = np.empty(len(nodes), dtype=object)
    digests[nodes["slot"].to_numpy() % slots] = nodes["digest"].to_numpy()
    found, width, size = [digests.tolist()], 1, int(nodes["size"].iloc[0])
    while width < min(slots, size):
        below, width = found[-1], width * RUN
        found.append([sha256("".join(below[i:i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
    return found


def _raised(nodes: pd.DataFrame, slots: int) -> pd.DataFrame:
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "slot": nodes["slot"].iloc[:1] // slots,
                         "digest": _slot_array(nodes, slots)[-1], "size": -(-nodes["size"].iloc[:1] // slots)})


def _proved(nodes: pd.DataFrame, above: pd.DataFrame, slots: int) -> pd.DataFrame:
    """Adds each node's proof: its siblings up to the top of its slot array, then the proof of that top."""
    tree = _slot_array(nodes, slots)
    proofs = [above["proof"].iloc[0]]
    for level in reversed(tree[:-1]):
        parts = []
        for i in range(len(level)):
            first = i - i % RUN
            parts.append(f"{''.join(level[first:i])}*{''.join(level[i + 1:first + RUN])} {proofs[i // RUN]}")
        proofs = parts
    return nodes.assign(proof=np.array(proofs, dtype=object)[nodes["slot"].to_numpy() % slots])


def _array_of_slot(slots: int) -> Column:
    return F.expr(f"slot div {slots}").alias("array")


def _raise_to_roots(nodes: DataFrame, slots: int) -> list[DataFrame]:
    """The nodes (tree, slot, digest, size) after each round of slot arrays; at last each tree is one node."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 1) > 1:
        raised = rounds[-1].select("tree", "slot", "digest", "size").groupBy("tree", _array_of_slot(slots)).applyInPandas(
            lambda nodes: _raised(nodes, slots), "tree string, slot long, digest string, size long")
        rounds.append(kept(raised, "nodes"))
    return rounds


def _carry_down(rounds: list[DataFrame], proofs: DataFrame, slots: int) -> DataFrame:
    """Adds proofs to the first of the rounds, given those of the trees' roots (tree, slot, proof)."""
    for nodes in reversed(rounds[:-1]):
        schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema) + ", proof string"
        proofs = (nodes.groupBy("tree", _array_of_slot(slots)).cogroup(proofs.select("tree", "slot", "proof").groupBy("tree", "slot"))
                  .applyInPandas(lambda nodes, above: _proved(nodes, above, slots), schema))
    return proofs


def manifest(records: DataFrame, *, group: str, order: str, leaf: str, keep: Sequence[str] = (), levels: int = 6) -> DataFrame:
    """The root over all records, and for each record the proof that leads there.

    `group` names the column that sets trees apart (string; NULL is a group of its own and comes first, the others
    follow in byte order), `order` the id (an integer; NULL comes first, records that share an id follow each other
    by leaf), and `leaf` the record's digest (see `record_digest`). Three neighbouring nodes are hashed to one, level
    by level. Returns a row for each record, repeated ones included: the columns of `keep`, then leaf, subroot (of the
    group), root and proof. A proof has a word for each level, the siblings with `*` in the record's own place:
    `folded` gives the root again, `siblings` the digests alone. An empty table gives an empty result. A task holds
    slot arrays of 3^`levels` nodes.
    """
    slots = RUN**levels
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    named = records.select(tree.alias("tree"), F.col(order).cast("long").alias("id"), F.col(leaf).alias("leaf"), *[F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)])
    leaves = kept(with_places(kept(named, "leaves")).withColumnRenamed("leaf", "digest"), "leaves")
    rounds = _raise_to_roots(leaves, slots)
    subroots = kept(global_rank(rounds[-1].select("tree", "digest"), [F.col("tree")], "place"), "subroots")
    trees = subroots.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("slot"), "digest",
                            F.lit(subroots.count()).cast("long").alias("size"), F.col("tree").alias("name"))
    tops = _raise_to_roots(trees, slots)
    root = tops[-1].select("digest").first()
    ends = tops[-1].select("tree", "slot", F.lit("").alias("proof"))
    groups = kept(_carry_down(tops, ends, slots) if len(tops) > 1 else trees.withColumn("proof", F.lit("")), "groups")
    own = groups.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("slot"), "proof", F.col("digest").alias("subroot"))
    proved = _carry_down(rounds, own, slots) if len(rounds) > 1 else leaves.join(own.select("tree", "proof"), "tree")
    return (proved.join(own.select("tree", "subroot"), "tree")
            .select(*[F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)], F.col("digest").alias("leaf"), "subroot",
                    F.lit(root[0] if root else None).alias("root"), F.rtrim("proof").alias("proof")))
