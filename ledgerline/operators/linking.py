"""Linked accounts: connected components of users sharing an email or a name in a country.

The link graph is kept bipartite (user ids on one side, shared keys on the
other), so a key shared by many ids costs one edge per id instead of all
pairs. Components are found by iterative minimum-label propagation: each
key takes the smallest label of its users, each user the smallest label of
its keys and then its label's own label (pointer jumping, which halves long
chains each round), until no label changes. Every step is a map-side-combined
``groupBy(...).min``; labels are checkpointed to the shared checkpoint
folder each round, which keeps the plan short and survives lost executors.
The final label of a component is its smallest user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_dir


def link_keys(stg_users_df: DataFrame) -> DataFrame:
    """Distinct (user_id, key) edges: cleaned email, or case-folded name with country."""
    users = stg_users_df.where(F.col("user_id").isNotNull())
    by_email = users.where(F.col("email").isNotNull()).select(
        "user_id", F.concat(F.lit("e\u0000"), F.col("email")).alias("key"))
    folded = F.lower(F.upper(F.col("name")))
    by_name = users.where(F.col("name").isNotNull() & F.col("country").isNotNull()).select(
        "user_id", F.concat(F.lit("n\u0000"), folded, F.lit("\u0000"), F.col("country")).alias("key"))
    return by_email.unionByName(by_name).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(user_id, label) for every user in ``edges``; label = smallest user id of its component.

    Labels only get smaller, so the rounds end by themselves.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("user_id").distinct().withColumn("label", F.col("user_id")).checkpoint(eager=True)
    while True:
        key_label = edges.join(labels, "user_id").groupBy("key").agg(F.min("label").alias("kl"))
        proposed = edges.join(key_label, "key").groupBy("user_id").agg(F.min("kl").alias("nl"))
        spread = labels.join(proposed, "user_id", "left").select(
            "user_id", "label", F.least("label", F.coalesce("nl", "label")).alias("next"))
        # Pointer jumping: a user also takes its new label's own new label, halving chains each round.
        parents = spread.select(F.col("user_id").alias("parent"), F.col("next").alias("parent_next"))
        updated = (spread.join(parents, spread["next"] == parents["parent"], "left")
                   .select("user_id", F.least("next", F.coalesce("parent_next", "next")).alias("next"), "label")
                   .select("user_id", F.col("next").alias("label"), (F.col("next") < F.col("label")).alias("changed"))
                   .checkpoint(eager=True))
        if updated.where("changed").limit(1).count() == 0:
            return updated.select("user_id", "label")
        labels = updated.select("user_id", "label")


def linked_account_clusters(stg_users_df: DataFrame) -> DataFrame:
    """One row per user id in a cluster of two or more ids: cluster_id and cluster_size."""
    comps = connected_components(link_keys(stg_users_df))
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes.where(F.col("cluster_size") >= 2), "label")
            .select("user_id", F.col("label").alias("cluster_id"), "cluster_size"))
