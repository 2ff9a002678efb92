"""History of users' risk tiers as their risk events add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: For each tier, from the lowest: the kinds of events that lead to it, and how many of a kind it takes.
TIER_EVENTS = {
    "low": {"any": 1},
    "moderate": {"medium": 3},
    "elevated": {"high": 1},
    "critical": {"high": 3, "flag": 2},
}


def risk_tier_history(stg_risk_events: DataFrame, stg_users: DataFrame) -> DataFrame:
    """One row per user and period in one tier: risk_tier, valid_from, valid_to (NULL for the last) and is_current.

    Tiers never fall, so each begins at the event that completes its number. Only a user's first three events of
    each kind matter; every task drops the others before the shuffle, whatever number of events a user has. Events at
    the same time act together. Events of unknown users or without a time are left out, repeated ones count each time.
    """
    kinds = F.filter(F.array(
        F.lit("any"), F.when(F.col("severity").isin("medium", "high"), F.col("severity")),
        F.when(F.col("event_type") == "compliance_flag", "flag")), lambda kind: kind.isNotNull())
    events = stg_risk_events.where(F.col("user_id").isNotNull() & F.col("event_occurred_at").isNotNull()).select(
        "user_id", "event_occurred_at", F.explode(kinds).alias("kind"))
    earliest = Window.partitionBy("user_id", "kind").orderBy("event_occurred_at")
    first = events.withColumn("number", F.row_number().over(earliest)).where("number <= 3")

    def begins(tier: str):
        completed = [(F.col("kind") == kind) & (F.col("number") == number) for kind, number in TIER_EVENTS[tier].items()]
        return F.min(F.when(completed[0] if len(completed) == 1 else completed[0] | completed[1], F.col("event_occurred_at"))).alias(tier)

    tiers = list(TIER_EVENTS)
    users = first.groupBy("user_id").agg(*[begins(tier) for tier in tiers]).join(stg_users.select("user_id"), "user_id", "left_semi")

    def period(at: int):
        # The columns of higher tiers; greatest and least skip NULLs, and one column alone is its own least.
        higher = [F.col(tier) for tier in tiers[at + 1:]]
        end = F.least(*higher) if len(higher) > 1 else higher[0] if higher else F.lit(None).cast("timestamp_ntz")
        return F.when(F.col(tiers[at]).isNotNull() & (end.isNull() | (F.col(tiers[at]) < end)),
                      F.struct(F.lit(tiers[at]).alias("risk_tier"), F.col(tiers[at]).alias("valid_from"), end.alias("valid_to")))

    periods = F.filter(F.array(*[period(at) for at in range(len(tiers))]), lambda found: found.isNotNull())
    return users.select("user_id", F.explode(periods).alias("period")).select(
        "user_id", "period.*", F.col("period.valid_to").isNull().alias("is_current"))
