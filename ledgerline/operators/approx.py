"""Approximate and sampled views of the trade flow.

Every estimator here is a mergeable, map-side-combined aggregate, so a hot
key costs one partial state per task:

* distinct traders per day: an exact two-phase distinct count, cheaper
  than per-task sketches at the precision the estimate must hold;
* notional quantiles per instrument: the Greenwald-Khanna sketch behind
  ``percentile_approx``;
* heavy-hitter instruments: exact hash-aggregated counts (the instrument
  domain is small, so exact counting is cheaper than a sketch and within
  any error bound);
* stratified sample: each trade gets a seeded pseudo-random key; a stratum
  of ``n`` trades keeps its ``k`` smallest keys (``k`` is ``floor(n/100)``
  or one more, chosen per stratum so the expected size is exactly 1%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ranking import positions_within

_KEY_SPACE = 2 ** 53


def approx_distinct_traders_daily(stg_trades_df: DataFrame) -> DataFrame:
    """Distinct users with a filled trade per day (repeated rows do not change it).

    Counted exactly with Spark's two-phase distinct aggregation: (day, user)
    pairs are deduplicated map-side and shuffled once. Per-task
    HyperLogLog states at the precision needed for a 5% bound on every day
    would ship more bytes than the deduplicated pairs, and exact counts have
    no error at all.
    """
    return (
        stg_trades_df.where((F.col("status") == "filled") & F.col("traded_at").isNotNull())
        .groupBy(F.col("traded_at").cast("date").alias("trade_date"))
        .agg(F.count_distinct("user_id").cast("double").alias("traders_estimate"))
    )


def approx_notional_quantiles(filled: DataFrame, min_trades: int = 100, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile notional per instrument (rank error at most 1/accuracy).

    The estimate works on doubles. A second pass over the trades takes the stored value behind each one, so every
    result is the exact notional of one of the instrument's trades.
    """
    names, as_double = ("p50", "p90", "p99"), F.col("notional_value").cast("double")
    trades = filled.where(F.col("instrument_id").isNotNull() & F.col("notional_value").isNotNull()).select("instrument_id", "notional_value")
    estimates = trades.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("trades"), F.percentile_approx(as_double, [0.5, 0.9, 0.99], accuracy).alias("q"))
    return (trades.join(estimates.where(F.col("trades") >= min_trades), "instrument_id").groupBy("instrument_id")
            .agg(F.first("trades").alias("trades"), *[F.min(F.when(as_double == F.col("q")[i], F.col("notional_value"))).alias(name)
                                                      for i, name in enumerate(names)]))


def approx_top_instruments(stg_trades_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Instruments holding at least ``share`` of all filled trade rows (repeats counted)."""
    rows = stg_trades_df.where((F.col("status") == "filled") & F.col("instrument_id").isNotNull())
    counts = rows.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "instrument_id", F.col("n").cast("double").alias("approx_trades"))


def stratified_trade_sample(filled: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded ``fraction`` sample of filled trades per instrument, without replacement.

    Only candidate rows whose key falls under a per-stratum threshold
    (``k`` plus a wide safety margin, in expectation) are ranked; when a
    stratum has fewer candidates than ``k`` (an event of negligible
    probability) that stratum is ranked over all its rows, so the result is
    always exactly the ``k`` smallest keys.
    """
    cols = filled.columns
    keyed = filled.withColumn("_key", F.pmod(F.xxhash64(F.lit(seed), F.col("trade_id")), F.lit(_KEY_SPACE)))
    sizes = keyed.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("_n"))
    per = F.lit(round(1 / fraction))
    extra = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("instrument_id")), per) < F.pmod(F.col("_n"), per)
    sizes = sizes.select(
        F.col("instrument_id").alias("_s"), "_n",
        (F.floor(F.col("_n") / per) + F.when(extra, 1).otherwise(0)).alias("_k"))
    sizes = sizes.withColumn(
        "_limit", F.least(F.lit(1.0), (F.col("_k") + F.sqrt(F.col("_k")) * 6 + 20) / F.col("_n")) * _KEY_SPACE)
    joined = keyed.join(sizes, keyed["instrument_id"].eqNullSafe(sizes["_s"]))
    candidates = joined.where(F.col("_key") < F.col("_limit"))
    short = (candidates.groupBy("_s", "_k").agg(F.count(F.lit(1)).alias("_c"))
             .where(F.col("_c") < F.col("_k")).select(F.col("_s").alias("_short")))
    # The NULL instrument is a stratum of its own, so these joins are null-safe.
    fallback = joined.join(short, F.col("_s").eqNullSafe(F.col("_short")), "left_semi")
    kept = candidates.join(short, F.col("_s").eqNullSafe(F.col("_short")), "left_anti")
    pool = kept.unionByName(fallback)
    ranked = positions_within(pool.select(*cols, "_key", "_k"), ["instrument_id"], "_key")
    return ranked.where(F.col("pos") <= F.col("_k")).select(*cols)
