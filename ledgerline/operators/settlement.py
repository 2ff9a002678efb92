"""Delay between trades and their settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settlement_lag_profile(filled: DataFrame, stg_transactions: DataFrame, stg_instruments: DataFrame) -> DataFrame:
    """Per instrument type: filled trades, how many are settled, and the spread of their lags in whole seconds.

    A trade is settled by the earliest settlement under its id at or after the trade. Percentiles are exact: tasks
    count equal lags before the shuffle, so a type's counts are as many as its different lags in seconds. Repeated
    transactions change nothing; an instrument with several types takes the smallest.
    """
    trades = filled.where("traded_at IS NOT NULL").select("trade_id", "instrument_id", "traded_at")
    settlements = stg_transactions.where("transaction_type = 'trade_settlement' AND trade_id IS NOT NULL AND transacted_at IS NOT NULL")
    settled = (trades.join(settlements.select("trade_id", "transacted_at").distinct(), "trade_id").where("transacted_at >= traded_at")
               .groupBy("trade_id").agg(F.min("transacted_at").alias("settled_at")))
    types = stg_instruments.groupBy("instrument_id").agg(F.min("instrument_type").alias("instrument_type"))
    lagged = trades.join(settled, "trade_id", "left").join(types, "instrument_id", "left").select(
        "instrument_type", F.timestamp_diff("SECOND", "traded_at", "settled_at").alias("lag"))

    def percentile(share: float, name: str):
        return F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY lag) AS BIGINT)").alias(name)

    return lagged.groupBy("instrument_type").agg(
        F.count(F.lit(1)).alias("filled_trades"), F.count("lag").alias("settled_trades"), F.min("lag").alias("min_lag_seconds"),
        percentile(0.5, "median_lag_seconds"), percentile(0.9, "p90_lag_seconds"), percentile(0.99, "p99_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"))
