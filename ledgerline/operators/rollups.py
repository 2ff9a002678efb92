"""Per-user rollups that the marts join: cash, risk counts, trade totals.

Each is one ``groupBy('user_id')`` with conditional aggregates in a single
pass. Partial aggregation runs before the shuffle, so a user holding a large
share of rows costs one partial row per input partition, not a hot reducer.
NULL user ids form one group of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.decimals import money


def user_cash_rollup(stg_transactions_df: DataFrame) -> DataFrame:
    """Fees over every type, deposit total (withdrawals ignored), settlement count."""
    t = F.col("transaction_type")
    return stg_transactions_df.groupBy("user_id").agg(
        F.sum("fee").alias("total_fees_paid"),
        F.sum(F.when(t == "deposit", F.col("amount")).otherwise(F.lit(0))).cast("decimal(28,2)")
        .alias("total_deposits"),
        F.count_if(t == "trade_settlement").alias("total_settlements"),
    )


def user_risk_counts(stg_risk_events_df: DataFrame) -> DataFrame:
    s = F.col("severity")
    return stg_risk_events_df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_risk_events"),
        F.count_if(s == "high").alias("high_risk_events"),
        F.count_if(s == "medium").alias("medium_risk_events"),
    )


def user_trade_totals(stg_trades_df: DataFrame) -> DataFrame:
    """Filled notional rounded to cents, and filled rows (repeats count)."""
    return (
        stg_trades_df.where(F.col("status") == "filled")
        .groupBy("user_id")
        .agg(F.sum("notional_value").alias("_n"), F.count(F.lit(1)).alias("total_trades"))
        .select("user_id", money("_n").alias("total_notional"), "total_trades")
    )


# Reference SQL (DuckDB).
USER_CASH_ROLLUP_SQL = """
WITH t AS (SELECT user_id, fee, amount, lower(trim(transaction_type, ' ')) AS tt
           FROM raw_transactions WHERE transaction_id IS NOT NULL)
SELECT user_id, CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees_paid,
       CAST(sum(CASE WHEN tt = 'deposit' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_deposits,
       CAST(count(*) FILTER (WHERE tt = 'trade_settlement') AS BIGINT) AS total_settlements
FROM t GROUP BY user_id
"""

USER_RISK_COUNTS_SQL = """
WITH e AS (SELECT user_id, lower(trim(severity, ' ')) AS sev FROM raw_risk_events WHERE event_id IS NOT NULL)
SELECT user_id, CAST(count(*) AS BIGINT) AS total_risk_events,
       CAST(count(*) FILTER (WHERE sev = 'high') AS BIGINT) AS high_risk_events,
       CAST(count(*) FILTER (WHERE sev = 'medium') AS BIGINT) AS medium_risk_events
FROM e GROUP BY user_id
"""

USER_TRADE_TOTALS_SQL = """
WITH f AS (SELECT user_id, CAST(quantity AS DECIMAL(19,8)) * price AS n FROM raw_trades
           WHERE trade_id IS NOT NULL AND lower(trim(status, ' ')) = 'filled')
SELECT user_id, CAST(round(sum(n), 2) AS DECIMAL(38,2)) AS total_notional,
       CAST(count(*) AS BIGINT) AS total_trades
FROM f GROUP BY user_id
"""
