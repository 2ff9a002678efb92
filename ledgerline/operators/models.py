"""Intermediate models and marts.

Plan shape, chosen for skewed fact tables:

* Facts are aggregated to the join key *before* joining a dimension
  (per day and instrument, per user). Partial aggregation absorbs hot keys
  map-side, and the join then sees one row per key, so a user or instrument
  holding a large share of trades never becomes one oversized join task.
* The dimension side keeps its repeated rows. By the model's definition a
  repeated dimension row multiplies the facts it matches, so the per-key
  aggregates are joined to every dimension row and summed again per output
  group: additive measures add up once per matching row, while distinct
  counts, minima and maxima take the per-key value. This is exactly the
  join-then-aggregate result, without joining raw facts.
* No side is forced to broadcast; adaptive execution picks a broadcast join
  at run time when the aggregated side is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.decimals import (
    NOTIONAL_SUM, QUANTITY_SUM, exact_difference, exact_mean, money,
)
from ledgerline.functions.rules import (
    RiskWeights, SegmentThresholds, customer_segment, risk_score, risk_tier,
)
from ledgerline.operators.staging import filled

USER_KEYS = ("user_id", "name", "email", "country", "account_type", "risk_profile")
RISK_USER_KEYS = ("user_id", "name", "country", "account_type", "risk_profile")
VOLUME_KEYS = ("trade_date", "instrument_id", "symbol", "instrument_name", "instrument_type", "currency")


def _side(side: str, value: Column) -> Column:
    """``value`` on rows of the given side, 0 on others (NULL values stay NULL)."""
    return F.when(F.col("trade_type") == side, value).otherwise(F.lit(0))


def int_trading_volume(stg_trades_df: DataFrame, stg_instruments_df: DataFrame) -> DataFrame:
    """Daily counts, quantities, notional and price range of filled trades per instrument."""
    daily = (
        filled(stg_trades_df)
        .where(F.col("instrument_id").isNotNull())
        .groupBy(F.col("traded_at").cast("date").alias("trade_date"), "instrument_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("trade_type") == "buy").alias("b"),
            F.count_if(F.col("trade_type") == "sell").alias("s"),
            F.sum("quantity").alias("q"),
            F.sum(_side("buy", F.col("quantity"))).alias("bq"),
            F.sum(_side("sell", F.col("quantity"))).alias("sq"),
            F.sum("notional_value").alias("nt"),
            F.sum("price").alias("ps"),
            F.count("price").alias("pc"),
            F.min("price").alias("lo"),
            F.max("price").alias("hi"),
        )
    )
    joined = daily.join(stg_instruments_df, "instrument_id")
    return joined.groupBy(*VOLUME_KEYS).agg(
        F.sum("n").alias("total_trades"),
        F.sum("b").alias("buy_count"),
        F.sum("s").alias("sell_count"),
        F.sum("q").cast(QUANTITY_SUM).alias("total_quantity"),
        F.sum("bq").cast(QUANTITY_SUM).alias("bought_quantity"),
        F.sum("sq").cast(QUANTITY_SUM).alias("sold_quantity"),
        F.sum("nt").cast(NOTIONAL_SUM).alias("total_notional"),
        exact_mean(F.sum("ps"), F.sum("pc"), 12).cast("decimal(22,12)").alias("avg_price"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
    )


def int_customer_activity(stg_trades_df: DataFrame, stg_users_df: DataFrame,
                          cash_rollup: DataFrame) -> DataFrame:
    """Per-user trading totals, timeline, fees and deposits (users with a filled trade)."""
    trades = filled(stg_trades_df).where(F.col("user_id").isNotNull())
    # The two distinct counts are separate aggregations joined on user_id: one plan with both
    # would expand every trade row three times before its shuffle.
    sums = trades.groupBy("user_id").agg(
        F.count_if(F.col("trade_type") == "buy").alias("b"),
        F.count_if(F.col("trade_type") == "sell").alias("s"),
        F.sum("notional_value").alias("tn"),
        F.sum(_side("buy", F.col("notional_value"))).alias("bv"),
        F.sum(_side("sell", F.col("notional_value"))).alias("sv"),
        F.count("notional_value").alias("nc"),
        F.min("traded_at").alias("ft"),
        F.max("traded_at").alias("lt"),
    )
    distinct_trades = trades.groupBy("user_id").agg(F.count_distinct("trade_id").alias("td"))
    distinct_instruments = trades.groupBy("user_id").agg(F.count_distinct("instrument_id").alias("di"))
    per_user = sums.join(distinct_trades, "user_id").join(distinct_instruments, "user_id")
    activity = (
        per_user.join(stg_users_df.select(*USER_KEYS), "user_id")
        .groupBy(*USER_KEYS)
        .agg(
            F.max("td").alias("total_trades"),
            F.sum("b").alias("total_buys"),
            F.sum("s").alias("total_sells"),
            F.max("di").alias("distinct_instruments"),
            F.sum("tn").cast(NOTIONAL_SUM).alias("total_notional"),
            F.sum("bv").cast(NOTIONAL_SUM).alias("total_bought_value"),
            F.sum("sv").cast(NOTIONAL_SUM).alias("total_sold_value"),
            F.sum("nc").alias("_nc"),
            F.min("ft").alias("first_trade_at"),
            F.max("lt").alias("last_trade_at"),
        )
    )
    cash = cash_rollup.where(F.col("user_id").isNotNull())
    return activity.join(cash, "user_id", "left").select(
        *USER_KEYS,
        "total_trades", "total_buys", "total_sells", "distinct_instruments",
        "total_notional", "total_bought_value", "total_sold_value",
        exact_mean("total_notional", "_nc", 16).cast(NOTIONAL_SUM).alias("avg_trade_size"),
        "first_trade_at", "last_trade_at",
        F.coalesce("total_fees_paid", F.lit(0)).cast("decimal(28,2)").alias("total_fees_paid"),
        F.coalesce("total_deposits", F.lit(0)).cast("decimal(28,2)").alias("total_deposits"),
        F.coalesce("total_settlements", F.lit(0)).cast("bigint").alias("total_settlements"),
        exact_difference("total_sold_value", "total_bought_value").alias("net_pnl_estimate"),
        F.datediff(F.col("last_trade_at").cast("date"), F.col("first_trade_at").cast("date"))
        .alias("trading_days_span"),
    )


def mart_customer_activity(customer_activity: DataFrame, risk_counts: DataFrame,
                           refreshed_at: Column | None = None,
                           thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Rounded activity with risk counts and a segment computed on unrounded notional."""
    stamp = refreshed_at if refreshed_at is not None else F.current_timestamp()
    risk = risk_counts.where(F.col("user_id").isNotNull())
    a = customer_activity.join(risk, "user_id", "left")
    return a.select(
        "user_id", "name", "country", "account_type", "risk_profile",
        "total_trades", "total_buys", "total_sells", "distinct_instruments",
        money("total_notional").alias("total_notional"),
        money("total_bought_value").alias("total_bought_value"),
        money("total_sold_value").alias("total_sold_value"),
        money("avg_trade_size").alias("avg_trade_size"),
        money("net_pnl_estimate").alias("net_pnl_estimate"),
        F.round("total_fees_paid", 2).cast("decimal(28,2)").alias("total_fees_paid"),
        F.round("total_deposits", 2).cast("decimal(28,2)").alias("total_deposits"),
        "first_trade_at", "last_trade_at", "trading_days_span",
        F.coalesce("total_risk_events", F.lit(0)).cast("bigint").alias("total_risk_events"),
        F.coalesce("high_risk_events", F.lit(0)).cast("bigint").alias("high_risk_events"),
        F.coalesce("medium_risk_events", F.lit(0)).cast("bigint").alias("medium_risk_events"),
        customer_segment(F.col("total_notional"), thresholds).alias("customer_segment"),
        stamp.cast("timestamp").alias("refreshed_at"),
    )


def mart_risk_signals(stg_risk_events_df: DataFrame, stg_users_df: DataFrame,
                      trade_totals: DataFrame, refreshed_at: Column | None = None,
                      weights: RiskWeights = RiskWeights()) -> DataFrame:
    """Per-user event breakdown, trading context, risk tier and capped score."""
    stamp = refreshed_at if refreshed_at is not None else F.current_timestamp()
    sev, typ = F.col("severity"), F.col("event_type")
    per_user = (
        stg_risk_events_df.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(sev == "high").alias("hi"),
            F.count_if(sev == "medium").alias("me"),
            F.count_if(sev == "low").alias("lo"),
            F.count_distinct(typ).alias("dt"),
            F.count_if(typ == "compliance_flag").alias("cf"),
            F.count_if(typ == "large_position").alias("lp"),
            F.count_if(typ == "rapid_trading").alias("rt"),
            F.count_if(typ == "concentration_risk").alias("cr"),
            F.min("event_occurred_at").alias("fe"),
            F.max("event_occurred_at").alias("le"),
        )
    )
    signals = (
        per_user.join(stg_users_df.select(*RISK_USER_KEYS), "user_id")
        .groupBy(*RISK_USER_KEYS)
        .agg(
            F.sum("n").alias("total_risk_events"),
            F.sum("hi").alias("high_severity_events"),
            F.sum("me").alias("medium_severity_events"),
            F.sum("lo").alias("low_severity_events"),
            F.max("dt").alias("distinct_event_types"),
            F.sum("cf").alias("compliance_flags"),
            F.sum("lp").alias("large_position_flags"),
            F.sum("rt").alias("rapid_trading_flags"),
            F.sum("cr").alias("concentration_risk_flags"),
            F.min("fe").alias("first_risk_event_at"),
            F.max("le").alias("last_risk_event_at"),
        )
    )
    totals = trade_totals.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("total_notional").alias("_tn"), F.col("total_trades").alias("_tt"))
    s = signals.join(totals, "user_id", "left")
    high, med, low, comp = (F.col(c) for c in (
        "high_severity_events", "medium_severity_events", "low_severity_events", "compliance_flags"))
    return s.select(
        *RISK_USER_KEYS,
        "total_risk_events", "high_severity_events", "medium_severity_events", "low_severity_events",
        "distinct_event_types", "compliance_flags", "large_position_flags", "rapid_trading_flags",
        "concentration_risk_flags", "first_risk_event_at", "last_risk_event_at",
        F.coalesce("_tn", F.lit(0)).cast("decimal(38,2)").alias("user_total_notional"),
        F.coalesce("_tt", F.lit(0)).cast("bigint").alias("user_total_trades"),
        risk_tier(high, med, comp).alias("risk_tier"),
        risk_score(high, med, low, comp, weights).alias("risk_score"),
        stamp.cast("timestamp").alias("refreshed_at"),
    )


# Reference SQL (DuckDB) for the intermediate models, written join-then-aggregate.
def _reference_sql() -> tuple[str, str]:
    from ledgerline.functions.sqltext import STAGING_CTES, exact_mean_sql, with_ctes

    volume = with_ctes(STAGING_CTES, """
j AS (SELECT CAST(f.traded_at AS DATE) AS trade_date, f.instrument_id, i.symbol, i.instrument_name,
             i.instrument_type, i.currency, f.trade_type, f.quantity, f.price, f.notional_value
      FROM stg_trades f JOIN stg_instruments i ON f.instrument_id = i.instrument_id
      WHERE f.status = 'filled')""") + f"""
SELECT trade_date, instrument_id, symbol, instrument_name, instrument_type, currency,
       CAST(count(*) AS BIGINT) AS total_trades,
       CAST(count(*) FILTER (WHERE trade_type = 'buy') AS BIGINT) AS buy_count,
       CAST(count(*) FILTER (WHERE trade_type = 'sell') AS BIGINT) AS sell_count,
       CAST(sum(quantity) AS DECIMAL(28,8)) AS total_quantity,
       CAST(sum(CASE WHEN trade_type = 'buy' THEN quantity ELSE 0 END) AS DECIMAL(28,8)) AS bought_quantity,
       CAST(sum(CASE WHEN trade_type = 'sell' THEN quantity ELSE 0 END) AS DECIMAL(28,8)) AS sold_quantity,
       CAST(sum(notional_value) AS DECIMAL(38,16)) AS total_notional,
       {exact_mean_sql("sum(CAST(CAST(price AS DECIMAL(38,8)) * 100000000 AS HUGEINT))", "count(price)", 8, 12, "DECIMAL(22,12)")}
           AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM j GROUP BY trade_date, instrument_id, symbol, instrument_name, instrument_type, currency
"""
    activity = with_ctes(STAGING_CTES, """
cash AS (SELECT user_id, sum(fee) AS fees,
                sum(CASE WHEN transaction_type = 'deposit' THEN amount ELSE 0 END) AS deposits,
                count(*) FILTER (WHERE transaction_type = 'trade_settlement') AS settlements
         FROM stg_transactions GROUP BY user_id)""", """
a AS (
  SELECT u.user_id, u.name, u.email, u.country, u.account_type, u.risk_profile,
         count(DISTINCT t.trade_id) AS total_trades,
         count(*) FILTER (WHERE t.trade_type = 'buy') AS total_buys,
         count(*) FILTER (WHERE t.trade_type = 'sell') AS total_sells,
         count(DISTINCT t.instrument_id) AS distinct_instruments,
         sum(t.notional_value) AS total_notional,
         sum(CASE WHEN t.trade_type = 'buy' THEN t.notional_value ELSE 0 END) AS total_bought_value,
         sum(CASE WHEN t.trade_type = 'sell' THEN t.notional_value ELSE 0 END) AS total_sold_value,
         sum(t.notional_units) AS units, count(t.notional_value) AS nn,
         min(t.traded_at) AS first_trade_at, max(t.traded_at) AS last_trade_at
  FROM stg_trades t JOIN stg_users u ON t.user_id = u.user_id
  WHERE t.status = 'filled'
  GROUP BY u.user_id, u.name, u.email, u.country, u.account_type, u.risk_profile)""") + f"""
SELECT a.user_id, name, email, country, account_type, risk_profile,
       CAST(total_trades AS BIGINT) AS total_trades, CAST(total_buys AS BIGINT) AS total_buys,
       CAST(total_sells AS BIGINT) AS total_sells, CAST(distinct_instruments AS BIGINT) AS distinct_instruments,
       CAST(total_notional AS DECIMAL(38,16)) AS total_notional,
       CAST(total_bought_value AS DECIMAL(38,16)) AS total_bought_value,
       CAST(total_sold_value AS DECIMAL(38,16)) AS total_sold_value,
       {exact_mean_sql("units", "nn", 16, 16, "DECIMAL(38,16)")} AS avg_trade_size,
       first_trade_at, last_trade_at,
       CAST(coalesce(fees, 0) AS DECIMAL(28,2)) AS total_fees_paid,
       CAST(coalesce(deposits, 0) AS DECIMAL(28,2)) AS total_deposits,
       CAST(coalesce(settlements, 0) AS BIGINT) AS total_settlements,
       CAST(CAST(total_sold_value AS DECIMAL(38,16)) - CAST(total_bought_value AS DECIMAL(38,16))
            AS DECIMAL(38,16)) AS net_pnl_estimate,
       CAST(date_diff('day', CAST(first_trade_at AS DATE), CAST(last_trade_at AS DATE)) AS INTEGER)
           AS trading_days_span
FROM a LEFT JOIN cash c ON a.user_id = c.user_id
"""
    return volume, activity


INT_TRADING_VOLUME_SQL, INT_CUSTOMER_ACTIVITY_SQL = _reference_sql()


def join_trade_instrument(stg_trades_df: DataFrame, stg_instruments_df: DataFrame) -> DataFrame:
    """Filled trades with the attributes of every instrument row of their id (unknown ids drop)."""
    return filled(stg_trades_df).join(stg_instruments_df, "instrument_id").select(
        "trade_id", "user_id", "instrument_id", "symbol", "instrument_name", "instrument_type", "currency",
        "trade_type", "quantity", "price", "notional_value", "traded_at")


def join_trade_user(stg_trades_df: DataFrame, stg_users_df: DataFrame) -> DataFrame:
    """Filled trades with the attributes of every user row of their id (unknown users drop)."""
    return filled(stg_trades_df).join(stg_users_df.drop("created_at"), "user_id").select(
        "trade_id", "user_id", "name", "email", "country", "account_type", "risk_profile", "instrument_id",
        "trade_type", "notional_value", "traded_at")


def join_risk_user(stg_risk_events_df: DataFrame, stg_users_df: DataFrame) -> DataFrame:
    """Risk events with the attributes of every user row of their id (unknown users drop)."""
    return stg_risk_events_df.join(stg_users_df.select(*RISK_USER_KEYS), "user_id").select(
        "event_id", "user_id", "name", "country", "account_type", "risk_profile", "event_type", "severity",
        "event_occurred_at")


def _join_sql() -> dict[str, str]:
    from ledgerline.functions.sqltext import STAGING_CTES, with_ctes

    stg = with_ctes(STAGING_CTES)
    return {
        "filled": stg + " SELECT * EXCLUDE (notional_units) FROM stg_trades WHERE status = 'filled'",
        "trade_instrument": stg + """
SELECT t.trade_id, t.user_id, t.instrument_id, i.symbol, i.instrument_name, i.instrument_type, i.currency,
       t.trade_type, t.quantity, t.price, t.notional_value, t.traded_at
FROM stg_trades t JOIN stg_instruments i ON t.instrument_id = i.instrument_id WHERE t.status = 'filled'""",
        "trade_user": stg + """
SELECT t.trade_id, t.user_id, u.name, u.email, u.country, u.account_type, u.risk_profile, t.instrument_id,
       t.trade_type, t.notional_value, t.traded_at
FROM stg_trades t JOIN stg_users u ON t.user_id = u.user_id WHERE t.status = 'filled'""",
        "risk_user": stg + """
SELECT e.event_id, e.user_id, u.name, u.country, u.account_type, u.risk_profile, e.event_type, e.severity,
       e.event_occurred_at
FROM stg_risk_events e JOIN stg_users u ON e.user_id = u.user_id""",
    }


_JOIN_SQL = _join_sql()
FILLED_TRADES_SQL = _JOIN_SQL["filled"]
JOIN_TRADE_INSTRUMENT_SQL = _JOIN_SQL["trade_instrument"]
JOIN_TRADE_USER_SQL = _JOIN_SQL["trade_user"]
JOIN_RISK_USER_SQL = _JOIN_SQL["risk_user"]
