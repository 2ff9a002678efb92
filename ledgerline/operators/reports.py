"""Reports and extracts over the models and marts.

Ranked extracts break ties on the row key so results repeat exactly. Top-k
extracts are planned as ``TakeOrderedAndProject``; whole-mart rankings use the
distributed :func:`global_rank`; per-group top-k uses a partitioned window
that Spark limits per task (``WindowGroupLimit``) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.decimals import NOTIONAL_SUM, exact_mean
from ledgerline.functions.ranking import global_rank, top_k

_MART_TIES = ("user_id", "name", "country", "account_type", "risk_profile")


def _asc(*cols: str):
    return [F.col(c).asc_nulls_first() for c in cols]


def instrument_rollup(trading_volume: DataFrame) -> DataFrame:
    """Per symbol and type: summed trades and notional, mean of daily mean prices."""
    return trading_volume.groupBy("symbol", "instrument_type").agg(
        F.sum("total_trades").alias("total_trades"),
        F.sum("total_notional").cast(NOTIONAL_SUM).alias("total_notional"),
        exact_mean(F.sum("avg_price"), F.count("avg_price"), 12).cast("decimal(22,12)").alias("avg_price"),
    )


def top_instruments(rollup: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("total_notional").desc_nulls_first(), *_asc("symbol", "instrument_type")]
    return top_k(rollup, order, k).select(
        "rank", "symbol", "instrument_type", "total_trades", "total_notional", "avg_price")


def top_customers(customer_mart: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_notional").desc_nulls_first(), *_asc(*_MART_TIES)]
    return top_k(customer_mart, order, k).select(
        "rank", "user_id", "name", "country", "account_type", "risk_profile", "total_trades",
        "total_notional", "avg_trade_size", "net_pnl_estimate", "total_fees_paid",
        "customer_segment", "total_risk_events", "high_risk_events", "trading_days_span")


def customer_report(customer_mart: DataFrame) -> DataFrame:
    """The whole customer mart by notional, NULL notional first, with a gap-free rank."""
    order = [F.col("total_notional").desc_nulls_first(), *_asc(*_MART_TIES)]
    return global_rank(customer_mart.drop("refreshed_at"), order).select(
        "rank", "user_id", "name", "country", "account_type", "risk_profile", "total_trades",
        "total_notional", "avg_trade_size", "net_pnl_estimate", "total_fees_paid",
        "customer_segment", "total_risk_events", "high_risk_events")


def risk_ranking(risk_mart: DataFrame) -> DataFrame:
    """Every risk mart row by score (no limit)."""
    order = [F.col("risk_score").desc_nulls_first(), *_asc(*_MART_TIES)]
    return global_rank(risk_mart.drop("refreshed_at"), order).select(
        "rank", "user_id", "name", "country", "risk_profile", "total_risk_events",
        "high_severity_events", "compliance_flags", "rapid_trading_flags",
        "concentration_risk_flags", "risk_tier", "risk_score", "last_risk_event_at",
        "user_total_notional")


def risk_report(risk_mart: DataFrame) -> DataFrame:
    """The whole risk mart by number of events (not by score)."""
    order = [F.col("total_risk_events").desc_nulls_first(), *_asc(*_MART_TIES)]
    return global_rank(risk_mart.drop("refreshed_at"), order).select(
        "rank", "user_id", "name", "country", "total_risk_events", "high_severity_events",
        "medium_severity_events", "low_severity_events", "compliance_flags", "risk_tier",
        "risk_score", "user_total_notional")


def customer_rank_by_country(customer_mart: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` customers by notional per country (NULL country is one group)."""
    w = Window.partitionBy("country").orderBy(
        F.col("total_notional").desc_nulls_last(), *_asc("user_id", "name"))
    return (
        customer_mart.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", F.col("rank").cast("int").alias("rank"), "user_id", "name",
                "total_notional", "customer_segment")
    )


def country_segment_summary(customer_mart: DataFrame) -> DataFrame:
    return customer_mart.groupBy("country", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_notional").cast("decimal(38,2)").alias("total_notional"),
        F.sum("total_risk_events").cast("bigint").alias("risk_events"),
        F.count_if(F.col("high_risk_events") > 0).alias("high_risk_customers"),
    )


def _levels(df: DataFrame, a: str, b: str, aggs: list, level_names: tuple[str, str, str]) -> DataFrame:
    """Subtotals at (a, b), (a) and overall, told apart by an explicit level column.

    ``rollup`` computes all three levels from one partial aggregation; the
    grouping id distinguishes a subtotal's NULL from a NULL in the data.
    """
    rolled = df.rollup(a, b).agg(*aggs, F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, level_names[0])
             .when(F.col("_gid") == 1, level_names[1])
             .otherwise(level_names[2]))
    return rolled.withColumn("level", level).drop("_gid")


def volume_rollup(trading_volume: DataFrame) -> DataFrame:
    out = _levels(
        trading_volume, "instrument_type", "currency",
        [F.sum("total_trades").alias("total_trades"),
         F.sum("total_notional").cast(NOTIONAL_SUM).alias("total_notional")],
        ("type_currency", "type", "all"),
    )
    return out.select("level", "instrument_type", "currency", "total_trades", "total_notional")


def risk_event_rollup(stg_risk_events_df: DataFrame) -> DataFrame:
    out = _levels(
        stg_risk_events_df, "event_type", "severity",
        [F.count(F.lit(1)).alias("events"),
         F.count_distinct("user_id").alias("users"),
         F.min("event_occurred_at").alias("first_event_at"),
         F.max("event_occurred_at").alias("last_event_at")],
        ("type_severity", "type", "all"),
    )
    return out.select("level", "event_type", "severity", "events", "users",
                      "first_event_at", "last_event_at")


# Reference SQL (DuckDB). The marts are rebuilt here join-then-aggregate, without refreshed_at.
def _reference_sql() -> dict[str, str]:
    from ledgerline.functions.sqltext import STAGING_CTES, exact_mean_sql, with_ctes
    from ledgerline.operators.models import INT_CUSTOMER_ACTIVITY_SQL, INT_TRADING_VOLUME_SQL
    from ledgerline.operators.rollups import USER_RISK_COUNTS_SQL, USER_TRADE_TOTALS_SQL

    mart_c = f"""
mart_c AS (
  SELECT a.user_id, name, country, account_type, risk_profile, total_trades, total_buys, total_sells,
         distinct_instruments,
         CAST(round(total_notional, 2) AS DECIMAL(38,2)) AS total_notional,
         CAST(round(total_bought_value, 2) AS DECIMAL(38,2)) AS total_bought_value,
         CAST(round(total_sold_value, 2) AS DECIMAL(38,2)) AS total_sold_value,
         CAST(round(avg_trade_size, 2) AS DECIMAL(38,2)) AS avg_trade_size,
         CAST(round(net_pnl_estimate, 2) AS DECIMAL(38,2)) AS net_pnl_estimate,
         CAST(total_fees_paid AS DECIMAL(28,2)) AS total_fees_paid,
         CAST(total_deposits AS DECIMAL(28,2)) AS total_deposits,
         first_trade_at, last_trade_at, trading_days_span,
         CAST(coalesce(r.total_risk_events, 0) AS BIGINT) AS total_risk_events,
         CAST(coalesce(r.high_risk_events, 0) AS BIGINT) AS high_risk_events,
         CAST(coalesce(r.medium_risk_events, 0) AS BIGINT) AS medium_risk_events,
         CASE WHEN total_notional >= 400000 THEN 'whale' WHEN total_notional >= 100000 THEN 'high_value'
              WHEN total_notional >= 30000 THEN 'active' ELSE 'light' END AS customer_segment
  FROM ({INT_CUSTOMER_ACTIVITY_SQL}) a LEFT JOIN ({USER_RISK_COUNTS_SQL}) r ON a.user_id = r.user_id)"""

    mart_r = f"""
agg_r AS (
  SELECT u.user_id, u.name, u.country, u.account_type, u.risk_profile,
         count(*) AS total_risk_events,
         count(*) FILTER (WHERE e.severity = 'high') AS high_severity_events,
         count(*) FILTER (WHERE e.severity = 'medium') AS medium_severity_events,
         count(*) FILTER (WHERE e.severity = 'low') AS low_severity_events,
         count(DISTINCT e.event_type) AS distinct_event_types,
         count(*) FILTER (WHERE e.event_type = 'compliance_flag') AS compliance_flags,
         count(*) FILTER (WHERE e.event_type = 'large_position') AS large_position_flags,
         count(*) FILTER (WHERE e.event_type = 'rapid_trading') AS rapid_trading_flags,
         count(*) FILTER (WHERE e.event_type = 'concentration_risk') AS concentration_risk_flags,
         min(e.event_occurred_at) AS first_risk_event_at, max(e.event_occurred_at) AS last_risk_event_at
  FROM stg_risk_events e JOIN stg_users u ON e.user_id = u.user_id
  GROUP BY u.user_id, u.name, u.country, u.account_type, u.risk_profile),
mart_r AS (
  SELECT a.user_id, name, country, account_type, risk_profile,
         CAST(total_risk_events AS BIGINT) AS total_risk_events,
         CAST(high_severity_events AS BIGINT) AS high_severity_events,
         CAST(medium_severity_events AS BIGINT) AS medium_severity_events,
         CAST(low_severity_events AS BIGINT) AS low_severity_events,
         CAST(distinct_event_types AS BIGINT) AS distinct_event_types,
         CAST(compliance_flags AS BIGINT) AS compliance_flags,
         CAST(large_position_flags AS BIGINT) AS large_position_flags,
         CAST(rapid_trading_flags AS BIGINT) AS rapid_trading_flags,
         CAST(concentration_risk_flags AS BIGINT) AS concentration_risk_flags,
         first_risk_event_at, last_risk_event_at,
         CAST(coalesce(t.total_notional, 0) AS DECIMAL(38,2)) AS user_total_notional,
         CAST(coalesce(t.total_trades, 0) AS BIGINT) AS user_total_trades,
         CASE WHEN high_severity_events >= 3 OR compliance_flags >= 2 THEN 'critical'
              WHEN high_severity_events >= 1 THEN 'elevated'
              WHEN medium_severity_events >= 3 THEN 'moderate' ELSE 'low' END AS risk_tier,
         CAST(least(100, 25 * high_severity_events + 10 * medium_severity_events + 3 * low_severity_events
                         + 20 * compliance_flags) AS BIGINT) AS risk_score
  FROM agg_r a LEFT JOIN ({USER_TRADE_TOTALS_SQL}) t ON a.user_id = t.user_id)"""

    ties = "user_id ASC NULLS FIRST, name ASC NULLS FIRST, country ASC NULLS FIRST, " \
           "account_type ASC NULLS FIRST, risk_profile ASC NULLS FIRST"
    cust = with_ctes(mart_c)
    risk = with_ctes(STAGING_CTES, mart_r)
    rollup = f"""
ir AS (
  SELECT symbol, instrument_type, CAST(sum(total_trades) AS BIGINT) AS total_trades,
         CAST(sum(total_notional) AS DECIMAL(38,16)) AS total_notional,
         {exact_mean_sql("sum(CAST(CAST(avg_price AS DECIMAL(38,12)) * 1000000000000 AS HUGEINT))",
                         "count(avg_price)", 12, 12, "DECIMAL(22,12)")} AS avg_price
  FROM ({INT_TRADING_VOLUME_SQL}) v GROUP BY symbol, instrument_type)"""
    return {
        "mart_customer_core": cust + " SELECT * FROM mart_c",
        "mart_risk_core": risk + " SELECT * FROM mart_r",
        "instrument_rollup": with_ctes(rollup) + " SELECT * FROM ir",
        "top_instruments": with_ctes(rollup) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_notional DESC NULLS FIRST, symbol ASC NULLS FIRST,
                                 instrument_type ASC NULLS FIRST) AS INTEGER) AS rank,
         symbol, instrument_type, total_trades, total_notional, avg_price FROM ir) WHERE rank <= 5""",
        "top_customers": cust + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_notional DESC NULLS FIRST, {ties}) AS INTEGER) AS rank,
         user_id, name, country, account_type, risk_profile, total_trades, total_notional, avg_trade_size,
         net_pnl_estimate, total_fees_paid, customer_segment, total_risk_events, high_risk_events,
         trading_days_span FROM mart_c) WHERE rank <= 10""",
        "customer_report": cust + f"""
SELECT CAST(row_number() OVER (ORDER BY total_notional DESC NULLS FIRST, {ties}) AS BIGINT) AS rank,
       user_id, name, country, account_type, risk_profile, total_trades, total_notional, avg_trade_size,
       net_pnl_estimate, total_fees_paid, customer_segment, total_risk_events, high_risk_events FROM mart_c""",
        "customer_rank_by_country": cust + """
SELECT * FROM (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY total_notional DESC NULLS LAST,
                       user_id ASC NULLS FIRST, name ASC NULLS FIRST) AS INTEGER) AS rank,
         user_id, name, total_notional, customer_segment FROM mart_c) WHERE rank <= 3""",
        "country_segment_summary": cust + """
SELECT country, customer_segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(total_notional) AS DECIMAL(38,2)) AS total_notional,
       CAST(sum(total_risk_events) AS BIGINT) AS risk_events,
       CAST(count(*) FILTER (WHERE high_risk_events > 0) AS BIGINT) AS high_risk_customers
FROM mart_c GROUP BY country, customer_segment""",
        "risk_ranking": risk + f"""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC NULLS FIRST, {ties}) AS BIGINT) AS rank,
       user_id, name, country, risk_profile, total_risk_events, high_severity_events, compliance_flags,
       rapid_trading_flags, concentration_risk_flags, risk_tier, risk_score, last_risk_event_at,
       user_total_notional FROM mart_r""",
        "risk_report": risk + f"""
SELECT CAST(row_number() OVER (ORDER BY total_risk_events DESC NULLS FIRST, {ties}) AS BIGINT) AS rank,
       user_id, name, country, total_risk_events, high_severity_events, medium_severity_events,
       low_severity_events, compliance_flags, risk_tier, risk_score, user_total_notional FROM mart_r""",
        "volume_rollup": f"""
SELECT CASE grouping(instrument_type, currency) WHEN 0 THEN 'type_currency' WHEN 1 THEN 'type' ELSE 'all' END
           AS level, instrument_type, currency, CAST(sum(total_trades) AS BIGINT) AS total_trades,
       CAST(sum(total_notional) AS DECIMAL(38,16)) AS total_notional
FROM ({INT_TRADING_VOLUME_SQL}) v GROUP BY ROLLUP (instrument_type, currency)""",
        "risk_event_rollup": with_ctes(STAGING_CTES) + """
SELECT CASE grouping(event_type, severity) WHEN 0 THEN 'type_severity' WHEN 1 THEN 'type' ELSE 'all' END
           AS level, event_type, severity, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       min(event_occurred_at) AS first_event_at, max(event_occurred_at) AS last_event_at
FROM stg_risk_events GROUP BY ROLLUP (event_type, severity)""",
    }


_SQL = _reference_sql()
MART_CUSTOMER_ACTIVITY_CORE_SQL = _SQL["mart_customer_core"]
MART_RISK_SIGNALS_CORE_SQL = _SQL["mart_risk_core"]
INSTRUMENT_ROLLUP_SQL = _SQL["instrument_rollup"]
TOP_INSTRUMENTS_SQL = _SQL["top_instruments"]
TOP_CUSTOMERS_SQL = _SQL["top_customers"]
CUSTOMER_REPORT_SQL = _SQL["customer_report"]
CUSTOMER_RANK_BY_COUNTRY_SQL = _SQL["customer_rank_by_country"]
COUNTRY_SEGMENT_SUMMARY_SQL = _SQL["country_segment_summary"]
RISK_RANKING_SQL = _SQL["risk_ranking"]
RISK_REPORT_SQL = _SQL["risk_report"]
VOLUME_ROLLUP_SQL = _SQL["volume_rollup"]
RISK_EVENT_ROLLUP_SQL = _SQL["risk_event_rollup"]
