"""Streaming versions of the trade, volume and risk jobs.

Each job reads a raw table as a file stream, applies the same staging
functions as the batch layer, keeps its state in a checkpoint, and writes
to an exactly-once sink. The job functions run the stream until all
available input is processed (``availableNow``) and return the sink's
contents; called again with the same ``work_dir`` they resume from the
checkpoint, processing only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.decimals import NOTIONAL_SUM, QUANTITY_SUM, exact_mean, money
from ledgerline.functions.rules import risk_score, risk_tier
from ledgerline.functions.timeline import MICROS_PER_SECOND, as_instant, epoch_micros, ntz_from_micros
from ledgerline.operators import rollups, staging
from ledgerline.operators.models import RISK_USER_KEYS, VOLUME_KEYS
from ledgerline.session import unique_dir
from ledgerline.sources.tables import RAW_SCHEMAS, read_table
from ledgerline.streaming.runner import (
    UpsertTable, append_to_files, read_appended, run_until_drained, state_on_disk, table_stream,
    upsert_stream,
)


def _work(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or unique_dir(spark, "streams", name)
    return f"{base}/checkpoint", f"{base}/output"


def _trades(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    return table_stream(spark, data_dir, "raw_trades", max_files)


# ------------------------------------------------------------ dedup
def dedup_rows(raw_trades_stream: DataFrame) -> DataFrame:
    """Each distinct raw trade row once (NULLs equal), however far apart repeats arrive.

    The dedup state is keyed by trade_id and a SHA-256 digest of the whole
    row (encoded with NULLs kept), which bounds the key size per row.
    """
    cols = [epoch_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
            for f in RAW_SCHEMAS["raw_trades"].fields]
    digest = F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)
    return (raw_trades_stream.where(F.col("trade_id").isNotNull())
            .withColumn("_row", digest).dropDuplicates(["trade_id", "_row"]).drop("_row"))


def stream_dedup_trades(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    ckpt, out = _work(spark, "dedup_trades", work_dir)
    q = append_to_files(dedup_rows(_trades(spark, data_dir, max_files_per_trigger)), out, ckpt)
    run_until_drained(q)
    return read_appended(spark, out, RAW_SCHEMAS["raw_trades"])


# ------------------------------------------------------------ hourly volume


def hourly_volume(raw_trades_stream: DataFrame) -> DataFrame:
    """Per instrument and clock hour of traded_at: filled trades and notional (repeats counted)."""
    hour = 3600 * MICROS_PER_SECOND
    t = staging.filled(staging.stg_trades(raw_trades_stream)).where(
        F.col("instrument_id").isNotNull() & F.col("traded_at").isNotNull())
    t = t.withColumn("_hour", F.timestamp_micros(F.floor(epoch_micros("traded_at") / hour) * hour))
    return (t.groupBy("_hour", "instrument_id")
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("notional_value").alias("notional")))


def _finish_hourly(batch: DataFrame) -> DataFrame:
    start = ntz_from_micros(F.unix_micros("_hour"))
    return batch.select(
        "instrument_id", start.alias("window_start"),
        F.timestamp_add("HOUR", F.lit(1), start).alias("window_end"),
        "trades", F.col("notional").cast(NOTIONAL_SUM).alias("notional"))


def stream_hourly_instrument_volume(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    ckpt, out = _work(spark, "hourly_instrument_volume", work_dir)
    table = UpsertTable(out, ["instrument_id", "window_start"], _finish_hourly)
    agg = hourly_volume(_trades(spark, data_dir, max_files_per_trigger))
    run_until_drained(upsert_stream(agg, table, ckpt))
    return table.result(spark, agg.schema)


# ------------------------------------------------------------ large trade alerts
ALERT_COLUMNS = ("trade_id", "user_id", "instrument_id", "traded_at", "notional_value")


def large_trades(raw_trades_stream: DataFrame, threshold: int = 250000) -> DataFrame:
    t = staging.filled(staging.stg_trades(raw_trades_stream))
    return t.where(F.col("notional_value") >= threshold).select(*ALERT_COLUMNS)


def stream_large_trade_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    ckpt, out = _work(spark, "large_trade_alerts", work_dir)
    q = append_to_files(large_trades(_trades(spark, data_dir, max_files_per_trigger)), out, ckpt)
    run_until_drained(q)
    schema = T.StructType([T.StructField("trade_id", T.StringType()), T.StructField("user_id", T.StringType()),
                           T.StructField("instrument_id", T.StringType()),
                           T.StructField("traded_at", T.TimestampNTZType()),
                           T.StructField("notional_value", T.DecimalType(37, 16))])
    return read_appended(spark, out, schema)


# ------------------------------------------------------------ user totals


def user_totals(raw_trades_stream: DataFrame) -> DataFrame:
    t = staging.filled(staging.stg_trades(raw_trades_stream))
    return t.groupBy("user_id").agg(F.sum("notional_value").alias("_n"), F.count(F.lit(1)).alias("total_trades"))


def _finish_user_totals(batch: DataFrame) -> DataFrame:
    return batch.select("user_id", money("_n").alias("total_notional"), "total_trades")


def stream_user_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    ckpt, out = _work(spark, "user_totals", work_dir)
    table = UpsertTable(out, ["user_id"], _finish_user_totals)
    agg = user_totals(_trades(spark, data_dir, max_files_per_trigger))
    run_until_drained(upsert_stream(agg, table, ckpt))
    return table.result(spark, agg.schema)


# ------------------------------------------------------------ daily instrument volume
def trading_volume(raw_trades_stream: DataFrame, stg_instruments_df: DataFrame) -> DataFrame:
    """Streaming daily volume: filled trades joined to every matching instrument row, then aggregated.

    No watermark: a late trade updates its own day however late it is; the
    state holds one row per day and instrument version.
    """
    f = staging.filled(staging.stg_trades(raw_trades_stream))
    j = f.join(stg_instruments_df, "instrument_id").withColumn("trade_date", F.col("traded_at").cast("date"))
    t = F.col("trade_type")

    def side(s: str, c: str):
        return F.sum(F.when(t == s, F.col(c)).otherwise(F.lit(0)))

    return j.groupBy(*VOLUME_KEYS).agg(
        F.count(F.lit(1)).alias("total_trades"), F.count_if(t == "buy").alias("buy_count"),
        F.count_if(t == "sell").alias("sell_count"), F.sum("quantity").alias("total_quantity"),
        side("buy", "quantity").alias("bought_quantity"), side("sell", "quantity").alias("sold_quantity"),
        F.sum("notional_value").alias("total_notional"), F.sum("price").alias("_ps"),
        F.count("price").alias("_pc"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def _finish_volume(batch: DataFrame) -> DataFrame:
    return batch.select(
        *VOLUME_KEYS, "total_trades", "buy_count", "sell_count",
        *[F.col(c).cast(QUANTITY_SUM).alias(c) for c in ("total_quantity", "bought_quantity", "sold_quantity")],
        F.col("total_notional").cast(NOTIONAL_SUM).alias("total_notional"),
        exact_mean("_ps", "_pc", 12).cast("decimal(22,12)").alias("avg_price"), "min_price", "max_price")


def stream_trading_volume(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    ckpt, out = _work(spark, "trading_volume", work_dir)
    instruments = staging.stg_instruments(read_table(spark, data_dir, "raw_instruments"))
    table = UpsertTable(out, list(VOLUME_KEYS), _finish_volume)
    agg = trading_volume(_trades(spark, data_dir, max_files_per_trigger), instruments)
    run_until_drained(upsert_stream(agg, table, ckpt))
    return table.result(spark, agg.schema)


# ------------------------------------------------------------ risk signals
def risk_signals(raw_risk_stream: DataFrame, stg_users_df: DataFrame) -> DataFrame:
    """Streaming per-user risk aggregates (events joined to every matching user row)."""
    e = staging.stg_risk_events(raw_risk_stream).where(F.col("user_id").isNotNull())
    j = e.join(stg_users_df.select(*RISK_USER_KEYS), "user_id")
    sev, typ = F.col("severity"), F.col("event_type")
    return j.groupBy(*RISK_USER_KEYS).agg(
        F.count(F.lit(1)).alias("total_risk_events"),
        F.count_if(sev == "high").alias("high_severity_events"),
        F.count_if(sev == "medium").alias("medium_severity_events"),
        F.count_if(sev == "low").alias("low_severity_events"),
        F.collect_set(typ).alias("_types"),
        F.count_if(typ == "compliance_flag").alias("compliance_flags"),
        F.count_if(typ == "large_position").alias("large_position_flags"),
        F.count_if(typ == "rapid_trading").alias("rapid_trading_flags"),
        F.count_if(typ == "concentration_risk").alias("concentration_risk_flags"),
        F.min("event_occurred_at").alias("first_risk_event_at"),
        F.max("event_occurred_at").alias("last_risk_event_at"))


def _finish_risk(trade_totals: DataFrame):
    totals = trade_totals.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("total_notional").alias("_tn"), F.col("total_trades").alias("_tt"))

    def finish(batch: DataFrame) -> DataFrame:
        b = batch.join(totals, "user_id", "left")
        high, med, low, comp = (F.col(c) for c in ("high_severity_events", "medium_severity_events",
                                                    "low_severity_events", "compliance_flags"))
        return b.select(
            *RISK_USER_KEYS, "total_risk_events", "high_severity_events", "medium_severity_events",
            "low_severity_events", F.size("_types").cast("bigint").alias("distinct_event_types"),
            "compliance_flags", "large_position_flags", "rapid_trading_flags", "concentration_risk_flags",
            "first_risk_event_at", "last_risk_event_at",
            F.coalesce("_tn", F.lit(0)).cast("decimal(38,2)").alias("user_total_notional"),
            F.coalesce("_tt", F.lit(0)).cast("bigint").alias("user_total_trades"),
            risk_tier(high, med, comp).alias("risk_tier"), risk_score(high, med, low, comp).alias("risk_score"))
    return finish


def stream_risk_signals(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    ckpt, out = _work(spark, "risk_signals", work_dir)
    users = staging.stg_users(read_table(spark, data_dir, "raw_users"))
    totals = rollups.user_trade_totals(staging.stg_trades(read_table(spark, data_dir, "raw_trades")))
    table = UpsertTable(out, list(RISK_USER_KEYS), _finish_risk(totals))
    agg = risk_signals(table_stream(spark, data_dir, "raw_risk_events", max_files_per_trigger), users)
    run_until_drained(upsert_stream(agg, table, ckpt))
    return table.result(spark, agg.schema)


# ------------------------------------------------------------ settlement matching
PAIR_SCHEMA = T.StructType([
    T.StructField("trade_id", T.StringType()), T.StructField("transaction_id", T.StringType()),
    T.StructField("traded_at", T.TimestampNTZType()), T.StructField("transacted_at", T.TimestampNTZType()),
])


def settlement_pairs(raw_trades_stream: DataFrame, raw_transactions_stream: DataFrame,
                     max_hours: int = 72) -> DataFrame:
    """Filled trade rows paired with settlements made 0 to ``max_hours`` after them.

    Rows match however late they arrive, so the join keeps the key and time of both sides' rows as state.
    """
    t = (staging.filled(staging.stg_trades(raw_trades_stream))
         .where(F.col("traded_at").isNotNull())
         .select(F.col("trade_id").alias("t_trade_id"), "traded_at", as_instant("traded_at").alias("t_ev")))
    x = (staging.stg_transactions(raw_transactions_stream)
         .where((F.col("transaction_type") == "trade_settlement") & F.col("trade_id").isNotNull()
                & F.col("transacted_at").isNotNull())
         .select("trade_id", "transaction_id", "transacted_at", as_instant("transacted_at").alias("x_ev")))
    cond = ((F.col("t_trade_id") == F.col("trade_id")) & (F.col("x_ev") >= F.col("t_ev"))
            & (F.col("x_ev") <= F.col("t_ev") + F.expr(f"INTERVAL {max_hours} HOURS")))
    return t.join(x, cond, "inner").select("trade_id", "transaction_id", "traded_at", "transacted_at")


def closest_pairs(pairs: DataFrame) -> DataFrame:
    """One row per (trade_id, transaction_id): the pair with the smallest lag."""
    lag = F.expr("timestampdiff(MICROSECOND, traded_at, transacted_at)")
    best = pairs.groupBy("trade_id", "transaction_id").agg(
        F.min_by(F.struct("traded_at", "transacted_at"), lag).alias("p"))
    return best.select(
        "trade_id", "transaction_id", F.col("p.traded_at").alias("traded_at"),
        F.col("p.transacted_at").alias("transacted_at"),
        F.expr("timestampdiff(SECOND, p.traded_at, p.transacted_at)").cast("bigint").alias("lag_seconds"))


def stream_settlement_matching(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    ckpt, out = _work(spark, "settlement_matching", work_dir)
    pairs = settlement_pairs(_trades(spark, data_dir, max_files_per_trigger),
                             table_stream(spark, data_dir, "raw_transactions", max_files_per_trigger))
    with state_on_disk(spark):
        query = append_to_files(pairs, out, ckpt)
    run_until_drained(query)
    return closest_pairs(read_appended(spark, out, PAIR_SCHEMA))


# Reference SQL (DuckDB): the final result of each stream over the whole table.
def _reference_sql() -> dict[str, str]:
    from ledgerline.functions.sqltext import STAGING_CTES, with_ctes

    stg = with_ctes(STAGING_CTES)
    return {
        "dedup": "SELECT DISTINCT * FROM raw_trades WHERE trade_id IS NOT NULL",
        "hourly": stg + """
SELECT instrument_id, date_trunc('hour', traded_at) AS window_start,
       date_trunc('hour', traded_at) + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS trades,
       CAST(sum(notional_value) AS DECIMAL(38,16)) AS notional
FROM stg_trades WHERE status = 'filled' AND instrument_id IS NOT NULL AND traded_at IS NOT NULL
GROUP BY 1, 2""",
        "alerts": stg + """
SELECT trade_id, user_id, instrument_id, traded_at, notional_value FROM stg_trades
WHERE status = 'filled' AND notional_value >= 250000""",
        "settlement": stg + """
, p AS (SELECT t.trade_id, x.transaction_id, t.traded_at, x.transacted_at,
               epoch_us(x.transacted_at) - epoch_us(t.traded_at) AS lag_us
        FROM stg_trades t JOIN stg_transactions x ON t.trade_id = x.trade_id
        WHERE t.status = 'filled' AND x.transaction_type = 'trade_settlement'
          AND x.transacted_at >= t.traded_at AND x.transacted_at <= t.traded_at + INTERVAL 72 HOURS)
SELECT trade_id, transaction_id, arg_min(traded_at, lag_us) AS traded_at,
       arg_min(transacted_at, lag_us) AS transacted_at, CAST(min(lag_us) // 1000000 AS BIGINT) AS lag_seconds
FROM p GROUP BY 1, 2""",
    }


_SQL = _reference_sql()
STREAM_DEDUP_TRADES_SQL = _SQL["dedup"]
STREAM_HOURLY_INSTRUMENT_VOLUME_SQL = _SQL["hourly"]
STREAM_LARGE_TRADE_ALERTS_SQL = _SQL["alerts"]
STREAM_SETTLEMENT_MATCHING_SQL = _SQL["settlement"]
