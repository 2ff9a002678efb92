"""Per-user trade sequences: sessions, bursts, wash-trade pairs, FIFO profit.

These need the order of a user's trades. A window partitioned by user alone
would put a user holding a third of all trades into one task, so the
sequence work is split into fixed time buckets per user:

* sessions carry their start across bucket boundaries through a small
  per-(user, bucket) summary, itself scanned per user (one row per bucket);
* burst windows read a halo: trades within the window length before a
  bucket's start are copied into that bucket as context rows;
* wash-trade pairs are a band join on (user, instrument, quantity, bucket),
  each sell probing its own and the two neighbouring buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.decimals import NOTIONAL_SUM
from ledgerline.functions.timeline import MICROS_PER_SECOND, bucket_of, epoch_micros


def trading_sessions(filled: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions of each user's filled trades split by gaps of more than ``gap_minutes``.

    Within a (user, hour) bucket a trade starts a session when it follows its
    predecessor by more than the gap. One summary row per bucket (first and
    last trade, last internal start) is scanned per user to decide whether a
    bucket's first trade starts a session and which earlier start carries
    into the bucket; it is joined back once.
    """
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    t = (filled.where(F.col("user_id").isNotNull() & F.col("traded_at").isNotNull())
         .select("trade_id", "user_id", "traded_at", "notional_value", "instrument_id",
                 epoch_micros("traded_at").alias("us")))
    t = t.withColumn("b", bucket_of(F.col("us"), bucket_seconds))
    # trade_id makes the order total, so both window passes see trades at one instant in the same order.
    in_bucket = Window.partitionBy("user_id", "b").orderBy("us", "trade_id")
    t = t.withColumn("prev_us", F.lag("us").over(in_bucket))
    internal_start = F.col("prev_us").isNotNull() & ((F.col("us") - F.col("prev_us")) > gap)

    summary = t.groupBy("user_id", "b").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"),
        F.max(F.when(internal_start, F.col("us"))).alias("last_internal_start"))
    by_user = Window.partitionBy("user_id").orderBy("b")
    summary = summary.withColumn("prev_bucket_last", F.lag("last_us").over(by_user))
    first_starts = F.col("prev_bucket_last").isNull() | ((F.col("first_us") - F.col("prev_bucket_last")) > gap)
    summary = summary.withColumn(
        "bucket_last_start", F.coalesce("last_internal_start", F.when(first_starts, F.col("first_us"))))
    summary = summary.select(
        "user_id", "b", "prev_bucket_last",
        F.last("bucket_last_start", ignorenulls=True).over(
            by_user.rowsBetween(Window.unboundedPreceding, -1)).alias("carried_start"))

    t = t.join(summary, ["user_id", "b"])
    prev = F.coalesce("prev_us", "prev_bucket_last")
    t = t.withColumn("is_start", prev.isNull() | ((F.col("us") - prev) > gap))
    start_in_bucket = F.max(F.when(F.col("is_start"), F.col("us"))).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = t.withColumn("session_us", F.coalesce(start_in_bucket, F.col("carried_start")))
    return t.groupBy("user_id", "session_us").agg(
        F.min("traded_at").alias("session_start"),
        F.max("traded_at").alias("session_end"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("notional_value").cast(NOTIONAL_SUM).alias("notional"),
        F.count_distinct("instrument_id").alias("instruments"),
    ).drop("session_us")


def rapid_trading_bursts(filled: DataFrame, min_trades: int = 10, window_seconds: int = 60,
                         bucket_seconds: int = 3600) -> DataFrame:
    """Users with ``min_trades`` or more filled trades within any ``window_seconds`` span."""
    width = window_seconds * MICROS_PER_SECOND
    t = (filled.where(F.col("user_id").isNotNull() & F.col("traded_at").isNotNull())
         .select("user_id", "traded_at", epoch_micros("traded_at").alias("us")))
    t = t.withColumn("b", bucket_of(F.col("us"), bucket_seconds))
    owners = t.withColumn("own", F.lit(True))
    next_start = (F.col("b") + 1) * F.lit(bucket_seconds * MICROS_PER_SECOND)
    halo = (t.where(F.col("us") >= next_start - width)
            .withColumn("b", F.col("b") + 1).withColumn("own", F.lit(False)))
    # Trades up to now less those before the span: two running counts, so a crowded minute costs linear time.
    w = Window.partitionBy("user_id", "b").orderBy("us")
    until, before = (F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, end)) for end in (0, -width - 1))
    counted = owners.unionByName(halo).withColumn("window_count", until - before)
    burst = F.col("window_count") >= min_trades
    per_user = counted.where("own").groupBy("user_id").agg(
        F.max("window_count").alias("max_trades_60s"),
        F.count_if(burst).alias("burst_trades"),
        F.min(F.when(burst, F.col("traded_at"))).alias("first_burst_at"),
    )
    return per_user.where(F.col("max_trades_60s") >= min_trades)


def wash_trade_candidates(filled: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Buy/sell pairs of equal quantity by one user in one instrument within ``max_seconds``."""
    base = (filled.where(F.col("user_id").isNotNull() & F.col("instrument_id").isNotNull()
                         & F.col("quantity").isNotNull() & F.col("traded_at").isNotNull())
            .select("trade_id", "user_id", "instrument_id", "trade_type", "quantity", "traded_at",
                    epoch_micros("traded_at").alias("us")))
    base = base.withColumn("b", bucket_of(F.col("us"), max_seconds))
    buys = base.where(F.col("trade_type") == "buy").select(
        F.col("trade_id").alias("buy_trade_id"), "user_id", "instrument_id", "quantity", "b",
        F.col("us").alias("buy_us"))
    sells = (base.where(F.col("trade_type") == "sell")
             .select(F.col("trade_id").alias("sell_trade_id"), "user_id", "instrument_id", "quantity",
                     F.col("us").alias("sell_us"),
                     F.explode(F.array(F.col("b") - 1, F.col("b"), F.col("b") + 1)).alias("b")))
    pairs = buys.join(sells, ["user_id", "instrument_id", "quantity", "b"])
    apart = F.abs(F.col("buy_us") - F.col("sell_us"))
    return pairs.where(apart <= max_seconds * MICROS_PER_SECOND).select(
        "buy_trade_id", "sell_trade_id", "user_id", "instrument_id", "quantity",
        F.floor(apart / 1000).cast("bigint").alias("millis_apart"))


def fifo_realized_pnl(filled: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Realized profit per user and instrument, matching sells against the oldest open buys.

    FIFO matching needs no per-lot state: with cumulative bought ``B`` and
    sold ``S`` quantities, the cumulative consumed buy quantity after each
    trade is ``C = S + min(0, running min of (B - S))`` (sells beyond the
    open lots are ignored). Each sell consumes ``C - C_prev`` at its price,
    and the consumed buys are exactly the first ``C_final`` units of the
    buy sequence, whose cost is summed lot by lot. All arithmetic is exact.

    The running sums and minimum are computed per (user, instrument, time
    bucket) and stitched together by a scan over one summary row per
    bucket, so a pair holding a large share of all trades still spreads
    over many tasks.
    """
    key = ["user_id", "instrument_id"]
    q, p = F.col("quantity"), F.col("price")
    t = (filled.where(F.col("user_id").isNotNull() & F.col("instrument_id").isNotNull()
                      & p.isNotNull() & F.col("traded_at").isNotNull() & (q > 0)
                      & F.col("trade_type").isin("buy", "sell"))
         .select(*key, "trade_id", "traded_at", "trade_type", "quantity", "price"))
    is_buy = F.col("trade_type") == "buy"
    t = (t.withColumn("bq", F.when(is_buy, q).otherwise(F.lit(0)).cast("decimal(18,8)"))
         .withColumn("sq", F.when(is_buy, F.lit(0)).otherwise(q).cast("decimal(18,8)"))
         .withColumn("bk", bucket_of(epoch_micros("traded_at"), bucket_seconds)))
    local = Window.partitionBy(*key, "bk").orderBy("traded_at", "trade_id")
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    t = (t.withColumn("lb", F.sum("bq").over(upto)).withColumn("ls", F.sum("sq").over(upto))
         .withColumn("lm", F.min(F.col("lb") - F.col("ls")).over(upto))
         .withColumn("lm_prev", F.min(F.col("lb") - F.col("ls")).over(earlier)))
    # One summary row per bucket: its totals and the lowest (bought - sold) inside it.
    buckets = t.groupBy(*key, "bk").agg(F.sum("bq").alias("tb"), F.sum("sq").alias("ts"),
                                        F.min(F.col("lb") - F.col("ls")).alias("tm"))
    before = Window.partitionBy(*key).orderBy("bk").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *key, "bk", "tm", "ts",
        F.coalesce(F.sum("tb").over(before), F.lit(0)).cast("decimal(28,8)").alias("B0"),
        F.coalesce(F.sum("ts").over(before), F.lit(0)).cast("decimal(28,8)").alias("S0"))
    # Lowest (bought - sold) reached in any earlier bucket, in whole-sequence terms.
    low = F.col("tm") + F.col("B0") - F.col("S0")
    buckets = buckets.withColumn("M0", F.min(low).over(before)).withColumn("_low", low)
    # Consumed quantity after the last trade: all sells plus the lowest point, if below zero.
    finals = buckets.groupBy(*key).agg(
        (F.sum("ts").cast("decimal(28,8)") + F.least(F.lit(0), F.min("_low")).cast("decimal(28,8)"))
        .cast("decimal(28,8)").alias("C_final"))
    buckets = buckets.join(finals, key).select(*key, "bk", "B0", "S0", "M0", "C_final")
    t = t.join(buckets, [*key, "bk"])
    d0 = F.col("B0") - F.col("S0")

    def consumed_after(local_min):
        best = F.least(F.coalesce(F.col("M0"), local_min + d0), local_min + d0)
        return F.least(F.lit(0), F.coalesce(best, F.col("M0"), F.lit(0)))

    t = t.withColumn("C", (F.col("S0") + F.col("ls") + consumed_after(F.col("lm"))).cast("decimal(28,8)"))
    t = t.withColumn("C_prev", (F.col("S0") + F.col("ls") - F.col("sq") + consumed_after(F.col("lm_prev")))
                     .cast("decimal(28,8)"))
    t = t.withColumn("B", F.col("B0") + F.col("lb"))
    consumed = (F.col("C") - F.col("C_prev")).cast("decimal(18,8)")
    lot_start = F.col("B") - F.col("bq")
    used = F.greatest(F.lit(0), F.least(F.col("B"), F.col("C_final")) - lot_start).cast("decimal(18,8)")
    agg = t.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(~is_buy, consumed * p)), F.lit(0)).alias("_rev"),
        F.coalesce(F.sum(F.when(is_buy, used * p)), F.lit(0)).alias("_used"),
        F.coalesce(F.sum(F.when(is_buy, F.col("bq") * p)), F.lit(0)).alias("_cost"),
        F.max("C_final").alias("_matched"),
        F.sum("bq").alias("_bought"),
    )
    return agg.select(
        *key,
        (F.col("_rev").cast("decimal(37,16)") - F.col("_used").cast("decimal(37,16)")).cast("decimal(38,16)")
        .alias("realized_pnl"),
        F.col("_matched").cast("decimal(28,8)").alias("matched_quantity"),
        (F.col("_bought") - F.col("_matched")).cast("decimal(28,8)").alias("open_quantity"),
        (F.col("_cost").cast("decimal(37,16)") - F.col("_used").cast("decimal(37,16)")).cast("decimal(38,16)")
        .alias("open_cost"),
    )


# Reference SQL (DuckDB): plain per-user windows and a self-join.
def _reference_sql() -> dict[str, str]:
    from ledgerline.functions.sqltext import STAGING_CTES, TRADE_STATE_CTES, with_ctes

    ft = with_ctes(STAGING_CTES, TRADE_STATE_CTES)
    return {
        "sessions": ft + """
, t AS (SELECT *, lag(traded_at) OVER (PARTITION BY user_id ORDER BY traded_at) AS prev
        FROM ft WHERE user_id IS NOT NULL AND traded_at IS NOT NULL),
  s AS (SELECT *, sum(CASE WHEN prev IS NULL OR traded_at - prev > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY traded_at ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT user_id, min(traded_at) AS session_start, max(traded_at) AS session_end,
       CAST(count(*) AS BIGINT) AS trades, CAST(sum(notional_value) AS DECIMAL(38,16)) AS notional,
       CAST(count(DISTINCT instrument_id) AS BIGINT) AS instruments
FROM s GROUP BY user_id, sid""",
        "bursts": ft + """
, t AS (SELECT user_id, traded_at, count(*) OVER (PARTITION BY user_id ORDER BY traded_at
               RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW) AS wc
        FROM ft WHERE user_id IS NOT NULL AND traded_at IS NOT NULL)
SELECT user_id, CAST(max(wc) AS BIGINT) AS max_trades_60s,
       CAST(count(*) FILTER (WHERE wc >= 10) AS BIGINT) AS burst_trades,
       min(traded_at) FILTER (WHERE wc >= 10) AS first_burst_at
FROM t GROUP BY user_id HAVING max(wc) >= 10""",
        "wash": ft + """
, t AS (SELECT * FROM ft WHERE user_id IS NOT NULL AND instrument_id IS NOT NULL AND quantity IS NOT NULL
                          AND traded_at IS NOT NULL)
SELECT b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id, b.user_id, b.instrument_id, b.quantity,
       CAST(abs(epoch_ms(b.traded_at) - epoch_ms(s.traded_at)) AS BIGINT) AS millis_apart
FROM t b JOIN t s ON b.user_id = s.user_id AND b.instrument_id = s.instrument_id AND b.quantity = s.quantity
WHERE b.trade_type = 'buy' AND s.trade_type = 'sell'
  AND abs(epoch_us(b.traded_at) - epoch_us(s.traded_at)) <= 300000000""",
    }


_SQL = _reference_sql()
TRADING_SESSIONS_SQL = _SQL["sessions"]
RAPID_TRADING_BURSTS_SQL = _SQL["bursts"]
WASH_TRADE_CANDIDATES_SQL = _SQL["wash"]
