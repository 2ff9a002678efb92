"""Trading analytics over filled trades in their current state.

"Filled trades" here are :func:`~ledgerline.operators.trade_state.filled_trades`
rows: each trade id once, in its latest reported state. All measures stay
exact decimals until an output column is a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.decimals import NOTIONAL_SUM, QUANTITY_SUM, money
from ledgerline.functions.ranking import positions_within

def _day():
    return F.col("traded_at").cast("date")


def daily_user_activity(filled: DataFrame) -> DataFrame:
    t = F.col("trade_type")
    return (
        filled.where(F.col("user_id").isNotNull() & F.col("traded_at").isNotNull())
        .groupBy("user_id", _day().alias("trade_date"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(t == "buy").alias("buys"),
            F.count_if(t == "sell").alias("sells"),
            F.sum("notional_value").cast(NOTIONAL_SUM).alias("notional"),
            F.count_distinct("instrument_id").alias("distinct_instruments"),
        )
    )


def net_positions(filled: DataFrame) -> DataFrame:
    t = F.col("trade_type")
    rows = filled.where(
        F.col("user_id").isNotNull() & F.col("instrument_id").isNotNull()
        & F.col("quantity").isNotNull() & t.isin("buy", "sell"))

    def side_sum(side: str, col: str, as_type: str):
        return F.coalesce(F.sum(F.when(t == side, F.col(col))), F.lit(0)).cast(as_type)

    agg = rows.groupBy("user_id", "instrument_id").agg(
        side_sum("buy", "quantity", QUANTITY_SUM).alias("bought_quantity"),
        side_sum("sell", "quantity", QUANTITY_SUM).alias("sold_quantity"),
        side_sum("buy", "notional_value", NOTIONAL_SUM).alias("bought_notional"),
        side_sum("sell", "notional_value", NOTIONAL_SUM).alias("sold_notional"),
    )
    return agg.select(
        "user_id", "instrument_id", "bought_quantity", "sold_quantity",
        (F.col("bought_quantity") - F.col("sold_quantity")).cast("decimal(29,8)").alias("net_quantity"),
        "bought_notional", "sold_notional",
    )


def vwap_daily(filled: DataFrame) -> DataFrame:
    rows = filled.where(
        F.col("instrument_id").isNotNull() & F.col("traded_at").isNotNull()
        & F.col("price").isNotNull() & (F.col("quantity") > 0))
    agg = rows.groupBy("instrument_id", _day().alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").cast(QUANTITY_SUM).alias("traded_quantity"),
        F.sum("notional_value").alias("_pq"),
    )
    return agg.select(
        "instrument_id", "trade_date", "trades", "traded_quantity",
        (F.col("_pq").cast("double") / F.col("traded_quantity").cast("double")).alias("vwap"),
    )


def ohlc_daily(filled: DataFrame) -> DataFrame:
    """Open is the earliest trade of the day (ties: smallest id), close the latest (ties: largest id)."""
    rows = filled.where(
        F.col("instrument_id").isNotNull() & F.col("traded_at").isNotNull() & F.col("price").isNotNull())
    when = F.struct("traded_at", "trade_id")
    return rows.groupBy("instrument_id", _day().alias("trade_date")).agg(
        F.min_by("price", when).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", when).alias("close_price"),
        F.sum("quantity").cast(QUANTITY_SUM).alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def instrument_daily_returns(ohlc: DataFrame) -> DataFrame:
    """Close-to-close return against the instrument's previous trading day.

    The window holds one row per instrument and day, so even the busiest
    instrument's partition is only as long as its number of trading days.
    """
    w = Window.partitionBy("instrument_id").orderBy("trade_date")
    prev = ohlc.select(
        "instrument_id", "trade_date", "close_price",
        F.lag("trade_date").over(w).alias("prev_trade_date"),
        F.lag("close_price").over(w).alias("prev_close"),
    )
    return prev.where(F.col("prev_trade_date").isNotNull()).select(
        "instrument_id", "trade_date", "close_price", "prev_trade_date", "prev_close",
        (F.try_divide(F.col("close_price").cast("double"), F.col("prev_close").cast("double")) - 1)
        .alias("daily_return"),
    )


def rolling_7d_user_notional(daily: DataFrame) -> DataFrame:
    """Seven-calendar-day trailing sums per user over one-row-per-day input."""
    day_no = F.datediff(F.col("trade_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("user_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "user_id", "trade_date",
        F.col("notional").alias("day_notional"),
        F.sum("notional").over(w).cast(NOTIONAL_SUM).alias("rolling_7d_notional"),
        F.sum("trades").over(w).cast("bigint").alias("trades_7d"),
    )


def hourly_volume_profile(filled: DataFrame) -> DataFrame:
    return (
        filled.where(F.col("traded_at").isNotNull())
        .groupBy(F.hour("traded_at").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("notional_value").cast(NOTIONAL_SUM).alias("notional"),
            F.count_distinct("user_id").alias("traders"),
        )
    )


def dormant_users(stg_users_df: DataFrame, filled: DataFrame, idle_days: int = 30) -> DataFrame:
    """Users with no filled trade in the last ``idle_days`` days of the data, or none at all."""
    reference_day = filled.agg(F.max("traded_at").cast("date")).scalar()
    users = stg_users_df.select("user_id").distinct()
    last = (filled.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max("traded_at").alias("last_trade_at")))
    out = users.join(last, "user_id", "left").select(
        "user_id", "last_trade_at",
        F.datediff(reference_day, F.col("last_trade_at").cast("date")).alias("days_inactive"),
    )
    return out.where(F.col("days_inactive").isNull() | (F.col("days_inactive") > idle_days))


def signup_cohorts(stg_users_df: DataFrame, filled: DataFrame, window_hours: int = 720) -> DataFrame:
    users = (stg_users_df.where(F.col("created_at").isNotNull())
             .groupBy("user_id").agg(F.min("created_at").alias("created_at")))
    first = (filled.where(F.col("user_id").isNotNull() & F.col("traded_at").isNotNull())
             .groupBy("user_id").agg(F.min("traded_at").alias("first_trade_at")))
    j = users.join(first, "user_id", "left")
    within = (F.col("first_trade_at") >= F.col("created_at")) & (
        F.col("first_trade_at") <= F.col("created_at") + F.expr(f"INTERVAL {window_hours} HOURS"))
    return j.groupBy(F.trunc("created_at", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count("first_trade_at").alias("traders"),
        F.count_if(within).alias("traders_30d"),
    )


def monthly_cash_flows(stg_transactions_df: DataFrame) -> DataFrame:
    t = F.col("transaction_type")

    def typed_sum(kind: str):
        return F.coalesce(F.sum(F.when(t == kind, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    return (
        stg_transactions_df.where(F.col("user_id").isNotNull() & F.col("transacted_at").isNotNull())
        .groupBy("user_id", F.trunc("transacted_at", "month").alias("month"))
        .agg(
            typed_sum("deposit").alias("deposits"),
            typed_sum("withdrawal").alias("withdrawals"),
            typed_sum("trade_settlement").alias("settled"),
            F.coalesce(F.sum("fee"), F.lit(0)).cast("decimal(28,2)").alias("fees_paid"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def concentration_by_user(filled: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Largest instrument share of each user's notional (ties to the smallest id)."""
    per = (
        filled.where(F.col("user_id").isNotNull() & F.col("instrument_id").isNotNull()
                     & F.col("notional_value").isNotNull())
        .groupBy("user_id", "instrument_id").agg(F.sum("notional_value").alias("s"))
    )
    user = per.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("instruments"),
        F.sum("s").alias("total"),
        F.min_by(F.struct("instrument_id", "s"), F.struct((-F.col("s")).alias("k"), "instrument_id")).alias("top"),
    )
    share = F.col("top.s").cast("double") / F.col("total").cast("double")
    return user.where(F.col("total") > 0).select(
        "user_id", "instruments",
        F.col("top.instrument_id").alias("top_instrument_id"),
        share.alias("top_share"),
        (share >= threshold).alias("concentrated"),
    )


def large_trade_alerts(filled: DataFrame, multiple: int = 10, floor: int = 50000) -> DataFrame:
    """Trades at least ``multiple`` times the user's median notional and at least ``floor``.

    The exact median comes from the skew-safe :func:`positions_within`: the
    one or two middle values per user are found by position, so a user with
    a third of all trades is still ranked across many tasks.
    """
    rows = filled.where(F.col("user_id").isNotNull() & F.col("notional_value").isNotNull())
    ranked = positions_within(rows.select("user_id", "notional_value"), ["user_id"], "notional_value")
    lo = F.floor((F.col("group_size") + 1) / 2)
    hi = F.ceil((F.col("group_size") + 1) / 2)
    mid = (ranked.where((F.col("pos") == lo) | (F.col("pos") == hi))
           .groupBy("user_id").agg(F.sum("notional_value").alias("_s"), F.count(F.lit(1)).alias("_c")))
    # median = _s / _c with _c in (1, 2); test notional * _c >= multiple * _s without dividing.
    # Operand types are narrowed so both products keep all 16 decimal places.
    j = rows.join(mid, "user_id")
    lhs = F.col("notional_value").cast("decimal(36,16)") * F.col("_c").cast("decimal(1,0)")
    rhs = F.col("_s").cast("decimal(35,16)") * F.lit(multiple).cast("decimal(2,0)")
    cond = (lhs >= rhs) & (F.col("notional_value") >= floor)
    return j.where(cond).select(
        "trade_id", "user_id", "instrument_id", "traded_at", "notional_value",
        (F.col("_s").cast("double") / F.col("_c")).alias("user_median"),
    )


def risk_event_trade_context(stg_risk_events_df: DataFrame, state: DataFrame) -> DataFrame:
    events = stg_risk_events_df.where(F.col("trade_id").isNotNull())
    trades = state.select(
        "trade_id", "instrument_id", "notional_value", F.col("status").alias("trade_status"),
        "traded_at", F.lit(True).alias("_found"))
    j = events.join(trades, "trade_id", "left")
    secs = F.expr("timestampdiff(SECOND, traded_at, event_occurred_at)")
    return j.select(
        "event_id", "trade_id", "event_type", "severity", "event_occurred_at",
        F.coalesce("_found", F.lit(False)).alias("trade_found"),
        "instrument_id", "notional_value", "trade_status", "traded_at",
        secs.cast("bigint").alias("seconds_after_trade"),
    )


def settlement_reconciliation(filled: DataFrame, stg_transactions_df: DataFrame) -> DataFrame:
    """Match filled trades with settlement transactions by trade id."""
    expected = filled.select("trade_id", money("notional_value").alias("expected_amount"),
                             F.lit(True).alias("_trade"))
    settlements = (
        stg_transactions_df
        .where((F.col("transaction_type") == "trade_settlement") & F.col("trade_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.struct("amount", "trade_id")).alias("v"))
        .select(F.col("v.trade_id").alias("trade_id"), F.col("v.amount").alias("amount"))
        .groupBy("trade_id")
        .agg(F.sum("amount").alias("settled_amount"), F.count(F.lit(1)).alias("settlements"))
    )
    j = expected.join(settlements, "trade_id", "full_outer")
    status = (
        F.when(F.col("_trade").isNull(), "orphan")
        .when(F.col("settlements").isNull(), "unsettled")
        .when(F.col("settled_amount") == F.col("expected_amount"), "settled")
        .otherwise("mismatch")
    )
    return j.select(
        "trade_id", "expected_amount",
        F.col("settled_amount").cast("decimal(28,2)").alias("settled_amount"),
        F.coalesce("settlements", F.lit(0)).cast("bigint").alias("settlements"),
        status.alias("status"),
    )


def duplicate_key_report(raw_tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Ids held by two or more rows, with copies and distinct versions per id.

    Each table is grouped by all of its columns first (exact repeats collapse
    map-side), then by id: copies sum the group sizes, versions count groups.
    """
    parts = []
    for table, key in keys.items():
        df = raw_tables[table]
        rows = df.where(F.col(key).isNotNull()).groupBy(*df.columns).count()
        per_id = rows.groupBy(key).agg(
            F.sum("count").alias("copies"), F.count(F.lit(1)).alias("versions"))
        parts.append(per_id.where(F.col("copies") >= 2).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
            F.col("copies").cast("bigint").alias("copies"), F.col("versions").cast("bigint").alias("versions")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over filled current-state trades ("ft").
def _reference_sql() -> dict[str, str]:
    from ledgerline.functions.sqltext import STAGING_CTES, TRADE_STATE_CTES, with_ctes

    ft = with_ctes(STAGING_CTES, TRADE_STATE_CTES)
    daily = """
SELECT user_id, CAST(traded_at AS DATE) AS trade_date, CAST(count(*) AS BIGINT) AS trades,
       CAST(count(*) FILTER (WHERE trade_type = 'buy') AS BIGINT) AS buys,
       CAST(count(*) FILTER (WHERE trade_type = 'sell') AS BIGINT) AS sells,
       CAST(sum(notional_value) AS DECIMAL(38,16)) AS notional,
       CAST(count(DISTINCT instrument_id) AS BIGINT) AS distinct_instruments
FROM ft WHERE user_id IS NOT NULL AND traded_at IS NOT NULL GROUP BY 1, 2"""
    ohlc = """
SELECT instrument_id, CAST(traded_at AS DATE) AS trade_date,
       first(price ORDER BY traded_at ASC, trade_id ASC) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       first(price ORDER BY traded_at DESC, trade_id DESC) AS close_price,
       CAST(sum(quantity) AS DECIMAL(28,8)) AS volume, CAST(count(*) AS BIGINT) AS trades
FROM ft WHERE instrument_id IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2"""
    users_sql = "SELECT DISTINCT user_id FROM stg_users"
    return {
        "daily_user_activity": ft + daily,
        "net_positions": ft + """
SELECT user_id, instrument_id,
       CAST(coalesce(sum(quantity) FILTER (WHERE trade_type = 'buy'), 0) AS DECIMAL(28,8)) AS bought_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE trade_type = 'sell'), 0) AS DECIMAL(28,8)) AS sold_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE trade_type = 'buy'), 0)
            - coalesce(sum(quantity) FILTER (WHERE trade_type = 'sell'), 0) AS DECIMAL(29,8)) AS net_quantity,
       CAST(coalesce(sum(notional_value) FILTER (WHERE trade_type = 'buy'), 0) AS DECIMAL(38,16)) AS bought_notional,
       CAST(coalesce(sum(notional_value) FILTER (WHERE trade_type = 'sell'), 0) AS DECIMAL(38,16)) AS sold_notional
FROM ft WHERE user_id IS NOT NULL AND instrument_id IS NOT NULL AND quantity IS NOT NULL
      AND trade_type IN ('buy', 'sell')
GROUP BY 1, 2""",
        "vwap_daily": ft + """
SELECT instrument_id, CAST(traded_at AS DATE) AS trade_date, CAST(count(*) AS BIGINT) AS trades,
       CAST(sum(quantity) AS DECIMAL(28,8)) AS traded_quantity,
       CAST(sum(notional_value) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS vwap
FROM ft WHERE instrument_id IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL AND quantity > 0
GROUP BY 1, 2""",
        "ohlc_daily": ft + ohlc,
        "instrument_daily_returns": with_ctes(STAGING_CTES, TRADE_STATE_CTES, f"o AS ({ohlc})") + """
SELECT instrument_id, trade_date, close_price, prev_trade_date, prev_close,
       CASE WHEN prev_close <> 0 THEN CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END
           AS daily_return
FROM (SELECT instrument_id, trade_date, close_price,
             lag(trade_date) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_trade_date,
             lag(close_price) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_close
      FROM o)
WHERE prev_trade_date IS NOT NULL""",
        "rolling_7d_user_notional": with_ctes(STAGING_CTES, TRADE_STATE_CTES, f"d AS ({daily})") + """
SELECT user_id, trade_date, notional AS day_notional,
       CAST(sum(notional) OVER w AS DECIMAL(38,16)) AS rolling_7d_notional,
       CAST(sum(trades) OVER w AS BIGINT) AS trades_7d
FROM d WINDOW w AS (PARTITION BY user_id ORDER BY trade_date
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""",
        "hourly_volume_profile": ft + """
SELECT CAST(hour(traded_at) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trades,
       CAST(sum(notional_value) AS DECIMAL(38,16)) AS notional,
       CAST(count(DISTINCT user_id) AS BIGINT) AS traders
FROM ft WHERE traded_at IS NOT NULL GROUP BY 1""",
        "dormant_users": ft + f"""
, u AS ({users_sql}),
  l AS (SELECT user_id, max(traded_at) AS last_trade_at FROM ft WHERE user_id IS NOT NULL GROUP BY 1),
  x AS (SELECT u.user_id, l.last_trade_at,
               CAST(date_diff('day', CAST(l.last_trade_at AS DATE),
                              (SELECT CAST(max(traded_at) AS DATE) FROM ft)) AS INTEGER) AS days_inactive
        FROM u LEFT JOIN l ON u.user_id = l.user_id)
SELECT * FROM x WHERE days_inactive IS NULL OR days_inactive > 30""",
        "signup_cohorts": ft + """
, u AS (SELECT user_id, min(created_at) AS created_at FROM stg_users WHERE created_at IS NOT NULL GROUP BY 1),
  f AS (SELECT user_id, min(traded_at) AS first_trade_at FROM ft
        WHERE user_id IS NOT NULL AND traded_at IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS users,
       CAST(count(f.first_trade_at) AS BIGINT) AS traders,
       CAST(count(*) FILTER (WHERE f.first_trade_at >= u.created_at
                              AND f.first_trade_at <= u.created_at + INTERVAL 720 HOURS) AS BIGINT) AS traders_30d
FROM u LEFT JOIN f ON u.user_id = f.user_id GROUP BY 1""",
        "monthly_cash_flows": with_ctes(STAGING_CTES) + """
SELECT user_id, CAST(date_trunc('month', transacted_at) AS DATE) AS month,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'deposit'), 0) AS DECIMAL(28,2)) AS deposits,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS DECIMAL(28,2)) AS withdrawals,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'trade_settlement'), 0) AS DECIMAL(28,2))
           AS settled,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(28,2)) AS fees_paid, CAST(count(*) AS BIGINT) AS transactions
FROM stg_transactions WHERE user_id IS NOT NULL AND transacted_at IS NOT NULL GROUP BY 1, 2""",
        "concentration_by_user": ft + """
, p AS (SELECT user_id, instrument_id, sum(notional_value) AS s FROM ft
        WHERE user_id IS NOT NULL AND instrument_id IS NOT NULL AND notional_value IS NOT NULL GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, instrument_id ASC) AS rn,
               count(*) OVER (PARTITION BY user_id) AS n, sum(s) OVER (PARTITION BY user_id) AS total FROM p)
SELECT user_id, CAST(n AS BIGINT) AS instruments, instrument_id AS top_instrument_id,
       CAST(s AS DOUBLE) / CAST(total AS DOUBLE) AS top_share,
       CAST(s AS DOUBLE) / CAST(total AS DOUBLE) >= 0.30 AS concentrated
FROM r WHERE rn = 1 AND total > 0""",
        "large_trade_alerts": ft + """
, t AS (SELECT * FROM ft WHERE user_id IS NOT NULL AND notional_value IS NOT NULL),
  r AS (SELECT user_id, notional_value,
               row_number() OVER (PARTITION BY user_id ORDER BY notional_value) AS pos,
               count(*) OVER (PARTITION BY user_id) AS n FROM t),
  m AS (SELECT user_id, sum(notional_value) AS s, count(*) AS c FROM r
        WHERE pos = (n + 1) // 2 OR pos = (n + 2) // 2 GROUP BY 1)
SELECT t.trade_id, t.user_id, t.instrument_id, t.traded_at, t.notional_value,
       CAST(m.s AS DOUBLE) / m.c AS user_median
FROM t JOIN m ON t.user_id = m.user_id
WHERE t.notional_value * m.c >= 10 * m.s AND t.notional_value >= 50000""",
        "risk_event_trade_context": with_ctes(STAGING_CTES, TRADE_STATE_CTES) + """
SELECT e.event_id, e.trade_id, e.event_type, e.severity, e.event_occurred_at,
       t.trade_id IS NOT NULL AS trade_found, t.instrument_id, t.notional_value, t.status AS trade_status,
       t.traded_at,
       CAST((epoch_us(e.event_occurred_at) - epoch_us(t.traded_at)) // 1000000 AS BIGINT) AS seconds_after_trade
FROM stg_risk_events e LEFT JOIN trade_state t ON e.trade_id = t.trade_id
WHERE e.trade_id IS NOT NULL""",
        "settlement_reconciliation": ft + """
, s AS (SELECT trade_id, amount FROM (
          SELECT trade_id, amount, row_number() OVER (PARTITION BY transaction_id
                 ORDER BY amount DESC NULLS LAST, trade_id DESC NULLS LAST) AS rn
          FROM stg_transactions WHERE transaction_type = 'trade_settlement' AND trade_id IS NOT NULL)
        WHERE rn = 1),
  a AS (SELECT trade_id, sum(amount) AS settled_amount, count(*) AS settlements FROM s GROUP BY 1),
  e AS (SELECT trade_id, CAST(round(notional_value, 2) AS DECIMAL(38,2)) AS expected_amount FROM ft)
SELECT coalesce(e.trade_id, a.trade_id) AS trade_id, e.expected_amount,
       CAST(a.settled_amount AS DECIMAL(28,2)) AS settled_amount,
       CAST(coalesce(a.settlements, 0) AS BIGINT) AS settlements,
       CASE WHEN e.trade_id IS NULL THEN 'orphan' WHEN a.trade_id IS NULL THEN 'unsettled'
            WHEN a.settled_amount = e.expected_amount THEN 'settled' ELSE 'mismatch' END AS status
FROM e FULL OUTER JOIN a ON e.trade_id = a.trade_id""",
        "duplicate_key_report": "\nUNION ALL\n".join(
            f"""SELECT '{t}' AS table_name, {k} AS key_value, CAST(sum(c) AS BIGINT) AS copies,
       CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS c FROM {t} WHERE {k} IS NOT NULL GROUP BY ALL) GROUP BY {k} HAVING sum(c) >= 2"""
            for t, k in (("raw_users", "user_id"), ("raw_instruments", "instrument_id"),
                         ("raw_trades", "trade_id"), ("raw_transactions", "transaction_id"),
                         ("raw_risk_events", "event_id"))),
    }


_SQL = _reference_sql()
DAILY_USER_ACTIVITY_SQL = _SQL["daily_user_activity"]
NET_POSITIONS_SQL = _SQL["net_positions"]
VWAP_DAILY_SQL = _SQL["vwap_daily"]
OHLC_DAILY_SQL = _SQL["ohlc_daily"]
INSTRUMENT_DAILY_RETURNS_SQL = _SQL["instrument_daily_returns"]
ROLLING_7D_USER_NOTIONAL_SQL = _SQL["rolling_7d_user_notional"]
HOURLY_VOLUME_PROFILE_SQL = _SQL["hourly_volume_profile"]
DORMANT_USERS_SQL = _SQL["dormant_users"]
SIGNUP_COHORTS_SQL = _SQL["signup_cohorts"]
MONTHLY_CASH_FLOWS_SQL = _SQL["monthly_cash_flows"]
CONCENTRATION_BY_USER_SQL = _SQL["concentration_by_user"]
LARGE_TRADE_ALERTS_SQL = _SQL["large_trade_alerts"]
RISK_EVENT_TRADE_CONTEXT_SQL = _SQL["risk_event_trade_context"]
SETTLEMENT_RECONCILIATION_SQL = _SQL["settlement_reconciliation"]
DUPLICATE_KEY_REPORT_SQL = _SQL["duplicate_key_report"]
