"""Current state of each trade: an order-independent upsert keyed on trade_id.

A trade can be reported several times (re-deliveries, a pending report later
filled). The winning version is chosen by one total order, so applying rows
in any order, or applying them twice, gives the same table:

1. latest ``traded_at`` (NULL is oldest);
2. status ``filled`` > ``cancelled`` > ``pending`` > any other > NULL;
3. smallest ``user_id``, ``instrument_id``, ``trade_type``, ``quantity``,
   ``price`` (NULLs first), then status text.

The choice is a single ``min_by`` aggregation per trade_id: partial
aggregation runs map-side, and trade ids are not skewed, so the one shuffle
on trade_id is balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_COLUMNS = ("trade_id", "user_id", "instrument_id", "trade_type", "quantity", "price",
                 "notional_value", "traded_at", "status")

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _version_order() -> F.Column:
    """Ascending sort key whose minimum is the winning version."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, traded_at)")
    status_rank = (
        F.when(F.col("status") == "filled", 0)
        .when(F.col("status") == "cancelled", 1)
        .when(F.col("status") == "pending", 2)
        .when(F.col("status").isNotNull(), 3)
        .otherwise(4)
    )
    return F.struct(
        F.col("traded_at").isNull().alias("k0"),
        (-micros).alias("k1"),
        status_rank.alias("k2"),
        F.col("user_id").alias("k3"),
        F.col("instrument_id").alias("k4"),
        F.col("trade_type").alias("k5"),
        F.col("quantity").alias("k6"),
        F.col("price").alias("k7"),
        F.col("status").alias("k8"),
    )


def current_trade_state(stg_trades_df: DataFrame) -> DataFrame:
    """One row per trade_id in its latest reported state (columns of stg_trades)."""
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]])
    return (
        stg_trades_df.where(F.col("trade_id").isNotNull())
        .groupBy("trade_id")
        .agg(F.min_by(payload, _version_order()).alias("v"))
        .select("trade_id", *[F.col(f"v.{c}").alias(c) for c in STATE_COLUMNS[1:]])
    )


def filled_trades(stg_trades_df: DataFrame) -> DataFrame:
    """Current-state trades whose status is ``filled``: each trade_id counts once."""
    return current_trade_state(stg_trades_df).where(F.col("status") == "filled")


def merge_trade_state(spark: SparkSession, table_dir: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the trade state table stored under ``table_dir``.

    The table is a sequence of immutable versions ``<table_dir>/v=<n>``; a new
    version is the upsert of the newest one with ``updates``, written in full
    before it becomes visible (the readers pick the highest complete version,
    marked by Spark's ``_SUCCESS`` file). Re-applying the same rows yields an
    identical version. Returns the new current state.
    """
    from ledgerline.sources.catalog import latest_version, read_version, write_next_version

    current = latest_version(spark, table_dir)
    combined = updates.select(*STATE_COLUMNS)
    if current is not None:
        combined = read_version(spark, table_dir, current).select(*STATE_COLUMNS).unionByName(combined)
    merged = current_trade_state(combined)
    version = write_next_version(spark, table_dir, merged.repartition("trade_id"))
    return read_version(spark, table_dir, version)


# Reference SQL (DuckDB): the winning version per trade_id among stg_trades rows.
CURRENT_TRADE_STATE_SQL = """
WITH s AS (
  SELECT trade_id, user_id, instrument_id, lower(trim(trade_type, ' ')) AS trade_type, quantity, price,
         CAST(quantity AS DECIMAL(19,8)) * price AS notional_value,
         trade_timestamp AS traded_at, lower(trim(status, ' ')) AS status
  FROM raw_trades WHERE trade_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY
      traded_at DESC NULLS LAST,
      CASE status WHEN 'filled' THEN 0 WHEN 'cancelled' THEN 1 WHEN 'pending' THEN 2
                  ELSE CASE WHEN status IS NULL THEN 4 ELSE 3 END END,
      user_id ASC NULLS FIRST, instrument_id ASC NULLS FIRST, trade_type ASC NULLS FIRST,
      quantity ASC NULLS FIRST, price ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
  FROM s
)
SELECT trade_id, user_id, instrument_id, trade_type, quantity, price, notional_value, traded_at, status
FROM r WHERE rn = 1
"""

# Filled current-state trades, as a CTE prefix other reference queries build on.
FILLED_STATE_CTE = """
WITH ft AS (
  SELECT * FROM (""" + CURRENT_TRADE_STATE_SQL + """) WHERE status = 'filled'
)
"""
