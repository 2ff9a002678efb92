"""Staging layer: one cleaning function per raw table.

Each drops rows without a primary key, trims spaces (never tabs) and
normalises case. Nothing is deduplicated: repeats flow on and are caught by
the quality suite. Every function is a narrow projection, so it fuses into
the scan's whole-stage-codegen span and the NOT NULL key filter reaches
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.decimals import notional
from ledgerline.functions.text import blank_to_null, space_trim, trim_lower, trim_upper


def stg_users(raw_users: DataFrame) -> DataFrame:
    return raw_users.where(F.col("user_id").isNotNull()).select(
        "user_id",
        space_trim("name").alias("name"),
        trim_lower("email").alias("email"),
        trim_upper("country").alias("country"),
        trim_lower("account_type").alias("account_type"),
        trim_lower("risk_profile").alias("risk_profile"),
        "created_at",
    )


def stg_instruments(raw_instruments: DataFrame) -> DataFrame:
    return raw_instruments.where(F.col("instrument_id").isNotNull()).select(
        "instrument_id",
        trim_upper("symbol").alias("symbol"),
        space_trim("name").alias("instrument_name"),
        trim_lower("instrument_type").alias("instrument_type"),
        trim_upper("currency").alias("currency"),
    )


def stg_trades(raw_trades: DataFrame) -> DataFrame:
    """Cleaned trades with the exact, unrounded ``notional_value``."""
    return raw_trades.where(F.col("trade_id").isNotNull()).select(
        "trade_id",
        "user_id",
        "instrument_id",
        trim_lower("trade_type").alias("trade_type"),
        "quantity",
        "price",
        notional("quantity", "price").alias("notional_value"),
        F.col("trade_timestamp").alias("traded_at"),
        trim_lower("status").alias("status"),
    )


def stg_transactions(raw_transactions: DataFrame) -> DataFrame:
    return raw_transactions.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        "user_id",
        blank_to_null("trade_id").alias("trade_id"),
        "amount",
        "fee",
        trim_lower("transaction_type").alias("transaction_type"),
        F.col("transaction_timestamp").alias("transacted_at"),
    )


def stg_risk_events(raw_risk_events: DataFrame) -> DataFrame:
    return raw_risk_events.where(F.col("event_id").isNotNull()).select(
        "event_id",
        "user_id",
        blank_to_null("trade_id").alias("trade_id"),
        trim_lower("event_type").alias("event_type"),
        trim_lower("severity").alias("severity"),
        F.col("event_timestamp").alias("event_occurred_at"),
        space_trim("description").alias("description"),
    )


def filled(stg_trades_df: DataFrame) -> DataFrame:
    """Trades whose cleaned status is ``filled``."""
    return stg_trades_df.where(F.col("status") == "filled")


# Reference SQL (DuckDB) for the staging models, over the raw tables as views.
STG_USERS_SQL = """
SELECT user_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email,
       upper(trim(country, ' ')) AS country, lower(trim(account_type, ' ')) AS account_type,
       lower(trim(risk_profile, ' ')) AS risk_profile, created_at
FROM raw_users WHERE user_id IS NOT NULL
"""

STG_INSTRUMENTS_SQL = """
SELECT instrument_id, upper(trim(symbol, ' ')) AS symbol, trim(name, ' ') AS instrument_name,
       lower(trim(instrument_type, ' ')) AS instrument_type, upper(trim(currency, ' ')) AS currency
FROM raw_instruments WHERE instrument_id IS NOT NULL
"""

STG_TRADES_SQL = """
SELECT trade_id, user_id, instrument_id, lower(trim(trade_type, ' ')) AS trade_type, quantity, price,
       CAST(quantity AS DECIMAL(19,8)) * price AS notional_value,
       trade_timestamp AS traded_at, lower(trim(status, ' ')) AS status
FROM raw_trades WHERE trade_id IS NOT NULL
"""

STG_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, nullif(trim(trade_id, ' '), '') AS trade_id, amount, fee,
       lower(trim(transaction_type, ' ')) AS transaction_type, transaction_timestamp AS transacted_at
FROM raw_transactions WHERE transaction_id IS NOT NULL
"""

STG_RISK_EVENTS_SQL = """
SELECT event_id, user_id, nullif(trim(trade_id, ' '), '') AS trade_id,
       lower(trim(event_type, ' ')) AS event_type, lower(trim(severity, ' ')) AS severity,
       event_timestamp AS event_occurred_at, trim(description, ' ') AS description
FROM raw_risk_events WHERE event_id IS NOT NULL
"""
