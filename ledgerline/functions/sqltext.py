"""SQL text snippets shared by the reference SQL of the queries.

The reference SQL is plain DuckDB SQL over the raw tables registered as views
under their own names. DuckDB averages decimals as doubles, so exact means are
computed on unscaled integers here.
"""

from __future__ import annotations

STAGING_CTES = """
stg_users AS (
  SELECT user_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email,
         upper(trim(country, ' ')) AS country, lower(trim(account_type, ' ')) AS account_type,
         lower(trim(risk_profile, ' ')) AS risk_profile, created_at
  FROM raw_users WHERE user_id IS NOT NULL),
stg_instruments AS (
  SELECT instrument_id, upper(trim(symbol, ' ')) AS symbol, trim(name, ' ') AS instrument_name,
         lower(trim(instrument_type, ' ')) AS instrument_type, upper(trim(currency, ' ')) AS currency
  FROM raw_instruments WHERE instrument_id IS NOT NULL),
stg_trades AS (
  SELECT trade_id, user_id, instrument_id, lower(trim(trade_type, ' ')) AS trade_type, quantity, price,
         CAST(quantity AS DECIMAL(19,8)) * price AS notional_value,
         CAST(CAST(quantity AS DECIMAL(38,8)) * 100000000 AS HUGEINT) * CAST(CAST(price AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS notional_units,
         trade_timestamp AS traded_at, lower(trim(status, ' ')) AS status
  FROM raw_trades WHERE trade_id IS NOT NULL),
stg_transactions AS (
  SELECT transaction_id, user_id, nullif(trim(trade_id, ' '), '') AS trade_id, amount, fee,
         lower(trim(transaction_type, ' ')) AS transaction_type, transaction_timestamp AS transacted_at
  FROM raw_transactions WHERE transaction_id IS NOT NULL),
stg_risk_events AS (
  SELECT event_id, user_id, nullif(trim(trade_id, ' '), '') AS trade_id,
         lower(trim(event_type, ' ')) AS event_type, lower(trim(severity, ' ')) AS severity,
         event_timestamp AS event_occurred_at, trim(description, ' ') AS description
  FROM raw_risk_events WHERE event_id IS NOT NULL)
"""

# Winning version per trade_id, then its filled rows: "filled trades".
TRADE_STATE_CTES = """
trade_state AS (
  SELECT trade_id, user_id, instrument_id, trade_type, quantity, price, notional_value, notional_units,
         traded_at, status FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY
        traded_at DESC NULLS LAST,
        CASE WHEN status = 'filled' THEN 0 WHEN status = 'cancelled' THEN 1 WHEN status = 'pending' THEN 2
             WHEN status IS NOT NULL THEN 3 ELSE 4 END,
        user_id ASC NULLS FIRST, instrument_id ASC NULLS FIRST, trade_type ASC NULLS FIRST,
        quantity ASC NULLS FIRST, price ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
    FROM stg_trades) WHERE rn = 1),
ft AS (SELECT * FROM trade_state WHERE status = 'filled')
"""


def with_ctes(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip() for b in blocks)


def exact_mean_sql(units: str, count: str, units_scale: int, out_scale: int, out_type: str) -> str:
    """Half-away-from-zero mean of unscaled integers ``units`` (scale ``units_scale``)."""
    shift = 10 ** (out_scale - units_scale)
    num = f"(CAST({units} AS HUGEINT) * {shift})"
    q = f"(sign({num}) * ((2 * abs({num}) + ({count})) // (2 * ({count}))))"
    unit = "0." + "0" * (out_scale - 1) + "1"
    return (f"CASE WHEN ({count}) > 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * "
            f"CAST('{unit}' AS DECIMAL({out_scale + 1},{out_scale})) AS {out_type}) END")
