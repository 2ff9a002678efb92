"""Catalog views of the staging and intermediate models, for SQL users in any session.

Each view's text gives the rows of the model of the same name, and is evaluated anew whenever it is read: a row added
to a raw table shows at once. Staging views read the raw relations that are passed in, the intermediate ones read the
staging views.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ledgerline.sources.catalog import drop_relation, ensure_namespace
from ledgerline.sources.tables import RAW_TABLES, table_path

STAGING_VIEWS = {
    "stg_users": """
SELECT user_id, trim(name) AS name, lower(trim(email)) AS email, upper(trim(country)) AS country,
       lower(trim(account_type)) AS account_type, lower(trim(risk_profile)) AS risk_profile, created_at
FROM {raw_users} WHERE user_id IS NOT NULL""",
    "stg_instruments": """
SELECT instrument_id, upper(trim(symbol)) AS symbol, trim(name) AS instrument_name,
       lower(trim(instrument_type)) AS instrument_type, upper(trim(currency)) AS currency
FROM {raw_instruments} WHERE instrument_id IS NOT NULL""",
    "stg_trades": """
SELECT trade_id, user_id, instrument_id, lower(trim(trade_type)) AS trade_type, quantity, price,
       quantity * price AS notional_value, trade_timestamp AS traded_at, lower(trim(status)) AS status
FROM {raw_trades} WHERE trade_id IS NOT NULL""",
    "stg_transactions": """
SELECT transaction_id, user_id, nullif(trim(trade_id), '') AS trade_id, amount, fee,
       lower(trim(transaction_type)) AS transaction_type, transaction_timestamp AS transacted_at
FROM {raw_transactions} WHERE transaction_id IS NOT NULL""",
    "stg_risk_events": """
SELECT event_id, user_id, nullif(trim(trade_id), '') AS trade_id, lower(trim(event_type)) AS event_type,
       lower(trim(severity)) AS severity, event_timestamp AS event_occurred_at, trim(description) AS description
FROM {raw_risk_events} WHERE event_id IS NOT NULL""",
}

# Facts are summed to the join key first; repeated rows of a dimension count the sums once each.
INTERMEDIATE_VIEWS = {
    "int_trading_volume": """
WITH daily AS (
  SELECT CAST(traded_at AS DATE) AS trade_date, instrument_id, count(*) AS n,
         count_if(trade_type = 'buy') AS b, count_if(trade_type = 'sell') AS s, sum(quantity) AS q,
         sum(CASE WHEN trade_type = 'buy' THEN quantity ELSE 0 END) AS bq,
         sum(CASE WHEN trade_type = 'sell' THEN quantity ELSE 0 END) AS sq,
         sum(notional_value) AS nt, sum(price) AS ps, count(price) AS pc, min(price) AS lo, max(price) AS hi
  FROM staging.stg_trades WHERE status = 'filled' AND instrument_id IS NOT NULL GROUP BY 1, 2)
SELECT trade_date, instrument_id, symbol, instrument_name, instrument_type, currency,
       sum(n) AS total_trades, sum(b) AS buy_count, sum(s) AS sell_count,
       CAST(sum(q) AS DECIMAL(28,8)) AS total_quantity, CAST(sum(bq) AS DECIMAL(28,8)) AS bought_quantity,
       CAST(sum(sq) AS DECIMAL(28,8)) AS sold_quantity, CAST(sum(nt) AS DECIMAL(38,16)) AS total_notional,
       CAST(CASE WHEN sum(pc) > 0 THEN CAST(sum(ps) AS DECIMAL(38,12)) / CAST(sum(pc) AS DECIMAL(20,0)) END
            AS DECIMAL(22,12)) AS avg_price,
       min(lo) AS min_price, max(hi) AS max_price
FROM daily JOIN staging.stg_instruments USING (instrument_id)
GROUP BY trade_date, instrument_id, symbol, instrument_name, instrument_type, currency""",
    "int_customer_activity": """
WITH filled AS (SELECT * FROM staging.stg_trades WHERE status = 'filled' AND user_id IS NOT NULL),
trades AS (SELECT user_id, count(*) AS td FROM (SELECT DISTINCT user_id, trade_id FROM filled) GROUP BY user_id),
instruments AS (
  SELECT user_id, count(instrument_id) AS di FROM (SELECT DISTINCT user_id, instrument_id FROM filled) GROUP BY user_id),
sums AS (
  SELECT user_id, count_if(trade_type = 'buy') AS b, count_if(trade_type = 'sell') AS s, sum(notional_value) AS tn,
         sum(CASE WHEN trade_type = 'buy' THEN notional_value ELSE 0 END) AS bv,
         sum(CASE WHEN trade_type = 'sell' THEN notional_value ELSE 0 END) AS sv,
         count(notional_value) AS nc, min(traded_at) AS ft, max(traded_at) AS lt
  FROM filled GROUP BY user_id),
activity AS (
  SELECT user_id, name, email, country, account_type, risk_profile, max(td) AS total_trades, sum(b) AS total_buys,
         sum(s) AS total_sells, max(di) AS distinct_instruments, CAST(sum(tn) AS DECIMAL(38,16)) AS total_notional,
         CAST(sum(bv) AS DECIMAL(38,16)) AS total_bought_value, CAST(sum(sv) AS DECIMAL(38,16)) AS total_sold_value,
         sum(nc) AS nc, min(ft) AS first_trade_at, max(lt) AS last_trade_at
  FROM sums JOIN trades USING (user_id) JOIN instruments USING (user_id) JOIN staging.stg_users USING (user_id)
  GROUP BY user_id, name, email, country, account_type, risk_profile),
cash AS (
  SELECT user_id, sum(fee) AS fees, sum(CASE WHEN transaction_type = 'deposit' THEN amount ELSE 0 END) AS deposits,
         count_if(transaction_type = 'trade_settlement') AS settlements
  FROM staging.stg_transactions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, name, email, country, account_type, risk_profile, total_trades, total_buys, total_sells,
       distinct_instruments, total_notional, total_bought_value, total_sold_value,
       CAST(CASE WHEN nc > 0 THEN total_notional / CAST(nc AS DECIMAL(20,0)) END AS DECIMAL(38,16)) AS avg_trade_size,
       first_trade_at, last_trade_at, CAST(coalesce(fees, 0) AS DECIMAL(28,2)) AS total_fees_paid,
       CAST(coalesce(deposits, 0) AS DECIMAL(28,2)) AS total_deposits,
       coalesce(settlements, 0) AS total_settlements,
       CAST(total_sold_value AS DECIMAL(37,16)) - CAST(total_bought_value AS DECIMAL(37,16)) AS net_pnl_estimate,
       datediff(CAST(last_trade_at AS DATE), CAST(first_trade_at AS DATE)) AS trading_days_span
FROM activity LEFT JOIN cash USING (user_id)""",
}


def stored_relations(data_dir: str) -> dict[str, str]:
    """How SQL names the raw tables of a data folder."""
    return {name: f"parquet.`{table_path(data_dir, name)}`" for name in RAW_TABLES}


def publish_model_views(spark: SparkSession, raw: Mapping[str, str]) -> list[str]:
    """Create or replace all views over the raw relations, given by name; returns the views' full names.

    Readers of a view see the old text or the new one, never a mixture.
    """
    published = []
    for namespace, views in (("staging", STAGING_VIEWS), ("intermediate", INTERMEDIATE_VIEWS)):
        ensure_namespace(spark, namespace)
        for name, text in views.items():
            full = f"{namespace}.{name}"
            drop_relation(spark, full, unless="VIEW")
            spark.sql(f"CREATE OR REPLACE VIEW {full} AS {text.format(**raw)}")
            published.append(full)
    return published
