"""Named jobs over a folder of stored tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns the lazy result DataFrame. The
composition follows the layer order: raw -> staging -> intermediate -> marts
-> reports, and every job re-derives its inputs from the raw tables, so its
work grows with them and Catalyst optimises the whole chain as one plan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import (
    activity, approx, insights, learning, linking, models, portfolio, quality, reports, risk_history, rollups,
    sequences, settlement, staging, trade_state,
)
from ledgerline.session import shared_dir, unique_dir
from ledgerline.sources.catalog import publish_table
from ledgerline.sources import landing, tables
from ledgerline.sources.views import publish_model_views, stored_relations
from ledgerline.sources.tables import RAW_TABLES, read_table


class Layers:
    """Lazy accessors for each layer of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # staging
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw("raw_users"))

    def stg_instruments(self) -> DataFrame:
        return staging.stg_instruments(self.raw("raw_instruments"))

    def stg_trades(self) -> DataFrame:
        return staging.stg_trades(self.raw("raw_trades"))

    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw("raw_transactions"))

    def stg_risk_events(self) -> DataFrame:
        return staging.stg_risk_events(self.raw("raw_risk_events"))

    # trade state
    def current_trade_state(self) -> DataFrame:
        return trade_state.current_trade_state(self.stg_trades())

    def filled_trades(self) -> DataFrame:
        return trade_state.filled_trades(self.stg_trades())

    # rollups
    def user_cash_rollup(self) -> DataFrame:
        return rollups.user_cash_rollup(self.stg_transactions())

    def user_risk_counts(self) -> DataFrame:
        return rollups.user_risk_counts(self.stg_risk_events())

    def user_trade_totals(self) -> DataFrame:
        return rollups.user_trade_totals(self.stg_trades())

    # models and marts
    def int_trading_volume(self) -> DataFrame:
        return models.int_trading_volume(self.stg_trades(), self.stg_instruments())

    def int_customer_activity(self) -> DataFrame:
        return models.int_customer_activity(self.stg_trades(), self.stg_users(), self.user_cash_rollup())

    def mart_customer_activity(self) -> DataFrame:
        return models.mart_customer_activity(self.int_customer_activity(), self.user_risk_counts())

    def mart_risk_signals(self) -> DataFrame:
        return models.mart_risk_signals(self.stg_risk_events(), self.stg_users(), self.user_trade_totals())


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(spark, data_dir)


def _warehouse(spark: SparkSession) -> str:
    """The shared warehouse folder for published tables, under the session's checkpoint folder."""
    return shared_dir(spark, "warehouse")


def _insights_dir(spark: SparkSession, data_dir: str) -> str:
    """The insights table kept for one data folder."""
    return shared_dir(spark, "insights", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16])


def _with_views(spark: SparkSession, data_dir: str, model: DataFrame) -> DataFrame:
    """The model, once all models of the data folder can be queried as ``staging.*`` and ``intermediate.*``."""
    publish_model_views(spark, stored_relations(data_dir))
    return model


# Staging
def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_views(spark, data_dir, _layers(spark, data_dir).stg_users())


def stg_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_views(spark, data_dir, _layers(spark, data_dir).stg_instruments())


def stg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_views(spark, data_dir, _layers(spark, data_dir).stg_trades())


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_views(spark, data_dir, _layers(spark, data_dir).stg_transactions())


def stg_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_views(spark, data_dir, _layers(spark, data_dir).stg_risk_events())


def current_trade_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned trade row applied as an upsert into a fresh trade-state table, read back."""
    stg = _layers(spark, data_dir).stg_trades()
    return trade_state.merge_trade_state(spark, unique_dir(spark, "trade_state"), stg)


# Rollups
def user_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).user_cash_rollup()


def user_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).user_risk_counts()


def user_trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).user_trade_totals()


# Models and marts
def int_trading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_views(spark, data_dir, _layers(spark, data_dir).int_trading_volume())


def int_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_views(spark, data_dir, _layers(spark, data_dir).int_customer_activity())


def mart_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart, written as a new version of ``marts.mart_customer_activity`` and read back from it."""
    mart = _layers(spark, data_dir).mart_customer_activity()
    return publish_table(spark, mart, _warehouse(spark), "marts", "mart_customer_activity")


def mart_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart, written as a new version of ``marts.mart_risk_signals`` and read back from it."""
    mart = _layers(spark, data_dir).mart_risk_signals()
    return publish_table(spark, mart, _warehouse(spark), "marts", "mart_risk_signals")


# Reports
def instrument_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.instrument_rollup(_layers(spark, data_dir).int_trading_volume())


def top_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_instruments(instrument_rollup(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(_layers(spark, data_dir).mart_customer_activity())


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_report(_layers(spark, data_dir).mart_customer_activity())


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_ranking(_layers(spark, data_dir).mart_risk_signals())


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_report(_layers(spark, data_dir).mart_risk_signals())


def customer_rank_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_rank_by_country(_layers(spark, data_dir).mart_customer_activity())


def country_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_segment_summary(_layers(spark, data_dir).mart_customer_activity())


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_rollup(_layers(spark, data_dir).int_trading_volume())


def risk_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_event_rollup(_layers(spark, data_dir).stg_risk_events())


# Quality
def _quality_tables(spark: SparkSession, data_dir: str, layer: str) -> dict[str, DataFrame]:
    lay = _layers(spark, data_dir)
    if layer == "raw":
        return {t: lay.raw(t) for t in RAW_TABLES}
    if layer == "staging":
        return {"stg_users": lay.stg_users(), "stg_instruments": lay.stg_instruments(),
                "stg_trades": lay.stg_trades(), "stg_transactions": lay.stg_transactions(),
                "stg_risk_events": lay.stg_risk_events()}
    return {"int_trading_volume": lay.int_trading_volume(),
            "int_customer_activity": lay.int_customer_activity(),
            "mart_customer_activity": lay.mart_customer_activity(),
            "mart_risk_signals": lay.mart_risk_signals()}


def quality_report_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.evaluate(_quality_tables(spark, data_dir, "raw"), quality.RAW_RULES)


def quality_report_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.evaluate(_quality_tables(spark, data_dir, "staging"), quality.STAGING_RULES)


def quality_report_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.evaluate(_quality_tables(spark, data_dir, "marts"), quality.MART_RULES)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 68-rule report is written as ``quality.report``; the gate row is computed from it.

    The gate row is returned, not raised: :func:`ledgerline.plans.refresh.refresh` raises
    :class:`~ledgerline.operators.quality.QualityGateError` and blocks insights when it fails.
    """
    report = (quality_report_raw(spark, data_dir)
              .unionByName(quality_report_staging(spark, data_dir))
              .unionByName(quality_report_marts(spark, data_dir)))
    return quality.gate(publish_table(spark, report, _warehouse(spark), "quality", "report"))


# Trading analytics on filled trades in their current state
def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_user_activity(_layers(spark, data_dir).filled_trades())


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.net_positions(_layers(spark, data_dir).filled_trades())


def vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.vwap_daily(_layers(spark, data_dir).filled_trades())


def ohlc_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.ohlc_daily(_layers(spark, data_dir).filled_trades())


def portfolio_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and profit of each user's holdings on every valuation day."""
    filled = _layers(spark, data_dir).filled_trades()
    return portfolio.portfolio_value_daily(filled, activity.ohlc_daily(filled))


def user_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user's holdings could lose in a day, judged by all past days."""
    filled = _layers(spark, data_dir).filled_trades()
    return portfolio.user_value_at_risk(filled, activity.ohlc_daily(filled))


def risk_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user entered and left each risk tier."""
    lay = _layers(spark, data_dir)
    return risk_history.risk_tier_history(lay.stg_risk_events(), lay.stg_users())


def settlement_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the delay from trade to settlement for each instrument type."""
    lay = _layers(spark, data_dir)
    return settlement.settlement_lag_profile(lay.filled_trades(), lay.stg_transactions(), lay.stg_instruments())


def instrument_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.instrument_daily_returns(ohlc_daily(spark, data_dir))


def rolling_7d_user_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rolling_7d_user_notional(daily_user_activity(spark, data_dir))


def hourly_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_volume_profile(_layers(spark, data_dir).filled_trades())


def dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return activity.dormant_users(lay.stg_users(), lay.filled_trades())


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return activity.signup_cohorts(lay.stg_users(), lay.filled_trades())


def monthly_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_cash_flows(_layers(spark, data_dir).stg_transactions())


def concentration_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.concentration_by_user(_layers(spark, data_dir).filled_trades())


def large_trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.large_trade_alerts(_layers(spark, data_dir).filled_trades())


def risk_event_trade_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk events with their trade's current state.

    A trade's state depends only on its own rows, so trades are first cut to
    the ids that events reference (a semi-join that adaptive execution can
    broadcast) before the per-trade aggregation.
    """
    lay = _layers(spark, data_dir)
    events = lay.stg_risk_events()
    referenced = events.where(F.col("trade_id").isNotNull()).select("trade_id").distinct()
    state = trade_state.current_trade_state(lay.stg_trades().join(referenced, "trade_id", "left_semi"))
    return activity.risk_event_trade_context(events, state)


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return activity.settlement_reconciliation(lay.filled_trades(), lay.stg_transactions())


RAW_KEYS = {"raw_users": "user_id", "raw_instruments": "instrument_id", "raw_trades": "trade_id",
            "raw_transactions": "transaction_id", "raw_risk_events": "event_id"}


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return activity.duplicate_key_report({t: lay.raw(t) for t in RAW_KEYS}, RAW_KEYS)


# Landed CSV files
def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_landing")


def _load_and_publish(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Typed rows of a raw table's landed files, with their file and line.

    The rows (without file and line) also replace the contents of ``raw.<table>``.
    """
    rows = landing.load_raw(_landing(spark, data_dir), table)
    publish_table(spark, rows.drop("file_name", "line_no"), _warehouse(spark), "raw", table)
    return rows


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.csv_scan(_landing(spark, data_dir))


def load_raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_and_publish(spark, data_dir, "raw_users")


def load_raw_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_and_publish(spark, data_dir, "raw_instruments")


def load_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_and_publish(spark, data_dir, "raw_trades")


def load_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_and_publish(spark, data_dir, "raw_transactions")


def load_raw_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_and_publish(spark, data_dir, "raw_risk_events")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing landed lines, kept as a new version of the ``raw.quarantine`` table and read back."""
    return publish_table(spark, landing.quarantine_bad_lines(_landing(spark, data_dir)), _warehouse(spark),
                         "raw", "quarantine")


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into the raw tables of the shared warehouse; returns the per-file report."""
    return landing.ingest(spark, _landing(spark, data_dir), shared_dir(spark, "warehouse"))


# Insights
def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "insight_replies")


def _context(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return insights.insight_context(lay.mart_customer_activity(), lay.mart_risk_signals(),
                                    top_instruments(spark, data_dir))


def insight_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.insight_prompt(_context(spark, data_dir))


def insight_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insights for every scope; with no model configured the fixed ``mock`` texts are used."""
    replies = insights.generate_replies(insight_prompt(spark, data_dir))
    return insights.parse_replies(replies)


def insight_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.parse_replies(_replies(spark, data_dir))


def insight_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed replies appended to the data folder's insights table; the newest usable one per scope."""
    kept = insights.keep_insights(spark, insight_parse(spark, data_dir), _insights_dir(spark, data_dir))
    return insights.latest_insights(kept)


def insight_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return insights.readiness(spark, lay.mart_customer_activity(), lay.mart_risk_signals())


def insight_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.token_usage(_replies(spark, data_dir))


# Trade sequences
def trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.trading_sessions(_layers(spark, data_dir).filled_trades())


def rapid_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.rapid_trading_bursts(_layers(spark, data_dir).filled_trades())


def wash_trade_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.wash_trade_candidates(_layers(spark, data_dir).filled_trades())


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.fifo_realized_pnl(_layers(spark, data_dir).filled_trades())


# Approximate aggregates and sampling
def approx_distinct_traders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_traders_daily(_layers(spark, data_dir).stg_trades())


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_notional_quantiles(_layers(spark, data_dir).filled_trades())


def approx_top_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_instruments(_layers(spark, data_dir).stg_trades())


def stratified_trade_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_trade_sample(_layers(spark, data_dir).filled_trades())


def linked_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.linked_account_clusters(_layers(spark, data_dir).stg_users())


# Learned views
def _user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return learning.user_features(lay.stg_trades(), lay.stg_transactions())


def behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.behavior_clusters(_user_features(spark, data_dir))


def high_severity_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.high_severity_user_model(_user_features(spark, data_dir),
                                             _layers(spark, data_dir).stg_risk_events())


def event_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.event_type_classifier(_layers(spark, data_dir).stg_risk_events())


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return learning.trade_anomaly_scores(lay.filled_trades(), lay.stg_instruments())


def notional_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.notional_forecast(_layers(spark, data_dir).int_trading_volume())


# Single operators as jobs
def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.table_scan(spark, data_dir)


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.empty_to_null(_landing(spark, data_dir))


def filled_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.filled(_layers(spark, data_dir).stg_trades())


def join_trade_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return models.join_trade_instrument(lay.stg_trades(), lay.stg_instruments())


def join_trade_user(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return models.join_trade_user(lay.stg_trades(), lay.stg_users())


def join_risk_user(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return models.join_risk_user(lay.stg_risk_events(), lay.stg_users())


def insight_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope (ALL and each country) and part of its risk ranking: top customers, risk rows, top instruments."""
    return _context(spark, data_dir)
