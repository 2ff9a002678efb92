"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from ledgerline.operators import activity, insights, models, quality, reports, rollups, sequences, staging
from ledgerline.operators import trade_state
from ledgerline.plans import jobs
from ledgerline.sources import tables
from ledgerline.streaming import trade_streams
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

CASES = {
    "stg_users": (jobs.stg_users, staging.STG_USERS_SQL),
    "stg_instruments": (jobs.stg_instruments, staging.STG_INSTRUMENTS_SQL),
    "stg_trades": (jobs.stg_trades, staging.STG_TRADES_SQL),
    "stg_transactions": (jobs.stg_transactions, staging.STG_TRANSACTIONS_SQL),
    "stg_risk_events": (jobs.stg_risk_events, staging.STG_RISK_EVENTS_SQL),
    "current_trade_state": (jobs.current_trade_state, trade_state.CURRENT_TRADE_STATE_SQL),
    "user_cash_rollup": (jobs.user_cash_rollup, rollups.USER_CASH_ROLLUP_SQL),
    "user_risk_counts": (jobs.user_risk_counts, rollups.USER_RISK_COUNTS_SQL),
    "user_trade_totals": (jobs.user_trade_totals, rollups.USER_TRADE_TOTALS_SQL),
    "int_trading_volume": (jobs.int_trading_volume, models.INT_TRADING_VOLUME_SQL),
    "int_customer_activity": (jobs.int_customer_activity, models.INT_CUSTOMER_ACTIVITY_SQL),
    "instrument_rollup": (jobs.instrument_rollup, reports.INSTRUMENT_ROLLUP_SQL),
    "top_instruments": (jobs.top_instruments, reports.TOP_INSTRUMENTS_SQL),
    "top_customers": (jobs.top_customers, reports.TOP_CUSTOMERS_SQL),
    "customer_report": (jobs.customer_report, reports.CUSTOMER_REPORT_SQL),
    "risk_ranking": (jobs.risk_ranking, reports.RISK_RANKING_SQL),
    "risk_report": (jobs.risk_report, reports.RISK_REPORT_SQL),
    "customer_rank_by_country": (jobs.customer_rank_by_country, reports.CUSTOMER_RANK_BY_COUNTRY_SQL),
    "country_segment_summary": (jobs.country_segment_summary, reports.COUNTRY_SEGMENT_SUMMARY_SQL),
    "volume_rollup": (jobs.volume_rollup, reports.VOLUME_ROLLUP_SQL),
    "risk_event_rollup": (jobs.risk_event_rollup, reports.RISK_EVENT_ROLLUP_SQL),
    "quality_report_raw": (jobs.quality_report_raw, quality.QUALITY_REPORT_RAW_SQL),
    "quality_report_staging": (jobs.quality_report_staging, quality.QUALITY_REPORT_STAGING_SQL),
    "quality_report_marts": (jobs.quality_report_marts, quality.QUALITY_REPORT_MARTS_SQL),
    "quality_gate": (jobs.quality_gate, quality.QUALITY_GATE_SQL),
    "daily_user_activity": (jobs.daily_user_activity, activity.DAILY_USER_ACTIVITY_SQL),
    "net_positions": (jobs.net_positions, activity.NET_POSITIONS_SQL),
    "vwap_daily": (jobs.vwap_daily, activity.VWAP_DAILY_SQL),
    "ohlc_daily": (jobs.ohlc_daily, activity.OHLC_DAILY_SQL),
    "instrument_daily_returns": (jobs.instrument_daily_returns, activity.INSTRUMENT_DAILY_RETURNS_SQL),
    "rolling_7d_user_notional": (jobs.rolling_7d_user_notional, activity.ROLLING_7D_USER_NOTIONAL_SQL),
    "hourly_volume_profile": (jobs.hourly_volume_profile, activity.HOURLY_VOLUME_PROFILE_SQL),
    "dormant_users": (jobs.dormant_users, activity.DORMANT_USERS_SQL),
    "signup_cohorts": (jobs.signup_cohorts, activity.SIGNUP_COHORTS_SQL),
    "monthly_cash_flows": (jobs.monthly_cash_flows, activity.MONTHLY_CASH_FLOWS_SQL),
    "concentration_by_user": (jobs.concentration_by_user, activity.CONCENTRATION_BY_USER_SQL),
    "large_trade_alerts": (jobs.large_trade_alerts, activity.LARGE_TRADE_ALERTS_SQL),
    "risk_event_trade_context": (jobs.risk_event_trade_context, activity.RISK_EVENT_TRADE_CONTEXT_SQL),
    "settlement_reconciliation": (jobs.settlement_reconciliation, activity.SETTLEMENT_RECONCILIATION_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, activity.DUPLICATE_KEY_REPORT_SQL),
    "insight_parse": (jobs.insight_parse, insights.INSIGHT_PARSE_SQL),
    "insight_latest": (jobs.insight_latest, insights.INSIGHT_LATEST_SQL),
    "insight_readiness": (jobs.insight_readiness, insights.INSIGHT_READINESS_SQL),
    "insight_token_usage": (jobs.insight_token_usage, insights.INSIGHT_TOKEN_USAGE_SQL),
    "trading_sessions": (jobs.trading_sessions, sequences.TRADING_SESSIONS_SQL),
    "rapid_trading_bursts": (jobs.rapid_trading_bursts, sequences.RAPID_TRADING_BURSTS_SQL),
    "wash_trade_candidates": (jobs.wash_trade_candidates, sequences.WASH_TRADE_CANDIDATES_SQL),
    "stream_trading_volume": (trade_streams.stream_trading_volume, models.INT_TRADING_VOLUME_SQL),
    "stream_user_totals": (trade_streams.stream_user_totals, rollups.USER_TRADE_TOTALS_SQL),
    "stream_risk_signals": (trade_streams.stream_risk_signals, reports.MART_RISK_SIGNALS_CORE_SQL),
    "stream_hourly_instrument_volume": (trade_streams.stream_hourly_instrument_volume,
                                        trade_streams.STREAM_HOURLY_INSTRUMENT_VOLUME_SQL),
    "stream_large_trade_alerts": (trade_streams.stream_large_trade_alerts,
                                  trade_streams.STREAM_LARGE_TRADE_ALERTS_SQL),
    "stream_settlement_matching": (trade_streams.stream_settlement_matching,
                                   trade_streams.STREAM_SETTLEMENT_MATCHING_SQL),
    "stream_dedup_trades": (trade_streams.stream_dedup_trades, trade_streams.STREAM_DEDUP_TRADES_SQL),
    "table_scan": (jobs.table_scan, tables.TABLE_SCAN_SQL),
    "filled_trades": (jobs.filled_trades, models.FILLED_TRADES_SQL),
    "join_trade_instrument": (jobs.join_trade_instrument, models.JOIN_TRADE_INSTRUMENT_SQL),
    "join_trade_user": (jobs.join_trade_user, models.JOIN_TRADE_USER_SQL),
    "join_risk_user": (jobs.join_risk_user, models.JOIN_RISK_USER_SQL),
}


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, odd_dir))
    want = rows_of_sql(odd_duck, sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["top_customers", "mart_risk_core", "quality_gate", "settlement_reconciliation"])
def test_matches_reference_sql_on_smallest_scale(spark, small_dir, name):
    con = duck(small_dir)
    job, sql = CASES.get(name) or (lambda s, d: jobs.mart_risk_signals(s, d).drop("refreshed_at"),
                                   reports.MART_RISK_SIGNALS_CORE_SQL)
    got = rows_of_spark(job(spark, small_dir))
    want = rows_of_sql(con, sql)
    assert got == want, diff(got, want)
