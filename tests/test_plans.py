"""Plan properties: work stays in the JVM and filters reach the Parquet scans."""

from __future__ import annotations

import pytest

from ledgerline.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

QUERIES = [
    "stg_trades", "current_trade_state", "int_trading_volume", "int_customer_activity", "mart_customer_activity",
    "mart_risk_signals", "top_customers", "customer_rank_by_country", "quality_gate", "daily_user_activity",
    "settlement_reconciliation", "ohlc_daily", "rolling_7d_user_notional", "trading_sessions",
    "rapid_trading_bursts", "wash_trade_candidates", "fifo_realized_pnl", "csv_scan", "load_raw_trades",
    "quarantine_bad_lines", "insight_parse", "insight_prompt", "insight_generate", "approx_notional_quantiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_stage(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_key_filters_reach_the_scan(spark, small_dir):
    df = jobs.int_customer_activity(spark, small_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(trade_id), IsNotNull(user_id)]" in plan
    assert "ReadSchema: struct<user_id:string,name:string,email:string" in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in _plan(jobs.customer_rank_by_country(spark, small_dir))
