"""Values that must come through parsing, hashing and grouping unchanged (all rows are invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import approx, insights, learning, sequences
from ledgerline.sources.tables import LANDING_SCHEMA
from ledgerline.streaming.trade_streams import dedup_rows
from tests import rows


def _landed(spark, name: str, *lines: str):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)], LANDING_SCHEMA)


@pytest.mark.parametrize("reply, status, summary", [
    ('{"anomaly_summary": 1.50}', "ok", "1.50"), ('{"anomaly_summary": "a } b"}', "ok", "a } b"),
    ('{"anomaly_summary": "a"} {"x": 1}', "invalid", None), ('{"anomaly_summary": "a"}, {"x": 1}', "invalid", None),
    ('{"anomaly_summary": "a"} see also {note}', "invalid", None), ('{"anomaly_summary": "a"}}', "invalid", None),
    ("{'anomaly_summary': 'a'}", "invalid", None), (None, "missing", None),
])
def test_replies_are_one_json_object(spark, reply, status, summary):
    parsed = insights.parse_replies(spark.createDataFrame([(1, reply)], "reply_id long, reply string")).first()
    assert (parsed["parse_status"], parsed["anomaly_summary"]) == (status, summary)


def test_rows_that_differ_in_microseconds_stay(spark):
    times = ["2026-01-05 10:00:00.000001", "2026-01-05 10:00:00.000002", "2026-01-05 10:00:00.000002"]
    trades = rows.raw(spark, "raw_trades", [rows.trade("T1", "U1", at=time) for time in times])
    assert dedup_rows(trades).count() == 2


def test_instruments_without_type_are_forecast(spark):
    days = [(None, dt.date(2026, 1, 1) + dt.timedelta(days=i), Decimal(100)) for i in range(56)]
    volume = spark.createDataFrame(days, "instrument_type string, trade_date date, total_notional decimal(20,2)")
    forecast = learning.notional_forecast(volume).collect()
    assert [round(row["forecast_notional"]) for row in forecast] == [100] * 14
    assert {row["instrument_type"] for row in forecast} == {None}


def test_bursts_count_the_last_minute_only(spark):
    start = dt.datetime(2026, 1, 5, 10, 59, 30)
    trades = [("U1", start + dt.timedelta(seconds=6 * i)) for i in range(30)]
    found = sequences.rapid_trading_bursts(spark.createDataFrame(trades, "user_id string, traded_at timestamp_ntz")).first()
    assert (found["max_trades_60s"], found["burst_trades"]) == (11, 21)


def test_quantiles_are_stored_values(spark):
    values = [Decimal("12345.1234567890123456") + i for i in range(100)]
    trades = spark.createDataFrame([("I1", value) for value in values], "instrument_id string, notional_value decimal(37,16)")
    row = approx.approx_notional_quantiles(trades).first()
    assert (row["trades"], row["p50"], row["p99"]) == (100, values[49], values[98])


def test_replies_may_repeat_a_key(spark):
    # Made-up replies: a repeated key, two objects, text after an object, and a cut-off one.
    texts = ['{"anomaly_summary": "a", "x": 1, "x": 2, "anomaly_summary": "b"}', '{"x": 1}, {"x": 2}', '{"x": 1} so }', '{"x": {"y": 1}']
    found = insights.parse_replies(spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "reply_id long, reply string")).orderBy("reply_id").collect()
    assert [row["parse_status"] for row in found] == ["ok", "invalid", "invalid", "invalid"] and found[0]["anomaly_summary"] == "b"
