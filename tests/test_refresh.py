"""The daily refresh publishes only after every quality rule passes."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators.quality import QualityGateError
from ledgerline.plans.refresh import refresh
from ledgerline.sources.tables import INSIGHT_REPLY_SCHEMA, LANDING_SCHEMA

# Clean landed files, invented for the test.
CLEAN = {
    "users/a.csv": ["user_id,name,email,country,account_type,risk_profile,created_at",
                    "U1,Ann Lee,ann@example.test,GB,standard,low,2025-01-01 00:00:00",
                    "U2,Bo Chan,bo@example.test,DE,premium,high,2025-02-01 00:00:00"],
    "instruments/a.csv": ["instrument_id,symbol,name,instrument_type,currency",
                          "I1,ABC,Abc Corp,equity,USD", "I2,XYZ,Xyz Fund,etf,EUR"],
    "trades/a.csv": ["trade_id,user_id,instrument_id,trade_type,quantity,price,trade_timestamp,status",
                     "T1,U1,I1,buy,10,100,2026-01-05 10:00:00,filled",
                     "T2,U1,I2,sell,5,50,2026-01-06 10:00:00,filled",
                     "T3,U2,I1,buy,1000,120,2026-01-07 10:00:00,filled"],
    "transactions/a.csv": ["transaction_id,user_id,trade_id,amount,fee,transaction_type,transaction_timestamp",
                           "X1,U1,T1,1000.00,1.00,trade_settlement,2026-01-05 12:00:00",
                           "X2,U2,,5000.00,0.00,deposit,2026-01-01 09:00:00"],
    "risk_events/a.csv": ["event_id,user_id,trade_id,event_type,severity,event_timestamp,description",
                          "E1,U2,T3,large_position,high,2026-01-07 11:00:00,Single order above desk limit"],
}


def _landing(spark, files):
    return spark.createDataFrame([(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)],
                                 LANDING_SCHEMA)


def test_clean_refresh_publishes_marts_and_keeps_insights(spark, tmp_path):
    wh = str(tmp_path / "wh")
    stored = spark.createDataFrame(
        [(1, "ALL", "2026-01-07", "m1", dt.datetime(2026, 1, 7, 7), 10, 5,
          '{"anomaly_summary": "a", "risk_explanation": "r", "operational_insight": "o"}')], INSIGHT_REPLY_SCHEMA)
    log = {r["step"]: r for r in refresh(spark, _landing(spark, CLEAN), wh, "2026-01-08", stored).collect()}
    assert log["quality"]["status"] == "passed" and log["quality"]["rows"] == 68
    assert log["publish"]["status"] == "done" and log["insights"]["status"] == "done"
    cust = {r["user_id"]: r["customer_segment"] for r in spark.table("marts.mart_customer_activity").collect()}
    assert cust == {"U1": "light", "U2": "high_value"}
    assert spark.table("marts.mart_risk_signals").first()["risk_tier"] == "elevated"

    dirty = dict(CLEAN)
    dirty["trades/b.csv"] = ["trade_id,user_id,instrument_id,trade_type,quantity,price,trade_timestamp,status",
                             "T9,U1,I1,BUY,1,1,2026-01-08 10:00:00,filled"]
    with pytest.raises(QualityGateError):
        refresh(spark, _landing(spark, dirty), wh, "2026-01-09")
    # The failed run did not replace the published marts.
    assert {r["user_id"] for r in spark.table("marts.mart_customer_activity").collect()} == {"U1", "U2"}
    assert spark.table("marts.mart_customer_activity").where("user_id = 'U1'").first()["total_trades"] == 2
