"""Quality rules: exact failure counts on planted faults, and the gate."""

from __future__ import annotations

import pytest

from ledgerline.operators import quality, staging
from tests.rows import instrument, raw, trade, txn, user, event


def _report(spark, tables, rules):
    return {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
            for r in quality.evaluate(tables, rules).collect()}


def test_planted_faults_give_exact_counts(spark):
    trades = raw(spark, "raw_trades", [
        trade("T1", "U1"), trade("T1", "U1"), trade("T2", "U1", side=" BUY"), trade("T3", None, status="done"),
        trade(None, "U1", status="done"), trade("T4", "U404", iid="I404"), trade("T5", "U404")])
    users = raw(spark, "raw_users", [user("U1"), user("U1", account="vip"), user(None)])
    tables = {"raw_trades": trades, "raw_users": users,
              "raw_instruments": raw(spark, "raw_instruments", [instrument("I00001")]),
              "raw_transactions": raw(spark, "raw_transactions", [txn("X1", "U1")]),
              "raw_risk_events": raw(spark, "raw_risk_events", [event("E1", "U1")])}
    got = _report(spark, tables, quality.RAW_RULES)
    assert len(got) == 21
    assert got[("raw_trades", "trade_id", "not_null")] == 1
    assert got[("raw_trades", "user_id", "not_null")] == 1
    assert got[("raw_trades", "trade_id", "unique")] == 1
    assert got[("raw_trades", "trade_type", "accepted_values")] == 1
    assert got[("raw_trades", "status", "accepted_values")] == 1
    assert got[("raw_users", "user_id", "unique")] == 1
    assert got[("raw_users", "account_type", "accepted_values")] == 1

    stg = {"stg_trades": staging.stg_trades(trades), "stg_users": staging.stg_users(users),
           "stg_instruments": staging.stg_instruments(tables["raw_instruments"]),
           "stg_transactions": staging.stg_transactions(tables["raw_transactions"]),
           "stg_risk_events": staging.stg_risk_events(tables["raw_risk_events"])}
    got = _report(spark, stg, quality.STAGING_RULES)
    assert len(got) == 30
    assert got[("stg_trades", "user_id", "relationships")] == 2
    assert got[("stg_trades", "instrument_id", "relationships")] == 1
    assert got[("stg_trades", "trade_type", "accepted_values")] == 0


def test_gate_passes_only_without_failures(spark):
    ok = spark.createDataFrame([("t", "c", "not_null", 0, True)] * 3, ",".join(
        ["table_name string", "column_name string", "check_name string", "failures bigint", "passed boolean"]))
    bad = ok.unionByName(spark.createDataFrame([("t", "d", "unique", 2, False)], ok.schema))
    assert quality.gate(ok).first().asDict() == {"rules": 3, "failed_rules": 0, "passed": True}
    gate = quality.gate(bad).first()
    assert (gate["rules"], gate["failed_rules"], gate["passed"]) == (4, 1, False)
    with pytest.raises(quality.QualityGateError):
        quality.require_pass(gate)


def test_rule_catalogue_has_sixty_eight_rules():
    assert (len(quality.RAW_RULES), len(quality.STAGING_RULES), len(quality.MART_RULES)) == (21, 30, 17)
