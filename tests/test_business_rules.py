"""Cleaning, model and mart rules on small hand-built tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import models, reports, rollups, staging
from ledgerline.operators.trade_state import current_trade_state
from tests.rows import event, instrument, raw, trade, txn, user


def _marts(spark, users, trades, txns=(), events=(), instruments=()):
    su = staging.stg_users(raw(spark, "raw_users", list(users)))
    st = staging.stg_trades(raw(spark, "raw_trades", list(trades)))
    sx = staging.stg_transactions(raw(spark, "raw_transactions", list(txns)))
    se = staging.stg_risk_events(raw(spark, "raw_risk_events", list(events)))
    si = staging.stg_instruments(raw(spark, "raw_instruments", list(instruments) or [instrument("I00001")]))
    act = models.int_customer_activity(st, su, rollups.user_cash_rollup(sx))
    cust = models.mart_customer_activity(act, rollups.user_risk_counts(se))
    risk = models.mart_risk_signals(se, su, rollups.user_trade_totals(st))
    vol = models.int_trading_volume(st, si)
    return act, cust, risk, vol


def _by_user(df):
    return {r["user_id"]: r for r in df.collect()}


def test_staging_trims_spaces_only_and_keeps_tabs(spark):
    t = staging.stg_trades(raw(spark, "raw_trades", [
        trade("T1", "U1", side=" BUY ", status=" Filled "), trade("T2", "U1", status="\tfilled"),
        trade(None, "U1")]))
    rows = {r["trade_id"]: r for r in t.collect()}
    assert set(rows) == {"T1", "T2"}
    assert rows["T1"]["status"] == "filled" and rows["T1"]["trade_type"] == "buy"
    assert rows["T2"]["status"] == "\tfilled"


def test_blank_trade_reference_becomes_null(spark):
    x = staging.stg_transactions(raw(spark, "raw_transactions", [
        txn("X1", "U1", tid="   "), txn("X2", "U1", tid=" T9 "), txn("X3", "U1", tid="")]))
    assert {r["transaction_id"]: r["trade_id"] for r in x.collect()} == {"X1": None, "X2": "T9", "X3": None}


def test_upper_case_is_full_unicode(spark):
    u = staging.stg_users(raw(spark, "raw_users", [user("U1", country=" straße ")]))
    assert u.first()["country"] == "STRASSE"


def test_repeated_buy_counts_once_as_trade_twice_as_buy(spark):
    act, *_ = _marts(spark, [user("U1")], [trade("T1", "U1", qty="2", price="50")] * 2)
    r = act.first()
    assert (r["total_trades"], r["total_buys"], r["total_notional"]) == (1, 2, Decimal("200"))


def test_unknown_user_is_missing_from_activity_but_counted_in_volume(spark):
    act, _, _, vol = _marts(spark, [user("U1")], [trade("T1", "U1"), trade("T2", "U404")])
    assert [r["user_id"] for r in act.collect()] == ["U1"]
    assert vol.first()["total_trades"] == 2


def test_segment_thresholds_use_unrounded_notional(spark):
    cases = {"U1": "29999.99", "U2": "30000", "U3": "100000", "U4": "399999.996", "U5": "400000"}
    users = [user(u, email=f"{u}@example.test") for u in cases]
    trades = [trade(f"T{u}", u, qty="1", price=p) for u, p in cases.items()]
    _, cust, _, _ = _marts(spark, users, trades)
    got = {u: (r["customer_segment"], r["total_notional"]) for u, r in _by_user(cust).items()}
    assert got["U1"][0] == "light" and got["U2"][0] == "active" and got["U3"][0] == "high_value"
    assert got["U4"] == ("high_value", Decimal("400000.00"))
    assert got["U5"][0] == "whale"


def test_null_price_gives_null_notional_light_segment_and_ranks_first(spark):
    users = [user("U1"), user("U2", email="u2@example.test")]
    _, cust, _, _ = _marts(spark, users, [trade("T1", "U1", price=None), trade("T2", "U2", price="5")])
    top = reports.top_customers(cust).orderBy("rank").collect()
    assert top[0]["user_id"] == "U1" and top[0]["total_notional"] is None
    assert top[0]["customer_segment"] == "light"


def test_day_span_counts_calendar_days(spark):
    trades = [trade("T1", "U1", at="2026-01-05 23:59:00"), trade("T2", "U1", at="2026-01-06 00:01:00"),
              trade("T3", "U2", at="2026-01-05 09:00:00"), trade("T4", "U2", at="2026-01-05 17:00:00")]
    act, *_ = _marts(spark, [user("U1"), user("U2", email="b@example.test")], trades)
    assert {u: r["trading_days_span"] for u, r in _by_user(act).items()} == {"U1": 1, "U2": 0}


def test_average_rounds_half_away_from_zero(spark):
    prices = ["13818.625", "13818.625"]
    act, cust, _, _ = _marts(spark, [user("U1")], [trade(f"T{i}", "U1", price=p) for i, p in enumerate(prices)])
    assert cust.first()["avg_trade_size"] == Decimal("13818.63")
    assert act.first()["avg_trade_size"] == Decimal("13818.6250000000000000")


def test_net_pnl_keeps_sixteen_places_before_rounding(spark):
    # sold - bought = 0.0049999999999999 must round to 0.00, not 0.01
    trades = [trade("T1", "U1", side="sell", qty="1", price="0.00500000"),
              trade("T2", "U1", side="buy", qty="0.00000001", price="0.00000001")]
    act, cust, _, _ = _marts(spark, [user("U1")], trades)
    assert act.first()["net_pnl_estimate"] == Decimal("0.0049999999999999")
    assert cust.first()["net_pnl_estimate"] == Decimal("0.00")


def test_risk_tiers_and_scores(spark):
    events = ([event(f"E{i}", "U1", severity="medium") for i in range(3)]
              + [event(f"F{i}", "U2", etype="compliance_flag", severity="low") for i in range(2)]
              + [event(f"G{i}", "U3", severity="high") for i in range(5)]
              + [event("H1", "U4", severity="high")])
    users = [user(u, email=f"{u}@example.test") for u in ("U1", "U2", "U3", "U4")]
    _, _, risk, _ = _marts(spark, users, [], events=events)
    got = {u: (r["risk_tier"], r["risk_score"]) for u, r in _by_user(risk).items()}
    assert got == {"U1": ("moderate", 30), "U2": ("critical", 46), "U3": ("critical", 100), "U4": ("elevated", 25)}


def test_risk_user_without_filled_trade_has_zero_totals_and_no_customer_row(spark):
    _, cust, risk, _ = _marts(spark, [user("U1")], [trade("T1", "U1", status="cancelled")],
                              events=[event("E1", "U1")])
    assert cust.count() == 0
    r = risk.first()
    assert (r["user_total_notional"], r["user_total_trades"]) == (Decimal("0.00"), 0)


def test_repeated_user_rows_multiply_and_distinct_profiles_split(spark):
    users = [user("U1"), user("U1"), user("U1", risk="high")]
    act, *_ = _marts(spark, users, [trade("T1", "U1", qty="1", price="10")])
    got = {r["risk_profile"]: (r["total_buys"], r["total_notional"], r["total_trades"]) for r in act.collect()}
    assert got == {"low": (2, Decimal("20"), 1), "high": (1, Decimal("10"), 1)}


def test_instrument_rollup_averages_daily_means(spark):
    trades = [trade("T1", "U1", price="10", at="2026-01-05 10:00:00"),
              trade("T2", "U1", price="20", at="2026-01-05 11:00:00"),
              trade("T3", "U1", price="60", at="2026-01-06 10:00:00")]
    *_, vol = _marts(spark, [user("U1")], trades)
    assert reports.instrument_rollup(vol).first()["avg_price"] == Decimal("37.500000000000")


def test_current_state_prefers_latest_then_filled_and_ignores_order(spark):
    rows = [trade("T1", "U1", at="2026-01-05 10:00:00", status="pending"),
            trade("T1", "U1", at="2026-01-05 10:00:00", status="filled"),
            trade("T1", "U1", at="2026-01-04 10:00:00", status="cancelled"),
            trade("T2", "U1", at=None, status="filled"), trade("T2", "U1", at="2026-01-01 00:00:00", status="pending")]
    forward = current_trade_state(staging.stg_trades(raw(spark, "raw_trades", rows)))
    backward = current_trade_state(staging.stg_trades(raw(spark, "raw_trades", rows[::-1] + rows)))
    want = {"T1": "filled", "T2": "pending"}
    assert {r["trade_id"]: r["status"] for r in forward.collect()} == want
    assert sorted(forward.collect()) == sorted(backward.collect())


def test_refreshed_at_is_one_value(spark):
    _, cust, _, _ = _marts(spark, [user("U1"), user("U2", email="x@example.test")],
                           [trade("T1", "U1"), trade("T2", "U2")])
    assert cust.select(F.countDistinct("refreshed_at")).first()[0] == 1
