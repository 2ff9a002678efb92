"""Portfolio values, risk tiers and settlement lags against plain Python over stored tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal, localcontext

import pytest

from ledgerline.operators import activity, portfolio, staging
from ledgerline.plans import jobs
from tests.rows import raw, trade


@pytest.fixture(scope="module")
def layers(spark, odd_dir):
    return jobs.Layers(spark, odd_dir)


@pytest.fixture(scope="module")
def filled(layers):
    return layers.filled_trades().collect()


def test_portfolio_equals_day_by_day_sums(spark, odd_dir, filled):
    closes = {(row["instrument_id"], row["trade_date"]): row["close_price"] for row in jobs.ohlc_daily(spark, odd_dir).collect()}
    days, trades = sorted({day for _, day in closes}), defaultdict(list)
    for row in filled:
        if row["trade_type"] in ("buy", "sell") and None not in (row["user_id"], row["instrument_id"], row["traded_at"], row["quantity"], row["price"]):
            trades[row["user_id"]].append(row)
    expected = {}
    with localcontext() as context:
        context.prec = 60
        latest = {}
        for day in days:
            latest.update({name: price for (name, at), price in closes.items() if at == day})
            for user, rows in trades.items():
                held, cash = defaultdict(Decimal), Decimal(0)
                past = [row for row in rows if row["traded_at"].date() <= day]
                for row in past:
                    sign = 1 if row["trade_type"] == "buy" else -1
                    held[row["instrument_id"]] += sign * row["quantity"]
                    cash -= sign * row["quantity"] * row["price"]
                if past:
                    value = sum((quantity * latest[name] for name, quantity in held.items() if quantity), Decimal(0))
                    expected[user, day] = (sum(quantity != 0 for quantity in held.values()), value, value + cash)
    found = jobs.portfolio_value_daily(spark, odd_dir).collect()
    assert {(row[0], row[1]): tuple(row)[2:] for row in found} == expected and len(found) == len(expected) > 1000


@pytest.fixture
def small_batches(spark):
    """Python gets two rows at a time, so the rows of a user come in several batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    yield
    spark.conf.set(setting, before)


def holdings_of_several_users(spark):
    rows = [trade(f"T{user}{name}", f"U{user}", f"I{name}", side="sell" if (user + name) % 3 == 0 else "buy", qty=f"{10 ** (2 * name)}.1234567{user}", price=f"98765432{name}.87654321")
            for user in range(3) for name in range(5)]
    rows += [trade(f"T9{name}", "U9", f"I{name}", price=f"{name + 1}.00000001", at="2026-01-07 10:00:00") for name in range(5)]
    return staging.stg_trades(raw(spark, "raw_trades", rows)), rows


def test_portfolio_sums_large_holdings_exactly_over_batches(spark, small_batches):
    trades, rows = holdings_of_several_users(spark)
    found = {(row["user_id"], row["valuation_date"].day): tuple(row)[2:] for row in portfolio.portfolio_value_daily(trades, activity.ohlc_daily(trades)).collect()}
    latest = {row[2]: row[5] for row in rows}
    with localcontext() as context:
        context.prec = 60
        for user in ("U0", "U1", "U2"):
            held = [(row[2], row[4] if row[3] == "buy" else -row[4], row[5]) for row in rows if row[1] == user]
            first, last = sum(quantity * price for _, quantity, price in held), sum(quantity * latest[name] for name, quantity, _ in held)
            assert (found.pop((user, 5)), found.pop((user, 7))) == ((5, first, 0), (5, last, last - first))
    assert set(found) == {("U9", 7)}


def test_values_of_days_are_not_shuffled(spark, capsys):
    trades, _ = holdings_of_several_users(spark)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        portfolio.portfolio_value_daily(trades, activity.ohlc_daily(trades)).explain()
    finally:
        spark.conf.set(setting, before)
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("valuation_date" in line for line in exchanges)


def test_value_at_risk_equals_a_replay_of_all_days(spark, odd_dir, filled):
    closes = {(row["instrument_id"], row["trade_date"]): row["close_price"] for row in jobs.ohlc_daily(spark, odd_dir).collect()}
    returns = {(row["instrument_id"], row["trade_date"]): row["daily_return"] for row in jobs.instrument_daily_returns(spark, odd_dir).collect()}
    days, held = sorted({day for _, day in closes}), defaultdict(lambda: defaultdict(Decimal))
    latest = {name: price for (name, _), price in sorted(closes.items())}
    for row in filled:
        if row["trade_type"] in ("buy", "sell") and None not in (row["user_id"], row["instrument_id"], row["traded_at"], row["quantity"], row["price"]):
            held[row["user_id"]][row["instrument_id"]] += row["quantity"] if row["trade_type"] == "buy" else -row["quantity"]
    found = {row["user_id"]: row for row in jobs.user_value_at_risk(spark, odd_dir).collect()}
    assert set(found) == {user for user, quantities in held.items() if any(quantities.values())} and len(found) > 10
    for user, row in found.items():
        with localcontext() as context:
            context.prec = 60
            values = {name: quantity * latest[name] for name, quantity in held[user].items() if quantity}
            assert (row["positions"], row["exposure"]) == (len(values), sum(map(abs, values.values())))
        losses = [-sum(float(value) * (returns.get((name, day)) or 0) for name, value in values.items()) for day in days[1:]]
        allowed = [loss for loss in losses if 20 * sum(other > loss for other in losses) <= len(losses)]
        assert (row["value_at_risk"], row["worst_loss"]) == pytest.approx((max(min(allowed), 0), max(*losses, 0)), rel=1e-9, abs=1e-6)


def test_value_at_risk_adds_up_many_users_at_once(spark, capsys, small_batches):
    trades, rows = holdings_of_several_users(spark)
    at_risk = portfolio.user_value_at_risk(trades, activity.ohlc_daily(trades))
    at_risk.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out
    first, latest = ({row[2]: float(row[5]) for row in order} for order in (reversed(rows), rows))
    expected = {user: -sum(float(row[4]) * (1 if row[3] == "buy" else -1) * latest[row[2]] * (latest[row[2]] / first[row[2]] - 1) for row in rows if row[1] == user)
                for user in ("U0", "U1", "U2", "U9")}
    assert {row["user_id"]: row["worst_loss"] for row in at_risk.collect()} == pytest.approx({user: max(loss, 0) for user, loss in expected.items()})


def test_value_at_risk_without_scenarios_is_zero(spark):
    rows = [trade("T1", "U1", qty="2"), trade("T2", "U2"), trade("T3", "U2", side="sell")]
    trades = staging.stg_trades(raw(spark, "raw_trades", rows))
    found = portfolio.user_value_at_risk(trades, activity.ohlc_daily(trades)).collect()
    assert [tuple(row) for row in found] == [("U1", 1, Decimal(200), 0.0, 0.0)]
    assert portfolio.user_value_at_risk(trades.limit(0), activity.ohlc_daily(trades.limit(0))).count() == 0


def test_tiers_equal_a_replay_of_events(spark, odd_dir, layers):
    users = {row["user_id"] for row in layers.stg_users().collect()}
    events = defaultdict(list)
    for row in layers.stg_risk_events().collect():
        if row["user_id"] in users and row["event_occurred_at"]:
            events[row["user_id"]].append(row)
    expected = set()
    for user, rows in events.items():
        periods = []
        for at in sorted({row["event_occurred_at"] for row in rows}):
            past = [row for row in rows if row["event_occurred_at"] <= at]
            high, medium = (sum(row["severity"] == name for row in past) for name in ("high", "medium"))
            flags = sum(row["event_type"] == "compliance_flag" for row in past)
            tier = "critical" if high >= 3 or flags >= 2 else "elevated" if high else "moderate" if medium >= 3 else "low"
            if not periods or periods[-1][0] != tier:
                periods.append((tier, at))
        ends = [at for _, at in periods[1:]] + [None]
        expected |= {(user, tier, at, end, end is None) for (tier, at), end in zip(periods, ends)}
    found = jobs.risk_tier_history(spark, odd_dir).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert {row["risk_tier"] for row in found} == {"low", "moderate", "elevated", "critical"}


def test_lags_equal_sorted_lists(spark, odd_dir, layers, filled):
    types, settlements, lags = {}, defaultdict(list), defaultdict(list)
    for row in layers.stg_instruments().collect():
        if row["instrument_type"] is not None:
            types[row["instrument_id"]] = min(row["instrument_type"], types.get(row["instrument_id"], row["instrument_type"]))
    for row in layers.stg_transactions().collect():
        if row["transaction_type"] == "trade_settlement" and row["transacted_at"]:
            settlements[row["trade_id"]].append(row["transacted_at"])
    for row in filled:
        if row["traded_at"]:
            after = [at for at in settlements[row["trade_id"]] if at >= row["traded_at"]]
            lags[types.get(row["instrument_id"])].append((min(after) - row["traded_at"]) // dt.timedelta(seconds=1) if after else None)
    expected = {}
    for name, every in lags.items():
        known = sorted(lag for lag in every if lag is not None)
        expected[name] = (len(every), len(known), *[known[max(0, -(-share * len(known) // 100) - 1)] if known else None for share in (0, 50, 90, 99, 100)])
    assert {row["instrument_type"]: tuple(row)[1:] for row in jobs.settlement_lag_profile(spark, odd_dir).collect()} == expected
