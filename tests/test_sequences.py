"""Sequence operators against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

from ledgerline.operators import sequences, staging
from ledgerline.operators.trade_state import filled_trades
from ledgerline.plans import jobs
from tests.rows import raw, trade


def _filled(spark, rows):
    return filled_trades(staging.stg_trades(raw(spark, "raw_trades", rows)))


def fifo_brute_force(trades):
    """Reference FIFO: trades are dicts with user_id, instrument_id, side, quantity, price, traded_at, trade_id."""
    out = {}
    groups = defaultdict(list)
    for t in trades:
        groups[(t["user_id"], t["instrument_id"])].append(t)
    for key, ts in groups.items():
        ts.sort(key=lambda t: (t["traded_at"], t["trade_id"]))
        lots, pnl, matched = deque(), Decimal(0), Decimal(0)
        for t in ts:
            if t["side"] == "buy":
                lots.append([t["quantity"], t["price"]])
                continue
            left = t["quantity"]
            while left > 0 and lots:
                take = min(left, lots[0][0])
                pnl += take * (t["price"] - lots[0][1])
                matched += take
                left -= take
                lots[0][0] -= take
                if lots[0][0] == 0:
                    lots.popleft()
        out[key] = (pnl, matched, sum((q for q, _ in lots), Decimal(0)), sum((q * p for q, p in lots), Decimal(0)))
    return out


def test_fifo_matches_lot_by_lot_simulation_on_random_trades(spark):
    rnd = random.Random(5)
    rows, start = [], dt.datetime(2026, 1, 1)
    for i in range(400):
        rows.append(trade(f"T{i:04d}", f"U{rnd.randint(1, 3)}", f"I{rnd.randint(1, 2)}",
                          rnd.choice(["buy", "buy", "sell"]), str(Decimal(rnd.randint(1, 900)) / 100),
                          str(Decimal(rnd.randint(100, 9999)) / 100),
                          str(start + dt.timedelta(minutes=rnd.randint(0, 500)))))
    got = {(r["user_id"], r["instrument_id"]): (r["realized_pnl"], r["matched_quantity"], r["open_quantity"],
                                                r["open_cost"])
           for r in sequences.fifo_realized_pnl(_filled(spark, rows)).collect()}
    trades = [dict(trade_id=r[0], user_id=r[1], instrument_id=r[2], side=r[3], quantity=r[4], price=r[5],
                   traded_at=r[6]) for r in rows]
    assert got == fifo_brute_force(trades)
    # Minute buckets: the per-bucket scans must stitch into the same result.
    small = {(r["user_id"], r["instrument_id"]): (r["realized_pnl"], r["matched_quantity"], r["open_quantity"],
                                                  r["open_cost"])
             for r in sequences.fifo_realized_pnl(_filled(spark, rows), bucket_seconds=60).collect()}
    assert small == got


def test_fifo_ignores_sells_beyond_open_lots(spark):
    rows = [trade("T1", "U1", side="sell", qty="5", price="10", at="2026-01-01 09:00:00"),
            trade("T2", "U1", side="buy", qty="2", price="10", at="2026-01-01 10:00:00"),
            trade("T3", "U1", side="sell", qty="3", price="15", at="2026-01-01 11:00:00"),
            trade("T4", "U1", side="buy", qty="1", price="20", at="2026-01-01 12:00:00")]
    r = sequences.fifo_realized_pnl(_filled(spark, rows)).first()
    assert (r["realized_pnl"], r["matched_quantity"], r["open_quantity"], r["open_cost"]) == (
        Decimal("10"), Decimal("2"), Decimal("1"), Decimal("20"))


def test_fifo_on_odd_rows_matches_simulation(spark, odd_dir):
    f = jobs._layers(spark, odd_dir).filled_trades().where(
        "user_id is not null and instrument_id is not null and price is not null and traded_at is not null "
        "and quantity > 0 and trade_type in ('buy', 'sell')")
    trades = [dict(trade_id=r["trade_id"], user_id=r["user_id"], instrument_id=r["instrument_id"],
                   side=r["trade_type"], quantity=r["quantity"], price=r["price"], traded_at=r["traded_at"])
              for r in f.collect()]
    got = {(r["user_id"], r["instrument_id"]): (r["realized_pnl"], r["matched_quantity"], r["open_quantity"],
                                                r["open_cost"])
           for r in jobs.fifo_realized_pnl(spark, odd_dir).collect()}
    assert got == fifo_brute_force(trades)


def test_sessions_split_on_gaps_over_thirty_minutes_across_midnight(spark):
    rows = [trade("T1", "U1", at="2026-01-01 23:50:00"), trade("T2", "U1", at="2026-01-02 00:20:00"),
            trade("T3", "U1", at="2026-01-02 00:50:01"), trade("T4", "U1", at="2026-01-02 03:00:00"),
            trade("T5", "U1", at="2026-01-02 03:30:00")]
    got = sorted((str(r["session_start"]), str(r["session_end"]), r["trades"])
                 for r in sequences.trading_sessions(_filled(spark, rows)).collect())
    assert got == [("2026-01-01 23:50:00", "2026-01-02 00:20:00", 2),
                   ("2026-01-02 00:50:01", "2026-01-02 00:50:01", 1),
                   ("2026-01-02 03:00:00", "2026-01-02 03:30:00", 2)]


def test_bursts_count_trades_in_trailing_minute_across_buckets(spark):
    base = dt.datetime(2026, 1, 1, 9, 59, 30)
    rows = [trade(f"T{i}", "U1", at=str(base + dt.timedelta(seconds=6 * i))) for i in range(11)]
    rows += [trade(f"S{i}", "U2", at=str(base + dt.timedelta(seconds=7 * i))) for i in range(10)]
    got = {r["user_id"]: (r["max_trades_60s"], r["burst_trades"], str(r["first_burst_at"]))
           for r in sequences.rapid_trading_bursts(_filled(spark, rows)).collect()}
    # U1: 11 trades 6 s apart; U2: 10 trades 7 s apart span 63 s, so at most 9 in any minute.
    assert got == {"U1": (11, 2, "2026-01-01 10:00:24")}


def test_wash_pairs_within_five_minutes_either_order(spark):
    rows = [trade("B1", "U1", side="buy", qty="3", at="2026-01-01 10:00:00"),
            trade("S1", "U1", side="sell", qty="3", at="2026-01-01 10:05:00"),
            trade("S2", "U1", side="sell", qty="3", at="2026-01-01 09:58:00"),
            trade("S3", "U1", side="sell", qty="3", at="2026-01-01 10:05:01"),
            trade("S4", "U1", side="sell", qty="4", at="2026-01-01 10:01:00"),
            trade("S5", "U2", side="sell", qty="3", at="2026-01-01 10:01:00")]
    got = sorted((r["buy_trade_id"], r["sell_trade_id"], r["millis_apart"])
                 for r in sequences.wash_trade_candidates(_filled(spark, rows)).collect())
    assert got == [("B1", "S1", 300000), ("B1", "S2", 120000)]


def test_trades_at_one_instant_share_their_session(spark):
    rows = [trade("T1", "U1", at="2026-01-01 10:00:00"), trade("T3", "U1", at="2026-01-01 11:00:00"),
            trade("T2", "U1", at="2026-01-01 11:00:00"), trade("T4", "U1", at="2026-01-02 11:00:00")]
    got = sorted((str(r["session_start"]), r["trades"])
                 for r in sequences.trading_sessions(_filled(spark, rows), bucket_seconds=60).collect())
    assert got == [("2026-01-01 10:00:00", 1), ("2026-01-01 11:00:00", 2), ("2026-01-02 11:00:00", 1)]
