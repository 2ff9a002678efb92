"""Builders of small raw tables for tests (all values are invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.sources.tables import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> Decimal:
    return Decimal(text)


def raw(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def user(uid, name="Ann Lee", email="ann@example.test", country="GB", account="standard", risk="low",
         created="2024-01-01 00:00:00"):
    return (uid, name, email, country, account, risk, ts(created) if created else None)


def instrument(iid, symbol="ABC", name="Abc Corp", itype="equity", currency="USD"):
    return (iid, symbol, name, itype, currency)


def trade(tid, uid, iid="I00001", side="buy", qty="1", price="100", at="2026-01-05 10:00:00", status="filled"):
    return (tid, uid, iid, side, d(qty) if qty is not None else None, d(price) if price is not None else None,
            ts(at) if at else None, status)


def txn(xid, uid, tid=None, amount="0", fee="0", kind="deposit", at="2026-01-05 10:00:00"):
    return (xid, uid, tid, d(amount) if amount is not None else None, d(fee) if fee is not None else None, kind,
            ts(at) if at else None)


def event(eid, uid, etype="large_position", severity="low", at="2026-01-05 11:00:00", tid=None,
          description="Position above limit"):
    return (eid, uid, tid, etype, severity, ts(at) if at else None, description)
