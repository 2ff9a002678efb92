"""Versioned publishing and the trade-state merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import staging
from ledgerline.operators.trade_state import merge_trade_state
from ledgerline.sources.catalog import publish_table
from tests.rows import raw, trade


def test_failed_build_leaves_previous_table_readable(spark, tmp_path):
    root = str(tmp_path)
    publish_table(spark, spark.range(3), root, "marts_test", "m")
    broken = spark.range(5).select(F.raise_error(F.lit("build failed")).alias("id"))
    with pytest.raises(Exception):
        publish_table(spark, broken, root, "marts_test", "m")
    assert spark.table("marts_test.m").count() == 3
    publish_table(spark, spark.range(7), root, "marts_test", "m")
    assert spark.table("marts_test.m").count() == 7


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    a = [trade("T1", "U1", status="pending", at="2026-01-01 10:00:00"), trade("T2", "U2")]
    b = [trade("T1", "U1", status="filled", at="2026-01-01 10:05:00"), trade("T3", "U3")]
    one = str(tmp_path / "one")
    merge_trade_state(spark, one, staging.stg_trades(raw(spark, "raw_trades", a)))
    merge_trade_state(spark, one, staging.stg_trades(raw(spark, "raw_trades", b)))
    first = sorted(merge_trade_state(spark, one, staging.stg_trades(raw(spark, "raw_trades", b))).collect())
    two = str(tmp_path / "two")
    merge_trade_state(spark, two, staging.stg_trades(raw(spark, "raw_trades", b)))
    second = sorted(merge_trade_state(spark, two, staging.stg_trades(raw(spark, "raw_trades", a))).collect())
    assert first == second
    assert {r["trade_id"]: r["status"] for r in first} == {"T1": "filled", "T2": "filled", "T3": "filled"}
