"""Streams resume from their checkpoints: a stop and restart neither repeats nor loses rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.streaming import landing_stream, trade_streams
from tests.compare import diff, rows_of_spark
from tests.rows import raw, trade, ts, txn


_SPLITS: dict[tuple[str, str], list] = {}


def _split(spark, source_dir, name, tmp_path_factory):
    """Four arrivals of a table in stored (arrival) order, as its rows would land."""
    key = (source_dir, name)
    if key not in _SPLITS:
        df = jobs._layers(spark, source_dir).raw(name).withColumn("_pos", F.monotonically_increasing_id())
        n = df.count()
        ranked = df.withColumn("_q", F.floor((F.row_number().over(Window.orderBy("_pos")) - 1) * 4 / n))
        staged = str(tmp_path_factory.mktemp(name))
        ranked.write.partitionBy("_q").parquet(f"{staged}/data")
        _SPLITS[key] = [spark.read.parquet(f"{staged}/data/_q={i}").drop("_pos") for i in range(4)]
    return _SPLITS[key]


@pytest.fixture(scope="module")
def arriving(spark, odd_dir, tmp_path_factory):
    parts = {name: _split(spark, odd_dir, name, tmp_path_factory) for name in ("raw_trades", "raw_risk_events")}
    # The lines of one file arrive in different parts.
    lines = jobs._layers(spark, odd_dir).raw("csv_landing")
    group = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(4))
    parts["csv_landing"] = [lines.where(group == i) for i in range(4)]
    return None, parts


def _arrive(root, parts, name, which):
    for i in which:
        parts[name][i].coalesce(1).write.mode("append").parquet(f"{root}/{name}")


@pytest.mark.parametrize("job, batch", [
    (trade_streams.stream_dedup_trades, lambda s, d: jobs._layers(s, d).raw("raw_trades")
     .where("trade_id is not null").distinct()),
    (trade_streams.stream_user_totals, jobs.user_trade_totals),
    (trade_streams.stream_trading_volume, jobs.int_trading_volume),
    (trade_streams.stream_large_trade_alerts, lambda s, d: jobs.stg_trades(s, d)
     .where("status = 'filled' and notional_value >= 250000").select(*trade_streams.ALERT_COLUMNS)),
])
def test_trade_stream_restart_gives_batch_result(spark, odd_dir, arriving, tmp_path, job, batch):
    _, parts = arriving
    data = str(tmp_path / "in")
    for static in ("raw_users", "raw_instruments"):
        jobs._layers(spark, odd_dir).raw(static).write.parquet(f"{data}/{static}.parquet")
    work = str(tmp_path / "work")
    _arrive(data, parts, "raw_trades", [0, 1])
    job(spark, data, work_dir=work, max_files_per_trigger=1)
    _arrive(data, parts, "raw_trades", [2, 3])
    got = job(spark, data, work_dir=work, max_files_per_trigger=1)
    again = job(spark, data, work_dir=work)
    want = rows_of_spark(batch(spark, odd_dir))
    assert rows_of_spark(got) == want, diff(rows_of_spark(got), want)
    assert rows_of_spark(again) == want


def test_hourly_stream_restart_counts_late_rows_in_their_window(spark, data_root, tmp_path, tmp_path_factory):
    # Rows in the scale folders arrive at most ten days late, as promised; the watermark keeps them.
    source = f"{data_root}/sf0.01"
    parts = {"raw_trades": _split(spark, source, "raw_trades", tmp_path_factory)}
    data, work = str(tmp_path / "in"), str(tmp_path / "work")
    _arrive(data, parts, "raw_trades", [0, 1])
    trade_streams.stream_hourly_instrument_volume(spark, data, work_dir=work, max_files_per_trigger=1)
    _arrive(data, parts, "raw_trades", [2, 3])
    got = rows_of_spark(trade_streams.stream_hourly_instrument_volume(spark, data, work_dir=work,
                                                                      max_files_per_trigger=1))
    s = jobs.stg_trades(spark, source).where("status = 'filled' and instrument_id is not null and traded_at is not null")
    hour = F.date_trunc("hour", "traded_at")
    want = rows_of_spark(s.groupBy("instrument_id", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("notional_value").cast("decimal(38,16)").alias("notional"))
        .select("instrument_id", "window_start", F.timestamp_add("HOUR", F.lit(1), "window_start").alias("window_end"),
                "trades", "notional"))
    assert got == want, diff(got, want)


def test_risk_stream_restart_gives_mart(spark, odd_dir, arriving, tmp_path):
    _, parts = arriving
    data = str(tmp_path / "in")
    for static in ("raw_users", "raw_instruments", "raw_trades"):
        jobs._layers(spark, odd_dir).raw(static).write.parquet(f"{data}/{static}.parquet")
    work = str(tmp_path / "work")
    # raw_trades here is the static file; risk events arrive in two steps.
    _arrive(data, parts, "raw_risk_events", [0, 1])
    trade_streams.stream_risk_signals(spark, data, work_dir=work)
    _arrive(data, parts, "raw_risk_events", [2, 3])
    got = rows_of_spark(trade_streams.stream_risk_signals(spark, data, work_dir=work))
    want = rows_of_spark(jobs.mart_risk_signals(spark, odd_dir).drop("refreshed_at"))
    assert got == want, diff(got, want)


def test_landing_stream_loads_each_file_once(spark, odd_dir, arriving, tmp_path):
    _, parts = arriving
    data = str(tmp_path / "in")
    work = str(tmp_path / "work")
    jobs._layers(spark, odd_dir).raw("landing_manifest").write.parquet(f"{data}/landing_manifest.parquet")
    _arrive(data, parts, "csv_landing", [0, 1])
    landing_stream.stream_landing_ingest(spark, data, work_dir=work)
    _arrive(data, parts, "csv_landing", [2, 3])
    got = rows_of_spark(landing_stream.stream_landing_ingest(spark, data, work_dir=work))
    assert rows_of_spark(landing_stream.stream_landing_ingest(spark, data, work_dir=work)) == got
    want = rows_of_spark(jobs.ingest_raw_files(spark, odd_dir))
    assert got == want, diff(got, want)
    ingest = landing_stream.LandingIngest(work)
    for table in ("raw_trades", "raw_users"):
        loaded = rows_of_spark(ingest.raw_table(spark, table))
        batch = rows_of_spark(jobs.load_raw_trades(spark, odd_dir).drop("file_name", "line_no")
                              if table == "raw_trades" else
                              jobs.load_raw_users(spark, odd_dir).drop("file_name", "line_no"))
        assert loaded == batch


def test_settlement_stream_restart_keeps_pairs_and_holds_its_state_on_disk(spark, tmp_path):
    data, work = str(tmp_path / "in"), str(tmp_path / "work")

    def arrive(trades, transactions):
        for table, rows in (("raw_trades", trades), ("raw_transactions", transactions)):
            raw(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{data}/{table}")

    def settled(xid, tid, at):
        return txn(xid, "U1", tid, kind="trade_settlement", at=at)

    arrive([trade("T1", "U1"), trade("T2", "U1", status="cancelled")],
           [settled("X3", "T3", "2026-01-06 12:00:00"), settled("X2", "T2", "2026-01-05 11:00:00")])
    assert trade_streams.stream_settlement_matching(spark, data, work_dir=work).count() == 0
    arrive([trade("T3", "U1", at="2026-01-06 11:59:00"), trade("T1", "U1", at="2026-01-05 10:30:00")],
           [settled("X1", "T1", "2026-01-05 11:00:00"), settled("X4", "T1", "2026-01-08 10:30:01")])
    want = [("T1", "X1", ts("2026-01-05 10:30:00"), ts("2026-01-05 11:00:00"), 1800),
            ("T3", "X3", ts("2026-01-06 11:59:00"), ts("2026-01-06 12:00:00"), 60)]
    for _ in range(2):
        got = trade_streams.stream_settlement_matching(spark, data, work_dir=work)
        assert sorted(map(tuple, got.collect())) == want
    assert "RocksDBStateStoreProvider" in (tmp_path / "work/checkpoint/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
