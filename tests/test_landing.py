"""Landed CSV parsing, typed loading, quarantine and ingestion."""

from __future__ import annotations

import csv
from decimal import Decimal

from ledgerline.plans import jobs
from ledgerline.sources.tables import LANDING_SCHEMA


def _landing(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


TRADE_HEADER = "trade_id,user_id,instrument_id,trade_type,quantity,price,trade_timestamp,status"


def test_scan_matches_python_csv_reader_on_landed_lines(spark, odd_dir):
    scanned = {(r["file_name"], r["line_no"], r["column_name"]): r["value"]
               for r in jobs.csv_scan(spark, odd_dir).collect()}
    lines = jobs._landing(spark, odd_dir).collect()
    files: dict[str, dict[int, str]] = {}
    for r in lines:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    want = {}
    for name, by_no in files.items():
        header = next(csv.reader([by_no[1]]))
        for no, line in by_no.items():
            if no == 1 or line == "":
                continue
            fields = next(csv.reader([line]))
            for i, col in enumerate(header):
                v = fields[i] if i < len(fields) else None
                want[(name, no, col)] = v if v != "" else None
    assert scanned == want
    counts = {}
    for (name, _, col), v in want.items():
        c = counts.setdefault((name.split("/")[0], col), [0, 0])
        c[0] += 1
        c[1] += v is None
    got = {(r["entity"], r["column_name"]): [r["fields"], r["null_fields"]]
           for r in jobs.empty_to_null(spark, odd_dir).collect()}
    assert got == counts


def test_files_load_exactly_when_nothing_is_quarantined(spark, odd_dir):
    outcomes = {r["file_name"]: r["status"] for r in jobs.ingest_raw_files(spark, odd_dir).collect()}
    quarantined = {r["file_name"] for r in jobs.quarantine_bad_lines(spark, odd_dir).collect()}
    assert {f for f, s in outcomes.items() if s == "failed"} == quarantined
