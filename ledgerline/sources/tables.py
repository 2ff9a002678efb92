"""Raw table schemas and readers.

The five raw tables hold exactly what the loader leaves: typed, uncleaned,
with repeats and NULLs. Readers bind an explicit schema so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_users": _schema(
        ("user_id", S), ("name", S), ("email", S), ("country", S),
        ("account_type", S), ("risk_profile", S), ("created_at", TS),
    ),
    "raw_instruments": _schema(
        ("instrument_id", S), ("symbol", S), ("name", S), ("instrument_type", S), ("currency", S),
    ),
    "raw_trades": _schema(
        ("trade_id", S), ("user_id", S), ("instrument_id", S), ("trade_type", S),
        ("quantity", T.DecimalType(18, 8)), ("price", T.DecimalType(18, 8)),
        ("trade_timestamp", TS), ("status", S),
    ),
    "raw_transactions": _schema(
        ("transaction_id", S), ("user_id", S), ("trade_id", S),
        ("amount", T.DecimalType(18, 2)), ("fee", T.DecimalType(18, 2)),
        ("transaction_type", S), ("transaction_timestamp", TS),
    ),
    "raw_risk_events": _schema(
        ("event_id", S), ("user_id", S), ("trade_id", S), ("event_type", S),
        ("severity", S), ("event_timestamp", TS), ("description", S),
    ),
}

# Length limits of the raw text columns, in characters (the loader's varchar sizes).
TEXT_LIMITS: dict[str, dict[str, int | None]] = {
    "raw_users": {"user_id": 20, "name": 100, "email": 150, "country": 10,
                  "account_type": 20, "risk_profile": 20},
    "raw_instruments": {"instrument_id": 20, "symbol": 20, "name": 100,
                        "instrument_type": 20, "currency": 10},
    "raw_trades": {"trade_id": 20, "user_id": 20, "instrument_id": 20,
                   "trade_type": 10, "status": 20},
    "raw_transactions": {"transaction_id": 20, "user_id": 20, "trade_id": 20,
                         "transaction_type": 30},
    "raw_risk_events": {"event_id": 20, "user_id": 20, "trade_id": 20, "event_type": 50,
                        "severity": 20, "description": None},
}

RAW_TABLES = tuple(RAW_SCHEMAS)

LANDING_SCHEMA = _schema(("file_name", S), ("line_no", T.LongType()), ("line", S))

INSIGHT_REPLY_SCHEMA = _schema(
    ("reply_id", T.LongType()), ("scope", S), ("execution_date", S), ("model", S),
    ("generated_at", TS), ("prompt_tokens", T.IntegerType()),
    ("completion_tokens", T.IntegerType()), ("reply", S),
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``.

    Raw tables are read with their declared schema, so a column stored with
    another type fails at scan time instead of silently changing meaning.
    """
    schema = RAW_SCHEMAS.get(name) or {"csv_landing": LANDING_SCHEMA,
                                       "insight_replies": INSIGHT_REPLY_SCHEMA}.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


STORED_TABLES = (*RAW_TABLES, "csv_landing", "insight_replies")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every stored table of a data folder (a full scan of each, by name)."""
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in STORED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the row counts.
TABLE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in STORED_TABLES)
