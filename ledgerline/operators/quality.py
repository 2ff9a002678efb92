"""Declarative data-quality rules, their evaluation, and the publication gate.

A rule is data: table, column, check and arguments. Evaluation groups rules
by table so that one aggregation pass answers every ``not_null`` and
``accepted_values`` rule of a table together; each ``unique`` rule is one
grouped count, and each ``relationships`` rule compares distinct child values
(pre-aggregated, so a hot key shrinks to one row before the anti-join) with
distinct parent values.

Failure counting:

* not_null: rows whose value is NULL;
* unique: distinct non-NULL values held by two or more rows;
* accepted_values: distinct non-NULL values not exactly in the list;
* relationships: child rows whose non-NULL value has no equal parent value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import rules as R

REPORT_COLUMNS = ("table_name", "column_name", "check_name", "failures", "passed")


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    check: str
    values: tuple[str, ...] = field(default=())
    parent: tuple[str, str] | None = None  # (table, column) for relationships


def not_null(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, c, "not_null") for c in cols]


def unique(table: str, col: str) -> Rule:
    return Rule(table, col, "unique")


def accepted(table: str, col: str, values: Iterable[str]) -> Rule:
    return Rule(table, col, "accepted_values", tuple(values))


def relationship(table: str, col: str, parent_table: str, parent_col: str) -> Rule:
    return Rule(table, col, "relationships", parent=(parent_table, parent_col))


RAW_RULES: tuple[Rule, ...] = (
    *not_null("raw_trades", "trade_id", "user_id", "instrument_id", "trade_type", "status"),
    unique("raw_trades", "trade_id"),
    accepted("raw_trades", "trade_type", R.TRADE_TYPES),
    accepted("raw_trades", "status", R.TRADE_STATUSES),
    *not_null("raw_users", "user_id"),
    unique("raw_users", "user_id"),
    accepted("raw_users", "account_type", R.ACCOUNT_TYPES),
    accepted("raw_users", "risk_profile", R.RISK_PROFILES),
    *not_null("raw_instruments", "instrument_id"),
    unique("raw_instruments", "instrument_id"),
    accepted("raw_instruments", "instrument_type", R.INSTRUMENT_TYPES),
    *not_null("raw_transactions", "transaction_id"),
    unique("raw_transactions", "transaction_id"),
    accepted("raw_transactions", "transaction_type", R.TRANSACTION_TYPES),
    *not_null("raw_risk_events", "event_id"),
    unique("raw_risk_events", "event_id"),
    accepted("raw_risk_events", "severity", R.SEVERITIES),
)

STAGING_RULES: tuple[Rule, ...] = (
    *not_null("stg_trades", "trade_id", "user_id", "instrument_id", "trade_type", "quantity", "price", "status"),
    unique("stg_trades", "trade_id"),
    accepted("stg_trades", "trade_type", R.TRADE_TYPES),
    accepted("stg_trades", "status", R.TRADE_STATUSES),
    relationship("stg_trades", "user_id", "stg_users", "user_id"),
    relationship("stg_trades", "instrument_id", "stg_instruments", "instrument_id"),
    *not_null("stg_users", "user_id"),
    unique("stg_users", "user_id"),
    accepted("stg_users", "account_type", R.ACCOUNT_TYPES),
    accepted("stg_users", "risk_profile", R.RISK_PROFILES),
    *not_null("stg_instruments", "instrument_id"),
    unique("stg_instruments", "instrument_id"),
    accepted("stg_instruments", "instrument_type", R.INSTRUMENT_TYPES),
    *not_null("stg_transactions", "transaction_id", "user_id"),
    unique("stg_transactions", "transaction_id"),
    accepted("stg_transactions", "transaction_type", R.TRANSACTION_TYPES),
    relationship("stg_transactions", "user_id", "stg_users", "user_id"),
    *not_null("stg_risk_events", "event_id", "user_id", "severity"),
    unique("stg_risk_events", "event_id"),
    accepted("stg_risk_events", "severity", R.SEVERITIES),
    relationship("stg_risk_events", "user_id", "stg_users", "user_id"),
)

MART_RULES: tuple[Rule, ...] = (
    *not_null("int_trading_volume", "trade_date", "instrument_id", "total_trades"),
    *not_null("int_customer_activity", "user_id", "total_trades"),
    unique("int_customer_activity", "user_id"),
    *not_null("mart_customer_activity", "user_id", "total_trades", "total_notional", "customer_segment"),
    unique("mart_customer_activity", "user_id"),
    accepted("mart_customer_activity", "customer_segment", R.CUSTOMER_SEGMENTS),
    *not_null("mart_risk_signals", "user_id", "risk_tier", "risk_score"),
    unique("mart_risk_signals", "user_id"),
    accepted("mart_risk_signals", "risk_tier", R.RISK_TIERS),
)

ALL_RULES = RAW_RULES + STAGING_RULES + MART_RULES


def _row_checks(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """not_null and accepted_values rules of one table in a single aggregation."""
    aggs = []
    for i, r in enumerate(rules):
        c = F.col(r.column)
        if r.check == "not_null":
            aggs.append(F.count_if(c.isNull()).alias(f"r{i}"))
        else:
            bad = F.when(c.isNotNull() & ~c.isin(*r.values), c)
            aggs.append(F.count_distinct(bad).alias(f"r{i}"))
    wide = df.agg(*aggs)
    labels = ", ".join(f"'{table}', '{r.column}', '{r.check}', r{i}" for i, r in enumerate(rules))
    return wide.selectExpr(
        f"stack({len(rules)}, {labels}) AS (table_name, column_name, check_name, failures)")


def _unique_check(df: DataFrame, r: Rule) -> DataFrame:
    c = F.col(r.column)
    dup = df.where(c.isNotNull()).groupBy(c).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
        F.lit(r.check).alias("check_name"), "failures")


def _relationship_check(child: DataFrame, parent: DataFrame, r: Rule) -> DataFrame:
    pcol = r.parent[1]
    values = child.where(F.col(r.column).isNotNull()).groupBy(F.col(r.column).alias("_v")).count()
    parents = parent.where(F.col(pcol).isNotNull()).select(F.col(pcol).alias("_v")).distinct()
    orphans = values.join(parents, "_v", "left_anti")
    return orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
        F.lit(r.check).alias("check_name"), "failures")


def evaluate(tables: Mapping[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """One report row per rule: table_name, column_name, check_name, failures, passed."""
    rules = list(rules)
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.check in ("not_null", "accepted_values"):
            by_table.setdefault(r.table, []).append(r)
    for table, rs in by_table.items():
        parts.append(_row_checks(tables[table], table, rs))
    for r in rules:
        if r.check == "unique":
            parts.append(_unique_check(tables[r.table], r))
        elif r.check == "relationships":
            parts.append(_relationship_check(tables[r.table], tables[r.parent[0]], r))
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "table_name", "column_name", "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def gate(report: DataFrame) -> DataFrame:
    """One row: number of rules, failed rules, and whether all passed."""
    return report.agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("failures") > 0).alias("failed_rules"),
    ).withColumn("passed", F.col("failed_rules") == 0)


class QualityGateError(RuntimeError):
    """Raised when a refresh may not publish because a quality rule failed."""


def require_pass(gate_row) -> None:
    """Raise :class:`QualityGateError` unless the gate row says ``passed``."""
    if not gate_row["passed"]:
        raise QualityGateError(
            f"{gate_row['failed_rules']} of {gate_row['rules']} quality rules failed")


def rules_sql(rules: Iterable[Rule], source: Mapping[str, str]) -> str:
    """Reference SQL (DuckDB) for a rule list; ``source`` maps table names to SQL."""
    parts = []
    for r in rules:
        t = f"({source[r.table]})"
        head = f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, '{r.check}' AS check_name, "
        if r.check == "not_null":
            q = head + f"CAST(count(*) AS BIGINT) AS failures FROM {t} s WHERE {r.column} IS NULL"
        elif r.check == "unique":
            q = head + (f"CAST(count(*) AS BIGINT) AS failures FROM (SELECT {r.column} FROM {t} s "
                        f"WHERE {r.column} IS NOT NULL GROUP BY {r.column} HAVING count(*) > 1)")
        elif r.check == "accepted_values":
            vals = ", ".join(f"'{v}'" for v in r.values)
            q = head + (f"CAST(count(DISTINCT {r.column}) AS BIGINT) AS failures FROM {t} s "
                        f"WHERE {r.column} IS NOT NULL AND {r.column} NOT IN ({vals})")
        else:
            pt, pc = r.parent
            q = head + (f"CAST(count(*) AS BIGINT) AS failures FROM {t} c WHERE c.{r.column} IS NOT NULL "
                        f"AND NOT EXISTS (SELECT 1 FROM ({source[pt]}) p WHERE p.{pc} = c.{r.column})")
        parts.append(q)
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM ({body})"


def _reference_sql() -> dict[str, str]:
    from ledgerline.operators import staging
    from ledgerline.operators.models import INT_CUSTOMER_ACTIVITY_SQL, INT_TRADING_VOLUME_SQL
    from ledgerline.operators.reports import MART_CUSTOMER_ACTIVITY_CORE_SQL, MART_RISK_SIGNALS_CORE_SQL

    raw = {t: f"SELECT * FROM {t}" for t in
           ("raw_users", "raw_instruments", "raw_trades", "raw_transactions", "raw_risk_events")}
    stg = {"stg_users": staging.STG_USERS_SQL, "stg_instruments": staging.STG_INSTRUMENTS_SQL,
           "stg_trades": staging.STG_TRADES_SQL, "stg_transactions": staging.STG_TRANSACTIONS_SQL,
           "stg_risk_events": staging.STG_RISK_EVENTS_SQL}
    marts = {"int_trading_volume": INT_TRADING_VOLUME_SQL, "int_customer_activity": INT_CUSTOMER_ACTIVITY_SQL,
             "mart_customer_activity": MART_CUSTOMER_ACTIVITY_CORE_SQL,
             "mart_risk_signals": MART_RISK_SIGNALS_CORE_SQL}
    out = {
        "raw": rules_sql(RAW_RULES, raw),
        "staging": rules_sql(STAGING_RULES, stg),
        "marts": rules_sql(MART_RULES, marts),
    }
    out["gate"] = (
        "SELECT CAST(count(*) AS BIGINT) AS rules, CAST(count(*) FILTER (WHERE failures > 0) AS BIGINT) "
        "AS failed_rules, count(*) FILTER (WHERE failures > 0) = 0 AS passed FROM ("
        + "\nUNION ALL\n".join(f"({out[k]})" for k in ("raw", "staging", "marts")) + ")")
    return out


_SQL = _reference_sql()
QUALITY_REPORT_RAW_SQL = _SQL["raw"]
QUALITY_REPORT_STAGING_SQL = _SQL["staging"]
QUALITY_REPORT_MARTS_SQL = _SQL["marts"]
QUALITY_GATE_SQL = _SQL["gate"]
