"""Publishes every layer under its own name, so that analysts can query all tables and models from any session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import models, rollups
from ledgerline.session import shared_dir
from ledgerline.sources.catalog import publish_table
from ledgerline.sources.tables import RAW_TABLES, read_table
from ledgerline.sources.views import publish_model_views

PUBLISHED_SCHEMA = "namespace string, relation string, kind string, column_names array<string>, row_count bigint"


def publish(spark: SparkSession, raw: dict[str, DataFrame], warehouse: str) -> list[str]:
    """Store the raw tables and marts under ``warehouse`` and create the views between them; returns all full names.

    Raw tables keep all rows, repeats included. Marts are built from the published views, so they are what a user of
    these would compute. Publishing again replaces each relation once its new contents are complete.
    """
    for name, rows in raw.items():
        publish_table(spark, rows, warehouse, "raw", name)
    views = publish_model_views(spark, {name: f"raw.{name}" for name in raw})
    staging = {name.split(".")[1]: spark.table(name) for name in views}
    marts = {
        "mart_customer_activity": models.mart_customer_activity(
            staging["int_customer_activity"], rollups.user_risk_counts(staging["stg_risk_events"])),
        "mart_risk_signals": models.mart_risk_signals(
            staging["stg_risk_events"], staging["stg_users"], rollups.user_trade_totals(staging["stg_trades"])),
    }
    for name, rows in marts.items():
        publish_table(spark, rows, warehouse, "marts", name)
    return [*[f"raw.{name}" for name in raw], *views, *[f"marts.{name}" for name in marts]]


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all layers of a data folder; one row per relation, as a session that built nothing sees it."""
    names = publish(spark, {name: read_table(spark, data_dir, name) for name in RAW_TABLES}, shared_dir(spark, "warehouse"))
    other = spark.newSession()
    seen = []
    for full_name in names:
        rows, kind = other.table(full_name), other.catalog.getTable(full_name).tableType
        seen.append((*full_name.split("."), "view" if kind == "VIEW" else "table", rows.columns, rows.count()))
    return spark.createDataFrame(seen, PUBLISHED_SCHEMA)
