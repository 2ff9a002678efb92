"""Published layers: views equal their models, follow their source, and answer from a second session."""

from __future__ import annotations

import pytest

from ledgerline.plans import jobs, layers
from ledgerline.sources.tables import RAW_TABLES, read_table
from ledgerline.sources.views import INTERMEDIATE_VIEWS, STAGING_VIEWS


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    return {row["relation"]: row for row in layers.publish_layers(spark, odd_dir).collect()}


@pytest.mark.parametrize("name", [*STAGING_VIEWS, *INTERMEDIATE_VIEWS])
def test_view_gives_the_rows_of_its_model(spark, odd_dir, published, name):
    model, view = getattr(jobs.Layers(spark, odd_dir), name)(), spark.newSession().table(f"{published[name]['namespace']}.{name}")
    assert [(field.name, field.dataType) for field in view.schema] == [(field.name, field.dataType) for field in model.schema]
    rows = sorted(model.collect(), key=str)
    assert sorted(view.collect(), key=str) == rows and len(rows) == published[name]["row_count"] > 0


def test_relations_by_kind(spark, odd_dir, published):
    assert len(published) == 14
    assert {name for name, row in published.items() if row["kind"] == "table"} == {*RAW_TABLES, "mart_customer_activity", "mart_risk_signals"}
    assert published["raw_trades"]["row_count"] == read_table(spark, odd_dir, "raw_trades").count()


def test_views_follow_new_rows_and_marts_wait_for_the_next_build(spark, tmp_path, odd_dir):
    raw = {name: read_table(spark, odd_dir, name) for name in RAW_TABLES}
    layers.publish(spark, raw, str(tmp_path))
    other = spark.newSession()
    before = other.table("staging.stg_trades").count(), other.table("marts.mart_risk_signals").count()
    raw["raw_trades"].where("trade_id IS NOT NULL").limit(1).write.insertInto("raw.raw_trades")
    other.catalog.refreshTable("raw.raw_trades")
    assert (other.table("staging.stg_trades").count(), other.table("marts.mart_risk_signals").count()) == (before[0] + 1, before[1])
    layers.publish(spark, raw, str(tmp_path))
    other.catalog.refreshTable("raw.raw_trades")
    assert other.table("staging.stg_trades").count() == before[0]
