"""The daily refresh: ingest, build every layer, check, publish, generate insights.

Order of work, chosen so that bad data never becomes visible:

1. ingest landed CSV files into new versions of the five raw tables;
2. build staging views and intermediate views from those raw tables;
3. write new versions of both marts without publishing them;
4. evaluate all quality rules and keep the report;
5. if every rule passes, repoint the marts to the new versions and generate
   insights (stored replies first, then parsed, then appended to the
   insights table); otherwise keep the previous marts visible, skip the
   insights and raise :class:`~ledgerline.operators.quality.QualityGateError`
   after the report is written.

Every step is a Spark job over tables; only small per-step counts reach the
driver, to write the run log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import insights, models, quality, reports, rollups, staging
from ledgerline.sources import landing
from ledgerline.sources.catalog import (
    ensure_namespace, new_attempt, point_table, read_version, table_or_none, version_path, write_next_version,
)
from ledgerline.sources.tables import RAW_TABLES
from ledgerline.sources.views import publish_model_views

LOG_SCHEMA = "step string, status string, rows bigint, detail string"


def replay_replies(prompts: DataFrame, stored: DataFrame, execution_date: str | None) -> DataFrame:
    """Model replies taken from stored replies: the newest stored reply of each prompt's scope."""
    newest = (stored.groupBy("scope")
              .agg(F.max_by(F.struct("model", "prompt_tokens", "completion_tokens", "reply"),
                            F.struct("generated_at", "reply_id")).alias("r")))
    return prompts.join(newest, "scope", "left").select(
        "scope", "part", "parts", F.lit(execution_date).cast("string").alias("execution_date"),
        F.coalesce(F.col("r.model"), F.lit("mock")).alias("model"), F.localtimestamp().alias("generated_at"),
        F.col("r.prompt_tokens").alias("prompt_tokens"), F.col("r.completion_tokens").alias("completion_tokens"),
        F.col("r.reply").alias("reply"))


def refresh(spark: SparkSession, landed: DataFrame, warehouse: str, execution_date: str | None = None,
            stored_replies: DataFrame | None = None, client_factory=None,
            enforce_gate: bool = True) -> DataFrame:
    """Run the whole refresh into ``warehouse``; returns the run log (step, status, rows, detail)."""
    root = warehouse.rstrip("/")
    execution_date = execution_date or dt.date.today().isoformat()
    log: list[tuple[str, str, int | None, str | None]] = []

    report = landing.ingest(spark, landed, root)
    files = report.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "failed").alias("f")).first()
    log.append(("ingest", "done", files["n"], f"{files['f']} files failed"))

    raw = {t: spark.table(f"raw.{t}") for t in RAW_TABLES}
    stg = {
        "stg_users": staging.stg_users(raw["raw_users"]),
        "stg_instruments": staging.stg_instruments(raw["raw_instruments"]),
        "stg_trades": staging.stg_trades(raw["raw_trades"]),
        "stg_transactions": staging.stg_transactions(raw["raw_transactions"]),
        "stg_risk_events": staging.stg_risk_events(raw["raw_risk_events"]),
    }
    cash = rollups.user_cash_rollup(stg["stg_transactions"])
    inter = {
        "int_trading_volume": models.int_trading_volume(stg["stg_trades"], stg["stg_instruments"]),
        "int_customer_activity": models.int_customer_activity(stg["stg_trades"], stg["stg_users"], cash),
    }
    publish_model_views(spark, {name: f"raw.{name}" for name in RAW_TABLES})
    log.append(("models", "done", None, "staging and intermediate views published"))

    stamp = F.lit(dt.datetime.now(dt.timezone.utc))
    marts = {
        "mart_customer_activity": models.mart_customer_activity(
            inter["int_customer_activity"], rollups.user_risk_counts(stg["stg_risk_events"]), stamp),
        "mart_risk_signals": models.mart_risk_signals(
            stg["stg_risk_events"], stg["stg_users"], rollups.user_trade_totals(stg["stg_trades"]), stamp),
    }
    ensure_namespace(spark, "marts", f"{root}/marts")
    written = {}
    for name, df in marts.items():
        table_dir = f"{root}/marts/{name}"
        version = write_next_version(spark, table_dir, df)
        written[name] = version_path(table_dir, version)
        log.append((f"write {name}", "done", read_version(spark, table_dir, version).count(), None))

    tables = {**raw, **stg, **inter, **{n: spark.read.parquet(p) for n, p in written.items()}}
    report = quality.evaluate(tables, quality.ALL_RULES)
    quality_dir = f"{root}/quality/report"
    qv = write_next_version(spark, quality_dir, report.withColumn("execution_date", F.lit(execution_date)))
    gate = quality.gate(read_version(spark, quality_dir, qv)).first()
    log.append(("quality", "passed" if gate["passed"] else "failed", gate["rules"],
                f"{gate['failed_rules']} rules failed"))

    if not gate["passed"]:
        log.append(("publish", "blocked", None, "previous marts stay visible"))
        log.append(("insights", "blocked", None, "quality gate failed"))
        if enforce_gate:
            spark.createDataFrame(log, LOG_SCHEMA).write.parquet(new_attempt(f"{root}/runs/{execution_date}"))
            quality.require_pass(gate)
        return spark.createDataFrame(log, LOG_SCHEMA)

    for name, path in written.items():
        point_table(spark, "marts", name, path, spark.read.parquet(path).schema)
    log.append(("publish", "done", None, "marts repointed"))

    cust, risk = table_or_none(spark, "marts.mart_customer_activity"), table_or_none(spark, "marts.mart_risk_signals")
    ready = insights.readiness(spark, cust, risk).first()
    if ready["status"] != "ready":
        log.append(("insights", "refused", 0, "both marts are empty"))
        return spark.createDataFrame(log, LOG_SCHEMA)
    top_inst = reports.top_instruments(reports.instrument_rollup(inter["int_trading_volume"]))
    prompts = insights.insight_prompt(insights.insight_context(cust, risk, top_inst))
    if stored_replies is not None and client_factory is None:
        replies = replay_replies(prompts, stored_replies, execution_date)
    else:
        replies = insights.generate_replies(prompts, client_factory, execution_date)
    replies_dir = f"{root}/insights/replies"
    rv = write_next_version(spark, replies_dir, replies.withColumn("reply_id", F.monotonically_increasing_id()))
    parsed = insights.parse_replies(read_version(spark, replies_dir, rv))
    kept = insights.keep_insights(spark, parsed, f"{root}/insights/parsed")
    log.append(("insights", "done", kept.count(), "replies stored, parsed and appended"))
    return spark.createDataFrame(log, LOG_SCHEMA)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh over ``<data_dir>/csv_landing``, replaying stored replies, into a fresh warehouse.

    The run log is returned instead of raising when the quality gate fails.
    """
    from ledgerline.session import unique_dir
    from ledgerline.sources.tables import read_table

    return refresh(spark, read_table(spark, data_dir, "csv_landing"), unique_dir(spark, "refresh"),
                   stored_replies=read_table(spark, data_dir, "insight_replies"), enforce_gate=False)
