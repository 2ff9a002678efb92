"""Insight generation: context, prompt, model call, reply parsing, latest insight.

The work is table-driven: each *scope* (``ALL`` plus one per country) has its
whole risk ranking cut into numbered parts of bounded size, with one context
row, one prompt and one model reply per part. The other lists are a bounded
top-k per scope (window top-k, limited per task before the shuffle), so no
prompt grows with the data. The model call is the only
Python stage: ``mapInPandas`` over prompt rows with a caller-supplied client,
one client per partition. Replies are stored before they are parsed, so a
retried task never re-parses a different reply; parsing is JVM-side JSON.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.ranking import positions_within

SUMMARY_KEYS = ("anomaly_summary", "risk_explanation", "operational_insight")
MISSING_KEY_TEXT = "—"  # shown for a summary key the reply does not contain
ALL_SCOPE = "ALL"

# Fixed replies used when no model is configured or its client cannot be loaded.
MOCK_TEXTS = {
    "anomaly_summary": "No model is configured; anomaly summary not generated.",
    "risk_explanation": "No model is configured; risk explanation not generated.",
    "operational_insight": "No model is configured; operational insight not generated.",
}
ERROR_TEXTS = {k: "The model client is unavailable; insight not generated." for k in SUMMARY_KEYS}

REPLY_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("parts", T.IntegerType()),
    T.StructField("execution_date", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("generated_at", T.TimestampNTZType()),
    T.StructField("prompt_tokens", T.IntegerType()),
    T.StructField("completion_tokens", T.IntegerType()),
    T.StructField("reply", T.StringType()),
])


# ---------------------------------------------------------------- context
def _scoped(df: DataFrame) -> DataFrame:
    """Every row twice: in its country's scope and in ``ALL``."""
    return (df.withColumn("scope", F.coalesce(F.col("country"), F.lit("UNKNOWN")))
            .unionByName(df.withColumn("scope", F.lit(ALL_SCOPE))))


def _ranked_per_scope(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """Top ``k`` rows of every scope (each country and ``ALL``) as an array of structs."""
    scoped = _scoped(df)
    w = Window.partitionBy("scope").orderBy(*order)
    top = scoped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.groupBy("scope").agg(
        F.array_sort(F.collect_list(F.struct("rank", *[_jsonable(c) for c in cols]))).alias("items"))


def _jsonable(col: str) -> Column:
    """Decimals and timestamps travel as text in prompts, like the service's JSON."""
    return F.col(col).cast("string").alias(col)


def insight_context(customer_mart: DataFrame, risk_mart: DataFrame, instruments: DataFrame,
                    top_customers: int = 10, risks_per_part: int = 20) -> DataFrame:
    """One row per scope and part of its risk ranking, with top customers, risk totals and global top instruments.

    Parts are numbered from 1 and hold ``risks_per_part`` rows, the last one fewer; together they hold every row
    of the risk mart. A scope without risk rows has one part. The totals have one entry per risk tier.
    """
    cust_cols = ["user_id", "name", "country", "account_type", "risk_profile", "total_trades",
                 "total_notional", "avg_trade_size", "net_pnl_estimate", "total_fees_paid",
                 "customer_segment", "total_risk_events", "high_risk_events", "trading_days_span"]
    risk_cols = ["user_id", "name", "country", "risk_profile", "total_risk_events", "high_severity_events",
                 "compliance_flags", "rapid_trading_flags", "concentration_risk_flags", "risk_tier",
                 "risk_score", "last_risk_event_at", "user_total_notional"]
    ties = [F.col(c).asc_nulls_first() for c in ("user_id", "name", "country", "account_type", "risk_profile")]
    cust = _ranked_per_scope(customer_mart, [F.col("total_notional").desc_nulls_first(), *ties],
                             top_customers, cust_cols).withColumnRenamed("items", "top_customers")
    # In ascending order, a struct puts NULL first, then the highest score.
    order = F.struct((-F.col("risk_score")).alias("score"), "user_id", "name", "country", "account_type", "risk_profile")
    ranked = positions_within(_scoped(risk_mart).withColumn("_order", order), ["scope"], "_order", "rank", "scope_rows")
    part_of = lambda place: F.ceil(F.col(place) / risks_per_part).cast("int")
    risk = ranked.groupBy("scope", part_of("rank").alias("part"), part_of("scope_rows").alias("parts")).agg(
        F.array_sort(F.collect_list(F.struct("rank", *[_jsonable(c) for c in risk_cols]))).alias("risk_ranking"))
    measures = ["total_risk_events", "high_severity_events", "compliance_flags", "large_position_flags",
                "rapid_trading_flags", "concentration_risk_flags"]
    by_tier = (_scoped(risk_mart).groupBy("scope", "risk_tier")
               .agg(F.count(F.lit(1)).alias("customers"), *[F.sum(c).alias(c) for c in measures]))
    totals = by_tier.groupBy("scope").agg(
        F.array_sort(F.collect_list(F.struct("risk_tier", "customers", *measures))).alias("risk_totals"))
    # The instrument list is global and of fixed length (top five): one scalar value for every scope.
    inst = instruments.agg(F.array_sort(F.collect_list(F.struct(
        "rank", *[_jsonable(c) for c in ("symbol", "instrument_type", "total_trades",
                                         "total_notional", "avg_price")]))).alias("top_instruments")).scalar()
    scopes = cust.join(risk.join(totals, "scope"), "scope", "full_outer")
    return scopes.select(
        "scope",
        F.coalesce("part", F.lit(1)).alias("part"),
        F.coalesce("parts", F.lit(1)).alias("parts"),
        F.coalesce("top_customers", F.array()).alias("top_customers"),
        F.coalesce("risk_ranking", F.array()).alias("risk_ranking"),
        F.coalesce("risk_totals", F.array()).alias("risk_totals"),
        F.coalesce(inst, F.array()).alias("top_instruments"),
    )


# ---------------------------------------------------------------- prompt
PROMPT_HEADER = (
    "You are a trading surveillance analyst. Using only the JSON data below, which lists the "
    "top customers by traded notional, one of several parts of the ranking of all customers at risk, totals "
    "over all of them by tier and the most traded instruments, write three short summaries. Reply with one JSON object with exactly "
    "the string keys anomaly_summary (unusual activity), risk_explanation (why the risk ranking "
    "looks as it does) and operational_insight (what operations should do next).\n\nDATA:\n"
)


def insight_prompt(context: DataFrame) -> DataFrame:
    """One prompt per scope and part: the context as JSON (NULL fields kept) inside the instructions."""
    data = F.to_json(F.struct("part", "parts", "top_customers", "risk_ranking", "risk_totals", "top_instruments"),
                     {"ignoreNullFields": "false"})
    return context.select("scope", "part", "parts", data.alias("context_json"),
                          F.concat(F.lit(PROMPT_HEADER), data).alias("prompt"))


# ---------------------------------------------------------------- model call
class InsightClient(Protocol):
    """What the caller supplies: a picklable client that answers one prompt.

    ``complete`` returns the reply text (expected to be a JSON object), the
    model name, and the prompt and completion token counts (or None).
    """

    def complete(self, prompt: str, temperature: float, max_tokens: int) -> dict: ...


@dataclass(frozen=True)
class ModelSettings:
    temperature: float = 0.3
    max_tokens: int = 600


def _mock_replies(prompts: DataFrame, model: str, texts: dict[str, str], execution_date: str | None) -> DataFrame:
    reply = F.to_json(F.struct(*[F.lit(texts[k]).alias(k) for k in SUMMARY_KEYS]))
    return prompts.select(
        "scope", "part", "parts", F.lit(execution_date).cast("string").alias("execution_date"), F.lit(model).alias("model"),
        F.localtimestamp().alias("generated_at"), F.lit(None).cast("int").alias("prompt_tokens"),
        F.lit(None).cast("int").alias("completion_tokens"), reply.alias("reply"))


def generate_replies(prompts: DataFrame, client_factory: Callable[[], InsightClient] | None = None,
                     execution_date: str | None = None, settings: ModelSettings = ModelSettings(),
                     client_available: bool = True, concurrency: int = 4) -> DataFrame:
    """Model replies for every prompt row.

    Without a client factory the replies are the fixed ``mock`` texts, and
    with ``client_available=False`` (the client library cannot be loaded) the
    fixed ``error`` texts; both are plain column literals with no Python
    worker. With a factory, the prompts are spread over ``concurrency``
    partitions by scope and part; each partition builds one client and calls it once
    per prompt, so at most ``concurrency`` calls run at a time. Call errors
    propagate and fail the task; store the replies before parsing them, so a
    later action does not call the model again.
    """
    if not client_available:
        return _mock_replies(prompts, "error", ERROR_TEXTS, execution_date)
    if client_factory is None:
        return _mock_replies(prompts, "mock", MOCK_TEXTS, execution_date)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            out = []
            for scope, part, parts, prompt in zip(pdf["scope"], pdf["part"], pdf["parts"], pdf["prompt"]):
                r = client.complete(prompt, settings.temperature, settings.max_tokens)
                out.append({"scope": scope, "part": part, "parts": parts,
                            "execution_date": execution_date, "model": r.get("model"),
                            "generated_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                            "prompt_tokens": r.get("prompt_tokens"),
                            "completion_tokens": r.get("completion_tokens"), "reply": r.get("text")})
            frame = pd.DataFrame(out, columns=[f.name for f in REPLY_SCHEMA.fields])
            frame["prompt_tokens"] = frame["prompt_tokens"].astype("Int32")
            frame["completion_tokens"] = frame["completion_tokens"].astype("Int32")
            yield frame

    spread = prompts.select("scope", "part", "parts", "prompt").repartition(concurrency, "scope", "part")
    return spread.mapInPandas(call, REPLY_SCHEMA)


# ---------------------------------------------------------------- parsing
def parse_replies(replies: DataFrame) -> DataFrame:
    """The three summary texts of each reply, with a parse status.

    ``ok``: the reply is one JSON object; an absent key gives ``—``, a JSON
    null gives NULL, a non-string value gives its JSON text, the last value of a
    repeated key counts, other keys are ignored. ``missing``: the reply is NULL. ``invalid``: anything else
    (prose around an object, a cut-off object, a non-object).
    """
    text = F.trim(F.col("reply"), F.lit(" \t\r\n"))
    keys = F.json_object_keys(text)
    # As the only item of a list, the text can't be followed by anything else. Repeated keys are allowed.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    is_object = keys.isNotNull() & text.startswith("{") & text.endswith("}") & (F.size(listed) == 1)
    schema = ", ".join(f"{k} string" for k in SUMMARY_KEYS)
    parsed = F.from_json(text, schema)
    status = (F.when(F.col("reply").isNull(), "missing").when(is_object, "ok").otherwise("invalid"))
    out = [F.col(c) for c in replies.columns if c != "reply"]
    summaries = [
        F.when(status == "ok",
               F.when(F.array_contains(keys, k), _as_written(text, k, parsed[k])).otherwise(F.lit(MISSING_KEY_TEXT))).alias(k)
        for k in SUMMARY_KEYS
    ]
    return replies.select(*out, *summaries, status.alias("parse_status"))


def _as_written(text: Column, key: str, value: Column) -> Column:
    """A key's value; a number keeps the digits it has in the text, such as trailing zeros."""
    number = F.regexp_extract(text, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}}]', 1)
    return F.when(value.try_cast("double") == number.try_cast("double"), number).otherwise(value)


def latest_insights(parsed: DataFrame) -> DataFrame:
    """Newest usable insight per scope (ties to the larger reply_id); execution_date filters nothing.

    Replies with a ``part`` give one per part, for as many parts as the scope's newest reply counts.
    """
    cols = ["reply_id", "execution_date", "model", "generated_at", *SUMMARY_KEYS]
    usable, newest, keys = parsed.where(F.col("parse_status") == "ok"), F.struct("generated_at", "reply_id"), ["scope"]
    if "part" in parsed.columns:
        usable = usable.withColumns({c: F.coalesce(c, F.lit(1)) for c in ("part", "parts")})
        current = usable.groupBy("scope").agg(F.max_by("parts", newest).alias("current"))
        usable, keys = usable.join(current, "scope").where("part <= current"), ["scope", "part"]
    best = usable.groupBy(*keys).agg(F.max_by(F.struct(*cols), newest).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])


def token_usage(replies: DataFrame) -> DataFrame:
    """Replies and tokens per day of ``generated_at`` and model."""
    return replies.groupBy(F.col("generated_at").cast("date").alias("usage_date"), "model").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count("prompt_tokens").alias("metered_replies"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
    )


def readiness(spark, customer_mart: DataFrame | None, risk_mart: DataFrame | None) -> DataFrame:
    """One row: mart row counts (a missing mart counts 0) and ``ready`` / ``refused``."""
    def rows(df: DataFrame | None) -> Column:
        return df.agg(F.count(F.lit(1))).scalar() if df is not None else F.lit(0).cast("bigint")

    one = spark.range(1)
    counts = one.select(rows(customer_mart).alias("customer_rows"), rows(risk_mart).alias("risk_rows"))
    status = F.when((F.col("customer_rows") == 0) & (F.col("risk_rows") == 0), "refused").otherwise("ready")
    return counts.select("customer_rows", "risk_rows", status.alias("status"))


def keep_insights(spark, parsed: DataFrame, table_dir: str) -> DataFrame:
    """Append parsed insights to the insights table under ``table_dir`` and return the whole table.

    Each run appends one immutable batch folder; readers see complete
    batches only, so the table survives restarts and failed runs.
    """
    from ledgerline.sources.catalog import list_versions, version_path, write_next_version

    write_next_version(spark, table_dir, parsed)
    paths = [version_path(table_dir, v) for v in list_versions(spark, table_dir)]
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def reply_json(texts: dict[str, str | None]) -> str:
    """A reply in the expected JSON shape (used by stand-in clients)."""
    return json.dumps({k: texts.get(k) for k in SUMMARY_KEYS}, ensure_ascii=False)


# Reference SQL (DuckDB) over the stored replies.
def _reference_sql() -> dict[str, str]:
    from ledgerline.operators.reports import MART_CUSTOMER_ACTIVITY_CORE_SQL, MART_RISK_SIGNALS_CORE_SQL

    def summary(k: str) -> str:
        return (f"CASE WHEN status = 'ok' THEN CASE WHEN list_contains(json_keys(t), '{k}') "
                f"THEN json_extract_string(t, '$.{k}') ELSE '{MISSING_KEY_TEXT}' END END AS {k}")

    parse = f"""
SELECT reply_id, scope, execution_date, model, generated_at, prompt_tokens, completion_tokens,
       {summary("anomaly_summary")}, {summary("risk_explanation")}, {summary("operational_insight")},
       status AS parse_status
FROM (SELECT *, trim(reply, ' ' || chr(9) || chr(13) || chr(10)) AS t,
             CASE WHEN reply IS NULL THEN 'missing'
                  WHEN json_valid(trim(reply, ' ' || chr(9) || chr(13) || chr(10)))
                       AND json_type(trim(reply, ' ' || chr(9) || chr(13) || chr(10))) = 'OBJECT' THEN 'ok'
                  ELSE 'invalid' END AS status
      FROM insight_replies)"""
    latest = f"""
SELECT scope, reply_id, execution_date, model, generated_at, anomaly_summary, risk_explanation,
       operational_insight
FROM (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY generated_at DESC, reply_id DESC) AS rn
      FROM ({parse}) WHERE parse_status = 'ok') WHERE rn = 1"""
    usage = """
SELECT CAST(generated_at AS DATE) AS usage_date, model, CAST(count(*) AS BIGINT) AS replies,
       CAST(count(prompt_tokens) AS BIGINT) AS metered_replies,
       CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
       CAST(coalesce(sum(completion_tokens), 0) AS BIGINT) AS completion_tokens
FROM insight_replies GROUP BY 1, 2"""
    ready = f"""
SELECT c AS customer_rows, r AS risk_rows, CASE WHEN c = 0 AND r = 0 THEN 'refused' ELSE 'ready' END AS status
FROM (SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({MART_CUSTOMER_ACTIVITY_CORE_SQL})) AS c,
             (SELECT CAST(count(*) AS BIGINT) FROM ({MART_RISK_SIGNALS_CORE_SQL})) AS r)"""
    return {"parse": parse, "latest": latest, "usage": usage, "ready": ready}


_SQL = _reference_sql()
INSIGHT_PARSE_SQL = _SQL["parse"]
INSIGHT_LATEST_SQL = _SQL["latest"]
INSIGHT_TOKEN_USAGE_SQL = _SQL["usage"]
INSIGHT_READINESS_SQL = _SQL["ready"]
