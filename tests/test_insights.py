"""Insight prompts, model calls with a stand-in client, reply parsing and readiness."""

from __future__ import annotations

import datetime as dt
import json

from ledgerline.operators import insights
from ledgerline.plans import jobs

REPLY_COLUMNS = ("reply_id bigint, scope string, execution_date string, model string, generated_at timestamp_ntz, "
                 "prompt_tokens int, completion_tokens int, reply string")


class EchoClient:
    """A deterministic stand-in for a language model (its replies are made up for the test)."""

    def complete(self, prompt: str, temperature: float, max_tokens: int) -> dict:
        data = json.loads(prompt.split("DATA:\n", 1)[1])
        text = insights.reply_json({"anomaly_summary": f"{len(data['top_customers'])} customers",
                                    "risk_explanation": f"{len(data['risk_ranking'])} risk rows",
                                    "operational_insight": f"t={temperature} max={max_tokens}"})
        return {"text": text, "model": "echo-1", "prompt_tokens": len(prompt), "completion_tokens": 7}


def test_reply_parsing_cases(spark):
    at = dt.datetime(2026, 1, 1, 7, 0, 0)
    # Replies below are invented: missing key, JSON null, extra key, prose, cut off, non-string, NULL.
    replies = [
        '{"anomaly_summary": "a", "risk_explanation": "r"}',
        '{"anomaly_summary": null, "risk_explanation": "r\\u00e9", "operational_insight": "o", "x": 1}',
        'Sure! {"anomaly_summary": "a"}',
        '{"anomaly_summary": "a", "risk_expl',
        '{"anomaly_summary": {"n": 1}, "risk_explanation": 3, "operational_insight": "o"}',
        None,
    ]
    df = spark.createDataFrame([(i, "ALL", None, "m", at, None, None, r) for i, r in enumerate(replies)],
                               REPLY_COLUMNS)
    got = {r["reply_id"]: (r["anomaly_summary"], r["risk_explanation"], r["operational_insight"], r["parse_status"])
           for r in insights.parse_replies(df).collect()}
    assert got[0] == ("a", "r", "—", "ok")
    assert got[1] == (None, "ré", "o", "ok")
    assert got[2] == (None, None, None, "invalid")
    assert got[3] == (None, None, None, "invalid")
    assert got[4] == ('{"n":1}', "3", "o", "ok")
    assert got[5] == (None, None, None, "missing")


def test_latest_prefers_newest_then_larger_id(spark):
    at = dt.datetime(2026, 1, 1, 7, 0, 0)
    ok = '{"anomaly_summary": "a", "risk_explanation": "r", "operational_insight": "o"}'
    rows = [(1, "ALL", "2026-01-01", "m", at, 1, 1, ok), (2, "ALL", None, "m", at, 1, 1, ok),
            (3, "ALL", None, "m", at + dt.timedelta(hours=1), 1, 1, "not json"), (4, "GB", None, "m", at, 1, 1, ok)]
    latest = insights.latest_insights(insights.parse_replies(spark.createDataFrame(rows, REPLY_COLUMNS)))
    assert {r["scope"]: r["reply_id"] for r in latest.collect()} == {"ALL": 2, "GB": 4}


def test_stand_in_client_answers_every_scope_prompt(spark, small_dir):
    prompts = jobs.insight_prompt(spark, small_dir)
    replies = insights.generate_replies(prompts, EchoClient, execution_date="2026-07-01")
    parsed = insights.parse_replies(replies.withColumn("reply_id", replies["completion_tokens"].cast("bigint")))
    rows = parsed.collect()
    assert len(rows) == prompts.count() and {r["parse_status"] for r in rows} == {"ok"}
    all_scope = [r for r in rows if r["scope"] == "ALL"][0]
    assert all_scope["anomaly_summary"] == "10 customers" and all_scope["operational_insight"] == "t=0.3 max=600"
    assert all_scope["model"] == "echo-1" and all_scope["execution_date"] == "2026-07-01"


def test_fallbacks_without_a_model(spark, small_dir):
    prompts = jobs.insight_prompt(spark, small_dir)
    mock = insights.parse_replies(insights.generate_replies(prompts).withColumn("reply_id", prompts["scope"]))
    assert {r["model"] for r in mock.collect()} == {"mock"}
    err = insights.generate_replies(prompts, client_available=False)
    assert {r["model"] for r in err.collect()} == {"error"}


def test_readiness_refuses_only_when_both_marts_are_empty(spark):
    empty = spark.createDataFrame([], "user_id string")
    one = spark.createDataFrame([("U1",)], "user_id string")
    assert insights.readiness(spark, None, None).first()["status"] == "refused"
    assert insights.readiness(spark, empty, empty).first()["status"] == "refused"
    r = insights.readiness(spark, one, None).first()
    assert (r["customer_rows"], r["risk_rows"], r["status"]) == (1, 0, "ready")


def test_context_lists_are_bounded_per_scope(spark, odd_dir):
    ctx = jobs._context(spark, odd_dir)
    sizes = [(len(r["top_customers"]), len(r["risk_ranking"]), len(r["top_instruments"])) for r in ctx.collect()]
    assert all(c <= 10 and k <= 20 and i <= 5 for c, k, i in sizes)
    assert "ALL" in {r["scope"] for r in ctx.collect()}


def test_prompts_send_every_risk_row_once_per_scope(spark, small_dir):
    risk = jobs.mart_risk_signals(spark, small_dir)
    prompts = jobs.insight_prompt(spark, small_dir).where("scope = 'ALL'").orderBy("part").collect()
    data = [json.loads(row["context_json"]) for row in prompts]
    sent = [row for one in data for row in one["risk_ranking"]]
    assert len(prompts) > 1 and [one["part"] for one in data] == list(range(1, data[0]["parts"] + 1))
    assert [row["rank"] for row in sent] == list(range(1, risk.count() + 1))
    assert sorted(row["user_id"] for row in sent) == sorted(row["user_id"] for row in risk.collect())
    scores = [float(row["risk_score"]) for row in sent]
    assert scores == sorted(scores, reverse=True)


def test_latest_gives_each_part_of_the_newest_run(spark):
    ok = '{"anomaly_summary": "a", "risk_explanation": "r", "operational_insight": "o"}'
    rows = [(i, "ALL", part, parts, None, "m", dt.datetime(2026, 1, day), 1, 1, ok)
            for i, (day, part, parts) in enumerate([(1, 1, 3), (1, 2, 3), (1, 3, 3), (2, 1, 2), (2, 2, 2)])]
    replies = spark.createDataFrame(rows, REPLY_COLUMNS.replace("scope string", "scope string, part int, parts int"))
    latest = insights.latest_insights(insights.parse_replies(replies))
    assert {row["part"]: row["reply_id"] for row in latest.collect()} == {1: 3, 2: 4}


def test_prompt_keeps_null_fields_and_sends_decimals_as_text(spark, odd_dir):
    prompts = jobs.insight_prompt(spark, odd_dir).where("scope = 'ALL'").first()
    data = json.loads(prompts["context_json"])
    assert prompts["prompt"].endswith(prompts["context_json"])
    first = data["top_customers"][0]
    assert first["rank"] == 1 and isinstance(first["total_notional"], (str, type(None)))
    assert set(first) >= {"user_id", "name", "country", "customer_segment", "trading_days_span"}
    assert all(set(r) == set(data["risk_ranking"][0]) for r in data["risk_ranking"])
    assert [r["rank"] for r in data["top_instruments"]] == list(range(1, len(data["top_instruments"]) + 1))
