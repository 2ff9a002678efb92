"""Held-out quality of the learned views and the bounds of the estimates."""

from __future__ import annotations

import bisect
import collections

from ledgerline.functions.sqltext import STAGING_CTES, TRADE_STATE_CTES, with_ctes
from ledgerline.plans import jobs
from tests.compare import duck


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = sorted(s for s, y in pairs if not y)
    total = 0.0
    for s in pos:
        lo, hi = bisect.bisect_left(neg, s), bisect.bisect_right(neg, s)
        total += lo + 0.5 * (hi - lo)
    return total / (len(pos) * len(neg))


def test_high_severity_model_ranks_held_out_users(spark, data_root):
    rows = jobs.high_severity_user_model(spark, f"{data_root}/sf0.01").collect()
    held = [(r["score"], r["label"]) for r in rows if r["in_holdout"]]
    assert all(r["user_id"][-1] in "05" for r in rows if r["in_holdout"])
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert _auc(held) >= 0.65


def test_event_type_classifier_accuracy_on_held_out_rows(spark, odd_dir):
    rows = jobs.event_type_classifier(spark, odd_dir).collect()
    held = [r for r in rows if r["in_holdout"] and r["label"] is not None]
    assert sum(r["predicted_type"] == r["label"] for r in held) / len(held) >= 0.90
    assert len(rows) == jobs.stg_risk_events(spark, odd_dir).where("description is not null").count()


def test_behavior_clusters_cover_every_trading_user(spark, odd_dir):
    rows = jobs.behavior_clusters(spark, odd_dir).collect()
    users = jobs.stg_trades(spark, odd_dir).where("status = 'filled' and user_id is not null") \
        .select("user_id").distinct().count()
    assert len(rows) == users == len({r["user_id"] for r in rows})
    assert len({r["cluster"] for r in rows}) > 1


def test_anomaly_score_flags_a_planted_outlier(spark):
    from ledgerline.operators import learning, staging
    from ledgerline.operators.trade_state import filled_trades
    from tests.rows import instrument, raw, trade
    rows = [trade(f"T{i:03d}", "U1", price=str(100 + i % 7)) for i in range(60)]
    rows.append(trade("T999", "U1", price="100000"))  # planted outlier, 1000 times the usual size
    f = filled_trades(staging.stg_trades(raw(spark, "raw_trades", rows)))
    scores = learning.trade_anomaly_scores(f, staging.stg_instruments(raw(spark, "raw_instruments",
                                                                          [instrument("I00001")])))
    top = scores.orderBy(scores["anomaly_score"].desc()).first()
    assert top["trade_id"] == "T999" and scores.count() == 61


def test_forecast_covers_each_type_for_the_horizon(spark, odd_dir):
    rows = jobs.notional_forecast(spark, odd_dir).collect()
    per_type = collections.Counter(r["instrument_type"] for r in rows)
    assert set(per_type.values()) == {14}
    assert all(r["forecast_notional"] >= 0 for r in rows)


def test_daily_distinct_traders_and_heavy_hitters(spark, odd_dir):
    con = duck(odd_dir)
    exact = dict(con.execute(with_ctes(STAGING_CTES) + """
        SELECT CAST(traded_at AS DATE), count(DISTINCT user_id) FROM stg_trades
        WHERE status = 'filled' AND traded_at IS NOT NULL GROUP BY 1""").fetchall())
    est = {r["trade_date"]: r["traders_estimate"] for r in jobs.approx_distinct_traders_daily(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * max(exact[k], 1) for k in exact)
    counts = dict(con.execute(with_ctes(STAGING_CTES) + """
        SELECT instrument_id, count(*) FROM stg_trades WHERE status = 'filled' AND instrument_id IS NOT NULL
        GROUP BY 1""").fetchall())
    n = sum(counts.values())
    heavy = {r["instrument_id"]: r["approx_trades"] for r in jobs.approx_top_instruments(spark, odd_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.05 * counts[k] for k, v in heavy.items())


def test_quantiles_fall_in_the_rank_band(spark, odd_dir):
    con = duck(odd_dir)
    values = dict(con.execute(with_ctes(STAGING_CTES, TRADE_STATE_CTES) + """
        SELECT instrument_id, list(notional_value ORDER BY notional_value) FROM ft
        WHERE instrument_id IS NOT NULL AND notional_value IS NOT NULL GROUP BY 1 HAVING count(*) >= 100""").fetchall())
    rows = jobs.approx_notional_quantiles(spark, odd_dir).collect()
    assert {r["instrument_id"] for r in rows} == set(values)
    for r in rows:
        v = values[r["instrument_id"]]
        assert r["trades"] == len(v)
        for q, x in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert any(abs(k / len(v) - q) <= 0.01 for k in ranks)


def test_stratified_sample_sizes_and_repeatability(spark, odd_dir):
    first = jobs.stratified_trade_sample(spark, odd_dir).collect()
    again = jobs.stratified_trade_sample(spark, odd_dir).collect()
    assert sorted(first) == sorted(again)
    sizes = collections.Counter(r["instrument_id"] for r in first)
    strata = {r["instrument_id"]: r["n"] for r in jobs._layers(spark, odd_dir).filled_trades()
              .groupBy("instrument_id").count().withColumnRenamed("count", "n").collect()}
    assert all(n // 100 <= sizes.get(k, 0) <= -(-n // 100) for k, n in strata.items())
    assert len({r["trade_id"] for r in first}) == len(first)


def test_linked_clusters_match_union_find(spark, odd_dir):
    users = jobs.stg_users(spark, odd_dir).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for u in users:
        find(u["user_id"])
        keys = []
        if u["email"] is not None:
            keys.append(("e", u["email"]))
        if u["name"] is not None and u["country"] is not None:
            keys.append(("n", u["name"].upper().lower(), u["country"]))
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(u["user_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = u["user_id"]
    comps = collections.defaultdict(set)
    for x in list(parent):
        comps[find(x)].add(x)
    want = {m: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for m in c}
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.linked_account_clusters(spark, odd_dir).collect()}
    assert got == want


def test_long_link_chain_forms_one_cluster(spark):
    from ledgerline.operators import linking, staging
    from tests.rows import raw, user
    # A chain of 40 made-up accounts: neighbours share an email or a name in one country, alternately.
    rows = []
    for i in range(40):
        email = f"chain{i // 2}@example.test" if i % 2 == 0 else f"chain{(i - 1) // 2}@example.test"
        name = f"Link {(i + 1) // 2}"
        rows.append(user(f"U{39 - i:03d}", name=name, email=email, country="NL"))
    rows.append(user("U999", name="Solo", email="solo@example.test", country="NL"))
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"])
           for r in linking.linked_account_clusters(staging.stg_users(raw(spark, "raw_users", rows))).collect()}
    assert got == {f"U{i:03d}": ("U000", 40) for i in range(40)}
