"""Estimates against exact answers, and the resolution model on held-out days."""

import os

from pyspark.sql import functions as F

from recondeck.operators import compare, sketches
from recondeck.operators.likelihood import clear_probability, fit, labelled
from recondeck.plans import jobs


def test_missing_key_count_is_exact(spark, data_dir):
    s, t = jobs._actors(spark, data_dir)
    r = sketches.missing_key_count(s, t, "actor_id").first()
    assert r.missing_estimate == compare.missing_rows(s.select("actor_id").distinct(), t, ["actor_id"]).count()
    assert r.source_keys_estimate == s.select("actor_id").distinct().count()


def test_distinct_per_day_within_two_percent(spark, data_dir):
    ch = jobs._t(spark, data_dir, "actor_changes")
    est = {r.day: r.actors_estimate for r in sketches.approx_distinct_per_day(ch, "changed_at", "actor_id").collect()}
    exact = {r.day: r.n for r in ch.groupBy(F.to_date("changed_at").alias("day"))
             .agg(F.count_distinct("actor_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_lag_quantiles_within_rank_tolerance(spark, data_dir):
    s, t = jobs._actors(spark, data_dir)
    pairs = compare.pairs(s.select("actor_id", "last_update"), t, ["actor_id"], ["last_update"])
    lags = sorted((r.t - r.s) for r in pairs.select(
        (F.unix_micros("target_last_update") / 1e6).alias("t"), (F.unix_micros("last_update") / 1e6).alias("s")).collect())
    n = len(lags)
    for r in sketches.lag_quantiles(s, t, "actor_id", "last_update").collect():
        lo, hi = lags[max(0, int((r.quantile - 0.001) * n) - 1)], lags[min(n - 1, int((r.quantile + 0.001) * n))]
        assert lo <= r.lag_seconds <= hi


def test_heavy_hitters_cover_the_hot_actor(spark, data_dir):
    ch = jobs._t(spark, data_dir, "actor_changes")
    n = ch.select("change_id").distinct().count()
    exact = {r.actor_id: r.c for r in ch.select("change_id", "actor_id").distinct().groupBy("actor_id")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.actor_id: r.changes_estimate for r in sketches.heavy_hitters(ch, "actor_id", "change_id").collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.005 * n and abs(got[a] - exact[a]) <= 0.001 * n for a in got)


def test_sampled_rate_close_to_exact(spark, data_dir):
    s, t = jobs._actors(spark, data_dir)
    n = s.count()
    bad = compare.mismatched_rows(s.select("actor_id", "first_name", "last_name"), t, ["actor_id"],
                                  ["first_name", "last_name"]).select("actor_id").distinct().count()
    r = sketches.sampled_mismatch_rate(s, t, "actor_id", ["first_name", "last_name"], sample_size=n // 2).first()
    assert abs(r.rate_estimate - bad / n) <= 0.02 and 0 < r.sampled < n


def test_model_beats_the_base_rate_on_later_days(spark, data_dir):
    led = jobs._t(spark, data_dir, "failure_ledger")
    rows = labelled(led, "2024-05-29")
    train, test = rows.where(F.col("cycle_date") < "2024-05-01"), rows.where(F.col("cycle_date") >= "2024-05-01")
    scored = clear_probability(fit(train), test).select("label", "clear_probability").collect()
    pos = [r.clear_probability for r in scored if r.label == 1.0]
    neg = [r.clear_probability for r in scored if r.label == 0.0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    # Held-out AUC; a constant base-rate predictor scores 0.5.
    assert wins / (len(pos) * len(neg)) > 0.52


def test_open_failures_are_ranked_once_each(spark, data_dir):
    out = jobs.resolution_likelihood_model(spark, data_dir).collect()
    opened = jobs.open_failures(spark, data_dir).count()
    assert len(out) == opened
    assert sorted(r.attention_rank for r in out) == list(range(1, opened + 1))
    assert all(0.0 <= r.clear_probability <= 1.0 for r in out)
    ranked = sorted(out, key=lambda r: r.attention_rank)
    assert all(a.clear_probability <= b.clear_probability for a, b in zip(ranked, ranked[1:]))


def test_open_failures_without_a_message_are_ranked(spark):
    from recondeck.operators.likelihood import rank_open_failures
    from tests.fixtures import ledger
    rows = [(i, f"m{i % 3}", f"{i % 2} rows", f"2024-01-{1 + i // 3:02d}", "Resolved", None) for i in range(27)]
    rows += [(90, None, None, "2024-01-10", "Unresolved", None), (91, "m1", "1 rows", "2024-01-10", "Unresolved", None)]
    got = rank_open_failures(ledger(spark, rows), "2024-01-10").collect()
    assert sorted(r.id for r in got) == [90, 91] and sorted(r.attention_rank for r in got) == [1, 2]


def test_incident_of_a_long_chain_is_one_group(spark):
    from recondeck.operators.history import incident_grouping
    from tests.fixtures import ledger
    rows = [(2 * i + k, f"m{i}", "d", "2024-01-02", "Unresolved", f"T-{i + k}") for i in range(130) for k in (0, 1)]
    assert {r.incident_id for r in incident_grouping(ledger(spark, rows)).collect()} == {0}
