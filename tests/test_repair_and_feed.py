"""Repairs of the copy and the change feed on hand-made rows."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from recondeck.operators import changefeed, compare, repair
from recondeck.schemas import CHANGES
from tests.fixtures import PEOPLE, T0, actors, actors_ts

KEY, NAMES = ["actor_id"], ["first_name", "last_name"]


def test_backfill_modes(spark):
    s = actors(spark)
    empty = repair.backfill_append_all(s, actors(spark, []), "actor_id")
    assert empty.count() == 6 and compare.mismatched_rows(s, empty, KEY, NAMES).count() == 0
    part = actors(spark, PEOPLE[:4])
    dup = repair.backfill_append_all(s, part, "actor_id")
    assert dup.count() == 10
    assert compare.missing_rows(s, dup, KEY).count() == 0
    assert compare.mismatched_rows(s, dup, KEY, NAMES).count() == 2
    once = repair.backfill_missing_only(s, part, "actor_id")
    assert once.count() == 6 and compare.mismatched_rows(s, once, KEY, NAMES).count() == 0
    assert repair.backfill_missing_only(s, once, "actor_id").count() == 6


def test_contract_breaches(spark):
    t = actors(spark, [*PEOPLE, (1, "ADA", "STONE"), (65536, "BIG", "KEY"), (7, None, "NULL"), (8, "N" * 46, "LONG")])
    got = sorted((r.actor_id, r.reason) for r in repair.target_contract_violations(
        t, "actor_id", NAMES + ["last_update"], {"first_name": 45, "last_name": 45}, (0, 65535)).collect())
    assert got == [(1, "repeated_key"), (1, "repeated_key"), (7, "null_first_name"), (8, "long_first_name"),
                   (65536, "key_out_of_range")]
    assert len("ÉÉ") == 2  # lengths count characters, not bytes


def changes(spark, rows):
    return spark.createDataFrame(rows, CHANGES)


def c(cid, aid, f, l, hour, ingest_hour=None):
    at = T0 + dt.timedelta(hours=hour)
    return (cid, aid, f, l, at, T0 + dt.timedelta(hours=ingest_hour if ingest_hour is not None else hour))


def test_touch_restamps_only_real_changes(spark):
    t = actors(spark, PEOPLE[:3])
    ch = changes(spark, [c(1, 1, "ADA", "STONE", 1), c(2, 2, "BEN", "NEW", 1), c(3, 2, "BEN", "OLD", 0),
                         c(4, 99, "NO", "ONE", 1)])
    run = dt.datetime(2024, 2, 1)
    out = {r.actor_id: (r.last_name, r.last_update) for r in
           repair.touch_on_update(t, ch, "actor_id", NAMES, "last_update", "2024-02-01 00:00:00").collect()}
    assert out == {1: ("STONE", T0), 2: ("NEW", run), 3: ("VALE", T0)}


def test_full_sync_converges(spark):
    s = actors(spark)
    t = actors(spark, [(1, "ADA", "X"), (2, "BEN", "MARSH"), (2, "BEN", "MARSH"), (3, "CORA", "VALE"), (9, "Z", "Z")])
    cols = [*NAMES, "last_update"]
    plan = repair.full_sync_plan(s, t, "actor_id", cols)
    assert {r.actor_id: r.action for r in plan.collect()} == {
        1: "update", 2: "update", 3: "unchanged", 4: "insert", 5: "insert", 6: "insert", 9: "delete"}
    synced = repair.apply_full_sync(s, t, plan, "actor_id")
    assert {r.action for r in repair.full_sync_plan(s, synced, "actor_id", cols).collect()} == {"unchanged"}


def test_feed_dedup_latest_and_history(spark):
    ch = changes(spark, [c(1, 7, "A", "X", 1), c(1, 7, "A", "X", 1, 3), c(2, 7, "B", None, 2),
                         c(3, 7, "C", "Z", 2), c(4, 8, "D", "W", 5, 30), c(5, 8, "E", "V", 4)])
    assert changefeed.change_feed_dedup(ch).count() == 5
    latest = {r.actor_id: (r.first_name, r.change_id) for r in changefeed.change_feed_latest_state(ch).collect()}
    assert latest == {7: ("C", 3), 8: ("D", 4)}
    hist = {r.change_id: r.valid_to for r in changefeed.actor_history_versions(changefeed.change_feed_dedup(ch)).collect()}
    assert hist == {1: T0 + dt.timedelta(hours=2), 2: T0 + dt.timedelta(hours=2), 3: None,
                    5: T0 + dt.timedelta(hours=5), 4: None}
    asof = {r.actor_id: r.first_name for r in changefeed.actor_values_as_of(ch, "2024-01-01 02:30:00").collect()}
    assert asof == {7: "C"}


def test_late_rows_match_a_brute_force_watermark(spark):
    import random
    rnd = random.Random(3)
    rows, t = [], 0
    for i in range(400):
        t += rnd.randint(1, 400)
        event = t - rnd.choice([0, 10, 100, 4000, 20000])
        rows.append((i, i % 9, "F", "L", T0 + dt.timedelta(seconds=event), T0 + dt.timedelta(seconds=t // 7 * 7)))
    ch = changes(spark, rows)
    got = {r.change_id: r.watermark for r in changefeed.change_feed_late_rows(ch).collect()}
    want = {}
    for cid, _, _, _, at, ing in rows:
        prior = [a for _, _, _, _, a, i in rows if i < ing]
        if prior and at < max(prior) - dt.timedelta(hours=1):
            want[cid] = max(prior) - dt.timedelta(hours=1)
    assert got == want


def test_history_is_the_same_when_one_actor_spans_many_partitions(spark):
    rows = [c(i, 7 if i % 3 else 8, f"N{i}", "L", i // 2) for i in range(300)]
    ch = changes(spark, rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")  # ranges are much shorter than an actor's history
    try:
        got = sorted(tuple(r) for r in changefeed.actor_history_versions(ch).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    by_actor = {}
    for cid, aid, f, l, at, _ in sorted(rows, key=lambda r: (r[1], r[4], r[0])):
        by_actor.setdefault(aid, []).append((cid, f, l, at))
    want = []
    for aid, vs in by_actor.items():
        for k, (cid, f, l, at) in enumerate(vs):
            want.append((aid, cid, f, l, at, vs[k + 1][3] if k + 1 < len(vs) else None))
    assert got == sorted(want)


def test_dedup_keeps_the_latest_row_per_key(spark):
    later = T0 + dt.timedelta(days=1)
    t = actors_ts(spark, [(1, "A", "OLD", T0), (1, "A", "NEW", later), (2, "B", "ONLY", T0), (3, None, None, T0)])
    got = {r.actor_id: (r.last_name, r.last_update) for r in repair.target_dedup_keys(t, "actor_id", "last_update").collect()}
    assert got == {1: ("NEW", later), 2: ("ONLY", T0), 3: (None, T0)}


def test_incidents_join_through_tickets_transitively(spark):
    from recondeck.operators import history
    from tests.fixtures import ledger
    led = ledger(spark, [
        (1, "a", "1", "2024-01-01", "Unresolved", "T-1"), (2, "a", "2", "2024-01-02", "Unresolved", None),
        (3, "b", "1", "2024-01-05", "Unresolved", "T-1"), (4, "b", "1", "2024-01-09", "Unresolved", "T-2"),
        (5, "c", "1", "2024-01-09", "Unresolved", "T-2"), (6, "d", "1", "2024-01-09", "Unresolved", None),
        (7, "a", "1", "2024-01-04", "Unresolved", None), (8, None, "1", "2024-01-04", "Unresolved", "T-1")])
    got = {r.id: r.incident_id for r in history.incident_grouping(led).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incidents_match_a_union_find(spark, folder):
    import os
    from recondeck.plans import jobs
    from tests.compare_util import duck
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duck(base).sql("SELECT id, failure_message, cycle_date, ticket FROM failure_ledger "
                          "WHERE failure_message IS NOT NULL AND cycle_date IS NOT NULL").fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    by_day, by_ticket = {}, {}
    for i, m, d, t in rows:
        by_day.setdefault((m, d), []).append(i)
        if t is not None:
            by_ticket.setdefault(t, []).append(i)
    for (m, d), ids in by_day.items():
        for other in (d, d + dt.timedelta(days=1)):
            for j in by_day.get((m, other), []):
                union(ids[0], j)
    for ids in by_ticket.values():
        for j in ids[1:]:
            union(ids[0], j)
    roots = {}
    for i in parent:
        roots.setdefault(find(i), []).append(i)
    want = {i: min(g) for g in roots.values() for i in g}
    got = {r.id: r.incident_id for r in jobs.incident_grouping(spark, base).collect()}
    assert got == want
