"""Jobs driven by the rule catalog, checked by running each rule in DuckDB."""

import datetime as dt
import os

import pytest

from recondeck.plans import jobs
from recondeck.session import work_dir
from tests.compare_util import duck, norm, key

D = "2024-05-29"


def duck_findings(con):
    """Each rule run in DuckDB with the cycle day written in as a literal."""
    out = []
    for pos, _, text in con.sql("SELECT position, rule_id, sql_text FROM check_rules ORDER BY position").fetchall():
        sql = text.replace(":cycle_date", f"DATE '{D}'")
        for msg, det, day in con.sql(sql).fetchall():
            out.append((pos, msg, det, day))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_run_catalog_checks(spark, folder):
    con = duck(folder)
    got = sorted(tuple(norm(v) for v in r) for r in jobs.run_catalog_checks(spark, folder).collect())
    assert got == sorted(tuple(norm(v) for v in r) for r in duck_findings(con))


def expected_cycle(con):
    found = duck_findings(con)
    start = con.sql("SELECT max(id) FROM failure_ledger").fetchall()[0][0]
    run_ts = dt.datetime(2024, 5, 29, 6)
    day = dt.date.fromisoformat(D)
    new = [(start + k, m, d, day, "Unresolved", run_ts, None) for k, (_, m, d, _) in enumerate(found, 1)]
    today = {(m, d) for _, m, d, *_ in new}
    out = []
    for r in con.sql("SELECT * FROM failure_ledger").fetchall():
        i, m, d, cd, st, ca, tk = r
        if cd == day:
            continue
        if cd == day - dt.timedelta(days=1) and (m is None or d is None or (m, d) not in today):
            st = "Resolved"
        out.append((i, m, d, cd, st, ca, tk))
    return out + new


def test_catalog_check_cycle(spark, folder):
    con = duck(folder)
    got = sorted((tuple(norm(v) for v in r) for r in jobs.catalog_check_cycle(spark, folder).collect()), key=key)
    want = sorted((tuple(norm(v) for v in r) for r in expected_cycle(con)), key=key)
    assert got == want


def test_rerun_equals_one_run_but_for_new_ids(spark, folder):
    con = duck(folder)

    def strip(rows):
        return sorted((tuple(norm(v) for v in (r[1:] if str(r[3]) == D else r)) for r in rows), key=key)
    got = strip([tuple(r) for r in jobs.cycle_rerun_restart(spark, folder).collect()])
    assert got == strip(expected_cycle(con))


def test_daily_run_routes_the_new_rows(spark, folder):
    from recondeck.operators import tickets
    from recondeck.sources.tracker import ticket_snapshot
    con = duck(folder)
    rows = [r for r in expected_cycle(con) if str(r[3]) == D and r[4] == "Unresolved"]
    failures = spark.createDataFrame([(r[0], r[1], r[2], r[3]) for r in rows],
                                     "id BIGINT, failure_message STRING, failure_details STRING, cycle_date DATE")
    routes = tickets.route_tickets(failures, jobs.rule_catalog_load(spark, folder),
                                   ticket_snapshot(jobs._t(spark, folder, "ticket_pages")), D)
    want = sorted((tuple(norm(v) for v in r) for r in routes.select(
        "failure_message", "failure_details", "cycle_date", "summary", "action", "ticket_key").collect()), key=key)
    got = sorted((tuple(norm(v) for v in r) for r in jobs.daily_reconciliation_run(spark, folder).collect()), key=key)
    assert got == want and len(got) == len(rows)


def test_range_backfill_over_ten_days(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duck(folder)
    found = [(m, d) for _, m, d, _ in duck_findings(con)]
    first, last = dt.date(2024, 5, 20), dt.date(2024, 5, 29)
    today = set(found)
    want = []
    for i, m, d, cd, st, ca, tk in con.sql("SELECT * FROM failure_ledger").fetchall():
        if cd is not None and first <= cd <= last:
            continue
        if cd == first - dt.timedelta(days=1) and (m is None or d is None or (m, d) not in today):
            st = "Resolved"
        want.append((m, d, cd, st, ca, tk))
    day = first
    while day <= last:
        for m, d in found:
            st = "Unresolved" if day == last or (m is not None and d is not None) else "Resolved"
            want.append((m, d, day, st, dt.datetime(day.year, day.month, day.day, 6), None))
        day += dt.timedelta(days=1)
    rows = jobs.cycle_range_backfill(spark, folder).collect()
    assert len({r.id for r in rows}) == len(rows)
    got = sorted((tuple(norm(v) for v in tuple(r)[1:]) for r in rows), key=key)
    assert got == sorted((tuple(norm(v) for v in r) for r in want), key=key)


def test_two_daily_runs_around_a_repair(spark, folder):
    """The second day's findings come from the repaired copy, and only what recurs stays open."""
    con = duck(folder)
    first, second = dt.date.fromisoformat(D), dt.date(2024, 5, 30)
    links = {(r.failure_message, r.failure_details): r.ticket_key
             for r in jobs.daily_reconciliation_run(spark, folder, first).collect() if r.action == "link"}
    before = duck_findings(con)
    stored = [r for r in con.sql("SELECT * FROM failure_ledger").fetchall() if r[3] != first]
    con.execute("CREATE TABLE repaired AS SELECT * FROM actor_target UNION ALL SELECT * FROM actor_source s "
                "WHERE NOT EXISTS (FROM actor_target t WHERE t.actor_id = s.actor_id)")
    con.execute("CREATE OR REPLACE VIEW actor_target AS FROM repaired")
    after = duck_findings(con)
    today, tomorrow = ({(m, d) for _, m, d, _ in found} for found in (before, after))
    gone = lambda m, d, found: m is None or d is None or (m, d) not in found
    want = [(m, d, day, "Resolved" if day == first - dt.timedelta(days=1) and gone(m, d, today) else st, at, t)
            for _, m, d, day, st, at, t in stored]
    want += [(m, d, first, "Resolved" if gone(m, d, tomorrow) else "Unresolved", dt.datetime(2024, 5, 29, 6), links.get((m, d)))
             for _, m, d, _ in before]
    want += [(m, d, second, "Unresolved", dt.datetime(2024, 5, 30, 6), None) for _, m, d, _ in after]
    root = work_dir(spark, "two-days")
    rows = jobs.repair_recheck_run(spark, folder, folder=root).collect()
    assert len({r.id for r in rows}) == len(rows)
    got = [tuple(r)[1:] for r in rows]
    same = lambda rs: sorted((tuple(norm(v) for v in r) for r in rs), key=key)
    assert same(r for r in got if r[2] != second) == same(r for r in want if r[2] != second)
    assert same((*r[:5], None) for r in got if r[2] == second) == same(r for r in want if r[2] == second)
    ids = [r.id for r in sorted(rows, key=lambda r: r.id) if r.cycle_date in (first, second)]
    assert min(ids) > max(r[0] for r in stored)
    days = {str(r.cycle_date) for r in spark.read.json(f"{root}/outbox").select("cycle_date").distinct().collect()}
    assert days <= {D, "2024-05-30"} and D in days
