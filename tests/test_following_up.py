"""Rules tried by themselves, copies re-keyed one to one, and closing times kept with a lasting ledger."""

import datetime as dt
import os
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from recondeck.operators import checks, repair, tickets
from recondeck.plans import jobs
from recondeck.session import work_dir
from tests.compare_util import duck
from tests.fixtures import T0, actors, actors_ts

D = "2024-05-29"
FINDING = "SELECT {} AS failure_message, {} AS failure_details, :cycle_date AS cycle_date FROM actor_source HAVING count(*) > {}"
#: Made-up rules, each with the verdict and the number of findings it must get.
CATALOG = [
    (FINDING.format("'Gap one'", "'3 rows'", 1), "ok", 1),
    ("-- the same gap\n" + FINDING.format("'Gap one'", "'3 rows'", 1) + ";\n", "other_rule", 1),
    (FINDING.format("'Gap two'", "'3 rows'", 9999), "no_finding", 0),
    (FINDING.format("'Gap three'", "concat(1 / (count(*) - count(*)))", 1), "fails", None),
    (FINDING.format("'Gap four'", "''", 1), "incomplete", 1),
    (FINDING.format("concat('Gap ', count(*), ' five')", "'x'", 1), "no_rule", 1),
    (FINDING.format("'Gap six'", "no_such_column", 1), "fails", None),
    ("DROP VIEW actor_source", "fails", None),
    ("SELECT 1; SELECT 2", "fails", None),
    ("SELECT 1 AS failure_message) AS a, (SELECT 2", "fails", None),
    ("SELECT 'Gap seven' AS failure_message, 'd' AS failure_details, :cycle_date AS cycle_date, 1 AS extra", "fails", None),
    ("SELECT concat('Gap', ' eight') AS failure_message, raise_error('stop') AS failure_details, :cycle_date AS cycle_date "
     "FROM actor_source", "fails", None),
    ("SELECT * FROM VALUES ('Gap nine', 'a', :cycle_date), ('Gap nine', 'b', :cycle_date) AS t(failure_message, failure_details, cycle_date)",
     "ok", 2),
]


def test_each_rule_gets_its_own_verdict(spark):
    rules = spark.createDataFrame([(i, f"r{i}", text) for i, (text, *_) in enumerate(CATALOG)], "position long, rule_id string, sql_text string")
    found, failed = checks.try_rules(spark, rules, D, {"actor_source": actors(spark), "actor_target": actors(spark)})
    got = tickets.rule_verdicts(rules, reduce(DataFrame.unionByName, found), failed).collect()
    assert {r.position: (r.verdict, r.findings) for r in got} == {i: (v, n) for i, (_, v, n) in enumerate(CATALOG)}
    assert spark.table("actor_source").count() == 6  # no command of a rule has run


def test_a_long_catalog_is_tried_in_several_statements(spark, monkeypatch):
    """No statement holds more rules than Spark parses, and a rule that fails while running costs only itself."""
    run, sizes = checks._one_statement, []
    monkeypatch.setattr(checks, "_one_statement", lambda spark, texts, d: sizes.append(len(texts)) or run(spark, texts, d))
    texts = [FINDING.format(f"'Gap {i}'", "raise_error('stop')" if i == 33 else "'x'", 1) for i in range(50)]
    rules = spark.createDataFrame([(i, f"r{i}", text) for i, text in enumerate(texts)], "position long, rule_id string, sql_text string")
    found, failed = checks.try_rules(spark, rules, D, {"actor_source": actors(spark), "actor_target": actors(spark)})
    got = [r.position for r in reduce(DataFrame.unionByName, found).collect()]
    assert failed == {33} and sorted(got) == [i for i in range(50) if i != 33]
    assert max(sizes) <= checks.RULES_AT_ONCE


def test_findings_of_a_long_catalog_are_one_table(spark):
    text = "SELECT NULL AS failure_message, 7 AS failure_details, :cycle_date AS cycle_date"
    rules = spark.createDataFrame([(i, str(i), text) for i in range(3 * checks.RULES_AT_ONCE)], "position long, rule_id string, sql_text string")
    found, failed = checks.try_rules(spark, rules, D, {"actor_source": actors(spark), "actor_target": actors(spark)})
    assert len(found) == 1 and not failed
    want = [(i, None, "7", checks.as_date(D)) for i in range(3 * checks.RULES_AT_ONCE)]
    assert sorted(map(tuple, found[0].collect())) == want
    assert sorted(map(tuple, checks.run_checks(spark, rules, D).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_stored_catalog(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rules = duck(folder).sql("SELECT position, sql_text FROM check_rules ORDER BY position").fetchall()
    want = {}
    for p, text in rules:
        found = duck(folder).sql(text.replace(":cycle_date", f"DATE '{D}'")).fetchall()
        owners = [next((q for q, other in rules if m in other), None) for m, d, _ in found if m and d]
        want[p] = len(found), ("no_finding" if not found else "incomplete" if len(owners) < len(found) else "no_rule" if None in owners
                               else "other_rule" if set(owners) != {p} else "ok")
    assert {r.position: (r.findings, r.verdict) for r in jobs.rule_catalog_dry_run(spark, folder).collect()} == want


def greedy(pairs):
    used_s, used_t, out = set(), set(), set()
    for d, s, t in sorted(pairs):
        if s not in used_s and t not in used_t:
            used_s.add(s), used_t.add(t), out.add((s, t))
    return out


def test_matching_equals_a_walk_over_all_pairs(spark):
    rng = random.Random(1)
    pairs = {(rng.randint(0, 2), rng.randint(1, 60), rng.randint(1, 60)) for _ in range(400)} | {(1, i, i + j) for i in range(70, 90) for j in (0, 1)}
    table = spark.createDataFrame(sorted(pairs), "distance int, s long, t long")
    assert {(r.s, r.t) for r in repair.one_to_one(table, "s", "t").collect()} == greedy(pairs)
    assert repair.one_to_one(table.where("false"), "s", "t").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rekeyed_copy(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pairs = [(r.distance, r.source_actor_id, r.target_actor_id) for r in jobs.fuzzy_rekey_match(spark, folder).collect()]
    new = {t: s for s, t in greedy(pairs)}
    want = sorted(((new.get(r[0], r[0]), *r[1:3], r[0]) for r in duck(folder).sql("SELECT * FROM actor_target").fetchall()), key=str)
    got = sorted(((r.actor_id, r.first_name, r.last_name, r.old_actor_id) for r in jobs.rekey_repair_run(spark, folder).collect()), key=str)
    assert got == want and (new or not pairs)


def test_closing_times_follow_the_tracker(spark):
    """A ticket closed twice keeps the first time; reopened, it loses it; a second run changes nothing."""
    hour = lambda n: T0 + dt.timedelta(hours=n)
    rows = [(1, "A", "To Do", 0), (2, "A", "Done", 1), (3, "A", "Done", 2), (3, "A", "Done", 2), (4, "B", "Done", 1), (5, "B", "To Do", 1),
            (6, "C", "Done", 1), (7, "C", None, 2), (8, "C", "Done", 3), (9, "D", "done", 1), (10, "E", "Done", 5), (11, "E", "To Do", 4)]
    changes = spark.createDataFrame([(i, t, s, hour(h)) for i, t, s, h in rows], "history_id long, ticket string, to_status string, changed_at timestamp")
    closed = {r.ticket: r.ticket_closed_at for r in tickets.ticket_closures(changes).collect()}
    assert closed == {"A": hour(1), "C": hour(3), "E": hour(5)}
    folder, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), work_dir(spark, "closures")
    jobs.reconciliation_cycle(spark, folder, D, ledger_dir=root)
    runs = [sorted(map(str, jobs.ticket_closure_writeback(spark, folder, ledger_dir=root).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) > 0


def test_losses_of_an_actor_with_most_changes(spark):
    """Made-up feed: one verdict of each kind, with a hot actor among them."""
    from recondeck.operators.changefeed import mismatch_loss_trace
    from recondeck.schemas import CHANGES
    source = actors(spark, [(1, "A", "A"), (2, "B", None), (3, "C", "C"), (4, "D", "D"), (5, "E", "E")])
    target = actors_ts(spark, [(1, "X", "A", T0), (1, "X", "A", T0), (5, "E", None, T0)])
    at = lambda n: T0 + dt.timedelta(minutes=n)
    rows = [(i, 1, "A" if i == 500 else "X", "A", at(i), at(i)) for i in range(1000)]
    rows += [(2000, 2, "B", None, at(1), at(1)), (2001, 2, "B", None, at(1), at(1)), (3000, 3, "c", "C", at(1), at(1))]
    got = {r.actor_id: (r.reason, r.loss, r.change_id) for r in mismatch_loss_trace(source, target, spark.createDataFrame(rows, CHANGES)).collect()}
    assert got == {1: ("different", "overwritten", 500), 2: ("missing", "not_applied", 2001), 3: ("missing", "not_delivered", None),
                   4: ("missing", "not_in_feed", None)}
