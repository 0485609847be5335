"""Source-versus-copy comparisons on hand-made actors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recondeck.operators import checks, compare
from tests.fixtures import PEOPLE, T0, actors, actors_ts

KEY, NAMES = ["actor_id"], ["first_name", "last_name"]


def counts(spark, target_rows, source_rows=None, **kw):
    s = actors(spark, source_rows)
    t = actors(spark, target_rows)
    j1 = compare.missing_rows(s, t, KEY).count()
    j2 = compare.mismatched_rows(s, t, KEY, NAMES, **kw).count()
    found = [r.failure_message for r in checks.shipped_checks(s, t, KEY, NAMES, "2024-01-02").collect()]
    return j1, j2, found


A2, A3 = checks.MISSING_MESSAGE, checks.MISMATCH_MESSAGE


@pytest.mark.parametrize("target,expected", [
    (PEOPLE, (0, 0, [])),
    (PEOPLE[:5], (1, 1, [])),                        # one bad row is never reported
    (PEOPLE[:4], (2, 2, [A2, A3])),
    ([PEOPLE[0], (2, "BEN", "OTHER"), *PEOPLE[2:5]], (1, 2, [A3])),
    ([PEOPLE[0], (2, "BO", "MOOR"), *PEOPLE[2:]], (0, 1, [])),   # rows, not columns, are counted
    ([*PEOPLE, (7, "GUS", "HILL"), (8, "HAL", "WOOD")], (0, 0, [])),
    ([], (6, 6, [A2, A3])),
])
def test_comparison_cases(spark, target, expected):
    assert counts(spark, target) == expected


def test_null_names_differ_only_when_null_safe(spark):
    target = [(1, None, "STONE"), (2, None, "MARSH"), *PEOPLE[2:]]
    assert counts(spark, target)[:2] == (0, 0)
    assert counts(spark, target, null_safe=True)[:2] == (0, 2)


def test_case_and_accents(spark):
    target = [(1, "ada", "stone"), (2, "Bén", "Marsh"), (3, "CORA ", "VALE"), *PEOPLE[3:]]
    assert counts(spark, target)[1] == 3
    s, t = actors(spark), actors(spark, target)
    folded = compare.mismatched_rows(s, t, KEY, NAMES, ignore_case_accents=True)
    assert [r.actor_id for r in folded.collect()] == [3]  # a trailing space still counts
    cosmetic = compare.cosmetic_mismatches(s, t, "actor_id", NAMES)
    assert sorted(r.actor_id for r in cosmetic.collect()) == [1, 2, 3]


def test_empty_source_and_last_update_ignored(spark):
    assert counts(spark, PEOPLE, source_rows=[])[:2] == (0, 0)
    s = actors(spark)
    t = actors_ts(spark, [(a, f, l, T0 + dt.timedelta(days=1)) for a, f, l in PEOPLE])
    assert compare.mismatched_rows(s, t, KEY, NAMES).count() == 0
    assert compare.stale_target_rows(t, s, "actor_id", "last_update").count() == 6


def test_repeated_target_keys_give_one_row_per_pair(spark):
    s = actors(spark)
    t = actors(spark, [*PEOPLE, (2, "BEN", "X"), (2, "BEN", "X")])
    rows = compare.mismatched_rows(s, t, KEY, NAMES).collect()
    assert [(r.actor_id, r.reason) for r in rows] == [(2, "different"), (2, "different")]


def test_self_reconcile_has_no_findings_and_missing_is_subset(spark):
    s = actors(spark)
    assert checks.shipped_checks(s, s, KEY, NAMES, "2024-01-02").count() == 0
    t = actors(spark, [(1, "ADA", "X"), (3, "CORA", "VALE")])
    j1 = {r.actor_id for r in compare.missing_rows(s, t, KEY).collect()}
    j2 = {r.actor_id for r in compare.mismatched_rows(s, t, KEY, NAMES).collect()}
    assert j1 <= j2 and j2 - j1 == {1}


def test_results_do_not_depend_on_partitioning(spark):
    s = actors(spark)
    t = actors(spark, [(1, "ADA", "X"), *PEOPLE[2:]])
    a = sorted(compare.mismatched_rows(s, t, KEY, NAMES).collect())
    b = sorted(compare.mismatched_rows(s.repartition(5), t.repartition(3), KEY, NAMES).collect())
    assert a == b


def test_fuzzy_rekey_matches_brute_force(spark):
    s = actors(spark, [(1, "ADA", "STONE"), (2, "BEN", "MARSH"), (3, "CORA", "VALE"), (4, "ÉMI", "LUND")])
    t = actors(spark, [(11, "ADA", "STONES"), (12, "BEN", "MARSHALL"), (13, "cora", "vail"),
                       (13, "cora", "vail"), (14, "EMI", "LUND")])
    got = {(r.source_actor_id, r.target_actor_id, r.distance)
           for r in compare.fuzzy_rekey_match(s, t, "actor_id", "first_name", "last_name").collect()}

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]
    names_s = {r.actor_id: f"{r.first_name} {r.last_name}".lower() for r in s.collect()}
    names_t = {r.actor_id: f"{r.first_name} {r.last_name}".lower() for r in t.collect()}
    want = {(a, b, lev(x, y)) for a, x in names_s.items() for b, y in names_t.items() if lev(x, y) <= 2}
    assert got == want


def test_bucket_checksums_see_repeats_and_nulls(spark):
    s = actors(spark)
    same = compare.bucket_checksum_compare(s, actors(spark), "actor_id", ["actor_id", *NAMES, "last_update"])
    assert [r.same for r in same.collect()] == [True]
    t = actors(spark, [(1, None, "STONE"), *PEOPLE[1:]])
    diff = compare.bucket_checksum_compare(s, t, "actor_id", ["actor_id", *NAMES, "last_update"])
    assert [r.same for r in diff.collect()] == [False]


def test_row_diff_report_verdicts(spark):
    s = actors(spark, PEOPLE[:4])
    t = actors(spark, [(1, "ADA", "STONE"), (2, "BEN", "X"), (3, "CORA", "VALE"), (3, "CORA", "VALE"), (9, "Z", "Z")])
    got = {r.actor_id: (r.verdict, r.differing_columns)
           for r in compare.row_diff_report(s, t, "actor_id", [*NAMES, "last_update"]).collect()}
    assert got == {1: ("same", []), 2: ("different", ["last_name"]), 3: ("repeated", []),
                   4: ("missing", []), 9: ("extra", [])}


def test_missing_rows_plan_is_an_anti_join(spark):
    s, t = actors(spark), actors(spark)
    plan = compare.missing_rows(s, t, KEY)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
    plain = compare.mismatched_rows(s, t, KEY, NAMES)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plain and "ArrowEvalPython" not in plain


def test_collation_comparison(spark):
    s = actors(spark)
    t = actors(spark, [(1, "ada", "stone"), (2, "Bén", "Marsh"), *PEOPLE[2:]])
    lcase = compare.mismatched_rows(s, t, KEY, NAMES, collation="UTF8_LCASE").collect()
    assert [r.actor_id for r in lcase] == [2]  # case is ignored, the accent still counts
    ci_ai = compare.mismatched_rows(s, t, KEY, NAMES, collation="UNICODE_CI_AI").count()
    assert ci_ai == 0
