"""Rule costs and the reverse key check on hand-made rows."""

import datetime as dt

from recondeck.operators import checks, runtimes
from tests.fixtures import PEOPLE, T0, actors

RUNS = ("run_id long, rule_id string, cycle_date date, started_at timestamp, finished_at timestamp, "
        "scans array<struct<table_name: string, row_count: long>>")


def test_rule_runtime_report(spark):
    day, end = dt.date(2024, 1, 1), lambda s: T0 + dt.timedelta(seconds=s)
    rows = [(1, "a", day, T0, end(30), [("s", 5), ("t", None), None]), (1, "a", day, T0, end(30), [("s", 5), ("t", None), None]),
            (2, "a", day, T0, None, None), (3, "b", day, T0, end(10.5), [("s", 7)]), (4, "b", day, end(5), T0, [])]
    got = sorted(tuple(r) for r in runtimes.rule_runtime_report(spark.createDataFrame(rows, RUNS)).collect())
    assert got == [("a", day, 2, 1, 5, 30.0, 30 / 40.5), ("b", day, 2, 0, 7, 10.5, 10.5 / 40.5)]


def test_extra_key_check_and_its_rule(spark):
    source, target = actors(spark, PEOPLE[:3]), actors(spark, [*PEOPLE, PEOPLE[5]])
    got = [tuple(r) for r in checks.extra_key_check(source, target, ["actor_id"], "2024-01-02").collect()]
    assert got == [(checks.EXTRA_MESSAGE, "3 Actor(s) missing in actor table", dt.date(2024, 1, 2))]
    rules = spark.createDataFrame([(0, "extra", checks.EXTRA_KEY_RULE)], "position long, rule_id string, sql_text string")
    tables = {"actor_source": source, "actor_target": target}
    assert [tuple(r)[1:] for r in checks.run_checks(spark, rules, "2024-01-02", tables).collect()] == got
    assert checks.extra_key_check(source, actors(spark, PEOPLE[:4]), ["actor_id"], "2024-01-02").count() == 0
