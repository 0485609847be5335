"""Ledger cycles over a week, reruns, and publication that survives a stop."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

MSG = "Gap - rows absent"


def findings(spark, day, bad):
    rows = [(0, MSG, f"{bad} row(s) missing", dt.date.fromisoformat(day))] if bad >= 2 else []
    return spark.createDataFrame(rows, "position BIGINT, failure_message STRING, failure_details STRING, cycle_date DATE")


WEEK = [("2024-01-01", 3), ("2024-01-02", 3), ("2024-01-03", 2), ("2024-01-04", 1), ("2024-01-05", 4),
        ("2024-01-07", 0)]


def test_ids_are_consecutive_whatever_the_split(spark):
    from recondeck.operators.ledger import assign_ids
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("position")).repartition(13)
    out = assign_ids(df, ["position"], 100, num_partitions=5).collect()
    assert sorted((r.position, r.id) for r in out) == [(p, 101 + p) for p in range(1000)]


def test_every_rule_gives_its_findings(spark):
    from recondeck.operators import checks
    rules = spark.createDataFrame(
        [(p, f"r{p}", f"SELECT 'm{p}' AS failure_message, 'd' AS failure_details, CAST(:cycle_date AS DATE) AS cycle_date")
         for p in range(5)], "position BIGINT, rule_id STRING, sql_text STRING")
    got = sorted((r.position, r.failure_message, str(r.cycle_date)) for r in checks.run_checks(spark, rules, "2024-01-02").collect())
    assert got == [(p, f"m{p}", "2024-01-02") for p in range(5)]


def many_rules(spark, n, broken=None):
    """Rules that each give one finding, made up for the tests; one may name a table that isn't there."""
    text = "SELECT 'm{0}' AS failure_message, 'd' AS failure_details, CAST(:cycle_date AS DATE) AS cycle_date FROM {1} HAVING COUNT(*) > 0"
    return spark.createDataFrame([(p, f"r{p}", text.format(p, "no_such_table" if p == broken else "range(3)")) for p in range(n)],
                                 "position BIGINT, rule_id STRING, sql_text STRING")


def test_a_catalog_too_long_for_one_statement_runs_whole(spark):
    from recondeck.operators import checks
    found = checks.run_checks(spark, many_rules(spark, 900), "2024-01-02").collect()
    assert sorted((r.position, r.failure_message, str(r.cycle_date)) for r in found) == [(p, f"m{p}", "2024-01-02") for p in range(900)]


def test_a_broken_rule_fails_a_long_catalog_and_is_named(spark):
    from recondeck.operators import checks
    with pytest.raises(checks.RuleFailed, match="rule r70 at position 70"):
        checks.run_checks(spark, many_rules(spark, 90, broken=70), "2024-01-02")
