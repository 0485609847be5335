"""Schema-checked scans, catalog validation, and a hot key in the copy."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from recondeck.operators import checks, compare
from recondeck.schemas import ACTOR
from recondeck.sources.rules import CatalogInvalid, load_rules
from recondeck.sources.tables import SchemaMismatch, table_scan
from tests.fixtures import PEOPLE, T0, actors


def test_scan_refuses_a_wrong_schema(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    actors(spark).write.parquet(f"{root}/good.parquet")
    actors(spark).withColumn("actor_id", F.col("actor_id").cast("string")).write.parquet(f"{root}/bad.parquet")
    actors(spark).drop("last_update").write.parquet(f"{root}/short.parquet")
    assert sorted(table_scan(spark, ACTOR, path=f"{root}/good.parquet").collect()) == sorted(actors(spark).collect())
    for name in ("bad", "short"):
        with pytest.raises(SchemaMismatch):
            table_scan(spark, ACTOR, path=f"{root}/{name}.parquet")


@pytest.mark.parametrize("rows", [
    [(0, "a", "SELECT 1"), (0, "b", "SELECT 2")],
    [(None, "a", "SELECT 1")],
    [(0, "a", "")],
    [(0, "a", None)],
])
def test_catalog_with_ambiguous_order_or_no_text_is_refused(spark, rows):
    df = spark.createDataFrame(rows, "position BIGINT, rule_id STRING, sql_text STRING")
    with pytest.raises(CatalogInvalid):
        load_rules(df)


def test_catalog_keeps_text_byte_for_byte(spark):
    text = "  /* contrôle */\r\nSELECT 'x' AS failure_message -- 检查\n\t"
    df = spark.createDataFrame([(3, "r", text)], "position BIGINT, rule_id STRING, sql_text STRING")
    assert load_rules(df).first().sql_text == text


def test_a_hot_key_holding_a_third_of_the_copy(spark):
    hot = [(2, "BEN", "MARSH" if i % 2 else "OTHER") for i in range(300)]
    s = actors(spark)
    t = actors(spark, [*PEOPLE[:5], *hot]).repartition(7)
    rows = compare.mismatched_rows(s, t, ["actor_id"], ["first_name", "last_name"])
    assert rows.where(F.col("reason") == "different").count() == 150
    assert rows.where(F.col("reason") == "missing").count() == 1
    n = checks.mismatch_count(s, t, ["actor_id"], ["first_name", "last_name"]).first().n
    assert n == 151


def test_rule_files_are_read_whole_and_ordered_by_name(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {"b-rule.sql": "-- second\r\nSELECT 'b' AS failure_message\n", "a-rule.sql": "/* first */ SELECT 'a'"}
    for name, text in texts.items():
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    from recondeck.sources.rules import read_rule_files
    got = [(r.position, r.rule_id, r.sql_text) for r in read_rule_files(spark, root).orderBy("position").collect()]
    assert got == [(0, "a-rule", texts["a-rule.sql"]), (1, "b-rule", texts["b-rule.sql"])]


def test_cycle_clock_is_fixed_once(spark):
    from recondeck.functions.clock import cycle_clock
    c = cycle_clock(spark, "2024-05-29", "2024-05-29 06:00:00")
    assert (str(c.cycle_date), str(c.previous_date), c.run_ts) == ("2024-05-29", "2024-05-28", "2024-05-29 06:00:00")
    assert cycle_clock(spark).previous_date == cycle_clock(spark).cycle_date - dt.timedelta(days=1)


def test_backfill_mode_must_be_named(spark):
    from recondeck.operators.repair import target_backfill
    with pytest.raises(ValueError):
        target_backfill(actors(spark), actors(spark), "actor_id", "everything")
    assert target_backfill(actors(spark), actors(spark, PEOPLE[:2]), "actor_id", "missing_only").count() == 6


def test_rules_join_stored_tables_without_moving_their_rows(spark):
    from recondeck.operators.checks import run_checks
    from recondeck.sources.tables import bucketed_by_key
    from tests.fixtures import PEOPLE, actors
    source, target = actors(spark, [*PEOPLE, (None, "NO", "KEY")]), actors(spark, [*PEOPLE[:3], PEOPLE[0]])
    sql = ("SELECT 'gap' AS failure_message, CAST(COUNT(*) AS STRING) AS failure_details, :cycle_date AS cycle_date "
           "FROM actor_source s LEFT JOIN actor_target t ON s.actor_id = t.actor_id WHERE t.actor_id IS NULL")
    rules = spark.createDataFrame([(0, "gap", sql)], "position long, rule_id string, sql_text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = []
        for keep in (lambda df, key, name: df, bucketed_by_key):
            tables = {n: keep(df, "actor_id", n) for n, df in (("actor_source", source), ("actor_target", target))}
            found = run_checks(spark, rules, "2024-01-02", tables)
            assert [r.failure_details for r in found.collect()] == ["4"]
            plans.append(found._jdf.queryExecution().executedPlan().toString())
        assert ["hashpartitioning" in p for p in plans] == [True, False]
        assert sorted(tables["actor_target"].collect()) == sorted(target.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rules_read_small_tables_in_few_tasks(spark, monkeypatch):
    """One bucket holds a small table, however many shuffle partitions there are; larger pairs share one number of buckets."""
    from recondeck.plans import jobs
    from recondeck.sources import tables
    from tests.fixtures import PEOPLE, actors
    monkeypatch.setattr(jobs, "_actors", lambda spark, folder: (actors(spark), actors(spark, PEOPLE[:3])))
    assert [len(df.inputFiles()) for df in jobs._rule_tables(spark, "").values()] == [1, 1]
    monkeypatch.setattr(tables, "ROWS_IN_BUCKET", 4)
    stored = jobs._rule_tables(spark, "")
    assert [df.rdd.getNumPartitions() for df in (df.groupBy("actor_id").count() for df in stored.values())] == [2, 2]
    assert [df.count() for df in stored.values()] == [6, 3]
