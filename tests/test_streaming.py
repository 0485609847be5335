"""Streaming jobs stopped and restarted part-way give the batch result."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from recondeck.schemas import CHANGES
from recondeck.streaming import feed
from recondeck.operators import changefeed, repair
from tests.fixtures import PEOPLE, T0, actors


def feed_rows():
    rows = []
    for i in range(60):
        at = T0 + dt.timedelta(minutes=37 * i)
        rows.append((i, 1 + i % 4, f"N{i}", "L" if i % 5 else None, at, at + dt.timedelta(minutes=1)))
    rows.append((5, 2, "N5", "L", rows[5][4], rows[5][5] + dt.timedelta(hours=2)))  # redelivered
    rows.append((60, 3, "LATE", "L", T0, T0 + dt.timedelta(days=2)))                 # arrives late
    return rows


def write_parts(spark, rows, schema, order_col, parts, root):
    df = spark.createDataFrame(rows, schema).orderBy(order_col)
    chunks = [rows[i::parts] for i in range(parts)]
    paths = []
    for k in range(parts):
        p = f"{root}/part-{k}"
        spark.createDataFrame(sorted(rows, key=lambda r: r[schema.fieldNames().index(order_col)])
                              [k * len(rows) // parts:(k + 1) * len(rows) // parts], schema) \
            .coalesce(1).write.parquet(p)
        paths.append(p)
    return paths, df


def test_hourly_counts_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = feed_rows()
    paths, df = write_parts(spark, rows, CHANGES, "ingested_at", 3, f"{root}/parts")
    src = f"{root}/src"
    spark.read.parquet(paths[0]).write.parquet(f"{src}/a")
    feed.hourly_counts_stream(spark, f"{src}/*", f"{root}/sink", f"{root}/ck", max_files=1)
    for k, p in enumerate(paths[1:]):
        spark.read.parquet(p).write.parquet(f"{src}/{'bc'[k]}")
    feed.hourly_counts_stream(spark, f"{src}/*", f"{root}/sink", f"{root}/ck", max_files=1)
    got = sorted(feed.hourly_counts(spark, f"{root}/sink").collect())
    want = sorted(df.groupBy(F.date_trunc("hour", "changed_at").alias("window_start"))
                  .agg(F.count_distinct("change_id").alias("changes"), F.count_distinct("actor_id").alias("actors")).collect())
    assert got == want


def test_upsert_keeps_the_first_delivery_of_a_change(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = feed.TargetStore(spark, f"{root}/store", buckets=2).create(actors(spark, PEOPLE[:2]))
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    store.upsert(spark.createDataFrame([(1, 1, "Z", "LATER", at(0), at(9)), (1, 1, "A", None, at(0), at(1))], CHANGES), 0)
    store.upsert(spark.createDataFrame([(1, 1, "Y", "AGAIN", at(0), at(20))], CHANGES), 1)
    assert [tuple(r)[:3] for r in store.read().where("actor_id = 1").collect()] == [(1, "A", None)]


def test_upsert_stream_matches_batch_merge(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = feed_rows()
    paths, df = write_parts(spark, rows, CHANGES, "ingested_at", 3, f"{root}/parts")
    target = actors(spark, [*PEOPLE[:3], (2, "BEN", "MARSH")])
    store = feed.TargetStore(spark, f"{root}/store", buckets=4).create(target)
    src = f"{root}/src"
    spark.read.parquet(paths[0]).write.parquet(f"{src}/a")
    feed.upsert_stream(spark, store, f"{src}/*", f"{root}/ck", max_files=1)
    for k, p in enumerate(paths[1:]):
        spark.read.parquet(p).write.parquet(f"{src}/{'bc'[k]}")
    feed.upsert_stream(spark, store, f"{src}/*", f"{root}/ck", max_files=1)
    got = sorted(tuple(r) for r in store.read().select("actor_id", "first_name", "last_name", "last_update").collect())
    win = {r.actor_id: r for r in changefeed.change_feed_latest_state(df).collect()}
    want = []
    for a, f, l, u in [(r.actor_id, r.first_name, r.last_name, r.last_update) for r in target.collect()]:
        w = win.get(a)
        want.append((a, w.first_name, w.last_name, w.changed_at) if w else (a, f, l, u))
    for a, w in win.items():
        if a not in {r.actor_id for r in target.collect()}:
            want.append((a, w.first_name, w.last_name, w.changed_at))
    assert got == sorted(want)


def test_changes_delivered_days_late_are_counted(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, i, "A", "B", T0, T0 + dt.timedelta(days=d)) for i, d in enumerate([9, 9, 0, 0, 0])]
    for k, part in enumerate((rows[:2], rows[2:])):
        spark.createDataFrame(part, CHANGES).coalesce(1).write.parquet(f"{root}/src/{k}")
        feed.hourly_counts_stream(spark, f"{root}/src/*", f"{root}/sink", f"{root}/ck", max_files=1)
    assert [tuple(r)[1:] for r in feed.hourly_counts(spark, f"{root}/sink").collect()] == [(5, 5)]


def test_copy_is_loaded_once_and_a_stopped_batch_is_published_from_its_staged_rows(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = actors(spark, PEOPLE)
    batch = spark.createDataFrame([(1, 2, "NEW", "NAME", T0 + dt.timedelta(days=1), T0)], CHANGES)
    store = feed.TargetStore(spark, root).create(target)
    monkeypatch.setattr(feed.TargetStore, "_publish", lambda *a: 1 / 0)
    try:
        store.upsert(batch, 0)
    except ZeroDivisionError:
        monkeypatch.undo()
    bucket = store.read().where("actor_id = 2").first().bucket  # emptied, as after a stop between deleting and replacing
    spark.sql(f"INSERT OVERWRITE TABLE {store.table} PARTITION (bucket = {bucket}) "
              "SELECT 0L, '', '', TIMESTAMP'2024-01-01', NULL, NULL WHERE false")
    again = feed.TargetStore(spark, root).create(target)
    again.upsert(batch, 0)
    assert again.buckets == store.buckets
    assert {r.actor_id: r.first_name for r in again.read().collect()}[2] == "NEW"
