"""The copy as the change feed leaves it over time: daily checks over a past
span, and rechecks of only those rows that a day's changes touched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recondeck.functions.clock import utc_instant
from recondeck.operators.checks import SHIPPED_WORDING, as_date, both_findings
from recondeck.operators.compare import any_differs, compared, row_states
from recondeck.operators.repair import final_changes, first_deliveries

KEY, VALUES, ORDER = "actor_id", ("first_name", "last_name"), ("changed_at", "change_id")


def feed_replay_checks(source: DataFrame, target: DataFrame, deduped: DataFrame, start, end, hour: int = 6) -> DataFrame:
    """Both shipped findings for each day from ``start`` to ``end``, as a run at
    ``hour`` (UTC) would have made them on the copy as it then was.

    The copy isn't rebuilt for each day. A source row's part in both counts changes
    only on days when a change to its key arrives, so the counts of a day are those
    before the span plus all differences up to it. An actor has at most one row for
    each day, however many changes it has."""
    start, end = as_date(start), as_date(end)
    days = (end - start).days + 1
    # The first run that sees a change; those before the span count for its first day.
    first = utc_instant(dt.datetime(start.year, start.month, start.day, hour))
    day = F.greatest(F.lit(0), F.ceil((F.unix_micros("ingested_at") - F.unix_micros(first)) / F.lit(86_400_000_000))).cast("int")
    base = compared(source, target, [KEY], VALUES).groupBy(KEY, *VALUES).agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(any_differs(VALUES), F.col("pairs"))), F.lit(0)).alias("x"))
    newest = F.max(F.struct(*ORDER, *VALUES))
    steps = deduped.withColumn("day", day).where(F.col("day") < days).groupBy(KEY, "day").agg(newest.alias("last"))
    so_far = Window.partitionBy(KEY).orderBy("day")
    steps = steps.withColumn("last", F.max("last").over(so_far)).join(base, KEY)
    differs = F.lit(False)
    for c in VALUES:
        differs = differs | F.coalesce(F.col(f"last.{c}") != F.col(c), F.lit(False))
    # From its first change on a key isn't missing, and all its rows hold the newest values.
    now = F.when(differs, F.greatest("rows", F.lit(1))).otherwise(0)
    before = F.lag("now").over(so_far)
    steps = steps.withColumn("now", now).select(
        "day", F.when(before.isNull() & (F.col("rows") == 0), -1).otherwise(0).alias("m"), (F.col("now") - F.coalesce(before, "x")).alias("x"))
    whole = base.select(F.lit(0).alias("day"), (F.col("rows") == 0).cast("int").alias("m"), "x")
    calendar = source.sparkSession.range(days).select(F.col("id").cast("int").alias("day"), F.lit(0).alias("m"), F.lit(0).alias("x"))
    sums = whole.unionByName(steps).groupBy("day").agg(F.sum("m").alias("m"), F.sum("x").alias("x")).unionByName(calendar) \
        .groupBy("day").agg(F.sum("m").alias("m"), F.sum("x").alias("x"))
    upto = Window.orderBy("day")  # one row a day
    counts = sums.select(F.date_add(F.lit(start), F.col("day")).alias("cycle_date"), F.sum("m").over(upto).alias("m"), F.sum("x").over(upto).alias("x"))
    return both_findings(counts, SHIPPED_WORDING).drop("position")


def as_copy(target: DataFrame) -> DataFrame:
    """The copy with the place in the feed of the change that each row holds; none yet."""
    return target.select(KEY, *VALUES, F.lit(None).cast("struct<changed_at: timestamp, change_id: bigint>").alias("applied"))


def touched_rows(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """The copy's rows for all keys that ``changes`` name, after these changes.

    The newest change gives its values to every row of the key unless the copy has
    a newer one already; a key that the copy lacks gains a row."""
    won = final_changes(changes, KEY, ORDER, VALUES).select(KEY, F.struct(*ORDER).alias("_at"), F.struct(*VALUES).alias("_new"))
    rows = won.join(copy, KEY, "left")
    newer = F.col("applied").isNull() | (F.col("_at") > F.col("applied"))
    return rows.select(KEY, *[F.when(newer, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in VALUES],
                       F.when(newer, F.col("_at")).otherwise(F.col("applied")).alias("applied"))


def replaced(rows: DataFrame, new: DataFrame) -> DataFrame:
    """``rows`` with those of each key in ``new`` replaced."""
    return rows.join(new.select(KEY).distinct(), KEY, "left_anti").unionByName(new)


def new_changes(changes: DataFrame, since, until) -> DataFrame:
    """Changes first delivered after ``since`` and up to ``until``, each as first delivered."""
    late = changes.where((F.col("ingested_at") > utc_instant(since)) & (F.col("ingested_at") <= utc_instant(until)))
    known = changes.where(F.col("ingested_at") <= utc_instant(since)).select("change_id")
    return first_deliveries(late).join(known, "change_id", "left_anti")


def key_states(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Whether each source row is missing from the copy, different there or the same."""
    return row_states(source, copy, [KEY], VALUES).select(KEY, "state")
