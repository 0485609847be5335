"""Reports over the ledger's history: integrity, trends, streaks, stuck rows,
recomputed statuses, day-over-day diffs and incidents.

Hot-message plan: one message may hold a large share of all rows, so
per-message window functions run over *distinct* (message, day) pairs, whose
number per message is bounded by the calendar, never over the raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recondeck.operators.checks import as_date
from recondeck.operators.components import connected_components

MSG, DET, DAY = "failure_message", "failure_details", "cycle_date"


def ledger_integrity_check(ledger: DataFrame) -> DataFrame:
    """One row per (ledger row, broken expectation)."""
    m, d = F.col(MSG), F.col(DET)
    checks = [
        ("null_message", m.isNull()), ("empty_message", m.isNotNull() & (F.length(m) == 0)),
        ("null_details", d.isNull()), ("empty_details", d.isNotNull() & (F.length(d) == 0)),
        ("null_cycle_date", F.col(DAY).isNull()),
        ("bad_status", ~F.coalesce(F.col("status").isin("Unresolved", "Resolved"), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks]), lambda x: x.isNotNull())
    flat = ledger.select("id", F.explode(reasons).alias("reason"))
    keyed = ledger.where(m.isNotNull() & d.isNotNull() & F.col(DAY).isNotNull())
    repeated = keyed.groupBy(MSG, DET, DAY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    rep = keyed.join(repeated.select(MSG, DET, DAY), [MSG, DET, DAY]).select("id", F.lit("repeated_finding").alias("reason"))
    return flat.unionByName(rep)


def daily_failure_counts(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col(DAY).isNotNull()).groupBy(DAY, "status").agg(F.count(F.lit(1)).alias("rows"))


def message_recurrence(ledger: DataFrame) -> DataFrame:
    """Per message: first and last day, distinct days and rows (null days included)."""
    per_day = ledger.where(F.col(MSG).isNotNull()).groupBy(MSG, DAY).agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy(MSG).agg(F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"),
                                    F.count(DAY).alias("days"), F.sum("n").alias("rows"))


def _islands(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs of consecutive days per key over distinct (key, day) rows."""
    w = Window.partitionBy(*keys).orderBy(DAY)
    return pairs.withColumn("_grp", F.date_sub(F.col(DAY), F.row_number().over(w).cast("int")))


def failure_streaks(ledger: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days on which a (message, details) pair recurs."""
    pairs = ledger.where(F.col(MSG).isNotNull() & F.col(DET).isNotNull() & F.col(DAY).isNotNull()) \
        .select(MSG, DET, DAY).distinct()
    runs = _islands(pairs, [MSG, DET]).groupBy(MSG, DET, "_grp").agg(
        F.min(DAY).alias("start_day"), F.max(DAY).alias("end_day"))
    return runs.select(MSG, DET, "start_day", "end_day",
                       (F.datediff("end_day", "start_day") + 1).cast("int").alias("days"))


def _next_day_recurs(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Adds ``_recurs``: a row of the next calendar day has equal message and details."""
    nxt = ledger.select(MSG, DET, F.date_sub(F.col(DAY), 1).alias("_on")).distinct() \
        .withColumn("_recurs", F.lit(True))
    return rows.withColumn("_on", F.col(DAY)).join(nxt, [MSG, DET, "_on"], "left") \
        .withColumn("_recurs", F.coalesce("_recurs", F.lit(False))).drop("_on")


def stuck_unresolved_failures(ledger: DataFrame, cycle_date) -> DataFrame:
    """Unresolved rows older than the one-day lookback, with why they stayed open."""
    d = as_date(cycle_date)
    rows = ledger.where((F.col("status") == "Unresolved") & F.col(DAY).isNotNull()
                        & (F.col(DAY) < F.lit(d - dt.timedelta(days=1))))
    days = ledger.where(F.col(DAY).isNotNull()).select(F.date_sub(F.col(DAY), 1).alias("_d")).distinct() \
        .withColumn("_ran", F.lit(True))
    j = _next_day_recurs(rows, ledger).join(days, F.col(DAY) == F.col("_d"), "left")
    reason = (F.when(F.col("_recurs"), "recurred").when(F.col("_ran").isNull(), "no_next_day")
              .otherwise("not_resolved"))
    return j.select("id", DAY, reason.alias("reason"))


def ledger_status_recompute(ledger: DataFrame, cycle_date) -> DataFrame:
    """Every row's status as daily cycles would have set it, against the stored one."""
    d = as_date(cycle_date)
    j = _next_day_recurs(ledger, ledger)
    recomputed = (F.when(F.col(DAY) < F.lit(d), F.when(F.col("_recurs"), "Unresolved").otherwise("Resolved"))
                  .when(F.col(DAY) == F.lit(d), "Unresolved"))
    return j.select("id", F.col("status").alias("stored"), recomputed.alias("recomputed")) \
        .withColumn("agrees", F.coalesce(F.col("stored") == F.col("recomputed"), F.lit(False)))


def cycle_findings_diff(ledger: DataFrame, cycle_date) -> DataFrame:
    """Per message seen on the cycle day or the day before: new, cleared,
    recurring (same set of details) or changed."""
    d = as_date(cycle_date)
    p = d - dt.timedelta(days=1)
    two = ledger.where(F.col(MSG).isNotNull() & F.col(DAY).isin(d, p))
    counts = two.groupBy(MSG).agg(F.count_if(F.col(DAY) == F.lit(d)).alias("rows_d"),
                                  F.count_if(F.col(DAY) == F.lit(p)).alias("rows_p"))
    sides = two.where(F.col(DET).isNotNull()).groupBy(MSG, DET).agg(
        F.max(F.col(DAY) == F.lit(d)).alias("on_d"), F.max(F.col(DAY) == F.lit(p)).alias("on_p"))
    lonely = sides.groupBy(MSG).agg(F.count_if(F.col("on_d") != F.col("on_p")).alias("lonely"))
    j = counts.join(lonely, MSG, "left")
    verdict = (F.when(F.col("rows_p") == 0, "new").when(F.col("rows_d") == 0, "cleared")
               .when(F.coalesce(F.col("lonely"), F.lit(0)) == 0, "recurring").otherwise("changed"))
    return j.select(MSG, verdict.alias("verdict"), "rows_d", "rows_p")


def incident_grouping(ledger: DataFrame) -> DataFrame:
    """Connected groups of rows: same message on equal or adjacent days, or
    the same ticket. Each message's run of consecutive days is one segment;
    segments that share a ticket are linked to the smallest one that has it,
    and linked segments form a group however long their chain is.
    ``incident_id`` is the smallest row id of the group."""
    nodes = ledger.where(F.col(MSG).isNotNull() & F.col(DAY).isNotNull()).select("id", MSG, DAY, "ticket")
    day_runs = _islands(nodes.select(MSG, DAY).distinct(), [MSG])
    rows = nodes.join(day_runs, [MSG, DAY])
    seg_w = rows.groupBy(MSG, "_grp").agg(F.min("id").alias("seg"))
    rows = rows.join(seg_w, [MSG, "_grp"]).select("id", "seg", "ticket")
    shared = rows.where(F.col("ticket").isNotNull()).select("seg", "ticket").distinct()
    first = shared.groupBy("ticket").agg(F.min("seg").alias("first"))
    groups = connected_components(shared.join(first, "ticket").select("seg", "first"), "incidents")
    return rows.join(groups.withColumnRenamed("node", "seg"), "seg", "left").select(
        "id", F.coalesce("root", "seg").alias("incident_id"))


def open_failure_age(ledger: DataFrame, cycle_date) -> DataFrame:
    """For each Unresolved row of the cycle day: since when its message has
    been recorded on every calendar day up to the cycle day (``failing_since``)
    and for how many days (``days_failing``), whatever the counts said."""
    d = as_date(cycle_date)
    days = ledger.where(F.col(MSG).isNotNull() & F.col(DAY).isNotNull() & (F.col(DAY) <= F.lit(d))) \
        .select(MSG, DAY).distinct()
    runs = _islands(days, [MSG]).groupBy(MSG, "_grp").agg(F.min(DAY).alias("failing_since"),
                                                          F.max(DAY).alias("_last"))
    current = runs.where(F.col("_last") == F.lit(d)).select(MSG, "failing_since")
    open_rows = ledger.where((F.col(DAY) == F.lit(d)) & (F.col("status") == "Unresolved"))
    return open_rows.join(current, MSG, "left").select(
        "id", MSG, DAY, "failing_since",
        (F.datediff(F.lit(d), F.col("failing_since")) + 1).cast("int").alias("days_failing"))
