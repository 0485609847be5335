"""What the rules of a cycle cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rule_runtime_report(runs: DataFrame) -> DataFrame:
    """Per rule and cycle day: runs, unfinished runs, rows scanned, seconds, and
    the share of the day's seconds (null when the day has none). Repeated log
    rows count once; a run that was stopped or ends before it starts adds 0."""
    scanned = F.aggregate("scans", F.lit(0).cast("long"), lambda n, s: n + F.coalesce(s["row_count"], F.lit(0)))
    spent = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    per_rule = runs.dropDuplicates(["run_id"]).groupBy("rule_id", "cycle_date").agg(
        F.count("*").alias("runs"), F.count_if(F.col("finished_at").isNull()).alias("unfinished"),
        F.sum(F.coalesce(scanned, F.lit(0))).alias("rows_scanned"),
        F.sum(F.greatest(F.coalesce(spent, F.lit(0.0)), F.lit(0.0))).alias("seconds"))
    day = F.sum("seconds").over(Window.partitionBy("cycle_date"))
    return per_rule.withColumn("cycle_share", F.when(day > 0, F.col("seconds") / day))
