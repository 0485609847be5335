"""Ledger transitions: one cycle per day of findings, reset, append and resolution."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recondeck.functions.clock import utc_instant
from recondeck.functions.text import non_empty
from recondeck.operators.checks import as_date
from recondeck.schemas import LEDGER_COLUMNS

UNRESOLVED = "Unresolved"
RESOLVED = "Resolved"
MATCH_EXACT = ("failure_message", "failure_details")


def cycle_failures(ledger: DataFrame, cycle_date, days_back: int = 0) -> DataFrame:
    """Every ledger row of one day (``days_back`` before the cycle day), any status."""
    d = as_date(cycle_date) - dt.timedelta(days=days_back)
    return ledger.where(F.col("cycle_date") == F.lit(d))


def open_failures(ledger: DataFrame, cycle_date) -> DataFrame:
    """The cycle day's rows whose status is exactly ``Unresolved``, ticketed or not."""
    return (cycle_failures(ledger, cycle_date).where(F.col("status") == UNRESOLVED)
            .select("id", "failure_message", "failure_details", "cycle_date"))


def actionable_failures(failures: DataFrame) -> DataFrame:
    """Failures whose message and details are both present and non-empty."""
    return failures.where(non_empty(F.col("failure_message")) & non_empty(F.col("failure_details")))


def cycle_reset(ledger: DataFrame, cycle_date) -> DataFrame:
    """The ledger without the cycle day's rows; rows without a date stay."""
    return ledger.where(~F.col("cycle_date").eqNullSafe(F.lit(as_date(cycle_date))))


def earlier_rows(ledger: DataFrame, cycle_date, lookback_days: int | None = 1) -> DataFrame:
    """The rows that resolution examines: those ``lookback_days`` before the
    cycle day, or every earlier dated row when ``lookback_days`` is None."""
    d = as_date(cycle_date)
    if lookback_days is None:
        return ledger.where(F.col("cycle_date").isNotNull() & (F.col("cycle_date") < F.lit(d)))
    return cycle_failures(ledger, d, lookback_days)


def cleared_failures(earlier: DataFrame, today: DataFrame,
                     match_on: Sequence[str] = MATCH_EXACT) -> DataFrame:
    """Earlier rows with no row today of equal ``match_on`` values. A null
    equals nothing, so rows with a null in ``match_on`` always clear."""
    return earlier.join(today.select(*match_on).distinct(), list(match_on), "left_anti")


def resolve_failures(rows: DataFrame, cleared_ids: DataFrame) -> DataFrame:
    """Set ``Resolved`` on the cleared ids and leave every other row alone;
    nothing is ever reopened."""
    hit = cleared_ids.select("id").distinct().withColumn("_cleared", F.lit(True))
    return (rows.join(hit, "id", "left")
            .withColumn("status", F.when(F.col("_cleared"), F.lit(RESOLVED)).otherwise(F.col("status")))
            .select(*LEDGER_COLUMNS))


def assign_ids(df: DataFrame, order_by: Sequence[str], start_id, id_col: str = "id",
               num_partitions: int | None = None) -> DataFrame:
    """Give rows consecutive ids ``start_id + 1, start_id + 2, ...`` in
    ``order_by`` order without moving all rows to one task.

    Rows are range-partitioned and sorted; each row's place in its partition
    comes from ``monotonically_increasing_id`` and partition offsets from a
    tiny per-partition count. The ranged data is checkpointed first so that a
    retried task cannot see different boundaries and hand out other ids."""
    ranged = (df.repartitionByRange(*[num_partitions] * bool(num_partitions), *order_by).sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")
                                                       .rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.lit(start_id).cast("bigint") + F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
            .drop("_part", "_mid", "_off"))


def findings_to_rows(findings: DataFrame, start_id, run_ts, order_by: Sequence[str] = ("position",)) -> DataFrame:
    """New ledger rows for findings: ids above ``start_id`` in ``order_by``
    order, status ``Unresolved``, creation time ``run_ts``, no ticket."""
    with_ids = assign_ids(findings, list(order_by), start_id)
    return with_ids.select(
        "id", "failure_message", "failure_details", F.col("cycle_date").cast("date").alias("cycle_date"),
        F.lit(UNRESOLVED).alias("status"), utc_instant(run_ts).alias("created_at"),
        F.lit(None).cast("string").alias("ticket"))


def ledger_append(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The ledger plus new rows, without reset or resolution."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(new_rows.select(*LEDGER_COLUMNS))


def max_id(ledger: DataFrame) -> int:
    v = ledger.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0
