"""The cycle clock: the cycle day, the day before it and the run time, fixed
once per run so that a run across midnight cannot mix two days."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class CycleClock(NamedTuple):
    cycle_date: dt.date
    previous_date: dt.date
    run_ts: str


def cycle_clock(spark: SparkSession, cycle_date=None, run_ts=None) -> CycleClock:
    """Read the session clock once (UTC) unless both values are given."""
    if cycle_date is None or run_ts is None:
        now = spark.range(1).select(F.current_date().alias("d"),
                                    F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first()
        cycle_date = cycle_date if cycle_date is not None else now["d"]
        run_ts = run_ts if run_ts is not None else now["t"]
    d = cycle_date if isinstance(cycle_date, dt.date) else dt.date.fromisoformat(str(cycle_date))
    return CycleClock(d, d - dt.timedelta(days=1), str(run_ts))


def utc_instant(value):
    """A timestamp literal for a wall-clock time in UTC ('YYYY-MM-DD HH:MM:SS[.ffffff]'
    or a naive datetime), whatever the session time zone."""
    stamp = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    delta = stamp - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
