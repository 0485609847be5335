"""Past days' checks, rechecks that go on from a stored state, and a stream that may stop anywhere."""

import datetime as dt
import os

import pytest

from recondeck.operators.checks import MISMATCH_MESSAGE, MISMATCH_SUFFIX, MISSING_MESSAGE, MISSING_SUFFIX
from recondeck.operators.replay_sql import DAY_COUNTS_SQL, STATES_SQL
from recondeck.plans import jobs
from recondeck.session import work_dir
from recondeck.streaming import retries
from tests.compare_util import duck

LAST = dt.date(2024, 5, 29)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_every_past_day_as_if_checked_then(spark, folder):
    con, want = duck(folder), set()
    for n in range(90):
        day = LAST - dt.timedelta(days=n)
        m, x = con.sql(DAY_COUNTS_SQL.format(at=f"TIMESTAMPTZ '{day} 06:00:00+00'")).fetchall()[0]
        want |= {(MISSING_MESSAGE, f"{m}{MISSING_SUFFIX}", day)} if m > 1 else set()
        want |= {(MISMATCH_MESSAGE, f"{m + x}{MISMATCH_SUFFIX}", day)} if m + x > 1 else set()
    rows = [tuple(r) for r in jobs.feed_replay_checks(spark, folder).collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_stored_states_are_those_of_a_full_comparison(spark, folder):
    root = work_dir(spark, "recheck-test")
    jobs.incremental_recheck(spark, folder, folder=root)
    want = sorted(duck(folder).sql(STATES_SQL.format(at="TIMESTAMPTZ '2024-05-29 06:00:00+00'")).fetchall())
    assert sorted(map(tuple, spark.read.parquet(f"{root}/second/states").collect())) == want


def test_retries_do_not_depend_on_batches_or_restarts(spark, folder):
    """The same responses in one batch, or file by file with a restart after each and some repeated."""
    whole = sorted(map(str, jobs.request_retry_schedule(spark, folder).collect()))
    responses, parts, state = jobs._t(spark, folder, "ticket_responses"), work_dir(spark, "responses"), work_dir(spark, "retry-state")
    for n in (2, 0, 1, 2):  # out of order; the last part comes twice
        responses.where(f"pmod(hash(summary, received_at), 3) = {n}").coalesce(1).write.mode("append").parquet(parts)
        retries.follow_requests(spark, parts, state)
    assert sorted(map(str, retries.retry_schedule(spark, state).collect())) == whole and whole
