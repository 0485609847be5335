"""Ready-to-run jobs over a folder of tables.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
file per table (``actor_source.parquet``, ``failure_ledger.parquet``, ...),
and returns a DataFrame. The cycle day defaults to the latest day stored in
the ledger and the run time to 06:00 UTC of that day, the scheduled hour of
the daily run. Jobs that write (ledger cycles, repairs, outboxes, streams)
work in a new folder under the session's ``spark.checkpoint.dir`` and return
what they read back from it.

Jobs that change the ledger also take ``ledger_dir``, the folder of a lasting
ledger. They then go on from what earlier jobs stored there, rewrite only the days
that they change, and their cycle day is today unless one is given.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recondeck.operators import changefeed, checks, compare, history, ledger, repair, replay, runtimes, sketches, tickets
from recondeck.operators.checks import as_date
from recondeck.operators.likelihood import rank_open_failures
from recondeck.functions.clock import CycleClock, cycle_clock
from recondeck.plans.cycle import backfill_range, plan_cycle, run_cycle
from recondeck.schemas import ACTOR
from recondeck.session import work_dir
from recondeck.sources import tracker
from recondeck.sources.ledger_store import LedgerStore, open_store
from recondeck.sources.rules import load_rules
from recondeck.sources.tables import bucket_count, bucketed_by_key, read_table, table_scan, table_path
from recondeck.streaming import feed, retries
from recondeck.streaming.receipts import ReceiptWriteback, writeback_stream

KEY = "actor_id"
NAMES = ["first_name", "last_name"]
RUN_HOUR = 6


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _actors(spark, base_dir):
    return _t(spark, base_dir, "actor_source"), _t(spark, base_dir, "actor_target")


def cycle_day(spark: SparkSession, base_dir: str, cycle_date=None) -> dt.date:
    """The given day, or the latest cycle day stored in the ledger."""
    if cycle_date is not None:
        return as_date(cycle_date)
    v = _t(spark, base_dir, "failure_ledger").agg(F.max("cycle_date")).first()[0]
    return v if v is not None else dt.date.today()


def run_time(d: dt.date, run_ts=None) -> str:
    return str(run_ts) if run_ts is not None else f"{d.isoformat()} {RUN_HOUR:02d}:00:00"


def job_clock(spark: SparkSession, base_dir: str, cycle_date=None, run_ts=None, ledger_dir: str | None = None) -> CycleClock:
    """The day and time of a job that changes the ledger: by the clock for a
    lasting ledger, by the folder's ledger otherwise."""
    if ledger_dir and cycle_date is None:
        return cycle_clock(spark, None, run_ts)
    d = cycle_day(spark, base_dir, cycle_date)
    return cycle_clock(spark, d, run_time(d, run_ts))


def job_store(spark: SparkSession, base_dir: str, name: str, ledger_dir: str | None) -> LedgerStore:
    """The lasting ledger, or a new one with the folder's rows."""
    return open_store(spark, ledger_dir) if ledger_dir else new_store(spark, base_dir, name)


def new_store(spark: SparkSession, base_dir: str, name: str) -> LedgerStore:
    """A fresh ledger store loaded with the folder's ledger."""
    return open_store(spark, work_dir(spark, name), _t(spark, base_dir, "failure_ledger"))


# -- scans and comparisons -----------------------------------------------------

def source_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source row, read with the declared schema checked first."""
    return table_scan(spark, ACTOR, path=table_path(base_dir, "actor_source"))


def missing_rows(spark, base_dir):
    """Source rows whose key the copy lacks."""
    s, t = _actors(spark, base_dir)
    return compare.missing_rows(s, t, [KEY])


def extra_target_rows(spark, base_dir):
    """Copy rows whose key the source lacks."""
    s, t = _actors(spark, base_dir)
    return compare.extra_target_rows(s, t, [KEY])


def _mismatched(spark, base_dir, **kw):
    s, t = _actors(spark, base_dir)
    return compare.mismatched_rows(s.select(KEY, *NAMES), t, [KEY], NAMES, **kw)


def mismatched_rows(spark, base_dir):
    """Missing source rows and differing equal-key pairs (exact text, nulls never differ), with the reason."""
    return _mismatched(spark, base_dir)


def mismatched_rows_null_safe(spark, base_dir):
    """As mismatched_rows, but null against a value differs and two nulls are equal."""
    return _mismatched(spark, base_dir, null_safe=True)


def mismatched_rows_ignore_case_accents(spark, base_dir):
    """As mismatched_rows, but names equal after case folding and accent removal match."""
    return _mismatched(spark, base_dir, ignore_case_accents=True)


def column_mismatch_counts(spark, base_dir):
    """Per compared column, differing equal-key pairs; plus the missing-row count."""
    s, t = _actors(spark, base_dir)
    return compare.column_mismatch_counts(s, t, [KEY], NAMES)


def row_diff_report(spark, base_dir):
    """One verdict per key of either table, naming the columns that differ."""
    s, t = _actors(spark, base_dir)
    return compare.row_diff_report(s, t, KEY, [*NAMES, "last_update"])


def bucket_checksum_compare(spark, base_dir):
    """Per bucket of 10,000 keys, row counts and whether both tables hold the same rows."""
    s, t = _actors(spark, base_dir)
    return compare.bucket_checksum_compare(s, t, KEY, [KEY, *NAMES, "last_update"])


def missing_mismatch_by_bucket(spark, base_dir):
    """The shipped missing and mismatch counts per bucket of 10,000 source keys."""
    s, t = _actors(spark, base_dir)
    return compare.missing_mismatch_by_bucket(s, t, KEY, NAMES)


def stale_target_rows(spark, base_dir):
    """Equal-key pairs whose copy was updated before the source."""
    s, t = _actors(spark, base_dir)
    return compare.stale_target_rows(s, t, KEY, "last_update")


def cosmetic_mismatches(spark, base_dir):
    """Pairs differing only in case, accents or surrounding white space."""
    s, t = _actors(spark, base_dir)
    return compare.cosmetic_mismatches(s, t, KEY, NAMES)


def rekey_match(spark, base_dir):
    """Copy-only rows repeating a missing source row's names under another key."""
    s, t = _actors(spark, base_dir)
    return compare.rekey_match(s, t, KEY, NAMES)


def fuzzy_rekey_match(spark, base_dir):
    """Missing source rows and copy-only rows whose full names are within two edits."""
    s, t = _actors(spark, base_dir)
    return compare.fuzzy_rekey_match(s, t, KEY, "first_name", "last_name")


# -- checks ---------------------------------------------------------------------

def missing_check(spark, base_dir, cycle_date=None):
    """The shipped completeness finding for the cycle day (two or more missing rows)."""
    s, t = _actors(spark, base_dir)
    return checks.missing_check(s, t, [KEY], cycle_day(spark, base_dir, cycle_date))


def missing_check_any_row(spark, base_dir, cycle_date=None):
    """The completeness finding with a threshold of one row."""
    s, t = _actors(spark, base_dir)
    return checks.missing_check(s, t, [KEY], cycle_day(spark, base_dir, cycle_date), min_violations=1)


def mismatch_check(spark, base_dir, cycle_date=None):
    """The shipped content finding for the cycle day (two or more bad rows or pairs)."""
    s, t = _actors(spark, base_dir)
    return checks.mismatch_check(s, t, [KEY], NAMES, cycle_day(spark, base_dir, cycle_date))


def shipped_checks(spark, base_dir, cycle_date=None):
    """Both shipped findings for the cycle day, missing-row first."""
    s, t = _actors(spark, base_dir)
    return checks.shipped_checks(s, t, [KEY], NAMES, cycle_day(spark, base_dir, cycle_date))


# -- ledger reads -----------------------------------------------------------------

def cycle_status_report(spark, base_dir, cycle_date=None):
    """Every ledger row of the cycle day."""
    d = cycle_day(spark, base_dir, cycle_date)
    return ledger.cycle_failures(_t(spark, base_dir, "failure_ledger"), d)


def previous_cycle_failures(spark, base_dir, cycle_date=None):
    """Every ledger row of the day before the cycle day."""
    d = cycle_day(spark, base_dir, cycle_date)
    return ledger.cycle_failures(_t(spark, base_dir, "failure_ledger"), d, 1)


def open_failures(spark, base_dir, cycle_date=None):
    """The cycle day's Unresolved rows handed to ticketing."""
    d = cycle_day(spark, base_dir, cycle_date)
    return ledger.open_failures(_t(spark, base_dir, "failure_ledger"), d)


def actionable_failures(spark, base_dir, cycle_date=None):
    """Open failures whose message and details are both non-empty."""
    return ledger.actionable_failures(open_failures(spark, base_dir, cycle_date))


def _cleared(spark, base_dir, cycle_date, match_on=ledger.MATCH_EXACT, lookback_days=1):
    d = cycle_day(spark, base_dir, cycle_date)
    led = _t(spark, base_dir, "failure_ledger")
    return ledger.cleared_failures(ledger.earlier_rows(led, d, lookback_days),
                                   ledger.cycle_failures(led, d), match_on)


def cleared_failures(spark, base_dir, cycle_date=None):
    """Yesterday's rows with no equal message and details today."""
    return _cleared(spark, base_dir, cycle_date).select("id", "failure_message", "failure_details")


def cleared_failures_message_only(spark, base_dir, cycle_date=None):
    """Yesterday's rows whose message does not appear today."""
    return _cleared(spark, base_dir, cycle_date, ["failure_message"]) \
        .select("id", "failure_message", "failure_details")


def cleared_failures_full_lookback(spark, base_dir, cycle_date=None):
    """Rows of any earlier day with no equal message and details today."""
    return _cleared(spark, base_dir, cycle_date, lookback_days=None) \
        .select("id", "failure_message", "failure_details", "cycle_date")


# -- rules ------------------------------------------------------------------------

def rule_catalog_load(spark, base_dir):
    """The validated rule catalog, texts unchanged."""
    return load_rules(_t(spark, base_dir, "check_rules"))


def _rule_tables(spark, base_dir, target=None) -> dict[str, DataFrame]:
    """The tables that rules read, stored by key: dozens of rules join them."""
    s, t = _actors(spark, base_dir)
    tables = {"actor_source": s, "actor_target": target if target is not None else t}
    buckets = bucket_count(*tables.values())
    return {name: bucketed_by_key(df, KEY, name, buckets) for name, df in tables.items()}


def _catalog_findings(spark, base_dir, d, target=None):
    return checks.run_checks(spark, rule_catalog_load(spark, base_dir), d, _rule_tables(spark, base_dir, target))


def run_catalog_checks(spark, base_dir, cycle_date=None):
    """Every rule's findings for the cycle day, with the rule's position."""
    d = cycle_day(spark, base_dir, cycle_date)
    return _catalog_findings(spark, base_dir, d)


def ledger_id_assignment(spark, base_dir, cycle_date=None):
    """The catalog's findings with consecutive ids after the largest stored id."""
    d = cycle_day(spark, base_dir, cycle_date)
    start = ledger.max_id(_t(spark, base_dir, "failure_ledger"))
    with_ids = ledger.assign_ids(_catalog_findings(spark, base_dir, d), ["position"], start)
    return with_ids.select("position", "id", "failure_message", "failure_details")


# -- ledger writes ----------------------------------------------------------------

def ledger_table_setup(spark, base_dir):
    """Create the ledger table if absent and load the existing rows; a rerun changes nothing."""
    store = new_store(spark, base_dir, "ledger-setup")
    store.setup()  # a second setup must leave the rows as they are
    return store.read()


def cycle_reset(spark, base_dir, cycle_date=None, ledger_dir=None):
    """The ledger after emptying the cycle day's partition."""
    d = job_clock(spark, base_dir, cycle_date, None, ledger_dir).cycle_date
    store = job_store(spark, base_dir, "cycle-reset", ledger_dir)
    store.replace_days({d: store.read().where(F.lit(False))})
    return store.read()


def resolve_failures(spark, base_dir, cycle_date=None, ledger_dir=None):
    """The ledger after marking yesterday's cleared rows Resolved."""
    d = job_clock(spark, base_dir, cycle_date, None, ledger_dir).cycle_date
    store = job_store(spark, base_dir, "resolve", ledger_dir)
    led = store.read()
    prev = ledger.earlier_rows(led, d, 1)
    cleared = ledger.cleared_failures(prev, ledger.cycle_failures(led, d))
    store.replace_days({d - dt.timedelta(days=1): ledger.resolve_failures(prev, cleared)})
    return store.read()


def ledger_append_findings(spark, base_dir, cycle_date=None, run_ts=None, ledger_dir=None):
    """The ledger with the shipped findings appended to the cycle day, no reset."""
    d, _, run_ts = job_clock(spark, base_dir, cycle_date, run_ts, ledger_dir)
    store = job_store(spark, base_dir, "append", ledger_dir)
    rows = ledger.findings_to_rows(shipped_checks(spark, base_dir, d), store.max_id(), run_ts)
    day = ledger.ledger_append(ledger.cycle_failures(store.read(), d), rows)
    store.replace_days({d: day})
    return store.read()


def reconciliation_cycle(spark, base_dir, cycle_date=None, run_ts=None, ledger_dir=None):
    """The ledger after one shipped cycle: reset the day, append findings, resolve yesterday."""
    d, _, run_ts = job_clock(spark, base_dir, cycle_date, run_ts, ledger_dir)
    findings = shipped_checks(spark, base_dir, d)
    store = job_store(spark, base_dir, "shipped-cycle", ledger_dir)
    run_cycle(store, findings, d, run_ts)
    return store.read()


def catalog_check_cycle(spark, base_dir, cycle_date=None, run_ts=None, ledger_dir=None):
    """The ledger after one catalog cycle: reset the day, append findings, resolve yesterday."""
    d, _, run_ts = job_clock(spark, base_dir, cycle_date, run_ts, ledger_dir)
    findings = _catalog_findings(spark, base_dir, d).checkpoint()  # a failing rule stops here, before the ledger opens
    store = job_store(spark, base_dir, "catalog-cycle", ledger_dir)
    run_cycle(store, findings, d, run_ts)
    return store.read()


def cycle_rerun_restart(spark, base_dir, cycle_date=None, run_ts=None, ledger_dir=None):
    """The ledger after running the same catalog cycle twice; equal to one run but for new ids."""
    d, _, run_ts = job_clock(spark, base_dir, cycle_date, run_ts, ledger_dir)
    findings = _catalog_findings(spark, base_dir, d).checkpoint()  # a failing rule stops here, before the ledger opens
    store = job_store(spark, base_dir, "rerun", ledger_dir)
    for _ in range(2):
        run_cycle(store, findings, d, run_ts)
    return store.read()


def cycle_range_backfill(spark, base_dir, end_date=None, days=10):
    """The ledger after catalog cycles for the last ``days`` days in order, resumable."""
    end = cycle_day(spark, base_dir, end_date)
    store = new_store(spark, base_dir, "backfill")
    start = end - dt.timedelta(days=days - 1)
    rules, tables = rule_catalog_load(spark, base_dir), _rule_tables(spark, base_dir)
    backfill_range(store, lambda d: checks.run_checks(spark, rules, d, tables), start, end, lambda d: run_time(d))
    return store.read()


# -- tracker traffic --------------------------------------------------------------

def _snapshot(spark, base_dir):
    return tracker.ticket_snapshot(_t(spark, base_dir, "ticket_pages"))


def ticket_snapshot(spark, base_dir):
    """One row per issue listed on a usable search page, in search order."""
    return _snapshot(spark, base_dir)


def _write_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def ticket_page_quarantine(spark, base_dir):
    """Search pages that cannot be used, with the reason, written to a quarantine folder."""
    rejected = tracker.ticket_page_quarantine(_t(spark, base_dir, "ticket_pages"))
    return _write_read(rejected, work_dir(spark, "page-quarantine"))


def ticket_receipts(spark, base_dir):
    """Each tracker response as a receipt: success and any created key."""
    return tracker.ticket_receipts(_t(spark, base_dir, "ticket_responses"))


def request_delivery_status(spark, base_dir):
    """Per summary and request kind: attempts, success and latest outcome."""
    return tracker.request_delivery_status(_t(spark, base_dir, "ticket_responses"))


def comment_retry_queue(spark, base_dir):
    """Created tickets whose SQL comment never succeeded."""
    return tracker.comment_retry_queue(_t(spark, base_dir, "ticket_responses"))


def duplicate_ticket_summaries(spark, base_dir):
    """Summaries held by more than one ticket."""
    return tickets.duplicate_ticket_summaries(_snapshot(spark, base_dir))


def ledger_ticket_consistency(spark, base_dir):
    """Each stored ticket key checked against the search results."""
    return tickets.ledger_ticket_consistency(_t(spark, base_dir, "failure_ledger"), _snapshot(spark, base_dir))


def ticket_backlog_by_day(spark, base_dir):
    """Per cycle day, open failures with and without a ticket."""
    return tickets.ticket_backlog_by_day(_t(spark, base_dir, "failure_ledger"))


# -- rules and routing --------------------------------------------------------------

def rule_lookup(spark, base_dir):
    """Per ledger message, the first rule whose text contains it."""
    return tickets.rule_lookup(_t(spark, base_dir, "failure_ledger"), rule_catalog_load(spark, base_dir)) \
        .select("failure_message", "position", "rule_id")


def rule_coverage(spark, base_dir):
    """Per rule, the ledger rows whose message it is the first rule for."""
    return tickets.rule_coverage(_t(spark, base_dir, "failure_ledger"), rule_catalog_load(spark, base_dir))


def rule_message_collisions(spark, base_dir):
    """Ledger messages contained in two or more rules."""
    return tickets.rule_message_collisions(_t(spark, base_dir, "failure_ledger"),
                                           rule_catalog_load(spark, base_dir))


def ticket_match(spark, base_dir, cycle_date=None):
    """Per open failure, the first existing ticket with its summary."""
    d = cycle_day(spark, base_dir, cycle_date)
    return tickets.ticket_match(open_failures(spark, base_dir, d), _snapshot(spark, base_dir), d)


def _routes(spark, base_dir, d, failures=None):
    f = failures if failures is not None else open_failures(spark, base_dir, d)
    return tickets.route_tickets(f, rule_catalog_load(spark, base_dir), _snapshot(spark, base_dir), d)


def route_tickets(spark, base_dir, cycle_date=None):
    """Per open failure: skip, link, wait for this batch's ticket, or create."""
    d = cycle_day(spark, base_dir, cycle_date)
    return _routes(spark, base_dir, d).select("id", "summary", "action", "ticket_key", "sql_text")


def ticket_create_payloads(spark, base_dir, cycle_date=None):
    """The issue-creation request for each actionable open failure."""
    return tickets.create_payload_rows(actionable_failures(spark, base_dir, cycle_date))


def ticket_comment_payloads(spark, base_dir, cycle_date=None):
    """The SQL comment request for each ticket created for today's routes."""
    d = cycle_day(spark, base_dir, cycle_date)
    return tickets.comment_requests(_routes(spark, base_dir, d), _t(spark, base_dir, "ticket_responses")) \
        .select("ticket_key", "payload")


def write_outbox(outbox: DataFrame, root: str) -> DataFrame:
    """Write the day's requests as JSON files, one folder per cycle day."""
    outbox.write.mode("overwrite").partitionBy("cycle_date").json(root)
    return outbox.sparkSession.read.schema(outbox.schema).json(root) \
        .select("cycle_date", "summary", "kind", "ticket_key", "payload")


def ticket_outbox(spark, base_dir, cycle_date=None):
    """Today's outstanding create and comment requests, written as JSON files."""
    d = cycle_day(spark, base_dir, cycle_date)
    out = tickets.ticket_outbox(_routes(spark, base_dir, d), _t(spark, base_dir, "ticket_responses"), d)
    return write_outbox(out, work_dir(spark, "outbox"))


def ticket_link_writeback(spark, base_dir, cycle_date=None, ledger_dir=None):
    """The cycle day's ledger rows after storing linked ticket keys."""
    d = job_clock(spark, base_dir, cycle_date, None, ledger_dir).cycle_date
    store = job_store(spark, base_dir, "link-writeback", ledger_dir)
    day = ledger.cycle_failures(store.read(), d)
    routes = _routes(spark, base_dir, d, ledger.open_failures(store.read(), d))
    store.replace_days({d: tickets.link_writeback(day, routes)})
    return ledger.cycle_failures(store.read(), d)


def ticket_receipt_writeback_run(spark, base_dir, cycle_date=None, ledger_dir=None):
    """The cycle day's ledger rows after storing new and linked keys; queues comments."""
    d = job_clock(spark, base_dir, cycle_date, None, ledger_dir).cycle_date
    responses = _t(spark, base_dir, "ticket_responses")
    store = job_store(spark, base_dir, "receipt-writeback", ledger_dir)
    day = ledger.cycle_failures(store.read(), d)
    routes = _routes(spark, base_dir, d, ledger.open_failures(store.read(), d))
    comments = tickets.comment_requests(routes, responses) \
        .join(tracker.succeeded(responses, "comment"), "summary", "left_anti") \
        .select(F.lit(d).alias("cycle_date"), "summary", F.lit("comment").alias("kind"), "ticket_key", "payload")
    store.replace_days({d: tickets.receipt_writeback(day, routes, responses)})
    write_outbox(comments, work_dir(spark, "comment-outbox"))
    return ledger.cycle_failures(store.read(), d)


def _route_and_publish(spark, base_dir, store, d):
    """Route the stored day's open failures: store link keys on the ledger,
    write create requests to the outbox and set aside unusable pages."""
    rejected = tracker.ticket_page_quarantine(_t(spark, base_dir, "ticket_pages"))
    _write_read(rejected, work_dir(spark, "page-quarantine"))
    routes = _routes(spark, base_dir, d, ledger.open_failures(store.read(), d))
    routes = routes.checkpoint(eager=True)
    store.replace_days({d: tickets.link_writeback(ledger.cycle_failures(store.read(), d), routes)})
    out = tickets.ticket_outbox(routes, _t(spark, base_dir, "ticket_responses").where(F.lit(False)), d)
    outbox = write_outbox(out, work_dir(spark, "outbox"))
    return routes, outbox


def ticket_routing_run(spark, base_dir, cycle_date=None, ledger_dir=None):
    """Route today's open failures, store link keys, and write create requests to the outbox."""
    d = job_clock(spark, base_dir, cycle_date, None, ledger_dir).cycle_date
    store = job_store(spark, base_dir, "routing", ledger_dir)
    _, outbox = _route_and_publish(spark, base_dir, store, d)
    return outbox.where(F.col("kind") == "create").select("cycle_date", "summary", "kind", "payload")


def daily_reconciliation_run(spark, base_dir, cycle_date=None, run_ts=None, ledger_dir=None, outbox_dir=None, target=None):
    """The whole daily job: catalog cycle, then routing of the day's open failures.

    ``ledger_dir`` is the folder of a lasting ledger, so that tomorrow's run goes on
    from today's. Requests are added to the JSON table at ``outbox_dir``, if
    given, under their run and cycle day. ``target`` stands in for the folder's copy."""
    d, _, run_ts = job_clock(spark, base_dir, cycle_date, run_ts, ledger_dir)
    findings = _catalog_findings(spark, base_dir, d, target).checkpoint()  # a failing rule stops here, before the ledger opens
    store = job_store(spark, base_dir, "daily", ledger_dir)
    today, content = plan_cycle(store, findings, d, run_ts)
    rejected = tracker.ticket_page_quarantine(_t(spark, base_dir, "ticket_pages"))
    _write_read(rejected, work_dir(spark, "page-quarantine"))
    # The new day's rows are all Unresolved; route them before publishing so
    # that their link keys land in the same overwrite as the cycle.
    routes = _routes(spark, base_dir, d, today.select("id", "failure_message", "failure_details", "cycle_date"))
    routes = routes.checkpoint(eager=True)
    content[d] = tickets.link_writeback(today, routes)
    store.replace_days(content)
    out = tickets.ticket_outbox(routes, _t(spark, base_dir, "ticket_responses").where(F.lit(False)), d)
    write_outbox(out, f"{outbox_dir}/run={uuid.uuid4().hex[:12]}" if outbox_dir else work_dir(spark, "outbox"))
    return routes.select("failure_message", "failure_details", "cycle_date", "summary", "action", "ticket_key")


def repair_recheck_run(spark, base_dir, cycle_date=None, folder=None):
    """The ledger after a daily run, a repair of the copy, and the next day's run.

    ``folder`` keeps the ledger, the repaired copy and the outbox; both runs work on
    that ledger, so the second one resolves what the repair cleared."""
    root = folder or work_dir(spark, "repair-recheck")
    first = cycle_day(spark, base_dir, cycle_date)
    store = open_store(spark, f"{root}/ledger", _t(spark, base_dir, "failure_ledger"))
    run = {"ledger_dir": store.root, "outbox_dir": f"{root}/outbox"}
    daily_reconciliation_run(spark, base_dir, first, **run)
    s, t = _actors(spark, base_dir)
    repaired = _write_read(repair.backfill_missing_only(s, t, KEY), f"{root}/actor_target")
    daily_reconciliation_run(spark, base_dir, first + dt.timedelta(days=1), target=repaired, **run)
    return store.read()


# -- ledger history -----------------------------------------------------------------


def ledger_integrity_check(spark, base_dir):
    """Ledger rows breaking an expectation, one row per reason, written to quarantine."""
    flagged = history.ledger_integrity_check(_t(spark, base_dir, "failure_ledger"))
    return _write_read(flagged, work_dir(spark, "ledger-quarantine"))


def daily_failure_counts(spark, base_dir):
    """Rows per cycle day and stored status."""
    return history.daily_failure_counts(_t(spark, base_dir, "failure_ledger"))


def message_recurrence(spark, base_dir):
    """Per message: first and last day, distinct days and rows."""
    return history.message_recurrence(_t(spark, base_dir, "failure_ledger"))


def failure_streaks(spark, base_dir):
    """Runs of consecutive days with the same message and details."""
    return history.failure_streaks(_t(spark, base_dir, "failure_ledger"))


def stuck_unresolved_failures(spark, base_dir, cycle_date=None):
    """Old Unresolved rows the one-day lookback will not revisit, with why."""
    d = cycle_day(spark, base_dir, cycle_date)
    return history.stuck_unresolved_failures(_t(spark, base_dir, "failure_ledger"), d)


def ledger_status_recompute(spark, base_dir, cycle_date=None):
    """Each row's status as daily cycles would set it, against the stored one."""
    d = cycle_day(spark, base_dir, cycle_date)
    return history.ledger_status_recompute(_t(spark, base_dir, "failure_ledger"), d)


def cycle_findings_diff(spark, base_dir, cycle_date=None):
    """Per message, how the cycle day's findings compare with the day before."""
    d = cycle_day(spark, base_dir, cycle_date)
    return history.cycle_findings_diff(_t(spark, base_dir, "failure_ledger"), d)


def incident_grouping(spark, base_dir):
    """Each row's incident: rows linked by message on adjacent days or by ticket."""
    return history.incident_grouping(_t(spark, base_dir, "failure_ledger"))


# -- repairs ------------------------------------------------------------------------


def target_contract_violations(spark, base_dir):
    """Copy rows breaking the table's declared contract, written to quarantine."""
    bad = repair.target_contract_violations(
        _t(spark, base_dir, "actor_target"), KEY, ["first_name", "last_name", "last_update"],
        {"first_name": 45, "last_name": 45}, (0, 65535))
    return _write_read(bad, work_dir(spark, "target-quarantine"))


def target_dedup_keys(spark, base_dir):
    """The copy with one row per key, the latest updated, written out."""
    out = repair.target_dedup_keys(_t(spark, base_dir, "actor_target"), KEY, "last_update")
    return _write_read(out, work_dir(spark, "target-dedup"))


def target_backfill_append_all(spark, base_dir):
    """The copy with every source row appended under new keys, written out."""
    s, t = _actors(spark, base_dir)
    return _write_read(repair.backfill_append_all(s, t, KEY), work_dir(spark, "backfill-all"))


def target_backfill_missing_only(spark, base_dir):
    """The copy with missing source rows added, written out."""
    s, t = _actors(spark, base_dir)
    return _write_read(repair.backfill_missing_only(s, t, KEY), work_dir(spark, "backfill-missing"))


def touch_on_update(spark, base_dir, run_ts=None):
    """The copy after applying the change feed, restamping only real changes."""
    d = cycle_day(spark, base_dir)
    r = run_ts if run_ts is not None else f"{(d + dt.timedelta(days=1)).isoformat()} 00:00:00"
    out = repair.touch_on_update(_t(spark, base_dir, "actor_target"), _t(spark, base_dir, "actor_changes"),
                                    KEY, NAMES, "last_update", r)
    return _write_read(out, work_dir(spark, "touched-target"))


def target_full_sync_merge(spark, base_dir):
    """The merge plan that makes the copy equal the source; the merge is applied."""
    s, t = _actors(spark, base_dir)
    cols = [*NAMES, "last_update"]
    plan = repair.full_sync_plan(s, t, KEY, cols).checkpoint(eager=True)
    _write_read(repair.apply_full_sync(s, t, plan, KEY), work_dir(spark, "synced-target"))
    return plan


# -- change feed --------------------------------------------------------------------


def _deduped(spark, base_dir):
    return changefeed.change_feed_dedup(_t(spark, base_dir, "actor_changes"))


def change_feed_dedup(spark, base_dir):
    """One row per change, as first delivered."""
    return _deduped(spark, base_dir)


def change_feed_latest_state(spark, base_dir):
    """Per actor, the newest change by event time."""
    return changefeed.change_feed_latest_state(_deduped(spark, base_dir))


def actor_values_as_of(spark, base_dir, as_of="2024-04-15 00:00:00"):
    """Per actor, the values in force at ``as_of``."""
    return changefeed.actor_values_as_of(_deduped(spark, base_dir), as_of)


def change_feed_late_rows(spark, base_dir):
    """Changes behind a one-hour event-time watermark."""
    return changefeed.change_feed_late_rows(_deduped(spark, base_dir))


def actor_history_versions(spark, base_dir):
    """One version per change with its validity interval."""
    return changefeed.actor_history_versions(_deduped(spark, base_dir))


# -- estimates ----------------------------------------------------------------------


def approx_distinct_actors_per_day(spark, base_dir):
    """Distinct actors changed per day, estimated."""
    return sketches.approx_distinct_per_day(_t(spark, base_dir, "actor_changes"), "changed_at", KEY)


def approx_missing_key_count(spark, base_dir):
    """Distinct source keys absent from the copy, from key bitmaps."""
    s, t = _actors(spark, base_dir)
    return sketches.missing_key_count(s, t, KEY)


def approx_replication_lag_quantiles(spark, base_dir):
    """Percentiles of copy-minus-source update lag."""
    s, t = _actors(spark, base_dir)
    return sketches.lag_quantiles(s, t, KEY, "last_update")


def approx_top_changed_actors(spark, base_dir):
    """Actors holding at least 0.75% of all changes."""
    return sketches.heavy_hitters(_t(spark, base_dir, "actor_changes"), KEY, "change_id")


def sampled_mismatch_rate(spark, base_dir):
    """Share of bad source rows, from a uniform sample."""
    s, t = _actors(spark, base_dir)
    return sketches.sampled_mismatch_rate(s, t, KEY, NAMES)


def resolution_likelihood_model(spark, base_dir, cycle_date=None):
    """Today's open failures ranked by their learnt chance to clear."""
    d = cycle_day(spark, base_dir, cycle_date)
    return rank_open_failures(_t(spark, base_dir, "failure_ledger"), d)


# -- streams ------------------------------------------------------------------------

def change_feed_hourly_counts(spark, base_dir, folder=None):
    """Changes and actors per event hour, from a restartable stream."""
    root = folder or work_dir(spark, "hourly-counts")  # the same folder resumes a stopped run
    feed.hourly_counts_stream(spark, table_path(base_dir, "actor_changes"), f"{root}/sink", f"{root}/checkpoint")
    return feed.hourly_counts(spark, f"{root}/sink")


def change_feed_stream_upsert(spark, base_dir, folder=None):
    """The copy after upserting the change feed as a restartable stream."""
    root = folder or work_dir(spark, "stream-upsert")  # the same folder resumes a stopped run
    store = feed.TargetStore(spark, root).create(_t(spark, base_dir, "actor_target"))
    feed.upsert_stream(spark, store, table_path(base_dir, "actor_changes"), f"{root}/checkpoint")
    return store.read().select(KEY, *NAMES, "last_update")


def receipt_stream_writeback(spark, base_dir, folder=None):
    """The ledger after writing created keys back from a restartable response stream."""
    root = folder or work_dir(spark, "receipt-stream")  # the same folder resumes a stopped run
    store = open_store(spark, f"{root}/ledger")
    if store.read().isEmpty():
        store.load(_t(spark, base_dir, "failure_ledger"))
    writeback_stream(spark, ReceiptWriteback(spark, store, root), table_path(base_dir, "ticket_responses"),
                     f"{root}/checkpoint")
    return store.read()


def open_failure_age(spark, base_dir, cycle_date=None):
    """Per open failure, since when its message has failed without a break."""
    d = cycle_day(spark, base_dir, cycle_date)
    return history.open_failure_age(_t(spark, base_dir, "failure_ledger"), d)


def extra_key_check(spark, base_dir, cycle_date=None):
    """The finding that counts keys only the copy has."""
    return checks.extra_key_check(*_actors(spark, base_dir), [KEY], cycle_day(spark, base_dir, cycle_date))


def rule_runtime_report(spark, base_dir):
    """Runs, rows scanned and seconds of each rule on each cycle day."""
    return runtimes.rule_runtime_report(_t(spark, base_dir, "rule_runs"))


# -- following up -------------------------------------------------------------------

def mismatch_loss_trace(spark, base_dir):
    """Per bad source row, where its values got lost between feed and copy."""
    return changefeed.mismatch_loss_trace(*_actors(spark, base_dir), _deduped(spark, base_dir))


def mismatch_patterns(spark, base_dir):
    """What bad source rows have in common, and how much likelier a fault is there."""
    return compare.mismatch_patterns(*_actors(spark, base_dir), KEY, NAMES, "last_update")


def rule_catalog_dry_run(spark, base_dir, cycle_date=None):
    """Each rule run by itself: its number of findings and what ticketing makes of them."""
    rules = rule_catalog_load(spark, base_dir)
    found, failed = checks.try_rules(spark, rules, cycle_day(spark, base_dir, cycle_date), _rule_tables(spark, base_dir))
    return tickets.rule_verdicts(rules, reduce(DataFrame.unionByName, found) if found else None, failed)


def ticket_closure_writeback(spark, base_dir, ledger_dir=None):
    """The ledger with the time when each row's ticket was closed, null while it is open."""
    store = job_store(spark, base_dir, "closures", ledger_dir)
    store.save_closures(tickets.ticket_closures(_t(spark, base_dir, "ticket_history")))
    return store.read_with_closures()


def rekey_repair_run(spark, base_dir):
    """The copy after giving rows under a wrong key their source key back, written out."""
    s, t = _actors(spark, base_dir)
    matches = repair.one_to_one(fuzzy_rekey_match(spark, base_dir), f"source_{KEY}", f"target_{KEY}")
    return _write_read(repair.restore_keys(t, matches, KEY), work_dir(spark, "rekeyed-target"))


def feed_replay_checks(spark, base_dir, end_date=None, days=90):
    """The shipped findings of each of the last ``days`` days, on the copy as it was."""
    end = cycle_day(spark, base_dir, end_date)
    return replay.feed_replay_checks(*_actors(spark, base_dir), _deduped(spark, base_dir), end - dt.timedelta(days=days - 1), end)


def incremental_recheck(spark, base_dir, cycle_date=None, folder=None):
    """Source rows that broke or were mended in the last day, comparing only what changed.

    The first run compares all rows and stores the copy and each row's state under
    ``folder``; the second goes on from there and stores its own."""
    root = folder or work_dir(spark, "recheck")
    d = cycle_day(spark, base_dir, cycle_date)
    before, now = (run_time(day) for day in (d - dt.timedelta(days=1), d))
    s, t = _actors(spark, base_dir)
    changes = _t(spark, base_dir, "actor_changes")
    copy = replay.as_copy(t)
    copy = _write_read(replay.replaced(copy, replay.touched_rows(copy, replay.new_changes(changes, "1970-01-01 00:00:00", before))), f"{root}/first/copy")
    states = _write_read(replay.key_states(s, copy), f"{root}/first/states")

    touched = replay.touched_rows(copy, replay.new_changes(changes, before, now)).checkpoint()
    rechecked = replay.key_states(s.join(touched.select(KEY).distinct(), KEY, "left_semi"), touched).checkpoint()
    _write_read(replay.replaced(copy, touched), f"{root}/second/copy")
    _write_read(replay.replaced(states, rechecked), f"{root}/second/states")
    return rechecked.withColumnRenamed("state", "after").join(states.withColumnRenamed("state", "before"), KEY) \
        .where("before != after").select(KEY, "before", "after")


def ticket_cleanup_run(spark, base_dir, cycle_date=None):
    """Per open ticket, whether to keep or close it; writes a request for each to close."""
    d = cycle_day(spark, base_dir, cycle_date)
    actions = tickets.ticket_cleanup(_t(spark, base_dir, "failure_ledger"), _t(spark, base_dir, "ticket_history"), d).checkpoint()
    _write_read(tickets.cleanup_requests(actions, d), work_dir(spark, "cleanup-outbox"), "json")
    return actions


def request_retry_schedule(spark, base_dir, folder=None):
    """When to send each failed request again, from a restartable stream of responses."""
    root = folder or work_dir(spark, "retries")  # the same folder resumes a stopped run
    retries.follow_requests(spark, table_path(base_dir, "ticket_responses"), root)
    return retries.retry_schedule(spark, root)
