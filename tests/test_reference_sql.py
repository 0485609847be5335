"""Each job at sf0.01 against its reference SQL in DuckDB."""

import os

import pytest

from recondeck.operators import changefeed_sql as C
from recondeck.operators import compare_sql as M
from recondeck.operators import ledger_sql as L
from recondeck.operators import replay_sql as R
from recondeck.operators import tickets_sql as K
from recondeck.plans import jobs
from tests.compare_util import assert_same, duck

CASES = {
    "missing_rows": (jobs.missing_rows, M.MISSING_ROWS_SQL),
    "extra_target_rows": (jobs.extra_target_rows, M.EXTRA_TARGET_ROWS_SQL),
    "mismatched_rows": (jobs.mismatched_rows, M.MISMATCHED_ROWS_SQL),
    "mismatched_rows_null_safe": (jobs.mismatched_rows_null_safe, M.MISMATCHED_ROWS_NULL_SAFE_SQL),
    "column_mismatch_counts": (jobs.column_mismatch_counts, M.COLUMN_MISMATCH_COUNTS_SQL),
    "row_diff_report": (jobs.row_diff_report, M.ROW_DIFF_REPORT_SQL),
    "bucket_checksum_compare": (jobs.bucket_checksum_compare, M.BUCKET_CHECKSUM_COMPARE_SQL),
    "missing_mismatch_by_bucket": (jobs.missing_mismatch_by_bucket, M.MISSING_MISMATCH_BY_BUCKET_SQL),
    "stale_target_rows": (jobs.stale_target_rows, M.STALE_TARGET_ROWS_SQL),
    "rekey_match": (jobs.rekey_match, M.REKEY_MATCH_SQL),
    "missing_check": (jobs.missing_check, M.MISSING_CHECK_SQL),
    "missing_check_any_row": (jobs.missing_check_any_row, M.MISSING_CHECK_ANY_ROW_SQL),
    "mismatch_check": (jobs.mismatch_check, M.MISMATCH_CHECK_SQL),
    "cycle_status_report": (jobs.cycle_status_report, L.CYCLE_STATUS_REPORT_SQL),
    "previous_cycle_failures": (jobs.previous_cycle_failures, L.PREVIOUS_CYCLE_FAILURES_SQL),
    "open_failures": (jobs.open_failures, L.OPEN_FAILURES_SQL),
    "actionable_failures": (jobs.actionable_failures, L.ACTIONABLE_FAILURES_SQL),
    "cleared_failures": (jobs.cleared_failures, L.CLEARED_FAILURES_SQL),
    "cleared_failures_message_only": (jobs.cleared_failures_message_only, L.CLEARED_FAILURES_MESSAGE_ONLY_SQL),
    "cleared_failures_full_lookback": (jobs.cleared_failures_full_lookback, L.CLEARED_FAILURES_FULL_LOOKBACK_SQL),
    "cycle_reset": (jobs.cycle_reset, L.CYCLE_RESET_SQL),
    "resolve_failures": (jobs.resolve_failures, L.RESOLVE_FAILURES_SQL),
    "daily_failure_counts": (jobs.daily_failure_counts, L.DAILY_FAILURE_COUNTS_SQL),
    "message_recurrence": (jobs.message_recurrence, L.MESSAGE_RECURRENCE_SQL),
    "failure_streaks": (jobs.failure_streaks, L.FAILURE_STREAKS_SQL),
    "stuck_unresolved_failures": (jobs.stuck_unresolved_failures, L.STUCK_UNRESOLVED_FAILURES_SQL),
    "ledger_status_recompute": (jobs.ledger_status_recompute, L.LEDGER_STATUS_RECOMPUTE_SQL),
    "cycle_findings_diff": (jobs.cycle_findings_diff, L.CYCLE_FINDINGS_DIFF_SQL),
    "ledger_integrity_check": (jobs.ledger_integrity_check, L.LEDGER_INTEGRITY_CHECK_SQL),
    "ticket_backlog_by_day": (jobs.ticket_backlog_by_day, L.TICKET_BACKLOG_BY_DAY_SQL),
    "ticket_snapshot": (jobs.ticket_snapshot, K.TICKET_SNAPSHOT_SQL),
    "ticket_page_quarantine": (jobs.ticket_page_quarantine, K.TICKET_PAGE_QUARANTINE_SQL),
    "ticket_receipts": (jobs.ticket_receipts, K.TICKET_RECEIPTS_SQL),
    "request_delivery_status": (jobs.request_delivery_status, K.REQUEST_DELIVERY_STATUS_SQL),
    "comment_retry_queue": (jobs.comment_retry_queue, K.COMMENT_RETRY_QUEUE_SQL),
    "duplicate_ticket_summaries": (jobs.duplicate_ticket_summaries, K.DUPLICATE_TICKET_SUMMARIES_SQL),
    "ledger_ticket_consistency": (jobs.ledger_ticket_consistency, K.LEDGER_TICKET_CONSISTENCY_SQL),
    "rule_lookup": (jobs.rule_lookup, K.RULE_LOOKUP_SQL),
    "rule_coverage": (jobs.rule_coverage, K.RULE_COVERAGE_SQL),
    "rule_message_collisions": (jobs.rule_message_collisions, K.RULE_MESSAGE_COLLISIONS_SQL),
    "ticket_match": (jobs.ticket_match, K.TICKET_MATCH_SQL),
    "route_tickets": (jobs.route_tickets, K.ROUTE_TICKETS_SQL),
    "change_feed_dedup": (jobs.change_feed_dedup, C.CHANGE_FEED_DEDUP_SQL),
    "change_feed_latest_state": (jobs.change_feed_latest_state, C.CHANGE_FEED_LATEST_STATE_SQL),
    "actor_values_as_of": (jobs.actor_values_as_of, C.ACTOR_VALUES_AS_OF_SQL),
    "change_feed_late_rows": (jobs.change_feed_late_rows, C.CHANGE_FEED_LATE_ROWS_SQL),
    "actor_history_versions": (jobs.actor_history_versions, C.ACTOR_HISTORY_VERSIONS_SQL),
    "change_feed_hourly_counts": (jobs.change_feed_hourly_counts, C.CHANGE_FEED_HOURLY_COUNTS_SQL),
    "change_feed_stream_upsert": (jobs.change_feed_stream_upsert, C.CHANGE_FEED_STREAM_UPSERT_SQL),
    "touch_on_update": (jobs.touch_on_update, C.TOUCH_ON_UPDATE_SQL),
    "target_contract_violations": (jobs.target_contract_violations, C.TARGET_CONTRACT_VIOLATIONS_SQL),
    "target_backfill_append_all": (jobs.target_backfill_append_all, C.TARGET_BACKFILL_APPEND_ALL_SQL),
    "target_backfill_missing_only": (jobs.target_backfill_missing_only, C.TARGET_BACKFILL_MISSING_ONLY_SQL),
    "target_full_sync_merge": (jobs.target_full_sync_merge, C.TARGET_FULL_SYNC_MERGE_SQL),
    "approx_top_changed_actors": (jobs.approx_top_changed_actors, C.APPROX_TOP_CHANGED_ACTORS_SQL),
    "ledger_append_findings": (jobs.ledger_append_findings, L.LEDGER_APPEND_FINDINGS_SQL),
    "reconciliation_cycle": (jobs.reconciliation_cycle, L.RECONCILIATION_CYCLE_SQL),
    "ledger_table_setup": (jobs.ledger_table_setup, L.LEDGER_TABLE_SETUP_SQL),
    "rule_catalog_load": (jobs.rule_catalog_load, K.RULE_CATALOG_LOAD_SQL),
    "ticket_link_writeback": (jobs.ticket_link_writeback, K.TICKET_LINK_WRITEBACK_SQL),
    "ticket_receipt_writeback_run": (jobs.ticket_receipt_writeback_run, K.TICKET_RECEIPT_WRITEBACK_RUN_SQL),
    "receipt_stream_writeback": (jobs.receipt_stream_writeback, K.RECEIPT_STREAM_WRITEBACK_SQL),
    "source_table_scan": (jobs.source_table_scan, M.SOURCE_TABLE_SCAN_SQL),
    "ticket_create_payloads": (jobs.ticket_create_payloads, K.TICKET_CREATE_PAYLOADS_SQL),
    "ticket_routing_run": (jobs.ticket_routing_run, K.TICKET_ROUTING_RUN_SQL),
    "ticket_comment_payloads": (jobs.ticket_comment_payloads, K.TICKET_COMMENT_PAYLOADS_SQL),
    "ticket_outbox": (jobs.ticket_outbox, K.TICKET_OUTBOX_SQL),
    "shipped_checks": (jobs.shipped_checks, M.SHIPPED_CHECKS_SQL),
    "mismatch_loss_trace": (jobs.mismatch_loss_trace, C.MISMATCH_LOSS_TRACE_SQL),
    "mismatch_patterns": (jobs.mismatch_patterns, M.MISMATCH_PATTERNS_SQL),
    "ticket_closure_writeback": (jobs.ticket_closure_writeback, K.TICKET_CLOSURE_WRITEBACK_SQL),
    "incremental_recheck": (jobs.incremental_recheck, R.INCREMENTAL_RECHECK_SQL),
    "ticket_cleanup_run": (jobs.ticket_cleanup_run, K.TICKET_CLEANUP_SQL),
    "request_retry_schedule": (jobs.request_retry_schedule, K.REQUEST_RETRY_SCHEDULE_SQL),
    "open_failure_age": (jobs.open_failure_age, L.OPEN_FAILURE_AGE_SQL),
}


FOLDERS = ["sf0.01", "odd"]  # odd: a small copy with nulls, repeated rows and repeated keys


@pytest.fixture(scope="module")
def cons():
    return {f: duck(os.path.join(os.environ["TEST_DATA_DIR"], f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, cons, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)), cons[folder], sql)
