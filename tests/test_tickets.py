"""Ticket routing, request bodies and write-back. Summaries, rule texts and
ticket keys are invented for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from recondeck.operators import tickets
from recondeck.sources.tracker import ticket_page_quarantine, ticket_receipts, ticket_snapshot
from tests.fixtures import ledger

D = "2024-01-02"


def rules(spark):
    return spark.createDataFrame([
        (0, "r0", "-- checks 'alpha'\nSELECT 'alpha' AS failure_message"),
        (1, "r1", "SELECT 'alpha' AS a, 'beta' AS failure_message, \"q\" -- é ü 中"),
    ], "position BIGINT, rule_id STRING, sql_text STRING")


def pages(spark):
    def issue(k, s):
        return {"id": k, "key": k, "fields": {"summary": s}}
    p0 = json.dumps({"issues": [issue("T-1", "2024-01-02 - alpha"), issue("T-2", "2024-01-02 - alpha")]})
    p1 = json.dumps({"issues": [issue("T-3", "2024-01-01 - beta"), issue("T-4", "2024-01-02 - gamma")]})
    return spark.createDataFrame([(0, 200, p0), (1, 200, p1), (2, 503, "<html>busy</html>"),
                                  (3, 200, '{"issues": [{"key": "T-9"'), (4, 200, '{"total": 0}'),
                                  (5, 200, '{"issues": []}')], "page BIGINT, status INT, body STRING")


def failures(spark):
    return ledger(spark, [
        (1, "alpha", "2 rows", D, "Unresolved", None), (2, "beta", "", D, "Unresolved", None),
        (3, "beta", "3 rows", D, "Unresolved", None), (4, "beta", "5 rows", D, "Unresolved", None),
        (5, "gamma", "2 rows", D, "Unresolved", None), (6, "ALPHA", "2 rows", D, "Unresolved", None),
        (7, None, "2 rows", D, "Unresolved", None), (8, "beta", "3 rows", D, "Resolved", None),
        (9, "beta", "3 rows", "2024-01-01", "Unresolved", None)])


def routes(spark):
    f = failures(spark).where((F.col("cycle_date") == D) & (F.col("status") == "Unresolved")) \
        .select("id", "failure_message", "failure_details", "cycle_date")
    return tickets.route_tickets(f, rules(spark), ticket_snapshot(pages(spark)), D)


def test_routing_cases(spark):
    got = {r.id: (r.action, r.ticket_key, r.sql_text is not None) for r in routes(spark).collect()}
    assert got == {1: ("link", "T-1", True), 2: ("skip_incomplete", None, False), 3: ("create", None, True),
                   4: ("link_pending", None, True), 5: ("skip_no_rule", None, False),
                   6: ("skip_no_rule", None, False), 7: ("skip_incomplete", None, False)}
    first_rule = {r.id: r.sql_text for r in routes(spark).collect()}
    assert first_rule[1].startswith("-- checks")


def test_unusable_pages_are_set_aside(spark):
    q = {r.page: r.reason for r in ticket_page_quarantine(pages(spark)).collect()}
    assert q == {2: "status", 3: "unparseable", 4: "no_issues"}
    assert ticket_snapshot(pages(spark)).count() == 4


def responses(spark, status, body):
    return spark.createDataFrame([("2024-01-02 - beta", "create", status, body, dt.datetime(2024, 1, 2, 7))],
                                 "summary STRING, kind STRING, status INT, body STRING, received_at TIMESTAMP")


def test_receipts_store_keys_and_queue_comments(spark):
    r = routes(spark)
    ok = responses(spark, 201, '{"id": "1", "key": "T-5"}')
    day = failures(spark).where(F.col("cycle_date") == D)
    after = {x.id: x.ticket for x in tickets.receipt_writeback(day, r, ok).collect()}
    assert after[3] == after[4] == "T-5" and after[1] == "T-1" and after[8] is None
    out = tickets.ticket_outbox(r, ok, D).collect()
    assert [(o.kind, o.ticket_key) for o in out] == [("comment", "T-5")]
    bad = responses(spark, 400, '{"errors": ["x"]}')
    after = {x.id: x.ticket for x in tickets.receipt_writeback(day, r, bad).collect()}
    assert after[3] is None and after[4] is None
    out = tickets.ticket_outbox(r, bad, D).collect()
    assert [(o.kind, o.summary) for o in out] == [("create", "2024-01-02 - beta")]
    assert ticket_receipts(ok).first().ticket_key == "T-5"
    assert ticket_receipts(responses(spark, 201, '{"key": 5}')).first().ticket_key is None


def test_payloads_parse_to_the_expected_documents(spark):
    r = routes(spark)
    create = tickets.create_requests(r, "OPS", "Feature").collect()
    assert len(create) == 1
    assert json.loads(create[0].payload) == {"fields": {
        "project": {"key": "OPS"}, "summary": "2024-01-02 - beta",
        "description": {"type": "doc", "version": 1, "content": [
            {"type": "paragraph", "content": [{"type": "text", "text": "Failure Details: 3 rows\n\nFailure Message: beta"}]}]},
        "issuetype": {"name": "Feature"}}}
    ok = responses(spark, 201, '{"key": "T-5"}')
    comment = tickets.comment_requests(r, ok).first()
    texts = [p["content"][0]["text"] for p in json.loads(comment.payload)["body"]["content"]]
    assert texts == ["SQL Query check:", "```", "SELECT 'alpha' AS a, 'beta' AS failure_message, \"q\" -- é ü 中", "```"]


def test_short_messages_are_looked_up(spark):
    msgs = spark.createDataFrame([("al",), ("a",), ("zz",)], "failure_message STRING")
    got = {r.failure_message: r.position for r in tickets.rule_lookup(msgs, rules(spark)).collect()}
    assert got == {"al": 0, "a": 0, "zz": None}


def test_at_most_one_create_per_summary(spark):
    r = routes(spark)
    assert r.where(F.col("action") == "create").groupBy("summary").count().where("count > 1").count() == 0


def test_messages_of_one_and_two_characters_find_their_rule(spark):
    rules = spark.createDataFrame([(1, "a", "SELECT 'é' -- ab"), (2, "b", "SELECT bc")], "position long, rule_id string, sql_text string")
    messages = spark.createDataFrame([(m,) for m in ("é", "bc", "ab", "zz", "b")], "failure_message string")
    got = {r.failure_message: r.position for r in tickets.rule_lookup(messages, rules).collect()}
    assert got == {"é": 1, "bc": 2, "ab": 1, "zz": None, "b": 1}
