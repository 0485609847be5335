"""Reference SQL (DuckDB dialect) for the tracker and routing jobs."""

_D = "(SELECT max(cycle_date) FROM failure_ledger)"

_USABLE = """
SELECT page, body::JSON AS j FROM ticket_pages
WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  AND json_type(body::JSON, '$.issues') = 'ARRAY'
"""

TICKET_SNAPSHOT_SQL = f"""
WITH u AS ({_USABLE}),
     e AS (SELECT page, unnest(range(json_array_length(j, '$.issues')::BIGINT)) AS item, j FROM u)
SELECT page, item::INT AS item, json_extract_string(j, '$.issues[' || item || '].key') AS ticket_key,
       json_extract_string(j, '$.issues[' || item || '].fields.summary') AS summary
FROM e
"""

TICKET_PAGE_QUARANTINE_SQL = """
SELECT page, status, CASE WHEN status <> 200 THEN 'status'
  WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'unparseable'
  ELSE 'no_issues' END AS reason
FROM ticket_pages
WHERE status <> 200 OR NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT'
   OR coalesce(json_type(body::JSON, '$.issues'), 'NULL') <> 'ARRAY'
"""

TICKET_RECEIPTS_SQL = """
SELECT summary, kind, status, received_at, status = 201 AS ok,
  CASE WHEN kind = 'create' AND status = 201 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
            AND json_type(body::JSON, '$.key') = 'VARCHAR'
       THEN json_extract_string(body, '$.key') END AS ticket_key
FROM ticket_responses
"""

_CREATED = f"""
SELECT summary, arg_min(ticket_key, received_at) AS ticket_key, min(received_at) AS created_at
FROM ({TICKET_RECEIPTS_SQL}) r WHERE ticket_key IS NOT NULL GROUP BY summary
"""

REQUEST_DELIVERY_STATUS_SQL = """
SELECT summary, kind, count(*) AS attempts, bool_or(status = 201) AS succeeded,
       arg_max(status, (received_at, status)) AS last_status, max(received_at) AS last_received_at
FROM ticket_responses GROUP BY summary, kind
"""

COMMENT_RETRY_QUEUE_SQL = f"""
WITH k AS ({_CREATED})
SELECT k.summary, k.ticket_key,
  (SELECT count(*) FROM ticket_responses r WHERE r.summary = k.summary AND r.kind = 'comment' AND r.status <> 201)
    AS failed_attempts, k.created_at
FROM k WHERE NOT EXISTS (SELECT 1 FROM ticket_responses r WHERE r.summary = k.summary
                         AND r.kind = 'comment' AND r.status = 201)
"""

DUPLICATE_TICKET_SUMMARIES_SQL = f"""
WITH s AS ({TICKET_SNAPSHOT_SQL})
SELECT summary, count(DISTINCT ticket_key) AS tickets, arg_min(ticket_key, (page, item)) AS first_key
FROM s WHERE summary IS NOT NULL GROUP BY summary HAVING count(DISTINCT ticket_key) > 1
"""

LEDGER_TICKET_CONSISTENCY_SQL = f"""
WITH s AS ({TICKET_SNAPSHOT_SQL}),
     r AS (SELECT id, ticket, strftime(cycle_date, '%Y-%m-%d') || ' - ' || failure_message AS summary
           FROM failure_ledger WHERE ticket IS NOT NULL)
SELECT id, ticket, CASE WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.ticket_key = r.ticket) THEN 'unknown_key'
  WHEN EXISTS (SELECT 1 FROM s WHERE s.ticket_key = r.ticket AND s.summary = r.summary) THEN 'ok'
  ELSE 'summary_mismatch' END AS verdict
FROM r
"""

_MESSAGES = "SELECT DISTINCT failure_message FROM failure_ledger WHERE length(failure_message) > 0"

RULE_LOOKUP_SQL = f"""
SELECT m.failure_message, min(r.position) AS position, arg_min(r.rule_id, r.position) AS rule_id
FROM ({_MESSAGES}) m LEFT JOIN check_rules r ON strpos(r.sql_text, m.failure_message) > 0
GROUP BY m.failure_message
"""

RULE_COVERAGE_SQL = f"""
WITH o AS ({RULE_LOOKUP_SQL}),
     c AS (SELECT o.position, count(*) AS n FROM failure_ledger l JOIN o USING (failure_message)
           WHERE o.position IS NOT NULL GROUP BY o.position)
SELECT r.position, r.rule_id, coalesce(c.n, 0) AS ledger_rows FROM check_rules r LEFT JOIN c USING (position)
"""

RULE_MESSAGE_COLLISIONS_SQL = f"""
SELECT m.failure_message, count(*) AS rules, min(r.position) AS first_position
FROM ({_MESSAGES}) m JOIN check_rules r ON strpos(r.sql_text, m.failure_message) > 0
GROUP BY m.failure_message HAVING count(*) >= 2
"""

_OPEN = f"""
SELECT id, failure_message, failure_details, cycle_date FROM failure_ledger
WHERE cycle_date = {_D} AND status = 'Unresolved'
"""

TICKET_MATCH_SQL = f"""
WITH s AS ({TICKET_SNAPSHOT_SQL}),
     f AS (SELECT id, strftime({_D}, '%Y-%m-%d') || ' - ' || failure_message AS summary
           FROM ({_OPEN}) o WHERE failure_message IS NOT NULL)
SELECT f.id, f.summary, (SELECT arg_min(ticket_key, (page, item)) FROM s WHERE s.summary = f.summary) AS ticket_key
FROM f
"""

ROUTE_TICKETS_SQL = f"""
WITH s AS ({TICKET_SNAPSHOT_SQL}),
     f AS (SELECT o.*, strftime({_D}, '%Y-%m-%d') || ' - ' || failure_message AS summary,
                  (SELECT arg_min(sql_text, position) FROM check_rules r
                   WHERE strpos(r.sql_text, o.failure_message) > 0) AS rule_sql,
                  (SELECT arg_min(ticket_key, (page, item)) FROM s WHERE s.summary =
                     strftime({_D}, '%Y-%m-%d') || ' - ' || o.failure_message) AS existing
           FROM ({_OPEN}) o),
     a AS (SELECT *, CASE WHEN NOT (coalesce(length(failure_message) > 0, false) AND coalesce(length(failure_details) > 0, false)) THEN 'skip_incomplete'
                     WHEN rule_sql IS NULL THEN 'skip_no_rule' WHEN existing IS NOT NULL THEN 'link' END AS early
           FROM f),
     firsts AS (SELECT summary, min(id) AS first_id FROM a WHERE early IS NULL GROUP BY summary)
SELECT id, summary,
  coalesce(early, CASE WHEN id = first_id THEN 'create' ELSE 'link_pending' END) AS action,
  CASE WHEN early = 'link' THEN existing END AS ticket_key,
  CASE WHEN early IS NULL OR early = 'link' THEN rule_sql END AS sql_text
FROM a LEFT JOIN firsts USING (summary)
"""

TICKET_CREATE_PAYLOADS_KEYS_SQL = f"""
SELECT id, strftime(cycle_date, '%Y-%m-%d') || ' - ' || failure_message AS summary
FROM ({_OPEN}) o WHERE length(failure_message) > 0 AND length(failure_details) > 0
"""

RULE_CATALOG_LOAD_SQL = "SELECT position, rule_id, sql_text FROM check_rules"

TICKET_LINK_WRITEBACK_SQL = f"""
WITH r AS ({ROUTE_TICKETS_SQL})
SELECT l.id, l.failure_message, l.failure_details, l.cycle_date, l.status, l.created_at,
       CASE WHEN r.action = 'link' AND l.status = 'Unresolved' THEN r.ticket_key ELSE l.ticket END AS ticket
FROM failure_ledger l LEFT JOIN r ON r.id = l.id WHERE l.cycle_date = {_D}
"""

TICKET_RECEIPT_WRITEBACK_RUN_SQL = f"""
WITH r AS ({ROUTE_TICKETS_SQL}), k AS ({_CREATED})
SELECT l.id, l.failure_message, l.failure_details, l.cycle_date, l.status, l.created_at,
       CASE WHEN l.status = 'Unresolved' AND r.action = 'link' THEN r.ticket_key
            WHEN l.status = 'Unresolved' AND r.action IN ('create', 'link_pending') AND k.ticket_key IS NOT NULL
            THEN k.ticket_key ELSE l.ticket END AS ticket
FROM failure_ledger l LEFT JOIN r ON r.id = l.id LEFT JOIN k ON k.summary = r.summary
WHERE l.cycle_date = {_D}
"""

RECEIPT_STREAM_WRITEBACK_SQL = f"""
WITH k AS ({_CREATED})
SELECT l.id, l.failure_message, l.failure_details, l.cycle_date, l.status, l.created_at,
       CASE WHEN l.status = 'Unresolved' AND k.ticket_key IS NOT NULL THEN k.ticket_key ELSE l.ticket END AS ticket
FROM failure_ledger l
LEFT JOIN k ON k.summary = strftime(l.cycle_date, '%Y-%m-%d') || ' - ' || l.failure_message
"""


def _p(text: str) -> str:
    return ("json_object('type', 'paragraph', 'content', "
            f"json_array(json_object('type', 'text', 'text', {text})))")


def _create_body(summary: str, message: str, details: str) -> str:
    text = f"'Failure Details: ' || {details} || chr(10) || chr(10) || 'Failure Message: ' || {message}"
    return ("json_object('fields', json_object('project', json_object('key', 'KAN'), "
            f"'summary', {summary}, 'description', json_object('type', 'doc', 'version', 1, "
            f"'content', json_array({_p(text)})), 'issuetype', json_object('name', 'Feature')))::VARCHAR")


TICKET_CREATE_PAYLOADS_SQL = f"""
WITH a AS (SELECT id, failure_message, failure_details,
                  strftime(cycle_date, '%Y-%m-%d') || ' - ' || failure_message AS summary
           FROM ({_OPEN}) o WHERE length(failure_message) > 0 AND length(failure_details) > 0)
SELECT id, summary, {_create_body('summary', 'failure_message', 'failure_details')} AS payload FROM a
"""

TICKET_ROUTING_RUN_SQL = f"""
WITH r AS ({ROUTE_TICKETS_SQL}), o AS ({_OPEN})
SELECT {_D} AS cycle_date, r.summary, 'create' AS kind,
       {_create_body('r.summary', 'o.failure_message', 'o.failure_details')} AS payload
FROM r JOIN o USING (id) WHERE r.action = 'create'
"""

_COMMENT_BODY = ("json_object('body', json_object('type', 'doc', 'version', 1, 'content', json_array("
                 f"{_p(chr(39) + 'SQL Query check:' + chr(39))}, {_p(chr(39) + '```' + chr(39))}, "
                 f"{_p('r.sql_text')}, {_p(chr(39) + '```' + chr(39))})))::VARCHAR")

TICKET_COMMENT_PAYLOADS_SQL = f"""
WITH r AS ({ROUTE_TICKETS_SQL}), k AS ({_CREATED})
SELECT k.ticket_key, {_COMMENT_BODY} AS payload
FROM r JOIN k USING (summary) WHERE r.action = 'create'
"""

TICKET_OUTBOX_SQL = f"""
WITH r AS ({ROUTE_TICKETS_SQL}), o AS ({_OPEN}), k AS ({_CREATED}),
     ok AS (SELECT DISTINCT summary, kind FROM ticket_responses WHERE status = 201)
SELECT {_D} AS cycle_date, r.summary, 'create' AS kind, NULL::VARCHAR AS ticket_key,
       {_create_body('r.summary', 'o.failure_message', 'o.failure_details')} AS payload
FROM r JOIN o USING (id) WHERE r.action = 'create'
  AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.summary = r.summary AND ok.kind = 'create')
UNION ALL
SELECT {_D}, r.summary, 'comment', k.ticket_key, {_COMMENT_BODY}
FROM r JOIN k USING (summary) WHERE r.action = 'create'
  AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.summary = r.summary AND ok.kind = 'comment')
"""

TICKET_CLOSURE_WRITEBACK_SQL = """
WITH changes AS (
  SELECT DISTINCT ticket, changed_at, history_id, coalesce(to_status = 'Done', false) AS done FROM ticket_history),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT done) OVER (
    PARTITION BY ticket ORDER BY changed_at DESC, history_id DESC ROWS UNBOUNDED PRECEDING) AS later_open FROM changes)
SELECT l.*, c.ticket_closed_at FROM failure_ledger l LEFT JOIN (
  SELECT ticket, min(changed_at) AS ticket_closed_at FROM runs WHERE done AND later_open = 0 GROUP BY ticket) c USING (ticket)"""

TICKET_CLEANUP_SQL = """
WITH still_open AS (
  SELECT ticket FROM ticket_history QUALIFY row_number() OVER (PARTITION BY ticket ORDER BY changed_at DESC, history_id DESC) = 1
    AND to_status IS DISTINCT FROM 'Done'),
rows AS (
  SELECT *, failure_message IN (SELECT failure_message FROM failure_ledger WHERE cycle_date = DATE '2024-05-29'
                                AND failure_message IS NOT NULL) AS failing,
         first_value(ticket) OVER (PARTITION BY failure_message ORDER BY id) AS kept
  FROM failure_ledger WHERE failure_message <> '' AND ticket IN (FROM still_open)),
per_ticket AS (
  SELECT ticket, bool_or(failing AND kept = ticket) AS keep, arg_min(kept, id) FILTER (WHERE failing) AS kept FROM rows GROUP BY ticket)
SELECT ticket, CASE WHEN keep THEN 'keep' WHEN kept IS NOT NULL THEN 'duplicate' ELSE 'close' END AS action,
       CASE WHEN NOT keep THEN kept END AS kept_ticket FROM per_ticket"""

REQUEST_RETRY_SCHEDULE_SQL = """
WITH requests AS (
  SELECT summary, kind, count(*) AS attempts, max({'at': received_at, 'status': status}) AS last
  FROM (SELECT DISTINCT * FROM ticket_responses) GROUP BY summary, kind HAVING NOT coalesce(bool_or(status = 201), false))
SELECT summary, kind, attempts, last.status AS last_status, last.at AS last_received_at,
       CASE WHEN last.status NOT BETWEEN 400 AND 499 OR last.status = 429
            THEN last.at + least(60, pow(2, least(attempts, 30) - 1))::INT * INTERVAL 1 MINUTE END AS next_attempt_at
FROM requests"""
