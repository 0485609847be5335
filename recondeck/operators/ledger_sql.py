"""Reference SQL (DuckDB dialect) for the ledger reads and reports; the
cycle day is the latest day stored in the ledger."""

_D = "(SELECT max(cycle_date) FROM failure_ledger)"

CYCLE_STATUS_REPORT_SQL = f"SELECT * FROM failure_ledger WHERE cycle_date = {_D}"

PREVIOUS_CYCLE_FAILURES_SQL = f"SELECT * FROM failure_ledger WHERE cycle_date = {_D} - 1"

OPEN_FAILURES_SQL = f"""
SELECT id, failure_message, failure_details, cycle_date FROM failure_ledger
WHERE cycle_date = {_D} AND status = 'Unresolved'
"""

ACTIONABLE_FAILURES_SQL = f"""
SELECT id, failure_message, failure_details, cycle_date FROM failure_ledger
WHERE cycle_date = {_D} AND status = 'Unresolved'
  AND length(failure_message) > 0 AND length(failure_details) > 0
"""

CLEARED_FAILURES_SQL = f"""
SELECT id, failure_message, failure_details FROM failure_ledger p
WHERE p.cycle_date = {_D} - 1 AND NOT EXISTS (
  SELECT 1 FROM failure_ledger t WHERE t.cycle_date = {_D}
    AND t.failure_message = p.failure_message AND t.failure_details = p.failure_details)
"""

CLEARED_FAILURES_MESSAGE_ONLY_SQL = f"""
SELECT id, failure_message, failure_details FROM failure_ledger p
WHERE p.cycle_date = {_D} - 1 AND NOT EXISTS (
  SELECT 1 FROM failure_ledger t WHERE t.cycle_date = {_D} AND t.failure_message = p.failure_message)
"""

CLEARED_FAILURES_FULL_LOOKBACK_SQL = f"""
SELECT id, failure_message, failure_details, cycle_date FROM failure_ledger p
WHERE p.cycle_date < {_D} AND NOT EXISTS (
  SELECT 1 FROM failure_ledger t WHERE t.cycle_date = {_D}
    AND t.failure_message = p.failure_message AND t.failure_details = p.failure_details)
"""

CYCLE_RESET_SQL = f"SELECT * FROM failure_ledger WHERE cycle_date IS DISTINCT FROM {_D}"

RESOLVE_FAILURES_SQL = f"""
SELECT id, failure_message, failure_details, cycle_date,
       CASE WHEN id IN ({CLEARED_FAILURES_SQL.replace('id, failure_message, failure_details', 'id', 1)})
            THEN 'Resolved' ELSE status END AS status, created_at, ticket
FROM failure_ledger
"""

DAILY_FAILURE_COUNTS_SQL = """
SELECT cycle_date, status, count(*) AS rows FROM failure_ledger WHERE cycle_date IS NOT NULL GROUP BY ALL
"""

MESSAGE_RECURRENCE_SQL = """
SELECT failure_message, min(cycle_date) AS first_day, max(cycle_date) AS last_day,
       count(DISTINCT cycle_date) AS days, count(*) AS rows
FROM failure_ledger WHERE failure_message IS NOT NULL GROUP BY failure_message
"""

FAILURE_STREAKS_SQL = """
WITH p AS (SELECT DISTINCT failure_message, failure_details, cycle_date FROM failure_ledger
           WHERE failure_message IS NOT NULL AND failure_details IS NOT NULL AND cycle_date IS NOT NULL),
     g AS (SELECT *, cycle_date - (row_number() OVER (PARTITION BY failure_message, failure_details
                                                      ORDER BY cycle_date))::INT AS grp FROM p)
SELECT failure_message, failure_details, min(cycle_date) AS start_day, max(cycle_date) AS end_day,
       (max(cycle_date) - min(cycle_date) + 1)::INT AS days
FROM g GROUP BY failure_message, failure_details, grp
"""

STUCK_UNRESOLVED_FAILURES_SQL = f"""
SELECT id, cycle_date,
  CASE WHEN EXISTS (SELECT 1 FROM failure_ledger n WHERE n.cycle_date = r.cycle_date + 1
                    AND n.failure_message = r.failure_message AND n.failure_details = r.failure_details)
       THEN 'recurred'
       WHEN NOT EXISTS (SELECT 1 FROM failure_ledger n WHERE n.cycle_date = r.cycle_date + 1) THEN 'no_next_day'
       ELSE 'not_resolved' END AS reason
FROM failure_ledger r
WHERE status = 'Unresolved' AND cycle_date IS NOT NULL AND cycle_date < {_D} - 1
"""

LEDGER_STATUS_RECOMPUTE_SQL = f"""
WITH r AS (
  SELECT id, status AS stored,
    CASE WHEN cycle_date < {_D} THEN
           CASE WHEN EXISTS (SELECT 1 FROM failure_ledger n WHERE n.cycle_date = l.cycle_date + 1
                             AND n.failure_message = l.failure_message AND n.failure_details = l.failure_details)
                THEN 'Unresolved' ELSE 'Resolved' END
         WHEN cycle_date = {_D} THEN 'Unresolved' END AS recomputed
  FROM failure_ledger l)
SELECT id, stored, recomputed, coalesce(stored = recomputed, false) AS agrees FROM r
"""

CYCLE_FINDINGS_DIFF_SQL = f"""
WITH two AS (SELECT * FROM failure_ledger
             WHERE failure_message IS NOT NULL AND cycle_date IN ({_D}, {_D} - 1)),
     c AS (SELECT failure_message, count(*) FILTER (WHERE cycle_date = {_D}) AS rows_d,
                  count(*) FILTER (WHERE cycle_date = {_D} - 1) AS rows_p FROM two GROUP BY 1),
     sd AS (SELECT failure_message, list(DISTINCT failure_details ORDER BY failure_details) AS s FROM two
            WHERE cycle_date = {_D} AND failure_details IS NOT NULL GROUP BY 1),
     sp AS (SELECT failure_message, list(DISTINCT failure_details ORDER BY failure_details) AS s FROM two
            WHERE cycle_date = {_D} - 1 AND failure_details IS NOT NULL GROUP BY 1)
SELECT c.failure_message,
  CASE WHEN rows_p = 0 THEN 'new' WHEN rows_d = 0 THEN 'cleared'
       WHEN coalesce(sd.s, []) = coalesce(sp.s, []) THEN 'recurring' ELSE 'changed' END AS verdict,
  rows_d, rows_p
FROM c LEFT JOIN sd USING (failure_message) LEFT JOIN sp USING (failure_message)
"""

LEDGER_INTEGRITY_CHECK_SQL = """
SELECT id, 'null_message' AS reason FROM failure_ledger WHERE failure_message IS NULL
UNION ALL SELECT id, 'empty_message' FROM failure_ledger WHERE length(failure_message) = 0
UNION ALL SELECT id, 'null_details' FROM failure_ledger WHERE failure_details IS NULL
UNION ALL SELECT id, 'empty_details' FROM failure_ledger WHERE length(failure_details) = 0
UNION ALL SELECT id, 'null_cycle_date' FROM failure_ledger WHERE cycle_date IS NULL
UNION ALL SELECT id, 'bad_status' FROM failure_ledger WHERE status IS NULL OR status NOT IN ('Unresolved', 'Resolved')
UNION ALL SELECT id, 'repeated_finding' FROM failure_ledger l WHERE failure_message IS NOT NULL
  AND failure_details IS NOT NULL AND cycle_date IS NOT NULL AND (
  SELECT count(*) FROM failure_ledger o WHERE o.failure_message = l.failure_message
    AND o.failure_details = l.failure_details AND o.cycle_date = l.cycle_date) > 1
"""

TICKET_BACKLOG_BY_DAY_SQL = """
SELECT cycle_date, count(*) AS open, count(*) FILTER (WHERE length(ticket) > 0) AS ticketed,
       count(*) - count(*) FILTER (WHERE length(ticket) > 0) AS unticketed
FROM failure_ledger WHERE status = 'Unresolved' AND cycle_date IS NOT NULL GROUP BY cycle_date
"""

_NEXT_ID = "(SELECT coalesce(max(id), 0) FROM failure_ledger)"
_RUN_TS = f"CAST({_D} AS TIMESTAMP) + INTERVAL 6 HOUR"

_SHIPPED_FINDINGS = f"""
SELECT 0 AS position, 'Mismatch in reconciliation - Source vs Target' AS failure_message,
       count(*)::VARCHAR || ' Actor(s) missing in sub_actor table' AS failure_details
FROM actor_source s WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = s.actor_id)
HAVING count(*) > 1
UNION ALL
SELECT 1, 'Mismatch in reconciliation - Data Validation between source and target',
       count(*)::VARCHAR || ' Actor(s) with mismatched details between actor and sub_actor tables'
FROM actor_source s LEFT JOIN actor_target t ON s.actor_id = t.actor_id
WHERE s.first_name <> t.first_name OR s.last_name <> t.last_name OR t.actor_id IS NULL
HAVING count(*) > 1
"""

_NEW_ROWS = f"""
SELECT {_NEXT_ID} + row_number() OVER (ORDER BY position) AS id, failure_message, failure_details,
       {_D} AS cycle_date, 'Unresolved' AS status, {_RUN_TS} AS created_at, NULL::VARCHAR AS ticket
FROM ({_SHIPPED_FINDINGS}) f
"""

LEDGER_APPEND_FINDINGS_SQL = f"SELECT * FROM failure_ledger UNION ALL {_NEW_ROWS}"

RECONCILIATION_CYCLE_SQL = f"""
WITH n AS ({_NEW_ROWS})
SELECT id, failure_message, failure_details, cycle_date,
       CASE WHEN cycle_date = {_D} - 1 AND NOT EXISTS (
              SELECT 1 FROM n WHERE n.failure_message = l.failure_message AND n.failure_details = l.failure_details)
            THEN 'Resolved' ELSE status END AS status, created_at, ticket
FROM failure_ledger l WHERE cycle_date IS DISTINCT FROM {_D}
UNION ALL SELECT * FROM n
"""

LEDGER_TABLE_SETUP_SQL = "SELECT * FROM failure_ledger"

OPEN_FAILURE_AGE_SQL = f"""
WITH d AS (SELECT DISTINCT failure_message, cycle_date FROM failure_ledger
           WHERE failure_message IS NOT NULL AND cycle_date IS NOT NULL AND cycle_date <= {_D}),
     g AS (SELECT *, cycle_date - (row_number() OVER (PARTITION BY failure_message ORDER BY cycle_date))::INT AS grp
           FROM d),
     r AS (SELECT failure_message, min(cycle_date) AS failing_since FROM g GROUP BY failure_message, grp
           HAVING max(cycle_date) = {_D})
SELECT l.id, l.failure_message, l.cycle_date, r.failing_since, ({_D} - r.failing_since + 1)::INT AS days_failing
FROM failure_ledger l LEFT JOIN r USING (failure_message)
WHERE l.cycle_date = {_D} AND l.status = 'Unresolved'
"""
