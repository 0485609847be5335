"""Reference SQL (DuckDB dialect) for the comparison jobs, over views named
after the tables. Tests run it beside the Spark plans and compare results."""

MISSING_ROWS_SQL = """
SELECT s.* FROM actor_source s
WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = s.actor_id)
"""

EXTRA_TARGET_ROWS_SQL = """
SELECT t.* FROM actor_target t
WHERE NOT EXISTS (SELECT 1 FROM actor_source s WHERE s.actor_id = t.actor_id)
"""

MISMATCHED_ROWS_SQL = """
SELECT s.actor_id, s.first_name, s.last_name, NULL::VARCHAR AS target_first_name,
       NULL::VARCHAR AS target_last_name, 'missing' AS reason
FROM actor_source s WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = s.actor_id)
UNION ALL
SELECT s.actor_id, s.first_name, s.last_name, t.first_name, t.last_name, 'different'
FROM actor_source s JOIN actor_target t ON s.actor_id = t.actor_id
WHERE coalesce(s.first_name <> t.first_name, false) OR coalesce(s.last_name <> t.last_name, false)
"""

MISMATCHED_ROWS_NULL_SAFE_SQL = """
SELECT s.actor_id, s.first_name, s.last_name, NULL::VARCHAR AS target_first_name,
       NULL::VARCHAR AS target_last_name, 'missing' AS reason
FROM actor_source s WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = s.actor_id)
UNION ALL
SELECT s.actor_id, s.first_name, s.last_name, t.first_name, t.last_name, 'different'
FROM actor_source s JOIN actor_target t ON s.actor_id = t.actor_id
WHERE s.first_name IS DISTINCT FROM t.first_name OR s.last_name IS DISTINCT FROM t.last_name
"""

COLUMN_MISMATCH_COUNTS_SQL = """
SELECT 'first_name' AS column_name, count(*) FILTER (WHERE s.first_name <> t.first_name) AS differing
FROM actor_source s JOIN actor_target t USING (actor_id)
UNION ALL
SELECT 'last_name', count(*) FILTER (WHERE s.last_name <> t.last_name)
FROM actor_source s JOIN actor_target t USING (actor_id)
UNION ALL
SELECT '<missing>', count(*) FROM actor_source s
WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = s.actor_id)
"""

ROW_DIFF_REPORT_SQL = """
WITH s AS (SELECT actor_id, count(*) AS n, min(first_name) AS f, min(last_name) AS l,
                  min(last_update) AS u FROM actor_source GROUP BY actor_id),
     t AS (SELECT actor_id, count(*) AS n, min(first_name) AS f, min(last_name) AS l,
                  min(last_update) AS u FROM actor_target GROUP BY actor_id),
     j AS (SELECT coalesce(s.actor_id, t.actor_id) AS actor_id, coalesce(s.n, 0) AS source_rows,
                  coalesce(t.n, 0) AS target_rows,
                  list_filter([CASE WHEN s.f IS DISTINCT FROM t.f THEN 'first_name' END,
                               CASE WHEN s.l IS DISTINCT FROM t.l THEN 'last_name' END,
                               CASE WHEN s.u IS DISTINCT FROM t.u THEN 'last_update' END], lambda x: x IS NOT NULL) AS d
           FROM s FULL JOIN t ON s.actor_id = t.actor_id)
SELECT actor_id, source_rows, target_rows,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
            WHEN target_rows > 1 THEN 'repeated' WHEN len(d) > 0 THEN 'different' ELSE 'same' END AS verdict,
       CASE WHEN target_rows = 1 AND source_rows > 0 AND len(d) > 0 THEN d ELSE []::VARCHAR[] END AS differing_columns
FROM j
"""

BUCKET_CHECKSUM_COMPARE_SQL = """
WITH s AS (SELECT actor_id // 10000 AS bucket, actor_id, first_name, last_name, last_update, count(*) AS n
           FROM actor_source GROUP BY ALL),
     t AS (SELECT actor_id // 10000 AS bucket, actor_id, first_name, last_name, last_update, count(*) AS n
           FROM actor_target GROUP BY ALL),
     j AS (SELECT coalesce(s.bucket, t.bucket) AS bucket, coalesce(s.n, 0) AS sn, coalesce(t.n, 0) AS tn
           FROM s FULL JOIN t ON s.actor_id IS NOT DISTINCT FROM t.actor_id
             AND s.first_name IS NOT DISTINCT FROM t.first_name AND s.last_name IS NOT DISTINCT FROM t.last_name
             AND s.last_update IS NOT DISTINCT FROM t.last_update)
SELECT bucket, sum(sn)::BIGINT AS source_rows, sum(tn)::BIGINT AS target_rows, bool_and(sn = tn) AS same
FROM j GROUP BY bucket
"""

MISSING_MISMATCH_BY_BUCKET_SQL = """
WITH s AS (SELECT *, actor_id // 10000 AS bucket FROM actor_source),
     m AS (SELECT bucket, count(*) AS n FROM s
           WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = s.actor_id) GROUP BY bucket),
     d AS (SELECT s.bucket, count(*) AS n FROM s JOIN actor_target t ON s.actor_id = t.actor_id
           WHERE s.first_name <> t.first_name OR s.last_name <> t.last_name GROUP BY s.bucket)
SELECT b.bucket, b.source_rows, coalesce(m.n, 0) AS missing, coalesce(m.n, 0) + coalesce(d.n, 0) AS mismatched
FROM (SELECT bucket, count(*) AS source_rows FROM s GROUP BY bucket) b
LEFT JOIN m USING (bucket) LEFT JOIN d USING (bucket)
"""

STALE_TARGET_ROWS_SQL = """
SELECT s.actor_id, s.last_update AS source_last_update, t.last_update AS target_last_update
FROM actor_source s JOIN actor_target t ON s.actor_id = t.actor_id WHERE t.last_update < s.last_update
"""

REKEY_MATCH_SQL = """
WITH s AS (SELECT * FROM actor_source x WHERE NOT EXISTS (SELECT 1 FROM actor_target y WHERE y.actor_id = x.actor_id)),
     t AS (SELECT DISTINCT * FROM actor_target x WHERE NOT EXISTS (SELECT 1 FROM actor_source y WHERE y.actor_id = x.actor_id))
SELECT DISTINCT s.actor_id AS source_actor_id, t.actor_id AS target_actor_id, s.first_name, s.last_name
FROM s JOIN t ON s.first_name = t.first_name AND s.last_name = t.last_name
"""

# Screening query for the fuzzy re-key match. DuckDB's levenshtein counts
# UTF-8 bytes; two names within 2 code-point edits are within 8 byte edits,
# so this keeps every true pair, and the exact distance is computed after it.
FUZZY_REKEY_CANDIDATES_SQL = """
WITH s AS (SELECT actor_id, lower(first_name || ' ' || last_name) AS n FROM actor_source x
           WHERE first_name IS NOT NULL AND last_name IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM actor_target y WHERE y.actor_id = x.actor_id)),
     t AS (SELECT DISTINCT actor_id, lower(first_name || ' ' || last_name) AS n FROM actor_target x
           WHERE first_name IS NOT NULL AND last_name IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM actor_source y WHERE y.actor_id = x.actor_id))
SELECT s.actor_id AS source_actor_id, t.actor_id AS target_actor_id, s.n AS source_name, t.n AS target_name
FROM s, t WHERE abs(length(s.n) - length(t.n)) <= 2 AND levenshtein(s.n, t.n) <= 8
"""

MISSING_CHECK_SQL = """
SELECT 'Mismatch in reconciliation - Source vs Target' AS failure_message,
       count(*)::VARCHAR || ' Actor(s) missing in sub_actor table' AS failure_details,
       (SELECT max(cycle_date) FROM failure_ledger) AS cycle_date
FROM actor_source s WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = s.actor_id)
HAVING count(*) > 1
"""

MISSING_CHECK_ANY_ROW_SQL = MISSING_CHECK_SQL.replace("HAVING count(*) > 1", "HAVING count(*) >= 1")

MISMATCH_CHECK_SQL = """
SELECT 'Mismatch in reconciliation - Data Validation between source and target' AS failure_message,
       count(*)::VARCHAR || ' Actor(s) with mismatched details between actor and sub_actor tables' AS failure_details,
       (SELECT max(cycle_date) FROM failure_ledger) AS cycle_date
FROM actor_source s LEFT JOIN actor_target t ON s.actor_id = t.actor_id
WHERE s.first_name <> t.first_name OR s.last_name <> t.last_name OR t.actor_id IS NULL
HAVING count(*) > 1
"""

SOURCE_TABLE_SCAN_SQL = "SELECT actor_id, first_name, last_name, last_update FROM actor_source"

SHIPPED_CHECKS_SQL = f"""
SELECT 0::BIGINT AS position, * FROM ({MISSING_CHECK_SQL})
UNION ALL
SELECT 1::BIGINT, * FROM ({MISMATCH_CHECK_SQL})
"""

MISMATCH_PATTERNS_SQL = r"""
WITH pairs AS (
  SELECT s.actor_id, count(t.actor_id) AS n, coalesce(bool_or(t.first_name <> s.first_name), false) AS f,
         coalesce(bool_or(t.last_name <> s.last_name), false) AS l
  FROM actor_source s LEFT JOIN actor_target t USING (actor_id) GROUP BY s.actor_id),
rows AS (
  SELECT floor(s.actor_id / 10000)::BIGINT AS key_range, date_trunc('hour', s.last_update) AS update_hour,
         regexp_matches(coalesce(s.first_name, '') || coalesce(s.last_name, ''), '[^\x00-\x7F]') AS non_ascii,
         CASE WHEN n = 0 THEN 'missing' WHEN f AND l THEN 'both' WHEN f THEN 'first_name' WHEN l THEN 'last_name' END AS fault
  FROM actor_source s JOIN pairs USING (actor_id)),
patterns AS (
  SELECT key_range, update_hour, non_ascii, grouping(key_range, update_hour, non_ascii) AS free, count(*) AS source_rows,
         unnest(['missing', 'first_name', 'last_name', 'both']) AS fault,
         unnest([count(*) FILTER (WHERE fault = 'missing'), count(*) FILTER (WHERE fault = 'first_name'),
                 count(*) FILTER (WHERE fault = 'last_name'), count(*) FILTER (WHERE fault = 'both')]) AS bad_rows
  FROM rows GROUP BY CUBE (key_range, update_hour, non_ascii))
SELECT fault, p.key_range, p.update_hour, p.non_ascii, p.bad_rows, p.source_rows,
       (p.bad_rows / p.source_rows) / (a.bad_rows / a.source_rows) AS lift
FROM patterns p JOIN (FROM patterns WHERE free = 7) a USING (fault) WHERE p.free < 7 AND p.bad_rows >= 20"""
