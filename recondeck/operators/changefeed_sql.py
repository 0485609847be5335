"""Reference SQL (DuckDB dialect) for the change-feed and repair jobs."""

CHANGE_FEED_DEDUP_SQL = """
SELECT change_id, arg_min(actor_id, ingested_at) AS actor_id, arg_min_null(first_name, ingested_at) AS first_name,
       arg_min_null(last_name, ingested_at) AS last_name, arg_min(changed_at, ingested_at) AS changed_at,
       min(ingested_at) AS ingested_at
FROM actor_changes GROUP BY change_id
"""

CHANGE_FEED_LATEST_STATE_SQL = """
SELECT actor_id, arg_max_null(first_name, (changed_at, change_id, -epoch_us(ingested_at))) AS first_name,
       arg_max_null(last_name, (changed_at, change_id, -epoch_us(ingested_at))) AS last_name, max(changed_at) AS changed_at,
       arg_max(change_id, (changed_at, change_id, -epoch_us(ingested_at))) AS change_id
FROM actor_changes GROUP BY actor_id
"""

ACTOR_VALUES_AS_OF_SQL = """
SELECT actor_id, arg_max_null(first_name, (changed_at, change_id, -epoch_us(ingested_at))) AS first_name,
       arg_max_null(last_name, (changed_at, change_id, -epoch_us(ingested_at))) AS last_name, max(changed_at) AS changed_at
FROM actor_changes WHERE changed_at <= TIMESTAMPTZ '2024-04-15 00:00:00+00' GROUP BY actor_id
"""

CHANGE_FEED_LATE_ROWS_SQL = f"""
WITH d AS ({CHANGE_FEED_DEDUP_SQL}),
     w AS (SELECT *, max(changed_at) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING
                                           AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 1 HOUR AS watermark
           FROM d)
SELECT change_id, actor_id, changed_at, ingested_at, watermark FROM w WHERE changed_at < watermark
"""

ACTOR_HISTORY_VERSIONS_SQL = f"""
WITH d AS ({CHANGE_FEED_DEDUP_SQL})
SELECT actor_id, change_id, first_name, last_name, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY actor_id ORDER BY changed_at, change_id) AS valid_to
FROM d
"""

CHANGE_FEED_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, count(DISTINCT change_id) AS changes,
       count(DISTINCT actor_id) AS actors
FROM actor_changes GROUP BY 1
"""

_WINNERS = """
SELECT actor_id, arg_max_null(first_name, (changed_at, change_id, -epoch_us(ingested_at))) AS f, arg_max_null(last_name, (changed_at, change_id, -epoch_us(ingested_at))) AS l,
       max(changed_at) AS at FROM actor_changes GROUP BY actor_id
"""

CHANGE_FEED_STREAM_UPSERT_SQL = f"""
WITH w AS ({_WINNERS})
SELECT t.actor_id, CASE WHEN w.actor_id IS NULL THEN t.first_name ELSE w.f END AS first_name,
       CASE WHEN w.actor_id IS NULL THEN t.last_name ELSE w.l END AS last_name,
       CASE WHEN w.actor_id IS NULL THEN t.last_update ELSE w.at END AS last_update
FROM actor_target t LEFT JOIN w USING (actor_id)
UNION ALL
SELECT w.actor_id, w.f, w.l, w.at FROM w WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = w.actor_id)
"""

TOUCH_ON_UPDATE_SQL = f"""
WITH w AS ({_WINNERS})
SELECT t.actor_id, CASE WHEN w.actor_id IS NULL THEN t.first_name ELSE w.f END AS first_name,
       CASE WHEN w.actor_id IS NULL THEN t.last_name ELSE w.l END AS last_name,
       CASE WHEN w.actor_id IS NOT NULL AND (t.first_name IS DISTINCT FROM w.f OR t.last_name IS DISTINCT FROM w.l)
            THEN ((SELECT max(cycle_date) FROM failure_ledger) + 1)::TIMESTAMP ELSE t.last_update END AS last_update
FROM actor_target t LEFT JOIN w USING (actor_id)
"""

TARGET_CONTRACT_VIOLATIONS_SQL = """
SELECT *, 'key_out_of_range' AS reason FROM actor_target WHERE actor_id NOT BETWEEN 0 AND 65535
UNION ALL SELECT *, 'repeated_key' FROM actor_target WHERE actor_id IN
  (SELECT actor_id FROM actor_target GROUP BY actor_id HAVING count(*) > 1)
UNION ALL SELECT *, 'null_first_name' FROM actor_target WHERE first_name IS NULL
UNION ALL SELECT *, 'null_last_name' FROM actor_target WHERE last_name IS NULL
UNION ALL SELECT *, 'null_last_update' FROM actor_target WHERE last_update IS NULL
UNION ALL SELECT *, 'long_first_name' FROM actor_target WHERE length(first_name) > 45
UNION ALL SELECT *, 'long_last_name' FROM actor_target WHERE length(last_name) > 45
"""

TARGET_BACKFILL_APPEND_ALL_SQL = """
SELECT * FROM actor_target
UNION ALL
SELECT (SELECT coalesce(max(actor_id), 0) FROM actor_target) + row_number() OVER (ORDER BY actor_id),
       first_name, last_name, last_update FROM actor_source
"""

TARGET_BACKFILL_MISSING_ONLY_SQL = """
SELECT * FROM actor_target
UNION ALL
SELECT * FROM actor_source s WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = s.actor_id)
"""

TARGET_FULL_SYNC_MERGE_SQL = """
WITH k AS (SELECT actor_id FROM actor_source UNION SELECT actor_id FROM actor_target),
     tc AS (SELECT actor_id, count(*) AS n FROM actor_target GROUP BY actor_id),
     d AS (SELECT DISTINCT t.actor_id FROM actor_target t JOIN actor_source s USING (actor_id)
           WHERE t.first_name IS DISTINCT FROM s.first_name OR t.last_name IS DISTINCT FROM s.last_name
              OR t.last_update IS DISTINCT FROM s.last_update)
SELECT k.actor_id, CASE WHEN tc.actor_id IS NULL THEN 'insert'
  WHEN NOT EXISTS (SELECT 1 FROM actor_source s WHERE s.actor_id = k.actor_id) THEN 'delete'
  WHEN tc.n > 1 OR d.actor_id IS NOT NULL THEN 'update' ELSE 'unchanged' END AS action
FROM k LEFT JOIN tc USING (actor_id) LEFT JOIN d USING (actor_id)
"""

APPROX_TOP_CHANGED_ACTORS_SQL = """
WITH c AS (SELECT actor_id, count(DISTINCT change_id) AS n FROM actor_changes GROUP BY actor_id)
SELECT actor_id, n AS changes_estimate FROM c
WHERE n >= 0.0075 * (SELECT count(DISTINCT change_id) FROM actor_changes)
"""

MISMATCH_LOSS_TRACE_SQL = """
WITH changes AS (
  SELECT * FROM actor_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ingested_at) = 1),
bad AS (
  SELECT s.*, CASE WHEN NOT EXISTS (FROM actor_target t WHERE t.actor_id = s.actor_id) THEN 'missing' ELSE 'different' END AS reason
  FROM actor_source s
  WHERE NOT EXISTS (FROM actor_target t WHERE t.actor_id = s.actor_id)
     OR EXISTS (FROM actor_target t WHERE t.actor_id = s.actor_id AND (t.first_name <> s.first_name OR t.last_name <> s.last_name))),
ranked AS (
  SELECT b.actor_id, b.reason, c.change_id,
         c.first_name IS NOT DISTINCT FROM b.first_name AND c.last_name IS NOT DISTINCT FROM b.last_name AS same,
         row_number() OVER (PARTITION BY b.actor_id ORDER BY c.changed_at DESC, c.change_id DESC) AS age
  FROM bad b LEFT JOIN changes c USING (actor_id))
SELECT actor_id, any_value(reason) AS reason,
       CASE WHEN count(change_id) = 0 THEN 'not_in_feed'
            WHEN count(*) FILTER (WHERE change_id IS NOT NULL AND same AND age = 1) > 0 THEN 'not_applied'
            WHEN count(*) FILTER (WHERE change_id IS NOT NULL AND same) > 0 THEN 'overwritten' ELSE 'not_delivered' END AS loss,
       arg_min(change_id, age) FILTER (WHERE change_id IS NOT NULL AND same) AS change_id
FROM ranked GROUP BY actor_id"""
