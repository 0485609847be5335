"""Reference SQL for the copy as the change feed leaves it at a given time."""

#: The copy (`copy`) after the changes that had arrived by {at}.
COPY_AS_OF = """
won AS (
  SELECT * FROM (SELECT * FROM actor_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ingested_at) = 1)
  WHERE ingested_at <= {at}
  QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY changed_at DESC, change_id DESC) = 1),
copy AS (
  SELECT actor_id, CASE WHEN w.actor_id IS NULL THEN t.first_name ELSE w.first_name END AS first_name,
         CASE WHEN w.actor_id IS NULL THEN t.last_name ELSE w.last_name END AS last_name
  FROM actor_target t FULL JOIN won w USING (actor_id))"""

#: Missing source rows and differing pairs at {at}.
DAY_COUNTS_SQL = "WITH " + COPY_AS_OF + """
SELECT (SELECT count(*) FROM actor_source WHERE actor_id NOT IN (SELECT actor_id FROM copy)),
       (SELECT count(*) FROM actor_source s JOIN copy c USING (actor_id) WHERE s.first_name <> c.first_name OR s.last_name <> c.last_name)"""

#: Each source row's state at {at}.
STATES_SQL = "WITH " + COPY_AS_OF + """
SELECT s.actor_id, CASE WHEN count(c.actor_id) = 0 THEN 'missing'
         WHEN coalesce(bool_or(s.first_name <> c.first_name OR s.last_name <> c.last_name), false) THEN 'different' ELSE 'same' END AS state
FROM actor_source s LEFT JOIN copy c USING (actor_id) GROUP BY s.actor_id"""

#: Source rows whose state on 2024-05-29 isn't that of the day before.
INCREMENTAL_RECHECK_SQL = f"""
SELECT actor_id, b.state AS before, n.state AS after
FROM ({STATES_SQL.format(at="TIMESTAMPTZ '2024-05-28 06:00:00+00'")}) b
JOIN ({STATES_SQL.format(at="TIMESTAMPTZ '2024-05-29 06:00:00+00'")}) n USING (actor_id) WHERE b.state <> n.state"""
