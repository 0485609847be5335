"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

ACTOR = T.StructType([
    T.StructField("actor_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("last_update", T.TimestampType()),
])

CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LEDGER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("failure_message", T.StringType()),
    T.StructField("failure_details", T.StringType()),
    T.StructField("cycle_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ticket", T.StringType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

FINDINGS = T.StructType([
    T.StructField("failure_message", T.StringType()),
    T.StructField("failure_details", T.StringType()),
    T.StructField("cycle_date", T.DateType()),
])

RULES = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("sql_text", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("summary", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BY_NAME = {
    "actor_source": ACTOR,
    "actor_target": ACTOR,
    "actor_changes": CHANGES,
    "failure_ledger": LEDGER,
    "check_rules": RULES,
    "ticket_pages": PAGES,
    "ticket_responses": RESPONSES,
}
