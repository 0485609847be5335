"""From open failures to ticket requests: rule lookup, ticket matching,
routing, request bodies, the outbox and the write-back of ticket keys.

Tasks never call the tracker: routing writes requests to an outbox and reads
the tracker's answers back as tables, because a retried task would otherwise
create a ticket twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recondeck.functions.payloads import comment_payload, create_payload
from recondeck.functions.text import non_empty, ticket_summary
from recondeck.operators.checks import as_date
from recondeck.schemas import LEDGER_COLUMNS
from recondeck.sources.tracker import created_keys, succeeded

_NON_WORD = r"[^\p{L}\p{N}_]+"
GRAM = 3


def _interior_tokens(msg: Column) -> Column:
    """Tokens of the message bounded by non-word characters on both sides
    inside it; any text containing the message holds them as whole tokens."""
    toks = F.split(msg, _NON_WORD, -1)
    n = F.size(toks)
    return F.when(n > 2, F.slice(toks, 2, n - 2)).otherwise(F.array().cast("array<string>"))


def _grams(text: Column, q: int = GRAM) -> Column:
    return F.when(F.length(text) >= q, F.transform(F.sequence(F.lit(1), F.length(text) - q + 1),
                                                    lambda i: F.substring(text, i, q))) \
        .otherwise(F.array().cast("array<string>"))


def _anchored_matches(messages: DataFrame, rules: DataFrame, pieces) -> tuple[DataFrame, DataFrame]:
    """Match messages to rules through their rarest piece (a token or a
    q-gram). Returns the matches and the messages that have no piece."""
    rule_pieces = rules.select("position",
                               F.explode(F.array_distinct(pieces(F.col("sql_text"), True))).alias("piece")) \
        .where(F.length("piece") > 0)
    freq = rule_pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("freq"))
    msg_pieces = messages.select("failure_message",
                                 F.explode_outer(F.array_distinct(pieces(F.col("failure_message"), False))).alias("piece"))
    no_piece = msg_pieces.where(F.col("piece").isNull() | (F.length("piece") == 0)).select("failure_message").distinct()
    ranked = msg_pieces.where(F.length("piece") > 0).join(freq, "piece", "left") \
        .groupBy("failure_message").agg(
            F.count_if(F.col("freq").isNull()).alias("absent"),
            F.min(F.struct("freq", "piece")).alias("best"))
    anchors = ranked.where(F.col("absent") == 0).select("failure_message", F.col("best.piece").alias("piece"))
    texts = rules.select("position", "rule_id", "sql_text")  # each text travels once, not with every piece
    matches = anchors.join(rule_pieces, "piece").join(texts, "position") \
        .where(F.col("sql_text").contains(F.col("failure_message"))) \
        .select("failure_message", "position", "rule_id", "sql_text")
    return matches, no_piece


def rule_matches(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (message, rule) pair where the rule's text contains the message
    as an exact, case-sensitive substring, comments included.

    No cross join: a message meets only the rules sharing its rarest interior
    token; messages without one use their rarest 3-gram; shorter messages are
    looked up among the distinct characters and pairs of characters of each text."""
    msgs = messages.select("failure_message").where(non_empty(F.col("failure_message"))).distinct()
    by_token, rest = _anchored_matches(
        msgs, rules, lambda c, is_rule: F.split(c, _NON_WORD, -1) if is_rule else _interior_tokens(c))
    by_gram, short = _anchored_matches(rest, rules, lambda c, is_rule: _grams(c))
    grams = rules.select("position", F.explode(F.array_distinct(F.concat(
        _grams(F.col("sql_text"), 1), _grams(F.col("sql_text"), 2)))).alias("failure_message"))
    by_short = short.join(grams, "failure_message").join(rules.select("position", "rule_id", "sql_text"), "position") \
        .select("failure_message", "position", "rule_id", "sql_text")
    return by_token.unionByName(by_gram).unionByName(by_short)


def rule_lookup(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per distinct non-empty message, the rule of smallest position whose
    text contains it (position, rule_id, sql_text null when none does)."""
    msgs = messages.select("failure_message").where(non_empty(F.col("failure_message"))).distinct()
    first = rule_matches(msgs, rules).groupBy("failure_message") \
        .agg(F.min(F.struct("position", "rule_id", "sql_text")).alias("r"))
    return msgs.join(first, "failure_message", "left").select(
        "failure_message", F.col("r.position").alias("position"), F.col("r.rule_id").alias("rule_id"),
        F.col("r.sql_text").alias("sql_text"))


def rule_coverage(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, the ledger rows whose message it is the first rule for."""
    per_msg = ledger.where(non_empty(F.col("failure_message"))).groupBy("failure_message") \
        .agg(F.count(F.lit(1)).alias("n"))
    owner = rule_lookup(per_msg, rules).where(F.col("position").isNotNull())
    counts = per_msg.join(owner, "failure_message").groupBy("position").agg(F.sum("n").alias("ledger_rows"))
    return rules.select("position", "rule_id").join(counts, "position", "left") \
        .select("position", "rule_id", F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"))


def rule_message_collisions(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Messages contained in two or more rules' texts."""
    m = rule_matches(ledger.select("failure_message"), rules)
    return m.groupBy("failure_message").agg(F.count_distinct("position").alias("rules"),
                                            F.min("position").alias("first_position")) \
        .where(F.col("rules") >= 2)


def first_tickets(snapshot: DataFrame) -> DataFrame:
    """Per summary, the first ticket in page-then-item order."""
    return snapshot.where(F.col("summary").isNotNull()).groupBy("summary") \
        .agg(F.min(F.struct("page", "item", "ticket_key")).alias("t")) \
        .select("summary", F.col("t.ticket_key").alias("ticket_key"))


def ticket_match(failures: DataFrame, snapshot: DataFrame, cycle_date) -> DataFrame:
    """Per failure with a message, its summary and the first existing ticket
    with exactly that summary (null when none)."""
    f = failures.where(F.col("failure_message").isNotNull()) \
        .withColumn("summary", ticket_summary(F.lit(cycle_date).cast("date"), F.col("failure_message")))
    return f.join(first_tickets(snapshot), "summary", "left").select("id", "summary", "ticket_key")


def route_tickets(failures: DataFrame, rules: DataFrame, snapshot: DataFrame, cycle_date) -> DataFrame:
    """Decide each failure's action; the first case that applies wins:
    ``skip_incomplete`` (message or details null or empty), ``skip_no_rule``
    (no rule contains the message), ``link`` (a ticket has the summary),
    ``link_pending`` (a row of smaller id with that summary got this far) and
    ``create``. Keeps the failure columns and adds summary, action,
    ticket_key (only for ``link``) and sql_text (null for skips)."""
    f = failures.withColumn("summary", ticket_summary(F.lit(cycle_date).cast("date"), F.col("failure_message")))
    rule = rule_lookup(f, rules).select("failure_message", F.col("sql_text").alias("_rule_sql"))
    j = f.join(rule, "failure_message", "left") \
        .join(first_tickets(snapshot).withColumnRenamed("ticket_key", "_existing"), "summary", "left")
    incomplete = ~(non_empty(F.col("failure_message")) & non_empty(F.col("failure_details")))
    early = (F.when(incomplete, "skip_incomplete").when(F.col("_rule_sql").isNull(), "skip_no_rule")
             .when(F.col("_existing").isNotNull(), "link"))
    j = j.withColumn("_early", early)
    firsts = j.where(F.col("_early").isNull()).groupBy("summary").agg(F.min("id").alias("_first_id"))
    j = j.join(firsts, "summary", "left")
    action = F.coalesce(F.col("_early"),
                        F.when(F.col("id") == F.col("_first_id"), "create").otherwise("link_pending"))
    skipped = F.col("action").startswith("skip")
    return j.withColumn("action", action).select(
        *failures.columns, "summary", "action",
        F.when(F.col("action") == "link", F.col("_existing")).alias("ticket_key"),
        F.when(~skipped, F.col("_rule_sql")).alias("sql_text"))


def create_requests(routes: DataFrame, project_key: str = "KAN", issue_type: str = "Feature") -> DataFrame:
    """One creation body per ``create`` route: (summary, id, payload)."""
    c = routes.where(F.col("action") == "create")
    return c.select("id", "summary", create_payload(F.col("summary"), F.col("failure_message"),
                                                    F.col("failure_details"), project_key, issue_type).alias("payload"))


def create_payload_rows(failures: DataFrame, project_key: str = "KAN", issue_type: str = "Feature") -> DataFrame:
    """The creation body for each failure, titled by its own cycle day."""
    s = ticket_summary(F.col("cycle_date"), F.col("failure_message"))
    return failures.select("id", s.alias("summary"),
                           create_payload(s, F.col("failure_message"), F.col("failure_details"),
                                          project_key, issue_type).alias("payload"))


def comment_requests(routes: DataFrame, responses: DataFrame) -> DataFrame:
    """For each summary routed ``create`` that now has a created key, the
    comment quoting its rule's SQL: (summary, ticket_key, payload)."""
    c = routes.where(F.col("action") == "create").select("summary", "sql_text")
    return c.join(created_keys(responses).select("summary", "ticket_key"), "summary") \
        .select("summary", "ticket_key", comment_payload(F.col("sql_text")).alias("payload"))


def ticket_outbox(routes: DataFrame, responses: DataFrame, cycle_date,
                  project_key: str = "KAN", issue_type: str = "Feature") -> DataFrame:
    """The day's outgoing requests: creates without a successful create
    response, and comments for new tickets without a successful comment."""
    d = F.lit(cycle_date).cast("date")
    creates = create_requests(routes, project_key, issue_type) \
        .join(succeeded(responses, "create"), "summary", "left_anti") \
        .select(d.alias("cycle_date"), "summary", F.lit("create").alias("kind"),
                F.lit(None).cast("string").alias("ticket_key"), "payload")
    comments = comment_requests(routes, responses).join(succeeded(responses, "comment"), "summary", "left_anti") \
        .select(d.alias("cycle_date"), "summary", F.lit("comment").alias("kind"), "ticket_key", "payload")
    return creates.unionByName(comments)


def link_writeback(day_rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Store each ``link`` route's key on its Unresolved ledger row."""
    links = routes.where(F.col("action") == "link").select("id", F.col("ticket_key").alias("_key"))
    j = day_rows.join(links, "id", "left")
    hit = F.col("_key").isNotNull() & (F.col("status") == "Unresolved")
    return j.withColumn("ticket", F.when(hit, F.col("_key")).otherwise(F.col("ticket"))).select(*LEDGER_COLUMNS)


def receipt_writeback(day_rows: DataFrame, routes: DataFrame, responses: DataFrame) -> DataFrame:
    """Store link keys, and each summary's newly created key on its
    ``create`` and ``link_pending`` rows, on Unresolved rows only."""
    keys = created_keys(responses).select("summary", F.col("ticket_key").alias("_new"))
    r = routes.select("id", "summary", "action", F.col("ticket_key").alias("_link")).join(keys, "summary", "left")
    new_key = (F.when(F.col("action") == "link", F.col("_link"))
               .when(F.col("action").isin("create", "link_pending"), F.col("_new")))
    r = r.select("id", new_key.alias("_key"))
    j = day_rows.join(r, "id", "left")
    hit = F.col("_key").isNotNull() & (F.col("status") == "Unresolved")
    return j.withColumn("ticket", F.when(hit, F.col("_key")).otherwise(F.col("ticket"))).select(*LEDGER_COLUMNS)


def duplicate_ticket_summaries(snapshot: DataFrame) -> DataFrame:
    """Summaries held by more than one distinct ticket key."""
    s = snapshot.where(F.col("summary").isNotNull())
    return s.groupBy("summary").agg(F.count_distinct("ticket_key").alias("tickets"),
                                    F.min(F.struct("page", "item", "ticket_key")).alias("f")) \
        .where(F.col("tickets") > 1).select("summary", "tickets", F.col("f.ticket_key").alias("first_key"))


def ledger_ticket_consistency(ledger: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each stored ticket key against the search: unknown_key, ok or summary_mismatch."""
    rows = ledger.where(F.col("ticket").isNotNull()) \
        .select("id", "ticket", ticket_summary(F.col("cycle_date"), F.col("failure_message")).alias("summary"))
    known = snapshot.select(F.col("ticket_key").alias("ticket")).distinct().withColumn("_known", F.lit(True))
    exact = snapshot.select(F.col("ticket_key").alias("ticket"), "summary").distinct().withColumn("_ok", F.lit(True))
    j = rows.join(known, "ticket", "left").join(exact, ["ticket", "summary"], "left")
    verdict = F.when(F.col("_known").isNull(), "unknown_key").when(F.col("_ok"), "ok").otherwise("summary_mismatch")
    return j.select("id", "ticket", verdict.alias("verdict"))


def ticket_backlog_by_day(ledger: DataFrame) -> DataFrame:
    """Per cycle day, open failures with and without a linked ticket."""
    o = ledger.where((F.col("status") == "Unresolved") & F.col("cycle_date").isNotNull())
    g = o.groupBy("cycle_date").agg(F.count(F.lit(1)).alias("open"),
                                    F.count_if(non_empty(F.col("ticket"))).alias("ticketed"))
    return g.select("cycle_date", "open", "ticketed", (F.col("open") - F.col("ticketed")).alias("unticketed"))


def rule_verdicts(rules: DataFrame, findings: DataFrame | None, failed: set[int]) -> DataFrame:
    """What ticketing would make of each rule's findings: ``fails``, ``no_finding``,
    ``incomplete`` (no message or details), ``no_rule`` (no rule's text holds the
    message), ``other_rule`` (another rule's text holds it first) or ``ok``."""
    rules = rules.select("position", "rule_id", "sql_text")
    if findings is None:
        findings = rules.select("position", F.lit("").alias("failure_message"), F.lit("").alias("failure_details")).where("false")
    owner = rule_lookup(findings, rules).select("failure_message", F.col("position").alias("owner"))
    complete = F.coalesce(non_empty(F.col("failure_message")) & non_empty(F.col("failure_details")), F.lit(False))
    counts = findings.join(owner, "failure_message", "left").groupBy("position").agg(
        F.count("*").alias("findings"), F.max(~complete).alias("incomplete"), F.max(F.col("owner").isNull()).alias("unknown"),
        F.max(F.coalesce(F.col("owner") != F.col("position"), F.lit(False))).alias("other"))
    fails = F.col("position").isin(sorted(failed)) if failed else F.lit(False)
    verdict = (F.when(fails, "fails").when(F.col("findings").isNull(), "no_finding").when(F.col("incomplete"), "incomplete")
               .when(F.col("unknown"), "no_rule").when(F.col("other"), "other_rule").otherwise("ok"))
    return rules.join(counts, "position", "left").select(
        "position", "rule_id", F.when(~fails, F.coalesce("findings", F.lit(0))).alias("findings"), verdict.alias("verdict"))


def ticket_closures(changes: DataFrame) -> DataFrame:
    """When each closed ticket was closed: the first change of the unbroken run of
    ``Done`` that its history ends with.

    Two small aggregates, both reduced before the shuffle: the last change that left
    the ticket open, then the first ``Done`` after it. Repeated changes alter neither."""
    at, done = F.struct("changed_at", "history_id"), F.coalesce(F.col("to_status") == "Done", F.lit(False))
    last_open = changes.where(~done).groupBy("ticket").agg(F.max(at).alias("open"))
    closing = changes.where(done).join(last_open, "ticket", "left").where(F.col("open").isNull() | (at > F.col("open")))
    return closing.groupBy("ticket").agg(F.min("changed_at").alias("ticket_closed_at"))


def ticket_cleanup(ledger: DataFrame, changes: DataFrame, cycle_date) -> DataFrame:
    """What to do with each open ticket that the ledger names: ``keep`` one for each
    failure of the cycle day, its first; ``duplicate`` for the others of such failures, with
    the kept ticket; ``close`` those whose failures no longer occur.

    Rows merge to one for each message and ticket before anything is joined."""
    last = changes.groupBy("ticket").agg(F.max(F.struct("changed_at", "history_id", "to_status")).alias("last"))
    still_open = last.where(~F.coalesce(F.col("last.to_status") == "Done", F.lit(False))).select("ticket")
    named = ledger.where(non_empty(F.col("failure_message"))).groupBy("failure_message", "ticket").agg(F.min("id").alias("id"))
    named = named.join(still_open, "ticket")
    failing = ledger.where(F.col("cycle_date") == F.lit(as_date(cycle_date))).select("failure_message").distinct()
    kept = named.join(failing, "failure_message").groupBy("failure_message").agg(F.min_by("ticket", "id").alias("kept"))
    per_ticket = named.join(kept, "failure_message", "left").groupBy("ticket").agg(
        F.max(F.coalesce(F.col("kept") == F.col("ticket"), F.lit(False))).alias("keep"),
        F.min(F.when(F.col("kept").isNotNull(), F.struct("id", "kept"))).alias("first"))
    action = F.when(F.col("keep"), "keep").when(F.col("first").isNotNull(), "duplicate").otherwise("close")
    return per_ticket.select("ticket", action.alias("action"), F.when(action == "duplicate", F.col("first.kept")).alias("kept_ticket"))


def cleanup_requests(actions: DataFrame, cycle_date) -> DataFrame:
    """One request for each ticket to close, naming the one that stays."""
    text = F.when(F.col("action") == "duplicate", F.concat(F.lit("Duplicate of "), "kept_ticket")).otherwise("The failure no longer occurs")
    payload = F.to_json(F.struct(F.col("ticket").alias("key"), F.lit("Done").alias("status"), text.alias("comment")))
    return actions.where("action != 'keep'").select(F.lit(as_date(cycle_date)).alias("cycle_date"), "ticket", "action", payload.alias("payload"))
