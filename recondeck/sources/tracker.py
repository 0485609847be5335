"""Issue-tracker traffic as tables: search pages and request responses.

Bodies are parsed with ``try_parse_json`` into VARIANT values on the
executors, so a truncated or HTML body becomes a classified row instead of
failing the job or, worse, looking like an empty search result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _json(body: Column) -> Column:
    return F.try_parse_json(body)


def _is_object(body: Column) -> Column:
    return _json(body).isNotNull() & body.rlike(r"^\s*\{")


def _issues(body: Column) -> Column:
    return F.try_variant_get(_json(body), "$.issues", "array<variant>")


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Every page with ``reason``: null for a usable page, else the first of
    ``status`` (not 200), ``unparseable`` (not a JSON object) and
    ``no_issues`` (no array field ``issues``)."""
    body = F.col("body")
    reason = (F.when(F.col("status") != 200, "status")
              .when(~F.coalesce(_is_object(body), F.lit(False)), "unparseable")
              .when(_issues(body).isNull(), "no_issues"))
    return pages.select("page", "status", "body", reason.alias("reason"))


def ticket_page_quarantine(pages: DataFrame) -> DataFrame:
    return page_verdicts(pages).where(F.col("reason").isNotNull()).select("page", "status", "reason")


def ticket_snapshot(pages: DataFrame) -> DataFrame:
    """One row per listed issue of a usable page: page, item (0-based place in
    the array), ticket_key and summary, in page-then-item order."""
    usable = page_verdicts(pages).where(F.col("reason").isNull())
    items = usable.select("page", F.posexplode(_issues(F.col("body"))).alias("item", "issue"))
    return items.select(
        "page", F.col("item").cast("int").alias("item"),
        F.try_variant_get("issue", "$.key", "string").alias("ticket_key"),
        F.try_variant_get("issue", "$.fields.summary", "string").alias("summary"))


def ticket_receipts(responses: DataFrame) -> DataFrame:
    """One receipt per response: ``ok`` is status 201; ``ticket_key`` is the
    string ``key`` of a successful create's JSON object body, else null."""
    body = F.col("body")
    key = F.try_variant_get(_json(body), "$.key", "variant")
    string_key = F.when(F.schema_of_variant(key) == "STRING", F.try_variant_get(_json(body), "$.key", "string"))
    created = (F.col("kind") == "create") & (F.col("status") == 201) & F.coalesce(_is_object(body), F.lit(False))
    return responses.select("summary", "kind", "status", "received_at",
                            (F.col("status") == 201).alias("ok"),
                            F.when(created, string_key).alias("ticket_key"))


def created_keys(responses: DataFrame) -> DataFrame:
    """Per summary, the key of its earliest-received successful create that
    carries a string key (``summary, ticket_key, created_at``); later
    successes never replace it. A partial aggregate, so a hot summary is
    reduced map-side."""
    r = ticket_receipts(responses).where(F.col("ticket_key").isNotNull())
    first = r.groupBy("summary").agg(F.min(F.struct("received_at", "ticket_key")).alias("m"))
    return first.select("summary", F.col("m.ticket_key").alias("ticket_key"),
                        F.col("m.received_at").alias("created_at"))


def succeeded(responses: DataFrame, kind: str) -> DataFrame:
    """Distinct summaries with a status 201 response of ``kind``."""
    return responses.where((F.col("kind") == kind) & (F.col("status") == 201)).select("summary").distinct()


def request_delivery_status(responses: DataFrame) -> DataFrame:
    """Per (summary, kind): attempts, whether one succeeded, and the latest
    outcome (ties on time broken by the greatest status)."""
    g = responses.groupBy("summary", "kind").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == 201).alias("succeeded"),
        F.max(F.struct("received_at", "status")).alias("last"))
    return g.select("summary", "kind", "attempts", "succeeded",
                    F.col("last.status").alias("last_status"),
                    F.col("last.received_at").alias("last_received_at"))


def comment_retry_queue(responses: DataFrame) -> DataFrame:
    """Created tickets whose SQL comment never succeeded, with the number of
    failed comment attempts."""
    keys = created_keys(responses)
    ok_comments = succeeded(responses, "comment")
    failed = (responses.where((F.col("kind") == "comment") & (F.col("status") != 201))
              .groupBy("summary").agg(F.count(F.lit(1)).alias("failed_attempts")))
    return (keys.join(ok_comments, "summary", "left_anti").join(failed, "summary", "left")
            .select("summary", "ticket_key", F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"),
                    "created_at"))
