"""Checks: counts of violating rows turned into dated findings, and the runner
for user-written SQL rules."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recondeck.functions.text import details_text
from recondeck.operators.compare import any_differs, compared, missing_rows
from recondeck.session import work_dir

# Wording of the two shipped checks. Ticket routing and resolution match on
# these texts, so they must stay exactly as written.
MISSING_MESSAGE = "Mismatch in reconciliation - Source vs Target"
MISSING_SUFFIX = " Actor(s) missing in sub_actor table"
MISMATCH_MESSAGE = "Mismatch in reconciliation - Data Validation between source and target"
MISMATCH_SUFFIX = " Actor(s) with mismatched details between actor and sub_actor tables"
SHIPPED_WORDING = (MISSING_MESSAGE, MISSING_SUFFIX), (MISMATCH_MESSAGE, MISMATCH_SUFFIX)

EXTRA_MESSAGE = "Mismatch in reconciliation - Target vs Source"
EXTRA_SUFFIX = " Actor(s) missing in actor table"

#: The reverse check as a rule for the catalog, where ticket routing finds its message.
EXTRA_KEY_RULE = f"""SELECT '{EXTRA_MESSAGE}' AS failure_message,
  CONCAT(COUNT(DISTINCT t.actor_id), '{EXTRA_SUFFIX}') AS failure_details, :cycle_date AS cycle_date
FROM actor_target t LEFT ANTI JOIN actor_source s ON s.actor_id = t.actor_id
HAVING COUNT(DISTINCT t.actor_id) > 1"""


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def violation_summary(count: DataFrame, message: str, suffix: str, cycle_date,
                      min_violations: int = 2, count_col: str = "n") -> DataFrame:
    """Turn a one-row count into zero or one finding: a global aggregate with a
    threshold and no grouping (a single bad row is not reported by default)."""
    d = as_date(cycle_date)
    return count.where(F.col(count_col) >= min_violations).select(
        F.lit(message).alias("failure_message"),
        details_text(F.col(count_col), suffix).alias("failure_details"),
        F.lit(d).alias("cycle_date"))


def missing_count(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    return missing_rows(source.select(*keys), target, keys).agg(F.count(F.lit(1)).alias("n"))


def mismatch_count(source: DataFrame, target: DataFrame, keys: Sequence[str],
                   compare: Sequence[str]) -> DataFrame:
    """Missing source rows plus differing equal-key pairs (nulls never differ)."""
    hits = F.when(F.col("pairs").isNull(), 1).when(any_differs(compare), F.col("pairs"))
    return compared(source, target, keys, compare).agg(F.coalesce(F.sum(hits), F.lit(0)).alias("n"))


def missing_check(source: DataFrame, target: DataFrame, keys: Sequence[str], cycle_date,
                  min_violations: int = 2, message: str = MISSING_MESSAGE,
                  suffix: str = MISSING_SUFFIX) -> DataFrame:
    """Completeness check: one finding counting source rows absent from the target."""
    return violation_summary(missing_count(source, target, keys), message, suffix,
                             cycle_date, min_violations)


def extra_key_check(source: DataFrame, target: DataFrame, keys: Sequence[str], cycle_date,
                    min_violations: int = 2) -> DataFrame:
    """Reverse completeness check: one finding counting distinct keys that only
    the target has."""
    return violation_summary(missing_count(target.select(*keys).distinct(), source, keys), EXTRA_MESSAGE,
                             EXTRA_SUFFIX, cycle_date, min_violations)


def mismatch_check(source: DataFrame, target: DataFrame, keys: Sequence[str],
                   compare: Sequence[str], cycle_date, min_violations: int = 2,
                   message: str = MISMATCH_MESSAGE, suffix: str = MISMATCH_SUFFIX) -> DataFrame:
    """Content check: one finding counting missing rows plus differing pairs."""
    return violation_summary(mismatch_count(source, target, keys, compare), message,
                             suffix, cycle_date, min_violations)


def shipped_checks(source: DataFrame, target: DataFrame, keys: Sequence[str],
                   compare: Sequence[str], cycle_date, min_violations: int = 2) -> DataFrame:
    """Both shipped checks in order, with a ``position`` (0 missing, 1 mismatch).

    The two checks share one join and one aggregate, and ``stack`` turns that
    one row into the two candidate findings."""
    return both_checks(source, target, keys, compare, cycle_date,
                       SHIPPED_WORDING, min_violations)


def both_checks(source: DataFrame, target: DataFrame, keys: Sequence[str], compare: Sequence[str],
                cycle_date, wording: Sequence[tuple[str, str]], min_violations: int = 2) -> DataFrame:
    """The completeness and the content check in the given wording: a message
    and the words after the count, for each of the two."""
    counts = compared(source, target, keys, compare).agg(
        F.count_if(F.col("pairs").isNull()).alias("m"),
        F.coalesce(F.sum(F.when(any_differs(compare), F.col("pairs"))), F.lit(0)).alias("x"))
    return both_findings(counts.withColumn("cycle_date", F.lit(as_date(cycle_date))), wording, min_violations)


def both_findings(counts: DataFrame, wording: Sequence[tuple[str, str]], min_violations: int = 2) -> DataFrame:
    """The findings of each ``cycle_date`` from its numbers of missing rows ``m``
    and of differing pairs ``x``."""
    both = counts.select("cycle_date", F.expr(
        "stack(2, CAST(0 AS BIGINT), m, CAST(1 AS BIGINT), m + x) AS (position, n)"))
    message, suffix = (F.when(F.col("position") == 0, F.lit(first)).otherwise(F.lit(second)) for first, second in zip(*wording))
    return both.where(F.col("n") >= min_violations).select(
        "position", message.alias("failure_message"),
        F.concat(F.col("n").cast("string"), suffix).alias("failure_details"), "cycle_date")


class RuleFailed(RuntimeError):
    """A rule of the catalog could not be parsed, analysed or run."""


def wrap_rule(sql_text: str) -> str:
    """Embed a rule as a subquery on its own lines, so that leading comments,
    CTEs, a trailing line comment and a final semicolon keep working and a command cannot run."""
    return ("SELECT failure_message, failure_details, CAST(cycle_date AS DATE) AS cycle_date FROM (\n"
            f"{_without_end(sql_text)}\n) AS rule_result")


def _without_end(sql_text: str) -> str:
    return re.sub(r";\s*\Z", "", sql_text)


#: Rules in one statement, whose length Spark's parser and planner limit, and statements at a time.
RULES_AT_ONCE, STATEMENTS_AT_ONCE = 20, 6
FINDINGS = "position BIGINT, failure_message STRING, failure_details STRING, cycle_date DATE"


def _one_statement(spark: SparkSession, texts: Mapping[int, str], cycle_date: dt.date) -> DataFrame:
    """The findings of some rules, given by position, as one ``UNION ALL``."""
    parts = [f"SELECT CAST({p} AS BIGINT) AS position, * FROM (\n{wrap_rule(text)}\n)" for p, text in texts.items()]
    return spark.sql("\nUNION ALL\n".join(parts), args={"cycle_date": cycle_date})


def _store_findings(found: DataFrame, path: str) -> None:
    """Write a statement's findings, with text even where its rules all return numbers or nulls."""
    texts = [F.col(c).cast("string").alias(c) for c in ("failure_message", "failure_details")]
    found.select("position", *texts, "cycle_date").hint("rebalance").write.parquet(path)


def _stored_findings(spark: SparkSession, path: str) -> DataFrame:
    """The findings that statements have written to folders of their own under ``path``."""
    return spark.read.schema(FINDINGS).option("recursiveFileLookup", "true").parquet(path)


def _side_by_side(work: Callable, items: Iterable) -> list:
    """``work`` done for each item, a few at a time; the first error ends it."""
    pool = ThreadPoolExecutor(STATEMENTS_AT_ONCE)
    try:
        return list(pool.map(work, items))
    finally:
        pool.shutdown(cancel_futures=True)


def run_checks(spark: SparkSession, rules: DataFrame, cycle_date,
               tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run every rule's SQL with ``:cycle_date`` bound and gather the findings
    as ``(position, failure_message, failure_details, cycle_date)``.

    Only the rule texts reach the driver. A short catalog is one statement, run when
    its findings are read. A longer one is run at once in several, whose findings are
    stored in a new work folder. If a statement fails, each of its rules is analysed
    alone to name the broken one; no findings are returned then."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    d = as_date(cycle_date)
    rows = rules.select("position", "rule_id", "sql_text").orderBy("position").collect()
    if not rows:
        return spark.createDataFrame([], FINDINGS)

    def run(group: Sequence, path: str | None = None) -> DataFrame | None:
        try:
            out = _one_statement(spark, {r["position"]: r["sql_text"] for r in group}, d)
            out.schema  # analysis happens here
            if path is None:
                return out
            _store_findings(out, path)  # and let go of the plan: a long catalog has hundreds
            return None
        except Exception as whole:
            for r in group:
                try:
                    spark.sql(wrap_rule(r["sql_text"]), args={"cycle_date": d}).schema
                except Exception as exc:
                    raise RuleFailed(f"rule {r['rule_id']} at position {r['position']}: {exc}") from exc
            raise RuleFailed(f"rule catalog failed: {whole}") from whole

    if len(rows) <= RULES_AT_ONCE:
        return run(rows)
    path = work_dir(spark, "findings")
    _side_by_side(lambda at: run(rows[at:at + RULES_AT_ONCE], f"{path}/{at}"), range(0, len(rows), RULES_AT_ONCE))
    return _stored_findings(spark, path)


RULE_COLUMNS = {"failure_message", "failure_details", "cycle_date"}


def _broken(error: PySparkException) -> bool:
    """Whether the statement is at fault; a lost cluster has no such condition."""
    return error.getCondition() is not None


def _is_sound(spark: SparkSession, sql_text: str, cycle_date: dt.date) -> bool:
    """Whether the text is one query that returns just the columns of a finding.
    EXPLAIN only parses it, so a command in the text doesn't run."""
    args = {"cycle_date": cycle_date}
    try:
        spark.sql(f"EXPLAIN {sql_text}", args=args)
        columns = spark.sql(f"SELECT * FROM (\n{_without_end(sql_text)}\n) AS rule_result", args=args).columns
        spark.sql(wrap_rule(sql_text), args=args).schema
    except PySparkException as error:
        if _broken(error):
            return False
        raise
    return len(columns) == len(RULE_COLUMNS) and set(columns) == RULE_COLUMNS


def try_rules(spark: SparkSession, rules: DataFrame, cycle_date,
              tables: Mapping[str, DataFrame]) -> tuple[list[DataFrame], set[int]]:
    """Run the catalog so that a failing rule doesn't stop the others: returns the
    findings, stored, and the positions of rules that don't analyse or that fail
    while running. However long the catalog is, its findings are one table in a new work folder.

    Sound rules run together, as many as one statement takes. Only when such a run
    fails is it halved and each half run again, so one failing rule among n costs
    about 2 log n runs, not n."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    d = as_date(cycle_date)
    texts = dict(rules.select("position", "sql_text").collect())
    sound = _side_by_side(lambda p: _is_sound(spark, texts[p], d), texts)
    failed = {p for p, is_sound in zip(texts, sound) if not is_sound}

    path = work_dir(spark, "tried-findings")
    written = []

    def run(group: list[int]) -> None:
        try:
            own = f"{path}/{group[0]}-{len(group)}"
            _store_findings(_one_statement(spark, {p: texts[p] for p in group}, d), own)
            written.append(own)
            return
        except PySparkException as error:
            if not _broken(error):
                raise
        if len(group) == 1:
            failed.update(group)
            return
        run(group[:len(group) // 2])
        run(group[len(group) // 2:])

    todo = sorted(texts.keys() - failed)
    groups = [todo[at:at + RULES_AT_ONCE] for at in range(0, len(todo), RULES_AT_ONCE)]
    _side_by_side(run, groups)
    return [_stored_findings(spark, path)] if written else [], failed
