"""Repairs of the copy: contract checks, key deduplication, backfills,
update stamping and a full merge plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recondeck.functions.clock import utc_instant
from recondeck.operators.compare import missing_rows
from recondeck.operators.ledger import assign_ids


def target_contract_violations(target: DataFrame, key: str, not_null: Sequence[str],
                               max_len: dict[str, int], key_range: tuple[int, int]) -> DataFrame:
    """One row per (target row, breached rule): key out of range, repeated
    key (every row of it), null column, or a string longer than its limit
    in Unicode characters."""
    lo, hi = key_range
    rules = [("key_out_of_range", ~F.col(key).between(lo, hi))]
    rules += [(f"null_{c}", F.col(c).isNull()) for c in not_null]
    rules += [(f"long_{c}", F.length(c) > n) for c, n in max_len.items()]
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(r)) for r, cond in rules]),
                       lambda x: x.isNotNull())
    cols = target.columns
    flat = target.select(*cols, F.explode(reasons).alias("reason"))
    repeated = target.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    rep = target.join(repeated, key).select(*cols, F.lit("repeated_key").alias("reason"))
    return flat.unionByName(rep)


def target_dedup_keys(target: DataFrame, key: str, ts: str) -> DataFrame:
    """One row per key: the most recently updated one (a partial aggregate,
    so a hot key is reduced map-side)."""
    others = [c for c in target.columns if c not in (key, ts)]
    g = target.groupBy(key).agg(F.max(F.struct(ts, *others)).alias("_r"))
    return g.select(key, *[F.col(f"_r.{c}").alias(c) for c in target.columns if c != key]).select(*target.columns)


def backfill_append_all(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Append every source row under new keys after the target's largest key,
    in source key order (not idempotent: it duplicates a non-empty target)."""
    k = target.agg(F.max(key)).first()[0] or 0
    new = assign_ids(source, [key], k, id_col="_new_key")
    new = new.drop(key).withColumnRenamed("_new_key", key).select(*target.columns)
    return target.unionByName(new)


def backfill_missing_only(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Add each source row whose key the target lacks; idempotent."""
    return target.unionByName(missing_rows(source, target, [key]).select(*target.columns))


def first_deliveries(changes: DataFrame) -> DataFrame:
    """One row per change_id, from its earliest delivery."""
    cols = [c for c in changes.columns if c not in ("change_id", "ingested_at")]
    g = changes.groupBy("change_id").agg(F.min(F.struct("ingested_at", *cols)).alias("_c"))
    return g.select("change_id", "_c.*").select(*changes.columns)


def final_changes(changes: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the change greatest in ``order`` (a partial aggregate). Each
    change must occur once, or its deliveries be equal."""
    g = changes.groupBy(key).agg(F.max(F.struct(*order, *values)).alias("_c"))
    return g.select(key, *[F.col(f"_c.{c}").alias(c) for c in (*order, *values)])


def touch_on_update(target: DataFrame, changes: DataFrame, key: str, values: Sequence[str],
                    ts_col: str, run_ts, order: Sequence[str] = ("changed_at", "change_id")) -> DataFrame:
    """Apply each key's final change; restamp ``ts_col`` with ``run_ts`` only
    where a value really changes (null-safe). Changes for absent keys are ignored,
    and a change delivered again counts as first delivered."""
    fin = final_changes(first_deliveries(changes), key, order, values).select(key, *[F.col(c).alias(f"_new_{c}") for c in values]) \
        .withColumn("_has", F.lit(True))
    j = target.join(fin, key, "left")
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    changed = F.col("_has") & changed
    out = j.select(key, *[F.when(F.col("_has"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in values],
                   F.when(F.coalesce(changed, F.lit(False)), utc_instant(run_ts))
                   .otherwise(F.col(ts_col)).alias(ts_col))
    return out.select(*target.columns)


def full_sync_plan(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key of either table: insert, delete, update (some target row
    differs null-safely, or the key is repeated) or unchanged."""
    s = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn("_in_s", F.lit(True))
    diff = F.lit(False)
    for c in columns:
        diff = diff | ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    per_t = target.join(s, key, "left").groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col("_in_s").isNotNull()).alias("_both"),
        F.max(diff).alias("_diff"))
    src_keys = source.select(key).distinct().withColumn("_src", F.lit(True))
    j = per_t.join(src_keys, key, "full")
    action = (F.when(F.col("_n").isNull(), "insert").when(F.col("_src").isNull(), "delete")
              .when((F.col("_n") > 1) | F.col("_diff"), "update").otherwise("unchanged"))
    return j.select(key, action.alias("action"))


def apply_full_sync(source: DataFrame, target: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    """The target after the plan: unchanged rows kept, inserts and updates
    taken from the source, deletes dropped."""
    keep = target.join(plan.where(F.col("action") == "unchanged").select(key), key, "left_semi")
    take = source.join(plan.where(F.col("action").isin("insert", "update")).select(key), key, "left_semi")
    return keep.select(*target.columns).unionByName(take.select(*target.columns))


def target_backfill(source: DataFrame, target: DataFrame, key: str, mode: str) -> DataFrame:
    """Repair the copy from the source. ``mode`` must be chosen: ``append_all``
    appends every source row under new keys (not idempotent), ``missing_only``
    adds the source rows whose key the copy lacks, keeping their keys."""
    if mode == "append_all":
        return backfill_append_all(source, target, key)
    if mode == "missing_only":
        return backfill_missing_only(source, target, key)
    raise ValueError(f"unknown backfill mode {mode!r}")


def one_to_one(pairs: DataFrame, source_key: str, target_key: str, rank: str = "distance") -> DataFrame:
    """The pairs that a walk in the order of (rank, source_key, target_key) picks
    when it skips every pair with a key picked before.

    A pair that comes first among all pairs of both its keys is picked by that walk
    whatever happens elsewhere. So each round picks all such pairs at once, everywhere,
    and drops the pairs that they rule out; the first pair left always qualifies, so
    the rounds end. Each round is checkpointed."""
    left, picked = pairs.select(rank, source_key, target_key).checkpoint(), None
    while not left.isEmpty():
        first = F.min(F.struct(rank, source_key, target_key)).alias("_first")
        by_source = left.groupBy(source_key).agg(first).select("_first.*")
        by_target = left.groupBy(target_key).agg(first).select("_first.*")
        now = by_source.intersect(by_target).checkpoint()
        left = (left.join(now.select(source_key), source_key, "left_anti").join(now.select(target_key), target_key, "left_anti")
                .checkpoint())
        picked = now if picked is None else picked.unionByName(now)
    return (pairs.where("false") if picked is None else picked).select(source_key, target_key, rank)


def restore_keys(target: DataFrame, matches: DataFrame, key: str) -> DataFrame:
    """The copy with each matched key replaced by its source key; ``old_<key>``
    holds the key before. All rows of a repeated key move together."""
    found = matches.select(F.col(f"target_{key}").alias(key), F.col(f"source_{key}").alias("_new"))
    moved = target.join(found, key, "left").withColumn(f"old_{key}", F.col(key)).withColumn(key, F.coalesce("_new", key))
    return moved.select(*target.columns, f"old_{key}")
