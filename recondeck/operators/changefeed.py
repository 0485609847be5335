"""The change feed that keeps the copy current: redeliveries, latest values,
late arrivals, version history and time travel.

Hot-key plan: one actor may hold a large share of all changes. Per-actor
results are partial aggregates (``max`` of a struct); ordered computations
(version history, late arrivals) range-partition the rows so that sampled
boundaries split a hot actor or a burst, and link neighbouring partitions
through a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recondeck.functions.clock import utc_instant
from recondeck.operators.compare import row_states
from recondeck.operators.repair import final_changes, first_deliveries

VALUES = ("first_name", "last_name")


def change_feed_dedup(changes: DataFrame) -> DataFrame:
    """One row per change_id, from its earliest delivery."""
    return first_deliveries(changes)


def change_feed_latest_state(deduped: DataFrame) -> DataFrame:
    """Per actor, the change with the greatest changed_at, then change_id."""
    f = final_changes(deduped, "actor_id", ("changed_at", "change_id"), VALUES)
    return f.select("actor_id", *VALUES, "changed_at", "change_id")


def actor_values_as_of(deduped: DataFrame, as_of) -> DataFrame:
    """Each actor's values as they stood at ``as_of`` (event time)."""
    t = utc_instant(as_of)
    f = final_changes(deduped.where(F.col("changed_at") <= t), "actor_id", ("changed_at", "change_id"), VALUES)
    return f.select("actor_id", *VALUES, "changed_at")


def change_feed_late_rows(deduped: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Changes whose changed_at is behind the watermark, where the watermark
    is the greatest changed_at of changes ingested strictly earlier, minus
    the allowed lateness.

    The running maximum needs one row per distinct ingestion time, so a bulk
    load under one time is reduced first. Those rows are range-partitioned and
    checkpointed; each partition's running maximum is combined with the maximum
    of all earlier partitions, a table with one row per partition."""
    rows = (deduped.groupBy("ingested_at").agg(F.max("changed_at").alias("changed_at"))
            .repartitionByRange("ingested_at").withColumn("_p", F.spark_partition_id())
            .checkpoint(eager=True))
    per_part = rows.groupBy("_p").agg(F.max("changed_at").alias("_pmax"))
    prior = per_part.select("_p", F.max("_pmax").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    w = Window.partitionBy("_p").orderBy(F.unix_micros("ingested_at")).rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_in", F.max("changed_at").over(w))
    j = within.join(F.broadcast(prior), "_p")
    top = F.greatest(F.col("_in"), F.col("_prior"))
    wm = j.select("ingested_at", (top - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")).alias("watermark"))
    return deduped.join(wm, "ingested_at").select("change_id", "actor_id", "changed_at", "ingested_at", "watermark") \
        .where(F.col("changed_at") < F.col("watermark"))


def actor_history_versions(deduped: DataFrame) -> DataFrame:
    """One version per change with valid_from = changed_at and valid_to =
    changed_at of the actor's next change in (changed_at, change_id) order.

    Rows are range-partitioned on (actor_id, changed_at, change_id), so the
    sampled boundaries split even an actor holding most of the feed, and
    checkpointed. Inside a partition the next change comes from ``lead``; the
    last row of an actor in a partition takes the first row of the next
    non-empty partition when that row belongs to the same actor. The linking
    table has one row per partition."""
    order = ["actor_id", "changed_at", "change_id"]
    rows = (deduped.select("actor_id", "change_id", *VALUES, "changed_at")
            .repartitionByRange(*order).withColumn("_p", F.spark_partition_id())
            .checkpoint(eager=True))
    w = Window.partitionBy("_p", "actor_id").orderBy("changed_at", "change_id")
    rows = rows.withColumn("_next", F.lead("changed_at").over(w))
    firsts = rows.groupBy("_p").agg(F.min(F.struct(*order)).alias("_f"))
    link = firsts.select("_p",
                         F.lead(F.col("_f.actor_id")).over(Window.orderBy("_p")).alias("_next_actor"),
                         F.lead(F.col("_f.changed_at")).over(Window.orderBy("_p")).alias("_next_at"))
    j = rows.join(F.broadcast(link), "_p")
    carry = F.when(F.col("_next_actor") == F.col("actor_id"), F.col("_next_at"))
    return j.select("actor_id", "change_id", *VALUES, F.col("changed_at").alias("valid_from"),
                    F.coalesce("_next", carry).alias("valid_to"))


def mismatch_loss_trace(source: DataFrame, target: DataFrame, deduped: DataFrame) -> DataFrame:
    """For each source row that the copy lacks or has otherwise, where its values
    got lost on the way: ``not_in_feed``, ``not_applied`` (the last change brought
    them), ``overwritten`` (an earlier one did) or ``not_delivered``, with the
    last change that brought them.

    Changes meet the bad rows in an inner join, which can split an actor that holds
    much of the feed, and are reduced to two values per actor before the shuffle."""
    bad = row_states(source, target, ["actor_id"], VALUES).where("state != 'same'")
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_was_{c}"))
    at = F.struct("changed_at", "change_id")
    was = bad.select("actor_id", *[F.col(c).alias(f"_was_{c}") for c in VALUES])
    seen = deduped.join(was, "actor_id").groupBy("actor_id").agg(F.max(at).alias("last"), F.max(F.when(same, at)).alias("match"))
    loss = (F.when(F.col("last").isNull(), "not_in_feed").when(F.col("last") == F.col("match"), "not_applied")
            .when(F.col("match").isNotNull(), "overwritten").otherwise("not_delivered"))
    return bad.join(seen, "actor_id", "left").select("actor_id", F.col("state").alias("reason"), loss.alias("loss"),
                                                    F.col("match.change_id").alias("change_id"))
