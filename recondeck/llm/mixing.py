"""Mixing sources to target weights.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the
natural mixture, 0 gives all sources the same weight. The exponent is found by
bisection. Weights become whole documents: each source's documents lie in blocks,
and every epoch takes the blocks in a new permutation until its budget is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recondeck.llm.common import saved

#: How often a source may be repeated; blocks in a source.
MAX_REPEATS, BLOCKS = 1.5, 256


def solve_exponent(sources: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> float:
    """The smallest exponent from 0 to 1 under which no source is read more than
    `max_repeats` times as often as the least read one, or, if `entropy` is given,
    the one whose weights have that entropy in nats. `sources` has `tokens`."""
    share = F.col("tokens") / F.lit(sources.agg(F.sum("tokens")).first()[0] or 1)
    low, high = 0.0, 1.0
    for _ in range(4):  # 32 parts a time, so one pass does five halvings
        tries = [low + (high - low) * i / 32 for i in range(33)]
        sums = []
        for x in tries:
            weight = F.pow(share, F.lit(x))
            sums += ([F.sum(weight), F.sum(weight * F.log(share))] if entropy is not None else
                     [F.max(weight / share), F.min(weight / share)])
        got = sources.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        pairs = list(zip(got[::2], got[1::2]))
        if pairs[0][0] is None:
            return 1.0
        if entropy is not None:
            fits = [_entropy(x, *p) <= entropy for x, p in zip(tries, pairs)]
        else:
            fits = [a <= b * max_repeats * (1 + 1e-9) for a, b in pairs]
        first = fits.index(True) if True in fits else 32
        low, high = tries[max(0, first - 1)], tries[first]
    return high


def _entropy(exponent: float, total: float, weighted_log: float) -> float:
    from math import log
    return log(total) - exponent * weighted_log / total


def mixing_plan(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                budget: int | None = None, seed: int = 1) -> DataFrame:
    """Which blocks of each source every epoch reads, and in which turn: source,
    block, epoch (from 0), turn (from 1).

    `budget` is the number of tokens (words) to deal out; without it, it is the
    smallest for which every document is used at least once. Each epoch has its own
    permutation of a source's blocks, and the last one ends where the source's share
    of the budget is used. Blocks are whole, so a source's tokens can differ from its
    weight by one block."""
    blocks = saved(docs.groupBy("source", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).alias("block")).agg(
        F.sum(F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")).cast("double")).alias("tokens")), "mix-blocks")
    sources = saved(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    exponent = solve_exponent(sources, max_repeats, entropy)
    raised = F.pow(F.col("tokens"), F.lit(exponent))
    total, scale = sources.agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
    per_weight = scale if budget is None else budget / (total or 1)
    epochs = sources.select(F.col("source").alias("_source"), (raised * per_weight / F.col("tokens")).alias("epochs"),
                            F.col("tokens").alias("all"))
    dealt = blocks.join(epochs, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.floor(F.col("epochs") + 1e-9).cast("int"))))
    permuted = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed + 1)), "block")
    before = F.sum("tokens").over(permuted) - F.col("tokens") / 2
    return dealt.select("source", "block", "epoch", F.row_number().over(permuted).alias("turn"),
                        (before < (F.col("epochs") - F.col("epoch") - 1e-9) * F.col("all")).alias("partly"),
                        (F.col("epoch") + 1 <= F.col("epochs") + 1e-9).alias("wholly")).where(
        "wholly or partly").drop("partly", "wholly")


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                budget: int | None = None, seed: int = 1) -> DataFrame:
    """`docs` with each row as often as its block is used, with the `epoch` from 0 and
    the block's `turn` in it from 1: rows sorted by both are in training order.

    A null source is a source of its own; null and empty texts count as one
    token. Columns `epoch` and `turn` of `docs` are replaced."""
    plan = saved(mixing_plan(docs, max_repeats, entropy, budget, seed).groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.struct("epoch", "turn"))).alias("uses")), "mix-plan").toDF("_source", "_block", "_uses")
    keyed = docs.drop("epoch", "turn").withColumn("_at", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)))
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_at") == F.col("_block")))
            .select("*", F.inline("_uses")).drop("_at", "_source", "_block", "_uses"))
