"""Estimates from compact summaries: distinct counts, key-set differences,
quantiles, heavy hitters and a sampling audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recondeck.operators.compare import any_differs, missing_rows, pairs

# Sample size for an absolute error of 0.005 at 99% confidence in the worst
# case p = 0.5: 2.576^2 * 0.25 / 0.005^2 = 66,358, rounded up.
AUDIT_SAMPLE = 70_000


def approx_distinct_per_day(df: DataFrame, ts: str, key: str, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ distinct count of ``key`` per UTC day of ``ts``; with
    ``rsd`` 0.004 the estimate is within 2% with well over 99% probability."""
    return df.groupBy(F.to_date(ts).alias("day")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("actors_estimate"))


def missing_key_count(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Distinct source keys absent from the target, from per-bucket bitmaps
    of both key sets (32,768 keys per 4 KB bitmap) built map-side and OR-ed
    after a shuffle of bitmaps only: |S \\ T| = |S u T| - |T|, exactly."""
    b, p = F.expr(f"bitmap_bucket_number({key})"), F.expr(f"bitmap_bit_position({key})")
    s = source.select(b.alias("b"), p.alias("p"), F.lit(True).alias("in_s"))
    t = target.select(b.alias("b"), p.alias("p"), F.lit(False).alias("in_s"))
    per = s.unionByName(t).groupBy("b").agg(
        F.expr("bitmap_construct_agg(CASE WHEN in_s THEN p END)").alias("bs"),
        F.expr("bitmap_construct_agg(CASE WHEN NOT in_s THEN p END)").alias("bt"),
        F.expr("bitmap_construct_agg(p)").alias("bu"))
    counts = per.select(F.expr("coalesce(bitmap_count(bs), 0)").alias("ns"),
                        F.expr("coalesce(bitmap_count(bt), 0)").alias("nt"),
                        F.expr("coalesce(bitmap_count(bu), 0)").alias("nu"))
    return counts.agg((F.sum("nu") - F.sum("nt")).cast("double").alias("missing_estimate"),
                      F.sum("ns").cast("double").alias("source_keys_estimate"))


def lag_quantiles(source: DataFrame, target: DataFrame, key: str, ts: str,
                  quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles (rank error 1/accuracy) of target ts minus source ts, in seconds."""
    j = pairs(source.select(key, ts), target, [key], [ts])
    lag = ((F.unix_micros(F.col(f"target_{ts}")) - F.unix_micros(F.col(ts))) / F.lit(1e6)).alias("lag")
    qs = F.array(*[F.lit(q) for q in quantiles])
    r = j.select(lag).agg(F.percentile_approx("lag", qs, accuracy).alias("v"))
    return r.select(F.posexplode("v").alias("i", "lag_seconds")) \
        .select(F.element_at(qs, F.col("i") + 1).alias("quantile"), "lag_seconds")


def heavy_hitters(changes: DataFrame, key: str, ident: str, share: float = 0.0075) -> DataFrame:
    """Keys holding at least ``share`` of all distinct ``ident`` values, with
    exact counts (distinct first, then a partial aggregate per key)."""
    per = changes.select(ident, key).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("changes_estimate"))
    total = per.agg(F.sum("changes_estimate")).first()[0] or 0
    return per.where(F.col("changes_estimate") >= F.lit(share * total))


def sampled_mismatch_rate(source: DataFrame, target: DataFrame, key: str, compare: Sequence[str],
                          sample_size: int = AUDIT_SAMPLE, seed: int = 17) -> DataFrame:
    """Share of source rows missing from the target or differing from a
    target row of the same key, measured on a uniform Bernoulli sample. The
    sample is checkpointed so a retried task cannot draw other rows."""
    n = source.count()
    s = source.select(key, *compare).sample(fraction=min(1.0, sample_size / max(n, 1)), seed=seed).checkpoint(eager=True)
    # The sample holds about sample_size rows whatever the table size, so its
    # keys may be broadcast: the copy is filtered while it is scanned and only
    # rows of sampled keys take part in the joins.
    near = target.join(F.broadcast(s.select(key).distinct()), key, "left_semi")
    missing = missing_rows(s.select(key), near, [key]).select(key)
    diff = pairs(s, near, [key], compare).where(any_differs(compare)).select(key)
    flags = s.select(key, F.lit(0).alias("bad")).unionByName(bad_keys(missing, diff))
    return flags.groupBy(key).agg(F.max("bad").alias("bad")) \
        .agg(F.count(F.lit(1)).alias("sampled"),
             F.coalesce(F.sum("bad") / F.greatest(F.count(F.lit(1)), F.lit(1)), F.lit(0.0))
             .cast("double").alias("rate_estimate"))


def bad_keys(missing: DataFrame, diff: DataFrame) -> DataFrame:
    return missing.unionByName(diff).select(missing.columns[0], F.lit(1).alias("bad"))
