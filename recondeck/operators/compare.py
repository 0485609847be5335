"""Row-level comparison of a keyed source table with its copy.

Skew plan: a key may be repeated many times in the copy. Completeness tests
use an anti join against the copy's *distinct* keys, which are reduced map-side
before the shuffle. Pairwise tests use an inner join, whose skewed partitions
adaptive execution can split on either side; an outer join could not split the
copy's side.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recondeck.functions.text import cosmetic_key, fold_case_accents

TARGET_PREFIX = "target_"


def _tcol(c: str) -> str:
    return TARGET_PREFIX + c


def target_keys(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    return target.select(*keys).distinct()


def missing_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key the target lacks. A null key never matches."""
    return source.join(target_keys(target, keys), list(keys), "left_anti")


def extra_target_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from the source (the reverse check)."""
    return missing_rows(target, source, keys)


def pairs(source: DataFrame, target: DataFrame, keys: Sequence[str],
          columns: Sequence[str]) -> DataFrame:
    """Every (source row, target row) pair of equal key; the target's
    ``columns`` are prefixed with ``target_``."""
    t = target.select(*keys, *[F.col(c).alias(_tcol(c)) for c in columns])
    return source.join(t, list(keys), "inner")


def differs(column: str, null_safe: bool = False, collation: str | None = None) -> Column:
    """Whether a pair differs in ``column``. By default a null on either side
    is never a difference; ``null_safe`` makes null against a value differ
    and two nulls equal. ``collation`` (a Spark collation such as
    ``UTF8_LCASE`` or ``UNICODE_CI_AI``) compares strings under it."""
    s, t = F.col(column), F.col(_tcol(column))
    if collation is not None:
        s, t = F.collate(s, collation), F.collate(t, collation)
    if null_safe:
        return ~s.eqNullSafe(t)
    return F.coalesce(s != t, F.lit(False))


def any_differs(columns: Sequence[str], null_safe: bool = False, collation: str | None = None) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | differs(c, null_safe, collation)
    return out


def mismatched_rows(source: DataFrame, target: DataFrame, keys: Sequence[str],
                    compare: Sequence[str], null_safe: bool = False,
                    ignore_case_accents: bool = False, collation: str | None = None) -> DataFrame:
    """Source rows that are missing from the target (reason ``missing``) or
    that differ from a target row of the same key in a compared column
    (reason ``different``, one row per differing pair).

    ``ignore_case_accents`` treats strings equal after Unicode case folding
    and removal of accents; only pairs that already differ exactly are folded,
    so the Python step sees a small fraction of the rows. ``collation``
    instead compares under a Spark collation, entirely on the JVM."""
    out_cols = [*keys, *compare, *[_tcol(c) for c in compare], "reason"]
    missing = (missing_rows(source, target, keys)
               .select(*keys, *compare, *[F.lit(None).cast(source.schema[c].dataType).alias(_tcol(c))
                                          for c in compare])
               .withColumn("reason", F.lit("missing")))
    joined = pairs(source, target, keys, compare)
    different = joined.where(any_differs(compare, null_safe, collation))
    if ignore_case_accents:
        folded = different.select(
            "*", *[fold_case_accents(F.col(c)).alias(f"_fs_{c}") for c in compare],
            *[fold_case_accents(F.col(_tcol(c))).alias(f"_ft_{c}") for c in compare])
        cond = F.lit(False)
        for c in compare:
            cond = cond | F.coalesce(F.col(f"_fs_{c}") != F.col(f"_ft_{c}"), F.lit(False))
        different = folded.where(cond)
    different = different.withColumn("reason", F.lit("different"))
    return missing.select(*out_cols).unionByName(different.select(*out_cols))


def compared(source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For counting: each source row beside every distinct set of values that the
    target has for its key, with the number of target rows in ``pairs``; null
    for a source row without any. Repeated target rows merge before the shuffle,
    and a key that crowds the source can still be split."""
    values = target.groupBy(*keys, *[F.col(c).alias(_tcol(c)) for c in columns]).agg(F.count(F.lit(1)).alias("pairs"))
    return source.select(*keys, *columns).join(values, list(keys), "left")


def row_states(source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each source row with its ``state``: missing, different (some target row of
    its key differs; nulls never do) or same. ``differing`` names the columns.
    Source keys must be unique."""
    flags = [F.max(differs(c)).alias(f"_d_{c}") for c in columns]
    rows = compared(source, target, keys, columns).groupBy(*keys, *columns).agg(F.max("pairs").alias("_pairs"), *flags)
    names = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    state = F.when(F.col("_pairs").isNull(), "missing").when(F.size(names) > 0, "different").otherwise("same")
    return rows.select(*keys, *columns, state.alias("state"), names.alias("differing"))


def column_mismatch_counts(source: DataFrame, target: DataFrame, keys: Sequence[str],
                           compare: Sequence[str]) -> DataFrame:
    """Per compared column, the number of equal-key pairs whose values are both
    non-null and differ, plus a ``<missing>`` row counting source rows without
    a target row. All counts come from one join."""
    counts = compared(source, target, keys, compare).agg(
        *[F.coalesce(F.sum(F.when(differs(c), F.col("pairs"))), F.lit(0)).alias(c) for c in compare],
        F.count_if(F.col("pairs").isNull()).alias("<missing>"))
    stack = ", ".join(f"'{c}', `{c}`" for c in [*compare, "<missing>"])
    return counts.selectExpr(f"stack({len(compare) + 1}, {stack}) AS (column_name, differing)")


def bucket_of(key: Column, width: int) -> Column:
    """Whole number of widths below the key, in integers: exact for any key."""
    return F.call_function("div", key - F.pmod(key, F.lit(width)), F.lit(width))


def missing_mismatch_by_bucket(source: DataFrame, target: DataFrame, key: str,
                               compare: Sequence[str], width: int = 10000) -> DataFrame:
    """The missing-row and mismatch counts per key bucket of the source."""
    b = bucket_of(F.col(key), width).alias("bucket")
    totals = source.groupBy(b).agg(F.count(F.lit(1)).alias("source_rows"))
    hits = F.when(any_differs(compare), F.col("pairs"))
    bad = compared(source, target, [key], compare).groupBy(b).agg(
        F.count_if(F.col("pairs").isNull()).alias("missing"), F.sum(hits).alias("differing"))
    missing, differing = (F.coalesce(c, F.lit(0)) for c in ("missing", "differing"))
    return totals.join(bad, "bucket", "left").select("bucket", "source_rows", missing.alias("missing"),
                                                     (missing + differing).alias("mismatched"))


def _row_hash(cols: Sequence[str], seed_fn) -> Column:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return seed_fn(*parts)


def bucket_checksum_compare(source: DataFrame, target: DataFrame, key: str,
                            columns: Sequence[str], width: int = 10000) -> DataFrame:
    """Per key bucket, row counts of both tables and whether they hold the same
    multiset of rows. Each row is summarised by two independent 64-bit hashes
    (nulls encoded explicitly); order-independent sums of those hashes and the
    row counts are compared, so only a few numbers per bucket are shuffled."""
    def summarise(df: DataFrame, side: str) -> DataFrame:
        h1 = _row_hash(columns, F.xxhash64).cast("decimal(38,0)")
        h2 = _row_hash(list(reversed(columns)), F.xxhash64).cast("decimal(38,0)")
        return df.select(bucket_of(F.col(key), width).alias("bucket"), h1.alias("h1"), h2.alias("h2")) \
            .groupBy("bucket").agg(F.count(F.lit(1)).alias(f"{side}_rows"),
                                   F.sum("h1").alias(f"{side}_h1"), F.sum("h2").alias(f"{side}_h2"))
    s, t = summarise(source, "source"), summarise(target, "target")
    j = s.join(t, "bucket", "full")
    same = ((F.coalesce("source_rows", F.lit(0)) == F.coalesce("target_rows", F.lit(0)))
            & F.col("source_h1").eqNullSafe(F.col("target_h1"))
            & F.col("source_h2").eqNullSafe(F.col("target_h2")))
    return j.select("bucket", F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                    F.coalesce("target_rows", F.lit(0)).alias("target_rows"), same.alias("same"))


def row_diff_report(source: DataFrame, target: DataFrame, key: str,
                    columns: Sequence[str]) -> DataFrame:
    """One verdict per key of either table: missing, extra, repeated,
    different (naming the differing columns, null-safe) or same."""
    def per_key(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(f"{side}_rows"),
                                   F.min(F.struct(*columns)).alias(f"{side}_row"))
    j = per_key(source, "source").join(per_key(target, "target"), key, "full")
    names = F.array(*[F.when(~F.col(f"source_row.{c}").eqNullSafe(F.col(f"target_row.{c}")), F.lit(c))
                      for c in columns])
    diff_cols = F.filter(names, lambda x: x.isNotNull())
    verdict = (F.when(F.col("target_rows").isNull(), "missing")
               .when(F.col("source_rows").isNull(), "extra")
               .when(F.col("target_rows") > 1, "repeated")
               .when(F.size(diff_cols) > 0, "different")
               .otherwise("same"))
    return j.select(key, F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
                    F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
                    verdict.alias("verdict"),
                    F.when(verdict == "different", diff_cols)
                    .otherwise(F.array().cast("array<string>")).alias("differing_columns"))


def stale_target_rows(source: DataFrame, target: DataFrame, key: str, ts: str) -> DataFrame:
    """Equal-key pairs whose target timestamp is strictly earlier than the source's."""
    return pairs(source.select(key, ts), target, [key], [ts]) \
        .where(F.col(_tcol(ts)) < F.col(ts)) \
        .select(key, F.col(ts).alias(f"source_{ts}"), F.col(_tcol(ts)).alias(f"target_{ts}"))


def cosmetic_mismatches(source: DataFrame, target: DataFrame, key: str,
                        compare: Sequence[str]) -> DataFrame:
    """Pairs with all compared values non-null that differ exactly but agree
    after trimming, lower-casing and removing accents."""
    j = pairs(source.select(key, *compare), target, [key], compare)
    all_present = F.lit(True)
    for c in compare:
        all_present = all_present & F.col(c).isNotNull() & F.col(_tcol(c)).isNotNull()
    cand = j.where(all_present & any_differs(compare))
    keyed = cand.select("*", *[cosmetic_key(F.col(c)).alias(f"_ks_{c}") for c in compare],
                        *[cosmetic_key(F.col(_tcol(c))).alias(f"_kt_{c}") for c in compare])
    same = F.lit(True)
    for c in compare:
        same = same & (F.col(f"_ks_{c}") == F.col(f"_kt_{c}"))
    return keyed.where(same).select(key, *compare, *[_tcol(c) for c in compare])


def _only_keys_rows(source: DataFrame, target: DataFrame, key: str, names: Sequence[str]):
    s = missing_rows(source, target, [key]).select(key, *names)
    t = extra_target_rows(source, target, [key]).select(key, *names)
    present = F.lit(True)
    for c in names:
        present = present & F.col(c).isNotNull()
    return s.where(present), t.where(present)


def rekey_match(source: DataFrame, target: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Target-only rows that copy a missing source row's names under another key."""
    s, t = _only_keys_rows(source, target, key, names)
    s = s.withColumnRenamed(key, f"source_{key}")
    t = t.withColumnRenamed(key, f"target_{key}").dropDuplicates()
    return s.join(t, list(names), "inner").select(f"source_{key}", f"target_{key}", *names)


def _segment(length: Column, parts: int, number: Column) -> tuple[Column, Column]:
    """Length and 1-based start of one of the ``parts`` even segments of a string
    of ``length`` characters (the last ``length % parts`` are one longer)."""
    q = F.call_function("div", length, F.lit(parts)).cast("int")
    longer = number - (F.lit(parts) - length % parts)  # how many longer ones come before it
    return q + (longer >= 0).cast("int"), F.lit(1) + number * q + F.greatest(F.lit(0), longer)


def fuzzy_rekey_match(source: DataFrame, target: DataFrame, key: str,
                      first: str, last: str, max_distance: int = 2) -> DataFrame:
    """Pairs of missing source rows and target-only rows whose lower-cased full
    names lie within ``max_distance`` edits (in code points).

    Candidates come from an equi-join that misses no pair. A target name is cut
    into ``max_distance + 2`` segments. Each edit breaks one segment at most, so two
    stay whole. Take the first two: the edits before, between and after them bound how
    far they move, and each segment passed over took an edit. Target names give one
    row for each pair of segments; source names give the texts at all places that such
    moves allow. Two segments hold half of a name or so, which few unrelated names share."""
    k = max_distance
    parts = k + 2
    two = list(combinations(range(parts), 2))
    moves = [(i, j, a, b, c) for i, j in two for a, b, c in product(range(-k, k + 1), repeat=3)
             if max(abs(a), i) + max(abs(b), j - i - 1) + abs(c) <= k]
    s, t = _only_keys_rows(source, target, key, [first, last])
    name = F.lower(F.concat(F.col(first), F.lit(" "), F.col(last)))
    sid, tid = f"source_{key}", f"target_{key}"

    def each(rows: list[tuple], names: str) -> Column:
        return F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows]))

    def text(of: str, *places: tuple[Column, Column]) -> Column:
        return F.concat(*[F.substring(of, start, size) for size, start in places])

    tn = t.select(F.col(key).alias(tid), name.alias("target_name")).distinct().withColumn("l", F.length("target_name"))
    index = tn.select("*", each(two, "ij")).select(tid, "target_name", "l", "i", "j", text(
        "target_name", *[_segment(F.col("l"), parts, F.col(x)) for x in "ij"]).alias("text"))

    sn = s.select(F.col(key).alias(sid), name.alias("source_name")).distinct().withColumn("n", F.length("source_name"))
    moved = sn.select("*", each(moves, "ijabc")).withColumn("l", F.expr("n - a - b - c")).where("l >= 0")
    (size_i, start_i), (size_j, start_j) = (_segment(F.col("l"), parts, F.col(x)) for x in "ij")
    start_i, start_j = start_i + F.col("a"), start_j + F.col("a") + F.col("b")
    inside = (start_i >= 1) & (start_i + size_i <= start_j) & (start_j + size_j - 1 <= F.col("n"))
    probe = moved.where(inside).select(sid, "source_name", "l", "i", "j", text(
        "source_name", (size_i, start_i), (size_j, start_j)).alias("text"))

    cand = probe.join(index, ["l", "i", "j", "text"]).select(sid, tid, "source_name", "target_name").distinct()
    dist = F.levenshtein("source_name", "target_name", k)
    return cand.select(sid, tid, dist.alias("distance")) \
        .where((F.col("distance") >= 0) & (F.col("distance") <= k)) \
        .groupBy(sid, tid).agg(F.min("distance").cast("int").alias("distance"))


def mismatch_patterns(source: DataFrame, target: DataFrame, key: str, names: Sequence[str], ts: str,
                      width: int = 10_000, min_rows: int = 20) -> DataFrame:
    """What rows with the same fault have in common: every combination of key
    range, update hour and non-ASCII names that at least ``min_rows`` of them
    share, and how much likelier (``lift``) the fault is there than in all rows.

    Rows are counted once for each full combination; only these counts are
    then added up for the patterns that leave traits free."""
    traits = ["key_range", "update_hour", "non_ascii"]
    foreign = F.lit(False)
    for c in names:
        foreign = foreign | F.coalesce(F.col(c).rlike(r"[^\x00-\x7F]"), F.lit(False))
    hour = F.timestamp_seconds(F.unix_seconds(ts) - F.pmod(F.unix_seconds(ts), F.lit(3600)))
    states = row_states(source, target, [key], names).select(key, "state", "differing")
    fault = F.when(F.col("state") == "missing", "missing").when(F.size("differing") > 1, "both").otherwise(F.col("differing")[0])
    rows = source.join(states, key).select(bucket_of(F.col(key), width).alias("key_range"), hour.alias("update_hour"),
                                           foreign.alias("non_ascii"), F.when(F.col("state") != "same", fault).alias("fault"))
    counts = rows.groupBy(*traits, "fault").agg(F.count("*").alias("n"))
    sums = counts.cube(*traits).agg(F.grouping_id().alias("free"), F.sum("n").alias("source_rows"),
                                    *[F.sum(F.when(F.col("fault") == f, F.col("n"))).alias(f) for f in ("missing", *names, "both")])
    # The pattern that leaves everything free counts all rows.
    every = sums.where("free = 7").select(F.struct("*").alias("all"))
    per_fault = F.explode(F.array(*[F.struct(F.lit(f).alias("fault"), F.col(f).alias("bad_rows"),
                                             (F.col(f"all.{f}") / F.col("all.source_rows")).alias("share")) for f in ("missing", *names, "both")]))
    found = sums.where("free < 7").join(F.broadcast(every)).select(*traits, "source_rows", per_fault.alias("f"))
    return found.where(F.col("f.bad_rows") >= min_rows).select(
        "f.fault", *traits, "f.bad_rows", "source_rows", (F.col("f.bad_rows") / F.col("source_rows") / F.col("f.share")).alias("lift"))
