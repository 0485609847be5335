"""Helpers shared by the text jobs: scratch tables and rows in global order."""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recondeck.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the session's shared checkpoint folder
    and read it back: later steps neither repeat its work nor lose it with an
    executor."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_case(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: its id's CRC-32 leaves 1 when
    divided by `folds`. A null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 1


def with_likely(df: DataFrame, key: str, keys: DataFrame, name: str = "likely") -> DataFrame:
    """`df` with a column that is true where `keys` holds the row's `key`, a 64-bit
    hash, and by chance for about one in sixteen of the other rows.

    No row of `df` moves: executors get a bitmap of 16 bits for each key, 32 MB at most."""
    slots = min(1 << 28, 16 * keys.count() + 1)
    slot = lambda column: F.pmod(column, F.lit(slots))
    bitmaps = keys.select(slot(F.col(key)).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bitmap"))
    place = F.bitmap_bit_position(slot(F.col(key)))
    byte = F.conv(F.hex(F.substring("_bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (place % 8).cast("int")) == 1
    return (df.withColumn("_part", F.bitmap_bucket_number(slot(F.col(key)))).join(F.broadcast(bitmaps), "_part", "left")
            .withColumn(name, F.coalesce(found, F.lit(False))).drop("_part", "_bitmap"))


def in_order(df: DataFrame, key: str, wrap: bool = False, alike: str | None = None) -> DataFrame:
    """Deal rows into contiguous ranges of `key` such that one pass over a
    partition sees each row beside its neighbours.

    Adds `bucket` and `turn`. Rows come sorted by (bucket, turn, key); `turn` is
    0 for a bucket's own rows, -1 for a copy of the last row before the bucket
    and 1 for a copy of the first row after it. With `wrap`, the whole table's
    first row also follows its last one. With `alike`, a bucket also gets the nearest
    rows outside it whose value there differs from that of its own first or last row,
    however many equal ones lie between. `key` must not be null, and few rows
    may share one value. The driver sees only a sample of about 32 keys for each
    shuffle partition and a few keys for each bucket."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One row in so many, by hash, wherever it lies: the number of input tasks doesn't matter.
    every = max(1, df.count() // (32 * buckets))
    sample = sorted(r[0] for r in df.select(key).where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).collect())
    cuts = sorted({sample[i * len(sample) // buckets] for i in range(1, buckets)}) if sample else []

    @F.pandas_udf("int")
    def bucket_of(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(cuts, k) for k in keys], dtype="int32")

    edges = sorted(tuple(r) for r in df.select(key, bucket_of(key).alias("b")).groupBy("b")
                   .agg(F.min(key), F.max(key)).collect())
    copies: dict = {}
    for (b, _, last), (after, first, _) in zip(edges, edges[1:]):
        copies.setdefault(first, set()).add((b, 1))
        copies.setdefault(last, set()).add((after, -1))
    if wrap and edges:
        copies.setdefault(edges[0][1], set()).add((edges[-1][0], 1))
    if alike and len(edges) > 1:
        # Each bucket's two outermost values at its start and at its end.
        ranks = {"head": F.asc("first"), "tail": F.desc("last")}
        outer = (df.select(key, F.col(alike).alias("v"), bucket_of(key).alias("b")).groupBy("b", "v")
                 .agg(F.min(key).alias("first"), F.max(key).alias("last"))
                 .withColumns({n: F.row_number().over(Window.partitionBy("b").orderBy(o)) for n, o in ranks.items()})
                 .where("head < 3 or tail < 3").collect())
        for turn, own, rank, side in ((-1, "head", "tail", "last"), (1, "tail", "head", "first")):
            edge = {r["b"]: r["v"] for r in outer if r[own] == 1}
            near = sorted((r for r in outer if r[rank] < 3), key=lambda r: r[side], reverse=turn < 0)
            for b, value in edge.items():
                found = next((r[side] for r in near if (r["b"] - b) * turn > 0 and r["v"] != value), None)
                if found is not None:
                    copies.setdefault(found, set()).add((b, turn))

    @F.pandas_udf("array<struct<bucket: int, turn: int>>")
    def places(keys: pd.Series) -> pd.Series:
        return pd.Series([[{"bucket": b, "turn": t} for b, t in
                           [(bisect.bisect_right(cuts, k), 0), *sorted(copies.get(k, ()))]] for k in keys])

    return (df.withColumn("place", F.explode(places(key)))
            .select("*", "place.bucket", "place.turn").drop("place")
            .repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "turn", key))
