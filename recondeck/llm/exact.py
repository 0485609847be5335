"""Exact duplicates through an extendible-hash index on shared files.

Texts hash to 64 bits, and a directory maps the first bits to buckets. While a
bucket holds too many distinct hashes the directory doubles and that bucket
splits. Texts then go to their buckets, where those with equal hashes form a chain
and are told apart by their bytes. One task writes each bucket's entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recondeck.llm.common import fold_case, saved
from recondeck.session import work_dir

#: Distinct hashes in a bucket.
CAPACITY = 100_000


def prefix(hashed: Column, depth: int) -> Column:
    """The first `depth` bits as a number."""
    return F.shiftrightunsigned(hashed, 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, capacity: int = CAPACITY) -> list[int]:
    """Bucket numbers by hash prefix; the length is a power of two. Buckets that
    needn't split keep one number for several prefixes. `entries` has each `hash`
    once, so splitting ends when every bucket fits."""
    buckets, made = [0], 1
    while full := {r["bucket"] for r in entries.groupBy(bucket_of(F.col("hash"), buckets).alias("bucket"))
                   .count().where(F.col("count") > capacity).collect()}:
        buckets = [b for b in buckets for _ in (0, 1)]
        own: dict[int, list[int]] = {}
        for i, b in enumerate(buckets):
            if b in full:
                own.setdefault(b, []).append(i)
        for places in own.values():
            for i in places[len(places) // 2:]:
                buckets[i] = made
            made += 1
    return buckets


def bucket_of(hashed: Column, buckets: list[int]) -> Column:
    depth = len(buckets).bit_length() - 1
    numbers = F.split(F.lit(",".join(map(str, buckets))), ",").cast("array<int>")  # folded to one constant
    return F.element_at(numbers, (prefix(hashed, depth) + 1).cast("int"))


def chains(texts: DataFrame) -> DataFrame:
    """One entry for each distinct text of a bucket: bucket, hash, text_sha256,
    keep_id (its largest doc_id) and group_size. `texts` has bucket, hash, folded and
    doc_id. Different texts with one hash stay apart, and equal ones merge before
    they are shuffled."""
    return texts.groupBy("bucket", "hash", "folded").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).select(
        "hash", F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size", "bucket")


def exact_duplicates(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for each row of `docs`.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the largest doc_id stays. Rows that repeat a doc_id and text
    are counted and all marked alike; a null doc_id stays only where a text has
    no other."""
    texts = docs.select("doc_id", fold_case(F.coalesce("text", F.lit(""))).alias("folded"))
    rows = saved(texts.select("doc_id", F.xxhash64("folded").alias("hash"), F.sha2("folded", 256).alias("text_sha256")), "text-hashes")
    buckets = directory(rows.select("hash").distinct(), capacity)
    placed = texts.withColumn("hash", F.xxhash64("folded")).withColumn("bucket", bucket_of(F.col("hash"), buckets))
    path = work_dir(docs.sparkSession, "text-index")
    chains(placed).repartition("bucket").sortWithinPartitions("bucket", "hash").write.partitionBy("bucket").parquet(path)
    index = docs.sparkSession.read.schema("hash long, text_sha256 string, keep_id long, group_size long, bucket int").parquet(path)
    return rows.join(index.drop("bucket"), ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
