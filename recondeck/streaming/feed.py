"""Streaming jobs over the change feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from recondeck.operators.repair import final_changes, first_deliveries
from recondeck.schemas import CHANGES

VALUES = ("first_name", "last_name")


def read_feed(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files with its declared schema."""
    r = spark.readStream.schema(CHANGES)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    if path.endswith(".parquet"):
        # A single file: the file source lists patterns, and this one
        # matches exactly that file.
        path = path[:-1] + "[t]"
    return r.parquet(path)


def hourly_counts_stream(spark: SparkSession, feed_path: str, sink: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Run the stream to the end of the available files. Each batch stores its
    distinct ids under ``sink/ids`` and, under ``sink/counts``, new hourly counts of
    the days that it touches, over the ids of all batches so far. So redeliveries
    count once, no row is too late, and a replayed batch overwrites its own rows.
    Ids lie sorted by day, so that a recount skips most of them."""
    hour = F.date_trunc("hour", "changed_at")
    rows = read_feed(spark, feed_path, max_files).select(hour.alias("window_start"), "change_id", "actor_id", F.to_date(hour).alias("day"))
    stored = spark.read.schema("window_start TIMESTAMP, change_id BIGINT, actor_id BIGINT, day DATE")

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{sink}/ids/batch={batch_id}"
        batch.distinct().sortWithinPartitions("day").write.mode("overwrite").parquet(own)
        days = [r["day"] for r in stored.parquet(own).select("day").distinct().collect()]
        (stored.parquet(f"{sink}/ids").where(F.col("day").isin(days)).groupBy("window_start")
         .agg(F.count_distinct("change_id").alias("changes"), F.count_distinct("actor_id").alias("actors"))
         .write.mode("overwrite").parquet(f"{sink}/counts/batch={batch_id}"))

    q = (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Changes and distinct actors per event-time hour over everything the
    stream has read; a late change counts in its own hour."""
    counts = spark.read.schema("window_start TIMESTAMP, changes BIGINT, actors BIGINT, batch BIGINT").parquet(f"{sink}/counts")
    newest = counts.groupBy("window_start").agg(F.max(F.struct("batch", "changes", "actors")).alias("c"))
    return newest.select("window_start", "c.changes", "c.actors")


class TargetStore:
    """The copy as a Parquet table partitioned by key bucket, with the
    applied change's (changed_at, change_id) kept beside each row."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.table = "target_" + hashlib.md5(self.root.encode()).hexdigest()[:12]

    def bucket(self, key: str = "actor_id"):
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.buckets)).cast("int")

    def create(self, target: DataFrame) -> "TargetStore":
        """Load the copy, or attach to the one that the folder already holds:
        the bucket count stands beside the table once it is loaded, and a load
        that was stopped before that starts afresh. Without a given bucket
        count there is one bucket per input split of the copy (at least 16), so
        a rewritten bucket stays about one split in size however large the copy
        grows."""
        loaded = self._mark("loaded")
        if loaded is not None:
            self.buckets = int(loaded)
        elif self.buckets is None:
            self.buckets = max(16, target.rdd.getNumPartitions())
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (
            actor_id BIGINT, first_name STRING, last_name STRING, last_update TIMESTAMP,
            applied_at TIMESTAMP, applied_change_id BIGINT, bucket INT)
            USING parquet PARTITIONED BY (bucket) LOCATION '{self.root}/target'""")
        if loaded is not None:
            self.spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")
            return self
        target.select("actor_id", "first_name", "last_name", "last_update",
                      F.lit(None).cast("timestamp").alias("applied_at"),
                      F.lit(None).cast("bigint").alias("applied_change_id"),
                      self.bucket().alias("bucket")).hint("rebalance", "bucket").write.insertInto(self.table, overwrite=True)
        self._set_mark("loaded", str(self.buckets))
        return self

    def _mark(self, name: str) -> str | None:
        """The text stored under a mark, or None before it is set."""
        try:
            rows = self.spark.read.text(f"{self.root}/_marks/{name}").collect()
        except AnalysisException:
            return None
        return rows[0][0] if rows else None

    def _set_mark(self, name: str, text: str) -> None:
        self.spark.createDataFrame([(text,)], "value STRING").coalesce(1).write.mode("overwrite").text(
            f"{self.root}/_marks/{name}")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch: per key the winning change (greatest changed_at,
        then change_id) replaces every row of the key unless a newer change
        was already applied; an unknown key gains one row. A change delivered again
        with other names, in this batch or a later one, counts as first delivered,
        provided that it keeps its changed_at. Only the touched
        buckets are rewritten, from a staged copy. A batch that was stopped
        while it replaced buckets is published again from that copy, never
        computed again from a half replaced table."""
        staging = f"{self.root}/_staging/batch={batch_id}"
        if self._mark(f"staged-{batch_id}") is None:
            if batch.isEmpty():
                return
            self._stage(batch, staging)
            self._set_mark(f"staged-{batch_id}", staging)
        self._publish(staging, f"staged_target_{batch_id}")

    def _stage(self, batch: DataFrame, staging: str) -> None:
        win = final_changes(first_deliveries(batch), "actor_id", ("changed_at", "change_id"), VALUES) \
            .withColumn("bucket", self.bucket())
        cur = self.read().join(win.select("bucket").distinct(), "bucket", "left_semi")
        keyed = cur.join(win.select("actor_id", F.col("changed_at").alias("_w_at"),
                                    F.col("change_id").alias("_w_id"),
                                    *[F.col(c).alias(f"_w_{c}") for c in VALUES]), "actor_id", "left")
        newer = F.col("_w_at").isNotNull() & (
            F.col("applied_at").isNull()
            | (F.struct(F.col("_w_at"), F.col("_w_id")) > F.struct(F.col("applied_at"), F.col("applied_change_id"))))
        kept = keyed.select(
            "actor_id",
            *[F.when(newer, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) for c in VALUES],
            F.when(newer, F.col("_w_at")).otherwise(F.col("last_update")).alias("last_update"),
            F.when(newer, F.col("_w_at")).otherwise(F.col("applied_at")).alias("applied_at"),
            F.when(newer, F.col("_w_id")).otherwise(F.col("applied_change_id")).alias("applied_change_id"),
            "bucket")
        added = win.join(cur.select("actor_id").distinct(), "actor_id", "left_anti").select(
            "actor_id", *VALUES, F.col("changed_at").alias("last_update"),
            F.col("changed_at").alias("applied_at"), F.col("change_id").alias("applied_change_id"), "bucket")
        kept.unionByName(added).write.mode("overwrite").parquet(staging)

    def _publish(self, staging: str, view: str) -> None:
        self.spark.read.parquet(staging).hint("rebalance", "bucket").createOrReplaceTempView(view)
        prev = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (bucket) "
                           f"SELECT actor_id, first_name, last_name, last_update, applied_at, "
                           f"applied_change_id, bucket FROM {view}")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
            self.spark.catalog.dropTempView(view)


def upsert_stream(spark: SparkSession, store: TargetStore, feed_path: str, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Upsert the change feed into the copy, batch by batch, to the end of
    the available files."""
    q = (read_feed(spark, feed_path, max_files).writeStream.foreachBatch(store.upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
