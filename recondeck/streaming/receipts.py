"""Streaming write-back of created ticket keys onto the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recondeck.functions.text import ticket_summary
from recondeck.schemas import LEDGER_COLUMNS, RESPONSES
from recondeck.sources.ledger_store import LedgerStore
from recondeck.sources.tracker import ticket_receipts


def read_responses(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(RESPONSES)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    if path.endswith(".parquet"):
        # A single file: the file source lists patterns, and this one
        # matches exactly that file.
        path = path[:-1] + "[t]"
    return r.parquet(path)


class ReceiptWriteback:
    """Per batch: record the batch's created keys under ``keys/batch=<id>``,
    then rewrite the ledger days those summaries name. Keys lie sorted by cycle
    day, so that most other days' keys are skipped. A summary's key is that of its
    earliest-received success over all batches, so a later success never replaces
    it and replaying a batch changes nothing."""

    def __init__(self, spark: SparkSession, store: LedgerStore, root: str):
        self.spark, self.store, self.keys = spark, store, f"{root.rstrip('/')}/keys"

    def all_keys(self, days=None) -> DataFrame:
        """Every summary's earliest created key over all batches, optionally
        only for summaries of the given cycle days."""
        k = self.spark.read.schema("summary STRING, received_at TIMESTAMP, ticket_key STRING, day DATE").parquet(self.keys)
        if days is not None:
            k = k.where(F.col("day").isin(list(days)))
        return k.groupBy("summary").agg(F.min(F.struct("received_at", "ticket_key")).alias("m")) \
            .select("summary", F.col("m.ticket_key").alias("ticket_key"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        got = ticket_receipts(batch).where(F.col("ticket_key").isNotNull()) \
            .groupBy("summary").agg(F.min(F.struct("received_at", "ticket_key")).alias("m")) \
            .select("summary", "m.received_at", "m.ticket_key", F.try_to_date(F.substring("summary", 1, 10)).alias("day"))
        got.sortWithinPartitions("day").write.mode("overwrite").parquet(f"{self.keys}/batch={batch_id}")
        days = [r[0] for r in got.select("day").where("day is not null").distinct().collect()]
        if not days:
            return
        keys = self.all_keys(days)
        led = self.store.read().where(F.col("cycle_date").isin(days))
        j = led.withColumn("summary", ticket_summary(F.col("cycle_date"), F.col("failure_message"))) \
            .join(keys.withColumnRenamed("ticket_key", "_key"), "summary", "left")
        hit = (F.col("status") == "Unresolved") & F.col("_key").isNotNull()
        new = j.withColumn("ticket", F.when(hit, F.col("_key")).otherwise(F.col("ticket"))).select(*LEDGER_COLUMNS)
        self.store.replace_days({d: new for d in sorted(days)})


def writeback_stream(spark: SparkSession, writer: ReceiptWriteback, responses_path: str,
                     checkpoint: str, max_files: int | None = None) -> None:
    q = (read_responses(spark, responses_path, max_files).writeStream.foreachBatch(writer.apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
