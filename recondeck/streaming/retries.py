"""When to send failed ticket requests again, from the tracker's responses as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recondeck.streaming.receipts import read_responses

REQUEST = ["summary", "kind"]


def follow_requests(spark: SparkSession, responses_path: str, folder: str, max_files: int | None = None) -> None:
    """Read all responses that have arrived and store the state of each request
    that they concern under ``folder``.

    Spark keeps the responses and the state of each request, so a response that is
    read or delivered twice counts once. A batch stores only requests that changed,
    in a folder of its own that a repeated batch overwrites."""
    latest = F.max(F.struct("received_at", "status"))
    requests = read_responses(spark, responses_path, max_files).dropDuplicates().groupBy(*REQUEST).agg(
        F.count("*").alias("attempts"), latest.alias("last"), F.max(F.coalesce(F.col("status") == 201, F.lit(False))).alias("done"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/requests/batch={batch_id}")

    query = (requests.writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def retry_schedule(spark: SparkSession, folder: str, longest_minutes: int = 60) -> DataFrame:
    """Every request without a success, and when to send it again: a minute after
    the first attempt, twice as long after each further one. A rejected request (4xx
    but 429) has no such time, as it would be rejected again."""
    schema = ("summary STRING, kind STRING, attempts BIGINT, last STRUCT<received_at: TIMESTAMP, status: INT>, done BOOLEAN")
    stored = spark.read.schema(schema).parquet(f"{folder}/requests")
    now = stored.groupBy(*REQUEST).agg(F.max(F.struct("attempts", "last", "done")).alias("r"))  # attempts only ever grow
    minutes = F.least(F.lit(longest_minutes), F.pow(F.lit(2), F.least(F.col("attempts"), F.lit(30)) - 1)).cast("int")
    status, at = F.col("last.status"), F.col("last.received_at")
    again = F.when(~status.between(400, 499) | (status == 429), F.timestamp_micros(F.unix_micros(at) + minutes * F.lit(60_000_000).cast("long")))
    return now.select(*REQUEST, "r.attempts", "r.last", "r.done").where(~F.col("done")).select(
        *REQUEST, "attempts", status.alias("last_status"), at.alias("last_received_at"), again.alias("next_attempt_at"))
