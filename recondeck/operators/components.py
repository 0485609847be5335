"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recondeck.session import work_dir


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, root) for every node of `links` (two columns of one type): root is
    the smallest node reachable from it. Links to null or to itself add nothing.

    Each round hangs every node's larger neighbours on its smallest one, then
    its smaller ones, which never adds links and ends after a number of rounds
    near the logarithm of the longest chain, when every node hangs on its root.
    No step gathers a node's neighbours: the smallest is an aggregate and the
    rest a join, whose crowded keys Spark splits."""
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = work_dir(spark, name)
        df.distinct().write.parquet(path)
        out = spark.read.schema(df.schema).parquet(path)
        mark = F.xxhash64("high", "low")
        return out, tuple(out.agg(F.count("*"), F.sum(mark.cast("decimal(38,0)"))).first())

    now, state = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)))
    while True:
        both = now.union(now.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        hung = both.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        after = hung.join(least, "high").where("low != least").select(
            F.col("low").alias("high"), F.col("least").alias("low")).union(least)
        now, new = stored(after)
        if new == state:
            break
        state = new
    return now.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        now.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
