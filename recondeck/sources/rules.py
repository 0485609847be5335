"""The check catalog: user-written SQL rules kept as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CatalogInvalid(ValueError):
    """The catalog's order is ambiguous or a rule has no text."""


def load_rules(rules: DataFrame) -> DataFrame:
    """Validate the catalog and return it unchanged, text kept byte for byte.

    One aggregate pass checks that every position is present and unique and
    that every sql_text is non-empty; any breach raises before a rule is used."""
    stats = rules.agg(
        F.count_if(F.col("position").isNull()).alias("null_positions"),
        (F.count("position") - F.count_distinct("position")).alias("repeated_positions"),
        F.count_if(F.col("sql_text").isNull() | (F.length("sql_text") == 0)).alias("empty_texts"),
    ).first()
    problems = {k: v for k, v in stats.asDict().items() if v}
    if problems:
        raise CatalogInvalid(f"rule catalog rejected: {problems}")
    return rules.select("position", "rule_id", "sql_text")


def read_rule_files(spark, path: str) -> DataFrame:
    """A catalog kept as one ``.sql`` file per rule: each file's whole text,
    byte for byte, with rule_id = file name and position = rank of the file
    name. Files are read in parallel; only their names meet on the driver."""
    from pyspark.sql import Window
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.sql)?$", 1).alias("rule_id"),
        F.col("value").alias("sql_text"))
    ranked = files.withColumn("position", (F.row_number().over(Window.orderBy("rule_id")) - 1).cast("bigint"))
    return load_rules(ranked)
