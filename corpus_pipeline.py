"""A document table on its way to training sequences: junk out, repeated passages
cut, near copies reduced to one, sources balanced, tokens packed."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recondeck.llm import lines, mixing, packing, quality, simhash
from recondeck.session import work_dir
from recondeck.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier gives at least 0.5."""
    model = quality.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without later copies of runs of lines."""
    return lines.delete_repeated_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources more often."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048: one row per piece of a document, with its place."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("source mixing", balance_sources),
    ("packing", pack_sequences),
]


#: Bytes of text that Python workers get at a time, so that long documents don't add up.
BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20), "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each written as Parquet and read again.

    A null text counts as empty, and repeated rows are documents of their own until
    near copies go. An empty table gives no sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    before = {name: spark.conf.get(name, None) for name in BATCH}
    for name, value in BATCH.items():
        spark.conf.set(name, value)
    try:
        for name, stage in STAGES:
            path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return docs
