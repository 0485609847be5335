"""The text jobs over a folder of tables: each takes (spark, folder) and returns
its whole result. `documents`, `labels` and `pages` are read from the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recondeck.llm import bpe, exact, fingerprints, language_model, lines, mixing, packing, pages, quality, ranking, simhash, urls
from recondeck.llm.common import held_out
from recondeck.sources.tables import table_path

#: Hosts whose pages are wanted or not, by path.
HOST_RULES = (urls.Rule("com/", "allow"), urls.Rule("example.com/en/", "block"), urls.Rule("www.example.com/en/", "allow"),
              urls.Rule("net/es/", "block"), urls.Rule("net/fr/", "block"))


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.url_verdicts(_table(spark, base_dir, "pages"), HOST_RULES)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    return lines.delete_repeated_lines(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out third."""
    docs = _table(spark, base_dir, "documents")
    model = quality.train(docs, _table(spark, base_dir, "labels"), ~held_out(F.col("doc_id"), 3))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 3).alias("held_out"),
                         quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bottom-k fingerprints of every document and of an edited version."""
    return fingerprints.fingerprint_edits(_table(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document, learned outside the held-out fifth."""
    docs = _table(spark, base_dir, "documents")
    return language_model.score_documents(docs, held_out(F.col("doc_id"), 5))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into training sequences of 2048."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(_table(spark, base_dir, "documents"), path)
    return packed.select(*[c for c in packed.columns if c != "ids"], "ids")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.exact_duplicates(_table(spark, base_dir, "documents"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_text(_table(spark, base_dir, "pages"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def token_round_trips(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = _table(spark, base_dir, "documents").select("doc_id", bpe.encode_and_decode(F.col("text"), path).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return ranking.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
