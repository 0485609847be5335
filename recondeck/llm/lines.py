"""Deletion of repeated runs of lines across a whole corpus.

Every document is a sequence of line ids. Prefix doubling ranks all suffixes by
their first 1, 2, 4, ... lines: two ranks of one round, a step apart, are the
sort key of the next. Suffixes that share their first m lines form an interval
of the suffix order, which two overlapping ranks identify, and the interval's
first suffix in document order is the copy that stays.

A repeated run of at least MIN_WORDS words is exactly the union of the shortest
stretches of that many words inside it, taken forwards from each line and
backwards from each line. So only such stretches are looked up, doubling ends at
MIN_WORDS lines, and a run of any length is found whole."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recondeck.llm.common import saved, with_likely

#: Shorter runs stay: they are headings and phrases that recur by chance.
MIN_WORDS = 50


def stretches(words: list[int], least: int) -> list[set[int]]:
    """For each line, the lengths in lines of the shortest stretches from it that
    hold `least` words, seen from their first or from their last line."""
    total = [0, *accumulate(words)]
    out: list[set[int]] = [set() for _ in words]
    for i in range(len(words)):
        end = bisect_left(total, total[i] + least)
        if end < len(total):
            out[i].add(end - i)
        start = bisect_right(total, total[i + 1] - least) - 1
        if start >= 0:
            out[start].add(i + 1 - start)
    return out


def document_key() -> Column:
    """Rows that repeat both doc_id and text are one document listed again."""
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """One row per line that holds words: its document, position, digest, stretches."""
    schema = pa.schema([("doc", pa.int64()), ("key", pa.int64()), ("pos", pa.int32()), ("line", pa.binary()),
                        ("spans", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for doc, key, text in zip(*(batch[c].to_pylist() for c in ("doc", "key", "text"))):
                lines = [x for x in map(bytes.strip, text.split(b"\n")) if x]
                spans = stretches([len(x.split()) or 1 for x in lines], least)
                out[0] += [doc] * len(lines)
                out[1] += [key] * len(lines)
                out[2] += range(len(lines))
                out[3] += map(xxhash.xxh3_128_digest, lines)
                out[4] += map(list, spans)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, schema.types)], schema=schema)

    return docs.select(F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc"), document_key().alias("key"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).mapInArrow(
        run, "doc long, key long, pos int, line binary, spans array<int>")


def _ranked(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """Replace the columns `by` with their place in sort order, leaving out rows
    whose values no other row has: no repeated run starts there."""
    order = rows.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").orderBy(*by).select(
        *by, F.monotonically_increasing_id().alias("place"))
    return saved(rows.join(saved(order, f"{name}-order"), by).drop(*by).withColumnRenamed("place", "rank"), name)


def repeated_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """(key, runs): for each document with later copies of lines, the first line
    and the number of lines of each stretch to delete. Lines without words don't
    count. The earliest copy by (doc_id, text hash, line) stays."""
    at = ["key", "pos"]
    ranks = _ranked(saved(_lines(docs, least), "lines"), ["line"], "line-ranks-1").dropDuplicates(at)
    spans = saved(ranks.select("doc", *at, F.explode("spans").alias("span")), "line-spans")
    ranks = ranks.select(*at, "rank")
    longest = spans.agg(F.max("span")).first()[0] or 1
    found, size = None, 1
    while size <= longest:
        ahead = ranks.select("key", "pos", F.col("rank").alias("last"))
        group = ["span", "rank", "last"]
        whole = (spans.where(F.col("span").between(size, 2 * size - 1)).join(ranks, at)
                 .withColumn("start", F.col("pos")).withColumn("pos", F.col("pos") + F.col("span") - size)
                 .join(ahead, at).select("doc", "key", "start", *group))
        first = whole.groupBy(*group).agg(F.min(F.struct("doc", "key", "start")).alias("first"), F.count("*").alias("n"))
        later = whole.join(first.where("n > 1"), group).where(F.struct("doc", "key", "start") != F.col("first"))
        later = saved(later.select("key", F.struct("start", "span").alias("run")), f"line-runs-{size}")
        found = later if found is None else found.union(later)
        if 2 * size <= longest:
            step = ahead.withColumn("pos", F.col("pos") - size)
            ranks = _ranked(ranks.join(step, at), ["rank", "last"], f"line-ranks-{2 * size}")
        size *= 2
    return found.groupBy("key").agg(F.collect_set("run").alias("runs"))


def without_runs(text: str | None, runs) -> str | None:
    """The text without those lines, and without the blank lines that follow them."""
    if runs is None or text is None:
        return text
    gone = {i for r in runs for i in range(r["start"], r["start"] + r["span"])}
    kept, at, drop = [], -1, False
    for line in text.split("\n"):
        if line.encode("utf-8", "replace").strip():
            at += 1
            drop = at in gone
        if not drop:
            kept.append(line)
    return "\n".join(kept)


def delete_repeated_lines(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """`docs` with later copies of repeated line runs cut from `text`.

    All rows and columns stay; a document that only repeats others is left with
    an empty text. `n_chars`, if there, becomes the new length of changed texts.
    A null text stays null. Rows that repeat doc_id and text are cut alike. Only
    texts with such runs, and a few others, are shuffled to meet them."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([without_runs(t, r) for t, r in zip(texts, runs)], dtype=object)

    runs = saved(repeated_runs(docs, least).toDF("_document", "_runs"), "line-runs")
    marked = with_likely(docs.withColumn("_document", document_key()), "_document", runs, "_likely")
    joined = marked.where("_likely").join(runs, "_document", "left")
    out = joined.withColumn("text", F.when(F.col("_runs").isNotNull(), cut("text", "_runs")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_runs").isNotNull(), F.length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return marked.where("not _likely").select(docs.columns).union(out.select(docs.columns))
