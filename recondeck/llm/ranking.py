"""Ranked search over a length-stratified index.

A term counts for less in a long document. That discount is a whole number `m`, so
documents of equal `m` form a stratum in which a term's score depends on its frequency
`tf` alone: it is worked out once for each frequency and not for each document. The best
that a stratum can offer a query bounds it. Strata are visited from the highest bound on,
and passed over for a query as soon as they can't change its best documents.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recondeck.llm.common import saved

#: Maps the bytes of UTF-8 text: A-Z to a-z, other ASCII characters that are no letter or digit to a blank.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Scales of a term's weight and of its score at a frequency, and how strongly length discounts (of 100).
WEIGHT, SCORE, DISCOUNT = 1000, 1_000_000_000, 50
#: Most postings that a task holds at a time.
BLOCK = 4_000_000
NO_ID = (1 << 63) - 1

COUNTED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("tfs", pa.list_(pa.int32()))])
FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: str) -> list[bytes]:
    """The text's terms in order, with repeats."""
    return text.encode("utf-8", "replace").translate(FOLD).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document, its number of terms `n` and how often it holds each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, tfs = [], [], []
            for text in batch["text"].to_pylist():
                words = terms_of(text or "")
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                terms.append(list(held))
                tfs.append(list(held.values()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (sizes, terms, tfs), COUNTED.types[1:])], schema=COUNTED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, tfs array<int>")


class Queries:
    """Terms of all queries, in both directions, and each query's best documents so far."""

    def __init__(self, terms: list[list[int]], weights: np.ndarray, k: int) -> None:
        self.k, self.weights = k, weights
        self.terms = np.array([t for ts in terms for t in ts], "int64")
        self.starts = np.cumsum([0, *map(len, terms)])[:-1]
        owner = np.repeat(np.arange(len(terms)), list(map(len, terms)))
        order = np.argsort(self.terms, kind="stable")
        self.queries = owner[order]  # the queries of term t lie from first[t] to first[t + 1]
        self.first = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.best = np.zeros((3, 0), "int64")  # query, document, score
        self.least = np.ones(len(terms), "int64")  # a document needs this score

    def keep(self, found: list[np.ndarray]) -> None:
        """Join new results and keep the k best of each query, the smaller id first among equals."""
        every = np.concatenate([self.best, *found], axis=1)
        query, doc, score = every = every[:, np.lexsort((every[1], -every[2], every[0]))]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.best = every[:, place < self.k]
        last = every[:, place == self.k - 1]
        self.least[last[0]] = last[2]

    def visit(self, m: int, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, value: np.ndarray, wanted: np.ndarray) -> np.ndarray | None:
        """Scores of one stratum's documents for the wanted queries."""
        times = self.first[term + 1] - self.first[term]
        at = np.repeat(self.first[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        query = self.queries[at]
        use = wanted[query]
        row = (np.cumsum(wanted) - 1)[query[use]]
        cell = row * len(docs) + np.repeat(doc, times)[use]
        # Sums of whole numbers below 2**53 are exact in doubles.
        scores = np.bincount(cell, np.repeat(value, times)[use], int(wanted.sum()) * len(docs)).astype("int64")
        scores = scores.reshape(-1, len(docs))
        numbers = np.flatnonzero(wanted)
        row, column = np.nonzero(scores >= self.least[numbers][:, None])
        return np.array([numbers[row], docs[column], scores[row, column]]) if len(row) else None


def search_block(queries: Queries, m: np.ndarray, docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, cells: int = 4_000_000) -> None:
    """Build the strata of some documents, sorted by `m`, and visit those that can matter."""
    ends = np.cumsum(sizes)
    cuts = [0, *(np.flatnonzero(np.diff(m)) + 1), len(m)]
    most = max(1, cells // len(queries.least))  # documents scored at a time
    strata, bounds = [], []
    for a, b in ((x, min(x + most, b)) for a, b in zip(cuts, cuts[1:]) for x in range(a, b, most)):
        low, high = ends[a] - sizes[a], ends[b - 1]
        term, tf = terms[low:high], tfs[low:high]
        frequencies, place = np.unique(tf, return_inverse=True)
        impact = SCORE * frequencies // (1000 * frequencies + 20 * int(m[a]))
        value = queries.weights[term] * impact[place]
        top = np.zeros(len(queries.weights), "int64")
        np.maximum.at(top, term, value)
        strata.append((int(m[a]), docs[a:b], np.repeat(np.arange(b - a), sizes[a:b]), term, value))
        bounds.append(np.add.reduceat(top[queries.terms], queries.starts))
    found, rows = [], 0
    for i in np.argsort([-bound.max() for bound in bounds], kind="stable"):
        wanted = bounds[i] >= queries.least
        if wanted.any() and (hits := queries.visit(*strata[i], wanted)) is not None:
            found.append(hits)
            rows += hits.shape[1]
            if rows > 4 * queries.k * len(queries.least):
                queries.keep(found)
                found, rows = [], 0
    if found:
        queries.keep(found)


def search(strata: DataFrame, terms: list[list[int]], weights: list[int], k: int) -> DataFrame:
    """Each task's k best documents of each query. `strata` comes sorted by m."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, held, postings = Queries(terms, np.array(weights, "int64"), k), [], 0

        def flush() -> None:
            if held:
                search_block(queries, *(np.concatenate(column) for column in zip(*held)))
                held.clear()

        for batch in batches:
            lists = batch["terms"], batch["tfs"]
            sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False).astype("int64")
            held.append((batch["m"].to_numpy(), batch["doc_id"].to_numpy(), sizes,
                         *(x.flatten().to_numpy().astype("int64") for x in lists)))
            postings += sizes.sum()
            if postings > BLOCK:
                flush()
                postings = 0
        flush()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(queries.best, FOUND.types)], schema=FOUND)

    return strata.select("m", "doc_id", "terms", "tfs").mapInArrow(run, "query int, doc_id long, score long")


def rank_block(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    """The k best documents for each of a few queries."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    counted = saved(count_terms(docs, vocabulary), "term-counts")
    total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = [math.floor(WEIGHT * math.log((2 * total + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))]
    share = F.expr(f"CAST({DISCOUNT} * n AS DECIMAL(38, 0)) * {total} div {max(length, 1)}")
    strata = (counted.where("size(terms) > 0").withColumn("m", (100 - DISCOUNT + share).cast("long"))
              .withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
              .repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id"))
    found = search(strata, [[vocabulary[t] for t in terms] for _, terms in items], weights, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query int, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, at_once: int = 200_000) -> DataFrame:
    """For each row of `queries` (item_id, text), its k best rows of `docs` (doc_id, text) with a score above 0.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by ascending doc_id,
    a null one last. Equal query rows count once, and a query or document without terms has no
    results. Repeated documents each have their own rank. Queries go to all documents in
    blocks of about `at_once` terms, so that a long list of them needs no more memory."""
    result, block, size = None, [], 0

    def search_all() -> DataFrame:
        part = rank_block(docs, block, k)
        return part if result is None else result.unionByName(part)

    for item, text in queries.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").toLocalIterator():
        terms = set(terms_of(text or ""))
        if terms:
            block.append((item, terms))
            size += len(terms)
        if size >= at_once:
            result, block, size = search_all(), [], 0
    if block:
        result = search_all()
    return result if result is not None else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
