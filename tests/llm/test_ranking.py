"""Ranked search against scores worked out one by one. All texts are made up for the tests."""

import math
import random
import re

import pytest

from recondeck.llm import ranking
from tests.llm.fixtures import clashing, documents, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs, items, k):
    split = lambda text: TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    texts = [(doc, split(text)) for doc, text in docs]
    texts = [(doc, words) for doc, words in texts if words]
    total, length = len(texts), sum(len(words) for _, words in texts)
    out = []
    for item, text in set(items):
        scores = []
        for doc, words in texts:
            m, score = 50 + 50 * len(words) * total // length, 0
            for term in set(split(text)) & set(words):
                tf, df = words.count(term), sum(term in other for _, other in texts)
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores, key=lambda s: s[:3])[:k])]
    return sorted(out, key=str)


def check(spark, docs, items, k=5, **options):
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = ranking.rank_documents(docs, queries, k, **options)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force([(r.doc_id, r.text) for r in docs.collect()], items, k)


@pytest.fixture(params=[4_000_000, 50], ids=["one block", "many blocks"])
def block(request, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", request.param)


@pytest.mark.parametrize("at_once", [200_000, 10])
def test_random_texts(spark, block, at_once):
    rng = random.Random(2)
    docs = documents(spark, [(i, prose(i % 90, rng.choice([1, 3, 20, 20, 20, 150]))) for i in range(120)])
    check(spark, docs, [(i, prose(i + 500, 12)) for i in range(8)], at_once=at_once)


def test_odd_rows_ties_and_clashing_names(spark):
    items = [(1, "one"), (1, "one"), (2, None), (3, " ,. "), (None, "ONE w3 É"), (5, prose(1, 9)), (5, prose(2, 9))]
    check(spark, clashing(odd_documents(spark)), items)


def test_separators_and_case(spark):
    docs = documents(spark, [(1, "A-b_c\x7fd É"), (2, "a b c d é"), (3, "ab cd ab"), (4, "x"), (5, "y")])
    check(spark, docs, [(1, "a B"), (2, "é"), (3, "É"), (4, "ab cd"), (5, "d")])


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a")])
    check(spark, docs.where("false"), [(1, "a")])
    check(spark, docs, [(1, None)])
