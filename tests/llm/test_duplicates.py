"""Exact, near and line duplicates against brute force."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from recondeck.llm import common, exact, lines, simhash
from recondeck.operators.components import connected_components
from tests.llm.fixtures import DOCS, clashing, documents, odd_documents, prose


def fold(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def exact_groups(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(fold(t), []).append(i)
    out = []
    for i, t in rows:
        ids = groups[fold(t)]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(fold(t).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("capacity", [1_000_000, 2])
def test_exact_duplicates(spark, capacity):
    docs = clashing(odd_documents(spark))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = sorted((tuple(r) for r in exact.exact_duplicates(docs, capacity).collect()), key=str)
    assert got == exact_groups(rows)


def test_directory_doubles_until_buckets_fit(spark):
    entries = spark.range(2000).select(F.xxhash64("id").alias("hash"))
    buckets = exact.directory(entries, 100)
    assert len(buckets) & (len(buckets) - 1) == 0 and len(buckets) >= 32
    sizes = entries.groupBy(exact.bucket_of(F.col("hash"), buckets).alias("b")).count().collect()
    assert max(r["count"] for r in sizes) <= 100 and sum(r["count"] for r in sizes) == 2000


def test_colliding_hashes_form_a_chain(spark):
    texts = spark.createDataFrame([(0, 5, "a", 1), (0, 5, "b", 2), (0, 5, "a", 3), (1, 6, "c", None)],
                                  "bucket int, hash long, folded string, doc_id long")
    got = {(r["text_sha256"], r["keep_id"], r["group_size"]) for r in exact.chains(texts).collect()}
    assert got == {(hashlib.sha256(t).hexdigest(), k, n) for t, k, n in ((b"a", 3, 2), (b"b", 2, 1), (b"c", None, 1))}


def plain_simhash(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups_of(ids, linked):
    """Smallest member of each item's group, by merging."""
    of = {i: i for i in ids}
    for a, b in linked:
        x, y = of[a], of[b]
        if x != y:
            low, high = min(x, y), max(x, y)
            of = {k: low if v == high else v for k, v in of.items()}
    return of


def test_near_duplicates(spark):
    base = prose(5, 300).split()
    texts = [(i, " ".join(base[:i % 40] + ["new"] * (i % 3) + base[i % 40 + i % 2:])) for i in range(120)]
    texts += [(200 + i, prose(i, 30)) for i in range(60)] + [(300, None), (301, " ")]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(clashing(documents(spark, texts))).collect()}
    bits = {i: plain_simhash(t) for i, t in texts}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{b:016x}" for i, b in bits.items()}
    ids = sorted(bits)
    linked = [(a, b) for a in ids for b in ids if a < b and (bits[a] ^ bits[b]).bit_count() <= 2]
    assert {i: r["component_id"] for i, r in got.items()} == groups_of(ids, linked)


def test_links_join_all_fingerprints_within_two_bits(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(400):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = lambda x: x - (1 << 64) * (x >> 63)
    table = spark.createDataFrame([(signed(p),) for p in prints], "bits long")
    links = [tuple(r) for r in simhash.near_links(table).collect()]
    assert all(((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2 for a, b in links)
    ids = sorted(map(signed, prints))
    near = [(a, b) for a in ids for b in ids if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    assert groups_of(ids, links) == groups_of(ids, near)


def test_one_of_each_near_duplicate_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert {1, 4, 6, 9} <= set(ids) and not {2, 3, 5, 7, 8} & set(ids) and ids.count(None) == 2


def test_components_of_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(0, 300)] + [(1000 + i, 5000) for i in range(200)] + [(7, 7), (None, 3)]
    random.Random(1).shuffle(chain)
    got = dict(connected_components(spark.createDataFrame(chain, "a int, b int")).collect())
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in [*range(1000, 1200), 5000]}


def repeated_lines(rows, least):
    """Lines covered by a run of `least` words that occurs earlier."""
    docs = [(i, [x.strip() for x in t.split("\n") if x.strip()]) for i, t in rows]
    seen, gone = {}, set()
    for d, (i, ls) in enumerate(docs):
        for a in range(len(ls)):
            for b in range(a + 1, len(ls) + 1):
                run = tuple(ls[a:b])
                if sum(len(x.split()) for x in run) >= least:
                    if run in seen:
                        gone |= {(i, k) for k in range(a, b)}
                    else:
                        seen[run] = (i, a)
    return gone


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_lines(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join(f"{a}{i}" for i in range(rng.randint(1, 9))) for a in "abcde"]
    rows = [(d, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 14)))) for d in range(40)]
    got = {r["doc_id"]: r["text"] for r in lines.delete_repeated_lines(documents(spark, rows), 12).collect()}
    gone = repeated_lines(rows, 12)
    want = {i: "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in rows}
    assert len(gone) > 30 and got == want


def test_lines_of_odd_documents(spark):
    docs = clashing(odd_documents(spark))
    got = lines.delete_repeated_lines(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    text = {r["doc_id"]: r["text"] for r in got.collect() if r["doc_id"] in (1, 3, 6, 7, 8)}
    assert text[1] is None and text[3] == " \n\t " and len(text[6]) > 50_000 and text[7] == ""
    assert len(text[8].split("\n")) == 1  # the one line that was changed


def test_likely_rows_hold_all_wanted_ones(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    for wanted in (0, 1, 3000):
        got = common.with_likely(rows, "hash", rows.where(F.col("id") < wanted).select("hash"))
        found = {r["id"] for r in got.where("likely").collect()}
        assert got.count() == 20_000 and set(range(wanted)) <= found and len(found) < wanted + 2000


def test_texts_without_repeated_lines_are_not_shuffled(spark, tmp_path):
    repeated = prose(1, 80)
    rows = [(i, f"{prose(i, 400)}\n{repeated if i < 3 else i}") for i in range(2, 400)]
    documents(spark, [*rows, (1000, repeated)]).coalesce(1).write.parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many repeated runs
    try:
        got = lines.delete_repeated_lines(spark.read.parquet(str(tmp_path / "docs"))).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r["doc_id"]: r["text"] for r in got} == dict(rows) | {1000: ""}
    ids = [r["doc_id"] for r in got][:300]
    assert ids == sorted(ids)  # a shuffle would have dealt them out by hash


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert lines.delete_repeated_lines(none).count() == 0
