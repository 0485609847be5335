"""Near duplicates by SimHash, found through counts of set bits.

A fingerprint is cut into 16 segments of four bits, and the numbers of set bits
in them make it a point on a grid. Flipping a bit moves the point by one step,
so fingerprints within two bits lie within two steps of each other and meet in
a cell next to both. Only fingerprints that meet are compared bit by bit."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recondeck.llm.common import saved
from recondeck.operators.components import connected_components

#: Words in a shingle; hash seed. The grid join links fingerprints within two bits.
WIDTH, SEED = 3, 42
CHUNK = 1 << 16


def simhash(text: bytes, width: int = WIDTH) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 hashes,
    repeats included. A-Z are lower-cased and words joined by one space; fewer
    words than `width` are one shingle, and a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    ones = np.zeros(64, "int64")
    for i in range(0, n, CHUNK):
        part = words[i:i + CHUNK + width - 1]
        shingles = map(b" ".join, zip(*(part[j:] for j in range(min(width, len(words))))))
        h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "uint64")
        ones += np.unpackbits(h.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(ones * 2 > n, bitorder="little").view("int64")[0])


def simhash_of(text: Column, width: int = WIDTH) -> Column:
    """The SimHash of a whole text as a signed 64-bit number; null counts as empty."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return run(F.coalesce(text.cast("binary"), F.lit(b"")))


FOURTHS = 0x1111111111111111


def grid_point(bits: Column) -> Column:
    """Set bits of each four-bit segment plus one, in one hexadecimal digit each."""
    fourth = [F.shiftrightunsigned(bits, i).bitwiseAND(F.lit(FOURTHS)) for i in range(4)]
    return fourth[0] + fourth[1] + fourth[2] + fourth[3] + F.lit(FOURTHS)


#: Bits in which blocks of a fingerprint begin, and where the last one ends. Fingerprints
#: within two bits have one of the three blocks in common.
BLOCKS = 0, 21, 42, 64


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints `bits` that join all pairs within
    two bits, directly or through a third one that is as near to both.

    Every fingerprint visits its own grid cell and the 32 next to it, in each with its
    three blocks of bits. Visits that share cell and block with no other fall away, so
    strangers that meet in a cell as the table grows cost nothing more. In a cell, two
    fingerprints are within two bits if and only if each reaches one common value there
    by flipping one bit at most, so each is linked to the smallest that reaches the
    value: as many links as visitors, however crowded a cell is."""
    steps = [F.struct(F.lit(i).alias("segment"), F.lit(s * 16 ** i).cast("long").alias("by"))
             for i, s in [(-1, 0), *((i, s) for i in range(16) for s in (1, -1))]]
    visits = prints.select("bits", grid_point(F.col("bits")).alias("point"), F.explode(F.array(*steps)).alias("step")).select(
        "bits", "step.segment", (F.col("point") + F.col("step.by")).alias("cell"))
    blocks = [F.xxhash64("cell", F.lit(a), F.shiftrightunsigned("bits", a).bitwiseAND(F.lit((1 << (b - a)) - 1)))
              for a, b in zip(BLOCKS, BLOCKS[1:])]
    keys = visits.select(F.explode(F.array(*blocks)).alias("key"))
    shared = saved(keys.groupBy("key").count().where("count > 1").select("key"), "simhash-shared")
    met = visits.select("*", F.explode(F.array(*blocks)).alias("key")).join(shared, "key").select("bits", "segment", "cell").distinct()
    # One flipped bit leads from a fingerprint's own cell to the one next to it in that bit's segment.
    flips = F.expr("IF(segment < 0, array(bits), transform(sequence(0, 3), i -> bits ^ shiftleft(1L, 4 * segment + i)))")
    reached = met.select("bits", "cell", F.explode(flips).alias("value")).where(
        grid_point(F.col("value")) == F.col("cell")).select("bits", "value")
    reached = saved(reached, "simhash-reached")
    least = reached.groupBy("value").agg(F.min("bits").alias("b"), F.count("*").alias("n")).where("n > 1")
    return reached.join(least, "value").where("bits != b").select(F.col("bits").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits), component_id for each row.

    Documents whose fingerprints differ in two bits or fewer are linked, and
    component_id is the smallest doc_id reachable through links. Texts without
    words share fingerprint zero and are linked like any others; null doc_ids
    name a component only if it has no other."""
    prints = saved(docs.select("doc_id", simhash_of(F.col("text"), width).alias("bits")), "simhash")
    groups = connected_components(near_links(prints.select("bits").distinct()), "simhash-groups")
    roots = prints.join(groups.select(F.col("node").alias("bits"), "root"), "bits", "left").select(
        "doc_id", "bits", F.coalesce("root", "bits").alias("root"))
    first = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return roots.join(first, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """`docs` with one document of each near-duplicate group: the smallest doc_id.
    Rows that share a doc_id are one document; those without one stay."""
    groups = near_duplicates(docs.where("doc_id is not null"), width)
    extra = groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).where("doc_id != first").select("doc_id")
    return docs.join(saved(extra, "simhash-extra"), "doc_id", "left_anti").select(docs.columns)
