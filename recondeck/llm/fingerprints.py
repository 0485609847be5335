"""Bottom-k fingerprints of documents.

A fingerprint holds the k smallest hashes of a text's word shingles. Two of them
estimate how much the texts share and how many shingles they have; the k
smallest of two fingerprints' union are the fingerprint of both parts together."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recondeck.llm.common import in_order

#: Words in a shingle; hashes kept; bytes of each hash.
WIDTH, K, BYTES = 5, 128, 6
SPACE = 256 ** BYTES


#: Odd multipliers that tell a word's place in its shingle.
PLACES = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


class WordHashes(dict):
    """64-bit hashes of words, kept while there are few enough."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def bottom_k(text: str, known: WordHashes, k: int = K) -> np.ndarray:
    """The k smallest distinct shingle hashes, rising. A text of fewer than WIDTH
    words is one shingle; one without words has none."""
    words = text.encode("utf-8", "replace").lower().split()
    codes = np.fromiter(map(known.__getitem__, words), "uint64", len(words))
    if not len(codes):
        return codes
    n = max(1, len(codes) - WIDTH + 1)
    h = codes[:n] * PLACES[0]
    for i in range(1, min(WIDTH, len(codes))):
        h += codes[i:i + n] * PLACES[i]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h >>= np.uint64(64 - 8 * BYTES)
    for take in (2 * k, len(h)):  # repeats may leave too few of the first cut
        low = np.unique(np.partition(h, take)[:take] if take < len(h) else h)
        if len(low) >= k or take >= len(h):
            break
    return low[:k]


def to_text(low: np.ndarray) -> str:
    return base64.b64encode(low.astype(">u8").view("u1").reshape(-1, 8)[:, 8 - BYTES:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), "u1").reshape(-1, BYTES)
    return np.pad(raw, ((0, 0), (8 - BYTES, 0))).reshape(-1).view(">u8").astype("uint64")


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The fingerprint of both parts together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(low: np.ndarray, k: int = K) -> float:
    """Exact below k, else estimated from how densely the smallest k lie."""
    return float(len(low)) if len(low) < k else (k - 1) / ((float(low[-1]) + 1) / SPACE)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Shared share of all distinct shingles. Two texts without words are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = merge(a, b, k)
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Share of a's distinct shingles that b has too."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k) / distinct_shingles(a, k))


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, contained_in_edited double, distinct_shingles double")


def edited(text: str, following: str) -> str:
    """The text with its last third taken from the start of another."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare.

    The edit puts the start of the next document, by falling doc_id, in place of
    the last third; the first document follows the last. One row per row of
    `docs`: a null text counts as empty, a null doc_id comes last, and rows that
    share a doc_id follow each other by their texts' hashes."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.coalesce(F.bitwise_not("doc_id"), F.lit(2 ** 63 - 1)))
    dealt = in_order(rows, "key", wrap=True).sortWithinPartitions("bucket", "turn", "key", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        last = None  # (bucket, doc_id, text, fingerprint) that waits for its next document
        for batch in batches:
            out = []
            for bucket, turn, doc_id, text in zip(*(batch[c].to_pylist() for c in ("bucket", "turn", "doc_id", "text"))):
                if turn == -1:
                    continue
                low = bottom_k(text, known)
                if last and last[0] == bucket:
                    _, at, own, mine = last
                    new = edited(own, text)
                    other = bottom_k(new, known)
                    out.append((at, len(own), hashlib.sha256(new.encode("utf-8", "replace")).hexdigest(), to_text(mine),
                                to_text(other), resemblance(mine, other), resemblance(mine, low),
                                containment(mine, other), distinct_shingles(mine)))
                last = (bucket, doc_id, text, low) if turn == 0 else None
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), TYPES)], names=NAMES)

    return dealt.mapInArrow(run, SCHEMA)


NAMES = [x.split()[0] for x in SCHEMA.split(", ")]
TYPES = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[x.split()[1]] for x in SCHEMA.split(", ")]
