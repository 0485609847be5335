"""Packing tokenized documents into training sequences.

Documents are cut only where they exceed a window. The remainders' lengths make
a histogram; non-negative least squares finds how often each combination of two
or three lengths that fills a window exactly should be used, and what rounding
leaves is packed greedily. Only the histogram, which has one count per possible
length, reaches Spark's driver; the plan is applied to all pieces in parallel."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recondeck.llm.bpe import LONGEST_KEPT, in_parts
from recondeck.llm.common import saved

WINDOW, END_ID = 2048, 1


class ChunkTokenizer(dict):
    """Tokenizes texts by their chunks between blanks, each distinct one once, and
    keeps each chunk's ids as little-endian unsigned 32-bit numbers.

    Fits tokenizers that drop case and white space, never join across white space,
    and keep a run of letters whole and apart from punctuation. Such a run of a-z
    goes straight to the tokenizer's model, which is several times faster."""

    def __init__(self, path: str, cache: int = 400_000) -> None:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self.tokenizer, self.cache = Tokenizer.from_file(path), cache
        self.model = self.tokenizer.model

    def __missing__(self, chunk: bytes) -> bytes:
        word, last = chunk[:-1], chunk[-1:]
        if chunk.isalpha() and chunk.islower():
            raw = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(chunk.decode())])
        elif last in (b".", b",") and word.isalpha() and word.islower():
            raw = self[word] + self[last]
        else:
            raw = np.array(self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(chunk) <= LONGEST_KEPT:
            self[chunk] = raw
        return raw

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids."""
        for text in texts:
            if len(self) > self.cache:
                self.clear()
            raw = text.encode("utf-8", "replace").replace(b"\n", b" ")
            # lower case saves entries; names of special tokens contain "|" and must stay as they are
            yield b"".join(map(self.__getitem__, (raw if b"<|" in raw else raw.lower()).split(b" ")))


@lru_cache(maxsize=1)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """One for each Python process, so that tasks share what it has learned."""
    return ChunkTokenizer(path)


SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, task int, turn long"
NAMES = [x.split()[0] for x in SCHEMA.split(", ")]
TYPES = [pa.int64()] * 5 + [pa.binary(), pa.int32(), pa.int64()]


def pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Each document's ids and an end id, in pieces of `window` ids and a rest.

    The tokenizer's file must lie at that path on every machine. `ids` is null
    unless wanted. `turn` counts the pieces of one length within their `task`, so
    that they can be numbered later without moving any ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chunk_tokenizer(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        task, turns = TaskContext.get().partitionId(), Counter()
        for batch in (part for whole in batches for part in in_parts(whole)):
            out = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"].to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * window):
                    part = ids[at:at + 4 * window]
                    size = len(part) // 4
                    out.append((doc_id, at // 4, size, zlib.crc32(part), len(ids) // 4, part if with_ids else None, task, turns[size]))
                    turns[size] += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), TYPES)], names=NAMES)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, SCHEMA)


def combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of two or three lengths (0: none) that occur and fill a window."""
    window, have = len(counts) - 1, np.flatnonzero(counts)
    if not len(have):
        return np.zeros((0, 3), "int64")
    a, b = (x.ravel() for x in np.meshgrid(have, have, indexing="ij"))
    c = window - a - b
    fits = (a <= b) & ((c == 0) | (c >= b)) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    occurs = (c == 0) | (counts[c] > 0)
    return np.c_[a, b, c][occurs]


def solve_counts(rows: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradient: how often to
    use each combination so that the lengths used come close to the histogram."""
    size = len(counts)
    used = rows > 0
    use = lambda x: np.bincount(rows.ravel(), np.repeat(x, 3) * used.ravel(), size)
    back = lambda r: (r[rows] * used).sum(1)
    x = np.zeros(len(rows))
    if not len(rows):
        return x
    norm = np.ones(len(rows))
    for _ in range(12):  # largest eigenvalue by power iteration
        norm = back(use(norm))
        largest = np.linalg.norm(norm)
        norm /= largest
    y, t = x, 1.0
    for _ in range(steps):
        new = np.maximum(0, y - back(use(y) - counts) / (1.05 * largest))
        later = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = new, new + (t - 1) / later * (new - x), later
    return x


@dataclass
class Plan:
    """For each length, the ranks from `first` on go to sequences from `sequence`
    on, one each, at `offset`."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int
    solved: int  # how many of them the least-squares solution fills


def pack_plan(counts: np.ndarray) -> Plan:
    """counts[n]: pieces of n tokens; the last entry is for full windows."""
    counts = counts.astype("int64").copy()
    window, taken, made, out = len(counts) - 1, np.zeros(len(counts), "int64"), 0, []

    def use(lengths: list[int], times: int) -> None:
        nonlocal made
        offset = 0
        for n in lengths:  # a length that occurs twice takes two runs of ranks
            out.append((n, taken[n], made, offset))
            taken[n] += times
            counts[n] -= times
            offset += n
        made += times

    if counts[window]:
        use([window], int(counts[window]))
    rows = combinations(counts)
    wanted = solve_counts(rows, counts)
    # The solution spreads over many combinations that it uses less than once each. So the
    # largest shares are rounded up, until as many sequences are made as it asks for.
    start, goal = made, made + round(wanted.sum())
    for i in np.argsort(-wanted, kind="stable")[:np.count_nonzero(wanted > 1e-6)]:
        if made >= goal:
            break
        lengths = [int(n) for n in rows[i] if n]
        times = min(max(1, round(wanted[i])), goal - made, *(int(counts[n]) // lengths.count(n) for n in lengths))
        if times > 0:
            use(lengths, times)
    solved = made - start
    while counts.any():  # the longest piece first, then the longest that still fits
        left, lengths = window, []
        rest = counts.copy()
        while left and (fits := np.flatnonzero(rest[:left + 1])).size:
            n = int(fits[-1])
            times = min(int(rest[n]), left // n)
            lengths += [n] * times
            rest[n] -= times
            left -= n * times
        use(lengths, min(int(counts[n]) // lengths.count(n) for n in set(lengths)))
    table = np.array(out, "int64").reshape(-1, 4)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return Plan(*table.T, made, solved)


def pack(parts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stored `pieces` with sequence_id and offset in place of task and turn.

    Pieces stay whole, and those of a sequence lie side by side from offset 0.
    Repeated documents are packed as often as they occur. No rows give no rows."""
    sums = saved(parts.groupBy("length", "task").agg(F.count("*").alias("n")), "pack-counts")
    counts = np.zeros(window + 1, "int64")
    for n, total in sums.groupBy("length").agg(F.sum("n")).collect():
        counts[n] = total
    plan = pack_plan(counts)
    spread = plan.length * (1 << 44) + plan.first

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(spread, lengths.to_numpy() * (1 << 44) + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan.sequence[at] + ranks.to_numpy() - plan.first[at], "offset": plan.offset[at]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(sums.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")), "pack-starts")
    placed = parts.join(starts, ["length", "task"]).withColumn("_place", place("length", F.col("_before") + F.col("turn")))
    return placed.select(*[c for c in parts.columns if c not in ("task", "turn")], "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Tokenize and pack: doc_id, start, length, ids_crc32, doc_tokens, ids,
    sequence_id, offset for each piece. A null or empty text is its end id alone."""
    return pack(saved(pieces(docs, tokenizer_path, window, with_ids), "pack-pieces"), window)
