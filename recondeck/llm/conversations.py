"""Mending the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and assistant in
turns. Rows may be kept, given another role or deleted, and empty turns may be inserted.
Each row is a symbol: its role's initial and its fault. What a run of rows can do is a
small matrix over the four states a conversation can be in: the cheapest edits that lead
from one state to another. Matrices of neighbouring runs multiply in the min-plus way.

Conversations repeat the same patterns of symbols. Re-Pair replaces frequent pairs by
rules, and a rule's matrix is worked out once, from those of its two parts, for all
conversations that contain it."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recondeck.llm.common import saved

SPACE = " \t\n\x0b\f\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after a row of that initial, where it may follow, and after any inserted or relabelled row.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
NEW = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
#: A row's symbol is one of these, by its fault and its role's initial (s, u, a or other).
#: Copies are further rows equal to the one before.
SOUND, CUT, LOST, COPY = "suao", "SUAO", "1234", "5678"
#: Rows whose symbols are gathered in one piece.
PIECE = 4096
#: Rules that a grammar may hold; code points of rules start above all symbols.
RULES, FIRST_RULE = 20_000, 0x1000

Rope = str | tuple  # a text, or two ropes that share their parts with others
Matrix = list  # four rows of four entries: None or (cost, rope of edits)


def spell(rope: Rope) -> str:
    """The rope as one text."""
    out, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            todo += part[::-1]
    return "".join(out)


def least(a: tuple | None, b: tuple | None) -> tuple | None:
    """The cheaper entry; of equally cheap ones that whose edits come first in ASCII order."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if spell(a[1]) <= spell(b[1]) else b


def join(a: Rope, b: Rope) -> Rope:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) < 64 else (a, b)


def product(a: Matrix, b: Matrix) -> Matrix:
    """Edits of two neighbouring runs of rows.

    The least edits of each part give the least of the whole: two different edits of
    the same rows between the same states at equal cost are never one the start of the other."""
    out = [[None] * 4 for _ in STATES]
    for i in STATES:
        for k in STATES:
            if a[i][k] is not None:
                for j in STATES:
                    if b[k][j] is not None:
                        out[i][j] = least(out[i][j], (a[i][k][0] + b[k][j][0], join(a[i][k][1], b[k][j][1])))
    return out


def insertions() -> Matrix:
    """Nothing, or one or two new rows; more would come back to an earlier state."""
    out = [[None] * 4 for _ in STATES]
    for i in STATES:
        for j, entry in ((i, (0, "")), (NEW[i], (INSERT, "I")), (NEW[NEW[i]], (2 * INSERT, "II"))):
            out[i][j] = least(out[i][j], entry)
    return out


def row_matrix(symbol: str) -> Matrix:
    """Edits of one row, with new rows before it."""
    out = [[(DELETE, "D") if i == j else None for j in STATES] for i in STATES]
    if symbol in SOUND + CUT:
        extra = TRUNCATED if symbol in CUT else 0
        for i in STATES:
            out[i][NEW[i]] = least(out[i][NEW[i]], (RELABEL + extra, "R"))
        for i, j in KEPT[symbol.lower()].items():
            out[i][j] = least(out[i][j], (extra, "K"))
    return product(insertions(), out)


class Grammar:
    """Rules for frequent pairs of symbols, with the matrix of each symbol and rule."""

    def __init__(self) -> None:
        self.matrices = {s: row_matrix(s) for s in SOUND + CUT + LOST + COPY}
        self.rules: dict[str, str] = {}

    def compress(self, text: str) -> str:
        """Apply all rules in the order they were made, then make new ones for pairs
        that occur twice or more, the most frequent first."""
        for pair, rule in self.rules.items():
            text = text.replace(pair, rule)
        while len(self.rules) < RULES:
            counts = Counter(map("".join, zip(text, text[1:])))
            frequent = [(n, p) for p, n in counts.items() if n > 1 and "\n" not in p]
            used: set[str] = set()
            for _, pair in sorted(frequent, reverse=True):
                if used.isdisjoint(pair) and len(self.rules) < RULES:  # other counts hold only for untouched symbols
                    used.update(pair)
                    self.rules[pair] = rule = chr(FIRST_RULE + len(self.rules))
                    self.matrices[rule] = product(self.matrices[pair[0]], self.matrices[pair[1]])
                    text = text.replace(pair, rule)
            if not used:
                break
        return text

    def solve(self, sequences: list[str]) -> dict[str, tuple[int, str]]:
        """The cost and edits that mend each sequence of symbols."""
        distinct = sorted(set(sequences))
        answers = {}
        for sequence, short in zip(distinct, self.compress("\n".join(distinct)).split("\n")):
            parts = [self.matrices[s] for s in short]
            while len(parts) > 1:
                parts = [product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
            whole = product(parts[0], insertions()) if parts else insertions()
            cost, edits = least(whole[START][START], whole[START][ASSISTANT])
            answers[sequence] = cost, spell(edits)
        return answers


@lru_cache(maxsize=1)
def grammar() -> Grammar:
    """One for each Python process, so that tasks share its rules."""
    return Grammar()


BROKEN = re.compile("(?=[suao]{2})(?!su|ua|au)")
INITIALS = str.maketrans(CUT + LOST + COPY, SOUND * 3)


def text_key(role: Column, text: Column) -> Column:
    return F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)


def _filled(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), text_key(role, text).alias("key"))


def ordered_rows(turns: DataFrame) -> DataFrame:
    """Distinct rows of each conversation in order, without their texts, numbered by `at`.

    Rows go by turn (nulls first), role and the text's beginning. Equal rows are merged
    before they move, and ranges of the order split a conversation of any size."""
    end = F.rtrim("text", F.lit(SPACE))
    rows = (_filled(turns).withColumns({"head": F.left("text", F.lit(32)), "blank": end == "",
                                        "cut": ~F.right(end, F.lit(1)).isin(".", "!", "?")}).drop("text")
            .groupBy("conv_id", "turn", "role", "head", "key", "blank", "cut").agg(F.count("*").alias("n")))
    since = F.struct(F.col("turn").isNotNull(), "turn")
    first = rows.groupBy("conv_id", "key").agg(F.min(since).alias("since"))
    rows = rows.join(first, ["conv_id", "key"]).withColumn("first", F.col("since") == since)
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    fault = F.when(F.col("blank") | ~F.col("first"), F.lit(LOST)).when(F.col("cut"), F.lit(CUT)).otherwise(F.lit(SOUND))
    symbols = F.concat(F.substring(fault, kind, F.lit(1)), F.repeat(F.substring(F.lit(COPY), kind, F.lit(1)), (F.col("n") - 1).cast("int")))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "head", "key"]
    kept = F.when(F.col("first"), 1).otherwise(0)
    rows = rows.select("conv_id", "turn", "role", "head", "key", symbols.alias("symbols"),
                       F.when(F.col("blank"), F.col("n")).otherwise(0).alias("blank"),
                       F.when(~F.col("blank"), F.col("n") - kept).otherwise(0).alias("duplicate"),
                       (~F.col("blank") & F.col("cut") & F.col("first")).cast("int").alias("truncated"))
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("head")
    return saved(placed.withColumn("at", F.monotonically_increasing_id()), "conversation-rows")


def plan_edits(rows: DataFrame) -> DataFrame:
    """Per conversation: its symbols in pieces (`pieces`: first `at`, symbols), the number
    of neighbours whose roles can't follow each other, the cost and the edits.

    Pieces are gathered first, so that a long conversation never takes more than a
    letter a row in one place, as much as its edits do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = ["".join(p["symbols"] for p in pieces) for pieces in batch["pieces"].to_pylist()]
            answers = grammar().solve(sequences)
            columns = zip(*((len(BROKEN.findall(s.translate(INITIALS))), *answers[s]) for s in sequences))
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
            if arrays:
                yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["pieces"], *arrays],
                                                 names=["conv_id", "pieces", "illegal", "cost", "audit"])

    listed = F.array_sort(F.collect_list(F.struct("at", "symbols")))
    pieces = rows.groupBy("conv_id", F.expr(f"at div {PIECE}")).agg(listed.alias("rows")).select(
        "conv_id", F.struct(F.col("rows")[0]["at"].alias("at"), F.array_join("rows.symbols", "").alias("symbols")).alias("piece"))
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    schema = "conv_id long, pieces array<struct<at: long, symbols: string>>, illegal long, cost long, audit string"
    return saved(whole.select(F.col("conv_id").cast("long"), "pieces").mapInArrow(run, schema), "conversation-edits")


def apply_edits(turns: DataFrame, rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, place (from 0), role and text of each turn."""
    def turns_of(conv_id: int, pieces: list[dict], audit: str) -> Iterator[tuple]:
        edits, state, place = iter(audit + " "), START, 0
        role = lambda: "user" if state == USER else "assistant"
        for piece in [*pieces, {"at": 0, "symbols": " "}]:  # the last one is for new turns at the end
            at = piece["at"] - 1
            for symbol in piece["symbols"]:
                at += symbol not in COPY  # copies have no row of their own
                while (edit := next(edits)) == "I":
                    state = NEW[state]
                    yield conv_id, place, None, role()
                    place += 1
                if edit in "KR":
                    state = (NEW if edit == "R" else KEPT[symbol.lower()])[state]
                    yield conv_id, place, at, role() if edit == "R" else None
                    place += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.int64(), pa.int64(), pa.int64(), pa.string()
        for batch in batches:
            made = chain.from_iterable(map(turns_of, *(batch[c].to_pylist() for c in ("conv_id", "pieces", "audit"))))
            while rows := list(islice(made, 10_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["conv_id", "place", "at", "new_role"])

    made = plan.select("conv_id", "pieces", "audit").mapInArrow(run, "conv_id long, place long, at long, new_role string")
    keys = made.where("at is not null").join(rows.select("at", "turn", "role", "key"), "at")
    texts = _filled(turns).select("conv_id", "key", "text").groupBy("conv_id", "key").agg(F.any_value("text").alias("text"))
    kept = keys.join(texts, ["conv_id", "key"]).select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.unionByName(made.where("at is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text")))


def mend(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and mend the faults of conversations (conv_id, turn, role, text).

    Returns two tables. The first has a row per conversation: gaps (turn numbers missing
    between the lowest and the highest), blank, duplicate and truncated rows (the first
    that applies), illegal neighbours, the cost, and the edits in order (Keep, Relabel,
    Delete, Insert). The second has the mended turns, as `apply_edits` returns them.

    A null role or text counts as one blank; rows without a turn come first and leave no
    gaps. Of equal rows all but the first are duplicates. Rows without a conv_id belong to
    no conversation. No rows give no conversations."""
    turns = turns.where("conv_id is not null")
    rows = ordered_rows(turns)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0))
    counts = rows.groupBy("conv_id").agg(gaps.cast("long").alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    plan = plan_edits(rows)
    return counts.join(plan.drop("pieces"), "conv_id"), apply_edits(turns, rows, plan)


def conversation_digests(mended: DataFrame) -> DataFrame:
    """SHA-256 of each mended conversation, its turns as `role:text` with line feeds between.

    Such a hash reads its input in order, so one task passes over a conversation, but
    holds only one turn at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, line in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "line"))):
                if place == 0:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string()))], names=["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    lines = mended.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, "conv_id long, sha256 string")


def mending_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What `mend` finds and a digest of what it makes, for every conv_id of `conversations`.

    A conversation without rows has zeros, no edits and the digest of an empty text."""
    found, mended = mend(turns)
    every = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left").join(conversation_digests(mended), "conv_id", "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.select("conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
