"""Mended conversations against trying all edits. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from recondeck.llm import conversations as conv

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")
LEGAL = {"su", "ua", "au"}


def all_edits(rows):
    """rows: (initial, must go, truncated). The cheapest edits by trying each one."""
    best = (2 * len(rows), "D" * len(rows), tuple([None] * len(rows)))

    def go(i, cost, edits, roles, made, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(rows) and SOUND.fullmatch(roles):
            best = min(best, (cost, edits, made), key=lambda b: b[:2])
        if inserted < 2:
            for r in "ua":
                go(i, cost + 5, edits + "I", roles + r, made + (r,), inserted + 1)
        if i < len(rows):
            initial, gone, truncated = rows[i]
            go(i + 1, cost + 2, edits + "D", roles, made, 0)
            if not gone:
                go(i + 1, cost + 5 * truncated, edits + "K", roles + initial, made + ((i, None),), 0)
                for r in "ua":
                    go(i + 1, cost + 5 * truncated + 1, edits + "R", roles + r, made + ((i, r),), 0)

    go(0, 0, "", "", (), 0)
    return best[0], best[1], [m for m in best[2] if m is not None]


def brute_force(rows):
    """rows: (turn, role, text) of one conversation."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    counts, seen, states = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        states.append((role[:1] or "-", fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {t for t, _, _ in rows if t is not None}
    cost, edits, made = all_edits(states)
    names = {"u": "user", "a": "assistant"}
    lines = [names[m] + ":" if isinstance(m, str) else f"{names[m[1]] if m[1] else rows[m[0]][1]}:{rows[m[0]][2]}" for m in made]
    illegal = sum(a[0] + b[0] not in LEGAL for a, b in zip(states, states[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def check(spark, rows, more=()):
    clashing = [F.lit("x").alias(n) for n in ("at", "key", "symbols", "place", "head", "n", "pieces", "audit", "first", "since")]
    table = spark.createDataFrame(rows, TURNS).repartition(3).select("*", *clashing)
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(m,) for m in more], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conv.mending_report(table, ids).collect()}
    groups = {m: [] for m in more}
    for conv_id, *row in rows:
        groups.setdefault(conv_id, []).append(row)
    groups.pop(None, None)
    assert got == {i: brute_force(g) for i, g in groups.items()}


TEXTS = ["Yes.", "No!", "cut", "", " \n", "Well?  ", "É."]


def test_random_conversations(spark):
    rng = random.Random(3)
    check(spark, [(i, turn + (turn > 2), rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), f"{rng.choice(TEXTS)}")
                  for i in range(250) for turn in range(rng.randint(1, 6))], more=[900])


def test_odd_rows(spark):
    check(spark, [(1, None, None, None), (2, None, "user", "b."), (2, None, "user", "a."), (2, 5, "", "x."), (3, 1, "user", "Hi."),
                  (3, 1, "user", "Hi."), (3, 1, "user", "Hi."), (3, 2, "assistant", "word " * 20_000 + "."), (None, 1, "user", "x."),
                  (4, 9, "user", None), (5, 0, "system", "s."), (6, 2, "assistant", "a."), (6, 2, "user", "a.")])


def test_no_rows(spark):
    found, mended = conv.mend(spark.createDataFrame([], TURNS))
    assert found.count() == 0 and mended.count() == 0


def test_one_conversation_over_many_ranges(spark, monkeypatch):
    """Each piece is solved by itself; the whole must be as cheap as a plain pass over all rows."""
    monkeypatch.setattr(conv, "PIECE", 16)
    rng = random.Random(4)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"{i % 60} {rng.choice(['a.', 'b'])}") for i in range(3000)]
    found, mended = conv.mend(spark.createDataFrame(rows, TURNS))
    found, roles = found.first(), [r.role for r in mended.orderBy("place").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    edits = found.audit.replace("I", "")
    assert len(edits) == 3000 and found.duplicate > 1000
    seen, best = set(), {conv.START: (0, ""), }
    for _, _, role, text in rows:
        symbol = ("1" if (role, text) in seen else role[0] if text[-1] == "." else role[0].upper())
        seen.add((role, text))
        step, new = conv.row_matrix(symbol), {}
        for i, (cost, done) in best.items():
            for j in conv.STATES:
                if step[i][j]:
                    new[j] = min(new.get(j, (1 << 60, "")), (cost + step[i][j][0], done + conv.spell(step[i][j][1])))
        best = new
    assert (found.cost, edits) == min((best[j][0], best[j][1].replace("I", "")) for j in (conv.START, conv.ASSISTANT) if j in best)


@pytest.mark.parametrize("symbols", ["ua" * 5000, "uuaa" * 999 + "S" * 77])
def test_rules_change_no_answer(symbols):
    fresh, parts = conv.Grammar(), [symbols[i:i + 7] for i in range(0, len(symbols), 7)]
    together = fresh.solve([symbols, *parts])
    fresh.rules, bare = {}, conv.Grammar()
    bare.compress = lambda text: text
    assert together == bare.solve([symbols, *parts])
