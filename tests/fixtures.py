"""Small hand-made tables. Names and tickets are invented for the tests."""

import datetime as dt

from recondeck.schemas import ACTOR, LEDGER

T0 = dt.datetime(2024, 1, 1)
PEOPLE = [(1, "ADA", "STONE"), (2, "BEN", "MARSH"), (3, "CORA", "VALE"),
          (4, "DEV", "NORTH"), (5, "ELI", "BROOK"), (6, "FAY", "RIDGE")]


def actors(spark, rows=None):
    rows = PEOPLE if rows is None else rows
    return spark.createDataFrame([(a, f, l, T0) for a, f, l in rows], ACTOR)


def actors_ts(spark, rows):
    return spark.createDataFrame(rows, ACTOR)


def ledger(spark, rows):
    """rows: (id, message, details, 'YYYY-MM-DD' or None, status, ticket)"""
    out = []
    for i, m, d, day, st, tk in rows:
        cd = dt.date.fromisoformat(day) if day else None
        out.append((i, m, d, cd, st, dt.datetime(2024, 1, 1, 6), tk))
    return spark.createDataFrame(out, LEDGER)
