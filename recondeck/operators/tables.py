"""Reconciling many tables with their copies, each described by settings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recondeck.operators.checks import both_checks, violation_summary


@dataclass(frozen=True)
class Table:
    """A table to compare with its copy: its key and the compared columns (none
    given: all outside the key)."""

    name: str
    keys: Sequence[str]
    compare: Sequence[str] = ()


@dataclass(frozen=True)
class Reference:
    """A column whose values are keys of a parent table."""

    child: str
    column: str
    parent: str
    key: str


Read = Callable[[str], DataFrame]


def reconcile_tables(tables: Sequence[Table], source: Read, copy: Read, cycle_date, min_violations: int = 2) -> DataFrame:
    """Both shipped checks for each table, as findings that name it.

    ``source`` and ``copy`` give a table by its name. A key with a null equals no
    other, a comparison with a null is no difference, and NaN equals NaN."""
    found = []
    for t in tables:
        rows = source(t.name)
        compare = list(t.compare) or [c for c in rows.columns if c not in t.keys]
        wording = ((f"Mismatch in reconciliation - Source vs Target [{t.name}]", f" Row(s) missing in {t.name}_copy table"),
                   (f"Mismatch in reconciliation - Data Validation between source and target [{t.name}]",
                    f" Row(s) with mismatched details between {t.name} and {t.name}_copy tables"))
        found.append(both_checks(rows, copy(t.name), t.keys, compare, cycle_date, wording, min_violations).drop("position"))
    return reduce(DataFrame.unionByName, found)


def broken_references(references: Sequence[Reference], source: Read, copy: Read, cycle_date, min_violations: int = 2) -> DataFrame:
    """A finding for each reference that copying broke: it counts the copied rows
    whose parent the source has and the copy lacks.

    Values are counted before they meet the parents, so a parent with very many
    children is one row in the joins."""
    found = []
    for r in references:
        values = copy(r.child).groupBy(F.col(r.column).alias(r.key)).agg(F.count("*").alias("rows"))
        lost = source(r.parent).select(r.key).distinct().join(copy(r.parent).select(r.key).distinct(), r.key, "left_anti")
        count = values.join(lost, r.key).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n"))
        found.append(violation_summary(count, f"Mismatch in reconciliation - References from {r.child} to {r.parent} [{r.column}]",
                                       f" Row(s) in {r.child}_copy table refer to a row missing in {r.parent}_copy table",
                                       cycle_date, min_violations))
    return reduce(DataFrame.unionByName, found)
