"""Text expressions shared by the checks and the ticket jobs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def details_text(n: Column, suffix: str) -> Column:
    """A finding's details: the count in decimal digits, then a fixed phrase."""
    return F.concat(n.cast("string"), F.lit(suffix))


def ticket_summary(cycle_date: Column, message: Column) -> Column:
    """``YYYY-MM-DD - message``: a ticket's title and its deduplication key.
    Null when either part is null."""
    return F.concat(F.date_format(cycle_date, "yyyy-MM-dd"), F.lit(" - "), message)


def non_empty(c: Column) -> Column:
    """True for a non-null string of positive length (a lone space passes)."""
    return c.isNotNull() & (F.length(c) > 0)


def _strip_marks(text: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))


def fold_case_accents_py(text: str | None) -> str | None:
    """Unicode case folding, then removal of combining marks after canonical
    decomposition: 'VÉLA', 'vela' and 'Vela' fold alike."""
    if text is None:
        return None
    return _strip_marks(text.casefold())


def cosmetic_key_py(text: str | None) -> str | None:
    """Trim surrounding white space, lower-case, and remove accents."""
    if text is None:
        return None
    return _strip_marks(text.strip().lower())


@F.pandas_udf(T.StringType())
def fold_case_accents(s: pd.Series) -> pd.Series:
    return s.map(fold_case_accents_py, na_action="ignore")


@F.pandas_udf(T.StringType())
def cosmetic_key(s: pd.Series) -> pd.Series:
    return s.map(cosmetic_key_py, na_action="ignore")
