"""Case/accent-insensitive comparisons against Python over every equal-key pair."""

import os
import unicodedata
from collections import Counter

import pytest

from recondeck.plans import jobs
from tests.compare_util import duck


def strip_marks(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))


def fold(s):
    return None if s is None else strip_marks(s.casefold())


def cosmetic(s):
    return strip_marks(s.strip().lower())


PAIRS = """
SELECT s.actor_id, s.first_name, s.last_name, t.first_name, t.last_name
FROM actor_source s JOIN actor_target t USING (actor_id)
"""
MISSING = """
SELECT s.actor_id, s.first_name, s.last_name FROM actor_source s
WHERE NOT EXISTS (SELECT 1 FROM actor_target t WHERE t.actor_id = s.actor_id)
"""


def differs(a, b, f):
    return a is not None and b is not None and f(a) != f(b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ignore_case_accents(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(base)
    want = Counter((a, f, l, None, None, "missing") for a, f, l in con.sql(MISSING).fetchall())
    for a, f, l, tf, tl in con.sql(PAIRS).fetchall():
        if differs(f, tf, fold) or differs(l, tl, fold):
            want[(a, f, l, tf, tl, "different")] += 1
    got = Counter(tuple(r) for r in jobs.mismatched_rows_ignore_case_accents(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cosmetic_mismatches(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = Counter()
    for a, f, l, tf, tl in duck(base).sql(PAIRS).fetchall():
        if None in (f, l, tf, tl) or (f == tf and l == tl):
            continue
        if cosmetic(f) == cosmetic(tf) and cosmetic(l) == cosmetic(tl):
            want[(a, f, l, tf, tl)] += 1
    got = Counter(tuple(r) for r in jobs.cosmetic_mismatches(spark, base).collect())
    assert got == want
