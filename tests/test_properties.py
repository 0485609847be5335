"""Properties of the comparisons on random small tables, against Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recondeck.operators import checks, compare
from recondeck.schemas import ACTOR

T0 = dt.datetime(2024, 1, 1)
NAMES = st.sampled_from(["ADA", "ada", "BEN", "Bén", "CORA ", None])
ROWS = st.lists(st.tuples(st.integers(0, 6), NAMES, NAMES), max_size=12)


def frame(spark, rows):
    return spark.createDataFrame([(k, f, l, T0) for k, f, l in rows], ACTOR)


def brute(source, target, null_safe):
    def diff(a, b):
        return (a is None) != (b is None) or (a is not None and a != b) if null_safe else \
            (a is not None and b is not None and a != b)
    keys = {k for k, _, _ in target}
    missing = [r for r in source if r[0] not in keys]
    pairs = [(s, t) for s in source for t in target if s[0] == t[0]
             and (diff(s[1], t[1]) or diff(s[2], t[2]))]
    return len(missing), len(pairs)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source=ROWS, target=ROWS, null_safe=st.booleans())
def test_comparisons_match_brute_force(spark, source, target, null_safe):
    uniq = list({r[0]: r for r in source}.values())  # source keys are unique
    s, t = frame(spark, uniq), frame(spark, target)
    m, d = brute(uniq, target, null_safe)
    rows = compare.mismatched_rows(s, t, ["actor_id"], ["first_name", "last_name"], null_safe=null_safe).collect()
    assert sum(r.reason == "missing" for r in rows) == m
    assert sum(r.reason == "different" for r in rows) == d
    if not null_safe:
        n = checks.mismatch_count(s, t, ["actor_id"], ["first_name", "last_name"]).first().n
        assert n == m + d
    assert checks.shipped_checks(s, s, ["actor_id"], ["first_name", "last_name"], "2024-01-02").count() == 0
