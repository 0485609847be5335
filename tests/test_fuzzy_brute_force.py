"""The fuzzy re-key match against a brute force over every candidate pair."""

import os

import pytest

from recondeck.operators.compare_sql import FUZZY_REKEY_CANDIDATES_SQL
from recondeck.plans import jobs
from tests.compare_util import duck


def code_point_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuzzy_rekey_match_equals_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = {}
    for s_id, t_id, s_name, t_name in duck(base).sql(FUZZY_REKEY_CANDIDATES_SQL).fetchall():
        d = code_point_distance(s_name, t_name)
        if d <= 2:
            want[(s_id, t_id)] = min(d, want.get((s_id, t_id), d))
    got = {(r.source_actor_id, r.target_actor_id): r.distance for r in jobs.fuzzy_rekey_match(spark, base).collect()}
    assert got == want
