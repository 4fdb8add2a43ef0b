"""Time-of-day profiles against their reference SQL."""

from __future__ import annotations

import pytest

from earshot.operators import profiles_sql as P
from earshot.plans import jobs
from helpers import assert_same

CASES = [
    ("daypart_shares", P.DAYPART_SHARES_SQL),
    ("listening_profile", P.LISTENING_PROFILE_SQL),
    ("range_profile", P.RANGE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, which):
    root = f"{data_root}/{which}"
    assert_same(getattr(jobs, name)(spark, root), root, sql)
