"""Archive listing queries and store repair against their reference SQL."""

from __future__ import annotations

import pytest

from earshot.operators import archives_sql as A
from earshot.plans import jobs
from helpers import assert_same

CASES = [
    ("archive_manifest", A.ARCHIVE_MANIFEST_SQL),
    ("detect_export_type", A.DETECT_EXPORT_TYPE_SQL),
    ("repair_store_duplicates", A.REPAIR_STORE_DUPLICATES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_matches_reference_sql(spark, data_root, name, sql, which):
    root = f"{data_root}/{which}"
    assert_same(getattr(jobs, name)(spark, root), root, sql)
