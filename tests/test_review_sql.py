"""Year-in-review and year-flag operators against their reference SQL."""

from __future__ import annotations

import pytest

from earshot.operators import review_sql as R
from earshot.plans import jobs
from helpers import assert_same

CASES = [
    ("review_years", R.REVIEW_YEARS_SQL),
    ("review_top_artists", R.REVIEW_TOP_ARTISTS_SQL),
    ("review_top_tracks", R.REVIEW_TOP_TRACKS_SQL),
    ("review_peaks", R.REVIEW_PEAKS_SQL),
    ("year_quality", R.YEAR_QUALITY_SQL),
    ("year_over_year", R.YEAR_OVER_YEAR_SQL),
    ("trend_extremes", R.TREND_EXTREMES_SQL),
    ("trend_direction", R.TREND_DIRECTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, which):
    root = f"{data_root}/{which}"
    assert_same(getattr(jobs, name)(spark, root), root, sql)
