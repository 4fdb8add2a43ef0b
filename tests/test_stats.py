"""Statistics operators against their reference SQL, on the sample and odd tables."""

from __future__ import annotations

import pytest

from earshot.operators import stats_sql as S
from earshot.plans import jobs
from helpers import assert_same

CASES = [
    ("overall_stats", S.OVERALL_STATS_SQL),
    ("monthly_stats", S.MONTHLY_STATS_SQL),
    ("yearly_stats", S.YEARLY_STATS_SQL),
    ("hourly_stats", S.HOURLY_STATS_SQL),
    ("unique_artists", S.UNIQUE_ARTISTS_SQL),
    ("unique_tracks", S.UNIQUE_TRACKS_SQL),
    ("date_range", S.DATE_RANGE_SQL),
    ("top_artists", S.TOP_ARTISTS_SQL),
    ("top_tracks", S.TOP_TRACKS_SQL),
    ("peak_month", S.PEAK_MONTH_SQL),
    ("peak_year", S.PEAK_YEAR_SQL),
    ("peak_hour", S.PEAK_HOUR_SQL),
    ("play_calendar", S.PLAY_CALENDAR_SQL),
    ("store_state", S.STORE_STATE_SQL),
    ("range_overall_stats", S.RANGE_OVERALL_STATS_SQL),
    ("range_unique_artists", S.RANGE_UNIQUE_ARTISTS_SQL),
    ("range_unique_tracks", S.RANGE_UNIQUE_TRACKS_SQL),
    ("range_monthly_stats", S.RANGE_MONTHLY_STATS_SQL),
    ("range_yearly_stats", S.RANGE_YEARLY_STATS_SQL),
    ("range_hourly_stats", S.RANGE_HOURLY_STATS_SQL),
    ("range_top_artists", S.RANGE_TOP_ARTISTS_SQL),
    ("range_top_tracks", S.RANGE_TOP_TRACKS_SQL),
    ("range_date_range", S.RANGE_DATE_RANGE_SQL),
    ("range_peak_month", S.RANGE_PEAK_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, which):
    root = f"{data_root}/{which}"
    assert_same(getattr(jobs, name)(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sketch_counts_exact_for_small_listeners(spark, data_root, which):
    root = f"{data_root}/{which}"
    exact_a = {r.listener_id: r.unique_artists for r in jobs.unique_artists(spark, root).collect()}
    approx_a = {r.listener_id: r.approx_artists for r in jobs.approx_unique_artists(spark, root).collect()}
    exact_t = {r.listener_id: r.unique_tracks for r in jobs.unique_tracks(spark, root).collect()}
    approx_t = {r.listener_id: r.approx_tracks for r in jobs.approx_unique_tracks(spark, root).collect()}
    assert max(exact_a.values()) < 4096 and max(exact_t.values()) < 4096
    assert approx_a == exact_a and approx_t == exact_t
