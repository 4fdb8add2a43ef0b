"""Hand-derived cases for totals, profiles, trends and year in review."""

from __future__ import annotations

import pytest

from builders import SEVEN_PLAYS, make_plays, yearly_plays
from earshot.operators import profiles, review, stats, trends

D = "–"


def one(df):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    assert len(rows) == 1, rows
    return rows[0]


def test_seven_plays_totals(spark):
    p = make_plays(spark, SEVEN_PLAYS)
    t = one(stats.overall_stats(p))
    assert (t["total_plays"], t["total_minutes"], t["total_hours"]) == (7, 9, 0.1)
    months = {r.month: (r.plays, r.minutes) for r in stats.monthly_stats(p).collect()}
    assert months == {"2022-01": (2, 3), "2022-02": (1, 0), "2022-12": (1, 3), "2023-01": (1, 2), "2023-03": (1, 0)}
    years = {r.year: (r.plays, r.minutes) for r in stats.yearly_stats(p).collect()}
    assert years == {"2022": (4, 6), "2023": (2, 2)}
    hours = {r.hour: (r.plays, r.minutes) for r in stats.hourly_stats(p).collect()}
    assert hours == {0: (1, 0), 5: (1, 1), 6: (1, 3), 12: (1, 2), 18: (1, 0), 23: (1, 1)}
    assert one(stats.unique_artists(p))["unique_artists"] == 3
    assert one(stats.unique_tracks(p))["unique_tracks"] == 5
    arts = [(r.artist_name, r.minutes) for r in stats.top_artists(p).orderBy("rank").collect()]
    assert arts == [("Ann", 3), ("Bob", 3), ("Cy", 2)]
    trk = [(r.track_name, r.artist_name, r.minutes) for r in stats.top_tracks(p).orderBy("rank").collect()]
    assert trk == [("Alpha", "Ann", 3), ("Beta", "Bob", 3), ("Alpha", "Cy", 2), ("Gamma", "Cy", 0)]
    assert one(stats.peak_month(p))["peak_month"] == "2022-01"
    assert one(stats.peak_year(p))["peak_year"] == "2022"
    assert one(stats.peak_hour(p))["peak_hour"] == 6


def test_seven_plays_ranges(spark):
    p = make_plays(spark, SEVEN_PLAYS)
    assert one(stats.range_overall_stats(p, None, None))["total_plays"] == 7
    assert one(stats.range_unique_tracks(p, None, None))["unique_tracks"] == 4
    r = one(stats.range_overall_stats(p, "2022-02", "2022-12"))
    assert (r["total_plays"], r["total_minutes"]) == (2, 3)
    prof = one(profiles.range_profile(p, None, None))
    assert [prof[f"{d}_pct"] for d in ("night", "morning", "afternoon", "evening")] == [14.3, 42.9, 28.6, 14.3]
    assert prof["primary"] == "morning"
    with pytest.raises(ValueError):
        stats.range_overall_stats(p, "2022-13", None)
    assert one(stats.range_overall_stats(p, "2023-01", "2022-01"))["total_plays"] == 0


def test_seven_plays_profile(spark):
    p = make_plays(spark, SEVEN_PLAYS)
    prof = one(profiles.listening_profile(p))
    got = [round(prof[f"{d}_pct"], 2) for d in ("night", "morning", "afternoon", "evening")]
    assert got == [26.32, 31.58, 21.05, 21.05]
    assert (prof["primary"], prof["confidence"], prof["skew"]) == ("morning", "moderate", "balanced")
    shares = profiles.daypart_shares(p).collect()
    assert len(shares) == 4 and abs(sum(r.pct for r in shares) - 100.0) < 1e-9


def test_seven_plays_year_in_review(spark):
    p = make_plays(spark, SEVEN_PLAYS)
    r = one(review.year_in_review(p))
    assert (r["year"], r["total_plays"], r["total_minutes"]) == (2022, 4, 6)
    assert (r["peak_month"], r["peak_hour"], r["primary"]) == ("01", 6, "morning")
    assert r["top_artists"][0] == {"artist": "Ann", "minutes": 3}
    years = {x.year: x.is_default for x in review.review_years(p).collect()}
    assert years == {2022: True}


@pytest.mark.parametrize("minutes,primary,confidence,skew,low_night", [
    ((25, 25, 25, 25), "night", "low", "balanced", False),
    ((20, 30, 25, 25), "morning", "moderate", "balanced", False),
    ((10, 25, 40, 25), "afternoon", "moderate", "afternoon-heavy", False),
    ((9, 23, 27, 41), "evening", "high", "balanced", True),
    ((0, 0, 0, 0), "night", "low", "balanced", True),
])
def test_profile_thresholds(spark, minutes, primary, confidence, skew, low_night):
    hours = (2, 8, 14, 20)
    rows = [(f"2020-01-01T{h:02d}:00:00Z", f"t:{h}", "T", "A", m * 60000) for h, m in zip(hours, minutes)]
    prof = one(profiles.listening_profile(make_plays(spark, rows)))
    assert (prof["primary"], prof["confidence"], prof["skew"], prof["very_low_night"]) == (
        primary, confidence, skew, low_night)


TREND_CASES = [
    ("full arc", {2016: 5000, 2017: 15000, 2018: 30000, 2019: 40000, 2020: 18000, 2021: 9000, 2022: 20000,
                  2023: 26000, 2024: 4000},
     2019, 2016, "volatile", f"2017{D}2019", f"2019{D}2021", f"2022{D}2023", True, "medium"),
    ("rising", {2019: 1000, 2020: 2000, 2021: 3000, 2022: 4000},
     2022, 2019, "increasing", f"2020{D}2022", None, None, False, "high"),
    ("peak is baseline", {2019: 4000, 2020: 3000, 2021: 2000, 2022: 1500},
     2019, 2022, "decreasing", None, f"2020{D}2022", None, False, "high"),
    ("flat with ties", {2019: 1000, 2020: 1010, 2021: 1000, 2022: 1010},
     2020, 2019, "stable", None, f"2020{D}2021", f"2022{D}2022", False, "high"),
    ("two falling", {2020: 1000, 2021: 600}, 2020, 2021, "increasing", None, None, None, False, "medium"),
    ("one year", {2021: 900}, 2021, 2021, "stable", None, None, None, False, "high"),
    ("partial leaves one", {2020: 1000, 2021: 499}, 2020, 2021, "stable", None, None, None, False, "medium"),
    ("low signal", {2018: 100, 2019: 499, 2020: 3000, 2021: 4000, 2022: 5000},
     2022, 2019, "increasing", f"2021{D}2022", None, None, False, "medium"),
    ("plateau ends decline", {2017: 1000, 2018: 4000, 2019: 3000, 2020: 3000, 2021: 2000, 2022: 2500},
     2018, 2017, "volatile", None, f"2018{D}2019", f"2022{D}2022", False, "high"),
    ("gap and dropped year", {2015: 2000, 2016: 10000, 2018: 400, 2019: 6000, 2020: 4000, 2021: 7000},
     2016, 2015, "volatile", None, f"2016{D}2020", f"2021{D}2021", True, "medium"),
]


@pytest.mark.parametrize("case", TREND_CASES, ids=[c[0] for c in TREND_CASES])
def test_trend_cases(spark, case):
    _, series, peak, low, direction, growth, decline, recovery, switch, conf = case
    r = one(trends.trend_report(yearly_plays(spark, series)))
    assert (r["peak_year"], r["lowest_year"], r["trend"]) == (peak, low, direction)
    assert (r["growth"], r["decline"], r["recovery"]) == (growth, decline, recovery)
    assert (r["flags"] == ["possible_platform_switch"]) == switch
    assert r["data_confidence"] == conf


def test_low_signal_changes(spark):
    p = yearly_plays(spark, {2018: 100, 2019: 499, 2020: 3000, 2021: 4000, 2022: 5000})
    got = {r.year: (r.change_minutes, r.change_pct) for r in trends.year_over_year(p).collect()}
    assert got == {2018: (None, None), 2019: (399, None), 2020: (2501, None), 2021: (1000, 33.3), 2022: (1000, 25.0)}


def test_trend_without_years(spark):
    p = make_plays(spark, [(None, "t:1", "T", "A", 1000), ("2020/01/01 00:00:00", "t:2", "T", "A", 1000)])
    r = one(trends.trend_report(p))
    assert (r["yearly"], r["peak_year"], r["trend"], r["data_confidence"], r["insights"]) == (
        [], None, "stable", None, ["No data available"])
    assert trends.trend_extremes(p).count() == 0
    ins = one(trends.trend_insights(p))
    assert (ins["insight_ord"], ins["insight"]) == (0, "No data available")


def test_trend_insight_order(spark):
    p = yearly_plays(spark, {2016: 5000, 2017: 15000, 2018: 30000, 2019: 40000, 2020: 18000, 2021: 9000,
                             2022: 20000, 2023: 26000, 2024: 4000})
    got = [r.insight for r in trends.trend_insights(p).orderBy("insight_ord").collect()]
    assert got == ["Listening peaked in 2019", f"Sharp decline between 2019{D}2021",
                   "Strong recovery from 2022 onwards", "Lowest listening in 2016"]


def test_keyed_equals_unkeyed(spark):
    rows = [r + (1,) for r in SEVEN_PLAYS] + [
        ("2021-05-05T10:00:00+05:30", "t:9", "Delta", "Dee", 600000, 2),
        ("2021-05-06 23:00:00", "t:9", "Delta", "Dee", 600000, 2),
    ]
    p = make_plays(spark, rows)
    keyed = {r.listener_id: r.total_minutes for r in stats.overall_stats(p).collect()}
    for lid, minutes in keyed.items():
        alone = stats.overall_stats(p.filter(f"listener_id = {lid}"), by=())
        assert one(alone)["total_minutes"] == minutes
