"""What the statistics routes answer, against the operators that each listener's reports use."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from builders import SEVEN_PLAYS, make_plays, yearly_plays
from earshot.operators import profiles, reports, review, snapshot, stats, trends
from earshot.plans import jobs

RANGE = ("2019-03", "2021-08")
DAYPARTS = ("night", "morning", "afternoon", "evening")


def answers(plays, *months):
    rows = snapshot.route_documents(plays, *(months or RANGE), "2027-01-01T00:00:00Z").collect()
    found = {r.route: json.loads(r.document) for r in rows}
    assert len(found) == len(rows) == 10
    return found


def plain(value):
    """Without nulls, false and empty values, which stand for absent ones."""
    if isinstance(value, dict):
        return {k: v for k, v in ((k, plain(v)) for k, v in value.items()) if v not in (None, False, {}, [], "")}
    return [plain(v) for v in value] if isinstance(value, list) else value


def near(got, want):
    if isinstance(want, dict):
        assert got.keys() == want.keys()
        for k in want:
            near(got[k], want[k])
    elif isinstance(want, list):
        assert len(got) == len(want)
        for g, w in zip(got, want, strict=True):
            near(g, w)
    else:
        assert got == (pytest.approx(want, rel=1e-9) if isinstance(want, float) else want)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_answers_equal_the_reports_of_one_listener(spark, data_root, size):
    plays = jobs._plays(spark, f"{data_root}/{size}").withColumn("listener_id", F.lit(1).cast("bigint")).cache()
    found = {route: plain(doc["data"]) for route, doc in answers(plays).items()}
    one = lambda df: df.drop("listener_id").first().asDict(recursive=True)
    rows = lambda df, *order: [r.asDict() for r in df.drop("listener_id", "rank").orderBy(*order).collect()]
    shares = lambda r: {d: r[f"{d}_pct"] for d in DAYPARTS}
    artists = [{"name": r["artist_name"], "minutes": r["minutes"]} for r in rows(stats.top_artists(plays), F.desc("minutes"), "artist_name")]
    tracks = [{"name": r["track_name"], "artist": r["artist_name"], "minutes": r["minutes"]} for r in rows(stats.top_tracks(plays), F.desc("minutes"), "track_name", "artist_name")]
    total, profile = one(stats.overall_stats(plays)), one(profiles.listening_profile(plays))
    minutes = {r.daypart: r.minutes_exact for r in profiles.daypart_shares(plays).collect()}
    wanted = {
        "/top-artists": artists, "/top-tracks": tracks,
        "/monthly": rows(stats.monthly_stats(plays), "month"), "/yearly": rows(stats.yearly_stats(plays), "year"), "/hourly": rows(stats.hourly_stats(plays), "hour"),
        "/stats": {"overall": {k: total[k] for k in ("total_minutes", "total_minutes_exact", "total_hours", "total_plays")}, "top_artists": artists, "top_tracks": tracks,
                   "profile": {"bucket_minutes": minutes, "bucket_pct": shares(profile), "primary_profile": profile["primary"], "total_minutes_exact": profile["total_minutes"],
                               **{k: profile[k] for k in ("primary_pct", "confidence", "peak_hour", "skew", "very_low_night", "total_minutes")}}}}
    year = one(review.year_in_review(plays))
    wanted["/wrapped"] = {k: v for k, v in year.items() if not k.endswith("_pct") and k != "primary"} | {"profile": {"bucket_pct": shares(year), "primary": year["primary"]}}

    def summary(r, **more):
        return {"totals": {k: r[k] for k in ("total_plays", "total_minutes_exact", "total_hours", "unique_artists", "unique_tracks")} | {"date_range": {"start": r["first_ts"], "end": r["last_ts"]}},
                "profile": {"primary": r["primary"], "primary_pct": r["primary_pct"], "bucket_pct": shares(r), "peak_hour": r["peak_hour"]},
                "peaks": {"peak_month": r["peak_month"], "peak_year": r["peak_year"]}, "trends": {"trend": r["trend"], **more}, "insights": r["insights"]}

    whole, ranged = one(reports.dashboard_summary(plays)), one(reports.range_dashboard(plays, *RANGE))
    wanted["/dashboard-summary"] = summary(whole, segments={k: whole[k] for k in ("growth", "decline", "recovery")})
    ranged["peak_year"] = str(ranged["peak_year"])
    wanted["/dashboard-summary-filtered"] = {"summary": summary(ranged)} | {k: ranged[k] for k in ("monthly", "hourly", "yearly", "top_artists", "top_tracks")}
    trend = one(trends.trend_report(plays))
    changes = {str(y["year"]): {"change_minutes": y["change_minutes"], "change_pct": y["change_pct"], "baseline": y["baseline"], "partial": y["partial"], "low_signal_baseline": y["low_signal"]}
               for y in trend["yearly"]}
    wanted["/trends"] = {k: trend[k] for k in ("peak_year", "lowest_year", "trend", "insights", "flags", "data_confidence")} | {
        "yearly_changes": changes, "trend_segments": {k: trend[k] for k in ("growth", "decline", "recovery")}}
    for route, want in wanted.items():
        near(found[route], plain(want))


def test_few_years_and_chosen_months(spark):
    found = answers(make_plays(spark, SEVEN_PLAYS), "2022-01", "2022-01")
    assert found["/wrapped"]["meta"] == {"generated_at": "2027-01-01T00:00:00Z", "schema_version": "2.0.0", "year": "2022"}
    assert plain(found["/trends"]["data"]["yearly_changes"]) == {"2022": {"plays": 4, "minutes": 6}, "2023": {"plays": 2, "minutes": 2, "partial": True}}
    ranged = found["/dashboard-summary-filtered"]["data"]
    assert ranged["monthly"] == [{"month": "2022-01", "plays": 2, "minutes": 3}] and ranged["summary"]["totals"]["unique_tracks"] == 1
    assert answers(yearly_plays(spark, {2020: 600}))["/trends"]["data"]["insights"] == [trends.NOT_ENOUGH]


def test_empty_store_answers_every_route(spark):
    found = {route: doc["data"] for route, doc in answers(make_plays(spark, [])).items()}
    assert found["/wrapped"] is None and found["/stats"]["overall"]["total_plays"] == 0 and found["/trends"]["insights"] == [trends.NO_DATA]
    assert not any(found[r] for r in ("/top-artists", "/top-tracks", "/monthly", "/yearly", "/hourly"))


def test_one_scan_feeds_all_answers(spark, data_root):
    plays = jobs._plays(spark, f"{data_root}/sf0.001")
    assert snapshot.history_sums(plays, *RANGE)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    later = snapshot.route_documents(plays, *RANGE, "2027-01-01T00:00:00Z")
    assert "FileScan" not in later._jdf.queryExecution().executedPlan().toString()
