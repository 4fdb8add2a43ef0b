"""Jobs that read, clean and refresh histories, against plain Python over the same tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from conftest import rows_of
from earshot.operators import reports, review
from earshot.plans import jobs, onboarding
from earshot.sources.history import each_body_once
from earshot.sources import tables


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_bodies_without_places_are_compared(spark, root):
    files = tables.history_files(spark, root)
    listed = spark.createDataFrame(files.union(files).toPandas(), files.schema)
    for source in (files, listed):
        assert each_body_once(source).count() == files.select("archive_id", "member_ord").distinct().count()


def test_refreshed_reports_are_those_of_the_whole_store(spark, data_root):
    root = f"{data_root}/odd"
    done = onboarding.import_all(spark, root)
    gained = [r[0] for r in done.store.appended().select("listener_id").distinct().collect()]
    want = reports.dashboard_summary(done.store.read()).filter(F.col("listener_id").isin(gained))
    got = jobs.refresh_touched_reports(spark, root)
    assert gained and rows_of([r.asDict(True) for r in got.collect()], got.columns) == rows_of([r.asDict(True) for r in want.collect()], got.columns)


def test_review_profile_follows_the_hours(spark, data_root):
    plays = jobs._plays(spark, f"{data_root}/odd")
    calendar = jobs.play_calendar(spark, f"{data_root}/odd").join(plays.select("play_id", "ms_played"), "play_id").filter("hour is not null")
    part = calendar.groupBy("listener_id", F.col("year").cast("int").alias("year")).pivot("daypart", ["night", "morning", "afternoon", "evening"]).agg(F.sum("ms_played")).fillna(0)
    sums = {(r.listener_id, r.year): r for r in part.collect()}
    for r in review.review_profile(plays).collect():
        parts = {d: sums[r.listener_id, r.year][d] for d in ("night", "morning", "afternoon", "evening")}
        total = sum(parts.values())
        assert all(r[f"{d}_pct"] == pytest.approx(100 * v / total if total > 0 else 0) for d, v in parts.items())
        assert r.primary == (max(parts, key=parts.get) if total > 0 else None)


def test_exported_summaries_hold_the_reports(spark, data_root):
    root = f"{data_root}/odd"
    docs = {r.listener_id: json.loads(r.document) for r in jobs.export_report(spark, root).collect()}
    rows = {r.listener_id: r for r in jobs.dashboard_summary(spark, root).collect()}
    assert docs.keys() == rows.keys()
    for listener, doc in docs.items():
        assert doc["meta"] == {"generated_at": "2027-01-01T00:00:00Z", "schema_version": "2.0.0"}
        assert (doc["data"]["total_plays"], doc["data"]["insights"]) == (rows[listener].total_plays, rows[listener].insights)
