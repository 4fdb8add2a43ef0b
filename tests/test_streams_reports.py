"""Streams agree with batch results; reports equal their parts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from builders import SEVEN_PLAYS, make_plays
from earshot.functions.workspace import run_folder
from earshot.operators import reports, stats, trends
from earshot.plans import jobs, onboarding
from earshot.sources import tables


def test_incremental_stream_matches_batch_import(spark, sf001):
    work = run_folder(spark, "test-stream")
    streamed = jobs.incremental_import_stream(spark, sf001, work=work)
    keys = {(r.listener_id, r.hash) for r in streamed.collect()}
    batch = onboarding.import_all(spark, sf001)
    assert keys == {(r.listener_id, r.hash) for r in batch.store.appended().collect()}
    assert len(keys) == streamed.count()
    again = jobs.incremental_import_stream(spark, sf001, work=work)
    assert again.count() == len(keys)


def test_stream_totals_match_batch(spark, odd_root):
    plays = tables.plays(spark, odd_root)
    firsts = plays.dropDuplicates(["listener_id", "hash"])
    want = {r.listener_id: (r.n, r.ms) for r in
            firsts.groupBy("listener_id").agg(F.count("*").alias("n"), F.sum("ms_played").alias("ms")).collect()}
    work = run_folder(spark, "test-totals")
    got = {r.listener_id: (r.plays, r.total_ms) for r in jobs.stream_listener_totals(spark, odd_root, work=work).collect()}
    assert got == want
    again = {r.listener_id: (r.plays, r.total_ms) for r in jobs.stream_listener_totals(spark, odd_root, work=work).collect()}
    assert again == want


def test_stream_monthly_matches_batch(spark, odd_root):
    plays = tables.plays(spark, odd_root).dropDuplicates(["listener_id", "hash"])
    want = {(r.listener_id, r.month): (r.plays, r.minutes) for r in stats.monthly_stats(plays).collect()}
    got = {(r.listener_id, r.month): (r.plays, r.minutes)
           for r in jobs.stream_monthly_rollup(spark, odd_root, work=run_folder(spark, "test-monthly")).collect()}
    assert got == want


def test_dashboard_equals_parts(spark, sf001):
    plays = tables.plays(spark, sf001)
    dash = {r.listener_id: r for r in reports.dashboard_summary(plays).collect()}
    overall = {r.listener_id: r for r in stats.overall_stats(plays).collect()}
    trend = {r.listener_id: r for r in trends.trend_report(plays).collect()}
    assert dash.keys() == overall.keys()
    for lid, d in dash.items():
        assert d.total_plays == overall[lid].total_plays
        assert d.peak_year == trend[lid].peak_year and d.trend == trend[lid].trend
        assert d.insights[0].endswith("is your dominant listening period")
        assert d.insights[1:] == trend[lid].insights[:3]


def test_export_round_trip(spark):
    plays = make_plays(spark, SEVEN_PLAYS)
    summary = reports.dashboard_summary(plays)
    doc = json.loads(reports.export_documents(summary, "2027-01-01T00:00:00Z").first().document)
    assert doc["meta"] == {"generated_at": "2027-01-01T00:00:00Z", "schema_version": "2.0.0"}
    row = summary.first().asDict()
    assert set(doc["data"]) == set(row)
    assert doc["data"]["total_plays"] == 7 and doc["data"]["growth"] is None


def test_cards_and_headline(spark):
    plays = make_plays(spark, SEVEN_PLAYS)
    summary = reports.dashboard_summary(plays)
    cards = reports.insight_cards(summary).orderBy("card_ord").collect()
    assert [c.kind for c in cards][:2] == ["dominant", "peak"] and len(cards) <= 5
    assert cards[0].daypart == "morning" and cards[1].peak_month == "2022-01"
    head = reports.history_headline(summary).first().headline
    assert head == "Since 2022, you've logged 7 plays locally - mostly in the morning, peaking in 2022."
    no_dates = make_plays(spark, [(None, "t:1", "A", "B", 1000)])
    head2 = reports.history_headline(reports.dashboard_summary(no_dates)).first().headline
    assert head2 == "1 plays logged locally, with listening centered around the night."


def test_stats_report_equals_parts(spark):
    plays = make_plays(spark, SEVEN_PLAYS)
    r = reports.stats_report(plays).first()
    assert (r.total_plays, r.total_minutes, r.total_hours) == (7, 9, 0.1)
    assert [a.artist_name for a in r.top_artists] == ["Ann", "Bob", "Cy"]
    assert [m.month for m in r.monthly] == ["2022-01", "2022-02", "2022-12", "2023-01", "2023-03"]
    assert (r.peak_month, r.peak_year, r.peak_hour, r.primary) == ("2022-01", "2022", 6, "morning")
