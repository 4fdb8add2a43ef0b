"""Reports over everyone, for a month range, and for a chosen year."""

from __future__ import annotations

import json

from builders import SEVEN_PLAYS, make_plays
from earshot.operators import reports, review
from earshot.plans import jobs


def test_reports_over_everyone_equal_a_single_listener(spark):
    plays = make_plays(spark, SEVEN_PLAYS)
    for report in (reports.dashboard_summary, reports.stats_report,
                   lambda p, by=("listener_id",): reports.range_dashboard(p, "2022-01", "2022-12", by)):
        assert report(plays, by=()).collect() == report(plays).drop("listener_id").collect()


def test_range_cards_and_narrative(spark):
    plays = make_plays(spark, [*SEVEN_PLAYS, ("2019-01-01T00:00:00Z", "t:9", "T", "A", 60000, 2)])
    cards = reports.insight_cards(reports.range_dashboard(plays, "2022-01", "2022-12")).filter("listener_id = 1")
    kinds = [r.kind for r in cards.orderBy("card_ord").collect()]
    assert kinds == ["dominant", "peak", "note", "note"]
    told = {r.listener_id: r for r in reports.range_narrative(plays, "2022-01", "2022-12").collect()}
    assert [c.kind for c in told[1].cards] == kinds
    assert (told[1].cards[1].peak_year, told[1].cards[1].peak_month) == ("2022", "2022-01")  # as many minutes as December
    assert told[1].headline.startswith("Since 2022, you've logged 4 plays") and "peaking in 2022" in told[1].headline
    assert [(c.kind, c.daypart, c.pct) for c in told[2].cards] == [("dominant", "unknown", 0)]


def test_chosen_year_agrees_with_all_years(spark, odd_root):
    plays = jobs._plays(spark, odd_root)
    every = review.all_year_reviews(plays)
    want = {r.listener_id: r for r in every.filter("year = 2021").collect()}
    got = {r.listener_id: r for r in jobs.year_in_review(spark, odd_root, 2021).collect()}
    assert got == want and got
    default = {(r.listener_id, r.year): r for r in jobs.year_in_review(spark, odd_root).collect()}
    latest = {r.listener_id: r.year for r in every.groupBy("listener_id").agg({"year": "max"}).toDF("listener_id", "year").collect()}
    assert default == {(r.listener_id, r.year): r for r in every.collect() if latest[r.listener_id] == r.year}
    docs = {r.listener_id: json.loads(r.document) for r in jobs.year_review_export(spark, odd_root).collect()}
    assert docs.keys() == want.keys()
    for listener, doc in docs.items():
        assert doc["meta"]["year"] == "2021" and doc["data"]["total_plays"] == want[listener].total_plays
        assert doc["data"]["profile"]["primary"] == want[listener].primary
