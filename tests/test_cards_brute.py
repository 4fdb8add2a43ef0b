"""Insight cards and headlines against plain Python over the dashboard rows."""

from __future__ import annotations

import math

import pytest

from brute_validation import parse_ts
from earshot.operators import reports
from earshot.sources import tables


def _cards(d):
    cards = []
    if d["primary"] is not None:
        cards.append(("dominant", d["primary"], math.floor(d["primary_pct"] + 0.5), None, None, None, None))
    if d["peak_year"] is not None or d["peak_month"] is not None:
        cards.append(("peak", None, None, d["peak_year"], d["peak_month"], None, None))
    if d["decline"]:
        cards.append(("decline", None, None, None, None, d["decline"], None))
    if d["recovery"]:
        cards.append(("recovery", None, None, None, None, d["recovery"], None))
    for note in d["insights"] or []:
        if len(cards) >= 5:
            break
        cards.append(("note", None, None, None, None, None, note))
    return cards[:5] or [("fallback", None, None, None, None, None, None)]


def _headline(d):
    plays = f"{d['total_plays']:,}"
    period = d["primary"].replace("_", " ").lower()
    first = parse_ts(d["first_ts"])
    if first is not None:
        peak = str(d["peak_year"]) if d["peak_year"] is not None else "your strongest year"
        return f"Since {first.year}, you've logged {plays} plays locally - mostly in the {period}, peaking in {peak}."
    return f"{plays} plays logged locally, with listening centered around the {period}."


@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_cards_and_headlines(spark, data_root, which):
    summary = reports.dashboard_summary(tables.plays(spark, f"{data_root}/{which}"))
    rows = {r.listener_id: r.asDict() for r in summary.collect()}
    got = {}
    for c in reports.insight_cards(summary).orderBy("listener_id", "card_ord").collect():
        got.setdefault(c.listener_id, []).append((c.kind, c.daypart, c.pct, c.peak_year, c.peak_month, c.span, c.note))
    heads = {r.listener_id: r.headline for r in reports.history_headline(summary).collect()}
    for lid, d in rows.items():
        assert got[lid] == _cards(d), lid
        assert heads[lid] == _headline(d), lid
