"""Multi-year trends read off the signs of successive changes, and cases worked by hand.

The changes between stable years become a string such as "+--0+"; segments and
directions are then patterns in that string.
"""

from __future__ import annotations

import re

import pytest

from earshot.operators import review_sql, trends
from earshot.plans import jobs
from helpers import duck

FIELDS = ["peak_year", "lowest_year", "trend", "growth", "decline", "recovery", "data_confidence"]


def stable_years(minutes: dict[int, int]) -> tuple[list[int], list[int], bool]:
    """Kept years, those among them that are stable, and whether the last year is partial."""
    pairs = list(zip(sorted(minutes), sorted(minutes)[1:]))
    partial = {b for a, b in pairs[-1:] if minutes[b] < minutes[a] / 2}
    kept = [y for y in sorted(minutes) if y not in partial and minutes[y] >= max(minutes.values()) / 20]
    return kept, [b for a, b in pairs if b in kept and minutes[a] >= 500], bool(partial)


def expected(minutes: dict[int, int]) -> dict:
    if not minutes:
        return dict.fromkeys(FIELDS) | {"trend": "stable"}
    kept, stable, partial = stable_years(minutes)
    pool = kept if len(kept) > 1 else sorted(minutes)
    out = dict.fromkeys(FIELDS) | {"peak_year": max(pool, key=minutes.get), "lowest_year": min(pool, key=minutes.get), "trend": "stable"}
    if len(kept) < 2:
        return out | {"data_confidence": "medium" if partial else "high"}
    steps = [minutes[b] - minutes[a] for a, b in zip(stable, stable[1:])]
    signs = "".join("+" if d > 0 else "-" if d < 0 else "0" for d in steps)
    anchor = stable.index(out["peak_year"]) if out["peak_year"] in stable else 0
    fall = re.compile("-+").search(signs, anchor)
    rise = re.compile(r"\+").search(signs, fall.end()) if fall else None
    small = all(abs(d) < max(minutes.values()) / 20 for d in steps)
    out["trend"] = {"": "increasing", "+": "increasing", "-": "decreasing"}.get("".join(sorted(set(signs))), "stable" if small else "volatile")
    if signs.strip("0") == "" and signs:
        out["trend"] = "stable"
    if anchor:
        out["growth"] = f"{stable[0]}–{stable[anchor]}"
    if fall:
        out["decline"] = f"{stable[fall.start()]}–{stable[fall.end()]}"
    if rise:
        out["recovery"] = f"{stable[rise.end()]}–{stable[-1]}"
    halved = any(minutes[b] < minutes[a] / 2 for a, b in zip(stable, stable[1:]))
    return out | {"data_confidence": "medium" if halved and rise or len(stable) < 3 else "high"}


#: Minutes by year from 2015 on, and the fields worked out by hand, in the order of FIELDS.
BY_HAND = [
    ([1000], (2015, 2015, "stable", None, None, None, "high")),
    ([1000, 300], (2015, 2016, "stable", None, None, None, "medium")),
    ([1000, 2000, 3000, 4000], (2018, 2015, "increasing", "2016–2018", None, None, "high")),
    ([9000, 8000, 7000, 6000], (2015, 2018, "decreasing", None, "2016–2018", None, "high")),
    ([5000, 9000, 4000, 2500, 6000], (2016, 2018, "volatile", None, "2016–2018", "2019–2019", "medium")),
    ([5000, 9000, 8000, 8000, 7000, 8500], (2016, 2015, "volatile", None, "2016–2017", "2020–2020", "high")),
    ([9000, 8900, 8950, 8900], (2015, 2016, "stable", None, "2017–2018", None, "high")),
    ([400, 6000, 7000, 6500, 6600], (2017, 2015, "volatile", None, "2017–2018", "2019–2019", "high")),
]


@pytest.mark.parametrize("minutes,fields", BY_HAND)
def test_sign_patterns_agree_with_hand_worked_cases(minutes, fields):
    assert expected(dict(enumerate(minutes, 2015))) == dict(zip(FIELDS, fields))


def test_trend_report_on_hand_worked_cases(spark):
    rows = [(k, 2015 + i, 1, m * 60_000) for k, (minutes, _) in enumerate(BY_HAND) for i, m in enumerate(minutes)]
    years = spark.createDataFrame(rows, "listener_id long, year int, plays long, ms long")
    got = {r.listener_id: tuple(r[f] for f in FIELDS) for r in trends.trend_report(None, per_year=years).collect()}
    assert got == {k: fields for k, (_, fields) in enumerate(BY_HAND)}


@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_trend_report_on_tables(spark, data_root, which):
    rows, _ = duck(f"{data_root}/{which}", review_sql.YEARLY_MINUTES_SQL)
    series: dict = {}
    for r in rows:
        series.setdefault(r["listener_id"], {})[r["year"]] = r["minutes"]
    for r in jobs.trend_report(spark, f"{data_root}/{which}").collect():
        assert {f: r[f] for f in FIELDS} == expected(series.get(r.listener_id, {})), r.listener_id
