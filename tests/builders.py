"""Small hand-built play tables for rule tests."""

from __future__ import annotations

from earshot.sources.tables import PLAYS_SCHEMA


def make_plays(spark, rows, listener_id=1):
    """rows: (ts, track_uri, track_name, artist_name, ms_played[, listener_id])."""
    out = []
    for i, r in enumerate(rows):
        ts, uri, name, artist, ms = r[:5]
        lid = r[5] if len(r) > 5 else listener_id
        out.append((i + 1, lid, ts, uri, name, artist, "album", ms, "android", False, f"h{i}"))
    return spark.createDataFrame(out, PLAYS_SCHEMA)


# The seven-play sample: two full months in 2022, a thin 2023 and one null timestamp.
SEVEN_PLAYS = [
    ("2022-01-15T05:59:59Z", "t:1", "Alpha", "Ann", 90000),
    ("2022-01-31T23:59:59Z", "t:1", "Alpha", "Ann", 90000),
    ("2022-02-01T00:00:00Z", "t:2", "Alpha", "Ann", 59999),
    ("2022-12-31T06:00:00Z", "t:3", "Beta", "Bob", 180000),
    ("2023-01-01T12:00:00Z", "t:4", "Alpha", "Cy", 120000),
    ("2023-03-10T18:00:00Z", "t:5", None, None, 30000),
    (None, "t:6", "Gamma", "Cy", 30000),
]


def yearly_plays(spark, minutes_by_year, listener_id=1):
    """One play per year holding the given whole minutes."""
    rows = [(f"{y}-06-01T12:00:00Z", f"t:{y}", "T", "A", m * 60000, listener_id)
            for y, m in sorted(minutes_by_year.items())]
    return make_plays(spark, rows)
