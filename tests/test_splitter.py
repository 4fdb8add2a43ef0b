"""Bodies of any length and number pass through the splitter in small parts."""

from __future__ import annotations

import json

import pyarrow as pa

from archive_builders import entry
from earshot.sources import history


def _split(elements, **how):
    body = json.dumps(elements).encode()
    batch = pa.record_batch({"archive_id": [1], "member_ord": pa.array([2], pa.int32()), "path": ["a.json"], "body": [body]})
    return list(history._split_batches(iter([batch]), keep_text=False, sample=how.get("sample")))


def test_long_body_leaves_in_parts():
    plays = [entry("2020-01-01T00:00:00Z", f"u{k}", k) for k in range(9001)] + [7, {}]
    parts = _split(plays)
    assert max(p.num_rows for p in parts) <= 4000
    rows = [r for p in parts for r in p.to_pylist()]
    (summary,) = [r for r in rows if r["entry_ord"] is None]
    assert [summary[c] for c in ("status", "n_entries", "with_uri", "without_uri", "non_objects")] == ["ok", 9003, 9001, 1, 1]
    found = {r["entry_ord"]: (r["n_entries"], r["track_uri"], r["ms_played"]) for r in rows if r["entry_ord"] is not None}
    assert len(rows) == 9004 and found[8999] == (9003, plays[8999]["spotify_track_uri"], 8999) and found[9001] == (9003, None, None)


def test_sample_takes_both_ends():
    for n, want in ((0, []), (5, [0, 1, 2, 3, 4]), (6, [0, 1, 3, 4, 5]), (9000, [0, 1, 8997, 8998, 8999])):
        rows = [r for p in _split(list(range(n)), sample=5) for r in p.to_pylist()]
        assert [r["entry_ord"] for r in rows] == [None, *want]


def test_few_bodies_reach_a_worker_at_a_time(spark):
    bodies = spark.range(0, 12, numPartitions=1).selectExpr("id", "cast(repeat('x', 1000000) as binary) as body")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n": [batch.num_rows]})

    with history.few_bodies_at_a_time(spark):
        assert max(r.n for r in bodies.mapInArrow(sizes, "n long").collect()) <= 5
