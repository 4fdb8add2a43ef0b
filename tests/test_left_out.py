"""What imports leave out, and stored histories against uploads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from archive_builders import Tables, entry
from earshot.plans import jobs
from earshot.sources import tables


def test_rejects_name_position_and_exact_text(spark):
    # made-up bodies: a truncated file, an object, a byte-order mark, and elements that are no plays
    mixed = b'[{"ts": "2020-01-01T00:00:00Z", "spotify_track_uri": "u", "ms_played": 5},  7 ,{"a": 1,  "b": [1]}, null, {"spotify_track_uri": ""}, {"spotify_track_uri": 3}, 7]'
    t = Tables().directory(1, 1, [("a.json", mixed), ("b.json", b'[{"ts"'), ("c.json", b'{"x": 1}'), ("d.json", []), ("e.json", b"\xef\xbb\xbf[]"), ("sub/f.json", b"[1]")])
    t.directory(2, 1, [("a.json", b"[1]")], mode="other")
    t.files.append(t.files[0])  # the same body twice
    got = sorted(tuple(r) for r in jobs.import_rejects(spark, t.write(spark)).select("archive_id", "member_ord", "entry_ord", "path", "reason", F.coalesce("entry", F.lit("-"))).collect())
    assert got == [
        (1, 0, 1, "a.json", "bad_entry", "7"), (1, 0, 2, "a.json", "missing_track_uri", '{"a": 1,  "b": [1]}'), (1, 0, 3, "a.json", "bad_entry", "null"),
        (1, 0, 4, "a.json", "missing_track_uri", '{"spotify_track_uri": ""}'), (1, 0, 5, "a.json", "missing_track_uri", '{"spotify_track_uri": 3}'),
        (1, 0, 6, "a.json", "bad_entry", "7"), (1, 1, -1, "b.json", "unparsable", "-"), (1, 2, -1, "c.json", "not_array", "-"), (1, 4, -1, "e.json", "unparsable", "-")]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_rejects_agree_with_the_import_report(spark, data_root, size):
    root = f"{data_root}/{size}"
    counted = jobs.import_archive(spark, root).filter("skipped_missing_track_uri > 0")
    listed = jobs.import_rejects(spark, root).filter("reason = 'missing_track_uri'").groupBy("archive_id").count()
    assert {r.archive_id: r["count"] for r in listed.collect()} == {r.archive_id: r.skipped_missing_track_uri for r in counted.collect()}


def test_reconciled_plays_of_a_small_store(spark):
    a, b, c = (entry(f"2020-01-0{k}T00:00:00Z", f"u{k}", k) for k in (1, 2, 3))
    t = Tables().directory(1, 1, [("a.json", [a, b, a])])
    hashes = {r.track_uri: r.hash for r in jobs.resume_import(spark, t.write(spark)).collect()}
    again = Tables().directory(1, 1, [("a.json", [a, dict(a, master_metadata_track_name=None), b, c, {"x": 1}])], at=dt.datetime(2026, 1, 1)).directory(2, 3, [("a.json", [c])])
    row = lambda play_id, listener, uri, name, ident: (play_id, listener, "t", uri, name, "Ann", "First", 1, None, False, ident)
    again.plays = [row(2, 1, "u1", "Other", hashes["u1"]), row(1, 1, "u1", "Alpha", hashes["u1"]), row(3, 1, "u2", "Alpha", hashes["u2"]), row(4, 1, "u9", None, "x"), row(5, 2, "u9", None, "x")]
    got = {r.listener_id: tuple(r)[1:] for r in jobs.reconcile_store(spark, again.write(spark)).collect()}
    #               stored, archived, repeated, both, only stored, only archived, renamed
    assert got == {1: (3, 3, 1, 2, 1, 1, 1), 2: (1, 0, 0, 0, 1, 0, 0), 3: (0, 1, 0, 0, 0, 1, 0)}


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_reconciled_counts_follow_the_import(spark, data_root, size):
    root = f"{data_root}/{size}"
    found = jobs.reconcile_store(spark, root).cache()
    assert found.filter("in_both + only_stored <> stored_plays or in_both + only_archived <> archived_plays or renamed > in_both").isEmpty()
    stored = tables.plays(spark, root).groupBy("listener_id").agg(F.count("*").alias("n"), F.count_distinct("hash").alias("d"))
    assert found.join(stored, "listener_id", "left").filter("stored_plays <> coalesce(d, 0) or repeated_rows <> coalesce(n - d, 0)").isEmpty()
    inserted = jobs.import_archive(spark, root).join(tables.uploads(spark, root), "archive_id").groupBy("listener_id").agg(F.sum("inserted").alias("i")).filter("i > 0")
    assert {r.listener_id: r.i for r in inserted.collect()} == {r.listener_id: r.only_archived for r in found.filter("only_archived > 0").collect()}
