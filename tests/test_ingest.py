"""Reading, coercing, fingerprinting and importing history files."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from archive_builders import Tables, entry
from earshot.functions.workspace import run_folder
from earshot.operators import archives, ingest
from earshot.plans import onboarding
from earshot.plans.imports import Importer, summarize_uploads, upload_gates
from earshot.sources import tables
from earshot.sources.history import coerce_ms_played, coerce_skipped, split_array


def test_fingerprint_of_documented_entry(spark):
    e = {"ts": "2020-01-01T00:00:00Z", "spotify_track_uri": "track:1", "ms_played": 60000}
    expected = "9fe14b1a16730e6790dd131e7f546b044904882bc01e3eb3ff95abdf942b2b61"
    assert hashlib.sha256(b"2020-01-01T00:00:00Ztrack:160000").hexdigest() == expected
    df = spark.createDataFrame([(1, 0, "a.json", json.dumps([e]).encode())],
                               "archive_id bigint, member_ord int, path string, body binary")
    got = ingest.with_fingerprint(ingest.elements_only(ingest.split_unique(df))).first()
    assert got.hash == expected


@pytest.mark.parametrize("raw,stored,text", [
    (1000, 1000, "1000"), ("1000", 1000, "1000"), (1000.0, 1000, "1000.0"), (12.7, 12, "12.7"),
    ("12.7", 0, "12.7"), ("abc", 0, "abc"), (-5, -5, "-5"), (True, 1, "True"), (None, 0, "None"),
])
def test_duration_coercion(raw, stored, text):
    assert coerce_ms_played(raw) == stored
    assert str(raw) == text


def test_duration_absent_key_text(spark):
    body = json.dumps([{"ts": "t", "spotify_track_uri": "u"}]).encode()
    df = spark.createDataFrame([(1, 0, "a.json", body)], "archive_id bigint, member_ord int, path string, body binary")
    row = ingest.elements_only(ingest.split_unique(df)).first()
    assert (row.ms_played, row.ms_text) == (0, "")


@pytest.mark.parametrize("raw,expected", [
    (True, True), (1, True), (1.0, True), ("1", True), ("true", True), ("True", True),
    (False, False), (0, False), (2, False), ("1.0", False), ("TRUE", False), ("yes", False), (None, False),
])
def test_skipped_coercion(raw, expected):
    assert coerce_skipped(raw) is expected


def test_split_keeps_exact_text_and_statuses():
    # Made-up bodies, some deliberately broken (truncated, byte-order mark, trailing comma).
    status, els = split_array(' [ {"a": 1,  "b": [1, 2]} ,7,"x" ]\n')
    assert status == "ok" and [t for t, _ in els] == ['{"a": 1,  "b": [1, 2]}', "7", '"x"']
    assert split_array('{"a": 1}')[0] == "not_array"
    assert split_array('[{"a": 1}')[0] == "unparsable"
    assert split_array("﻿[]")[0] == "unparsable"
    assert split_array("[1,]")[0] == "unparsable"
    assert split_array("[]") == ("ok", [])


def test_repeated_key_keeps_last_value(spark):
    # Made-up body with a key written twice.
    body = b'[{"ts": "2020-01-01T00:00:00Z", "spotify_track_uri": "u", "ms_played": 5, "ms_played": 7}]'
    df = spark.createDataFrame([(1, 0, "a.json", body)], "archive_id bigint, member_ord int, path string, body binary")
    assert ingest.elements_only(ingest.split_unique(df)).first().ms_played == 7


def _three_files():
    x = entry("2020-01-01T00:00:00Z", "spotify:track:x", 1000)
    y = entry("2020-01-02T00:00:00Z", "spotify:track:y", 2000)
    y2 = entry("2020-01-02T00:00:00Z", "spotify:track:y", 2000, artist="Other")
    z = entry("2020-01-03T00:00:00Z", "spotify:track:z", 3000)
    n = entry("2020-01-04T00:00:00Z", None, 4000)
    return [("a.json", [x, y, x, n]), ("b.json", [y2, z]), ("c.json", [])]


def test_import_counts_per_file(spark):
    root = Tables().directory(10, 1, _three_files()).write(spark)
    got = {r.path: (r.attempted, r.inserted, r.duplicates, r.skipped_missing_track_uri, r.total_rows)
           for r in onboarding.import_directories(spark, root).collect()}
    assert got == {"a.json": (3, 2, 1, 1, 2), "b.json": (2, 1, 1, 0, 3), "c.json": (0, 0, 0, 0, 3)}


def test_import_archive_then_reimport_is_no_op(spark):
    root = Tables().directory(10, 1, _three_files()).write(spark)
    first = onboarding.import_all(spark, root, run_folder(spark, "test-import"))
    row = first.uploads.first()
    assert (row.status, row.inserted, row.duplicates, row.outcome, row.total_rows) == ("imported", 3, 2, "partial", 3)
    assert {r.artist_name for r in first.store.appended().collect()} == {"Ann"}
    up, mem, hf = tables.uploads(spark, root), tables.archive_members(spark, root), tables.history_files(spark, root)
    again = Importer(spark, first.store, run_folder(spark, "test-reimport")).run(up, archives.manifest(up, mem), hf)
    gates = upload_gates(up, mem, hf)
    second = summarize_uploads(gates, again.files, first.store.read().groupBy("listener_id").agg(F.count("*").alias("n_before"))).first()
    assert (second.inserted, second.duplicates, second.outcome, second.total_rows) == (0, 5, "no_op", 3)


def test_gates_and_outcomes(spark):
    t = Tables()
    t.directory(1, 1, [("a.json", [entry("2020-01-01T00:00:00Z", "u1", 1)])], mode="sync")
    t.directory(2, 1, [("Payments.JSON", [])])
    t.directory(3, 1, [("sub/a.json", [])])
    t.zip(4, 1, [("d/a.json", [entry("2020-01-01T00:00:00Z", "u2", 1)], {}), ("notes.pdf", b"%PDF", {})])
    t.zip(5, 1, [("../x.txt", b"x", {}), ("a.json", [], {})])
    t.directory(6, 2, [("a.json", [])], at=t.uploads[0][6])
    root = t.write(spark)
    rows = {r.archive_id: r for r in onboarding.import_all(spark, root).uploads.collect()}
    assert rows[1].reason == "bad_mode" and rows[1].status == "rejected"
    assert rows[2].reason == "account_export"
    assert rows[3].reason == "no_json_files"
    assert rows[4].status == "imported" and rows[4].inserted == 1 and rows[4].outcome == "success"
    assert rows[5].reason == "zip_rule_5"
    assert rows[6].outcome == "complete" and rows[6].total_rows == 0


def _row_key(r):
    return (r.listener_id, r.hash, r.artist_name)


def test_resume_after_stop_equals_one_run(spark):
    t = Tables()
    for i, month in enumerate((1, 2, 3)):
        plays = [entry(f"2020-0{month}-01T00:00:00Z", f"u{j}", j) for j in range(i, i + 3)]
        t.directory(100 + i, 7, [(f"f{i}.json", plays)], at=dt.datetime(2026, month, 5))
    root = t.write(spark)
    whole = onboarding.resumable_import(spark, root)
    work = run_folder(spark, "test-resume")
    with pytest.raises(InterruptedError):
        onboarding.resumable_import(spark, root, work=work, stop_after=1)
    resumed = onboarding.resumable_import(spark, root, work=work)
    assert sorted(map(_row_key, resumed.collect())) == sorted(map(_row_key, whole.collect()))
    assert resumed.count() == 9
    assert onboarding.resumable_import(spark, root, work=work).count() == 9


def test_over_long_zip_body_refuses_upload(spark):
    ok = [entry("2020-01-01T00:00:00Z", "u1", 1)]
    long_body = [entry("2020-01-02T00:00:00Z", f"u{i}", i) for i in range(50)]
    t = Tables()
    t.zip(1, 1, [("a.json", ok, {}), ("b.json", long_body, {"size": 10})])
    t.zip(2, 1, [("a.json", ok, {})], at=dt.datetime(2026, 11, 2))
    root = t.write(spark)
    limit = len(json.dumps(long_body).encode()) - 1
    rows = {r.archive_id: r for r in onboarding.import_all(spark, root, max_body_bytes=limit).uploads.collect()}
    assert (rows[1].status, rows[1].reason) == ("rejected", "zip_rule_12")
    assert (rows[2].status, rows[2].inserted) == ("imported", 1)


def test_long_body_is_named_before_a_bad_mode(spark):
    body = [entry("2020-01-02T00:00:00Z", f"u{i}", i) for i in range(50)]
    t = Tables().zip(1, 1, [("a.json", body, {"size": 10})], mode="other").zip(2, 1, [("a.json", [], {})], mode="other")
    done = onboarding.import_all(spark, t.write(spark), max_body_bytes=1000)
    assert {r.archive_id: r.reason for r in done.uploads.collect()} == {1: "zip_rule_12", 2: "bad_mode"}
