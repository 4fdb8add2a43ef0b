"""ZIP audit rules and archive validation on small uploads built by the tests."""

from __future__ import annotations

import datetime as dt
import json

from archive_builders import LINK, Tables, entry
from earshot.operators import archives, validation
from earshot.operators.archives import MIB
from earshot.plans import jobs
from earshot.sources import tables


def _validation(spark, root, as_of=validation.DEFAULT_AS_OF):
    return validation.Validation(tables.uploads(spark, root), tables.archive_members(spark, root),
                                 tables.history_files(spark, root), tables.plays(spark, root), as_of)


def test_zip_rules(spark):
    # Made-up listings that each break one safety rule (unsafe paths, links, encryption, bombs).
    ok = [entry("2020-01-01T00:00:00Z", "u", 1)]
    t = Tables()
    t.zip(1, 1, [("d/", None, {}), ("d/a.json", ok, {}), ("notes.pdf", b"%PDF", {})])
    t.zip(2, 1, [("a.json", ok, {})], name="export.rar")
    t.zip(3, 1, [("a.json", ok, {})], size=201 * MIB)
    t.zip(4, 1, [("a.json", ok, {})], magic="52617221")
    t.zip(5, 1, [(f"f{i}.txt", b"x", {}) for i in range(2001)])
    t.zip(6, 1, [("a.json", ok, {}), ("..\\x.txt", b"x", {})])
    t.zip(7, 1, [("link.json", None, {"attr": LINK, "size": 10})])
    t.zip(8, 1, [("a.json", ok, {}), ("secret.bin", b"x", {"flags": 1})])
    t.zip(9, 1, [("big.json", None, {"size": 65 * MIB, "compressed": 65 * MIB})])
    t.zip(10, 1, [("bomb.json", None, {"size": MIB, "compressed": 1024})])
    t.zip(11, 1, [(f"p{i}.json", None, {"size": 60 * MIB, "compressed": 60 * MIB}) for i in range(9)])
    t.zip(12, 1, [("a.txt", b"x", {})])
    t.zip(13, 1, [(f"f{i}.json", [], {}) for i in range(501)])
    t.zip(14, 1, [("A.ZIP.json", ok, {})], name="UPPER.ZIP")
    root = t.write(spark)
    got = {r.archive_id: (r.accepted, r.rule, r.member_ord) for r in jobs.zip_audit(spark, root).collect()}
    assert got[1][:2] == (True, None)
    assert got[2][1] == 1 and got[3][1] == 2 and got[4][1] == 3 and got[5][1] == 4
    assert got[6] == (False, 5, 1)
    assert got[7] == (False, 6, 0)
    assert got[8] == (False, 7, 1)
    assert got[9] == (False, 8, 0)
    assert got[10] == (False, 9, 0)
    assert got[11] == (False, 10, 8)
    assert got[12][1] == 11 and got[13][1] == 11
    assert got[14][0] is True
    files = {r.name for r in jobs.archive_manifest(spark, root).filter("archive_id = 1").collect()}
    assert files == {"a.json"}
    accepted = jobs.zip_audit(spark, root).filter("archive_id = 1").first()
    assert (accepted.json_files, accepted.json_bytes) == (1, len(json.dumps(ok).encode()))


def test_sampling_positions_and_entries(spark):
    t = Tables()
    t.directory(1, 1, [(f"f{i:02d}.json", [entry("2020-01-01T00:00:00Z", "u", 1)]) for i in range(12)])
    t.directory(2, 1, [("big.json", [entry("2020-01-01T00:00:00Z", f"u{i}", i) for i in range(300)])])
    root = t.write(spark)
    sample = jobs.validation_sample(spark, root).collect()
    assert sorted({r.file_pos for r in sample if r.archive_id == 1}) == [0, 2, 3, 5, 6, 8, 9, 11]
    ords = sorted(r.entry_ord for r in sample if r.archive_id == 2)
    assert ords == list(range(125)) + list(range(175, 300))


def test_issues_and_completeness(spark):
    # Made-up uploads; trunc.json is deliberately cut short and obj.json is not an array.
    t = Tables()
    t.directory(1, 1, [("Payments.JSON", [entry("2020-01-01T00:00:00Z", "u", 1)]),
                       ("trunc.json", b'[{"ts": "2020'), ("obj.json", {"a": 1})])
    t.directory(2, 1, [("empty.json", [])])
    five_null_uri = entry("2020-01-01T00:00:00Z", None, 1)
    t.directory(3, 1, [("a.json", [five_null_uri, {"ts": "2020-01-02T00:00:00Z"}, 7])])
    root = t.write(spark)
    issues = {}
    for r in jobs.archive_issues(spark, root).orderBy("archive_id", "issue_ord").collect():
        issues.setdefault(r.archive_id, []).append((r.code, r.file_name))
    assert issues[1] == [("account_export_markers", None), ("not_array", "obj.json"), ("unparsable", "trunc.json")]
    assert issues[2] == [("no_entries", None)]
    assert 3 not in issues
    comp = {r.archive_id: r for r in jobs.archive_completeness(spark, root).collect()}
    assert (comp[2].sampled_entries, comp[2].key_match_pct) == (0, 0.0)
    assert (comp[3].sampled_entries, comp[3].missing_track_uri, comp[3].key_match_pct) == (2, 2, 60.0)
    kinds = {r.archive_id: (r.export_type, r.markers) for r in jobs.detect_export_type(spark, root).collect()}
    assert kinds[1] == ("account_info_export", ["payments.json"])
    assert kinds[3] == ("extended_streaming_history_archive", [])
    report = {r.archive_id: r for r in _validation(spark, root).report().collect()}
    assert (report[1].verdict, report[1].block_reason) == ("blocked", "account_export")
    assert report[2].verdict == "review" and report[3].verdict == "ready"


def test_recency_decides_mode(spark):
    as_of = "2026-12-15T00:00:00Z"
    t = Tables()
    t.plays.append((1, 5, "2026-11-01T00:00:00Z", "u", "T", "A", "B", 1, "p", False, "h"))
    recent = (dt.datetime(2026, 12, 15) - dt.timedelta(days=30, hours=23)).strftime("%Y-%m-%dT%H:%M:%SZ")
    old = (dt.datetime(2026, 12, 15) - dt.timedelta(days=31)).strftime("%Y-%m-%dT%H:%M:%SZ")
    t.directory(1, 5, [("a.json", [entry(recent, "u1", 1)])])
    t.directory(2, 5, [("a.json", [entry(old, "u2", 1)])])
    t.directory(3, 6, [("a.json", [entry(recent, "u3", 1)])])
    t.directory(4, 5, [("a.json", [entry("junk", "u4", 1)])])
    root = t.write(spark)
    got = {r.archive_id: (r.recommended_mode, r.reason) for r in _validation(spark, root, as_of).recommendation().collect()}
    assert got == {1: ("ongoing_sync_prep", "recent_top_up"), 2: ("historical_backfill", "broad_history"),
                   3: ("historical_backfill", "empty_store"), 4: ("historical_backfill", "no_archive_timestamps")}


def test_manifest_orders_directory_files_by_path(spark):
    t = Tables().directory(1, 1, [("b.json", []), ("a.JSON", []), ("sub/c.json", []), ("notes.txt", b"x")])
    root = t.write(spark)
    rows = [(r.file_ord, r.name) for r in archives.manifest(tables.uploads(spark, root),
                                                             tables.archive_members(spark, root)).orderBy("file_ord").collect()]
    assert rows == [(0, "a.JSON"), (1, "b.json")]
