"""Repeated imports into one store, its compaction, and the reports of imports."""

from __future__ import annotations

import contextlib
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from archive_builders import Tables, entry
from builders import make_plays
from earshot.functions.columns import in_month_range
from earshot.functions.workspace import run_folder
from earshot.plans import imports, jobs, onboarding, store as stores
from earshot.sources import tables


def _three_months():
    t = Tables()
    for i, month in enumerate((1, 2, 2)):
        plays = [entry(f"2020-0{month}-01T00:00:00Z", f"u{j}", j) for j in range(i, i + 3)]
        t.directory(100 + i, 7, [(f"f{i}.json", plays)], at=dt.datetime(2026, month, 5 + i))
    return t


def test_later_import_adds_only_what_the_store_lacks(spark):
    root = _three_months().write(spark)
    rows = {(r.run, r.archive_id): (r.attempted, r.inserted, r.duplicates, r.total_rows)
            for r in onboarding.import_into_store(spark, root, "2026-02-07 00:00:00").collect()}
    # the third upload shares its month with the second
    assert rows == {(1, 100): (3, 3, 0, 3), (1, 101): (3, 3, 0, 6), (2, 100): (3, 0, 3, 6), (2, 101): (3, 0, 3, 6),
                    (2, 102): (3, 1, 2, 7)}


def _parsed_uploads(monkeypatch):
    """The archive ids of each reading of bodies from now on."""
    seen, parse = [], imports.parse_uploads

    def noted(spark, selected, *args):
        seen.append(sorted(r.archive_id for r in selected.select("archive_id").collect()))
        return parse(spark, selected, *args)
    monkeypatch.setattr(imports, "parse_uploads", noted)
    return seen


def test_all_steps_share_one_reading_of_the_bodies(spark, monkeypatch):
    root, work = _three_months().write(spark), run_folder(spark, "test-steps")
    store, seen = onboarding.new_store(spark, root, work), _parsed_uploads(monkeypatch)
    onboarding.import_all(spark, root, work, chunk="day", store=store)
    assert seen == [[100, 101, 102]]
    assert [spark.read.parquet(batch).count() for batch in store.committed()] == [3, 3, 1]


def test_restart_reads_only_unfinished_uploads(spark, monkeypatch):
    root, work = _three_months().write(spark), run_folder(spark, "test-restart")
    seen = _parsed_uploads(monkeypatch)
    with pytest.raises(InterruptedError):
        onboarding.import_all(spark, root, work, chunk="day", stop_after=1)
    for _ in range(2):
        done = onboarding.import_all(spark, root, work, chunk="day")
        assert seen == [[100, 101, 102], [101, 102]]
        assert {(r.archive_id, r.inserted, r.total_rows) for r in done.files.collect()} == {(100, 3, 3), (101, 3, 6), (102, 1, 7)}


def test_all_cores_share_the_bodies_of_one_file(spark):
    t = Tables()
    for k in range(12):
        t.directory(100 + k, 7, [("f.json", [entry("2020-01-01T00:00:00Z", f"u{k}", k)])])
    work = run_folder(spark, "test-spread")
    assert onboarding.import_all(spark, t.write(spark), work).store.appended().count() == 12
    (parsed,) = [d for d in stores.list_dirs(spark, f"{work}/parsed") if "-" not in d.rsplit("/", 1)[-1]]
    assert len(spark.read.parquet(parsed).inputFiles()) > 4


def test_empty_store_starts_no_python_worker(spark):
    stored = onboarding.PlayStore(spark, run_folder(spark, "test-empty") + "/store").read()
    assert stored.count() == 0 and stored.columns == tables.PLAY_COLUMNS
    assert "ExistingRDD" not in _plan(stored)


def _rows(store):
    return sorted(map(tuple, store.read().collect()), key=repr)


def test_compaction_keeps_every_row(spark, monkeypatch):
    root, work = _three_months().write(spark), run_folder(spark, "test-compact")
    store = onboarding.new_store(spark, root, work)
    onboarding.import_all(spark, root, f"{work}/first", chunk="day", store=store)
    before = _rows(store)
    assert len(store.committed()) == 3 and len(before) == 7

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(stores, "rename", stop)
        store.compact()
    assert _rows(store) == before
    for _ in range(2):
        store.compact()
        assert _rows(store) == before
        assert len(store.committed()) == 1
    again = onboarding.import_all(spark, root, f"{work}/second", store=store).uploads.collect()
    assert [r.inserted for r in again] == [0, 0, 0]
    # a restart of the first import knows its merged batches
    onboarding.import_all(spark, root, f"{work}/first", chunk="day", store=store)
    assert _rows(store) == before


def test_compacted_store_equals_resumed_import(spark, odd_root):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)
    assert rows(jobs.compact_store(spark, odd_root)) == rows(jobs.resume_import(spark, odd_root))


def test_import_reports_list_files(spark):
    t = _three_months().directory(200, 7, [("a.json", [])], mode="other")
    docs = {r.archive_id: json.loads(r.document) for r in jobs.import_report_export(spark, t.write(spark)).collect()}
    assert docs[101]["data"] == {
        "archive_id": 101, "status": "imported", "reason": None, "outcome": "success", "mode": "historical_backfill",
        "files_processed": 1, "files": [{"file": "f1.json", "inserted": 3, "duplicates": 0, "attempted": 3}],
        "totals": {"inserted": 3, "duplicates": 0, "attempted": 3, "skipped_missing_track_uri": 0, "total_rows": 6}}
    refused = docs[200]["data"]
    assert (refused["reason"], refused["totals"], refused["files_processed"], refused["files"]) == ("bad_mode", None, None, [])


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_month_range_reads_only_its_months(spark):
    store = stores.PlayStore(spark, run_folder(spark, "test-months") + "/store")
    # made-up timestamps: dated ones, and texts at the edges that a month range compares as text
    texts = ["2020-01-31T23:59:59Z", "2020-02-01T00:00:00Z", "2020-03-31T10:00:00+05:30", "2020-04-01T00:00:00Z", "2020-04-01 09:00", "2020-04", "2020-02-30",
             "2020-04-00T00:00:00Z", "2020/03/01", "", None]
    plays = make_plays(spark, [(ts, f"t:{k}", "A", "B", 1) for k, ts in enumerate(texts)])
    store.append(plays.filter("play_id < 6"), "one")
    store.append(plays.filter("play_id >= 6"), "two")
    found = store.read("2020-02", "2020-03")
    assert sorted(r.play_id for r in found.collect()) == sorted(r.play_id for r in plays.filter(in_month_range("ts", "2020-02", "2020-03")).collect())
    read = {f.rsplit("play_month=")[1].split("/")[0] for f in store.read().inputFiles()}
    assert read == {"2020-01", "2020-02", "2020-03", "2020-04", "undated"}
    assert "play_month" in _plan(found).split("PartitionFilters: ")[-1].split("PushedFilters")[0]


def test_lookup_filters_the_store_before_the_exchange(spark, monkeypatch):
    store = stores.PlayStore(spark, run_folder(spark, "test-lookup") + "/store")
    plays = make_plays(spark, [(f"20{10 + k % 9}-05-01T00:00:00Z", f"t:{k}", "A", "B", k) for k in range(200)])
    store.append(plays, "one")
    path = run_folder(spark, "test-sought")
    sought = plays.filter("play_id % 50 = 1").withColumn("hash", F.when(F.col("play_id") == 1, "new").otherwise(F.col("hash")))
    sought.write.parquet(path)
    plans = []
    monkeypatch.setattr(stores, "reuse", lambda df: plans.append(_plan(df)) or df)
    monkeypatch.setattr(stores, "bloom_filtered_joins", _no_broadcast(stores.bloom_filtered_joins))
    assert sorted(r.hash for r in store.held(spark.read.parquet(path)).collect()) == ["h100", "h150", "h50"]
    assert "might_contain" in plans[0]


def _no_broadcast(filtered):
    @contextlib.contextmanager
    def block(spark):
        before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            with filtered(spark):
                yield
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return block
