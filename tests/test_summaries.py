"""Reports from a store's kept sums equal those from its plays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import make_plays
from conftest import rows_of
from earshot.functions.workspace import run_folder
from earshot.operators import reports, stats
from earshot.plans import onboarding, summaries
from earshot.plans.store import PlayStore
from earshot.plans.summaries import StoreSummaries


def same(got, want):
    assert rows_of([r.asDict(True) for r in got.collect()], want.columns) == rows_of([r.asDict(True) for r in want.collect()], want.columns)


def test_reports_follow_each_import(spark, data_root, monkeypatch):
    root, work = f"{data_root}/odd", run_folder(spark, "test-sums")
    store = onboarding.new_store(spark, root, work)
    kept = StoreSummaries(store)
    assert kept.refresh() == [summaries.BASE]
    same(kept.dashboards(), reports.dashboard_summary(store.read()))
    onboarding.import_all(spark, root, f"{work}/import", chunk="month", store=store)
    batches = set(store.written())
    assert len(batches) > 1 and set(kept.refresh()) == batches and kept.refresh() == []
    store.compact()
    assert kept.refresh() == []
    plays, months = store.read().cache(), ("2019-03", "2021-08")
    # from here on no report may read the plays
    monkeypatch.setattr(PlayStore, "_rows", None)
    same(kept.dashboards(), reports.dashboard_summary(plays))
    same(kept.range_dashboards(*months), reports.range_summary(plays, *months))
    same(kept.top_artists(*months), stats.range_top_artists(plays, *months))
    same(kept.top_tracks(*months), stats.range_top_tracks(plays, *months))
    # few names: the sketches are exact
    exact = stats.range_unique_artists(plays, *months).join(stats.range_unique_tracks(plays, *months), "listener_id")
    same(kept.unique_names(*months), exact.toDF("listener_id", "approx_artists", "approx_tracks"))


def test_sketches_of_many_names_are_close(spark):
    store = PlayStore(spark, run_folder(spark, "test-sketches") + "/store")
    row = make_plays(spark, [("2020-01-01T00:00:00Z", "t", "A", "B", 1)]).drop("play_id", "artist_name", "track_uri", "ts")
    # made-up plays: 60,000 artists over two batches and ten months, half of them heard in both
    for batch, (first, last) in enumerate([(0, 40_000), (20_000, 60_000)]):
        ids = spark.range(first, last).select(F.col("id").alias("play_id"), F.concat(F.lit("2020-0"), (F.col("id") % 9 + 1).cast("string"), F.lit("-05T00:00:00Z")).alias("ts"),
                                              F.concat(F.lit("a"), "id").alias("artist_name"), F.concat(F.lit("t"), "id").alias("track_uri"))
        store.append(ids.crossJoin(row), f"b{batch}")
    kept = StoreSummaries(store)
    kept.refresh()
    found = kept.unique_names("2020-01", "2020-12").first()
    assert found.approx_artists == pytest.approx(60_000, rel=0.04) and found.approx_tracks == pytest.approx(60_000, rel=0.04)
    assert kept.unique_names("2020-01", "2020-03").first().approx_artists == pytest.approx(20_000, rel=0.04)
    assert kept.unique_names("2031-01", None).first().approx_artists == 0
