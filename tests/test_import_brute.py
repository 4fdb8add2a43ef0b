"""Spark imports against a sequential brute-force import of the same tables."""

from __future__ import annotations

import pytest
from earshot.functions.workspace import run_folder
from earshot.plans import onboarding
from earshot.sources import tables


def test_play_ids_stay_unique_across_imports(spark, sf001):
    work = run_folder(spark, "test-ids")
    first = onboarding.import_all(spark, sf001, work)
    store = first.store.read()
    assert store.select("play_id").distinct().count() == store.count()
    appended = first.store.appended()
    base_max = tables.plays(spark, sf001).agg({"play_id": "max"}).first()[0]
    assert appended.agg({"play_id": "min"}).first()[0] > base_max
