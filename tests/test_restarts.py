"""Stops and late arrivals: nothing is lost and nothing counts twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from earshot.functions.workspace import run_folder
from earshot.operators import archives
from earshot.plans.imports import Importer
from earshot.plans.onboarding import new_store
from earshot.sources.history import split_history_files


def test_upload_that_arrives_in_a_finished_step(spark, sf001):
    read = lambda t: spark.read.parquet(f"{sf001}/{t}.parquet")
    uploads, members, bodies = read("uploads"), read("archive_members"), read("history_files")
    work = run_folder(spark, "test-late")
    store = new_store(spark, sf001, work)
    files = archives.manifest(uploads, members)
    ids = sorted(r[0] for r in bodies.select("archive_id").distinct().collect())
    first = uploads.filter(F.col("archive_id").isin(ids[:1]))
    Importer(spark, store, work).run(first, files, bodies)
    both = Importer(spark, store, work).run(uploads, files, bodies)
    seen = {r[0] for r in both.files.select("archive_id").distinct().collect()}
    assert set(ids[:1]) < seen
    before = both.files.count()
    again = Importer(spark, store, work).run(uploads, files, bodies)
    assert again.files.count() == before


def test_splitting_bodies_starts_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("build only", "")
    bodies = spark.read.schema("archive_id bigint, member_ord int, path string, body binary").parquet(f"{sf001}/history_files.parquet")
    split_history_files(bodies.join(bodies.select("archive_id").distinct(), "archive_id"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("build only")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
