"""Podcast plays, which the music import skips, in a lasting table of their own."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.workspace import run_folder
from earshot.operators.archives import manifest
from earshot.operators.ingest import fingerprint, first_per_fingerprint
from earshot.plans.imports import parse_uploads, upload_gates
from earshot.plans.store import path_exists, rename
from earshot.sources import tables
from earshot.sources.history import podcast_plays

PODCAST_SCHEMA = ("listener_id bigint, hash string, ts string, episode_uri string, episode_name string, show_name string, "
                  "ms_played bigint, platform string, skipped boolean")
_ORDER = ["uploaded_ts", "archive_id", "file_ord", "entry_ord"]


def stored_podcasts(spark: SparkSession, store: str) -> DataFrame:
    """All podcast plays in the folder `store`; none if nothing was imported yet."""
    if not path_exists(spark, f"{store}/batches"):
        return tables.no_rows(spark, PODCAST_SCHEMA)
    return spark.read.schema(f"{PODCAST_SCHEMA}, batch string").parquet(f"{store}/batches").drop("batch")


def import_podcasts(spark: SparkSession, root: str, store: str | None = None, work: str | None = None) -> DataFrame:
    """Add the podcast plays of all accepted uploads in `root` to `store`; the whole podcast table afterwards.

    Uploads pass the same gates as in the music import. Of equal plays of a
    listener the first in import order stays, and plays that `store` holds
    already aren't added again. New plays appear at once, by a rename; a
    stopped import has added nothing. A store takes one import at a time.
    """
    work = work or run_folder(spark, "import-podcasts")
    store = store or f"{work}/podcasts"
    uploads, members = tables.uploads(spark, root), tables.archive_members(spark, root)
    files = manifest(uploads, members)
    accepted = upload_gates(uploads, members, None, files).filter("reason is null")
    parsed = parse_uploads(spark, accepted, files, tables.history_files(spark, root), f"{work}/parsed-{uuid.uuid4().hex}")
    plays = podcast_plays(parsed.entries.filter("kind = 'object' and not has_uri"), ["listener_id", *_ORDER])
    plays = plays.withColumn("hash", fingerprint(F.col("ts"), F.col("episode_uri"), F.col("ms_text")))
    columns = [c.split()[0] for c in PODCAST_SCHEMA.split(", ")]
    first = first_per_fingerprint(plays, _ORDER, columns[2:])
    new = first.join(stored_podcasts(spark, store).select("listener_id", "hash"), ["listener_id", "hash"], "left_anti")
    name = uuid.uuid4().hex
    new.select(columns).write.parquet(f"{store}/staging/{name}")
    rename(spark, f"{store}/staging/{name}", f"{store}/batches/batch={name}")
    return stored_podcasts(spark, store)
