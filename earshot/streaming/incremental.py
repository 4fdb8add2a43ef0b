"""Incremental import: history files read as a stream and appended to the store.

Files arrive in `received_ts` order (ties by archive and listing position).
Only files of uploads that pass the import gates are read; each micro-batch
splits its bodies, keeps the first entry per (listener, fingerprint) in
arrival order, drops fingerprints the store already holds and appends the
rest as one store batch named after the micro-batch id. A replayed batch
finds its batch committed and does nothing; a restart resumes from the
stream checkpoint. There is no watermark: exports carry plays of any age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.workspace import reuse
from earshot.operators.archives import manifest
from earshot.operators.ingest import STORE_FIELDS, first_per_fingerprint, with_fingerprint
from earshot.plans.imports import upload_gates
from earshot.plans.store import PlayStore
from earshot.sources.history import elements_only, few_bodies_at_a_time, split_history_files
from earshot.sources.tables import HISTORY_FILES_SCHEMA, PLAY_COLUMNS
from earshot.streaming.sources import stream_path

ADDED_COLUMNS = ["listener_id", "hash", "ts", "track_uri", "track_name", "artist_name", "album_name",
                 "ms_played", "platform", "skipped"]


def accepted_files(uploads: DataFrame, members: DataFrame, history_files: DataFrame) -> DataFrame:
    """(archive_id, member_ord, listener_id) of every file an import would read."""
    files = manifest(uploads, members)
    gates = upload_gates(uploads, members, history_files, files)
    ok = gates.filter(F.col("reason").isNull()).select("archive_id", "listener_id")
    return files.join(ok, "archive_id").select("archive_id", "member_ord", "listener_id")


def import_batch(spark: SparkSession, batch: DataFrame, files: DataFrame, store: PlayStore, name: str) -> None:
    """Append the unseen plays of one micro-batch of history-file rows."""
    if store.has_batch(name):
        return
    rows = batch.join(files, ["archive_id", "member_ord"])
    meta = rows.groupBy("archive_id", "member_ord").agg(
        F.min("received_ts").alias("received_ts"), F.first("listener_id").alias("listener_id"))
    # entries of repeated files share their place in the order, so the first per fingerprint takes them as one
    parsed = elements_only(split_history_files(rows))
    entries = with_fingerprint(parsed).join(meta, ["archive_id", "member_ord"])
    order = ["received_ts", "archive_id", "member_ord", "entry_ord"]
    winners = first_per_fingerprint(entries, order, STORE_FIELDS)
    with few_bodies_at_a_time(batch.sparkSession):
        winners = reuse(winners)
    new = winners.join(store.held(winners), ["listener_id", "hash"], "left_anti")
    new = new.withColumn("play_id", F.lit(store.next_play_id()) + F.monotonically_increasing_id())
    staged = store.stage(new.select(*PLAY_COLUMNS), name)
    store.record_ids(name, staged)
    store.commit(staged, name)


def incremental_import(spark: SparkSession, uploads: DataFrame, members: DataFrame, history_files_path: str,
                       store: PlayStore, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the import stream to the end of the available files; the plays it added."""
    static_files = spark.read.schema(HISTORY_FILES_SCHEMA).parquet(history_files_path)
    # The gates are decided once per start, not once per micro-batch.
    files = reuse(accepted_files(uploads, members, static_files))
    reader = spark.readStream.schema(HISTORY_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(spark, history_files_path))

    def sink(batch: DataFrame, batch_id: int) -> None:
        import_batch(spark, batch, files, store, f"stream-{batch_id:08d}")

    q = (stream.writeStream.option("checkpointLocation", f"{work}/checkpoints/import")
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return store.appended().select(*ADDED_COLUMNS)
