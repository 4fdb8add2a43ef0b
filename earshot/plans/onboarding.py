"""End-to-end jobs that write: imports, onboarding, store repair and exports.

Each job works in a fresh run folder under the cluster's checkpoint folder
(`earshot.functions.workspace`). The given plays table is read-only; a store is
that table plus the batches that imports append, so the input is never
modified. Imports make a store of their own unless they are given a lasting
one, which then takes only what it lacks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.columns import DAYPARTS
from earshot.functions.joins import bloom_filtered_joins
from earshot.functions.workspace import reuse, run_folder
from earshot.operators import archives, reports, review, snapshot, validation
from earshot.operators.ingest import with_fingerprint
from earshot.plans.imports import Importer, parse_uploads, put_body_rule_first, summarize_uploads, upload_gates
from earshot.plans.store import PlayStore, path_exists, rename
from earshot.plans.summaries import StoreSummaries
from earshot.sources import tables

DEFAULT_GENERATED_AT = "2027-01-01T00:00:00Z"

FILE_COLUMNS = ["archive_id", "path", "status", "attempted", "inserted", "duplicates",
                "skipped_missing_track_uri", "bad_entries", "total_rows"]


@dataclass
class ArchiveImport:
    uploads: DataFrame     # one report row per upload
    files: DataFrame       # one report row per imported file
    store: PlayStore
    gates: DataFrame       # the offered uploads, with the reason of those refused at once
    rejects: DataFrame     # what accepted uploads hold beside plays


def _inputs(spark: SparkSession, root: str):
    return tables.uploads(spark, root), tables.archive_members(spark, root), tables.history_files(spark, root)


def new_store(spark: SparkSession, root: str, work: str) -> PlayStore:
    """A store whose base is the plays table in `root`, appending under `work`."""
    return PlayStore(spark, f"{work}/store", base=tables.table_path(root, "plays"))


def import_directories(spark: SparkSession, root: str, work: str | None = None, store: PlayStore | None = None) -> DataFrame:
    """Import every directory upload (no gates); the per-file report."""
    work = work or run_folder(spark, "import-history")
    up, mem, hf = _inputs(spark, root)
    files = archives.manifest(up, mem)
    selected = up.filter(F.col("kind") == "directory")
    run = Importer(spark, store or new_store(spark, root, work), work).run(selected, files, hf)
    return run.files.select(*FILE_COLUMNS)


def import_all(spark: SparkSession, root: str, work: str | None = None, chunk: str | None = None,
               stop_after: int | None = None, refused: DataFrame | None = None,
               max_body_bytes: int = archives.MAX_ZIP_FILE_UNCOMPRESSED_BYTES,
               store: PlayStore | None = None, before: str | None = None) -> ArchiveImport:
    """Gate every upload and import the accepted ones in order.

    `store` is the lasting store to add to; `before` leaves out uploads that
    arrived at that time or later.

    `refused` optionally lists more archive_ids to leave out (status
    `blocked` is decided by the caller); `max_body_bytes` is the longest JSON
    body a ZIP upload may hold.
    """
    work = work or run_folder(spark, "import-archive")
    up, mem, hf = _inputs(spark, root)
    if before is not None:
        up = up.filter(F.col("uploaded_ts") < F.lit(before).cast("timestamp_ntz"))
    files = archives.manifest(up, mem)
    gates = reuse(put_body_rule_first(upload_gates(up, mem, None, files), files, hf, max_body_bytes))
    selected = gates.filter(F.col("reason").isNull())
    if refused is not None:
        selected = selected.join(refused, "archive_id", "left_anti")
        gates = gates.join(refused, "archive_id", "left_anti")
    store = store or new_store(spark, root, work)
    stored = _sizes_at_start(spark, store, gates.select("listener_id").distinct(), f"{work}/sizes")
    run = Importer(spark, store, work, max_body_bytes).run(selected, files, hf, chunk=chunk, stop_after=stop_after)
    return ArchiveImport(uploads=summarize_uploads(gates, run.files, stored, run.refused), files=run.files,
                         store=store, gates=gates, rejects=run.rejects)


def _sizes_at_start(spark: SparkSession, store: PlayStore, listeners: DataFrame, path: str) -> DataFrame:
    """Stored rows of each uploader before the run began; a restart finds them under `path`.

    Listeners whose uploads came later are counted when they are first seen.
    """
    schema = "listener_id bigint, n_before bigint"
    known = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else tables.no_rows(spark, schema)
    new = listeners.join(known, "listener_id", "left_anti")
    counted = new.join(store.sizes(new), "listener_id", "left").fillna(0, ["n_before"])
    counted.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def reconcile(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each listener's stored plays against those in their accepted uploads; nothing is imported.

    Both sides meet in one aggregation by fingerprint, which folds copies
    before they are exchanged.
    """
    work = work or run_folder(spark, "reconcile")
    up, mem, hf = _inputs(spark, root)
    files = archives.manifest(up, mem)
    accepted = upload_gates(up, mem, None, files).filter("reason is null")
    parsed = parse_uploads(spark, accepted, files, hf, f"{work}/parsed")
    return compare_histories(tables.plays(spark, root), with_fingerprint(parsed.entries))


def compare_histories(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Per listener: distinct plays on both sides, on one only, and those whose names differ.

    `stored` has the store's columns, `archived` listener_id, hash and the
    three names. A play's stored names are those of its smallest play_id;
    nulls equal each other.
    """
    names = F.struct("track_name", "artist_name", "album_name")
    nothing = F.lit(None).cast(stored.select(names.alias("n")).schema["n"].dataType)
    left = stored.select("listener_id", "hash", F.lit(1).alias("row"), F.struct("play_id", names.alias("names")).alias("stored"), nothing.alias("archived"))
    right = archived.select("listener_id", "hash", F.lit(0).alias("row"), F.lit(None).cast(left.schema["stored"].dataType).alias("stored"), names.alias("archived"))
    # some copy differs from the stored names exactly if the least or the greatest does
    plays = left.unionByName(right).groupBy("listener_id", "hash").agg(
        F.sum("row").alias("rows"), F.min("stored")["names"].alias("stored"), F.min("archived").alias("least"), F.max("archived").alias("greatest"))
    here, there = F.col("rows") > 0, F.isnotnull("least")
    differs = ~(F.col("stored").eqNullSafe(F.col("least")) & F.col("stored").eqNullSafe(F.col("greatest")))
    return plays.groupBy("listener_id").agg(
        F.count_if(here).alias("stored_plays"), F.count_if(there).alias("archived_plays"),
        (F.sum("rows") - F.count_if(here)).alias("repeated_rows"), F.count_if(here & there).alias("in_both"),
        F.count_if(here & ~there).alias("only_stored"), F.count_if(there & ~here).alias("only_archived"),
        F.count_if(here & there & differs).alias("renamed"))


STORE_OUTPUT = ["listener_id", "ts", "track_uri", "track_name", "artist_name", "album_name",
                "ms_played", "platform", "skipped", "hash"]


def resumable_import(spark: SparkSession, root: str, work: str | None = None, chunk: str = "month",
                     stop_after: int | None = None, store: PlayStore | None = None) -> DataFrame:
    """Import all accepted uploads in monthly steps; the whole store afterwards.

    Calling it again with the same `work` after a stop resumes where the
    stopped run left off.
    """
    work = work or run_folder(spark, "resume-import")
    done = import_all(spark, root, work, chunk=chunk, stop_after=stop_after, store=store)
    return done.store.read().select(*STORE_OUTPUT)


def import_into_store(spark: SparkSession, root: str, first_until: str, work: str | None = None) -> DataFrame:
    """Two imports into one store: the uploads before `first_until`, later all of them.

    One row per run and offered upload. The second run finds the first one's
    plays stored and adds only what is new. Called again with the same `work`
    after a stop, it goes on where it stopped.
    """
    work = work or run_folder(spark, "lasting-store")
    store = new_store(spark, root, work)
    runs = []
    for number, until in enumerate((first_until, None), 1):
        done = import_all(spark, root, f"{work}/run-{number}", store=store, before=until)
        runs.append(done.uploads.select(F.lit(number).alias("run"), "archive_id", "status", "reason", "attempted",
                                        "inserted", "duplicates", "total_rows", "outcome"))
    return runs[0].unionByName(runs[1])


def compacted_store(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The store after monthly imports of all accepted uploads, with their batches merged."""
    work = work or run_folder(spark, "compact-store")
    store = new_store(spark, root, work)
    import_all(spark, root, work, chunk="month", store=store)
    store.compact()
    return store.read().select(*STORE_OUTPUT)


def export_import_reports(spark: SparkSession, root: str, generated_at: str, folder: str | None = None) -> DataFrame:
    """Import all uploads and write each one's report as a JSON document; the documents.

    An upload's files are listed in import order with their counts; a refused
    upload has none, and null totals.
    """
    folder = folder or run_folder(spark, "import-reports")
    done = import_all(spark, root, f"{folder}/import")
    counts = ["inserted", "duplicates", "attempted"]
    name = archives.base_name().alias("file")
    files = done.files.groupBy("archive_id").agg(
        F.array_sort(F.collect_list(F.struct("file_ord", F.struct(name, *counts).alias("v")))).alias("_f"))
    modes = tables.uploads(spark, root).select("archive_id", F.col("requested_mode").alias("mode")).dropDuplicates(["archive_id"])
    j = done.uploads.join(modes, "archive_id", "left").join(files, "archive_id", "left")
    imported = F.col("status") == "imported"
    listed = F.transform(F.coalesce("_f", F.array().cast(files.schema["_f"].dataType)), lambda x: x["v"])
    reported = j.select(
        "archive_id", "status", "reason", "outcome", "mode",
        F.when(imported, F.size(listed)).alias("files_processed"),
        F.when(imported, F.struct(*counts, "skipped_missing_track_uri", "total_rows")).alias("totals"),
        listed.alias("files"))
    reports.export_documents(reported, generated_at, by=["archive_id"]).write.parquet(f"{folder}/documents")
    written = spark.read.parquet(f"{folder}/documents")
    written.select("document").write.text(f"{folder}/json")
    return written


def validate_and_export(spark: SparkSession, v: validation.Validation, generated_at: str,
                        folder: str | None = None) -> DataFrame:
    """Validation reports, also written as JSON documents under meta and data."""
    folder = folder or run_folder(spark, "validation-reports")
    v.report().write.parquet(f"{folder}/reports")
    rep = spark.read.parquet(f"{folder}/reports")
    reports.export_documents(rep, generated_at, by=["archive_id"]).select("document").write.text(f"{folder}/json")
    return rep


def onboard(spark: SparkSession, root: str, work: str | None = None, as_of: str = validation.DEFAULT_AS_OF) -> DataFrame:
    """Validate every upload first, then import the ones not blocked."""
    work = work or run_folder(spark, "onboard")
    up, mem, hf = _inputs(spark, root)
    v = validation.Validation(up, mem, hf, tables.plays(spark, root), as_of)
    verdict_path = f"{work}/verdicts"
    v.report().select("archive_id", "verdict", "recommended_mode").write.parquet(verdict_path)
    verdicts = spark.read.parquet(verdict_path)
    blocked = verdicts.filter(F.col("verdict") == "blocked").select("archive_id")
    done = import_all(spark, root, work, refused=blocked)
    imp = done.uploads.select("archive_id", F.col("status").alias("_status"), "inserted", "duplicates", "outcome")
    j = verdicts.join(imp, "archive_id", "left")
    is_blocked = F.col("verdict") == "blocked"
    return j.select(
        "archive_id", "verdict", "recommended_mode",
        F.when(is_blocked, F.lit("blocked")).otherwise(F.col("_status")).alias("status"),
        F.when(~is_blocked, F.col("inserted")).alias("inserted"),
        F.when(~is_blocked, F.col("duplicates")).alias("duplicates"),
        F.when(~is_blocked, F.col("outcome")).alias("outcome"),
    )


def summarized_import(spark: SparkSession, root: str, work: str | None = None) -> StoreSummaries:
    """Import all uploads into a store that keeps its sums; those sums."""
    work = work or run_folder(spark, "summarized-store")
    kept = StoreSummaries(new_store(spark, root, work))
    kept.refresh()
    import_all(spark, root, f"{work}/import", store=kept.store)
    kept.refresh()
    return kept


def refresh_touched(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Import all uploads, then dashboard summaries only for listeners that gained plays."""
    done = import_all(spark, root, work or run_folder(spark, "refresh"))
    touched = done.store.appended().select("listener_id").distinct()
    plays = done.store.read().join(touched, "listener_id", "left_semi")
    return reports.dashboard_summary(plays)


def repair_store(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep the earliest stored row per (listener, fingerprint) and publish the result.

    The repeated rows are found on narrow columns: a partial aggregate keeps
    the first play id of each fingerprint. They are few, so the plays lose
    them by an anti join on the id and are written as they are. The repaired
    table is written to a staging folder and published with one rename, so
    readers see the old or the new table, never a mix.
    """
    work = work or run_folder(spark, "repair")
    plays, key = tables.plays(spark, root), ["listener_id", "hash"]
    repeated = plays.groupBy(*key).agg(F.count("*").alias("n"), F.min("play_id").alias("first")).filter("n > 1")
    with bloom_filtered_joins(spark):
        lost = reuse(plays.select(*key, "play_id").join(repeated, key).filter("play_id <> first").select("play_id"))
    repaired = plays.join(lost, "play_id", "left_anti")
    staged = f"{work}/staging/plays"
    repaired.select(*tables.PLAY_COLUMNS).write.parquet(staged)
    published = f"{work}/plays"
    rename(spark, staged, published)
    return spark.read.schema(tables.PLAYS_SCHEMA).parquet(published)


def export_summaries(spark: SparkSession, plays: DataFrame, generated_at: str, folder: str | None = None) -> DataFrame:
    """Write one JSON document per listener (dashboard summary under meta); the documents."""
    folder = folder or run_folder(spark, "dashboard-export")
    docs = reports.export_documents(reports.dashboard_summary(plays), generated_at)
    docs.write.parquet(folder + "/documents")
    written = spark.read.parquet(folder + "/documents")
    written.select("document").write.text(folder + "/json")
    return written


def export_year_reviews(spark: SparkSession, plays: DataFrame, year: int, generated_at: str,
                        folder: str | None = None) -> DataFrame:
    """Write each listener's review of `year` as a JSON document that names the year; the documents."""
    folder = folder or run_folder(spark, "year-review-export")
    shares = F.struct(*[F.col(f"{d}_pct").alias(d) for d in DAYPARTS])
    rows = review.year_in_review(plays, year=year).select(
        "listener_id", "year", "total_minutes", "total_plays", "top_artists", "top_tracks", "peak_month", "peak_hour",
        F.struct(shares.alias("bucket_pct"), "primary").alias("profile"))
    reports.export_documents(rows, generated_at, year=year, only=rows.columns[1:]).write.parquet(f"{folder}/documents")
    written = spark.read.schema("listener_id bigint, document string").parquet(f"{folder}/documents")
    written.select("document").write.text(f"{folder}/json")
    return written


def export_routes(spark: SparkSession, plays: DataFrame, start_month: str | None, end_month: str | None,
                  generated_at: str, folder: str | None = None) -> DataFrame:
    """Write the answer of every statistics route as a JSON document of its own folder; the documents."""
    folder = folder or run_folder(spark, "api-snapshot")
    snapshot.route_documents(plays, start_month, end_month, generated_at).write.parquet(f"{folder}/documents")
    written = spark.read.parquet(f"{folder}/documents")
    written.select(F.expr("substr(route, 2)").alias("route"), "document").write.partitionBy("route").text(f"{folder}/json")
    return written


def write_all_year_reviews(spark: SparkSession, plays: DataFrame, folder: str | None = None) -> DataFrame:
    """Every eligible year's review, written as a table partitioned by year."""
    folder = folder or run_folder(spark, "year-reviews")
    records = review.all_year_reviews(plays)
    records.write.partitionBy("year").parquet(folder)
    out = spark.read.schema(records.schema).parquet(folder)  # no eligible year leaves no file to infer from
    return out.select(*[F.col(c).cast("int") if c == "year" else F.col(c) for c in records.columns])
