"""Importing uploads into the play store, in batch, resumably.

An import takes the uploads that pass their gates (ZIP audit, JSON files
present, a known mode, not an account export), reads their JSON history
files in import order (uploads by arrival time then id; a directory's files
by path, a ZIP's by listing position; entries by array position) and adds
every entry whose (listener, fingerprint) the store does not hold yet, the
first entry in import order winning. Per file it reports attempted,
inserted and duplicate entries, entries without a track URI, non-object
entries, and the listener's store size after the file.

An import is one pass over all uploads that it hasn't finished yet:

1. parse their bodies into a table under the run folder, with one summary
   row per body (length, status, counts);
2. keep the first entry of each fingerprint and write those too;
3. stage the ones that the store doesn't hold, looked up in their months only;
4. publish the per-file report and what the files hold beside plays.

The staged plays join the store in steps in import order, one step by
default and otherwise one for each month, day or other time of arrival. A
step is one atomic folder rename and is then recorded as done, so the cost of
an import hardly depends on its number of steps.

A restart makes a new pass over the uploads of unfinished steps only. Its
plays are compared with the store, which holds every committed play, so no
play is stored twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.operators.archives import MAX_ZIP_FILE_UNCOMPRESSED_BYTES, detect_export_type, manifest, zip_audit
from earshot.operators.ingest import STORE_FIELDS, first_per_fingerprint, with_fingerprint
from earshot.sources.history import FILE_OK, few_bodies_at_a_time, split_history_files
from earshot.sources.tables import no_rows
from earshot.plans.store import PlayStore, list_dirs, path_exists, rename, touch

ACCEPTED_MODES = ("historical_backfill", "ongoing_sync_prep")

# Staged plays name the file they come from.
_SOURCE = ["archive_id", "member_ord"]

FILE_REPORT_SCHEMA = (
    "archive_id bigint, member_ord int, path string, status string, attempted bigint, inserted bigint, "
    "duplicates bigint, skipped_missing_track_uri bigint, bad_entries bigint, total_rows bigint"
)


def upload_gates(uploads: DataFrame, members: DataFrame, history_files: DataFrame | None = None,
                 files: DataFrame | None = None) -> DataFrame:
    """Per upload: `reason` it is refused for (null if accepted), first failing gate first.

    Without `history_files` the ZIP body-length rule is left to the import,
    which measures bodies while parsing them instead of reading them twice.
    """
    files = manifest(uploads, members) if files is None else files
    audit = zip_audit(uploads, members, history_files).select("archive_id", F.col("rule").alias("_rule"))
    exports = detect_export_type(files).select("archive_id", "markers")
    nfiles = files.groupBy("archive_id").agg(F.count(F.lit(1)).alias("_n"))
    j = uploads.join(audit, "archive_id", "left").join(exports, "archive_id", "left").join(nfiles, "archive_id", "left")
    reason = (
        F.when((F.col("kind") == "zip") & F.col("_rule").isNotNull(),
               F.concat(F.lit("zip_rule_"), F.col("_rule").cast("string")))
        .when((F.col("kind") != "zip") & F.col("_n").isNull(), F.lit("no_json_files"))
        .when(~F.coalesce(F.col("requested_mode").isin(*ACCEPTED_MODES), F.lit(False)), F.lit("bad_mode"))
        .when(F.size(F.coalesce(F.col("markers"), F.array())) > 0, F.lit("account_export"))
    )
    return j.select("archive_id", "listener_id", "uploaded_ts", "kind", reason.alias("reason"))


def put_body_rule_first(gates: DataFrame, files: DataFrame, history_files: DataFrame, max_body_bytes: int) -> DataFrame:
    """Gates where an over-long body of a ZIP comes before its mode or its kind of export.

    Accepted ZIPs are left to the import, which measures bodies as it parses them.
    """
    later = gates.filter((F.col("kind") == "zip") & F.col("reason").isin("bad_mode", "account_export")).select("archive_id")
    too_long = (
        history_files.select("archive_id", "member_ord", F.length("body").alias("_n")).filter(F.col("_n") > max_body_bytes)
        .join(later, "archive_id", "left_semi").join(files, ["archive_id", "member_ord"], "left_semi")
        .select("archive_id", F.lit("zip_rule_12").alias("_long")).distinct()
    )
    j = gates.join(too_long, "archive_id", "left")
    return j.withColumn("reason", F.coalesce("_long", "reason")).drop("_long")


@dataclass
class Parsed:
    """Bodies of uploads, split once; those refused for a body over the limit are left out."""

    files: DataFrame      # one summary row per body, with the file's place in its upload
    entries: DataFrame    # one row per array element, likewise
    refused: DataFrame    # (archive_id, member_ord) of ZIP uploads with a body over the limit


def parse_uploads(spark: SparkSession, selected: DataFrame, files: DataFrame, history_files: DataFrame, path: str,
                  max_body_bytes: int = MAX_ZIP_FILE_UNCOMPRESSED_BYTES) -> Parsed:
    """Split the bodies of `selected` uploads into a table at `path`.

    Exactly repeated bodies give repeated entries with the same position.
    """
    f = files.join(selected, "archive_id").select("archive_id", "member_ord", "file_ord", "path", "listener_id", "uploaded_ts", "kind")
    # Read from a table of known size, a short list of files joins bodies and entries without exchanging them.
    f.write.parquet(f"{path}-files")
    f = spark.read.schema(f.schema).parquet(f"{path}-files")
    bodies = history_files.join(f.select("archive_id", "member_ord"), ["archive_id", "member_ord"], "left_semi")
    with few_bodies_at_a_time(spark):
        # Splitting takes far longer than reading, so all cores share it however few files hold the bodies.
        split_history_files(bodies, partitions=3 * spark.sparkContext.defaultParallelism).drop("path").write.parquet(path)
    parsed = spark.read.parquet(path)
    summary = parsed.filter(F.col("entry_ord").isNull()).dropDuplicates(["archive_id", "member_ord"])
    # ZIP rule 12: a JSON body longer than the per-file limit refuses its upload.
    (summary.filter(F.col("n_bytes") > max_body_bytes)
     .join(f.filter(F.col("kind") == "zip").select("archive_id", "member_ord"), ["archive_id", "member_ord"])
     .groupBy("archive_id").agg(F.min("member_ord").alias("member_ord")).write.parquet(f"{path}-refused"))
    refused = spark.read.parquet(f"{path}-refused")
    meta = f.select("archive_id", "member_ord", "file_ord", "path", "listener_id", "uploaded_ts").join(
        refused.select("archive_id"), "archive_id", "left_anti")
    return Parsed(summary.join(meta, ["archive_id", "member_ord"]),
                  parsed.filter(F.col("entry_ord").isNotNull()).join(meta, ["archive_id", "member_ord"]), refused)


REJECTS_SCHEMA = "archive_id bigint, member_ord int, entry_ord int, path string, reason string, entry string"


def rejected_entries(parsed: Parsed) -> DataFrame:
    """What the import leaves out: bodies that aren't JSON arrays, and elements that are no plays.

    A body has one row with entry_ord -1; repeated bodies count once.
    """
    at = ["archive_id", "member_ord", "entry_ord"]
    bodies = parsed.files.filter(F.col("status") != FILE_OK).select(
        "archive_id", "member_ord", F.lit(-1).alias("entry_ord"), "path", F.col("status").alias("reason"), F.lit(None).cast("string").alias("entry"))
    reason = F.when(F.col("kind") == "object", "missing_track_uri").otherwise("bad_entry")
    entries = parsed.entries.filter(~F.col("has_uri")).select(*at, "path", reason.alias("reason"), "entry").dropDuplicates(at)
    return bodies.unionByName(entries)


@dataclass
class ImportRun:
    """Outputs of one import run."""

    files: DataFrame      # per-file report, FILE_REPORT_SCHEMA plus listener_id and order columns
    refused: DataFrame    # (archive_id, member_ord) of ZIP uploads refused for a body over the limit
    rejects: DataFrame    # what the accepted uploads hold beside plays, REJECTS_SCHEMA
    store: PlayStore


def _chunk_key(chunk: str | None):
    if chunk is None:
        return F.lit("all")
    return F.date_format(F.date_trunc(chunk, F.col("uploaded_ts")), "yyyyMMddHHmmss")


class Importer:
    """Imports selected uploads into a store, recording progress under `work`."""

    def __init__(self, spark: SparkSession, store: PlayStore, work: str,
                 max_body_bytes: int = MAX_ZIP_FILE_UNCOMPRESSED_BYTES):
        self.spark = spark
        self.store = store
        self.work = work.rstrip("/")
        self.max_body_bytes = max_body_bytes
        # Batches of one run share this tag, so a restart finds its own commits
        # and other runs into the same store never clash with them.
        self.tag = uuid.uuid5(uuid.NAMESPACE_URL, self.work).hex

    def _done(self, batch: str) -> str:
        return f"{self.work}/progress/{batch}.done"

    def _passes(self) -> list[str]:
        return list_dirs(self.spark, f"{self.work}/passes")

    def _finished(self, folder: str) -> DataFrame:
        """(archive_id, batch) of the uploads in finished steps of a pass."""
        uploads = self.spark.read.schema(_STEPS_SCHEMA).parquet(f"{folder}/uploads")
        batches = [r[0] for r in uploads.select("batch").distinct().collect()]
        done = [b for b in batches if path_exists(self.spark, self._done(b)) or self.store.has_batch(b)]
        return uploads.filter(F.col("batch").isin(done))

    def run(self, selected: DataFrame, files: DataFrame, history_files: DataFrame,
            chunk: str | None = None, stop_after: int | None = None) -> ImportRun:
        """Import `selected` uploads (archive_id, listener_id, uploaded_ts, kind).

        `files` is the manifest; `chunk` a time unit for `date_trunc` that
        splits uploads into steps ("month", "day", ...), or None for one step.
        `stop_after` stops after that many steps, as a crash would.
        """
        passes = {folder: self._finished(folder) for folder in self._passes()}
        rest = selected.select("archive_id", "listener_id", "uploaded_ts", "kind")
        for finished in passes.values():
            rest = rest.join(finished, "archive_id", "left_anti")
        number = len(passes) + 1
        batch = F.concat(F.lit(f"{self.tag}-"), _chunk_key(chunk), F.lit(f"-{number}"))
        tmp = f"{self.work}/passes-staging/{_uid()}"
        rest.select("archive_id", batch.alias("batch")).filter("batch is not null").distinct().write.parquet(f"{tmp}/uploads")
        steps = self.spark.read.schema(_STEPS_SCHEMA).parquet(f"{tmp}/uploads")
        batches = [r[0] for r in steps.select("batch").distinct().orderBy("batch").collect()]
        if batches:
            staged = self._prepare(f"{self.tag}-{number}", rest.join(steps, "archive_id", "left_semi"), steps, files, history_files, tmp)
            folder = f"{self.work}/passes/{number:06d}"
            rename(self.spark, tmp, folder)
            for ran, name in enumerate(batches):
                if stop_after is not None and ran >= stop_after:
                    raise InterruptedError(f"stopped before step {name}")
                if path_exists(self.spark, f"{staged}/batch={name}"):  # a step without new plays has none
                    self.store.commit(f"{staged}/batch={name}", name)
                touch(self.spark, self._done(name))
            passes[folder] = self.spark.read.schema(_STEPS_SCHEMA).parquet(f"{folder}/uploads")
        return ImportRun(files=self._reported(passes, "files", _REPORT_WITH_KEYS),
                         refused=self._reported(passes, "refused", "archive_id bigint, member_ord int"),
                         rejects=self._reported(passes, "rejects", REJECTS_SCHEMA), store=self.store)

    def _reported(self, passes: dict[str, DataFrame], table: str, schema: str) -> DataFrame:
        """What the passes reported about the uploads that they finished."""
        rows = no_rows(self.spark, schema)
        for k, (folder, finished) in enumerate(passes.items()):
            own = self.spark.read.schema(schema).parquet(f"{folder}/{table}").join(finished, "archive_id", "left_semi")
            rows = rows.unionByName(own) if k else own
        return rows

    def _prepare(self, name: str, uploads: DataFrame, steps: DataFrame, files: DataFrame, history_files: DataFrame,
                 reports: str) -> str:
        """Write the reports on `uploads` and stage their new plays; the staging folder, with a batch for each step."""
        parsed_path = f"{self.work}/parsed/{_uid()}"
        parsed = parse_uploads(self.spark, uploads, files, history_files, parsed_path, self.max_body_bytes)
        parsed.refused.write.parquet(f"{reports}/refused")
        rejected_entries(parsed).write.parquet(f"{reports}/rejects")
        order = ["uploaded_ts", "archive_id", "file_ord", "entry_ord"]
        winners = first_per_fingerprint(with_fingerprint(parsed.entries), order, ["member_ord", *STORE_FIELDS])
        winners.write.parquet(f"{parsed_path}-plays")
        winners = self.spark.read.parquet(f"{parsed_path}-plays")
        new = winners.join(self.store.held(winners), ["listener_id", "hash"], "left_anti").join(steps, "archive_id")
        staged_rows = new.withColumn("play_id", F.lit(self.store.next_play_id()) + F.monotonically_increasing_id())
        staged = self.store.stage_batches(staged_rows, name, *_SOURCE)
        self.store.record_ids(name, staged)
        report = self._file_report(parsed.files, self.spark.read.schema("archive_id bigint, member_ord int").parquet(staged),
                                   self.store.sizes(uploads))
        report.write.parquet(f"{reports}/files")
        return staged

    @staticmethod
    def _file_report(files_done: DataFrame, staged: DataFrame, before: DataFrame) -> DataFrame:
        """Per file: status, counts, and the listener's store size after the file."""
        per_file = files_done.select(
            "archive_id", "member_ord", "path", "file_ord", "listener_id", "uploaded_ts", "status",
            F.col("with_uri").alias("attempted"), F.col("without_uri").alias("skipped_missing_track_uri"),
            F.col("non_objects").alias("bad_entries"),
        )
        ins = staged.groupBy(*_SOURCE).agg(F.count(F.lit(1)).alias("inserted"))
        r = per_file.join(ins, _SOURCE, "left").join(before, "listener_id", "left")
        r = r.withColumn("inserted", F.coalesce("inserted", F.lit(0)))
        w = Window.partitionBy("listener_id").orderBy("uploaded_ts", "archive_id", "file_ord") \
            .rowsBetween(Window.unboundedPreceding, 0)
        total = F.coalesce(F.col("n_before"), F.lit(0)) + F.sum("inserted").over(w)
        return r.select(
            "archive_id", "member_ord", "path", "status",
            F.col("attempted").cast("bigint"), F.col("inserted").cast("bigint"),
            (F.col("attempted") - F.col("inserted")).cast("bigint").alias("duplicates"),
            F.col("skipped_missing_track_uri").cast("bigint"), F.col("bad_entries").cast("bigint"),
            total.cast("bigint").alias("total_rows"),
            "listener_id", "uploaded_ts", F.col("file_ord").cast("int"),
        )


_STEPS_SCHEMA = "archive_id bigint, batch string"
_REPORT_WITH_KEYS = FILE_REPORT_SCHEMA + ", listener_id bigint, uploaded_ts timestamp_ntz, file_ord int"


def _uid() -> str:
    return uuid.uuid4().hex


def summarize_uploads(gates: DataFrame, file_report: DataFrame, store_before: DataFrame,
                      refused: DataFrame | None = None) -> DataFrame:
    """One row per upload: status, refusal reason, summed counts, store size and outcome.

    `store_before` has each listener's number of stored rows (`n_before`)
    before the import; `refused` lists uploads the import refused for an over-long body (ZIP rule 12).
    """
    if refused is not None:
        late = refused.select("archive_id", F.lit("zip_rule_12").alias("_late"))
        gates = gates.join(late, "archive_id", "left").withColumn(
            "reason", F.coalesce("reason", "_late")).drop("_late")
    per = file_report.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("files_processed"),
        F.sum("attempted").alias("attempted"),
        F.sum("inserted").alias("inserted"),
        F.sum("duplicates").alias("duplicates"),
        F.sum("skipped_missing_track_uri").alias("skipped_missing_track_uri"),
        F.max_by("total_rows", F.col("file_ord")).alias("_last_total"),
    )
    g = gates.join(per, "archive_id", "left").join(store_before, "listener_id", "left")
    # An accepted upload whose files carry no body still leaves the store size as it was.
    w = Window.partitionBy("listener_id").orderBy("uploaded_ts", "archive_id").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_total_so_far", F.last("_last_total", ignorenulls=True).over(w))
    ok = F.col("reason").isNull()
    z = F.lit(0).cast("bigint")
    ins, dup, skip = (F.coalesce(F.col(c), z) for c in ("inserted", "duplicates", "skipped_missing_track_uri"))
    outcome = (
        F.when((ins == 0) & (dup > 0), "no_op")
        .when((ins > 0) & (skip > 0), "partial")
        .when(ins > 0, "success")
        .otherwise("complete")
    )
    return g.select(
        "archive_id",
        F.when(ok, "imported").otherwise("rejected").alias("status"),
        "reason",
        F.when(ok, F.coalesce(F.col("files_processed"), z)).cast("bigint").alias("files_processed"),
        F.when(ok, F.coalesce(F.col("attempted"), z)).cast("bigint").alias("attempted"),
        F.when(ok, ins).cast("bigint").alias("inserted"),
        F.when(ok, dup).cast("bigint").alias("duplicates"),
        F.when(ok, skip).cast("bigint").alias("skipped_missing_track_uri"),
        F.when(ok, F.coalesce(F.col("_total_so_far"), F.col("n_before"), z)).cast("bigint").alias("total_rows"),
        F.when(ok, outcome).alias("outcome"),
    )
