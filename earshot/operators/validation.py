"""Archive validation as data-quality queries over many uploads at once.

For each upload the validation samples at most eight of its JSON files,
evenly spread over the file list, and at most 250 elements of each (the
first and last 125), then reports issues, key completeness, the time span
of the sampled plays, the uploader's store state and a recommended import
mode. Sampling happens before parsing: only sampled bodies are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import parse_instant, round_exact
from earshot.functions.workspace import reuse
from earshot.operators.archives import detect_export_type, manifest, zip_audit
from earshot.operators.stats import store_state
from earshot.sources.history import EXPECTED_KEYS, FILE_NOT_ARRAY, FILE_UNPARSABLE, few_bodies_at_a_time, split_history_files

MAX_SAMPLED_FILES = 8
MAX_SAMPLED_ENTRIES = 250
RECENT_DAYS = 30

BACKFILL, TOP_UP = "historical_backfill", "ongoing_sync_prep"
DEFAULT_AS_OF = "2026-12-15T00:00:00Z"


def sampled_positions(n: Column, k: int = MAX_SAMPLED_FILES) -> Column:
    """Positions `round(i*(n-1)/(k-1))`, i = 0..k-1, as an integer expression.

    Exact halves cannot occur for k = 8, so rounding half up in integers
    matches any rounding of the exact quotient.
    """
    i = F.sequence(F.lit(0), F.lit(k - 1))
    return F.transform(i, lambda x: ((F.lit(2) * x * (n - 1) + (k - 1)) / F.lit(2 * (k - 1))).cast("int"))


def eligible_files(uploads: DataFrame, files: DataFrame, audit: DataFrame) -> DataFrame:
    """Manifest rows of uploads that validation inspects (ZIPs that fail the audit left out)."""
    rejected = audit.filter(~F.col("accepted")).select("archive_id")
    return files.join(rejected, "archive_id", "left_anti")


def sample_files(files: DataFrame) -> DataFrame:
    """The sampled files of each upload with their sample position `file_pos`."""
    n = F.col("n_files")
    picked = (n <= MAX_SAMPLED_FILES) | F.array_contains(sampled_positions(n), F.col("file_ord"))
    return files.filter(picked)


def sample_elements(sampled: DataFrame, history_files: DataFrame) -> DataFrame:
    """The sampled elements of sampled files: the first and last of each, 250 at most.

    The splitter leaves out the others. One row per element (with
    `in_sample`), plus one row with a null `entry_ord` per file. A sampled
    file without a stored body counts as unparsable.
    """
    key = ["archive_id", "member_ord"]
    bodies = history_files.join(sampled.select(*key), key, "left_semi")
    split = split_history_files(bodies, sample=MAX_SAMPLED_ENTRIES).drop("path", "entry").dropDuplicates([*key, "entry_ord"])
    rows = sampled.select(*key, "file_ord", "name", "n_files").join(split, key, "left")
    return rows.withColumn("status", F.coalesce("status", F.lit(FILE_UNPARSABLE))).withColumn("in_sample", F.col("entry_ord").isNotNull())


def validation_sample(elements: DataFrame) -> DataFrame:
    return elements.filter("in_sample").select(
        "archive_id", "member_ord", F.col("file_ord").alias("file_pos"), "entry_ord")


def _file_status(elements: DataFrame) -> DataFrame:
    return elements.groupBy("archive_id", "member_ord").agg(
        F.first("file_ord").alias("file_ord"), F.first("name").alias("name"), F.first("status").alias("status"))


def archive_issues(elements: DataFrame, exports: DataFrame, files: DataFrame) -> DataFrame:
    """Problems found per upload, in report order, with `issue_ord`."""
    uploads_in = files.select("archive_id").distinct()
    marker = exports.join(uploads_in, "archive_id", "left_semi").filter(F.size("markers") > 0).select(
        "archive_id", F.struct(F.lit(0).alias("g"), F.lit(0).alias("o"), F.lit("account_export_markers").alias("code"),
                               F.lit(None).cast("string").alias("file_name")).alias("i"))
    st = _file_status(elements).filter(F.col("status").isin(FILE_UNPARSABLE, FILE_NOT_ARRAY)).select(
        "archive_id", F.struct(F.lit(1).alias("g"), F.col("file_ord").alias("o"), F.col("status").alias("code"),
                               F.col("name").alias("file_name")).alias("i"))
    objects = elements.groupBy("archive_id").agg(F.count_if(F.col("in_sample") & (F.col("kind") == "object")).alias("n"))
    none = objects.filter(F.col("n") == 0).select(
        "archive_id", F.struct(F.lit(2).alias("g"), F.lit(0).alias("o"), F.lit("no_entries").alias("code"),
                               F.lit(None).cast("string").alias("file_name")).alias("i"))
    issues = marker.unionByName(st).unionByName(none)
    grouped = issues.groupBy("archive_id").agg(F.array_sort(F.collect_list("i")).alias("items"))
    out = grouped.select("archive_id", F.posexplode("items").alias("issue_ord", "i"))
    return out.select("archive_id", F.col("issue_ord").cast("int"), "i.code", "i.file_name")


def archive_completeness(elements: DataFrame, all_files: DataFrame) -> DataFrame:
    """Per upload with files: sampled files and objects, URI coverage and key match."""
    obj = F.col("in_sample") & (F.col("kind") == "object")
    per = elements.groupBy("archive_id").agg(
        F.countDistinct(F.col("member_ord")).alias("json_files_sampled"),
        F.count_if(obj).alias("sampled_entries"),
        F.count_if(obj & F.col("has_uri")).alias("with_track_uri"),
        F.sum(F.when(obj, F.col("key_count"))).alias("key_hits"),
    )
    found = all_files.groupBy("archive_id").agg(F.first("n_files").alias("json_files_found"))
    j = found.join(per, "archive_id", "left")
    n = F.coalesce(F.col("sampled_entries"), F.lit(0))
    pct = F.when(n > 0, round_exact(F.col("key_hits") / (F.lit(len(EXPECTED_KEYS)) * n) * 100, 2)).otherwise(F.lit(0.0))
    return j.select(
        "archive_id",
        F.col("json_files_found").cast("int"),
        F.coalesce(F.col("json_files_sampled"), F.lit(0)).cast("int").alias("json_files_sampled"),
        n.cast("bigint").alias("sampled_entries"),
        F.coalesce(F.col("with_track_uri"), F.lit(0)).cast("bigint").alias("with_track_uri"),
        (n - F.coalesce(F.col("with_track_uri"), F.lit(0))).cast("bigint").alias("missing_track_uri"),
        pct.alias("key_match_pct"),
    )


def archive_timespan(elements: DataFrame, all_files: DataFrame) -> DataFrame:
    """Earliest and latest parsable play timestamp in each upload's sample."""
    inst = F.when(F.col("in_sample") & (F.col("kind") == "object"), parse_instant("ts"))
    per = elements.groupBy("archive_id").agg(F.min(inst).alias("start_ts"), F.max(inst).alias("end_ts"))
    ids = all_files.select("archive_id").distinct()
    return ids.join(per, "archive_id", "left")


def recommend_mode(spans: DataFrame, uploads: DataFrame, state: DataFrame, as_of: str) -> DataFrame:
    """Backfill or top-up per upload, from its sampled span and the uploader's store.

    `spans` holds the uploads to assess; `state` is store_state per listener.
    """
    as_of_ts = parse_instant(F.lit(as_of))
    j = spans.join(uploads.select("archive_id", "listener_id"), "archive_id").join(state, "listener_id", "left")
    rows = F.coalesce(F.col("total_rows"), F.lit(0))
    days = F.floor((F.unix_micros(as_of_ts) - F.unix_micros(F.col("end_ts"))) / F.lit(86400 * 1_000_000))
    mode_reason = (
        F.when(rows == 0, F.struct(F.lit(BACKFILL).alias("m"), F.lit("empty_store").alias("r")))
        .when(F.col("end_ts").isNull(), F.struct(F.lit(BACKFILL).alias("m"), F.lit("no_archive_timestamps").alias("r")))
        .when((days <= RECENT_DAYS) & F.col("latest_ts").isNotNull(),
              F.struct(F.lit(TOP_UP).alias("m"), F.lit("recent_top_up").alias("r")))
        .otherwise(F.struct(F.lit(BACKFILL).alias("m"), F.lit("broad_history").alias("r")))
    )
    return j.select("archive_id", mode_reason.m.alias("recommended_mode"), mode_reason.r.alias("reason"))


class Validation:
    """All validation steps over one set of tables, sharing the sample."""

    def __init__(self, uploads: DataFrame, members: DataFrame, history_files: DataFrame, plays: DataFrame,
                 as_of: str = DEFAULT_AS_OF):
        self.uploads = uploads
        # Listing-level results and the parsed sample feed every report
        # field, so each is computed once.
        self.files = reuse(manifest(uploads, members))
        self.audit = reuse(zip_audit(uploads, members, history_files))
        self.inspected = eligible_files(uploads, self.files, self.audit)
        self.sampled = sample_files(self.inspected)
        with few_bodies_at_a_time(history_files.sparkSession):
            self.elements = reuse(sample_elements(self.sampled, history_files))
        self.exports = detect_export_type(self.files)
        # Only uploaders' stored plays matter; the semi join drops the rest
        # before the aggregation's shuffle.
        uploaders = uploads.select("listener_id").distinct()
        self.state = store_state(plays.join(uploaders, "listener_id", "left_semi"))
        self.as_of = as_of

    def sample(self) -> DataFrame:
        return validation_sample(self.elements)

    def issues(self) -> DataFrame:
        return archive_issues(self.elements, self.exports, self.inspected)

    def completeness(self) -> DataFrame:
        return archive_completeness(self.elements, self.files)

    def timespan(self) -> DataFrame:
        return archive_timespan(self.elements, self.files)

    def recommendation(self) -> DataFrame:
        spans = archive_timespan(self.elements, self.inspected)
        return recommend_mode(spans, self.uploads, self.state, self.as_of)

    def report(self) -> DataFrame:
        """One validation report per upload with a verdict and block reason."""
        up = self.uploads.select("archive_id", "listener_id", "kind")
        names = self.sampled.groupBy("archive_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("file_ord", "name"))), lambda s: s["name"])
            .alias("sampled_file_names"))
        codes = self.issues().groupBy("archive_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("issue_ord", "code"))), lambda s: s["code"]).alias("_codes"))
        nfiles = self.files.groupBy("archive_id").agg(F.first("n_files").alias("_n"))
        st = self.state.select("listener_id", F.col("total_rows").alias("store_total_rows"),
                               F.col("latest_ts").alias("store_latest_ts"))
        j = (
            up.join(self.audit.select("archive_id", "accepted", F.col("rule").alias("_rule")), "archive_id", "left")
            .join(nfiles, "archive_id", "left")
            .join(self.completeness(), "archive_id", "left")
            .join(names, "archive_id", "left")
            .join(self.exports, "archive_id", "left")
            .join(self.timespan(), "archive_id", "left")
            .join(codes, "archive_id", "left")
            .join(self.recommendation(), "archive_id", "left")
            .join(st, "listener_id", "left")
        )
        issues = F.coalesce(F.col("_codes"), F.array().cast("array<string>"))
        block = (
            F.when(F.col("_rule").isNotNull(), F.concat(F.lit("zip_rule_"), F.col("_rule").cast("string")))
            .when(F.col("_n").isNull(), F.lit("no_json_files"))
            .when(F.size(F.coalesce(F.col("markers"), F.array())) > 0, F.lit("account_export"))
        )
        verdict = F.when(block.isNotNull(), "blocked").when(F.size(issues) > 0, "review").otherwise("ready")
        return j.select(
            "archive_id", verdict.alias("verdict"), block.alias("block_reason"),
            "json_files_found", "json_files_sampled", "sampled_file_names", "sampled_entries", "export_type",
            "markers", "with_track_uri", "missing_track_uri", "key_match_pct", "start_ts", "end_ts",
            "store_total_rows", "store_latest_ts", issues.alias("issues"), "recommended_mode", "reason",
        )
