"""Uploaded archives: which files each upload holds, whether a ZIP upload is
safe to open, and whether an upload is an account-data export.

Everything here is decided from the upload table and the archive listing
(`archive_members`); member bodies are only touched for the last ZIP rule,
and only their lengths are read. Per-archive work is grouped by
`archive_id`; the running size total of ZIP rule 10 is a window over one
archive's listing, and only archives within the 2,000-member limit reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIB = 1024 * 1024

# ZIP limits: upload size, listing entries, JSON files, total and per-file
# uncompressed JSON bytes, and the compression ratio that flags a ZIP bomb.
MAX_ZIP_UPLOAD_BYTES = 200 * MIB
MAX_ZIP_ENTRIES = 2000
MAX_ZIP_JSON_FILES = 500
MAX_ZIP_TOTAL_UNCOMPRESSED_BYTES = 512 * MIB
MAX_ZIP_FILE_UNCOMPRESSED_BYTES = 64 * MIB
MAX_ZIP_COMPRESSION_RATIO = 200
RATIO_CHECK_MIN_BYTES = 1 * MIB

ZIP_MAGIC = "504b0304"
SYMLINK_MODE = 0o120000
FILE_TYPE_MASK = 0o170000

# File names (lower case) that mark an account-data export rather than an
# extended streaming-history archive.
ACCOUNT_EXPORT_MARKERS = (
    "yoursoundcapsule.json",
    "yourlibrary.json",
    "wrapped2025.json",
    "userdata.json",
    "streaminghistory_podcast_0.json",
    "streaminghistory_music_0.json",
    "streaminghistory_music_1.json",
    "searchqueries.json",
    "playlists1.json",
    "payments.json",
    "messagedata.json",
    "marquee.json",
    "identity.json",
    "identifiers.json",
    "follow.json",
    "duonewfamily.json",
)

ACCOUNT_EXPORT = "account_info_export"
STREAMING_HISTORY = "extended_streaming_history_archive"


def normalized_path(path: str | Column = "path") -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.replace(c, F.lit("\\"), F.lit("/"))


def base_name(path: str | Column = "path") -> Column:
    """The name after the last '/', a backslash counting as '/'."""
    return F.element_at(F.split(normalized_path(path), "/", -1), -1)


def is_json_name(path: str | Column = "path") -> Column:
    return F.lower(normalized_path(path)).endswith(".json")


def manifest(uploads: DataFrame, members: DataFrame) -> DataFrame:
    """The JSON history files of every upload, in import order.

    A directory upload's files are its top-level `.json` members ordered by
    path; a ZIP upload's are its `.json` members at any depth ordered by
    listing position. Uploads without such files have no rows.
    """
    up = uploads.select("archive_id", "kind")
    m = members.dropDuplicates(["archive_id", "member_ord"]).join(up, "archive_id")
    is_dir_upload = F.col("kind") == "directory"
    keep = (~F.col("is_dir")) & is_json_name() & (~is_dir_upload | ~F.col("path").contains("/"))
    files = m.filter(keep)
    order = F.when(is_dir_upload, F.col("path")).otherwise(F.lit(None).cast("string"))
    w = Window.partitionBy("archive_id").orderBy(order.asc_nulls_last(), F.col("member_ord"))
    wall = Window.partitionBy("archive_id")
    return files.select(
        "archive_id",
        "member_ord",
        (F.row_number().over(w) - 1).cast("int").alias("file_ord"),
        "path",
        base_name().alias("name"),
        "size_bytes",
        F.count(F.lit(1)).over(wall).cast("int").alias("n_files"),
    )


def _member_rule(m: DataFrame) -> DataFrame:
    """First failing member rule (5-10) per ZIP archive, checked in listing order."""
    p = normalized_path()
    unsafe = p.startswith("/") | F.array_contains(F.split(p, "/", -1), "..")
    mode = F.shiftright(F.coalesce(F.col("external_attr"), F.lit(0)), 16).bitwiseAND(F.lit(FILE_TYPE_MASK))
    symlink = mode == F.lit(SYMLINK_MODE)
    encrypted = F.coalesce(F.col("flag_bits"), F.lit(0)).bitwiseAND(F.lit(1)) == 1
    js = is_json_name()
    size = F.coalesce(F.col("size_bytes"), F.lit(0))
    comp = F.greatest(F.coalesce(F.col("compressed_bytes"), F.lit(0)), F.lit(1))
    w = Window.partitionBy("archive_id").orderBy("member_ord").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.when(js, size).otherwise(F.lit(0))).over(w)
    files = m.filter(~F.col("is_dir")).withColumn("_running", running)
    rule = (
        F.when(unsafe, 5)
        .when(symlink, 6)
        .when(encrypted, 7)
        .when(js & (size > MAX_ZIP_FILE_UNCOMPRESSED_BYTES), 8)
        .when(js & (size >= RATIO_CHECK_MIN_BYTES) & (size > F.lit(MAX_ZIP_COMPRESSION_RATIO) * comp), 9)
        .when(js & (F.col("_running") > MAX_ZIP_TOTAL_UNCOMPRESSED_BYTES), 10)
    )
    flagged = files.select("archive_id", "member_ord", rule.alias("rule")).filter(F.col("rule").isNotNull())
    return flagged.groupBy("archive_id").agg(F.min(F.struct("member_ord", "rule")).alias("first"))


def zip_audit(uploads: DataFrame, members: DataFrame, history_files: DataFrame | None = None) -> DataFrame:
    """Accept or reject every ZIP upload; the first failing rule rejects.

    Rules 1-4 look at the upload (name, size, magic bytes, entry count), 5-10
    at members in listing order (unsafe path, symbolic link, encryption, JSON
    size, compression ratio, running JSON total), 11 at the JSON file count,
    and 12 at the actual length of each JSON body (only when `history_files`
    is given). `member_ord` is set for member rules; `json_files` and
    `json_bytes` only for accepted archives.
    """
    zips = uploads.filter(F.col("kind") == "zip").select("archive_id", "upload_name", "size_bytes", "magic")
    m = members.dropDuplicates(["archive_id", "member_ord"]).join(zips.select("archive_id"), "archive_id", "left_semi")
    counts = m.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count_if(~F.col("is_dir") & is_json_name()).alias("n_json"),
        F.sum(F.when(~F.col("is_dir") & is_json_name(), F.col("size_bytes"))).alias("json_bytes_all"),
    )
    small = counts.filter(F.col("n_members") <= MAX_ZIP_ENTRIES).select("archive_id")
    member_first = _member_rule(m.join(small, "archive_id", "left_semi"))
    a = zips.join(counts, "archive_id", "left").join(member_first, "archive_id", "left")
    n_members = F.coalesce(F.col("n_members"), F.lit(0))
    n_json = F.coalesce(F.col("n_json"), F.lit(0))
    rule = (
        F.when(~F.lower(F.col("upload_name")).endswith(".zip"), 1)
        .when(F.col("size_bytes") > MAX_ZIP_UPLOAD_BYTES, 2)
        .when(F.coalesce(F.lower(F.col("magic")), F.lit("")) != ZIP_MAGIC, 3)
        .when(n_members > MAX_ZIP_ENTRIES, 4)
        .when(F.col("first").isNotNull(), F.col("first.rule"))
        .when((n_json == 0) | (n_json > MAX_ZIP_JSON_FILES), 11)
    )
    a = a.withColumn("rule", rule.cast("int")).withColumn(
        "member_ord", F.when(F.col("rule").between(5, 10), F.col("first.member_ord")).cast("int"))
    if history_files is not None:
        a = _body_rule(a, m, history_files)
    accepted = F.col("rule").isNull()
    return a.select(
        "archive_id",
        accepted.alias("accepted"),
        "rule",
        "member_ord",
        F.when(accepted, n_json).cast("int").alias("json_files"),
        F.when(accepted, F.coalesce(F.col("json_bytes_all"), F.lit(0))).cast("bigint").alias("json_bytes"),
    )


def _body_rule(a: DataFrame, m: DataFrame, history_files: DataFrame) -> DataFrame:
    """Rule 12: a JSON body longer than the per-file limit, first in listing order."""
    passing = a.filter(F.col("rule").isNull()).select("archive_id")
    json_members = m.filter(~F.col("is_dir") & is_json_name()).select("archive_id", "member_ord")
    lengths = (
        history_files.join(passing, "archive_id", "left_semi")
        .select("archive_id", "member_ord", F.length("body").alias("n"))
        .filter(F.col("n") > MAX_ZIP_FILE_UNCOMPRESSED_BYTES)
        .join(json_members, ["archive_id", "member_ord"], "left_semi")
        .groupBy("archive_id").agg(F.min("member_ord").alias("_big"))
    )
    a = a.join(lengths, "archive_id", "left")
    return a.withColumn("member_ord", F.when(F.col("rule").isNull() & F.col("_big").isNotNull(), F.col("_big"))
                        .otherwise(F.col("member_ord"))) \
            .withColumn("rule", F.when(F.col("rule").isNull() & F.col("_big").isNotNull(), F.lit(12))
                        .otherwise(F.col("rule"))).drop("_big")


def detect_export_type(files: DataFrame) -> DataFrame:
    """Account-export markers among each upload's file names, and the export type.

    `files` is the manifest. The 16 markers are a literal set, so the test is
    an `isin` on each row, not a join.
    """
    lname = F.lower(F.col("name"))
    hit = F.when(lname.isin(*ACCOUNT_EXPORT_MARKERS), lname)
    out = files.groupBy("archive_id").agg(F.array_sort(F.collect_set(hit)).alias("markers"))
    return out.select(
        "archive_id",
        "markers",
        F.when(F.size("markers") > 0, F.lit(ACCOUNT_EXPORT)).otherwise(F.lit(STREAMING_HISTORY)).alias("export_type"),
    )
