"""Reading history files and turning their entries into store rows.

The flow is: pick files → split bodies into elements (a Python split per
file, see `earshot.sources.history`) → keep objects with a track URI →
fingerprint → keep the first entry per (listener, fingerprint) in import
order → drop fingerprints the store already holds.

Scale notes: exactly repeated history-file rows are found by their place in
the files, so neither bodies nor element texts cross a shuffle. "First entry per fingerprint" is a `min` over a struct
whose leading fields are the import order, which Spark aggregates partially
before the shuffle: even a fingerprint repeated across a third of all
uploads reduces to one row per map task. The store comparison is a left
anti join on (listener_id, hash) that AQE turns into a broadcast when the
new batch is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.archives import MAX_ZIP_FILE_UNCOMPRESSED_BYTES, base_name, is_json_name, zip_audit
from earshot.sources.history import each_body_once, elements_only, split_history_files

ENTRY_KEYS = ["archive_id", "member_ord", "entry_ord"]
STORE_FIELDS = ["ts", "track_uri", "track_name", "artist_name", "album_name", "ms_played", "platform", "skipped"]


def split_unique(history_files: DataFrame, keep_text: bool = False) -> DataFrame:
    """Split bodies, counting exactly repeated history-file rows once."""
    return split_history_files(each_body_once(history_files), keep_text)


def read_history(history_files: DataFrame) -> DataFrame:
    """One row per element of every valid JSON array body, with its exact text."""
    el = elements_only(split_unique(history_files, keep_text=True))
    return el.select("archive_id", "member_ord", "path", "entry_ord", "n_entries", "entry")


def read_zip_history(uploads: DataFrame, members: DataFrame, history_files: DataFrame,
                     max_body_bytes: int = MAX_ZIP_FILE_UNCOMPRESSED_BYTES) -> DataFrame:
    """Elements of the JSON members, at any depth, of ZIP uploads the audit accepts.

    The listing rules are checked first, then the length of the bodies.
    """
    ok = zip_audit(uploads, members).filter("accepted").select("archive_id")
    json_members = (
        members.join(ok, "archive_id", "left_semi")
        .filter(~F.col("is_dir") & is_json_name())
        .select("archive_id", "member_ord")
        .distinct()
    )
    bodies = each_body_once(history_files).join(json_members, ["archive_id", "member_ord"], "left_semi")
    # The lengths of the bodies come from a scan of their own, so that texts need no exchange.
    too_long = bodies.filter(F.length("body") > max_body_bytes).select("archive_id")
    el = elements_only(split_history_files(bodies.join(too_long, "archive_id", "left_anti"), keep_text=True))
    return el.select("archive_id", "member_ord", base_name("path").alias("name"), "entry_ord", "n_entries", "entry")


def fingerprint(ts: Column, uri: Column, raw_ms: Column) -> Column:
    """SHA-256 hex of the timestamp text (empty if missing), URI and raw duration text."""
    return F.sha2(F.concat(F.coalesce(ts, F.lit("")), uri, F.coalesce(raw_ms, F.lit(""))), 256)


def with_fingerprint(elements: DataFrame) -> DataFrame:
    """Objects with a non-empty URI, as store columns plus `hash`."""
    plays = elements.filter(F.col("has_uri"))
    return plays.withColumn("hash", fingerprint(F.col("ts"), F.col("track_uri"), F.col("ms_text")))


def normalize_plays(uploads: DataFrame, history_files: DataFrame, *upload_cols: str) -> DataFrame:
    """Every history entry with a track URI as a store row with its fingerprint.

    All uploads and bodies, no gate and no deduplication. `upload_cols` adds
    more upload columns (such as the arrival time) to each row.
    """
    el = with_fingerprint(elements_only(split_unique(history_files)))
    el = el.join(uploads.select("archive_id", "listener_id", *upload_cols), "archive_id")
    return el.select(*ENTRY_KEYS, "listener_id", *STORE_FIELDS, "hash", *upload_cols)


def first_per_fingerprint(entries: DataFrame, order: list[str], payload: list[str]) -> DataFrame:
    """The first entry per (listener_id, hash) in `order`, with its `payload` columns."""
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("first")
    out = entries.groupBy("listener_id", "hash").agg(best)
    return out.select("listener_id", "hash", *[F.col(f"first.{c}").alias(c) for c in order + payload
                                               if c not in ("listener_id", "hash")])


def dedupe_plays(uploads: DataFrame, history_files: DataFrame) -> DataFrame:
    """The first cleaned entry per listener and fingerprint across all uploads.

    Order: uploads by arrival time then id, files by listing position,
    entries by array position. Later copies with other names are dropped.
    """
    norm = normalize_plays(uploads, history_files, "uploaded_ts")
    order = ["uploaded_ts", "archive_id", "member_ord", "entry_ord"]
    firsts = first_per_fingerprint(norm, order, STORE_FIELDS)
    return firsts.select("listener_id", "hash", "archive_id", "member_ord", "entry_ord", *STORE_FIELDS)
