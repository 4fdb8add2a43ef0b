"""Readers for the four tables of the listening-history service.

Each table is a Parquet dataset. The readers take a folder that holds
`<name>.parquet` datasets and apply the known schema, so a column missing
from an old file reads as null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAYS_SCHEMA = (
    "play_id bigint, listener_id bigint, ts string, track_uri string, track_name string, "
    "artist_name string, album_name string, ms_played bigint, platform string, "
    "skipped boolean, hash string"
)
UPLOADS_SCHEMA = (
    "archive_id bigint, listener_id bigint, upload_name string, kind string, size_bytes bigint, "
    "magic string, uploaded_ts timestamp_ntz, requested_mode string"
)
MEMBERS_SCHEMA = (
    "archive_id bigint, member_ord int, path string, is_dir boolean, size_bytes bigint, "
    "compressed_bytes bigint, external_attr bigint, flag_bits int, modified_ts timestamp_ntz"
)
HISTORY_FILES_SCHEMA = (
    "archive_id bigint, member_ord int, path string, received_ts timestamp_ntz, body binary"
)

SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "archive_members": MEMBERS_SCHEMA,
    "history_files": HISTORY_FILES_SCHEMA,
}

# Columns of a stored play, in store order (play_id first).
PLAY_COLUMNS = [f.split()[0] for f in PLAYS_SCHEMA.split(", ")]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from folder `root`, with its schema when it is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table, made without Python workers, which `createDataFrame` would start on every core."""
    fields = T.StructType.fromDDL(schema).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plays")


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "uploads")


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_members")


def history_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "history_files")
