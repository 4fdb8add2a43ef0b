"""The play store: an append-only Parquet table built from batches.

A store is a read-only base table (for example the plays table an earlier
system wrote) plus a folder of appended batches. A batch is written to a
fresh staging folder first and becomes part of the store only when that
folder is renamed into `batches/` (one atomic rename on HDFS and local file
systems), so a crash mid-write never leaves a partial batch visible. Batch
names are chosen by the caller and a name is committed at most once, which
makes replaying a committed step harmless.

Batches are partitioned by the month of play, so a month range reads only its
months' files. Compaction merges all appended batches into one in a new
generation folder that one rename publishes. Files of older generations stay
for readers that still use them. A store takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.columns import in_month_range
from earshot.functions.joins import bloom_filtered_joins
from earshot.functions.workspace import reuse
from earshot.sources.tables import PLAY_COLUMNS, PLAYS_SCHEMA, no_rows

STORED_SCHEMA = f"{PLAYS_SCHEMA}, play_month string"
#: Timestamp texts that belong to a calendar month; all others, nulls too, share one partition.
_DATED = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[1-3][0-9])T[0-9]{2}:[0-9]{2}:[0-9]{2}"
UNDATED = "undated"
#: Name of the batches that compactions make.
MERGED = "merged-"


def play_month(ts: str = "ts") -> Column:
    """The partition of a play: `YYYY-MM`, or `undated` for text of any other form."""
    return F.when(F.col(ts).rlike(_DATED), F.substring(ts, 1, 7)).otherwise(F.lit(UNDATED))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.exists(d.getParent()):
        fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


class PlayStore:
    """A base plays table plus committed batches under `root`."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def _generations(self) -> list[str]:
        """Folders that held or hold the appended batches, oldest first."""
        return [self.root, *list_dirs(self.spark, f"{self.root}/generations")]

    @property
    def batches_dir(self) -> str:
        return f"{self._generations()[-1]}/batches"

    def batch_path(self, name: str) -> str:
        return f"{self.batches_dir}/batch={name}"

    def committed(self) -> list[str]:
        return list_dirs(self.spark, self.batches_dir)

    def has_batch(self, name: str) -> bool:
        """Whether `name` was ever committed, also if it has been merged since."""
        return any(path_exists(self.spark, f"{g}/batches/batch={name}") for g in self._generations())

    def written(self) -> dict[str, str]:
        """Path of every batch as it was committed, merged since or not, by name."""
        found = [d for g in self._generations() for d in list_dirs(self.spark, f"{g}/batches")]
        named = {d.rstrip("/").rsplit("/batch=", 1)[-1]: d for d in found}
        return {name: path for name, path in named.items() if not name.startswith(MERGED)}

    def _appended(self) -> DataFrame:
        """Appended rows with their partitions; batches are partitions too, so one scan reads them all."""
        if not self.committed():
            return no_rows(self.spark, STORED_SCHEMA)
        return self.spark.read.schema(f"{STORED_SCHEMA}, batch string").parquet(self.batches_dir)

    def _rows(self) -> DataFrame:
        rows = self._appended().select(*PLAY_COLUMNS, "play_month")
        if self.base:
            base = self.spark.read.schema(PLAYS_SCHEMA).parquet(self.base)
            rows = base.select(*PLAY_COLUMNS, play_month().alias("play_month")).unionByName(rows)
        return rows

    def read(self, start_month: str | None = None, end_month: str | None = None) -> DataFrame:
        """The store as it is now; later commits are not seen by this DataFrame.

        With a month range, its plays only: of the appended ones, just the
        partitions of those months are read, and the undated one.
        """
        rows = self._rows()
        if start_month or end_month:
            near = F.col("play_month").between(start_month or "0000-01", end_month or "9999-12")
            rows = rows.filter(near | (F.col("play_month") == UNDATED)).filter(in_month_range("ts", start_month, end_month))
        return rows.select(*PLAY_COLUMNS)

    def appended(self) -> DataFrame:
        """Only the rows appended to the base table."""
        return self._appended().select(*PLAY_COLUMNS)

    def _write(self, rows: DataFrame, path: str, *above: str) -> None:
        # rebalancing gathers a small month in one file and splits a large one
        part, by = rows.withColumn("play_month", play_month()), [*above, "play_month"]
        part.hint("rebalance", *by).write.partitionBy(*by).parquet(path)

    def stage(self, rows: DataFrame, name: str, *more: str) -> str:
        """Write `rows`, with the columns `more`, to a new staging folder; nothing is visible yet."""
        path = f"{self.root}/staging/{name}-{uuid.uuid4().hex}"
        self._write(rows.select(*PLAY_COLUMNS, *more), path)
        return path

    def stage_batches(self, rows: DataFrame, name: str, *more: str) -> str:
        """As `stage`, for several batches at once: each is in the folder `batch=` and its value of the column `batch`."""
        path = f"{self.root}/staging/{name}-{uuid.uuid4().hex}"
        self._write(rows.select(*PLAY_COLUMNS, *more, "batch"), path, "batch")
        return path

    def commit(self, staged: str, name: str) -> bool:
        """Make a staged batch part of the store; False if `name` was already committed."""
        if self.has_batch(name):
            return False
        return rename(self.spark, staged, self.batch_path(name))

    def append(self, rows: DataFrame, name: str) -> bool:
        return self.commit(self.stage(rows, name), name)

    def held(self, plays: DataFrame) -> DataFrame:
        """(listener_id, hash) of those among `plays` that the store holds.

        `plays` (listener_id, hash, ts) is read from a table. Only its months
        are searched: a play's timestamp is part of its fingerprint. Of the
        rows there, a Bloom filter over the fingerprints sought lets few pass
        that aren't among them, so the exchange grows with `plays` and not
        with the store.
        """
        months = [r[0] for r in plays.select(play_month()).distinct().collect()]  # calendar months, so few
        stored = self._rows().filter(F.col("play_month").isin(*months, UNDATED)).select("listener_id", "hash")
        # every fingerprint passes this comparison; Spark filters by a side only if that is filtered itself
        sought = plays.filter(F.col("hash") >= "").select("listener_id", "hash")
        with bloom_filtered_joins(self.spark):
            return reuse(stored.join(sought, ["listener_id", "hash"], "left_semi"))

    def sizes(self, listeners: DataFrame) -> DataFrame:
        """(listener_id, n_before): stored rows of each of `listeners` that has any."""
        own = self._rows().join(listeners.select("listener_id"), "listener_id", "left_semi")
        return own.groupBy("listener_id").agg(F.count("*").alias("n_before"))

    def compact(self) -> None:
        """Merge the appended batches into one.

        Every row and play id stays as stored. Stopped before the rename, a
        compaction has changed nothing.
        """
        if len(self.committed()) < 2:
            return
        number = len(self._generations())
        staged = f"{self.root}/staging/generation-{uuid.uuid4().hex}"
        self._write(self.appended(), f"{staged}/batches/batch={MERGED}{number:06d}")
        rename(self.spark, staged, f"{self.root}/generations/{number:06d}")

    @property
    def ids_dir(self) -> str:
        return f"{self.root}/ids"

    def next_play_id(self) -> int:
        """The first unused play id.

        Each committed batch leaves an empty marker named after its highest id,
        so only the base table is ever scanned for ids, once per store.
        """
        names = [p.rsplit("/", 1)[-1] for p in list_files(self.spark, self.ids_dir)]
        base = [n for n in names if n.startswith("base-")]
        if base:
            high = int(base[0][len("base-"):])
        else:
            high = -1
            if self.base:
                value = self.spark.read.schema(PLAYS_SCHEMA).parquet(self.base).agg(F.max("play_id")).first()[0]
                high = -1 if value is None else int(value)
            touch(self.spark, f"{self.ids_dir}/base-{high}")
        batch_highs = [int(n[len("batch-"):].split("-", 1)[0]) for n in names if n.startswith("batch-")]
        return max([high, *batch_highs]) + 1

    def record_ids(self, name: str, staged: str) -> None:
        """Remember the highest id of a staged batch before it is committed."""
        value = self.spark.read.schema("play_id bigint").parquet(staged).agg(F.max("play_id")).first()[0]
        if value is not None:
            touch(self.spark, f"{self.ids_dir}/batch-{int(value)}-{name}")
