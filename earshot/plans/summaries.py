"""Sums that a play store keeps, so that reports need not read its plays.

Every batch of plays gets its own part of three tables: time per listener,
month and hour; time per listener, month and name; and sketches of the
distinct names per listener and month. Sums and sketches of different batches
add up, so an import costs the work of its own plays only. A part is
published by one rename under its batch's name and never written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import in_month_range, text_month, track_identity, utc_hour
from earshot.functions.workspace import reuse
from earshot.operators import reports, stats
from earshot.plans.store import UNDATED, PlayStore, path_exists, play_month, rename
from earshot.sources.tables import PLAYS_SCHEMA, no_rows

#: odd_ts: the timestamp text itself where it isn't dated, as month ranges compare texts.
KEYS = "listener_id bigint, month string, odd_ts string"
HOURS = f"{KEYS}, hour int, n bigint, ms bigint, first_ts string, last_ts string"
NAMES = f"{KEYS}, artist_name string, track_name string, track string, ms_played bigint"
SKETCHES = f"{KEYS}, artists binary, tracks binary"
BASE = "base"


def _keyed(plays: DataFrame) -> tuple[DataFrame, list[str]]:
    keys = {"month": text_month("ts"), "odd_ts": F.when(play_month() == UNDATED, F.col("ts"))}
    track = F.when(F.col("track_name").isNotNull(), track_identity())
    return plays.withColumns(keys | {"hour": utc_hour("ts"), "track": track}), ["listener_id", *keys]


def hours_of(plays: DataFrame) -> DataFrame:
    rows, keys = _keyed(plays)
    return rows.groupBy(*keys, "hour").agg(F.count("*").alias("n"), F.sum("ms_played").alias("ms"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def names_of(plays: DataFrame) -> DataFrame:
    rows, keys = _keyed(plays)
    return rows.groupBy(*keys, "artist_name", "track_name", "track").agg(F.sum("ms_played").alias("ms_played"))


def sketches_of(plays: DataFrame) -> DataFrame:
    rows, keys = _keyed(plays)
    return rows.groupBy(*keys).agg(F.theta_sketch_agg("artist_name").alias("artists"), F.theta_sketch_agg("track").alias("tracks"))


TABLES = {"hours": (HOURS, hours_of), "names": (NAMES, names_of), "sketches": (SKETCHES, sketches_of)}


class StoreSummaries:
    """The sums of one store, in `summaries/` under its folder."""

    def __init__(self, store: PlayStore):
        self.store, self.spark, self.root = store, store.spark, f"{store.root}/summaries"

    def refresh(self) -> list[str]:
        """Add the parts of batches that have none yet; the names of those batches.

        The base table counts as a batch, so the first call on a store reads all of it.
        """
        sources = ({BASE: self.store.base} if self.store.base else {}) | self.store.written()
        added = []
        for batch, path in sources.items():
            for table, (_, summed) in TABLES.items():
                target = f"{self.root}/{table}/batch={batch}"
                if path_exists(self.spark, target):
                    continue
                staged = f"{self.store.root}/staging/{table}-{uuid.uuid4().hex}"
                summed(self.spark.read.schema(PLAYS_SCHEMA).parquet(path)).write.parquet(staged)
                rename(self.spark, staged, target)
                added.append(batch)
        return list(dict.fromkeys(added))

    def _read(self, table: str) -> DataFrame:
        schema, path = TABLES[table][0], f"{self.root}/{table}"
        if not path_exists(self.spark, path):
            return no_rows(self.spark, schema)
        return self.spark.read.schema(f"{schema}, batch string").parquet(path).drop("batch")

    def _within(self, start_month: str | None, end_month: str | None) -> Column:
        """Whether a row's plays lie in the month range."""
        dated = F.col("month").between(start_month or "0000-01", end_month or "9999-12")
        return F.when(F.col("odd_ts").isNull(), F.coalesce(dated, F.lit(False))).otherwise(in_month_range("odd_ts", start_month, end_month))

    def dashboards(self) -> DataFrame:
        """Each listener's dashboard summary."""
        grid, names = self._read("hours").withColumn("in_range", F.lit(True)), self._read("names")
        return reports.summary_from_grid(reuse(grid), _distinct(names, F.lit(True)), stats.LISTENER)

    def range_dashboards(self, start_month: str | None, end_month: str | None) -> DataFrame:
        """Each listener's dashboard within a month range, without its rankings."""
        within = self._within(start_month, end_month)
        grid = reuse(self._read("hours").withColumn("in_range", within))
        return reports.range_summary_from_grid(grid, _distinct(self._read("names"), within), stats.LISTENER)

    def top_artists(self, start_month: str | None, end_month: str | None, k: int = 10) -> DataFrame:
        return stats.top_artists(self._read("names"), k, cond=self._within(start_month, end_month))

    def top_tracks(self, start_month: str | None, end_month: str | None, k: int = 10) -> DataFrame:
        return stats.top_tracks(self._read("names"), k, cond=self._within(start_month, end_month))

    def unique_names(self, start_month: str | None, end_month: str | None) -> DataFrame:
        """About how many artists and tracks each listener played in a month range.

        Reads one small sketch per listener and month. Counts are exact up to
        4,096 names and typically within 2 % above.
        """
        within = self._within(start_month, end_month)
        merged = self._read("sketches").groupBy("listener_id").agg(
            *(F.theta_union_agg(F.when(within, F.col(c))).alias(c) for c in ("artists", "tracks")))
        return merged.select("listener_id", *(F.coalesce(F.theta_sketch_estimate(c), F.lit(0)).cast("bigint").alias(f"approx_{c}") for c in ("artists", "tracks")))


def _distinct(names: DataFrame, cond: Column) -> DataFrame:
    return names.groupBy("listener_id").agg(F.count_distinct(F.when(cond, F.col("artist_name"))).alias("unique_artists"),
                                            F.count_distinct(F.when(cond, F.col("track"))).alias("unique_tracks"))
