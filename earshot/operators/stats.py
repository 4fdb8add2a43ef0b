"""Totals, rankings and calendar rollups over the play store.

Every operator takes the plays DataFrame and grouping keys `by` (one listener
per group by default; an empty tuple gives one global answer) and returns a
lazy DataFrame. Every stored row is one play, repeated rows included; text is
compared exactly.

Scale notes: all aggregations are partial-then-final hash aggregations, so a
hot listener or artist collapses map-side before the shuffle. Rankings
aggregate first and rank the (small) aggregated rows, and Spark pushes the
per-group limit below the exchange (WindowGroupLimit). Queries that must
return every listener aggregate conditionally in one pass instead of joining
a filtered result back to the listener list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import (
    arg_best,
    daypart,
    exact_minutes,
    floor_minutes,
    in_month_range,
    month_of_year,
    parse_instant,
    round_exact,
    text_month,
    text_year,
    track_identity,
    utc_hour,
    whole_minutes,
)

LISTENER = ("listener_id",)


def _keys(by: Sequence[str]) -> list[Column]:
    return [F.col(b) for b in by]


def _group(df: DataFrame, by: Sequence[str], *extra: str):
    keys = list(by) + list(extra)
    return df.groupBy(*keys) if keys else df.groupBy()


def totals_of(df: DataFrame, by: Sequence[str], plays: Column, ms: Column) -> DataFrame:
    """The totals record from aggregates that count plays and sum milliseconds."""
    agg = _group(df, by).agg(plays.alias("total_plays"), F.coalesce(ms, F.lit(0)).cast("bigint").alias("total_ms"))
    return agg.select(
        *by,
        "total_plays",
        "total_ms",
        floor_minutes("total_ms").alias("total_minutes"),
        exact_minutes("total_ms").alias("total_minutes_exact"),
        round_exact(floor_minutes("total_ms") / F.lit(60.0), 1).alias("total_hours"),
    )


def overall_stats(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Total plays, milliseconds, floored and exact minutes, and hours (1 decimal)."""
    return totals_of(plays, by, F.count(F.lit(1)), F.sum("ms_played"))


def range_overall_stats(plays: DataFrame, start_month: str | None, end_month: str | None,
                        by: Sequence[str] = LISTENER) -> DataFrame:
    """Totals over plays in an inclusive month range; zeros for a listener with none.

    With no bounds at all, plays with a null timestamp count, as in the
    unfiltered totals.
    """
    inside = in_month_range("ts", start_month, end_month, keep_null_ts=True)
    return totals_of(plays, by, F.count_if(inside), F.sum(F.when(inside, F.col("ms_played"))))


def _series(plays: DataFrame, key: Column, name: str, by: Sequence[str], cond: Column | None) -> DataFrame:
    rows = plays.filter(F.col("ts").isNotNull() if cond is None else cond)
    rows = rows.select(*by, key.alias(name), "ms_played")
    return _group(rows, by, name).agg(
        F.count(F.lit(1)).alias("plays"), whole_minutes(F.sum("ms_played")).alias("minutes")
    )


def monthly_stats(plays: DataFrame, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """Plays and whole minutes per `YYYY-MM` text prefix; null timestamps left out."""
    return _series(plays, text_month("ts"), "month", by, cond)


def yearly_stats(plays: DataFrame, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """Plays and whole minutes per year text (first four characters)."""
    return _series(plays, text_year("ts"), "year", by, cond)


def hourly_stats(plays: DataFrame, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """Plays and whole minutes per UTC hour; text that does not parse is the null hour."""
    return _series(plays, utc_hour("ts"), "hour", by, cond)


def range_monthly_stats(plays, start_month, end_month, by=LISTENER):
    return monthly_stats(plays, by, in_month_range("ts", start_month, end_month))


def range_yearly_stats(plays, start_month, end_month, by=LISTENER):
    return yearly_stats(plays, by, in_month_range("ts", start_month, end_month))


def range_hourly_stats(plays, start_month, end_month, by=LISTENER):
    return hourly_stats(plays, by, in_month_range("ts", start_month, end_month))


def unique_artists(plays: DataFrame, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """Exact count of distinct non-null artist names (0 if none)."""
    artist = F.col("artist_name") if cond is None else F.when(cond, F.col("artist_name"))
    return _group(plays, by).agg(F.count_distinct(artist).alias("unique_artists"))


def unique_tracks(plays: DataFrame, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """Exact count of distinct tracks among plays with a track name."""
    ok = F.col("track_name").isNotNull() if cond is None else (F.col("track_name").isNotNull() & cond)
    return _group(plays, by).agg(F.count_distinct(F.when(ok, track_identity())).alias("unique_tracks"))


def range_unique_artists(plays, start_month, end_month, by=LISTENER):
    return unique_artists(plays, by, in_month_range("ts", start_month, end_month))


def range_unique_tracks(plays, start_month, end_month, by=LISTENER):
    return unique_tracks(plays, by, in_month_range("ts", start_month, end_month))


def approx_unique_artists(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Distinct artist names from a mergeable theta sketch.

    Exact below 4,096 names per group, about 1.6% standard error above; the
    sketch aggregates partially, so no per-listener distinct shuffle is needed.
    """
    return _group(plays, by).agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("artist_name")), F.lit(0))
        .cast("bigint").alias("approx_artists")
    )


def approx_unique_tracks(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Distinct track identities among plays with a track name, from a theta sketch."""
    ident = F.when(F.col("track_name").isNotNull(), track_identity())
    return _group(plays, by).agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(ident)), F.lit(0))
        .cast("bigint").alias("approx_tracks")
    )


def date_range(plays: DataFrame, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """Least and greatest timestamp text (binary order, not parsed)."""
    ts = F.col("ts") if cond is None else F.when(cond, F.col("ts"))
    return _group(plays, by).agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def range_date_range(plays, start_month, end_month, by=LISTENER):
    return date_range(plays, by, in_month_range("ts", start_month, end_month))


def _top(plays: DataFrame, names: Sequence[str], k: int, by: Sequence[str], cond: Column | None) -> DataFrame:
    ok = F.lit(True) if cond is None else cond
    for n in names:
        ok = ok & F.col(n).isNotNull()
    rows = plays.filter(ok).select(*by, *names, "ms_played")
    agg = _group(rows, by, *names).agg(whole_minutes(F.sum("ms_played")).alias("minutes"))
    w = Window.partitionBy(*_keys(by)).orderBy(F.col("minutes").desc(), *[F.col(n).asc() for n in names])
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*by, F.col("rank").cast("int"), *names, "minutes")


def top_artists(plays: DataFrame, k: int = 10, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """The `k` artists with the most whole minutes; ties by name ascending."""
    return _top(plays, ["artist_name"], k, by, cond)


def top_tracks(plays: DataFrame, k: int = 10, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """The `k` (track name, artist) pairs with the most whole minutes."""
    return _top(plays, ["track_name", "artist_name"], k, by, cond)


def range_top_artists(plays, start_month, end_month, k=10, by=LISTENER):
    return top_artists(plays, k, by, in_month_range("ts", start_month, end_month))


def range_top_tracks(plays, start_month, end_month, k=10, by=LISTENER):
    return top_tracks(plays, k, by, in_month_range("ts", start_month, end_month))


def peak_of(series: DataFrame, key: str, by: Sequence[str], out: str) -> DataFrame:
    """Per group, the series key with the most minutes (ties to the smallest key).

    Null keys are ignored; a group whose keys are all null gets nulls.
    """
    best = F.min(F.when(F.col(key).isNotNull(), arg_best(F.col("minutes"), F.col(key))))
    agg = _group(series, by).agg(best.alias("b"))
    return agg.select(*by, F.col("b.key0").alias(out), (-F.col("b.k")).alias("minutes"))


def _all_rows_series(plays: DataFrame, key: Column, name: str, by: Sequence[str],
                     cond: Column | None) -> DataFrame:
    # Null-key rows stay in so every listener in the store gets a row.
    keep = F.lit(True) if cond is None else cond
    k = F.when(F.col("ts").isNotNull() & keep, key)
    rows = plays.select(*by, k.alias(name), "ms_played")
    return _group(rows, by, name).agg(whole_minutes(F.sum("ms_played")).alias("minutes"))


def peak_month(plays: DataFrame, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    return peak_of(_all_rows_series(plays, text_month("ts"), "month", by, cond), "month", by, "peak_month")


def range_peak_month(plays, start_month, end_month, by=LISTENER):
    return peak_month(plays, by, in_month_range("ts", start_month, end_month))


def peak_year(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    return peak_of(_all_rows_series(plays, text_year("ts"), "year", by, None), "year", by, "peak_year")


def peak_hour(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    return peak_of(_all_rows_series(plays, utc_hour("ts"), "hour", by, None), "hour", by, "peak_hour")


def play_calendar(plays: DataFrame) -> DataFrame:
    """Year, month, month of year, UTC hour and daypart of every stored play."""
    hour = utc_hour("ts")
    return plays.select(
        "play_id",
        "listener_id",
        text_year("ts").alias("year"),
        text_month("ts").alias("month"),
        month_of_year("ts").alias("month_of_year"),
        hour.alias("hour"),
        daypart(hour).alias("daypart"),
    )


def store_state(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Stored row count and the latest timestamp text, also parsed as an instant."""
    agg = _group(plays, by).agg(F.count(F.lit(1)).alias("total_rows"), F.max("ts").alias("latest_ts_text"))
    return agg.select(*by, "total_rows", "latest_ts_text", parse_instant("latest_ts_text").alias("latest_ts"))


def listening_grid(plays: DataFrame, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """Per (group, in_range, month text, UTC hour): plays `n`, milliseconds `ms`,
    and the least and greatest timestamp text.

    The shared grain of the dashboard parts: totals, date range, monthly,
    yearly and hourly series, peaks, the hourly profile and the yearly trend
    all derive from it, so the plays are scanned once for all of them. It
    holds at most about 25 rows per group and month. `in_range` is `cond`
    (true when no condition is given); `month` is null for a null timestamp
    and `hour` null when the text does not parse.
    """
    ts = F.col("ts")
    inside = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
    rows = plays.select(
        *by, inside.alias("in_range"), F.when(ts.isNotNull(), text_month(ts)).alias("month"),
        utc_hour(ts).alias("hour"), "ms_played", "ts",
    )
    return rows.groupBy(*by, "in_range", "month", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ms_played").alias("ms"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def name_totals(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Milliseconds per (group, artist name, track name), from which both rankings follow."""
    return _group(plays, by, "artist_name", "track_name").agg(F.sum("ms_played").alias("ms_played"))


def distinct_counts(plays: DataFrame, by: Sequence[str] = LISTENER, cond: Column | None = None) -> DataFrame:
    """Exact distinct artists and tracks in one pass over the plays."""
    keep = F.lit(True) if cond is None else cond
    artist = F.when(keep, F.col("artist_name"))
    track = F.when(keep & F.col("track_name").isNotNull(), track_identity())
    return _group(plays, by).agg(
        F.count_distinct(artist).alias("unique_artists"), F.count_distinct(track).alias("unique_tracks"))
