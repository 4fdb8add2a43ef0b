"""The answers of every statistics route for a store taken as one history.

One scan feeds all of them: it is aggregated by three groupings at once (by
time, by name and year, by track), and each answer is read from those sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import DAYPARTS, in_month_range, text_month, track_identity, utc_hour
from earshot.functions.workspace import reuse
from earshot.operators import profiles, reports, review, stats, trends

ALL = ["_all"]


def history_sums(plays: DataFrame, start_month: str | None, end_month: str | None) -> DataFrame:
    """Plays, milliseconds, first and last timestamp by each of three groupings.

    by_time: month text and UTC hour; by_name: parsed year, artist and track
    name; by_track: track identity. All of them tell plays of the month range
    from others.
    """
    ts, inside = F.col("ts"), F.coalesce(in_month_range("ts", start_month, end_month), F.lit(False))
    facts = plays.select(
        inside.alias("in_range"), F.when(ts.isNotNull(), text_month(ts)).alias("month"), utc_hour(ts).alias("hour"), trends.parsed_year().alias("year"),
        "artist_name", "track_name", F.when(F.col("track_name").isNotNull(), track_identity()).alias("track"), "ms_played", "ts")
    time, names, track = ["month", "hour"], ["year", "artist_name", "track_name"], ["track"]
    sets = [["in_range", *some] for some in (time, names, track)]
    kind = F.when(F.grouping("month") == 0, "by_time").when(F.grouping("track") == 0, "by_track").otherwise("by_name")
    return facts.groupingSets(sets, "in_range", *time, *names, *track).agg(
        kind.alias("kind"), F.count("*").alias("n"), F.sum("ms_played").alias("ms"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def _object(**fields: Column | str) -> Column:
    return F.struct(*((F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()))


def _shares(suffix: str = "pct") -> Column:
    return _object(**{d: f"{d}_{suffix}" for d in DAYPARTS})


def _segments() -> Column:
    return _object(growth="growth", decline="decline", recovery="recovery")


def _yearly_changes() -> Column:
    """Changes by year; plays and minutes instead while there are too few years to compare."""
    compared = ~F.array_contains("insights", trends.NOT_ENOUGH)
    entry = lambda y: F.struct(y["year"].cast("string").alias("key"), F.struct(
        *(F.when(~compared, y[c]).alias(c) for c in ("plays", "minutes")), *(F.when(compared, y[c]).alias(c) for c in ("change_minutes", "change_pct", "baseline")),
        y["partial"].alias("partial"), F.when(compared, y["low_signal"]).alias("low_signal_baseline")).alias("value"))
    return F.map_from_entries(F.transform("yearly", entry))


def _summary(peak_year: Column, trend: Column) -> Column:
    return _object(
        totals=_object(total_plays="total_plays", total_minutes_exact="total_minutes_exact", total_hours="total_hours", unique_artists="unique_artists",
                       unique_tracks="unique_tracks", date_range=_object(start="first_ts", end="last_ts")),
        profile=_object(primary="primary", primary_pct="primary_pct", bucket_pct=_shares(), peak_hour="peak_hour"),
        peaks=_object(peak_month="peak_month", peak_year=peak_year), trends=trend, insights="insights")


def route_documents(plays: DataFrame, start_month: str | None, end_month: str | None, generated_at: str) -> DataFrame:
    """One row per route: its answer as a JSON document under a meta envelope.

    The filtered dashboard covers the given months, rankings have ten rows (25
    there), and the year in review is the latest eligible one; without any its
    data is null. An empty store gives the answers of an empty history.
    """
    sums = reuse(history_sums(plays, start_month, end_month)).withColumn("_all", F.lit(0))
    # a row without plays keeps the one group alive when there are none
    nothing = plays.sparkSession.range(1).select(F.lit(0).alias("_all"), F.lit(False).alias("in_range"), F.lit(0).alias("n"), F.lit(0).alias("ms"))
    grid = sums.filter("kind = 'by_time'").select("_all", "in_range", "month", "hour", "n", "ms", "first_ts", "last_ts").unionByName(nothing, allowMissingColumns=True)
    whole = grid.withColumn("in_range", F.lit(True))
    names = sums.filter("kind = 'by_name'").withColumnRenamed("ms", "ms_played")
    tracks = sums.filter("kind = 'by_track'")

    def distinct(cond: Column) -> DataFrame:
        """Artists and tracks with a play where `cond` holds."""
        seen = names.select("_all", "in_range", "artist_name").unionByName(tracks.select("_all", "in_range", "track"), allowMissingColumns=True)
        return seen.unionByName(nothing.select("_all", "in_range"), allowMissingColumns=True).groupBy("_all").agg(
            F.count_distinct(F.when(cond, F.col("artist_name"))).alias("unique_artists"), F.count_distinct(F.when(cond, F.col("track"))).alias("unique_tracks"))

    def ranked(k: int, cond: Column | None = None) -> tuple[DataFrame, DataFrame]:
        return (reports.ranked_array(stats.top_artists(names, k, ALL, cond), ALL, {"name": "artist_name", "minutes": "minutes"}, "top_artists"),
                reports.ranked_array(stats.top_tracks(names, k, ALL, cond), ALL, {"name": "track_name", "artist": "artist_name", "minutes": "minutes"}, "top_tracks"))

    def joined(*parts: DataFrame) -> DataFrame:
        one, *others = parts
        for part in others:
            one = one.join(part, ALL, "left")
        return one

    artists, songs = ranked(10)
    series = {name: reports.series_array(rows, ALL, [key, "plays", "minutes"], name)
              for name, key, rows in zip(("monthly", "yearly", "hourly"), ("month", "year", "hour"), reports.time_series(whole, ALL), strict=True)}
    group = nothing.select("_all")
    profile = profiles.profile_from_sums(profiles.hour_sums_from_grid(whole, ALL), ALL, keep_unparsed=True)
    minutes = {f"{d}_minutes": F.col(f"{d}_pct") * F.col("exact") / 100 for d in DAYPARTS}
    profile = profile.withColumnRenamed("total_minutes", "exact").withColumns(minutes)
    trend = trends.trend_report(None, ALL, per_year=reports.grid_years(whole, ALL))
    by_year = names.filter("year is not null and artist_name is not null").withColumnRenamed("ms_played", "ms")
    latest = review.latest_review(review.figures_from_grid(whole, ALL), by_year, ALL)
    latest = latest.select("_all", F.col("year").cast("string").alias("_year"), _object(
        year="year", total_minutes="total_minutes", total_plays="total_plays", top_artists="top_artists", top_tracks="top_tracks",
        peak_month="peak_month", peak_hour="peak_hour", profile=_object(bucket_pct=_shares(), primary="primary")).alias("data"))
    ranged_artists, ranged_songs = ranked(25, F.col("in_range"))
    ranged = reports.range_summary_from_grid(grid, distinct(F.col("in_range")), ALL)
    best = F.array_min(F.transform("yearly", lambda y: F.struct((-y["minutes"]).alias("m"), y["year"].alias("year"))))["year"]
    fixed = _object(trend=F.lit("filtered_range"), segments=F.create_map().cast("map<string,string>"))

    answers = {
        "/stats": (joined(stats.totals_of(whole, ALL, F.sum("n"), F.sum("ms")), profile, artists, songs), _object(
            overall=_object(total_minutes="total_minutes", total_minutes_exact="total_minutes_exact", total_hours="total_hours", total_plays="total_plays"),
            profile=_object(bucket_minutes=_shares("minutes"), bucket_pct=_shares(), primary_profile="primary", primary_pct="primary_pct", confidence="confidence",
                            peak_hour="peak_hour", skew="skew", very_low_night="very_low_night", total_minutes="exact", total_minutes_exact="exact"),
            top_artists="top_artists", top_tracks="top_tracks")),
        "/top-artists": (joined(group, artists), F.col("top_artists")),
        "/top-tracks": (joined(group, songs), F.col("top_tracks")),
        **{f"/{name}": (joined(group, rows), F.col(name)) for name, rows in series.items()},
        "/trends": (trend, _object(yearly_changes=_yearly_changes(), peak_year="peak_year", lowest_year="lowest_year", trend="trend", insights="insights",
                                   trend_segments=_segments(), flags="flags", data_confidence="data_confidence")),
        "/wrapped": (joined(group, latest), F.col("data")),
        "/dashboard-summary": (reports.summary_from_grid(whole, distinct(F.lit(True)), ALL),
                               _summary(F.col("peak_year"), _object(trend="trend", segments=_segments()))),
        "/dashboard-summary-filtered": (joined(ranged, ranged_artists, ranged_songs), _object(
            summary=_summary(best, fixed), **{c: c for c in ("monthly", "hourly", "yearly", "top_artists", "top_tracks")})),
    }
    documents = None
    for route, (rows, data) in answers.items():
        meta = {"generated_at": F.lit(generated_at), "schema_version": F.lit(reports.SCHEMA_VERSION)} | ({"year": F.col("_year")} if route == "/wrapped" else {})
        text = F.to_json(_object(meta=_object(**meta), data=data), {"ignoreNullFields": "false"})
        one = rows.select(F.lit(route).alias("route"), text.alias("document"))
        documents = one if documents is None else documents.unionByName(one)
    return documents
