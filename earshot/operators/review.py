"""Year in review: per listener and year, totals, top five artists and
tracks, peak month and hour, and the daypart profile.

Every year a listener has is eligible except a partial last year (the last
of two or more years with under half the previous year's minutes); the
latest eligible year is the default. All per-year figures come from one
wide aggregation per (listener, year) with conditional sums for the 12
months and 24 hours; rankings aggregate (listener, year, name) first and
rank the aggregated rows. Results for ineligible years are dropped by joining
the small aggregated tables, never by re-reading the plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import DAYPARTS, epoch_seconds, hour_of_seconds, whole_minutes
from earshot.functions.workspace import reuse
from earshot.operators.profiles import first_max_daypart

LISTENER = ("listener_id",)
MONTHS = range(1, 13)
HOURS = range(24)


def _parsed(plays: DataFrame, by: Sequence[str], *cols: str) -> DataFrame:
    """Plays whose timestamp parses, with their integer year and UTC hour."""
    rows = plays.select(*by, *cols, "ms_played", epoch_seconds("ts").alias("_secs"), "ts")
    rows = rows.filter(F.col("_secs").isNotNull())
    return rows.select(
        *by, *cols, "ms_played",
        F.substring("ts", 1, 4).try_cast("int").alias("year"),
        F.substring("ts", 6, 2).alias("month_of_year"),
        hour_of_seconds(F.col("_secs")).alias("hour"),
    )


def year_figures(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Per (group, year): plays, whole minutes, ms per month of year and per hour."""
    rows = _parsed(plays, by)
    ms = F.col("ms_played")
    aggs = [F.count(F.lit(1)).alias("plays"), F.sum(ms).alias("total_ms")]
    aggs += [F.sum(F.when(F.col("month_of_year") == f"{m:02d}", ms)).alias(f"m{m:02d}") for m in MONTHS]
    aggs += [F.sum(F.when(F.col("hour") == h, ms)).alias(f"h{h}") for h in HOURS]
    return rows.groupBy(*by, "year").agg(*aggs).withColumn("minutes", whole_minutes("total_ms"))


def figures_from_grid(grid: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """The same figures from a listening grid."""
    rows = grid.filter(F.col("hour").isNotNull()).withColumn("year", F.substring("month", 1, 4).try_cast("int"))
    month, ms = F.substring("month", 6, 2), F.col("ms")
    aggs = [F.sum("n").alias("plays"), F.sum(ms).alias("total_ms")]
    aggs += [F.sum(F.when(month == f"{m:02d}", ms)).alias(f"m{m:02d}") for m in MONTHS]
    aggs += [F.sum(F.when(F.col("hour") == h, ms)).alias(f"h{h}") for h in HOURS]
    return rows.groupBy(*by, "year").agg(*aggs).withColumn("minutes", whole_minutes("total_ms"))


def eligible_years(figures: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Eligible years with plays, minutes and `is_default` (latest eligible year)."""
    w = Window.partitionBy(*by).orderBy("year")
    wall = Window.partitionBy(*by)
    f = figures.select(
        *by, "year", "plays", "minutes",
        F.lag("minutes").over(w).alias("_prev"),
        F.lead("year").over(w).alias("_next"),
        F.count(F.lit(1)).over(wall).alias("_n"),
    )
    partial = F.col("_next").isNull() & (F.col("_n") >= 2) & (F.lit(2) * F.col("minutes") < F.col("_prev"))
    f = f.filter(~partial)
    f = f.withColumn("is_default", F.col("year") == F.max("year").over(wall))
    return f.select(*by, "year", "plays", "minutes", "is_default")


def review_years(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    return eligible_years(year_figures(plays, by), by)


def _key(by: Sequence[str]) -> list[str]:
    return list(by) + ["year"]


def pair_minutes(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Milliseconds per (group, year, artist_name, track_name) of parsed plays.

    Both rankings read this one aggregate: artist totals are sums over the
    artist's tracks (a null track name is its own group here), so the plays
    are scanned once for both.
    """
    rows = _parsed(plays, by, "artist_name", "track_name").filter(F.col("artist_name").isNotNull())
    return rows.groupBy(*by, "year", "artist_name", "track_name").agg(F.sum("ms_played").alias("ms"))


def _rank(agg: DataFrame, names: Sequence[str], k: int, by: Sequence[str], years: DataFrame) -> DataFrame:
    w = Window.partitionBy(*by, "year").orderBy(F.col("minutes").desc(), *[F.col(n).asc() for n in names])
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    ranked = ranked.join(years.select(*_key(by)), _key(by), "left_semi")
    return ranked.select(*by, "year", "rank", *names, "minutes")


def _review_top(pairs: DataFrame, names: Sequence[str], k: int, by: Sequence[str], years: DataFrame) -> DataFrame:
    rows = pairs
    for n in names:
        rows = rows.filter(F.col(n).isNotNull())
    agg = rows.groupBy(*by, "year", *names).agg(whole_minutes(F.sum("ms")).alias("minutes"))
    return _rank(agg, names, k, by, years)


def review_top_artists(plays: DataFrame, by: Sequence[str] = LISTENER, k: int = 5,
                       years: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    years = review_years(plays, by) if years is None else years
    pairs = pair_minutes(plays, by) if pairs is None else pairs
    return _review_top(pairs, ["artist_name"], k, by, years)


def review_top_tracks(plays: DataFrame, by: Sequence[str] = LISTENER, k: int = 5,
                      years: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    years = review_years(plays, by) if years is None else years
    pairs = pair_minutes(plays, by) if pairs is None else pairs
    return _review_top(pairs, ["track_name", "artist_name"], k, by, years)


def _best(values: list[Column], labels: list[Column]) -> Column:
    cands = F.array(*[F.struct((-v).alias("k"), lab.alias("v")) for v, lab in zip(values, labels)])
    return F.array_min(F.filter(cands, lambda s: s["k"].isNotNull()))["v"]


def peaks_and_profile(figures: DataFrame, by: Sequence[str]) -> DataFrame:
    """Peak month (two digits), peak hour by whole minutes, and exact daypart shares."""
    months = [whole_minutes(F.col(f"m{m:02d}")) for m in MONTHS]
    hours_whole = [whole_minutes(F.col(f"h{h}")) for h in HOURS]
    parts = []
    for i in range(4):
        total = F.lit(0).cast("bigint")
        for h in range(i * 6, i * 6 + 6):
            total = total + F.coalesce(F.col(f"h{h}"), F.lit(0).cast("bigint"))
        parts.append(total)
    total = parts[0] + parts[1] + parts[2] + parts[3]
    total_min = total.cast("double") / F.lit(60000.0)
    pcts = [F.when(total > 0, p.cast("double") / F.lit(60000.0) / total_min * F.lit(100.0)).otherwise(F.lit(0.0))
            for p in parts]
    out = figures.select(
        *by, "year",
        _best(months, [F.lit(f"{m:02d}") for m in MONTHS]).alias("peak_month"),
        _best(hours_whole, [F.lit(h) for h in HOURS]).alias("peak_hour"),
        *[p.alias(f"{d}_pct") for d, p in zip(DAYPARTS, pcts)],
        total.alias("_total"),
    )
    pc = [F.col(f"{d}_pct") for d in DAYPARTS]
    return out.withColumn("primary", F.when(F.col("_total") > 0, first_max_daypart(pc))).drop("_total")


def _eligible_peaks(plays: DataFrame, by: Sequence[str], shared: bool = False) -> tuple[DataFrame, DataFrame]:
    figures = year_figures(plays, by)
    return _years_and_peaks(reuse(figures) if shared else figures, by)


def _years_and_peaks(figures: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    years = eligible_years(figures, by)
    return years, peaks_and_profile(figures, by).join(years.select(*_key(by)), _key(by), "left_semi")


def review_peaks(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    _, peaks = _eligible_peaks(plays, by)
    return peaks.select(*by, "year", "peak_month", "peak_hour")


def review_profile(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    _, peaks = _eligible_peaks(plays, by)
    return peaks.select(*by, "year", *[f"{d}_pct" for d in DAYPARTS], "primary")


def all_year_reviews(plays: DataFrame, by: Sequence[str] = LISTENER, only: Column | None = None) -> DataFrame:
    """Year-in-review records for every eligible year, or those where `only` holds.

    `only` may use the columns of `eligible_years`. With it, just the plays of
    the wanted years are ranked.
    """
    # Figures and pair totals feed several branches; each is computed once
    # (both are far smaller than the plays they summarize).
    years, peaks = _eligible_peaks(plays, by, shared=True)
    if only is not None:
        years = years.filter(only)
        wanted = years.select(*by, F.col("year").alias("_wanted"))
        own = F.substring("ts", 1, 4).try_cast("int")
        plays = plays.withColumn("_wanted", own).join(wanted, [*by, "_wanted"], "left_semi").drop("_wanted")
    return _records(years, peaks, reuse(pair_minutes(plays, by)), by)


def latest_review(figures: DataFrame, pairs: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Each group's review of its latest eligible year, from its figures and its time per name and year."""
    years, peaks = _years_and_peaks(figures, by)
    return _records(years.filter("is_default"), peaks, pairs, by)


def _records(years: DataFrame, peaks: DataFrame, pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    key = _key(by)
    arts = _review_top(pairs, ["artist_name"], 5, by, years).groupBy(*key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.struct(F.col("artist_name").alias("artist"), "minutes").alias("v")))),
            lambda x: x["v"],
        ).alias("top_artists")
    )
    trks = _review_top(pairs, ["track_name", "artist_name"], 5, by, years).groupBy(*key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(
                "rank",
                F.struct(F.col("track_name").alias("track"), F.col("artist_name").alias("artist"), "minutes").alias("v"),
            ))),
            lambda x: x["v"],
        ).alias("top_tracks")
    )
    empty_a = F.array().cast("array<struct<artist:string,minutes:bigint>>")
    empty_t = F.array().cast("array<struct<track:string,artist:string,minutes:bigint>>")
    out = (
        years.join(arts, key, "left")
        .join(trks, key, "left")
        .join(peaks, key, "left")
    )
    return out.select(
        *by, "year",
        F.col("minutes").alias("total_minutes"),
        F.col("plays").alias("total_plays"),
        F.coalesce("top_artists", empty_a).alias("top_artists"),
        F.coalesce("top_tracks", empty_t).alias("top_tracks"),
        "peak_month", "peak_hour",
        *[f"{d}_pct" for d in DAYPARTS], "primary",
    )


def year_in_review(plays: DataFrame, by: Sequence[str] = LISTENER, year: int | None = None) -> DataFrame:
    """The review record of `year` per group, or of its latest eligible year.

    Groups for which that year isn't eligible have no row.
    """
    return all_year_reviews(plays, by, F.col("is_default") if year is None else F.col("year") == year)
