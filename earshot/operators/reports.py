"""Dashboard reports: one row per listener combining totals, profile, peaks,
trend and insight sentences, plus narrative cards, a headline and a JSON
export under a meta envelope.

Every part is an aggregate keyed by listener; they are joined on the key, so
co-partitioned sort-merge joins (or broadcasts chosen by AQE) combine them
without re-reading the plays per listener.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import (
    DAYPARTS,
    exact_minutes,
    floor_minutes,
    in_month_range,
    parse_instant,
    round_exact,
    round_half_up_int,
    whole_minutes,
)
from earshot.functions.workspace import reuse
from earshot.operators import profiles, stats, trends

LISTENER = ("listener_id",)
SCHEMA_VERSION = "2.0.0"

SUMMARY_COLUMNS = [
    "total_plays", "total_minutes_exact", "total_hours", "unique_artists", "unique_tracks",
    "first_ts", "last_ts", "primary", "primary_pct", "night_pct", "morning_pct", "afternoon_pct",
    "evening_pct", "peak_hour", "peak_month", "peak_year", "trend", "growth", "decline", "recovery", "insights",
]


def _dominant(primary, suffix: str = ""):
    return F.concat(F.initcap(F.replace(primary, F.lit("_"), F.lit(" "))),
                    F.lit(" is your dominant listening period" + suffix))


def _as_one_group(plays: DataFrame) -> DataFrame:
    """All plays under one constant key, for reports over everyone."""
    return plays.withColumn("_all", F.lit(0))


def _grid_totals(grid: DataFrame, key: list[str]) -> DataFrame:
    """Totals and first/last timestamp over the grid rows in range; zeros if none."""
    agg = grid.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(F.col("in_range"), F.col("n"))), F.lit(0)).alias("total_plays"),
        F.coalesce(F.sum(F.when(F.col("in_range"), F.col("ms"))), F.lit(0)).cast("bigint").alias("_ms"),
        F.min(F.when(F.col("in_range"), F.col("first_ts"))).alias("first_ts"),
        F.max(F.when(F.col("in_range"), F.col("last_ts"))).alias("last_ts"),
    )
    return agg.select(
        *key, "total_plays",
        round_exact(exact_minutes("_ms"), 2).alias("total_minutes_exact"),
        round_exact(floor_minutes("_ms") / F.lit(60.0), 1).alias("total_hours"),
        "first_ts", "last_ts",
    )


def _grid_series(grid: DataFrame, key: list[str], name: str, value) -> DataFrame:
    """A plays-and-minutes series from the grid rows in range with a timestamp."""
    rows = grid.filter(F.col("in_range") & F.col("month").isNotNull()).select(*key, value.alias(name), "n", "ms")
    return rows.groupBy(*key, name).agg(F.sum("n").alias("plays"), whole_minutes(F.sum("ms")).alias("minutes"))


def time_series(grid: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plays and minutes by month, by year and by hour."""
    return (_grid_series(grid, key, "month", F.col("month")), _grid_series(grid, key, "year", F.substring("month", 1, 4)),
            _grid_series(grid, key, "hour", F.col("hour")))


def grid_years(grid: DataFrame, key: list[str]) -> DataFrame:
    """(group, integer year, plays, ms) over parsed timestamps; null year keeps the group."""
    year = F.when(F.col("hour").isNotNull(), F.substring("month", 1, 4).try_cast("int"))
    rows = grid.select(*key, year.alias("year"), "n", "ms")
    return rows.groupBy(*key, "year").agg(F.sum("n").alias("plays"), F.sum("ms").alias("ms"))


def dashboard_summary(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Per listener: totals, time-of-day profile, peaks, trend, segments and insights.

    One scan builds the shared grid (see `stats.listening_grid`) and one
    more counts distinct artists and tracks; every other part is derived
    from the small grid. With an empty `by`, one row sums up all plays, and
    no plays give no row.
    """
    if not by:
        return dashboard_summary(_as_one_group(plays), ["_all"]).drop("_all")
    # Every part reads the grid; computing it once scans the plays once.
    return summary_from_grid(reuse(stats.listening_grid(plays, by)), stats.distinct_counts(plays, by), by)


def summary_from_grid(grid: DataFrame, distinct: DataFrame, by: Sequence[str]) -> DataFrame:
    """The dashboard summary of a listening grid; `distinct` counts artists and tracks."""
    key = list(by)
    totals = _grid_totals(grid, key)
    sums = profiles.hour_sums_from_grid(grid, by)
    prof = profiles.profile_from_sums(sums, by, keep_unparsed=True).select(
        *key, "primary", round_exact("primary_pct", 1).alias("primary_pct"),
        *[f"{d}_pct" for d in DAYPARTS], "peak_hour")
    month = stats.peak_of(_grid_series(grid, key, "month", F.col("month")), "month", by, "peak_month").select(
        *key, "peak_month")
    trend = trends.trend_report(None, by, per_year=grid_years(grid, key)).select(
        *key, "peak_year", "trend", "growth", "decline", "recovery", F.col("insights").alias("_trend_insights"))
    j = totals
    for part in (distinct, prof, month, trend):
        j = j.join(part, key, "left")
    insights = F.concat(F.array(_dominant(F.col("primary"))), F.slice(F.col("_trend_insights"), 1, 3))
    return j.select(*key, *[c for c in SUMMARY_COLUMNS if c != "insights"], insights.alias("insights"))


def series_array(df: DataFrame, key: list[str], fields: list[str], out: str) -> DataFrame:
    return df.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(out))


def ranked_array(df: DataFrame, key: list[str], fields: dict[str, str], out: str) -> DataFrame:
    inner = F.struct(*[F.col(src).alias(dst) for dst, src in fields.items()])
    agg = df.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("rank", inner.alias("v")))).alias("_a"))
    return agg.select(*key, F.transform("_a", lambda x: x["v"]).alias(out))


def range_dashboard(plays: DataFrame, start_month: str | None, end_month: str | None,
                    by: Sequence[str] = LISTENER, k: int = 25) -> DataFrame:
    """The dashboard within a month range, with its series and top-`k` rankings.

    The rankings read the plays with the range filter pushed to the scan. With
    an empty `by`, one row sums up all plays, and no plays give no row.
    """
    if not by:
        return range_dashboard(_as_one_group(plays), start_month, end_month, ["_all"], k).drop("_all")
    key = list(by)
    cond = in_month_range("ts", start_month, end_month)
    top_a = ranked_array(stats.top_artists(plays, k, by, cond), key, {"name": "artist_name", "minutes": "minutes"},
                          "top_artists")
    top_t = ranked_array(stats.top_tracks(plays, k, by, cond), key,
                          {"name": "track_name", "artist": "artist_name", "minutes": "minutes"}, "top_tracks")
    summary = range_summary(plays, start_month, end_month, by)
    return summary.join(top_a, key, "left").join(top_t, key, "left").select(
        *summary.columns,
        F.coalesce("top_artists", F.array().cast("array<struct<name:string,minutes:bigint>>")).alias("top_artists"),
        F.coalesce("top_tracks", F.array().cast("array<struct<name:string,artist:string,minutes:bigint>>")).alias("top_tracks"),
    )


def range_summary(plays: DataFrame, start_month: str | None, end_month: str | None,
                  by: Sequence[str] = LISTENER) -> DataFrame:
    """The range dashboard without its rankings.

    Totals, series, peaks and the profile come from one grid keyed by
    whether a play is in range.
    """
    cond = in_month_range("ts", start_month, end_month)
    return range_summary_from_grid(reuse(stats.listening_grid(plays, by, cond)), stats.distinct_counts(plays, by, cond), by)


def range_summary_from_grid(grid: DataFrame, distinct: DataFrame, by: Sequence[str]) -> DataFrame:
    key = list(by)
    totals = _grid_totals(grid, key)
    sums = profiles.hour_sums_from_grid(grid.withColumn("hour", F.when(F.col("in_range"), F.col("hour"))), by)
    prof = profiles.rounded_profile_from_sums(sums, by)
    monthly, yearly, hourly = time_series(grid, key)
    month = stats.peak_of(monthly, "month", by, "peak_month").select(*key, "peak_month")
    peak_year = stats.peak_of(yearly, "year", by, "_py").select(*key, F.col("_py").try_cast("int").alias("peak_year"))
    monthly_a = series_array(monthly, key, ["month", "plays", "minutes"], "monthly")
    hourly_a = series_array(hourly, key, ["hour", "plays", "minutes"], "hourly")
    yearly_a = series_array(yearly, key, ["year", "plays", "minutes"], "yearly")
    j = totals
    for part in (distinct, prof, month, peak_year, monthly_a, hourly_a, yearly_a):
        j = j.join(part, key, "left")
    insights = F.array_compact(F.array(
        F.when(F.col("primary") != "unknown", _dominant(F.col("primary"), " in this range")),
        F.when(F.col("peak_month").isNotNull(),
               F.concat(F.col("peak_month"), F.lit(" is the strongest month in the selected range"))),
    ))

    def empty(t: str):
        return F.array().cast(t)

    return j.select(
        *key, "total_plays", "total_minutes_exact", "total_hours", "unique_artists", "unique_tracks",
        "first_ts", "last_ts", "primary", "primary_pct", *[f"{d}_pct" for d in DAYPARTS], "peak_hour",
        "peak_month", "peak_year", F.lit("filtered_range").alias("trend"), insights.alias("insights"),
        F.coalesce("monthly", empty("array<struct<month:string,plays:bigint,minutes:bigint>>")).alias("monthly"),
        F.coalesce("hourly", empty("array<struct<hour:int,plays:bigint,minutes:bigint>>")).alias("hourly"),
        F.coalesce("yearly", empty("array<struct<year:string,plays:bigint,minutes:bigint>>")).alias("yearly"),
    )


def stats_report(plays: DataFrame, by: Sequence[str] = LISTENER, k: int = 10) -> DataFrame:
    """The combined statistics view per listener.

    Totals, the all-time time-of-day profile, the top `k` artists and
    tracks, and the monthly, yearly and hourly series with the peak of each.
    With an empty `by`, one row sums up all plays, and no plays give no row.
    """
    if not by:
        return stats_report(_as_one_group(plays), ["_all"], k).drop("_all")
    key = list(by)
    # Two scans of the plays: one for everything by time, one for everything by name.
    grid, names = reuse(stats.listening_grid(plays, by)), reuse(stats.name_totals(plays, by))
    prof = profiles.profile_from_sums(profiles.hour_sums_from_grid(grid, by), by, keep_unparsed=True).select(
        *key, "primary", "primary_pct", "confidence", "skew", "very_low_night",
        *[f"{d}_pct" for d in DAYPARTS], F.col("peak_hour").alias("profile_peak_hour"),
        F.col("total_minutes").alias("profile_minutes_exact"))
    monthly, yearly, hourly = time_series(grid, key)
    parts = [
        prof,
        ranked_array(stats.top_artists(names, k, by), key, {"artist_name": "artist_name", "minutes": "minutes"},
                      "top_artists"),
        ranked_array(stats.top_tracks(names, k, by), key,
                      {"track_name": "track_name", "artist_name": "artist_name", "minutes": "minutes"}, "top_tracks"),
        series_array(monthly, key, ["month", "plays", "minutes"], "monthly"),
        series_array(yearly, key, ["year", "plays", "minutes"], "yearly"),
        series_array(hourly, key, ["hour", "plays", "minutes"], "hourly"),
        stats.peak_of(monthly, "month", by, "peak_month").select(*key, "peak_month"),
        stats.peak_of(yearly, "year", by, "peak_year").select(*key, "peak_year"),
        stats.peak_of(hourly, "hour", by, "peak_hour").select(*key, "peak_hour"),
    ]
    j = stats.totals_of(grid, by, F.sum("n"), F.sum("ms"))
    for part in parts:
        j = j.join(part, key, "left")
    return j


MAX_CARDS = 5


def _card(kind: str, daypart=None, pct=None, peak_year=None, peak_month=None, span=None, note=None):
    def v(x, t):
        return F.lit(None).cast(t) if x is None else x.cast(t)
    return F.struct(
        F.lit(kind).alias("kind"), v(daypart, "string").alias("daypart"), v(pct, "bigint").alias("pct"),
        v(peak_year, "int").alias("peak_year"), v(peak_month, "string").alias("peak_month"),
        v(span, "string").alias("span"), v(note, "string").alias("note"),
    )


def insight_cards(summary: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Up to five narrative cards per listener in fixed order, or one fallback card.

    `summary` is a dashboard summary or a range dashboard; the latter knows no
    decline or recovery.
    """
    for name in {"decline", "recovery"} - set(summary.columns):
        summary = summary.withColumn(name, F.lit(None).cast("string"))
    c = F.col
    fixed = F.array_compact(F.array(
        F.when(c("primary").isNotNull(), _card("dominant", daypart=c("primary"), pct=round_half_up_int("primary_pct"))),
        F.when(c("peak_year").isNotNull() | c("peak_month").isNotNull(),
               _card("peak", peak_year=c("peak_year"), peak_month=c("peak_month"))),
        F.when(c("decline").isNotNull(), _card("decline", span=c("decline"))),
        F.when(c("recovery").isNotNull(), _card("recovery", span=c("recovery"))),
    ))
    notes = F.transform(F.coalesce(c("insights"), F.array().cast("array<string>")), lambda n: _card("note", note=n))
    cards = F.slice(F.concat(fixed, notes), 1, MAX_CARDS)
    cards = F.when(F.size(cards) > 0, cards).otherwise(F.array(_card("fallback")))
    out = summary.select(*by, F.posexplode(cards).alias("card_ord", "c"))
    return out.select(*by, F.col("card_ord").cast("int"), "c.*")


def history_headline(summary: DataFrame, by: Sequence[str] = LISTENER, keep: Sequence[str] = ()) -> DataFrame:
    """One sentence per listener from first year, play count, dominant daypart and peak year.

    The columns `keep` follow it.
    """
    inst = parse_instant("first_ts")
    year = utc_year(inst)
    plays = F.format_number(F.col("total_plays"), 0)
    period = F.lower(F.replace(F.col("primary"), F.lit("_"), F.lit(" ")))
    peak = F.coalesce(F.col("peak_year").cast("string"), F.lit("your strongest year"))
    with_year = F.concat(F.lit("Since "), year.cast("string"), F.lit(", you've logged "), plays,
                         F.lit(" plays locally - mostly in the "), period, F.lit(", peaking in "), peak, F.lit("."))
    without = F.concat(plays, F.lit(" plays logged locally, with listening centered around the "), period, F.lit("."))
    return summary.select(*by, F.when(year.isNotNull(), with_year).otherwise(without).alias("headline"), *keep)


def range_narrative(plays: DataFrame, start_month: str | None, end_month: str | None,
                    by: Sequence[str] = LISTENER) -> DataFrame:
    """Headline and cards of a month range: dominant daypart, peaks, then the insights as notes.

    The peak year is the text that the timestamps begin with.
    """
    best = F.array_min(F.transform("yearly", lambda y: F.struct((-y["minutes"]).alias("m"), y["year"].alias("year"))))
    summary = range_summary(plays, start_month, end_month, by).withColumn("peak_year", best["year"])
    columns = {"daypart": "string", "pct": "bigint", "peak_year": "string", "peak_month": "string", "note": "string"}

    def card(kind: str, **values):
        return F.struct(F.lit(kind).alias("kind"), *(values.get(n, F.lit(None)).cast(t).alias(n) for n, t in columns.items()))

    peaks = {n: F.col(n) for n in ("peak_year", "peak_month")}
    fixed = F.array_compact(F.array(
        card("dominant", daypart=F.col("primary"), pct=round_half_up_int("primary_pct")),
        F.when(F.coalesce(*peaks.values()).isNotNull(), card("peak", **peaks)),
    ))
    cards = F.concat(fixed, F.transform("insights", lambda n: card("note", note=n)))
    return history_headline(summary.withColumn("cards", cards), by, keep=["cards"])


def utc_year(instant):
    """Calendar year of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int")
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), days))


def export_documents(summary: DataFrame, generated_at: str, by: Sequence[str] = LISTENER,
                     year: int | None = None, only: Sequence[str] | None = None) -> DataFrame:
    """Each row as a JSON document `{meta: {generated_at, schema_version}, data: {...}}`.

    `year`, if given, is named in meta as text; `only` lists the columns for
    data, all by default. Null fields are written as null.
    """
    named = {"generated_at": generated_at, "schema_version": SCHEMA_VERSION} | ({} if year is None else {"year": str(year)})
    meta = F.struct(*[F.lit(v).alias(k) for k, v in named.items()])
    data = F.struct(*[F.col(c) for c in only or summary.columns])
    doc = F.to_json(F.struct(meta.alias("meta"), data.alias("data")), {"ignoreNullFields": "false"})
    return summary.select(*by, doc.alias("document"))
