"""Multi-year listening trend: year flags, changes, extremes, segments,
direction, platform-switch flag, confidence and insight sentences.

Input per listener is the series of whole minutes per observed year (years
from plays whose timestamp parses). The series is bounded by the calendar, not
by the data, so it is gathered into one sorted array per listener and every
rule is a Spark higher-order function over that array: no Python, and no
window over raw plays. Thresholds are written in integers (`2*m < prev`,
`20*m >= max`) so they are exact.

Rules, in words:
- baseline: the first year. partial: the last year, when there are two or
  more years and it has under half the previous year's minutes.
- kept: not partial and at least 5% of the largest year. low_signal: not the
  baseline and the previous observed year has under 500 minutes.
- stable: kept, not baseline, not low_signal. Deltas are changes between
  consecutive stable years.
- peak and lowest: kept years with most / least minutes, ties to the earliest;
  over all years when fewer than two years are kept.
- anchor: the peak if it is stable, else the first stable year. growth: the
  first stable year to the peak, if the peak is a later stable year. decline:
  the first unbroken run of negative deltas after the anchor. recovery: the
  first positive delta after the decline, to the last stable year.
- direction: all deltas positive (or none) increasing; all negative
  decreasing; all smaller than 5% of the largest year stable; else volatile.
- platform switch: some delta falls by more than half of the earlier year,
  and a recovery exists. Confidence is medium if flagged or with fewer than
  three stable years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import epoch_seconds, whole_minutes

LISTENER = ("listener_id",)
EN_DASH = "–"

NO_DATA = "No data available"
NOT_ENOUGH = "Not enough data for trend analysis"


def parsed_year(ts: str = "ts"):
    """Integer year of a timestamp whose text parses, else null."""
    return F.when(epoch_seconds(ts).isNotNull(), F.substring(F.col(ts), 1, 4).try_cast("int"))


def yearly_rows(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Per group and parsed year: plays and milliseconds; a null year holds the rest."""
    rows = plays.select(*by, parsed_year().alias("year"), "ms_played")
    return rows.groupBy(*by, "year").agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms"))


def yearly_series(plays: DataFrame, by: Sequence[str] = LISTENER, per_year: DataFrame | None = None) -> DataFrame:
    """Per group: `ys`, the sorted array of (year, plays, minutes); empty if no year parses.

    `per_year` (group, year, plays, ms) may be given pre-aggregated.
    """
    per_year = yearly_rows(plays, by) if per_year is None else per_year
    per_year = per_year.withColumn("minutes", whole_minutes("ms"))
    item = F.when(F.col("year").isNotNull(), F.struct("year", "plays", "minutes"))
    grouped = per_year.groupBy(*by) if by else per_year.groupBy()
    return grouped.agg(F.array_sort(F.collect_list(item)).alias("ys"))


# Flags per year. `ys` is sorted by year; `get` is null outside the array.
_FLAGS = f"""
transform(ys, (y, i) -> named_struct(
  'year', y.year, 'plays', y.plays, 'minutes', y.minutes,
  'baseline', i = 0,
  'partial', i = size(ys) - 1 AND size(ys) >= 2 AND 2 * y.minutes < get(ys, i - 1).minutes,
  'kept', NOT (i = size(ys) - 1 AND size(ys) >= 2 AND 2 * y.minutes < get(ys, i - 1).minutes)
          AND 20 * y.minutes >= array_max(transform(ys, z -> z.minutes)),
  'low_signal', i > 0 AND get(ys, i - 1).minutes < 500,
  'change', CASE WHEN i > 0 THEN y.minutes - get(ys, i - 1).minutes END,
  'prev', get(ys, i - 1).minutes))
"""


def _round1(x: str) -> str:
    return f"try_cast(replace(format_number({x}, 1), ',', '') AS DOUBLE)"


def _stage(df: DataFrame, **exprs: str) -> DataFrame:
    """Add several independent columns in one projection (one analysis pass)."""
    return df.select("*", *[F.expr(sql).alias(name) for name, sql in exprs.items()])


def trend_core(plays: DataFrame | None, by: Sequence[str] = LISTENER, per_year: DataFrame | None = None) -> DataFrame:
    """Every trend field per group, one row per group of the input.

    Fields are added in stages; the columns within a stage only read
    columns of earlier stages.
    """
    delta = "(get(st, j).minutes - get(st, j - 1).minutes)"
    s = yearly_series(plays, by, per_year)
    s = _stage(s, fl=_FLAGS, n="size(ys)", maxm="array_max(transform(ys, z -> z.minutes))")
    s = _stage(s, enough="size(filter(fl, y -> y.kept)) >= 2",
               st="filter(fl, y -> y.kept AND NOT y.baseline AND NOT y.low_signal)")
    s = _stage(s, pool="CASE WHEN enough THEN filter(fl, y -> y.kept) ELSE fl END", ns="size(st)",
               idx="CASE WHEN size(st) > 0 THEN sequence(0, size(st) - 1) ELSE CAST(array() AS array<int>) END",
               yearly=f"""transform(fl, y -> named_struct(
        'year', y.year, 'plays', y.plays, 'minutes', y.minutes,
        'change_minutes', CASE WHEN enough THEN y.change END,
        'change_pct', CASE WHEN enough AND NOT y.baseline AND NOT y.low_signal AND y.prev <> 0
                           THEN {_round1('y.change / y.prev * 100')} END,
        'baseline', y.baseline, 'partial', y.partial, 'low_signal', y.low_signal,
        'kept', y.kept, 'stable', y.kept AND NOT y.baseline AND NOT y.low_signal))""",
               deltas=f"""transform(filter(CASE WHEN size(st) > 0 THEN sequence(0, size(st) - 1)
                                            ELSE CAST(array() AS array<int>) END, j -> j >= 1), j -> {delta})""")
    s = _stage(s, peak_year="array_min(transform(pool, y -> named_struct('k', -y.minutes, 'y', y.year))).y",
               lowest_year="array_min(transform(pool, y -> named_struct('k', y.minutes, 'y', y.year))).y",
               trend="""CASE WHEN NOT enough THEN 'stable'
           WHEN forall(deltas, d -> d > 0) THEN 'increasing'
           WHEN forall(deltas, d -> d < 0) THEN 'decreasing'
           WHEN forall(deltas, d -> 20 * abs(d) < maxm) THEN 'stable'
           ELSE 'volatile' END""")
    s = _stage(s, pidx="greatest(coalesce(array_position(transform(st, y -> y.year), peak_year) - 1, 0), 0)")
    s = _stage(s, dec=f"""
      aggregate(filter(idx, j -> j > pidx),
        named_struct('s', CAST(NULL AS INT), 'e', CAST(NULL AS INT), 'done', false),
        (acc, j) -> CASE
          WHEN acc.done THEN acc
          WHEN {delta} < 0 AND acc.s IS NULL
            THEN named_struct('s', get(st, j - 1).year, 'e', get(st, j).year, 'done', false)
          WHEN {delta} < 0 THEN named_struct('s', acc.s, 'e', get(st, j).year, 'done', false)
          WHEN acc.s IS NOT NULL THEN named_struct('s', acc.s, 'e', acc.e, 'done', true)
          ELSE acc END)""",
               growth=f"""CASE WHEN enough AND pidx > 0
                  THEN concat(CAST(get(st, 0).year AS STRING), '{EN_DASH}', CAST(peak_year AS STRING)) END""")
    s = _stage(s, rec_start=f"""
      CASE WHEN dec.e IS NOT NULL THEN
        get(filter(transform(idx, j -> CASE WHEN j > array_position(transform(st, y -> y.year), dec.e) - 1
                                             AND {delta} > 0 THEN get(st, j).year END),
                   x -> x IS NOT NULL), 0) END""",
               decline=f"""CASE WHEN enough AND dec.s IS NOT NULL
                   THEN concat(CAST(dec.s AS STRING), '{EN_DASH}', CAST(dec.e AS STRING)) END""")
    s = _stage(s, switch=f"""rec_start IS NOT NULL AND exists(filter(idx, j -> j >= 1),
        j -> {delta} < 0 AND 2 * abs({delta}) > get(st, j - 1).minutes)""",
               recovery=f"""CASE WHEN enough AND rec_start IS NOT NULL
           THEN concat(CAST(rec_start AS STRING), '{EN_DASH}', CAST(get(st, ns - 1).year AS STRING)) END""")
    s = _stage(s, possible_platform_switch="CASE WHEN n = 0 THEN NULL WHEN NOT enough THEN false ELSE switch END",
               data_confidence="""CASE WHEN n = 0 THEN NULL
           WHEN NOT enough THEN CASE WHEN exists(fl, y -> y.partial) THEN 'medium' ELSE 'high' END
           WHEN switch OR ns < 3 THEN 'medium' ELSE 'high' END""",
               insights=f"""CASE WHEN n = 0 THEN array('{NO_DATA}')
           WHEN NOT enough THEN array('{NOT_ENOUGH}')
           ELSE array_compact(array(
             concat('Listening peaked in ', CAST(peak_year AS STRING)),
             CASE WHEN decline IS NOT NULL
                  THEN concat('Sharp decline between ', CAST(dec.s AS STRING), '{EN_DASH}', CAST(dec.e AS STRING)) END,
             CASE WHEN recovery IS NOT NULL THEN concat('Strong recovery from ', CAST(rec_start AS STRING), ' onwards') END,
             CASE WHEN lowest_year <> peak_year THEN concat('Lowest listening in ', CAST(lowest_year AS STRING)) END))
      END""")
    return _stage(s, flags="""CASE WHEN possible_platform_switch THEN array('possible_platform_switch')
                             ELSE CAST(array() AS array<string>) END""")


def _years(core: DataFrame, by: Sequence[str]) -> DataFrame:
    return core.select(*by, F.inline("yearly"))


def year_quality(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Per group and observed year: plays, minutes and the trend flags."""
    return _years(trend_core(plays, by), by).select(
        *by, "year", "plays", "minutes", "baseline", "partial", "kept", "low_signal", "stable"
    )


def year_over_year(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Per group and year: change in minutes and percent from the previous observed year."""
    return _years(trend_core(plays, by), by).select(*by, "year", "change_minutes", "change_pct")


def trend_extremes(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    core = trend_core(plays, by).filter(F.col("n") > 0)
    return core.select(*by, "peak_year", "lowest_year")


def trend_segments(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    core = trend_core(plays, by).filter(F.col("n") > 0)
    return core.select(*by, "growth", "decline", "recovery")


def trend_direction(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    return trend_core(plays, by).select(*by, "trend")


def platform_switch(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    return trend_core(plays, by).select(*by, "possible_platform_switch", "data_confidence")


def trend_insights(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    core = trend_core(plays, by)
    return core.select(*by, F.posexplode("insights").alias("insight_ord", "insight")).select(
        *by, F.col("insight_ord").cast("int"), "insight"
    )


REPORT_YEARLY = (
    "array<struct<year:int,plays:bigint,minutes:bigint,change_minutes:bigint,change_pct:double,"
    "baseline:boolean,partial:boolean,low_signal:boolean>>"
)


def trend_report(plays: DataFrame | None, by: Sequence[str] = LISTENER, per_year: DataFrame | None = None) -> DataFrame:
    """The whole trend record per group, one row per group of the input."""
    core = trend_core(plays, by, per_year)
    yearly = F.expr("""transform(yearly, y -> named_struct('year', y.year, 'plays', y.plays, 'minutes', y.minutes,
        'change_minutes', y.change_minutes, 'change_pct', y.change_pct, 'baseline', y.baseline,
        'partial', y.partial, 'low_signal', y.low_signal))""").cast(REPORT_YEARLY)
    return core.select(
        *by, yearly.alias("yearly"), "peak_year", "lowest_year", "trend", "growth", "decline", "recovery",
        "flags", "data_confidence", "insights",
    )
