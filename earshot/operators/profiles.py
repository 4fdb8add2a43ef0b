"""Time-of-day profiles: how a listener's time splits over night, morning,
afternoon and evening.

One wide aggregation per listener sums milliseconds for each of the 24 UTC
hours (conditional sums, partially aggregated before the shuffle); dayparts,
shares and the peak hour are derived from those 24 numbers without another
pass over the plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import (
    DAYPARTS,
    in_month_range,
    round_exact,
    utc_hour,
    whole_minutes,
)

LISTENER = ("listener_id",)
HOURS = range(24)


def hour_grid(plays: DataFrame, by: Sequence[str], cond: Column | None = None) -> DataFrame:
    """Per group and UTC hour: plays `n` and milliseconds `ms`.

    Rows whose timestamp does not parse (or that fail `cond`) fall in the
    null hour, so every group of the input keeps a row. This narrow
    aggregation is partial before the shuffle and bounded by 25 rows per group.
    """
    hour = utc_hour("ts")
    ok = hour.isNotNull() if cond is None else (hour.isNotNull() & cond)
    rows = plays.select(*by, F.when(ok, hour).alias("hour"), "ms_played")
    return rows.groupBy(*by, "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("ms_played").alias("ms"))


def hour_sums_from_grid(grid: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: `h0`..`h23` (milliseconds per hour, null if none) and `parsed_rows`.

    `grid` has columns hour, n and ms at any finer grain; null hours are
    counted as unparsed.
    """
    aggs = [F.sum(F.when(F.col("hour") == h, F.col("ms"))).alias(f"h{h}") for h in HOURS]
    aggs.append(F.coalesce(F.sum(F.when(F.col("hour").isNotNull(), F.col("n"))), F.lit(0)).alias("parsed_rows"))
    grouped = grid.groupBy(*by) if by else grid.groupBy()
    return grouped.agg(*aggs)


def hour_sums(plays: DataFrame, by: Sequence[str], cond: Column | None = None) -> DataFrame:
    """Per group: milliseconds per UTC hour of the rows that parse (and satisfy `cond`)."""
    return hour_sums_from_grid(hour_grid(plays, by, cond), by)


def _daypart_sum(values: list[Column], part: int) -> Column:
    lo = part * 6
    total = F.lit(0).cast("bigint")
    for h in range(lo, lo + 6):
        total = total + F.coalesce(values[h], F.lit(0).cast("bigint"))
    return total


def _pct(part: Column, total: Column) -> Column:
    return F.when(total > 0, part.cast("double") / total.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def first_max_daypart(values: list[Column]) -> Column:
    """Name of the first daypart holding the largest of `values`."""
    top = F.greatest(*values)
    out = F.lit(DAYPARTS[-1])
    for name, v in reversed(list(zip(DAYPARTS, values))):
        out = F.when(v == top, F.lit(name)).otherwise(out)
    return out


def _peak_hour(values: list[Column]) -> Column:
    """Hour with the largest non-null value, ties to the smallest hour."""
    cands = F.array(*[F.struct((-v).alias("k"), F.lit(h).alias("hour")) for h, v in enumerate(values)])
    return F.array_min(F.filter(cands, lambda s: s["k"].isNotNull()))["hour"]


def _exact_profile(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    hs = [F.col(f"h{h}") for h in HOURS]
    parts = [_daypart_sum(hs, i) for i in range(4)]
    total = parts[0] + parts[1] + parts[2] + parts[3]
    minutes = [p.cast("double") / F.lit(60000.0) for p in parts]
    total_min = total.cast("double") / F.lit(60000.0)
    pcts = [F.when(total > 0, m / total_min * F.lit(100.0)).otherwise(F.lit(0.0)) for m in minutes]
    return sums.select(
        *by,
        "parsed_rows",
        *[p.alias(f"{d}_pct") for d, p in zip(DAYPARTS, pcts)],
        *[m.alias(f"{d}_minutes") for d, m in zip(DAYPARTS, minutes)],
        total_min.alias("total_minutes"),
        _peak_hour(hs).alias("peak_hour"),
    )


def daypart_shares(plays: DataFrame, by: Sequence[str] = LISTENER) -> DataFrame:
    """Exact minutes and unrounded share of each daypart, zero-filled.

    One row per (group, daypart) for every group with a parsed timestamp.
    """
    prof = _exact_profile(hour_sums(plays, by), by).filter(F.col("parsed_rows") > 0)
    pairs = F.array(*[
        F.struct(F.lit(d).alias("daypart"), F.col(f"{d}_minutes").alias("minutes_exact"), F.col(f"{d}_pct").alias("pct"))
        for d in DAYPARTS
    ])
    return prof.select(*by, F.inline(pairs))


def profile_fields(prof: DataFrame, by: Sequence[str]) -> DataFrame:
    pcts = [F.col(f"{d}_pct") for d in DAYPARTS]
    primary = first_max_daypart(pcts)
    ordered = F.sort_array(F.array(*pcts), asc=False)
    primary_pct = F.greatest(*pcts)
    return prof.select(
        *by,
        *[F.col(f"{d}_pct") for d in DAYPARTS],
        primary.alias("primary"),
        primary_pct.alias("primary_pct"),
        F.when(primary_pct > 40, "high").when(primary_pct >= 30, "moderate").otherwise("low").alias("confidence"),
        F.when(ordered[0] - ordered[1] >= 15, F.concat(primary, F.lit("-heavy")))
        .otherwise(F.lit("balanced")).alias("skew"),
        (F.col("night_pct") < 10).alias("very_low_night"),
        "peak_hour",
        "total_minutes",
        "parsed_rows",
    )


def listening_profile(plays: DataFrame, by: Sequence[str] = LISTENER, keep_unparsed: bool = False) -> DataFrame:
    """All-time profile from exact minutes: shares, primary daypart, confidence,
    skew, low-night flag, peak hour and total exact minutes.

    Groups with no parsable timestamp are left out unless `keep_unparsed`.
    """
    return profile_from_sums(hour_sums(plays, by), by, keep_unparsed)


def profile_from_sums(sums: DataFrame, by: Sequence[str], keep_unparsed: bool = False) -> DataFrame:
    prof = profile_fields(_exact_profile(sums, by), by)
    if not keep_unparsed:
        prof = prof.filter(F.col("parsed_rows") > 0)
    return prof.drop("parsed_rows")


def range_profile(plays: DataFrame, start_month: str | None, end_month: str | None,
                  by: Sequence[str] = LISTENER) -> DataFrame:
    """Profile within a month range, built from whole minutes per hour.

    Shares are rounded to one decimal before the primary daypart is chosen;
    with no positive total the primary is `unknown` and the peak hour null.
    """
    return rounded_profile_from_sums(hour_sums(plays, by, in_month_range("ts", start_month, end_month)), by)


def rounded_profile_from_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    hm = [whole_minutes(F.col(f"h{h}")) for h in HOURS]
    parts = [_daypart_sum(hm, i) for i in range(4)]
    total = parts[0] + parts[1] + parts[2] + parts[3]
    pcts = [F.when(total > 0, round_exact(_pct(p, total), 1)).otherwise(F.lit(0.0)) for p in parts]
    out = sums.select(*by, total.alias("_total"), *[p.alias(f"{d}_pct") for d, p in zip(DAYPARTS, pcts)],
                      _peak_hour(hm).alias("_peak"))
    pc = [F.col(f"{d}_pct") for d in DAYPARTS]
    positive = F.col("_total") > 0
    return out.select(
        *by,
        *pc,
        F.when(positive, first_max_daypart(pc)).otherwise(F.lit("unknown")).alias("primary"),
        F.when(positive, F.greatest(*pc)).otherwise(F.lit(0.0)).alias("primary_pct"),
        F.when(positive, F.col("_peak")).alias("peak_hour"),
    )
