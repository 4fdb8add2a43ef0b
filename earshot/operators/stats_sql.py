"""Reference SQL (DuckDB dialect) for the statistics operators.

Each constant states, over a view named `plays`, what the matching operator
in `earshot.operators.stats` returns per listener. The tests run both and
compare rows. Month-range queries use the range 2019-03 to 2021-08.
"""

from __future__ import annotations

RANGE_LOW = "2019-03-01T00:00:00"
RANGE_HIGH = "2021-09-01T00:00:00"

_TS_RE = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"


def utc_instant_sql(ts: str) -> str:
    """DuckDB expression: the UTC wall time a timestamp text names, or null."""
    def g(i: int) -> str:
        return f"regexp_extract({ts}, '{_TS_RE}', {i})"
    local = (
        f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || "
        f"coalesce(nullif({g(4)}, ''), '00') || ':' || coalesce(nullif({g(5)}, ''), '00') || ':' || "
        f"coalesce(nullif({g(6)}, ''), '00'), '%Y-%m-%d %H:%M:%S')"
    )
    off = g(8)
    off_min = (
        f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({ts}, '{_TS_RE}') THEN "
        f"{local} - to_minutes(CAST({off_min} AS BIGINT)) END)"
    )


def utc_hour_sql(ts: str) -> str:
    return f"CAST(hour({utc_instant_sql(ts)}) AS INTEGER)"


def _minutes(expr: str) -> str:
    # Truncating integer division of a millisecond sum.
    return f"CAST(trunc(CAST({expr} AS HUGEINT) / 60000) AS BIGINT)"


def _floor_minutes(expr: str) -> str:
    return f"CAST(floor(CAST({expr} AS HUGEINT) / 60000) AS BIGINT)"


def _hours(expr: str) -> str:
    return f"CAST(printf('%.1f', {_floor_minutes(expr)} / 60.0) AS DOUBLE)"


IN_RANGE = f"(ts IS NOT NULL AND ts >= '{RANGE_LOW}' AND ts < '{RANGE_HIGH}')"

OVERALL_STATS_SQL = f"""
SELECT listener_id, CAST(count(*) AS BIGINT) AS total_plays,
       CAST(coalesce(sum(ms_played), 0) AS BIGINT) AS total_ms,
       {_floor_minutes('coalesce(sum(ms_played), 0)')} AS total_minutes,
       coalesce(sum(ms_played), 0) / 60000.0 AS total_minutes_exact,
       {_hours('coalesce(sum(ms_played), 0)')} AS total_hours
FROM plays GROUP BY listener_id
"""

RANGE_OVERALL_STATS_SQL = f"""
SELECT listener_id, CAST(count(*) FILTER (WHERE {IN_RANGE}) AS BIGINT) AS total_plays,
       CAST(coalesce(sum(ms_played) FILTER (WHERE {IN_RANGE}), 0) AS BIGINT) AS total_ms,
       {_floor_minutes(f'coalesce(sum(ms_played) FILTER (WHERE {IN_RANGE}), 0)')} AS total_minutes,
       coalesce(sum(ms_played) FILTER (WHERE {IN_RANGE}), 0) / 60000.0 AS total_minutes_exact,
       {_hours(f'coalesce(sum(ms_played) FILTER (WHERE {IN_RANGE}), 0)')} AS total_hours
FROM plays GROUP BY listener_id
"""


def _series_sql(key: str, name: str, where: str) -> str:
    return f"""
SELECT listener_id, {key} AS {name}, CAST(count(*) AS BIGINT) AS plays,
       {_minutes('sum(ms_played)')} AS minutes
FROM plays WHERE {where} GROUP BY listener_id, {key}
"""


MONTHLY_STATS_SQL = _series_sql("substr(ts, 1, 7)", "month", "ts IS NOT NULL")
YEARLY_STATS_SQL = _series_sql("substr(ts, 1, 4)", "year", "ts IS NOT NULL")
HOURLY_STATS_SQL = _series_sql(utc_hour_sql("ts"), "hour", "ts IS NOT NULL")
RANGE_MONTHLY_STATS_SQL = _series_sql("substr(ts, 1, 7)", "month", IN_RANGE)
RANGE_YEARLY_STATS_SQL = _series_sql("substr(ts, 1, 4)", "year", IN_RANGE)
RANGE_HOURLY_STATS_SQL = _series_sql(utc_hour_sql("ts"), "hour", IN_RANGE)

_TRACK_ID = "coalesce(nullif(track_uri, ''), track_name || '||' || coalesce(artist_name, ''))"

UNIQUE_ARTISTS_SQL = """
SELECT listener_id, CAST(count(DISTINCT artist_name) AS BIGINT) AS unique_artists
FROM plays GROUP BY listener_id
"""
UNIQUE_TRACKS_SQL = f"""
SELECT listener_id,
       CAST(count(DISTINCT CASE WHEN track_name IS NOT NULL THEN {_TRACK_ID} END) AS BIGINT) AS unique_tracks
FROM plays GROUP BY listener_id
"""
RANGE_UNIQUE_ARTISTS_SQL = f"""
SELECT listener_id,
       CAST(count(DISTINCT CASE WHEN {IN_RANGE} THEN artist_name END) AS BIGINT) AS unique_artists
FROM plays GROUP BY listener_id
"""
RANGE_UNIQUE_TRACKS_SQL = f"""
SELECT listener_id,
       CAST(count(DISTINCT CASE WHEN {IN_RANGE} AND track_name IS NOT NULL THEN {_TRACK_ID} END)
            AS BIGINT) AS unique_tracks
FROM plays GROUP BY listener_id
"""
DATE_RANGE_SQL = """
SELECT listener_id, min(ts) AS first_ts, max(ts) AS last_ts
FROM plays GROUP BY listener_id
"""
RANGE_DATE_RANGE_SQL = f"""
SELECT listener_id, min(CASE WHEN {IN_RANGE} THEN ts END) AS first_ts,
       max(CASE WHEN {IN_RANGE} THEN ts END) AS last_ts
FROM plays GROUP BY listener_id
"""


def _top_sql(names: list[str], where: str, k: int = 10) -> str:
    cols = ", ".join(names)
    notnull = " AND ".join(f"{n} IS NOT NULL" for n in names)
    order = ", ".join(f"{n} ASC" for n in names)
    return f"""
SELECT listener_id, CAST(rank AS INTEGER) AS rank, {cols}, minutes FROM (
  SELECT listener_id, {cols}, minutes,
         row_number() OVER (PARTITION BY listener_id ORDER BY minutes DESC, {order}) AS rank
  FROM (SELECT listener_id, {cols}, {_minutes('sum(ms_played)')} AS minutes
        FROM plays WHERE {notnull} AND {where} GROUP BY listener_id, {cols}))
WHERE rank <= {k}
"""


TOP_ARTISTS_SQL = _top_sql(["artist_name"], "TRUE")
TOP_TRACKS_SQL = _top_sql(["track_name", "artist_name"], "TRUE")
RANGE_TOP_ARTISTS_SQL = _top_sql(["artist_name"], IN_RANGE)
RANGE_TOP_TRACKS_SQL = _top_sql(["track_name", "artist_name"], IN_RANGE)


def _peak_sql(key: str, name: str, where: str) -> str:
    return f"""
WITH s AS (
  SELECT listener_id, {key} AS k, {_minutes('sum(ms_played)')} AS minutes
  FROM plays WHERE {where} GROUP BY listener_id, {key}),
b AS (
  SELECT listener_id, k, minutes,
         row_number() OVER (PARTITION BY listener_id ORDER BY minutes DESC, k ASC) AS rn
  FROM s WHERE k IS NOT NULL)
SELECT l.listener_id, b.k AS {name}, b.minutes
FROM (SELECT DISTINCT listener_id FROM plays) l
LEFT JOIN b ON b.listener_id = l.listener_id AND b.rn = 1
"""


PEAK_MONTH_SQL = _peak_sql("substr(ts, 1, 7)", "peak_month", "ts IS NOT NULL")
RANGE_PEAK_MONTH_SQL = _peak_sql("substr(ts, 1, 7)", "peak_month", IN_RANGE)
PEAK_YEAR_SQL = _peak_sql("substr(ts, 1, 4)", "peak_year", "ts IS NOT NULL")
PEAK_HOUR_SQL = _peak_sql(utc_hour_sql("ts"), "peak_hour", "ts IS NOT NULL")

PLAY_CALENDAR_SQL = f"""
SELECT play_id, listener_id, substr(ts, 1, 4) AS year, substr(ts, 1, 7) AS month,
       substr(ts, 6, 2) AS month_of_year, {utc_hour_sql('ts')} AS hour,
       CASE WHEN {utc_hour_sql('ts')} IS NULL THEN NULL
            WHEN {utc_hour_sql('ts')} < 6 THEN 'night'
            WHEN {utc_hour_sql('ts')} < 12 THEN 'morning'
            WHEN {utc_hour_sql('ts')} < 18 THEN 'afternoon' ELSE 'evening' END AS daypart
FROM plays
"""

STORE_STATE_SQL = f"""
SELECT listener_id, CAST(count(*) AS BIGINT) AS total_rows, max(ts) AS latest_ts_text,
       {utc_instant_sql('max(ts)')} AS latest_ts
FROM plays GROUP BY listener_id
"""
