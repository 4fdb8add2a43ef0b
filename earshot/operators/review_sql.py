"""Reference SQL (DuckDB dialect) for year-in-review and year-flag queries.

Each constant states, over a view named `plays`, what the matching operator
returns; the tests compare both.
"""

from __future__ import annotations

from earshot.operators.stats_sql import utc_hour_sql, utc_instant_sql

_PARSED = f"""
parsed AS (
  SELECT listener_id, CAST(substr(ts, 1, 4) AS INTEGER) AS year, substr(ts, 6, 2) AS moy,
         {utc_hour_sql('ts')} AS hour, artist_name, track_name, ms_played
  FROM plays WHERE {utc_instant_sql('ts')} IS NOT NULL)"""

_YEARS = f"""
{_PARSED},
years AS (
  SELECT listener_id, year, CAST(count(*) AS BIGINT) AS plays,
         CAST(trunc(CAST(sum(ms_played) AS HUGEINT) / 60000) AS BIGINT) AS minutes
  FROM parsed GROUP BY listener_id, year),
flagged AS (
  SELECT *, lag(minutes) OVER (PARTITION BY listener_id ORDER BY year) AS prev,
         lead(year) OVER (PARTITION BY listener_id ORDER BY year) AS next_year,
         count(*) OVER (PARTITION BY listener_id) AS n
  FROM years),
eligible AS (
  SELECT listener_id, year, plays, minutes FROM flagged
  WHERE NOT (next_year IS NULL AND n >= 2 AND 2 * minutes < prev))"""

REVIEW_YEARS_SQL = f"""
WITH {_YEARS}
SELECT listener_id, year, plays, minutes,
       year = max(year) OVER (PARTITION BY listener_id) AS is_default
FROM eligible
"""


def _review_top_sql(names: list[str], k: int = 5) -> str:
    cols = ", ".join(names)
    notnull = " AND ".join(f"{n} IS NOT NULL" for n in names)
    order = ", ".join(f"{n}" for n in names)
    return f"""
WITH {_YEARS},
sums AS (
  SELECT listener_id, year, {cols},
         CAST(trunc(CAST(sum(ms_played) AS HUGEINT) / 60000) AS BIGINT) AS minutes
  FROM parsed WHERE {notnull} GROUP BY listener_id, year, {cols}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id, year ORDER BY minutes DESC, {order}) AS rank
  FROM sums)
SELECT r.listener_id, r.year, CAST(r.rank AS INTEGER) AS rank, {', '.join('r.' + n for n in names)}, r.minutes
FROM ranked r JOIN eligible e ON e.listener_id = r.listener_id AND e.year = r.year
WHERE r.rank <= {k}
"""


REVIEW_TOP_ARTISTS_SQL = _review_top_sql(["artist_name"])
REVIEW_TOP_TRACKS_SQL = _review_top_sql(["track_name", "artist_name"])


def _peak(dim: str) -> str:
    return f"""
  SELECT listener_id, year, {dim} AS v,
         row_number() OVER (PARTITION BY listener_id, year
                            ORDER BY CAST(trunc(CAST(sum(ms_played) AS HUGEINT) / 60000) AS BIGINT) DESC, {dim}) AS rn
  FROM parsed GROUP BY listener_id, year, {dim}"""


REVIEW_PEAKS_SQL = f"""
WITH {_YEARS},
pm AS ({_peak('moy')}),
ph AS ({_peak('hour')})
SELECT e.listener_id, e.year, pm.v AS peak_month, CAST(ph.v AS INTEGER) AS peak_hour
FROM eligible e
JOIN pm ON pm.listener_id = e.listener_id AND pm.year = e.year AND pm.rn = 1
JOIN ph ON ph.listener_id = e.listener_id AND ph.year = e.year AND ph.rn = 1
"""

YEAR_QUALITY_SQL = f"""
WITH {_YEARS},
f AS (
  SELECT *, max(minutes) OVER (PARTITION BY listener_id) AS maxm,
         row_number() OVER (PARTITION BY listener_id ORDER BY year) = 1 AS baseline,
         (next_year IS NULL AND n >= 2 AND 2 * minutes < prev) AS partial
  FROM flagged)
SELECT listener_id, year, plays, minutes, baseline, partial,
       (NOT partial AND 20 * minutes >= maxm) AS kept,
       (NOT baseline AND prev < 500) AS low_signal,
       (NOT partial AND 20 * minutes >= maxm AND NOT baseline AND NOT (prev < 500)) AS stable
FROM f
"""

_KEPT = f"""
{_YEARS},
f AS (
  SELECT *, max(minutes) OVER (PARTITION BY listener_id) AS maxm,
         row_number() OVER (PARTITION BY listener_id ORDER BY year) = 1 AS baseline,
         coalesce(next_year IS NULL AND n >= 2 AND 2 * minutes < prev, false) AS partial
  FROM flagged),
k AS (
  SELECT *, (NOT partial AND 20 * minutes >= maxm) AS kept, coalesce(NOT baseline AND prev < 500, false) AS low_signal
  FROM f),
e AS (SELECT listener_id, count(*) FILTER (WHERE kept) >= 2 AS enough FROM k GROUP BY listener_id)"""

YEAR_OVER_YEAR_SQL = f"""
WITH {_KEPT}
SELECT k.listener_id, k.year,
       CASE WHEN e.enough AND NOT k.baseline THEN k.minutes - k.prev END AS change_minutes,
       CASE WHEN e.enough AND NOT k.baseline AND NOT k.low_signal AND k.prev <> 0
            THEN CAST(printf('%.1f', (k.minutes - k.prev) / k.prev * 100) AS DOUBLE) END AS change_pct
FROM k JOIN e ON e.listener_id = k.listener_id
"""

TREND_EXTREMES_SQL = f"""
WITH {_KEPT},
pool AS (SELECT k.* FROM k JOIN e ON e.listener_id = k.listener_id WHERE k.kept OR NOT e.enough),
r AS (SELECT listener_id, year,
             row_number() OVER (PARTITION BY listener_id ORDER BY minutes DESC, year) AS hi,
             row_number() OVER (PARTITION BY listener_id ORDER BY minutes ASC, year) AS lo
      FROM pool)
SELECT listener_id, max(CASE WHEN hi = 1 THEN year END) AS peak_year, max(CASE WHEN lo = 1 THEN year END) AS lowest_year
FROM r GROUP BY listener_id
"""

TREND_DIRECTION_SQL = f"""
WITH {_KEPT},
st AS (SELECT listener_id, maxm, minutes - lag(minutes) OVER (PARTITION BY listener_id ORDER BY year) AS d
       FROM k WHERE kept AND NOT baseline AND NOT low_signal),
a AS (SELECT listener_id, count(d) AS n_d, count(*) FILTER (WHERE d > 0) AS n_pos,
             count(*) FILTER (WHERE d < 0) AS n_neg, count(*) FILTER (WHERE 20 * abs(d) < maxm) AS n_small
      FROM st GROUP BY listener_id),
l AS (SELECT DISTINCT listener_id FROM plays)
SELECT l.listener_id,
       CASE WHEN NOT coalesce(e.enough, false) THEN 'stable'
            WHEN coalesce(a.n_pos = a.n_d, true) THEN 'increasing'
            WHEN a.n_neg = a.n_d THEN 'decreasing'
            WHEN a.n_small = a.n_d THEN 'stable'
            ELSE 'volatile' END AS trend
FROM l LEFT JOIN e ON e.listener_id = l.listener_id LEFT JOIN a ON a.listener_id = l.listener_id
"""

YEARLY_MINUTES_SQL = f"""
WITH {_YEARS}
SELECT listener_id, year, minutes FROM years ORDER BY listener_id, year
"""
