"""Reference SQL (DuckDB dialect) for the time-of-day profiles.

Each constant states, over a view named `plays`, what the matching operator
in `earshot.operators.profiles` returns. Shares are computed in the same
order of operations as the operators, from integer millisecond sums.
"""

from __future__ import annotations

from earshot.operators.stats_sql import IN_RANGE, utc_hour_sql, utc_instant_sql


def _parts(ms: str) -> str:
    return ", ".join(
        f"sum(CASE WHEN hour >= {lo} AND hour < {lo + 6} THEN {ms} ELSE 0 END) AS {name}"
        for lo, name in ((0, "n_ms"), (6, "m_ms"), (12, "a_ms"), (18, "e_ms"))
    )


def _first_max(cols: list[str]) -> str:
    top = f"greatest({', '.join(cols)})"
    names = ("night", "morning", "afternoon", "evening")
    whens = " ".join(f"WHEN {c} = {top} THEN '{n}'" for c, n in zip(cols, names))
    return f"CASE {whens} END"


_PCTS = ["night_pct", "morning_pct", "afternoon_pct", "evening_pct"]

_EXACT = f"""
p AS (SELECT listener_id, {utc_hour_sql('ts')} AS hour, ms_played FROM plays
      WHERE {utc_instant_sql('ts')} IS NOT NULL),
h AS (SELECT listener_id, hour, sum(ms_played) AS ms FROM p GROUP BY listener_id, hour),
w AS (SELECT listener_id, {_parts('ms')} FROM h GROUP BY listener_id),
s AS (SELECT listener_id, n_ms + m_ms + a_ms + e_ms AS total,
             CAST(n_ms AS DOUBLE) / 60000.0 AS n_min, CAST(m_ms AS DOUBLE) / 60000.0 AS m_min,
             CAST(a_ms AS DOUBLE) / 60000.0 AS a_min, CAST(e_ms AS DOUBLE) / 60000.0 AS e_min FROM w),
x AS (SELECT *, CAST(total AS DOUBLE) / 60000.0 AS total_min FROM s),
q AS (SELECT *,
        CASE WHEN total > 0 THEN n_min / total_min * 100.0 ELSE 0.0 END AS night_pct,
        CASE WHEN total > 0 THEN m_min / total_min * 100.0 ELSE 0.0 END AS morning_pct,
        CASE WHEN total > 0 THEN a_min / total_min * 100.0 ELSE 0.0 END AS afternoon_pct,
        CASE WHEN total > 0 THEN e_min / total_min * 100.0 ELSE 0.0 END AS evening_pct
      FROM x)"""

DAYPART_SHARES_SQL = f"""
WITH {_EXACT}
SELECT listener_id, 'night' AS daypart, n_min AS minutes_exact, night_pct AS pct FROM q
UNION ALL SELECT listener_id, 'morning', m_min, morning_pct FROM q
UNION ALL SELECT listener_id, 'afternoon', a_min, afternoon_pct FROM q
UNION ALL SELECT listener_id, 'evening', e_min, evening_pct FROM q
"""

LISTENING_PROFILE_SQL = f"""
WITH {_EXACT},
pk AS (SELECT listener_id, hour FROM (
         SELECT listener_id, hour, row_number() OVER (PARTITION BY listener_id ORDER BY ms DESC, hour) AS rn
         FROM h) WHERE rn = 1),
f AS (SELECT *, greatest({', '.join(_PCTS)}) AS top, {_first_max(_PCTS)} AS prim,
             list_sort([{', '.join(_PCTS)}], 'DESC')[2] AS second FROM q)
SELECT f.listener_id, night_pct, morning_pct, afternoon_pct, evening_pct, prim AS "primary", top AS primary_pct,
       CASE WHEN top > 40 THEN 'high' WHEN top >= 30 THEN 'moderate' ELSE 'low' END AS confidence,
       CASE WHEN top - second >= 15 THEN prim || '-heavy' ELSE 'balanced' END AS skew,
       night_pct < 10 AS very_low_night, CAST(pk.hour AS INTEGER) AS peak_hour, total_min AS total_minutes
FROM f JOIN pk ON pk.listener_id = f.listener_id
"""

RANGE_PROFILE_SQL = f"""
WITH p AS (SELECT listener_id, {utc_hour_sql('ts')} AS hour, ms_played FROM plays
           WHERE {IN_RANGE} AND {utc_instant_sql('ts')} IS NOT NULL),
h AS (SELECT listener_id, hour, CAST(trunc(CAST(sum(ms_played) AS HUGEINT) / 60000) AS BIGINT) AS m
      FROM p GROUP BY listener_id, hour),
w AS (SELECT listener_id, {_parts('m')} FROM h GROUP BY listener_id),
l AS (SELECT DISTINCT listener_id FROM plays),
s AS (SELECT l.listener_id, coalesce(n_ms + m_ms + a_ms + e_ms, 0) AS total, n_ms, m_ms, a_ms, e_ms
      FROM l LEFT JOIN w ON w.listener_id = l.listener_id),
q AS (SELECT listener_id, total,
        CASE WHEN total > 0 THEN CAST(printf('%.1f', CAST(n_ms AS DOUBLE) / CAST(total AS DOUBLE) * 100.0) AS DOUBLE) ELSE 0.0 END AS night_pct,
        CASE WHEN total > 0 THEN CAST(printf('%.1f', CAST(m_ms AS DOUBLE) / CAST(total AS DOUBLE) * 100.0) AS DOUBLE) ELSE 0.0 END AS morning_pct,
        CASE WHEN total > 0 THEN CAST(printf('%.1f', CAST(a_ms AS DOUBLE) / CAST(total AS DOUBLE) * 100.0) AS DOUBLE) ELSE 0.0 END AS afternoon_pct,
        CASE WHEN total > 0 THEN CAST(printf('%.1f', CAST(e_ms AS DOUBLE) / CAST(total AS DOUBLE) * 100.0) AS DOUBLE) ELSE 0.0 END AS evening_pct
      FROM s),
pk AS (SELECT listener_id, hour FROM (
         SELECT listener_id, hour, row_number() OVER (PARTITION BY listener_id ORDER BY m DESC, hour) AS rn
         FROM h) WHERE rn = 1)
SELECT q.listener_id, night_pct, morning_pct, afternoon_pct, evening_pct,
       CASE WHEN total > 0 THEN {_first_max(_PCTS)} ELSE 'unknown' END AS "primary",
       CASE WHEN total > 0 THEN greatest({', '.join(_PCTS)}) ELSE 0.0 END AS primary_pct,
       CASE WHEN total > 0 THEN CAST(pk.hour AS INTEGER) END AS peak_hour
FROM q LEFT JOIN pk ON pk.listener_id = q.listener_id
"""
