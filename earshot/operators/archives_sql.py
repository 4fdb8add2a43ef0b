"""Reference SQL (DuckDB dialect) for the archive listing and store repair.

Each constant states, over views named after the tables, what the matching
job returns; the tests compare both.
"""

from __future__ import annotations

from earshot.operators.archives import ACCOUNT_EXPORT_MARKERS

_FILES = """
m AS (SELECT DISTINCT am.archive_id, am.member_ord, am.path, am.is_dir, am.size_bytes, u.kind
      FROM archive_members am JOIN uploads u ON u.archive_id = am.archive_id),
f AS (SELECT * FROM m
      WHERE NOT is_dir AND lower(replace(path, '\\', '/')) LIKE '%.json'
        AND (kind <> 'directory' OR strpos(path, '/') = 0))"""

ARCHIVE_MANIFEST_SQL = f"""
WITH {_FILES}
SELECT archive_id, member_ord,
       CAST(row_number() OVER (PARTITION BY archive_id
                               ORDER BY CASE WHEN kind = 'directory' THEN path END NULLS LAST, member_ord) - 1
            AS INTEGER) AS file_ord,
       path, regexp_extract(replace(path, '\\', '/'), '[^/]*$') AS name, size_bytes,
       CAST(count(*) OVER (PARTITION BY archive_id) AS INTEGER) AS n_files
FROM f
"""

_MARKERS = ", ".join(f"'{m}'" for m in ACCOUNT_EXPORT_MARKERS)

DETECT_EXPORT_TYPE_SQL = f"""
WITH {_FILES},
n AS (SELECT archive_id, lower(regexp_extract(replace(path, '\\', '/'), '[^/]*$')) AS lname FROM f)
SELECT archive_id,
       coalesce(list_sort(list_distinct(list(lname) FILTER (WHERE lname IN ({_MARKERS})))),
                CAST([] AS VARCHAR[])) AS markers,
       CASE WHEN count(*) FILTER (WHERE lname IN ({_MARKERS})) > 0 THEN 'account_info_export'
            ELSE 'extended_streaming_history_archive' END AS export_type
FROM n GROUP BY archive_id
"""

REPAIR_STORE_DUPLICATES_SQL = """
SELECT play_id, listener_id, ts, track_uri, track_name, artist_name, album_name, ms_played, platform, skipped, hash
FROM (SELECT *, row_number() OVER (PARTITION BY listener_id, hash ORDER BY play_id) AS rn FROM plays)
WHERE rn = 1
"""
