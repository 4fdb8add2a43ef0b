"""Build small upload tables in a folder, the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from earshot.sources.tables import HISTORY_FILES_SCHEMA, MEMBERS_SCHEMA, PLAYS_SCHEMA, UPLOADS_SCHEMA

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)
REG = 0o100644 << 16
LINK = 0o120777 << 16


def entry(ts, uri, ms, artist="Ann", track="Alpha", **extra):
    e = {"ts": ts, "platform": "android", "ms_played": ms, "master_metadata_track_name": track,
         "master_metadata_album_artist_name": artist, "master_metadata_album_album_name": "First",
         "spotify_track_uri": uri, "skipped": False}
    e.update(extra)
    return e


class Tables:
    """Accumulates uploads, listings and bodies, then writes them as Parquet."""

    def __init__(self):
        self.uploads, self.members, self.files, self.plays = [], [], [], []

    def directory(self, archive_id, listener_id, files, mode="historical_backfill", at=T0, name="history"):
        self.uploads.append((archive_id, listener_id, name, "directory", 0, None, at, mode))
        for i, (path, body) in enumerate(files):
            data = body if isinstance(body, bytes) else json.dumps(body).encode()
            self.members.append((archive_id, i, path, False, len(data), None, None, None, at))
            self.files.append((archive_id, i, path, at, data))
        return self

    def zip(self, archive_id, listener_id, members, name="export.zip", size=1000, magic="504b0304",
            mode="historical_backfill", at=T0):
        """members: (path, body or None, dict of listing overrides)."""
        self.uploads.append((archive_id, listener_id, name, "zip", size, magic, at, mode))
        for i, (path, body, over) in enumerate(members):
            data = None if body is None else (body if isinstance(body, bytes) else json.dumps(body).encode())
            is_dir = path.endswith("/")
            size_b = over.get("size", 0 if data is None else len(data))
            self.members.append((archive_id, i, path, is_dir, size_b, over.get("compressed", size_b),
                                 over.get("attr", REG), over.get("flags", 0), at))
            if data is not None and path.lower().endswith(".json") and not is_dir:
                self.files.append((archive_id, i, path, at, data))
        return self

    def write(self, spark, root=None):
        root = root or tempfile.mkdtemp(prefix="earshot-tables-")
        for name, rows, schema in (("uploads", self.uploads, UPLOADS_SCHEMA),
                                   ("archive_members", self.members, MEMBERS_SCHEMA),
                                   ("history_files", self.files, HISTORY_FILES_SCHEMA),
                                   ("plays", self.plays, PLAYS_SCHEMA)):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
        return root
