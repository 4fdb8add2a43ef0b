"""A sequential validation of every upload, as a brute-force check of the Spark report."""

from __future__ import annotations

import datetime as dt
import json
import re

KEYS = ("ts", "ms_played", "spotify_track_uri", "master_metadata_track_name", "master_metadata_album_artist_name")
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$")


def parse_ts(v):
    if not isinstance(v, str):
        return None
    m = TS.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int((frac or ".0")[1:7].ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = -1 if off[0] == "-" else 1
        t -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t
