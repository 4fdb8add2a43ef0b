"""The timestamp parser against Python's datetime on generated texts."""

from __future__ import annotations

import calendar
import random

from pyspark.sql import functions as F

from brute_validation import parse_ts
from earshot.functions.columns import epoch_seconds, parse_instant, utc_hour


def _texts(n=3000, seed=7):
    rnd = random.Random(seed)
    out = ["", "2020", "2020-01", "2020-01-01", "2020-02-30", "2021-02-29", "2024-02-29T10:00:00Z",
           "2020/01/01 10:00:00", "2020-01-01T24:00:00Z", "2020-01-01T10:60:00Z", "2020-01-01T10:00:60Z",
           "2020-01-01T10:00", "2020-01-01 10:00:00.1234567", "2020-12-31T23:30:00-02:00",
           "1970-01-01T00:00:00+14:00", "2037-01-01T00:00:00Z", " 2020-01-01", "2020-01-01Z"]
    for _ in range(n):
        y = rnd.choice([1970, 1999, 2012, 2020, 2024, 2037])
        mo, d = rnd.randint(0, 13), rnd.randint(0, 38)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        sep = rnd.choice(["T", " ", "T", "/"])
        frac = rnd.choice(["", "", ".5", ".123", ".123456789"])
        off = rnd.choice(["", "Z", "Z", "+05:30", "-04:00", "+00:00", "-11:45"])
        base = f"{y:04d}-{mo:02d}-{d:02d}"
        if rnd.random() < 0.1:
            out.append(base)
        elif rnd.random() < 0.1:
            out.append(f"{base}{sep}{h:02d}:{mi:02d}{off}")
        else:
            out.append(f"{base}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{off}")
    return out


def test_parser_matches_python(spark):
    texts = _texts()
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    rows = df.select("ts", epoch_seconds("ts").alias("secs"), utc_hour("ts").alias("hour"),
                     F.unix_micros(parse_instant("ts")).alias("micros")).collect()
    for r in rows:
        want = parse_ts(r.ts)
        if want is None:
            assert r.secs is None and r.hour is None and r.micros is None, r.ts
        else:
            secs = calendar.timegm(want.timetuple())
            assert r.secs == secs, r.ts
            assert r.hour == want.hour, r.ts
            assert r.micros == secs * 1_000_000 + want.microsecond, r.ts
