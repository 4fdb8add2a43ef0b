"""Pages survive a trip through archives, byte for byte."""

import gzip
import hashlib
import random
import re
from collections import defaultdict
from datetime import datetime

from earshot.llm.archives import page_of, read_archives, unchunk, write_archives


def made_up(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("ab<é>\r\n 漢", k=n))
    rows = [(k, f"http://x/{k}\r\n", text(rng.choice([0, 10, 900, 5000, 60_000]))) for k in range(40)]
    rows += [(100 + k, None, rows[k][2]) for k in range(0, 40, 3)] + [(200 + k, "u", rows[k][2]) for k in range(0, 40, 6)]
    return rows + [(300, "u", None), (301, "u", ""), (-7, "u", "\r\n\r\nWARC/1.1\r\n" * 200), rows[3], rows[3], (400, "u", "z" * 999), (401, "u", "z" * 999)]


def test_round_trip(spark, tmp_path):
    rows = made_up(4)
    write_archives(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int").repartition(3), f"{tmp_path}/a", segment_bytes=8000, pages_per_file=9)
    got = read_archives(spark, f"{tmp_path}/a").withColumn("page", page_of("record_id")).withColumn("origin", page_of("refers_to")).collect()
    groups = defaultdict(list)
    for key, _, html in rows:
        if len((html or "").encode()) >= 1000:
            groups[html].append(key)
    want = []
    for key, _, html in rows:
        body = (html or "").encode()
        other = max(groups.get(html, [key]))
        want.append((key, "response" if other == key else "revisit", hashlib.sha1(body).hexdigest(), None if other == key else other, len(body)))
    key = lambda r: (r[0], str(r))
    assert sorted(((r.page, r.record_type, r.payload_digest[5:], r.origin, r.full_bytes if r.payload is None else len(r.payload)) for r in got), key=key) == sorted(want, key=key)
    for r in got:
        assert r.payload is None or hashlib.sha1(r.payload).hexdigest() == r.payload_digest[5:]


def test_records_have_the_fields_that_readers_require(spark, tmp_path):
    pages = [(1, "http://x/1", "a" * 3000), (2, "http://x/2", "a" * 3000), (3, "http://x/3", "b" * 9000)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/c", segment_bytes=4000, date=datetime(2024, 5, 6, 7, 8, 9))
    seen = set()
    for path in (tmp_path / "c").glob("part-*"):
        for head in re.findall(rb"WARC/1\.1\r\n(.*?)\r\n\r\n", gzip.decompress(path.read_bytes()), re.S):
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            seen.add(fields["WARC-Type"])
            assert fields["WARC-Date"] == "2024-05-06T07:08:09Z" and fields["WARC-Record-ID"].startswith("<urn:") and int(fields["Content-Length"]) > 0
            assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
    assert seen == {"response", "revisit", "continuation"}


def test_chunks_with_extensions():
    assert unchunk(b"3;a=b\r\nabc\r\n1\r\nd\r\n0\r\n\r\n") == b"abcd"


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/b")
    assert read_archives(spark, f"{tmp_path}/b").collect() == []
