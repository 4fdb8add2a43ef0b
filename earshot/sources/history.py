"""Split uploaded history-file bodies into one row per JSON array element.

A history file is a UTF-8 JSON array of play objects. Spark's JSON reader
cannot keep an element's position, its exact text, or the difference between
a key holding null and an absent key, and it re-serialises numbers; the
fingerprint of a play depends on all of these. So each body is split by a
small Python function run with `mapInArrow`: files are independent, each
body is read by one task, and everything after the split (hashing, ordering,
deduplication, counting) is ordinary Spark work.

Per element the function also applies the store's coercion rules, which are
defined by Python semantics: `ms_played` is converted like `int()` (a number
is truncated, text must be an integer literal, `true` is 1, anything else is
0), its raw value is kept as Python's `str()` text for the fingerprint, and
`skipped` is true only for values equal to 1, `true`, "1", "true" or "True".
"""

from __future__ import annotations

import json
import sys
from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.functions.settings import session_settings

# Ship this module's functions with each task, so executors need only the
# standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys a history entry is expected to carry (validation measures these).
EXPECTED_KEYS = (
    "ts",
    "ms_played",
    "spotify_track_uri",
    "master_metadata_track_name",
    "master_metadata_album_artist_name",
)

FILE_OK, FILE_UNPARSABLE, FILE_NOT_ARRAY = "ok", "unparsable", "not_array"

ELEMENT_SCHEMA = (
    "archive_id bigint, member_ord int, path string, n_bytes bigint, status string, n_entries int, "
    "with_uri int, without_uri int, non_objects int, "
    "entry_ord int, entry string, kind string, has_uri boolean, key_count int, "
    "ts string, track_uri string, track_name string, artist_name string, album_name string, "
    "platform string, ms_played bigint, ms_text string, skipped boolean"
)

_WS = " \t\n\r"
_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1
_SKIP_TRUE = (1, True, "1", "true", "True")


def _skip_ws(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in _WS:
        i += 1
    return i


def split_array(text: str, convert=None, out=None) -> tuple[str, list]:
    """Split a JSON document into (status, [(element text, element value)]).

    Status is `ok` for an array, `not_array` for any other valid JSON value
    and `unparsable` otherwise. Element text is exactly as it stands in the
    document, without the surrounding white space and commas. With
    `convert(value, text, start, end)`, each element is replaced by what it
    returns as soon as it is decoded, so a large body never holds all its
    decoded values at once. `out` takes the elements instead of a new list; if
    the document turns out to be broken, it holds those before the break.
    """
    decoder = json.JSONDecoder()
    n = len(text)
    i = _skip_ws(text, 0)
    if i >= n:
        return FILE_UNPARSABLE, []
    if text[i] != "[":
        try:
            _, end = decoder.raw_decode(text, i)
        except ValueError:
            return FILE_UNPARSABLE, []
        return (FILE_NOT_ARRAY if _skip_ws(text, end) == n else FILE_UNPARSABLE), []
    out = [] if out is None else out
    i = _skip_ws(text, i + 1)
    if i < n and text[i] == "]":
        i += 1
    else:
        while True:
            try:
                value, end = decoder.raw_decode(text, i)
            except ValueError:
                return FILE_UNPARSABLE, []
            out.append((text[i:end], value) if convert is None else convert(value, text, i, end))
            i = _skip_ws(text, end)
            if i < n and text[i] == ",":
                i = _skip_ws(text, i + 1)
                continue
            if i < n and text[i] == "]":
                i += 1
                break
            return FILE_UNPARSABLE, []
    if _skip_ws(text, i) != n:
        return FILE_UNPARSABLE, []
    return FILE_OK, out


def _kind(v: object) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _text(v: object) -> str | None:
    """A metadata value as text: strings as they are, other values as JSON."""
    if v is None or type(v) is str:
        return v
    return json.dumps(v, ensure_ascii=False)


def _clean(s: str | None) -> str | None:
    """Replace lone surrogates (from escapes like \\ud800), which UTF-8 cannot hold."""
    if s is None:
        return None
    return s.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


def coerce_ms_played(raw: object) -> int:
    """`int()` of the raw duration; null, junk and out-of-range values give 0."""
    if raw is None:
        return 0
    try:
        value = int(raw)
    except Exception:
        return 0
    return value if _INT64_MIN <= value <= _INT64_MAX else 0


def coerce_skipped(raw: object) -> bool:
    try:
        return raw in _SKIP_TRUE
    except Exception:
        return False


def _entry_row(value: object, escaped: bool) -> tuple:
    """(kind, has_uri, key_count, ts, uri, track, artist, album, platform, ms, ms_text, skipped).

    `escaped` says the element's text holds a backslash-u escape, which may
    decode to a lone surrogate that UTF-8 cannot hold.
    """
    if type(value) is not dict:
        return (_kind(value), False, None) + (None,) * 9
    e = value
    uri = e.get("spotify_track_uri")
    has_uri = type(uri) is str and uri != ""
    ts = e.get("ts")
    raw_ms = e.get("ms_played", "")
    row = (
        "object",
        has_uri,
        ("ts" in e) + ("ms_played" in e) + ("spotify_track_uri" in e)
        + ("master_metadata_track_name" in e) + ("master_metadata_album_artist_name" in e),
        ts if type(ts) is str else None,
        uri if has_uri else None,
        _text(e.get("master_metadata_track_name")),
        _text(e.get("master_metadata_album_artist_name")),
        _text(e.get("master_metadata_album_album_name")),
        _text(e.get("platform")),
        coerce_ms_played(e.get("ms_played")),
        raw_ms if type(raw_ms) is str else str(raw_ms),
        coerce_skipped(e.get("skipped", False)),
    )
    if escaped:
        row = tuple(_clean(v) if type(v) is str else v for v in row)
    return row


_COLUMNS = [c.split()[0] for c in ELEMENT_SCHEMA.split(", ")]
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}
_TYPES = [_ARROW[c.split()[1]] for c in ELEMENT_SCHEMA.split(", ")]
# Columns that tell of the whole body; those of an element follow.
_OF_BODY = _COLUMNS.index("entry_ord")
# Nullable pandas dtypes, so large integers never pass through float64.
_DTYPES = {
    "bigint": "Int64", "int": "Int32", "boolean": "boolean", "string": "object",
}
# Rows, and bytes of bodies, that are held as Python values at a time.
_MOST_ROWS, _MOST_BYTES = 4000, 4 << 20


def _arrays(rows: list[tuple], types: list[pa.DataType]) -> list[pa.Array]:
    return [pa.array(values, dtype) for values, dtype in zip(zip(*rows), types)]


class _Elements:
    """The converted elements of one body with their positions, and their counts.

    Most of a long body is held as Arrow columns, which are far smaller than
    Python values. With `sample`, only so many elements stay: the first and
    the last ones, an odd one more at the end.
    """

    def __init__(self, sample: int | None):
        self.n = self.with_uri = self.objects = 0
        self.packed: list[list[pa.Array]] = []
        self.rows: list[tuple] = []
        self.first = None if sample is None else sample // 2
        self.last: deque = deque(maxlen=None if sample is None else sample - sample // 2)

    def append(self, row: tuple) -> None:
        at, self.n = self.n, self.n + 1
        self.with_uri += row[2]
        self.objects += row[1] == "object"
        if self.first is not None and at >= self.first:
            self.last.append((at, *row))
            return
        self.rows.append((at, *row))
        if len(self.rows) >= _MOST_ROWS:
            self.packed.append(_arrays(self.rows, _TYPES[_OF_BODY:]))
            self.rows = []


def _split_batches(batches: Iterator[pa.RecordBatch], keep_text: bool, sample: int | None) -> Iterator[pa.RecordBatch]:
    def convert(value, text, start, end):
        escaped = text.find("\\u", start, end) != -1
        row = _entry_row(value, escaped)
        return (text[start:end] if keep_text or not row[1] else None,) + row

    rows: list[tuple] = []
    held = 0
    for batch in batches:
        # one body at a time leaves the Arrow batch
        for archive_id, member_ord, path, body in zip(*(batch.column(c) for c in ("archive_id", "member_ord", "path", "body"))):
            raw = body.as_py()
            elements = _Elements(sample)
            try:
                status, _ = split_array(raw.decode("utf-8"), convert, elements)
            except (UnicodeDecodeError, RecursionError):
                status = FILE_UNPARSABLE
            if status != FILE_OK:
                elements = _Elements(sample)
            head = (archive_id.as_py(), member_ord.as_py(), path.as_py(), len(raw), status, elements.n if status == FILE_OK else None)
            counts = (elements.with_uri, elements.objects - elements.with_uri, elements.n - elements.objects)
            rows.append(head + counts + (None,) * (len(_COLUMNS) - _OF_BODY))
            head += (None,) * len(counts)
            for columns in elements.packed:
                same = [pa.repeat(pa.scalar(v, dtype), len(columns[0])) for v, dtype in zip(head, _TYPES)]
                yield pa.record_batch(same + columns, _COLUMNS)
            rows.extend(head + row for part in (elements.rows, elements.last) for row in part)
            held += len(raw)
            if len(rows) >= _MOST_ROWS or held >= _MOST_BYTES:
                yield pa.record_batch(_arrays(rows, _TYPES), _COLUMNS)
                rows, held = [], 0
    if rows:
        yield pa.record_batch(_arrays(rows, _TYPES), _COLUMNS)


def each_body_once(history_files: DataFrame) -> DataFrame:
    """The table without repeated rows of the same archive member.

    Copies are found by their place in the files, so bodies stay where they
    are. A DataFrame that isn't read from files has no places; there the
    bodies are compared by a shuffle.
    """
    key = ["archive_id", "member_ord"]
    try:
        placed = history_files.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return history_files.dropDuplicates(key)
    repeated = placed.groupBy(*key).agg(F.count("*").alias("n"), F.min("_place").alias("_first")).filter("n > 1")
    copies = placed.select(*key, "_place").join(repeated, key).filter("_place <> _first").select("_place")
    return placed.join(copies, "_place", "left_anti").drop("_place")


def split_history_files(files: DataFrame, keep_text: bool = False, partitions: int | None = None,
                        sample: int | None = None) -> DataFrame:
    """One row per array element of each body, plus one summary row per body.

    `files` needs archive_id, member_ord, path and body. Element rows have a
    non-null `entry_ord`. The summary row (null `entry_ord`) carries the
    body's length `n_bytes`, its status, and how many elements are objects
    with a track URI, objects without one, and other values, so per-file
    counts never need the element rows. An element's text is kept if it has no
    track URI, or always with `keep_text`. Bodies are split where they are read;
    `partitions` spreads them first, for a few large files on many cores. With
    `sample`, only so many elements of a body get a row: its first and last.
    """
    src = files.select("archive_id", "member_ord", "path", "body")
    if partitions is not None:
        src = src.repartition(partitions, "archive_id", "member_ord")
    return src.mapInArrow(lambda it: _split_batches(it, keep_text, sample), ELEMENT_SCHEMA)


def few_bodies_at_a_time(spark: SparkSession) -> AbstractContextManager[None]:
    """Actions in this block hand bodies to Python about 4 MB at a time.

    Spark's own limit is 64 MB, of which a worker holds two batches at once.
    """
    return session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_MOST_BYTES)})


def elements_only(split: DataFrame) -> DataFrame:
    return split.filter(F.col("entry_ord").isNotNull())


def podcast_plays(entries: DataFrame, keep: list[str]) -> DataFrame:
    """Podcast plays among `entries`, objects without a track URI that have their text in `entry`.

    A podcast play has a non-empty string as its episode URI. Its other values
    are read as those of a track. `keep` names columns to carry along.
    """
    rows = entries.select(*keep, "entry")
    kept = [f for f in rows.schema.fields if f.name != "entry"]
    added = ("episode_uri string, episode_name string, show_name string, ts string, platform string, "
             "ms_played bigint, ms_text string, skipped boolean")
    names = [c.split()[0] for c in added.split(", ")]

    def read(text: str) -> tuple | None:
        value = json.loads(text)
        uri = value.get("spotify_episode_uri")
        if type(uri) is not str or uri == "":
            return None
        as_track = {**value, "spotify_track_uri": uri, "master_metadata_track_name": value.get("episode_name"),
                    "master_metadata_album_artist_name": value.get("episode_show_name")}
        _, _, _, ts, uri, episode, show, _, platform, ms, ms_text, skipped = _entry_row(as_track, "\\u" in text)
        return uri, episode, show, ts, platform, ms, ms_text, skipped

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read(text) for text in batch["entry"]]
            at = [k for k, row in enumerate(found) if row is not None]
            columns = zip(*(found[k] for k in at)) if at else [()] * len(names)
            out = batch.iloc[at].drop(columns="entry").reset_index(drop=True)
            for name, values, part in zip(names, columns, added.split(", ")):
                out[name] = pd.array(list(values), dtype=_DTYPES[part.split()[1]])
            yield out

    schema = T.StructType([*kept, *T.StructType.fromDDL(added).fields])
    return rows.filter(F.col("entry").contains("spotify_episode_uri") | F.col("entry").contains("\\u")).mapInPandas(run, schema)
