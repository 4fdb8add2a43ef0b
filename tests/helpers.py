"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb

from conftest import rows_of

TABLES = ("plays", "uploads", "archive_members", "history_files")


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    expected, cols = duck(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(spark_rows(df), cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first: {diff}")
