"""Run reference SQL with DuckDB over a table folder and compare results as multisets."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ("sheet_files", "listings", "lexicon_entries", "stopword_list", "spelling_variants")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(df, con, sql: str) -> None:
    got = normalized(df.collect())
    expected = normalized(con.execute(sql).fetchall())
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
