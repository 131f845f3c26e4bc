"""Comparison of Spark results with DuckDB results."""

import datetime
import math


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns is None:
        return names, rows
    idx = [names.index(c) for c in columns]
    return columns, [tuple(r[i] for i in idx) for r in rows]


def assert_same_rows(spark_df, con, sql, places=6, ordered=False):
    """Spark and DuckDB return the same multiset (or sequence) of rows, same column names."""
    names, duck_rows = rows_of_duck(con, sql)
    assert list(spark_df.columns) == list(names), (spark_df.columns, names)
    got = [tuple(_norm(v, places) for v in r) for r in rows_of_spark(spark_df)]
    want = [tuple(_norm(v, places) for v in r) for r in duck_rows]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
