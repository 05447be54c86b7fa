"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["countries", "series_catalog", "observations", "series_payloads", "area_parameters", "quarterly_measures"]


def duck_rows(sql, folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def same_numbers(got, want, rel=1e-9):
    """Whether two rows of numbers agree; null only equals null."""
    return len(got) == len(want) and all(_same(a, b, rel) for a, b in zip(got, want))


def _order(r):
    return tuple((v is None, str(v)) for v in r)


def assert_same_rows(df, sql, folder, keys, rel=1e-9):
    """Same rows by key; with no key, the same multiset of rows."""
    want, cols = duck_rows(sql, folder)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    if not keys:
        assert len(got) == len(want), (len(got), len(want))
        for g, w in zip(sorted(got, key=_order), sorted(want, key=_order)):
            for c, a, b in zip(cols, g, w):
                assert _same(a, b, rel), (c, g, w)
        return len(want)
    idx = [cols.index(k) for k in keys]
    key = lambda r: tuple(r[i] for i in idx)
    got_by, want_by = {}, {}
    for r in got:
        assert key(r) not in got_by, f"key twice in result: {key(r)}"
        got_by[key(r)] = r
    for r in want:
        want_by[key(r)] = r
    missing = set(want_by) - set(got_by)
    extra = set(got_by) - set(want_by)
    assert not missing and not extra, (sorted(missing)[:5], sorted(extra)[:5])
    for k, w in want_by.items():
        g = got_by[k]
        for c, a, b in zip(cols, g, w):
            assert _same(a, b, rel), (k, c, a, b)
    return len(want)
