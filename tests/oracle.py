"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter, tol: float) -> None:
    """Cancel rows that differ only by float rounding at the last compared place."""
    for row in list(missing):
        for other in list(extra):
            while missing[row] and extra[other] and _close(row, other, tol):
                missing[row] -= 1
                extra[other] -= 1
        if not missing[row]:
            del missing[row]
    for other in [o for o, n in extra.items() if n <= 0]:
        del extra[other]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df, data_dir: str, sql: str, places: int = 6):
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(tuple(_norm(x, places) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x, places) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    _pair_close(missing, extra, 2 * 10.0 ** -places)
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
