"""Bag-of-rows comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        return f
    if isinstance(v, (bool, np.bool_)):
        return int(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6), ""))
        elif v is None:
            out.append((0, 0, ""))
        elif isinstance(v, (int,)):
            out.append((1, float(v), ""))
        else:
            out.append((2, 0, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    return str(a) == str(b)


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel=1e-6, abs_=1e-7) -> str | None:
    """None when equal as bags of rows (column names compared case-insensitively, in order)."""
    sc = [c.lower() for c in spark_pdf.columns]
    dc = [c.lower() for c in duck_pdf.columns]
    if sc != dc:
        if sorted(sc) != sorted(dc):
            return f"columns differ: spark={sc[:12]} duck={dc[:12]}"
        duck_pdf = duck_pdf[[duck_pdf.columns[dc.index(c)] for c in sc]]
    if len(spark_pdf) != len(duck_pdf):
        return f"row count spark={len(spark_pdf)} duck={len(duck_pdf)}"
    a = [tuple(_norm(v) for v in r) for r in spark_pdf.itertuples(index=False, name=None)]
    b = [tuple(_norm(v) for v in r) for r in duck_pdf.itertuples(index=False, name=None)]
    a.sort(key=_key)
    b.sort(key=_key)
    bad = 0
    first = None
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            bad += 1
            if first is None:
                first = (ra[:8], rb[:8])
    if bad:
        return f"{bad} of {len(a)} rows differ, first spark={first[0]} duck={first[1]}"
    return None
