"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert(timezone.utc).tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, limit: int = 5) -> None:
    cols = list(spark_df.columns)
    assert [c.lower() for c in duck_df.columns] == [c.lower() for c in cols], (list(duck_df.columns), cols)
    duck_df.columns = cols
    left = rows_of(spark_df.toPandas(), cols)
    right = rows_of(duck_df, cols)
    if left != right:
        from collections import Counter
        lc, rc = Counter(left), Counter(right)
        only_l = list((lc - rc).elements())[:limit]
        only_r = list((rc - lc).elements())[:limit]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; only spark: {only_l}; only duckdb: {only_r}")
