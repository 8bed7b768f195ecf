"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["corpus_files", "text_lines", "class_catalog", "model_lines", "prediction_lines", "doc_feed"]


def duckdb_result(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in sdf.select(*columns).collect()]
    return sorted(out, key=repr)


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    es, as_ = set(expected), set(actual)
    missing = [r for r in expected if r not in as_][:limit]
    extra = [r for r in actual if r not in es][:limit]
    return f"expected {len(expected)} rows, got {len(actual)}; missing {missing}; extra {extra}"
