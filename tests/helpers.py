"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "workbook_rows", "workbook_files"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB over the tables of ``sf_dir`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if type(a) is datetime.date or type(b) is datetime.date:
            return str(a)[:10] == str(b)[:10]
        return str(a)[:26] == str(b)[:26]
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-7, abs_=1e-6):
    """Assert two tables hold the same multiset of rows, doubles within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted((tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        ok = all(_close(x, y, rel, abs_) for x, y in zip(ra, rb))
        assert ok, f"row {i}: {ra} != {rb}"


def assert_query_matches_sql(spark_df, sf_dir: str, sql: str, **tol):
    assert_same_rows(spark_rows(spark_df), duck(sf_dir, sql), **tol)


def lines_folder(spark, path, number: int = 400) -> str:
    """A data folder with invoice lines made up for the tests: padded, quoted and missing texts, all types, each line twice."""
    lines = spark.range(number).selectExpr(
        "if(id % 5 = 0, concat('C', 1000 + id), string(1000 + id)) InvoiceNo",
        "concat('P', id % 7) StockCode",
        """element_at(array(' padded ', 'two\\nlines', 'a "quoted", text', '', null), int(id % 5) + 1) Description""",
        "if(id % 11 = 0, -1L, id % 4 + 1) Quantity",
        "timestamp_ntz'2024-01-01 09:30:00' + make_interval(0, 0, 0, int(id % 40)) InvoiceDate",
        "if(id % 13 = 0, 0.0D, id % 9 + 0.25D) UnitPrice",
        "if(id % 3 = 0, null, id % 50) CustomerID",
        "if(id % 2 = 0, 'France', 'Spain ') Country",
    )
    lines.unionAll(lines).write.parquet(f"{path}/invoice_lines.parquet")
    return str(path)
