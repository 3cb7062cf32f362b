"""What the tests share: the test tables, DuckDB for expected results, and comparing rows."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

SHOP_TABLES = ("sale_courses", "course_shopping_cart", "course_pay", "pay_log_lines")


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


_oracles: dict[str, duckdb.DuckDBPyConnection] = {}


def oracle(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per shop table of ``folder``."""
    if folder not in _oracles:
        con = duckdb.connect()
        for t in SHOP_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _oracles[folder] = con
    return _oracles[folder]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    return v


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples: a multiset, order ignored."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r))


def assert_same_rows(df, sql: str, folder: str) -> None:
    """``df`` holds the same columns and the same bag of rows as ``sql`` over ``folder``."""
    res = oracle(folder).execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols]
    got = df.collect()
    assert len(got) == len(expected)
    assert bag(got) == bag(expected)
