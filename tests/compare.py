"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ("order_records", "seller_records", "product_records", "customer_records")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row sets (order ignored); empty when they match."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same(u, v, rel, abs_tol) for u, v in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    spark_rows = [tuple(r) for r in df.collect()]
    duck = con.execute(sql)
    names = [d[0] for d in duck.description]
    duck_rows = duck.fetchall()
    problems = []
    if [c.lower() for c in df.columns] != [n.lower() for n in names]:
        problems.append(f"columns {df.columns} != {names}")
    return problems + diff_rows(spark_rows, duck_rows, rel, abs_tol)
