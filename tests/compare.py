"""Compare a Spark result with a DuckDB result, as multisets of rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW = ("pos_lines", "branches", "item_master", "item_cost_history", "gl_accounts", "gl_ledger", "budget_wide")


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.4f}") for v in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when equal as multisets; otherwise a short description of the first difference."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} != {len(b)}"
    a = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"column counts differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return f"NULL mismatch: {ra} vs {rb}"
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"value mismatch: {ra} vs {rb}"
            elif x != y:
                return f"value mismatch: {x!r} != {y!r} in {ra} vs {rb}"
    return None
