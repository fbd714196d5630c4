"""Comparison helpers: run equivalent SQL with DuckDB and compare rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("card_txn", "feed_files", "feed_lines", "prior_fact", "prior_customer_dim",
          "prior_merchant_dim")


def duck(folder, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False):
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    extra = list((cg - cw).elements())[:5]
    missing = list((cw - cg).elements())[:5]
    assert not extra and not missing, f"extra={extra} missing={missing}"
