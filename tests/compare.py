"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = [
    "startups", "funding_rounds", "revenue_metrics", "investors", "portfolio_companies",
    "market_trends", "accelerators", "economic_indicators", "competitors", "price_bars",
    "ticker_profiles", "quote_snapshots",
]


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw source registered as a view."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        # Compare to a relative precision, so sums in a different order agree.
        return float(f"{v:.{places}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, bool | int):
        return float(f"{float(v):.{places}g}")
    return v


def rows_of(records, places: int) -> list[tuple]:
    return sorted(
        (tuple(_norm(v, places) for v in r) for r in records),
        key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t),
    )


def compare(spark_df, con, sql: str, places: int = 10) -> tuple[bool, str]:
    """True when both sides hold the same rows (as multisets) and column names."""
    got_cols = spark_df.columns
    got = rows_of(spark_df.collect(), places)
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    want = rows_of(rel.fetchall(), places)
    if got_cols != want_cols:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if got == want:
        return True, f"{len(got)} rows"
    missing = [r for r in want if r not in got][:5]
    extra = [r for r in got if r not in want][:5]
    return False, f"{len(got)} vs {len(want)} rows; spark-only {extra}; sql-only {missing}"
