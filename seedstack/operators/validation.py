"""Constraint checks of the raw sources and of the loaded warehouse.

Parquet files declare no keys, so the declared keys, required columns and
foreign keys are checked as queries.  Each check yields one row
``(table_name, rule, column_name, violations)``; all checks are reported,
zeros included.  Foreign-key checks first fold the child column into one
row per id (with its row count), so a hot id is combined on the map side
before the anti join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"

# Declared keys of the raw sources, in report order.
SOURCE_KEYS = [
    ("startups", "startup_id"),
    ("funding_rounds", "funding_id"),
    ("revenue_metrics", "metric_id"),
    ("investors", "investor_id"),
    ("portfolio_companies", "portfolio_id"),
    ("accelerators", "accelerator_id"),
    ("competitors", "competitor_id"),
    ("economic_indicators", "indicator_id"),
    ("market_trends", "trend_id"),
]
SOURCE_REQUIRED = [("startups", "company_name"), ("investors", "investor_name")]
SOURCE_FOREIGN_KEYS = [
    ("funding_rounds", "startup_id", "startups", "startup_id"),
    ("revenue_metrics", "startup_id", "startups", "startup_id"),
    ("portfolio_companies", "investor_id", "investors", "investor_id"),
]

RAW_TABLE_NAMES = [
    "startups", "funding_rounds", "revenue_metrics", "investors", "portfolio_companies",
    "market_trends", "accelerators", "economic_indicators", "competitors", "price_bars",
    "ticker_profiles", "quote_snapshots",
]

WAREHOUSE_TABLE_NAMES = [
    "dim_startup", "dim_investor", "dim_accelerator", "dim_date",
    "fact_funding", "fact_revenue", "fact_market_data",
]
WAREHOUSE_KEYS = [
    ("dim_startup", "startup_key"), ("dim_startup", "startup_id"),
    ("dim_investor", "investor_key"), ("dim_investor", "investor_id"),
    ("dim_accelerator", "accelerator_key"), ("dim_accelerator", "accelerator_id"),
    ("dim_date", "date_key"), ("dim_date", "date"),
    ("fact_funding", "funding_key"), ("fact_funding", "funding_id"),
    ("fact_revenue", "revenue_key"), ("fact_revenue", "metric_id"),
    ("fact_market_data", "market_key"),
]
WAREHOUSE_REQUIRED = [
    ("fact_funding", "startup_key"), ("fact_funding", "date_key"),
    ("fact_revenue", "startup_key"), ("fact_revenue", "date_key"),
]
WAREHOUSE_FOREIGN_KEYS = [
    ("fact_funding", "startup_key", "dim_startup", "startup_key"),
    ("fact_funding", "investor_key", "dim_investor", "investor_key"),
    ("fact_funding", "date_key", "dim_date", "date_key"),
    ("fact_revenue", "startup_key", "dim_startup", "startup_key"),
    ("fact_revenue", "date_key", "dim_date", "date_key"),
]


def _row(table: str, rule: str, column: str, violations) -> list:
    return [
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
    ]


def duplicate_key(df: DataFrame, table: str, col: str) -> DataFrame:
    """Rows with a non-null key minus the distinct non-null key values."""
    return df.agg(*_row(table, "duplicate_key", col, F.count(col) - F.countDistinct(col)))


def null_count(df: DataFrame, table: str, col: str) -> DataFrame:
    """Rows where a required column is null."""
    return df.agg(*_row(table, "null", col, F.count(F.lit(1)) - F.count(col)))


def orphans(child: DataFrame, table: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null id has no parent row."""
    per_id = (
        child.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("_id"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    parents = parent.select(F.col(parent_col).alias("_id")).distinct()
    missing = per_id.join(parents, "_id", "left_anti")
    return missing.agg(*_row(table, "orphan", col, F.sum("_rows")))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def source_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """All fourteen checks of the raw sources."""
    parts = [duplicate_key(sources[t], t, c) for t, c in SOURCE_KEYS]
    parts += [null_count(sources[t], t, c) for t, c in SOURCE_REQUIRED]
    parts += [
        orphans(sources[t], t, c, sources[p], pc) for t, c, p, pc in SOURCE_FOREIGN_KEYS
    ]
    return _union(parts)


def warehouse_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All twenty-two checks of the loaded warehouse; zeros for a correct load."""
    parts = [
        tables[t].agg(
            *_row(t, "duplicate_key", c, F.count(F.lit(1)) - F.countDistinct(c))
        )
        for t, c in WAREHOUSE_KEYS
    ]
    parts += [null_count(tables[t], t, c) for t, c in WAREHOUSE_REQUIRED]
    parts += [
        orphans(tables[t], t, c, tables[p], pc) for t, c, p, pc in WAREHOUSE_FOREIGN_KEYS
    ]
    return _union(parts)


class WarehouseCheckError(ValueError):
    """The freshly built warehouse breaks a declared constraint."""


def require_clean_warehouse(tables: Mapping[str, DataFrame]) -> None:
    """Raise unless every warehouse check reports zero violations."""
    bad = warehouse_violations(tables).filter(F.col("violations") > 0).collect()
    if bad:
        listed = ", ".join(
            f"{r['table_name']}.{r['column_name']} {r['rule']}={r['violations']}" for r in bad
        )
        raise WarehouseCheckError(f"warehouse checks failed: {listed}")


def table_counts(tables: Mapping[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """Row count of each table, repeated rows and rows with nulls included."""
    wanted = names if names is not None else [n for n in RAW_TABLE_NAMES if n in tables]
    return _union(
        [
            tables[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            for n in wanted
        ]
    )


def loaded_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each loaded warehouse table."""
    return table_counts(tables, [n for n in WAREHOUSE_TABLE_NAMES if n in tables])
