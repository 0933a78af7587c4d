"""Incremental source updates: appends with continuing ids, insert-if-absent
merges, the newest report per key, and roll-forward of monthly metrics.

All of them are lazy plans over the target and the batch: the existing rows
pass through unchanged, and only scalars (the current maximum id or the row
count) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedstack.functions import parse_iso_date, prefixed_id, round_half_even
from seedstack.operators.keys import with_dense_key

# Growth of one month in the roll-forward, and the figures of a startup that
# has no report yet.
REVENUE_GROWTH = 1.10
CUSTOMER_GROWTH = 1.05
BURN_GROWTH = 1.02
DEFAULT_REVENUE = 50000.0
DEFAULT_CUSTOMERS = 100
DEFAULT_BURN = 100000.0
# Metrics the roll-forward does not grow; every new report takes them.
STEADY_METRICS = {"churn_rate": 5.0, "customer_acquisition_cost": 200.0, "lifetime_value": 2000.0}


def _max_value(df: DataFrame, col: str) -> int:
    row = df.agg(F.max(col).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


def with_next_ids(target: DataFrame, batch: DataFrame, id_col: str, order_col: str | None = None) -> DataFrame:
    """``batch`` with ids max(target id) + 1, + 2, ... in ``order_col`` order."""
    numbered = with_dense_key(batch, order_col or id_col, "_n")
    return numbered.withColumn(id_col, (F.col("_n") + F.lit(_max_value(target, id_col))).cast("long")).drop("_n")


def with_next_prefixed_ids(target: DataFrame, batch: DataFrame, id_col: str, prefix: str, width: int) -> DataFrame:
    """``batch`` with ids ``prefix`` + (n + i - 1), n = target row count, zero-padded to ``width``."""
    numbered = with_dense_key(batch, id_col, "_n")
    return numbered.withColumn(id_col, prefixed_id(F.col("_n") + F.lit(target.count() - 1), prefix, width)).drop("_n")


def append_with_ids(
    target: DataFrame, batch: DataFrame, id_col: str, order_col: str, old_id_col: str | None = None
) -> DataFrame:
    """Append ``batch`` with ids max(target id) + 1, + 2, ... in ``order_col`` order.

    Target rows are unchanged.  With ``old_id_col`` the batch keeps its
    previous id in that column (null for target rows).
    """
    if old_id_col is not None:
        batch = batch.withColumn(old_id_col, F.col(id_col))
        target = target.withColumn(old_id_col, F.lit(None).cast("long"))
    return target.unionByName(with_next_ids(target, batch, id_col, order_col).select(*target.columns))


def append_with_prefixed_ids(
    target: DataFrame, batch: DataFrame, id_col: str, prefix: str, width: int
) -> DataFrame:
    """Append ``batch`` with ids ``prefix`` + (n + i - 1), n = target row count.

    Numbers are zero-padded to at least ``width`` digits.  Target rows,
    repeats included, pass through unchanged.
    """
    return target.unionByName(with_next_prefixed_ids(target, batch, id_col, prefix, width).select(*target.columns))


def insert_missing(
    target: DataFrame,
    candidates: DataFrame,
    keys: list[str],
    id_col: str,
    order: list[Column | str],
) -> DataFrame:
    """Add each candidate whose key occurs in no target row; never change a target row.

    New rows take ids max(target id) + 1, + 2, ... in ``order``.  Running it
    again on its own output with the same candidates adds nothing.
    """
    present = target.select(*keys).distinct()
    fresh = candidates.join(present, keys, "left_anti")
    start = _max_value(target, id_col)
    known = fresh.count()
    numbered = with_dense_key(fresh, order, "_n", known_rows=known)
    new_rows = numbered.withColumn(id_col, (F.col("_n") + F.lit(start)).cast("long"))
    return target.unionByName(new_rows.select(*target.columns))


def latest_per_key(
    df: DataFrame, key: str, order: list[str], cols: list[str] | None = None
) -> DataFrame:
    """The row with the largest ``order`` values per ``key``.

    An aggregate (``max_by``) rather than a ranking window, so a key with a
    large share of all rows is folded on the map side instead of being
    sorted in one task.
    """
    cols = cols if cols is not None else [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_row")
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_revenue(revenue: DataFrame) -> DataFrame:
    """Newest revenue report per startup: latest valid date, then largest metric_id."""
    valid = revenue.withColumn("reporting_date", parse_iso_date("reporting_date")).filter(
        F.col("startup_id").isNotNull() & F.col("reporting_date").isNotNull()
    )
    cols = [
        "metric_id", "reporting_date", "monthly_revenue", "customer_count", "churn_rate",
        "customer_acquisition_cost", "lifetime_value", "burn_rate",
    ]
    latest = latest_per_key(valid, "startup_id", ["reporting_date", "metric_id"], cols)
    return latest.select("startup_id", *cols)


def _grow(revenue: Column, customers: Column, burn: Column) -> tuple[Column, Column, Column]:
    return (
        round_half_even(revenue * F.lit(REVENUE_GROWTH), 2),
        (customers * F.lit(CUSTOMER_GROWTH)).cast("int"),
        round_half_even(burn * F.lit(BURN_GROWTH), 2),
    )


def _first_step() -> tuple[Column, Column, Column, Column]:
    has = F.col("_has_latest")
    grown = _grow(F.col("monthly_revenue"), F.col("customer_count"), F.col("burn_rate"))
    revenue = F.when(has, grown[0]).otherwise(F.lit(DEFAULT_REVENUE))
    customers = F.when(has, grown[1]).otherwise(F.lit(DEFAULT_CUSTOMERS))
    burn = F.when(has, grown[2]).otherwise(F.lit(DEFAULT_BURN))
    return revenue, customers, burn, has


def _with_latest(startups: DataFrame, latest: DataFrame) -> DataFrame:
    ids = startups.select("startup_id").distinct()
    base = latest.select("startup_id", "monthly_revenue", "customer_count", "burn_rate").withColumn(
        "_has_latest", F.lit(True)
    )
    return ids.join(base, "startup_id", "left").withColumn(
        "_has_latest", F.coalesce(F.col("_has_latest"), F.lit(False))
    )


def roll_forward(
    startups: DataFrame,
    revenue: DataFrame,
    as_of: dt.date,
    steady: Mapping[str, float] = STEADY_METRICS,
) -> DataFrame:
    """One new monthly report per startup, grown from its latest report.

    Revenue and burn grow by fixed factors (2 places, half to even),
    customers by a factor truncated toward zero; a startup without a report
    takes the default figures.  New metric ids continue from the largest
    existing one, in ascending startup_id.
    """
    latest = latest_revenue(revenue)
    base = _with_latest(startups, latest)
    revenue_1, customers_1, burn_1, _ = _first_step()
    rows = base.select(
        "startup_id",
        F.lit(as_of.isoformat()).alias("reporting_date"),
        revenue_1.alias("monthly_revenue"),
        customers_1.cast("int").alias("customer_count"),
        *[F.lit(float(v)).alias(k) for k, v in steady.items()],
        burn_1.alias("burn_rate"),
    )
    start = _max_value(revenue, "metric_id")
    numbered = with_dense_key(rows, "startup_id", "_n", bounds_from=startups)
    out = numbered.withColumn("metric_id", (F.col("_n") + F.lit(start)).cast("long"))
    return out.select(
        "metric_id", "startup_id", "reporting_date", "monthly_revenue", "customer_count",
        "churn_rate", "customer_acquisition_cost", "lifetime_value", "burn_rate",
    )


def month_starts_after(month: dt.date, steps: int) -> list[dt.date]:
    """First days of the ``steps`` months after ``month``'s month."""
    out = []
    y, m = month.year, month.month
    for _ in range(steps):
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(y, m, 1))
    return out


def project_revenue(
    startups: DataFrame, revenue: DataFrame, last_month: dt.date, steps: int = 6
) -> DataFrame:
    """Apply the monthly roll-forward ``steps`` times, one row per startup and step.

    Each step grows the previous step's rounded figures; step 1 of a startup
    without history holds the defaults.  The steps are column expressions
    over one row per startup, exploded at the end, so nothing iterates over
    data on the driver.
    """
    base = _with_latest(startups, latest_revenue(revenue))
    revenue_s, customers_s, burn_s, _ = _first_step()
    dates = month_starts_after(last_month, steps)
    structs = []
    for step, day in enumerate(dates, start=1):
        if step > 1:
            revenue_s, customers_s, burn_s = _grow(revenue_s, customers_s, burn_s)
        structs.append(
            F.struct(
                F.lit(step).alias("step"),
                F.lit(day.isoformat()).alias("reporting_date"),
                revenue_s.alias("monthly_revenue"),
                customers_s.cast("int").alias("customer_count"),
                burn_s.alias("burn_rate"),
            )
        )
    exploded = base.select("startup_id", F.explode(F.array(*structs)).alias("p"))
    return exploded.select("startup_id", "p.*")


def date_falls_on(text: Column, day: dt.date) -> Column:
    """The text is ``day`` as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``."""
    iso = day.isoformat()
    return (text == F.lit(iso)) | (
        text.startswith(iso + " ") & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    )


def month_reading_if_absent(
    indicators: DataFrame, reading: DataFrame, as_of: dt.date, id_prefix: str = "IND", width: int = 4
) -> DataFrame:
    """``reading`` dated the first of ``as_of``'s month, or no row if that day has one."""
    first = as_of.replace(day=1)
    taken = indicators.filter(date_falls_on(F.col("date"), first)).select(
        F.lit(first.isoformat()).alias("date")
    ).distinct()
    new_row = reading.withColumns(
        {
            "date": F.lit(first.isoformat()),
            "indicator_id": prefixed_id(F.lit(indicators.count()), id_prefix, width),
        }
    )
    return new_row.join(taken, "date", "left_anti").select(*indicators.columns)


def append_month_if_absent(
    indicators: DataFrame, reading: DataFrame, as_of: dt.date, id_prefix: str = "IND", width: int = 4
) -> DataFrame:
    """Add ``reading`` dated the first of ``as_of``'s month unless that day has one.

    The new id is ``id_prefix`` and the row count, zero-padded.  Dates are
    compared as days, so a reading stored with a time of day counts, and a
    second run adds nothing.
    """
    return indicators.unionByName(month_reading_if_absent(indicators, reading, as_of, id_prefix, width))


def newest_ids(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """The ``n`` highest distinct ids with rank 1 for the highest."""
    top = df.select(id_col).distinct().orderBy(F.col(id_col).desc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col(id_col).desc())).cast("int").alias("rank"), id_col
    )
