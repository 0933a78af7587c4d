"""Cleaning operators: lineage tags, de-duplication, trimming, defaults, filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedstack.functions import nonfinite_to_null, parse_iso_date, strip_text


def tag_source(df: DataFrame, name: str) -> DataFrame:
    """Add the ``source_system`` lineage column."""
    return df.withColumn("source_system", F.lit(name))


def dedup_by_key(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row per key.

    The sources promise that rows sharing a key are copies, so whichever
    copy survives, the row is the same.  ``dropDuplicates`` becomes an
    aggregate on the key: copies are combined on the map side before the
    shuffle, a key with many copies never lands whole in one task, and
    columns that later steps do not use are pruned from the scan.  Keys
    whose rows differ are reported by the source validation job.
    """
    return df.dropDuplicates(list(keys))


def strip_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove leading and trailing Unicode white space from text columns."""
    return df.withColumns({c: strip_text(c) for c in cols})


def parse_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse ``yyyy-MM-dd`` text columns into dates; bad text becomes null."""
    return df.withColumns({c: parse_iso_date(c) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls (not empty strings) with per-column defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def positive(col: str):
    """Predicate: the value is a positive number (null and NaN are not)."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def filter_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is a positive number; NaN (which Spark orders
    above every number) and null drop out."""
    return df.filter(positive(col))


def finite_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """NaN and infinities become null in the given double columns."""
    return df.withColumns({c: nonfinite_to_null(c) for c in cols})


def drop_unresolved(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any of the required keys is null."""
    return df.dropna(subset=list(keys))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Empty texts and NaN as null, as files without a null of their own need it."""
    kinds = {f.name: f.dataType.typeName() for f in df.schema}
    cleaned = [
        F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string" else F.nullif(F.col(c), F.lit(float("nan"))).alias(c) if kind == "double" else F.col(c)
        for c, kind in kinds.items()
    ]
    return df.select(*cleaned)


def column_profile(df: DataFrame) -> DataFrame:
    """Filled rows and exact number of different values of every column, in one pass.

    Equal values are counted before they are shuffled, so a column with one value in
    most rows costs little.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
    counts = df.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(F.count("value").alias("n"))
    return counts.groupBy("column_name").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("filled_rows"), F.count("value").alias("distinct_values"))
