"""Approximate aggregates for data too large for exact quantiles or distincts.

``percentile_approx`` and ``approx_count_distinct`` keep a bounded sketch per
group and merge sketches across tasks, so a group holding a large share of
the rows costs the same memory as any other.  Counts stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: rank error at most about 1 / QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def grouped_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    count_name: str,
) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``group``.

    Rows with a null group or value are left out.  Each quantile is one of
    the group's values.
    """
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        group, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_per_group(
    df: DataFrame, groups: Sequence[str], value: str, out: str
) -> DataFrame:
    """Approximate number of distinct ``value`` per group (null groups left out)."""
    rows = df
    for g in groups:
        rows = rows.filter(F.col(g).isNotNull())
    return rows.groupBy(*groups).agg(
        F.approx_count_distinct(value, rsd=DISTINCT_RSD).alias(out)
    )
