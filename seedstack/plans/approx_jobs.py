"""Approximate dashboard figures for large data: quantiles and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.operators import approx
from seedstack.plans.common import open_warehouse


def valuation_multiple_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of valuation multiple per startup stage."""
    star = open_warehouse(spark, source_dir).funding_star
    return approx.grouped_quantiles(
        star, "stage", "valuation_multiple", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], "n"
    )


def funded_startups_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct funded startups per industry and year."""
    star = open_warehouse(spark, source_dir).funding_star
    out = approx.approx_distinct_per_group(star, ["industry", "year"], "startup_id", "startups")
    return out.select("industry", F.col("year").cast("int").alias("year"), "startups")


def amount_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of round size per round type."""
    star = open_warehouse(spark, source_dir).funding_star
    return approx.grouped_quantiles(
        star, "round_type", "amount_raised", [0.5, 0.9], ["p50", "p90"], "rounds"
    )


def revenue_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of monthly revenue per industry over every report."""
    star = open_warehouse(spark, source_dir).revenue_star
    return approx.grouped_quantiles(
        star, "industry", "monthly_revenue", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], "reports"
    )
