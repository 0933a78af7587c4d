"""Dashboard aggregates over the funding and revenue stars.

Every aggregate groups on a low-cardinality attribute (industry, stage,
round type, country, quarter), so Spark combines rows on the map side and
shuffles one partial row per group and task; a hot group never sits whole in
one task.  Group keys are compared as exact text and null keys are left out.
Money totals are exact to the cent (:func:`seedstack.functions.exact_sum`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedstack.functions import exact_sum, quarter_label, round_half_even
from seedstack.operators.lookups import broadcast_if_bounded


def _share(col: str) -> F.Column:
    # Over the grouped result, one row per group: a handful of rows.
    return F.col(col) / F.sum(col).over(Window.partitionBy())


def _ranked(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def funding_kpis(star: DataFrame) -> DataFrame:
    """Total raised, deals, mean deal and valuation, distinct startups and investors."""
    return star.agg(
        F.coalesce(exact_sum("amount_raised"), F.lit(0.0)).alias("total_raised"),
        F.count(F.lit(1)).alias("total_deals"),
        F.avg("amount_raised").alias("avg_deal_size"),
        F.avg("valuation").alias("avg_valuation"),
        F.countDistinct("startup_id").alias("unique_startups"),
        F.countDistinct("investor_name").alias("unique_investors"),
    )


def revenue_kpis(star: DataFrame) -> DataFrame:
    """Mean monthly revenue, mean LTV/CAC and mean (always finite) runway."""
    return star.agg(
        F.avg("monthly_revenue").alias("avg_monthly_revenue"),
        F.avg("ltv_cac_ratio").alias("avg_ltv_cac"),
        F.avg("runway_months").alias("avg_runway_months"),
    )


def quarterly_funding(star: DataFrame) -> DataFrame:
    """Amount per calendar quarter with a ``2024-Q1`` label; empty quarters absent."""
    return (
        star.groupBy("year", "quarter")
        .agg(exact_sum("amount_raised").alias("total_amount"))
        .select(
            "year", "quarter", quarter_label("year", "quarter").alias("period"), "total_amount"
        )
        .orderBy("year", "quarter")
    )


def round_type_distribution(star: DataFrame) -> DataFrame:
    """Deals per round type with the type's share of all typed deals."""
    counts = (
        star.filter(F.col("round_type").isNotNull())
        .groupBy("round_type")
        .agg(F.count(F.lit(1)).alias("deals"))
    )
    return counts.select("round_type", "deals", _share("deals").alias("share")).orderBy(
        F.col("deals").desc(), "round_type"
    )


def funding_by_investor_type(star: DataFrame) -> DataFrame:
    """Amount raised per investor type of the rounds' investors."""
    return (
        star.filter(F.col("investor_type").isNotNull())
        .groupBy("investor_type")
        .agg(exact_sum("amount_raised").alias("total_amount"))
    )


def funding_by_business_model(star: DataFrame) -> DataFrame:
    """Amount raised and share per business model."""
    totals = (
        star.filter(F.col("business_model").isNotNull())
        .groupBy("business_model")
        .agg(exact_sum("amount_raised").alias("total_amount"))
    )
    return totals.select("business_model", "total_amount", _share("total_amount").alias("share"))


def valuation_multiple_by_stage(star: DataFrame) -> DataFrame:
    """Box-plot statistics of valuation multiple per startup stage.

    Quartiles interpolate between order statistics (Spark's ``percentile``);
    whiskers are the most extreme values within 1.5 IQR of the quartiles and
    outliers are counted outside them.  The rows are first folded into a
    (stage, value, count) histogram, so the big input is shuffled once, with
    map-side combining, and the quantiles are computed from the histogram.
    """
    values = star.filter(F.col("stage").isNotNull() & F.col("valuation_multiple").isNotNull())
    hist = values.groupBy("stage", F.col("valuation_multiple").alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    stats = hist.groupBy("stage").agg(
        F.sum("c").alias("n"),
        F.percentile(F.col("v"), [0.25, 0.5, 0.75], F.col("c")).alias("q"),
    ).select(
        "stage", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )
    limits = stats.withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    # One row per stage on the right; broadcast once the count proves it small.
    limits = limits.persist()
    joined = hist.join(broadcast_if_bounded(limits, limits.count()), "stage")
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    whiskers = joined.groupBy("stage").agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("c")).otherwise(F.lit(0))).cast("long").alias("outliers"),
    )
    return stats.join(whiskers, "stage").select(
        "stage", F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outliers",
    )


def top_industries(star: DataFrame, k: int = 5) -> DataFrame:
    """The k industries with the largest total raised (rounded to whole units)."""
    totals = (
        star.filter(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(exact_sum("amount_raised").alias("total"), F.count(F.lit(1)).alias("deals"))
        .select("industry", round_half_even("total", 0).alias("total_raised"), "deals")
    )
    ranked = _ranked(totals, [F.col("total_raised").desc(), F.col("industry").asc()], k)
    return ranked.select("rank", "industry", "total_raised", "deals")


def funding_by_industry(star: DataFrame, k: int = 8) -> DataFrame:
    """The k industries with the largest unrounded totals, listed smallest first."""
    totals = (
        star.filter(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(exact_sum("amount_raised").alias("total_amount"))
    )
    top = totals.orderBy(F.col("total_amount").desc(), F.col("industry").asc()).limit(k)
    order = [F.col("total_amount").asc(), F.col("industry").desc()]
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "industry",
        "total_amount",
    )


def top_countries(star: DataFrame, k: int = 5) -> DataFrame:
    """The k headquarters countries with the most funding rounds."""
    counts = (
        star.filter(F.col("headquarters_country").isNotNull())
        .groupBy("headquarters_country")
        .agg(F.count(F.lit(1)).alias("deals"))
    )
    ranked = _ranked(counts, [F.col("deals").desc(), F.col("headquarters_country").asc()], k)
    return ranked.select("rank", "headquarters_country", "deals")


def industry_quarter_trends(star: DataFrame) -> DataFrame:
    """Deals, amount, average deal and top funded stage per industry and quarter.

    The quarter is written ``Q1 2024``.  The top stage is the one whose
    rounds raised the most in that industry and quarter (ties by stage name);
    it is chosen from the (industry, quarter, stage) totals, a small table.
    ``year`` and ``quarter_number`` are kept for ordering.
    """
    rows = star.filter(F.col("industry").isNotNull())
    by_stage = rows.groupBy("industry", "year", "quarter", "stage").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.col("amount_raised").cast("decimal(20,2)")).alias("amount"),
    )
    per_group = by_stage.groupBy("industry", "year", "quarter").agg(
        F.sum("deals").alias("total_deals"),
        F.sum("amount").cast("double").alias("total_amount_invested"),
    )
    # Top stage: largest amount, then smallest stage name.
    ranked = by_stage.filter(F.col("stage").isNotNull()).withColumn(
        "_r",
        F.row_number().over(
            Window.partitionBy("industry", "year", "quarter").orderBy(
                F.col("amount").desc(), F.col("stage").asc()
            )
        ),
    )
    top = ranked.filter(F.col("_r") == 1).select(
        "industry", "year", "quarter", F.col("stage").alias("top_funded_stage")
    )
    out = per_group.join(top, ["industry", "year", "quarter"], "left")
    return out.select(
        "industry",
        quarter_label("year", "quarter", style="trend").alias("quarter"),
        F.col("total_deals").cast("int").alias("total_deals"),
        "total_amount_invested",
        round_half_even(
            F.try_divide(F.col("total_amount_invested"), F.col("total_deals")), 2
        ).alias("average_deal_size"),
        "top_funded_stage",
        "year",
        F.col("quarter").alias("quarter_number"),
    )
