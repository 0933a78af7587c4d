"""Model inputs: per-startup and per-round features, category codes, exact
medians, the repeatable train/test split and z-scores.

Statistics that a feature needs from all rows (medians, means, deviations,
year range) are computed as aggregates and applied as literals, so the
feature table itself is a plain projection of the star.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedstack.functions import exact_sum, hash_fraction
from seedstack.operators.distribution import exact_quantiles
from seedstack.operators.lookups import broadcast_if_bounded

SUCCESS_STAGES = ("Series B", "Series C", "Growth")
CATEGORY_COLUMNS = ["industry", "round_type", "investor_type", "stage", "business_model"]


def startup_features(star: DataFrame, min_raised: float = 5_000_000.0) -> DataFrame:
    """Per startup: totals of its rounds, its categories and the success label.

    ``is_successful`` is 1 for a Series B, Series C or Growth startup that
    raised more than ``min_raised`` (exactly ``min_raised`` is not enough).
    The label is built from ``total_raised``, which is also a feature.
    """
    per = star.groupBy("startup_id").agg(
        exact_sum("amount_raised").alias("total_raised"),
        F.count(F.lit(1)).alias("funding_rounds"),
        F.max("valuation").alias("max_valuation"),
        F.coalesce(F.sum("number_of_investors"), F.lit(0)).cast("long").alias("total_investors"),
        F.max("industry").alias("industry"),
        F.max("stage").alias("stage"),
        F.max("business_model").alias("business_model"),
    )
    success = F.col("stage").isin(*SUCCESS_STAGES) & (F.col("total_raised") > F.lit(min_raised))
    return per.withColumn(
        "is_successful", F.when(success, F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def category_codes(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Zero-based code of each distinct non-null value, in code-point order.

    One row per (column_name, value).  Spark compares strings by their UTF-8
    bytes, which orders them by code point; case and spaces keep values apart.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    pairs = df.select(F.inline(F.array(*values))).filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return pairs.select(
        "column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code")
    )


def encode(df: DataFrame, codes: DataFrame, column: str, out: str, code_rows: int | None) -> DataFrame:
    """Add the code of ``column`` from a category-code table as ``out`` (double)."""
    table = codes.filter(F.col("column_name") == column).select(
        F.col("value").alias(column), F.col("code").cast("double").alias(out)
    )
    return df.join(broadcast_if_bounded(table, code_rows), column, "left")


def split_column(key: str, seed: int = 42, test_fraction: float = 0.3) -> Column:
    """``test`` or ``train`` from a hash of the seed and the row's key.

    A row's split depends only on its key and the seed, never on
    partitioning or row order.
    """
    return F.when(hash_fraction("split", seed, F.col(key)) < F.lit(test_fraction), F.lit("test")).otherwise(
        F.lit("train")
    )


def holdout_split(df: DataFrame, key: str, seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    return df.select(key, split_column(key, seed, test_fraction).alias("split"))


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """The exact ``q`` quantile of the finite values, interpolating linearly."""
    return exact_quantiles(df, [], col, {"q": q}).first()["q"]


def impute_medians(star: DataFrame) -> DataFrame:
    """Missing valuation and valuation multiple filled with their exact medians."""
    v = exact_quantile(star, "valuation", 0.5)
    m = exact_quantile(star, "valuation_multiple", 0.5)
    fill_v = F.lit(v).cast("double") if v is not None else F.lit(None).cast("double")
    fill_m = F.lit(m).cast("double") if m is not None else F.lit(None).cast("double")
    return star.withColumns(
        {
            "valuation_filled": F.coalesce(F.col("valuation"), fill_v),
            "valuation_multiple_filled": F.coalesce(F.col("valuation_multiple"), fill_m),
        }
    )


FUNDING_FEATURES = [
    "employee_count", "number_of_investors", "valuation_filled", "valuation_squared",
    "valuation_log", "valuation_multiple_filled", "investors_x_employees",
    "valuation_per_investor", "valuation_per_employee", "industry_encoded", "round_encoded",
    "investor_type_encoded", "stage_encoded", "year_normalized", "quarter_encoded",
]


def funding_features(star: DataFrame) -> DataFrame:
    """The fifteen round-level features and the log target of the round-size model.

    Valuation and its multiple describe the round itself, so they leak the
    target; they are kept because the model is meant to mirror the
    dashboard's estimate, not to forecast.
    """
    imputed = impute_medians(star)
    codes = category_codes(star)
    code_rows = codes.count()
    for column, out in [
        ("industry", "industry_encoded"),
        ("round_type", "round_encoded"),
        ("investor_type", "investor_type_encoded"),
        ("stage", "stage_encoded"),
    ]:
        imputed = encode(imputed, codes, column, out, code_rows)
    years = star.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    lo = years["lo"] if years is not None and years["lo"] is not None else 0
    hi = years["hi"] if years is not None and years["hi"] is not None else 0
    v = F.col("valuation_filled")
    n = F.col("number_of_investors").cast("double")
    e = F.col("employee_count").cast("double")
    features = {
        "employee_count": e,
        "number_of_investors": n,
        "valuation_filled": v,
        "valuation_squared": v * v,
        "valuation_log": F.log1p(v),
        "valuation_multiple_filled": F.col("valuation_multiple_filled"),
        "investors_x_employees": n * e,
        "valuation_per_investor": F.try_divide(v, n + F.lit(1.0)),
        "valuation_per_employee": F.try_divide(v, e + F.lit(1.0)),
        "industry_encoded": F.col("industry_encoded"),
        "round_encoded": F.col("round_encoded"),
        "investor_type_encoded": F.col("investor_type_encoded"),
        "stage_encoded": F.col("stage_encoded"),
        "year_normalized": (F.col("year") - F.lit(lo)).cast("double") / F.lit(float(hi - lo + 1)),
        "quarter_encoded": F.col("quarter").cast("double"),
    }
    out = imputed.select(
        "funding_id",
        *[F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name) for name, expr in features.items()],
        F.log1p(F.col("amount_raised")).alias("target"),
    )
    return out


def investor_metrics(star: DataFrame) -> DataFrame:
    """Per investor name (namesakes merge): deals, amount, valuation, type and focus.

    Type and focus are the first non-null values in ascending funding_id.
    """
    named = star.filter(F.col("investor_name").isNotNull())

    def first_non_null(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("funding_id")))

    per = named.groupBy("investor_name").agg(
        F.count(F.lit(1)).alias("deal_count"),
        exact_sum("amount_raised").alias("total_invested"),
        F.avg("valuation").alias("avg_valuation"),
        first_non_null("investor_type").alias("investor_type"),
        first_non_null("investment_focus").alias("investment_focus"),
    )
    return per.withColumn(
        "avg_investment", F.try_divide(F.col("total_invested"), F.col("deal_count"))
    )


def standardize(
    fit_df: DataFrame, df: DataFrame, cols: Sequence[str], prefix: str = "z_"
) -> DataFrame:
    """Z-scores with the mean and population deviation fitted on ``fit_df``.

    A zero (or undefined) deviation divides by 1.  The statistics are one
    aggregate row, applied as literals.
    """
    stats = fit_df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
    ).first()
    out = {}
    for c in cols:
        mean = stats[f"m_{c}"] if stats is not None and stats[f"m_{c}"] is not None else 0.0
        sd = stats[f"s_{c}"] if stats is not None else None
        sd = sd if sd is not None and sd != 0 else 1.0
        out[f"{prefix}{c}"] = (F.col(c) - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(out)


INVESTOR_SEGMENT_INPUTS = ["deal_count", "total_invested", "avg_investment", "avg_valuation"]


def standardized_investor_features(metrics: DataFrame) -> DataFrame:
    """The four investor metrics, nulls as 0, z-scored over all investors."""
    filled = metrics.select(
        "investor_name",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in INVESTOR_SEGMENT_INPUTS],
    )
    z = standardize(filled, filled, INVESTOR_SEGMENT_INPUTS)
    return z.select("investor_name", *[f"z_{c}" for c in INVESTOR_SEGMENT_INPUTS])
