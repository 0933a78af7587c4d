"""Outcome reports: how investors' holdings, accelerators and startups' rounds turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedstack.functions import exact_sum, nonfinite_to_null, strip_text
from seedstack.operators.cleaning import dedup_by_key
from seedstack.plans.common import open_warehouse
from seedstack.plans.warehouse_jobs import with_warehouse_sql
from seedstack.sources import read_source

EXITS = {
    "active": "Active",
    "exited_ipo": "Exited-IPO",
    "exited_acquisition": "Exited-Acquisition",
    "failed": "Failed",
}


def portfolio_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per investor: holdings, amount invested, current value and exit mix.

    Holdings without an investor drop out; an investor id that the investors
    table lacks keeps its row, without a name.
    """
    holdings = dedup_by_key(read_source(spark, source_dir, "portfolio_companies"), ["portfolio_id"])
    status = F.coalesce("exit_status", F.lit(""))

    def total(col: str):
        return exact_sum(F.coalesce(nonfinite_to_null(col), F.lit(0.0)))

    sums = holdings.where("investor_id IS NOT NULL").groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("holdings"),
        total("investment_amount").alias("invested_amount"),
        total("current_valuation").alias("current_value"),
        *[F.count_if(status == text).alias(name) for name, text in EXITS.items()],
        F.count_if(~status.isin(*EXITS.values())).alias("other_status"),
    )
    investors = dedup_by_key(read_source(spark, source_dir, "investors"), ["investor_id"])
    names = investors.select("investor_id", strip_text("investor_name").alias("investor_name"))
    return sums.join(names, "investor_id", "left").select("investor_id", "investor_name", *sums.columns[1:])


def accelerator_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accelerator name and year: programs, startups, funding and success rate.

    The success rate weighs each program by the startups it accepted.
    """
    programs = dedup_by_key(read_source(spark, source_dir, "accelerators"), ["accelerator_id"])
    rate = nonfinite_to_null("success_rate")
    weight = F.when(rate.isNotNull() & (F.col("startups_accepted") > 0), F.col("startups_accepted"))
    return programs.where("accelerator_name IS NOT NULL AND year IS NOT NULL").groupBy("accelerator_name", "year").agg(
        F.count(F.lit(1)).alias("programs"),
        F.sum(F.coalesce("startups_accepted", F.lit(0))).cast("long").alias("startups_accepted"),
        exact_sum(F.coalesce(nonfinite_to_null("funding_provided"), F.lit(0.0))).alias("funding_provided"),
        F.try_divide(F.sum(rate * weight), F.sum(weight)).alias("success_rate"),
    )


def funding_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between consecutive rounds of a startup, beside the median of its stage.

    The median reads a count per stage and number of days, which stays small
    however many rounds there are.
    """
    rounds = open_warehouse(spark, source_dir).funding_star.select("funding_id", "startup_id", "stage", "date")
    before = F.lag("date").over(Window.partitionBy("startup_id").orderBy("date", "funding_id"))
    gaps = rounds.withColumn("previous_date", before).where("previous_date IS NOT NULL")
    gaps = gaps.withColumn("gap_days", F.datediff("date", "previous_date"))
    counts = gaps.where("stage IS NOT NULL").groupBy("stage", "gap_days").agg(F.count(F.lit(1)).alias("n"))
    medians = counts.groupBy("stage").agg(F.percentile("gap_days", 0.5, F.col("n")).alias("stage_median_days"))
    return gaps.join(medians, "stage", "left").select(
        "funding_id", "startup_id", "stage", "date", "previous_date", "gap_days", "stage_median_days"
    )


PORTFOLIO_PERFORMANCE_SQL = r"""
WITH h AS (SELECT DISTINCT ON (portfolio_id) * FROM portfolio_companies),
i AS (SELECT DISTINCT ON (investor_id) investor_id, regexp_replace(investor_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS investor_name FROM investors)
SELECT h.investor_id, any_value(i.investor_name) AS investor_name, count(*) AS holdings,
  sum(CASE WHEN isfinite(investment_amount) THEN investment_amount::DECIMAL(20,2) ELSE 0 END)::DOUBLE AS invested_amount,
  sum(CASE WHEN isfinite(current_valuation) THEN current_valuation::DECIMAL(20,2) ELSE 0 END)::DOUBLE AS current_value,
  count(*) FILTER (exit_status = 'Active') AS active,
  count(*) FILTER (exit_status = 'Exited-IPO') AS exited_ipo,
  count(*) FILTER (exit_status = 'Exited-Acquisition') AS exited_acquisition,
  count(*) FILTER (exit_status = 'Failed') AS failed,
  count(*) FILTER (exit_status IS NULL OR exit_status NOT IN ('Active', 'Exited-IPO', 'Exited-Acquisition', 'Failed')) AS other_status
FROM h LEFT JOIN i USING (investor_id) WHERE h.investor_id IS NOT NULL GROUP BY h.investor_id"""

ACCELERATOR_OUTCOMES_SQL = """
WITH p AS (SELECT DISTINCT ON (accelerator_id) * FROM accelerators)
SELECT accelerator_name, year, count(*) AS programs,
  coalesce(sum(startups_accepted), 0)::BIGINT AS startups_accepted,
  coalesce(sum(funding_provided) FILTER (isfinite(funding_provided)), 0) AS funding_provided,
  sum(success_rate * startups_accepted) FILTER (isfinite(success_rate) AND startups_accepted > 0)
    / sum(startups_accepted) FILTER (isfinite(success_rate) AND startups_accepted > 0) AS success_rate
FROM p WHERE accelerator_name IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""

FUNDING_VELOCITY_SQL = with_warehouse_sql("""
SELECT funding_id, startup_id, stage, date, previous_date, date_diff('day', previous_date, date)::INT AS gap_days,
  CASE WHEN stage IS NOT NULL THEN median(date_diff('day', previous_date, date)) OVER (PARTITION BY stage) END AS stage_median_days
FROM (SELECT funding_id, startup_id, stage, date::DATE AS date,
        lag(date::DATE) OVER (PARTITION BY startup_id ORDER BY date, funding_id) AS previous_date FROM funding_star)
WHERE previous_date IS NOT NULL""")
