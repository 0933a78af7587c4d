"""Dashboard jobs: headline KPIs and the chart datasets.

The panel jobs read the raw sources and build the star they need; the
refresh job reads the loaded warehouse, computes every panel from one
funding star and writes them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedstack.operators import analytics, market
from seedstack.operators.warehouse import funding_star_from_tables, revenue_star_from_tables
from seedstack.operators.validation import WAREHOUSE_TABLE_NAMES
from seedstack.plans.common import open_warehouse, output_store, warehouse_store
from seedstack.plans.warehouse_jobs import half_even_sql, warehouse_load, with_warehouse_sql


def _funding_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).funding_star


def funding_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total raised, deal count, mean deal, mean valuation, distinct startups/investors."""
    return analytics.funding_kpis(_funding_star(spark, source_dir))


def revenue_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly revenue, mean LTV/CAC ratio and mean runway."""
    return analytics.revenue_kpis(open_warehouse(spark, source_dir).revenue_star)


def quarterly_funding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funding amount per calendar quarter."""
    return analytics.quarterly_funding(_funding_star(spark, source_dir))


def round_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals and share per round type."""
    return analytics.round_type_distribution(_funding_star(spark, source_dir))


def funding_by_investor_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount raised per investor type."""
    return analytics.funding_by_investor_type(_funding_star(spark, source_dir))


def valuation_multiple_by_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of valuation multiple per stage."""
    return analytics.valuation_multiple_by_stage(_funding_star(spark, source_dir))


def funding_by_business_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount raised and share per business model."""
    return analytics.funding_by_business_model(_funding_star(spark, source_dir))


def top_industries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five industries that raised the most."""
    return analytics.top_industries(_funding_star(spark, source_dir), k=5)


def funding_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight largest industries by total, smallest first."""
    return analytics.funding_by_industry(_funding_star(spark, source_dir), k=8)


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five countries with the most funding rounds."""
    return analytics.top_countries(_funding_star(spark, source_dir), k=5)


def industry_quarter_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals, amount, average deal and top stage per industry and quarter."""
    trends = analytics.industry_quarter_trends(_funding_star(spark, source_dir))
    return trends.drop("year", "quarter_number")


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every dashboard dataset from the loaded warehouse.

    Writes the eight panel datasets and the top-industries table as one
    versioned set and returns the row of headline KPIs.  The funding star is
    written first and every panel reads it, so the star joins run once.
    When no warehouse is loaded yet, it is loaded first.
    """
    store = warehouse_store(spark, source_dir)
    if not all(store.exists(t) for t in WAREHOUSE_TABLE_NAMES):
        warehouse_load(spark, source_dir)
    tables = {t: store.read(t) for t in WAREHOUSE_TABLE_NAMES}
    days = tables["dim_date"].count()
    out = output_store(spark, source_dir, "dashboard")
    stars = out.replace_many(
        {
            "funding_star": funding_star_from_tables(tables, days),
            "revenue_star": revenue_star_from_tables(tables, days),
        }
    )
    fstar, rstar = stars["funding_star"], stars["revenue_star"]
    panels = {
        "quarterly_funding": analytics.quarterly_funding(fstar),
        "funding_by_industry": analytics.funding_by_industry(fstar, k=8),
        "round_type_distribution": analytics.round_type_distribution(fstar),
        "funding_by_investor_type": analytics.funding_by_investor_type(fstar),
        "valuation_multiple_by_stage": analytics.valuation_multiple_by_stage(fstar),
        "top_countries": analytics.top_countries(fstar, k=5),
        "market_board": market.market_board(open_warehouse(spark, source_dir).fact_market_data),
        "funding_by_business_model": analytics.funding_by_business_model(fstar),
        "top_industries": analytics.top_industries(fstar, k=5),
    }
    # The two KPI rows are single-row aggregates; their values are scalars.
    funding = analytics.funding_kpis(fstar).collect()[0]
    revenue = analytics.revenue_kpis(rstar).collect()[0]
    headline = spark.createDataFrame(
        [{**funding.asDict(), **revenue.asDict()}],
        "total_raised double, total_deals bigint, avg_deal_size double, avg_valuation double, "
        "unique_startups bigint, unique_investors bigint, avg_monthly_revenue double, "
        "avg_ltv_cac double, avg_runway_months double",
    )
    panels["headline_kpis"] = headline
    written = out.replace_many(panels)
    return written["headline_kpis"]


# Equivalent SQL for DuckDB, over the raw sources registered as views; tests
# compare each job with it.

FUNDING_KPIS_SQL = with_warehouse_sql(
    """
SELECT coalesce(sum(amount_raised::DECIMAL(20,2))::DOUBLE, 0) AS total_raised,
       count(*)::BIGINT AS total_deals, avg(amount_raised) AS avg_deal_size,
       avg(valuation) AS avg_valuation, count(DISTINCT startup_id)::BIGINT AS unique_startups,
       count(DISTINCT investor_name)::BIGINT AS unique_investors
FROM funding_star
"""
)
REVENUE_KPIS_SQL = with_warehouse_sql(
    """
SELECT avg(monthly_revenue) AS avg_monthly_revenue, avg(ltv_cac_ratio) AS avg_ltv_cac,
       avg(runway_months) AS avg_runway_months
FROM revenue_star
"""
)
QUARTERLY_FUNDING_SQL = with_warehouse_sql(
    """
SELECT year, quarter, year || '-Q' || quarter AS period,
       sum(amount_raised::DECIMAL(20,2))::DOUBLE AS total_amount
FROM funding_star GROUP BY year, quarter
"""
)
ROUND_TYPE_DISTRIBUTION_SQL = with_warehouse_sql(
    """
SELECT round_type, count(*)::BIGINT AS deals, count(*) / sum(count(*)) OVER () AS share
FROM funding_star WHERE round_type IS NOT NULL GROUP BY round_type
"""
)
FUNDING_BY_INVESTOR_TYPE_SQL = with_warehouse_sql(
    """
SELECT investor_type, sum(amount_raised::DECIMAL(20,2))::DOUBLE AS total_amount
FROM funding_star WHERE investor_type IS NOT NULL GROUP BY investor_type
"""
)
FUNDING_BY_BUSINESS_MODEL_SQL = with_warehouse_sql(
    """
, totals AS (
  SELECT business_model, sum(amount_raised::DECIMAL(20,2))::DOUBLE AS total_amount
  FROM funding_star WHERE business_model IS NOT NULL GROUP BY business_model)
SELECT business_model, total_amount, total_amount / sum(total_amount) OVER () AS share FROM totals
"""
)
VALUATION_MULTIPLE_BY_STAGE_SQL = with_warehouse_sql(
    """
, v AS (
  SELECT stage, valuation_multiple AS x FROM funding_star
  WHERE stage IS NOT NULL AND valuation_multiple IS NOT NULL),
q AS (
  SELECT stage, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY stage),
lim AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT lim.stage, n, q1, median, q3,
       min(CASE WHEN x >= lo AND x <= hi THEN x END) AS lower_whisker,
       max(CASE WHEN x >= lo AND x <= hi THEN x END) AS upper_whisker,
       count(*) FILTER (WHERE x < lo OR x > hi)::BIGINT AS outliers
FROM lim JOIN v USING (stage)
GROUP BY lim.stage, n, q1, median, q3
"""
)
TOP_INDUSTRIES_SQL = with_warehouse_sql(
    f"""
, totals AS (
  SELECT industry, {half_even_sql('sum(amount_raised::DECIMAL(20,2))::DOUBLE', 0)} AS total_raised,
         count(*)::BIGINT AS deals
  FROM funding_star WHERE industry IS NOT NULL GROUP BY industry)
SELECT (row_number() OVER (ORDER BY total_raised DESC, industry))::INTEGER AS rank,
       industry, total_raised, deals
FROM totals ORDER BY total_raised DESC, industry LIMIT 5
"""
)
FUNDING_BY_INDUSTRY_SQL = with_warehouse_sql(
    """
, totals AS (
  SELECT industry, sum(amount_raised::DECIMAL(20,2))::DOUBLE AS total_amount
  FROM funding_star WHERE industry IS NOT NULL GROUP BY industry),
top AS (SELECT * FROM totals ORDER BY total_amount DESC, industry LIMIT 8)
SELECT (row_number() OVER (ORDER BY total_amount, industry DESC))::INTEGER AS position,
       industry, total_amount
FROM top
"""
)
TOP_COUNTRIES_SQL = with_warehouse_sql(
    """
, counts AS (
  SELECT headquarters_country, count(*)::BIGINT AS deals FROM funding_star
  WHERE headquarters_country IS NOT NULL GROUP BY headquarters_country)
SELECT (row_number() OVER (ORDER BY deals DESC, headquarters_country))::INTEGER AS rank,
       headquarters_country, deals
FROM counts ORDER BY deals DESC, headquarters_country LIMIT 5
"""
)
INDUSTRY_QUARTER_TRENDS_CTE_SQL = f"""
, by_stage AS (
  SELECT industry, year, quarter, stage, count(*) AS deals,
         sum(amount_raised::DECIMAL(20,2)) AS amount
  FROM funding_star WHERE industry IS NOT NULL GROUP BY industry, year, quarter, stage),
top_stage AS (
  SELECT industry, year, quarter, stage AS top_funded_stage FROM (
    SELECT *, row_number() OVER (PARTITION BY industry, year, quarter
                                 ORDER BY amount DESC, stage) AS r
    FROM by_stage WHERE stage IS NOT NULL) WHERE r = 1),
trends AS (
  SELECT b.industry, 'Q' || b.quarter || ' ' || b.year AS quarter,
         sum(deals)::INTEGER AS total_deals, sum(amount)::DOUBLE AS total_amount_invested,
         {half_even_sql('sum(amount)::DOUBLE / sum(deals)', 2)} AS average_deal_size,
         max(t.top_funded_stage) AS top_funded_stage, b.year, b.quarter AS quarter_number
  FROM by_stage b LEFT JOIN top_stage t USING (industry, year, quarter)
  GROUP BY b.industry, b.year, b.quarter)
"""
INDUSTRY_QUARTER_TRENDS_SQL = with_warehouse_sql(
    INDUSTRY_QUARTER_TRENDS_CTE_SQL
    + """
SELECT industry, quarter, total_deals, total_amount_invested, average_deal_size, top_funded_stage
FROM trends
"""
)
DASHBOARD_REFRESH_SQL = with_warehouse_sql(
    """
SELECT * FROM (
  SELECT coalesce(sum(amount_raised::DECIMAL(20,2))::DOUBLE, 0) AS total_raised,
         count(*)::BIGINT AS total_deals, avg(amount_raised) AS avg_deal_size,
         avg(valuation) AS avg_valuation, count(DISTINCT startup_id)::BIGINT AS unique_startups,
         count(DISTINCT investor_name)::BIGINT AS unique_investors
  FROM funding_star),
  (SELECT avg(monthly_revenue) AS avg_monthly_revenue, avg(ltv_cac_ratio) AS avg_ltv_cac,
          avg(runway_months) AS avg_runway_months FROM revenue_star)
"""
)

FUNDING_INDUSTRY_TOTALS_SQL = with_warehouse_sql(
    """
SELECT s.industry, sum(f.amount_raised::DECIMAL(20,2))::DOUBLE AS total_raised, count(*)::BIGINT AS deals
FROM funding_resolved f JOIN dim_startup s USING (startup_id)
WHERE s.industry IS NOT NULL GROUP BY s.industry
"""
)
