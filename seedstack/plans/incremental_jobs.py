"""Incremental jobs: keep the raw sources growing between full loads.

The updates append new rows with ids that continue from the current ones
and insert rows that are missing, never rewriting existing rows, so each can
be rerun safely.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack import settings
from seedstack.operators import analytics, incremental
from seedstack.plans.common import open_warehouse, output_store
from seedstack.plans.warehouse_jobs import half_even_sql, iso_date_sql, with_warehouse_sql
from seedstack.plans.dashboard_jobs import INDUSTRY_QUARTER_TRENDS_CTE_SQL
from seedstack.operators.warehouse import Warehouse
from seedstack.functions import parse_iso_date
from seedstack.sources import read_source, schemas
from seedstack.sources.store import TableStore, run_concurrently
from seedstack.sources.tables import read_csv, write_csv

# The month whose first day dates the next monthly report.
ROLL_FORWARD_MONTH = dt.date(2026, 7, 1)
# The last reported month before a projection.
PROJECTION_LAST_MONTH = dt.date(2026, 6, 1)
# Sources that periodic updates add to, with their numeric ids.
GROWING = {
    "startups": "startup_id", "funding_rounds": "funding_id", "revenue_metrics": "metric_id", "investors": "investor_id",
    "market_trends": "trend_id", "competitors": None, "economic_indicators": None,
}
GROWTH_LOG = "growth_log"
TRACKED_INDUSTRIES = ["FinTech", "HealthTech", "EdTech", "E-commerce", "SaaS", "AI/ML", "CleanTech", "FoodTech"]


def sources_store(spark: SparkSession, source_dir: str):
    """The growing copy of the raw sources: the originals plus appended rows."""
    return output_store(spark, source_dir, "sources")


def merge_trends(market_trends: DataFrame, funding_star: DataFrame) -> DataFrame:
    """Insert derived industry-quarter trends that market_trends lacks."""
    candidates = analytics.industry_quarter_trends(funding_star)
    order = [F.col("year"), F.col("quarter_number"), F.col("industry")]
    return incremental.insert_missing(
        market_trends, candidates, ["industry", "quarter"], "trend_id", order
    )


def market_trends_insert_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge derived trends into market_trends, inserting only absent pairs.

    Writes the merged table; rerunning on the merged table adds nothing.
    """
    wh = open_warehouse(spark, source_dir)
    merged = merge_trends(wh.source("market_trends"), wh.funding_star)
    store = sources_store(spark, source_dir)
    return store.replace("market_trends", merged)


def latest_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest revenue report per startup."""
    return incremental.latest_revenue(read_source(spark, source_dir, "revenue_metrics"))


def revenue_roll_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append one new monthly report per startup to revenue_metrics.

    Returns the month's new reports.  A startup that already has a report
    for the month in the growing table is not appended again, so a rerun
    adds nothing.
    """
    revenue = read_source(spark, source_dir, "revenue_metrics")
    rows = incremental.roll_forward(
        read_source(spark, source_dir, "startups"), revenue, ROLL_FORWARD_MONTH
    ).select(*schemas.columns(schemas.REVENUE_METRICS))
    store = sources_store(spark, source_dir)
    if not store.exists("revenue_metrics"):
        store.register("revenue_metrics", f"{source_dir.rstrip('/')}/revenue_metrics.parquet")
    month = ROLL_FORWARD_MONTH.isoformat()
    present = (
        store.read("revenue_metrics", schemas.REVENUE_METRICS)
        .filter(F.col("reporting_date") == F.lit(month))
        .select("startup_id", "reporting_date")
        .distinct()
    )
    fresh = rows.join(present, ["startup_id", "reporting_date"], "left_anti")
    if not fresh.isEmpty():
        # The growing table may hold ids that the raw table lacks.
        last = F.coalesce(F.max("metric_id"), F.lit(0)).alias("last")
        ahead = store.read("revenue_metrics", schemas.REVENUE_METRICS).agg(last).first()["last"]
        ahead -= revenue.agg(last).first()["last"]
        store.append("revenue_metrics", fresh.withColumn("metric_id", F.col("metric_id") + F.lit(ahead)))
    return rows


def revenue_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six monthly roll-forward steps per startup."""
    return incremental.project_revenue(
        read_source(spark, source_dir, "startups"),
        read_source(spark, source_dir, "revenue_metrics"),
        PROJECTION_LAST_MONTH,
        steps=6,
    )


def newest_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest startup ids."""
    return incremental.newest_ids(read_source(spark, source_dir, "startups"), "startup_id", 5)


def insert_missing_indicator(
    indicators: DataFrame, reading: DataFrame, as_of: dt.date = settings.SOURCE_UPDATE_AS_OF
) -> DataFrame:
    """This month's indicator reading, added only when the month has none."""
    return incremental.append_month_if_absent(indicators, reading, as_of)


# Equivalent SQL for DuckDB, over the raw sources registered as views; tests
# compare each job with it.

MARKET_TRENDS_INSERT_MISSING_SQL = with_warehouse_sql(
    INDUSTRY_QUARTER_TRENDS_CTE_SQL
    + """
, fresh AS (
  SELECT t.* FROM trends t
  WHERE NOT EXISTS (SELECT 1 FROM market_trends m WHERE m.industry = t.industry AND m.quarter = t.quarter))
SELECT trend_id, industry, quarter, total_deals, total_amount_invested, average_deal_size, top_funded_stage
FROM market_trends
UNION ALL
SELECT (SELECT coalesce(max(trend_id), 0) FROM market_trends)
         + row_number() OVER (ORDER BY year, quarter_number, industry),
       industry, quarter, total_deals, total_amount_invested, average_deal_size, top_funded_stage
FROM fresh
"""
)

LATEST_REVENUE_CTE_SQL = f"""
latest_revenue AS (
  SELECT startup_id, metric_id, d AS reporting_date, monthly_revenue, customer_count, churn_rate,
         customer_acquisition_cost, lifetime_value, burn_rate
  FROM (SELECT *, row_number() OVER (PARTITION BY startup_id ORDER BY d DESC, metric_id DESC) AS r
        FROM (SELECT *, {iso_date_sql('reporting_date')} AS d FROM revenue_metrics)
        WHERE startup_id IS NOT NULL AND d IS NOT NULL)
  WHERE r = 1)
"""
LATEST_REVENUE_SQL = f"WITH {LATEST_REVENUE_CTE_SQL.strip()}\nSELECT * FROM latest_revenue\n"

REVENUE_ROLL_FORWARD_SQL = f"""WITH {LATEST_REVENUE_CTE_SQL.strip()},
ids AS (SELECT DISTINCT startup_id FROM startups)
SELECT (SELECT max(metric_id) FROM revenue_metrics) + row_number() OVER (ORDER BY i.startup_id) AS metric_id,
       i.startup_id, '2026-07-01' AS reporting_date,
       CASE WHEN l.startup_id IS NULL THEN 50000.0 ELSE {half_even_sql('l.monthly_revenue * 1.10', 2)} END
         AS monthly_revenue,
       CASE WHEN l.startup_id IS NULL THEN 100 ELSE trunc(l.customer_count * 1.05)::INTEGER END
         AS customer_count,
       5.0 AS churn_rate, 200.0 AS customer_acquisition_cost, 2000.0 AS lifetime_value,
       CASE WHEN l.startup_id IS NULL THEN 100000.0 ELSE {half_even_sql('l.burn_rate * 1.02', 2)} END
         AS burn_rate
FROM ids i LEFT JOIN latest_revenue l USING (startup_id)
"""

REVENUE_PROJECTION_SQL = f"""WITH RECURSIVE {LATEST_REVENUE_CTE_SQL.strip()},
ids AS (SELECT DISTINCT startup_id FROM startups),
steps AS (
  SELECT i.startup_id, 1 AS step,
         CASE WHEN l.startup_id IS NULL THEN 50000.0 ELSE {half_even_sql('l.monthly_revenue * 1.10', 2)} END AS r,
         CASE WHEN l.startup_id IS NULL THEN 100 ELSE trunc(l.customer_count * 1.05)::INTEGER END AS c,
         CASE WHEN l.startup_id IS NULL THEN 100000.0 ELSE {half_even_sql('l.burn_rate * 1.02', 2)} END AS b
  FROM ids i LEFT JOIN latest_revenue l USING (startup_id)
  UNION ALL
  SELECT startup_id, step + 1, {half_even_sql('r * 1.10', 2)}, trunc(c * 1.05)::INTEGER,
         {half_even_sql('b * 1.02', 2)}
  FROM steps WHERE step < 6)
SELECT startup_id, step, strftime(DATE '2026-06-01' + to_months(step), '%Y-%m-%d') AS reporting_date,
       r AS monthly_revenue, c AS customer_count, b AS burn_rate
FROM steps
"""

NEWEST_IDS_SQL = """
SELECT (row_number() OVER (ORDER BY startup_id DESC))::INTEGER AS rank, startup_id
FROM (SELECT DISTINCT startup_id FROM startups) ORDER BY startup_id DESC LIMIT 5
"""


def append_startups(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch of new startups with ids after the current maximum.

    Existing rows keep their ids (``old_startup_id`` null); each new startup
    gets max(startup_id) + 1, + 2, ... in the order of the id it arrived
    with, kept in ``old_startup_id``.
    """
    return incremental.append_with_ids(
        target, batch, "startup_id", "startup_id", old_id_col="old_startup_id"
    ).select("startup_id", "old_startup_id", *[c for c in target.columns if c != "startup_id"])


def append_competitors(
    spark: SparkSession, competitors: DataFrame, batch: DataFrame, out_path: str
) -> DataFrame:
    """Append new competitors with ``COMP`` ids continuing from the file's row count.

    Writes the whole competitor file as header CSV (fields holding commas are
    quoted) to ``out_path`` and returns it as read back.
    """
    merged = incremental.append_with_prefixed_ids(
        competitors, batch, "competitor_id", "COMP", 6
    )
    write_csv(merged, out_path)
    return read_csv(spark, out_path, schemas.COMPETITORS)


def growing_store(spark: SparkSession, source_dir: str, folder: str) -> TableStore:
    """A growing copy of the sources under ``folder``, which starts from their own files."""
    store = TableStore(spark, folder)
    missing = [name for name in GROWING if not store.exists(name)]
    if missing:
        store.commit({name: [f"{source_dir.rstrip('/')}/{name}.parquet"] for name in missing})
    return store


def quarter_trends(sources: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """A trend row for every tracked industry that has none for ``as_of``'s quarter.

    The figures come from the rounds of that quarter; without rounds they are 0.
    """
    quarter = (as_of.month + 2) // 3
    label, begin = f"Q{quarter} {as_of.year}", dt.date(as_of.year, 3 * quarter - 2, 1)
    end = dt.date(as_of.year + quarter // 4, 3 * quarter % 12 + 1, 1)
    day = parse_iso_date("funding_date")
    rounds = sources["funding_rounds"].filter((day >= F.lit(begin)) & (day < F.lit(end)))
    spark, trends = rounds.sparkSession, sources["market_trends"]
    found = analytics.industry_quarter_trends(Warehouse(spark, {**sources, "funding_rounds": rounds}).funding_star)
    wanted = spark.createDataFrame([(industry, label) for industry in TRACKED_INDUSTRIES], "industry string, quarter string")
    fresh = wanted.join(trends.select("industry", "quarter"), ["industry", "quarter"], "left_anti")
    fresh = fresh.join(found, ["industry", "quarter"], "left").na.fill(0, ["total_deals", "total_amount_invested", "average_deal_size"])
    numbered = incremental.with_next_ids(trends, fresh.withColumn("trend_id", F.lit(None).cast("long")), "trend_id", "industry")
    return numbered.select(*schemas.columns(schemas.MARKET_TRENDS))


def source_growth_update(
    store: TableStore, new: dict[str, DataFrame], reading: DataFrame, as_of: dt.date, batch_id: str | None = None
) -> DataFrame:
    """One periodic update of a growing copy of the sources, on top of the earlier ones.

    ``new`` holds startups, rounds, investors and competitors, which get ids that go on
    from the current ones.  Then every startup reports its revenue for ``as_of``, grown
    from its latest report, and the quarter's missing trends and the month's indicator
    ``reading`` follow.  Rows are only added, as new files, and all tables switch in one
    step together with a log of the update.  ``batch_id`` defaults to the date; an
    update that the log already has is not applied again.  Returns its log rows.
    """
    batch_id = batch_id or as_of.isoformat()
    if store.exists(GROWTH_LOG):
        logged = store.read(GROWTH_LOG).where(F.col("batch_id") == batch_id)
        if not logged.isEmpty():
            return logged.drop("batch_id")
    have = {name: store.read(name, schemas.RAW_SOURCES[name]) for name in GROWING}
    rows = {name: incremental.with_next_ids(have[name], new[name], GROWING[name]) for name in ("startups", "funding_rounds", "investors")}
    rows["competitors"] = incremental.with_next_prefixed_ids(have["competitors"], new["competitors"], "competitor_id", "COMP", 6)
    reported = have["revenue_metrics"].filter(F.col("reporting_date") == F.lit(as_of.isoformat())).select("startup_id").distinct()
    startups = have["startups"].unionByName(rows["startups"])
    rows["revenue_metrics"] = incremental.roll_forward(startups, have["revenue_metrics"], as_of).join(reported, "startup_id", "left_anti")
    grown = {**have, "startups": startups, "funding_rounds": have["funding_rounds"].unionByName(rows["funding_rounds"])}
    rows["market_trends"] = quarter_trends(grown, as_of)
    rows["economic_indicators"] = incremental.month_reading_if_absent(have["economic_indicators"], reading, as_of)

    names = list(rows)
    paths = dict(zip(names, run_concurrently([lambda n=n: store.stage(n, rows[n].select(*have[n].columns)) for n in names]), strict=True))

    def grown_by(name: str) -> DataFrame:
        key = F.lit(None) if GROWING[name] is None else F.max(GROWING[name])
        added = store.spark.read.schema(schemas.RAW_SOURCES[name]).parquet(paths[name])
        both = have[name].withColumn("_new", F.lit(0)).unionByName(added.withColumn("_new", F.lit(1)))
        return both.agg(F.sum("_new").alias("rows_added"), F.count(F.lit(1)).alias("row_count"), key.cast("long").alias("highest_id")).select(
            F.lit(batch_id).alias("batch_id"), F.lit(as_of.isoformat()).alias("run_date"), F.lit(name).alias("table_name"),
            F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"), "row_count", "highest_id",
        )

    log = reduce(DataFrame.unionByName, [grown_by(name) for name in names])
    store.publish({}, {**paths, GROWTH_LOG: store.stage(GROWTH_LOG, log)})
    return store.read(GROWTH_LOG).where(F.col("batch_id") == batch_id).drop("batch_id")
