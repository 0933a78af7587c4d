"""Market jobs: snapshot from price history, refresh of the market fact,
volatility, summary, manifest and the indicator file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedstack import settings
from seedstack.functions import parse_iso_date
from seedstack.operators import market
from seedstack.operators.cleaning import tag_source
from seedstack.operators.warehouse import market_fact_from_snapshot
from seedstack.plans.common import open_warehouse, source_tag, warehouse_store
from seedstack.sources import read_source, schemas
from seedstack.sources.store import read_text_file, write_text_file
from seedstack.plans.warehouse_jobs import QUOTE_FACT_CTES_SQL, half_even_sql, iso_date_sql
from seedstack.sources.tables import read_csv, write_csv

MARKET_SOURCE_NAME = "Market price feed"
VOLATILITY_FALLBACK = 10.0


def _snapshot(spark: SparkSession, source_dir: str, as_of: dt.datetime) -> DataFrame:
    return market.market_snapshot(
        read_source(spark, source_dir, "price_bars"),
        read_source(spark, source_dir, "ticker_profiles"),
        as_of,
    )


def market_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest quote per ticker from the month of bars before the refresh time."""
    return _snapshot(spark, source_dir, settings.MARKET_AS_OF)


def market_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample standard deviation of the snapshot's 30-day changes."""
    return market.market_volatility(_snapshot(spark, source_dir, settings.MARKET_AS_OF))


def market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean change and best and worst tickers of the snapshot."""
    return market.market_summary(_snapshot(spark, source_dir, settings.MARKET_AS_OF))


def _volatility_value(snapshot: DataFrame) -> float | None:
    row = market.market_volatility(snapshot).first()
    return None if row is None else row["market_volatility"]


def indicators_with_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every economic-indicator row stamped with the current market volatility.

    Writes the updated indicator file (header CSV) and returns its rows.
    """
    snapshot = _snapshot(spark, source_dir, settings.MARKET_AS_OF)
    stamped = market.stamp_volatility(
        read_source(spark, source_dir, "economic_indicators"),
        _volatility_value(snapshot),
        VOLATILITY_FALLBACK,
    )
    path = f"{settings.run_dir(spark, 'indicators')}/economic_indicators.csv"
    write_csv(stamped, path)
    return read_csv(spark, path, schemas.ECONOMIC_INDICATORS)


def _write_manifest(spark: SparkSession, folder: str, record: dict) -> str:
    path = f"{folder}/market_metadata.json"
    write_text_file(spark, path, market.manifest_json(record))
    return path


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest as one row; a missing file or missing text fields read as N/A."""
    text = read_text_file(spark, path)
    if text is None:
        rows = [("N/A", "N/A", None, "N/A")]
        return spark.createDataFrame(rows, schemas.MANIFEST)
    df = spark.read.schema(schemas.MANIFEST).option("multiLine", True).json(path)
    return df.select(
        F.coalesce("fetch_timestamp", F.lit("N/A")).alias("fetch_timestamp"),
        F.coalesce("data_source", F.lit("N/A")).alias("data_source"),
        F.col("tickers_fetched"),
        F.coalesce("api_status", F.lit("N/A")).alias("api_status"),
    )


def market_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of a refresh: fetch time, source, tickers fetched and status.

    Writes it as one JSON object and returns it as read back.
    """
    snapshot = _snapshot(spark, source_dir, settings.MARKET_AS_OF)
    record = market.manifest_record(snapshot.count(), settings.MARKET_AS_OF, MARKET_SOURCE_NAME)
    path = _write_manifest(spark, settings.run_dir(spark, "market_manifest"), record)
    return read_manifest(spark, path)


def market_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quote listing with price direction, over the market fact of the quote feed."""
    return market.market_board(open_warehouse(spark, source_dir).fact_market_data)


def refresh_market_fact(
    spark: SparkSession,
    snapshot: DataFrame,
    store,
    report_dir: str,
    as_of: dt.datetime,
) -> DataFrame:
    """Replace the market fact from a snapshot, unless the snapshot is empty.

    Saves the snapshot as CSV and the manifest next to it, writes the new
    fact version and switches to it only when it has rows, and records rows
    removed and added and the market summary.  Returns the new fact rows
    (none when the snapshot was empty and the stored fact was kept).
    """
    snapshot_path = f"{report_dir}/live_market_data.csv"
    write_csv(snapshot, snapshot_path)
    saved = read_csv(spark, snapshot_path, schemas.MARKET_SNAPSHOT)
    tickers = saved.count()
    _write_manifest(spark, report_dir, market.manifest_record(tickers, as_of, MARKET_SOURCE_NAME))
    as_of_ts = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    if tickers == 0:
        return market_fact_from_snapshot(saved, fetch_date=as_of_ts).limit(0)
    removed = store.read("fact_market_data").count() if store.exists("fact_market_data") else 0
    fact = store.replace("fact_market_data", market_fact_from_snapshot(saved, fetch_date=as_of_ts))
    added = fact.count()
    change = spark.createDataFrame(
        [(removed, added)], "rows_removed bigint, rows_added bigint"
    )
    change.coalesce(1).write.mode("errorifexists").json(f"{report_dir}/fact_change")
    market.market_summary(saved).coalesce(1).write.mode("errorifexists").json(
        f"{report_dir}/market_summary"
    )
    return fact


def market_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the market fact from the month of price history before the refresh time."""
    as_of = settings.MARKET_AS_OF
    snapshot = _snapshot(spark, source_dir, as_of)
    return refresh_market_fact(
        spark,
        snapshot,
        warehouse_store(spark, source_dir),
        settings.run_dir(spark, f"market_refresh/{source_tag(source_dir)}"),
        as_of,
    )


def sorted_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Economic indicators with parsed dates and lineage, in date order (bad dates last)."""
    df = read_source(spark, source_dir, "economic_indicators")
    df = tag_source(df.withColumn("date", parse_iso_date("date")), settings.SOURCE_ECONOMIC)
    # The indicator file holds one reading per month: a small, fixed-size table.
    order = [F.col("date").asc_nulls_last(), F.col("indicator_id").asc()]
    return df.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *df.columns
    )


# Equivalent SQL for DuckDB, over the raw sources registered as views; tests
# compare each job with it.

MARKET_SNAPSHOT_CTES_SQL = f"""
bars AS (
  SELECT DISTINCT ticker, ts, close, volume FROM price_bars
  WHERE ts > TIMESTAMP '2026-05-30 23:59:59' AND ts <= TIMESTAMP '2026-06-30 23:59:59'
    AND close IS NOT NULL),
fl AS (
  SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts,
         arg_min(close, ts) AS first_close, arg_max(close, ts) AS last_close,
         arg_max(struct_pack(v := volume), ts).v AS last_volume
  FROM bars GROUP BY ticker),
market_snapshot AS (
  SELECT fl.ticker, coalesce(p.long_name, fl.ticker) AS company_name,
         {half_even_sql('last_close', 2)} AS current_price,
         coalesce(p.market_cap, 0)::BIGINT AS market_cap, last_volume AS volume,
         CASE WHEN first_ts = last_ts THEN 0.0
              ELSE {half_even_sql('CASE WHEN first_close <> 0 THEN (last_close - first_close) / first_close * 100 END', 2)}
         END AS price_change_30d,
         coalesce(p.sector, CASE WHEN starts_with(fl.ticker, '^') THEN 'Index' ELSE 'Technology' END) AS sector,
         '2026-06-30 23:59:59' AS fetch_date, 'API_YahooFinance' AS source_system
  FROM fl LEFT JOIN ticker_profiles p USING (ticker))
"""
MARKET_SNAPSHOT_SQL = f"WITH {MARKET_SNAPSHOT_CTES_SQL.strip()}\nSELECT * FROM market_snapshot\n"
MARKET_VOLATILITY_SQL = f"""WITH {MARKET_SNAPSHOT_CTES_SQL.strip()}
SELECT stddev_samp(price_change_30d) AS market_volatility, count(price_change_30d)::BIGINT AS tickers
FROM market_snapshot
"""
MARKET_SUMMARY_SQL = f"""WITH {MARKET_SNAPSHOT_CTES_SQL.strip()},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY price_change_30d DESC, ticker) AS b,
            row_number() OVER (ORDER BY price_change_30d, ticker) AS w
  FROM market_snapshot WHERE price_change_30d IS NOT NULL)
SELECT (SELECT count(*) FROM market_snapshot)::BIGINT AS tickers,
       (SELECT avg(price_change_30d) FROM market_snapshot) AS avg_change,
       (SELECT ticker FROM ranked WHERE b = 1) AS best_ticker,
       (SELECT price_change_30d FROM ranked WHERE b = 1) AS best_change,
       (SELECT ticker FROM ranked WHERE w = 1) AS worst_ticker,
       (SELECT price_change_30d FROM ranked WHERE w = 1) AS worst_change
"""
INDICATORS_WITH_VOLATILITY_SQL = f"""WITH {MARKET_SNAPSHOT_CTES_SQL.strip()},
vol AS (SELECT coalesce({half_even_sql('stddev_samp(price_change_30d)', 2)}, 10.0) AS v FROM market_snapshot)
SELECT indicator_id, date, gdp_growth_rate, unemployment_rate, inflation_rate, interest_rate,
       vol.v AS market_volatility_index, venture_capital_index, startup_confidence_score, data_source
FROM economic_indicators, vol
"""
MARKET_MANIFEST_SQL = f"""WITH {MARKET_SNAPSHOT_CTES_SQL.strip()}
SELECT '2026-06-30T23:59:59' AS fetch_timestamp, 'Market price feed' AS data_source,
       count(*)::INTEGER AS tickers_fetched, 'success' AS api_status
FROM market_snapshot
"""
MARKET_BOARD_SQL = f"""WITH {QUOTE_FACT_CTES_SQL.strip()}
SELECT ticker, company_name, current_price, market_cap_billions, volume, price_change_30d, sector,
       fetch_date, source_system, CASE WHEN price_change_30d > 0 THEN 'green' ELSE 'red' END AS direction
FROM fact_market_data
"""
MARKET_REFRESH_SQL = f"""WITH {MARKET_SNAPSHOT_CTES_SQL.strip()}
SELECT row_number() OVER (ORDER BY ticker) AS market_key, ticker, company_name, current_price,
       market_cap::DOUBLE AS market_cap, {half_even_sql('market_cap / 1e9', 2)} AS market_cap_billions,
       volume, price_change_30d, sector, TIMESTAMP '2026-06-30 23:59:59' AS fetch_date,
       'API_YahooFinance' AS source_system
FROM market_snapshot
"""
SORTED_INDICATORS_SQL = f"""
SELECT (row_number() OVER (ORDER BY d NULLS LAST, indicator_id))::INTEGER AS position, indicator_id,
       d AS date, gdp_growth_rate, unemployment_rate, inflation_rate, interest_rate,
       market_volatility_index, venture_capital_index, startup_confidence_score, data_source,
       'CSV_EconomicData' AS source_system
FROM (SELECT *, {iso_date_sql('date')} AS d FROM economic_indicators)
"""
