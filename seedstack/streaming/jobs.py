"""Streaming jobs that keep warehouse-facing tables current as rows arrive.

* funding totals per industry from the funding-round feed;
* the newest revenue report per startup from the revenue feed;
* the latest-quote snapshot from the price-bar feed;
* the market fact from the quote-snapshot feed.

Each returns its output table after processing everything available.
Arrival order, batch boundaries and repeated deliveries do not change the
result: running state is an aggregate in Spark's state store (an
order-independent fold of the rows seen), and repeated rows are either
copies that a fold ignores or dropped by a keyed de-duplication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack import settings
from seedstack.functions import parse_iso_date, parse_timestamp
from seedstack.operators import market
from seedstack.operators.cleaning import dedup_by_key, positive
from seedstack.operators.warehouse import Warehouse, market_fact_from_snapshot
from seedstack.sources import read_source, schemas
from seedstack.sources.store import TableStore
from seedstack.streaming.common import read_stream, run_available, stream_dir, upsert


def funding_industry_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running funding totals and deal counts per industry from the round feed.

    Counts the rounds the warehouse keeps: positive amount, valid date and a
    known startup, each funding_id once however often it is delivered.  The
    startup table is static and read through the cleaned startup dimension.
    """
    base = stream_dir(spark, source_dir, "funding_industry")
    store = TableStore(spark, f"{base}/tables")
    rounds = read_stream(spark, source_dir, "funding_rounds", max_files_per_trigger)
    kept = rounds.filter(positive("amount_raised") & parse_iso_date("funding_date").isNotNull())
    # Keyed de-duplication in the state store: a repeated delivery is dropped.
    unique = kept.dropDuplicates(["funding_id"])
    startups = Warehouse(spark, {"startups": read_source(spark, source_dir, "startups")}).startups_clean
    joined = unique.join(startups.select("startup_id", "industry"), "startup_id", "inner")
    totals = (
        joined.filter(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(
            F.sum(F.col("amount_raised").cast("decimal(20,2)")).alias("total_raised"),
            F.count(F.lit(1)).alias("deals"),
        )
    )

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        upsert(store, "industry_totals", changed, ["industry"])

    run_available(totals, f"{base}/checkpoint", on_batch)
    if not store.exists("industry_totals"):
        return spark.createDataFrame([], "industry string, total_raised double, deals bigint")
    return store.read("industry_totals").select(
        "industry", F.col("total_raised").cast("double").alias("total_raised"), "deals"
    )


REVENUE_COLUMNS = [
    "metric_id", "reporting_date", "monthly_revenue", "customer_count", "churn_rate",
    "customer_acquisition_cost", "lifetime_value", "burn_rate",
]


def revenue_latest_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest revenue report per startup, kept current from the revenue feed.

    The state per startup is the report with the latest valid date, then the
    largest metric_id; a late or repeated report never replaces a newer one.
    """
    base = stream_dir(spark, source_dir, "revenue_latest")
    store = TableStore(spark, f"{base}/tables")
    reports = read_stream(spark, source_dir, "revenue_metrics", max_files_per_trigger)
    valid = reports.withColumn("reporting_date", parse_iso_date("reporting_date")).filter(
        F.col("startup_id").isNotNull() & F.col("reporting_date").isNotNull()
    )
    latest = valid.groupBy("startup_id").agg(
        F.max_by(F.struct(*REVENUE_COLUMNS), F.struct("reporting_date", "metric_id")).alias("r")
    ).select("startup_id", *[F.col(f"r.{c}").alias(c) for c in REVENUE_COLUMNS])

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        upsert(store, "latest_revenue", changed, ["startup_id"])

    run_available(latest, f"{base}/checkpoint", on_batch)
    if not store.exists("latest_revenue"):
        return spark.createDataFrame(
            [], "startup_id bigint, metric_id bigint, reporting_date date, monthly_revenue double, "
            "customer_count int, churn_rate double, customer_acquisition_cost double, "
            "lifetime_value double, burn_rate double",
        )
    return store.read("latest_revenue").select("startup_id", *REVENUE_COLUMNS)


def price_bar_snapshot_stream(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime = settings.MARKET_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The latest-quote snapshot kept current from the price-bar feed.

    The state per ticker is its earliest and latest bar inside the month
    before ``as_of``; a late bar changes them only when it is earlier or
    later than the ones seen.  Each micro-batch upserts the snapshot rows of
    the tickers it changed (keyed by ticker).
    """
    base = stream_dir(spark, source_dir, f"price_bar_snapshot_{as_of:%Y%m%d%H%M%S}")
    store = TableStore(spark, f"{base}/tables")
    bars = read_stream(spark, source_dir, "price_bars", max_files_per_trigger)
    first_last = market.first_last_bars(market.bars_in_window(bars, as_of))
    profiles = read_source(spark, source_dir, "ticker_profiles")

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        rows = market.snapshot_from_first_last(changed, profiles, as_of)
        upsert(store, "market_snapshot", rows, ["ticker"])

    run_available(first_last, f"{base}/checkpoint", on_batch)
    if not store.exists("market_snapshot"):
        return spark.createDataFrame([], schemas.MARKET_SNAPSHOT)
    return store.read("market_snapshot").select(*market.SNAPSHOT_COLUMNS)


def _newest(quotes: DataFrame):
    """The snapshot with the latest fetch time, then the largest id, as (fetched, snapshot_id)."""
    fetched = parse_timestamp("fetch_date")
    best = quotes.filter(fetched.isNotNull()).agg(F.max(F.struct(fetched.alias("fetched"), "snapshot_id")).alias("best"))
    return best.select("best.*").first()


def market_refresh_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the market fact current from the quote-snapshot feed.

    A snapshot (all rows of one snapshot_id) replaces the stored fact only
    when its latest fetch time is later than the stored one's, or equal with
    a larger id; stale re-sends and repeated deliveries change nothing.  A
    snapshot may arrive in parts and in any order, so the rows of every
    snapshot are kept, in one folder per snapshot.  A micro-batch reads at most
    the folder of the snapshot that it applies.  Each applied snapshot has one row
    in the market summaries, which later parts of it replace.  The fact, the
    summaries and the time of the applied snapshot switch together in one commit.
    Rows without a snapshot_id are left out.
    """
    base = stream_dir(spark, source_dir, "market_snapshots")
    store = TableStore(spark, f"{base}/tables")
    kept = f"{base}/snapshot_rows"
    feed = read_stream(spark, source_dir, "quote_snapshots", max_files_per_trigger)
    cols = schemas.columns(schemas.QUOTE_SNAPSHOTS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch adds copies, which the de-duplication below removes.
        arrived = batch.select(*cols).filter(F.col("snapshot_id").isNotNull())
        arrived.hint("rebalance", "snapshot_id").write.mode("append").partitionBy("snapshot_id").parquet(kept)
        newest = _newest(arrived)
        applied = store.read("applied_snapshot").first() if store.exists("applied_snapshot") else None
        if applied is None or (newest["fetched"] is not None and tuple(newest) > tuple(applied)):
            chosen = newest["snapshot_id"]
        else:
            # Older parts of the applied snapshot still add rows to it.
            chosen = applied["snapshot_id"]
            if arrived.filter(F.col("snapshot_id") == chosen).isEmpty():
                return
        if chosen is None:
            return
        stored = spark.read.schema(schemas.QUOTE_SNAPSHOTS).option("basePath", kept).parquet(f"{kept}/snapshot_id={chosen}")
        rows = dedup_by_key(stored, ["snapshot_id", "ticker"])
        fact = market_fact_from_snapshot(
            rows.drop("snapshot_id"), fetch_date=parse_timestamp("fetch_date")
        )
        summary = market.market_summary(rows).select(F.lit(chosen).cast("long").alias("snapshot_id"), "*")
        if store.exists("market_summaries"):
            others = store.read("market_summaries").filter(F.col("snapshot_id") != chosen)
            summary = others.unionByName(summary)
        time = stored.agg(F.max(parse_timestamp("fetch_date")).alias("fetched"), F.lit(chosen).cast("long").alias("snapshot_id"))
        store.replace_many({"fact_market_data": fact, "market_summaries": summary, "applied_snapshot": time})

    run_available(feed, f"{base}/checkpoint", on_batch, output_mode="append")
    if not store.exists("fact_market_data"):
        return spark.createDataFrame([], schemas.FACT_MARKET_DATA)
    return store.read("fact_market_data").select(*schemas.columns(schemas.FACT_MARKET_DATA))
