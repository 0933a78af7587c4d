"""Streams give the batch result whatever the arrival order, batch
boundaries and repeats, and resume from their checkpoint after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from seedstack.plans import incremental_jobs, market_jobs, warehouse_jobs
from seedstack.sources import read_source, schemas
from seedstack.sources.store import TableStore
from seedstack.streaming import jobs as stream_jobs
from seedstack.streaming.common import stream_dir


def _static_copy(spark, src, dst, names):
    for n in names:
        read_source(spark, src, n).write.parquet(f"{dst}/{n}.parquet")


def _deliver(spark, src, dst, name, part, parts, repeat=False):
    """Append one slice of ``name`` to the streamed folder, in scrambled order."""
    df = read_source(spark, src, name)
    slice_ = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part)
    if repeat:
        slice_ = slice_.unionByName(slice_.limit(5))
    slice_.orderBy(F.rand(part)).repartition(2).write.mode("append").parquet(f"{dst}/{name}.parquet")


CASES = [
    ("funding_rounds", ["startups"], stream_jobs.funding_industry_stream, None),
    ("revenue_metrics", [], stream_jobs.revenue_latest_stream, incremental_jobs.latest_revenue),
    ("price_bars", ["ticker_profiles"], stream_jobs.price_bar_snapshot_stream, market_jobs.market_snapshot),
    ("quote_snapshots", [], stream_jobs.market_refresh_stream, warehouse_jobs.build_fact_market_data),
]


@pytest.mark.parametrize("name,static,stream,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_after_restart(spark, odd, tmp_path, name, static, stream, batch):
    dst = str(tmp_path / "sources")
    _static_copy(spark, odd, dst, static)
    parts = 4
    for part in (2, 0):
        _deliver(spark, odd, dst, name, part, parts)
    stream(spark, dst, max_files_per_trigger=1)
    # Stop, then more rows arrive (some of them repeats) and the job restarts.
    for part in (3, 1):
        _deliver(spark, odd, dst, name, part, parts, repeat=True)
    got = stream(spark, dst, max_files_per_trigger=1)
    if batch is None:
        from seedstack.plans.dashboard_jobs import _funding_star

        star = _funding_star(spark, odd)
        want_df = star.filter(F.col("industry").isNotNull()).groupBy("industry").agg(
            F.sum(F.col("amount_raised").cast("decimal(20,2)")).cast("double").alias("total_raised"),
            F.count(F.lit(1)).alias("deals"),
        )
    else:
        want_df = batch(spark, odd)
    assert got.columns == want_df.columns
    assert rows_of(got.collect(), 10) == rows_of(want_df.collect(), 10)
    # A third run with nothing new changes nothing.
    again = stream(spark, dst, max_files_per_trigger=1)
    assert rows_of(again.collect(), 10) == rows_of(got.collect(), 10)


def test_snapshot_in_parts_keeps_all_rows(spark, tmp_path):
    """Made-up quotes: the second snapshot's first part is older than the first snapshot."""
    src = str(tmp_path / "sources")
    arrivals = [
        [(1, "AAA", "2026-06-01 10:00:05")],
        [(2, "AAA", "2026-06-01 10:00:03")],
        [(2, "BBB", "2026-06-01 10:00:09")],
        [(2, "CCC", "2026-06-01 10:00:07"), (1, "BBB", "2026-06-01 10:00:06")],
    ]
    schema = schemas.RAW_SOURCES["quote_snapshots"]
    for rows in arrivals:
        quotes = spark.createDataFrame(rows, "snapshot_id bigint, ticker string, fetch_date string")
        full = quotes.select(*[F.col(f.name) if f.name in quotes.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        full.coalesce(1).write.mode("append").parquet(f"{src}/quote_snapshots.parquet")
        fact = stream_jobs.market_refresh_stream(spark, src)
    assert [r.ticker for r in fact.orderBy("market_key").collect()] == ["AAA", "BBB", "CCC"]
    summaries = TableStore(spark, f"{stream_dir(spark, src, 'market_snapshots')}/tables").read("market_summaries")
    assert sorted(r.snapshot_id for r in summaries.collect()) == [1, 2]


def test_a_batch_reads_only_the_snapshot_it_applies(spark, tmp_path):
    """Made-up quotes: the stored rows of an older snapshot become unreadable, and nothing needs them."""
    src = str(tmp_path / "sources")
    schema = schemas.RAW_SOURCES["quote_snapshots"]

    def deliver(*rows):
        quotes = spark.createDataFrame(rows, "snapshot_id bigint, ticker string, fetch_date string")
        full = quotes.select(*[F.col(f.name) if f.name in quotes.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        full.coalesce(1).write.mode("append").parquet(f"{src}/quote_snapshots.parquet")
        return [(r.ticker, str(r.fetch_date)) for r in stream_jobs.market_refresh_stream(spark, src).orderBy("market_key").collect()]

    assert deliver((None, "LOST", "2026-06-09 10:00:00"), (1, "AAA", "no time")) == []
    assert deliver((1, "AAA", "2026-06-01 10:00:00")) == [("AAA", "2026-06-01 10:00:00")]
    folder = f"{stream_dir(spark, src, 'market_snapshots')}/snapshot_rows/snapshot_id=1"
    with open(f"{folder}/part-broken.parquet", "w") as file:
        file.write("not a table")
    assert deliver((2, "BBB", "2026-06-02 10:00:00")) == [("BBB", "2026-06-02 10:00:00")]
    assert deliver((3, "CCC", "2026-05-01 10:00:00")) == [("BBB", "2026-06-02 10:00:00")]
    assert deliver((2, "ABC", "2026-06-01 09:00:00")) == [("ABC", "2026-06-01 09:00:00"), ("BBB", "2026-06-02 10:00:00")]
