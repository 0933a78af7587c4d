"""Invariants: results do not depend on partitioning, a second load changes
nothing, keys are dense and the calendar has no gaps."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import rows_of
from seedstack.plans import warehouse_jobs
from seedstack.plans.common import warehouse_store
from seedstack.operators.warehouse import Warehouse
from seedstack.operators.validation import WAREHOUSE_TABLE_NAMES


def _rows(df):
    return rows_of(df.collect(), 12)


def test_same_tables_under_other_partition_counts(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Warehouse.from_dir(spark, odd)
        got3 = {t: _rows(a.tables()[t]) for t in ("dim_startup", "fact_funding", "fact_revenue")}
        star3 = _rows(a.funding_star)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = Warehouse.from_dir(spark, odd)
        got11 = {t: _rows(b.tables()[t]) for t in ("dim_startup", "fact_funding", "fact_revenue")}
        assert got3 == got11
        assert star3 == _rows(b.funding_star)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_second_load_is_identical(spark, odd):
    first = warehouse_jobs.warehouse_load(spark, odd).collect()
    store = warehouse_store(spark, odd)
    tables1 = {t: _rows(store.read(t)) for t in WAREHOUSE_TABLE_NAMES}
    second = warehouse_jobs.warehouse_load(spark, odd).collect()
    tables2 = {t: _rows(store.read(t)) for t in WAREHOUSE_TABLE_NAMES}
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert tables1 == tables2
    checks = warehouse_jobs.warehouse_constraint_check(spark, odd)
    assert checks.count() == 22 and checks.filter(F.col("violations") != 0).count() == 0


def test_keys_dense_and_calendar_gapless(spark, odd):
    wh = Warehouse.from_dir(spark, odd)
    for table, key in [("dim_startup", "startup_key"), ("fact_revenue", "revenue_key"), ("dim_accelerator", "accelerator_key")]:
        df = wh.tables()[table]
        stats = df.agg(F.count(F.lit(1)), F.countDistinct(key), F.min(key), F.max(key)).first()
        assert stats[0] == stats[1] == stats[3] and (stats[2] == 1 or stats[0] == 0)
    cal = wh.dim_date.agg(F.count(F.lit(1)), F.min("date"), F.max("date")).first()
    assert cal[0] == (cal[2] - cal[1]).days + 1


def test_empty_sources_give_empty_outputs(spark, tmp_path):
    from seedstack.plans import dashboard_jobs, market_jobs, ml_jobs
    from seedstack.sources import schemas

    src = str(tmp_path / "empty")
    for name, schema in schemas.RAW_SOURCES.items():
        spark.createDataFrame([], schema).write.parquet(f"{src}/{name}.parquet")
    counts = {r.table_name: r.row_count for r in warehouse_jobs.warehouse_load(spark, src).collect()}
    assert counts["dim_date"] == 731 and counts["fact_funding"] == 0
    kpis = dashboard_jobs.dashboard_refresh(spark, src).first()
    assert kpis.total_raised == 0.0 and kpis.total_deals == 0 and kpis.avg_deal_size is None
    assert market_jobs.market_refresh(spark, src).count() == 0
    assert market_jobs.market_summary(spark, src).first().tickers == 0
    assert ml_jobs.success_classifier(spark, src).count() == 0
    assert ml_jobs.investor_segments(spark, src).count() == 0


def test_roll_forward_rerun_appends_nothing(spark, smallest):
    from seedstack.plans import incremental_jobs

    first = incremental_jobs.revenue_roll_forward(spark, smallest).collect()
    store = incremental_jobs.sources_store(spark, smallest)
    size = store.read("revenue_metrics").count()
    second = incremental_jobs.revenue_roll_forward(spark, smallest).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert store.read("revenue_metrics").count() == size
    raw = spark.read.parquet(f"{smallest}/revenue_metrics.parquet").count()
    assert size == raw + len(first)


def test_dashboard_refresh_writes_every_panel(spark, odd):
    from seedstack.plans import dashboard_jobs
    from seedstack.plans.common import output_store

    dashboard_jobs.dashboard_refresh(spark, odd)
    store = output_store(spark, odd, "dashboard")
    panels = ["quarterly_funding", "funding_by_industry", "round_type_distribution",
              "funding_by_investor_type", "valuation_multiple_by_stage", "top_countries",
              "market_board", "funding_by_business_model", "top_industries", "headline_kpis"]
    assert all(store.exists(p) for p in panels)
    for name in ["top_industries", "valuation_multiple_by_stage", "funding_by_investor_type"]:
        standalone = getattr(dashboard_jobs, name)(spark, odd)
        assert _rows(store.read(name).select(*standalone.columns)) == _rows(standalone)
