"""Updates add to what earlier ones left, and leave the live warehouse consistent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seedstack.operators.warehouse import Warehouse
from seedstack.plans import dashboard_jobs, incremental_jobs, market_jobs, warehouse_jobs
from seedstack.plans.common import output_store, warehouse_store
from seedstack.sources import read_source, schemas


def _copy(spark, src, dst):
    for name in schemas.RAW_SOURCES:
        read_source(spark, src, name).write.parquet(f"{dst}/{name}.parquet")


def test_monthly_updates_accumulate(spark, odd, tmp_path):
    store = incremental_jobs.growing_store(spark, odd, str(tmp_path / "growing"))
    given = {n: store.read(n) for n in incremental_jobs.GROWING}
    # Made-up batches: one startup that all months deliver, and two rounds in the first quarter.
    new = {n: given[n].limit(0) for n in ("investors", "competitors")}
    new["startups"] = given["startups"].limit(1)
    new["funding_rounds"] = given["funding_rounds"].filter("startup_id IS NOT NULL AND amount_raised > 0").limit(2).withColumn("funding_date", F.lit("2026-08-20"))
    reading = given["economic_indicators"].limit(1)
    months = [dt.date(2026, m, 1) for m in (8, 9, 10)]
    logs = {m: {r.table_name: r for r in incremental_jobs.source_growth_update(store, new, reading, m).collect()} for m in months}
    files = store.manifest()
    again = incremental_jobs.source_growth_update(store, new, reading, months[1]).collect()
    assert {r.table_name: r for r in again} == logs[months[1]] and store.manifest() == files

    last = logs[months[-1]]
    for name, ident in incremental_jobs.GROWING.items():
        table = store.read(name)
        assert store.paths(name)[0].endswith(f"odd/{name}.parquet")  # the given files are still in use
        assert last[name].row_count == table.count() == given[name].count() + sum(log[name].rows_added for log in logs.values())
        assert last[name].highest_id == (table.agg(F.max(ident)).first()[0] if ident else None)
    assert [log["startups"].rows_added for log in logs.values()] == [1, 1, 1]
    assert [log["market_trends"].rows_added for log in logs.values()] == [8, 0, 8]
    assert store.read("market_trends").filter("quarter = 'Q3 2026'").agg(F.sum("total_deals")).first()[0] in (1, 2)

    revenue = store.read("revenue_metrics")
    counts = [revenue.filter(F.col("reporting_date") == m.isoformat()).count() for m in months]
    startups = given["startups"].select("startup_id").distinct().count()
    assert counts == [startups + 1, startups + 2, startups + 3]
    august, september = ({r.startup_id: r for r in revenue.filter(F.col("reporting_date") == m.isoformat()).collect()} for m in months[:2])
    for startup, report in august.items():  # September grows from August
        if report.monthly_revenue is not None:
            assert abs(september[startup].monthly_revenue - report.monthly_revenue * 1.1) < 0.01


def test_calendar_reaches_past_year_9999(spark):
    # Made-up rows at both ends of the dates that text can state.
    empty = {n: spark.createDataFrame([], s) for n, s in schemas.RAW_SOURCES.items()}
    dates = spark.createDataFrame([("9999-12-31",), ("9999-12-30",)], "date string")
    fields = schemas.RAW_SOURCES["economic_indicators"].fields
    empty["economic_indicators"] = dates.select(
        *[F.col("date") if f.name == "date" else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )
    wh = Warehouse(spark, empty)
    last = wh.dim_date.agg(F.count(F.lit(1)).alias("days"), F.max("year").alias("year")).first()
    assert (last["days"], last["year"]) == (732, 10000)


def test_tables_built_alone_leave_the_warehouse(spark, odd, tmp_path):
    src = str(tmp_path / "sources")
    _copy(spark, odd, src)
    warehouse_jobs.warehouse_load(spark, src)
    loaded = warehouse_store(spark, src).paths("dim_startup")
    warehouse_jobs.build_dim_startup(spark, src)
    assert warehouse_store(spark, src).paths("dim_startup") == loaded

    market_jobs.market_refresh(spark, src)
    dashboard_jobs.dashboard_refresh(spark, src)
    panel = output_store(spark, src, "dashboard").read("market_board")
    want = market_jobs.market_board(spark, src)
    assert sorted(map(repr, panel.select(*want.columns).collect())) == sorted(map(repr, want.collect()))
