"""Deliveries added to a loaded warehouse end at what a full load of all rows builds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seedstack.operators.warehouse import Warehouse
from seedstack.plans import warehouse_jobs
from seedstack.sources import read_sources, schemas
from seedstack.sources.store import TableStore
from seedstack.sources.tables import read_csv, write_csv

KEYS = {"startup_key", "investor_key", "accelerator_key", "date_key", "funding_key", "revenue_key", "market_key"}
TABLES = ["dim_startup", "dim_investor", "dim_accelerator", "dim_date", "fact_funding", "fact_revenue", "fact_market_data"]


def resolved(store: TableStore) -> dict[str, list]:
    """Every table's rows, with the ids that surrogate keys stand for in their place."""
    tables = {t: store.read(t) for t in TABLES}
    ids = {"startup_key": ("dim_startup", "startup_id"), "investor_key": ("dim_investor", "investor_id"), "date_key": ("dim_date", "date")}
    out = {}
    for name, table in tables.items():
        if name.startswith("fact_"):
            for key, (dim, natural) in ids.items():
                if key in table.columns:
                    table = table.join(tables[dim].select(key, F.col(natural).alias(f"{key}_of")), key, "left")
        out[name] = sorted(map(repr, table.select(*sorted(set(table.columns) - KEYS)).collect()))
    return out


def load(spark, sources, folder) -> TableStore:
    store = TableStore(spark, str(folder))
    warehouse_jobs.load_tables(store, Warehouse(spark, sources, stage_checked=True))
    return store


@pytest.fixture(scope="module")
def whole(spark, odd, tmp_path_factory):
    return resolved(load(spark, read_sources(spark, odd), tmp_path_factory.mktemp("whole") / "store"))


def test_late_startups_admit_waiting_facts(spark, odd, whole, tmp_path):
    sources = read_sources(spark, odd)
    late = {
        "startups": F.col("startup_id") % 3 == 0, "funding_rounds": F.col("funding_id") % 5 == 0, "revenue_metrics": F.col("metric_id") % 4 == 0,
        "investors": F.lit(False), "accelerators": F.col("accelerator_id") > "ACC0010", "quote_snapshots": F.col("snapshot_id") % 2 == 0,
        "economic_indicators": F.col("date") > "2020",
    }
    first = {**sources, **{n: sources[n].filter(~F.coalesce(c, F.lit(False))) for n, c in late.items()}}
    second = {n: sources[n].filter(c) for n, c in late.items()}
    store = load(spark, first, tmp_path / "store")
    keys = {t: {tuple(r) for r in store.read(t).select(*store.read(t).columns[:2]).collect()} for t in TABLES[:-1]}
    report = {r.table_name: r for r in warehouse_jobs.add_delivery(store, second).collect()}
    assert sorted(report) == sorted(TABLES) and report["dim_startup"].rows_added > 0 and report["dim_investor"].rows_added == 0
    assert all(r.rows_before + r.rows_added == r.rows_after for r in report.values())
    assert resolved(store) == whole
    for table, before in keys.items():
        now = store.read(table)
        assert before <= {tuple(r) for r in now.select(*now.columns[:2]).collect()}
        assert now.select(now.columns[0]).distinct().count() == now.count()

    folders = {t: store.paths(t) for t in ("dim_startup", "fact_funding", "fact_revenue", "dim_date", "fact_market_data")}
    again = warehouse_jobs.add_delivery(store, second).collect()
    assert {r.rows_added for r in again} == {0}
    assert {t: store.paths(t) for t in folders} == folders and resolved(store) == whole


def test_earlier_dates_extend_the_calendar(spark, odd, whole, tmp_path):
    sources = read_sources(spark, odd)
    early = {"economic_indicators": F.col("date") < "2020", "revenue_metrics": F.col("reporting_date") < "2021", "funding_rounds": F.col("funding_date") < "2021"}
    first = {**sources, **{n: sources[n].filter(~F.coalesce(c, F.lit(False))) for n, c in early.items()}}
    store = load(spark, first, tmp_path / "store")
    warehouse_jobs.add_delivery(store, {n: sources[n].filter(c) for n, c in early.items()})
    assert store.read("dim_date").agg(F.min("date_key")).first()[0] < 1
    assert resolved(store) == whole


def test_a_warehouse_can_start_empty(spark, odd, whole, tmp_path):
    sources = read_sources(spark, odd)
    store = load(spark, {n: s.limit(0) for n, s in sources.items()}, tmp_path / "store")
    warehouse_jobs.add_delivery(store, sources)
    assert resolved(store) == whole


def test_csv_drops_load_like_the_tables(spark, odd, whole, tmp_path):
    sources, drops = read_sources(spark, odd), {}
    awkward = 'a, "b"\nc\r\n  d\\ '  # made-up text that files break easily
    names = ("accelerators", "economic_indicators", "competitors", "quote_snapshots")
    extra = sources["competitors"].limit(1).withColumns({"competitor_id": F.lit("X"), "competitive_advantage": F.lit(awkward), "market_share": F.lit(float("nan")), "company_name": F.lit("")})
    given = {**sources, "competitors": sources["competitors"].unionByName(extra)}
    for name in names:
        drops[name] = str(tmp_path / f"{name}.csv")
        write_csv(given[name], drops[name])
    store = TableStore(spark, str(tmp_path / "store"))
    rest = {n: s for n, s in sources.items() if n not in names}
    profile = {(r.table_name, r.column_name): (r.filled_rows, r.distinct_values) for r in warehouse_jobs.load_from_drops(store, rest, drops).collect()}
    assert resolved(store) == whole
    for name in names:
        rows = given[name].collect()
        for column in given[name].columns:
            values = [r[column] for r in rows if r[column] not in (None, "") and r[column] == r[column]]
            assert profile[name, column] == (len(values), len(set(values))), (name, column)
    read = read_csv(spark, drops["competitors"], schemas.COMPETITORS)
    assert read.where("competitor_id = 'X'").first()["competitive_advantage"] == awkward
