"""Versioned tables switch all at once, keep old versions readable and append."""

from __future__ import annotations

import pytest

from seedstack.sources.store import TableStore


def test_replace_many_is_all_or_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    a1 = spark.createDataFrame([(1,)], "x int")
    store.replace_many({"a": a1, "b": a1})
    before = store.manifest()

    def reject(tables):
        raise ValueError("bad load")

    with pytest.raises(ValueError):
        store.replace_many({"a": spark.createDataFrame([(2,)], "x int"), "b": a1}, validate=reject)
    assert store.manifest() == before
    assert [r.x for r in store.read("a").collect()] == [1]
    store.replace("a", spark.createDataFrame([(3,)], "x int"))
    assert [r.x for r in store.read("a").collect()] == [3]
    assert [r.x for r in store.read("b").collect()] == [1]


def test_append_keeps_earlier_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "src"))
    base = tmp_path / "base.parquet"
    spark.createDataFrame([(1,), (2,)], "x int").write.parquet(str(base))
    store.register("t", str(base))
    store.append("t", spark.createDataFrame([(3,)], "x int"))
    store.append("t", spark.createDataFrame([(4,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3, 4]
    assert len(store.paths("t")) == 3


def test_ensure_tables_creates_only_missing(spark, tmp_path):
    from seedstack.sources import schemas

    store = TableStore(spark, str(tmp_path / "wh"))
    store.replace("dim_date", spark.createDataFrame([], schemas.DIM_DATE))
    created = store.ensure_tables(schemas.WAREHOUSE_TABLES)
    assert sorted(created) == sorted(set(schemas.WAREHOUSE_TABLES) - {"dim_date"})
    assert store.read("fact_funding").schema.names == schemas.columns(schemas.FACT_FUNDING)
    assert store.ensure_tables(schemas.WAREHOUSE_TABLES) == []


def test_csv_round_trip_keeps_commas_and_long_text(spark, tmp_path):
    from seedstack.sources import schemas
    from seedstack.sources.tables import read_csv, write_csv

    # Made-up competitor rows with a comma, a quote, a newline and a long text.
    rows = [("COMP000000", 'Acme, "Big" Co', "SaaS", 1.0, 2, 0.5, -1.5, "Seed", "x" * 5000),
            ("COMP000001", "Line\nBreak", None, None, None, None, None, None, ""),
            ("COMP1234567", "Plain", "FinTech", 3.0, 4, 1.5, 2.0, "Growth", "Brand, reach")]
    df = spark.createDataFrame(rows, schemas.COMPETITORS)
    path = str(tmp_path / "competitors.csv")
    write_csv(df, path)
    back = read_csv(spark, path, schemas.COMPETITORS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_keeps_padding(spark, tmp_path):
    from seedstack.sources.tables import read_csv, write_csv

    df = spark.createDataFrame([("  padded ",)], "x string")
    write_csv(df, str(tmp_path / "p.csv"))
    assert read_csv(spark, str(tmp_path / "p.csv"), df.schema).collect() == df.collect()


def test_interrupted_commit_leaves_the_store_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    one = spark.createDataFrame([(1,)], "x int")
    store.replace("a", one)
    # What a writer leaves that stopped before its manifest appeared.
    (tmp_path / "wh" / "_manifests" / "2.json.stopped.part").write_text("")
    assert store.read("a").count() == 1
    store.append("a", one)
    assert store.read("a").count() == 2


def test_two_writers_both_commit(spark, tmp_path):
    from seedstack.sources.store import run_concurrently

    one = spark.createDataFrame([(1,)], "x int")
    run_concurrently([lambda n=n: TableStore(spark, str(tmp_path / "wh")).replace(n, one) for n in "abcd"])
    assert sorted(TableStore(spark, str(tmp_path / "wh")).manifest()) == list("abcd")
