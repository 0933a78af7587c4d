"""Dense surrogate keys equal a global row_number under any partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from seedstack.operators.keys import with_dense_key


def _as_map(df, key, order):
    return {r[order]: r[key] for r in df.select(key, order).collect()}


def test_numeric_keys_dense_and_ordered(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("nat")).repartition(9)
    keyed = with_dense_key(ids, "nat", "k")
    got = _as_map(keyed, "k", "nat")
    want = {r.nat: r.k for r in ids.select("nat", F.row_number().over(Window.orderBy("nat")).alias("k")).collect()}
    assert got == want
    again = _as_map(with_dense_key(ids.repartition(2), "nat", "k"), "k", "nat")
    assert again == got


def test_numeric_keys_with_skewed_values(spark):
    # Most ids packed in one narrow range, a few far away.
    rows = [(i,) for i in range(1000)] + [(10**12 + i,) for i in range(5)]
    df = spark.createDataFrame(rows, "nat long")
    keyed = with_dense_key(df, "nat", "k")
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 1006))
    assert _as_map(keyed, "k", "nat")[10**12 + 4] == 1005


def test_text_keys_large_path(spark, monkeypatch):
    from seedstack.operators import keys

    monkeypatch.setattr(keys, "SMALL_INPUT_ROWS", 0)
    names = [f"k{i:04d}" for i in range(300)][::-1]
    df = spark.createDataFrame([(n,) for n in names], "nat string").repartition(5)
    keyed = keys.with_dense_key(df, "nat", "k")
    assert [r.nat for r in keyed.orderBy("k").collect()] == sorted(names)
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 301))


def test_text_keys_use_code_point_order(spark):
    names = ["b", "a", "B", "ä", "A ", "aa", "z"]
    df = spark.createDataFrame([(n,) for n in names], "nat string").repartition(3)
    keyed = with_dense_key(df, "nat", "k")
    got = [r.nat for r in keyed.orderBy("k").collect()]
    assert got == sorted(names)  # Python sorts str by code point too


def test_multi_column_order(spark):
    rows = [(2024, 2, "x"), (2023, 4, "b"), (2024, 1, "a"), (2023, 4, "a")]
    df = spark.createDataFrame(rows, "y int, q int, s string")
    keyed = with_dense_key(df, ["y", "q", "s"], "k")
    assert [tuple(r)[1:] for r in keyed.orderBy("k").collect()] == sorted(rows)


def test_empty_input(spark):
    df = spark.createDataFrame([], "nat long")
    assert with_dense_key(df, "nat", "k").count() == 0


def test_numbering_tasks_grow_with_the_rows(spark, monkeypatch):
    from seedstack.operators import keys

    monkeypatch.setattr(keys, "ROWS_PER_TASK", 100)
    ids = spark.range(0, 2000).select((F.col("id") * 7 + 3).alias("nat"))
    keyed = keys.with_dense_key(ids, "nat", "k", bounds_from=ids)
    assert keyed.rdd.getNumPartitions() == 20
    assert [r.nat for r in keyed.orderBy("k").collect()] == [i * 7 + 3 for i in range(2000)]
    assert [r.k for r in keyed.orderBy("k").collect()] == list(range(1, 2001))
