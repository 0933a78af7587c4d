"""Column functions on small hand-made rows, including odd ones.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seedstack import functions as sf


def one(spark, expr, schema="x double", rows=((None,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()


def test_strip_text_removes_unicode_white_space(spark):
    rows = [("\t Acme \n",), (" Beta　",), ("in ner",), ("",), (None,)]
    got = [r.v for r in spark.createDataFrame(rows, "s string").select(sf.strip_text("s").alias("v")).collect()]
    assert got == ["Acme", "Beta", "in ner", "", None]


def test_parse_iso_date_is_strict(spark):
    rows = [("2024-03-31",), ("2023-02-30",), ("31/12/2022",), ("not-a-date",), ("",), (None,),
            ("2019-01-26 09:30:00",), ("2024-1-05",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.v for r in df.select(sf.parse_iso_date("s").alias("v")).collect()]
    assert got == [dt.date(2024, 3, 31)] + [None] * 7


def test_parse_timestamp(spark):
    df = spark.createDataFrame([("2024-08-01 00:00:02",), ("bad",)], "s string")
    got = [r.v for r in df.select(sf.parse_timestamp("s").alias("v")).collect()]
    assert got == [dt.datetime(2024, 8, 1, 0, 0, 2), None]


def test_half_even_rounding_of_scaled_doubles(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.135,), (-2.5,)], "x double")
    got = [r.v for r in df.select(sf.round_half_even("x", 2).alias("v")).collect()]
    # rint(x * 100) / 100 on the scaled doubles 267.5, 12.5, 13.500000000000002
    # and -250: the results NumPy and pandas give (Python's round gives 2.67).
    assert got == [2.68, 0.12, 0.14, -2.5]


def test_valuation_multiple(spark):
    df = spark.createDataFrame([(1.0, 8.0), (None, 8.0), (float("nan"), 8.0)], "v double, a double")
    got = [r.v for r in df.select(sf.valuation_multiple("v", "a").alias("v")).collect()]
    assert got == [0.12, None, None]


def test_ltv_cac_null_on_zero_cost(spark):
    df = spark.createDataFrame([(1000.0, 0.0), (1000.0, 300.0), (None, 300.0)], "l double, c double")
    got = [r.v for r in df.select(sf.ltv_cac_ratio("l", "c").alias("v")).collect()]
    assert got == [None, 3.33, None]


def test_runway_months(spark):
    df = spark.createDataFrame([(None, 100.0), (100.0, 0.0), (50.0, 100.0), (50.0, None)], "r double, b double")
    got = [r.v for r in df.select(sf.runway_months("r", "b").alias("v")).collect()]
    assert got == [0.0, None, 6.0, None]


def test_market_cap_billions(spark):
    df = spark.createDataFrame([(3967007326208,), (None,)], "c bigint")
    got = [r.v for r in df.select(sf.market_cap_billions("c").alias("v")).collect()]
    assert got == [3967.01, None]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 3, 31),), (dt.date(2024, 6, 29),)], "d date")
    attrs = sf.calendar_attributes("d")
    rows = df.select(*[v.alias(k) for k, v in attrs.items()]).collect()
    assert (rows[0].week_of_year, rows[0].year, rows[0].day_of_week) == (1, 2024, "Monday")
    assert rows[0].is_weekend is False and rows[0].is_quarter_end is False
    assert rows[1].is_weekend is True and rows[1].is_quarter_end is True
    assert rows[2].is_weekend is True and rows[2].is_quarter_end is False


def test_labels_and_ids(spark):
    df = spark.createDataFrame([(2024, 1, 7), (2026, 4, 1234567)], "y int, q int, n bigint")
    rows = df.select(
        sf.quarter_label("y", "q").alias("p"),
        sf.quarter_label("y", "q", style="trend").alias("t"),
        sf.prefixed_id("n", "COMP", 6).alias("c"),
        sf.prefixed_id("n", "IND", 4).alias("i"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("2024-Q1", "Q1 2024", "COMP000007", "IND0007"),
        ("2026-Q4", "Q4 2026", "COMP1234567", "IND1234567"),
    ]


def test_price_direction(spark):
    df = spark.createDataFrame([(1.5,), (0.0,), (-2.0,), (None,)], "c double")
    got = [r.v for r in df.select(sf.price_direction("c").alias("v")).collect()]
    assert got == ["green", "red", "red", "red"]


def test_hash_depends_only_on_seed_and_key(spark):
    a = spark.range(0, 2000).repartition(7).select("id", sf.hash_uint32("split", 42, "id").alias("h"))
    b = spark.range(0, 2000).repartition(3).select("id", sf.hash_uint32("split", 42, "id").alias("h"))
    c = spark.range(0, 2000).select("id", sf.hash_uint32("split", 43, "id").alias("h"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
    frac = spark.range(0, 20000).select(sf.hash_fraction("split", 42, "id").alias("f"))
    share = frac.filter(F.col("f") < 0.3).count() / 20000
    assert 0.29 <= share <= 0.31


def test_exact_sum_is_order_independent(spark):
    vals = [(0.1,), (0.2,), (0.3,)] * 1000
    df = spark.createDataFrame(vals, "x double")
    s1 = df.repartition(5).agg(sf.exact_sum("x").alias("s")).first().s
    s2 = df.coalesce(1).agg(sf.exact_sum("x").alias("s")).first().s
    assert s1 == s2 == 600.0


def test_parse_timestamp_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00",)], "s string")
        assert df.select(sf.parse_timestamp("s").cast("string").alias("v")).first()["v"] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
