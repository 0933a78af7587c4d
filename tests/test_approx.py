"""Approximate quantiles and distinct counts stay within their error bounds,
checked against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from seedstack.operators import approx
from seedstack.plans import approx_jobs
from seedstack.plans.dashboard_jobs import _funding_star
from seedstack.operators.warehouse import Warehouse


def _check_quantiles(rows, group, value, result, qs, names, count_name):
    values = defaultdict(list)
    for r in rows:
        if r[group] is not None and r[value] is not None:
            values[r[group]].append(r[value])
    got = {r[group]: r for r in result.collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[g][count_name] == n
        for q, name in zip(qs, names):
            v = got[g][name]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, f"{g} {name} {v} is not a value of the group"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_amount_and_multiple_quantiles(spark, odd):
    star = _funding_star(spark, odd)
    rows = star.collect()
    _check_quantiles(rows, "round_type", "amount_raised",
                     approx_jobs.amount_quantiles_approx(spark, odd), [0.5, 0.9], ["p50", "p90"], "rounds")
    _check_quantiles(rows, "stage", "valuation_multiple",
                     approx_jobs.valuation_multiple_quantiles_approx(spark, odd),
                     [0.25, 0.5, 0.75], ["q25", "q50", "q75"], "n")


def test_revenue_quantiles_with_hot_startup(spark, sf001):
    star = Warehouse.from_dir(spark, sf001).revenue_star
    rows = star.select("industry", "monthly_revenue").collect()
    _check_quantiles(rows, "industry", "monthly_revenue",
                     approx_jobs.revenue_quantiles_approx(spark, sf001),
                     [0.25, 0.5, 0.75], ["q25", "q50", "q75"], "reports")


def test_distinct_startups_within_five_percent(spark, sf001):
    star = _funding_star(spark, sf001)
    exact = {(r.industry, r.year): r.n for r in star.filter(F.col("industry").isNotNull())
             .groupBy("industry", "year").agg(F.countDistinct("startup_id").alias("n")).collect()}
    got = {(r.industry, r.year): r.startups for r in approx_jobs.funded_startups_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_grouped_quantiles_skip_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), (None, 5.0), ("b", 2.0)], "g string, v double")
    out = {r.g: (r.c, r.m) for r in approx.grouped_quantiles(df, "g", "v", [0.5], ["m"], "c").collect()}
    assert out == {"a": (1, 1.0), "b": (1, 2.0)}
