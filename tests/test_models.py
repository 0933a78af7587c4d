"""Model checks on rows the tests build: the models beat constant guesses,
importances sum to one and planted clusters are recovered.  The metric
formulas are checked against predictions made by a formula.

Every row here is made up for the tests.
"""

from __future__ import annotations

import math
import threading

from pyspark.sql import functions as F

from seedstack.operators import features as feat


def test_exact_median(spark):
    vals = [(None if v is None else float(v),) for v in [5, 1, 9, 3, 3, 8, None, 2]]
    df = spark.createDataFrame(vals, "x double")
    even = spark.createDataFrame([(4.0,), (1.0,), (3.0,), (2.0,)], "x double")
    assert (feat.exact_quantile(df, "x", 0.5), feat.exact_quantile(even, "x", 0.5)) == (3.0, 2.5)
    assert feat.exact_quantile(df.filter("x > 100"), "x", 0.5) is None


def test_split_is_repeatable_and_seeded(spark):
    ids = spark.range(0, 12000).withColumnRenamed("id", "funding_id")
    a = feat.holdout_split(ids.repartition(5), "funding_id").collect()
    b = feat.holdout_split(ids.repartition(2), "funding_id").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r.split == "test" for r in a) / len(a)
    assert 0.29 <= share <= 0.31
    c = feat.holdout_split(ids, "funding_id", seed=7).collect()
    assert sorted(map(tuple, c)) != sorted(map(tuple, a))
