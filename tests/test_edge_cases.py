"""Edge cases on small rows the tests build, odd rows included.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seedstack.operators import incremental, market
from seedstack.operators.features import startup_features
from seedstack.operators.warehouse import Warehouse
from seedstack.sources import schemas
from seedstack.sources.store import TableStore
from seedstack.plans.market_jobs import refresh_market_fact


def sources(spark, **rows):
    """Raw sources with the given rows; every other source is empty."""
    out = {}
    for name, schema in schemas.RAW_SOURCES.items():
        out[name] = spark.createDataFrame(rows.get(name, []), schema)
    return out


def startup(i, name="Acme", city="Paris", industry="SaaS", stage="Seed", founded="2020-01-01"):
    return (i, name, "F", industry, founded, "B2B", 10, city, "UK", "w", stage)


def round_(fid, sid, amount, date="2024-05-01", valuation=None, rtype="Seed"):
    return (fid, sid, rtype, amount, valuation, date, "Lead", 3)


def investor(i, name="Fund"):
    return (i, name, "Venture Capital", 1.0, 2000, "X, Y", "SaaS", "All Stages", None)


def test_startup_cleaning(spark):
    src = sources(
        spark,
        startups=[
            startup(2, name="\t Acme \n", city=None),
            startup(1, name="Beta", city=""),
            startup(2, name="\t Acme \n", city=None),
            startup(3, founded="2023-02-30"),
        ],
    )
    rows = {r.startup_id: r for r in Warehouse(spark, src).dim_startup.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert [rows[i].startup_key for i in (1, 2, 3)] == [1, 2, 3]
    assert rows[2].company_name == "Acme" and rows[2].headquarters_city == "Unknown"
    assert rows[1].headquarters_city == ""
    assert rows[3].founded_date is None
    assert rows[1].source_system == "OLTP1_Startups"


def test_calendar_from_one_date(spark):
    src = sources(spark, funding_rounds=[round_(1, 1, 10.0, date="2024-02-29")])
    wh = Warehouse(spark, src)
    cal = wh.dim_date
    assert cal.count() == 731
    first = cal.orderBy("date_key").first()
    assert first.date == dt.date(2023, 3, 1) and first.date_key == 1


def test_calendar_without_dates_centres_on_as_of(spark):
    wh = Warehouse(spark, sources(spark), calendar_as_of=dt.date(2026, 7, 1))
    bounds = wh.dim_date.agg(F.min("date"), F.max("date")).first()
    assert tuple(bounds) == (dt.date(2025, 7, 1), dt.date(2027, 7, 1))


def test_funding_cleaning_and_rejects(spark):
    src = sources(
        spark,
        startups=[startup(1)],
        investors=[investor(1), investor(2, "Other")],
        funding_rounds=[
            round_(1, 1, 8.0, valuation=1.0),
            round_(1, 1, 8.0, valuation=1.0),
            round_(2, 1, -1.0),
            round_(3, 1, 0.0),
            round_(4, 1, None),
            round_(5, 1, float("nan")),
            round_(6, 99, 5.0),
            round_(7, None, 5.0),
            round_(8, 1, 5.0, date="not-a-date"),
            round_(9, 1, 5.0, date="2024-13-01"),
        ],
    )
    wh = Warehouse(spark, src)
    fact = wh.fact_funding.collect()
    assert [(r.funding_id, r.funding_key, r.valuation_multiple) for r in fact] == [(1, 1, 0.12)]
    assert fact[0].investor_key in (1, 2)
    counts = {(r.table_name, r.reason): r.rejected_rows for r in wh.reject_counts.collect()}
    assert counts[("funding_rounds", "duplicate")] == 1
    assert counts[("funding_rounds", "non_positive_amount")] == 4
    assert counts[("funding_rounds", "unknown_startup")] == 2
    assert counts[("funding_rounds", "bad_date")] == 2
    assert sum(v for (t, _), v in counts.items() if t == "funding_rounds") + len(fact) == 10
    assert len(counts) == 7
    rejects = {r.funding_id: r.reason for r in wh.funding_rejects.collect()}
    assert rejects == {2: "non_positive_amount", 3: "non_positive_amount", 4: "non_positive_amount",
                       5: "non_positive_amount", 6: "unknown_startup", 7: "unknown_startup",
                       8: "bad_date", 9: "bad_date"}


def test_no_investors_keeps_facts_and_empties_star(spark):
    src = sources(spark, startups=[startup(1)], funding_rounds=[round_(1, 1, 5.0)])
    wh = Warehouse(spark, src)
    fact = wh.fact_funding.collect()
    assert len(fact) == 1 and fact[0].investor_key is None
    assert wh.funding_star.count() == 0


def test_investor_draw_is_roughly_uniform(spark):
    rounds = [round_(i, 1, 1.0) for i in range(1, 4001)]
    src = sources(spark, startups=[startup(1)], investors=[investor(i) for i in range(1, 5)],
                  funding_rounds=rounds)
    counts = {r.investor_key: r["count"] for r in Warehouse(spark, src).fact_funding.groupBy("investor_key").count().collect()}
    assert set(counts) == {1, 2, 3, 4}
    assert all(850 < c < 1150 for c in counts.values())


def test_revenue_ratios_and_unknown_startups(spark):
    rows = [
        (1, 1, "2024-01-31", None, 5, 3.0, 0.0, 100.0, 100.0),
        (2, 1, "2024-02-29", 50.0, 5, 3.0, 300.0, 1000.0, 0.0),
        (3, 1, "2024-03-31", 50.0, 5, float("inf"), 300.0, 1000.0, 100.0),
        (4, 2, "2024-03-31", 50.0, 5, 3.0, 300.0, 1000.0, 100.0),
        (5, 1, "2024-02-30", 50.0, 5, 3.0, 300.0, 1000.0, 100.0),
    ]
    src = sources(spark, startups=[startup(1)], revenue_metrics=rows)
    wh = Warehouse(spark, src)
    fact = {r.metric_id: r for r in wh.fact_revenue.collect()}
    assert sorted(fact) == [1, 2, 3]
    assert fact[1].ltv_cac_ratio is None and fact[1].runway_months == 0.0
    assert fact[2].ltv_cac_ratio == 3.33 and fact[2].runway_months is None
    assert fact[3].churn_rate is None and fact[3].runway_months == 6.0


def test_snapshot_from_bars(spark):
    ts = dt.datetime
    bars = [
        ("ONE", ts(2026, 6, 30, 16), 10.0, 5),
        ("TWO", ts(2026, 6, 1, 16), 100.0, 1),
        ("TWO", ts(2026, 6, 30, 16), 110.0, 2),
        ("TWO", ts(2026, 6, 30, 16), 110.0, 2),
        ("TWO", ts(2026, 5, 30, 16), 1.0, 9),
        ("OLD", ts(2026, 4, 1, 16), 1.0, 1),
        ("^IDX", ts(2026, 6, 29, 16), 4000.0, 6_000_000_000),
    ]
    df = spark.createDataFrame(bars, schemas.PRICE_BARS)
    profiles = spark.createDataFrame([("TWO", "Two Inc", 77, None)], schemas.TICKER_PROFILES)
    snap = {r.ticker: r for r in market.market_snapshot(df, profiles, ts(2026, 6, 30, 23, 59, 59)).collect()}
    assert sorted(snap) == ["ONE", "TWO", "^IDX"]
    assert snap["ONE"].price_change_30d == 0.0 and snap["ONE"].company_name == "ONE"
    assert snap["ONE"].sector == "Technology" and snap["ONE"].market_cap == 0
    assert snap["TWO"].price_change_30d == 10.0 and snap["TWO"].volume == 2
    assert snap["TWO"].company_name == "Two Inc" and snap["TWO"].sector == "Technology"
    assert snap["^IDX"].sector == "Index" and snap["^IDX"].volume == 6_000_000_000


def test_volatility_and_summary(spark):
    # Eight made-up quotes with known changes.
    changes = [("AAA", 4.03), ("BBB", 13.98), ("DDD", -5.34), ("EEE", -2.09), ("FFF", -0.51),
               ("CCC", -13.39), ("GGG", -0.37), ("HHH", -0.17)]
    snap = spark.createDataFrame(changes, "ticker string, price_change_30d double")
    vol = market.market_volatility(snap).first()
    assert round(vol.market_volatility, 3) == 7.768 and vol.tickers == 8
    s = market.market_summary(snap).first()
    assert s.tickers == 8 and abs(s.avg_change + 0.4825) < 1e-12
    assert (s.best_ticker, s.best_change, s.worst_ticker, s.worst_change) == ("BBB", 13.98, "CCC", -13.39)
    tie = spark.createDataFrame([("ZZ", 1.0), ("AA", 1.0), ("MM", None)], "ticker string, price_change_30d double")
    t = market.market_summary(tie).first()
    assert (t.tickers, t.best_ticker, t.worst_ticker) == (3, "AA", "AA")
    empty = market.market_volatility(snap.limit(1)).first()
    assert empty.market_volatility is None


def test_empty_snapshot_leaves_fact_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    old = spark.createDataFrame(
        [("AAA", "A", 1.0, 1, 1, 0.5, "Tech", "2026-01-01 00:00:00", "API_YahooFinance")],
        schemas.MARKET_SNAPSHOT,
    )
    as_of = dt.datetime(2026, 6, 30, 23, 59, 59)
    refresh_market_fact(spark, old, store, str(tmp_path / "r1"), as_of)
    before = store.paths("fact_market_data")
    out = refresh_market_fact(spark, old.limit(0), store, str(tmp_path / "r2"), as_of)
    assert out.count() == 0
    assert store.paths("fact_market_data") == before
    assert store.read("fact_market_data").count() == 1


def test_insert_missing_is_idempotent(spark):
    target = spark.createDataFrame(
        [(1, "SaaS", "Q1 2024", 1, 1.0, 1.0, "Seed"), (5, "SaaS", "Q1 2024", 2, 2.0, 1.0, "Seed")],
        schemas.MARKET_TRENDS,
    )
    cands = spark.createDataFrame(
        [("SaaS", "Q1 2024", 3, 3.0, 1.0, "Seed", 2024, 1), ("saas", "Q1 2024", 3, 3.0, 1.0, None, 2024, 1),
         ("AI/ML", "Q2 2023", 1, 1.0, 1.0, "Seed", 2023, 2)],
        "industry string, quarter string, total_deals int, total_amount_invested double, "
        "average_deal_size double, top_funded_stage string, year int, quarter_number int",
    )
    order = ["year", "quarter_number", "industry"]
    once = incremental.insert_missing(target, cands, ["industry", "quarter"], "trend_id", order)
    rows = sorted((r.trend_id, r.industry) for r in once.collect())
    assert rows == [(1, "SaaS"), (5, "SaaS"), (6, "AI/ML"), (7, "saas")]
    twice = incremental.insert_missing(once, cands, ["industry", "quarter"], "trend_id", order)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_month_append_is_idempotent(spark):
    ind = spark.createDataFrame(
        [("IND0000", "2026-06-01", *[1.0] * 7, "s"), ("IND0001", None, *[1.0] * 7, "s")],
        schemas.ECONOMIC_INDICATORS,
    )
    reading = spark.createDataFrame([(None, None, *[2.0] * 7, "new")], schemas.ECONOMIC_INDICATORS)
    as_of = dt.date(2026, 7, 15)
    once = incremental.append_month_if_absent(ind, reading, as_of)
    new = once.filter(F.col("data_source") == "new").collect()
    assert [(r.indicator_id, r.date) for r in new] == [("IND0002", "2026-07-01")]
    twice = incremental.append_month_if_absent(once, reading, as_of)
    assert twice.count() == 3
    timed = ind.unionByName(spark.createDataFrame([("IND0009", "2026-07-01 09:30:00", *[1.0] * 7, "s")], schemas.ECONOMIC_INDICATORS))
    assert incremental.append_month_if_absent(timed, reading, as_of).count() == 3


def test_append_with_ids_continues_from_max(spark):
    target = spark.createDataFrame([(3, "a"), (10, "b")], "startup_id long, name string")
    batch = spark.createDataFrame([(7, "c"), (2, "d")], "startup_id long, name string")
    out = incremental.append_with_ids(target, batch, "startup_id", "startup_id", old_id_col="old")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(3, "a", None), (10, "b", None), (11, "d", 2), (12, "c", 7)], key=str
    )
    empty = incremental.append_with_ids(target, batch.limit(0), "startup_id", "startup_id")
    assert empty.count() == 2


def test_success_label_threshold(spark):
    star = spark.createDataFrame(
        [(1, 5_000_000.0, None, 2, "SaaS", "Series B", "B2B"),
         (2, 5_000_000.01, 1.0, None, "SaaS", "Series B", "B2B"),
         (3, 9e6, 1.0, 1, "SaaS", None, "B2B"),
         (4, 9e6, 1.0, 1, "SaaS", "Series A", "B2B")],
        "startup_id long, amount_raised double, valuation double, number_of_investors int, "
        "industry string, stage string, business_model string",
    )
    got = {r.startup_id: (r.is_successful, r.total_investors) for r in startup_features(star).collect()}
    assert got == {1: (0, 2), 2: (1, 0), 3: (0, 1), 4: (0, 1)}


@pytest.mark.parametrize("steps", [1, 6])
def test_projection_matches_repeated_roll_forward(spark, steps):
    startups = spark.createDataFrame([startup(1), startup(2)], schemas.STARTUPS)
    revenue = spark.createDataFrame(
        [(1, 1, "2026-05-01", 1000.0, 10, 1.0, 1.0, 1.0, 500.0),
         (2, 1, "2026-04-01", 9999.0, 99, 1.0, 1.0, 1.0, 9999.0),
         (3, 1, "2026-05-01", 2000.0, None, 1.0, 1.0, 1.0, 600.0)],
        schemas.REVENUE_METRICS,
    )
    proj = {(r.startup_id, r.step): r for r in incremental.project_revenue(startups, revenue, dt.date(2026, 6, 1), steps).collect()}
    assert len(proj) == 2 * steps
    assert (proj[(1, 1)].monthly_revenue, proj[(1, 1)].customer_count, proj[(1, 1)].burn_rate) == (2200.0, None, 612.0)
    assert (proj[(2, 1)].monthly_revenue, proj[(2, 1)].customer_count, proj[(2, 1)].burn_rate) == (50000.0, 100, 100000.0)
    if steps == 6:
        assert proj[(2, 2)].monthly_revenue == 55000.0 and proj[(2, 2)].customer_count == 105
        assert proj[(2, 6)].reporting_date == "2026-12-01"


def test_skew_aware_join_matches_plain_join(spark):
    from seedstack.operators.lookups import hot_keys, skew_aware_join

    # Made-up rows: key 1 holds a third of them, some keys have no match, some are null.
    big = spark.createDataFrame(
        [(1, i) for i in range(3000)] + [(i % 500 + 2, i) for i in range(6000)] + [(None, 0), (9999, 1)],
        "k long, v long",
    )
    small = spark.createDataFrame([(k, f"n{k}") for k in range(1, 600)], "k long, name string")
    assert 1 in hot_keys(big, "k")
    for how in ("left", "inner"):
        got = sorted(map(tuple, skew_aware_join(big, small, "k", how).collect()), key=str)
        want = sorted(map(tuple, big.join(small, "k", how).collect()), key=str)
        assert got == want
