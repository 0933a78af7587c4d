"""Market operators: latest-quote snapshot, volatility, summary and board.

The snapshot reduces a month of price bars to one row per ticker with
``min_by``/``max_by`` on the bar time, an aggregate that combines partial
results on the map side, so a ticker with many bars is never collected into
one task.  The month window is a pair of literal bounds on ``ts`` that Spark
pushes into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedstack import settings
from seedstack.functions import price_direction, round_half_even

SNAPSHOT_COLUMNS = [
    "ticker", "company_name", "current_price", "market_cap", "volume",
    "price_change_30d", "sector", "fetch_date", "source_system",
]


def minus_months(ts: dt.datetime, months: int) -> dt.datetime:
    """``ts`` moved back by calendar months, the day clamped to the month's end."""
    y, m = divmod(ts.month - 1 - months, 12)
    year, month = ts.year + y, m + 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def _ts_literal(ts: dt.datetime) -> Column:
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def bars_in_window(bars: DataFrame, as_of: dt.datetime, months: int = 1) -> DataFrame:
    """Bars after ``as_of`` minus ``months`` and at or before ``as_of``, with a close."""
    start = minus_months(as_of, months)
    return bars.filter(
        (F.col("ts") > _ts_literal(start))
        & (F.col("ts") <= _ts_literal(as_of))
        & F.col("close").isNotNull()
    )


def first_last_bars(window_bars: DataFrame) -> DataFrame:
    """Per ticker: the earliest and latest bar (close and volume) and their times.

    Repeated bars are copies of one (ticker, ts), so they do not change the
    result; nor does the order in which bars arrived.
    """
    bar = F.struct(F.col("close").alias("close"), F.col("volume").alias("volume"))
    return window_bars.groupBy("ticker").agg(
        F.min("ts").alias("first_ts"),
        F.min_by(bar, F.col("ts")).alias("first"),
        F.max("ts").alias("last_ts"),
        F.max_by(bar, F.col("ts")).alias("last"),
    )


def snapshot_from_first_last(
    first_last: DataFrame, profiles: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Snapshot rows from per-ticker first and last bars plus profile defaults."""
    first_close, last_close = F.col("first.close"), F.col("last.close")
    change = F.when(F.col("first_ts") == F.col("last_ts"), F.lit(0.0)).otherwise(
        F.try_divide(last_close - first_close, first_close) * F.lit(100.0)
    )
    quotes = first_last.select(
        "ticker",
        round_half_even(last_close, 2).alias("current_price"),
        F.col("last.volume").alias("volume"),
        round_half_even(change, 2).alias("price_change_30d"),
    )
    joined = quotes.join(profiles, "ticker", "left")
    is_index = F.col("ticker").startswith("^")
    return joined.select(
        "ticker",
        F.coalesce(F.col("long_name"), F.col("ticker")).alias("company_name"),
        "current_price",
        F.coalesce(F.col("market_cap"), F.lit(0).cast("long")).alias("market_cap"),
        "volume",
        "price_change_30d",
        F.coalesce(
            F.col("sector"), F.when(is_index, F.lit("Index")).otherwise(F.lit("Technology"))
        ).alias("sector"),
        F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).alias("fetch_date"),
        F.lit(settings.SOURCE_MARKET).alias("source_system"),
    )


def market_snapshot(
    bars: DataFrame, profiles: DataFrame, as_of: dt.datetime = settings.MARKET_AS_OF
) -> DataFrame:
    """Latest quote per ticker from the month of bars before ``as_of``.

    current_price is the last close, volume the last bar's volume and
    price_change_30d the change from the first to the last close in percent
    (0 with a single bar), both to 2 places.  Missing profile fields take
    defaults: the ticker as name, 0 as cap, ``Index`` as the sector of
    ``^`` tickers and ``Technology`` otherwise.
    """
    first_last = first_last_bars(bars_in_window(bars, as_of))
    return snapshot_from_first_last(first_last, profiles, as_of)


def market_volatility(snapshot: DataFrame) -> DataFrame:
    """Sample standard deviation of the 30-day changes across tickers."""
    return snapshot.agg(
        F.stddev_samp("price_change_30d").alias("market_volatility"),
        F.count("price_change_30d").alias("tickers"),
    )


def market_summary(snapshot: DataFrame) -> DataFrame:
    """Mean change, best and worst ticker; ties go to the ticker that sorts first."""
    change = F.col("price_change_30d")
    has = change.isNotNull()
    best = F.min_by(
        F.when(has, F.struct(F.col("ticker").alias("t"), change.alias("c"))),
        F.when(has, F.struct((-change).alias("k"), F.col("ticker").alias("t"))),
    )
    worst = F.min_by(
        F.when(has, F.struct(F.col("ticker").alias("t"), change.alias("c"))),
        F.when(has, F.struct(change.alias("k"), F.col("ticker").alias("t"))),
    )
    agg = snapshot.agg(
        F.count(F.lit(1)).alias("tickers"),
        F.avg(change).alias("avg_change"),
        best.alias("_best"),
        worst.alias("_worst"),
    )
    return agg.select(
        "tickers",
        "avg_change",
        F.col("_best.t").alias("best_ticker"),
        F.col("_best.c").alias("best_change"),
        F.col("_worst.t").alias("worst_ticker"),
        F.col("_worst.c").alias("worst_change"),
    )


def market_board(fact_market: DataFrame) -> DataFrame:
    """Nine market columns per ticker and a green/red price direction."""
    return fact_market.select(
        "ticker", "company_name", "current_price", "market_cap_billions", "volume",
        "price_change_30d", "sector", "fetch_date", "source_system",
        price_direction("price_change_30d").alias("direction"),
    )


def stamp_volatility(indicators: DataFrame, volatility: float | None, fallback: float = 10.0) -> DataFrame:
    """Every indicator row with market_volatility_index set to one value.

    ``volatility`` is the market volatility (a scalar); it is rounded to 2
    places, and ``fallback`` is used when it is missing.
    """
    value = volatility if volatility is not None else fallback
    stamped = round_half_even(F.lit(float(value)), 2)
    return indicators.withColumn("market_volatility_index", stamped)


def manifest_record(
    tickers_fetched: int, as_of: dt.datetime, data_source: str, status: str = "success"
) -> dict:
    """The manifest of one refresh as a plain record."""
    return {
        "fetch_timestamp": as_of.strftime("%Y-%m-%dT%H:%M:%S"),
        "data_source": data_source,
        "tickers_fetched": int(tickers_fetched),
        "api_status": status,
    }


def manifest_json(record: dict) -> str:
    return json.dumps(record, indent=2)
