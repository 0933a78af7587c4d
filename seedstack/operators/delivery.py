"""Adds newly delivered source rows to a loaded warehouse.

The loaded tables are neither rebuilt nor rewritten: new dimension and fact rows are
appended, and their surrogate keys go on from the largest ones.  Rounds and revenue
reports whose startup was unknown wait beside the warehouse and enter the facts with
the delivery that brings the startup.  Work grows with the delivery: of the loaded facts
only the key columns are read.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.operators.keys import with_dense_key
from seedstack.operators.validation import require_clean_warehouse
from seedstack.operators.warehouse import LOAD_STATE, WAITING_FUNDING, WAITING_REVENUE, Warehouse
from seedstack.sources import schemas
from seedstack.sources.store import run_concurrently

# Where the rows of a source go, the source's id there, and the table's surrogate key.
TARGETS = {
    "startups": ("dim_startup", "startup_id", "startup_key"),
    "investors": ("dim_investor", "investor_id", "investor_key"),
    "accelerators": ("dim_accelerator", "accelerator_id", "accelerator_key"),
    "funding_rounds": ("fact_funding", "funding_id", "funding_key"),
    "revenue_metrics": ("fact_revenue", "metric_id", "revenue_key"),
}


def not_loaded(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` the (much larger) ``table`` lacks."""
    known = table.select(key).join(rows.select(key).distinct(), key, "left_semi")
    return rows.join(known, key, "left_anti")


class Delivery(Warehouse):
    """The rows that a delivery adds to the warehouse in ``loaded``.

    ``delivered`` maps raw source names to their new rows; rows that were loaded
    before are ignored.  ``loaded`` holds the warehouse tables and those beside them.
    """

    def __init__(self, spark: SparkSession, delivered: Mapping[str, DataFrame], loaded: Mapping[str, DataFrame], **kwargs):
        sources = {name: spark.createDataFrame([], schema) for name, schema in schemas.RAW_SOURCES.items()} | dict(delivered)
        for name, (table, key, _) in TARGETS.items():
            if name in delivered:
                sources[name] = not_loaded(sources[name], loaded[table], key)
        sources["funding_rounds"] = sources["funding_rounds"].unionByName(loaded[WAITING_FUNDING])
        sources["revenue_metrics"] = sources["revenue_metrics"].unionByName(loaded[WAITING_REVENUE])
        super().__init__(spark, sources, stage_checked=True, **kwargs)
        self.loaded = loaded
        self.before = loaded[LOAD_STATE].first()

    def _continued(self, rows: DataFrame, source: str) -> DataFrame:
        """Rows numbered from 1, with keys that go on from the loaded ones."""
        table, _, key = TARGETS[source]
        last = self.loaded[table].agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        return rows.withColumn(key, F.col(key) + F.lit(last))

    @cached_property
    def new_startups(self) -> DataFrame:
        numbered = with_dense_key(self.startups_clean, "startup_id", "startup_key")
        return self._stage(self._continued(numbered, "startups").select(*schemas.columns(schemas.DIM_STARTUP)))

    @cached_property
    def dim_startup(self) -> DataFrame:
        """Loaded and new startups, against which the facts resolve."""
        return self.loaded["dim_startup"].unionByName(self.new_startups)

    @cached_property
    def investor_count(self) -> int:
        return self.loaded["dim_investor"].count() + self.source("investors").select("investor_id").distinct().count()

    @cached_property
    def date_bounds(self) -> DataFrame:
        seen = self.loaded[LOAD_STATE].select(F.inline(F.array(*[F.struct(F.date_from_unix_date(c).alias("d")) for c in ("first_day", "last_day")])))
        return self.counted_dates.unionByName(seen).agg(F.min("d").alias("min_date"), F.max("d").alias("max_date"))

    @cached_property
    def calendar_origin(self) -> int:
        """Loaded days keep their keys, and earlier days get keys below 1."""
        if self.before["first_day"] is None:  # no fact has a date yet
            return self.calendar_range[0]
        return self.loaded["dim_date"].where("date_key = 1").select(F.unix_date("date")).first()[0]

    @cached_property
    def newest_snapshot(self) -> tuple[str, int] | None:
        """The newest of the delivered snapshots and the loaded one."""
        loaded = (self.before["snapshot_time"], self.before["snapshot_id"])
        return max((s for s in (super().newest_snapshot, loaded) if s is not None and s[0] is not None), default=None)

    def appended(self) -> dict[str, DataFrame]:
        """New rows of the dimensions and of the two growing facts."""
        self.prefetch()
        self.new_startups
        run_concurrently([lambda: self.funding_checked, lambda: self.revenue_checked])
        return {
            "dim_startup": self.new_startups,
            "dim_investor": self._continued(self.dim_investor, "investors"),
            "dim_accelerator": self._continued(self.dim_accelerator, "accelerators"),
            "fact_funding": self._continued(self.fact_funding, "funding_rounds"),
            "fact_revenue": self._continued(self.fact_revenue, "revenue_metrics"),
        }

    def replaced(self) -> dict[str, DataFrame]:
        """Tables of bounded size that are written anew: calendar, quotes and what waits."""
        tables = self.follow_up()
        if self.day_bounds != self.before[:2]:
            tables["dim_date"] = self.dim_date
        if self.newest_snapshot not in (None, self.before[2:]):
            tables["fact_market_data"] = self.fact_market_data
        return tables

    def check(self, written: Mapping[str, DataFrame]) -> None:
        """Raise unless the new rows fit the warehouse; loaded facts aren't read again."""
        whole = {t: self.loaded[t].unionByName(written[t]) for t in ("dim_startup", "dim_investor", "dim_accelerator")}
        require_clean_warehouse({**self.loaded, **written, **whole})
