"""Builders of the star schema: four dimensions, three facts and two stars.

:class:`Warehouse` wraps the raw source DataFrames and builds each table
lazily, once.  Dimensions come first because facts resolve their natural keys
against them.  Everything is a Spark plan; only a few scalars (calendar
bounds, the investor count, the newest snapshot id) reach the driver.

Join shape, per fact: one shuffle join of the fact with the startup
dimension (adaptive execution splits the hot startup's partition), no join
at all for the calendar (a date's key is its day number), and one join on the
drawn investor key.  The star datasets carry the startup columns out of that
same join instead of joining the dimension a second time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack import settings
from seedstack.functions import (
    calendar_attributes,
    ltv_cac_ratio,
    market_cap_billions,
    parse_iso_date,
    parse_timestamp,
    runway_months,
    valuation_multiple,
)
from seedstack.operators.cleaning import (
    dedup_by_key,
    fill_defaults,
    finite_columns,
    positive,
    strip_columns,
    tag_source,
)
from seedstack.operators.keys import with_dense_key
from seedstack.operators.lookups import (
    assign_sampled_key,
    broadcast_if_bounded,
    date_key,
    hot_keys,
    skew_aware_join,
)
from seedstack.settings import checkpoint_root
from seedstack.sources import schemas
from seedstack.sources.store import run_concurrently

REVENUE_MEASURES = [
    "monthly_revenue",
    "customer_count",
    "churn_rate",
    "customer_acquisition_cost",
    "lifetime_value",
    "burn_rate",
]
REVENUE_DOUBLE_MEASURES = [m for m in REVENUE_MEASURES if m != "customer_count"]

FUNDING_STAR_COLUMNS = [
    "funding_id", "round_type", "amount_raised", "valuation", "valuation_multiple",
    "number_of_investors", "date", "month", "year", "quarter", "startup_id",
    "company_name", "industry", "business_model", "employee_count",
    "headquarters_country", "stage", "investor_name", "investor_type", "investment_focus",
]

REVENUE_STAR_COLUMNS = [
    "monthly_revenue", "customer_count", "churn_rate", "customer_acquisition_cost",
    "lifetime_value", "burn_rate", "ltv_cac_ratio", "runway_months", "date", "month",
    "year", "company_name", "industry", "stage",
]

STAR_STARTUP_COLUMNS = [
    "company_name", "industry", "business_model", "employee_count",
    "headquarters_country", "stage",
]

# Tables beside the warehouse that the next delivery of source rows starts from.
WAITING_FUNDING, WAITING_REVENUE, LOAD_STATE = "waiting_funding", "waiting_revenue", "load_state"
LOAD_STATE_COLUMNS = "first_day int, last_day int, snapshot_time string, snapshot_id long"

FUNDING_REASONS = ["duplicate", "non_positive_amount", "unknown_startup", "bad_date"]
REVENUE_REASONS = ["duplicate", "unknown_startup", "bad_date"]


class Warehouse:
    """The star schema over a set of raw sources, built lazily.

    ``sources`` maps raw source names to DataFrames with the declared
    schemas.  ``seed`` drives the repeatable investor draw; ``calendar_as_of``
    centres the calendar when no source has a date.  With ``stage_checked``
    (the full load) the checked funding and revenue rows are written once and
    reused by the calendar, the facts and the reports; single-table jobs
    leave it off and build only what they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, DataFrame],
        seed: int = settings.DEFAULT_SEED,
        calendar_as_of: dt.date = settings.CALENDAR_AS_OF,
        stage_checked: bool = False,
    ):
        self.spark = spark
        self.stage_checked = stage_checked
        self.sources = dict(sources)
        self.seed = seed
        self.calendar_as_of = calendar_as_of
        self._stage_dir: str | None = None
        self._hot: dict[str, list] = {}
        self._staged = 0

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, **kwargs) -> Warehouse:
        from seedstack.sources import read_sources

        return cls(spark, read_sources(spark, source_dir), **kwargs)

    def source(self, name: str) -> DataFrame:
        return self.sources[name]

    def prefetch(self) -> None:
        """Compute the build's independent scalars together, one thread each.

        They are small jobs (hot keys, investor count, newest snapshot) that
        would otherwise run one after another.
        """
        run_concurrently(
            [
                lambda: self._hot_startups("funding_rounds"),
                lambda: self._hot_startups("revenue_metrics"),
                lambda: self.investor_count,
                lambda: self.newest_snapshot,
            ]
        )

    # Dimensions ---------------------------------------------------------

    @cached_property
    def startups_clean(self) -> DataFrame:
        """One cleaned row per startup_id, without the surrogate key."""
        df = dedup_by_key(self.source("startups"), ["startup_id"])
        df = strip_columns(df, ["company_name"])
        df = df.withColumn("founded_date", parse_iso_date("founded_date"))
        df = fill_defaults(df, {"headquarters_city": "Unknown"})
        return tag_source(df, settings.SOURCE_STARTUPS)

    @cached_property
    def dim_startup(self) -> DataFrame:
        keyed = with_dense_key(
            self.startups_clean, "startup_id", "startup_key",
            bounds_from=self.source("startups"),
        ).select(*schemas.columns(schemas.DIM_STARTUP))
        # Both facts resolve against it; in the full load, number it once.
        return self._stage(keyed) if self.stage_checked else keyed

    @cached_property
    def investors_clean(self) -> DataFrame:
        df = dedup_by_key(self.source("investors"), ["investor_id"])
        df = strip_columns(df, ["investor_name"])
        df = fill_defaults(df, {"contact_email": "unknown@email.com"})
        return tag_source(df, settings.SOURCE_INVESTORS)

    @cached_property
    def dim_investor(self) -> DataFrame:
        keyed = with_dense_key(
            self.investors_clean, "investor_id", "investor_key",
            bounds_from=self.source("investors"),
        )
        return keyed.select(*schemas.columns(schemas.DIM_INVESTOR))

    @cached_property
    def investor_count(self) -> int:
        """Number of investors the draw chooses from (a scalar)."""
        return self.source("investors").select("investor_id").distinct().count()

    @cached_property
    def dim_accelerator(self) -> DataFrame:
        df = dedup_by_key(self.source("accelerators"), ["accelerator_id"])
        df = tag_source(df, settings.SOURCE_ACCELERATORS)
        keyed = with_dense_key(df, "accelerator_id", "accelerator_key")
        return keyed.select(*schemas.columns(schemas.DIM_ACCELERATOR))

    # Calendar -----------------------------------------------------------

    @cached_property
    def funding_kept(self) -> DataFrame:
        """Distinct rounds with a positive amount, dates parsed (no startup check)."""
        df = dedup_by_key(self.source("funding_rounds"), ["funding_id"])
        return df.filter(positive("amount_raised")).withColumn(
            "date", parse_iso_date("funding_date")
        )

    @cached_property
    def counted_dates(self) -> DataFrame:
        """Every business date that sizes the calendar, one column ``d``.

        Funding dates count for every distinct round with a positive amount
        (whether or not its startup is known); revenue dates for every row.
        """
        if self.stage_checked:
            # Reuse the staged rows when the full load has built them.
            funding = self.funding_checked.filter(
                F.coalesce(F.col("reason") != F.lit("non_positive_amount"), F.lit(True))
            ).select(F.col("date").alias("d"))
            revenue = self.revenue_checked.select(F.col("date").alias("d"))
        else:
            funding = self.funding_kept.select(F.col("date").alias("d"))
            revenue = self.source("revenue_metrics").select(
                parse_iso_date("reporting_date").alias("d")
            )
        indicators = self.source("economic_indicators").select(parse_iso_date("date").alias("d"))
        return funding.unionByName(revenue).unionByName(indicators).filter(F.col("d").isNotNull())

    @cached_property
    def date_bounds(self) -> DataFrame:
        """One row: earliest and latest counted date (both null when none)."""
        return self.counted_dates.agg(F.min("d").alias("min_date"), F.max("d").alias("max_date"))

    @cached_property
    def day_bounds(self) -> tuple[int | None, int | None]:
        """The date bounds in days since 1970-01-01."""
        return tuple(self.date_bounds.select(F.unix_date("min_date"), F.unix_date("max_date")).first())

    @cached_property
    def calendar_range(self) -> tuple[int, int]:
        """First and last day of the calendar, in days since 1970-01-01.

        The margin can reach past the year 9999, where Python's dates end.
        """
        lo, hi = self.day_bounds
        if lo is None or hi is None:
            lo = hi = (self.calendar_as_of - dt.date(1970, 1, 1)).days
        return lo - 365, hi + 365

    @property
    def calendar_origin(self) -> int:
        """The day with key 1."""
        return self.calendar_range[0]

    @property
    def calendar_days(self) -> int:
        first, last = self.calendar_range
        return last - first + 1

    @cached_property
    def dim_date(self) -> DataFrame:
        first, _ = self.calendar_range
        days = self.spark.range(0, self.calendar_days)
        dates = days.select(
            (F.col("id") + (first - self.calendar_origin + 1)).cast("long").alias("date_key"),
            F.date_from_unix_date((F.col("id") + first).cast("int")).alias("date"),
        )
        attrs = calendar_attributes("date")
        return dates.select("date_key", "date", *[v.alias(k) for k, v in attrs.items()])

    def _date_key(self, col: str) -> Column:
        return date_key(col, F.date_from_unix_date(F.lit(self.calendar_origin)))

    # Startup resolution -------------------------------------------------

    def _hot_startups(self, table: str) -> list:
        """Startup ids holding an outsized share of ``table``, found once per build."""
        if table not in self._hot:
            self._hot[table] = hot_keys(self.source(table), "startup_id")
        return self._hot[table]

    def _startup_lookup(self, with_key: bool, carry: list[str]) -> DataFrame:
        dim = self.dim_startup if with_key else self.startups_clean
        cols = ["startup_id", *(["startup_key"] if with_key else []), *carry]
        return dim.select(*cols).withColumn("_known", F.lit(True))

    # Staging -------------------------------------------------------------

    def _stage(self, df: DataFrame) -> DataFrame:
        """Write an intermediate as Parquet under the shared checkpoint folder.

        The checked funding and revenue rows feed the calendar, the facts,
        the reject counts and the quarantine; staging them once means the raw
        tables are de-duplicated and joined once instead of once per use.
        """
        if self._stage_dir is None:
            self._stage_dir = f"{checkpoint_root(self.spark)}/seedstack-stage/{uuid.uuid4().hex}"
        self._staged += 1
        path = f"{self._stage_dir}/{self._staged}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def funding_checked(self) -> DataFrame:
        """Distinct rounds with startup key, parsed date and first failing reason."""
        checked = self._funding_checked(with_key=True, carry=[])
        return self._stage(checked) if self.stage_checked else checked

    @cached_property
    def revenue_checked(self) -> DataFrame:
        """Distinct revenue rows with startup key, parsed date and first failing reason."""
        checked = self._revenue_checked(with_key=True, carry=[])
        return self._stage(checked) if self.stage_checked else checked

    def _checked_for_reports(self, kind: str) -> DataFrame:
        if self.stage_checked:
            return self.funding_checked if kind == "funding" else self.revenue_checked
        # Reports need no surrogate keys; skip numbering the startups.
        if kind == "funding":
            return self._funding_checked(with_key=False, carry=[])
        return self._revenue_checked(with_key=False, carry=[])

    # Funding ------------------------------------------------------------

    def _funding_checked(self, with_key: bool, carry: list[str]) -> DataFrame:
        """Distinct rounds with the first failing reason (null when kept)."""
        rounds = dedup_by_key(self.source("funding_rounds"), ["funding_id"]).withColumn(
            "date", parse_iso_date("funding_date")
        )
        joined = skew_aware_join(
            rounds, self._startup_lookup(with_key, carry), "startup_id",
            hot=self._hot_startups("funding_rounds"),
        )
        reason = (
            F.when(~positive("amount_raised"), F.lit("non_positive_amount"))
            .when(F.col("_known").isNull(), F.lit("unknown_startup"))
            .when(F.col("date").isNull(), F.lit("bad_date"))
        )
        return joined.withColumn("reason", reason).drop("_known")

    def _funding_resolved(self, with_key: bool, carry: list[str]) -> DataFrame:
        checked = self.funding_checked if with_key and not carry else self._funding_checked(with_key, carry)
        kept = checked.filter(F.col("reason").isNull()).drop("reason")
        kept = assign_sampled_key(kept, "funding_id", self.investor_count, self.seed, "investor_key")
        return kept.withColumn(
            "valuation_multiple", valuation_multiple("valuation", "amount_raised")
        )

    @cached_property
    def fact_funding(self) -> DataFrame:
        resolved = self._funding_resolved(with_key=True, carry=[])
        resolved = resolved.withColumn("date_key", self._date_key("date"))
        resolved = tag_source(resolved, settings.SOURCE_STARTUPS)
        keyed = with_dense_key(
            resolved, "funding_id", "funding_key", bounds_from=self.source("funding_rounds")
        )
        return keyed.select(*schemas.columns(schemas.FACT_FUNDING))

    @cached_property
    def funding_rejects(self) -> DataFrame:
        """Distinct rounds the load rejects, with the first failing reason."""
        checked = self._checked_for_reports("funding")
        return checked.filter(F.col("reason").isNotNull()).select(
            "funding_id", "reason", "startup_id", "round_type", "amount_raised",
            "valuation", "funding_date", "lead_investor", "number_of_investors",
        )

    @cached_property
    def funding_star(self) -> DataFrame:
        """Rounds with their date, startup and (drawn) investor attributes.

        Equal to joining fact_funding with dim_date, dim_startup and
        dim_investor on their surrogate keys; the startup columns come out of
        the resolving join and the calendar columns from the date itself.
        """
        resolved = self._funding_resolved(with_key=False, carry=STAR_STARTUP_COLUMNS)
        investors = self.dim_investor.select(
            "investor_key", "investor_name", "investor_type", "investment_focus"
        )
        star = resolved.join(investors, "investor_key", "inner")
        star = star.withColumns(
            {"month": F.month("date"), "year": F.year("date"), "quarter": F.quarter("date")}
        )
        return star.select(*FUNDING_STAR_COLUMNS)

    # Revenue ------------------------------------------------------------

    def _revenue_checked(self, with_key: bool, carry: list[str]) -> DataFrame:
        rows = dedup_by_key(self.source("revenue_metrics"), ["metric_id"]).withColumn(
            "date", parse_iso_date("reporting_date")
        )
        joined = skew_aware_join(
            rows, self._startup_lookup(with_key, carry), "startup_id",
            hot=self._hot_startups("revenue_metrics"),
        )
        reason = F.when(F.col("_known").isNull(), F.lit("unknown_startup")).when(
            F.col("date").isNull(), F.lit("bad_date")
        )
        return joined.withColumn("reason", reason).drop("_known")

    def _revenue_resolved(self, with_key: bool, carry: list[str]) -> DataFrame:
        checked = self.revenue_checked if with_key and not carry else self._revenue_checked(with_key, carry)
        kept = checked.filter(F.col("reason").isNull()).drop("reason")
        kept = finite_columns(kept, REVENUE_DOUBLE_MEASURES)
        return kept.withColumns(
            {
                "ltv_cac_ratio": ltv_cac_ratio("lifetime_value", "customer_acquisition_cost"),
                "runway_months": runway_months("monthly_revenue", "burn_rate"),
            }
        )

    @cached_property
    def fact_revenue(self) -> DataFrame:
        resolved = self._revenue_resolved(with_key=True, carry=[])
        resolved = resolved.withColumn("date_key", self._date_key("date"))
        resolved = tag_source(resolved, settings.SOURCE_STARTUPS)
        keyed = with_dense_key(
            resolved, "metric_id", "revenue_key", bounds_from=self.source("revenue_metrics")
        )
        return keyed.select(*schemas.columns(schemas.FACT_REVENUE))

    @cached_property
    def revenue_star(self) -> DataFrame:
        """Revenue reports with their date and startup attributes."""
        resolved = self._revenue_resolved(with_key=False, carry=["company_name", "industry", "stage"])
        star = resolved.withColumns({"month": F.month("date"), "year": F.year("date")})
        return star.select(*REVENUE_STAR_COLUMNS)

    # Rejections ---------------------------------------------------------

    @cached_property
    def reject_counts(self) -> DataFrame:
        """Raw rows the load drops, per table and first failing reason."""
        funding_raw = self.source("funding_rounds").agg(F.count(F.lit(1)).alias("n"))
        revenue_raw = self.source("revenue_metrics").agg(F.count(F.lit(1)).alias("n"))
        funding = self._checked_for_reports("funding")
        revenue = self._checked_for_reports("revenue")

        def by_reason(checked: DataFrame, raw: DataFrame, table: str) -> DataFrame:
            # Copies beyond the first = raw rows minus distinct rows.
            distinct = checked.agg((-F.count(F.lit(1))).alias("n"))
            dup = (
                raw.unionByName(distinct)
                .agg(F.sum("n").alias("rejected_rows"))
                .select(F.lit(table).alias("table_name"), F.lit("duplicate").alias("reason"), "rejected_rows")
            )
            rest = (
                checked.filter(F.col("reason").isNotNull())
                .groupBy("reason")
                .agg(F.count(F.lit(1)).alias("rejected_rows"))
                .select(F.lit(table).alias("table_name"), "reason", "rejected_rows")
            )
            return dup.unionByName(rest)

        counted = by_reason(funding, funding_raw, "funding_rounds").unionByName(
            by_reason(revenue, revenue_raw, "revenue_metrics")
        )
        every = self.spark.createDataFrame(
            [("funding_rounds", r, i) for i, r in enumerate(FUNDING_REASONS)]
            + [("revenue_metrics", r, i) for i, r in enumerate(REVENUE_REASONS)],
            "table_name string, reason string, _order int",
        )
        return (
            F.broadcast(every)
            .join(counted, ["table_name", "reason"], "left")
            .select(
                "table_name",
                "reason",
                F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("long").alias("rejected_rows"),
            )
        )

    # Market -------------------------------------------------------------

    @cached_property
    def newest_snapshot(self) -> tuple[str, int] | None:
        """Fetch time and id of the newest quote snapshot: latest time, then largest id."""
        snaps = self.source("quote_snapshots")
        per_snapshot = snaps.groupBy("snapshot_id").agg(
            F.max(parse_timestamp("fetch_date")).alias("t")
        ).filter(F.col("t").isNotNull())
        per_snapshot = per_snapshot.select("snapshot_id", "t", F.col("t").cast("string").alias("time"))
        row = per_snapshot.orderBy(F.col("t").desc(), F.col("snapshot_id").desc()).first()
        return None if row is None else (row["time"], int(row["snapshot_id"]))

    @cached_property
    def fact_market_data(self) -> DataFrame:
        newest = self.newest_snapshot
        snaps = self.source("quote_snapshots")
        if newest is None:
            rows = snaps.limit(0)
        else:
            rows = snaps.filter(F.col("snapshot_id") == F.lit(newest[1]))
        return market_fact_from_snapshot(
            rows.drop("snapshot_id"), fetch_date=parse_timestamp("fetch_date")
        )

    # What later deliveries need -------------------------------------------

    def follow_up(self) -> dict[str, DataFrame]:
        """Rows that wait for their startup, and what the calendar and the quotes have seen.

        They are kept beside the warehouse tables, so that a later delivery can
        admit waiting rows and extend the calendar without the old sources.
        """
        waiting = F.col("reason") == F.lit("unknown_startup")
        return {
            WAITING_FUNDING: self.funding_checked.where(waiting).select(*schemas.columns(schemas.FUNDING_ROUNDS)),
            WAITING_REVENUE: self.revenue_checked.where(waiting).select(*schemas.columns(schemas.REVENUE_METRICS)),
            LOAD_STATE: self.spark.createDataFrame([(*self.day_bounds, *(self.newest_snapshot or (None, None)))], LOAD_STATE_COLUMNS),
        }

    # The seven tables ----------------------------------------------------

    def tables(self) -> dict[str, DataFrame]:
        self.prefetch()
        if self.stage_checked:
            # Stage the checked facts first so the calendar and the reports reuse them,
            # and before them the dimension that both resolve against.
            self.dim_startup
            run_concurrently([lambda: self.funding_checked, lambda: self.revenue_checked])
        return {
            "dim_startup": self.dim_startup,
            "dim_investor": self.dim_investor,
            "dim_accelerator": self.dim_accelerator,
            "dim_date": self.dim_date,
            "fact_funding": self.fact_funding,
            "fact_revenue": self.fact_revenue,
            "fact_market_data": self.fact_market_data,
        }


def market_fact_from_snapshot(snapshot: DataFrame, fetch_date: Column) -> DataFrame:
    """Market fact rows from one snapshot (one row per ticker).

    ``fetch_date`` gives the fact's timestamp, for example the parsed fetch
    text of the feed, or the refresh time.  A snapshot holds one quote per
    ticker, so its size is bounded by the ticker list.
    """
    rows = dedup_by_key(snapshot.select(*schemas.columns(schemas.MARKET_SNAPSHOT)), ["ticker"])
    rows = rows.withColumns(
        {
            "fetch_date": fetch_date,
            "market_cap_billions": market_cap_billions("market_cap"),
            "market_cap": F.col("market_cap").cast("double"),
            "source_system": F.lit(settings.SOURCE_MARKET),
        }
    )
    keyed = with_dense_key(rows, "ticker", "market_key", known_rows=rows.count())
    return keyed.select(*schemas.columns(schemas.FACT_MARKET_DATA))


def funding_star_from_tables(tables: Mapping[str, DataFrame], calendar_days: int | None = None) -> DataFrame:
    """The funding star from loaded warehouse tables, joined on surrogate keys."""
    fact = tables["fact_funding"]
    dates = broadcast_if_bounded(
        tables["dim_date"].select("date_key", "date", "month", "year", "quarter"), calendar_days
    )
    startups = tables["dim_startup"].select("startup_key", "startup_id", *STAR_STARTUP_COLUMNS)
    investors = tables["dim_investor"].select(
        "investor_key", "investor_name", "investor_type", "investment_focus"
    )
    star = (
        fact.join(dates, "date_key", "inner")
        .join(startups, "startup_key", "inner")
        .join(investors, "investor_key", "inner")
    )
    return star.select(*FUNDING_STAR_COLUMNS)


def revenue_star_from_tables(tables: Mapping[str, DataFrame], calendar_days: int | None = None) -> DataFrame:
    """The revenue star from loaded warehouse tables, joined on surrogate keys."""
    dates = broadcast_if_bounded(
        tables["dim_date"].select("date_key", "date", "month", "year"), calendar_days
    )
    startups = tables["dim_startup"].select("startup_key", "company_name", "industry", "stage")
    star = tables["fact_revenue"].join(dates, "date_key", "inner").join(
        startups, "startup_key", "inner"
    )
    return star.select(*REVENUE_STAR_COLUMNS)
