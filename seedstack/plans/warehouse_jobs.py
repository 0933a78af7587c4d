"""Warehouse jobs: build, check and load the star schema from raw sources.

Each ``build_*`` job builds one table exactly as the full load does and
writes it to a store of its own: surrogate keys of one table must not change
under the facts of the live warehouse.  :func:`warehouse_load`
builds all seven, validates sources and results, and switches the warehouse
to the new tables in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.operators import validation
from seedstack.operators.cleaning import blanks_to_null, column_profile
from seedstack.operators.delivery import Delivery
from seedstack.operators.warehouse import Warehouse
from seedstack.sources import schemas
from seedstack.sources.store import TableStore, run_concurrently
from seedstack.sources.tables import read_csv
from seedstack.plans.common import open_warehouse, output_store, warehouse_store, write_and_read


def create_star_schema(spark: SparkSession, source_dir: str) -> list[str]:
    """Create the seven warehouse tables, empty and with their declared schemas,
    where they do not exist yet; returns the names created."""
    return warehouse_store(spark, source_dir).ensure_tables(schemas.WAREHOUSE_TABLES)


def single_table_store(spark: SparkSession, source_dir: str) -> TableStore:
    """Where tables that are built alone go."""
    return output_store(spark, source_dir, "single_tables")


def build_dim_startup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per startup with a dense surrogate key."""
    wh = open_warehouse(spark, source_dir)
    return write_and_read(single_table_store(spark, source_dir), "dim_startup", wh.dim_startup)


def build_dim_investor(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per investor id with a dense surrogate key."""
    wh = open_warehouse(spark, source_dir)
    return write_and_read(single_table_store(spark, source_dir), "dim_investor", wh.dim_investor)


def build_dim_accelerator(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per accelerator id from the accelerator file, keyed by id order."""
    wh = open_warehouse(spark, source_dir)
    return write_and_read(
        single_table_store(spark, source_dir), "dim_accelerator", wh.dim_accelerator
    )


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gapless calendar around every business date, a year of margin each side."""
    wh = open_warehouse(spark, source_dir)
    return write_and_read(single_table_store(spark, source_dir), "dim_date", wh.dim_date)


def build_fact_funding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, resolved funding rounds; the dropped ones are counted by reason."""
    wh = open_warehouse(spark, source_dir)
    out = output_store(spark, source_dir, "etl_rejects")
    out.replace("reject_counts", wh.reject_counts)
    return write_and_read(single_table_store(spark, source_dir), "fact_funding", wh.fact_funding)


def build_fact_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved revenue reports with LTV/CAC and runway; drops counted by reason."""
    wh = open_warehouse(spark, source_dir)
    out = output_store(spark, source_dir, "etl_rejects")
    out.replace("reject_counts", wh.reject_counts)
    return write_and_read(single_table_store(spark, source_dir), "fact_revenue", wh.fact_revenue)


def build_fact_market_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest quote snapshot as the market fact."""
    wh = open_warehouse(spark, source_dir)
    return write_and_read(
        single_table_store(spark, source_dir), "fact_market_data", wh.fact_market_data
    )


def funding_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funding rounds joined to their date, startup and investor attributes."""
    return open_warehouse(spark, source_dir).funding_star


def revenue_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue reports joined to their date and startup attributes."""
    return open_warehouse(spark, source_dir).revenue_star


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest business date, which sizes the calendar."""
    return open_warehouse(spark, source_dir).date_bounds


def etl_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw funding and revenue rows the load drops, by first failing reason."""
    return open_warehouse(spark, source_dir).reject_counts


def funding_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine table of rejected funding rounds with their reason."""
    wh = open_warehouse(spark, source_dir)
    return write_and_read(
        output_store(spark, source_dir, "quarantine"), "funding_rejects", wh.funding_rejects
    )


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, not-null and foreign-key violations of the raw sources."""
    wh = open_warehouse(spark, source_dir)
    report = validation.source_violations(wh.sources)
    return write_and_read(
        output_store(spark, source_dir, "validation"), "source_violations", report
    )


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw source table."""
    return validation.table_counts(open_warehouse(spark, source_dir).sources)


def warehouse_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the loaded warehouse: unique keys, required keys, no orphans.

    Checks the current warehouse tables; when none is loaded yet, loads it.
    """
    store = warehouse_store(spark, source_dir)
    if not all(store.exists(t) for t in validation.WAREHOUSE_TABLE_NAMES):
        warehouse_load(spark, source_dir)
    tables = {t: store.read(t) for t in validation.WAREHOUSE_TABLE_NAMES}
    return validation.warehouse_violations(tables)


def load_tables(store: TableStore, wh: Warehouse) -> dict[str, DataFrame]:
    """Write the seven tables, and what deliveries need, and switch to them once checked."""
    return store.replace_many({**wh.tables(), **wh.follow_up()}, validate=validation.require_clean_warehouse)


def add_delivery(store: TableStore, delivered: dict[str, DataFrame]) -> DataFrame:
    """Bring a loaded warehouse up to date with new source rows.

    ``delivered`` maps raw source names to rows.  Loaded rows and their surrogate keys
    stay as they are, waiting rounds and reports enter once their startup is there,
    and all tables switch together.  Adding the same rows again changes nothing.
    Returns each table's rows before and after.
    """
    loaded = {name: store.read(name) for name in store.manifest()}
    delivery = Delivery(store.spark, delivered, loaded)
    appended = delivery.appended()
    store.change(delivery.replaced(), appended, validate=delivery.check)
    before = validation.loaded_counts(loaded).withColumnRenamed("row_count", "rows_before")
    after = validation.loaded_counts({name: store.read(name) for name in loaded}).withColumnRenamed("row_count", "rows_after")
    return before.join(after, "table_name").select(
        "table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"), "rows_after"
    )


def load_from_drops(store: TableStore, sources: dict[str, DataFrame], drops: dict[str, str]) -> DataFrame:
    """Full load in which the sources in ``drops`` come from CSV folders or files.

    The other ``sources`` are given as they are.  Empty texts and NaN of the files count
    as null.  Returns a profile of every column of the files as it was read.
    """
    read = {name: blanks_to_null(read_csv(store.spark, path, schemas.RAW_SOURCES[name])) for name, path in drops.items()}
    load_tables(store, Warehouse(store.spark, {**sources, **read}, stage_checked=True))
    profiles = [column_profile(table).select(F.lit(name).alias("table_name"), "column_name", "filled_rows", "distinct_values") for name, table in read.items()]
    return reduce(DataFrame.unionByName, profiles)


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of the star schema, replacing the warehouse only after validation.

    Steps: read the sources with declared schemas; report source violations;
    build dimensions, then facts; report the rows cleaning drops; write all
    seven tables as new versions; check them (unique and required keys, no
    orphans); then switch the warehouse to them in one step.  A failed run
    leaves the previous warehouse current; a rerun builds identical tables.
    Returns the row count of each loaded table.
    """
    wh = open_warehouse(spark, source_dir, stage_checked=True)
    wh.tables()
    reports = {
        "source_violations": validation.source_violations(wh.sources),
        "source_counts": validation.table_counts(wh.sources),
        "reject_counts": wh.reject_counts,
    }
    store = warehouse_store(spark, source_dir)
    # The reports and the warehouse tables are independent writes.
    _, written = run_concurrently(
        [
            lambda: output_store(spark, source_dir, "load_reports").replace_many(reports),
            lambda: load_tables(store, wh),
        ]
    )
    return validation.loaded_counts(written)


# Equivalent SQL for DuckDB, over the raw sources registered as views under their
# names); it restates each table in plain SQL so tests can compare.


def iso_date_sql(col: str) -> str:
    """DuckDB: text to date only when it is exactly yyyy-MM-dd and valid."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END"
    )


def strip_sql(col: str) -> str:
    """DuckDB: remove leading and trailing Unicode white space."""
    ws = r"[\s\x{0B}\x{85}\p{Z}]"
    return f"regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g')"


def half_even_sql(expr: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def finite_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


WAREHOUSE_CTES_SQL = f"""
startups_d AS (SELECT DISTINCT ON (startup_id) * FROM startups ORDER BY startup_id),
startups_clean AS (
  SELECT startup_id, {strip_sql('company_name')} AS company_name, founder_name, industry,
         {iso_date_sql('founded_date')} AS founded_date, business_model, employee_count,
         coalesce(headquarters_city, 'Unknown') AS headquarters_city, headquarters_country,
         website, stage, 'OLTP1_Startups' AS source_system
  FROM startups_d),
dim_startup AS (
  SELECT row_number() OVER (ORDER BY startup_id) AS startup_key, * FROM startups_clean),
investors_d AS (SELECT DISTINCT ON (investor_id) * FROM investors ORDER BY investor_id),
dim_investor AS (
  SELECT row_number() OVER (ORDER BY investor_id) AS investor_key, investor_id,
         {strip_sql('investor_name')} AS investor_name, investor_type, total_aum, founded_year,
         headquarters, investment_focus, stage_preference,
         coalesce(contact_email, 'unknown@email.com') AS contact_email,
         'OLTP2_Investors' AS source_system
  FROM investors_d),
investor_n AS (SELECT count(*) AS n FROM dim_investor),
funding_d AS (
  SELECT *, {iso_date_sql('funding_date')} AS date
  FROM (SELECT DISTINCT ON (funding_id) * FROM funding_rounds ORDER BY funding_id)),
funding_kept AS (SELECT * FROM funding_d WHERE amount_raised > 0 AND NOT isnan(amount_raised)),
revenue_d AS (
  SELECT *, {iso_date_sql('reporting_date')} AS date
  FROM (SELECT DISTINCT ON (metric_id) * FROM revenue_metrics ORDER BY metric_id)),
counted_dates AS (
  SELECT date AS d FROM funding_kept
  UNION ALL SELECT {iso_date_sql('reporting_date')} FROM revenue_metrics
  UNION ALL SELECT {iso_date_sql('date')} FROM economic_indicators),
date_bounds AS (
  SELECT min(d) AS min_date, max(d) AS max_date FROM counted_dates WHERE d IS NOT NULL),
calendar AS (
  SELECT coalesce(min_date, DATE '2026-07-01') - 365 AS first_day,
         coalesce(max_date, DATE '2026-07-01') + 365 AS last_day
  FROM date_bounds),
funding_resolved AS (
  SELECT f.*, s.startup_key,
         CASE WHEN n.n > 0 THEN
           (('0x' || substr(md5('investor:42:' || f.funding_id::VARCHAR), 1, 8))::BIGINT % n.n) + 1
         END AS investor_key,
         {half_even_sql(finite_sql('f.valuation / f.amount_raised'), 2)} AS valuation_multiple,
         (f.date - c.first_day + 1)::BIGINT AS date_key
  FROM funding_kept f JOIN dim_startup s USING (startup_id) CROSS JOIN investor_n n
       CROSS JOIN calendar c
  WHERE f.date IS NOT NULL),
revenue_resolved AS (
  SELECT r.metric_id, r.startup_id, s.startup_key, (r.date - c.first_day + 1)::BIGINT AS date_key,
         r.date, {finite_sql('r.monthly_revenue')} AS monthly_revenue, r.customer_count,
         {finite_sql('r.churn_rate')} AS churn_rate,
         {finite_sql('r.customer_acquisition_cost')} AS customer_acquisition_cost,
         {finite_sql('r.lifetime_value')} AS lifetime_value,
         {finite_sql('r.burn_rate')} AS burn_rate,
         s.company_name, s.industry, s.stage
  FROM revenue_d r JOIN dim_startup s USING (startup_id) CROSS JOIN calendar c
  WHERE r.date IS NOT NULL),
revenue_measured AS (
  SELECT *,
    CASE WHEN customer_acquisition_cost <> 0 THEN
      {half_even_sql(finite_sql('lifetime_value / customer_acquisition_cost'), 2)} END AS ltv_cac_ratio,
    CASE WHEN burn_rate <> 0 THEN
      {half_even_sql(finite_sql('coalesce(monthly_revenue, 0) / burn_rate * 12'), 1)} END AS runway_months
  FROM revenue_resolved),
funding_star AS (
  SELECT f.funding_id, f.round_type, f.amount_raised, f.valuation, f.valuation_multiple,
         f.number_of_investors, f.date, month(f.date) AS month, year(f.date) AS year,
         quarter(f.date) AS quarter, f.startup_id, s.company_name, s.industry, s.business_model,
         s.employee_count, s.headquarters_country, s.stage, i.investor_name, i.investor_type,
         i.investment_focus
  FROM funding_resolved f JOIN dim_startup s USING (startup_id)
       JOIN dim_investor i ON i.investor_key = f.investor_key),
revenue_star AS (
  SELECT monthly_revenue, customer_count, churn_rate, customer_acquisition_cost, lifetime_value,
         burn_rate, ltv_cac_ratio, runway_months, date, month(date) AS month, year(date) AS year,
         company_name, industry, stage
  FROM revenue_measured)
"""


def with_warehouse_sql(select: str) -> str:
    """A query over the warehouse CTEs above."""
    return f"WITH {WAREHOUSE_CTES_SQL.strip()}\n{select.strip()}\n"


DIM_STARTUP_SQL = with_warehouse_sql("SELECT * FROM dim_startup")
DIM_INVESTOR_SQL = with_warehouse_sql("SELECT * FROM dim_investor")
DIM_ACCELERATOR_SQL = """
SELECT row_number() OVER (ORDER BY accelerator_id) AS accelerator_key, accelerator_id,
       accelerator_name, location, cohort, year, equity_taken, startups_accepted,
       funding_provided, success_rate, 'CSV_Accelerators' AS source_system
FROM (SELECT DISTINCT ON (accelerator_id) * FROM accelerators ORDER BY accelerator_id)
"""
DIM_DATE_SQL = with_warehouse_sql(
    """
SELECT (d - c.first_day + 1)::BIGINT AS date_key, d AS date, day(d) AS day, month(d) AS month,
       quarter(d) AS quarter, year(d) AS year, dayname(d) AS day_of_week, week(d) AS week_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend,
       (month(d) % 3 = 0 AND d = last_day(d)) AS is_quarter_end,
       year(d) AS fiscal_year, quarter(d) AS fiscal_quarter
FROM calendar c,
     LATERAL (SELECT unnest(generate_series(c.first_day, c.last_day, INTERVAL 1 DAY))::DATE AS d)
"""
)
DATE_BOUNDS_SQL = with_warehouse_sql("SELECT min_date, max_date FROM date_bounds")
FACT_FUNDING_SQL = with_warehouse_sql(
    """
SELECT row_number() OVER (ORDER BY funding_id) AS funding_key, funding_id, startup_key,
       investor_key, date_key, round_type, amount_raised, valuation, valuation_multiple,
       number_of_investors, 'OLTP1_Startups' AS source_system
FROM funding_resolved
"""
)
FACT_REVENUE_SQL = with_warehouse_sql(
    """
SELECT row_number() OVER (ORDER BY metric_id) AS revenue_key, metric_id, startup_key, date_key,
       monthly_revenue, customer_count, churn_rate, customer_acquisition_cost, lifetime_value,
       burn_rate, ltv_cac_ratio, runway_months, 'OLTP1_Startups' AS source_system
FROM revenue_measured
"""
)
FUNDING_STAR_SQL = with_warehouse_sql("SELECT * FROM funding_star")
REVENUE_STAR_SQL = with_warehouse_sql("SELECT * FROM revenue_star")

QUOTE_FACT_CTES_SQL = f"""
snapshot_times AS (
  SELECT snapshot_id, max(try_strptime(fetch_date, '%Y-%m-%d %H:%M:%S')) AS t
  FROM quote_snapshots GROUP BY snapshot_id),
newest AS (
  SELECT snapshot_id FROM snapshot_times WHERE t IS NOT NULL
  ORDER BY t DESC, snapshot_id DESC LIMIT 1),
newest_rows AS (
  SELECT DISTINCT ON (ticker) q.* FROM quote_snapshots q JOIN newest USING (snapshot_id)
  ORDER BY ticker),
fact_market_data AS (
  SELECT row_number() OVER (ORDER BY ticker) AS market_key, ticker, company_name, current_price,
         market_cap::DOUBLE AS market_cap, {half_even_sql('market_cap / 1e9', 2)} AS market_cap_billions,
         volume, price_change_30d, sector,
         try_strptime(fetch_date, '%Y-%m-%d %H:%M:%S') AS fetch_date,
         'API_YahooFinance' AS source_system
  FROM newest_rows)
"""
FACT_MARKET_DATA_SQL = f"WITH {QUOTE_FACT_CTES_SQL.strip()}\nSELECT * FROM fact_market_data\n"

REJECT_REASONS_SQL = with_warehouse_sql(
    """
, checked_funding AS (
  SELECT f.*, CASE WHEN NOT coalesce(f.amount_raised > 0 AND NOT isnan(f.amount_raised), false)
                   THEN 'non_positive_amount'
                   WHEN s.startup_id IS NULL THEN 'unknown_startup'
                   WHEN f.date IS NULL THEN 'bad_date' END AS reason
  FROM funding_d f LEFT JOIN (SELECT DISTINCT startup_id FROM startups) s USING (startup_id)),
checked_revenue AS (
  SELECT r.*, CASE WHEN s.startup_id IS NULL THEN 'unknown_startup'
                   WHEN r.date IS NULL THEN 'bad_date' END AS reason
  FROM revenue_d r LEFT JOIN (SELECT DISTINCT startup_id FROM startups) s USING (startup_id)),
reasons(table_name, reason) AS (VALUES
  ('funding_rounds', 'duplicate'), ('funding_rounds', 'non_positive_amount'),
  ('funding_rounds', 'unknown_startup'), ('funding_rounds', 'bad_date'),
  ('revenue_metrics', 'duplicate'), ('revenue_metrics', 'unknown_startup'),
  ('revenue_metrics', 'bad_date')),
counted AS (
  SELECT 'funding_rounds' AS table_name, 'duplicate' AS reason,
         (SELECT count(*) FROM funding_rounds) - (SELECT count(*) FROM funding_d) AS n
  UNION ALL
  SELECT 'revenue_metrics', 'duplicate',
         (SELECT count(*) FROM revenue_metrics) - (SELECT count(*) FROM revenue_d)
  UNION ALL
  SELECT 'funding_rounds', reason, count(*) FROM checked_funding WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL
  SELECT 'revenue_metrics', reason, count(*) FROM checked_revenue WHERE reason IS NOT NULL GROUP BY reason)
"""
)
ETL_REJECT_COUNTS_SQL = REJECT_REASONS_SQL + """SELECT r.table_name, r.reason, coalesce(c.n, 0)::BIGINT AS rejected_rows
FROM reasons r LEFT JOIN counted c USING (table_name, reason)
"""
FUNDING_REJECTS_SQL = REJECT_REASONS_SQL + """SELECT funding_id, reason, startup_id, round_type,
       amount_raised, valuation, funding_date, lead_investor, number_of_investors
FROM checked_funding WHERE reason IS NOT NULL
"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
    for t in validation.RAW_TABLE_NAMES
)

SOURCE_VALIDATION_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'duplicate_key' AS rule, '{c}' AS column_name, "
        f"(count({c}) - count(DISTINCT {c}))::BIGINT AS violations FROM {t}"
        for t, c in validation.SOURCE_KEYS
    ]
    + [
        f"SELECT '{t}', 'null', '{c}', (count(*) - count({c}))::BIGINT FROM {t}"
        for t, c in validation.SOURCE_REQUIRED
    ]
    + [
        f"SELECT '{t}', 'orphan', '{c}', count(*)::BIGINT FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
        for t, c, p, pc in validation.SOURCE_FOREIGN_KEYS
    ]
)

WAREHOUSE_CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'duplicate_key' AS rule, '{c}' AS column_name, 0::BIGINT AS violations"
        for t, c in validation.WAREHOUSE_KEYS
    ]
    + [f"SELECT '{t}', 'null', '{c}', 0::BIGINT" for t, c in validation.WAREHOUSE_REQUIRED]
    + [f"SELECT '{t}', 'orphan', '{c}', 0::BIGINT" for t, c, _, _ in validation.WAREHOUSE_FOREIGN_KEYS]
)

WAREHOUSE_LOAD_SQL = with_warehouse_sql(
    f"""
, {QUOTE_FACT_CTES_SQL.strip()}
SELECT 'dim_startup' AS table_name, count(*)::BIGINT AS row_count FROM dim_startup
UNION ALL SELECT 'dim_investor', count(*) FROM dim_investor
UNION ALL SELECT 'dim_accelerator', count(DISTINCT accelerator_id) FROM accelerators
UNION ALL SELECT 'dim_date', (SELECT last_day - first_day + 1 FROM calendar)
UNION ALL SELECT 'fact_funding', count(*) FROM funding_resolved
UNION ALL SELECT 'fact_revenue', count(*) FROM revenue_measured
UNION ALL SELECT 'fact_market_data', count(*) FROM fact_market_data
"""
)
