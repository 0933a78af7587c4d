"""Declared schemas of the raw sources and of the warehouse tables.

Every source is read with its declared schema, never an inferred one, so a
file that drifts fails loudly instead of silently changing types.  Dates of
the operational sources arrive as ``yyyy-MM-dd`` text and are parsed by the
cleaning step.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

STARTUPS = _schema(
    ("startup_id", L), ("company_name", S), ("founder_name", S), ("industry", S),
    ("founded_date", S), ("business_model", S), ("employee_count", I),
    ("headquarters_city", S), ("headquarters_country", S), ("website", S), ("stage", S),
)

FUNDING_ROUNDS = _schema(
    ("funding_id", L), ("startup_id", L), ("round_type", S), ("amount_raised", D),
    ("valuation", D), ("funding_date", S), ("lead_investor", S),
    ("number_of_investors", I),
)

REVENUE_METRICS = _schema(
    ("metric_id", L), ("startup_id", L), ("reporting_date", S), ("monthly_revenue", D),
    ("customer_count", I), ("churn_rate", D), ("customer_acquisition_cost", D),
    ("lifetime_value", D), ("burn_rate", D),
)

INVESTORS = _schema(
    ("investor_id", L), ("investor_name", S), ("investor_type", S), ("total_aum", D),
    ("founded_year", I), ("headquarters", S), ("investment_focus", S),
    ("stage_preference", S), ("contact_email", S),
)

PORTFOLIO_COMPANIES = _schema(
    ("portfolio_id", L), ("investor_id", L), ("company_name", S),
    ("investment_date", S), ("investment_amount", D), ("equity_percentage", D),
    ("current_valuation", D), ("exit_status", S),
)

MARKET_TRENDS = _schema(
    ("trend_id", L), ("industry", S), ("quarter", S), ("total_deals", I),
    ("total_amount_invested", D), ("average_deal_size", D), ("top_funded_stage", S),
)

ACCELERATORS = _schema(
    ("accelerator_id", S), ("accelerator_name", S), ("location", S), ("cohort", S),
    ("year", I), ("startups_accepted", I), ("equity_taken", D),
    ("funding_provided", D), ("success_rate", D),
)

ECONOMIC_INDICATORS = _schema(
    ("indicator_id", S), ("date", S), ("gdp_growth_rate", D), ("unemployment_rate", D),
    ("inflation_rate", D), ("interest_rate", D), ("market_volatility_index", D),
    ("venture_capital_index", D), ("startup_confidence_score", D), ("data_source", S),
)

COMPETITORS = _schema(
    ("competitor_id", S), ("company_name", S), ("industry", S),
    ("estimated_revenue", D), ("employee_count", I), ("market_share", D),
    ("growth_rate", D), ("funding_stage", S), ("competitive_advantage", S),
)

PRICE_BARS = _schema(
    ("ticker", S), ("ts", TimestampNTZType()), ("close", D), ("volume", L),
)

TICKER_PROFILES = _schema(
    ("ticker", S), ("long_name", S), ("market_cap", L), ("sector", S),
)

QUOTE_SNAPSHOTS = _schema(
    ("snapshot_id", L), ("ticker", S), ("company_name", S), ("current_price", D),
    ("market_cap", L), ("volume", L), ("price_change_30d", D), ("sector", S),
    ("fetch_date", S), ("source_system", S),
)

# The market snapshot file: one latest quote per ticker.
MARKET_SNAPSHOT = _schema(
    ("ticker", S), ("company_name", S), ("current_price", D), ("market_cap", L),
    ("volume", L), ("price_change_30d", D), ("sector", S), ("fetch_date", S),
    ("source_system", S),
)

MANIFEST = _schema(
    ("fetch_timestamp", S), ("data_source", S), ("tickers_fetched", I),
    ("api_status", S),
)

RAW_SOURCES: dict[str, StructType] = {
    "startups": STARTUPS,
    "funding_rounds": FUNDING_ROUNDS,
    "revenue_metrics": REVENUE_METRICS,
    "investors": INVESTORS,
    "portfolio_companies": PORTFOLIO_COMPANIES,
    "market_trends": MARKET_TRENDS,
    "accelerators": ACCELERATORS,
    "economic_indicators": ECONOMIC_INDICATORS,
    "competitors": COMPETITORS,
    "price_bars": PRICE_BARS,
    "ticker_profiles": TICKER_PROFILES,
    "quote_snapshots": QUOTE_SNAPSHOTS,
}

# Warehouse tables.

DIM_STARTUP = StructType(
    [StructField("startup_key", L, False)]
    + [
        StructField(f.name, DateType() if f.name == "founded_date" else f.dataType, True)
        for f in STARTUPS.fields
    ]
    + [StructField("source_system", S, True)]
)

DIM_INVESTOR = StructType(
    [StructField("investor_key", L, False)]
    + list(INVESTORS.fields)
    + [StructField("source_system", S, True)]
)

DIM_ACCELERATOR = _schema(
    ("accelerator_key", L), ("accelerator_id", S), ("accelerator_name", S),
    ("location", S), ("cohort", S), ("year", I), ("equity_taken", D),
    ("startups_accepted", I), ("funding_provided", D), ("success_rate", D),
    ("source_system", S),
)

DIM_DATE = _schema(
    ("date_key", L), ("date", DateType()), ("day", I), ("month", I), ("quarter", I),
    ("year", I), ("day_of_week", S), ("week_of_year", I), ("is_weekend", BooleanType()),
    ("is_quarter_end", BooleanType()), ("fiscal_year", I), ("fiscal_quarter", I),
)

FACT_FUNDING = _schema(
    ("funding_key", L), ("funding_id", L), ("startup_key", L), ("investor_key", L),
    ("date_key", L), ("round_type", S), ("amount_raised", D), ("valuation", D),
    ("valuation_multiple", D), ("number_of_investors", I), ("source_system", S),
)

FACT_REVENUE = _schema(
    ("revenue_key", L), ("metric_id", L), ("startup_key", L), ("date_key", L),
    ("monthly_revenue", D), ("customer_count", I), ("churn_rate", D),
    ("customer_acquisition_cost", D), ("lifetime_value", D), ("burn_rate", D),
    ("ltv_cac_ratio", D), ("runway_months", D), ("source_system", S),
)

FACT_MARKET_DATA = _schema(
    ("market_key", L), ("ticker", S), ("company_name", S), ("current_price", D),
    ("market_cap", D), ("market_cap_billions", D), ("volume", L),
    ("price_change_30d", D), ("sector", S), ("fetch_date", TimestampNTZType()),
    ("source_system", S),
)

WAREHOUSE_TABLES: dict[str, StructType] = {
    "dim_startup": DIM_STARTUP,
    "dim_investor": DIM_INVESTOR,
    "dim_accelerator": DIM_ACCELERATOR,
    "dim_date": DIM_DATE,
    "fact_funding": FACT_FUNDING,
    "fact_revenue": FACT_REVENUE,
    "fact_market_data": FACT_MARKET_DATA,
}


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
