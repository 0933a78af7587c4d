"""Column -> Column expressions shared by the jobs.

All of them are built from Spark SQL built-ins, so they run inside
whole-stage code generation with no Python in the data path.
"""

from seedstack.functions.columns import (
    average_deal_size,
    calendar_attributes,
    exact_sum,
    hash_fraction,
    hash_uint32,
    ltv_cac_ratio,
    market_cap_billions,
    nonfinite_to_null,
    parse_iso_date,
    parse_timestamp,
    prefixed_id,
    price_direction,
    quarter_label,
    round_half_even,
    runway_months,
    strip_text,
    valuation_multiple,
)

__all__ = [
    "average_deal_size",
    "calendar_attributes",
    "exact_sum",
    "hash_fraction",
    "hash_uint32",
    "ltv_cac_ratio",
    "market_cap_billions",
    "nonfinite_to_null",
    "parse_iso_date",
    "parse_timestamp",
    "prefixed_id",
    "price_direction",
    "quarter_label",
    "round_half_even",
    "runway_months",
    "strip_text",
    "valuation_multiple",
]
