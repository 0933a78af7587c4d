"""Scalar column expressions: parsing, rounding, ratios, labels and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Parsing -----------------------------------------------------------------

# Dates must be exactly four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_iso_date(c: ColumnLike) -> Column:
    """Text to date when it is exactly ``yyyy-MM-dd`` and a real calendar day.

    Anything else (``2023-02-30``, ``31/12/2022``, timestamps, empty) is null.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp(c: ColumnLike, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text to a timestamp without zone; unparseable text is null."""
    c = _col(c)
    # A cast from the session's zone would move the hours that this zone skips.
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), c.try_cast("timestamp_ntz"))


def strip_text(c: ColumnLike) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, NBSP)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


# Numbers -----------------------------------------------------------------


def round_half_even(c: ColumnLike, places: int) -> Column:
    """Round the scaled double half to even: ``rint(x * 10^n) / 10^n``.

    This is the rounding of NumPy and pandas; Spark's ``round`` rounds half
    up on the decimal value and ``bround`` on the exact binary value, which
    both disagree on scaled doubles such as 2.675.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def nonfinite_to_null(c: ColumnLike) -> Column:
    """NaN and +-infinity become null; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def exact_sum(c: ColumnLike) -> Column:
    """Sum of money exact to the cent and independent of row order.

    Each amount is taken as a decimal with two places, so the total does not
    depend on the order in which partial sums meet; the result is a double.
    """
    return F.sum(_col(c).cast("decimal(20,2)")).cast("double")


def valuation_multiple(valuation: ColumnLike, amount: ColumnLike) -> Column:
    """valuation / amount_raised, two places; null on missing or zero input."""
    return round_half_even(nonfinite_to_null(F.try_divide(_col(valuation), _col(amount))), 2)


def ltv_cac_ratio(ltv: ColumnLike, cac: ColumnLike) -> Column:
    """lifetime_value / customer_acquisition_cost, two places; null on zero cost."""
    return round_half_even(nonfinite_to_null(F.try_divide(_col(ltv), _col(cac))), 2)


def runway_months(revenue: ColumnLike, burn: ColumnLike) -> Column:
    """monthly_revenue / burn_rate * 12, one place.

    This measures revenue coverage of the burn, not cash runway.  Missing
    revenue counts as 0; a missing or zero burn gives null.
    """
    ratio = F.try_divide(F.coalesce(_col(revenue), F.lit(0.0)), _col(burn))
    return round_half_even(nonfinite_to_null(ratio * F.lit(12.0)), 1)


def market_cap_billions(cap: ColumnLike) -> Column:
    """Market cap in billions, two places."""
    return round_half_even(_col(cap).cast("double") / F.lit(1e9), 2)


def average_deal_size(total: ColumnLike, deals: ColumnLike) -> Column:
    """total / deals, two places; null when there are no deals."""
    return round_half_even(F.try_divide(_col(total).cast("double"), _col(deals)), 2)


def price_direction(change: ColumnLike) -> Column:
    """``green`` for a positive change, ``red`` otherwise (zero and null too)."""
    return F.when(_col(change) > 0, F.lit("green")).otherwise(F.lit("red"))


# Labels ------------------------------------------------------------------


def quarter_label(year: ColumnLike, quarter: ColumnLike, style: str = "period") -> Column:
    """``2024-Q1`` (style ``period``) or ``Q1 2024`` (style ``trend``)."""
    if style == "period":
        return F.format_string("%d-Q%d", _col(year), _col(quarter))
    if style == "trend":
        return F.format_string("Q%d %d", _col(quarter), _col(year))
    raise ValueError(f"unknown quarter label style {style!r}")


def prefixed_id(n: ColumnLike, prefix: str, width: int) -> Column:
    """``prefix`` and ``n`` zero-padded to at least ``width`` digits.

    Longer numbers are written in full (``lpad`` would cut them).
    """
    return F.format_string(f"{prefix}%0{width}d", _col(n).cast("long"))


def calendar_attributes(date: ColumnLike) -> dict[str, Column]:
    """Calendar columns of a date: day, month, quarter, year, English day name,
    ISO week, weekend and quarter-end flags, fiscal year and quarter (equal to
    the calendar ones)."""
    d = _col(date)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "day_of_week": F.date_format(d, "EEEE"),
        "week_of_year": F.weekofyear(d),
        "is_weekend": F.dayofweek(d).isin(1, 7),
        "is_quarter_end": (F.month(d) % 3 == 0) & (d == F.last_day(d)),
        "fiscal_year": F.year(d),
        "fiscal_quarter": F.quarter(d),
    }


# Repeatable randomness ----------------------------------------------------


def hash_uint32(purpose: str, seed: int, key: ColumnLike) -> Column:
    """A repeatable 32-bit hash of (purpose, seed, key) as a non-negative long.

    It is the first eight hex digits of ``md5('<purpose>:<seed>:<key>')``, so
    a row's value depends only on its key and the seed, never on
    partitioning or row order, and other engines can reproduce it.  Different
    purposes give independent draws from the same key.
    """
    text = F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_fraction(purpose: str, seed: int, key: ColumnLike) -> Column:
    """:func:`hash_uint32` scaled to [0, 1)."""
    return hash_uint32(purpose, seed, key) / F.lit(float(2**32))
