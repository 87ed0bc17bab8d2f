"""Strict number parsing and exact ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, try_divide, when

from fundloom.functions.text import is_full_match

# Feeds use plain notation: no plus sign, spaces, thousands separators or exponent.
INTEGER_PATTERN = r"-?\d+"
DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"


def money_pattern(digits: int) -> str:
    """Build a regex for an amount with at most `digits` integer digits and at most two decimal places."""
    return rf"-?\d{{1,{digits}}}(?:\.\d{{1,2}})?"


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`, or return null if it does not match `pattern` or does not fit the type."""
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def strip_redundant_zeros(number: Column, *, with_decimal: bool = False) -> Column:
    """Strip redundant zeros from a number in plain notation. `with_decimal` keeps at least one decimal place."""
    stripped = regexp_replace(number, r"\A(-?)0+(?=\d)", "$1")
    stripped = when(
        stripped.contains("."), regexp_replace(stripped, r"\.?0*\z", "")
    ).otherwise(stripped)
    stripped = when(stripped == "-0", "0").otherwise(stripped)
    return regexp_replace(stripped, r"\A[^.]*\z", "$0.0") if with_decimal else stripped


def safe_divide(value: Column, total: Column) -> Column:
    """Return `value / total` as a double, or null if `total` is zero.

    The operands are cast first because dividing high-precision decimals would keep only six decimal places.
    """
    return try_divide(value.cast("double"), total.cast("double"))


def divide_and_round(value: Column, total: Column, places: int) -> Column:
    """Divide two decimals and round half away from zero to `places` (at most six). Return null if `total` is zero.

    Decimal division already rounds, and double rounding can overshoot by one unit in the last place. To avoid this,
    the scaled quotient is rounded to an integer and then corrected using an exact multiplication.
    """
    scale_factor = 10**places
    dividend = F.abs(value) * scale_factor
    divisor = F.abs(total)
    estimate = F.round(try_divide(dividend, divisor))
    scaled_quotient = estimate - ((2 * estimate - 1) * divisor > 2 * dividend).cast(
        "int"
    )
    return scaled_quotient / when((value < 0) == (total < 0), scale_factor).otherwise(
        -scale_factor
    )


def percentage(value: Column, total: Column, places: int) -> Column:
    """Return a decimal `value` as a percentage of `total`, rounded exactly to `places`."""
    return divide_and_round(value * 100, total, places)
