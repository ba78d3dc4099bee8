"""Arithmetic and aggregates with explicit handling of nulls, division by zero and rounding ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import ColumnOrName, as_column, null_if_blank

MONEY_TYPE = "decimal(26,2)"
PRODUCT_DECIMAL_TYPE = "decimal(38,12)"

_SIGNIFICANT_DECIMALS = 11


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def _split_decimal(value: ColumnOrName) -> tuple[Column, Column]:
    int_part = as_column(value).try_cast("decimal(22,0)")
    return int_part, (as_column(value).try_cast("decimal(34,12)") - int_part).cast(
        "decimal(12,12)"
    )


def multiply_decimals(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact product of two decimals, rounded to 12 places; null if it exceeds 25 integer digits.

    Spark reduces the scale of high-precision products to 6, so integer and fractional parts are multiplied separately.
    """
    (left_int, left_frac), (right_int, right_frac) = _split_decimal(
        left
    ), _split_decimal(right)
    frac_terms = (
        left_int * right_frac
        + left_frac * right_int
        + F.round(left_frac * right_frac, 12)
    )
    return (
        F.try_multiply(left_int, right_int).try_cast("decimal(25,0)") + frac_terms
    ).cast(PRODUCT_DECIMAL_TYPE)


def cents(amount: ColumnOrName) -> Column:
    """Cast an amount to a two-place decimal, rounding half away from zero."""
    return as_column(amount).try_cast(MONEY_TYPE)


def round_half_up(value: ColumnOrName, scale: int) -> Column:
    """Round a double half away from zero, ignoring floating-point error (84.94999999999999 is treated as 84.95)."""
    return F.round(F.round(value, _SIGNIFICANT_DECIMALS), scale)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double; null if `denominator` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator` as a double; null if `denominator` is zero."""
    return safe_divide(as_column(numerator) * 100, denominator)


def percent_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage if `denominator` is positive, otherwise zero."""
    return F.when(
        as_column(denominator) > 0, percent(numerator, denominator)
    ).otherwise(0.0)


def row_count() -> Column:
    """Aggregate: count the rows."""
    return F.count(F.lit(1))


def mean(value: ColumnOrName) -> Column:
    """Aggregate: return the unrounded mean as a double. Spark's decimal average has limited scale."""
    return F.avg(as_column(value).cast("double"))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: sum the values in rows that match the condition; zero if there are no non-null values."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def count_distinct_non_empty(text: ColumnOrName) -> Column:
    """Aggregate: count distinct values, excluding nulls and empty strings."""
    return F.count_distinct(null_if_blank(text))
