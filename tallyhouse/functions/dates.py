"""Date expressions. Jobs take their as-of date as an argument and never read the system clock."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import ColumnOrName


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, like the lake's arrival times. Plain `lit` would use the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def year_and_month(date_col: ColumnOrName, prefix: str) -> list[Column]:
    """Return the integer columns `<prefix>_year` and `<prefix>_month`."""
    return [
        F.year(date_col).alias(f"{prefix}_year"),
        F.month(date_col).alias(f"{prefix}_month"),
    ]


def days_since(date_col: ColumnOrName, as_of: date) -> Column:
    """Return the days from `date_col` to the as-of date; negative for future dates."""
    return F.datediff(F.lit(as_of), date_col)


def days_until(date_col: ColumnOrName, as_of: date) -> Column:
    """Return the days from the as-of date to `date_col`; negative for past dates."""
    return F.datediff(date_col, F.lit(as_of))
