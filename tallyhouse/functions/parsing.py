"""Parse typed values from the ERP's string fields. Malformed input becomes null and never fails a job.

The parsers take a column name or any SQL expression. They are written as SQL strings because a table
uses dozens of them, and one JVM call builds an expression that would otherwise take a hundred.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Spark's maximum decimal precision is 38. Six digits are reserved as headroom for sums. Three guard digits
# protect the exact decimal places, because Spark loses one digit of scale whenever it adds two sums.
NUMBER_TYPE = "decimal(32,12)"
_WHOLE_DIGITS, _EXACT_DECIMALS = 20, 9

# Spark's casts accept formats that are invalid in the extracts ("1e3", "2025-1-5"), so validate the format first.
_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *-?[0-9]{1,9} *\z"
_ERP_DATE_PATTERN = r"\A/Date\(-?[0-9]+(?:\+0000)?\)/\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_MILLIS_PER_DAY = 86_400_000
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999
# Strings up to this length have at most 13 digits and are always in range, so they only need to be parsed once.
_SHORT_ERP_DATE_LENGTH = len("/Date()/") + 13


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def _cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {data_type}) END"
    )


def number(text: str) -> Column:
    """Parse an exact decimal from a string such as `12` or ` -3.500 `."""
    return _cast_if_matches(text, _NUMBER_PATTERN, NUMBER_TYPE)


def is_unfit_number(text: str) -> Column:
    """Flag well-formed numbers with too many digits to stay exact. They are rounded, or become null on overflow."""
    excess_digits_pattern = (
        rf"\A *-?0*[1-9][0-9]{{{_WHOLE_DIGITS}}}|\.[0-9]{{{_EXACT_DECIMALS}}}0*[1-9]"
    )
    is_long = f"octet_length({text}) > {_EXACT_DECIMALS}"
    return F.expr(
        f"{is_long} AND {text} RLIKE r'{excess_digits_pattern}' AND {text} RLIKE r'{_NUMBER_PATTERN}'"
    )


def whole_number(text: str) -> Column:
    """Parse an integer of up to nine digits, with an optional minus sign and surrounding spaces."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def iso_date(text: str) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def erp_date(text: str) -> Column:
    """Parse `/Date(ms)/` or `/Date(ms+0000)/` as a UTC date, regardless of the session time zone."""
    digits = f"substr({text}, 7, octet_length({text}) - if(endswith({text}, '+0000)/'), 13, 8))"
    millis = f"try_cast({digits} AS bigint)"
    in_range = f"{millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}"
    is_short = f"octet_length({text}) <= {_SHORT_ERP_DATE_LENGTH}"
    date_sql = f"CASE WHEN {is_short} OR {in_range} THEN date_from_unix_date(floor({millis} / {_MILLIS_PER_DAY})) END"
    # A failed cast throws inside the JVM, which is slow, so only cast well-formed strings.
    return F.expr(f"CASE WHEN {text} RLIKE r'{_ERP_DATE_PATTERN}' THEN {date_sql} END")


def is_marked(text: str) -> Column:
    """Check whether an ERP flag is set, meaning it equals exactly `X`. Never returns null."""
    return F.expr(f"{text} <=> 'X'")


def is_filled(text: str) -> Column:
    """Check that a field is neither null nor empty; the ERP sends both for missing values. Never returns null."""
    return F.expr(f"{text} IS NOT NULL AND {text} != ''")


def is_true(flag: ColumnOrName) -> Column:
    """Check whether a flag is true, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace the empty string with null."""
    text = as_column(text)
    return F.when(text != "", text)
