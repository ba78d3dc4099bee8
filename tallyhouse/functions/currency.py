"""Convert amounts to US dollars using the warehouse's single set of exchange rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import MONEY_TYPE
from tallyhouse.functions.parsing import ColumnOrName, as_column

BASE_CURRENCY = "USD"
# Maps each supported currency to its exchange rate column.
RATE_COLUMNS = {"INR": "inr_per_usd", "EUR": "eur_per_usd", "SAR": "sar_per_usd"}
# Assumed when the currency is unsupported or missing.
FALLBACK_CURRENCY = "INR"


def currency_code(text: ColumnOrName) -> Column:
    """Uppercase a currency code. Known codes skip the expensive Unicode case mapping."""
    text = as_column(text)
    return F.when(text.isin(BASE_CURRENCY, *RATE_COLUMNS), text).otherwise(
        F.upper(text)
    )


def to_usd(
    amount: ColumnOrName,
    currency: ColumnOrName,
    usd_rates: DataFrame,
    data_type: str = "double",
) -> Column:
    """Convert an amount to USD. Currency codes are not normalised, and USD amounts stay exact as decimals.

    The single-row `usd_rates` is read through a scalar subquery, so no join is needed.
    """
    amount = as_column(amount)
    currency = as_column(currency)
    rate_map = F.map_from_arrays(
        F.lit(list(RATE_COLUMNS)), F.array(*RATE_COLUMNS.values())
    )
    lookup_currency = F.when(currency.isin(*RATE_COLUMNS), currency).otherwise(
        FALLBACK_CURRENCY
    )
    converted = (
        amount.cast("double") / usd_rates.select(rate_map).scalar()[lookup_currency]
    )
    return F.when(currency == BASE_CURRENCY, amount.try_cast(data_type)).otherwise(
        converted.try_cast(data_type)
    )


def to_usd_rounded(
    amount: ColumnOrName, currency: ColumnOrName, usd_rates: DataFrame
) -> Column:
    """Convert an amount to USD as a two-place decimal, rounding half away from zero."""
    return to_usd(amount, currency, usd_rates, MONEY_TYPE)
