"""Exact monetary arithmetic using decimal types throughout."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from tallyhouse.functions.text import normalise_text

TOTAL_TYPE = "decimal(38,2)"
USD_TOTAL_TYPE = "decimal(38,4)"

# Fixed exchange rates, in US dollars per unit.
USD_RATES = {"USD": Decimal("1.00"), "EUR": Decimal("1.16"), "INR": Decimal("0.06")}


def usd_rate(
    currency: Column | str = "expense_currency",
    rates: Mapping[str, Decimal] = USD_RATES,
) -> Column:
    """Return a currency's USD exchange rate, defaulting to 1 for unlisted currencies."""
    normalised = normalise_text(currency)
    cases = [
        when(normalised == code.lower(), rate)
        for code, rate in rates.items()
        if rate != 1
    ]
    return coalesce(*cases, lit(Decimal(1)))


def has_rate(currency: Column | str = "expense_currency") -> Column:
    return normalise_text(currency).isin([code.lower() for code in USD_RATES])


def convert_to_usd(
    amount: str = "expense_amount",
    currency: str = "expense_currency",
    rates: Mapping[str, Decimal] = USD_RATES,
) -> Column:
    """Convert an amount to USD without rounding. Two-decimal rates give four decimal places."""
    return col(amount) * usd_rate(currency, rates)


def total(amount: Column | str, dtype: str = TOTAL_TYPE) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(dtype)


def sum_or_zero(amount: Column | str, dtype: str = TOTAL_TYPE) -> Column:
    return zeroifnull(F.sum(amount)).cast(dtype)
