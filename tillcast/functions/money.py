"""Exact averaging and report formatting of dollar amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat, format_number, lit, rint, translate, when

from tillcast.functions.numbers import finite_or_null

# Doubles of at least this magnitude are integers, so they need no rounding, and scaling them up could overflow.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def to_cents(amount: Column | str) -> Column:
    """Convert dollars to cents, rounded to a millionth of a dollar. Non-finite amounts become null.

    Whole cents become integer-valued doubles, which sum exactly in any order up to a total of 90 trillion dollars.
    An average of exactly half a cent therefore rounds the same way regardless of partitioning.
    Larger totals retain about 15 significant digits.
    """
    amount = finite_or_null(amount)
    return when(
        F.abs(amount) < _INTEGRAL_DOUBLE_THRESHOLD, rint(amount * 1e6) / 1e4
    ).otherwise(amount * 100)


def to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars, rounding half up to a whole cent."""
    return F.round(cents) / 100


def mean_amount(amount: Column | str) -> Column:
    """Aggregate: compute the mean of the finite amounts, rounded half up to cents."""
    return to_dollars(avg(to_cents(amount)))


def format_dollars(amount: Column | str, decimals: int = 2) -> Column:
    """Format an amount as a locale-independent string such as ``$1,234.50`` or ``$-87.00``."""
    return concat(lit("$"), format_number(amount, decimals))


def format_ratio(ratio: Column | str, decimals: int = 4) -> Column:
    """Format a ratio with a fixed number of decimals and no thousands separator."""
    return translate(format_number(ratio, decimals), ",", "")
