"""Opening date parsing and derived date features."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, month, when, year

from tillcast.functions.numbers import as_column

# Reference date for restaurant age: the last day of the revenue year.
AS_OF = date(2022, 12, 31)
DATE_FEATURES = ("days_open", "open_year", "open_month")

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_strict_date(value: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid. Date values pass through."""
    text = as_column(value).cast("string")
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def date_features(opened_on: Column | str, as_of: date = AS_OF) -> dict[str, Column]:
    """Derive age in days (negative if opened after ``as_of``), year and month from a parsed opening date."""
    features = (
        datediff(lit(as_of.isoformat()), opened_on),
        year(opened_on),
        month(opened_on),
    )
    return dict(zip(DATE_FEATURES, features))
