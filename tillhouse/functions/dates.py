"""Date parsing and formatting. Invalid date strings parse to null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

# Accepted purchase date formats: YYYYMMDD, YYYYMMDD.0 (a date that was cast to float upstream) and YYYY-MM-DD.
PURCHASE_DATE_PATTERN = r"^(?!0000)(\d{8}(\.0)?|\d{4}-\d{2}-\d{2})\z"
LEADING_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
DATE_SHAPE_PATTERN = r"^\d{4}-\d{2}-\d{2}"
WEEKDAY_WIDTH = len("Wednesday")


def purchase_date(text: ColumnOrName) -> Column:
    """Parse a string that fully matches one of the three purchase date formats."""
    text = as_column(text)
    hyphenated = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    iso_date = F.when(text.contains("-"), text).otherwise(hyphenated)
    return F.when(text.rlike(PURCHASE_DATE_PATTERN), iso_date.try_cast("date"))


def leading_date(text: ColumnOrName) -> Column:
    """Parse the YYYY-MM-DD prefix of a string as a date."""
    text = as_column(text)
    return F.when(text.rlike(LEADING_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def strip_time(text: ColumnOrName) -> Column:
    """Return the part of a ``date time`` string before the first space, without validating it."""
    return F.substring_index(text, " ", 1)


def extract_date_parts(text: ColumnOrName) -> dict[str, Column]:
    """Extract ``date`` (day of month), ``month`` and ``year`` from a string with a YYYY-MM-DD prefix.

    The parts are used as categorical attributes, so they remain strings and need not form a valid date.
    """
    text = as_column(text)
    matched_text = F.when(text.rlike(DATE_SHAPE_PATTERN), text)
    return {
        "date": matched_text.substr(9, 2),
        "month": matched_text.substr(6, 2),
        "year": matched_text.substr(1, 4),
    }


def date_key(day: ColumnOrName) -> Column:
    """Return the YYYYMMDD integer key that joins fact tables to the date dimension."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def folder_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as the YYYYMMDD string used in daily folder names."""
    return F.date_format(as_column(timestamp).cast("date"), "yyyyMMdd")


def display_date(day: ColumnOrName) -> Column:
    """Format a date as MM/DD/YY for chart labels."""
    return F.date_format(day, "MM/dd/yy")


def weekday_name(day: ColumnOrName) -> Column:
    """Return the English weekday name, right-padded with spaces to the length of the longest name."""
    return F.rpad(F.date_format(day, "EEEE"), WEEKDAY_WIDTH, " ")
