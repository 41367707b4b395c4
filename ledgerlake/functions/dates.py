"""Parsing and validation of date strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, year


def parse_date(text: Column) -> Column:
    """Parse a date, returning null for invalid input regardless of the session's ANSI mode."""
    return text.try_cast("date")


def is_iso_date(text: Column) -> Column:
    """Return true for a valid calendar date in ``YYYY-MM-DD`` format; false for null."""
    return parse_date(text).isNotNull() & text.rlike(
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    )


def date_parts(name: str) -> dict[str, Column]:
    """Derive the ``{name}_tratado`` date and ``{name}_ano`` year from a string column."""
    date = parse_date(col(name))
    return {f"{name}_tratado": date, f"{name}_ano": year(date)}
