"""Parsing, unit scaling and arithmetic for monetary amounts, preserving all ten decimal places."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    substring_index,
    try_divide,
    upper,
    when,
)
from pyspark.sql.types import DecimalType

from ledgerlake.presets import PER_SHARE_PREFIX, SCALE_FACTORS
from ledgerlake.schemas import AMOUNT_TYPE, TOTAL_TYPE

_NUMBER_PATTERN = r"-?[0-9]{1,15}+(?:\.[0-9]{1,10}+)?+"


def is_amount_or_missing(text: Column) -> Column:
    """Return true for a plain decimal number or a missing value (null, blank or ``nan``)."""
    return text.isNull() | text.rlike(rf"\A *+(?:{_NUMBER_PATTERN}|nan)?+ *+\z")


def lenient_amount(text: Column) -> Column:
    """Parse an amount, returning 0 if it is missing or malformed."""
    return null_to_zero(parse_amount(text))


def parse_amount(text: Column) -> Column:
    """Parse an amount, returning null if it is missing or malformed."""
    return when(text.rlike(rf"\A *+{_NUMBER_PATTERN} *+\z"), text.try_cast(AMOUNT_TYPE))


def scale_amount(
    text: Column, unit: Column, code: Column, factors: Mapping[str, int] = SCALE_FACTORS
) -> Column:
    """Convert a validated amount to currency units.

    An amount in thousands is truncated before scaling, so -1.9 becomes -1000.
    Per-share accounts and amounts in unknown units are not scaled.
    """
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    as_reported = text.try_cast(AMOUNT_TYPE)
    amount = when(code.startswith(PER_SHARE_PREFIX), as_reported)
    for marker, factor in factors.items():
        amount = amount.when(
            upper(unit).contains(marker), (integer_part * factor).cast(AMOUNT_TYPE)
        )
    return amount.otherwise(as_reported)


def null_to_zero(number: Column) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def narrow_precision(total: Column) -> Column:
    """Narrow a ``decimal(38,10)`` sum so that adding to it or multiplying it by 100 is exact.

    Spark makes room for a result wider than 38 digits by dropping decimal places.
    """
    return total.cast(DecimalType(34, 10))


def difference(left: Column, right: Column) -> Column:
    """Return ``left - right`` without losing decimal places."""
    return (narrow_precision(left) - narrow_precision(right)).cast(TOTAL_TYPE)


def signed_sum(terms: Iterable[tuple[int, Column]]) -> Column:
    """Add the amounts with sign 1 and subtract those with sign -1, exactly; null if any is null."""
    total = lit(0)
    for sign, amount in terms:
        total = narrow_precision(total) + narrow_precision(
            amount if sign > 0 else -amount
        )
    return total.cast(TOTAL_TYPE)


def abs_difference(left: Column, right: Column) -> Column:
    """Return the exact absolute difference."""
    return F.abs(difference(left, right))


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(DecimalType(38, 2))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive."""
    return when(
        denominator > 0,
        try_divide(numerator.cast("double"), denominator.cast("double")),
    )


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded ``100 * part / total`` for two counts, or null if ``total`` is 0."""
    return ratio(part * 100, total)


def rounded_percent(
    part: Column, total: Column, places: int = 2, half_even: bool = False
) -> Column:
    """Round ``100 * part / total`` for two counts, using decimal division so ties are exact."""
    count_type = DecimalType(19, 0)
    exact = try_divide((part * 100).cast(count_type), total.cast(count_type))
    rounded = bround(exact, places) if half_even else F.round(exact, places)
    return rounded.cast(DecimalType(3 + places, places))
