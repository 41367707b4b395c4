"""Expressions for dotted account codes (``1.01.02``), the only source of the account hierarchy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    length,
    lit,
    regexp_substr,
    replace,
    transform,
    when,
)


def is_account_code(code: Column) -> Column:
    """Return true for groups of ASCII digits separated by single dots; false for null."""
    return code.isNotNull() & code.rlike(r"\A[0-9]++(?:\.[0-9]++)*+\z")


def code_digits(code: Column) -> Column:
    """Return the length excluding dots: 5 for ``1.01.02``."""
    return length(replace(code, lit("."), lit("")))


def code_depth(code: Column) -> Column:
    """Return the number of segments: 3 for ``1.01.02``."""
    return length(code) - code_digits(code) + 1


def leading_segments(code: Column, count: Column | int) -> Column:
    """Return the first ``count`` segments, or the whole code if it has fewer."""
    return call_function("substring_index", code, lit("."), lit(count))


def code_prefix(code: Column, count: Column | int) -> Column:
    """Return the first ``count`` segments, or null if ``count`` is out of range."""
    return when(lit(count).between(1, code_depth(code)), leading_segments(code, count))


def parent_code(code: Column) -> Column:
    """Return the code without its last segment, or null for a root."""
    return code_prefix(code, code_depth(code) - 1)


def code_ancestors(code: Column) -> Column:
    """Return ancestor codes, root first: ``[1, 1.01]`` for ``1.01.02`` and ``[]`` for a root."""
    repeated_codes = array_repeat(code, code_depth(code) - 1)
    return transform(
        repeated_codes, lambda element, index: leading_segments(element, index + 1)
    )


def is_child_of(code: Column, parent: str) -> Column:
    """Return true if the code is ``parent`` plus exactly one segment."""
    return code.startswith(f"{parent}.") & (code_depth(code) == parent.count(".") + 2)


def two_digit_parent(code: Column) -> Column:
    """Return the ancestor with exactly two fewer digits, or null if there is none.

    The two digits are one segment (``3.04.01`` under ``3.04``) or two (``3.04.1.2``), so a code
    has at most one such ancestor.
    """
    return regexp_substr(code, lit(r"\A.+(?=\.[0-9]\.?[0-9]\z)"))
