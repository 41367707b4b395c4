"""String utilities for labels, titles and names."""

import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from ledgerlake.presets import TITLE_PHRASES, UNKNOWN_STATEMENT, USUAL_TITLES

_ACCENT_MARKS = r"[\u0300-\u036f]"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier; safe for names read from a file header."""
    return "`" + name.replace("`", "``") + "`"


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is absent."""
    return try_element_at(
        map_from_arrays(lit([*mapping]), lit([*mapping.values()])), key
    )


def classify_statement(
    title: Column, phrases: Mapping[str, str] = TITLE_PHRASES
) -> Column:
    """Return the statement type for the first of ``phrases`` found in the title, ignoring case.

    Uppercasing accented text costs more than all other per-row work, so common titles are
    classified once on the driver and then looked up by exact match.
    """
    type_by_title = {
        text: next(
            (phrases[key] for key in phrases if key in text.upper()), UNKNOWN_STATEMENT
        )
        for text in USUAL_TITLES
    }
    upper_title = upper(title)
    phrase_matches = [
        when(upper_title.contains(phrase), kind) for phrase, kind in phrases.items()
    ]
    return coalesce(
        map_lookup(title, type_by_title), *phrase_matches, lit(UNKNOWN_STATEMENT)
    )


def account_full_name(code: Column, label: Column) -> Column:
    """Return ``code - label``, or just the code if the label is null."""
    return concat_ws(" - ", code, label)


def fold(text: Column) -> Column:
    """Normalise text by stripping accents, lowercasing, and collapsing and trimming whitespace."""
    unaccented = regexp_replace(
        translate(text, *_build_accent_translation()), _ACCENT_MARKS, ""
    )
    return trim(regexp_replace(lower(unaccented), r"[ \t\r\n]+", " "))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map accented characters to their NFD base letters.

    Spark has no Unicode normalisation function; this avoids a Python UDF for accent folding.
    """
    base_by_char = {
        char: re.sub(_ACCENT_MARKS, "", unicodedata.normalize("NFD", char))
        for char in map(chr, range(0x80, 0x3000))
        if not unicodedata.is_normalized("NFD", char)
    }
    translation = {char: base for char, base in base_by_char.items() if len(base) == 1}
    return "".join(translation), "".join(translation.values())
