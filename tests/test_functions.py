"""Tests for column expressions against hand-computed results, with ANSI mode on and off."""

import re
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerlake.frames import create_literal_df
from ledgerlake.functions import amounts, codes, dates, text
from ledgerlake.session import changed_settings


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper asserting ``function`` maps each ``cases`` key (scalar or tuple) to its value."""

    def assert_cases(function, cases, data_type="string"):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        columns = [f"c{index}" for index in range(len(inputs[0]))]
        df = create_literal_df(
            spark, inputs, ", ".join(f"{name} {data_type}" for name in columns)
        )
        results = [row[0] for row in df.select(function(*map(col, columns))).collect()]
        assert dict(zip(cases, results)) == cases

    with changed_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_account_code_expressions(check):
    check(codes.code_digits, {"1": 1, "1.01.02": 5})
    check(codes.code_depth, {"10": 1, "1.01.02": 3})
    check(codes.code_ancestors, {"1": [], "1.01.02": ["1", "1.01"]})
    check(codes.parent_code, {"1": None, "1.01.02": "1.01"})
    check(
        lambda code: codes.code_prefix(code, 2),
        {"1": None, "1.01": "1.01", "1.01.02": "1.01"},
    )
    check(
        lambda code: codes.is_child_of(code, "1"),
        {"1.1": True, "10.1": False, "1.1.1": False},
    )
    check(codes.two_digit_parent, {"3.04.01": "3.04", "3.04.1.2": "3.04"})
    check(codes.two_digit_parent, {"3.04.1": None, "3.04.001": None, "34": None})
    invalid = [None, "", "1.", ".1", "1..1", "1.a", "1\n", "١"]
    check(
        codes.is_account_code,
        {"1" + ".01" * 5000: True} | dict.fromkeys(invalid, False),
    )


def test_iso_date_validation(check):
    invalid = [
        None,
        "",
        "2021-02-29",
        "2021-1-01",
        "2021-12-31 ",
        "2021-12-31\n",
        "0000-01-01",
    ]
    check(dates.is_iso_date, {"2020-02-29": True} | dict.fromkeys(invalid, False))


def test_amounts_are_truncated_before_scaling(check):
    cases = {
        ("1.9", "MIL", "1"): 1000,
        ("-1.9", " mil ", "1"): -1000,
        (" -0.9", "MILHÃO", "1"): 0,
        ("999999999999999.9", "MIL", "1"): 999999999999999000,
        ("1.25", "MIL", "3.99.01"): Decimal("1.25"),
        (" 1.0000000001 ", "UNIDADE", "1"): Decimal("1.0000000001"),
        ("1.5", None, "1"): Decimal("1.5"),
        ("nan", "MIL", "1"): None,
        ("", "UNIDADE", "1"): None,
    }
    check(amounts.scale_amount, cases)


def test_malformed_amounts(check):
    missing = [None, " ", " nan"]
    malformed = ["NaN", "1e3", "+1", "1.", "1,5", "\t1", "1" * 16]
    check(amounts.is_amount_or_missing, dict.fromkeys(missing, True))
    check(amounts.is_amount_or_missing, dict.fromkeys(malformed, False))
    check(amounts.lenient_amount, {" -1.5 ": Decimal("-1.5")})
    check(amounts.lenient_amount, dict.fromkeys(missing + malformed, 0))


def test_sums_preserve_decimal_scale(check):
    large = Decimal(10**17)
    small = Decimal("0.0000000001")
    check(amounts.difference, {(large, small): large - small}, "decimal(38,10)")
    check(
        lambda a, b: amounts.signed_sum(
            [(1, a), (-1, b), (1, a), (-1, b), (-1, a), (-1, b)]
        ),
        {(large, small): large - 3 * small},
        "decimal(38,10)",
    )


def test_percentage_rounding_half_up_and_half_even(check):
    half_up = {
        (1, 800): Decimal("0.13"),
        (1, 0): None,
        (10**13 - 1, 8 * 10**15): Decimal("0.12"),
    }
    check(amounts.rounded_percent, half_up, "bigint")
    check(
        lambda part, total: amounts.rounded_percent(
            part, total, places=1, half_even=True
        ),
        {(1, 16): Decimal("6.2"), (3, 16): Decimal("18.8"), (3, 2000): Decimal("0.2")},
        "bigint",
    )


def test_classifies_statement_by_first_matching_phrase(check):
    cases = {
        "DF Consolidado - Demonstração do Resultado": "DRE",
        "DF Consolidado - Demonstração de Resultado Abrangente": "DRA",
        "Demonstração do Resultado Abrangente": "DRA",
        " balanço patrimonial ": "BP",
        "Balanco Patrimonial": "VALIDAR",
        None: "VALIDAR",
    }
    check(text.classify_statement, cases)


@settings(
    max_examples=5, deadline=None, database=None, suppress_health_check=[*HealthCheck]
)
@given(st.lists(st.text("aAéÉçÇãÕİΆёṩ\u0301\u0327\u212b \t\r\n\xa0/"), min_size=50))
def test_text_folding_matches_unicode_decomposition(check, texts):
    def reference_fold(value):
        unaccented = re.sub(
            "[\u0300-\u036f]", "", unicodedata.normalize("NFD", value)
        ).lower()
        return re.sub("[ \t\r\n]+", " ", unaccented).strip(" ")

    check(text.fold, {value: reference_fold(value) for value in texts})
