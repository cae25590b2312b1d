import math
import sys
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kerbstone.functions.addresses import standardise_street
from kerbstone.functions.dates import calendar_date, parse_date, seconds_between
from kerbstone.functions.numbers import (
    log_scaled,
    parse_integer,
    parse_number,
    safe_divide,
)
from kerbstone.functions.text import (
    clean,
    clean_elements,
    clean_or_null,
    is_blank,
    words,
)
from kerbstone.functions.validity import parse_strict
from kerbstone.session import create_small_dataframe
from tests.support import assert_same_rows, overridden


def assert_column_results(spark, column_fn, cases, input_type="string"):
    """Assert that `column_fn` maps each input in `cases` to its expected value."""
    cases = list(cases.items() if isinstance(cases, dict) else cases)
    indexed_inputs = [(index, value) for index, (value, _) in enumerate(cases)]
    input_df = create_small_dataframe(
        spark, indexed_inputs, f"index int, given {input_type}"
    )
    results = input_df.select("index", column_fn("given")).collect()
    assert_same_rows(
        results, [(index, expected) for index, (_, expected) in enumerate(cases)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_decimal_comma_or_point_and_rejects_invalid_input(
    spark, ansi
):
    valid = {
        "1,5": 1.5,
        "1.5": 1.5,
        ",5": 0.5,
        "7,": 7.0,
        " -3 ": -3.0,
        "+1,5E2": 150.0,
        "1" * 30: float("1" * 30),
    }
    malformed = ["", " ", ",", "1.234,5", "1.5d", "1f", "\t1", "1\n", "٣", "0x10"]
    invalid = [None, *malformed, "NaN", "Infinity", "1e999", "9" * 400]
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_results(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_number_accepts_numeric_columns(spark):
    assert_column_results(
        spark, parse_number, {1.5: 1.5, 1e300: 1e300, math.nan: None}, "double"
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {" +12 ": 12, "0012": 12, str(-(2**63)): -(2**63)}
    assert_column_results(
        spark,
        parse_integer,
        valid | dict.fromkeys([str(2**63), "1.0", "1e2", "\t1", "", None]),
    )


def test_parse_strict_preserves_nulls_and_raises_on_invalid_values(spark):
    assert_column_results(
        spark,
        lambda column: parse_strict(column, parse_number),
        {"12,5": 12.5, None: None},
    )
    with pytest.raises(
        SparkRuntimeException, match="Unreadable value in given: 31/02/2021"
    ):
        assert_column_results(
            spark, lambda column: parse_strict(column, parse_date), {"31/02/2021": None}
        )


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parse_date_accepts_only_valid_day_month_year_dates(spark, policy):
    valid = {
        "01/02/2021": date(2021, 2, 1),
        "1/2/2021": date(2021, 2, 1),
        "29/2/2000": date(2000, 2, 29),
        "1/1/0001": date.min,
    }
    malformed = ["", "3/4/19", "2019-04-03", " 1/2/2021", "1/2/2021\n"]
    invalid = [None, *malformed, "31/02/2021", "29/2/1900", "1/1/0000", "1/13/2021"]
    with overridden(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert_column_results(spark, parse_date, valid | dict.fromkeys(invalid))


def test_calendar_date_parses_iso_strings(spark):
    assert_column_results(
        spark,
        calendar_date,
        {
            "2021-02-01": date(2021, 2, 1),
            "2021-02-01T23:59:00": date(2021, 2, 1),
            "soon": None,
        },
    )


def test_seconds_between_ignores_daylight_saving(spark):
    start = F.lit("2022-03-27 01:59:00").cast("timestamp_ntz")
    cases = {
        datetime(2022, 3, 27, 2, 0, 0, 999_999): 60,
        datetime(2022, 3, 27, 3): 3660,
        None: None,
    }
    with overridden(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        assert_column_results(
            spark, lambda column: seconds_between(start, column), cases, "timestamp_ntz"
        )


def test_log_scaled_returns_null_for_sentinel_values(spark):
    null_cases = dict.fromkeys([0.0, -1.0, -2.0, math.nan, None])
    assert_column_results(
        spark,
        log_scaled,
        {-0.5: math.log(0.5), 1.0: math.log(2)} | null_cases,
        "double",
    )


def test_safe_divide_returns_null_for_zero_denominator(spark):
    assert_column_results(
        spark,
        lambda column: safe_divide(F.lit(21.0), column),
        {7: 3.0, 0: None, None: None},
        "bigint",
    )


def test_clean_collapses_whitespace_and_preserves_accents(spark):
    assert_column_results(
        spark,
        clean,
        {
            "\tA  B\n": "a b",
            "CAÑÓN   ": "cañón",
            "　\x1c": "",
            "a​b": "a​b",
            None: None,
        },
    )
    assert_column_results(
        spark, lambda column: clean(column, "nan"), {None: "nan", " ": ""}
    )


def test_is_blank_matches_python_isspace(spark):
    characters = [chr(code) for code in range(0xD800)] + [chr(sys.maxunicode)]
    characters_df = spark.range(1).select(
        F.explode(F.split(F.lit("".join(characters)), "")).alias("character")
    )
    actual = [
        row.character for row in characters_df.filter(is_blank("character")).collect()
    ]
    assert actual == [character for character in characters if character.isspace()]


def test_array_elements_are_cleaned_and_deduplicated(spark):
    cases = [([" Ana", "ANA", None, " ", "b"], ["ana", "b"]), (None, []), ([], [])]
    assert_column_results(spark, clean_elements, cases, "array<string>")


def test_words_extracts_alphanumeric_tokens(spark):
    assert_column_results(
        spark, words, {'BAR "Nº 1", S.L.': ["bar", "nº", "1", "s", "l"], None: []}
    )


def test_standardise_street_expands_street_type_abbreviations(spark):
    cases = {
        "AVDA. Olmos": "avenida olmos",
        "Avenida  DE Olmos": "avenida olmos",
        "C/Delicias": "calle delicias",
        "C/ Delicias": "calle delicias",
        "Callejón Seco": "callejón seco",
        "Plaza": "plaza",
        " ": None,
    }
    assert_column_results(
        spark, lambda column: standardise_street(clean_or_null(column)), cases
    )
