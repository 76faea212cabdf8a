"""Edge-case tests for column expressions, with ANSI mode enabled and disabled."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeferry.functions import dates, envelopes, numbers, people, text
from lakeferry.operators.filters import all_positive, rounded_at_least
from lakeferry.plans.months import require_month
from tests.building import table
from tests.comparing import assert_rows_equal


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Assert that an expression over column ``x`` maps each input to its expected output."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_mapping(expression, cases, input_type="string"):
        input_df = table(
            spark, f"x {input_type}", [(value,) for value in cases]
        ).repartition(1)
        assert_rows_equal(input_df.select("x", expression), list(cases.items()))

    return assert_mapping


def test_lenient_int_truncates_plain_decimals(check):
    valid_cases = {
        "28": 28,
        "28.9": 28,
        ".5": 0,
        "-.5": 0,
        " +7 ": 7,
        "-2147483648.9": -(2**31),
    }
    invalid_cases = dict.fromkeys(["", ".", "28-35", "1e2", "7\n", "2147483648", None])
    check(numbers.lenient_int("x"), valid_cases | invalid_cases)


def test_exact_int_rejects_fractional_values(check):
    check(
        numbers.exact_int("x"),
        {"1.00": 1, "-.0": 0, "3.": 3, "1.5": None, "1.0000000001": None},
    )


def test_to_number_parses_only_plain_decimals(check):
    invalid_cases = dict.fromkeys(["NaN", "Infinity", "1e2", "1d", "0x10", "1,5"])
    check(numbers.to_number("x"), {" -1.2 ": -1.2, ".5": 0.5} | invalid_cases)
    rounding_cases = {"-1.00005": Decimal("-1.0001"), "999999999999999.99995": None}
    check(numbers.to_number("x", "decimal(19,4)"), rounding_cases)


def test_all_positive_supports_whole_units(check):
    check(all_positive("x"), {"0": False, "0.5": True, "1.5": True, "abc": None})
    check(all_positive("x", whole_units=True), {"0.5": False, "1.5": True})


def test_rounded_at_least_rounds_before_comparing(check):
    cases = {Decimal("7999.4999"): False, Decimal("7999.5"): True, None: None}
    check(rounded_at_least("x", 8000), cases, "decimal(19,4)")
    cases = {Decimal("-0.5"): False, Decimal("-0.4999"): True}
    check(rounded_at_least("x", 0), cases, "decimal(19,4)")


def test_key_to_date_requires_valid_eight_digit_date(check):
    invalid_cases = dict.fromkeys(
        [20190229, 20200700, 20201301, 202007, 2020071, 0, -1, 2**31 - 1, None]
    )
    check(dates.key_to_date("x"), {20200229: date(2020, 2, 29)} | invalid_cases, "int")


def test_parse_date_key_requires_exact_format(check):
    invalid_cases = dict.fromkeys(
        ["13/05/2020", "5/6/2020", " 05/06/2020", "01/01/0000", "", None]
    )
    check(
        dates.parse_date_key("x"),
        {"05/06/2020": "20200506", "01/02/0999": "09990102"} | invalid_cases,
    )
    check(
        dates.parse_date_key("x", "dd/MM/yyyy"),
        {"13/05/2020": "20200513", "05/13/2020": None},
    )


def test_parse_date_key_supports_custom_patterns(check):
    check(
        dates.parse_date_key("x", "yyyy-MM-dd"),
        {"2020-02-29": "20200229", "2021-02-29": None},
    )
    check(
        dates.parse_date_key("x", "d.M.yyyy"),
        {"5.11.2020": "20201105", "5x11x2020": None},
    )
    check(
        dates.parse_date_key("x", "ddMMyyyy"),
        {"05112020": "20201105", "2020-11-05": None},
    )
    with pytest.raises(ValueError, match="pattern"):
        dates.parse_date_key("x", "dd MMM yy")


def test_timestamp_ntz_ignores_daylight_saving(check):
    dst_gap_time = "2020-03-08 02:30:00"
    cases = {dst_gap_time: datetime(2020, 3, 8, 2, 30), "2020-03-08 24:00:00": None}
    check(dates.parse_timestamp_ntz("x"), cases)
    elapsed = dates.seconds_between(
        dates.timestamp_ntz_literal("2020-03-08"), dates.parse_timestamp_ntz("x")
    )
    check(elapsed, {dst_gap_time: 9_000, "2020-03-09 00:00:00": 86_400})


def test_full_name_propagates_nulls(check):
    check(
        people.full_name(F.lit("A"), "x", F.lit("C")),
        {"B": "A B C", "": "A  C", None: None},
    )


def test_only_gender_label_is_case_insensitive(check):
    undefined_cases = dict.fromkeys(["F ", None], "Undefined")
    check(people.gender_label("x"), {"m": "Male", "F": "Female"} | undefined_cases)
    check(people.marital_label("x"), {"S": "Single", "M": "Married", "m": "Undefined"})
    check(
        people.derive_title("x", F.lit("F")),
        {"S": "Miss", "M": "Mrs", "m": None, None: None},
    )


def test_salary_bucket_bounds_are_inclusive(check):
    low_cases = dict.fromkeys([99_999, 300_001, None], "Low Salary")
    high_cases = dict.fromkeys([200_000, 300_000], "High Salary")
    check(
        people.salary_bucket("x"),
        low_cases | high_cases | {100_000: "Medium Salary"},
        "int",
    )
    check(
        people.salary_bucket("x", [("Top", 10, 20)]),
        {20: "Top", 21: "Low Salary"},
        "int",
    )


def test_normalize_spelling_lowercases_and_strips_accents_and_punctuation(check):
    check(
        text.normalize_spelling("x"),
        {" O'Zoë-Ána 2 ": "ozoeana2", "ЖУК": "жук", "李": "李"},
    )


def test_parse_record_array_requires_valid_json(check):
    # The malformed payloads are intentional.
    valid_json = '{"r": [{"a": "1"}, 5, {"b": 2}]}'
    malformed = [
        valid_json[:-1],
        valid_json + " x",
        valid_json + "," + valid_json,
        valid_json.replace('"', "'"),
        "",
        None,
    ]
    malformed += [
        valid_json + '],"y":[1',
        valid_json + ",null]} x",
        '1],"value":[' + valid_json,
    ]
    malformed += [
        valid_json.replace("2", number)
        for number in ("02.5", "2.", "-.5", "2.5.1", "1 2.5")
    ]
    cases = {
        valid_json: ["1", None, None],
        '{"r": []}': [],
        '{"r": {}}': None,
        f"[{valid_json}]": None,
    }
    values = envelopes.parse_record_array("x", "r", "struct<a string>")["a"]
    check(values, cases | dict.fromkeys(malformed))
    check(
        envelopes.is_valid_json("x"),
        dict.fromkeys(cases, True) | dict.fromkeys(malformed, False),
    )


def test_parse_record_array_preserves_numeric_literals_and_strings(check):
    literals = [
        "1e2",
        "28.50",
        "1.10",
        "12345678.5",
        "-0",
        "-1E+02",
        "7",
        "1" * 30,
        "true",
    ]
    cases = {
        f'{{"r": [{{"b": 1, "a": {literal} }}, 5]}}': [literal, None]
        for literal in literals
    }
    cases[r'{"r": [{"a": "say \":1.0,\\"}, {"a": 1.0}]}'] = ['say ":1.0,\\', "1.0"]
    cases[r'{"r": ["{\"a\": \"quoted\"}", {"a": "real"}]}'] = [None, "real"]
    cases['{"r": [' + '{"a": "x"},' * 20_000 + '{"a": 1.50}]}'] = ["x"] * 20_000 + [
        "1.50"
    ]
    check(envelopes.parse_record_array("x", "r", "struct<a string>")["a"], cases)


@pytest.mark.parametrize(
    "month", ["2020-07", "202013", "202000", "202007\n", "1 OR 1", "", 202007]
)
def test_require_month_rejects_invalid_values(month):
    with pytest.raises(ValueError, match="yyyyMM"):
        require_month(month)
