"""Example-based and property-based tests for column functions, with plain Python as a reference."""

import json
import re
from datetime import date, datetime
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import uid
from tests.comparison import evaluate
from tillstar.functions import dates, documents, money, numbers, phones, text, weights
from tillstar.functions.sales import sales_channel


def assert_cases(spark, function, cases: dict, input_type: str = "string") -> None:
    assert (
        dict(
            zip(cases, evaluate(spark, function, list(cases), input_type), strict=True)
        )
        == cases
    )


def batches_of(strategy):
    return st.lists(strategy, min_size=100, max_size=100)


def test_null_placeholders_match_case_insensitively_without_trimming(spark):
    unchanged = {value: value for value in ("", "N/A", " null", "nano", "nul")}
    assert_cases(
        spark,
        text.without_null_words,
        unchanged | dict.fromkeys(["NULL", "None", "nAn", None]),
    )


def test_noise_is_stripped(spark):
    assert_cases(
        spark,
        text.strip_noise,
        {"??4000.1234": "40001234", "0 1": "0 1", "?": "", None: None},
    )


def test_remap_replaces_only_exact_matches(spark):
    fix_continent = partial(text.remap, replacements={"eeEurope": "Europe"})
    assert_cases(
        spark,
        fix_continent,
        {"eeEurope": "Europe", "eeEurope ": "eeEurope ", None: None},
    )


def test_is_uuid_requires_exact_format(spark):
    invalid = [
        "",
        uid(1) + "\n",
        " " + uid(1),
        uid(1).replace("-", ""),
        uid(1).replace("a", "g"),
    ]
    assert_cases(
        spark,
        text.is_uuid,
        {uid(1): True, uid(1).upper(): True} | dict.fromkeys(invalid, False),
    )


def test_is_integer_accepts_any_length(spark):
    valid = dict.fromkeys(["007", " +5\t", "-1", "9" * 40], True)
    assert_cases(
        spark,
        text.is_integer,
        valid | dict.fromkeys(["3.5", "1E+12", "", "+", "٣"], False),
    )


def test_extract_number_strips_non_numeric_characters(spark):
    cases = {
        "J78": 78,
        "-0.12": 0.12,
        "1,50": 150,
        ".5": 0.5,
        "£1,299.00": 1299,
        "5d": 5,
    }
    assert_cases(
        spark,
        numbers.extract_number,
        cases | dict.fromkeys(["N/A", ".", "1.2.3", "9" * 400]),
    )


def test_keep_sign_preserves_only_leading_minus(spark):
    assert_cases(
        spark,
        partial(numbers.extract_number, keep_sign=True),
        {"-0.12": -0.12, " -3": 3},
    )


def test_extract_integer_returns_only_values_that_fit_int32(spark):
    cases = {"3n9": 39, "2147483647": 2**31 - 1, "0" * 30 + "7": 7}
    assert_cases(
        spark,
        numbers.extract_integer,
        cases | dict.fromkeys(["3.5", "3.", "a", "2147483648"]),
    )


def test_money_rounds_half_away_from_zero(spark):
    cases = {1.005: 1.01, -1.005: -1.01, 2.675: 2.68, 0.125: 0.13}
    assert_cases(
        spark,
        lambda price: money.to_rounded_double(money.price_to_amount(price)),
        cases,
        "double",
    )


def test_currency_defaults_to_pounds_for_null_price(spark):
    assert_cases(
        spark, numbers.price_currency, {"€5": "€", "9.99": "9", "": "", None: "£"}
    )


@pytest.mark.parametrize(
    ("fix", "with_trunk"), [(False, "002079460958"), (True, "02079460958")]
)
def test_phone_numbers_are_normalised(spark, fix, with_trunk):
    # These phone numbers come from a range reserved for fictional use.
    domestic = ["+44 20 7946 0958", "(020) 7946 0958", "+4402079460958"]
    cases = dict.fromkeys(domestic, "02079460958") | {
        "+44(0)20 7946 0958": with_trunk,
        "0044 20 7946 0958": "00442079460958",
        "020 7946 0958 x123": "02079460958x123",
        "020\t7946 0958": "020\t79460958",
    }
    invalid = dict.fromkeys(["+49 30 000000", "020.7946.0958", "020 7946 0958\n", None])
    assert_cases(
        spark, partial(phones.normalise_phone, fix_trunk_prefix=fix), cases | invalid
    )


@pytest.mark.parametrize(("multiply", "multipack"), [(False, 0.1), (True, 1.2)])
def test_weights_are_converted_to_kilograms(spark, multiply, multipack):
    cases = {
        "1.6kg": 1.6,
        "500g": 0.5,
        "250ml": 0.25,
        "77g .": 0.077,
        "3": 3,
        "-2kg": 2,
        "1e3g": 1,
    }
    pack_cases = {"2 x 3kg": 6, "2x3kgxjunk": 6, "12 x 100g": multipack}
    invalid = dict.fromkeys(
        ["16oz", "1KG", "ax100g", "5d", "0 x 5g", "1e999", "", "2x", None]
    )
    assert_cases(
        spark,
        partial(weights.weight_to_kg, multiply_packs=multiply),
        cases | pack_cases | invalid,
    )


@pytest.mark.parametrize(("keep", "unknown"), [(False, "Truck_Required"), (True, None)])
def test_weight_class_lower_bounds_are_inclusive(spark, keep, unknown):
    cases = {
        1.99: "Light",
        2.0: "Mid_Sized",
        40.0: "Heavy",
        140.0: "Truck_Required",
        None: unknown,
    }
    assert_cases(
        spark, partial(weights.weight_class, keep_unknown=keep), cases, "double"
    )


def test_sales_channel_is_offline_except_for_web_portal(spark):
    assert_cases(
        spark, sales_channel, {"Web Portal": "Web", "Local": "Offline", None: "Offline"}
    )


FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%Y %B %d",
    "%b %Y %d",
    "%d %B %Y",
    "%B %d, %Y",
]


@given(days=batches_of(st.dates(date(1678, 1, 1), date(2261, 12, 31))))
def test_mixed_date_parses_all_supported_formats(spark, days):
    date_formats = [*FORMATS, "%Y%m%d", " %Y-%m-%d 9:05:59 "]
    cases = {day.strftime(fmt).upper(): day for day in days for fmt in date_formats}
    assert_cases(spark, dates.mixed_date, cases)


def test_invalid_and_out_of_range_dates_are_null(spark):
    invalid = [
        "2021-02-29",
        "1677-12-31",
        "2262-01-01",
        "2021-03-07 24:00:00",
        "Sept 2021 07",
    ]
    assert_cases(
        spark,
        dates.mixed_date,
        dict.fromkeys([*invalid, "7  March 2021", "2021-03", "", None]),
    )


def test_iso_date_rejects_other_formats(spark):
    invalid = dict.fromkeys(
        ["2016 December 03", "2016/12/03", "2016-12-03 1:2:3", "2016-12-03\n"]
    )
    assert_cases(spark, dates.iso_date, {" 2016-12-3 ": date(2016, 12, 3)} | invalid)


def test_assemble_timestamp_requires_four_valid_parts(spark):
    def parse_timestamp(delimited):
        parts = F.split(delimited, ";")
        return dates.assemble_timestamp(*[F.get(parts, index) for index in range(4)])

    invalid = ["2012;9;19", "2012;2;30;1:2:3", "2012;9;19;24:00:00", "2012;9;19;1:2:60"]
    invalid += ["2012;9;19;1:2", "12;9;19;1:2:3", "9999;1;1;1:2:3", "2012;9;19;1:2:3 "]
    cases = {"2012;9;19;22:00:6": datetime(2012, 9, 19, 22, 0, 6)}
    assert_cases(spark, parse_timestamp, cases | dict.fromkeys(invalid))


def test_card_valid_until_returns_last_day_of_expiry_month(spark):
    cases = {"02/24": date(2024, 2, 29), "13/24": None, "2/24": None, "02/2024": None}
    assert_cases(spark, dates.card_valid_until, cases)


@given(values=batches_of(st.text("0123456789.,-e £", max_size=8)))
def test_extract_number_matches_python_reference(spark, values):
    def compute_expected(value: str) -> float | None:
        try:
            return float(re.sub(r"[^0-9.]", "", value))
        except ValueError:
            return None

    assert evaluate(spark, numbers.extract_number, values) == list(
        map(compute_expected, values)
    )


@given(values=batches_of(st.text(max_size=12) | st.text("0129-/ :.xkg+(", max_size=12)))
def test_parsers_do_not_raise_on_arbitrary_text(spark, values):
    parsers = [dates.mixed_date, dates.card_valid_until, numbers.extract_integer]
    parsers += [phones.normalise_phone, weights.weight_to_kg]
    results = evaluate(
        spark, lambda value: F.struct(*[parse(value) for parse in parsers]), values
    )
    assert len(results) == len(values)


def test_parse_document_requires_well_formed_json(spark):
    invalid = [
        '{"a": 1} x',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "{}, {}",
        "[]",
        "7",
        "",
        None,
    ]
    cases = {
        ' {"a": 1, "b": "\\u00e9", "c": null}\n': {"a": "1", "b": "é", "c": None},
        "{}": {},
    }
    parse = partial(documents.parse_document, data_type="map<string,string>")
    assert_cases(spark, parse, cases | dict.fromkeys(invalid))


def test_field_types_distinguishes_strings_from_other_json_types(spark):
    record = {
        "a": "7",
        "b": 7.5,
        "c": "null",
        "d": None,
        "e": {"f": 1},
        "g": [],
        'h"': False,
    }
    body = '{"a": 1, ' + json.dumps(record)[1:]
    (actual_types,) = evaluate(spark, documents.field_types, [body])
    expected_types = [
        "string",
        "number",
        "string",
        "null",
        "object",
        "array",
        "boolean",
    ]
    assert sorted(map(tuple, actual_types)) == list(
        zip(record, expected_types, strict=True)
    )
