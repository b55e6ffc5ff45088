"""Tests for column expressions on individual values. Malformed inputs are synthetic."""

import math

import pytest
from pyspark.sql.functions import col, parse_json

from smogmill.functions import instants, lists, pairs
from smogmill.functions.durations import DurationUnits
from smogmill.functions.json_text import (
    parse_json_array,
    if_number,
    if_string,
    parse_json_entries,
)
from smogmill.functions.markup import escape_markup, render_template
from smogmill.functions.matching import NameMatch
from smogmill.functions.quoted_csv import parse_csv_line
from smogmill.functions.text import compute_crc32, to_lower_hex, normalize_unicode
from smogmill.functions.values import parse_number, get_range_status
from smogmill.functions.versions import version_sort_key
from tests.support import assert_same_rows, at, evaluate, create_df, parse_date


def assert_expression_results(spark, expression, expected, data_type="string"):
    results = evaluate(spark, expression, data_type, expected)
    assert_same_rows([dict(zip(expected, results))], [expected], tolerance=0)


def test_parse_timestamp_handles_offsets_and_fractions_and_defaults_to_utc(spark):
    invalid = [
        *(
            "2024-02-30T00:00:00Z",
            "2024-01-01T24:00:00Z",
            "2024-01-01T00:00:60Z",
            "2024-01-01",
        ),
        *(
            "2024-01-01 00:00:00",
            "2024-01-01T00:00:00Z\n",
            "2024-01-01T00:00:00+0200",
            "now",
            None,
        ),
    ]
    valid = {
        "2016-01-01T00:00:00Z": at("2016-01-01"),
        "2016-01-01T00:00:00": at("2016-01-01"),
        "2016-01-01T02:00:00+02:00": at("2016-01-01"),
        "2024-02-29T18:30:00.25-05:30": at("2024-03-01 00:00:00.250"),
    }
    assert_expression_results(
        spark, instants.parse_timestamp(col("x")), valid | dict.fromkeys(invalid)
    )


def test_watermarks_are_truncated_to_utc_seconds(spark):
    expected = {
        at("2024-01-01 23:59:07.979"): "2024-01-01T23:59:07Z",
        at("1969-12-31 23:59:59.500"): "1969-12-31T23:59:59Z",
    }
    assert_expression_results(
        spark, instants.format_watermark(col("x")), expected, "timestamp"
    )


def test_local_days_respect_time_zone_and_dst(spark):
    day = instants.local_day(col("x"), "Europe/Warsaw")
    assert_expression_results(
        spark, day, {at("2024-01-01 23:30"): parse_date("2024-01-02")}, "timestamp"
    )
    hours = {
        parse_date("2024-03-31"): 23,
        parse_date("2024-04-01"): 24,
        parse_date("2024-10-27"): 25,
    }
    assert_expression_results(
        spark, instants.local_day_hours(col("x"), "Europe/Warsaw"), hours, "date"
    )


def test_parse_number_accepts_decimal_scientific_and_non_finite_values(spark):
    valid = {" 1.5\t\r\n": 1.5, "1E3": 1000.0, "+.5": 0.5, "5.": 5.0, "1e39": math.inf}
    non_finite = {" nan ": math.nan, "-INF\n": -math.inf, "+inf": math.inf}
    invalid = dict.fromkeys(["12,5", "1f", "0x10", "1_0", "1 0", "", ".", "٣", None])
    assert_expression_results(
        spark, parse_number(col("x")), valid | non_finite | invalid
    )


def test_range_bounds_are_inclusive(spark):
    expected = {
        -0.0: "kept",
        1000.0: "kept",
        1000.0001: "too_high",
        -math.inf: "too_low",
        math.nan: "nan_values",
        None: "null_values",
    }
    assert_expression_results(spark, get_range_status(col("x")), expected, "float")


def test_signed_duration_terms_are_summed(spark):
    units = DurationUnits()
    seconds = units.convert(units.milliseconds(col("x")), "seconds")
    valid = {
        "4h 5m": 14700.0,
        "1d -24h -3s": -3.0,
        "1week\t2msecs": 604800.002,
        "0": 0,
        " ": 0,
    }
    invalid = dict.fromkeys(["1.5h", "1 h", "1H", "1hs", "+1h", "1h junk", "00", None])
    assert_expression_results(spark, seconds, valid | invalid)


def test_month_and_year_lengths_are_configurable(spark):
    units = DurationUnits(month_days=28, year_days=366)
    assert_expression_results(
        spark, units.convert(units.milliseconds(col("x")), "d"), {"1y -2mo": 310.0}
    )


def test_parse_json_array_requires_single_well_formed_array(spark):
    values = parse_json_array(col("x"), "a string")["a"]
    valid = {
        " [ ]\n": [],
        '[{"a": "\\u00b5"}, {"b": 1}, null, 5, "{\\"a\\": 1}"]': [
            "µ",
            None,
            None,
            None,
            None,
        ],
        '[{"a": "first", "a": "last"}, 5]': ["last", None],
    }
    invalid = [
        '[{"a": 1}',
        "[1] x",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        "{}",
        '"[]"',
        "",
        None,
    ]
    invalid += [
        '[{"a": 1}],"meta":{"found":1}',
        "[1]]",
        "[1]] x",
        "[1],",
        "null",
        " ",
        "5",
    ]
    assert_expression_results(spark, values, valid | dict.fromkeys(invalid))


def test_parse_json_entries_requires_single_well_formed_object(spark):
    invalid = dict.fromkeys(['{"a": "1"', '{"a": "1"}}', '[{"a": "1"}]', "null", ""])
    invalid |= dict.fromkeys(['{"1": "a"}, "2": "b"', '{"1": "a"}, {"end": "b"}]'])
    valid = {'{"b": "1", "a": null, "b": 2}': ["b", "a", "b"], "{}": []}
    assert_expression_results(
        spark, parse_json_entries(col("x"))["key"], valid | invalid
    )


def test_json_accessors_do_not_coerce_types(spark):
    variant = parse_json("x")
    assert_expression_results(
        spark, if_string(variant), {'"1"': "1", "1": None, "null": None, '["a"]': None}
    )
    assert_expression_results(
        spark, if_number(variant), {"1": 1.0, "1.5": 1.5, "1e2": 100.0, '"1"': None}
    )


def test_parse_csv_line_supports_delimiter_and_whitespace_options(spark):
    expected = {
        'a| "b|""c"""|': ["a", 'b|"c"', ""],
        'a|"b"c': None,
        'a"b|c ': ['a"b', "c "],
    }
    assert_expression_results(spark, parse_csv_line(col("x"), "|"), expected)
    assert_expression_results(
        spark, parse_csv_line(col("x"), skip_initial_space=False), {' "a"': [' "a"']}
    )


def test_parse_csv_line_handles_very_long_lines(spark):
    line = '"' + 'a""' * 50_000 + '"' + ",b" * 50_000
    (fields,) = evaluate(spark, parse_csv_line(col("x")), "string", [line])
    assert fields == ['a"' * 50_000] + ["b"] * 50_000


def test_versions_sort_naturally(spark):
    expected = [
        "",
        "1",
        "1.9",
        "1.10",
        "1.10.0",
        "1.10-0",
        "1.10a",
        "1" + "0" * 25,
        "B1",
        "b1",
    ]
    df = create_df(spark, "x string", [(version,) for version in reversed(expected)])
    assert [
        row.x for row in df.orderBy(version_sort_key(col("x"))).collect()
    ] == expected


def test_checksums_are_standard_crc32(spark):
    assert_expression_results(
        spark, to_lower_hex(compute_crc32(col("x"))), {"test": "d87f7e0c", "": "0"}
    )


def test_markup_is_escaped(spark):
    bold = render_template("<b>{text}</b>", text=escape_markup(col("x")))
    assert_expression_results(
        spark, bold, {'<&">': "<b>&lt;&amp;&quot;&gt;</b>", None: None}
    )


def test_flatten_lists_continues_past_null_elements(spark):
    nested = [[["a", None, "None"], None], None, [["null", "b"]]]
    flattened = lists.flatten_lists(col("x"), depth=2)
    assert evaluate(
        spark, flattened, "array<array<array<string>>>", [nested, None]
    ) == [["a", "b"], []]


def test_regex_mode_is_anchored_at_start_and_search_mode_is_not(spark):
    assert_expression_results(
        spark, NameMatch("regex", ["a|b"])(col("x")), {"bx": True, "xb": False}
    )
    assert_expression_results(
        spark, NameMatch("search", ["a|b"])(col("x")), {"xb": True, "xB": False}
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: NameMatch("like", ["a"]),
        lambda: NameMatch("equal", []),
        lambda: NameMatch("equal", "not a list"),
        lambda: NameMatch("regex", ["("]),
        lambda: pairs.rename_key(col("x"), "equal", []),
        lambda: pairs.rename_key(col("x"), "regex", [("(", "a")]),
        lambda: lists.merge_lists(col("x"), "shuffle"),
        lambda: normalize_unicode(col("x"), "NFX"),
        lambda: parse_csv_line(col("x"), ";;"),
        lambda: DurationUnits(month_days=0),
        lambda: DurationUnits().convert(col("x"), "fortnight"),
    ],
)
def test_invalid_arguments_raise_before_execution(spark, build):
    with pytest.raises(ValueError):
        build()
