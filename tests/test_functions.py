"""Tests for column expressions on edge cases where they differ from Spark built-ins."""

from datetime import date, timedelta
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_physical_plan
from uptake.functions import birth_numbers, dates, delimited, numbers, scores


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, input_types, cases):
        columns = [f"arg{i}" for i in range(len(input_types.split()))]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip(columns, input_types.split())
        )
        df = create_df(
            spark, schema, *[key if isinstance(key, tuple) else (key,) for key in cases]
        )
        results = [
            row[0] for row in df.select(column_fn(*map(F.col, columns))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_yymmdd_accepts_exactly_the_valid_dates(spark):
    start_date = date(1969, 1, 1)
    valid_dates = [
        start_date + timedelta(offset)
        for offset in range((date(2069, 1, 1) - start_date).days)
    ]
    parsed_df = spark.range(-20_000, 1_020_000).withColumn(
        "day", dates.parse_yymmdd(F.col("id"))
    )
    assert dict(parsed_df.dropna().collect()) == {
        int(f"{day:%y%m%d}"): day for day in valid_dates
    }


def test_out_of_range_dates_parse_to_null(check):
    check(
        dates.parse_yymmdd,
        "bigint",
        dict.fromkeys([None, 19980315, 2**63 - 1, -(2**63)]),
    )


def test_issue_date_parsing(check):
    issue_date = date(1993, 11, 7)
    cases = {
        "931107 00:00:00": issue_date,
        " 93 11 07": issue_date,
        "931107x": issue_date,
    }
    cases |= dict.fromkeys(
        [None, "", "10101", "pending", "930231", "\t931107", "٩٣١١٠٧"]
    )
    check(dates.parse_issued, "string", cases)


def test_month_boundaries_ignore_day_of_month(check):
    cases = {
        (date(1993, 1, 31), date(1993, 2, 1)): 1,
        (date(1993, 1, 1), date(1993, 1, 31)): 0,
        (date(2000, 1, 1), date(1998, 12, 31)): -13,
    }
    check(dates.month_boundaries, "date date", cases)


def test_quarter_end(check):
    cases = {
        date(1999, 10, 1): date(1999, 12, 31),
        date(2000, 6, 30): date(2000, 6, 30),
    }
    check(
        lambda date_col: dates.quarter_end(dates.quarter_number(date_col)),
        "date",
        cases,
    )


def test_birth_number_decodes_to_gender_and_age(check):
    gender_cases = {
        755301: "F",
        55101: "F",
        401130: "M",
        605001: "M",
        -755301: "M",
        None: "M",
    }
    check(birth_numbers.birth_gender, "bigint", gender_cases)
    check(
        birth_numbers.birth_age,
        "bigint",
        {755301: 23, 50101: 93, 101: 98, -1: None, None: None},
    )


def test_lenient_number_parsing(check):
    invalid_cases = dict.fromkeys(
        [None, "", "?", "4,7", "NaN", "Infinity", "1e999", "7d", "0x1p3"]
    )
    check(
        numbers.lenient_number, "string", {" 4.7 ": 4.7, "-1e2": -100.0} | invalid_cases
    )
    int_cases = {
        "2.5": 3,
        "-2.5": -3,
        "2.4": 2,
        "2147483647": 2147483647,
        "2147483648": None,
    }
    check(
        lambda text: numbers.lenient_number(text, "int"),
        "string",
        int_cases | invalid_cases,
    )


def test_cents_are_integral_unless_amount_has_sub_cent_precision(check):
    check(
        numbers.cents,
        "double",
        {0.07: 7.0, 1.15: 115.0, -4.35: -435.0, 0.125: 12.5, None: None},
    )


def test_published_values_round_half_to_even(check):
    check(
        numbers.published,
        "double",
        {0.03125: 0.0312, 0.09375: 0.0938, -0.03125: -0.0312},
    )


def test_number_formatting(check):
    check(numbers.count_text, "bigint", {0: "0", 1234567: "1,234,567"})
    check(numbers.metric_text, "double", {0.87: "0.870", 0.9996: "1.000", None: None})
    percent_cases = {
        (7, 8): "87.5%",
        (1, 16): "6.2%",
        (3, 2000): "0.2%",
        (30, 2): "1500.0%",
        (1, 0): None,
    }
    check(numbers.percent_text, "bigint bigint", percent_cases | {(0, 5): "0.0%"})


def test_segment_upper_bounds_are_inclusive(check):
    cases = {0.0: "Low", 0.4: "Low", 0.40001: "Medium", 0.7: "Medium", 0.70001: "High"}
    cases |= {1.001: "High"} | dict.fromkeys([-0.001, 1.0011, nan, inf, None])
    check(scores.segment, "double", cases)


def test_delimited_field_splitting_and_unquoting(check):
    cases = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"say ""hi""";"";\\': ["a;b", 'say "hi"', "", "\\"],
        '"""";" "': ['"', " "],
    }
    malformed_cases = dict.fromkeys(['"open;1', '"a"b;1', 'a"b;1', ' "a";1'])
    check(
        lambda line: F.transform(delimited.split_fields(line), delimited.unquote),
        "string",
        cases,
    )
    check(delimited.split_fields, "string", malformed_cases)


def test_large_quoted_field_is_not_truncated(check):
    line = '1;"' + 'x"";' * 200_000 + '"'
    check(
        lambda text: F.length(delimited.split_fields(text)[1]),
        "string",
        {line: len(line) - 2},
    )


def test_exact_sums_preserve_precision_without_decimal_aggregation(spark):
    groups = {
        "small": [0, 1, -1, 65_535, 65_536, -65_537],
        "large": [2**62 + 12_345_678_901, -(2**62) - 987_654_321, 2**48 - 1, 2**32],
        "least": [-(2**63)],
        "overflowing": [2**63 - 1] * 3,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(spark, "name string, number bigint", *rows, ("empty", None))
    sums_df = df.groupBy("name").agg(*numbers.exact_sums(F.col("number")))

    expected = {
        name: (sum(values), sum(n * n for n in values))
        for name, values in groups.items()
    }
    expected |= {"overflowing": (3 * (2**63 - 1), None), "empty": (None, None)}
    assert {
        name: (total, sum_squares) for name, total, sum_squares in sums_df.collect()
    } == expected
    partial_aggs = [
        node for node in get_physical_plan(sums_df).splitlines() if "partial_" in node
    ]
    assert partial_aggs and not any("decimal" in node for node in partial_aggs)
