"""Tests for column expressions, covering edge cases and comparing results with plain Python."""

import csv
import io
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, struct, unix_seconds

from tests.support import collect_sorted_rows
from wardlake.functions.csv_fields import csv_fields
from wardlake.functions.dates import days_between, utc_date, utc_hour, utc_month
from wardlake.functions.parsing import read_date, read_number, read_time, read_whole
from wardlake.functions.privacy import (
    birth_year_bucket,
    shift_date,
    valid_zip_prefix,
    zip_prefix,
)
from wardlake.operators.frames import create_small_dataframe

few_large_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
utc_times = st.datetimes(datetime(1700, 1, 1), datetime(9000, 1, 1))
offset_minutes = st.integers(-720, 840)


def apply_column_function(spark, function, texts) -> list:
    df = create_small_dataframe(spark, list(enumerate(texts)), "at int, text string")
    return [
        value
        for _, value in collect_sorted_rows(df.select("at", function(col("text"))))
    ]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            read_date,
            {"2020-02-29": date(2020, 2, 29), " 1899-12-31 ": date(1899, 12, 31)},
            [
                "2021-02-29",
                "2020",
                "2020-1-5",
                "2020-01-05T00:00:00",
                "2020-01-05\n",
                "0000-01-01",
                "01/05/2020",
            ],
        ),
        (
            read_time,
            {
                "2020-01-05": datetime(2020, 1, 5),
                " 2020-01-05 23:59:59 ": datetime(2020, 1, 5, 23, 59, 59),
                "2020-01-05T22:00:00.25-05:00": datetime(2020, 1, 6, 3, 0, 0, 250_000),
            },
            [
                "2020-01-05T24:00:00Z",
                "2020-01-05T10:00:60Z",
                "2020-02-30T10:00:00Z",
                "T10:00:00",
                "now",
                "2020-01-05Z",
            ],
        ),
        (
            read_whole,
            {"+7": 7, " -007 ": -7, "9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "91001.0", "1e3", "1 000", "\t1", "\u0663"],
        ),
        (
            read_number,
            {"1.": 1.0, " -.5 ": -0.5, "1E3": 1000.0},
            ["NaN", "Infinity", "1e999", "$1,200.00", "1d", "0x10", "."],
        ),
        (zip_prefix, {"02134": "021", "00000": "000", " 1": " 1"}, []),
        (
            valid_zip_prefix,
            {" 02134 ": "021", "02134-1234": "021"},
            ["2134", "02134-12", "0213a"],
        ),
        (
            birth_year_bucket,
            {"1960-01-01": 1960, "1964-12-31": 1960, "1965-01-01": 1965},
            ["1964"],
        ),
    ],
    ids=["date", "time", "whole", "number", "zip", "valid_zip", "birth_bucket"],
)
def test_parses_valid_strings_and_returns_null_for_invalid_ones(
    spark, both_ways, function, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    assert (
        dict(
            zip(expected, apply_column_function(spark, function, expected), strict=True)
        )
        == expected
    )


@few_large_examples
@given(st.lists(st.tuples(utc_times, offset_minutes), min_size=40))
def test_timestamps_round_trip_through_any_utc_offset(spark, samples):
    timestamps_with_offsets = [
        (timestamp, timedelta(minutes=minutes)) for timestamp, minutes in samples
    ]
    iso_strings = [
        (timestamp + offset).replace(tzinfo=timezone(offset)).isoformat()
        for timestamp, offset in timestamps_with_offsets
    ]
    assert apply_column_function(spark, read_time, iso_strings) == [
        timestamp for timestamp, _ in samples
    ]


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=1, max_size=8), min_size=40
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_csv(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        apply_column_function(spark, csv_fields, buffer.getvalue().splitlines())
        == records
    )


def test_parses_very_long_quoted_field_intact(spark):
    field = 'say "yes", ' * 20_000
    escaped_field = field.replace('"', '""')
    assert apply_column_function(spark, csv_fields, [f'a,"{escaped_field}",']) == [
        ["a", field, ""]
    ]


def test_date_functions_use_utc_before_and_after_unix_epoch(spark, both_ways):
    def apply_date_functions(text):
        timestamp = read_time(text)
        later_timestamp = timestamp + expr("INTERVAL 2 MINUTES")
        return struct(
            utc_date(timestamp),
            utc_month(timestamp),
            unix_seconds(utc_hour(timestamp)),
            days_between(timestamp, later_timestamp),
        )

    before_epoch, after_epoch = apply_column_function(
        spark,
        apply_date_functions,
        ["1969-12-31T23:59:59.5Z", "1970-01-02T05:30:00+04:00"],
    )
    assert list(before_epoch.values()) == [
        date(1969, 12, 31),
        date(1969, 12, 1),
        -3_600,
        1,
    ]
    assert list(after_epoch.values()) == [date(1970, 1, 2), date(1970, 1, 1), 90_000, 0]


def test_date_shift_offsets_cover_exactly_1_to_365_days(spark):
    original_date = date(2020, 6, 1)
    shifted_dates = apply_column_function(
        spark,
        lambda secret: shift_date(read_time(lit(str(original_date))), secret),
        map(str, range(5_000)),
    )
    assert {
        (original_date - shifted_date).days for shifted_date in shifted_dates
    } == set(range(1, 366))
