from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_rows
from tierhouse.clock import utc
from tierhouse.functions.bands import assign_band, interleave_bits
from tierhouse.functions.columns import (
    quote_identifier,
    row_bytes,
    disambiguate_field_names,
)
from tierhouse.functions.dates import (
    date_literal,
    parse_date,
    parse_instant,
    start_of_hour,
    to_utc_ntz,
    years_since,
)


def assert_maps(frame, column_fn, cases: dict, data_type: str = "string") -> None:
    df = frame([(value,) for value in cases], f"value {data_type}")
    assert_rows(df.select("value", column_fn(F.col("value"))), cases.items())


def test_parse_date_accepts_only_valid_iso_dates(frame):
    invalid_inputs = [
        None,
        "",
        "junk",
        "2021-02-30",
        "2023-02-29",
        "2021-1-5",
        "2021-01",
        "0000-01-01",
        " 2021-01-05",
        "2021-01-05\n",
        "2021-01-05 10:00:00",
        "05/01/2021",
        "٢٠٢١-٠١-٠٥",
    ]
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date(9999, 12, 31),
        "1582-10-10": date(1582, 10, 10),
    }
    assert_maps(frame, parse_date, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parse_instant_returns_utc_regardless_of_session_timezone(frame):
    cases = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-12-31T23:30:00.000001-01:00": datetime(2025, 1, 1, 0, 30, 0, 1),
        "2024-12-21T00:10:00.5+05:30": datetime(2024, 12, 20, 18, 40, 0, 500000),
        "2024-12-21T00:10:00-00:30": datetime(2024, 12, 21, 0, 40),
        "2024-12-21T00:10:00": None,
        "2024-12-21 00:10:00Z": None,
        "2024-12-21T24:00:00Z": None,
        "2024-12-21T23:59:60Z": None,
        "2024-02-30T10:00:00Z": None,
        "2024-12-21T00:10:00.1234567Z": None,
        "2024-12-21T00:10:00+0530": None,
        "Z": None,
        None: None,
    }
    assert_maps(frame, parse_instant, cases)


def test_years_since_uses_calendar_months(frame):
    cases = {
        date(2023, 12, 31): 1.0,
        date(2024, 2, 29): 10 / 12,
        date(2024, 2, 28): (10 + 3 / 31) / 12,
        date(2025, 1, 31): -1 / 12,
        None: None,
    }
    assert_maps(
        frame,
        lambda start_date: years_since(start_date, date_literal("2024-12-31")),
        cases,
        "date",
    )


@pytest.mark.parametrize(
    "today", ["2025-01-01", "2024-02-29", "2023-02-28", "2024-12-31", "2024-12-30"]
)
def test_years_since_matches_spark_months_between(spark, today):
    start_date = F.expr("date_add(DATE '2019-12-01', int(id))")
    today = date_literal(today)
    is_equal = years_since(start_date, today).eqNullSafe(
        F.months_between(today, start_date, roundOff=False) / 12
    )
    assert spark.range(3000).filter(is_equal).count() == 3000


def test_start_of_hour_preserves_hour_in_session_dst_gap(frame):
    cases = {
        datetime(2024, 3, 10, 2, 59, 59, 999999): datetime(2024, 3, 10, 2),
        None: None,
    }
    assert_maps(frame, start_of_hour, cases, "timestamp_ntz")


def test_to_utc_ntz_converts_timestamp_to_naive_utc(frame):
    cases = {
        0: datetime(1970, 1, 1),
        1710037800000001: datetime(2024, 3, 10, 2, 30, 0, 1),
    }
    assert_maps(
        frame, lambda micros: to_utc_ntz(F.timestamp_micros(micros)), cases, "bigint"
    )


def test_assign_band_uses_inclusive_lower_bounds(frame):
    cases = {-1: "low", 9: "low", 10: "mid", 19: "mid", 20: "high", None: None}
    assert_maps(
        frame,
        lambda value: assign_band(value, [10, 20], ["low", "mid", "high"]),
        cases,
        "int",
    )


@pytest.mark.parametrize(
    "limits, labels", [([], ["a"]), ([1], ["a"]), ([2, 1], "abc"), ([1, 1], "abc")]
)
def test_assign_band_rejects_invalid_bands(spark, limits, labels):
    with pytest.raises(ValueError):
        assign_band(F.col("value"), limits, labels)


def test_interleave_bits_treats_first_column_as_most_significant(frame):
    pairs = [(a, b) for a in range(8) for b in range(8)]
    expected_keys = [
        int("".join(x + y for x, y in zip(f"{a:03b}", f"{b:03b}")), 2) for a, b in pairs
    ]
    result_df = frame(pairs, "a int, b int").select(
        "a", "b", interleave_bits(["a", "b"], 3)
    )
    assert_rows(result_df, [(*pair, key) for pair, key in zip(pairs, expected_keys)])
    with pytest.raises(ValueError):
        interleave_bits(["a", "b"], 32)


def test_row_bytes_includes_nested_values(frame):
    df = frame(
        [("é" * 100, [["x" * 1000], None], {"k": b"y" * 10000}), (None, None, None)],
        "`a.b` string, lists array<array<string>>, pairs map<string, binary>",
    )
    null_row_size, populated_row_size = sorted(
        size for (size,) in df.select(row_bytes(df.schema)).collect()
    )
    assert null_row_size < 50
    assert 11200 < populated_row_size < 11400


def test_disambiguates_field_names_that_differ_only_by_case(spark):
    schema = StructType.fromDDL(
        "a int, A int, a_ int, list array<struct<b: int, B: int>>"
    )
    expected_schema = StructType.fromDDL(
        "a int, A_ int, a__ int, list array<struct<b: int, B_: int>>"
    )
    assert disambiguate_field_names(schema) == expected_schema


def test_quote_identifier_handles_special_characters(frame):
    name = "a.`b` c"
    assert frame([(1,)], StructType().add(name, "integer")).selectExpr(
        quote_identifier(name)
    ).columns == [name]


def test_utc_returns_naive_utc_datetimes():
    noon = datetime(2025, 1, 1, 12)
    assert (
        utc("2025-01-01T14:00:00+02:00")
        == utc(noon.replace(tzinfo=timezone.utc))
        == utc(noon)
        == noon
    )
    assert utc(date(2025, 1, 1)) == datetime(2025, 1, 1)
    assert utc().tzinfo is None
