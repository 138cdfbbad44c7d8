import bisect
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EMPLOYEES
from tests.support import assert_rows, get_executed_plan, with_settings
from tierhouse.operators.compare import diff_rows, union_by_name
from tierhouse.operators.latest import first_per_key, latest_per_key
from tierhouse.operators.numbering import number_within_groups
from tierhouse.operators.range_join import BUCKET, RangeBuckets
from tierhouse.operators.ranges import compute_quantile_ranges
from tierhouse.operators.summaries import (
    profile_columns,
    compute_percentiles,
    with_share_percent,
)
from tierhouse.plans.employees import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA


def test_deduplication_keeps_entire_row_including_nulls(frame):
    df = frame(
        [
            ("old", 1, 1, 9),
            (None, 1, 2, 1),
            ("tie lost", 1, 2, 0),
            ("no key", None, 1, 1),
            ("no order", None, None, 5),
        ],
        "`a.value` string, key int, day int, number int",
    )
    assert_rows(
        latest_per_key(df, ["key"], ["day", "number"]),
        [(None, 1, 2, 1), ("no key", None, 1, 1)],
    )
    assert_rows(
        first_per_key(df, ["key"], ["day", "number"]),
        [("old", 1, 1, 9), ("no order", None, None, 5)],
    )


def test_latest_per_key_partially_aggregates_before_shuffle(spark):
    df = spark.range(100).selectExpr(
        "id % 2 AS key", "id AS number", "string(id) AS value"
    )
    plan = get_executed_plan(latest_per_key(df, ["key"], ["number"]))
    assert "partial_max_by" in plan and "Window" not in plan


def test_union_matches_columns_by_name(frame):
    dfs = [
        frame([(1, "a")], "n int, s string"),
        frame([("b", 2)], "s string, n int"),
        frame([(3,)], "n int"),
    ]
    assert_rows(union_by_name(dfs), [(1, "a"), (2, "b"), (3, None)])
    with pytest.raises(ValueError):
        union_by_name([])


def test_diff_rows_compares_duplicate_counts(frame):
    old = Counter(EMPLOYEES[:100])
    new = Counter(EMPLOYEES[4:])
    diff_df = diff_rows(
        frame(old.elements(), EMPLOYEE_SCHEMA), frame(new.elements(), EMPLOYEE_SCHEMA)
    )
    assert_rows(
        diff_df,
        [(*row, old[row], new[row]) for row in old | new if old[row] != new[row]],
    )


def test_skewed_group_is_numbered_consecutively_across_partitions(spark, frame):
    rng = random.Random(3)
    rows = [("big", 0, 5)] * 900 + [
        (
            rng.choice(["big", "big", None, "", f"small {n}"]),
            rng.choice([None, *range(20)]),
            rng.randrange(3),
        )
        for n in range(1500)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2])):
        groups[row[0]].append((*row, len(groups[row[0]])))

    df = frame(
        [(*row, position) for position, row in enumerate(rows)],
        "team string, id int, pay int, place int",
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_within_groups(
            df, ["team"], ["id", "pay"], "index", F.col("place")
        )
        assert_rows(
            numbered_df.drop("place"),
            [row for group in groups.values() for row in group],
        )
    rows_per_file = [
        pq.ParquetFile(file.removeprefix("file://")).metadata.num_rows
        for file in numbered_df.inputFiles()
    ]
    assert max(rows_per_file) < len(groups["big"]) / 3


@pytest.mark.parametrize(
    "value",
    ["pow(id, 4)", "format_string('é%05d', id)", "date_from_unix_date(int(id))"],
)
def test_quantile_ranges_are_balanced_for_any_data_type(spark, value):
    df = spark.range(1600).selectExpr("id", f"if(id > 0, {value}, NULL) AS `the value`")
    (ranges,) = compute_quantile_ranges(df, ["the value"], bits=4, row_count=1600)
    range_ids = [
        row.number
        for row in ranges.numbered(df, "the value", "number").orderBy("id").collect()
    ]
    assert range_ids == sorted(range_ids)
    assert set(range_ids) == set(range(16)) and max(Counter(range_ids).values()) <= 102


def test_range_join_buckets_limit_candidate_ranges(frame):
    boundaries = [n**4 for n in range(2001)]
    ranges_df = frame(
        [(low, high - 1) for low, high in zip(boundaries, boundaries[1:])],
        "low bigint, high bigint",
    )
    bucketed_df = RangeBuckets.fitted("value", "low", "high", ranges_df, 2000).spans(
        ranges_df
    )
    ranges_per_bucket = Counter(
        bucket for (bucket,) in bucketed_df.select(BUCKET).collect()
    )
    assert max(ranges_per_bucket.values()) <= 2
    assert ranges_per_bucket.total() <= 2000 + 2048


def test_profile_has_exact_row_and_null_counts_and_approx_distinct_counts(spark, frame):
    generated_df = spark.range(60_000).selectExpr(
        "id", "string(id) AS name", "NULL AS department", "1 AS salary"
    )
    df = union_by_name([frame(EMPLOYEES, EMPLOYEE_SCHEMA), generated_df])
    columns = dict(zip(EMPLOYEE_COLUMNS, zip(*df.collect())))
    profile = profile_columns(df).collect()
    assert [row.column_name for row in profile] == EMPLOYEE_COLUMNS
    for name, row_count, null_count, approx_distinct in profile:
        assert (row_count, null_count) == (
            len(columns[name]),
            columns[name].count(None),
        )
        assert approx_distinct == pytest.approx(
            len(set(columns[name]) - {None}), rel=0.03
        )


def test_profile_supports_nested_columns(spark):
    df = spark.range(6).selectExpr(
        "if(id > 0, map('a', id % 2), NULL) AS pairs",
        "parse_json(string(id % 3)) AS anything",
        "NULL AS nothing",
    )
    assert_rows(
        profile_columns(df),
        [("pairs", 6, 1, 2), ("anything", 6, 0, 3), ("nothing", 6, 6, 0)],
    )


def test_percentiles_are_input_values_within_rank_tolerance(spark):
    df = spark.range(0, 50_000, 1, 7).selectExpr(
        "CASE WHEN id < 3 THEN NULL WHEN id % 3 = 0 THEN 'flat' ELSE 'steep' END AS team",
        "if(id % 3 = 0, id % 5, pmod(hash(id), 1000) * pmod(hash(-id), 1000)) AS pay",
    )
    pay_by_team = defaultdict(list)
    for team, value in df.orderBy("pay").collect():
        pay_by_team[team].append(value)
    summary = compute_percentiles(df, ["team"], "pay", [10, 50, 90], "people").collect()
    assert {row.team: row.people for row in summary} == {
        team: len(values) for team, values in pay_by_team.items()
    }
    for team, count, *percentiles in summary:
        for quantile, value in zip([0.1, 0.5, 0.9], percentiles):
            low_rank = bisect.bisect_left(pay_by_team[team], value)
            high_rank = bisect.bisect_right(pay_by_team[team], value)
            assert (
                low_rank < high_rank
                and low_rank <= (quantile + 0.002) * count
                and high_rank >= (quantile - 0.002) * count
            )


def test_share_percent_rounds_half_up(frame):
    counts_df = frame([("a", 1), ("b", 23), ("c", 1976)], "band string, people bigint")
    assert_rows(
        with_share_percent(counts_df, "people"),
        [("a", 1, 0.1), ("b", 23, 1.2), ("c", 1976, 98.8)],
    )
