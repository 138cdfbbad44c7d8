import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import DEPARTMENTS, RECEIPT_SCHEMA, RECEIPTS
from tests.support import assert_rows, list_data_files, sum_scan_metric
from tierhouse import Table
from tierhouse.errors import SchemaMismatch, TableExists

SCHEMA = "id int, tag string"
FIRST = [(1, "a"), (1, "a"), (None, None)]
SECOND = [(2, "b")]


def test_default_mode_appends_without_modifying_existing_files(table, frame):
    table.write(frame(FIRST, SCHEMA))
    mtimes_before = {file: file.stat().st_mtime_ns for file in list_data_files(table)}
    assert table.write(frame(FIRST + SECOND, SCHEMA)).number == 1
    assert_rows(table.read(), FIRST * 2 + SECOND)
    assert {file: file.stat().st_mtime_ns for file in mtimes_before} == mtimes_before


def test_read_snapshot_is_isolated_from_overwrite(table, frame):
    table.write(frame(FIRST, SCHEMA))
    snapshot_df = table.read()
    table.write(table.read().filter("id IS NULL"), "overwrite")
    assert_rows(table.read(), [(None, None)])
    assert_rows(snapshot_df, FIRST)


def test_error_and_ignore_modes_do_not_modify_existing_empty_table(table, frame):
    assert table.write(frame([], SCHEMA), "ignore").number == 0
    with pytest.raises(TableExists):
        table.write(frame(FIRST, SCHEMA), "error")
    assert table.write(frame(FIRST, SCHEMA), "ignore") is None
    assert (table.version().number, table.read().dtypes) == (
        0,
        [("id", "int"), ("tag", "string")],
    )
    assert_rows(table.read(), [])
    assert not list_data_files(table)


@pytest.mark.parametrize("options", [{"mode": "upsert"}, {"replace_schema": True}])
def test_rejects_invalid_write_options(table, frame, options):
    with pytest.raises(ValueError):
        table.write(frame(FIRST, SCHEMA), **options)


def test_nested_decimal_binary_and_time_values_round_trip(table, frame):
    receipts_df = frame(RECEIPTS, RECEIPT_SCHEMA)
    table.write(receipts_df)
    assert table.read().schema == receipts_df.schema
    assert_rows(table.read(), receipts_df.collect())


def test_resolves_columns_by_name_and_fills_missing_with_null(table, frame):
    table.write(frame(SECOND, SCHEMA))
    table.write(frame([("c", 3)], "TAG string, id int"))
    table.write(frame([(4,)], "id int").withColumn("tag", F.lit(None)))
    table.write(frame([(5,)], "id int"))
    assert_rows(table.read(), [(2, "b"), (3, "c"), (4, None), (5, None)])


def test_schema_mismatch_leaves_table_unchanged(table, frame):
    table.write(frame(SECOND, SCHEMA))
    files = list_data_files(table)
    invalid_writes = [
        (frame([(3, "c", 1)], f"{SCHEMA}, extra int"), {}),
        (frame([(3, "c", 1)], f"{SCHEMA}, extra int"), {"mode": "overwrite"}),
        (frame([(3, "c")], "id bigint, tag string"), {"merge_schema": True}),
        (frame([(3, 3)], "id int, ID int"), {}),
        (frame([(3,)], "_load int"), {"merge_schema": True}),
        (frame(SECOND, SCHEMA), {"partition_by": ["tag"]}),
    ]
    for df, options in invalid_writes:
        with pytest.raises(SchemaMismatch):
            table.write(df, **options)
    assert (table.version().number, list_data_files(table)) == (0, files)


def test_merge_schema_adds_top_level_and_nested_fields(table, frame):
    table.write(frame([(1, {"a": 1})], "id int, inner struct<a: int>"))
    evolved_df = frame(
        [("x", {"b": 3, "a": 2}, 2)], "new string, inner struct<b: int, a: int>, id int"
    )
    table.write(evolved_df, merge_schema=True)
    assert table.read().columns == ["id", "inner", "new"]
    assert_rows(table.read(), [(1, (1, None), None), (2, (2, 3), "x")])
    assert table.read(0).dtypes == [("id", "int"), ("inner", "struct<a:int>")]


def test_null_type_column_cannot_evolve_to_another_type(table, frame):
    """Parquet stores a NullType column as booleans, which cannot be read as any other type."""
    table.write(frame([(1,)], "id int").withColumn("tag", F.lit(None)))
    with pytest.raises(SchemaMismatch):
        table.write(frame(SECOND, SCHEMA), merge_schema=True)
    assert_rows(table.read(), [(1, None)])


def test_write_modes_and_partition_columns_are_case_insensitive(table, frame):
    table.write(frame(FIRST, SCHEMA), "Overwrite", partition_by="TAG")
    version = table.write(frame(SECOND, "id int, Tag string"), partition_by=["tAG"])
    assert version.layout.partition_by == ("tag",)
    assert_rows(table.read(), FIRST + SECOND)


def test_rejects_binary_partition_columns(table, frame):
    with pytest.raises(SchemaMismatch, match="binary"):
        table.write(frame([(1, b"\xff")], "id int, seal binary"), partition_by=["seal"])


def test_overwrite_can_replace_schema(table, frame):
    table.write(frame(SECOND, SCHEMA), partition_by=["tag"])
    table.write(frame([("x",)], "id string"), "overwrite", replace_schema=True)
    assert_rows(table.read(), [("x",)])
    assert_rows(table.read(0), SECOND)


def test_string_partition_values_round_trip(table, frame):
    rows = [(department, number) for number, department in enumerate(DEPARTMENTS)]
    table.write(
        frame(rows, "department string, number int"), partition_by=["department"]
    )
    assert_rows(table.read(), rows)
    assert all(
        pq.ParquetFile(file).metadata.num_rows == 1 for file in list_data_files(table)
    )
    for value in ("", "007", DEPARTMENTS[-1]):
        assert_rows(
            table.read().filter(F.col("department") == value),
            [(value, DEPARTMENTS.index(value))],
        )


def test_non_string_partition_values_round_trip(table, frame):
    schema = (
        "n int, day date, at timestamp_ntz, price decimal(5,2), ok boolean, value int"
    )
    rows = [
        (
            -7,
            date(2024, 2, 29),
            datetime(2024, 3, 10, 2, 30, 0, 1),
            Decimal("1.50"),
            True,
            1,
        ),
        (None,) * 5 + (2,),
    ]
    table.write(frame(rows, schema), partition_by=["n", "day", "at", "price", "ok"])
    assert_rows(table.read(), rows)


def test_partition_filter_prunes_files(table, frame):
    rows = [
        (band, year, 1)
        for band in ("Low", "High / top", None)
        for year in (2019, 2020, 2021, None)
    ]
    table.write(
        frame(rows, "band string, year int, value int"), partition_by=["band", "year"]
    )
    filtered_df = table.read().filter("band = 'High / top' AND year >= 2020")
    assert sum_scan_metric(filtered_df, "numFiles") == 2
    assert_rows(filtered_df, [("High / top", 2020, 1), ("High / top", 2021, 1)])


def test_table_with_special_characters_in_path_can_be_read_and_copied(
    spark, tmp_path, frame
):
    source_path = tmp_path / "a [b]* {c} %20 key=value"
    Table(spark, source_path).write(frame(FIRST, SCHEMA))
    shutil.copytree(source_path, tmp_path / "copy")
    assert_rows(Table(spark, source_path).read(), FIRST)
    assert_rows(Table(spark, tmp_path / "copy").read(), FIRST)
    assert Table(spark, source_path).history().count() == 1


def test_failed_write_is_not_committed_and_can_be_retried(spark, table):
    df = spark.range(0, 40, 1, 4)
    table.write(df)
    with pytest.raises(Exception, match="disk full"):
        table.write(df.selectExpr("if(id = 39, raise_error('disk full'), id) AS id"))
    assert (table.version().number, table.read().count()) == (0, 40)
    assert (table.write(df).number, table.read().count()) == (1, 80)
