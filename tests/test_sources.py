"""Tests for file, database and topic sources. All corrupt records are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import CSV_FILES, HEADER, JSON_FILES, USER_SCHEMA, USERS
from tests.support import assert_rows, with_settings, write_lines, write_parquet
from tierhouse.errors import CheckFailed, ConfigError, IncompletePublish
from tierhouse.plans import events, ingest
from tierhouse.plans.employees import EMPLOYEE_SCHEMA
from tierhouse.sources import Database, FileSource, KafkaTopics
from tierhouse.sources.database import embedded_url
from tierhouse.sources.files import CORRUPT_RECORD_COLUMN
from tierhouse.sources.topics import MESSAGE_SCHEMA, as_messages
from tierhouse.streaming.landing import build_landing_stream

CSV_SOURCE = {
    "type": "csv",
    "path": "csv",
    "options": {"header": True, "inferSchema": True},
}
JSON_SOURCE = {"type": "json", "path": "json", "options": None}


@pytest.fixture
def landing(tmp_path):
    for file_format, files in (("csv", CSV_FILES), ("json", JSON_FILES)):
        for name, lines in files.items():
            write_lines(tmp_path / file_format / name, *lines)
    return tmp_path


def test_csv_ingest_loads_or_rejects_every_data_line(begin, landing):
    run = begin(data_sources={"staff": CSV_SOURCE}, data_quality={"keep_rejects": True})
    ingest.ingest(run, "staff", EMPLOYEE_SCHEMA)
    ingest_tables = ingest.get_ingest_tables(run, "staff")
    valid_rows = [
        ("clean.csv", 1, "Ann", "Sales", 50000, "2023-01-15"),
        ("clean.csv", 2, 'Lee, "Bo"', "007", 75000, "2023-02-28"),
        ("clean.csv", -3, None, "7", 0, None),
        ("wide+%20.csv", 6, None, "3", 7, None),
        ("broken.csv", None, None, None, None, None),
        *[("broken.csv", 14, " Ivy ", "Café", 65000, " 2023-01-15")] * 2,
    ]
    assert_rows(ingest_tables.rows.read(), valid_rows)
    rejects_by_file = {
        "wide+%20.csv": CSV_FILES["wide+%20.csv"][1:3],
        "broken.csv": CSV_FILES["broken.csv"][3:-3],
    }
    assert_rows(
        ingest_tables.rejects.read(),
        [(name, line) for name, lines in rejects_by_file.items() for line in lines],
    )


def test_csv_split_across_partitions_skips_only_header(spark, tmp_path):
    write_lines(tmp_path / "long.csv", "id;name", *(f"{n};x" for n in range(500)))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"id;name\r\n500;x\r\n"))
    source = FileSource("csv", str(tmp_path), {"header": True, "delimiter": ";"})
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        df = source.read(spark, "id int, name string")
        assert df.select(F.spark_partition_id()).distinct().count() > 5
        assert_rows(df.select("id", "name"), [(n, "x") for n in range(501)])
        lines_df = (
            source.lines(spark, ordered=True)
            .filter("file_name = 'long.csv'")
            .orderBy("line_order")
        )
        assert [row.line_text for row in lines_df.collect()] == [
            "id;name",
            *(f"{n};x" for n in range(500)),
        ]


def test_rejects_are_stored_when_all_lines_are_malformed(begin, tmp_path):
    write_lines(tmp_path / "csv" / "wrong.csv", HEADER, "1;2")
    run = begin(data_sources={"staff": CSV_SOURCE}, data_quality={"keep_rejects": True})
    with pytest.raises(CheckFailed):
        ingest.ingest(run, "staff", EMPLOYEE_SCHEMA)
    assert_rows(
        ingest.get_ingest_tables(run, "staff").rejects.read(), [("wrong.csv", "1;2")]
    )


@pytest.mark.parametrize("keep_rejects", [False, True])
def test_malformed_line_count_is_always_logged(begin, landing, caplog, keep_rejects):
    run = begin(
        data_sources={"staff": CSV_SOURCE}, data_quality={"keep_rejects": keep_rejects}
    )
    ingest.ingest(run, "staff", EMPLOYEE_SCHEMA)
    assert "13 lines do not fit bronze staff" in caplog.messages
    assert ingest.get_ingest_tables(run, "staff").rejects.exists() == keep_rejects


def test_empty_landing_directory_creates_empty_table(begin, tmp_path):
    (tmp_path / "csv").mkdir()
    run = begin(
        data_sources={"staff": CSV_SOURCE}, data_quality={"fail_on_error": False}
    )
    assert ingest.ingest(run, "staff", EMPLOYEE_SCHEMA).version().row_count == 0


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
@pytest.mark.parametrize("streamed", [False, True])
def test_csv_ingest_handles_control_characters_and_blank_headers_across_encodings(
    begin, tmp_path, encoding, streamed
):
    malformed_lines = ["\f", "\x1a", "\x00", "2,cut"]
    (tmp_path / "csv").mkdir()
    for name, header in (("a.csv", ""), ("b.csv", "\f"), ("c.csv", HEADER)):
        lines = [header, '1,"é ""x"", y",d,5,x', *malformed_lines, " \t", ""]
        (tmp_path / "csv" / name).write_text("\n".join(lines), encoding)
    options = {"header": True, "encoding": encoding, "quote": '"'}
    run = begin(
        source=CSV_SOURCE | {"options": options}, data_quality={"keep_rejects": True}
    )
    if streamed:
        build_landing_stream(run, "staff", EMPLOYEE_SCHEMA).drain()
    else:
        ingest.ingest(run, "staff", EMPLOYEE_SCHEMA, run.config.source())
    ingest_tables = ingest.get_ingest_tables(run, "staff")
    file_names = ["a.csv", "b.csv", "c.csv"]
    assert_rows(
        ingest_tables.rows.read(),
        [(name, 1, 'é "x", y', "d", 5, "x") for name in file_names],
    )
    assert_rows(
        ingest_tables.rejects.read(),
        [(name, line) for name in file_names for line in malformed_lines],
    )


def test_native_spark_reader_requires_lenient_mode(spark, begin, tmp_path):
    write_lines(tmp_path / "csv" / "notes.csv", '1,"two', 'lines"')
    source = begin(
        source=CSV_SOURCE | {"options": {"multiLine": True}, "lenient": True}
    ).config.source()
    assert_rows(source.read(spark, "id int, note string"), [(1, "two\nlines")])
    with pytest.raises(ConfigError):
        source.lines(spark)
    for option, value in {
        "multiLine": True,
        "quote": "'",
        "encoding": "UTF-16",
        "nullValue": "NA",
    }.items():
        with pytest.raises(ConfigError, match=f"{option}; set lenient"):
            FileSource("csv", source.path, {option: value}).read(
                spark, "id int, note string"
            )


def test_ingest_without_schema_loads_one_row_per_line(begin, landing):
    write_parquet(landing / "users" / "part.parquet", USERS, USER_SCHEMA)
    kafka_config = {
        "type": "kafka",
        "bootstrap_servers": "broker.example.com:9092",
        "topics": ["a"],
    }
    sources = {
        "staff": CSV_SOURCE,
        "events": JSON_SOURCE,
        "users": {"type": "parquet", "path": "users"},
        "broker": kafka_config,
    }
    tables = ingest.ingest_all(begin(data_sources=sources))
    assert {name: table.read().count() for name, table in tables.items()} == {
        "staff": 20,
        "events": 17,
        "users": 4,
    }
    assert tables["staff"].read().columns == [*HEADER.split(","), CORRUPT_RECORD_COLUMN]
    events_df = tables["events"].read()
    assert {"Consent", "consent_"} <= set(events_df.columns)
    assert events_df.filter(F.col(CORRUPT_RECORD_COLUMN).startswith("[")).count() == 1


def test_infers_types_from_landing_files(spark, landing):
    csv_types_df = FileSource(
        "csv", str(landing / "csv"), CSV_SOURCE["options"]
    ).inferred_types(spark)
    id_types_df = csv_types_df.filter("column_name = 'id'").selectExpr(
        "substring_index(file_name, '/', -1)", "inferred_type"
    )
    expected = [
        ("clean.csv", "int"),
        ("header only.csv", "string"),
        ("wide+%20.csv", "bigint"),
    ]
    assert_rows(id_types_df, [*expected, ("broken.csv", "string")])
    json_types = dict(
        FileSource("json", str(landing / "json")).inferred_types(spark).collect()
    )
    assert {
        "device.more.deep": "boolean",
        "duration_ms": "double",
        "tags": "string",
    }.items() <= json_types.items()


def test_event_deduplication_keeps_first_occurrence(begin, landing):
    run = events.EVENT_REFRESH.execute(begin(source=JSON_SOURCE))
    assert run.table("bronze", events.EVENTS).read().count() == 10
    assert_rows(
        run.table("silver", events.EVENTS)
        .read()
        .select("event_id", "event_type", "occurred_at"),
        [
            (1, "view", datetime(2024, 12, 20, 19)),
            (2, "view", datetime(2024, 12, 20, 10, 0, 0, 123456)),
            (5, None, datetime(2025, 1, 1, 0, 30)),
            (6, "7", datetime(2024, 3, 10, 2, 30, 0, 500000)),
        ],
    )
    counts_df = run.table("gold", events.DAILY_COUNTS).read()
    assert_rows(
        counts_df.filter("event_type = 'view'").select("event_count", "user_count"),
        [(2, 1)],
    )


def test_jdbc_ingest_preserves_schema_and_rows(spark, begin, frame):
    jdbc_config = {
        "type": "jdbc",
        "url": embedded_url(spark),
        "table": "users",
        "key": "user_id",
        "connections": 3,
    }
    users_df = frame(USERS, USER_SCHEMA)
    users_df.write.jdbc(jdbc_config["url"], "users")
    ingested_df = ingest.ingest(
        begin(data_sources={"users": jdbc_config}), "users"
    ).read()
    assert ingested_df.dtypes == users_df.dtypes
    assert_rows(ingested_df, USERS)


def test_jdbc_read_balances_partitions_for_skewed_keys(spark):
    database = Database(embedded_url(spark), "keyed", key="id", connections=4)
    key_expr = (
        "CASE WHEN id = 0 THEN NULL WHEN id < 900 THEN id ELSE id * id * id * id END"
    )
    df = spark.range(1000).selectExpr(f"{key_expr} AS id")
    df.write.jdbc(database.url, database.table)
    partition_sizes = [
        row["count"]
        for row in database.read(spark)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 1000
        and len(partition_sizes) == 4
        and max(partition_sizes) < 375
    )


def test_jdbc_read_partitions_by_primary_key_by_default(spark, table):
    database = Database(embedded_url(spark), "accounts", connections=4)
    df = spark.range(100).selectExpr("1 AS n", "string(id) AS tag", "id")
    with database._connection(spark) as connection:
        statement = connection.createStatement()
        statement.execute(
            'CREATE TABLE accounts ("n" INT, "tag" VARCHAR(9), "id" BIGINT PRIMARY KEY)'
        )
        connection.commit()
    df.write.jdbc(database.url, database.table, "append")
    assert table.write(database.read(spark)).file_count == 4
    assert_rows(table.read(), df.collect())


@pytest.mark.parametrize(
    "key, stored_as",
    [
        ("concat('o', chr(39), id * id)", "VARCHAR(20)"),
        ("date_add('2020-01-01', int(id))", "DATE"),
        ("CAST(id * id / 100 AS decimal(12, 2))", "DECIMAL(12, 2)"),
    ],
)
def test_jdbc_read_without_integer_key_partitions_by_sortable_column(
    spark, key, stored_as
):
    database = Database(embedded_url(spark), "unkeyed", connections=4)
    source_df = spark.range(200).selectExpr(
        "string(id) AS large_text", "'x' AS same", f"if(id < 3, NULL, {key}) AS k"
    )
    jdbc_properties = {"createTableColumnTypes": f"same VARCHAR(1), k {stored_as}"}
    source_df.filter("k IS NOT NULL").write.jdbc(
        database.url, database.table, properties=jdbc_properties
    )
    source_df.filter("k IS NULL").drop("k").write.jdbc(
        database.url, database.table, "append"
    )
    actual_df = database.read(spark)
    partition_sizes = [
        row["count"]
        for row in actual_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 60
    assert_rows(actual_df, source_df.collect())
    with pytest.raises(ConfigError):
        Database(database.url, database.table, key="missing").read(spark)


def test_jdbc_publish_replaces_rows_atomically(spark, begin, frame, monkeypatch):
    run = begin(targets={"reporting": {"type": "jdbc", "url": embedded_url(spark)}})
    for rows in ([("old", 0)], [("é ", 1), (None, 2), ("", 3)]):
        run.publish(frame(rows, "name string, n int"), "gold", "figures")
        database = ingest.export_gold(run, "figures", "reporting")
        assert_rows(database.read(spark), rows)

    original_append = Database._append
    monkeypatch.setattr(
        Database,
        "_append",
        lambda self, df, table: original_append(self, df.union(df), table),
    )
    with pytest.raises(IncompletePublish):
        database.replace_rows(frame([("sent twice", 4)], "name string, n int"))
    assert_rows(database.read(spark), rows)


def test_kafka_source_maps_connector_options_and_columns(spark):
    topics = KafkaTopics(
        "a.example.com:9092", ["events", "payments"], {"startingOffsets": "latest"}
    )
    assert topics.reader_options == {
        "kafka.bootstrap.servers": "a.example.com:9092",
        "subscribe": "events,payments",
        "startingOffsets": "latest",
    }
    records_df = spark.sql(
        "SELECT binary('é') AS key, binary(NULL) AS value, 'events' AS topic, 1 AS partition, 7L AS offset,"
        " TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp, 0 AS timestampType"
    )
    messages_df = as_messages(records_df)
    assert ", ".join(map(" ".join, messages_df.dtypes)) == MESSAGE_SCHEMA
    assert_rows(
        messages_df, [("events", 1, 7, datetime(2024, 3, 10, 2, 30), "é", None)]
    )
