"""Tests for concurrent writes to one table and retries of partially completed tasks."""

from collections.abc import Callable
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_rows, list_data_files
from tierhouse import Table, cluster, compact, merge
from tierhouse.errors import ConfigError, SchemaMismatch, TableExists
from tierhouse.parallel import map_in_parallel
from tierhouse.scratch import create_scratch_folder, stage
from tierhouse.storage import Folder
from tierhouse.tables import Totals, accumulate

SCHEMA = "id int, n int"
MERGE_CONDITION = "target.id = source.id"
INCREMENT_UPDATE = {"n": "target.n + source.n"}


class RacingWriter(Table):
    """A table that injects a single concurrent write between writing its data files and committing them."""

    def __init__(self, table: Table, concurrent_write: Callable[[], object]):
        super().__init__(table.spark, table.path)
        self.waiting = [concurrent_write]
        self.attempts = 0

    def store(self, *args, **options):
        result = super().store(*args, **options)
        self.attempts += 1
        while self.waiting:
            self.waiting.pop()()
        return result


@pytest.fixture
def two_files(table, frame) -> Table:
    table.write(frame([(1, 0), (2, 0)], SCHEMA).repartitionByRange(2, "id"))
    return table


def test_concurrent_appends_all_commit(spark, table):
    versions = map_in_parallel(
        spark,
        lambda n: Table(spark, table.path).write(spark.range(n, n + 1)),
        range(12),
    )
    assert sorted(version.number for version in versions) == list(range(12))
    assert_rows(table.read(), [(n,) for n in range(12)])


def test_only_one_concurrent_writer_creates_table(table, frame):
    writer = RacingWriter(table, lambda: table.write(frame([(1, 0)], SCHEMA)))
    with pytest.raises(TableExists):
        writer.write(frame([(2, 0)], SCHEMA), "error")
    assert_rows(table.read(), [(1, 0)])
    assert len(list_data_files(table)) == 1


def test_append_validates_schema_at_commit_time(two_files, frame):
    writer = RacingWriter(
        two_files,
        lambda: two_files.write(
            frame([("x",)], "id string"), "overwrite", replace_schema=True
        ),
    )
    with pytest.raises(SchemaMismatch):
        writer.write(frame([(3, 0)], SCHEMA))


@pytest.mark.parametrize(
    "other, attempts, expected",
    [
        pytest.param(
            lambda t, f: t.write(f([(3, 0)], SCHEMA)),
            1,
            [(1, 1), (2, 0), (3, 0)],
            id="unrelated append",
        ),
        pytest.param(
            lambda t, f: t.write(f([(1, 5)], SCHEMA)),
            2,
            [(1, 1), (1, 6), (2, 0)],
            id="matching append",
        ),
        pytest.param(
            lambda t, f: merge(t, f([(2, 5)], SCHEMA), MERGE_CONDITION),
            1,
            [(1, 1), (2, 5)],
            id="other file",
        ),
        pytest.param(
            lambda t, f: merge(t, f([(1, 5)], SCHEMA), MERGE_CONDITION),
            2,
            [(1, 6), (2, 0)],
            id="same row",
        ),
        pytest.param(lambda t, f: compact(t), 2, [(1, 1), (2, 0)], id="compaction"),
        pytest.param(
            lambda t, f: t.write(f([(7, 7)], SCHEMA), "overwrite"),
            2,
            [(1, 1), (7, 7)],
            id="overwrite",
        ),
    ],
)
def test_merge_retries_only_on_conflicting_write(
    two_files, frame, other, attempts, expected
):
    writer = RacingWriter(two_files, lambda: other(two_files, frame))
    version = merge(writer, frame([(1, 1)], SCHEMA), MERGE_CONDITION, INCREMENT_UPDATE)
    assert (writer.attempts, version.row_count) == (attempts, len(expected))
    assert_rows(two_files.read(), expected)


def test_large_merge_retry_avoids_full_table_shuffle(spark, table, shuffled_rows):
    table.write(spark.range(3000).withColumn("n", F.lit(0)))
    source_df = spark.range(0, 3000, 50).withColumn("n", F.lit(1))
    writer = RacingWriter(
        table,
        lambda: merge(
            table, source_df, MERGE_CONDITION, INCREMENT_UPDATE, broadcast_bytes=-1
        ),
    )
    merge(writer, source_df, MERGE_CONDITION, INCREMENT_UPDATE, broadcast_bytes=-1)
    assert_rows(table.read(), [(id_, 0 if id_ % 50 else 2) for id_ in range(3000)])
    assert writer.attempts == 2
    assert len(shuffled_rows) == 6 and all(60 <= count < 120 for count in shuffled_rows)


def test_large_merge_scans_small_concurrent_append_without_prefilter(
    spark, table, shuffled_rows
):
    table.write(spark.range(0, 20_000, 2).withColumn("n", F.lit(0)))
    writer = RacingWriter(
        table, lambda: table.write(spark.range(2, 8, 2, 1).withColumn("n", F.lit(0)))
    )
    version = merge(
        writer,
        spark.range(1, 20_000, 2).withColumn("n", F.lit(1)),
        MERGE_CONDITION,
        broadcast_bytes=-1,
    )
    shuffled_from_table, _, shuffled_from_append = shuffled_rows
    assert shuffled_from_table < 200 and shuffled_from_append == 3
    assert (writer.attempts, version.row_count, table.read().count()) == (
        1,
        20_003,
        20_003,
    )


def test_merge_scans_each_concurrent_append_once(two_files, frame):
    class AppendOnScanTable(Table):
        def scan(self, version, loads=None, **options):
            loads_per_scan.append(len(loads))
            if len(loads_per_scan) <= 3:
                two_files.write(frame([(9, 0)], SCHEMA))
            return super().scan(version, loads, **options)

    loads_per_scan = []
    merge(
        AppendOnScanTable(two_files.spark, two_files.path),
        frame([(1, 1)], SCHEMA),
        MERGE_CONDITION,
        INCREMENT_UPDATE,
    )
    assert loads_per_scan == [1, 1, 1, 1]
    assert_rows(two_files.read(), [(1, 1), (2, 0), *[(9, 0)] * 3])


@pytest.mark.parametrize(
    "upkeep",
    [compact, lambda table: cluster(table, ["id"])],
    ids=["compact", "cluster"],
)
def test_table_maintenance_preserves_concurrent_writes(two_files, frame, upkeep):
    def run_concurrent_writes() -> None:
        merge(two_files, frame([(1, 5)], SCHEMA), MERGE_CONDITION)
        two_files.write(
            frame([(3, 0, "new")], f"{SCHEMA}, note string"), merge_schema=True
        )

    upkeep(RacingWriter(two_files, run_concurrent_writes))
    assert_rows(two_files.read(), [(1, 5, None), (2, 0, None), (3, 0, "new")])


def test_compaction_does_not_retry_on_concurrent_append(two_files, frame):
    writer = RacingWriter(two_files, lambda: two_files.write(frame([(3, 0)], SCHEMA)))
    assert (compact(writer).row_count, writer.attempts) == (3, 1)
    assert_rows(two_files.read(), [(1, 0), (2, 0), (3, 0)])


def test_concurrent_accumulate_has_no_lost_updates(table, frame):
    totals = Totals(["id"], {"n": "sum"})
    batch_df = frame([(1, 1)], "id int, n bigint")
    accumulate(table, batch_df, totals)
    accumulate(
        RacingWriter(table, lambda: accumulate(table, batch_df, totals)),
        batch_df,
        totals,
    )
    assert_rows(table.read(), [(1, 3)])


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Make every task fail on its first attempt, after it has emitted its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(spark, table):
    version = table.write(
        fail_first_attempt(spark.range(0, 100, 1, 2).withColumn("n", F.lit(0)))
    )
    assert (version.row_count, version.file_count) == (100, 2)
    version = merge(
        table,
        fail_first_attempt(spark.range(90, 110, 1, 2).withColumn("n", F.lit(1))),
        MERGE_CONDITION,
        INCREMENT_UPDATE,
    )
    assert [
        version.metrics[name]
        for name in ("source_rows", "rows_updated", "rows_inserted")
    ] == [20, 10, 10]
    assert_rows(table.read(), [(id_, int(id_ >= 90)) for id_ in range(110)])


def test_stage_writes_to_checkpoint_dir_and_cleans_up(spark):
    checkpoint_dir = Folder.at(spark, spark.conf.get("spark.checkpoint.dir"))
    with stage(spark.range(5), total=F.sum("id")) as staged:
        assert (staged.count, staged.measures, staged.rows.count()) == (
            5,
            {"total": 10},
            5,
        )
        assert any(
            staged.folder in run_dir.children() for run_dir in checkpoint_dir.children()
        )
    assert not staged.folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_only_folders_created_by_current_run_can_be_deleted(spark, tmp_path):
    existing_dir = Folder.at(spark, tmp_path)
    run_dir = existing_dir.fresh("own-").create()
    with pytest.raises(PermissionError):
        existing_dir.discard()
    with pytest.raises(PermissionError):
        run_dir.discard("..")
    run_dir.discard()
    assert existing_dir.exists() and not run_dir.exists()


def test_write_once_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    folder = Folder.at(spark, tmp_path)
    results = map_in_parallel(
        spark, lambda writer_id: folder.write_once("record", str(writer_id)), range(8)
    )
    assert results.count(True) == 1
    assert folder.read_text("record") == str(results.index(True))
    assert [path.name for path in tmp_path.iterdir()] == ["record"]
