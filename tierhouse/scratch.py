"""Intermediate data, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import functools
import logging
import tempfile
import threading
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierhouse.errors import ConfigError
from tierhouse.storage import Folder, escape_glob_path

log = logging.getLogger(__name__)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options for rows dominated by large, already compressed values. By default Parquet buffers 100 such
# rows per page, and its codec retains off-heap buffers of that size for the lifetime of the executor.
LARGE_VALUE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_folder_lock = threading.Lock()
_shuffle_cleanup_lock = threading.Lock()


@functools.cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tierhouse-", ignore_cleanup_errors=True)


@functools.cache
def _create_process_folder(shared: Folder) -> Folder:
    """Return this process's scratch root and register it for deletion at exit."""
    process_folder = shared.fresh("tierhouse-")

    @atexit.register
    def cleanup() -> None:
        try:
            process_folder.discard()
        except (Py4JError, OSError):
            log.warning("Could not remove the scratch folder %s", process_folder.uri)

    return process_folder


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new folder shared by all executors. It survives executor loss and is deleted at process exit."""
    with _folder_lock:
        return _create_process_folder(Folder.at(spark, _shared_path(spark))).fresh(
            "scratch-"
        )


def _shared_path(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(f"file:{_create_local_temp_dir().name}")
    return sc.getCheckpointDir()


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with its row count and the metrics observed during the write.

    When used as a context manager, deletes the staged data on exit.
    """

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    folder: Folder

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.discard()


def stage(
    rows: DataFrame, options: Mapping[str, str] | None = None, /, **measures: Column
) -> Staged:
    """Materialize ``rows`` in scratch storage, computing the aggregates in ``measures`` during the write.

    All readers then see the same rows, even if the plan is nondeterministic or an executor is lost,
    and Spark plans joins using the actual data size. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows, observation = observe_metrics(rows, measures)
    try:
        rows.write.options(**options or {}).parquet(folder.uri)
    except Exception:
        folder.discard()
        raise
    metrics = dict(observation.get)
    staged_df = spark.read.schema(rows.schema).parquet(escape_glob_path(folder.uri))
    return Staged(staged_df, metrics.pop("count"), metrics, folder)


def stage_and_release(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Staged:
    """Like ``stage``, but clean up the write's shuffle files immediately instead of waiting for garbage collection."""
    conf = rows.sparkSession.conf
    with _shuffle_cleanup_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, True)
        try:
            return stage(rows, options)
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def observe_metrics(
    rows: DataFrame, measures: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``count`` and the named aggregates during the next action.

    Apply this as the last step before a write: in the final stage, a retried task is counted only once.
    """
    observation = Observation()
    metric_columns = [expr.alias(name) for name, expr in measures.items()]
    return (
        rows.observe(observation, F.expr("count(*) AS count"), *metric_columns),
        observation,
    )
