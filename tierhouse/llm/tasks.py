"""Run NumPy code in Spark tasks, processing each partition in chunks that fit in worker memory."""

import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.llm.arrays import split_by_size, run_offsets, segment_sums
from tierhouse.llm.workers import begin_step, returning_memory
from tierhouse.scratch import create_scratch_folder

CHUNK_BYTES = 2**19
ROW_OVERHEAD_BYTES = 64
BATCH_BYTES = 3 * 2**20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_ship_lock = threading.Lock()
_shipped_contexts: set[SparkContext] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and set a small Arrow batch size unless one is already configured.

    Spark defaults to 64 MB batches, and the JVM and Python worker each hold several off-heap copies.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = create_scratch_folder(spark)
        archive_name = f"{package_dir.name}-modules.zip"
        folder.write_once(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(quote((folder / archive_name).uri, safe=":/@"))
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    rows: DataFrame, function: Callable[..., Iterable[Columns]], schema: str, **kwargs
) -> DataFrame:
    """Apply ``function`` to each partition's batches. It must yield lists of columns in ``schema`` order."""
    prepare_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @returning_memory
    @functools.wraps(function)
    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        begin_step(function.__qualname__)
        for columns in function(batches, **kwargs):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def estimate_row_sizes(strings: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def chunks(
    batches: Batches, column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about ``limit`` bytes of ``column``, or a single oversized value."""
    for batch in batches:
        for row_slice in split_by_size(estimate_row_sizes(batch[column]), limit):
            yield batch[row_slice]


def rebatch_by_size(
    batches: Batches, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch ends with the row at which ``column`` reaches ``limit`` bytes.

    The output depends only on the rows, not on the input batch boundaries.
    """
    buffered, remaining_bytes = [], limit
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(estimate_row_sizes(batch[column]))
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], limit
    if buffered:
        yield pa.concat_batches(buffered)


def chunk_by_group(
    batches: Batches, group_column: str, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches like ``chunks``, keeping groups intact. Rows must be sorted by the integer ``group_column``."""

    def split_batch(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for group_slice in split_by_size(
            segment_sums(estimate_row_sizes(batch[column]), group_offsets), limit
        ):
            yield batch[
                int(group_offsets[group_slice.start]) : int(
                    group_offsets[group_slice.stop]
                )
            ]

    last_group = None
    for batch in filter(len, batches):
        batch = batch if last_group is None else pa.concat_batches([last_group, batch])
        group_offsets = run_offsets(batch[group_column].to_numpy())[:-1]
        yield from split_batch(batch, group_offsets)
        last_group = batch[int(group_offsets[-1]) :]
    if last_group is not None:
        yield last_group
