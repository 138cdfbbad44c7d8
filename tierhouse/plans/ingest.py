"""Ingest configured sources into bronze and export gold tables to databases."""

import functools
import logging
import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.config import BatchSource
from tierhouse.operators.records import RECORD, get_valid_records
from tierhouse.parallel import map_in_parallel
from tierhouse.plans.job import Run
from tierhouse.scratch import observe_metrics, stage
from tierhouse.sources import Database, FileSource
from tierhouse.tables import Table

log = logging.getLogger(__name__)


class IngestTables(NamedTuple):
    """Output tables for records that match the schema and for malformed lines."""

    rows: Table
    rejects: Table

    def counts_by_file(self) -> DataFrame:
        """Count the stored and rejected rows for each source file."""
        valid_df = self.rows.read().selectExpr("file_name", "true AS good")
        rejected_df = self.rejects.read().selectExpr("file_name", "false AS good")
        counts = [
            F.expr("count_if(good) AS stored_rows"),
            F.expr("count_if(NOT good) AS rejected_rows"),
        ]
        return valid_df.union(rejected_df).groupBy("file_name").agg(*counts)


def get_rejects_table_name(name: str) -> str:
    """Return the name of the table that stores rows rejected from table ``name``."""
    return f"{name}_rejected"


def get_ingest_tables(run: Run, name: str) -> IngestTables:
    return IngestTables(
        run.table("bronze", name), run.table("bronze", get_rejects_table_name(name))
    )


def ingest(
    run: Run,
    name: str,
    schema: StructType | str | None = None,
    source: BatchSource | None = None,
) -> Table:
    """Overwrite bronze table ``name`` from a source, defaulting to the ``data_sources`` entry of the same name."""
    source = source or run.config.batch_source(name)
    if schema and isinstance(source, FileSource) and source.is_line_based:
        return ingest_records(run, name, source.records(run.spark, schema))
    return run.publish(source.read(run.spark, schema), "bronze", name)


def ingest_all(run: Run, names: Sequence[str] | None = None) -> dict[str, Table]:
    """Ingest sources in parallel using their declared schemas. Defaults to all batch sources.

    A failing source does not block the others.
    """
    if names is None:
        names = [
            name
            for name in run.config.source_names
            if isinstance(run.config.source(name), BatchSource)
        ]
    tables = map_in_parallel(
        run.spark,
        lambda name: ingest(run, name, run.config.declared_schema(name)),
        names,
    )
    return dict(zip(names, tables))


def ingest_records(run: Run, name: str, records: DataFrame) -> Table:
    """Overwrite bronze table ``name`` with the valid parsed records and log the number of malformed lines.

    With ``keep_rejects``, rejected lines are stored even if bronze fails validation, to help diagnose the failure.
    """
    if run.config.quality.keep_rejects:
        with split_records(records) as (valid_df, rejected_df):
            writes = [
                functools.partial(run.publish, valid_df, "bronze", name),
                functools.partial(
                    run.publish,
                    rejected_df,
                    "bronze",
                    get_rejects_table_name(name),
                    checked=False,
                ),
            ]
            table, rejects_table = map_in_parallel(run.spark, operator.call, writes)
        rejected_count = rejects_table.version().row_count
    else:
        records, observation = observe_metrics(
            records, {"bad": F.count_if(F.isnull(RECORD))}
        )
        table = run.publish(
            get_valid_records(records).drop("line_text"), "bronze", name
        )
        rejected_count = observation.get["bad"]
    if rejected_count:
        log.warning("%d lines do not fit bronze %s", rejected_count, name)
    return table


@contextmanager
def split_records(records: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the typed valid records and the raw malformed lines, scanning the source files only once."""
    with stage(
        records.withColumn(
            "line_text", F.expr(f"if({RECORD} IS NULL, line_text, NULL)")
        )
    ) as staged:
        rejected_df = staged.rows.select("file_name", "line_text").filter(
            "line_text IS NOT NULL"
        )
        yield get_valid_records(staged.rows).drop("line_text"), rejected_df


def export_gold(run: Run, name: str, target: str) -> Database:
    """Replace the rows of a database table configured in ``targets`` with those of a gold table."""
    database = run.config.database_target(target, default_table=name)
    database.replace_rows(run.table("gold", name).read())
    return database
