"""Ingest each new CSV or JSON file from a landing directory into bronze exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierhouse.parallel import map_in_parallel
from tierhouse.plans import events
from tierhouse.plans.ingest import get_ingest_tables, split_records
from tierhouse.plans.job import Run
from tierhouse.streaming.job import StreamJob
from tierhouse.tables import Batch


def build_landing_stream(
    run: Run, table_name: str, schema: StructType | str
) -> StreamJob:
    """Build a stream that appends valid records to bronze ``table_name`` and the rest to ``<table_name>_rejected``."""
    tables = get_ingest_tables(run, table_name)

    def sink(batch_df: DataFrame, batch: Batch) -> None:
        if all(table.includes(batch) for table in tables):
            return
        with split_records(batch_df) as valid_and_rejected:
            df_by_table = dict(zip(tables, valid_and_rejected))
            map_in_parallel(
                run.spark,
                lambda table: table.write(df_by_table[table], batch=batch),
                tables,
            )

    source_df = run.config.file_source().records(run.spark, schema, streaming=True)
    return StreamJob(source_df, sink, run.checkpoint(table_name), growing=tables)


def event_file_feed(run: Run) -> StreamJob:
    """Append each new file of app events to bronze ``events``."""
    return build_landing_stream(run, events.EVENTS, events.EVENT_SCHEMA)
