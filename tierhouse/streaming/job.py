"""Streaming job definition: a source stream, a micro-batch sink and a checkpoint location.

Spark may replay the last micro-batch after a restart. Sinks pass the batch identifier to their table
writes, and the table commits it atomically with the rows, which makes the writes idempotent.

Aggregation and deduplication state is kept in the tables instead of a state store. No watermark is
needed, late rows are never dropped, and the number of shuffle partitions can change between runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.tables import Batch, Table, compact

Sink = Callable[[DataFrame, Batch], object]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that can run once over the available data or on a recurring trigger.

    :param growing: the tables to which each micro-batch adds files. They are compacted every
        ``compact_every`` batches, so small files from a long-running stream do not slow down reads.
    """

    stream: DataFrame
    sink: Sink
    checkpoint: str
    growing: Sequence[Table] = ()
    compact_every: int = 100

    def drain(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._launch(availableNow=True).awaitTermination()

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` until the returned query is stopped."""
        return self._launch(processingTime=interval)

    def _launch(self, **trigger_options) -> StreamingQuery:
        sc = self.stream.sparkSession.sparkContext

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is unique per checkpoint, so batches from a new checkpoint are never mistaken for replays.
            self.sink(
                batch_df,
                Batch(
                    sc.getLocalProperty("sql.streaming.queryId") or self.checkpoint,
                    batch_id,
                ),
            )
            if (batch_id + 1) % self.compact_every == 0:
                for table in self.growing:
                    compact(table)

        writer = self.stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger_options).start()
