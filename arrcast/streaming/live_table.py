"""A streaming query paired with the table it maintains."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arrcast.sources.keyed_table import KeyedTable
from arrcast.sources.warehouse import Warehouse

# Limits the micro-batch size, and therefore how much data a single key can send to one task.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class LiveTable:
    """A keyed table and the stream writer that updates it.

    Use `catch_up` in a scheduled job or `follow` in a long-running service. Both resume from the checkpoint.
    """

    table: KeyedTable
    writer: DataStreamWriter

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.table.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that polls for new files every `interval` until it is stopped."""
        return self.writer.trigger(processingTime=interval).start()


def create_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a `foreachBatch` writer for `write_batch`. The checkpoint is stored in the same warehouse as the table."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option(
        "checkpointLocation", warehouse.path(f"state/{name}/checkpoint")
    )
