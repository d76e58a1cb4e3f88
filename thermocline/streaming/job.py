"""Base class for streaming jobs, providing checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thermocline.sources.lake import Lake
from thermocline.sources.table import CommitMarkers, Table


class StreamJob(ABC):
    """A single-stream job. A new instance on the same lake resumes from the checkpoint."""

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, lake: Lake):
        self.lake = lake

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write a prepared micro-batch. Spark may replay the last one on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start(checkpointLocation=self.lake.folder(f"checkpoints/{self.name}"))
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df).awaitTermination()

    def marks(self, batch_id: int) -> CommitMarkers:
        """Return the markers to commit with a write so that retries can skip it."""
        return {f"stream/{self.name}": batch_id}

    def has_applied(self, table: Table, batch_id: int) -> bool:
        return table.mark(f"stream/{self.name}") == batch_id

    def append_once(self, table: Table, df: DataFrame, batch_id: int) -> None:
        if not self.has_applied(table, batch_id):
            table.append(df, self.marks(batch_id))

    def amend_once(self, table: Table, df: DataFrame, batch_id: int) -> None:
        if not self.has_applied(table, batch_id):
            table.amend(df, self.marks(batch_id))
