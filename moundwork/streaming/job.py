"""Base classes for streaming jobs, providing a directory for checkpoints and tables and common startup logic."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moundwork.sources.scratch import temporary_tables
from moundwork.sources.stored import Load


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. If omitted, process available rows and stop."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available rows and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


class MergingJob(StreamJob):
    """A job that merges each micro-batch into stored tables.

    After a restart, Spark replays the last batch with the same batch ID. Tables skip loads they have already
    applied, so a job with several tables only completes the remaining writes.
    """

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply row-level transformations before merging."""
        (stream,) = streams
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, load_id: Load) -> None:
        """Merge one micro-batch into the stored tables."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                self.merge(batch_df, Load("stream", batch_id))

        return self.prepare(*streams).writeStream.foreachBatch(process_batch)
