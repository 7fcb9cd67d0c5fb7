"""File stream sources, and helpers to start and resume streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the files that arrive under a path as a stream with an explicit schema."""
    return spark.readStream.load(
        path, file_format, schema, maxFilesPerTrigger=files_per_batch
    )


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Schedule:
    """A job's checkpoint location, which all executors must be able to access, and its trigger interval.

    Without an ``interval``, the job processes all available data and stops. When restarted with the same
    ``checkpoint``, it resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        read_table: Callable[[], DataFrame],
    ) -> StreamJob:
        """Start a query that passes each micro-batch's new or updated rows and batch ID to ``write_batch``.

        A batch may be replayed after a crash.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        return StreamJob(writer.start(checkpointLocation=self.checkpoint), read_table)
