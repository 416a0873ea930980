"""Shared streaming job components: file source, output sinks, checkpoints and stop conditions."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstream.functions.times import ALLOWED_LATENESS, format_interval
from reelstream.streaming.sinks import Sink


class Until(StrEnum):
    """A job's stop condition. A job can be stopped at any time and resumes from its checkpoint."""

    # Keep watching the source folder.
    STOPPED = "stopped"
    # Process all available files; incomplete windows stay open until the next run.
    CAUGHT_UP = "caught-up"
    # No more files are expected, so also finalize all windows. Rows arriving afterwards are late.
    END_OF_INPUT = "end-of-input"


@dataclass(frozen=True)
class StreamOptions:
    """Source, trigger and compaction options for a streaming job.

    Attributes:
        until: The job's stop condition.
        file_format: Format of the source files, such as ``parquet`` or ``json``.
        files_per_batch: Maximum files per micro-batch, which bounds batch size on a backlog.
        trigger: Processing-time trigger interval for a job that runs until stopped.
        lateness: How long after its event time a row may arrive and still be included.
        compact_after: Number of appended files a partition must exceed to qualify for compaction.
    """

    until: Until = Until.STOPPED
    file_format: str = "parquet"
    files_per_batch: int = 1000
    trigger: timedelta = timedelta(seconds=10)
    lateness: timedelta = ALLOWED_LATENESS
    compact_after: int = 64


UNTIL_STOPPED = StreamOptions()


@dataclass(frozen=True)
class Stream:
    """A single run of a streaming job with a dedicated ``output`` folder."""

    spark: SparkSession
    output: str
    options: StreamOptions

    def arrivals(self, source: str, schema: StructType) -> DataFrame:
        """Read the ``source`` folder as a streaming DataFrame, including late rows."""
        reader = self.spark.readStream.schema(schema).format(self.options.file_format)
        return reader.option("maxFilesPerTrigger", self.options.files_per_batch).load(
            source
        )

    def sink(
        self,
        name: str,
        schema: StructType,
        *,
        by_day: str | None = None,
        current: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Sink:
        """Create a sink for the named table in the output folder."""
        sink_options = {
            "by_day": by_day,
            "current": current,
            "compact_after": self.options.compact_after,
        }
        return Sink(self.spark, self.output, name, schema, **sink_options)

    def for_each_batch(
        self,
        df: DataFrame,
        write: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Run the streaming query, calling ``write`` for each micro-batch.

        On restart after a failure, ``write`` is called again with the same batch and batch ID.
        """
        writer = df.writeStream.outputMode(mode).foreachBatch(write)
        if self.options.until is Until.STOPPED:
            writer = writer.trigger(
                processingTime=format_interval(self.options.trigger)
            )
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.option(
            "checkpointLocation", f"{self.output}/_checkpoint"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
