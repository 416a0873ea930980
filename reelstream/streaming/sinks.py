"""Streaming table sinks with exactly-once writes whose cost is proportional to the batch size.

Batches only append files. A partition is compacted once opening its appended files costs as much
as rewriting it, so the file count scales with table size rather than with the age of the stream.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from reelstream.frames import create_empty_df
from reelstream.functions.times import utc_day
from reelstream.sources import files
from reelstream.sources.staging import ADDED_PREFIX, WHOLE_TABLE, StagingArea
from reelstream.sources.tables import table_path

# The Spark planner's estimated cost of opening a file, in bytes scanned.
_OPEN_COST_BYTES = 4 * 2**20


class Sink:
    """A streaming sink backed by a plain Parquet table in an output folder.

    Args:
        by_day: Optional timestamp column whose UTC day is used to partition the table.
        current: Function that drops obsolete rows. Applied on every read, and during compaction
            to remove them permanently.
        compact_after: Number of appended files a partition must exceed to qualify for compaction.
            ``None`` disables compaction, which is required if another stream reads the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        *,
        by_day: str | None = None,
        current: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int | None = None,
    ):
        self._spark = spark
        self._path = table_path(folder, name)
        self._schema = schema
        self._by_day = by_day
        self._current = current
        self._compact_after = compact_after
        self._batches = StagingArea(spark, self._path, "batch")
        self._compactions = StagingArea(spark, self._path, "compaction")
        self._compactions.finish()
        self._last_tag = self._batches.finish()

    def append(self, batch_id: int | str, df: DataFrame) -> None:
        """Append a batch, skipping it as a replay if ``batch_id`` matches the last commit."""
        if str(batch_id) != self._last_tag:
            self._commit(self._batches, df, tag=str(batch_id))
            self._last_tag = str(batch_id)
            for partition in filter(self._is_fragmented, self._batches.partitions()):
                df = self._read([partition]).hint("rebalance")
                self._commit(self._compactions, df, replacing=[partition])

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current table. If ``days`` is given, list and scan only those partitions."""
        return self._read(
            [WHOLE_TABLE] if days is None else [f"day={day}" for day in days]
        )

    def days(self) -> list[date]:
        """Return the dates of the table's day partitions."""
        files.make_folder(self._spark, self._path)
        name_parts = (
            name.partition("=") for name in files.list_names(self._spark, self._path)
        )
        return [
            date.fromisoformat(day) for column, _, day in name_parts if column == "day"
        ]

    def _read(self, partitions: Sequence[str]) -> DataFrame:
        paths = [f"{self._path}/{partition}" for partition in partitions]
        if existing_paths := [
            path for path in paths if files.exists(self._spark, path)
        ]:
            reader = self._spark.read.schema(self._schema).option(
                "basePath", self._path
            )
            df = reader.parquet(*existing_paths).select(self._schema.names)
        else:
            df = create_empty_df(self._spark, self._schema)
        return self._current(df) if self._current else df

    def _commit(
        self, staging: StagingArea, df: DataFrame, **commit_options: object
    ) -> None:
        if self._by_day:
            staging.commit(
                df.withColumn("day", utc_day(self._by_day)), ["day"], **commit_options
            )
        else:
            staging.commit(df, **commit_options)

    def _is_fragmented(self, partition: str) -> bool:
        """Return whether a partition needs compaction.

        If rows can become obsolete, the appended bytes also count as read overhead.
        """
        folder = f"{self._path}/{partition}"
        added_files = files.list_by_prefix(self._spark, folder, ADDED_PREFIX)
        if self._compact_after is None or len(added_files) <= self._compact_after:
            return False
        obsolete_bytes = (
            2 * sum(file.getLen() for file in added_files) if self._current else 0
        )
        return len(
            added_files
        ) * _OPEN_COST_BYTES + obsolete_bytes >= files.total_bytes(self._spark, folder)


def keep_latest_by_key(
    key_cols: Sequence[str], version_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the row with the highest ``version_col`` for each key.

    Pass it as a sink's ``current`` argument to get upsert semantics.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key_cols)
            .agg(max_by(struct("*"), version_col).alias("row"))
            .select("row.*")
        )

    return deduplicate
