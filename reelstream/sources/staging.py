"""Staged commits to Parquet tables, recoverable without data loss after a failure at any point.

New files are first written to a staging folder next to the table. The table is modified only once
staging is complete, and the files are then moved into it rather than rewritten. Empty marker files
track a commit's progress so that the next writer can complete it.
"""

from collections.abc import Sequence
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstream.frames import create_empty_df
from reelstream.session import map_concurrently, setting
from reelstream.sources import files, parquet_files

# Sentinel that represents the whole table in a list of partitions.
WHOLE_TABLE = ""

# Name prefix for files appended to a partition, as opposed to written by a partition overwrite.
ADDED_PREFIX = "added-"

_PLAN = "_plan.json"
_READY = "_ready"
_CLEARED = "_cleared"
_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"


class StagingArea:
    """Stages and commits changes to the table at ``target``, one commit at a time."""

    def __init__(self, spark: SparkSession, target: str, purpose: str):
        self._spark, self._target = spark, target
        self._path = f"{dirname(target)}/_staging/{purpose}/{basename(target)}"

    def commit(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        replacing: Sequence[str] = (),
        tag: str | None = None,
    ) -> None:
        """Add rows to the table, in place of the partitions named like ``day=2024-03-01``.

        The rows may be read from the table itself, provided that :meth:`finish` came first.
        """
        # Spark's default timestamp encoding (INT96) does not support predicate pushdown.
        with setting(df.sparkSession, _TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS"):
            parquet_files.overwrite(df, self._path, partition_by)
        schema_json = df.drop(*partition_by).schema.jsonValue()
        plan = {"tag": tag, "replacing": list(replacing), "columns": schema_json}
        files.write_json(self._spark, f"{self._path}/{_PLAN}", plan)
        files.touch(self._spark, f"{self._path}/{_READY}")
        self.finish()

    def finish(self) -> str | None:
        """Complete the last fully staged commit, resuming it if interrupted, and return its tag."""
        spark = self._spark
        if not files.exists(spark, f"{self._path}/{_READY}"):
            return None
        plan = files.read_json(spark, f"{self._path}/{_PLAN}")
        if plan["replacing"] and not files.exists(spark, f"{self._path}/{_CLEARED}"):
            empty_df = create_empty_df(spark, StructType.fromJson(plan["columns"]))
            paths_to_clear = [
                f"{self._target}/{partition}" for partition in plan["replacing"]
            ]
            map_concurrently(
                spark,
                lambda path: empty_df.write.parquet(path, "overwrite"),
                paths_to_clear,
            )
            files.touch(spark, f"{self._path}/{_CLEARED}")
        prefix = "" if plan["replacing"] else ADDED_PREFIX
        for partition in self.partitions():
            files.make_folder(spark, target_path := f"{self._target}/{partition}")
            for status in files.list_by_prefix(
                spark, staging_path := f"{self._path}/{partition}", "part-"
            ):
                name = status.getPath().getName()
                files.move(
                    spark, f"{staging_path}/{name}", f"{target_path}/{prefix}{name}"
                )
        return plan["tag"]

    def partitions(self) -> list[str]:
        """Return the partitions written by the last commit."""
        names = files.list_names(self._spark, self._path)
        return [name for name in names if "=" in name] or [WHOLE_TABLE]
