"""Write Parquet datasets without buffering all of a task's rows in memory.

By default, Spark sorts a task's rows by partition before writing any of them, and a task that
unpacks series expands each input row into hundreds. This module uses concurrent output writers
instead: each task keeps one file open per partition and buffers one compressed row group per file.
A task falls back to sorting its remaining rows only if it exceeds the open file limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelstream.session import setting

# Enough for a month of daily partitions, or all panels of a dashboard.
_MAX_OPEN_FILES = 40

# About a million samples. A row group is also the smallest split a scan can assign to a task.
ROW_GROUP_BYTES = 8 * 2**20

# Label sets are long and unsorted, so min/max statistics are costly and allow no data skipping.
_NO_LABEL_STATISTICS = {
    f"parquet.column.statistics.enabled#{column}": "false"
    for column in (
        "own_labels",
        "label_key",
        "labels.key_value.key",
        "labels.key_value.value",
    )
}


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire Parquet dataset at ``path`` with ``df``."""
    with setting(
        df.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.options(**_NO_LABEL_STATISTICS).partitionBy(*partition_by).parquet(path)
