"""Schema and readers for the sample store, a deduplicated Parquet table partitioned by UTC day.

``labels`` is a map that includes the target's ``job`` and ``instance``. ``label_key`` is the same
label set serialized as a join key, and ``own_labels`` holds the labels the target reported.
``recovered`` flags samples that were merged in late. Files are sorted by metric, so a query on
metric and time range prunes other day partitions and skips most other rows via Parquet statistics.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_filter, to_json, when
from pyspark.sql.types import StructType

from reelstream.functions.labels import parse_labels, with_target_labels
from reelstream.functions.times import from_millis, to_millis
from reelstream.sources.tables import read_parquet, table_path

STORE_TABLE = "samples"
TARGET_LABELS = ("job", "instance")

_STORE_DDL = (
    "metric string, job string, instance string, own_labels string, label_key string, "
    "labels map<string,string>, ts timestamp, value double, recovered boolean, day date"
)


def store_schema() -> StructType:
    """Return the schema of the sample store."""
    return StructType.fromDDL(_STORE_DDL)


def read_store(
    spark: SparkSession, folder: str, *, after: datetime | None = None
) -> DataFrame:
    """Read the sample store, optionally filtering to ``ts > after`` with partition pruning."""
    df = read_parquet(spark, table_path(folder, STORE_TABLE), store_schema())
    if after is None:
        return df
    after = from_millis(to_millis(after))
    return df.filter((col("day") >= after.date()) & (col("ts") > after))


def to_reported_samples(store_df: DataFrame) -> DataFrame:
    """Convert store rows to the ``metric_samples`` format, with labels as targets reported them."""
    return store_df.withColumn("labels", col("own_labels"))


def to_stored_samples(store_df: DataFrame) -> DataFrame:
    """Like :func:`to_reported_samples`, but rename labels that conflict with target labels."""
    own_labels = col("own_labels")
    merged_labels = with_target_labels(
        parse_labels(own_labels), {name: col(name) for name in TARGET_LABELS}
    )
    renamed_labels = to_json(
        map_filter(merged_labels, lambda name, _: ~name.isin(*TARGET_LABELS))
    )
    may_conflict = own_labels.contains('"job"') | own_labels.contains('"instance"')
    return store_df.withColumn(
        "labels", when(may_conflict, renamed_labels).otherwise(own_labels)
    )
