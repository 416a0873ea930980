"""Read, overwrite, insert and upsert operations for Parquet tables.

A table called ``name`` is stored at ``<folder>/<name>.parquet``. Every write can be retried after
a failure without losing or duplicating rows, provided that a table has one writer at a time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import StructType

from reelstream import schemas
from reelstream.frames import create_empty_df, filter_new_rows, anti_join_keys
from reelstream.functions.times import utc_day
from reelstream.sources import files, parquet_files
from reelstream.sources.staging import WHOLE_TABLE, StagingArea

# A query's input source: a folder of Parquet tables, or DataFrames keyed by table name.
Tables = str | Mapping[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset with all columns, including partition columns, in ``schema`` order."""
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in schema.names]
    return spark.read.schema(schema).parquet(path).selectExpr(*quoted_cols)


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if isinstance(tables, Mapping):
        return tables[name]
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables, name))


def has_table(spark: SparkSession, tables: Tables, name: str) -> bool:
    """Return whether the named table exists in the source."""
    if isinstance(tables, Mapping):
        return name in tables
    return files.exists(spark, table_path(tables, name))


def ensure_tables(spark: SparkSession, tables: Tables, names: Sequence[str]) -> Tables:
    """Create an empty table for each missing name and return the updated source."""
    missing_tables = {
        name: create_empty_df(spark, schemas.TABLES[name])
        for name in names
        if not has_table(spark, tables, name)
    }
    if isinstance(tables, Mapping):
        return {**tables, **missing_tables}
    for name, df in missing_tables.items():
        df.write.mode("ignore").parquet(table_path(tables, name))
    return tables


def replace_table(
    df: DataFrame, folder: str, name: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table (full refresh) and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    parquet_files.overwrite(df, path, partition_by)
    return read_parquet(df.sparkSession, path, df.schema)


def replace_table_staged(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite a table via a crash-safe commit, leaving it intact until all rows are staged."""
    StagingArea(df.sparkSession, table_path(folder, name), "refresh").commit(
        df, replacing=[WHOLE_TABLE]
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a work folder and read it back, so that reusing it avoids recomputation."""
    return replace_table(df, files.WorkFolder(df.sparkSession, purpose).path, purpose)


def replace_table_with_count(
    df: DataFrame, folder: str, name: str
) -> tuple[DataFrame, int]:
    """Like :func:`replace_table`, but also return the row count observed during the write."""
    observation = Observation()
    written_df = replace_table(
        df.observe(observation, count("*").alias("rows")), folder, name
    )
    return written_df, observation.get["rows"]


def replace_table_by_day(
    df: DataFrame, folder: str, name: str, time_col: str
) -> DataFrame:
    """Like :func:`replace_table`, but partition the table by the UTC ``day`` of ``time_col``."""
    with_day_df = df.withColumn("day", utc_day(time_col))
    return replace_table(with_day_df, folder, name, partition_by=["day"]).drop("day")


def insert_if_absent(
    df: DataFrame, folder: str, name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Append rows with new keys, creating the table if needed. Existing rows are never updated.

    ``df`` must be unique on ``key_cols``. Returns the full table after the insert.
    """
    spark = df.sparkSession
    path = table_path(folder, name)
    schema = df.schema
    if files.exists(spark, path):
        df = filter_new_rows(df, read_parquet(spark, path, schema), key_cols)
    df.write.mode("append").parquet(path)
    return read_parquet(spark, path, schema)


def upsert(
    updates_df: DataFrame,
    folder: str,
    name: str,
    key_cols: Sequence[str],
    partition_by: str,
) -> None:
    """Insert or replace rows by key, rewriting only the affected partitions.

    The partition column must be a date or number determined by the key. ``updates_df`` must be
    unique on ``key_cols``; it is read more than once, so pass a materialized or cached DataFrame.
    """
    spark = updates_df.sparkSession
    path = table_path(folder, name)
    staging = StagingArea(spark, path, "upsert")
    staging.finish()
    files.make_folder(spark, path)
    partition_values = updates_df.agg(collect_set(partition_by)).first()[0]
    existing_df = read_parquet(spark, path, updates_df.schema).filter(
        col(partition_by).isin(partition_values)
    )
    merged_df = updates_df.unionByName(
        anti_join_keys(existing_df, updates_df.select(*key_cols))
    )
    staging.commit(
        merged_df,
        [partition_by],
        replacing=[f"{partition_by}={value}" for value in partition_values],
    )
