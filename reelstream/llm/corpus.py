"""Shared operator utilities: input tables, row keys, intermediate tables and skewed joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from reelstream.operators.joins import salted_join_with_counts
from reelstream.session import setting
from reelstream.sources.files import WorkFolder
from reelstream.sources.tables import Tables, replace_table, table_path

# Join key for per-document results: a non-null id, plus a text hash to distinguish versions.
ROW_KEY = ["doc", "version"]

_NULL_ID_SENTINEL = 2**63 - 1
_SAMPLE_MARGIN = 100

# Lookup rows hold only a few numbers per key, so replicating them to many small shards is cheap.
_ROWS_PER_SHARD = 100_000

# Without this, a finished query's shuffle files remain until the next JVM garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_input(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read an input table with all of its columns."""
    if isinstance(tables, Mapping):
        return tables[name]
    return spark.read.parquet(table_path(tables, name))


def pack_with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and pack the input columns into a ``row`` struct to avoid name collisions."""
    return documents.select(
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64("text").alias("version"),
        struct("*").alias("row"),
    )


def join_on_row_key(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join :func:`pack_with_row_key` output to a materialized table that is unique on ``ROW_KEY``.

    Duplicate rows have no column to salt on. Adaptive query execution handles the skew instead,
    which works because a materialized table reaches the join directly from a shuffle. Results are
    never broadcast: they grow with the corpus, and their compressed files understate their size.
    """
    return df.join(results.hint("merge"), ROW_KEY, how)


def unpack_with_text(
    df: DataFrame, text: Column, report: Column, report_as: str | None
) -> DataFrame:
    """Unpack :func:`pack_with_row_key` output, replacing its ``text``.

    If ``report_as`` is set, ``report`` is added under that name. An existing ``n_chars`` column is
    recomputed for rows whose text changed.
    """
    df = df.select("row", text.alias("text"), report.alias("report"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in (row_schema := df.schema["row"].dataType).names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        text_changed = col("text") != col("row.text")
        row = row.withField(
            "n_chars", when(text_changed, length).otherwise(col("row.n_chars"))
        )
    if report_as:
        row = row.withField(report_as, col("report"))
    return df.select(row.alias("row")).select("row.*")


def join_key_counts(
    df: DataFrame,
    counts: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    by: str = "doc",
) -> DataFrame:
    """Join ``df`` to a materialized table with its ``count`` per key, salting hot keys on ``by``."""
    return salted_join_with_counts(
        df, counts, key, how, salt_by=by, rows_per_shard=_ROWS_PER_SHARD
    )


def hash_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the ``size`` distinct rows with the smallest hashes, independent of partitioning.

    Rows are prefiltered by a hash threshold derived from an approximate distinct count, so only
    about twice the sample size is shuffled.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 11) / 2.0**53
    distinct_count = df.agg(approx_count_distinct(normalized_hash)).first()[0]
    candidates = df.filter(
        normalized_hash * distinct_count <= 2 * size + _SAMPLE_MARGIN
    )
    return candidates.distinct().orderBy(normalized_hash).limit(size)


class ScratchStore:
    """Materializes intermediate tables in a new shared subfolder, so they survive executor loss."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = WorkFolder(spark, purpose)
        self._stored: set[str] = set()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table, clean up its upstream shuffle files, and return a DataFrame that reads it."""
        self._stored.add(name)
        with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return replace_table(df, self._folder.path, name)

    def discard(self, *names: str) -> None:
        """Delete the named tables, which must not be read again."""
        for name in names:
            self._stored.remove(name)
            self._folder.remove(f"{name}.parquet")

    def discard_all_but(self, *names: str) -> None:
        """Delete all stored tables except the named ones, which the result still depends on."""
        self.discard(*self._stored.difference(names))
