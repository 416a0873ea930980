"""Builders for small test corpora. All data is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelstream.llm.languages import LANGUAGE_PROFILES
from reelstream.llm.plain_sql import load_sql
from tests.building import make_df
from tests.comparing import assert_rows, data_folder

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row doc version count kept words kind value edits cut cuts fingerprint score label host key"
    " report features payload a.b"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(id, text[, language])`` rows, adding the clashing columns."""
    padded_rows = [
        (*(*row, None)[:3], None, None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, padded_rows))


def make_pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a pages DataFrame, adding the clashing columns."""
    return with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions and add a literal column for each clashing name."""
    return df.coalesce(3).select(
        "*", *(lit(name).alias(name) for name in CLASHING_COLUMNS)
    )


def read_shared_table(
    spark: SparkSession, name: str, scale: str = "sf0.01"
) -> DataFrame:
    """Read one of the shared test tables."""
    return spark.read.parquet(f"{data_folder(scale)}/{name}.parquet")


def words(count: int, seed: int, language: str = "en") -> list[str]:
    """Sample a language's common words at their usual frequencies, mixed with synthetic words."""
    rng = random.Random(seed)
    frequencies = LANGUAGE_PROFILES[language].words
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    sampled = rng.choices(
        [*frequencies, None],
        [*frequencies.values(), 1 - sum(frequencies.values())],
        k=count,
    )
    return [
        word or "".join(rng.choices(syllables, k=rng.randint(2, 4))) for word in sampled
    ]


def make_prose(count: int, seed: int, language: str = "en") -> str:
    """Generate ``count`` random words, formatted as twelve-word sentences."""
    tokens = words(count, seed, language)
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def assert_matches_statement(
    result: DataFrame, name: str, **tables: DataFrame
) -> pa.Table:
    """Assert that the result matches the named SQL query on its columns; return the full result."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            data_columns = [
                column for column in df.columns if column not in CLASHING_COLUMNS
            ]
            connection.register(table_name, df.select(data_columns).toArrow())
        expected = connection.sql(load_sql(name)).to_arrow_table()
    actual = result.toArrow()
    projected = actual.select(expected.column_names)
    assert projected.schema.types == expected.schema.types
    assert_rows(projected, expected)
    return actual
