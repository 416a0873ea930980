"""Clean raw CSV deliveries and load them into the typed catalogue tables.

By default, invalid records don't fail a load: they are written to ``<output>/quarantine`` with
their rejection reasons. Valid records are deduplicated by key, keeping the first in file order.
``output`` is a catalogue folder that all other catalogue queries can read.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    json_array_length,
    lit,
    schema_of_variant,
    struct,
    when,
)

from reelstream.frames import cached, repartition_for_compute, create_literal_df
from reelstream.functions.evaluation import evaluate_once
from reelstream.functions.json_text import extract_array_field, is_json_array
from reelstream.operators import records as record_ops
from reelstream.operators.records import Layout
from reelstream.plans.catalogue import layouts
from reelstream.session import map_concurrently
from reelstream.sources import csv_files, files
from reelstream.sources.tables import (
    Tables,
    insert_if_absent,
    read_table,
    replace_table_with_count,
    replace_table_staged,
    materialize,
    table_path,
)

logger = logging.getLogger(__name__)

_STATUS_SCHEMA = (
    "file_name string, status string, records bigint, rejected bigint, duplicates bigint, "
    "loaded bigint, bad_cells bigint"
)


class RejectedRecordsError(ValueError):
    """Raised when a strict load finds invalid records, after they have been quarantined."""


class LoadCounts(NamedTuple):
    """Load metrics for one file. Each record counts as rejected, duplicate or loaded."""

    records: int = 0
    rejected: int = 0
    duplicates: int = 0
    loaded: int = 0
    bad_cells: int = 0


def import_folder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Refresh the catalogue from a folder of CSV files and return each file's status and counts.

    A ``missing`` or ``failed`` (unreadable) file leaves its table unchanged and doesn't block the
    other files. The same holds for any other error, but it is raised once the other files have
    finished. Dates must match ``yyyy-MM-dd`` or one of ``date_formats``.
    """
    output = files.resolve_output_folder(spark, output, "catalogue")

    def import_file(layout: Layout) -> tuple:
        path = f"{source}/{layout.file_name}"
        if not files.exists(spark, path):
            return (layout.file_name, "missing", *LoadCounts())
        try:
            header = csv_files.read_header(spark, path)
            file_layout = replace(layout.with_header(header), date_formats=date_formats)
            records = csv_files.read_records(spark, path)
        except (ValueError, PySparkException, Py4JJavaError):
            logger.exception("Could not read %s", path)
            return (layout.file_name, "failed", *LoadCounts())
        return (layout.file_name, "loaded", *load_records(records, file_layout, output))

    status_rows = map_concurrently(spark, import_file, layouts.DELIVERY)
    return create_literal_df(spark, status_rows, _STATUS_SCHEMA)


def load_records(
    records: DataFrame, layout: Layout, output: str, *, strict: bool = False
) -> LoadCounts:
    """Overwrite a table and its quarantine table from a DataFrame of raw records.

    The counts are collected as observed metrics during the two writes, avoiding an extra pass.
    """
    observation = Observation()
    with _validate_records(records, layout, output, strict) as (valid_df, rejected):
        valid_df = valid_df.observe(
            observation,
            coalesce(F.sum(col("copies") - 1), lit(0)).alias("duplicates"),
            F.count("*").alias("loaded"),
            coalesce(F.sum("bad_cells"), lit(0)).alias("bad_cells"),
        )
        replace_table_staged(valid_df.select(layout.schema.names), output, layout.table)
    metrics = observation.get
    return LoadCounts(
        rejected + metrics["duplicates"] + metrics["loaded"], rejected, **metrics
    )


def import_movies(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the movie table with the cleaned ``movies_csv`` records and return it."""
    return _import_table(spark, tables, "movies_csv", output, strict)


def import_credits(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the cast and crew table with the cleaned ``credits_csv`` records and return it."""
    return _import_table(spark, tables, "credits_csv", output, strict)


def import_links(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the id-mapping table with the cleaned ``links_csv`` records and return it."""
    return _import_table(spark, tables, "links_csv", output, strict)


def import_keywords(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the keyword table with the cleaned ``keywords_csv`` records, keywords as JSON.

    Returns the table with the JSON summary columns of :func:`literal_cells_to_json`. Cells
    without a value have the shape ``missing``.
    """
    layout = layouts.KEYWORDS
    output = files.resolve_output_folder(spark, output, "catalogue")
    records = _read_records(spark, tables, "keywords_csv")
    with _validate_records(records, layout, output, strict) as (valid_df, _):
        keywords_df = materialize(
            valid_df.select(*layout.schema.names, "bad_cells"), layout.table
        )
    replace_table_staged(keywords_df.select(layout.schema.names), output, layout.table)
    null_reason = when(col("bad_cells") > 0, "unreadable").otherwise("missing")
    return keywords_df.select(
        *layout.schema.names, *_describe_json(col("keywords"), null_reason)
    )


def import_ratings(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the rating table with all valid ``ratings_csv`` records and return it."""
    return _import_table(spark, tables, "ratings_csv", output, strict)


def import_rejects(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate a delivery without loading it, then quarantine and return the rejected records."""
    rejected_dfs = [
        record_ops.rejected_records(
            record_ops.check_records(read_table(spark, tables, table_name), layout),
            layout,
        )
        for table_name, layout in layouts.RECORD_TABLES.items()
    ]
    output = files.resolve_output_folder(spark, output, "validation")
    return _write_quarantine(
        reduce(DataFrame.union, rejected_dfs), output, "delivery", strict
    )[0]


def merge_new_movies(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Run an insert-only merge of a delivery's movies on ``id``; existing rows are never updated.

    The target table in ``output`` is initialised from the stored movies. Its ``origin`` column
    is ``stored`` for those initial rows and ``inserted`` for rows added by a merge.
    """
    layout, output = layouts.MOVIES, files.resolve_output_folder(
        spark, output, "catalogue"
    )

    def insert_with_origin(df: DataFrame, origin: str) -> DataFrame:
        tagged_df = df.select(*layout.schema.names, lit(origin).alias("origin"))
        return insert_if_absent(tagged_df, output, layout.table, ["id"])

    if not files.is_complete(spark, table_path(output, layout.table)):
        insert_with_origin(read_table(spark, tables, layout.table), "stored")
    with _validate_records(
        _read_records(spark, tables, "movies_csv"), layout, output
    ) as (df, _):
        return insert_with_origin(df, "inserted").fillna({"origin": "stored"})


def literal_cells_to_json(spark: SparkSession, tables: Tables) -> DataFrame:
    """Convert a delivery's nested cells to JSON, regardless of shape, to help debug a bad export.

    ``shape`` is ``array``, ``object``, ``scalar`` or ``unreadable``. ``names`` holds the string
    values of the ``name`` key, delimited by ``|``.
    """

    def explode_nested_cells(table_name: str, layout: Layout) -> DataFrame:
        cell_structs = [
            struct(lit(field).alias("field"), layout.cell(field).alias("cell"))
            for field in layout.nested
        ]
        return record_ops.split_records(read_table(spark, tables, table_name)).select(
            lit(layout.file_name).alias("file_name"),
            "record_no",
            inline(array(cell_structs)),
        )

    dfs = [
        explode_nested_cells(*item)
        for item in layouts.RECORD_TABLES.items()
        if item[1].nested
    ]
    cells_df = reduce(DataFrame.union, dfs).filter(col("cell").isNotNull())
    json_col = col("json_text")
    key_cols = ["file_name", "record_no", "field"]
    return (
        record_ops.literals_to_json(cells_df, {"cell": None})
        .select(*key_cols, evaluate_once(json_text=col("cell")))
        .select(*key_cols, *_describe_json(json_col, lit("unreadable")), json_col)
    )


def _read_records(spark: SparkSession, tables: Tables, table_name: str) -> DataFrame:
    """Read raw records, repartitioning them if the layout has a key.

    Deduplicating by key needs a shuffle anyway, and doing it up front parallelises the parsing.
    """
    records = read_table(spark, tables, table_name)
    dedup_key = layouts.FULL_RECORD_TABLES[table_name].key
    return repartition_for_compute(records, "record_no") if dedup_key else records


def _describe_json(text: Column, null_reason: Column) -> list[Column]:
    """Build the ``shape``, ``elements`` (array length) and ``names`` columns for a JSON string."""
    shape = (
        when(text.isNull(), null_reason)
        .when(is_json_array(text), "array")
        .when(text.startswith("{"), "object")
        .otherwise("scalar")
    )
    json_array = when(is_json_array(text), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    names = F.filter(
        extract_array_field(json_array, "name"),
        lambda name: schema_of_variant(name) == "STRING",
    )
    return [
        shape.alias("shape"),
        json_array_length(text).alias("elements"),
        concat_ws("|", names.cast("array<string>")).alias("names"),
    ]


def _import_table(
    spark: SparkSession,
    tables: Tables,
    table_name: str,
    output: str | None,
    strict: bool,
) -> DataFrame:
    layout = layouts.FULL_RECORD_TABLES[table_name]
    output = files.resolve_output_folder(spark, output, "catalogue")
    load_records(
        _read_records(spark, tables, table_name), layout, output, strict=strict
    )
    return read_table(spark, output, layout.table)


@contextmanager
def _validate_records(
    records: DataFrame, layout: Layout, output: str, strict: bool = False
) -> Iterator[tuple[DataFrame, int]]:
    """Quarantine invalid records, then yield the typed valid rows and the rejected count.

    The quarantine is written first, so that an unreadable file or a strict load fails before
    the target table is modified.
    """
    with cached(record_ops.check_records(records, layout)) as checked_df:
        rejected_df = record_ops.rejected_records(checked_df, layout)
        _, rejected_count = _write_quarantine(rejected_df, output, layout.table, strict)
        yield record_ops.typed_rows(checked_df, layout), rejected_count


def _write_quarantine(
    df: DataFrame, output: str, name: str, strict: bool
) -> tuple[DataFrame, int]:
    folder = f"{output}/quarantine"
    quarantine_df, count = replace_table_with_count(df, folder, name)
    if strict and count:
        raise RejectedRecordsError(
            f"{count} records were rejected; see {table_path(folder, name)}"
        )
    return quarantine_df, count
