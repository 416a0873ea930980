"""Run a script of Spark SQL queries against the stored catalogue."""

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelstream.frames import create_literal_df
from reelstream.plans.catalogue import layouts
from reelstream.plans.catalogue.imports import import_folder
from reelstream.plans.catalogue.report import OPTIONAL_TABLES
from reelstream.session import isolated_session, map_concurrently
from reelstream.sources.files import resolve_output_folder
from reelstream.sources.tables import (
    Tables,
    ensure_tables,
    has_table,
    read_table,
    replace_table_with_count,
)

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_ONLY_COMMENTS = re.compile(rf"(?>{_COMMENT}|\s)*", re.DOTALL)
_NAME = re.compile(r"^\s*--\s*name:\s*(\w+)\s*$", re.MULTILINE)


def load_standard_script() -> str:
    """Load the bundled SQL script of sixteen standard catalogue queries."""
    return (
        resources.files(__package__)
        .joinpath("standard_questions.sql")
        .read_text("utf-8")
    )


def parse_statements(script: str) -> dict[str, str]:
    """Split a script into named statements on semicolons outside quotes and comments.

    A ``-- name: x`` comment line sets a statement's name; the default is ``statement_<number>``.
    """
    statements = [
        sql for sql in _STATEMENT.findall(script) if not _ONLY_COMMENTS.fullmatch(sql)
    ]
    statements_by_name: dict[str, str] = {}
    for number, sql in enumerate(statements, start=1):
        name_match = _NAME.search(sql)
        name = name_match[1] if name_match else f"statement_{number}"
        if name in statements_by_name:
            raise ValueError(f"the script has two statements called {name}")
        statements_by_name[name] = sql.strip()
    return statements_by_name


def catalogue_sql_script(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    script: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL script (the standard one by default), write each result and return the row counts.

    Tables in a folder are registered as temp views in an isolated session; DataFrames are
    registered in their own session. Each statement is wrapped in parentheses, where Spark accepts
    only queries, so a script cannot modify the tables. All statements are analysed before any is
    executed, so an analysis error leaves existing results intact. ``parameters`` binds named
    parameter markers such as ``:year``.
    """
    tables = ensure_tables(spark, tables, OPTIONAL_TABLES)
    session = spark if isinstance(tables, Mapping) else isolated_session(spark)
    for layout in layouts.DELIVERY:
        if has_table(spark, tables, layout.table):
            read_table(session, tables, layout.table).createOrReplaceTempView(
                layout.table
            )
    statements = parse_statements(load_standard_script() if script is None else script)
    sql_args = dict(parameters or {})
    results = {
        name: session.sql(f"(\n{sql}\n)", sql_args) for name, sql in statements.items()
    }
    output = resolve_output_folder(spark, output, "script")
    counts = map_concurrently(
        session,
        lambda name: replace_table_with_count(results[name], output, name)[1],
        results,
    )
    summary_rows = [
        (number, *entry) for number, entry in enumerate(zip(results, counts), start=1)
    ]
    return create_literal_df(
        spark, summary_rows, "statement_no int, name string, row_count bigint"
    )


def delivery_to_sql_results(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    script: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Import a folder of all five CSV files, then write a script's results to ``<output>/results``.

    Returns the ``row_count`` of each ``table`` and ``result``, plus load metrics for each table.
    A missing or unreadable file raises before the script runs, to avoid querying a stale table.
    """
    output = resolve_output_folder(spark, output, "catalogue")
    loads = import_folder(spark, source, output)
    if failure := loads.filter(col("status") != "loaded").first():
        raise ValueError(
            f"the delivery is incomplete: {failure.file_name} is {failure.status}"
        )
    results = catalogue_sql_script(
        spark, output, f"{output}/results", script=script, parameters=parameters
    )
    table_stats = loads.replace(
        {layout.file_name: layout.table for layout in layouts.DELIVERY}
    ).select(
        lit("table").alias("kind"),
        col("file_name").alias("name"),
        col("loaded").alias("row_count"),
        "records",
        "rejected",
        "duplicates",
        "bad_cells",
    )
    result_stats = results.select(lit("result").alias("kind"), "name", "row_count")
    return table_stats.unionByName(result_stats, allowMissingColumns=True)
