"""The six-sheet catalogue report, written as one dataset per sheet with a manifest."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelstream.frames import create_literal_df
from reelstream.operators.charts import colour_scale
from reelstream.plans.catalogue import charts, imports
from reelstream.session import map_concurrently, run_concurrently
from reelstream.sources import files
from reelstream.sources.tables import (
    Tables,
    ensure_tables,
    read_table,
    replace_table_with_count,
    replace_table,
    table_path,
)

# Maximum spreadsheet sheet name length, so that a report can be exported as a workbook.
SHEET_NAME_LENGTH = 31

# Tables that may be missing from a delivery; jobs create them empty so that every query can run.
OPTIONAL_TABLES = ("keywords", "ratings")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MANIFEST_SCHEMA = "sheet_no int, sheet string, row_count bigint, total_rows bigint"


class Sheet(NamedTuple):
    """A sheet definition: its query and the numeric columns to highlight with a colour scale."""

    query: Callable[[SparkSession, Tables], DataFrame]
    highlighted: tuple[str, ...]


class Report(NamedTuple):
    """The sheets, manifest and cell highlights of a written report."""

    sheets: dict[str, DataFrame]
    manifest: DataFrame
    highlights: DataFrame


# The report's sheets, in order.
SHEETS = {
    "HighBudgetGenres": Sheet(charts.high_budget_genres, ("movie_count",)),
    "CompanyRatings": Sheet(
        charts.company_ratings, ("movie_count", "avg_rating", "avg_revenue")
    ),
    "TopActorsHighRated": Sheet(
        charts.top_actors, ("high_rated_movies", "avg_movie_rating")
    ),
    "BudgetRevenueTrends": Sheet(
        charts.budget_revenue_trend,
        (
            "release_year",
            "movie_count",
            "avg_budget",
            "avg_revenue",
            "avg_critic_rating",
        ),
    ),
    "RuntimeDistribution": Sheet(charts.genre_runtimes, ("runtime", "vote_average")),
    "BudgetVsRevenue": Sheet(
        charts.budget_vs_revenue, ("budget", "revenue", "vote_average", "cast_size")
    ),
}


def analytics_report(
    spark: SparkSession, tables: Tables, output: str | None = None, *, csv: bool = False
) -> DataFrame:
    """Write the report from the stored catalogue and return its manifest, one row per sheet.

    With ``csv``, the sheets are also exported to ``<output>/csv``, for use in a spreadsheet.
    """
    output = files.resolve_output_folder(spark, output, "report")
    report = write_report(spark, tables, output)
    if csv:
        for title, name in make_unique_sheet_names(report.sheets).items():
            writer = report.sheets[title].write.options(**_CSV_OPTIONS)
            writer.csv(f"{output}/csv/{name}", mode="overwrite")
    return report.manifest


def report_cell_highlights(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map the report's numeric cells to per-column colour scales, flagging min and max values."""
    work_folder = files.WorkFolder(spark, "sheets")
    sheets, _ = write_sheets(spark, _build_sheets(spark, tables), work_folder.path)
    return _compute_highlights(sheets)


def delivery_to_report(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Load a raw delivery into a new catalogue, write the report and return its highlights."""
    output = files.resolve_output_folder(spark, output, "delivery")
    catalogue_path = f"{output}/catalogue"
    importers = (imports.import_movies, imports.import_credits)
    map_concurrently(
        spark, lambda importer: importer(spark, tables, catalogue_path), importers
    )
    return write_report(spark, catalogue_path, f"{output}/report").highlights


def write_report(spark: SparkSession, tables: Tables, output: str) -> Report:
    """Overwrite the report's sheets, chart data and manifest in ``output``.

    An unreadable table fails the job before anything is written. The manifest is truncated before
    the first write and populated after the last, so it never describes a partial report.
    """
    for table_name in ("movies_metadata", "credits"):
        read_table(spark, tables, table_name).select("id").first()
    ensure_tables(spark, tables, OPTIONAL_TABLES)
    if files.exists(spark, table_path(output, "manifest")):
        replace_table(
            create_literal_df(spark, [], _MANIFEST_SCHEMA), output, "manifest"
        )
    sheets, manifest = write_sheets(
        spark, _build_sheets(spark, tables), f"{output}/sheets"
    )
    histogram = charts.bin_runtimes(sheets["RuntimeDistribution"])
    highlights, _ = run_concurrently(
        spark,
        lambda: replace_table(
            _compute_highlights(sheets), output, "report_cell_highlights"
        ),
        lambda: replace_table(histogram, output, "runtime_histogram"),
    )
    return Report(sheets, replace_table(manifest, output, "manifest"), highlights)


def write_sheets(
    spark: SparkSession, sheets: Mapping[str, DataFrame], folder: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write each DataFrame as a sheet; return the stored sheets by title, and their manifest."""
    names = make_unique_sheet_names(sheets)
    write_results = map_concurrently(
        spark,
        lambda title: replace_table_with_count(sheets[title], folder, names[title]),
        sheets,
    )
    counts = [row_count for _, row_count in write_results]
    manifest_rows = [
        (*entry, sum(counts)) for entry in zip(count(1), names.values(), counts)
    ]
    stored_sheets = {title: df for title, (df, _) in zip(sheets, write_results)}
    return stored_sheets, create_literal_df(spark, manifest_rows, _MANIFEST_SCHEMA)


def make_unique_sheet_names(titles: Iterable[str]) -> dict[str, str]:
    """Map titles to unique, truncated sheet names, appending ``_1``, ``_2``... on collision."""
    names: dict[str, str] = {}
    for title in titles:
        suffixes = (f"_{number}" if number else "" for number in count())
        candidates = (
            title[: SHEET_NAME_LENGTH - len(suffix)] + suffix for suffix in suffixes
        )
        names[title] = next(name for name in candidates if name not in names.values())
    return names


def _build_sheets(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    return {title: sheet.query(spark, tables) for title, sheet in SHEETS.items()}


def _compute_highlights(sheets: Mapping[str, DataFrame]) -> DataFrame:
    def unpivot(title: str) -> DataFrame:
        value_cols = [col(name).cast("double") for name in SHEETS[title].highlighted]
        wide_df = sheets[title].select(lit(title).alias("sheet"), *value_cols)
        return wide_df.unpivot("sheet", None, "column_name", "value")

    return colour_scale(
        reduce(DataFrame.union, map(unpivot, sheets)), ["sheet", "column_name"]
    )
