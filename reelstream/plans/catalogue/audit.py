"""Referential integrity audit for the catalogue tables, which declare no foreign keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from reelstream.sources.tables import Tables, read_table

_MOVIES = "movies_metadata"

# The movie ID column of each table.
_MOVIE_ID_COLUMNS = {
    _MOVIES: "id",
    "credits": "id",
    "keywords": "id",
    "links": "tmdbid",
    "ratings": "movieid",
}

# (check name, source table, referenced table that must contain the movie ID)
_ORPHAN_CHECKS = (
    ("credits_without_movie", "credits", _MOVIES),
    ("keywords_without_movie", "keywords", _MOVIES),
    ("links_without_movie", "links", _MOVIES),
    ("ratings_without_movie", "ratings", _MOVIES),
    ("movies_without_credits", _MOVIES, "credits"),
    ("movies_without_keywords", _MOVIES, "keywords"),
    ("movies_without_ratings", _MOVIES, "ratings"),
)


def catalogue_integrity_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the orphaned and duplicate rows that catalogue joins silently drop or double-count.

    All orphan checks share one aggregation of each table's row count per movie ID, avoiding joins.
    """
    movie_id_dfs = [
        read_table(spark, tables, name).select(
            col(column).alias("id"), lit(name).alias("by")
        )
        for name, column in _MOVIE_ID_COLUMNS.items()
    ]
    rows_per_movie = (
        reduce(DataFrame.union, movie_id_dfs)
        .groupBy("id")
        .agg(*[count_if(col("by") == name).alias(name) for name in _MOVIE_ID_COLUMNS])
    )
    orphan_findings = [
        _check_result(name, col(source), when(col(referenced) == 0, col(source)))
        for name, source, referenced in _ORPHAN_CHECKS
    ]
    orphans = rows_per_movie.agg(array(orphan_findings).alias("findings"))

    rows_per_pair = (
        read_table(spark, tables, "ratings").groupBy("userid", "movieid").count()
    )
    duplicate_count = when(
        col("userid").isNotNull() & col("movieid").isNotNull(), col("count") - 1
    )
    duplicates = rows_per_pair.agg(
        array(_check_result("ratings_repeated", col("count"), duplicate_count))
    )
    return orphans.union(duplicates).select(inline("findings"))


def _check_result(name: str, row_count: Column, violation_count: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        coalesce(F.sum(row_count), lit(0)).alias("checked"),
        coalesce(F.sum(violation_count), lit(0)).alias("violations"),
    )
