"""Analytical queries on the movie table: revenue, ratings, genres, companies and keywords.

Names are compared exactly, and entries without a name form one null group. Every ranking has a
tie-breaker, so top-N results are deterministic.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    month,
    try_divide,
    year,
)

from reelstream.functions.formats import decade_label, month_name
from reelstream.functions.json_text import extract_array_field
from reelstream.functions.numbers import rounded_mean, rounded_ratio, integer_mean
from reelstream.sources.tables import Tables, read_table


def read_movies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the ``movies_metadata`` table."""
    return read_table(spark, tables, "movies_metadata")


def movie_preview(spark: SparkSession, tables: Tables, *, rows: int = 10) -> DataFrame:
    """Return the movies with the lowest ids, as a deterministic sanity check after a load."""
    return read_movies(spark, tables).orderBy("id").limit(rows)


def recent_popular_movies(
    spark: SparkSession, tables: Tables, *, after: date = date(2010, 1, 1)
) -> DataFrame:
    """Return movies released after the given date, by descending popularity with nulls first."""
    return (
        read_movies(spark, tables)
        .filter(col("release_date") > after)
        .select("id", "title", "release_date", "popularity", "vote_average")
        .orderBy(desc_nulls_first("popularity"), "id")
    )


def yearly_movie_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the movie count, mean rating, minimum budget and maximum revenue per release year."""
    return (
        read_movies(spark, tables)
        .filter(col("release_date").isNotNull())
        .groupBy(year("release_date").alias("release_year"))
        .agg(
            count("*").alias("movie_count"),
            rounded_mean("vote_average", 2).alias("avg_rating"),
            F.min("budget").alias("min_budget"),
            F.max("revenue").alias("max_revenue"),
        )
        .orderBy(desc("release_year"))
    )


def top_grossing_movies(
    spark: SparkSession, tables: Tables, *, top: int = 10
) -> DataFrame:
    """Return the highest-grossing movies that have a known budget, with their profit."""
    return (
        read_movies(spark, tables)
        .filter((col("revenue") > 0) & (col("budget") > 0))
        .select("id", "title", "release_date", "budget", "revenue")
        .withColumn("profit", col("revenue") - col("budget"))
        .orderBy(desc("revenue"), "id")
        .limit(top)
    )


def top_roi_movies(
    spark: SparkSession, tables: Tables, *, budget_above: int = 1_000_000, top: int = 15
) -> DataFrame:
    """Return the profitable movies with the highest revenue-to-budget ratio.

    ``roi_percentage`` is the gross return: revenue of 1.5 times the budget gives 150.
    """
    budget = col("budget")
    revenue = col("revenue")
    decimal_revenue = revenue.cast("decimal(19,0)")
    return (
        read_movies(spark, tables)
        .filter((budget > budget_above) & (revenue > budget))
        .select("id", "title", "budget", "revenue")
        .orderBy(try_divide(decimal_revenue, budget).desc(), "id")
        .limit(top)
        .withColumn("roi_percentage", rounded_ratio(100 * decimal_revenue, budget, 2))
    )


def genre_ratings(
    spark: SparkSession, tables: Tables, *, min_votes: int = 50, min_movies: int = 20
) -> DataFrame:
    """Rank genres by the mean rating of their movies with at least ``min_votes`` votes.

    A movie's genres are not deduplicated, so a genre listed twice counts twice.
    """
    return (
        read_movies(spark, tables)
        .filter(col("vote_count") >= min_votes)
        .select(explode("genres.name").alias("genre_name"), "vote_average")
        .groupBy("genre_name")
        .agg(
            count("*").alias("movie_count"),
            rounded_mean("vote_average", 2).alias("avg_rating"),
        )
        .filter(col("movie_count") >= min_movies)
        .orderBy(desc_nulls_first("avg_rating"), asc_nulls_last("genre_name"))
    )


def monthly_releases(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the release count and mean rating per calendar month."""
    return (
        read_movies(spark, tables)
        .filter(col("release_date").isNotNull())
        .groupBy(month("release_date").alias("release_month"))
        .agg(
            count("*").alias("movies_released"),
            rounded_mean("vote_average", 2).alias("avg_rating"),
        )
        .withColumn("month_name", month_name(col("release_month")))
        .select("release_month", "month_name", "movies_released", "avg_rating")
        .orderBy("release_month")
    )


def company_revenue(
    spark: SparkSession, tables: Tables, *, min_movies: int = 5, top: int = 15
) -> DataFrame:
    """Rank production companies by total revenue.

    A movie's full revenue is attributed to each of its companies.
    """
    company = explode("production_companies.name").alias("company_name")
    return (
        read_movies(spark, tables)
        .filter(col("revenue") > 0)
        .select(company, "revenue", "vote_average")
        .groupBy("company_name")
        .agg(
            count("*").alias("movie_count"),
            integer_mean("revenue").alias("avg_revenue"),
            rounded_mean("vote_average", 2).alias("avg_rating"),
            F.sum("revenue").alias("total_revenue"),
        )
        .filter(col("movie_count") >= min_movies)
        .orderBy(desc("total_revenue"), asc_nulls_last("company_name"))
        .limit(top)
    )


def decade_runtimes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the mean, minimum and maximum runtime per decade, most recent first."""
    return (
        read_movies(spark, tables)
        .filter(col("release_date").isNotNull() & (col("runtime") > 0))
        .groupBy(decade_label(col("release_date")).alias("decade"))
        .agg(
            count("*").alias("movie_count"),
            rounded_mean("runtime", 1).alias("avg_runtime_minutes"),
            F.min("runtime").alias("shortest_movie"),
            F.max("runtime").alias("longest_movie"),
        )
        .orderBy(desc("decade"))
    )


def language_success(
    spark: SparkSession, tables: Tables, *, min_movies: int = 10, top: int = 15
) -> DataFrame:
    """Rank original languages by the total revenue of their movies."""
    return (
        read_movies(spark, tables)
        .filter(col("original_language").isNotNull() & (col("revenue") > 0))
        .groupBy("original_language")
        .agg(
            count("*").alias("movie_count"),
            rounded_mean("vote_average", 2).alias("avg_rating"),
            integer_mean("revenue").alias("avg_revenue"),
            F.sum("revenue").alias("total_revenue"),
        )
        .filter(col("movie_count") >= min_movies)
        .orderBy(desc("total_revenue"), "original_language")
        .limit(top)
    )


def collection_stats(
    spark: SparkSession, tables: Tables, *, min_movies: int = 2
) -> DataFrame:
    """Compute the movie count, mean rating and total revenue per collection."""
    return (
        read_movies(spark, tables)
        .filter(col("belongs_to_collection").isNotNull())
        .groupBy(col("belongs_to_collection.name").alias("collection_name"))
        .agg(
            count("*").alias("movies_in_collection"),
            rounded_mean("vote_average", 2).alias("avg_collection_rating"),
            F.sum("revenue").alias("total_collection_revenue"),
        )
        .filter(col("movies_in_collection") >= min_movies)
        .orderBy(
            desc_nulls_first("total_collection_revenue"),
            asc_nulls_last("collection_name"),
        )
    )


def top_keywords(spark: SparkSession, tables: Tables, *, top: int = 20) -> DataFrame:
    """Return the most frequent keywords of catalogue movies, ignoring non-array JSON values."""
    return (
        read_table(spark, tables, "keywords")
        .join(read_movies(spark, tables), "id", "left_semi")
        .select(explode(extract_array_field(col("keywords"), "name")).alias("name"))
        .groupBy(col("name").cast("string").alias("keyword_name"))
        .agg(count("*").alias("frequency"))
        .orderBy(desc("frequency"), asc_nulls_last("keyword_name"))
        .limit(top)
    )
