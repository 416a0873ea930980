"""Queries for the catalogue charts. Only movies with a credits row are included."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    log10,
    posexplode,
    size,
    sort_array,
    when,
    year,
)

from reelstream.functions.formats import millions_label, thousands_label
from reelstream.functions.numbers import (
    finalize_mean,
    rounded_mean,
    mean_state,
    integer_mean,
)
from reelstream.operators import charts
from reelstream.plans.catalogue.movies import read_movies
from reelstream.sources.files import resolve_output_folder
from reelstream.sources.tables import Tables, read_table, replace_table, materialize

# Genres shown in the runtime histogram and the animated bubble chart.
RUNTIME_GENRES = ("Action", "Drama", "Comedy", "Thriller", "Romance")
SLIDER_GENRES = (*RUNTIME_GENRES, "Adventure", "Animation", "Horror")


def high_budget_genres(
    spark: SparkSession,
    tables: Tables,
    *,
    budget_above: int = 50_000_000,
    min_movies: int = 5,
    top: int = 8,
) -> DataFrame:
    """Pie chart: the most common high-budget genres, with each one's share of the total shown."""
    sort_order = [desc("movie_count"), asc_nulls_last("genre_name")]
    top_genres = (
        _read_movies_with_credits(spark, tables)
        .filter(col("budget") > budget_above)
        .select(explode("genres.name").alias("genre_name"))
        .groupBy("genre_name")
        .agg(count("*").alias("movie_count"))
        .filter(col("movie_count") >= min_movies)
        .orderBy(sort_order)
        .limit(top)
    )
    return charts.with_shares(top_genres, "movie_count")


def company_ratings(
    spark: SparkSession, tables: Tables, *, min_movies: int = 3, top: int = 15
) -> DataFrame:
    """Bar chart: the top production companies by mean rating. Mean revenue includes zeros."""
    company = explode("production_companies.name").alias("company_name")
    return (
        _read_movies_with_credits(spark, tables)
        .filter(col("vote_average") > 0)
        .select(company, "vote_average", "revenue")
        .groupBy("company_name")
        .agg(
            count("*").alias("movie_count"),
            rounded_mean("vote_average", 2).alias("avg_rating"),
            integer_mean("revenue").alias("avg_revenue"),
        )
        .filter(col("movie_count") >= min_movies)
        .orderBy(desc("avg_rating"), asc_nulls_last("company_name"))
        .limit(top)
    )


def top_actors(
    spark: SparkSession,
    tables: Tables,
    *,
    min_rating: float = 7.5,
    min_votes: int = 100,
    min_appearances: int = 3,
    top: int = 12,
) -> DataFrame:
    """Bar chart: the actors with the most appearances in highly rated movies, and their genres.

    An appearance counts once per genre entry, so a movie with three genres adds 3 to
    ``high_rated_movies``, and the mean rating is weighted the same way. The weight is applied by
    multiplying rather than exploding rows, and genre names are collected only for the top actors.
    """
    appearances = (
        _read_movies_with_cast(spark, tables)
        .filter((col("vote_average") >= min_rating) & (col("vote_count") >= min_votes))
        .select("vote_average", "cast_names", col("genres.name").alias("genre_names"))
        .filter(size("genre_names") > 0)
        .select(
            explode("cast_names").alias("actor_name"), "vote_average", "genre_names"
        )
        .filter(col("actor_name").isNotNull())
    )
    weighted_state = mean_state(col("vote_average"), size("genre_names"))
    sort_order = [desc("high_rated_movies"), desc("avg_movie_rating"), "actor_name"]
    top_actor_stats = (
        appearances.groupBy("actor_name")
        .agg(
            weighted_state["count"].alias("high_rated_movies"),
            finalize_mean(weighted_state, 2).alias("avg_movie_rating"),
        )
        .filter(col("high_rated_movies") >= min_appearances)
        .orderBy(sort_order)
        .limit(top)
    )
    genres = sort_array(collect_set("genre_name"))
    return (
        appearances.join(broadcast(top_actor_stats), "actor_name")
        .select(*top_actor_stats.columns, explode("genre_names").alias("genre_name"))
        .groupBy(top_actor_stats.columns)
        .agg(when(size(genres) > 0, array_join(genres, ", ")).alias("common_genres"))
        .orderBy(sort_order)
        .limit(top)
    )


def budget_revenue_trend(
    spark: SparkSession,
    tables: Tables,
    *,
    first_year: int = 1980,
    last_year: int = 2020,
    min_movies: int = 5,
) -> DataFrame:
    """Line chart: yearly mean budget, revenue and rating of movies with both amounts known."""
    return (
        _read_movies_with_credits(spark, tables)
        .filter(
            _released_between(first_year, last_year)
            & (col("budget") > 0)
            & (col("revenue") > 0)
        )
        .groupBy(year("release_date").alias("release_year"))
        .agg(
            count("*").alias("movie_count"),
            integer_mean("budget").alias("avg_budget"),
            integer_mean("revenue").alias("avg_revenue"),
            rounded_mean("vote_average", 2).alias("avg_critic_rating"),
        )
        .filter(col("movie_count") >= min_movies)
        .withColumn("budget_label", millions_label(col("avg_budget")))
        .withColumn("revenue_label", millions_label(col("avg_revenue")))
        .orderBy("release_year")
    )


def runtime_points(
    spark: SparkSession,
    tables: Tables,
    *,
    genres: Sequence[str] = RUNTIME_GENRES,
    min_runtime: float = 60,
    max_runtime: float = 240,
    min_votes: int = 50,
) -> DataFrame:
    """Return the runtime and rating of feature films with at least ``min_votes`` votes.

    The result is unsorted and has one row per genre entry.
    """
    return (
        _read_movies_with_credits(spark, tables)
        .filter(
            col("runtime").between(min_runtime, max_runtime)
            & (col("vote_count") >= min_votes)
        )
        .select(
            "id", "runtime", explode("genres.name").alias("genre_name"), "vote_average"
        )
        .filter(col("genre_name").isin(*genres))
    )


def genre_runtimes(
    spark: SparkSession, tables: Tables, *, genres: Sequence[str] = RUNTIME_GENRES
) -> DataFrame:
    """Return the runtimes and ratings from :func:`runtime_points`, sorted by ascending runtime."""
    return runtime_points(spark, tables, genres=genres).orderBy("runtime")


def runtime_histogram(
    spark: SparkSession,
    tables: Tables,
    *,
    genres: Sequence[str] = RUNTIME_GENRES,
    bins: int = 20,
) -> DataFrame:
    """Histogram: runtimes per genre, binned between that genre's minimum and maximum."""
    return bin_runtimes(runtime_points(spark, tables, genres=genres), bins)


def bin_runtimes(runtimes: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of ``runtime`` for each ``genre_name``."""
    binned = charts.histogram(runtimes, "genre_name", "runtime", bins)
    return binned.withColumnRenamed("count", "movie_count")


def budget_vs_revenue(
    spark: SparkSession,
    tables: Tables,
    *,
    budget_above: int = 1_000_000,
    min_votes: int = 100,
    min_cast: int = 5,
    top: int = 200,
) -> DataFrame:
    """Scatter plot: profitable movies by revenue, with cast size and the break-even line.

    Each movie produces one point per genre entry, with that genre as ``primary_genre``, so
    ``top`` limits points, not movies.
    """
    budget = col("budget")
    revenue = col("revenue")
    movie_cols = ["budget", "revenue", "vote_average", "title", "cast_size"]
    points = (
        _read_movies_with_cast(spark, tables)
        .filter(
            (budget > budget_above)
            & (revenue > budget)
            & (col("cast_size") >= min_cast)
        )
        .filter((col("vote_count") >= min_votes) & (col("vote_average") > 0))
        .select(
            "id", *movie_cols, posexplode("genres.name").alias("index", "primary_genre")
        )
        .select(
            "id",
            (col("index") + 1).alias("genre_position"),
            *movie_cols,
            "primary_genre",
        )
        .orderBy(revenue.desc(), "id", "genre_position")
        .limit(top)
    )
    return points.withColumns(
        {
            "marker_size": 2 * col("cast_size"),
            "line_extent": charts.break_even_extent("budget", "revenue"),
        }
    )


def time_slider_frames(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    genres: Sequence[str] = SLIDER_GENRES,
    first_year: int = 1995,
    last_year: int = 2020,
    amounts_above: int = 1_000_000,
    min_votes: int = 100,
) -> DataFrame:
    """Animated bubble chart: write budget vs. revenue data, one frame per release year.

    Each movie with a non-empty cast produces one bubble per distinct genre. Rerunning overwrites
    the ``frames`` table.
    """
    budget = col("budget")
    revenue = col("revenue")
    movie_cols = [
        "title",
        "budget",
        "revenue",
        "vote_average",
        "vote_count",
        "popularity",
        "runtime",
    ]
    points = (
        _read_movies_with_cast(spark, tables)
        .filter(
            _released_between(first_year, last_year) & (col("vote_count") >= min_votes)
        )
        .filter(
            (budget > amounts_above)
            & (revenue > amounts_above)
            & (size("cast_names") > 0)
        )
        .select(
            "id",
            explode(array_intersect("genres.name", lit(list(genres)))).alias(
                "genre_name"
            ),
            year("release_date").alias("release_year"),
            *movie_cols,
            "cast_size",
        )
    )
    points = materialize(points, "bubbles")
    bubbles = points.withColumns(
        {
            "log_budget": log10(budget),
            "log_revenue": log10(revenue),
            "bubble_size": charts.bubble_size(points, "vote_count"),
            "side": charts.break_even_side("budget", "revenue"),
            "budget_label": thousands_label(budget),
            "revenue_label": thousands_label(revenue),
        }
    ).hint("rebalance", "release_year")
    output = resolve_output_folder(spark, output, "time-slider")
    frames = replace_table(bubbles, output, "frames", partition_by=["release_year"])
    return frames.orderBy("release_year")


def _released_between(first_year: int, last_year: int) -> Column:
    """Build a date range predicate, which is pushed down to Parquet unlike one on ``year()``."""
    return col("release_date").between(date(first_year, 1, 1), date(last_year, 12, 31))


def _read_movies_with_credits(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_movies(spark, tables).join(
        read_table(spark, tables, "credits"), "id", "left_semi"
    )


def _read_movies_with_cast(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read movies with ``cast_names`` and ``cast_size``, the count of distinct non-null names."""
    names = col("cast_members.name")
    casts = read_table(spark, tables, "credits").select(
        "id",
        names.alias("cast_names"),
        size(array_distinct(array_compact(names))).cast("bigint").alias("cast_size"),
    )
    return read_movies(spark, tables).join(casts, "id")
