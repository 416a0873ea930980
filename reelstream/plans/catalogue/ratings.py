"""Analytical queries on user ratings.

Duplicate rows, multiple ratings by one user and out-of-range values are all included. Ratings can
be heavily skewed toward one movie, so they are aggregated per movie before the catalogue join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    zeroifnull,
)

from reelstream.frames import global_aggregate
from reelstream.functions.numbers import (
    finalize_mean,
    merge_mean_states,
    rounded_mean,
    rounded_ratio,
    mean_state,
)
from reelstream.functions.times import utc_year
from reelstream.operators.joins import salted_join
from reelstream.plans.catalogue.movies import read_movies
from reelstream.sources.tables import Tables, read_table

# HyperLogLog precision: 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def user_rated_movies(
    spark: SparkSession, tables: Tables, *, min_ratings: int = 100
) -> DataFrame:
    """Rank movies with at least ``min_ratings`` ratings by mean user rating, highest first."""
    return (
        read_movies(spark, tables)
        .join(_aggregate_ratings_by_movie(spark, tables, min_ratings), "id")
        .select(
            "id",
            "title",
            "release_date",
            finalize_mean(col("totals"), 2).alias("avg_user_rating"),
            col("totals.count").alias("rating_count"),
        )
        .orderBy(desc("avg_user_rating"), "id")
    )


def most_active_users(
    spark: SparkSession, tables: Tables, *, top: int = 20
) -> DataFrame:
    """Return the users with the most ratings. Rows with a null ``userid`` form one group."""
    return (
        read_table(spark, tables, "ratings")
        .groupBy("userid")
        .agg(
            count("*").alias("ratings_given"),
            rounded_mean("rating", 2).alias("avg_rating_given"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .orderBy(desc("ratings_given"), asc_nulls_last("userid"))
        .limit(top)
    )


def rating_distribution(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each rating value's count and percentage. The denominator includes null ratings."""
    ratings = read_table(spark, tables, "ratings")
    return (
        ratings.filter(col("rating").isNotNull())
        .groupBy("rating")
        .agg(count("*").alias("rating_count"))
        .withColumn("all_rows", global_aggregate(ratings, count("*")))
        .withColumn(
            "percentage", rounded_ratio(100 * col("rating_count"), col("all_rows"), 2)
        )
        .drop("all_rows")
        .orderBy(desc("rating"))
    )


def rating_discrepancy(
    spark: SparkSession,
    tables: Tables,
    *,
    min_votes: int = 100,
    min_ratings: int = 50,
    top: int = 20,
) -> DataFrame:
    """Return the movies whose catalogue score and mean user rating differ most.

    Neither value is rescaled before the comparison.
    """
    catalogue_score = col("vote_average")
    rating_totals = col("totals")
    return (
        read_movies(spark, tables)
        .filter(catalogue_score.isNotNull() & (col("vote_count") >= min_votes))
        .join(_aggregate_ratings_by_movie(spark, tables, min_ratings), "id")
        .select(
            "id",
            "title",
            catalogue_score.alias("imdb_rating"),
            finalize_mean(rating_totals, 2).alias("user_rating"),
            rating_totals["count"].alias("user_rating_count"),
            F.abs(finalize_mean(rating_totals, 2, minus=catalogue_score)).alias(
                "rating_difference"
            ),
        )
        .orderBy(desc("rating_difference"), "id")
        .limit(top)
    )


def ratings_via_links(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate each movie's ratings by joining through the id-mapping table.

    The rating site uses its own movie ids. For comparison, ``direct_count`` is the rating count
    from joining the two ids directly, as the other queries do.
    """
    links = read_table(spark, tables, "links").select(
        "movieid", col("tmdbid").alias("id")
    )
    direct_totals = _aggregate_ratings_by_movie(spark, tables, 1)
    linked_totals = (
        links.join(direct_totals.withColumnRenamed("id", "movieid"), "movieid")
        .groupBy("id")
        .agg(merge_mean_states(col("totals")).alias("linked"))
    )
    ratings = read_table(spark, tables, "ratings").dropna(subset=["movieid", "rating"])
    rater_counts = (
        salted_join(
            ratings.select("movieid", "userid"), links, "movieid", salt_by="userid"
        )
        .groupBy("id")
        .agg(count_distinct("userid").alias("raters"))
    )
    return (
        read_movies(spark, tables)
        .join(linked_totals, "id", "left")
        .join(rater_counts, "id", "left")
        .join(direct_totals, "id", "left")
        .select(
            "id",
            "title",
            zeroifnull("linked.count").alias("rating_count"),
            zeroifnull("raters").alias("rater_count"),
            finalize_mean(col("linked"), 2).alias("avg_user_rating"),
            zeroifnull("totals.count").alias("direct_count"),
        )
    )


def approx_genre_audience(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the number of distinct users who rated each genre in each year.

    HyperLogLog sketches are built per movie and year, then merged per genre, which avoids
    joining individual ratings or exploding them by genre.
    """
    user_sketches = (
        read_table(spark, tables, "ratings")
        .dropna()
        .groupBy(
            col("movieid").alias("id"), utc_year(col("rated_at")).alias("rating_year")
        )
        .agg(
            count("*").alias("ratings"),
            hll_sketch_agg("userid", _SKETCH_BITS).alias("users"),
        )
    )
    genre = explode(array_distinct(array_compact("genres.name"))).alias("genre_name")
    return (
        user_sketches.join(read_movies(spark, tables).select("id", genre), "id")
        .groupBy("genre_name", "rating_year")
        .agg(
            F.sum("ratings").alias("rating_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
        )
    )


def _aggregate_ratings_by_movie(
    spark: SparkSession, tables: Tables, min_ratings: int
) -> DataFrame:
    return (
        read_table(spark, tables, "ratings")
        .groupBy(col("movieid").alias("id"))
        .agg(mean_state(col("rating")).alias("totals"))
        .filter(col("totals.count") >= min_ratings)
    )
