"""Predict user ratings as the global mean plus a movie bias and a user bias.

The biases are regularised means of the residuals (Koren, "Factor in the Neighbors", 2010,
section 2.1). Fitting takes two aggregations. Movies and users not seen in training get a bias
of zero.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from reelstream.functions.times import to_millis
from reelstream.operators.joins import salted_join
from reelstream.plans.catalogue.evaluation import write_predictions
from reelstream.sources import files
from reelstream.sources.tables import (
    Tables,
    read_table,
    replace_table,
    materialize,
    table_path,
)

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0


@dataclass(frozen=True)
class RatingModel:
    """A persisted bias model. Joins are salted to handle skew from hot movie or user keys."""

    mean: float
    movie_biases: DataFrame
    user_biases: DataFrame

    @classmethod
    def train(cls, ratings: DataFrame, folder: str, shrinkage: float) -> "RatingModel":
        """Fit and save a model. ``shrinkage`` is a pseudo-count that shrinks biases toward zero."""
        mean = (
            ratings.agg(avg("rating")).first()[0]
            or (LOWEST_RATING + HIGHEST_RATING) / 2
        )

        def fit_bias(df: DataFrame, key_col: str, bias_name: str) -> DataFrame:
            bias = F.sum("unexplained") / (count("*") + shrinkage)
            return replace_table(
                df.groupBy(key_col).agg(bias.alias(bias_name)), folder, bias_name
            )

        centred_df = ratings.withColumn("unexplained", col("rating") - mean)
        movie_biases = fit_bias(centred_df, "movieid", "movie_bias")
        residual_df = salted_join(
            centred_df, movie_biases, "movieid", salt_by="userid"
        ).withColumn("unexplained", col("unexplained") - col("movie_bias"))
        user_biases = fit_bias(residual_df, "userid", "user_bias")
        files.write_json(ratings.sparkSession, f"{folder}/model.json", {"mean": mean})
        return cls(mean, movie_biases, user_biases)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RatingModel":
        """Load a model saved by :meth:`train`."""
        biases = (
            spark.read.parquet(table_path(folder, n))
            for n in ("movie_bias", "user_bias")
        )
        return cls(files.read_json(spark, f"{folder}/model.json")["mean"], *biases)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating column to a DataFrame with ``userid`` and ``movieid``."""
        prediction = self.mean + zeroifnull("movie_bias") + zeroifnull("user_bias")
        clipped = greatest(lit(LOWEST_RATING), least(lit(HIGHEST_RATING), prediction))
        joined_df = salted_join(
            df, self.movie_biases, "movieid", "left", salt_by="userid"
        )
        joined_df = materialize(joined_df, "movie-biases")
        biases_df = salted_join(
            joined_df, self.user_biases, "userid", "left", salt_by="movieid"
        )
        return biases_df.select(*df.columns, clipped.alias("predicted"))


def rating_prediction(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    held_out_from: datetime = datetime(2023, 1, 1, tzinfo=UTC),
    shrinkage: float = 3.0,
) -> DataFrame:
    """Train on ratings before ``held_out_from`` and score each held-out user-movie pair.

    ``actual`` is the mean of the pair's held-out ratings. Writes ``model``, ``predictions`` and
    ``errors`` to ``output``.
    """
    output = files.resolve_output_folder(spark, output, "rating-model")
    valid_df = read_table(spark, tables, "ratings").dropna()
    valid_df = valid_df.filter(col("rating").between(LOWEST_RATING, HIGHEST_RATING))
    is_train = col("rated_at") < to_millis(held_out_from) // 1000
    model = RatingModel.train(valid_df.filter(is_train), f"{output}/model", shrinkage)
    test_pairs = valid_df.filter(~is_train).groupBy("userid", "movieid")
    scored_df = model.score(test_pairs.agg(avg("rating").alias("actual")))
    return write_predictions(
        scored_df, output, col("actual"), col("predicted"), model.mean
    )
