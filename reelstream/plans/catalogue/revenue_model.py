"""Predict movie revenue with ridge regression on a log scale."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    greatest,
    least,
    lit,
    log10,
    log1p,
    pmod,
    transform,
    when,
)

from reelstream.plans.catalogue.evaluation import write_predictions
from reelstream.plans.catalogue.movies import read_movies
from reelstream.sources.files import resolve_output_folder
from reelstream.sources.tables import Tables

# Budgets below this were entered in another unit, so they are modelled as a separate feature.
_MIN_PLAUSIBLE_BUDGET = 10_000

# Number of hash buckets for genres. Feature hashing handles unseen names without a vocabulary.
_GENRE_FLAGS = 32

# Predictions are clipped to this log10 range, i.e. $1 to $1 trillion.
_LOG_REVENUE_RANGE = (0.0, 12.0)


def revenue_prediction(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    held_out_from: date = date(2018, 1, 1),
    ridge: float = 0.01,
) -> DataFrame:
    """Train on movies released before ``held_out_from`` and predict revenue for later ones.

    Only movies with a budget are used. Writes ``model``, ``predictions`` and ``errors`` (in log10
    dollars) to ``output``. Predictions are null if the training set is empty.
    """
    output = resolve_output_folder(spark, output, "revenue-model")
    movies = read_movies(spark, tables).filter(F.col("budget") > 0)
    log_revenue = log10("revenue")
    train_df = movies.filter(
        (F.col("release_date") < held_out_from) & (F.col("revenue") > 0)
    )
    test_df = movies.filter(F.col("release_date") >= held_out_from)
    baseline = train_df.agg(avg(log_revenue)).first()[0]
    if baseline is None:
        scored_df = test_df.withColumn("predicted_revenue", lit(None).cast("double"))
    else:
        examples = train_df.select(
            _build_features().alias("features"), log_revenue.alias("label")
        )
        model = LinearRegression(regParam=ridge, solver="normal").fit(examples)
        model.write().overwrite().save(f"{output}/model")
        scored_df = predict_revenue(model, test_df)
    scored_df = scored_df.select("id", "budget", "revenue", "predicted_revenue")
    return write_predictions(
        scored_df, output, log_revenue, log10("predicted_revenue"), baseline
    )


def predict_revenue(model: LinearRegressionModel, movies: DataFrame) -> DataFrame:
    """Add ``predicted_revenue`` in dollars; load a saved model with ``LinearRegressionModel``."""
    lower_bound, upper_bound = map(lit, _LOG_REVENUE_RANGE)
    revenue = F.pow(
        10.0, greatest(lower_bound, least(upper_bound, F.col("prediction")))
    )
    scored_df = model.transform(movies.withColumn("features", _build_features()))
    return scored_df.select(*movies.columns, revenue.alias("predicted_revenue"))


def _build_features() -> Column:
    """Build the feature vector, imputing numeric nulls as 0 and adding missing-value indicators."""
    log_budget = log10("budget")
    is_implausible = F.col("budget") < _MIN_PLAUSIBLE_BUDGET
    numeric_cols = [
        when(~is_implausible, log_budget),
        when(is_implausible, log_budget),
        F.col("vote_average"),
        *map(log1p, ("vote_count", "popularity", "runtime")),
    ]
    genre_buckets = transform(
        "genres.name", lambda name: pmod(F.hash(name), _GENRE_FLAGS)
    )
    indicator_cols = [
        *(col.isNull() for col in numeric_cols),
        F.col("belongs_to_collection").isNotNull(),
        *(array_contains(genre_buckets, bucket) for bucket in range(_GENRE_FLAGS)),
    ]
    features = [
        coalesce(col.cast("double"), lit(0.0)) for col in numeric_cols + indicator_cols
    ]
    return array_to_vector(array(features))
