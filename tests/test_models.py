"""Tests for the prediction models: holdout accuracy, data leakage and scoring from a saved model."""

import json
import math
from datetime import date

import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, log10, when, year

from reelstream.plans.catalogue.rating_model import RatingModel, rating_prediction
from reelstream.plans.catalogue.revenue_model import predict_revenue, revenue_prediction
from reelstream.sources.tables import read_table
from tests.building import make_named_entities, write_tables
from tests.comparing import assert_rows, data_folder, collect_rows, run_sql

NEW_YEAR_2023 = 1672531200


def rmse(pairs):
    return math.sqrt(
        sum((actual - predicted) ** 2 for actual, predicted in pairs) / len(pairs)
    )


def assert_error_report(output, pairs, baseline, at_most):
    model_rmse = rmse(pairs)
    baseline_rmse = rmse([(actual, baseline) for actual, _ in pairs])
    assert model_rmse <= at_most * baseline_rmse
    assert json.loads((output / "errors.json").read_text()) == pytest.approx(
        {
            "held_out_rows": len(pairs),
            "model_rmse": model_rmse,
            "baseline_rmse": baseline_rmse,
        }
    )


def test_rating_model_beats_mean_baseline(spark, tmp_path):
    input_dir = data_folder("sf0.01")
    predictions_df = rating_prediction(spark, input_dir, str(tmp_path))
    train_filter = f"COLUMNS(*) IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rated_at < {NEW_YEAR_2023}"
    [(mean,)] = collect_rows(
        run_sql(f"SELECT avg(rating) FROM ratings WHERE {train_filter}", input_dir)
    )
    assert_error_report(
        tmp_path,
        collect_rows(predictions_df.select("actual", "predicted")),
        mean,
        at_most=0.9,
    )
    loaded_model = RatingModel.load(spark, f"{tmp_path}/model")
    assert_rows(loaded_model.score(predictions_df.drop("predicted")), predictions_df)


def test_training_excludes_holdout_and_invalid_ratings(spark, tmp_path):
    invalid = [(1, 1, 10.0, 0), (None, 1, 1.0, 0), (1, None, 1.0, 0), (1, 1, 1.0, None)]
    holdout = [(1, 1, 1.0), (1, 1, 1.0), (1, 1, 2.5), (8, 9, 5.0), (7, 7, 0.0)]
    ratings = [
        (1, 1, 4.0, NEW_YEAR_2023 - 1),
        *invalid,
        *((*r, NEW_YEAR_2023) for r in holdout),
    ]
    predictions_df = rating_prediction(spark, write_tables(tmp_path, ratings=ratings))
    assert_rows(predictions_df, [(1, 1, 1.5, 4.0), (8, 9, 5.0, 4.0)])


def test_revenue_model_beats_mean_baseline(spark, tmp_path):
    input_dir = data_folder("sf0.1")
    predictions_df = revenue_prediction(spark, input_dir, str(tmp_path))
    train_source = (
        "movies_metadata WHERE budget > 0 AND revenue > 0 AND year(release_date) < 2018"
    )
    [(mean,)] = collect_rows(
        run_sql(f"SELECT avg(log10(revenue)) FROM {train_source}", input_dir)
    )
    labelled_df = predictions_df.filter("revenue > 0")
    log_revenue_df = labelled_df.select(log10("revenue"), log10("predicted_revenue"))
    assert_error_report(tmp_path, collect_rows(log_revenue_df), mean, at_most=0.8)

    movies_df = read_table(spark, input_dir, "movies_metadata")
    expected_df = predictions_df.select("id", "predicted_revenue")
    loaded_model = LinearRegressionModel.load(f"{tmp_path}/model")
    rescored_df = predict_revenue(
        loaded_model, movies_df.join(predictions_df, "id", "left_semi")
    )
    assert_rows(rescored_df.select(expected_df.columns), expected_df)
    masked_df = movies_df.withColumn(
        "revenue", when(year("release_date") < 2018, col("revenue"))
    )
    retrained_df = revenue_prediction(spark, {"movies_metadata": masked_df})
    assert_rows(retrained_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize(("old_revenue", "predicted"), [(1000, 1000.0), (0, None)])
def test_predictions_include_every_recent_movie_with_a_budget(
    spark, tmp_path, old_revenue, predicted
):
    recent = {"release_date": date(2018, 1, 1), "budget": 3}
    movies = [
        {
            "id": 1,
            "release_date": date(2017, 12, 31),
            "budget": 10**6,
            "revenue": old_revenue,
        },
        {"id": 2, **recent},
        {
            "id": 3,
            **recent,
            "revenue": 0,
            "popularity": -5.0,
            "genres": [None, *make_named_entities("new")],
        },
        {"id": 4, **recent, "budget": 0},
        {"id": 5, "budget": 3},
    ]
    predictions_df = revenue_prediction(
        spark, write_tables(tmp_path, movies_metadata=movies)
    )
    assert_rows(predictions_df, [(2, 3, None, predicted), (3, 3, 0, predicted)])
