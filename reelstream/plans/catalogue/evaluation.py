"""Write a model's predictions and held-out error metrics."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, sqrt

from reelstream.sources import files
from reelstream.sources.tables import replace_table

logger = logging.getLogger(__name__)


def write_predictions(
    scored_df: DataFrame,
    output: str,
    label: Column,
    prediction: Column,
    baseline: float | None,
) -> DataFrame:
    """Write and return the ``predictions`` table, and save its error metrics to ``errors.json``.

    The metrics compare the model's RMSE with that of a constant ``baseline`` prediction, over
    the rows with a non-null label.
    """

    def rmse(predicted: Column) -> Column:
        return sqrt(avg(F.pow(predicted - label, 2)))

    observation = Observation()
    observed_df = scored_df.observe(
        observation,
        count(label).alias("held_out_rows"),
        rmse(prediction).alias("model_rmse"),
        rmse(lit(baseline).cast("double")).alias("baseline_rmse"),
    )
    predictions_df = replace_table(observed_df, output, "predictions")
    files.write_json(scored_df.sparkSession, f"{output}/errors.json", observation.get)
    logger.info("Held-out errors in %s: %s", output, observation.get)
    return predictions_df
