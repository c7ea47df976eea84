"""Shared helpers for supervised models: train/test split, persistence and evaluation metrics."""

import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hiretide.errors import MissingInputError
from hiretide.sources.exports import write_json_lines
from hiretide.sources.files import Location
from hiretide.sources.scratch import materialize_and_count

log = logging.getLogger(__name__)

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ScoringResult:
    """A model's predictions for all rows, and its metrics on the held-out test set."""

    rows: DataFrame
    quality: Row


def split_by_digest(digest_column: str, is_labelled: str) -> str:
    """Build the `split` expression, holding out the 25% of labelled rows with hex prefix 0 to 3."""
    return f"""CASE WHEN NOT ({is_labelled}) THEN 'unlabelled'
                    WHEN {digest_column} RLIKE '^[0-3]' THEN 'test' ELSE 'train' END AS split"""


def fit_and_save(
    feature_stages: list[Transformer],
    estimator: Estimator,
    train_df: DataFrame,
    folder: str,
) -> None:
    """Fit a model and save it with its feature stages to a new folder."""
    features_df, row_count = materialize_and_count(
        PipelineModel(feature_stages)
        .transform(train_df)
        .selectExpr("features", "label")
    )
    # Each iteration runs one task per partition, so coalesce small datasets to limit overhead.
    model = estimator.fit(features_df.coalesce(row_count // _ROWS_PER_TASK + 1))
    PipelineModel([*feature_stages, model]).save(f"{folder}/model")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the model that `fit_and_save` saved to `folder`."""
    if not Location(spark, f"{folder}/model/stages").exists():
        raise MissingInputError(f"there is no such model at {folder}")
    return PipelineModel.load(f"{folder}/model")


def fit_binary_classifier(
    feature_stages: list[Transformer],
    estimator: Estimator,
    train_df: DataFrame,
    folder: str,
) -> None:
    """Fit a classifier on a 0/1 `label` and save it to a new folder.

    If the training data lacks either class, save a constant model instead: the positive rate, or
    0.5 if there is no data.
    """
    ((positive_rate,),) = train_df.selectExpr("avg(label)").collect()
    if positive_rate in (None, 0, 1):
        rate_file = Location(train_df.sparkSession, f"{folder}/model/rate")
        rate_file.create_text(str(0.5 if positive_rate is None else positive_rate))
    else:
        fit_and_save(feature_stages, estimator, train_df, folder)


def is_constant_model(spark: SparkSession, folder: str) -> bool:
    """Return whether `fit_binary_classifier` saved a constant rate instead of a fitted model."""
    return Location(spark, f"{folder}/model/rate").exists()


def with_probability(df: DataFrame, folder: str) -> DataFrame:
    """Add the positive-class `probability` using a model saved by `fit_binary_classifier`."""
    if is_constant_model(df.sparkSession, folder):
        rate_file = Location(df.sparkSession, f"{folder}/model/rate")
        return df.withColumn("probability", F.lit(float(rate_file.read_text())))
    predictions = load_model(df.sparkSession, folder).transform(df)
    return predictions.withColumn("probability", vector_to_array("probability")[1])


def report_metrics(metrics: DataFrame, folder: str) -> Row:
    """Write a single row of metrics alongside the saved model, then log and return it."""
    write_json_lines(metrics, f"{folder}/quality")
    (metrics_row,) = metrics.sparkSession.read.json(
        f"{folder}/quality", metrics.schema
    ).collect()
    log.info("held-out quality of the model at %s: %s", folder, metrics_row.asDict())
    return metrics_row
