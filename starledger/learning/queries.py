"""Predefined queries for the ML models. The default cutoff dates hold out the most recent months as a test set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.defaults import AS_OF
from starledger.learning.dormancy import predict_dormancy
from starledger.learning.forecast import forecast_stars
from starledger.learning.languages import infer_languages
from starledger.learning.segments import segment_repositories
from starledger.models.queries import current_state, monthly_rows, staged_rows


def star_growth_forecast(
    spark: SparkSession, data_dir: str, last_month: date = date(2026, 3, 1)
) -> DataFrame:
    """Return each repository's forecast and actual stars for the month after `last_month`."""
    return forecast_stars(monthly_rows(spark, data_dir), last_month)


def dormancy_prediction(
    spark: SparkSession, data_dir: str, last_month: date = date(2026, 1, 1)
) -> DataFrame:
    """Return each repository's probability of no push in the three months after `last_month`, and the outcome."""
    return predict_dormancy(monthly_rows(spark, data_dir), last_month)


def language_inference(
    spark: SparkSession, data_dir: str, known_before: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict the language of new or unlabeled repositories from their topics."""
    return infer_languages(staged_rows(spark, data_dir), known_before)


def repo_segments(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Cluster repositories into six segments by popularity and activity."""
    return segment_repositories(current_state(spark, data_dir), as_of)
