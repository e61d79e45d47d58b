"""Entry points that train each model on the event history in a data folder.

Predictions are backtests: they are trained on events before a cutoff date and can be evaluated against later ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.models import (
    anomalies,
    embeddings,
    forecast,
    outcomes,
    recommend,
    segments,
)
from playmart.sources.data_folder import DataFolder

FOUR_WEEK_CUT = date(2020, 3, 2)
ONE_WEEK_CUT = date(2020, 3, 23)


def recommend_artists(
    spark: SparkSession, data_dir: str, cut: date = FOUR_WEEK_CUT
) -> DataFrame:
    """Recommend ten artists to each user that they had not played before the cutoff."""
    return recommend.artist_recommendations(DataFolder(spark, data_dir).logs, cut)


def predict_churn(
    spark: SparkSession, data_dir: str, cut: date = FOUR_WEEK_CUT
) -> DataFrame:
    """Return each active user's churn probability and actual outcome for the four weeks from the cutoff."""
    return outcomes.churn_probabilities(DataFolder(spark, data_dir).logs, cut)


def predict_upgrade(
    spark: SparkSession, data_dir: str, cut: date = FOUR_WEEK_CUT
) -> DataFrame:
    """Return each free user's upgrade probability and actual outcome for the four weeks from the cutoff."""
    return outcomes.upgrade_probabilities(DataFolder(spark, data_dir).logs, cut)


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cut: date = ONE_WEEK_CUT
) -> DataFrame:
    """Return forecast and actual plays per location for each hour of the week from the cutoff."""
    return forecast.hourly_forecast(DataFolder(spark, data_dir).logs, cut)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day at which they listen."""
    return segments.time_of_day_segments(DataFolder(spark, data_dir).logs)


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train song embeddings from play sequences, for radio and similarity search."""
    return embeddings.train_song_embeddings(DataFolder(spark, data_dir).logs)


def flag_abnormal_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every listener and flag outliers with a reason."""
    return anomalies.score_account_anomalies(DataFolder(spark, data_dir).logs)
