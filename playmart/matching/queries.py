"""Entry points that run each catalog matcher on the history in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import best, fuzzy, learned
from playmart.sources.data_folder import DataFolder


def songplays_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play with its best catalog match, allowing for case and whitespace differences."""
    data = DataFolder(spark, data_dir)
    return best.find_best_matches(data.logs, data.catalog)


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest catalog entry within two edits of each misspelled artist and title."""
    data = DataFolder(spark, data_dir)
    return fuzzy.find_fuzzy_matches(data.logs, data.catalog)


def learned_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely catalog song for each unmatched artist and title, based on names and duration."""
    data = DataFolder(spark, data_dir)
    return learned.predict_matches(data.logs, data.catalog)
