"""Entry points that run each approximate query on the historical data in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.sketches import durations, heavy, listeners, lookalikes
from playmart.sources.data_folder import DataFolder
from playmart.warehouse import Warehouse


def approx_listener_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches in a temporary warehouse, and estimate listeners and songs per period from them."""
    warehouse = Warehouse.temporary(spark)
    listeners.write_daily_sketches(warehouse, DataFolder(spark, data_dir).logs)
    return listeners.period_estimates(warehouse)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of session duration per week."""
    return durations.weekly_session_quantiles(DataFolder(spark, data_dir).logs)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs, using a threshold of 1/500 of a month's plays."""
    return heavy.monthly_heavy_hitters(DataFolder(spark, data_dir).logs)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts whose artist sets have a Jaccard similarity of at least 0.5."""
    return lookalikes.similar_listeners(DataFolder(spark, data_dir).logs)
