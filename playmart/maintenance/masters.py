"""Build one master record per artist, so that ``artist_id`` is a unique key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, nullif, struct, when

from playmart.functions.events import all_not_null
from playmart.functions.places import is_valid_coordinate


def artist_masters(catalog: DataFrame) -> DataFrame:
    """Return each artist's most frequent name, location and coordinate pair, chosen independently.

    Every catalog record counts once. Empty strings and invalid coordinates are ignored, and ties go to the
    smallest value. All three attributes are counted in a single pass over the catalog.
    """
    latitude = col("artist_latitude")
    longitude = col("artist_longitude")
    candidates = catalog.filter(all_not_null("artist_id")).select(
        "artist_id",
        nullif("artist_name", lit("")).alias("name"),
        nullif("artist_location", lit("")).alias("location"),
        when(
            is_valid_coordinate(latitude, longitude), struct(latitude, longitude)
        ).alias("home"),
    )
    attributes = ["name", "location", "home"]
    value_counts = candidates.groupingSets(
        [["artist_id", column] for column in attributes], "artist_id", *attributes
    ).agg(count("*").alias("votes"), (grouping("name") == 0).alias("on_name"))
    return value_counts.groupBy("artist_id").agg(
        _majority_value("name").alias("name"),
        _majority_value("location").alias("location"),
        _majority_value("home")["artist_latitude"].alias("latitude"),
        _majority_value("home")["artist_longitude"].alias("longitude"),
        F.sum(when(col("on_name"), col("votes"))).alias("records"),
        count("name").alias("name_variants"),
    )


def _majority_value(column: str) -> Column:
    return F.min(
        when(all_not_null(column), struct((-col("votes")).alias("rank"), column))
    )[column]
