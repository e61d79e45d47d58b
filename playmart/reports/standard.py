"""The two standard reports, used to sanity-check a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
)

from playmart.functions.events import SONG_KEY, is_complete_play, all_not_null
from playmart.operators.joins import SkewedKeys, union_all
from playmart.plans.star import build_catalog_lookup
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, USERS
from playmart.warehouse import Warehouse

_ID_COLUMNS = ("song_id", "artist_id")


def fact_rows_per_song(songplays: DataFrame) -> DataFrame:
    """Return the stored fact table's ``play_count`` per song id and artist id, excluding unmatched plays."""
    return (
        songplays.filter(all_not_null(*_ID_COLUMNS))
        .groupBy(*_ID_COLUMNS)
        .agg(count("*").alias("play_count"))
    )


def expected_rows_per_song(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the result of ``fact_rows_per_song`` from staging data, without building the fact table.

    Plays and catalog records are aggregated before the join, so a heavily played song is a single row in it.
    """
    play_counts = (
        logs.filter(is_complete_play())
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("plays"))
    )
    record_counts = (
        build_catalog_lookup(catalog, *_ID_COLUMNS)
        .filter(all_not_null(*_ID_COLUMNS))
        .groupBy(*SONG_KEY, *_ID_COLUMNS)
        .agg(count("*").alias("records"))
    )
    matched_counts = SkewedKeys(build_catalog_lookup(catalog), SONG_KEY).join(
        record_counts, play_counts
    )
    return matched_counts.groupBy(*_ID_COLUMNS).agg(
        F.sum(col("plays") * col("records")).alias("play_count")
    )


def song_play_counts(
    play_counts: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Compute the star join's row count per title and artist name from fact counts per song id and artist id.

    Duplicate dimension keys multiply the count, just as they would fan out the join. Different ids
    with the same title and artist name are grouped together.
    """
    titles = songs.groupBy("song_id", col("title").alias("song_title")).agg(
        count("*").alias("song_rows")
    )
    names = artists.groupBy("artist_id", col("name").alias("artist_name")).agg(
        count("*").alias("artist_rows")
    )
    # The play counts have about one row per song, so their skewed keys can be detected from the songs dimension.
    with_titles = SkewedKeys(songs, ["song_id"]).join(play_counts, titles)
    with_names = SkewedKeys(songs, ["artist_id"]).join(with_titles, names)
    joined_row_count = col("play_count") * col("song_rows") * col("artist_rows")
    return with_names.groupBy("song_title", "artist_name").agg(
        F.sum(joined_row_count).alias("play_count")
    )


def top_songs(
    play_counts: DataFrame, songs: DataFrame, artists: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most played songs, ordered by rank. Ties are broken by title, then artist name, ascending."""
    order_by = [
        desc("play_count"),
        asc_nulls_last("song_title"),
        asc_nulls_last("artist_name"),
    ]
    return song_play_counts(play_counts, songs, artists).orderBy(*order_by).limit(top_n)


def level_counts(users: DataFrame) -> DataFrame:
    """Count users per subscription level, largest first. A user counts under every level they have held."""
    counts = users.groupBy("level").agg(count_distinct("user_id").alias("user_count"))
    return counts.orderBy(desc("user_count"), asc_nulls_last("level"))


def standard_reports(warehouse: Warehouse) -> DataFrame:
    """Union both reports, reading only the stored star schema. Raises ``MissingTableError`` if it is not built."""
    songplays, songs, artists, users = (
        warehouse.read(table) for table in (SONGPLAYS, SONGS, ARTISTS, USERS)
    )
    reports = {
        "top_songs": top_songs(fact_rows_per_song(songplays), songs, artists).toDF(
            "label", "artist_name", "total"
        ),
        "user_levels": level_counts(users).toDF("label", "total"),
    }
    combined_reports = union_all(
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    order_by = [desc("total"), asc_nulls_last("label"), asc_nulls_last("artist_name")]
    position = (
        row_number()
        .over(Window.partitionBy("report").orderBy(*order_by))
        .alias("position")
    )
    return combined_reports.select(
        "report", position, "label", "artist_name", "total"
    ).orderBy("report", "position")
