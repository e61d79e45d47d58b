"""Catalog usage reports. Unlike in the fact table, duplicate catalog records never inflate play counts here."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    when,
)

from playmart.functions.events import SONG_KEY, is_paid, all_not_null
from playmart.functions.places import floor_to_grid, is_valid_coordinate
from playmart.functions.timeparts import epoch_day, truncated_div
from playmart.operators.joins import skew_join
from playmart.plans.star import build_catalog_lookup


def artist_scorecards(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return song, play and listener counts for every artist id, including artists with no plays.

    A returning listener played the artist on at least two UTC days.
    """
    valid_catalog = catalog.filter(all_not_null("artist_id"))
    plays = logs.filter(all_not_null(*SONG_KEY)).select(
        *SONG_KEY, "user_id", "level", "ts"
    )
    listener_stats = (
        skew_join(
            plays, build_catalog_lookup(valid_catalog, "artist_id").distinct(), SONG_KEY
        )
        .groupBy("artist_id", "user_id")
        .agg(
            count("*").alias("plays"),
            count_if(is_paid()).alias("paid_plays"),
            (epoch_day(F.min("ts")) < epoch_day(F.max("ts"))).alias("returned"),
            F.max("ts").alias("last_ts"),
        )
    )
    count_exprs = {
        "plays": F.sum("plays"),
        "paid_plays": F.sum("paid_plays"),
        "listeners": count("user_id"),
        "returning_listeners": count_if(all_not_null("user_id") & col("returned")),
    }
    audience_stats = listener_stats.groupBy("artist_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("last_ts").alias("last_ts"),
    )
    song_counts = valid_catalog.groupBy("artist_id").agg(
        count_distinct("song_id").alias("songs")
    )
    return song_counts.join(audience_stats, "artist_id", "left").fillna(
        0, list(count_exprs)
    )


def decade_coverage(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count songs, played songs, plays, and the fewest songs that cover 80% of plays, per release decade.

    Songs are grouped by play count before sorting. P total plays allow fewer than sqrt(2P) + 1 distinct
    play counts, so each decade's window partition stays small regardless of how many songs it has.
    """
    valid_catalog = catalog.filter(all_not_null("song_id"))
    year = F.min(when(col("year") > 0, col("year")))
    songs = valid_catalog.groupBy("song_id").agg((year - year % 10).alias("decade"))
    play_counts = logs.filter(all_not_null(*SONG_KEY)).groupBy(*SONG_KEY).count()
    matched_counts = skew_join(
        build_catalog_lookup(valid_catalog, "song_id").distinct(), play_counts, SONG_KEY
    )
    counts_by_song_id = matched_counts.groupBy("song_id").agg(
        F.sum("count").alias("each")
    )
    songs = songs.join(counts_by_song_id, "song_id", "left").fillna(0, ["each"])
    histogram = songs.groupBy("decade", "each").agg(
        count("*").alias("songs"), F.sum("each").alias("plays")
    )

    decade_window = Window.partitionBy("decade")
    preceding_plays = F.sum("plays").over(decade_window.orderBy(desc("each"))) - col(
        "plays"
    )
    target_plays = truncated_div(F.sum("plays").over(decade_window) * 4 + 4, 5)
    shortfall = col("lacking")
    song_plays = col("each")
    songs_needed = when(
        shortfall > 0,
        least("songs", truncated_div(shortfall + song_plays - 1, song_plays)),
    ).otherwise(0)
    return (
        histogram.withColumn("lacking", target_plays - preceding_plays)
        .groupBy("decade")
        .agg(
            F.sum("songs").alias("songs"),
            F.sum(when(song_plays > 0, col("songs")).otherwise(0)).alias(
                "played_songs"
            ),
            F.sum("plays").alias("plays"),
            F.sum(songs_needed).alias("songs_for_80_percent"),
        )
    )


def origin_map(logs: DataFrame, catalog: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Count artists, plays and listeners per artist location grid cell. An artist counts in each of their cells."""
    latitude = col("artist_latitude")
    longitude = col("artist_longitude")
    cell_cols = {
        "cell_latitude": floor_to_grid(latitude, cell_degrees),
        "cell_longitude": floor_to_grid(longitude, cell_degrees),
    }
    gridded_catalog = catalog.filter(
        all_not_null("artist_id") & is_valid_coordinate(latitude, longitude)
    ).withColumns(cell_cols)
    plays = logs.filter(all_not_null(*SONG_KEY)).select(*SONG_KEY, "user_id")
    audience_stats = (
        skew_join(
            plays,
            build_catalog_lookup(gridded_catalog, *cell_cols).distinct(),
            SONG_KEY,
        )
        .groupBy(*cell_cols)
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    artist_counts = gridded_catalog.groupBy(*cell_cols).agg(
        count_distinct("artist_id").alias("artists")
    )
    return artist_counts.join(audience_stats, list(cell_cols), "left").fillna(
        0, ["plays", "listeners"]
    )
