"""Find plays that the exact-match catalog join leaves unmatched or overcounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when

from playmart.functions.events import SONG_KEY, is_complete_play, is_play, all_not_null
from playmart.functions.text import normalize_text
from playmart.operators.joins import SkewedKeys
from playmart.plans import star
from playmart.reports.standard import expected_rows_per_song, song_play_counts
from playmart.scratch import materialize


def find_unmatched_plays(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays and listeners for each artist and song missing from the catalog, with the likely ``cause``.

    The cause is the first that applies: ``no_title``; ``spelling`` if only case or whitespace differs;
    ``unknown_song`` if the artist is in the catalog; otherwise ``unknown_artist``.
    """
    song_stats = logs.filter(is_play()).groupBy(*SONG_KEY)
    song_stats = song_stats.agg(
        count("*").alias("plays"), count_distinct("user_id").alias("listeners")
    )
    unmatched = song_stats.join(
        star.build_catalog_lookup(catalog).distinct(), list(SONG_KEY), "left_anti"
    )
    unmatched = materialize(
        unmatched.withColumns(
            {
                "folded_artist": normalize_text("artist"),
                "folded_song": normalize_text("song"),
            }
        )
    )

    normalized_catalog = catalog.select(
        normalize_text("artist_name").alias("folded_artist"),
        normalize_text("title").alias("folded_song"),
    )
    catalog_songs = normalized_catalog.distinct().withColumn("song_listed", lit(True))
    catalog_artists = (
        normalized_catalog.select("folded_artist")
        .distinct()
        .withColumn("artist_listed", lit(True))
    )
    with_song_match = unmatched.join(
        catalog_songs, ["folded_artist", "folded_song"], "left"
    )
    with_artist_match = SkewedKeys(unmatched, ["folded_artist"]).join(
        with_song_match, catalog_artists, "left"
    )
    cause = (
        when(col("song").isNull() | (col("song") == ""), "no_title")
        .when(col("song_listed"), "spelling")
        .when(col("artist_listed"), "unknown_song")
        .otherwise("unknown_artist")
    )
    return with_artist_match.select(
        *SONG_KEY, "plays", "listeners", cause.alias("cause")
    )


def find_overcounted_songs(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of the full most-played report that are inflated by duplicate catalog and dimension rows."""
    reported_counts = song_play_counts(
        expected_rows_per_song(logs, catalog),
        star.songs(catalog),
        star.artists(catalog),
    )
    logged_counts = (
        logs.filter(is_complete_play() & all_not_null("song"))
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("logged_count"))
        .withColumnsRenamed({"song": "song_title", "artist": "artist_name"})
    )
    return (
        reported_counts.withColumnRenamed("play_count", "reported_count")
        .join(logged_counts, ["song_title", "artist_name"], "left")
        .fillna(0, ["logged_count"])
        .withColumn("excess", col("reported_count") - col("logged_count"))
        .filter(col("excess") > 0)
    )
