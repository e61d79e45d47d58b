"""Song and artist ranking reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    row_number,
    struct,
)

from playmart.functions.events import SONG_KEY, all_not_null
from playmart.functions.timeparts import week_start
from playmart.operators.joins import SkewedKeys, skew_join
from playmart.operators.ranking import top_per_group
from playmart.scratch import materialize


def weekly_chart(logs: DataFrame, size: int = 20) -> DataFrame:
    """Return each week's most played songs, with their previous week's position and weeks on the chart.

    Ties are broken by listener count descending, then by artist and title ascending.
    """
    weekly_counts = materialize(
        logs.filter(all_not_null(*SONG_KEY, "ts"))
        .groupBy(week_start("ts").alias("week_start"), *SONG_KEY)
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    chart = materialize(
        top_per_group(
            weekly_counts,
            ["week_start"],
            [desc("plays"), desc("listeners"), *SONG_KEY],
            size,
        )
    )
    weeks_on_chart = (
        row_number()
        .over(Window.partitionBy(*SONG_KEY).orderBy("week_start"))
        .alias("weeks_on_chart")
    )
    return chart.join(
        _previous_positions(chart, weekly_counts), ["week_start", *SONG_KEY], "left"
    ).select(
        "week_start",
        "position",
        *SONG_KEY,
        "plays",
        "listeners",
        "previous_position",
        weeks_on_chart,
    )


def _previous_positions(chart: DataFrame, weekly_counts: DataFrame) -> DataFrame:
    """Return each chart entry's rank in the previous week, even if it was below the chart cutoff.

    Ranking all of a week's songs would sort the week in a single task. Instead, compare every song with
    the few entries of the next week's chart and count the songs ranked at or above each entry.
    """
    sort_key = struct(
        (-col("plays")).alias("plays"),
        (-col("listeners")).alias("listeners"),
        *SONG_KEY,
    )
    previous_keys = chart.select(
        date_sub("week_start", 7).alias("week_start"), *SONG_KEY
    )
    previous_counts = weekly_counts.join(
        previous_keys, ["week_start", *SONG_KEY], "left_semi"
    )
    entries_by_week = materialize(
        previous_counts.groupBy("week_start").agg(
            collect_list(sort_key).alias("entries")
        )
    )
    return (
        skew_join(weekly_counts, entries_by_week, ["week_start"])
        .select(
            "week_start", sort_key.alias("standing"), explode("entries").alias("entry")
        )
        .filter(col("standing") <= col("entry"))
        .groupBy(
            date_add("week_start", 7).alias("week_start"), "entry.artist", "entry.song"
        )
        .agg(count("*").alias("previous_position"))
    )


def local_favourites(logs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each location's top artists by listeners. ``lift`` is local play share divided by global play share."""
    local_counts = materialize(
        logs.filter(all_not_null("artist", "location", "user_id"))
        .groupBy("location", "artist")
        .agg(count_distinct("user_id").alias("listeners"), count("*").alias("plays"))
    )
    top_artists = top_per_group(
        local_counts, ["location"], [desc("listeners"), desc("plays"), "artist"], top_n
    )
    with_location_plays = top_artists.join(
        local_counts.groupBy("location").agg(F.sum("plays").alias("location_plays")),
        "location",
    )
    artist_plays = local_counts.groupBy("artist").agg(
        F.sum("plays").alias("artist_plays")
    )
    global_share = col("artist_plays") / local_counts.agg(F.sum("plays")).scalar()
    lift = col("plays") / col("location_plays") / global_share
    with_artist_plays = SkewedKeys(top_artists, ["artist"]).join(
        with_location_plays, artist_plays
    )
    return with_artist_plays.select(
        "location", "position", "artist", "listeners", "plays", lift.alias("lift")
    )
