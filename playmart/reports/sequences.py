"""Reports that depend on the order of events within a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    try_divide,
    when,
)

from playmart.functions.events import SESSION_KEY, SONG_KEY, is_play, all_not_null
from playmart.functions.ordering import nulls_last
from playmart.functions.timeparts import HOUR_MS, floor_div
from playmart.operators.ordered import SlicedWindow
from playmart.operators.ranking import exact_median, top_per_group
from playmart.scratch import materialize

SKIP_THRESHOLD_MS = 30_000


def plays_with_next(logs: DataFrame) -> DataFrame:
    """Return deduplicated plays with the ``next_ts``, ``next_artist`` and ``next_song`` in the same session.

    Plays are ordered by time, item number, artist and song, nulls last. Sessions are sorted in hourly
    slices, and skewed hours are split further, so a large session never ends up in a single task.
    """
    plays = logs.filter(all_not_null(*SESSION_KEY, "ts", "artist")).select(
        *SESSION_KEY, "ts", "item_in_session", *SONG_KEY
    )
    plays = plays.withColumns(
        {"no_item": col("item_in_session").isNull(), "no_song": col("song").isNull()}
    )
    order_by = ["ts", "no_item", "item_in_session", "artist", "no_song", "song"]
    with_next = SlicedWindow(
        SESSION_KEY, order_by, floor_div("ts", HOUR_MS), bursts_of=plays
    ).with_next(plays.distinct())
    return with_next.select(
        "ts",
        *SONG_KEY,
        *(col(f"next.{name}").alias(f"next_{name}") for name in ("ts", *SONG_KEY)),
    )


def song_transitions(logs: DataFrame) -> DataFrame:
    """Count ``transitions`` between consecutive songs, excluding null titles and self-transitions."""
    is_different_song = (col("artist") != col("next_artist")) | (
        col("song") != col("next_song")
    )
    transitions = plays_with_next(logs).filter(
        all_not_null("song", "next_song") & is_different_song
    )
    return transitions.groupBy(*SONG_KEY, "next_artist", "next_song").agg(
        count("*").alias("transitions")
    )


def next_songs(logs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each song's most frequent next songs, with ``probability`` computed over all of its transitions."""
    transitions = materialize(song_transitions(logs))
    totals = transitions.groupBy(*SONG_KEY).agg(F.sum("transitions").alias("total"))
    top_transitions = top_per_group(
        transitions, SONG_KEY, [desc("transitions"), "next_artist", "next_song"], top_n
    )
    probability = (col("transitions") / col("total")).alias("probability")
    with_totals = top_transitions.join(totals, list(SONG_KEY))
    return with_totals.select(
        *SONG_KEY, "position", "next_artist", "next_song", "transitions", probability
    )


def skip_rates(logs: DataFrame, threshold_ms: int = SKIP_THRESHOLD_MS) -> DataFrame:
    """Return each song's skip rate and the exact median gap to the next play in the session.

    A skip is a gap shorter than ``threshold_ms``. A session's last play has no gap and is excluded from ``measured``.
    """
    gap = (col("next_ts") - col("ts")).alias("gap")
    gaps = materialize(
        plays_with_next(logs).select(struct(*SONG_KEY).alias("track"), gap)
    )
    counts = gaps.groupBy("track").agg(
        count("*").alias("plays"),
        count("gap").alias("measured"),
        count_if(col("gap") < threshold_ms).alias("skips"),
    )
    return counts.join(exact_median(gaps, "track", "gap"), "track", "left").select(
        "track.*",
        "plays",
        "measured",
        "skips",
        try_divide("skips", "measured").alias("skip_rate"),
        col("median").alias("median_gap_ms"),
    )


def feedback_by_song(logs: DataFrame) -> DataFrame:
    """Count likes, dislikes and distinct voters per song.

    Vote events carry no song, so each is attributed to the most recent play in its session. Ties on
    timestamp are broken by artist and song ascending. Votes before any play are dropped.
    Events are pre-aggregated per millisecond, which bounds the row count in each hourly slice of a session.
    """
    events = logs.filter(
        all_not_null(*SESSION_KEY, "ts")
        & (is_play() | col("page").isin("Like", "Dislike"))
    )
    events_by_ts = events.groupBy(*SESSION_KEY, "ts").agg(
        F.min(when(is_play(), nulls_last(*SONG_KEY))).alias("play"),
        _has_vote("Like").alias("liked"),
        _has_vote("Dislike").alias("disliked"),
    )
    attributed_events = SlicedWindow(
        SESSION_KEY, ["ts"], floor_div("ts", HOUR_MS)
    ).fill_forward(events_by_ts, "play")
    votes = attributed_events.filter(
        all_not_null("play") & (col("liked") | col("disliked"))
    )
    return votes.groupBy("play.artist", "play.song").agg(
        count_if("liked").alias("likes"),
        count_if("disliked").alias("dislikes"),
        count_distinct("user_id").alias("voters"),
    )


def _has_vote(page: str) -> Column:
    return bool_or(~is_play() & col("page").eqNullSafe(page))
