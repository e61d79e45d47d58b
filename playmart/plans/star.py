"""Transformations that build the star schema from staged events and song records.

No data cleansing is applied. Dimensions are deduplicated on all columns, so a user seen at two levels
has two rows. The fact table joins plays to the raw catalog, so a song listed twice doubles its plays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    sequence,
    when,
)

from playmart.functions.events import SONG_KEY, is_complete_play, is_play, all_not_null
from playmart.functions.timeparts import (
    SECOND_MS,
    calendar_parts,
    truncated_div,
    to_utc_timestamp_ntz,
)
from playmart.operators.joins import fits_broadcast, skew_join
from playmart.operators.ranges import ROWS_PER_SORT, repartition_by_time_range
from playmart.schemas import (
    ARTISTS,
    LOG_LOADS,
    REJECTED_PLAYS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    Table,
)

# Hidden fact table columns that retain the artist and song of plays with no catalog match yet.
UNMATCHED_COLUMNS = ("unmatched_artist", "unmatched_song")
# Minimum staged events per fact table file before another core is used.
_MIN_EVENTS = 25_000


def users(logs: DataFrame) -> DataFrame:
    """Return each user's distinct name, gender and level combinations across all events, not just plays."""
    return logs.filter(all_not_null("user_id")).select(*USERS.columns).distinct()


def songs(catalog: DataFrame) -> DataFrame:
    """Return the distinct song rows with a non-null ``song_id``."""
    return catalog.filter(all_not_null("song_id")).select(*SONGS.columns).distinct()


def artists(catalog: DataFrame) -> DataFrame:
    """Return the distinct artist rows with a non-null ``artist_id``."""
    attributes = [
        col(f"artist_{name}").alias(name)
        for name in ("name", "location", "latitude", "longitude")
    ]
    return (
        catalog.filter(all_not_null("artist_id"))
        .select("artist_id", *attributes)
        .distinct()
    )


def time(logs: DataFrame) -> DataFrame:
    """Return the distinct play timestamps, at second precision, with their calendar parts."""
    start_times = (
        logs.filter(all_not_null("artist", "ts"))
        .select(to_utc_timestamp_ntz("ts").alias("start_time"))
        .distinct()
    )
    return start_times.withColumns(calendar_parts("start_time"))


def build_dimensions(logs: DataFrame, catalog: DataFrame) -> dict[Table, DataFrame]:
    """Return the four dimension tables in build order."""
    return {
        USERS: users(logs),
        SONGS: songs(catalog),
        ARTISTS: artists(catalog),
        TIME: time(logs),
    }


def build_catalog_lookup(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return catalog records with non-null join keys, renamed to ``artist`` and ``song`` to match the logs."""
    joinable = catalog.filter(all_not_null("artist_name", "title"))
    return joinable.select(
        col("artist_name").alias("artist"), col("title").alias("song"), *columns
    )


def count_catalog_matches(catalog: DataFrame) -> DataFrame:
    """Count the catalog records per artist and song as ``matches``."""
    return (
        build_catalog_lookup(catalog)
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("matches"))
    )


def select_fact_plays(
    logs: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the fact columns sourced from play events, plus artist, song and any columns in ``keep``.

    Plays with no timestamp or user are filtered out. With ``strict``, they are retained and fail the write.
    """
    plays = logs.filter(is_play() if strict else is_complete_play())
    return plays.select(
        to_utc_timestamp_ntz("ts").alias("start_time"),
        "user_id",
        "level",
        "session_id",
        "location",
        "user_agent",
        *SONG_KEY,
        *keep,
    )


def join_catalog(plays: DataFrame, catalog_lookup: DataFrame) -> DataFrame:
    """Left join plays to the output of ``build_catalog_lookup`` on exact artist and song.

    If the lookup is too large to broadcast, its duplicate rows are aggregated into a count before the
    shuffle and exploded again after the join.
    """
    if fits_broadcast(catalog_lookup):
        return skew_join(plays, catalog_lookup, SONG_KEY, "left")
    joined = skew_join(
        plays, catalog_lookup.groupBy(*catalog_lookup.columns).count(), SONG_KEY, "left"
    )
    copy_index = explode(sequence(lit(1), coalesce("count", lit(1))))
    return joined.withColumn("copy", copy_index).drop("count", "copy")


def with_catalog_ids(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace artist and song with catalog IDs, retaining the names of unmatched plays in ``UNMATCHED_COLUMNS``."""
    joined = join_catalog(
        plays,
        build_catalog_lookup(catalog, "song_id", "artist_id").withColumn(
            "listed", lit(True)
        ),
    )
    unmatched_exprs = {
        target: when(col("listed").isNull(), col(source))
        for target, source in zip(UNMATCHED_COLUMNS, SONG_KEY)
    }
    return joined.withColumns(unmatched_exprs).drop(*SONG_KEY, "listed")


def songplays(logs: DataFrame, catalog: DataFrame, strict: bool = False) -> DataFrame:
    """Build the songplays fact table. Its surrogate key is assigned on write."""
    return with_catalog_ids(select_fact_plays(logs, strict), catalog)


def arranged_songplays(
    logs: DataFrame, catalog: DataFrame, strict: bool = False, events: int | None = None
) -> DataFrame:
    """Build the fact table, range-partitioned by time.

    Partition boundaries are computed eagerly from the play timestamps, so the catalog join runs only once.

    Args:
        events: The row count of ``logs``, if known. Passing it avoids an extra count.
    """
    events = logs.count() if events is None else events
    parallelism = logs.sparkSession.sparkContext.defaultParallelism
    num_files = max(
        events // ROWS_PER_SORT + 1, min(events // _MIN_EVENTS, parallelism)
    )
    fact = with_catalog_ids(select_fact_plays(logs, strict, keep=["ts"]), catalog)
    return repartition_by_time_range(
        fact, truncated_div("ts", SECOND_MS), logs.filter(is_play()), num_files
    ).drop("ts")


def summarize_load(logs: DataFrame) -> DataFrame:
    """Return a load's ``log_loads`` row: event count, play count and timestamp range."""
    count_exprs = count("*").alias("events"), count("artist").alias("plays")
    return logs.agg(
        *count_exprs, F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def rejected_plays(logs: DataFrame) -> DataFrame:
    """Return the plays excluded from the fact table for a missing timestamp or user, with the ``reason``."""
    reasons = [
        when(col(name).isNull(), f"missing_{name}") for name in ("ts", "user_id")
    ]
    incomplete_plays = logs.filter(
        is_play() & (col("ts").isNull() | col("user_id").isNull())
    )
    return incomplete_plays.withColumn("reason", concat_ws(",", *reasons))


def build_derived_tables(
    logs: DataFrame, catalog: DataFrame, strict: bool = False
) -> dict[Table, DataFrame | Callable[[], DataFrame]]:
    """Return all tables derived from staging: the fact table, dimensions, rejected plays and load summary."""
    fact = {SONGPLAYS.as_arranged(): partial(arranged_songplays, logs, catalog, strict)}
    return (
        fact
        | build_dimensions(logs, catalog)
        | {REJECTED_PLAYS: rejected_plays(logs), LOG_LOADS: summarize_load(logs)}
    )
