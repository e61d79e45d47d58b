"""Match each play to one catalog record, normalizing case and whitespace and ranking by duration.

The ``ask`` column is the match query: a distinct combination of artist, song and played length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from playmart.functions.events import SONG_KEY, is_complete_play, all_not_null
from playmart.functions.text import normalize_text
from playmart.operators.joins import SkewedKeys, skew_join, union_all
from playmart.operators.ordered import SlicedWindow
from playmart.operators.ranking import min_row_per_key
from playmart.plans.star import build_catalog_lookup
from playmart.scratch import materialize

CANDIDATE_THRESHOLD = 32
_ID_COLUMNS = ("song_id", "artist_id")


def find_best_matches(
    logs: DataFrame, catalog: DataFrame, crowd: int = CANDIDATE_THRESHOLD
) -> DataFrame:
    """Return exactly one row per play that has a timestamp and user, with its best match's ids and ``match_kind``.

    Candidates have a song id and match the play's artist and title after normalizing case and whitespace. ``exact``
    matches rank above normalized (``folded``) ones; ties go to the duration nearest the played length, then the lowest
    ids. Each query is resolved once, regardless of play count. It is compared with every candidate if there are
    at most ``crowd``; otherwise its nearest candidates are found by sorting.
    """
    plays = logs.filter(is_complete_play()).select(
        "ts", "user_id", "session_id", struct(*SONG_KEY, "length").alias("ask")
    )
    queries = materialize(
        plays.select("ask")
        .distinct()
        .select("ask", *_match_keys("ask.artist", "ask.song"))
    )
    records = build_catalog_lookup(
        catalog.filter(all_not_null("song_id")), "duration", *_ID_COLUMNS
    )
    records = materialize(
        records.select(*_match_keys(*SONG_KEY), "duration", *_ID_COLUMNS)
    )

    hot_keys = materialize(
        records.groupBy("folded").count().filter(col("count") > crowd).select("folded")
    )
    if hot_keys.isEmpty():
        candidates = _compare_candidates(queries, records)
    else:
        record_skew = SkewedKeys(records, ["folded"])
        hot_key_inputs = skew_join(
            queries, hot_keys, ["folded"], "left_semi"
        ), record_skew.join(records, hot_keys, "left_semi")
        pairwise_candidates = _compare_candidates(
            queries, record_skew.join(records, hot_keys, "left_anti")
        )
        candidates = union_all(
            [
                pairwise_candidates,
                _find_nearest_by_duration(*hot_key_inputs),
                _find_min_id_records(*hot_key_inputs),
            ]
        )

    candidates = candidates.withColumn(
        "difference", F.abs(col("duration") - col("ask.length"))
    )
    best_matches = materialize(
        min_row_per_key(candidates, ["ask"], ["match_kind", "difference", *_ID_COLUMNS])
    )
    matched = skew_join(plays, best_matches, ["ask"], "left").fillna(
        "none", ["match_kind"]
    )
    return matched.select(
        "ts",
        "user_id",
        "session_id",
        "ask.artist",
        "ask.song",
        *_ID_COLUMNS,
        "match_kind",
    )


def _match_keys(artist_col: str, song_col: str) -> list[Column]:
    """Build the join key for each match kind. The kind names sort alphabetically in order of preference."""
    return [
        array(artist_col, song_col).alias("exact"),
        array(normalize_text(artist_col), normalize_text(song_col)).alias("folded"),
    ]


def _compare_candidates(queries: DataFrame, records: DataFrame) -> DataFrame:
    match_kind = (
        when(col("exact") == col("listed"), "exact")
        .otherwise("folded")
        .alias("match_kind")
    )
    pairs = skew_join(queries, records.withColumnRenamed("exact", "listed"), ["folded"])
    return pairs.select("ask", match_kind, "duration", *_ID_COLUMNS)


def _find_nearest_by_duration(queries: DataFrame, records: DataFrame) -> DataFrame:
    """Use an as-of join to find the nearest record below and above the played length, per query and match kind."""
    partition_cols = ["match_kind", "name", "direction"]
    record_points = min_row_per_key(
        _explode_sort_directions(records, "duration"),
        [*partition_cols, "point"],
        _ID_COLUMNS,
    )
    record = struct(
        try_divide("point", "direction").alias("duration"), *_ID_COLUMNS
    ).alias("record")
    query_points = _explode_sort_directions(queries, "ask.length").select(
        *partition_cols, "point", "ask"
    )
    points = union_all(
        [record_points.select(*partition_cols, "point", record), query_points]
    )
    # Catalog records have a null ``ask``, so they sort before a query at the same point.
    window = SlicedWindow(partition_cols, ["point", "ask"], rint("point"))
    return (
        window.fill_forward(points, "record")
        .filter(all_not_null("ask", "record"))
        .select("ask", "match_kind", "record.*")
    )


def _find_min_id_records(queries: DataFrame, records: DataFrame) -> DataFrame:
    """Return the lowest-id record per query and match kind, the fallback when no duration difference is known."""
    join_keys = ["match_kind", "name"]
    min_id_records = materialize(
        min_row_per_key(_explode_match_kinds(records), join_keys, _ID_COLUMNS)
    )
    return skew_join(_explode_match_kinds(queries), min_id_records, join_keys).select(
        "ask", "match_kind", *_ID_COLUMNS
    )


def _explode_match_kinds(df: DataFrame) -> DataFrame:
    keys_by_kind = create_map(lit("exact"), "exact", lit("folded"), "folded")
    return df.select("*", explode(keys_by_kind).alias("match_kind", "name"))


def _explode_sort_directions(df: DataFrame, duration_col: str) -> DataFrame:
    """Explode each row into two per match kind, with sort keys for ascending and descending duration."""
    exploded = _explode_match_kinds(df).withColumn("direction", explode(lit([1, -1])))
    return exploded.withColumn("point", col("direction") * col(duration_col)).filter(
        all_not_null("point")
    )
