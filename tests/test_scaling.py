"""Check that shuffle volume and per-task data size stay small as tables grow."""

import re

import pyarrow.parquet as pq
import pytest

from playmart.maintenance import dedupe, erasure, rematch
from playmart.matching import learned
from playmart.models import embeddings
from playmart.operators import joins, layout
from playmart.plans import builds, lifecycle, star
from playmart.quality import diff
from playmart.schemas import SONGPLAYS, STAGING_LOGS, Table
from playmart.scratch import materialize
from tests.builders import (
    make_catalog_df,
    list_input_files,
    make_logs_df,
    play,
    record,
    settings,
)
from tests.compare import assert_same_rows


def get_shuffle_keys(df):
    """Return the partitioning columns of each hash shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def test_distinct_count_does_not_shuffle_full_rows(spark, warehouse):
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a,1:b", "c"),
        ("a", "b,1:c"),
        (None, None),
        ("A", ""),
    ]
    rows = [
        (*pair, number)
        for pair in string_pairs
        for number in (0.0, -0.0, 0.1 + 0.2, 0.3, None)
    ]
    table = Table("odd", {"x": "string", "y": "string", "z": "double"})
    warehouse.insert(table, spark.createDataFrame(rows, table.ddl))
    counts = lifecycle._row_counts(warehouse, table, 2)
    assert [len(keys) for keys in get_shuffle_keys(counts)] == [1]
    assert_same_rows(counts.collect(), [("odd", 2, 40, 32)])


def test_embeddings_match_with_and_without_map_side_aggregation(spark, monkeypatch):
    logs = make_logs_df(
        spark, [play(n, song=song) for n, song in enumerate("abacadaebcfg")]
    )
    results = []
    for hub_links in (100, 3):
        monkeypatch.setattr(embeddings, "HUB_LINKS", hub_links)
        results.append(
            {
                row.song: row.vector
                for row in embeddings.train_song_embeddings(logs, 4, steps=1).collect()
            }
        )
    assert len(results[0]) == 7
    assert results[0] == {
        song: pytest.approx(vector, abs=1e-6) for song, vector in results[1].items()
    }


def test_erasure_and_repair_do_not_shuffle_unchanged_rows(
    spark, warehouse, monkeypatch
):
    logs = make_logs_df(
        spark,
        [
            play(1000),
            play(2000, song="Late"),
            play(3000, 2, page=erasure.CLOSE_ACCOUNT_PAGE),
        ],
    )
    warehouse.replace_all(
        {
            STAGING_LOGS: logs,
            SONGPLAYS: star.songplays(logs, make_catalog_df(spark, [record("S1")])),
        }
    )
    shuffled_counts = []
    original_ranges = layout.ranges
    monkeypatch.setattr(
        layout,
        "ranges",
        lambda df, order: shuffled_counts.append(df.count())
        or original_ranges(df, order),
    )
    erasure.erase_closed_users(warehouse)
    rematch.repair_unmatched(
        warehouse, make_catalog_df(spark, [record("S2", title="Late")])
    )
    assert shuffled_counts == [1]
    assert_same_rows(
        warehouse.read(SONGPLAYS).select("user_id", "song_id").collect(),
        [(1, "S1"), (1, "S2")],
    )


def test_find_new_rows_shuffles_by_session_and_preaggregates_only_skewed_sessions(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_GROUPING", 3000)
    df = spark.range(4000).selectExpr("nullif(id div 10, 7) AS session", "id")
    existing_df = df.filter("id % 2 = 0")
    expected = df.filter("id % 2 = 1").collect()
    skewed_df = df.union(spark.range(20_000).selectExpr("0L", "1L"))
    for incoming_df, expected_keys in (
        (df, [["session"]]),
        (skewed_df, [["session"], ["session", "id"]]),
    ):
        new_df = joins.find_new_rows(incoming_df, existing_df, together=["session"])
        assert get_shuffle_keys(new_df) == expected_keys
        assert_same_rows(new_df.collect(), expected)


def test_large_fact_table_is_split_into_more_files_to_bound_sort_size(spark, warehouse):
    logs = make_logs_df(spark, [play(n * 1000) for n in range(2100)])
    catalog = make_catalog_df(spark, [record("S1")] * 2000)
    builds.write_fact_in_time_ranges(warehouse, logs, catalog)
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in list_input_files(warehouse.read(SONGPLAYS))
    ]
    assert sum(rows_per_file) == 4_200_000 and max(rows_per_file) <= 1_000_000


def test_word_and_duration_blocking_do_not_materialize_song_structs(spark, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        learned,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    query_songs, catalog_songs = (
        materialize(
            learned._build_song_structs(
                spark.sql(f"SELECT 'Ada' artist, '{song}' song, 9D duration"), side
            )
        )
        for song, side in (("Echo Again", "ask"), ("Echo", "entry"))
    )
    for find_pairs in (learned._pair_by_shared_word, learned._pair_by_duration):
        assert find_pairs(query_songs, catalog_songs).distinct().count() == 1
    assert not {"ask", "entry"} & set(materialized_columns)


def test_diff_rows_shuffles_once_by_session(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_GROUPING", 300)
    old_df = spark.range(300).selectExpr(
        "nullif(id % 50, 0) AS user_id", "id + 1 AS session_id", "id"
    )
    changes = diff.diff_rows(
        old_df, old_df.filter("id > 0").union(old_df.filter("id = 1"))
    )
    assert get_shuffle_keys(changes) == [["user_id", "session_id"]]
    assert_same_rows(
        changes.collect(), [(None, 1, 0, 1, 0, "removed"), (1, 2, 1, 1, 2, "recounted")]
    )


def test_deduplication_partition_count_scales_with_input_size(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_GROUPING", 20)
    logs = make_logs_df(
        spark,
        [play(ts, user, item_in_session=0) for user in range(200) for ts in (5, 9)],
    )
    events = dedupe.deduplicate_events(logs)
    assert events.rdd.getNumPartitions() >= 20
    assert_same_rows(
        events.select("user_id", "ts", "copies").collect(),
        [(user, 5, 2) for user in range(200)],
    )


def test_fact_sort_uses_at_least_one_range_partition_per_million_events(spark):
    sparse_events = spark.range(40_000_000).selectExpr(
        "id AS ts", "if(id % 10000 = 0, 'Ada', NULL) AS artist", "1L AS user_id"
    )
    logs = sparse_events.unionByName(make_logs_df(spark, []), allowMissingColumns=True)
    assert (
        star.arranged_songplays(
            logs, make_catalog_df(spark, [record("S1")])
        ).rdd.getNumPartitions()
        >= 40
    )


def test_existing_rows_are_prefiltered_even_when_input_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    existing_df, incoming_df = (
        spark.range(*id_range).selectExpr("id div 10 AS x", "id")
        for id_range in ((50_000,), (49_900, 60_000))
    )
    shuffle_inputs = []
    original_spread = joins.spread_grouping
    monkeypatch.setattr(
        joins,
        "spread_grouping",
        lambda df, *args: shuffle_inputs.append(df) or original_spread(df, *args),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        new_df = joins.find_new_rows(incoming_df, existing_df, together=["x"])
        assert sorted(row.id for row in new_df.collect()) == list(range(50_000, 60_000))
        assert shuffle_inputs[0].count() < 11_000
