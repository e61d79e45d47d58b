"""Check the query plan properties that the core jobs rely on to scale."""

import re

import pytest

from playmart.matching.fuzzy import edit_distance_join
from playmart.plans import loads, star
from playmart.reports import queries
from playmart.schemas import STAGING_LOGS
from playmart.scratch import materialize
from playmart.sources.data_folder import DataFolder
from playmart.sources.records import select_valid_rows
from tests.builders import settings


@pytest.fixture
def data(spark, small_data):
    return DataFolder(spark, small_data)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_each_record_is_parsed_once_in_the_jvm(spark, data, plan_of):
    plan = plan_of(
        star.users(
            select_valid_rows(
                loads.parse_logs(spark, data.log_files, data.log_paths), STAGING_LOGS
            )
        )
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_songplays_uses_column_pruning_filter_pushdown_and_broadcast_join(
    data, plan_of
):
    plan = plan_of(star.songplays(data.logs, data.catalog))
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        8,
        4,
    ]
    assert (
        "PushedFilters: [IsNotNull(artist), IsNotNull(ts), IsNotNull(user_id)]" in plan
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_catalog_uses_salted_join_instead_of_broadcast(
    data, plan_of, no_broadcast
):
    plan = plan_of(star.songplays(data.logs, data.catalog))
    assert len(re.findall(r"hashpartitioning\(artist#\d+, song#\d+, _salt", plan)) == 2


def test_edit_distance_join_does_not_broadcast_exploded_probes(spark, data, plan_of):
    logged_songs = materialize(data.logs.select("artist", "song").distinct())
    catalog_songs = data.catalog.select("artist_name", "title")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        matches = edit_distance_join(
            logged_songs, ("artist", "song"), catalog_songs, ("artist_name", "title"), 2
        )
        matches.collect()
    assert "BroadcastHashJoin Inner" not in plan_of(matches)


def test_top_songs_avoids_global_sort(spark, small_data, plan_of):
    plan = plan_of(queries.top_played_songs(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_data, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        queries.next_song_suggestions(spark, small_data)
    )
