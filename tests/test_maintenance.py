"""Tests for the idempotency and failure recovery of the maintenance jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playmart.functions.timeparts import DAY_MS
from playmart.maintenance import (
    appends,
    dedupe,
    erasure,
    merges,
    rematch,
    restate,
    upserts,
)
from playmart.plans import star
from playmart.plans.refresh import refresh_warehouse
from playmart.schemas import (
    LOG_LOADS,
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_LOGS,
    STAGING_SONGS,
    USERS,
)
from playmart.sources.data_folder import DataFolder
from playmart.warehouse import get_draft_table
from tests.builders import (
    make_catalog_df,
    list_input_files,
    local_path,
    make_logs_df,
    play,
    record,
    write_delivery,
)
from tests.compare import assert_same_rows


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def inject_crash_before_write(monkeypatch, warehouse, table, part_number):
    original_write = warehouse.write_part

    def write_or_crash(target, target_number, df):
        if (target.name, target_number) == (table.name, part_number):
            monkeypatch.undo()
            raise SimulatedCrash
        original_write(target, target_number, df)

    monkeypatch.setattr(warehouse, "write_part", write_or_crash)


def test_merged_dimensions_match_full_rebuild(spark, warehouse):
    old = make_logs_df(
        spark, [play(1000, 1), play(2000, 2, level="free")]
    ), make_catalog_df(spark, [record("SO1")])
    new_logs = make_logs_df(spark, [play(1000, 1), play(3000, 2, level="paid")])
    new = new_logs, make_catalog_df(spark, [record("SO1"), record("SO2")])
    warehouse.replace_all(star.build_dimensions(*old))
    merges.merge_into_dimensions(warehouse, *new)
    assert {
        row.rows_added
        for row in merges.merge_into_dimensions(warehouse, *new).collect()
    } == {0}
    for table, rebuilt_df in star.build_dimensions(
        old[0].union(new[0]), old[1].union(new[1])
    ).items():
        assert_same_rows(warehouse.read(table).collect(), rebuilt_df.collect())


def test_interrupted_append_after_refresh_is_applied_exactly_once(
    spark, warehouse, monkeypatch, tmp_path
):
    refresh_warehouse(
        warehouse, *write_delivery(tmp_path, [record("SO1")], [play(1000), play(1000)])
    )
    catalog = warehouse.read(STAGING_SONGS)
    first_load = warehouse.read(SONGPLAYS).collect()
    new_logs = make_logs_df(spark, [play(1000), play(2000), play(2000), play(None)])

    inject_crash_before_write(monkeypatch, warehouse, SONGPLAYS, 2)
    with pytest.raises(SimulatedCrash):
        appends.append_events(warehouse, new_logs, catalog)
    appends.append_events(warehouse, new_logs, catalog)
    fact_rows = warehouse.read(SONGPLAYS).collect()
    appends.append_events(warehouse, new_logs, catalog)

    assert_same_rows(warehouse.read(SONGPLAYS).collect(), fact_rows)
    assert_same_rows(warehouse.read_part(SONGPLAYS, 1).collect(), first_load)
    assert len(fact_rows) == len({row.songplay_id for row in fact_rows}) == 3
    assert (
        warehouse.part_numbers(STAGING_LOGS)
        == warehouse.part_numbers(SONGPLAYS)
        == [1, 2]
    )
    assert [row.reason for row in warehouse.read(REJECTED_PLAYS).collect()] == [
        "missing_ts"
    ]


def test_append_after_fact_rebuild_creates_no_duplicates(spark, warehouse):
    catalog = make_catalog_df(spark, [record("SO1")])
    for ts in (1000, 2000):
        appends.append_events(warehouse, make_logs_df(spark, [play(ts)]), catalog)
    warehouse.replace(SONGPLAYS, star.songplays(warehouse.read(STAGING_LOGS), catalog))
    appends.append_events(warehouse, make_logs_df(spark, [play(3000)]), catalog)
    assert sorted(
        row.start_time.second for row in warehouse.read(SONGPLAYS).collect()
    ) == [1, 2, 3]


def test_empty_first_load_is_recorded(spark, warehouse):
    for events in ([], [play(1000), play(1000)]):
        appends.append_events(
            warehouse, make_logs_df(spark, events), make_catalog_df(spark, [])
        )
    assert [row.load_no for row in warehouse.read_numbered(SONGPLAYS).collect()] == [2]
    assert_same_rows(
        warehouse.read_numbered(LOG_LOADS).select("load_no", "events").collect(),
        [(1, 0), (2, 1)],
    )


def test_late_event_does_not_overwrite_newer_record(spark, warehouse):
    upserts.upsert_users(
        warehouse,
        make_logs_df(spark, [play(5, user, level="paid") for user in (1, 2, 3)]),
    )
    new_logs = make_logs_df(
        spark,
        [play(4, 1, level="free"), play(6, 2), play(6, 3, level="paid"), play(1, 4)],
    )
    expected = [(1, "paid", 5), (2, None, 6), (3, "paid", 6), (4, None, 1)]
    for actions in (
        ["unchanged", "updated", "unchanged", "inserted"],
        ["unchanged"] * 4,
    ):
        users_df = upserts.upsert_users(warehouse, new_logs).select(
            "user_id", "level", "last_ts", "action"
        )
        assert_same_rows(
            users_df.collect(),
            [(*row, action) for row, action in zip(expected, actions)],
        )


def test_failed_song_upsert_leaves_table_unchanged(spark, warehouse):
    before = upserts.upsert_song_records(
        warehouse, make_catalog_df(spark, [record("SO1", year=2001)])
    ).collect()
    updates_df = make_catalog_df(spark, [record("SO1")])
    with pytest.raises(Exception, match="disk full"):
        upserts.upsert_song_records(
            warehouse,
            updates_df.withColumn("year", expr("int(raise_error('disk full'))")),
        )
    assert warehouse.read(upserts.CURRENT_SONGS).collect() == before
    for action in ("updated", "unchanged"):
        assert upserts.upsert_song_records(warehouse, updates_df).select(
            "year", "action"
        ).collect() == [(None, action)]


def test_interrupted_repair_does_not_lose_or_duplicate_plays(
    spark, warehouse, monkeypatch
):
    catalog = make_catalog_df(spark, [record(None)])
    for titles in (["Echo", "Late"], ["Later"]):
        appends.append_events(
            warehouse,
            make_logs_df(
                spark, [play(1, song=title, location=title) for title in titles]
            ),
            catalog,
        )
    matched_rows = warehouse.read(SONGPLAYS).filter("location = 'Echo'").collect()
    new_catalog = make_catalog_df(
        spark, [record("SO1"), record("SO2", title="Late"), record("SO2", title="Late")]
    )
    original_insert = warehouse.insert

    def insert_then_crash(table, df):
        original_insert(table, df)
        monkeypatch.undo()
        raise SimulatedCrash

    def read_songplays():
        return warehouse.read(SONGPLAYS).select("location", "song_id").collect()

    monkeypatch.setattr(warehouse, "insert", insert_then_crash)
    with pytest.raises(SimulatedCrash):
        rematch.repair_unmatched(warehouse, new_catalog)
    assert_same_rows(
        read_songplays(), [("Echo", None), ("Late", None), ("Later", None)]
    )
    assert rematch.repair_unmatched(warehouse, new_catalog).count() == 2
    files = list_input_files(warehouse.read(SONGPLAYS))
    assert rematch.repair_unmatched(warehouse, new_catalog).isEmpty()
    assert list_input_files(warehouse.read(SONGPLAYS)) == files
    assert_same_rows(
        read_songplays(),
        [("Echo", None), ("Late", "SO2"), ("Late", "SO2"), ("Later", None)],
    )

    appends.append_events(warehouse, make_logs_df(spark, [play(2), play(3)]), catalog)
    assert len({row.songplay_id for row in warehouse.read(SONGPLAYS).collect()}) == 6
    assert (
        rematch.repair_unmatched(
            warehouse, make_catalog_df(spark, [record("SO3", title="Later")])
        ).count()
        == 1
    )
    repaired_rows = [("Late", "SO2"), ("Late", "SO2"), ("Later", "SO3")]
    assert_same_rows(
        read_songplays(), [("Echo", None), *repaired_rows, (None, None), (None, None)]
    )
    assert (
        warehouse.read(SONGPLAYS).filter("location = 'Echo'").collect() == matched_rows
    )


def test_only_partitions_with_new_plays_are_rewritten(spark, warehouse):
    existing_logs = make_logs_df(spark, [play(day * DAY_MS) for day in range(3)])
    new_logs = make_logs_df(spark, [play(0), play(DAY_MS + 1, 2), play(9 * DAY_MS)])
    restate.write_daily_plays(warehouse, existing_logs)
    for expected in (["play_date=1970-01-02", "play_date=1970-01-10"], []):
        files_before = list_input_files(warehouse.read(restate.DAILY_PLAYS))
        days = (
            restate.restate_days(warehouse, existing_logs, new_logs)
            .orderBy("play_date")
            .collect()
        )
        files_after = list_input_files(warehouse.read(restate.DAILY_PLAYS))
        assert [
            file.parent.name for file in files_after if file not in files_before
        ] == expected
        assert [
            f"play_date={day.play_date}" for day in days if day.rewritten
        ] == expected
        assert [day.plays_after for day in days] == [1, 2, 1, 1]


def test_erasure_removes_closed_users_from_all_data_files(spark, warehouse):
    close_event = {"user_id": 1, "page": "Close Account", "ts": 2000}
    logs = make_logs_df(
        spark,
        [
            play(1000, 1),
            close_event,
            play(3000, 1),
            play(None, 1),
            play(4000, 2),
            play(5000, None),
        ],
    )
    fact_df = star.songplays(logs, make_catalog_df(spark, [record("SO1")]))
    tables = {
        STAGING_LOGS: logs,
        USERS: star.users(logs),
        SONGPLAYS: fact_df,
        REJECTED_PLAYS: star.rejected_plays(logs),
    }
    warehouse.replace_all(tables)
    warehouse.store("clean_logs", dedupe.deduplicate_events(logs))
    warehouse.insert(get_draft_table(USERS.named("never_published")), star.users(logs))
    retained_rows = warehouse.read(SONGPLAYS).filter("user_id = 2").collect()

    erasure.erase_closed_users(warehouse)
    files = [
        file
        for file in local_path(warehouse.location).rglob("*.parquet")
        if file.parent.name != "erased_users"
    ]
    assert {
        user
        for file in files
        for user in pq.ParquetFile(file).read()["user_id"].to_pylist()
    } == {2, None}
    assert warehouse.read(SONGPLAYS).collect() == retained_rows


def test_second_deduplication_finds_no_duplicates(spark, rough_data):
    logs = DataFolder(spark, rough_data).logs
    deduplicated_logs = dedupe.deduplicate_events(logs)
    assert deduplicated_logs.agg(F.sum("copies")).first()[0] == logs.count()
    assert dedupe.deduplicate_events(deduplicated_logs).filter("copies > 1").isEmpty()
