"""Tests for maintenance, compaction and load retraction on the songplays fact table, and for table diffs."""

import math
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from playmart import refresh_warehouse, run_upkeep, standard_reports
from playmart.errors import SchemaMismatchError, UnbalancedLoadError, UnknownLoadError
from playmart.maintenance import compaction
from playmart.maintenance.appends import append_events
from playmart.maintenance.erasure import CLOSE_ACCOUNT_PAGE
from playmart.maintenance.merges import insert_dimension_rows
from playmart.maintenance.retraction import retract_load
from playmart.plans import star
from playmart.quality.diff import diff_tables
from playmart.schemas import (
    SONGPLAYS,
    STAGING_LOGS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from tests.builders import (
    make_catalog_df,
    list_input_files,
    make_logs_df,
    play,
    record,
    write_delivery,
)
from tests.compare import assert_same_rows


def collect_tables(warehouse, tables=WAREHOUSE_TABLES):
    return {
        table.name: sorted(warehouse.read(table).collect(), key=repr)
        for table in tables
    }


def load_batches(spark, warehouse, *batches):
    for events in batches:
        insert_dimension_rows(warehouse, make_logs_df(spark, events))
        append_events(
            warehouse,
            make_logs_df(spark, events),
            make_catalog_df(spark, [record("SO1")]),
            keep_repeats=True,
        )


def test_user_erasure_persists_and_reports_reflect_late_arriving_songs(
    spark, warehouse, tmp_path
):
    plays = [play(1000, 1), play(2000, 2), play(3000, 2, song="Late"), play(4000, 3)]
    history = [*plays, {"user_id": 1, "page": CLOSE_ACCOUNT_PAGE}]
    refresh_warehouse(
        warehouse, *write_delivery(tmp_path / "1", [record("SO1")], history)
    )
    unchanged_rows = (
        warehouse.read(SONGPLAYS).filter("second(start_time) = 2").collect()
    )
    events = [
        *plays,
        play(5000, 1),
        play(6000, 2, song="Late"),
        {"user_id": 3, "page": CLOSE_ACCOUNT_PAGE},
    ]
    delivery = write_delivery(tmp_path / "2", [record("SO2", title="Late")], events)

    run_upkeep(warehouse, *delivery)
    assert standard_reports(warehouse).select("label", "total").collect() == [
        ("Late", 2),
        ("Echo", 1),
        (None, 1),
    ]
    snapshot = collect_tables(warehouse)
    assert {
        row.user_id
        for name in ("staging_logs", "users", "songplays")
        for row in snapshot[name]
    } == {2}
    assert [row.start_time.second for row in snapshot["time"]] == [1, 2, 3, 4, 6]
    assert (
        set(unchanged_rows) < set(snapshot["songplays"])
        and len({row.songplay_id for row in snapshot["songplays"]}) == 3
    )

    assert {row.rows_added for row in run_upkeep(warehouse, *delivery).collect()} == {0}
    assert collect_tables(warehouse) == snapshot
    refresh_warehouse(
        warehouse, *write_delivery(tmp_path / "3", [record("SO1")], plays)
    )
    assert {row.user_id for row in warehouse.read(STAGING_LOGS).collect()} == {2}


def test_compaction_preserves_rows_and_keys_and_keeps_files_on_failure(
    spark, warehouse, monkeypatch
):
    second_batch = [play(n * 3000) for n in range(30)] + [play(0)] * 30
    load_batches(spark, warehouse, [play(n * 2000) for n in range(60)], second_batch)
    snapshot = collect_tables(warehouse, [SONGPLAYS])
    old_files = list_input_files(warehouse.read(SONGPLAYS))
    with monkeypatch.context() as patch, pytest.raises(UnbalancedLoadError):
        patch.setattr(
            compaction,
            "disjoint_time_ranges",
            lambda df, *_: df.fillna("changed", ["level"]),
        )
        compaction.compact_fact(warehouse)
    assert list_input_files(warehouse.read(SONGPLAYS)) == old_files

    for target_rows in (11, 25):
        compaction.compact_fact(warehouse, rows_per_file=target_rows)
        times_by_file = [
            pq.read_table(file)["start_time"].to_pylist()
            for file in list_input_files(warehouse.read(SONGPLAYS))
        ]
        assert 1 < len(times_by_file) <= math.ceil(120 / target_rows) and all(
            times == sorted(times) for times in times_by_file
        )
        assert all(earlier[-1] < later[0] for earlier, later in pairwise(times_by_file))
        assert all(
            len(times) - times.count(times[-1]) < target_rows for times in times_by_file
        )
        assert collect_tables(warehouse, [SONGPLAYS]) == snapshot
    assert not any(file.exists() for file in old_files)
    numbered_df = compaction.fact_with_file_numbers(warehouse).select(
        "file_no", "start_time"
    )
    assert_same_rows(
        numbered_df.collect(),
        [
            (file_no, time)
            for file_no, times in enumerate(times_by_file, 1)
            for time in times
        ],
    )

    load_batches(spark, warehouse, [play(1), play(2)])
    assert len({row.songplay_id for row in warehouse.read(SONGPLAYS).collect()}) == 122
    retract_load(warehouse, 2)
    assert (
        warehouse.read(SONGPLAYS).count() == warehouse.read(STAGING_LOGS).count() == 62
    )


def test_retraction_preserves_other_loads_when_retried_after_failure(
    spark, warehouse, monkeypatch
):
    first_batch = [play(-500, 1)]
    last_batch = [play(2000, 2, level="free"), play(3999, None)]
    bad_batch = [
        play(500, 1),
        play(2000, 2, level="free"),
        play(3000, 2, level="paid"),
        play(9000, 3),
        play(None, 4),
    ]
    load_batches(spark, warehouse, first_batch, bad_batch, last_batch)
    expected_songplays = (
        warehouse.read_part(SONGPLAYS, 1)
        .union(warehouse.read_part(SONGPLAYS, 3))
        .collect()
    )

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "replace", raise_disk_full)
        retract_load(warehouse, 2)
    remaining_df = make_logs_df(spark, first_batch + last_batch)
    for _ in range(2):
        retract_load(warehouse, 2)
        for table, expected_df in {
            STAGING_LOGS: remaining_df,
            USERS: star.users(remaining_df),
            TIME: star.time(remaining_df),
        }.items():
            assert_same_rows(warehouse.read(table).collect(), expected_df.collect())
        assert_same_rows(warehouse.read(SONGPLAYS).collect(), expected_songplays)
    with pytest.raises(UnknownLoadError):
        retract_load(warehouse, 4)


def test_diff_tables_compares_multisets_excluding_ignored_columns(spark, warehouse):
    old_table = Table("old", {"id": "bigint", "text": "string"})
    new_table = Table("new", {"text": "string", "id": "int"})
    values_by_table = {
        old_table: "(1, 'same'), (2, 'gone'), (3, NULL)",
        new_table: "(7, 'same'), (8, 'new'), (9, NULL), (9, NULL)",
    }
    warehouse.replace_all(
        {
            table: spark.sql(f"VALUES {rows} AS t(id, text)")
            for table, rows in values_by_table.items()
        }
    )
    expected = [
        ("gone", 1, 0, "removed"),
        ("new", 0, 1, "added"),
        (None, 1, 2, "recounted"),
    ]
    assert_same_rows(
        diff_tables(warehouse, old_table, new_table, ignore=["id"]).collect(), expected
    )
    assert diff_tables(warehouse, new_table, new_table).isEmpty()
    with pytest.raises(SchemaMismatchError, match="id bigint, id int"):
        diff_tables(warehouse, old_table, new_table)
