"""End-to-end tests from JSON input to the star schema and reports, using synthetic data and hand-computed results."""

from datetime import datetime

import pytest

from playmart import Warehouse, refresh_warehouse, standard_reports
from playmart.__main__ import main
from playmart.errors import BadRecordError, MissingTableError, RequiredValueError
from playmart.plans import star
from playmart.plans.refresh import REFRESHED_TABLES, table_counts
from playmart.reports.standard import expected_rows_per_song, top_songs
from playmart.schemas import (
    ARTISTS,
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_LOGS,
    TIME,
    USERS,
    quarantine_of,
)
from tests.builders import make_catalog_df, make_logs_df, play, record, write_delivery
from tests.compare import assert_same_rows

SONGS = [
    record("SO1", "Ada Lane", "Blue Hour", artist_location="Oslo"),
    record("SO1", "Ada Lane", "Blue Hour", artist_location="Oslo"),
    record("SO2", "Ada Lane", "Night Bus", artist_location="Bergen", year=0),
    record("SO3", "The Kites", "Blue Hour", artist_id="AR2", artist_location=""),
    record(
        "SO4", "The Kites", "Echo", artist_id="AR2", artist_location="", duration=100.0
    ),
    record(
        "SO5",
        "The Kites",
        "Echo",
        artist_id="AR2",
        artist_location="",
        duration=130.0,
        extra="ignored",
    ),
    record(None, "Solo", "Demo", artist_id="AR3"),
    record("SO6", "Nobody", "Orphan", artist_id=None),
]
EVENTS = [
    play(1541289600999, "1", "Ada Lane", "Blue Hour", session_id=10, level="free"),
    play(1541289600001, 1, "The Kites", "Blue Hour", session_id=11, level="paid"),
    play(1541289600001, 1, "The Kites", "Blue Hour", session_id=11, level="paid"),
    play(
        1546214400000, 2, "The Kites", "Echo", session_id=20, level="free", length=100.0
    ),
    play(1609459200500, 2, "ada lane", "Blue Hour", session_id=21, level="free"),
    play(1582977599999, 2, "Solo", "Demo", session_id=22, level="free"),
    play(
        1541894399999, 2, "Nobody", "Orphan", session_id=23, level="free", page="Home"
    ),
    play(1710037800000, 2, "Ada Lane", None, session_id=24, level="free"),
    {"ts": 1541300000000, "user_id": 3, "level": "free"},
    {"ts": 1541300001000, "user_id": "", "level": "free"},
]
EXPECTED_COUNTS = [
    ("staging_songs", 8, None),
    ("staging_logs", 10, None),
    ("users", 4, 3),
    ("songs", 6, 6),
    ("artists", 4, 3),
    ("time", 6, 6),
    ("songplays", 10, 10),
]


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("delivery"), SONGS, EVENTS)


@pytest.fixture(scope="module")
def built(spark, delivery):
    warehouse = Warehouse.temporary(spark)
    assert_same_rows(
        refresh_warehouse(warehouse, *delivery, strict=True).collect(), EXPECTED_COUNTS
    )
    return warehouse


def get_table_names(warehouse):
    return {
        row.tableName
        for row in warehouse.spark.sql(f"SHOW TABLES IN {warehouse.database}").collect()
    }


def test_songplays_fans_out_per_exact_catalog_match(built):
    expected = (
        [(10, "SO1", "AR1")] * 2
        + [(11, "SO3", "AR2")] * 2
        + [(20, "SO4", "AR2"), (20, "SO5", "AR2")]
    )
    expected += [
        (21, None, None),
        (22, None, "AR3"),
        (23, "SO6", None),
        (24, None, None),
    ]
    assert_same_rows(
        built.read(SONGPLAYS).select("session_id", "song_id", "artist_id").collect(),
        expected,
    )


def test_time_dimension_uses_utc_iso_weeks_and_sunday_as_zero(built):
    expected = [
        (datetime(2018, 11, 4), 0, 4, 44, 11, 2018, 0),
        (datetime(2018, 11, 10, 23, 59, 59), 23, 10, 45, 11, 2018, 6),
        (datetime(2018, 12, 31), 0, 31, 1, 12, 2018, 1),
        (datetime(2020, 2, 29, 11, 59, 59), 11, 29, 9, 2, 2020, 6),
        (datetime(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
        (datetime(2024, 3, 10, 2, 30), 2, 10, 10, 3, 2024, 0),
    ]
    assert_same_rows(built.read(TIME).collect(), expected)


def test_dimensions_keep_all_distinct_rows_per_key(built):
    users = built.read(USERS).select("user_id", "level").collect()
    assert_same_rows(users, [(1, "free"), (1, "paid"), (2, "free"), (3, "free")])
    artists = built.read(ARTISTS).select("artist_id", "location").collect()
    assert_same_rows(
        artists, [("AR1", "Oslo"), ("AR1", "Bergen"), ("AR2", ""), ("AR3", None)]
    )


def test_reports_are_ordered_by_rank(built):
    assert standard_reports(built).collect() == [
        ("top_songs", 1, "Blue Hour", "Ada Lane", 4),
        ("top_songs", 2, "Blue Hour", "The Kites", 2),
        ("top_songs", 3, "Echo", "The Kites", 2),
        ("user_levels", 1, "free", None, 3),
        ("user_levels", 2, "paid", None, 1),
    ]


def test_top_songs_breaks_ties_at_cutoff_by_ascending_title(spark):
    titles = list("kjihgfedcba")
    catalog = make_catalog_df(spark, [record(title, title=title) for title in titles])
    counts = expected_rows_per_song(
        make_logs_df(spark, [play(1, song=title) for title in [*titles, "k"]]), catalog
    )
    report = top_songs(counts, star.songs(catalog), star.artists(catalog))
    assert "".join(row.song_title for row in report.collect()) == "kabcdefghi"


def test_refresh_is_idempotent(built, delivery):
    assert_same_rows(refresh_warehouse(built, *delivery).collect(), EXPECTED_COUNTS)
    assert get_table_names(built) == {table.name for table in REFRESHED_TABLES}


@pytest.mark.parametrize(
    ("event", "error", "message"),
    [
        ("{broken", BadRecordError, "line 2: malformed"),
        (play(1, None), RequiredValueError, "user_id"),
    ],
)
def test_failed_refresh_preserves_existing_tables(
    built, tmp_path, event, error, message
):
    with pytest.raises(error, match=message):
        refresh_warehouse(
            built, *write_delivery(tmp_path, SONGS[:1], [play(1), event]), strict=True
        )
    assert [
        built.read(table).count() for table in (STAGING_LOGS, USERS, SONGPLAYS)
    ] == [10, 4, 10]
    assert get_table_names(built) == {table.name for table in REFRESHED_TABLES}


def test_bad_records_and_incomplete_plays_are_quarantined(warehouse, tmp_path):
    events = [play(1), "{broken", play(1, None), play(None), play(None, None)]
    refresh_warehouse(warehouse, *write_delivery(tmp_path, SONGS[:1], events))
    assert warehouse.read(SONGPLAYS).count() == 1
    assert warehouse.read(quarantine_of(STAGING_LOGS)).select(
        "line_no", "reason"
    ).collect() == [(2, "malformed")]
    reasons = sorted(row.reason for row in warehouse.read(REJECTED_PLAYS).collect())
    assert reasons == ["missing_ts", "missing_ts,missing_user_id", "missing_user_id"]


def test_reports_raise_when_warehouse_is_not_built(warehouse):
    with pytest.raises(MissingTableError, match="songplays has not been built"):
        standard_reports(warehouse)


def test_cli_refresh_append_and_reports_commands(spark, delivery, tmp_path, capsys):
    songs, logs, paths = delivery
    database_args = ["--database", "from_command_line"]
    input_args = ["--songs", songs, "--logs", logs, "--paths", paths]
    assert (
        main(["refresh", *input_args, *database_args, "--location", str(tmp_path)]) == 0
    )
    assert "Blue Hour" in capsys.readouterr().out
    assert (tmp_path / "songplays").is_dir()

    assert main(["append", *input_args, *database_args]) == 0
    assert_same_rows(
        table_counts(Warehouse(spark, database_args[1])).collect(), EXPECTED_COUNTS
    )

    assert main(["reports", *database_args]) == 0
    assert main(["reports", "--database", "never_built"]) == 1
    assert "has not been built" in capsys.readouterr().err


def test_cli_lists_and_runs_builtin_queries(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "users_per_level" in capsys.readouterr().out
    assert (
        main(
            ["query", "top_played_songs", small_data, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
