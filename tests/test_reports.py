"""Test report edge cases using synthetic events and hand-computed results."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql.functions import spark_partition_id

from playmart.functions.timeparts import DAY_MS, HOUR_MS, WEEK_MS, midnight_ms
from playmart.quality.keys import key_coverage
from playmart.quality.lateness import lateness_by_day
from playmart.reports import audience, charts, sequences, sessions
from playmart.schemas import SONGS
from tests.builders import make_logs_df, play, settings
from tests.compare import assert_same_rows

MONDAY = date(2020, 1, 6)
START_MS = midnight_ms(MONDAY)


def day(offset):
    return MONDAY + timedelta(offset)


def session(user_id, session_id, start_offset_ms, end_offset_ms, location=None):
    return [
        play(START_MS + ms, user_id, session_id=session_id, location=location)
        for ms in (start_offset_ms, end_offset_ms)
    ]


def test_retention_cohorts_and_weeks_start_at_monday_midnight(spark):
    events = [
        play(START_MS + WEEK_MS - 1, 1, registration=START_MS),
        play(START_MS + WEEK_MS, 1),
        play(START_MS + WEEK_MS + 1, 1),
    ]
    events += [
        {"user_id": 2, "registration": START_MS + WEEK_MS - 1, "ts": START_MS},
        play(START_MS - 1, 2),
    ]
    events += [
        play(START_MS, 3, registration=START_MS - 1),
        play(START_MS, 3, registration=START_MS),
        play(START_MS, 4),
    ]
    expected = [(day(0), 0, 2, 1, 0.5), (day(0), 1, 2, 1, 0.5), (day(-7), 1, 1, 1, 1.0)]
    assert_same_rows(
        audience.weekly_retention(make_logs_df(spark, events)).collect(), expected
    )


def test_funnel_allows_equal_timestamps_and_has_inclusive_14_day_window(spark):
    window_ms = 14 * DAY_MS
    step_offsets = {
        1: (0, 0, 0),
        2: (0, 5, window_ms),
        3: (0, 5, window_ms + 1),
        4: (0, window_ms + 1, window_ms + 2),
    }
    step_offsets |= {5: (9, 8, 10), 6: (0, 9, 8)}
    events = [
        {"user_id": user, "page": page, "ts": START_MS + ms}
        for user, offsets in step_offsets.items()
        for page, ms in [
            *zip(("Plans", "Checkout", "Upgrade"), offsets),
            ("Plans", WEEK_MS),
        ]
    ]
    assert audience.weekly_upgrade_funnel(make_logs_df(spark, events)).collect() == [
        (MONDAY, 6, 4, 2, 168.0)
    ]


def test_daily_level_uses_latest_event_and_forward_fills_inactive_days(spark):
    events = [
        play(START_MS, 1, level="paid"),
        play(START_MS + DAY_MS - 1, 1, level="free"),
        play(START_MS + DAY_MS, 1),
    ]
    events += [
        play(START_MS + 2 * DAY_MS, 1, level="paid"),
        play(START_MS, 2, level="free"),
        play(START_MS, 2, level="paid"),
    ]
    expected = [(day(0), "free", 1, 1, 0), (day(0), "paid", 1, 1, 0)]
    expected += [(day(1), "free", 1, 0, 0), (day(1), "paid", 1, 0, 0)]
    expected += [(day(2), "free", 0, 0, 1), (day(2), "paid", 2, 1, 0)]
    assert_same_rows(
        audience.daily_level_counts(make_logs_df(spark, events)).collect(), expected
    )


def test_peak_concurrency_includes_session_endpoints_and_assigns_midnight_to_next_day(
    spark,
):
    events = (
        session(1, 1, 0, 10)
        + session(2, 1, 10, 20)
        + session(3, 1, 21, 30)
        + session(4, 1, 30, DAY_MS)
    )
    expected = [(day(0), 4, 2, START_MS + 10), (day(1), 1, 1, START_MS + DAY_MS)]
    assert_same_rows(
        sessions.daily_peak_concurrency(make_logs_df(spark, events)).collect(), expected
    )


def test_account_overlaps_require_positive_duration_and_different_locations(spark):
    events = session(1, 1, 0, 2 * HOUR_MS, "Oslo") + session(
        1, 2, HOUR_MS, 3 * HOUR_MS, "Rome"
    )
    events += session(1, 3, 5, 50, "Oslo") + session(1, 4, 40, 60, "Lima")
    events += (
        session(2, 1, 0, 10, "Oslo")
        + session(2, 2, 10, 20, "Rome")
        + session(2, 3, 5, 5, "Lima")
    )
    assert sessions.account_overlaps(make_logs_df(spark, events)).collect() == [
        (1, 3, 4, 3, HOUR_MS + 20 + 10)
    ]


def test_skewed_session_with_equal_timestamps_is_split_across_partitions(
    spark, no_broadcast
):
    count = 30_000
    logs = make_logs_df(
        spark,
        [play(START_MS, song=str(item), item_in_session=item) for item in range(count)],
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        rows = (
            sequences.plays_with_next(logs)
            .select("song", "next_song", spark_partition_id())
            .collect()
        )
    expected = {str(item): str(item + 1) for item in range(count - 1)} | {
        str(count - 1): None
    }
    assert (
        len(rows) == count
        and {song: next_song for song, next_song, _ in rows} == expected
    )
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values()) < count / 4
    )


def test_account_overlaps_counts_all_pairs_for_skewed_user(spark, no_broadcast):
    events = [
        event
        for session_id in range(4000)
        for event in session(1, session_id, 0, 10, ("Oslo", "Rome")[session_id % 2])
    ]
    pair_count = 2000 * 2000
    assert sessions.account_overlaps(make_logs_df(spark, events)).collect() == [
        (1, pair_count, 4000, 2, 10 * pair_count)
    ]


def test_weekly_chart_breaks_ties_by_listeners_then_name_and_keeps_previous_rank_beyond_cutoff(
    spark,
):
    first_week = [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 1), ("d", 1)]
    events = [
        play(START_MS + WEEK_MS - 1, user, song=song) for song, user in first_week
    ]
    events += [play(START_MS + WEEK_MS, song=song) for song in "ddac"] + [
        play(START_MS + 3 * WEEK_MS, song="a")
    ]
    expected = [
        (day(0), 1, "b", None, 1),
        (day(0), 2, "a", None, 1),
        (day(7), 1, "d", 4, 1),
        (day(7), 2, "a", 2, 2),
    ]
    chart = charts.weekly_chart(make_logs_df(spark, events), size=2).drop(
        "artist", "plays", "listeners"
    )
    assert_same_rows(chart.collect(), [*expected, (day(21), 1, "a", None, 3)])


def test_key_coverage_counts_nulls_orphans_and_join_fan_out(spark):
    fact = spark.sql(
        "VALUES ('a'), ('a'), ('b'), (''), (''), ('A'), (NULL) AS t(song_id)"
    )
    songs = spark.sql(
        "VALUES ('a'), ('a'), ('a'), ('b'), ('unplayed'), (NULL) AS t(song_id)"
    )
    assert key_coverage(fact, {SONGS: songs}).collect() == [("songs", 7, 1, 3, 2, 7)]


def test_lateness_is_measured_in_calendar_days(spark):
    rows = [
        f"('2020/01/06/f', {ts}, NULL)"
        for ts in (
            START_MS,
            START_MS + DAY_MS - 1,
            START_MS - 1,
            START_MS + DAY_MS,
            "NULL",
        )
    ]
    rows += [
        f"('2020/01/06/f', {START_MS}, 'too_long')",
        f"('loose', {START_MS}, NULL)",
    ]
    parsed_df = spark.sql(f"VALUES {', '.join(rows)} AS t(file_path, ts, reason)")
    expected = [
        (MONDAY, -1, 1, 0.25),
        (MONDAY, 0, 2, 0.75),
        (MONDAY, 1, 1, 1.0),
        (MONDAY, None, 1, None),
    ]
    assert_same_rows(
        lateness_by_day(parsed_df).collect(), [*expected, (None, None, 1, None)]
    )
