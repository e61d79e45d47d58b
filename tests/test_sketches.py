"""Check that sketch estimates match exact results within their error bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from playmart.functions.timeparts import DAY_MS
from playmart.sketches import heavy, listeners, lookalikes, queries
from tests.builders import make_logs_df, play, rows_in


@pytest.fixture(params=["rough_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_non_null_events(data_dir, *columns):
    return [
        row
        for row in rows_in(data_dir, "app_logs")
        if all(row[name] is not None for name in columns)
    ]


def get_period_starts(ts):
    day = date(1970, 1, 1) + timedelta(ts // DAY_MS)
    return {
        "day": day,
        "week": day - timedelta(day.weekday()),
        "month": day.replace(day=1),
        "all": None,
    }


def test_listener_estimates_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_non_null_events(data_dir, "artist", "song", "user_id", "ts"):
        for grain, start in get_period_starts(row["ts"]).items():
            groups[grain, start, row["level"]].append(row)
    estimates = queries.approx_listener_rollup(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for estimate in estimates:
        rows = groups[estimate[:3]]
        user_count = len({row["user_id"] for row in rows})
        song_count = len({(row["artist"], row["song"]) for row in rows})
        assert estimate.plays == len(rows)
        assert abs(estimate.listeners - user_count) <= max(2, 0.05 * user_count)
        assert abs(estimate.songs - song_count) <= max(2, 0.05 * song_count)


def test_daily_sketches_support_arbitrary_date_ranges(spark, warehouse):
    listeners.write_daily_sketches(
        warehouse,
        make_logs_df(spark, [play(day * DAY_MS, day // 2) for day in range(9)]),
    )
    assert listeners.range_estimates(
        warehouse, date(1970, 1, 2), date(1970, 1, 5)
    ).collect() == [(None, 4, 3, 1)]


def test_session_quantiles_are_within_rank_error_bound(spark, data_dir):
    timestamps_by_session = defaultdict(list)
    durations_by_week = defaultdict(list)
    for row in read_non_null_events(data_dir, "user_id", "session_id", "ts"):
        timestamps_by_session[row["user_id"], row["session_id"]].append(row["ts"])
    for timestamps in timestamps_by_session.values():
        durations_by_week[get_period_starts(min(timestamps))["week"]].append(
            max(timestamps) - min(timestamps)
        )
    quantiles = queries.approx_session_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (week, pct) for week in sorted(durations_by_week) for pct in (50, 90, 99)
    ]
    for row in quantiles:
        durations = sorted(durations_by_week[row.week_start])
        min_rank = bisect_left(durations, row.duration_ms) + 1
        max_rank = bisect_right(durations, row.duration_ms)
        tolerance = 0.005 * len(durations) + 1
        assert row.sessions == len(durations) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(durations) * row.pct / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters_include_all_frequent_songs_and_exclude_rare_songs(
    spark, data_dir
):
    plays = read_non_null_events(data_dir, "artist", "song", "ts")
    song_counts = Counter(
        (get_period_starts(row["ts"])["month"], row["artist"], row["song"])
        for row in plays
    )
    monthly_totals = Counter(key[0] for key in song_counts.elements())
    actual = queries.approx_heavy_songs(spark, data_dir).collect()
    assert {row[:3] for row in actual} >= {
        key
        for key, count in song_counts.items()
        if count >= monthly_totals[key[0]] / 500
    }
    for row in actual:
        assert row.month_plays == monthly_totals[row.month_start]
        assert (
            abs(row.estimated_plays - song_counts[row[:3]])
            <= row.month_plays / 1000
            <= song_counts[row[:3]]
        )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    song_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END AS song"
    logs = (
        spark.range(500_000)
        .selectExpr(song_expr, "0L AS ts")
        .withColumn("artist", lit(json.dumps(["quoted"])))
    )
    (row,) = heavy.monthly_heavy_hitters(logs).collect()
    assert (row.artist, row.song) == ('["quoted"]', "heavy") and abs(
        row.estimated_plays - 1000
    ) <= 500


def test_similar_listeners_has_no_false_positives_and_high_recall(spark, large_data):
    artists_by_user = defaultdict(set)
    for row in read_non_null_events(large_data, "user_id", "artist"):
        artists_by_user[row["user_id"]].add(row["artist"])
    expected = set()
    for a, b in combinations(
        sorted(user for user in artists_by_user if len(artists_by_user[user]) >= 20), 2
    ):
        shared_count = len(artists_by_user[a] & artists_by_user[b])
        if (
            similarity := shared_count
            / (len(artists_by_user[a]) + len(artists_by_user[b]) - shared_count)
        ) >= 0.5:
            expected.add((a, b, shared_count, similarity))
    actual = queries.approx_similar_listeners(spark, large_data).collect()
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.9 * len(expected) > 0


def test_similarity_threshold_is_inclusive(spark):
    artists_by_user = {
        user: range(
            user // 2 * 100 + user % 2 * 10, user // 2 * 100 + user % 2 * 10 + 30
        )
        for user in range(200)
    }
    artists_by_user |= {-1: range(19), -2: range(19), None: range(30)}
    events = [
        play(None, user, str(artist))
        for user, artists in artists_by_user.items()
        for artist in artists
    ]
    actual = lookalikes.similar_listeners(
        make_logs_df(spark, events + events[:50] + [{"user_id": 0}])
    ).collect()
    assert set(actual) <= {(user, user + 1, 20, 0.5) for user in range(0, 200, 2)}
    assert len(actual) >= 90

    unrelated_events = [
        play(None, user, f"{user} {artist}")
        for user in range(200, 1200)
        for artist in range(20)
    ]
    assert set(
        lookalikes.similar_listeners(
            make_logs_df(spark, events + unrelated_events)
        ).collect()
    ) == set(actual)
