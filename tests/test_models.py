"""Tests that evaluate the models on held-out events and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from playmart.functions.timeparts import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from playmart.models import (
    anomalies,
    embeddings,
    forecast,
    outcomes,
    queries,
    recommend,
    segments,
)
from playmart.reports.sequences import song_transitions
from playmart.sources.data_folder import DataFolder
from tests.builders import make_logs_df, play, rows_in
from tests.compare import assert_same_rows

CUT = queries.FOUR_WEEK_CUT
ROUGH_CUT = date(1970, 1, 3)


def read_valid_plays(data_dir):
    return [
        row
        for row in rows_in(data_dir, "app_logs")
        if None not in (row["artist"], row["user_id"], row["ts"])
    ]


def read_logs_before(spark, data_dir, cutoff):
    return DataFolder(spark, data_dir).logs.filter(col("ts") < midnight_ms(cutoff))


def compute_auc(positives, negatives):
    return np.mean(np.sign(np.subtract.outer(positives, negatives))) / 2 + 0.5


def compute_expected_labels(data_dir, cutoff):
    levels_before = defaultdict(set)
    levels_after = defaultdict(set)
    for row in rows_in(data_dir, "app_logs"):
        if (
            None not in (row["user_id"], row["ts"])
            and -28 <= (day := (row["ts"] - midnight_ms(cutoff)) // DAY_MS) < 28
        ):
            (levels_before if day < 0 else levels_after)[row["user_id"]].add(
                row["level"]
            )
    free_users = [
        user
        for user, levels in levels_before.items()
        if "free" in levels and "paid" not in levels
    ]
    return {
        "churned": [(user, user not in levels_after) for user in levels_before],
        "upgraded": [
            (user, "paid" in levels_after.get(user, ())) for user in free_users
        ],
    }


@pytest.mark.parametrize(
    ("predict", "outcome", "least_area"),
    [
        (outcomes.churn_probabilities, "churned", 0.72),
        (outcomes.upgrade_probabilities, "upgraded", 0.72),
    ],
)
def test_outcomes_are_predicted_without_data_leakage(
    spark, large_data, rough_data, predict, outcome, least_area
):
    rows = predict(DataFolder(spark, large_data).logs, CUT).collect()
    assert_same_rows(
        [(row.user_id, row[outcome]) for row in rows],
        compute_expected_labels(large_data, CUT)[outcome],
    )
    scores = [
        [row.probability for row in rows if row[outcome] == label]
        for label in (True, False)
    ]
    assert compute_auc(*scores) >= least_area
    history_only_rows = predict(read_logs_before(spark, large_data, CUT), CUT).collect()
    assert sorted(row[:2] for row in history_only_rows) == sorted(
        row[:2] for row in rows
    )

    untrained = predict(DataFolder(spark, rough_data).logs, ROUGH_CUT).collect()
    assert_same_rows(
        [(row.user_id, row[outcome]) for row in untrained],
        compute_expected_labels(rough_data, ROUGH_CUT)[outcome],
    )
    assert all(0 <= row.probability <= 1 for row in rows + untrained)


@pytest.mark.parametrize(
    ("data", "cut"), [("medium_data", CUT), ("rough_data", ROUGH_CUT)]
)
def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, request, data, cut
):
    data_dir = request.getfixturevalue(data)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_valid_plays(data_dir):
        (train if row["ts"] < midnight_ms(cut) else holdout)[row["user_id"]].add(
            row["artist"]
        )
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    popular = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )

    rows = sorted(queries.recommend_artists(spark, data_dir, cut).collect())
    recs_by_user = defaultdict(list)
    for row in rows:
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= train.keys()
    hits = baseline_hits = 0
    for user, seen in train.items():
        unseen = [artist for artist in popular if artist not in seen]
        recommended = {row.artist for row in recs_by_user[user]}
        assert recommended <= set(unseen) and len(recommended) == min(10, len(unseen))
        assert [row.position for row in recs_by_user[user]] == list(
            range(1, len(recommended) + 1)
        )
        assert (scores := [row.score for row in recs_by_user[user]]) == sorted(
            scores, reverse=True
        )
        hits += len(recommended & holdout[user])
        baseline_hits += len(set(unseen[:10]) & holdout[user])
    if len(train) >= 100:
        assert hits > 1.5 * baseline_hits
        assert (
            sorted(
                recommend.artist_recommendations(
                    read_logs_before(spark, data_dir, cut), cut
                ).collect()
            )
            == rows
        )


def test_users_without_neighbours_fall_back_to_popular_artists(spark):
    user_artists = {1: "a", 2: "ab", 3: "abc", 4: "abcd"}
    events = [
        play(-n * DAY_MS - 1, user, artist)
        for user, names in user_artists.items()
        for n, artist in enumerate(names)
    ]
    rows = recommend.artist_recommendations(
        make_logs_df(spark, events), date(1970, 1, 1), count=2
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (1, 1, "b"),
        (1, 2, "c"),
        (2, 1, "c"),
        (2, 2, "d"),
        (3, 1, "d"),
    ]


@pytest.mark.parametrize(
    ("data", "cut"), [("large_data", queries.ONE_WEEK_CUT), ("rough_data", ROUGH_CUT)]
)
def test_forecast_is_complete_and_beats_seasonal_naive_baseline(
    spark, request, data, cut
):
    data_dir = request.getfixturevalue(data)
    start = datetime.fromordinal(cut.toordinal())
    plays = [
        row
        for row in rows_in(data_dir, "app_logs")
        if None not in (row["artist"], row["location"], row["ts"])
    ]
    counts = Counter(
        (row["location"], datetime(1970, 1, 1) + timedelta(hours=row["ts"] // HOUR_MS))
        for row in plays
    )
    known_locations = sorted({location for location, hour in counts if hour < start})
    grid = [
        (location, start + timedelta(hours=hour))
        for location in known_locations
        for hour in range(168)
    ]

    rows = sorted(queries.forecast_hourly_plays(spark, data_dir, cut).collect())
    assert [(*row[:2], row.actual) for row in rows] == [
        (*cell, counts[cell]) for cell in grid
    ]
    assert all(0 <= row.forecast < math.inf for row in rows)
    history_only_df = forecast.hourly_forecast(
        read_logs_before(spark, data_dir, cut), cut
    ).drop("actual")
    assert_same_rows(history_only_df.collect(), [row[:3] for row in rows])

    if len(plays) >= 100_000:
        last_week = [
            counts[location, hour - timedelta(weeks=1)] for location, hour in grid
        ]
        series = [row.forecast for row in rows], [row.actual for row in rows], last_week
        predicted, actual, naive = (np.reshape(values, (-1, 168)) for values in series)
        assert np.mean((predicted - actual) ** 2) < np.mean((naive - actual) ** 2)
        predicted = predicted.sum(0)
        actual = actual.sum(0)
        naive = naive.sum(0)
        assert np.mean((predicted - actual) ** 2) < min(
            np.mean((naive - actual) ** 2), np.var(actual)
        )


@pytest.mark.parametrize("data", ["medium_data", "rough_data"])
def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    bucket_counts = defaultdict(lambda: np.zeros(8))
    for row in read_valid_plays(data_dir):
        bucket_counts[row["user_id"]][row["ts"] // (3 * HOUR_MS) % 8] += 1
    rows = queries.listener_segments(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (user, counts.sum()) for user, counts in bucket_counts.items()
    )

    profiles = np.array([bucket_counts[row.user_id] / row.plays for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    distances = np.stack(
        [
            np.linalg.norm(profiles - profiles[labels == n].mean(0), axis=1)
            for n in range(4)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(1) + 1e-12) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.7 * np.sum(
        (profiles - profiles.mean(0)) ** 2
    )


@pytest.mark.parametrize(("profiles", "users"), [(1, 1), (1, 300), (4, 300)])
def test_every_segment_is_used_if_there_are_enough_profiles(spark, profiles, users):
    events = [
        play(3 * HOUR_MS * (user if user < profiles else 0), user)
        for user in range(users)
    ]
    rows = segments.time_of_day_segments(make_logs_df(spark, events)).collect()
    assert len({row.segment for row in rows}) == profiles and {
        row.distance for row in rows
    } == {0.0}


def test_song_embeddings_separate_holdout_transitions_from_shuffled_pairs(
    spark, medium_data
):
    embeddings_df = embeddings.train_song_embeddings(
        read_logs_before(spark, medium_data, CUT)
    )
    vectors = {
        (row.artist, row.song): np.array(row.vector) for row in embeddings_df.collect()
    }
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    holdout_df = song_transitions(
        DataFolder(spark, medium_data).logs.filter(col("ts") >= midnight_ms(CUT))
    )
    pairs = sorted(
        (row[:2], row[2:4])
        for row in holdout_df.collect()
        if row[:2] in vectors and row[2:4] in vectors
    )
    shuffled = zip(
        (a for a, _ in pairs),
        random.Random(7).sample([b for _, b in pairs], len(pairs)),
    )
    scores = [
        [vectors[a] @ vectors[b] for a, b in examples if a != b]
        for examples in (pairs, shuffled)
    ]
    assert compute_auc(*scores) >= 0.68


def test_similar_songs_come_from_same_playlist(spark):
    playlists = ["abcabc", "cbacba", "xyzxyz", "zyxzyx", "q", [None, "q", "q"]]
    events = [
        play(ts, user, song=title)
        for user, titles in enumerate(playlists)
        for ts, title in enumerate(titles)
    ]
    embeddings_df = embeddings.train_song_embeddings(make_logs_df(spark, events))
    assert {
        row.song
        for row in embeddings.find_similar_songs(
            embeddings_df, "Ada", "a", count=2
        ).collect()
    } == {"b", "c"}
    assert embeddings.find_similar_songs(embeddings_df, "Ada", "q").isEmpty()


def test_flags_injected_bot_and_venue_with_few_false_positives(spark, medium_data):
    # The bot and venue accounts are synthetic.
    start = midnight_ms(CUT)
    bot = [play(start + n * 31_000, -1) for n in range(400)]
    venue = [
        play(
            start + n * 9 * MINUTE_MS,
            -2,
            str(n % 60),
            str(n % 170),
            location=str(n % 90),
        )
        for n in range(400)
    ]
    edge_cases = [play(None, -3), play(start, None), play(start, -4, "", None)]
    logs = DataFolder(spark, medium_data).logs.union(
        make_logs_df(spark, bot + venue + edge_cases)
    )
    rows = anomalies.score_account_anomalies(logs).collect()
    flagged = {row.user_id for row in rows if row.flagged}
    assert {-1, -2} <= flagged and len(flagged) <= 0.06 * len(rows)
    reasons = {*anomalies.FEATURES, anomalies.LOOKALIKES}
    assert all(
        math.isfinite(row.score) and (row.reason in reasons) == row.flagged
        for row in rows
    )


def test_flags_bot_farm_of_low_activity_accounts(spark, medium_data):
    # Synthetic bot farm: each account plays 12 of the same 15 songs, at timestamps sampled from normal traffic.
    rng = random.Random(9)
    plays = read_valid_plays(medium_data)
    boosted_songs = rng.sample(
        sorted({(row["artist"], row["song"]) for row in plays if row["song"]}), 15
    )
    user_songs = [
        (user, song) for user in range(1, 21) for song in rng.sample(boosted_songs, 12)
    ]
    bot_plays = [
        play(rng.choice(plays)["ts"], -user, *song) for user, song in user_songs
    ]
    rows = anomalies.score_account_anomalies(
        DataFolder(spark, medium_data).logs.union(make_logs_df(spark, bot_plays))
    ).collect()
    assert [row.reason for row in rows if row.user_id < 0] == [
        anomalies.LOOKALIKES
    ] * 20
    assert sum(row.flagged for row in rows if row.user_id >= 0) <= 0.06 * len(rows)


def test_flags_outlier_when_all_accounts_have_low_activity(spark):
    rng = random.Random(10)
    normal_plays = [
        play(rng.randrange(30 * DAY_MS), n % 100, str(rng.randrange(500)))
        for n in range(3000)
    ]
    rows = anomalies.score_account_anomalies(
        make_logs_df(spark, normal_plays + [play(n * 31_000, -1) for n in range(40)])
    ).collect()
    assert [row.user_id for row in rows if row.flagged] == [-1]
