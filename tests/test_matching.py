"""Tests for catalog matching. All names and their corrupted variants are synthetic."""

import random
import unicodedata
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

from playmart.matching.best import find_best_matches
from playmart.matching.fuzzy import (
    find_candidate_pairs,
    edit_distance_join,
    find_fuzzy_matches,
)
from playmart.matching.learned import predict_matches
from playmart.operators.ordered import SlicedWindow
from playmart.plain_sql import load_plain_sql
from playmart.sources.data_folder import DataFolder
from tests.builders import make_catalog_df, make_logs_df, play, record, rows_in
from tests.compare import assert_matches_sql, assert_same_rows

ALPHABET = "abéÉ語誌😀😁 "


def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, left_char in enumerate(one, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(other, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def inject_typos(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", *rng.choices(ALPHABET, k=2)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_fuzzy_matching_equals_brute_force(spark):
    rng = random.Random(4)
    lengths = [0, 1, 2, 3, 5, 8, 13, 30]
    catalog_keys = [
        tuple("".join(rng.choices(ALPHABET, k=rng.choice(lengths))) for _ in "at")
        for _ in range(80)
    ]
    log_keys = [
        tuple(
            inject_typos(rng, text, rng.randint(0, 2))
            for text in rng.choice(catalog_keys)
        )
        for _ in range(500)
    ]
    logs = make_logs_df(
        spark, [play(None, None, *names) for names in [*log_keys, ("a", None)]]
    )
    catalog = make_catalog_df(
        spark,
        [
            record(None, *names)
            for names in [*catalog_keys, *catalog_keys[:5], (None, "a")]
        ],
    )

    distances = {
        (*a, *b): sum(map(edit_distance, a, b))
        for a in set(log_keys)
        for b in set(catalog_keys)
    }
    expected_pairs = [
        (*names, distance) for names, distance in distances.items() if distance <= 2
    ]
    left_cols = ("artist", "song")
    right_cols = ("artist_name", "title")
    matches_df = edit_distance_join(
        logs.select(*left_cols), left_cols, catalog.select(*right_cols), right_cols, 2
    )
    assert_same_rows(matches_df.distinct().collect(), expected_pairs)

    best_matches = {
        row[:2]: row
        for row in sorted(
            expected_pairs, key=lambda row: (row[4], row[2:4]), reverse=True
        )
    }
    expected = [
        (*row, log_keys.count(names))
        for names, row in best_matches.items()
        if row[4] > 0
    ]
    assert_same_rows(find_fuzzy_matches(logs, catalog).collect(), expected)


def generate_similar_titles(spark, count, alphabet, ending):
    """Generate titles by one artist with a common prefix, and a misspelled copy of each."""
    rng = random.Random(count)
    catalog_titles = sorted(
        {
            "Symphony No. " + "".join(rng.choices(alphabet, k=ending))
            for _ in range(count)
        }
    )
    log_titles = sorted({inject_typos(rng, title, 2) for title in catalog_titles})
    logs = make_logs_df(spark, [play(1, song=title) for title in log_titles]).select(
        "artist", "song"
    )
    catalog = make_catalog_df(
        spark, [record(None, title=title) for title in catalog_titles]
    ).select("artist_name", "title")
    return log_titles, catalog_titles, (logs, logs.columns, catalog, catalog.columns, 2)


def test_edit_distance_join_with_subdivided_blocks_equals_brute_force(spark):
    log_titles, catalog_titles, join_args = generate_similar_titles(
        spark, 100, "abc", ending=6
    )
    pairs = [(a, b, edit_distance(a, b)) for a in log_titles for b in catalog_titles]
    matches_df = edit_distance_join(*join_args, pairs_per_member=2).select(
        "song", "title", "distance"
    )
    assert_same_rows(matches_df.collect(), [pair for pair in pairs if pair[2] <= 2])


def test_candidate_pairs_scale_linearly_for_titles_with_common_prefix(spark):
    small_count, large_count = (
        find_candidate_pairs(
            *generate_similar_titles(spark, n, ascii_lowercase, 12)[2]
        ).count()
        for n in (1000, 4000)
    )
    assert large_count < 6 * small_count and large_count < 100 * 4000


def test_sort_based_best_match_for_hot_keys_equals_sql(spark, rough_data):
    data = DataFolder(spark, rough_data)
    assert_matches_sql(
        find_best_matches(data.logs, data.catalog, crowd=1),
        rough_data,
        load_plain_sql("songplays_best_match"),
    )


def test_hot_key_lookups_are_spread_across_slices(spark, monkeypatch):
    max_slice_sizes = []
    original_fill_forward = SlicedWindow.fill_forward

    def spy_fill_forward(window, df, name):
        slice_sizes_df = df.groupBy(
            "match_kind", "name", "direction", rint("point")
        ).count()
        max_slice_sizes.append(slice_sizes_df.agg(F.max("count")).first()[0])
        return original_fill_forward(window, df, name)

    monkeypatch.setattr(SlicedWindow, "fill_forward", spy_fill_forward)
    logs = make_logs_df(spark, [play(1, length=100 + n / 10) for n in range(2000)])
    find_best_matches(
        logs,
        make_catalog_df(
            spark, [record(f"SO{n}", duration=100.0 + n) for n in range(40)]
        ),
    )
    assert 0 < max(max_slice_sizes) < 20


def test_learned_matcher_links_corrupted_names_and_skips_songs_not_in_catalog(
    spark, medium_data
):
    rng = random.Random(5)
    required_cols = ("song_id", "artist_id", "artist_name", "title", "duration")
    records = [
        row
        for row in rows_in(medium_data, "song_catalog")
        if all(row[name] for name in required_cols)
    ]
    key_counts = Counter((row["artist_name"], row["title"]) for row in records)
    records = [
        row for row in records if key_counts[row["artist_name"], row["title"]] == 1
    ]
    catalog_records = records[200:]
    held_out_records = records[:200]
    corruptions = [
        lambda artist, title, length: (artist.upper(), f"{title} - Radio Edit", length),
        lambda artist, title, length: (
            f"{artist} feat. Somebody Else",
            f"{title} (Live)",
            None,
        ),
        lambda artist, title, length: (
            f" {artist}",
            unicodedata.normalize("NFD", title),
            length + 1,
        ),
        lambda artist, title, length: (artist[1:], f"{title}s", None),
        lambda artist, title, length: (f"{artist} and Band", title, length),
    ]
    ground_truth = {}
    events = [
        play(1, 1, row["artist_name"], row["title"], length=row["duration"])
        for row in records
    ]
    for row in rng.sample(catalog_records, 500):
        artist, title, length = rng.choice(corruptions)(
            row["artist_name"], row["title"], row["duration"]
        )
        ground_truth[artist, title] = row["song_id"]
        events.append(play(1, 1, artist, title, length=length))
    events += [play(None, None, "", ""), play(1, 1, "Ada", None)]

    matches = predict_matches(
        make_logs_df(spark, events), make_catalog_df(spark, catalog_records)
    ).collect()
    true_positives = sum(
        ground_truth.get((match.artist, match.song)) == match.song_id
        for match in matches
    )
    assert true_positives / len(matches) >= 0.98
    assert true_positives / len(ground_truth) >= 0.9
    assert all(0.5 <= match.probability <= 1 for match in matches)


@pytest.mark.parametrize(
    "logged_length", [round, lambda _: None], ids=["whole seconds", "none"]
)
def test_learned_matcher_finds_suffixed_titles_without_exact_lengths(
    spark, medium_data, logged_length
):
    required_cols = ("song_id", "title", "duration")
    records = [
        row
        for row in rows_in(medium_data, "song_catalog")
        if all(row[name] for name in required_cols)
    ]
    sampled_records = random.Random(6).sample(
        [row for row in records if row["artist_name"]], 200
    )
    events = [
        play(
            1,
            1,
            row["artist_name"],
            f"{row['title']} Remastered",
            length=logged_length(row["duration"]),
        )
        for row in sampled_records
    ]
    matches = predict_matches(
        make_logs_df(spark, events), make_catalog_df(spark, records)
    ).collect()
    assert (
        sum(
            (match.artist, match.song)
            == (match.artist_name, f"{match.title} Remastered")
            for match in matches
        )
        >= 180
    )
