"""Tests for graph results that cannot be expressed in SQL and cases not covered by the sample data."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from playmart.graph import communities, itemsets, pagerank, queries, together
from tests.builders import make_logs_df, play, rows_in


def build_session_logs(spark, baskets):
    events = [
        play(ts, user_id, artist)
        for user_id, artists in enumerate(baskets)
        for ts, artist in enumerate(artists)
    ]
    return make_logs_df(spark, events)


@pytest.mark.parametrize(
    ("data", "least_modularity"), [("medium_data", 0.3), ("rough_data", -0.01)]
)
def test_communities_are_consistent_and_meet_min_modularity(
    spark, request, data, least_modularity
):
    data_dir = request.getfixturevalue(data)
    sessions = defaultdict(set)
    for row in rows_in(data_dir, "app_logs"):
        if None not in (row["user_id"], row["session_id"], row["artist"]):
            sessions[row["user_id"], row["session_id"]].add(row["artist"])
    pair_counts = Counter(
        pair
        for artists in sessions.values()
        for pair in combinations(sorted(artists), 2)
    )
    edges = Counter(
        {pair: weight for pair, weight in pair_counts.items() if weight >= 2}
    )
    strengths = Counter(artist for pair in edges.elements() for artist in pair)

    rows = queries.artist_communities(spark, data_dir).collect()
    assert sorted((row.artist, row.strength) for row in rows) == sorted(
        strengths.items()
    )
    community_by_artist = {row.artist: row.community for row in rows}
    members = defaultdict(list)
    for row in rows:
        members[row.community].append(row.artist)
    assert all(label == min(group) for label, group in members.items())
    assert all(row.community_size == len(members[row.community]) for row in rows)
    internal_fraction = (
        sum(
            weight
            for (a, b), weight in edges.items()
            if community_by_artist[a] == community_by_artist[b]
        )
        / edges.total()
    )
    expected_fraction = sum(
        (sum(map(strengths.get, group)) / strengths.total()) ** 2
        for group in members.values()
    )
    assert internal_fraction - expected_fraction >= least_modularity


def test_separates_two_communities_joined_by_a_bridge(spark):
    communities_df = communities.detect_artist_communities(
        build_session_logs(spark, ["abcd"] * 5 + ["wxyz"] * 5 + ["dw"] * 2 + ["aq"])
    )
    assert {row.artist: row.community for row in communities_df.collect()} == dict(
        zip("abcdwxyz", "aaaawwww")
    )


def test_breaks_similarity_ties_by_artist_name(spark):
    # 2 / sqrt(6 * 2) and 6 / sqrt(6 * 18) are mathematically equal and must tie regardless of floating-point rounding.
    for rare, common in ("bc", "cb"):
        baskets = [f"a{rare}{common}"] * 2 + [f"a{common}"] * 4 + [common] * 12
        similar_df = (
            together.find_similar_artists(build_session_logs(spark, baskets))
            .filter("artist = 'a'")
            .orderBy("position")
        )
        assert [row.other_artist for row in similar_df.collect()] == ["b", "c"]


def test_pagerank_redistributes_dangling_node_scores_uniformly(spark):
    scores = dict.fromkeys("abcd", 1 / 4)
    for _ in range(3):
        base_score = (0.15 + 0.85 * (scores["c"] + scores["d"])) / 4
        contributions = {
            "a": 0,
            "b": scores["a"] * 2 / 3,
            "c": scores["a"] / 3 + scores["b"],
            "d": 0,
        }
        scores = {
            artist: base_score + 0.85 * contribution
            for artist, contribution in contributions.items()
        }
    rows = pagerank.compute_pagerank(
        build_session_logs(spark, ["abc", "aab", "ac", "d"]), steps=3
    ).collect()
    assert {row.artist: row.score for row in rows} == pytest.approx(scores)
    assert {row.artist: row.in_weight for row in rows} == {
        "a": 0,
        "b": 2,
        "c": 2,
        "d": 0,
    }


def test_frequent_itemsets_have_no_size_limit_and_require_min_support(spark):
    baskets = ["fedcba"] * 4 + ["xyz"] * 3 + ["f"] * 6
    rows = itemsets.find_frequent_itemsets(
        build_session_logs(spark, baskets), least_sessions=2, one_in=4
    ).collect()
    expected = [
        list(artists)
        for size in range(2, 7)
        for artists in combinations("abcdef", size)
    ]
    assert sorted(row.artists for row in rows) == sorted(expected)
    assert {(row.sessions, row.support) for row in rows} == {(4, 4 / 13)}
