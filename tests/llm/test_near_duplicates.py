import random
from itertools import combinations

import numpy as np
import pytest

from playmart.llm import near_duplicates, queries
from playmart.llm.forest import LshForest
from playmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from playmart.llm.shingles import count_exclusive_shingles
from tests.builders import settings
from tests.compare import assert_same_rows
from tests.llm.rows import (
    generate_random_words,
    reference_connected_components,
    run_reference_sql,
    table,
    with_conflicting_columns,
)


def brute_force(docs, threshold_pct, shingle_size):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size, 0) + bool(words))
        }
    edges = [
        (left_id, right_id)
        for (left_id, smaller), (right_id, larger) in combinations(
            sorted(shingles.items(), key=lambda item: len(item[1])), 2
        )
        if smaller and 100 * len(smaller) >= threshold_pct * len(larger)
        if (100 + threshold_pct) * len(smaller & larger)
        >= threshold_pct * (len(smaller) + len(larger))
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    ]


def generate_near_threshold_texts(rng):
    """Yield word lists forming clusters with mostly near-threshold edges, so no single comparison resolves a cluster."""

    def replace_random_words(words, count):
        positions = set(rng.sample(range(len(words)), count))
        return [
            generate_random_words(rng, 1)[0] if position in positions else word
            for position, word in enumerate(words)
        ]

    centre, omitted_centre, shared_prefix, chain = (
        generate_random_words(rng, count) for count in (100, 100, 80, 400)
    )
    yield centre
    yield from (
        replace_random_words(centre, rng.choice([0, 1, 2, 2, 3])) for _ in range(200)
    )
    yield from (
        replace_random_words(omitted_centre, rng.choice([2, 3])) for _ in range(200)
    )
    yield from (
        shared_prefix + generate_random_words(rng, rng.randrange(5, 40))
        for _ in range(200)
    )
    yield from (chain[start : start + 100] for start in range(0, 300, 7))
    yield from (
        generate_random_words(rng, rng.randrange(5), vocabulary=3) for _ in range(50)
    )
    for prefix_length in (19, 18):
        words = generate_random_words(rng, 22)
        yield from (words, words[:prefix_length])


def test_near_threshold_clusters_match_brute_force(spark, no_broadcast, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(words) for words in generate_near_threshold_texts(rng)]
    docs = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    monkeypatch.setattr(near_duplicates, "_PIECE_NODES", 20)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        actual = find_near_duplicates(
            table(spark, docs), SimilarityConfig(0.85, 3)
        ).collect()
    assert_same_rows(actual, brute_force(docs, 85, 3))


def test_handles_edge_cases_and_long_texts_with_shared_prefix(spark):
    words = generate_random_words(random.Random(6), 90_000)
    docs = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Two\tWords"),
        (4, "Two\tWords"),
        (None, " two words "),
        (5, "É"),
    ]
    docs += [(5, "é"), (None, "alone")]
    docs += [
        (6, " ".join(words[:60_000])),
        (7, " ".join(words[:65_000])),
        (8, " ".join(words)),
    ]
    docs_df = with_conflicting_columns(table(spark, docs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [docs[n] for n in (0, 1, 2, 3, 6, 7, 8, 9, 11)],
    )


def test_counts_only_shingles_exclusive_to_a_component(spark):
    rows = [(1, 1, "a b c d"), (2, 1, "a b c e"), (3, 3, "a f g"), (4, 4, "a f")]
    nodes = table(spark, rows, "node long, component long, text string")
    assert_same_rows(
        count_exclusive_shingles(nodes, 1, total_shingles=10**6).collect(),
        [(1, 3), (2, 3), (3, 1)],
    )


def test_empty_table(spark):
    assert not find_near_duplicates(table(spark, [])).collect()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85])
def test_pairs_at_threshold_have_expected_region_collision_rate(threshold):
    forest = LshForest(threshold, 1e-5, seed=0)
    rng = np.random.default_rng(0)
    collisions = []
    for _ in range(500):
        union = rng.integers(2**64, size=100, dtype=np.uint64)
        left_sig, right_sig = (
            np.frombuffer(forest.signature(s), "<u2")
            for s in (union, union[: round(100 * threshold)])
        )
        collisions.append(
            (left_sig == right_sig)
            .reshape(forest.trees, -1)[:, : forest.region_depth]
            .all(axis=1)
        )
    assert np.mean(collisions) == pytest.approx(
        threshold**forest.region_depth, abs=0.02
    )
    assert np.any(collisions, axis=1).all()


def test_query_matches_brute_force_on_sample_data(spark, medium_data):
    docs = (
        queries.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_duplicate_texts(spark, medium_data).collect()
    assert_same_rows(actual, brute_force(docs, 85, 3))
    assert_same_rows(actual, run_reference_sql(medium_data, "near_duplicate_texts"))
