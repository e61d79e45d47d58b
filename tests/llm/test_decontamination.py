import hashlib
import random
import re
from collections import Counter

import pytest

from playmart.llm import queries
from playmart.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests import builders
from tests.compare import assert_same_rows
from tests.llm.rows import (
    generate_random_words,
    run_reference_sql,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven"


def tokenize(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def hash_item_ids(item_ids):
    return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()


def brute_force(docs, items, window=10):
    """Yield each document's id, word count, matched word positions and matching benchmark item ids."""
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


def assert_matches_brute_force(spark, docs, items, window=10):
    benchmark_df = with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    rows = find_benchmark_passages(
        with_conflicting_columns(table(spark, docs)), benchmark_df, window
    ).collect()
    matched_positions = [
        [position for start, end in row.spans for position in range(start, end)]
        for row in rows
    ]
    assert [row.n_hit for row in rows] == list(map(len, matched_positions))
    actual = [
        (row.doc_id, row.n_words, positions, row.item_ids)
        for row, positions in zip(rows, matched_positions)
    ]
    assert_same_rows(actual, brute_force(docs, items, window))


@pytest.mark.parametrize(
    ("vocabulary", "window", "shortest"), [(2, 10, 9), (4, 10, 4), (12, 3, 1)]
)
def test_matches_brute_force_on_hash_ties_and_short_items(
    spark, no_broadcast, vocabulary, window, shortest
):
    rng = random.Random(vocabulary)
    docs = [
        (n, " ".join(generate_random_words(rng, rng.randrange(120), vocabulary)))
        for n in range(150)
    ]
    items = [
        (n, " ".join(generate_random_words(rng, shortest + n, vocabulary)))
        for n in range(12)
    ]
    assert_matches_brute_force(
        spark, docs + [(1000 + n, f"x {text} y") for n, text in items], items, window
    )


def test_matches_brute_force_on_edge_cases_and_long_document(spark):
    filler = " ".join(generate_random_words(random.Random(0), 150_000))
    docs = [
        (1, None),
        (2, ""),
        (3, " ,. "),
        (None, PASSAGE),
        (None, "clean"),
        (4, PASSAGE),
        (4, PASSAGE),
        (4, "other"),
    ]
    docs += [
        (5, PASSAGE.upper().replace(" ", ",\n")),
        (6, PASSAGE[:44]),
        (7, f"{filler} {PASSAGE}"),
        (8, "Été, été"),
    ]
    items = [
        (1, PASSAGE),
        (1, PASSAGE),
        (10, PASSAGE),
        (2, None),
        (3, "..."),
        (None, "été"),
    ]
    assert_matches_brute_force(spark, docs, items)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, PASSAGE)])
    assert_matches_brute_force(spark, [(1, PASSAGE)], [])


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [(1, PASSAGE), (1, "clean"), (None, PASSAGE), (None, None), (None, None)]
    docs_df = with_conflicting_columns(table(spark, rows))
    clean_df = drop_contaminated(docs_df, table(spark, [(1, PASSAGE)], ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(),
        [(1, "clean"), (None, None), (None, None)],
    )


def test_query_matches_brute_force_on_sample_data(spark, medium_data):
    docs = (
        queries.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hash_item_ids(item_ids),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in brute_force(
            docs, queries.read_table(spark, medium_data, "benchmark").collect()
        )
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_contamination(spark, medium_data).collect()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_reference_sql(medium_data, "benchmark_contamination"))


def test_heavily_duplicated_rows_are_all_matched_and_spread_across_partitions(
    spark, no_broadcast
):
    passage = " ".join(f"w{n}" for n in range(12))
    docs_df = table(
        spark,
        [(None, f"before {passage} after")] * 6000
        + [(n, "clean") for n in range(3000)],
        files=8,
    )
    benchmark_df = table(spark, [(1, passage)], ITEM_SCHEMA)
    with builders.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = (
            find_benchmark_passages(docs_df, benchmark_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert Counter((row.n_words, row.n_hit, *row.item_ids) for row in rows) == {
        (14, 12, 1): 6000,
        (1, 0): 3000,
    }
    assert max(Counter(row.task for row in rows if row.n_hit).values()) < 4000
