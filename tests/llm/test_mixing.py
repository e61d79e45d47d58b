import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from playmart.llm import queries
from playmart.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix, water_fill
from tests.compare import assert_same_rows
from tests.llm.rows import table, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (8, [5, 2, 1, 0]),
        (40, [10, 20, 10, 0]),
        (100, [10, 30, 60, 0]),
        (10_000, [10, 30, 500, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_water_fill_redistributes_excess_within_source_caps(spark, budget, targets):
    sources = table(
        spark,
        [(5.0, 10.0), (2.0, 30.0), (1.0, 500.0), (0.0, 70.0)],
        "weight double, cap double",
    )
    assert [
        row.target
        for row in water_fill(sources, budget).orderBy(desc("weight")).collect()
    ] == targets


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [(n, "", source) for n, source in enumerate([None, "a", "é", "B", "", "a"])],
        DOCS_SCHEMA,
    )
    assert dict(assign_cyclic_weights(docs, [5, 2, 1]).collect()) == {
        "": 5,
        "B": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


def test_mix_depends_on_seed_but_not_on_file_count(spark, no_broadcast):
    rng = random.Random(3)
    docs = [
        (n, "word " * rng.randrange(1, 40), rng.choice(["hot", "hot", "a", None]))
        for n in range(600)
    ]
    weights = table(spark, [("hot", 1.0), ("a", 5.0), (None, 1.0)], WEIGHTS_SCHEMA)

    def run_mix(files, seed):
        return Counter(
            mix_sources(
                table(spark, docs, DOCS_SCHEMA, files), weights, 1.2, 2, seed
            ).collect()
        )

    row_counts = run_mix(files=1, seed=0)
    assert row_counts == run_mix(files=5, seed=0) != run_mix(files=1, seed=1)
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in docs:
        source_sizes[row[2]] += len(row[1].split())
        sampled_sizes[row[2]] += len(row[1].split()) * row_counts[row]
    uncapped_target = (1.2 * source_sizes.total() - 2 * source_sizes["a"]) / 2
    assert sampled_sizes == {
        "a": 2 * source_sizes["a"],
        "hot": pytest.approx(uncapped_target, abs=20),
        None: pytest.approx(uncapped_target, abs=20),
    }
    assert max(row_counts.values()) == 2


def test_source_with_many_duplicates_meets_its_target(spark, no_broadcast):
    docs = [(None, "one two", "hot")] * 300 + [(n, "one two", "hot") for n in range(20)]
    docs += [(7, "one two three four", None)] * 160 + [(8, None, None)] * 3
    weights = table(spark, [("hot", 1.0), (None, 1.0)], WEIGHTS_SCHEMA)
    plan = plan_mix(
        with_conflicting_columns(table(spark, docs, DOCS_SCHEMA, 4)), weights, 1.5, 2
    )
    total_words = F.sum(col("size") * col("copies"))
    stats_df = plan.groupBy("source", "target").agg(
        total_words, count("*"), F.min("copies"), F.max("copies")
    )
    assert_same_rows(
        stats_df.collect(),
        [("hot", 960.0, 960, 320, 1, 2), (None, 960.0, 960, 163, 1, 2)],
    )


def test_handles_edge_cases(spark):
    docs = [
        (1, None, "blank"),
        (2, " \t\r\n", "blank"),
        (None, "a\u00a0b\x0bc", None),
        (None, "a\u00a0b\x0bc", None),
    ]
    docs += [
        (3, "word " * 300_000, "long"),
        (4, "left out", "unlisted"),
        (5, "left out", "negative"),
    ]
    weights = [
        ("blank", 1.0),
        (None, 1.0),
        (None, None),
        ("long", 1.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    plan = plan_mix(
        with_conflicting_columns(table(spark, docs, DOCS_SCHEMA)),
        table(spark, weights, WEIGHTS_SCHEMA),
        5,
        2,
    )
    expected = [
        (1, 0, 0, 0.0, 0),
        (2, 0, 0, 0.0, 0),
        (None, 2, 4, 8.0, 2),
        (None, 2, 4, 8.0, 2),
    ]
    expected += [
        (3, 300_000, 300_000, 600_000.0, 2),
        (4, 2, 2, 0.0, 0),
        (5, 2, 2, 0.0, 0),
    ]
    assert_same_rows(
        plan.select("doc_id", "size", "source_size", "target", "copies").collect(),
        expected,
    )
    assert plan.first().draw == "my draw"


def test_empty_table(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert not mix_sources(docs, assign_cyclic_weights(docs, [1]), 1.5, 2).collect()


def test_query_meets_each_target_within_half_a_document(spark, medium_data):
    mix_df = queries.source_mix(spark, medium_data).join(
        queries.read_table(spark, medium_data, "documents"), "doc_id"
    )
    aggregations = F.sum("taken").alias("taken"), F.max("size").alias("largest")
    sources = (
        mix_df.groupBy("source", "source_size", "target").agg(*aggregations).collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
    assert all(
        abs(row.taken - row.target) <= row.largest / 2
        and row.target <= 2 * row.source_size
        for row in sources
    )
