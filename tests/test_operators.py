"""Tests that the skew-safe operators match their standard equivalents and distribute hot keys."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lead,
    shiftright,
    spark_partition_id,
    struct,
)

from playmart.functions.timeparts import DAY_MS
from playmart.operators.components import find_connected_components
from playmart.operators.joins import find_new_rows, skew_join
from playmart.operators.ordered import SlicedWindow
from playmart.operators.pairs import Baskets
from playmart.operators.pruning import collect_epoch_days, build_day_filter
from playmart.operators.ranking import exact_median
from playmart.scratch import materialize
from tests.builders import settings
from tests.compare import assert_same_rows


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, no_broadcast, how):
    right_df = spark.range(600).selectExpr("nullif(id % 500, 3) AS key", "id AS other")
    expected_df = create_skewed_df(spark).join(right_df, "key", how)
    assert_same_rows(
        skew_join(create_skewed_df(spark), right_df, ["key"], how).collect(),
        expected_df.collect(),
    )


def test_salted_join_spreads_hot_keys_across_partitions(spark, no_broadcast):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = skew_join(
            create_skewed_df(spark),
            spark.range(500).selectExpr("id AS key"),
            ["key"],
            "left",
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 30_000 / 8


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_find_new_rows_treats_nulls_as_equal(spark, limit):
    incoming_df = create_df(
        spark,
        [("a", None), (None, "a"), (None, "a"), (None, None), ("b", "b")],
        "x",
        "y",
    )
    existing_df = create_df(
        spark, [("a", None), ("a", None), (None, None), ("c", "c")], "x", "y"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_same_rows(
            find_new_rows(incoming_df, existing_df).collect(), [(None, "a"), ("b", "b")]
        )


def test_find_new_rows_does_not_broadcast_hashes_of_large_compressible_input(
    spark, capsys
):
    incoming_df = materialize(
        spark.range(200_000, numPartitions=1).selectExpr(
            "id div 500 AS x", "id % 500 AS y"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        find_new_rows(incoming_df, incoming_df).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("slice_bits", [0, 4, 20])
def test_sliced_window_matches_standard_window(spark, slice_bits):
    df = spark.range(-150, 150).selectExpr(
        "least(pmod(hash(id), 9), 4) AS key",
        "id",
        "id * id % 7 - 3 AS amount",
        "if(id % 23 = 0, id, NULL) AS mark",
    )
    sliced = SlicedWindow(["key"], ["id"], shiftright("id", slice_bits))
    window = Window.partitionBy("key").orderBy("id")
    cases = [
        (sliced.with_next(df, "mark"), "next", lead(struct("id", "mark"))),
        (sliced.with_previous(df), "previous", lag(struct("id"))),
        (sliced.with_running_sums(df, total=col("amount")), "total", F.sum("amount")),
        (sliced.fill_forward(df, "mark"), "mark", last("mark", ignorenulls=True)),
    ]
    for result_df, name, expr in cases:
        assert_same_rows(
            result_df.select("id", name).collect(),
            df.select("id", expr.over(window)).collect(),
        )


def test_sliced_window_with_subdivided_slices_matches_standard_window(
    spark, no_broadcast
):
    df = spark.range(9000).selectExpr(
        "least(pmod(hash(id), 9), 4) AS key",
        "nullif(id % 3, 1) AS tier",
        "id",
        "if(id % 701 = 0, id, NULL) AS mark",
    )
    sliced = SlicedWindow(
        ["key"], ["tier", "id"], col("tier").isNotNull(), bursts_of=df
    )
    window = Window.partitionBy("key").orderBy("tier", "id")
    cases = [
        (sliced.with_next(df), "next", lead(struct("tier", "id"))),
        (sliced.with_previous(df), "previous", lag(struct("tier", "id"))),
        (sliced.with_running_sums(df, total=col("id")), "total", F.sum("id")),
        (sliced.fill_forward(df, "mark"), "mark", last("mark", ignorenulls=True)),
    ]
    for result_df, name, expr in cases:
        assert sorted(result_df.select("id", name).collect()) == sorted(
            df.select("id", expr.over(window)).collect()
        )


def test_exact_median_across_buckets(spark):
    rng = random.Random(1)
    choices = [0, 0, 1, 65_535, 65_536, -70_000, 10**10]
    groups = {
        key: [rng.choice(choices) + rng.randrange(3) for _ in range(key)]
        for key in range(1, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(
        exact_median(create_df(spark, rows, "key", "value"), "key", "value").collect(),
        expected,
    )


@pytest.mark.parametrize("block_size", [1, 4, 100])
def test_baskets_count_pairs_exactly(spark, block_size):
    rng = random.Random(2)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in (30, 17, 17, 9, 5, 4, 3, 3, 2, 2, 2, 1)
    ]
    items_df = create_df(
        spark,
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "number",
        "thing",
    )
    cooccurrences = [pair for items in baskets for pair in combinations(items, 2)]
    operator = Baskets(items_df, ["number"], "thing", block_size)
    assert_same_rows(operator.meetings().collect(), cooccurrences)
    candidates = {0: [3, 4, 29], 7: [1, 8], 9: [99]}
    matches = [
        (a, [b for b in others if b in items])
        for items in baskets
        for a, others in candidates.items()
        if a in items
    ]
    partners_df = operator.partners(
        create_df(spark, list(candidates.items()), "thing", "others")
    )
    assert_same_rows(partners_df.collect(), [row for row in matches if row[1]])
    for min_count in (2, 3):
        expected = [
            (*pair, count)
            for pair, count in Counter(cooccurrences).items()
            if count >= min_count
        ]
        assert_same_rows(operator.shared_counts(min_count).collect(), expected)


def test_large_basket_is_not_expanded_into_all_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr("0L AS number", "id AS thing")
    items_df = large_basket_df.union(
        create_df(spark, [(1, 5), (1, 9), (2, 9), (2, -1)], "number", "thing")
    )
    assert Baskets(items_df, ["number"], "thing").shared_counts(2).collect() == [
        (5, 9, 2)
    ]


def test_connected_components_of_long_chain_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)),
    ]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        find_connected_components(create_df(spark, edges, "a", "b")).collect(), expected
    )


def test_day_filter_keeps_target_days_and_prunes_large_gaps(spark):
    target_days = [-1, *range(0, 200, 2), 900]
    incoming_df = create_df(
        spark, [(day * DAY_MS + 5,) for day in target_days] + [(None,)], "ts"
    )
    existing_df = spark.range(-5, 1000).selectExpr(
        "id", f"explode(array(id * {DAY_MS}, (id + 1) * {DAY_MS} - 1)) AS ts"
    )
    day_counts = Counter(
        row.id
        for row in existing_df.filter(
            build_day_filter(collect_epoch_days(incoming_df, "ts"), "ts")
        ).collect()
    )
    assert all(day_counts[day] == 2 for day in target_days)
    assert not day_counts.keys() & {-2, *range(199, 900), 901}
    assert existing_df.filter(
        build_day_filter(collect_epoch_days(incoming_df.limit(0), "ts"), "ts")
    ).isEmpty()
