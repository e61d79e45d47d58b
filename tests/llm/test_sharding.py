import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from playmart.llm import queries
from playmart.llm.sharding import assign_shards, largest_differencing, write_shards
from tests import builders
from tests.compare import assert_same_rows
from tests.llm.rows import table, with_conflicting_columns


def sum_subset_sizes(sizes, num_subsets):
    assignments = largest_differencing(sizes, num_subsets)
    return [
        sum(size for size, assigned in zip(sizes, assignments) if assigned == subset)
        for subset in range(num_subsets)
    ]


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return shard sizes in bytes, largest first."""
    counts = Counter(row.shard for row in rows)
    sizes = Counter()
    expected_slots = {
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots
    for row in rows:
        sizes[row.shard] += row.size
    return sorted(sizes.values(), reverse=True)


def test_largest_differencing_outperforms_greedy_partitioning():
    # Greedily assigning the largest remaining item to the subset with the smallest sum would give 17 and 13.
    assert sum_subset_sizes([8, 7, 6, 5, 4], 2) == [16, 14]
    assert sum_subset_sizes([8, 7, 6, 5, 4], 3) == [11, 11, 8]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 1000), max_size=40), st.integers(1, 9))
def test_subset_sums_differ_by_at_most_largest_item(sizes, num_subsets):
    subset_sums = sum_subset_sizes(sizes, num_subsets)
    assert sum(subset_sums) == sum(sizes) and subset_sums == sorted(
        subset_sums, reverse=True
    )
    assert subset_sums[0] - subset_sums[-1] <= max(sizes, default=0)


def test_isolates_skewed_group_and_balances_remaining_shards(spark, no_broadcast):
    rng = random.Random(4)
    docs = [(n, f"{n} " + "é" * int(rng.lognormvariate(4, 1))) for n in range(6000)]
    docs += [(n, "copy " * 40) for n in range(6000, 9000)]
    rows = assign_shards(table(spark, docs), 5).collect()
    largest_size, *other_sizes = get_shard_sizes(rows)
    assert (
        largest_size == 3000 * 201
        and len(other_sizes) == 4
        and other_sizes[0] - other_sizes[-1] <= 10
    )
    assert len({(row.text, row.shard) for row in rows}) == 6001
    assert sorted(rows) == sorted(
        assign_shards(table(spark, docs, files=7), 5).collect()
    )


def test_slot_assignment_spreads_heavily_duplicated_rows_across_tasks(spark):
    docs = (
        [(None, None)] * 6000
        + [(7, "copy")] * 2000
        + [(n, f"text {n}") for n in range(500)] * 2
    )
    docs_df = table(spark, docs)
    with builders.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = (
            assign_shards(docs_df, 4).withColumn("task", spark_partition_id()).collect()
        )
    assert get_shard_sizes(rows)[:2] == [10_000, 6000]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    assert max(Counter(row.task for row in rows if row.text is None).values()) < 3000


def test_edge_cases_round_trip_through_parquet(spark, tmp_path):
    docs = [(1, None), (None, None), (2, ""), (3, "é"), (3, "é"), (3, "x" * 2_000_000)]
    sharded_df = assign_shards(with_conflicting_columns(table(spark, docs)), 8)
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert get_shard_sizes(rows) == [2_000_001, 6, 2, 1]
    assert_same_rows([(row.doc_id, row.text) for row in rows], docs)
    assert {row.shard for row in rows} == {0, 1, 2, 3} and rows[0].draw == "my draw"


def test_empty_table(spark):
    assert not assign_shards(table(spark, []), 8).collect()


def test_query_balances_shards_on_sample_data(spark, large_data):
    sizes = get_shard_sizes(queries.balanced_shards(spark, large_data).collect())
    assert len(sizes) == 8 and sizes[0] - sizes[-1] <= 20
