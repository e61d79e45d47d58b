"""Balance shards by byte size without splitting groups, using the largest differencing method.

See Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982). The method is sequential, so it is
applied hierarchically: groups are hashed into buckets of bounded size, each bucket is partitioned into one subset
(``parcel``) per shard, and those subsets become the next level's groups. Each level has 64 times fewer groups, and the
subsets of the last level are the shards.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sqrt,
    xxhash64,
)

from playmart.llm.columns import hash_to_fraction, packed, unpack_with_results
from playmart.llm.numbering import numbered
from playmart.operators.joins import skew_join
from playmart.operators.layout import get_shuffle_partitions
from playmart.operators.ordered import SlicedWindow
from playmart.scratch import materialize

# Average items per bucket and maximum items in the last level. Both are multiplied by the number of shards.
_ITEMS_PER_BUCKET = 64
_LAST_LEVEL_ITEMS = 256
# Rows with the same id and group are numbered in one task, unless their count exceeds both this threshold and the
# average partition size.
_DUPLICATE_THRESHOLD = 1000
_RUN_KEY = ["item", "draw"]

# The non-empty subsets of a partial partition, as (total size, members), in descending order of total size.
_PartialPartition = list[tuple[int, list[int]]]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_column: str = "text",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, replacing any existing columns with those names.

    A row's size is its text's length in UTF-8 bytes plus one for a separator, so a null text has size 1. Rows with the
    same ``group_column`` value, including null, share a shard; a group larger than the average shard size gets its own
    shard. If there are fewer groups than shards, the last shards are empty.

    ``slot`` is the row's zero-based position in its shard, in a pseudorandom order that keeps rows with the same id
    and group adjacent. Null ids and duplicate rows are assigned like any others. Ties are broken by hash, so
    assignments do not depend on partitioning or row order. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = (
        coalesce(octet_length(col(text_column).cast("string")), lit(0)).cast("long") + 1
    )
    packed_docs = packed(
        docs,
        item=xxhash64(group_column),
        draw=xxhash64(group_column, id_column),
        size=size,
    )
    runs = materialize(
        packed_docs.groupBy(*_RUN_KEY).agg(
            count("*").alias("rows"), F.sum("size").alias("size")
        )
    )
    groups = materialize(runs.groupBy("item").agg(F.sum("size").alias("size")))
    assigned = materialize(
        skew_join(runs.drop("size"), _assign_item_shards(groups, num_shards), ["item"])
    )

    slice_id = floor(
        hash_to_fraction(col("draw"))
        * math.ceil(4 * get_shuffle_partitions(docs.sparkSession) / num_shards)
    )
    cumulative = SlicedWindow(["shard"], ["draw", "item"], slice_id).with_running_sums(
        assigned, so_far=col("rows")
    )
    placements = materialize(
        cumulative.select(
            *_RUN_KEY, "shard", (col("so_far") - col("rows")).alias("first_slot")
        )
    )
    joined = _with_placements(packed_docs, runs, placements)
    return unpack_with_results(
        joined,
        size=col("size"),
        shard=col("shard"),
        slot=col("first_slot") + col("number"),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def largest_differencing(sizes: Sequence[int], num_subsets: int) -> list[int]:
    """Partition ``sizes`` into subsets with nearly equal totals, and return the subset index of each size.

    Subsets are numbered in descending order of their totals.
    """
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged = _merge_partial_partitions(left, right, num_subsets)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == num_subsets else 0)
        heapq.heappush(heap, (-spread, index, merged))
    partition = heap[0][2] if heap else []
    subset_by_item = {
        member: subset
        for subset, (_, members) in enumerate(partition)
        for member in members
    }
    return [subset_by_item[index] for index in range(len(sizes))]


def _merge_partial_partitions(
    left: _PartialPartition, right: _PartialPartition, num_subsets: int
) -> _PartialPartition:
    """Merge subsets pairwise in opposite size order. Each side's largest subsets pair with the other's empty ones."""
    left_unpaired = num_subsets - len(right)
    right_unpaired = num_subsets - len(left)
    pairs = zip(left[left_unpaired:], reversed(right[right_unpaired:]))
    merged = [
        (left_sum + right_sum, left_ids + right_ids)
        for (left_sum, left_ids), (right_sum, right_ids) in pairs
    ]
    return sorted(
        left[:left_unpaired] + right[:right_unpaired] + merged,
        key=itemgetter(0),
        reverse=True,
    )


def _with_placements(
    df: DataFrame, runs: DataFrame, placements: DataFrame
) -> DataFrame:
    """Add each row's placement and its ``number`` within its run (the rows with the same id and group)."""

    def number_short_runs(short_runs: DataFrame) -> DataFrame:
        row_number = (
            F.row_number().over(Window.partitionBy(*_RUN_KEY).orderBy("draw")) - 1
        )
        return short_runs.join(placements, _RUN_KEY).withColumn("number", row_number)

    total_rows, max_run_length = (
        value or 0 for value in runs.agg(F.sum("rows"), F.max("rows")).first()
    )
    threshold = max(
        _DUPLICATE_THRESHOLD, total_rows // get_shuffle_partitions(df.sparkSession)
    )
    if max_run_length <= threshold:
        return number_short_runs(df)
    # Safe to broadcast: each long run exceeds the average partition size, so there are fewer of them than partitions.
    long_runs = broadcast(
        materialize(
            placements.join(runs.filter(col("rows") > threshold), _RUN_KEY, "left_semi")
        )
    )
    skewed_rows = materialize(
        df.join(long_runs, _RUN_KEY).withColumn("copy", monotonically_increasing_id())
    )
    numbered_skewed_rows = numbered(skewed_rows, _RUN_KEY, ["copy"]).drop("copy")
    return number_short_runs(df.join(long_runs, _RUN_KEY, "left_anti")).unionByName(
        numbered_skewed_rows
    )


def _assign_item_shards(items: DataFrame, num_shards: int) -> DataFrame:
    """Assign each ``item`` a ``shard``, balancing the shards by total ``size``."""
    num_items = items.count()
    if num_items <= _LAST_LEVEL_ITEMS * num_shards:
        return _assign_bucket_subsets(items, 1, num_shards).select(
            "item", col("parcel").cast("int").alias("shard")
        )
    members = _assign_bucket_subsets(
        items,
        max(math.ceil(num_items / (_ITEMS_PER_BUCKET * num_shards)), _LAST_LEVEL_ITEMS),
        num_shards,
    )
    subsets = materialize(
        members.groupBy(col("parcel").alias("item")).agg(F.sum("size").alias("size"))
    )
    subset_shards = _assign_item_shards(subsets, num_shards).withColumnRenamed(
        "item", "parcel"
    )
    return members.join(subset_shards, "parcel").select("item", "shard")


def _assign_bucket_subsets(
    items: DataFrame, num_buckets: int, num_shards: int
) -> DataFrame:
    """Add ``parcel``, an id that encodes the item's bucket and its subset within that bucket."""

    def partition_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("item")
        offset = bucket["bucket"][0].as_py() * num_shards
        subset_ids = [
            offset + subset
            for subset in largest_differencing(bucket["size"].to_pylist(), num_shards)
        ]
        return pa.table(
            {"item": bucket["item"], "size": bucket["size"], "parcel": subset_ids}
        )

    # Bucket sizes range from zero to twice the average. Equal buckets would leave no small subsets for balancing shards.
    bucket_id = floor(sqrt(hash_to_fraction(xxhash64("item"))) * num_buckets)
    grouped = items.withColumn(
        "bucket", least(bucket_id, lit(num_buckets - 1))
    ).groupBy("bucket")
    return materialize(
        grouped.applyInArrow(partition_bucket, "item long, size long, parcel long")
    )
