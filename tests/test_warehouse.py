"""Tests for table constraints, generated keys, file layout, safe replacement and checkpointing."""

from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif

from playmart import scratch
from playmart.errors import PlaymartError, RequiredValueError
from playmart.schemas import Table
from playmart.warehouse import Warehouse
from tests.builders import list_input_files, local_path, settings

NOTES_TABLE = Table("notes", {"id": "bigint", "text": "string"}, key="id")
FACTS_TABLE = Table(
    "facts",
    {"key": "bigint", "id": "bigint"},
    key="key",
    generated_key=True,
    sort_key="id",
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_sorted_ids(warehouse, table=NOTES_TABLE):
    return sorted(row.id for row in warehouse.read(table).collect())


def test_insert_matches_columns_by_name_and_allows_duplicate_keys(spark, warehouse):
    warehouse.insert(NOTES_TABLE, spark.sql("SELECT 'one' AS text, 1 AS id"))
    warehouse.create(NOTES_TABLE)
    warehouse.insert(NOTES_TABLE, spark.range(1, 2))
    assert set(warehouse.read(NOTES_TABLE).collect()) == {(1, "one"), (1, None)}
    assert warehouse.read(NOTES_TABLE).dtypes == list(NOTES_TABLE.columns.items())
    with pytest.raises(ValueError, match="other"):
        warehouse.insert(NOTES_TABLE, spark.sql("SELECT 1 AS id, 2 AS other"))


def test_drop_deletes_data_files_and_is_idempotent(spark, warehouse):
    warehouse.drop(NOTES_TABLE)
    files = list_input_files(warehouse.replace(NOTES_TABLE, spark.range(3)))
    warehouse.drop(NOTES_TABLE)
    warehouse.drop(NOTES_TABLE)
    assert files and not any(file.exists() for file in files)


def test_null_key_fails_entire_insert(spark, warehouse):
    warehouse.insert(NOTES_TABLE, spark.range(2))
    with pytest.raises(RequiredValueError, match="column id"):
        warehouse.insert(
            NOTES_TABLE, spark.range(100).select(nullif("id", lit(99)).alias("id"))
        )
    warehouse.insert(NOTES_TABLE, spark.range(2, 3))
    assert read_sorted_ids(warehouse) == [0, 1, 2]


def test_generated_keys_are_unique_across_appends(spark, warehouse):
    with settings(spark, NO_COALESCE_CONF):
        for _ in range(3):
            warehouse.insert(FACTS_TABLE, spark.range(1000))
    keys = {row.key for row in warehouse.read(FACTS_TABLE).collect()}
    assert len(keys) == 3000 and min(keys) == 0


def test_write_part_overwrites_existing_partition(spark, warehouse):
    table = FACTS_TABLE.numbered("load")
    for load_number, row_count in [(1, 5), (2, 4), (2, 0), (3, 2), (3, 3)]:
        warehouse.write_part(table, load_number, spark.range(row_count))
    stored_rows = warehouse.read_numbered(table).collect()
    assert sorted(row.load for row in stored_rows) == [1] * 5 + [3] * 3
    assert len({row.key for row in stored_rows}) == 8


def test_sorted_table_is_range_partitioned_and_splits_hot_key_across_files(
    spark, warehouse
):
    skewed_df = spark.range(0, 24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 777, pmod(hash(id), 5000)) AS id"
    )
    with settings(spark, NO_COALESCE_CONF):
        ids_by_file = [
            pq.read_table(file)["id"].to_pylist()
            for file in list_input_files(warehouse.replace(FACTS_TABLE, skewed_df))
        ]
    assert all(ids == sorted(ids) for ids in ids_by_file)
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(ids_by_file))
    assert max(map(len, ids_by_file)) < 24_000 / 4


def test_even_distribution_rebalances_skewed_input(spark, warehouse):
    with settings(spark, NO_COALESCE_CONF):
        stored_df = warehouse.replace(
            Table("even", NOTES_TABLE.columns, even=True),
            spark.range(0, 800, numPartitions=1),
        )
    assert [
        pq.read_metadata(file).num_rows for file in list_input_files(stored_df)
    ] == [100] * 8


def test_failed_swap_rolls_back_all_tables(spark, warehouse, monkeypatch):
    other_table = NOTES_TABLE.named("other")
    warehouse.replace_all({NOTES_TABLE: spark.range(1), other_table: spark.range(2)})
    original_rename = warehouse._rename

    def fail_on_last_rename(source, target):
        if source.name == "other__draft":
            raise OSError("catalog unavailable")
        original_rename(source, target)

    monkeypatch.setattr(warehouse, "_rename", fail_on_last_rename)
    with pytest.raises(OSError):
        warehouse.replace_all(
            {NOTES_TABLE: spark.range(5), other_table: spark.range(5)}
        )
    assert (read_sorted_ids(warehouse), read_sorted_ids(warehouse, other_table)) == (
        [0],
        [0, 1],
    )
    assert sorted(path.name for path in local_path(warehouse.location).iterdir()) == [
        "notes",
        "other",
    ]


def test_table_is_recovered_from_backup_after_interrupted_swap(spark, warehouse):
    warehouse.insert(NOTES_TABLE, spark.range(2))
    warehouse._rename(NOTES_TABLE, NOTES_TABLE.named("notes__previous"))
    assert warehouse.exists(NOTES_TABLE) and read_sorted_ids(warehouse) == [0, 1]
    warehouse.insert(NOTES_TABLE, spark.range(2, 3))
    assert read_sorted_ids(warehouse) == [0, 1, 2]

    warehouse._rename(NOTES_TABLE, NOTES_TABLE.named("notes__previous"))
    warehouse.replace(NOTES_TABLE, warehouse.read(NOTES_TABLE).filter("id > 0"))
    assert read_sorted_ids(warehouse) == [1, 2]
    assert [path.name for path in local_path(warehouse.location).iterdir()] == ["notes"]


def test_rejects_invalid_database_name_and_location(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, "a`; DROP")
    with pytest.raises(ValueError, match="spaces"):
        Warehouse(spark, "spaced", str(tmp_path / "two words"))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir)
        for file in list_input_files(scratch.materialize(spark.range(3)))
    )


def test_loop_state_deletes_files_from_previous_iterations(spark):
    state = scratch.LoopState(spark)
    df = spark.range(3)
    intermediate_files = []

    def double_ids(input_df):
        intermediate_df = scratch.materialize(input_df)
        intermediate_files.extend(
            list_input_files(intermediate_df) + list_input_files(input_df)
        )
        return intermediate_df.selectExpr("id * 2 AS id")

    for _ in range(3):
        df = state.advance(double_ids, df)
    assert sorted(df.collect()) == [(0,), (8,), (16,)]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    fake_context = type(
        "Context", (), {"master": master, "getCheckpointDir": lambda self: None}
    )()
    with pytest.raises(PlaymartError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(conf={}, sparkContext=fake_context), "rows"
        )
