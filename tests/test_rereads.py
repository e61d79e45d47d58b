"""Check that loads avoid redundant scans of events and stored tables while still writing the correct rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from playmart import apply_delivery
from playmart.functions.timeparts import DAY_MS
from playmart.maintenance import appends, delivery, merges
from playmart.operators import joins
from playmart.operators.layout import temporarily
from playmart.plans import star
from playmart.plans.refresh import build_from_history
from playmart.schemas import (
    LOG_LOADS,
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_LOGS,
    TIME,
    USERS,
    Table,
)
from playmart.streaming.fact import start_songplays
from playmart.streaming.runner import StreamRun
from tests.builders import (
    make_arrow_table,
    bytes_read,
    make_catalog_df,
    make_logs_df,
    play,
    record,
    write_delivery,
)
from tests.compare import assert_same_rows

HISTORICAL_EVENTS = [play(1000), play(1000), play(-DAY_MS, 2), play(None, 3), {}]
NEW_EVENTS = [
    play(1500),
    play(-DAY_MS - 1, 4),
    play(7000, None),
    play(None, 5),
    play(None, 5),
    {"user_id": 6},
]


def attach_read_counter(df):
    """Return an instrumented DataFrame and an accumulator incremented each time a row is evaluated."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.filter(count_read_udf()), read_counter


def assert_dimensions_match_rebuild(warehouse, events):
    logs = make_logs_df(warehouse.spark, events)
    for table, rebuilt_df in {USERS: star.users(logs), TIME: star.time(logs)}.items():
        assert_same_rows(warehouse.read(table).collect(), rebuilt_df.collect())


def test_dimensions_merge_only_new_events_even_after_failure(
    spark, warehouse, monkeypatch, tmp_path
):
    build_from_history(
        warehouse,
        make_logs_df(spark, HISTORICAL_EVENTS),
        make_catalog_df(spark, [record("SO1")]),
    )
    input_paths = write_delivery(tmp_path, [record("SO2", title="Late")], NEW_EVENTS)
    merge_input_counts = []

    def fail_once_then_merge(warehouse, events, *args):
        merge_input_counts.append(events.count())
        if len(merge_input_counts) == 1:
            raise OSError("power cut")
        return merges.insert_dimension_rows(warehouse, events, *args)

    monkeypatch.setattr(delivery, "insert_dimension_rows", fail_once_then_merge)
    with pytest.raises(OSError):
        apply_delivery(
            warehouse, *input_paths, more_events=make_logs_df(spark, HISTORICAL_EVENTS)
        )
    assert warehouse.read(SONGPLAYS).count() == 3
    inserted_counts = dict(
        apply_delivery(
            warehouse, *input_paths, more_events=make_logs_df(spark, HISTORICAL_EVENTS)
        ).collect()
    )

    assert_dimensions_match_rebuild(warehouse, HISTORICAL_EVENTS + NEW_EVENTS)
    assert [
        inserted_counts[name] for name in ("users", "time", "songs", "artists")
    ] == [3, 1, 1, 0]
    assert warehouse.read(SONGPLAYS).count() == 5
    assert merge_input_counts == [5, 5, 0]


def test_insert_does_not_rescan_keys_below_recorded_lower_bound(spark, warehouse):
    table = Table(
        "keyed",
        {"id": "bigint", "n": "int"},
        key="id",
        generated_key=True,
        numbered_by="load_no",
    )
    sparse_keys = spark.range(200_000, numPartitions=1).selectExpr(
        "xxhash64(id) >>> 8 AS id", "1 AS load_no"
    )
    warehouse.insert(table, sparse_keys)
    # Hadoop does not count the bytes of vectored reads.
    with temporarily(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = bytes_read(spark)
        warehouse.insert(table, spark.sql("SELECT 7 AS n, 1 AS load_no"))
        assert bytes_read(spark) - bytes_before < 200_000
    assert (
        warehouse.read(table).filter("n = 7").first().id
        == sparse_keys.agg(F.max("id")).first()[0] + 1
    )


def test_songplays_stream_scans_each_batch_at_most_three_times(
    spark, warehouse, no_broadcast, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    batches = [HISTORICAL_EVENTS, HISTORICAL_EVENTS + NEW_EVENTS, []]
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(rows, STAGING_LOGS.columns),
            input_dir / f"{batch_id}.parquet",
        )
    source = (
        spark.readStream.schema(STAGING_LOGS.ddl)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    events, read_counter = attach_read_counter(source)
    run = StreamRun(str(tmp_path / "checkpoint"), partitions=1)
    start_songplays(
        warehouse, events, make_catalog_df(spark, [record("SO1")] * 2), run
    ).awaitTermination()

    assert_dimensions_match_rebuild(warehouse, HISTORICAL_EVENTS + NEW_EVENTS)
    assert [
        warehouse.read(table).count()
        for table in (STAGING_LOGS, SONGPLAYS, REJECTED_PLAYS)
    ] == [9, 8, 3]
    assert read_counter.value <= 3 * sum(map(len, batches))


@pytest.mark.parametrize("size", [0, 3, 20_000])
def test_skew_split_counts_rows_and_detects_hot_null_key_in_one_pass(
    spark, no_broadcast, size
):
    df, read_counter = attach_read_counter(
        spark.range(size, numPartitions=2).selectExpr(
            "if(id % 5 = 0, NULL, id) AS session"
        )
    )
    non_skewed_df, skewed_df, count = joins.SkewedKeys(df, ["session"]).split()
    assert read_counter.value == count == size
    assert (non_skewed_df.count(), skewed_df and skewed_df.count()) == (
        (16_000, 4000) if size > 3 else (size, None)
    )


@pytest.mark.parametrize(
    ("events", "entry", "fact_rows"),
    [
        (HISTORICAL_EVENTS, (5, 4, -DAY_MS, 1000), 3),
        ([{}, {}], (2, 0, None, None), 0),
        ([], (0, 0, None, None), 0),
    ],
)
def test_load_count_and_summary_are_computed_in_one_pass(
    spark, warehouse, monkeypatch, events, entry, fact_rows
):
    original_read_part = warehouse.read_part
    read_counters = []

    def read_part_with_counter(table, number):
        df, read_counter = attach_read_counter(original_read_part(table, number))
        read_counters.append(read_counter)
        return df

    monkeypatch.setattr(warehouse, "read_part", read_part_with_counter)
    appends.append_events(
        warehouse, make_logs_df(spark, events), make_catalog_df(spark, [record("SO1")])
    )
    assert_same_rows(warehouse.read(LOG_LOADS).collect(), [entry])
    assert warehouse.read(SONGPLAYS).count() == fact_rows
    # One scan each for the load summary, the fact table and its quarantine table.
    assert sum(read_counter.value for read_counter in read_counters) == 3 * len(events)
