"""Check that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.errors import CheckpointMismatchError
from playmart.functions.timeparts import DAY_MS, HOUR_MS
from playmart.plain_sql import load_plain_sql
from playmart.schemas import (
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_LOGS,
    Table,
    quarantine_of,
)
from playmart.scratch import materialize
from playmart.sources.data_folder import DataFolder
from playmart.sources.path_lists import paths_from_column_names
from playmart.streaming import (
    activity,
    attribution,
    charts,
    fact,
    ingest,
    levels,
    visits,
)
from playmart.streaming.runner import StreamRun, replay
from playmart.streaming.tables import AppendTable, UpsertTable
from tests.builders import (
    make_arrow_table,
    bytes_read,
    make_catalog_df,
    list_input_files,
    play,
    record,
    rows_in,
    write_files,
)
from tests.compare import assert_matches_sql, assert_same_rows

JOBS = {
    "stream_songplays": (
        fact.start_songplays,
        lambda warehouse: warehouse.read(SONGPLAYS),
    ),
    "stream_hourly_activity": (
        activity.start_hourly_activity,
        lambda warehouse: warehouse.read(activity.HOURLY_ACTIVITY),
    ),
    "stream_users_per_level": (levels.start_users, levels.live_level_counts),
    "stream_top_songs": (
        charts.start_daily_charts,
        lambda warehouse: warehouse.read(charts.DAILY_CHARTS),
    ),
    "stream_listening_visits": (
        visits.start_visits,
        lambda warehouse: warehouse.read(visits.VISITS),
    ),
    "stream_advert_attribution": (
        attribution.start_attribution,
        attribution.attributed_upgrades,
    ),
}


class CrashBeforeCommitRun(StreamRun):
    """Simulate a crash after the second micro-batch is written but before Spark commits it to the checkpoint."""

    def start(self, df, process_batch, mode="append"):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("power cut")

        return super().start(df, process_then_crash, mode)


def write_input_file(input_dir, name, events):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(events, STAGING_LOGS.columns), input_dir / f"{name}.parquet"
    )


def read_input_stream(spark, input_dir):
    return (
        spark.readStream.schema(STAGING_LOGS.ddl)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_after_out_of_order_events_and_crash(
    spark, warehouse, rough_data, tmp_path, name
):
    start_job, read_result = JOBS[name]
    job_kwargs = (
        {"catalog": DataFolder(spark, rough_data).catalog}
        if start_job is fact.start_songplays
        else {}
    )
    input_dir = tmp_path / "inbox"
    checkpoint = str(tmp_path / "checkpoint")
    events = list(rows_in(rough_data, "app_logs"))
    random.Random(6).shuffle(events)

    write_input_file(input_dir, "first", events[:300])
    write_input_file(input_dir, "second", events[300:1200])
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_job(
            warehouse,
            read_input_stream(spark, input_dir),
            run=CrashBeforeCommitRun(checkpoint),
            **job_kwargs,
        ).awaitTermination()
    write_input_file(input_dir, "third", events[1200:])
    start_job(
        warehouse,
        read_input_stream(spark, input_dir),
        run=StreamRun(checkpoint),
        **job_kwargs,
    ).awaitTermination()

    assert_matches_sql(
        read_result(warehouse), rough_data, load_plain_sql(name), ["songplay_id"]
    )
    if start_job is fact.start_songplays:
        keys = [row.songplay_id for row in read_result(warehouse).collect()]
        assert len(keys) == len(set(keys)) and min(keys) >= 0
        incomplete_plays = {
            str(row)
            for row in events
            if row["artist"] is not None and None in (row["ts"], row["user_id"])
        }
        assert warehouse.read(REJECTED_PLAYS).count() == len(incomplete_plays)


def test_late_event_merges_visits_and_next_event_extends_merged_visit(
    spark, warehouse, tmp_path
):
    gap = visits.INACTIVITY_GAP_MS
    input_dir = tmp_path / "inbox"
    run = StreamRun(str(tmp_path / "checkpoint"))
    batches = [
        ([0, 2 * gap], [(0, 0, 1), (2 * gap, 2 * gap, 1)]),
        ([gap], [(0, 2 * gap, 3)]),
        ([3 * gap, 4 * gap + 1], [(0, 3 * gap, 4), (4 * gap + 1, 4 * gap + 1, 1)]),
    ]
    for batch_id, (timestamps, expected) in enumerate(batches):
        write_input_file(input_dir, str(batch_id), map(play, timestamps))
        visits.start_visits(
            warehouse, read_input_stream(spark, input_dir), run
        ).awaitTermination()
        assert_same_rows(
            warehouse.read(visits.VISITS)
            .select("start_ts", "end_ts", "events")
            .collect(),
            expected,
        )


def test_new_log_files_are_ingested_exactly_once(spark, warehouse, tmp_path):
    line = json.dumps(play(1))
    input_dir = tmp_path / "inbox"
    checkpoint = str(tmp_path / "checkpoint")

    def run_ingest(run_cls):
        lines = ingest.watch_folder(spark, str(input_dir), files_per_batch=1)
        ingest.start_log_ingest(
            warehouse, lines, paths_from_column_names(STAGING_LOGS), run_cls(checkpoint)
        ).awaitTermination()

    # The truncated lines are synthetic malformed records.
    write_files(
        input_dir, {f"01/{name}": f"{line}\n\n{line}\n{line[:9]}" for name in "ab"}
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_ingest(CrashBeforeCommitRun)
    write_files(input_dir, {"02/c": line})
    run_ingest(StreamRun)

    file_stats = [
        (row.file_path[-1], row.loaded, row.rejected)
        for row in ingest.ingested_files(warehouse).collect()
    ]
    assert_same_rows(file_stats, [("a", 2, 1), ("b", 2, 1), ("c", 1, 0)])
    rejected_df = warehouse.read(quarantine_of(ingest.LIVE_LOGS))
    assert rejected_df.select("line_no", "reason").collect() == [(4, "malformed")] * 2


def test_compaction_preserves_rows_and_allows_last_batch_retry(spark, warehouse):
    table = Table("counts", {"id": "bigint", "n": "int"})
    counts = UpsertTable(warehouse, table, ["id"], live="n > 0", compact_every=3)
    for batch_id, id_range, n in [
        (0, (0, 4), 1),
        (1, (1, 3), 2),
        (2, (2, 3), 0),
        (3, (3, 5), 3),
        (3, (3, 5), 3),
    ]:
        counts.write(spark.range(*id_range).selectExpr("id", f"{n} AS n"), batch_id)
    assert warehouse.part_numbers(
        table.named("counts_changes").numbered("batch_id")
    ) == [2, 3]
    assert_same_rows(counts.before(3).collect(), [(0, 1), (1, 2), (3, 1)])
    assert_same_rows(warehouse.read(table).collect(), [(0, 1), (1, 2), (3, 3), (4, 3)])


def test_compaction_runs_per_day_partition_and_preserves_deletes(spark, warehouse):
    table = Table("counts", {"id": "bigint", "n": "int"}).partitioned(day="int")
    counts = UpsertTable(warehouse, table, ["day", "id"], live="n > 0", compact_every=2)
    batches = [(0, -1, (0, 1), 9), (1, 5, (0, 3), 1), (2, 5, (0, 1), 0)]
    batches += [(3, 5, (1, 2), 2), (3, 5, (1, 2), 2), (4, 6, (0, 1), 4)]
    for batch_id, day, id_range, n in batches:
        counts.write(
            spark.range(*id_range).selectExpr("id", f"{n} AS n", f"{day} AS day"),
            batch_id,
        )
    assert sorted(
        warehouse.partitions(table.named("counts_changes").numbered("batch_id"))
    ) == [(0, -1), (3, 5), (4, 6)]
    assert_same_rows(
        warehouse.read(table).collect(), [(0, 9, -1), (1, 2, 5), (2, 1, 5), (0, 4, 6)]
    )


@pytest.mark.parametrize(
    "name", ["stream_songplays", "stream_listening_visits", "stream_advert_attribution"]
)
def test_bytes_read_per_batch_with_very_late_event_stay_bounded_as_history_grows(
    spark, warehouse, tmp_path, name
):
    start_job = JOBS[name][0]
    rng = random.Random(8)
    bytes_per_batch = []
    job_kwargs = (
        {"catalog": make_catalog_df(spark, [record("SO1")])}
        if start_job is fact.start_songplays
        else {}
    )

    class InstrumentedRun(StreamRun):
        def start(self, df, process_batch, mode="append"):
            def process_and_measure(batch_df, batch_id):
                bytes_before = bytes_read(spark)
                process_batch(batch_df, batch_id)
                bytes_per_batch.append(bytes_read(spark) - bytes_before)

            return super().start(df, process_and_measure, mode)

    for day in range(20):
        timestamps = [
            day * DAY_MS + HOUR_MS + rng.randrange(60_000) for _ in range(4000)
        ] + [(day - 900) * DAY_MS]
        events = [
            play(ts, n % 2000, page="Advert", user_agent=rng.randbytes(20).hex())
            for n, ts in enumerate(timestamps)
        ]
        write_input_file(tmp_path / "inbox", f"{day:02}", events)
    run = InstrumentedRun(str(tmp_path / "checkpoint"), partitions=1)
    start_job(
        warehouse, read_input_stream(spark, tmp_path / "inbox"), run=run, **job_kwargs
    ).awaitTermination()
    assert (
        len(bytes_per_batch) == 20
        and 0 < bytes_per_batch[-1] < 1.2 * bytes_per_batch[2]
    )


def test_new_checkpoint_cannot_overwrite_non_empty_table(spark, warehouse):
    table = AppendTable(warehouse, Table("numbers", {"id": "bigint"}))
    for batch_id in (0, 1, 1):
        table.write(spark.range(2), batch_id)
    with pytest.raises(CheckpointMismatchError):
        table.write(spark.range(9), 0)
    assert table.before(2).count() == 4


def test_replay_runs_multiple_batches_with_rocksdb_state_and_cleans_up(
    spark, small_data
):
    data = DataFolder(spark, small_data)
    totals = []
    scratch_files = []
    original_conf = spark.conf.getAll

    def record_batch(batch_df, _):
        materialized_df = materialize(batch_df)
        totals.append(materialized_df.first()[0])
        scratch_files.extend(list_input_files(materialized_df))

    counts = replay(spark, data.log_history, STAGING_LOGS.ddl).groupBy().count()
    query = StreamRun.temporary(data.logs).start(counts, record_batch, mode="update")
    query.awaitTermination()
    assert len(totals) == 3 and totals[-1] == data.logs.count()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert scratch_files and not any(file.exists() for file in scratch_files)
    assert spark.conf.getAll == original_conf
