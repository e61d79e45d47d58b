"""Tests for single-table builds, exports and the resumable build."""

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, raise_error, when

from playmart.errors import RequiredValueError, StepFailedError, UnbalancedLoadError
from playmart.functions.timeparts import DAY_MS, epoch_seconds
from playmart.operators.ranges import repartition_by_time_range
from playmart.plain_sql import load_plain_sql
from playmart.plans import builds, exports, resume, star
from playmart.quality.reconcile import reconcile_fact
from playmart.schemas import SONGPLAYS, TIME, USERS
from playmart.sources.data_folder import DataFolder
from playmart.warehouse import Warehouse, get_draft_table
from tests.builders import make_catalog_df, list_input_files, make_logs_df, play, record
from tests.compare import assert_matches_sql, assert_same_rows


def test_counts_plays_with_null_timestamp(spark, warehouse):
    result = builds.write_time_dimension(
        warehouse,
        make_logs_df(spark, [play(1), play(999, None), play(None), {"user_id": 1}]),
    )
    assert (result.rows.count(), result.plays_without_time) == (1, 1)


def test_strict_fact_build_reports_null_column(spark, warehouse):
    catalog = make_catalog_df(spark, [record("SO1")])
    builds.write_songplays(
        warehouse, make_logs_df(spark, [play(1)]), catalog, strict=True
    )
    with pytest.raises(RequiredValueError, match="start_time"):
        builds.write_songplays(
            warehouse,
            make_logs_df(spark, [play(2), play(3), play(None)]),
            catalog,
            strict=True,
        )
    assert warehouse.read(SONGPLAYS).count() == 1


def test_fact_matches_reference_sql_without_broadcast_join(
    spark, rough_data, no_broadcast
):
    data = DataFolder(spark, rough_data)
    fact_df = star.songplays(data.logs, data.catalog).select(
        *list(SONGPLAYS.columns)[1:]
    )
    assert_matches_sql(fact_df, rough_data, load_plain_sql("build_songplays"))


def test_inserts_only_valid_months(spark, warehouse):
    logs = make_logs_df(
        spark,
        [
            play(1),
            play(2),
            play(31 * DAY_MS),
            play(32 * DAY_MS, None),
            play(None, None),
            play(-1),
        ],
    )
    audit_df = builds.insert_valid_months(
        warehouse, logs, make_catalog_df(spark, [record("SO1"), record("SO2")])
    )
    expected = [
        ("1969-12", True, None, 2),
        ("1970-01", True, None, 4),
        ("1970-02", False, "user_id", 0),
        ("unknown", False, "start_time,user_id", 0),
    ]
    assert_same_rows(
        audit_df.select("batch", "accepted", "refused_for", "fact_rows").collect(),
        expected,
    )


def test_time_ranges_are_balanced_sorted_and_disjoint(spark, warehouse, medium_data):
    data = DataFolder(spark, medium_data)
    skewed_ts = when(pmod(F.hash("ts"), lit(3)) == 0, 1_580_000_000_000).otherwise(
        col("ts")
    )
    builds.write_fact_in_time_ranges(
        warehouse, data.logs.withColumn("ts", skewed_ts), data.catalog
    )

    times_by_file = [
        pq.read_table(file)["start_time"].to_pylist()
        for file in list_input_files(warehouse.read(SONGPLAYS))
    ]
    rows_per_second = Counter(time for times in times_by_file for time in times)
    assert len(times_by_file) >= 4 and all(
        times == sorted(times) for times in times_by_file
    )
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(times_by_file))
    assert max(map(len, times_by_file)) <= 2 * rows_per_second.total() / len(
        times_by_file
    ) + max(rows_per_second.values())

    days_by_file = [{time.date() for time in times} for times in times_by_file]
    for day in builds.fact_files_by_day(warehouse).collect():
        file_numbers = [
            number
            for number, days in enumerate(days_by_file, start=1)
            if day.play_date in days
        ]
        assert (day.first_file, day.last_file) == (file_numbers[0], file_numbers[-1])


@pytest.mark.parametrize("busy_second", [-1, 75, 150])
def test_writes_at_least_four_time_ranges_regardless_of_skew_position(
    spark, warehouse, busy_second
):
    events = [play(second * 1000, song="Rare") for second in range(150)] + [
        play(busy_second * 1000)
    ] * 100
    builds.write_fact_in_time_ranges(
        warehouse,
        make_logs_df(spark, events),
        make_catalog_df(spark, [record("SO1")] * 20),
    )
    times_by_file = [
        pq.read_table(file)["start_time"].to_pylist()
        for file in list_input_files(warehouse.read(SONGPLAYS))
    ]
    assert len(times_by_file) >= 4 and sum(map(len, times_by_file)) == 2150
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(times_by_file))
    assert all(
        len(times) - max(Counter(times).values()) <= 2 * 2150 / len(times_by_file)
        for times in times_by_file
    )


def test_computes_fact_once_and_splits_skewed_second_across_files(
    spark, warehouse, large_data
):
    data = DataFolder(spark, large_data)
    observation = Observation()
    skewed_ts = when(pmod(F.hash("ts"), lit(2)) == 0, 1_580_000_000_000).otherwise(
        col("ts")
    )
    logs = data.logs.withColumn("ts", skewed_ts).repartition(64)
    fact_df = star.songplays(logs, data.catalog).observe(
        observation, count("*").alias("rows")
    )
    epoch_second = epoch_seconds("start_time")
    written_df = warehouse.replace(
        SONGPLAYS.as_arranged(),
        repartition_by_time_range(
            fact_df, epoch_second, star.select_fact_plays(logs), 10
        ),
    )
    times_by_file = [
        pq.read_table(file)["start_time"].to_pylist()
        for file in list_input_files(written_df)
    ]
    assert (
        sum(map(len, times_by_file))
        == observation.get["rows"]
        > 3 * max(map(len, times_by_file))
    )
    assert (times := [time for times in times_by_file for time in times]) == sorted(
        times
    )


def test_export_overwrites_previous_output(spark, warehouse):
    catalog = make_catalog_df(spark, [record("SO1")])
    for days in ([0, 40], [400]):
        logs = make_logs_df(spark, [play(day * DAY_MS) for day in days])
        dimensions = star.users(logs), star.songs(catalog), star.artists(catalog)
        exported_df = exports.write_wide_plays(
            warehouse, star.songplays(logs, catalog), *dimensions
        )
    (file,) = list_input_files(exported_df)
    assert file.parts[-4:-1] == ("wide_plays", "year=1971", "month=2")
    assert list(file.parents[2].rglob("*.parquet")) == [file]


def test_fact_reconciliation_raises_on_row_count_mismatch(spark, warehouse):
    logs = make_logs_df(spark, [play(1)])
    catalog = make_catalog_df(spark, [record("SO1")])
    builds.write_songplays(
        warehouse, make_logs_df(spark, [play(1), play(DAY_MS)]), catalog
    )
    with pytest.raises(UnbalancedLoadError, match="1 rows on 1970-01-02"):
        reconcile_fact(warehouse, logs, catalog)


def test_failed_build_resumes_without_rerunning_completed_steps_or_duplicating_rows(
    spark, warehouse, caplog
):
    steps = resume.plan_star_schema_steps(
        make_logs_df(spark, [play(1000), play(2000)]),
        make_catalog_df(spark, [record("SO1")]),
    )
    failing_steps = steps | {
        TIME: steps[TIME].withColumn("hour", raise_error(lit("disk full")).cast("int"))
    }
    with pytest.raises(StepFailedError, match="time in 3 attempts"):
        resume.run_build(warehouse, "monday", failing_steps, pause_seconds=0)
    assert [
        entry.args[0] for entry in caplog.records if entry.name == resume.__name__
    ] == [1, 2]

    warehouse.insert(get_draft_table(TIME), steps[TIME].limit(1))
    assert not warehouse.exists(TIME)
    user_files = list_input_files(warehouse.read(USERS))
    summary_df = resume.run_build(
        Warehouse(spark.newSession(), warehouse.database), "monday", steps
    )
    expected = [
        ("users", 1, 1),
        ("songs", 1, 1),
        ("artists", 1, 1),
        ("time", 2, 2),
        ("songplays", 2, 2),
    ]
    assert_same_rows(summary_df.collect(), expected)
    assert list_input_files(warehouse.read(USERS)) == user_files

    assert resume.run_build(warehouse, "tuesday", {USERS: steps[USERS]}).collect() == [
        ("users", 1, 1)
    ]
    assert list_input_files(warehouse.read(USERS)) != user_files
