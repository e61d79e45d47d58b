"""Check that a warehouse persists across process restarts using only Spark's default catalog."""

import subprocess
import sys
from pathlib import Path

import pytest

from playmart import Warehouse, apply_delivery, refresh_warehouse, standard_reports
from playmart.errors import NoWarehouseError, RequiredValueError
from playmart.plans.resume import run_build
from playmart.schemas import SONGPLAYS, TIME, WAREHOUSE_TABLES
from playmart.streaming.visits import VISITS
from tests import first_process
from tests.builders import play, record, write_delivery
from tests.compare import assert_same_rows


def snapshot_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*")}


def test_new_process_can_report_append_resume_and_refresh(spark, tmp_path):
    command = [sys.executable, "-m", first_process.__name__, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    warehouse_dir = tmp_path / "music.db"
    mtimes_before = snapshot_mtimes(warehouse_dir)

    Warehouse.open(spark, str(warehouse_dir))
    warehouse = Warehouse.open(spark, str(warehouse_dir))
    assert snapshot_mtimes(warehouse_dir) == mtimes_before
    assert standard_reports(warehouse).select("label", "total").collect() == [
        ("Echo", 2),
        (None, 2),
    ]
    assert (
        spark.sql("SELECT count(*) FROM music.songplays").first()[0]
        == warehouse.read(TIME).count()
        == 2
    )
    assert warehouse.read(VISITS).count() == 1 and not warehouse.exists(
        first_process.STEPS[1]
    )
    tables_by_name = {table.name: table for table in warehouse.tables()}
    assert all(
        vars(tables_by_name[table.name]) == vars(table) for table in WAREHOUSE_TABLES
    )
    with pytest.raises(RequiredValueError):
        warehouse.insert(tables_by_name["songplays"], spark.sql("SELECT 1L AS user_id"))

    delivery = write_delivery(
        tmp_path / "second", [record("SO2", title="Late")], [play(1000), play(3000)]
    )
    apply_delivery(warehouse, *delivery)
    keys = [row.songplay_id for row in warehouse.read(SONGPLAYS).collect()]
    assert len(keys) == len(set(keys)) == 3

    completed_steps = run_build(
        warehouse, "monday", dict.fromkeys(first_process.STEPS, spark.range(2))
    )
    assert_same_rows(
        completed_steps.collect(), [("step_one", 1, 1), ("step_two", 2, 2)]
    )
    first_process.stream_visits(warehouse, tmp_path, 5)
    assert warehouse.read(VISITS).collect() == [(1, 0, 5, 2, 2)]

    old_files = list((warehouse_dir / "songplays").rglob("*.parquet"))
    assert ("songplays", 2, 2) in refresh_warehouse(warehouse, *delivery).collect()
    assert not any(file.exists() for file in old_files) and not list(
        warehouse_dir.glob("*__*")
    )


def test_open_rejects_directory_without_warehouse(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "songplays"))
    for directory in (tmp_path, tmp_path / "absent"):
        with pytest.raises(NoWarehouseError, match="holds no warehouse"):
            Warehouse.open(spark, str(directory))


def test_database_name_cannot_be_reused_for_another_location(
    spark, warehouse, tmp_path
):
    warehouse.create(TIME)
    with pytest.raises(NoWarehouseError, match="choose another name"):
        Warehouse(spark, warehouse.database, str(tmp_path))
