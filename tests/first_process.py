"""Simulate a job that crashes mid-write. Runs in a separate process with Spark's default catalog."""

import sys
from pathlib import Path

from pyspark.sql import SparkSession

from playmart import Warehouse, refresh_warehouse
from playmart.plans.resume import run_build
from playmart.schemas import SONGS, STAGING_LOGS, TIME, Table
from playmart.streaming.runner import StreamRun
from playmart.streaming.visits import start_visits
from playmart.warehouse import get_draft_table
from tests.builders import make_logs_df, play, record, write_delivery

STEPS = [Table(name, {"id": "bigint"}) for name in ("step_one", "step_two")]


def stream_visits(warehouse: Warehouse, root: Path, ts: int) -> None:
    spark = warehouse.spark
    source_dir = str(root / "inbox")
    make_logs_df(spark, [play(ts)]).write.mode("append").parquet(source_dir)
    events_df = spark.readStream.schema(STAGING_LOGS.ddl).parquet(source_dir)
    start_visits(
        warehouse, events_df, StreamRun(str(root / "checkpoint"), partitions=2)
    ).awaitTermination()


def main(root: Path) -> None:
    builder = SparkSession.builder.master("local[2]").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.config("spark.sql.warehouse.dir", str(root)).getOrCreate()
    warehouse = Warehouse(spark, "music")
    refresh_warehouse(
        warehouse,
        *write_delivery(root / "first", [record("SO1")], [play(1000), play(2000, 2)]),
    )
    run_build(warehouse, "monday", {STEPS[0]: spark.range(1)})
    stream_visits(warehouse, root, 0)
    warehouse.insert(get_draft_table(STEPS[1]), spark.range(7))
    warehouse.insert(get_draft_table(TIME), warehouse.read(TIME).limit(1))
    spark.sql(f"ALTER TABLE music.{SONGS.name} RENAME TO music.{SONGS.name}__previous")


if __name__ == "__main__":
    main(Path(sys.argv[1]))
