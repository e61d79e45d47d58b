"""Append to the ``songplays`` fact table as events arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.maintenance.appends import append_events
from playmart.maintenance.merges import insert_dimension_rows
from playmart.streaming.runner import StreamRun
from playmart.warehouse import Warehouse


def start_songplays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Append events to staging and plays to ``songplays``, dropping duplicates however late they arrive.

    Each batch loads the same tables that the daily job writes and the reports read. Tracking every event would
    make the state store too large, so a batch is deduplicated against the staged events for the days it covers.
    This also makes batch retries idempotent. Plays without a timestamp or user are quarantined.
    """
    update_dimensions = partial(insert_dimension_rows, warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = warehouse.without_erased(batch_df)
        # Each scan of a batch re-reads all source columns, whereas scans of the staged data allow column pruning.
        append_events(
            warehouse,
            batch_df,
            catalog,
            keep_repeats=False,
            on_staged=update_dimensions,
        )

    return run.start(events, process_batch)
