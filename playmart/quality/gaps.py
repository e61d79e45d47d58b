"""Detect missing events from gaps in each session's sequence numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from playmart.functions.events import SESSION_KEY, all_not_null
from playmart.operators.ordered import SlicedWindow

_SLICE_BITS = 16


def find_sequence_gaps(logs: DataFrame) -> DataFrame:
    """Return one row per range of ``item_in_session`` values missing between two events of a session."""
    sequenced_events = logs.filter(all_not_null(*SESSION_KEY, "item_in_session"))
    items = sequenced_events.select(
        *SESSION_KEY, col("item_in_session").cast("bigint").alias("item")
    ).distinct()
    session_window = SlicedWindow(
        SESSION_KEY, ["item"], shiftright("item", _SLICE_BITS)
    )
    gap_size = col("next.item") - col("item") - 1
    return (
        session_window.with_next(items)
        .filter(gap_size > 0)
        .select(
            *SESSION_KEY,
            (col("item") + 1).cast("int").alias("first_missing"),
            (col("next.item") - 1).cast("int").alias("last_missing"),
            gap_size.alias("missing_count"),
        )
    )
